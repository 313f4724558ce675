"""Promo campaigns: decoding rules, the strict time window, subscriber pairing and the stream."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from quayside.plans import promo, promo_sql
from quayside.streaming import promo as promo_stream
from tests.compare import rows_match
from tests.conftest import duck_for, duck_rows

BROKER_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp_ntz"
SUBS_SCHEMA = "id bigint, client_id string, restaurant_id string"


def message(offset: int, value: str, key: str | None = None, partition: int = 0):
    return (key.encode() if key else None, value.encode(), "campaigns", partition, offset,
            dt.datetime(2023, 3, 1) + dt.timedelta(minutes=offset))


def campaign(cid: str, rest: str, start, end) -> str:
    """A made-up campaign message for the tests (the contact address is invented)."""
    return json.dumps({"restaurant_id": rest, "adv_campaign_id": cid, "adv_campaign_content": "c",
                       "adv_campaign_owner": "o", "adv_campaign_owner_contact": "x@example.test",
                       "adv_campaign_datetime_start": start, "adv_campaign_datetime_end": end,
                       "datetime_created": 1})


def hand_case(spark):
    msgs = [message(0, campaign("k1", "r1", 900, 1100), "r1"),
            message(1, campaign("k2", "r1", 1000, 1100)),
            message(2, campaign("k3", "r2", 900, 1000)),
            message(3, campaign("k4", "r3", 900, 1100)),
            message(4, campaign("k5", "r2", None, 1100)),
            message(5, "{oops")]  # deliberately broken JSON, made up for the test
    subs = [(1, "c1", "r1"), (2, "c2", "r1"), (3, "c2", "r1"), (4, "c3", "r2")]
    return spark.createDataFrame(msgs, BROKER_SCHEMA), spark.createDataFrame(subs, SUBS_SCHEMA)


def test_hand_worked_notifications(spark):
    msgs, subs = hand_case(spark)
    active = promo.active_campaigns(promo.decode_campaigns(msgs), 1000)
    notes = promo.notifications(active, subs, 1000).collect()
    assert sorted((n.adv_campaign_id, n.client_id, n.trigger_datetime_created) for n in notes) == [
        ("k1", "c1", 1000), ("k1", "c2", 1000)]


def test_decoding_rules(spark):
    # Made-up values for the test, some deliberately malformed.
    values = [
        '{"restaurant_id": "  Up\\u00e9 \\n", "adv_campaign_datetime_start": "5", "adv_campaign_datetime_end": 7.5,'
        ' "datetime_created": 3, "extra": 1}',
        '[1, 2]',
        '{"restaurant_id": "r"} trailing',
        '{"restaurant_id": "r", "adv_campaign_datetime_start": 1.0}',
    ]
    df = spark.createDataFrame([message(i, v) for i, v in enumerate(values)], BROKER_SCHEMA)
    rows = {r.offset: r for r in promo.decode_campaigns(df).collect()}
    assert rows[0].restaurant_id == "  Upé \n"
    assert (rows[0].adv_campaign_datetime_start, rows[0].adv_campaign_datetime_end, rows[0].datetime_created) == \
        (None, None, 3)
    assert rows[1].restaurant_id is None and rows[2].restaurant_id is None
    assert rows[3].restaurant_id == "r" and rows[3].adv_campaign_datetime_start is None
    malformed = sorted(r.offset for r in promo.malformed_campaign_messages(df).collect())
    assert malformed == [1, 2]


def test_dedup_keeps_nulls_and_case(spark):
    subs = spark.createDataFrame([(1, "c", "R"), (2, "c", "r"), (3, None, "r"), (4, None, "r"), (5, "c", None)],
                                 SUBS_SCHEMA)
    assert promo.subscriber_dedup(subs).count() == 4
    counts = {r.restaurant_id: r.subscribers for r in promo.restaurant_subscriber_counts(subs).collect()}
    assert counts == {"R": 1, "r": 1}


SQL_CASES = {
    "campaign_decode": (promo.campaign_decode_job, promo_sql.CAMPAIGN_DECODE_SQL),
    "campaign_malformed_messages": (promo.campaign_malformed_messages_job, promo_sql.CAMPAIGN_MALFORMED_MESSAGES_SQL),
    "active_campaigns": (promo.active_campaigns_job, promo_sql.ACTIVE_CAMPAIGNS_SQL),
    "subscriber_dedup": (promo.subscriber_dedup_job, promo_sql.SUBSCRIBER_DEDUP_SQL),
    "restaurant_subscriber_counts": (promo.restaurant_subscriber_counts_job,
                                     promo_sql.RESTAURANT_SUBSCRIBER_COUNTS_SQL),
    "campaign_reach": (promo.campaign_reach_job, promo_sql.CAMPAIGN_REACH_SQL),
    "campaign_revisions": (promo.campaign_revisions_job, promo_sql.CAMPAIGN_REVISIONS_SQL),
    "promo_notifications": (promo_stream.promo_notifications_job, promo_sql.PROMO_NOTIFICATIONS_SQL),
}


@pytest.mark.parametrize("name", sorted(SQL_CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    job, sql = SQL_CASES[name]
    got = job(spark, tables)
    ok, why = rows_match(got.collect(), duck_rows(duck_for(tables), sql, got.columns))
    assert ok, why


def test_stream_in_batches_with_restart_equals_batch(spark, sf001, tmp_path):
    source = spark.read.parquet(f"{sf001}/campaign_messages.parquet")
    subs = spark.read.parquet(f"{sf001}/subscribers_restaurants.parquet")
    topic = str(tmp_path / "topic")
    first, rest = source.where("timestamp < TIMESTAMP_NTZ'2023-04-01 00:00:00'"), \
        source.where("timestamp >= TIMESTAMP_NTZ'2023-04-01 00:00:00'")
    first.coalesce(1).write.parquet(topic)
    sinks = promo_stream.PromoSinks(str(tmp_path / "snap"), str(tmp_path / "feedback"), str(tmp_path / "out"))
    checkpoint = str(tmp_path / "cp")

    def drain():
        stream = spark.readStream.schema(source.schema).option("maxFilesPerTrigger", 1).parquet(topic)
        promo_stream.start_promo_stream(stream, subs, sinks, checkpoint).awaitTermination()

    drain()
    rest.repartition(3).write.mode("append").parquet(topic)
    drain()   # restart from the checkpoint with new files
    drain()   # nothing new: nothing repeated
    delivered = spark.read.parquet(sinks.feedback_path)
    assert delivered.select("batch_id").distinct().count() >= 2
    assert set(delivered.columns) >= {"feedback", "client_id"}
    expected = promo.notifications(promo.active_campaigns(promo.decode_campaigns(source)), subs)
    ok, why = rows_match(delivered.select(*promo.NOTIFICATION_FIELDS).collect(), expected.collect())
    assert ok, why
    published = [json.loads(r.value) for r in spark.read.parquet(sinks.topic_path).collect()]
    assert len(published) == delivered.count()
    assert all("feedback" not in m and None not in m.values() for m in published)
    last = delivered.agg({"batch_id": "max"}).first()[0]
    assert spark.read.parquet(sinks.snapshot_path).count() == delivered.where(f"batch_id = {last}").count()


def test_campaign_days_are_counted_where_their_client_is(spark, data_root):
    plan = promo.client_campaign_load_job(spark, os.path.join(data_root, "sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "Generate inline(days" in plan.split("Exchange", 1)[0]
