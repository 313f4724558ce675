"""Notices that go out once: the reference SQL, and campaigns that wait, repeat and change over several runs."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from quayside.plans import promo_sql
from quayside.sources.broker import read_topic_stream
from quayside.sources.tables import read_table
from quayside.streaming import campaign_notices
from tests.compare import rows_match
from tests.conftest import duck_for, duck_rows
from tests.test_promo import BROKER_SCHEMA, SUBS_SCHEMA, campaign, message

MARCH = 1677628800  # 2023-03-01 00:00:00 UTC, when the first test message arrives


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_against_reference_sql(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    want = duck_rows(duck_for(tables_dir), promo_sql.CAMPAIGN_NOTIFY_ONCE_SQL, campaign_notices.NOTICE)
    ok, difference = rows_match(campaign_notices.campaign_notify_once_job(spark, tables_dir).collect(), want)
    assert ok and want, difference


def test_waiting_repeated_and_revised_campaigns(spark, tmp_path):
    topic, root = str(tmp_path / "topic"), str(tmp_path / "out")
    subscribers = spark.createDataFrame([(1, "c1", "r1"), (2, "c1", "r1"), (3, "c2", "r1"), (4, "c1", "r2"), (5, None, "r1")], SUBS_SCHEMA)
    notices = campaign_notices.CampaignNotices(spark, root, subscribers)

    def deliver(messages, now):
        spark.createDataFrame(messages, BROKER_SCHEMA).coalesce(1).write.mode("append").parquet(topic)
        notices.start(read_topic_stream(spark, topic), now=now).awaitTermination()

    def sent():
        values = [json.loads(row.value) for row in spark.read.parquet(f"{root}/topic").collect()]
        return sorted((v["adv_campaign_id"], v["client_id"], v["notify_at"] - MARCH) for v in values)

    deliver([message(0, campaign("now", "r1", MARCH - 5, MARCH + 9999)), message(1, campaign("later", "r1", MARCH + 500, MARCH + 900)),
             message(2, campaign("over", "r1", MARCH, MARCH + 120)), message(3, "{oops")], MARCH + 200)  # made-up broken JSON
    first = [("now", "c1", 0), ("now", "c2", 0)]
    assert sent() == first
    deliver([message(4, campaign("now", "r1", MARCH - 5, MARCH + 99999)), message(5, campaign("now", "r2", MARCH - 5, MARCH + 99999))], MARCH + 400)
    assert sent() == first
    notices.notify(MARCH + 501)
    assert sent() == [("later", "c1", 501), ("later", "c2", 501), *first]
    notices.notify(MARCH + 9999)
    campaign_notices.CampaignNotices(spark, root, subscribers).notify(MARCH + 99999)
    assert sent() == [("later", "c1", 501), ("later", "c2", 501), *first]
    assert sorted((r.adv_campaign_id, r.client_id, r.notify_at - MARCH) for r in notices.notices().collect()) == sent()


def test_an_interrupted_run_is_finished_once(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "out")
    topic = str(tmp_path / "topic")
    spark.createDataFrame([message(0, campaign("a", "r1", MARCH - 5, MARCH + 9999))], BROKER_SCHEMA).write.parquet(topic)
    notices = campaign_notices.CampaignNotices(spark, root, spark.createDataFrame([(1, "c1", "r1")], SUBS_SCHEMA))
    campaign_notices.write_batch_once(campaign_notices.first_moments(spark.read.parquet(topic)), f"{root}/moments", 0)
    with monkeypatch.context() as patch:
        patch.setattr(campaign_notices, "publish", lambda *_: (_ for _ in ()).throw(OSError("the topic is away")))
        with pytest.raises(OSError):
            notices.notify(MARCH + 10)
    for _ in range(2):
        notices.notify(MARCH + 20)
        assert spark.read.parquet(f"{root}/topic").count() == 1


def test_notices_of_one_restaurant_are_not_gathered_by_client(spark, tmp_path):
    topic, root = str(tmp_path / "topic"), str(tmp_path / "out")
    spark.createDataFrame([message(0, campaign("two", "r2", MARCH + 7, MARCH + 9999)), message(1, campaign("two", "r1", MARCH + 7, MARCH + 9999)),
                           *[message(n, campaign(f"a{n}", "r1", MARCH - 5, MARCH + 9999)) for n in range(2, 52)]],
                          BROKER_SCHEMA).coalesce(1).write.parquet(topic)
    subscribers = spark.createDataFrame([(n, f"c{n}", "r1") for n in range(2000)] + [(2000, "c1", "r2")], SUBS_SCHEMA)
    notices = campaign_notices.CampaignNotices(spark, root, subscribers)
    campaign_notices.write_batch_once(campaign_notices.first_moments(spark.read.parquet(topic)), f"{root}/moments", 0)
    out = notices.notices()
    got = {(r.adv_campaign_id, r.client_id): (r.restaurant_id, r.notify_at - MARCH) for r in out.collect()}
    assert len(got) == out.count() == 51 * 2000 and got["two", "c1"] == ("r2", 8) and got["two", "c2"] == ("r1", 60)
    assert out._jdf.queryExecution().optimizedPlan().toString().lstrip().startswith("Union")


def test_order_and_size_of_batches_change_nothing(spark, data_root, tmp_path):
    tables_dir = os.path.join(data_root, "sf0.001")
    read_table(spark, tables_dir, "campaign_messages").repartition(4, F.rand(5)).write.parquet(str(tmp_path / "topic"))
    notices = campaign_notices.CampaignNotices(spark, str(tmp_path / "out"), read_table(spark, tables_dir, "subscribers_restaurants"))
    notices.start(read_topic_stream(spark, str(tmp_path / "topic"), max_files_per_trigger=1)).awaitTermination()
    want = duck_rows(duck_for(tables_dir), promo_sql.CAMPAIGN_NOTIFY_ONCE_SQL, campaign_notices.NOTICE)
    ok, difference = rows_match(notices.notices().collect(), want)
    assert ok and want, difference
    keys = ["adv_campaign_id", "client_id"]
    sent = spark.read.parquet(str(tmp_path / "out" / "sent")).select(keys)
    assert sent.count() == sent.distinct().count() == len(want)
