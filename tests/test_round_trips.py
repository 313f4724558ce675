"""Queries without reference SQL, checked by round trips and a live clock."""

from __future__ import annotations

import datetime as dt
import json
import time

from pyspark.sql import functions as F

from quayside.plans import orders, orders_sql, promo
from quayside.streaming import promo as promo_stream
from tests.compare import rows_match
from tests.conftest import duck_for, duck_rows
from tests.test_promo import BROKER_SCHEMA, SUBS_SCHEMA, campaign, message


def test_notification_json_round_trips(spark, sf001):
    published = promo_stream.notification_topic_messages_job(spark, sf001)
    schema = ", ".join([promo.CAMPAIGN_SCHEMA, "client_id string", "trigger_datetime_created bigint"])
    back = published.select(F.from_json("value", schema).alias("n")).select("n.*")
    notes = promo_stream.promo_notifications_job(spark, sf001)
    ok, why = rows_match(back.collect(), notes.collect())
    assert ok, why
    assert all("feedback" not in json.loads(r.value) for r in published.limit(50).collect())


def test_enriched_topic_round_trips(spark, sf001):
    published = orders.enriched_topic_messages_job(spark, sf001)
    back = orders.parse_enriched_topic(published.withColumn("partition", F.lit(0))
                                       .withColumn("offset", F.lit(0)).withColumn("timestamp", F.lit(None)))
    stage = orders.orders_stage_job(spark, sf001)
    ok, why = rows_match(back.select("object_id", "payload").collect(), stage.select("object_id", "payload").collect())
    assert ok, why
    assert published.count() == stage.count()


def test_order_decode_matches_reference_columns(spark, sf001):
    got = orders.order_message_decode_job(spark, sf001)
    cols = ["partition", "offset", "timestamp", "key", "object_id", "object_type", "sent_dttm"]
    sql = "WITH " + orders_sql.DECODED_CTE + "\nSELECT * FROM wellformed"
    ok, why = rows_match(got.select(*cols).collect(), duck_rows(duck_for(sf001), sql, cols))
    assert ok, why


def test_live_clock_follows_the_current_time(spark, tmp_path):
    now = int(time.time())
    msgs = [message(0, campaign("running", "r1", now - 3600, now + 3600)),
            message(1, campaign("ended", "r1", now - 7200, now - 3600)),
            message(2, campaign("later", "r1", now + 3600, now + 7200))]
    topic = str(tmp_path / "topic")
    spark.createDataFrame(msgs, BROKER_SCHEMA).write.parquet(topic)
    subs = spark.createDataFrame([(1, "c1", "r1")], SUBS_SCHEMA)
    sinks = promo_stream.PromoSinks(str(tmp_path / "s"), str(tmp_path / "f"), str(tmp_path / "t"))
    stream = spark.readStream.schema(BROKER_SCHEMA).parquet(topic)
    query = promo_stream.start_promo_stream(stream, subs, sinks, str(tmp_path / "cp"), now=None)
    query.awaitTermination()
    promo_stream.release_static(query)
    got = spark.read.parquet(sinks.feedback_path).collect()
    assert [r.adv_campaign_id for r in got] == ["running"]
    stamp = got[0].trigger_datetime_created
    assert now - 5 <= stamp <= int(time.time()) + 5
    assert dt.datetime.fromtimestamp(stamp).year >= 2024
