"""Topics between stages: source positions in headers, batches bounded by messages, replay. All rows are made up for the tests."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from quayside.plans import orders
from quayside.sinks.topic import broker_message
from quayside.sources.broker import POSITION, with_source_position
from quayside.streaming import orders as orders_stream
from tests.compare import rows_match
from tests.test_orders import hand_case


def enriched(spark):
    messages, entries = hand_case(spark)
    stage = orders.orders_stage(orders.enrich(orders.decode_order_messages(messages), orders.OrderDimensions(entries)))
    return orders.enriched_topic_messages(stage, keep=list(POSITION))


def as_delivered(sent):
    """What a broker would hand on: its own position and time, in another order than that of the source."""
    return sent.select("*", F.lit(3).alias("partition"), (1000 - F.hash("value") % 100).cast("long").alias("offset"),
                       F.lit("2024-01-01 00:00:00").cast("timestamp").alias("timestamp"))


def test_headers_carry_the_source_position(spark):
    published = enriched(spark).withColumn("timestamp", F.expr("timestamp + interval 123456 microseconds"))
    sent = broker_message(published)
    assert sent.columns == ["key", "value", "headers"] and sent.schema["headers"].dataType.simpleString() == "array<struct<key:string,value:binary>>"
    back = with_source_position(as_delivered(sent))
    ok, why = rows_match(back.select("value", *POSITION).collect(), published.select("value", *POSITION).collect())
    assert ok, why
    plain = with_source_position(as_delivered(sent.withColumn("headers", F.lit(None).cast("array<struct<key:string,value:binary>>"))))
    assert {r.partition for r in plain.collect()} == {3}


def test_replay_in_small_batches_equals_the_chain(spark, tmp_path):
    messages, entries = hand_case(spark)
    messages.write.parquet(str(tmp_path / "raw"))
    whole = orders_stream.OrderChain(str(tmp_path / "whole"))
    orders_stream.run_chain(spark, spark.readStream.schema(messages.schema).parquet(str(tmp_path / "raw")), entries, whole)

    topic = str(tmp_path / "retained")
    sent = as_delivered(broker_message(enriched(spark)))
    sent.coalesce(1).write.option("maxRecordsPerFile", 2).parquet(topic)
    again = orders_stream.OrderChain(str(tmp_path / "again"), messages_per_file=1)
    stream = spark.readStream.schema(sent.schema).option("maxFilesPerTrigger", 1).parquet(topic)
    for _ in range(2):  # the second run finds nothing left
        orders_stream.replay(spark, stream, again, max_files_per_trigger=1)

    sizes = [r["count"] for r in spark.read.parquet(again.keyed_topic).groupBy("batch_id").count().collect()]
    assert max(sizes) <= 2 and sum(sizes) == sent.count()
    files = spark.read.parquet(again.keyed_topic).groupBy(F.input_file_name()).count().collect()
    assert {r["count"] for r in files} == {1}
    tables = orders_stream.ChainTables(spark, again), orders_stream.ChainTables(spark, whole)
    for read in (lambda t: t.customers(), lambda t: t.product_counters(), lambda t: t.vault.table("s_order_status")):
        ok, why = rows_match(*(read(t).collect() for t in tables))
        assert ok, why
    got = {r.user_business_id: tuple(r)[1:] for r in tables[0].customers().collect()}
    lines = [item for r in sent.collect() for item in json.loads(r.value)["payload"]["products"]]
    assert got == {"u1": (3, len({i["id"] for i in lines}), len({i["category"] for i in lines}), *[sum(i["quantity"] for i in lines)] * 2)}
