"""The promo stream: campaign topic in, notifications out to three sinks.

Each micro-batch is decoded and filtered on the stream, then joined with
the subscriber table (read once and cached for the life of the stream)
inside ``foreachBatch``, where adaptive execution sees real sizes. The
batch is computed once (persisted) and written to:

1. a Parquet snapshot, overwritten by every batch;
2. the feedback table, with a null string ``feedback`` column
   (JDBC append when options are given, else one folder per batch);
3. the output topic as JSON without ``feedback`` and without a key.

The checkpoint makes a restart resume after the last committed batch;
the folder sinks skip a batch that is already committed, so a retried
batch repeats nothing in them.
"""

from __future__ import annotations

import time
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quayside.plans import promo
from quayside.session import fresh_area
from quayside.sinks.files import run_batch_id, run_concurrently, write_batch_once
from quayside.sinks.jdbc import jdbc_append
from quayside.sinks.topic import publish
from quayside.sources.broker import read_topic_stream
from quayside.sources.tables import read_table, table_path


@dataclass
class PromoSinks:
    snapshot_path: str
    feedback_path: str
    topic_path: str | None = None
    feedback_jdbc: Mapping[str, str] | None = None
    feedback_table: str = "subscribers_feedback"
    topic_kafka: Mapping[str, str] | None = field(default=None)


def deliver_batch(batch: DataFrame, batch_id: int, sinks: PromoSinks) -> None:
    """Write one computed batch of notifications to the three sinks, as concurrent jobs over one cached batch."""
    batch.persist()
    feedback = promo.with_feedback(batch)

    def to_feedback() -> None:
        if sinks.feedback_jdbc:
            jdbc_append(feedback, sinks.feedback_jdbc, sinks.feedback_table)
        else:
            write_batch_once(feedback, sinks.feedback_path, batch_id)

    try:
        run_concurrently([
            lambda: batch.write.mode("overwrite").parquet(sinks.snapshot_path),
            to_feedback,
            lambda: publish(promo.notification_json(batch), batch_id, sinks.topic_path, sinks.topic_kafka),
        ])
    finally:
        batch.unpersist()


def start_promo_stream(messages: DataFrame, subscribers: DataFrame, sinks: PromoSinks, checkpoint: str,
                       now: int | None = promo.REPORT_INSTANT, available_now: bool = True,
                       processing_time: str | None = None, refresh_subscribers: bool = False) -> StreamingQuery:
    """Start the stream. ``now=None`` reads the clock at every micro-batch.

    ``refresh_subscribers`` re-reads the subscriber table in every batch
    instead of keeping the first read.
    """
    decoded = promo.decode_campaigns(messages)
    # With a live clock the filter runs inside the batch, where the clock is read.
    active = promo.active_campaigns(decoded, now) if now is not None else decoded
    cached = subscribers if refresh_subscribers else promo.subscriber_dedup(subscribers).cache()

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch_id = run_batch_id(batch, batch_id)
        # The clock is read once, so a notification's stamp lies within its campaign.
        at: Column = promo.as_instant(int(time.time()) if now is None else now)
        rows = (batch if now is not None else promo.active_campaigns(batch, at)).persist()
        try:
            notes = promo.notifications(rows, cached, at, distinct=not refresh_subscribers)
            deliver_batch(notes, batch_id, sinks)
        finally:
            rows.unpersist()

    writer = active.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    # The cached side belongs to this query; release_static frees it once the query ends.
    query.static_side = None if refresh_subscribers else cached
    return query


def release_static(query: StreamingQuery) -> None:
    """Free the subscriber table a stopped or finished stream kept cached."""
    cached = getattr(query, "static_side", None)
    if cached is not None:
        cached.unpersist()


def read_feedback(spark: SparkSession, sinks: PromoSinks) -> DataFrame:
    """Everything delivered so far, from the feedback folders."""
    return spark.read.parquet(sinks.feedback_path).drop("batch_id")


def _run(spark: SparkSession, tables_dir: str, now: int | None) -> tuple[PromoSinks, str]:
    area = fresh_area(spark, "promo")
    sinks = PromoSinks(f"{area}/result_snapshot", f"{area}/subscribers_feedback", f"{area}/notifications_topic")
    messages = read_topic_stream(spark, table_path(tables_dir, "campaign_messages"))
    subscribers = read_table(spark, tables_dir, "subscribers_restaurants")
    query = start_promo_stream(messages, subscribers, sinks, f"{area}/checkpoint", now=now)
    try:
        query.awaitTermination()
    finally:
        release_static(query)
    return sinks, area


def _delivered(spark: SparkSession, sinks: PromoSinks, topic: bool = False) -> DataFrame:
    from quayside.sinks.files import path_exists
    path = sinks.topic_path if topic else sinks.feedback_path
    if not path_exists(spark, path):
        schema = "value string" if topic else ", ".join(
            [promo.CAMPAIGN_SCHEMA, "client_id string", "trigger_datetime_created bigint", "feedback string"])
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).drop("batch_id")


def promo_notifications_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the whole campaign topic at the report instant; return what reached the feedback table."""
    sinks, _ = _run(spark, tables_dir, promo.REPORT_INSTANT)
    return _delivered(spark, sinks).select(*promo.NOTIFICATION_FIELDS)


def promo_notifications_live_clock_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same stream with the clock read at every micro-batch."""
    sinks, _ = _run(spark, tables_dir, None)
    return _delivered(spark, sinks).select(*promo.NOTIFICATION_FIELDS)


def notification_topic_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON messages the stream published to its output topic."""
    sinks, _ = _run(spark, tables_dir, promo.REPORT_INSTANT)
    return _delivered(spark, sinks, topic=True).select("value")
