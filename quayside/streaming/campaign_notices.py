"""Notify each subscriber of a campaign once, as soon as it has arrived and runs.

Campaign messages are repeated and revised, and many arrive before their
campaign starts. The stream reduces them to the first moment at which each
campaign can notify the subscribers of a restaurant. A notification run sends
what has become due by its clock and wasn't sent before. Both are stored, so a
restart neither forgets a campaign that waits nor notifies anyone again.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.operators.joins import spread_join
from quayside.plans import promo
from quayside.session import fresh_area
from quayside.sinks.files import child_folders, write_batch_once
from quayside.sinks.topic import publish
from quayside.sources.broker import POSITION, read_topic_stream
from quayside.sources.tables import read_table, table_path

NOTICE = ["adv_campaign_id", "client_id", "restaurant_id", "adv_campaign_content", "notify_at"]
MOMENTS = ("adv_campaign_id string, restaurant_id string, first struct<notify_at: long, timestamp: timestamp_ntz, partition: int, "
           "offset: long, adv_campaign_content: string>, batch_id long")
SENT = "adv_campaign_id string, client_id string, restaurant_id string, adv_campaign_content string, notify_at long, batch_id long"


def first_moments(messages: DataFrame) -> DataFrame:
    """The earliest message and second at which each campaign can notify the subscribers of a restaurant.

    A message notifies in the seconds strictly between its start and end, from
    its arrival on. Of messages with the same moment the first to arrive counts.
    """
    arrived = (F.col("timestamp") - F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz")).cast("interval second").cast("decimal(18,6)")
    moment = F.greatest(F.col("adv_campaign_datetime_start") + 1, F.ceil(arrived).cast("long"))
    usable = (F.col("adv_campaign_datetime_start").isNotNull() & F.col("adv_campaign_id").isNotNull()
              & F.col("restaurant_id").isNotNull() & (moment < F.col("adv_campaign_datetime_end")))
    return (promo.decode_campaigns(messages.withColumn("timestamp", F.col("timestamp").cast("timestamp_ntz")), keep=["timestamp"])
            .where(usable).groupBy("adv_campaign_id", "restaurant_id")
            .agg(F.min(F.struct(moment.alias("notify_at"), *POSITION, "adv_campaign_content")).alias("first")))


class CampaignNotices:
    """Moments and sent notices under ``root``; ``kafka`` options send to a broker instead of the folder topic."""

    def __init__(self, spark: SparkSession, root: str, subscribers: DataFrame, kafka: Mapping[str, str] | None = None):
        self.spark = spark
        self.root = root
        self.clients = promo.subscriber_dedup(subscribers).where("client_id IS NOT NULL AND restaurant_id IS NOT NULL")
        self.kafka = kafka

    def start(self, messages: DataFrame, now: int | None = None, **trigger) -> StreamingQuery:
        """Take campaigns in and notify after every batch, at the clock's time unless ``now`` is given."""
        def on_batch(batch: DataFrame, batch_id: int) -> None:
            write_batch_once(first_moments(batch), f"{self.root}/moments", batch_id)
            self.notify(now)

        writer = messages.writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{self.root}/checkpoint")
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def notify(self, now: int | None = None) -> None:
        """Send what is due and unsent. Also call this while no messages come, since campaigns start then too.

        Only campaigns that came or started since the last finished run are
        looked at. Notices are stored before they are sent, and a run that was
        interrupted in between is finished first. One run may go on at a time.
        """
        now = int(time.time()) if now is None else now
        sent, runs = self._numbers("sent"), self._numbers("runs")
        for number in sorted(sent - runs):
            self._send(number)
        clock, seen = self._read("runs", "clock long, seen long, batch_id long").agg(F.max("clock"), F.max("seen")).first()
        moments = self._read("moments", MOMENTS)
        fresh = F.lit(True) if clock is None else (F.col("first.notify_at") > clock) | (F.col("batch_id") > seen)
        due = self._notices(moments.where(fresh & (F.col("first.notify_at") <= now)))
        number = max(sent, default=-1) + 1
        unsent = due.join(self._read("sent", SENT), ["adv_campaign_id", "client_id"], "left_anti") if sent else due
        write_batch_once(unsent, f"{self.root}/sent", number, rebalance=False)
        self._send(number)
        done = [(max(now, clock or now), max(self._numbers("moments"), default=-1))]
        write_batch_once(self.spark.createDataFrame(done, "clock long, seen long"), f"{self.root}/runs", number)

    def _send(self, number: int) -> None:
        notices = self._read("sent", SENT).where(F.col("batch_id") == number)
        publish(notices.select(F.to_json(F.struct(*NOTICE)).alias("value")), number, f"{self.root}/topic", self.kafka, None, False)

    def _numbers(self, table: str) -> set[int]:
        return {int(name.split("=")[1]) for name in child_folders(self.spark, f"{self.root}/{table}") if name.startswith("batch_id=")}

    def _read(self, table: str, schema: str) -> DataFrame:
        if not self._numbers(table):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{table}")

    def _notices(self, moments: DataFrame) -> DataFrame:
        """Each campaign and client once.

        Only a campaign that names several restaurants can reach a client twice,
        so only the notices of such campaigns are gathered by client.
        """
        moments = moments.groupBy("adv_campaign_id", "restaurant_id").agg(F.min("first").alias("first"))
        campaign = Window.partitionBy("adv_campaign_id")
        moments = moments.withColumn("shared", F.min("restaurant_id").over(campaign) != F.max("restaurant_id").over(campaign))
        told = F.struct("restaurant_id", "first.adv_campaign_content", "first.notify_at")
        order = F.struct(*[F.col(f"first.{name}") for name in ("notify_at", *POSITION)])
        once = spread_join(self.clients, moments.where("NOT shared"), ["restaurant_id"]).select("adv_campaign_id", "client_id", told.alias("told"))
        several = (spread_join(self.clients, moments.where("shared"), ["restaurant_id"]).groupBy("adv_campaign_id", "client_id")
                   .agg(F.min_by(told, order).alias("told")))
        return once.union(several).select("adv_campaign_id", "client_id", "told.*")

    def notices(self) -> DataFrame:
        """Each campaign and client once, with the first moment that all messages so far allow, due or not."""
        return self._notices(self._read("moments", MOMENTS)).select(*NOTICE)


def campaign_notify_once_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the whole campaign topic and return whom it notifies of what, and when."""
    notices = CampaignNotices(spark, fresh_area(spark, "campaign-notices"), read_table(spark, tables_dir, "subscribers_restaurants"))
    notices.start(read_topic_stream(spark, table_path(tables_dir, "campaign_messages"))).awaitTermination()
    return notices.notices()
