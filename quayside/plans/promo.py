"""Restaurant promo campaigns: decode campaign messages, keep the running
ones, pair each with its restaurant's subscribers and build notifications.

Every function here takes batch or streaming input alike; the streaming
job in :mod:`quayside.streaming.promo` wires them to sources and sinks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.json import is_json_object, utf8
from quayside.operators.joins import spread_join
from quayside.sources.tables import read_table

# The eight declared campaign fields, all nullable; times are epoch seconds.
CAMPAIGN_SCHEMA = (
    "restaurant_id string, adv_campaign_id string, adv_campaign_content string, "
    "adv_campaign_owner string, adv_campaign_owner_contact string, "
    "adv_campaign_datetime_start bigint, adv_campaign_datetime_end bigint, datetime_created bigint"
)
CAMPAIGN_FIELDS = [f.split()[0] for f in CAMPAIGN_SCHEMA.split(", ")]
NOTIFICATION_FIELDS = [*CAMPAIGN_FIELDS, "client_id", "trigger_datetime_created"]

# The instant the promo reports evaluate by default: 2023-04-15 12:00:00 UTC.
REPORT_INSTANT = 1681560000


def live_clock() -> Column:
    """Current time in epoch seconds; in a stream it is read at every micro-batch."""
    return F.unix_seconds(F.current_timestamp())


def as_instant(now: int | Column | None) -> Column:
    if now is None:
        return live_clock()
    return now if isinstance(now, Column) else F.lit(int(now)).cast("bigint")


def decode_campaigns(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Message key as text and the eight campaign fields beside the transport columns.

    Values that are not one JSON object give eight nulls; a member that is
    missing, null or (for integers) not a JSON integer gives a null field.
    """
    value = utf8(F.col("value"))
    parsed = F.from_json(value, CAMPAIGN_SCHEMA)
    obj = is_json_object(value)
    extra = [F.col(c) for c in (keep or [])]
    return messages.select(
        "partition", "offset", utf8(F.col("key")).alias("key"), *extra,
        *[F.when(obj, parsed.getField(f)).alias(f) for f in CAMPAIGN_FIELDS],
    )


def malformed_campaign_messages(messages: DataFrame) -> DataFrame:
    value = utf8(F.col("value"))
    return messages.where(~is_json_object(value)).select("partition", "offset", value.alias("value"))


def active_campaigns(decoded: DataFrame, now: int | Column | None = REPORT_INSTANT) -> DataFrame:
    """Messages whose run strictly covers ``now``; a null bound excludes the message."""
    at = as_instant(now)
    return decoded.where((F.col("adv_campaign_datetime_start") < at) & (F.col("adv_campaign_datetime_end") > at))


def subscriber_dedup(subscribers: DataFrame) -> DataFrame:
    """One row per (client, restaurant); nulls count as values, text compared exactly."""
    return subscribers.select("client_id", "restaurant_id").distinct()


def restaurant_subscriber_counts(subscribers: DataFrame) -> DataFrame:
    rows = subscribers.where(F.col("restaurant_id").isNotNull())
    return rows.groupBy("restaurant_id").agg(F.count_distinct("client_id").alias("subscribers"))


def pair_with_subscribers(active: DataFrame, subscribers: DataFrame, distinct: bool = False) -> DataFrame:
    """Inner join of active messages with distinct subscriptions on restaurant id.

    One restaurant can hold a tenth of all subscriptions, so its subscriber
    rows are dealt to several tasks and its messages copied to each of them.
    ``distinct=True`` says the subscriptions are already one row per pair
    (as the stream's cached table is), which saves a shuffle per batch.
    """
    subs = subscribers if distinct else subscriber_dedup(subscribers)
    subs = subs.where(F.col("restaurant_id").isNotNull())
    msgs = active.where(F.col("restaurant_id").isNotNull())
    return spread_join(subs, msgs, ["restaurant_id"])


def notifications(active: DataFrame, subscribers: DataFrame, now: int | Column | None = REPORT_INSTANT,
                  distinct: bool = False) -> DataFrame:
    """One notification per active message and subscriber of its restaurant."""
    paired = pair_with_subscribers(active, subscribers, distinct)
    return paired.select(*CAMPAIGN_FIELDS, "client_id",
                         as_instant(now).alias("trigger_datetime_created"))


def notification_json(notes: DataFrame) -> DataFrame:
    """The ten notification fields as JSON (null members left out), no key."""
    return notes.select(F.to_json(F.struct(*NOTIFICATION_FIELDS)).alias("value"))


def with_feedback(notes: DataFrame) -> DataFrame:
    """Notification rows plus an empty string ``feedback`` column for the feedback table."""
    return notes.withColumn("feedback", F.lit(None).cast("string"))


def campaign_reach(active: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Active messages and distinct notified clients per campaign that notifies anyone.

    All active messages of a campaign count, whether or not their restaurant
    has subscribers. For the clients, messages are first reduced to distinct (campaign, restaurant) pairs, so
    the subscriber join grows with campaigns, not with repeated deliveries.
    """
    subs = subscriber_dedup(subscribers).where(F.col("restaurant_id").isNotNull())
    with_id = active.where(F.col("adv_campaign_id").isNotNull())
    messages = with_id.groupBy("adv_campaign_id").agg(F.count(F.lit(1)).alias("messages"))
    pairs = with_id.where(F.col("restaurant_id").isNotNull()).select("adv_campaign_id", "restaurant_id").distinct()
    reached = spread_join(subs, pairs, ["restaurant_id"])
    clients = reached.groupBy("adv_campaign_id").agg(F.count_distinct("client_id").alias("notified_clients"))
    return messages.join(clients, "adv_campaign_id", "inner")


def campaign_revisions(decoded_with_time: DataFrame) -> DataFrame:
    """Campaigns delivered with more than one end time, with the latest revision by arrival."""
    rows = decoded_with_time.where(F.col("adv_campaign_id").isNotNull())
    latest = F.max_by(F.struct("adv_campaign_datetime_start", "adv_campaign_datetime_end"),
                      F.struct("timestamp", "partition", "offset"))
    out = rows.groupBy("adv_campaign_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("adv_campaign_datetime_end").alias("distinct_ends"),
        latest.alias("latest"),
    )
    return out.where(F.col("distinct_ends") > 1).select(
        "adv_campaign_id", "messages", "distinct_ends",
        F.col("latest.adv_campaign_datetime_start").alias("latest_start"),
        F.col("latest.adv_campaign_datetime_end").alias("latest_end"))


def client_campaign_load(decoded: DataFrame, subscribers: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """How many campaigns and restaurants address each client on each day of a period.

    A campaign runs in the whole seconds strictly between its start and end.
    Subscriptions meet one row per restaurant, which holds the number of its
    campaigns on each day. Only campaigns that name several restaurants are joined
    one by one, since a client of two of them counts such a campaign once. Rows
    move to their client with the days still in one list, and are counted there.
    """
    epoch, day_seconds = dt.date(1970, 1, 1), 86400
    opening, closing = (first_day - epoch).days * day_seconds, ((last_day - epoch).days + 1) * day_seconds - 1
    first = F.greatest(F.col("adv_campaign_datetime_start"), F.lit(opening - 1)) + 1
    last = F.least(F.col("adv_campaign_datetime_end"), F.lit(closing + 1)) - 1
    bounds = F.col("adv_campaign_datetime_start").isNotNull() & F.col("adv_campaign_datetime_end").isNotNull()
    named = F.col("adv_campaign_id").isNotNull() & F.col("restaurant_id").isNotNull()
    days = F.sequence(F.floor(first / day_seconds), F.floor(last / day_seconds))
    running = decoded.where(bounds & named & (first <= last)).select(
        "restaurant_id", "adv_campaign_id", F.explode(days).alias("day")).distinct()
    clients = subscriber_dedup(subscribers).where(F.col("client_id").isNotNull() & F.col("restaurant_id").isNotNull())
    campaign = Window.partitionBy("adv_campaign_id")
    running = running.withColumn("shared", F.min("restaurant_id").over(campaign) != F.max("restaurant_id").over(campaign))
    per_day = running.groupBy("restaurant_id", "day").agg(F.count_if(~F.col("shared")).alias("own"))
    own = per_day.groupBy("restaurant_id").agg(F.collect_list(F.struct("day", "own")).alias("days")).withColumn("shared_id", F.lit(None).cast("string"))
    others = running.where("shared").groupBy("restaurant_id", F.col("adv_campaign_id").alias("shared_id")).agg(
        F.collect_list(F.struct("day", F.lit(0).cast("long").alias("own"))).alias("days"))
    addressed = [spread_join(clients, part, ["restaurant_id"]).select("client_id", "shared_id", "days") for part in (own, others)]
    counted = addressed[0].union(addressed[1]).repartition("client_id").select("client_id", "shared_id", F.inline("days")).groupBy("client_id", "day").agg(
        F.sum("own").alias("own"), F.count_if(F.col("shared_id").isNull()).alias("restaurants"), F.count_distinct("shared_id").alias("others"))
    return counted.select(F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "client_id",
                          (F.col("own") + F.col("others")).alias("campaigns"), "restaurants")


# ---------------------------------------------------------------- jobs over a data folder

def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "campaign_messages")


def campaign_decode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_campaigns(_messages(spark, tables_dir))


def campaign_malformed_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return malformed_campaign_messages(_messages(spark, tables_dir))


def active_campaigns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return active_campaigns(decode_campaigns(_messages(spark, tables_dir))).drop("key")


def subscriber_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subscriber_dedup(read_table(spark, tables_dir, "subscribers_restaurants"))


def restaurant_subscriber_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return restaurant_subscriber_counts(read_table(spark, tables_dir, "subscribers_restaurants"))


def campaign_revisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaign_revisions(decode_campaigns(_messages(spark, tables_dir), keep=["timestamp"]))


def campaign_reach_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    active = active_campaigns(decode_campaigns(_messages(spark, tables_dir)))
    return campaign_reach(active, read_table(spark, tables_dir, "subscribers_restaurants"))


def client_campaign_load_job(spark: SparkSession, tables_dir: str, first_day: dt.date = dt.date(2023, 3, 1),
                             last_day: dt.date = dt.date(2023, 5, 31)) -> DataFrame:
    return client_campaign_load(decode_campaigns(_messages(spark, tables_dir)),
                                read_table(spark, tables_dir, "subscribers_restaurants"), first_day, last_day)
