"""Order messages: decoding, the raw landing table and enrichment.

Enrichment adds the user's name and login, the restaurant's name, and for
every item the name and category of the first matching entry on the
restaurant's menu. Messages that cannot be enriched are set aside with a
reason instead of stopping the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.json import is_json_object, utf8, with_document
from quayside.operators.joins import lookup_join
from quayside.operators.latest import arrival_order, latest_by_key
from quayside.sources.documents import restaurant_documents, restaurant_menus, user_profiles
from quayside.sources.settings import parse_cursor_text
from quayside.session import fresh_area
from quayside.sources.tables import read_table

MONEY = "decimal(19,5)"
ORDER_SCHEMA = (
    "object_id bigint, object_type string, sent_dttm string, payload struct<"
    "restaurant: struct<id: string>, date: string, user: struct<id: string>, "
    f"order_items: array<struct<id: string, name: string, price: {MONEY}, quantity: bigint>>, "
    f"bonus_payment: {MONEY}, cost: {MONEY}, payment: {MONEY}, bonus_grant: bigint, "
    "statuses: array<struct<status: string, dttm: string>>, final_status: string, update_ts: string>"
)
ENRICHED_PAYLOAD = (
    f"struct<id: bigint, date: timestamp_ntz, cost: {MONEY}, payment: {MONEY}, status: string, "
    "restaurant: struct<id: string, name: string>, user: struct<id: string, name: string, login: string>, "
    f"products: array<struct<id: string, price: {MONEY}, quantity: bigint, name: string, category: string>>>"
)
# Arrival order of a message: broker time, then partition and offset.
SEQUENCE = ("timestamp", "partition", "offset")

REJECT_REASONS = ("unknown_user", "unknown_restaurant", "unknown_item")


def _time_text(col):
    """'YYYY-MM-DD HH:MM:SS' text as a timestamp; anything else gives null."""
    return parse_cursor_text(col)


def parse_order_messages(messages: DataFrame) -> DataFrame:
    """Every message with key and value as text and the parsed value ``doc``, null unless it is a complete JSON object."""
    # Kafka gives a zone-aware arrival time; tables and folder topics keep UTC wall-clock time.
    rows = messages.select(
        "partition", "offset", F.col("timestamp").cast("timestamp_ntz").alias("timestamp"),
        utf8(F.col("key")).alias("key"), utf8(F.col("value")).alias("value"))
    value = F.col("value")
    return with_document(rows, "doc", F.when(is_json_object(value), F.from_json(value, ORDER_SCHEMA)))


def decode_order_messages(messages: DataFrame) -> DataFrame:
    """Well-formed order messages: a complete JSON object with an integer ``object_id``.

    Keeps the transport columns, the decoded fields, and the payload member
    as JSON text (undeclared members included) for the landing table.
    """
    return well_formed_orders(parse_order_messages(messages))


def well_formed_orders(parsed: DataFrame) -> DataFrame:
    """:func:`decode_order_messages` for messages that are parsed already."""
    rows = parsed.where(F.col("doc.object_id").isNotNull())
    p = F.col("doc.payload")
    payload = F.struct(
        p.getField("restaurant").alias("restaurant"), _time_text(p.getField("date")).alias("date"),
        p.getField("user").alias("user"), p.getField("order_items").alias("order_items"),
        p.getField("cost").alias("cost"), p.getField("payment").alias("payment"),
        p.getField("final_status").alias("final_status"),
    )
    return rows.select(
        "partition", "offset", "timestamp", "key",
        F.col("doc.object_id").alias("object_id"), F.col("doc.object_type").alias("object_type"),
        _time_text(F.col("doc.sent_dttm")).alias("sent_dttm"),
        F.when(p.isNotNull(), payload).alias("payload"),
        F.get_json_object("value", "$.payload").alias("payload_json"),
    )


def malformed_order_messages(messages: DataFrame) -> DataFrame:
    """Messages that are not a JSON object or lack an integer ``object_id``."""
    return malformed_orders(parse_order_messages(messages))


def malformed_orders(parsed: DataFrame) -> DataFrame:
    """:func:`malformed_order_messages` for messages that are parsed already."""
    return parsed.where(F.col("doc.object_id").isNull()).select("partition", "offset", "key", "value")


def order_events_landing(decoded: DataFrame) -> DataFrame:
    """The last message to arrive for each order, payload kept as JSON text."""
    latest = latest_by_key(decoded, ["object_id"], ["object_type", "sent_dttm", "payload_json"],
                           arrival_order(*SEQUENCE))
    return latest.select("object_id", "object_type", "sent_dttm", F.col("payload_json").alias("payload"))


def stale_order_landings(decoded: DataFrame) -> DataFrame:
    """Orders whose landed (last-arrived) message is older than their newest message."""
    rows = decoded.select("object_id", "sent_dttm", F.col("payload.final_status").alias("status"), *SEQUENCE)
    agg = rows.groupBy("object_id").agg(
        F.max_by(F.struct("sent_dttm", "status"), arrival_order(*SEQUENCE)).alias("landed"),
        F.max_by(F.struct("sent_dttm", "status"), F.struct("sent_dttm", *SEQUENCE)).alias("newest"),
    )
    stale = agg.where(F.col("landed.sent_dttm").isNotNull()
                      & (F.col("landed.sent_dttm") < F.col("newest.sent_dttm")))
    return stale.select(
        "object_id", F.col("landed.sent_dttm").alias("landed_sent_dttm"),
        F.col("newest.sent_dttm").alias("newest_sent_dttm"),
        F.col("landed.status").alias("landed_status"), F.col("newest.status").alias("newest_status"),
    )


class OrderDimensions:
    """The key-value store's documents, shaped for the enrichment joins.

    Each carries a ``*_found`` marker so a left join can tell a missing
    document from one whose fields are null.
    """

    def __init__(self, entries: DataFrame):
        yes = F.lit(True)
        self.users = user_profiles(entries).select(
            F.col("user_id").alias("_user_id"), F.col("name").alias("_user_name"),
            F.col("login").alias("_user_login"), yes.alias("_user_found"))
        self.restaurants = restaurant_documents(entries).select(
            F.col("restaurant_id").alias("_restaurant_id"), F.col("restaurant_name").alias("_restaurant_name"),
            F.col("menu.item_id").alias("_menu_ids"),
            F.transform("menu", lambda m: F.struct(m["name"].alias("name"), m["category"].alias("category"))).alias("_menu"),
            yes.alias("_restaurant_found"))

    def cache(self) -> "OrderDimensions":
        """Keep the documents in memory, filled now: with their true size known, Spark broadcasts small ones."""
        for df in (self.users, self.restaurants):
            df.cache().count()
        return self


def enrich(decoded: DataFrame, dims: OrderDimensions) -> DataFrame:
    """Enrich every decoded message; ``reason`` is null for the accepted ones.

    Users and restaurants are looked up with plain joins. A restaurant's row
    holds the whole menu, so it isn't copied to several tasks in advance; Spark
    splits the orders of a restaurant with a large share of them. Items are then
    looked up inside each message, where the first menu entry of an id counts.
    """
    msgs = decoded.select(
        "partition", "offset", "timestamp", "object_id", "object_type",
        F.col("payload.user.id").alias("_user_id"), F.col("payload.restaurant.id").alias("_restaurant_id"),
        F.col("payload.date").alias("date"), F.col("payload.cost").alias("cost"),
        F.col("payload.payment").alias("payment"), F.col("payload.final_status").alias("status"),
        F.col("payload.order_items").alias("items"),
    )
    with_user = lookup_join(msgs, dims.users, ["_user_id"], "left", salt_buckets=0)
    with_rest = lookup_join(with_user, dims.restaurants, ["_restaurant_id"], "left", salt_buckets=0)

    def menu_entry(item: Column) -> Column:
        """The item's first entry on the menu; null if the menu lacks it."""
        return F.get("_menu", (F.array_position("_menu_ids", item["id"]) - 1).cast("int"))

    def product(item: Column, entry: Column) -> Column:
        return F.struct(item["id"].alias("id"), item["price"].alias("price"), item["quantity"].alias("quantity"),
                        entry["name"].alias("name"), entry["category"].alias("category"))

    with_rest = with_rest.withColumn("_entries", F.transform("items", menu_entry))  # each menu is searched once per item
    missing_item = F.exists("_entries", lambda entry: entry.isNull())
    reason = (F.when(F.col("_user_id").isNull() | F.col("_user_found").isNull(), F.lit("unknown_user"))
              .when(F.col("_restaurant_id").isNull() | F.col("_restaurant_found").isNull(), F.lit("unknown_restaurant"))
              .when(missing_item, F.lit("unknown_item")))
    payload = F.struct(
        F.col("object_id").alias("id"), "date", "cost", "payment", "status",
        F.struct(F.col("_restaurant_id").alias("id"), F.col("_restaurant_name").alias("name")).alias("restaurant"),
        F.struct(F.col("_user_id").alias("id"), F.col("_user_name").alias("name"),
                 F.col("_user_login").alias("login")).alias("user"),
        F.coalesce(F.zip_with("items", "_entries", product), F.array()).alias("products"),
    )
    return with_rest.select("partition", "offset", "timestamp", "object_id", "object_type",
                         payload.alias("payload"), reason.alias("reason"))


def orders_stage(enriched_all: DataFrame) -> DataFrame:
    """The enriched messages that are published (no reject reason)."""
    return enriched_all.where(F.col("reason").isNull()).drop("reason")


def enrichment_rejects(enriched_all: DataFrame) -> DataFrame:
    return enriched_all.where(F.col("reason").isNotNull()).select("partition", "offset", "object_id", "reason")


def enriched_topic_messages(stage: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Published form: key = order id as text; value = JSON with nulls written out.

    ``keep`` names extra columns to carry beside the message (for example
    the source position, which a folder topic stores with each message).
    """
    opts = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}
    value = F.to_json(F.struct("object_id", "object_type", "payload"), opts)
    return stage.select(F.col("object_id").cast("string").alias("key"), value.alias("value"), *(keep or []))


def parse_enriched_topic(messages: DataFrame) -> DataFrame:
    """Read published enriched messages back into rows (``value`` JSON to columns)."""
    schema = f"object_id bigint, object_type string, payload {ENRICHED_PAYLOAD}"
    doc = F.from_json(F.col("value"), schema, {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"})
    return with_document(messages, "_doc", doc).select("partition", "offset", "timestamp", "_doc.object_id", "_doc.object_type", "_doc.payload")


# ---------------------------------------------------------------- jobs over a data folder

def load_order_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "order_messages"), read_table(spark, tables_dir, "cache_entries")


def compute_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode and enrich all order messages; rows carry ``reason`` (null = published)."""
    messages, entries = load_order_inputs(spark, tables_dir)
    return enrich(decode_order_messages(messages), OrderDimensions(entries))


def build_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging output as a table of this run, since vault and mart jobs read it several times."""
    path = fresh_area(spark, "orders-stage")
    compute_stage(spark, tables_dir).write.parquet(path)
    return spark.read.parquet(path)


def order_message_decode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_order_messages(read_table(spark, tables_dir, "order_messages"))


def orders_stage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders_stage(build_stage(spark, tables_dir))


def order_malformed_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return malformed_order_messages(read_table(spark, tables_dir, "order_messages"))


def order_events_landing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_events_landing(decode_order_messages(read_table(spark, tables_dir, "order_messages")))


def stale_order_landings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stale_order_landings(decode_order_messages(read_table(spark, tables_dir, "order_messages")))


def order_enrichment_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrichment_rejects(build_stage(spark, tables_dir))


def enriched_topic_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enriched_topic_messages(orders_stage(build_stage(spark, tables_dir)))


def user_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_profiles(read_table(spark, tables_dir, "cache_entries"))


def restaurant_menus_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return restaurant_menus(read_table(spark, tables_dir, "cache_entries"))


def menu_conflicts(menus: DataFrame) -> DataFrame:
    """Item ids listed more than once on one menu; orders take the first entry.

    Reports how many entries share the id, how many names and categories
    they carry, and the first entry's name and category.
    """
    rows = menus.where(F.col("item_id").isNotNull())
    out = rows.groupBy("restaurant_id", "item_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("name").alias("distinct_names"),
        F.count_distinct("category").alias("distinct_categories"),
        F.min_by(F.struct("name", "category"), "position").alias("first"),
    )
    return out.where(F.col("entries") > 1).select(
        "restaurant_id", "item_id", "entries", "distinct_names", "distinct_categories",
        F.col("first.name").alias("first_name"), F.col("first.category").alias("first_category"))


def restaurant_menu_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return menu_conflicts(restaurant_menus(read_table(spark, tables_dir, "cache_entries")))
