"""The three order stages as chained streams.

1. **Staging** reads the raw order topic, quarantines undecodable
   messages, lands the latest message per order, enriches the rest from
   the key-value store (read once, cached) and publishes them to the
   enriched topic; messages that cannot be enriched go to rejects.
2. **Vault** reads the enriched topic, reduces each micro-batch into the
   fourteen vault tables and publishes keyed messages.
3. **Marts** reads the keyed topic and adds per-batch counter deltas.

Each stage has its own checkpoint. Every output of a micro-batch is a
folder ``<table>/batch_id=<n>`` written once, so a retried batch neither
duplicates rows downstream nor adds to the counters twice; current tables
are folds over their folders with the same reduction the batch form uses.
``ChainTables.compact`` folds the folders of all tables into one row per key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.json import utf8
from quayside.operators.latest import arrival_order, latest_by_key
from quayside.plans import marts, orders, vault
from quayside.session import fresh_area
from quayside.sinks.compaction import compact, stored_rows
from quayside.sinks.files import path_exists, run_batch_id, run_concurrently, write_batch_once
from quayside.sinks.topic import publish
from quayside.sources.broker import read_topic_stream, with_source_position
from quayside.sources.tables import read_table, table_path

TOPIC_SCHEMA = "key string, value string, partition int, offset bigint, timestamp timestamp_ntz, batch_id long"
_LANDING_VALUES = ["object_type", "sent_dttm", "payload_json", "_seq"]


def latest_landing(rows: DataFrame) -> DataFrame:
    return latest_by_key(rows, ["object_id"], _LANDING_VALUES, F.col("_seq"))


@dataclass
class OrderChain:
    """Folders of one deployment of the chain.

    With ``messages_per_file``, topic folders hold files of at most so many
    messages, so a stage that takes one file per trigger works in batches of
    that size, also after a restart.
    """

    root: str
    messages_per_file: int | None = None

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def enriched_topic(self) -> str:
        return self.path("topics/enriched_orders")

    @property
    def keyed_topic(self) -> str:
        return self.path("topics/keyed_orders")

    def checkpoint(self, stage: str) -> str:
        return self.path(f"checkpoints/{stage}")


def _mkdirs(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def _start(df: DataFrame, fn, checkpoint: str, available_now: bool, processing_time: str | None):
    writer = df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_staging(spark: SparkSession, raw: DataFrame, entries: DataFrame, chain: OrderChain,
                  available_now: bool = True, processing_time: str | None = None,
                  topic_kafka: Mapping[str, str] | None = None):
    dims = orders.OrderDimensions(entries).cache()
    _mkdirs(spark, chain.enriched_topic)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch_id = run_batch_id(batch, batch_id)
        parsed = orders.parse_order_messages(batch).persist()
        decoded = orders.well_formed_orders(parsed)
        enriched_all = orders.enrich(decoded, dims).persist()
        try:
            landed = decoded.withColumn("_seq", arrival_order(*orders.SEQUENCE))
            stage = orders.orders_stage(enriched_all)
            run_concurrently([
                lambda: write_batch_once(orders.malformed_orders(parsed), chain.path("order_malformed"),
                                         batch_id),
                lambda: write_batch_once(latest_landing(landed), chain.path("order_events"), batch_id, rebalance=False),
                lambda: write_batch_once(orders.enrichment_rejects(enriched_all), chain.path("order_rejects"),
                                         batch_id),
                lambda: publish(orders.enriched_topic_messages(stage, keep=list(orders.SEQUENCE)), batch_id,
                                chain.enriched_topic, topic_kafka, chain.messages_per_file),
            ])
        finally:
            for df in (enriched_all, parsed):
                df.unpersist()

    query = _start(raw, on_batch, chain.checkpoint("staging"), available_now, processing_time)
    # The cached documents belong to this query; release_static frees them once it ends.
    query.static_side = dims
    return query


def release_static(query) -> None:
    """Free the documents a stopped or finished staging stream kept cached."""
    dims = getattr(query, "static_side", None)
    if dims is not None:
        for df in (dims.users, dims.restaurants):
            df.unpersist()


def _topic(spark: SparkSession, folder: str, messages: DataFrame | None, max_files: int | None) -> DataFrame:
    """Messages of a topic with text keys and values and the positions of the raw messages behind them."""
    if messages is None:
        reader = spark.readStream.schema(TOPIC_SCHEMA)
        messages = (reader.option("maxFilesPerTrigger", str(max_files)) if max_files else reader).parquet(folder)
    return with_source_position(messages).select(
        utf8(F.col("key")).alias("key"), utf8(F.col("value")).alias("value"), "partition", "offset", "timestamp")


def start_vault(spark: SparkSession, chain: OrderChain, available_now: bool = True,
                processing_time: str | None = None, max_files_per_trigger: int | None = None,
                topic_kafka: Mapping[str, str] | None = None, messages: DataFrame | None = None):
    """Load enriched messages into the vault and publish them with hub keys.

    ``messages`` is the enriched topic as a stream with the broker's columns,
    such as Kafka's; without it, the chain's folder topic is read.
    """
    enriched = _topic(spark, chain.enriched_topic, messages, max_files_per_trigger)
    _mkdirs(spark, chain.keyed_topic)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch_id = run_batch_id(batch, batch_id)
        stage = orders.parse_enriched_topic(batch).persist()
        try:
            keyed = vault.keyed_orders(stage, keep=["timestamp"])
            rows = vault.keyed_topic_messages(keyed, keep=list(orders.SEQUENCE))
            run_concurrently([
                lambda: vault.load_vault(stage, chain.path("vault"), batch_id),
                lambda: publish(rows, batch_id, chain.keyed_topic, topic_kafka, chain.messages_per_file),
            ])
        finally:
            stage.unpersist()

    return _start(enriched, on_batch, chain.checkpoint("vault"), available_now, processing_time)


def start_marts(spark: SparkSession, chain: OrderChain, available_now: bool = True,
                processing_time: str | None = None, max_files_per_trigger: int | None = None,
                messages: DataFrame | None = None):
    """Add each micro-batch's counts to the marts; ``messages`` as in :func:`start_vault`."""
    keyed_stream = _topic(spark, chain.keyed_topic, messages, max_files_per_trigger)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch_id = run_batch_id(batch, batch_id)
        lines = marts.counter_lines(vault.parse_keyed_topic(batch)).persist()
        try:
            run_concurrently([
                lambda: write_batch_once(marts.product_deltas(lines), chain.path("marts/user_product_counters"),
                                         batch_id, rebalance=False),
                lambda: write_batch_once(marts.category_deltas(lines), chain.path("marts/user_category_counters"),
                                         batch_id, rebalance=False),
            ])
        finally:
            lines.unpersist()

    return _start(keyed_stream, on_batch, chain.checkpoint("marts"), available_now, processing_time)


def run_chain(spark: SparkSession, raw: DataFrame, entries: DataFrame, chain: OrderChain,
              max_files_per_trigger: int | None = None) -> None:
    """Drain the three stages in order (each to the end of its input)."""
    staging = start_staging(spark, raw, entries, chain)
    try:
        staging.awaitTermination()
    finally:
        release_static(staging)
    start_vault(spark, chain, max_files_per_trigger=max_files_per_trigger).awaitTermination()
    start_marts(spark, chain, max_files_per_trigger=max_files_per_trigger).awaitTermination()


def replay(spark: SparkSession, enriched: DataFrame, chain: OrderChain, max_files_per_trigger: int | None = None) -> None:
    """Rebuild the vault, and from the topic that it publishes the marts, from a retained enriched topic.

    ``enriched`` is a stream of broker rows, such as Kafka's or those of a folder.
    """
    start_vault(spark, chain, messages=enriched).awaitTermination()
    start_marts(spark, chain, max_files_per_trigger=max_files_per_trigger).awaitTermination()


class ChainTables:
    """Current tables of a chain, folded from its batch folders."""

    def __init__(self, spark: SparkSession, chain: OrderChain):
        self.spark = spark
        self.chain = chain
        self.vault = vault.StoredVault(spark, chain.path("vault"))

    def landing(self) -> DataFrame:
        latest = latest_landing(stored_rows(self.spark, self.chain.path("order_events")))
        return latest.select("object_id", "object_type", "sent_dttm", F.col("payload_json").alias("payload"))

    def product_counters(self) -> DataFrame:
        deltas = stored_rows(self.spark, self.chain.path("marts/user_product_counters"))
        return marts.product_counter_mart(deltas, self.vault.table("h_user"), self.vault.table("h_product"))

    def category_counters(self) -> DataFrame:
        deltas = stored_rows(self.spark, self.chain.path("marts/user_category_counters"))
        return marts.category_counter_mart(deltas, self.vault.table("h_user"))

    def customers(self) -> DataFrame:
        """Per user: the orders linked to them, and how many products and categories they ordered in which quantity."""
        out = self.vault.table("h_user").select(F.col("user_id").alias("user_business_id"))
        orders_of = self.vault.table("l_order_user").groupBy(F.col("user_id").alias("user_business_id")).agg(F.count(F.lit(1)).alias("orders"))
        parts = [orders_of]
        for counters, rows, quantity in ((self.product_counters(), "products", "product_quantity"),
                                         (self.category_counters(), "categories", "category_quantity")):
            parts.append(counters.groupBy("user_business_id").agg(F.count(F.lit(1)).alias(rows), F.sum("order_cnt").alias(quantity)))
        for part in parts:
            out = out.join(part, "user_business_id", "left")
        return out.na.fill(0).select("user_business_id", "orders", "products", "categories", "product_quantity", "category_quantity")

    def reductions(self) -> dict[str, tuple[str, Callable[[DataFrame], DataFrame]]]:
        """Folder and reduction to one row per key of every table that loads add to."""
        return {"order_events": (self.chain.path("order_events"), latest_landing),
                **{name: (self.vault.path(name), spec.reduce) for name, spec in vault.VAULT_TABLES.items()},
                "user_product_counters": (self.chain.path("marts/user_product_counters"), marts.reduce_product_counters),
                "user_category_counters": (self.chain.path("marts/user_category_counters"), marts.reduce_category_counters)}

    def compact(self) -> None:
        """Bring every table to one stored row per key; call it between loads or while they run."""
        run_concurrently([lambda table=table: compact(self.spark, *table) for table in self.reductions().values()])

    def stored_sizes(self) -> DataFrame:
        """Rows stored per table, and the sum of ``order_cnt`` in the counters: ``table_name, row_count, order_cnt_total``."""
        parts = []
        for name, (path, _) in self.reductions().items():
            total = F.coalesce(F.sum("order_cnt"), F.lit(0)) if name.endswith("_counters") else F.lit(None)
            parts.append(stored_rows(self.spark, path).agg(F.count(F.lit(1)).alias("row_count"), total.cast("long").alias("order_cnt_total"))
                         .select(F.lit(name).alias("table_name"), "row_count", "order_cnt_total"))
        return reduce(DataFrame.unionByName, parts)


def orders_vault_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the staging and vault stages as streams; return the keyed messages they published."""
    chain = OrderChain(fresh_area(spark, "orders"))
    raw = read_topic_stream(spark, table_path(tables_dir, "order_messages"))
    staging = start_staging(spark, raw, read_table(spark, tables_dir, "cache_entries"), chain)
    try:
        staging.awaitTermination()
    finally:
        release_static(staging)
    start_vault(spark, chain).awaitTermination()
    keyed = vault.parse_keyed_topic(spark.read.schema(TOPIC_SCHEMA).parquet(chain.keyed_topic))
    return keyed.select("partition", "offset", "object_id", "object_type", "payload")


def orders_marts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all three stages as streams; return the product counter mart."""
    chain = OrderChain(fresh_area(spark, "orders"))
    raw = read_topic_stream(spark, table_path(tables_dir, "order_messages"))
    run_chain(spark, raw, read_table(spark, tables_dir, "cache_entries"), chain)
    return ChainTables(spark, chain).product_counters()


def orders_end_to_end_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the chained streams over the whole order topic; return the category counters."""
    chain = OrderChain(fresh_area(spark, "orders"))
    raw = read_topic_stream(spark, table_path(tables_dir, "order_messages"))
    run_chain(spark, raw, read_table(spark, tables_dir, "cache_entries"), chain)
    tables = ChainTables(spark, chain)
    if not path_exists(spark, chain.path("marts/user_category_counters")):
        raise RuntimeError("the chain produced no counter batches")
    return tables.category_counters()
