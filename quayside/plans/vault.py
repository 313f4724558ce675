"""Data Vault load of enriched orders: five hubs, four links, five satellites.

Every table is declared once as a :class:`VaultTable`: which grain it reads
(one row per message or per product line), its business key, the
attributes it keeps, and how surrogate keys are formed. Loading is the
same for all of them: reduce the rows to one per business key, the
latest arrival winning (``max_by`` over the arrival sequence), then
derive the deterministic surrogate keys.

The reduction is associative, so a stream can reduce each micro-batch on
its own and the current table is the same reduction over the batches; a
replayed batch changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.json import with_document
from quayside.functions.keys import surrogate_key
from quayside.operators.joins import lookup_join
from quayside.plans import orders
from quayside.session import fresh_area
from quayside.sinks.compaction import stored_rows
from quayside.sinks.files import run_concurrently, write_batch_once

SEQ = "_seq"


def message_rows(stage: DataFrame) -> DataFrame:
    """One row per enriched message with the columns the vault reads."""
    p = F.col("payload")
    return stage.select(
        F.struct(*[F.col(c) for c in orders.SEQUENCE], F.lit(0).alias("pos")).alias(SEQ),
        F.col("object_id").alias("order_id"),
        p.getField("date").alias("order_dt"), p.getField("cost").alias("cost"),
        p.getField("payment").alias("payment"), p.getField("status").alias("status"),
        p.getField("user").getField("id").alias("user_id"),
        p.getField("user").getField("name").alias("username"),
        p.getField("user").getField("login").alias("userlogin"),
        p.getField("restaurant").getField("id").alias("restaurant_id"),
        p.getField("restaurant").getField("name").alias("restaurant_name"),
    )


def line_rows(stage: DataFrame) -> DataFrame:
    """One row per product element. A line's sequence ranks earlier positions later,
    so that within one message the first occurrence of a product wins."""
    p = F.col("payload")
    lines = stage.select(*orders.SEQUENCE, "object_id", p.getField("restaurant").getField("id").alias("restaurant_id"),
                         F.posexplode(p.getField("products")).alias("pos", "item"))
    return lines.select(
        F.struct(*[F.col(c) for c in orders.SEQUENCE], (-F.col("pos")).alias("pos")).alias(SEQ),
        F.col("object_id").alias("order_id"), "restaurant_id",
        F.col("item.id").alias("product_id"), F.col("item.name").alias("product_name"),
        F.col("item.category").alias("category_name"),
    )


@dataclass(frozen=True)
class VaultTable:
    name: str
    grain: str                       # "message" or "line"
    business_keys: tuple[str, ...]   # columns of the grain rows
    attributes: tuple[str, ...] = ()
    # (output column, entity, business key columns) for each surrogate key
    keys: tuple[tuple[str, str, tuple[str, ...]], ...] = field(default_factory=tuple)
    renames: tuple[tuple[str, str], ...] = ()

    def rows(self, messages: DataFrame, lines: DataFrame) -> DataFrame:
        src = messages if self.grain == "message" else lines
        cols = [*self.business_keys, *self.attributes, SEQ]
        not_null = F.lit(True)
        for k in self.business_keys:
            not_null = not_null & F.col(k).isNotNull()
        return src.select(*cols).where(not_null)

    def reduce(self, rows: DataFrame) -> DataFrame:
        """One row per business key; the latest arrival's attributes win, nulls included."""
        latest = F.max_by(F.struct(*[F.col(a) for a in self.attributes], F.col(SEQ).alias(SEQ)), F.col(SEQ))
        out = rows.groupBy(*self.business_keys).agg(latest.alias("_latest"))
        return out.select(*self.business_keys, *[F.col(f"_latest.{c}").alias(c) for c in [*self.attributes, SEQ]])

    def finish(self, reduced: DataFrame) -> DataFrame:
        """Add surrogate keys and ``load_dt`` (arrival time of the latest message seen)."""
        key_cols: list[Column] = []
        for out_col, entity, parts in self.keys:
            key_cols.append(_key_expr(entity, parts).alias(out_col))
        out = reduced.select(*self.business_keys, *key_cols, *self.attributes,
                             F.col(f"{SEQ}.timestamp").alias("load_dt"))
        for old, new in self.renames:
            out = out.withColumnRenamed(old, new)
        return out


# Hub keys by entity: the entity name and its business key column.
HUB_OF = {
    "h_user_pk": ("user", ("user_id",)),
    "h_product_pk": ("product", ("product_id",)),
    "h_category_pk": ("category", ("category_name",)),
    "h_restaurant_pk": ("restaurant", ("restaurant_id",)),
    "h_order_pk": ("order", ("order_id",)),
}


def _key_expr(entity: str, parts: tuple[str, ...]) -> Column:
    """A hub key from a business key, or a link/satellite key from hub keys."""
    cols = []
    for part in parts:
        if part in HUB_OF:
            hub_entity, hub_parts = HUB_OF[part]
            cols.append(surrogate_key(hub_entity, *[F.col(c) for c in hub_parts]))
        else:
            cols.append(F.col(part))
    return surrogate_key(entity, *cols)


def _hub_key(out_col: str) -> tuple[str, str, tuple[str, ...]]:
    entity, parts = HUB_OF[out_col]
    return out_col, entity, parts


VAULT_TABLES: dict[str, VaultTable] = {t.name: t for t in [
    VaultTable("h_user", "message", ("user_id",), keys=(_hub_key("h_user_pk"),)),
    VaultTable("h_product", "line", ("product_id",), keys=(_hub_key("h_product_pk"),)),
    VaultTable("h_category", "line", ("category_name",), keys=(_hub_key("h_category_pk"),)),
    VaultTable("h_restaurant", "message", ("restaurant_id",), keys=(_hub_key("h_restaurant_pk"),)),
    VaultTable("h_order", "message", ("order_id",), ("order_dt",), keys=(_hub_key("h_order_pk"),)),
    VaultTable("l_order_product", "line", ("order_id", "product_id"),
               keys=(("hk_order_product_pk", "order_product", ("h_order_pk", "h_product_pk")),
                     ("h_order_pk", "order", ("order_id",)), ("h_product_pk", "product", ("product_id",)))),
    VaultTable("l_product_restaurant", "line", ("product_id", "restaurant_id"),
               keys=(("hk_product_restaurant_pk", "product_restaurant", ("h_restaurant_pk", "h_product_pk")),
                     ("h_product_pk", "product", ("product_id",)),
                     ("h_restaurant_pk", "restaurant", ("restaurant_id",)))),
    VaultTable("l_product_category", "line", ("product_id", "category_name"),
               keys=(("hk_product_category_pk", "product_category", ("h_category_pk", "h_product_pk")),
                     ("h_product_pk", "product", ("product_id",)),
                     ("h_category_pk", "category", ("category_name",)))),
    VaultTable("l_order_user", "message", ("order_id", "user_id"),
               keys=(("hk_order_user_pk", "order_user", ("h_order_pk", "h_user_pk")),
                     ("h_order_pk", "order", ("order_id",)), ("h_user_pk", "user", ("user_id",)))),
    VaultTable("s_user_names", "message", ("user_id",), ("username", "userlogin"),
               keys=(_hub_key("h_user_pk"), ("hk_user_names_pk", "user_names", ("h_user_pk",)))),
    VaultTable("s_product_names", "line", ("product_id",), ("product_name",),
               keys=(_hub_key("h_product_pk"), ("hk_product_names_pk", "product_names", ("h_product_pk",))),
               renames=(("product_name", "name"),)),
    VaultTable("s_restaurant_names", "message", ("restaurant_id",), ("restaurant_name",),
               keys=(_hub_key("h_restaurant_pk"), ("hk_restaurant_names_pk", "restaurant_names", ("h_restaurant_pk",))),
               renames=(("restaurant_name", "name"),)),
    VaultTable("s_order_cost", "message", ("order_id",), ("cost", "payment"),
               keys=(_hub_key("h_order_pk"), ("hk_order_cost_pk", "order_cost", ("h_order_pk",)))),
    VaultTable("s_order_status", "message", ("order_id",), ("status",),
               keys=(_hub_key("h_order_pk"), ("hk_order_status_pk", "order_status", ("h_order_pk",)))),
]}

# The latest line of each product as some restaurant offers it in some category.
OFFERS = VaultTable("_offers", "line", ("product_id", "restaurant_id", "category_name"), ("product_name",))

HUBS = ("h_user", "h_product", "h_category", "h_restaurant", "h_order")

# Hub key columns of link and satellite tables, and the hub holding each.
HUB_REFERENCES = {
    "l_order_product": {"h_order_pk": "h_order", "h_product_pk": "h_product"},
    "l_product_restaurant": {"h_product_pk": "h_product", "h_restaurant_pk": "h_restaurant"},
    "l_product_category": {"h_product_pk": "h_product", "h_category_pk": "h_category"},
    "l_order_user": {"h_order_pk": "h_order", "h_user_pk": "h_user"},
    "s_user_names": {"h_user_pk": "h_user"},
    "s_product_names": {"h_product_pk": "h_product"},
    "s_restaurant_names": {"h_restaurant_pk": "h_restaurant"},
    "s_order_cost": {"h_order_pk": "h_order"},
    "s_order_status": {"h_order_pk": "h_order"},
}


def reduction_groups() -> dict[tuple[str, tuple[str, ...]], list[VaultTable]]:
    """Tables that read the same grain with the same business key.

    Their reductions pick the same latest row per key, so one shuffle
    serves them all (for example ``h_order``, ``s_order_cost`` and
    ``s_order_status``): nine reductions instead of fourteen.
    """
    groups: dict[tuple[str, tuple[str, ...]], list[VaultTable]] = {}
    for spec in VAULT_TABLES.values():
        groups.setdefault((spec.grain, spec.business_keys), []).append(spec)
    return groups


def write_reduced(messages: DataFrame, lines: DataFrame, root: str, batch_id: int) -> None:
    """Write all fourteen tables' reduced rows as batch ``batch_id``, one shuffle per group.

    Groups run as concurrent jobs; inside a group the shared reduction is
    cached for its tables' writes and released after them. Product lines are
    reduced to the offers first, which are far fewer: tables whose keys an offer
    has are reductions of them.
    """
    offers = OFFERS.reduce(lines).persist()

    def write_group(keys: tuple[str, str | tuple[str, ...]], specs: list[VaultTable]) -> None:
        grain, business_keys = keys
        attributes = tuple(dict.fromkeys(a for spec in specs for a in spec.attributes))
        combined = VaultTable("_group", grain, business_keys, attributes)
        reduced = combined.reduce(combined.rows(messages, offers if set(business_keys) <= set(OFFERS.business_keys) else lines))
        shared = len(specs) > 1
        if shared:
            reduced = reduced.persist()
        try:
            for spec in specs:
                rows = reduced.select(*spec.business_keys, *spec.attributes, SEQ)
                write_batch_once(rows, f"{root}/{spec.name}", batch_id, rebalance=False)
        finally:
            if shared:
                reduced.unpersist()

    try:
        run_concurrently([lambda k=k, g=g: write_group(k, g) for k, g in reduction_groups().items()])
    finally:
        offers.unpersist()


class Vault:
    """The fourteen tables over a set of enriched messages (batch form)."""

    def __init__(self, stage: DataFrame):
        self.messages = message_rows(stage)
        self.lines = line_rows(stage)

    def table(self, name: str) -> DataFrame:
        spec = VAULT_TABLES[name]
        return spec.finish(spec.reduce(spec.rows(self.messages, self.lines)))


class StoredVault:
    """The fourteen tables kept as reduced batch folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> DataFrame:
        spec = VAULT_TABLES[name]
        return spec.finish(spec.reduce(stored_rows(self.spark, self.path(name))))


def keyed_orders(stage: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Each enriched message with hub keys in place of business ids, items in order.

    Keys are computed from the business ids (no hub lookup, no shuffle);
    they equal the keys stored in the hubs.
    """
    p = F.col("payload")

    def product(item: Column) -> Column:
        return F.struct(
            surrogate_key("category", item.getField("category")).alias("category_id"),
            item.getField("category").alias("category_name"),
            surrogate_key("product", item.getField("id")).alias("product_id"),
            item.getField("name").alias("product_name"),
            item.getField("quantity").alias("quantity"),
        )

    payload = F.struct(
        surrogate_key("order", F.col("object_id")).alias("order_id"),
        surrogate_key("user", p.getField("user").getField("id")).alias("user_id"),
        F.transform(p.getField("products"), product).alias("products"),
    )
    return stage.select("partition", "offset", *(keep or []), "object_id", "object_type", payload.alias("payload"))


def keyed_topic_messages(keyed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Keyed messages as JSON (nulls written out), keyed by the order id."""
    value = F.to_json(F.struct("object_id", "object_type", "payload"), {"ignoreNullFields": "false"})
    return keyed.select(F.col("object_id").cast("string").alias("key"), value.alias("value"), *(keep or []))


KEYED_PAYLOAD = ("struct<order_id: string, user_id: string, products: array<struct<category_id: string, "
                 "category_name: string, product_id: string, product_name: string, quantity: bigint>>>")


def parse_keyed_topic(messages: DataFrame) -> DataFrame:
    doc = F.from_json(F.col("value"), f"object_id bigint, object_type string, payload {KEYED_PAYLOAD}")
    return with_document(messages, "_doc", doc).select("partition", "offset", "timestamp", "_doc.object_id", "_doc.object_type", "_doc.payload")


def order_line_hub_keys(stage: DataFrame, hubs: dict[str, DataFrame]) -> DataFrame:
    """Look up each order line's five business keys in the hubs; absent keys give null.

    Spark broadcasts the hubs that are small and joins the others, such as the
    order hub, by a shuffle on their key.
    """
    p = F.col("payload")
    lines = stage.select("partition", "offset", "object_id",
                         p.getField("user").getField("id").alias("user_id"),
                         p.getField("restaurant").getField("id").alias("restaurant_id"),
                         F.posexplode(p.getField("products")).alias("position", "item"))
    lines = lines.select("partition", "offset", F.col("position").cast("int").alias("position"),
                         F.col("object_id").alias("order_id"), "user_id", "restaurant_id",
                         F.col("item.id").alias("product_id"), F.col("item.category").alias("category_name"))
    out = lookup_join(lines, hubs["h_order"].select("order_id", "h_order_pk"), ["order_id"], "left", salt_buckets=0)
    for hub, key in (("h_user", "user_id"), ("h_restaurant", "restaurant_id"), ("h_product", "product_id"),
                     ("h_category", "category_name")):
        pk = hub + "_pk"
        out = lookup_join(out, hubs[hub].select(key, pk), [key], "left", salt_buckets=0)
    return out.select("partition", "offset", "position", "h_order_pk", "h_user_pk", "h_restaurant_pk",
                      "h_product_pk", "h_category_pk")


def orphan_links(tables: dict[str, DataFrame]) -> DataFrame:
    """Link and satellite rows whose hub key has no row in its hub."""
    parts = []
    for table, refs in HUB_REFERENCES.items():
        for key_col, hub in refs.items():
            keys = tables[hub].select(F.col(key_col).alias("_k"))
            rows = tables[table].select(F.col(key_col).alias("_k"))
            missing = rows.join(keys, "_k", "left_anti")
            parts.append(missing.select(F.lit(table).alias("vault_table"), F.lit(key_col).alias("key_column"),
                                        F.col("_k").alias("key_value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- jobs over a data folder

def load_vault(stage: DataFrame, root: str, batch_id: int) -> StoredVault:
    """Upsert one load of enriched messages into the stored vault under ``root``.

    Each table receives the load's rows reduced to one per key, as batch
    folder ``batch_id``; the current tables fold all loads.
    """
    v = Vault(stage)
    write_reduced(v.messages, v.lines, root, batch_id)
    return StoredVault(stage.sparkSession, root)


def _load_one_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    stage = orders.orders_stage(orders.build_stage(spark, tables_dir))
    spec = VAULT_TABLES[name]
    v = Vault(stage)
    root = fresh_area(spark, "vault")
    write_batch_once(spec.reduce(spec.rows(v.messages, v.lines)), f"{root}/{name}", 0)
    return StoredVault(spark, root).table(name)


def _vault_table_query(name: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return _load_one_table(spark, tables_dir, name)
    job.__name__ = f"{name}_job"
    job.__doc__ = f"Upsert all enriched order messages into the {name} table and read it back."
    return job


h_user_job = _vault_table_query("h_user")
h_product_job = _vault_table_query("h_product")
h_category_job = _vault_table_query("h_category")
h_restaurant_job = _vault_table_query("h_restaurant")
h_order_job = _vault_table_query("h_order")
l_order_product_job = _vault_table_query("l_order_product")
l_product_restaurant_job = _vault_table_query("l_product_restaurant")
l_product_category_job = _vault_table_query("l_product_category")
l_order_user_job = _vault_table_query("l_order_user")
s_user_names_job = _vault_table_query("s_user_names")
s_product_names_job = _vault_table_query("s_product_names")
s_restaurant_names_job = _vault_table_query("s_restaurant_names")
s_order_cost_job = _vault_table_query("s_order_cost")
s_order_status_job = _vault_table_query("s_order_status")


def order_lines(stage: DataFrame) -> DataFrame:
    """One row per product element of every enriched message, in list order."""
    lines = stage.select("partition", "offset", "object_id", F.posexplode("payload.products").alias("position", "p"))
    return lines.select("partition", "offset", "object_id", F.col("position").cast("int").alias("position"),
                        F.col("p.id").alias("product_id"), F.col("p.name").alias("name"),
                        F.col("p.category").alias("category"), F.col("p.price").alias("price"),
                        F.col("p.quantity").alias("quantity"))


def order_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_lines(orders.orders_stage(orders.build_stage(spark, tables_dir)))


def _written_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.orders_stage(orders.build_stage(spark, tables_dir))


def order_line_hub_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    stage = _written_stage(spark, tables_dir)
    vault = Vault(stage)
    return order_line_hub_keys(stage, {h: vault.table(h) for h in HUBS})


def vault_orphan_links_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all fourteen tables, then check every link and satellite key against its hub."""
    stored = load_vault(_written_stage(spark, tables_dir), fresh_area(spark, "vault"), 0)
    return orphan_links({name: stored.table(name) for name in VAULT_TABLES})
