"""Per-user product and category counter marts over keyed order messages.

``order_cnt`` adds up quantities, not orders: every enriched message
counts, status is ignored, and a product listed twice in a message adds
twice. Counters are reduced per batch (sum, and the latest name by arrival)
and the batches fold with the same reduction, so a stream's result equals
the batch result and a replayed batch folder adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.joins import lookup_join
from quayside.plans import orders, vault
from quayside.session import fresh_area
from quayside.sinks.files import write_batch_once

SEQ = vault.SEQ


def counter_lines(keyed: DataFrame) -> DataFrame:
    """One row per product element of keyed messages (hub keys), with arrival sequence."""
    lines = keyed.select(*orders.SEQUENCE, F.col("payload.user_id").alias("user_id"),
                         F.posexplode("payload.products").alias("pos", "p"))
    return lines.select(
        F.struct(*[F.col(c) for c in orders.SEQUENCE], (-F.col("pos")).alias("pos")).alias(SEQ),
        "user_id", F.col("p.product_id").alias("product_id"), F.col("p.product_name").alias("product_name"),
        F.col("p.category_id").alias("category_id"), F.col("p.category_name").alias("category_name"),
        F.col("p.quantity").alias("quantity"),
    )


def reduce_product_counters(rows: DataFrame) -> DataFrame:
    """Sum ``order_cnt`` per (user, product); the latest arrival's name wins.

    Applied to lines it makes a batch's deltas; applied to stored deltas it
    folds them into the current mart.
    """
    return rows.groupBy("user_id", "product_id").agg(
        F.sum("order_cnt").alias("order_cnt"),
        F.max_by("product_name", SEQ).alias("product_name"),
        F.max(SEQ).alias(SEQ),
    )


def reduce_category_counters(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id", "category_id").agg(
        F.sum("order_cnt").alias("order_cnt"),
        F.max_by("category_name", SEQ).alias("category_name"),
        F.max(SEQ).alias(SEQ),
    )


def product_deltas(lines: DataFrame) -> DataFrame:
    return reduce_product_counters(lines.select(SEQ, "user_id", "product_id", "product_name",
                                                F.col("quantity").alias("order_cnt")))


def category_deltas(lines: DataFrame) -> DataFrame:
    return reduce_category_counters(lines.select(SEQ, "user_id", "category_id", "category_name",
                                                 F.col("quantity").alias("order_cnt")))


def with_business_ids(counters: DataFrame, h_user: DataFrame, other_hub: DataFrame | None,
                      other_key: str | None = None, other_business: str | None = None) -> DataFrame:
    """Attach business ids by joining the counters' hub keys to the hubs."""
    users = h_user.select(F.col("h_user_pk").alias("user_id"), F.col("user_id").alias("user_business_id"))
    out = lookup_join(counters, users, ["user_id"], "left", salt_buckets=0)
    if other_hub is not None:
        other = other_hub.select(F.col(other_key + "_pk").alias("product_id"),
                                 F.col(other_business).alias("product_business_id"))
        out = lookup_join(out, other, ["product_id"], "left", salt_buckets=0)
    return out


def product_counter_mart(deltas: DataFrame, h_user: DataFrame, h_product: DataFrame) -> DataFrame:
    counters = reduce_product_counters(deltas)
    out = with_business_ids(counters, h_user, h_product, "h_product", "product_id")
    return out.select("user_id", "product_id", "user_business_id", "product_business_id", "product_name",
                      F.col("order_cnt").cast("bigint").alias("order_cnt"))


def category_counter_mart(deltas: DataFrame, h_user: DataFrame) -> DataFrame:
    counters = reduce_category_counters(deltas)
    out = with_business_ids(counters, h_user, None)
    return out.select("user_id", "category_id", "user_business_id", "category_name",
                      F.col("order_cnt").cast("bigint").alias("order_cnt"))


# ---------------------------------------------------------------- counters resolved through the vault

def product_counters_from_vault(lines: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Requests (order id, product name, quantity) matched through the vault.

    Each request reaches every (user linked to the order, product linked
    to the order whose current name equals the request's name). Requests
    are summed per (order, name) first, so the joins grow with distinct
    requests rather than with repeated lines.
    """
    requests = lines.groupBy(F.col("object_id").alias("order_id"), F.col("name").alias("req_name")) \
        .agg(F.sum("quantity").alias("quantity"))
    names = tables["s_product_names"].select("product_id", F.col("name").alias("product_name"))
    order_products = tables["l_order_product"].select("order_id", "product_id", "h_product_pk") \
        .join(names, "product_id")
    matched = requests.join(order_products, (requests.order_id == order_products.order_id)
                            & (requests.req_name == order_products.product_name)) \
        .drop(order_products.order_id)
    users = tables["l_order_user"].select("order_id", F.col("user_id").alias("user_business_id"), "h_user_pk")
    reached = matched.join(users, "order_id")
    out = reached.groupBy("user_business_id", F.col("product_id").alias("product_business_id")).agg(
        F.any_value("h_user_pk").alias("user_id"), F.any_value("h_product_pk").alias("product_id"),
        F.any_value("product_name").alias("product_name"), F.sum("quantity").alias("order_cnt"))
    return out.select("user_id", "product_id", "user_business_id", "product_business_id", "product_name",
                      F.col("order_cnt").cast("bigint").alias("order_cnt"))


def category_counters_from_vault(lines: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Requests (order id, category, quantity) matched through the vault, once per (user, category).

    The categories an order reaches are made distinct before the join, so
    two products of one category do not add a request twice.
    """
    requests = lines.groupBy(F.col("object_id").alias("order_id"), F.col("category").alias("category_name")) \
        .agg(F.sum("quantity").alias("quantity"))
    reachable = tables["l_order_product"].select("order_id", "product_id") \
        .join(tables["l_product_category"].select("product_id", "category_name", "h_category_pk"), "product_id") \
        .select("order_id", "category_name", "h_category_pk").distinct()
    matched = requests.join(reachable, ["order_id", "category_name"])
    users = tables["l_order_user"].select("order_id", F.col("user_id").alias("user_business_id"), "h_user_pk")
    reached = matched.join(users, "order_id")
    out = reached.groupBy("user_business_id", "category_name").agg(
        F.any_value("h_user_pk").alias("user_id"), F.any_value("h_category_pk").alias("category_id"),
        F.sum("quantity").alias("order_cnt"))
    return out.select("user_id", "category_id", "user_business_id", "category_name",
                      F.col("order_cnt").cast("bigint").alias("order_cnt"))


# ---------------------------------------------------------------- jobs over a data folder

def _stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.orders_stage(orders.build_stage(spark, tables_dir))


def _stage_keyed(stage: DataFrame) -> DataFrame:
    """Keyed messages that keep the arrival time, for ordering names."""
    return vault.keyed_orders(stage, keep=["timestamp"])


def user_category_counters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all keyed messages' category deltas to a fresh mart as one batch and read the mart."""
    stage = _stage(spark, tables_dir)
    v = vault.Vault(stage)
    path = f"{fresh_area(spark, 'marts')}/user_category_counters"
    write_batch_once(category_deltas(counter_lines(_stage_keyed(stage))), path, 0)
    deltas = spark.read.parquet(path).drop("batch_id")
    return category_counter_mart(deltas, v.table("h_user"))


def product_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product counter mart over all enriched order messages."""
    stage = _stage(spark, tables_dir)
    v = vault.Vault(stage)
    return product_counter_mart(product_deltas(counter_lines(_stage_keyed(stage))), v.table("h_user"), v.table("h_product"))


def product_counters_from_vault_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    stage = _stage(spark, tables_dir)
    v = vault.Vault(stage)
    tables = {n: v.table(n) for n in ("s_product_names", "l_order_product", "l_order_user")}
    return product_counters_from_vault(vault.order_lines(stage), tables)


def category_counters_from_vault_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    stage = _stage(spark, tables_dir)
    v = vault.Vault(stage)
    tables = {n: v.table(n) for n in ("l_product_category", "l_order_product", "l_order_user")}
    return category_counters_from_vault(vault.order_lines(stage), tables)
