"""Reports over the current state of every order: its latest enriched message."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.operators.latest import arrival_order, latest_by_key
from quayside.plans import orders

REVENUE = "decimal(38,5)"


def current_orders(stage: DataFrame) -> DataFrame:
    """One row per order id: the payload of its latest arrival."""
    return latest_by_key(stage, ["object_id"], ["payload"], arrival_order(*orders.SEQUENCE))


def restaurant_daily_orders(current: DataFrame) -> DataFrame:
    p = F.col("payload")
    status = p.getField("status")
    rows = current.where(p.getField("date").isNotNull())
    out = rows.groupBy(p.getField("restaurant").getField("id").alias("restaurant_id"),
                       F.to_date(p.getField("date")).alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(status == "CLOSED", 1)).alias("closed_orders"),
        F.count(F.when(status == "CANCELLED", 1)).alias("cancelled_orders"),
        F.sum(F.when(status == "CLOSED", p.getField("payment"))).alias("revenue"),
    )
    return out.withColumn("revenue", F.coalesce(F.col("revenue"), F.lit(0)).cast(REVENUE))


def top_products_per_restaurant(current: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the largest ordered quantity per restaurant.

    Quantities are summed per (restaurant, product) first; the ranking
    window then keeps k rows per restaurant in each task before its shuffle.
    """
    p = F.col("payload")
    live = current.where(~p.getField("status").eqNullSafe("CANCELLED"))
    items = live.select(p.getField("restaurant").getField("id").alias("restaurant_id"),
                        F.explode(p.getField("products")).alias("item"))
    qty = items.groupBy("restaurant_id", F.col("item.id").alias("product_id")) \
        .agg(F.sum("item.quantity").alias("quantity"))
    w = Window.partitionBy("restaurant_id").orderBy(F.col("quantity").desc(), F.col("product_id").asc())
    ranked = qty.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("restaurant_id", "rank", "product_id", "quantity")


def user_order_summary(current: DataFrame) -> DataFrame:
    p = F.col("payload")
    closed = p.getField("status") == "CLOSED"
    out = current.groupBy(p.getField("user").getField("id").alias("user_id")).agg(
        F.count_distinct("object_id").alias("orders"),
        F.count(F.when(closed, 1)).alias("closed_orders"),
        F.sum(F.when(closed, p.getField("payment"))).alias("paid_total"),
        F.min(p.getField("date")).alias("first_order_dt"),
        F.max(p.getField("date")).alias("last_order_dt"),
    )
    return out.select("user_id", "orders", "closed_orders",
                      F.coalesce(F.col("paid_total"), F.lit(0)).cast(REVENUE).alias("paid_total"),
                      "first_order_dt", "last_order_dt")


def customer_retention(current: DataFrame) -> DataFrame:
    """Of the customers who first ordered in a week, how many ordered in each week from then on."""
    p = F.col("payload")
    weeks = current.where(p.getField("date").isNotNull() & p.getField("user").getField("id").isNotNull()).select(
        p.getField("user").getField("id").alias("user_id"), F.to_date(F.date_trunc("week", p.getField("date"))).alias("week"))
    weeks = weeks.distinct()
    first = F.min("week").over(Window.partitionBy("user_id"))  # one row per week of a customer
    active = weeks.withColumn("cohort_week", first).groupBy(
        "cohort_week", F.expr("cast(date_diff(week, cohort_week) / 7 as int)").alias("weeks_later")).agg(
        F.count(F.lit(1)).alias("active"))
    cohort = Window.partitionBy("cohort_week")
    customers = F.max(F.when(F.col("weeks_later") == 0, F.col("active"))).over(cohort)
    return active.select("cohort_week", "weeks_later", customers.alias("customers"), "active",
                         (F.col("active") / customers).alias("share"))


def products_ordered_together(current: DataFrame) -> DataFrame:
    """Pairs of products held by the same order, with how much more often than chance they meet.

    Pairs are formed inside each order and counted before the shuffle.
    """
    ids = F.array_sort(F.array_distinct(F.filter(F.col("payload.products.id"), lambda i: i.isNotNull())))
    baskets = current.select(ids.alias("ids")).where(F.size("ids") > 0)
    single = baskets.select(F.explode("ids").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    pairs = baskets.select("ids", F.posexplode("ids").alias("at", "product_a")).select(
        "product_a", F.explode(F.expr("slice(ids, at + 2, size(ids))")).alias("product_b"))
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    for side in ("a", "b"):
        pairs = pairs.join(single.select(F.col("product").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")),
                           f"product_{side}")
    total = baskets.agg(F.count(F.lit(1))).scalar()
    lift = F.col("orders").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift"))


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_orders(orders.orders_stage(orders.build_stage(spark, tables_dir)))


def restaurant_daily_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return restaurant_daily_orders(_current(spark, tables_dir))


def top_products_per_restaurant_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_products_per_restaurant(_current(spark, tables_dir))


def user_order_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_order_summary(_current(spark, tables_dir))


def customer_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_retention(_current(spark, tables_dir))


def products_ordered_together_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products_ordered_together(_current(spark, tables_dir))
