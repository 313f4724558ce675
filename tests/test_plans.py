"""Physical plans: no Python UDFs or cartesian products, filters and columns pushed to the scan."""

from __future__ import annotations

import pytest

from quayside.plans import banking, marts, order_reports, orders, promo, vault

PLAN_CASES = {
    "global_metrics": banking.global_metrics_backfill_job,
    "top_senders_per_day": banking.top_senders_per_day_job,
    "account_daily_activity": banking.account_daily_activity_job,
    "campaign_reach": promo.campaign_reach_job,
    "orders_stage": orders.orders_stage_job,
    "top_products_per_restaurant": order_reports.top_products_per_restaurant_job,
    "category_counters_from_vault": marts.category_counters_from_vault_job,
    "l_order_product": vault.l_order_product_job,
}


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(PLAN_CASES))
def test_no_python_udf_or_cartesian_product(spark, sf001, name):
    plan = executed_plan(PLAN_CASES[name](spark, sf001))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, f"{name} plan contains {banned}"


def test_staging_filters_reach_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    t = spark.read.parquet(f"{sf001}/transactions.parquet")
    plan = executed_plan(banking.eligible_transactions(banking.staged_transactions(t)))
    assert "PushedFilters: [IsNotNull(operation_id)" in plan
    assert "In(status, [chargeback,done])" in plan and "GreaterThan(account_number_from,0)" in plan


def test_only_needed_columns_are_read(spark, sf001):
    subs = spark.read.parquet(f"{sf001}/subscribers_restaurants.parquet")
    plan = executed_plan(promo.restaurant_subscriber_counts(subs))
    assert "ReadSchema: struct<client_id:string,restaurant_id:string>" in plan


def test_rates_are_broadcast_not_shuffled(spark, sf001):
    plan = executed_plan(banking.converted_transactions_job(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    df = banking.top_senders_per_day_job(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_salted_join_spreads_a_hot_key(spark):
    from pyspark.sql import functions as F

    from quayside.operators.joins import lookup_join
    fact = spark.range(20_000).select((F.col("id") % 2).alias("k"), F.col("id").alias("v"))
    dim = spark.createDataFrame([(0, "zero"), (1, "one")], "k long, name string")
    salted = lookup_join(fact, dim, ["k"], "left", salt_buckets=16)
    plain = fact.join(dim, "k", "left")
    assert sorted(salted.collect()) == sorted(plain.collect())
    assert "_join_salt" in salted._jdf.queryExecution().optimizedPlan().toString()
    # Without adaptive execution (which would broadcast this tiny dimension at run time),
    # the rows of the hot key land in several tasks.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        hot = lookup_join(fact, dim, ["k"], "left", salt_buckets=16).where("k = 0")
        hot_tasks = hot.select(F.spark_partition_id().alias("task")).distinct().count()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert hot_tasks > 1


def test_a_dimension_that_is_broadcast_is_not_copied(spark, tmp_path):
    from pyspark.sql import functions as F

    from quayside.operators.joins import lookup_join
    spark.range(50_000).select(F.col("id").alias("k"), F.lit("x").alias("name")).write.parquet(str(tmp_path / "dim"))
    fact = spark.range(100_000).select((F.col("id") % 7).alias("k"), F.col("id").alias("v"))
    joined = lookup_join(fact, spark.read.parquet(str(tmp_path / "dim")), ["k"], "inner")
    assert "BroadcastHashJoin" in executed_plan(joined) and "Generate explode" not in executed_plan(joined)
    assert joined.count() == 100_000


def test_spread_join_copies_only_for_frequent_keys(spark):
    from pyspark.sql import functions as F

    from quayside.operators.joins import spread_join
    fact = spark.range(3000).select(F.when(F.col("id") < 2900, 0).otherwise(F.col("id")).alias("k"), F.col("id").alias("v"))
    dim = spark.range(6000).select((F.col("id") % 3000).alias("k"), F.col("id").alias("name"))
    want = sorted(map(tuple, fact.join(dim, "k").select("k", "v", "name").collect()))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spread_join(fact, dim, ["k"], group_rows=100)
        assert sorted(map(tuple, joined.collect())) == want and joined.columns == ["k", "v", "name"]
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        assert spread_join(fact, dim, ["k"], group_rows=100).where("k = 0").select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_menus_are_not_copied_for_the_lookup(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = orders.compute_stage(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "_restaurant_found" in plan and "_join_salt" not in plan


def test_upsert_keeps_the_latest_values_including_nulls(spark):
    from quayside.operators.latest import upsert
    target = spark.createDataFrame([(1, "a", 1), (2, "b", 1)], "k int, v string, seq int")
    batch = spark.createDataFrame([(1, None, 2), (3, "c", 2), (2, "old", 0)], "k int, v string, seq int")
    got = sorted(tuple(r) for r in upsert(target, batch, ["k"], ["v"], "seq").collect())
    assert got == [(1, None, 2), (2, "b", 1), (3, "c", 2)]
