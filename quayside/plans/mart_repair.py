"""Complete the daily mart where a day had no usable rate.

Such totals are null and lie in the reject table. They are computed again with
the latest rate of an earlier day and move to the mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.operators.joins import lookup_join
from quayside.plans import banking
from quayside.session import fresh_area
from quayside.sources.tables import read_table

METRICS = ("date_update date, currency_from long, amount_total double, cnt_transactions long, "
           "avg_transactions_per_account double, cnt_accounts_make_transactions long")


def earlier_rates(days: DataFrame, staged_rates: DataFrame, base: int = banking.BASE_CURRENCY) -> DataFrame:
    """The latest base rate before each ``(currency_code, tx_day)``: adds ``rate`` and ``rate_dt``, null if there is none.

    Of several rates at that time the smallest counts. A currency's rates are
    reduced to one per day first, so its window holds days, not rates.
    """
    rates = staged_rates.where((F.col("currency_code_with") == base) & F.col("currency_with_div").isNotNull())
    newest = F.max(F.struct("date_update", (-F.col("currency_with_div")).alias("negative")))
    known = rates.groupBy("currency_code", F.to_date("date_update").alias("tx_day")).agg(newest.alias("newest"))
    asked = days.select("currency_code", "tx_day", F.lit(True).alias("asked"))
    before = Window.partitionBy("currency_code").orderBy(F.unix_date("tx_day")).rangeBetween(Window.unboundedPreceding, -1)
    return (asked.unionByName(known, allowMissingColumns=True).withColumn("found", F.max("newest").over(before)).where("asked")
            .select("currency_code", "tx_day", (-F.col("found.negative")).alias("rate"), F.col("found.date_update").alias("rate_dt")))


def completed_metrics(rejected: DataFrame, staged_transactions: DataFrame, staged_rates: DataFrame) -> DataFrame:
    """Metrics of the ``rejected`` run dates and currencies without a total, computed with earlier rates.

    Without any earlier rate the total stays null.
    """
    days = rejected.where(F.col("amount_total").isNull()).select(
        F.col("currency_from").alias("currency_code"), F.date_sub("date_update", 1).alias("tx_day"))
    rates = earlier_rates(days, staged_rates)
    eligible = lookup_join(banking.eligible_transactions(staged_transactions), days, ["currency_code", "tx_day"], "left_semi")
    used = rates.select(F.date_add("tx_day", 1).alias("date_update"), F.col("currency_code").alias("currency_from"), "rate", "rate_dt")
    return (banking.daily_metrics(eligible, rates.select("currency_code", "tx_day", "rate"))
            .join(used, ["date_update", "currency_from"]).select(*banking.METRIC_COLUMNS, "rate", "rate_dt"))


def repair_mart(staged_transactions: DataFrame, staged_rates: DataFrame, mart_path: str, rejects_path: str) -> DataFrame:
    """Move metrics that lack a rate from the reject table to the mart; return them with the rate used.

    Rows that still break the mart's constraints, such as those without any
    earlier rate, are returned but stay rejected. Other rows of the mart keep
    their values. A repair that was interrupted can be repeated, and a second
    one adds nothing.
    """
    spark = staged_transactions.sparkSession
    run, key = fresh_area(spark, "mart-repair"), ["date_update", "currency_from"]
    rejected = spark.read.schema(METRICS).parquet(rejects_path).select(*banking.METRIC_COLUMNS)
    completed_metrics(rejected, staged_transactions, staged_rates).write.parquet(f"{run}/completed")
    completed = spark.read.parquet(f"{run}/completed")
    accepted = banking.metric_checks(completed).where(F.size("bad_columns") == 0).select(*banking.METRIC_COLUMNS)
    run_dates = [row[0] for row in accepted.select("date_update").distinct().collect()]
    if run_dates:
        mart = spark.read.schema(METRICS).parquet(mart_path).select(*banking.METRIC_COLUMNS)
        others = mart.unionByName(rejected).where(F.col("date_update").isin(run_dates)).join(accepted, key, "left_anti")
        others.unionByName(accepted).write.parquet(f"{run}/metrics")
        banking.write_metrics(spark.read.parquet(f"{run}/metrics"), mart_path, rejects_path, run_dates)
    return completed


def rejected_metrics_repair_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill the mart for all run dates, then complete what was rejected for want of a rate."""
    transactions, currencies = read_table(spark, tables_dir, "transactions"), read_table(spark, tables_dir, "currencies")
    area = fresh_area(spark, "global_metrics")
    mart, rejects = f"{area}/global_metrics", f"{area}/global_metrics_rej"
    banking.write_metrics(banking.global_metrics_all_days(transactions, currencies), mart, rejects)
    return repair_mart(banking.staged_transactions(transactions), banking.staged_currencies(currencies), mart, rejects)
