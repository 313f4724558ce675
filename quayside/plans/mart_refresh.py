"""Keep the daily mart in step with the staging tables at the cost of what is new.

A run date's metrics depend on the transactions and rates of the day before.
Rows staged since the last refresh therefore name the run dates to compute
again; all others keep their rows. How far the mart has seen each staging table
is a cursor of its own, saved last, so a refresh that dies is simply repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.plans import banking
from quayside.plans.incremental import CURRENCIES_LOAD, TRANSACTIONS_LOAD, StagingArea, StagingLoad, catch_up, time_literal
from quayside.session import fresh_area
from quayside.sinks.files import path_exists

STAGED = {"transactions": TRANSACTIONS_LOAD, "currencies": CURRENCIES_LOAD}
COLUMNS = {"transactions": "operation_id string, account_number_from long, account_number_to long, currency_code long, country string, "
                           "status string, transaction_type string, amount long, transaction_dt timestamp_ntz, day date",
           "currencies": "date_update timestamp_ntz, currency_code long, currency_code_with long, currency_with_div double, day date"}
CHANGES = ("date_update date, currency_from bigint, change string, amount_total double, cnt_transactions bigint, "
           "avg_transactions_per_account double, cnt_accounts_make_transactions bigint")
SAME_AMOUNT = 1e-9  # relative difference of totals that are added up in another order


def _seen_key(load: StagingLoad) -> str:
    return f"{load.workflow_key}.mart"


def _staged(area: StagingArea, table: str) -> DataFrame:
    """Staged rows with the ``day`` by which their files are parted."""
    path = area.staged(table)
    return area.spark.read.schema(COLUMNS[table]).parquet(path) if path_exists(area.spark, path) else area.spark.createDataFrame([], COLUMNS[table])


def new_days(area: StagingArea, table: str, through: dt.datetime) -> set[dt.date]:
    """Days of the rows of a staging table up to ``through`` that the mart hasn't seen."""
    seen = area.cursors.get(_seen_key(STAGED[table]))
    at = F.col(STAGED[table].time_column)
    rows = _staged(area, table).where((F.col("day") >= F.lit(seen.date())) & (at > time_literal(seen)) & (at <= time_literal(through)))
    return {row[0] for row in rows.select("day").distinct().collect()}


def mart_changes(metrics: DataFrame, before: DataFrame) -> DataFrame:
    """Rows of ``metrics`` that the mart lacked (``added``) or held with another value in any metric (``changed``)."""
    old = before.select("date_update", "currency_from", F.struct(*banking.METRIC_COLUMNS[2:]).alias("old"))
    amount, old_amount = F.col("amount_total"), F.col("old.amount_total")
    differs = F.abs(amount - old_amount) > SAME_AMOUNT * F.greatest(F.abs(amount), F.abs(old_amount))
    for name in banking.METRIC_COLUMNS[3:]:
        differs = differs | (F.col(name) != F.col(f"old.{name}"))
    change = F.when(F.col("old").isNull(), "added").when(differs, "changed")
    return (metrics.join(old, ["date_update", "currency_from"], "left").withColumn("change", change)
            .where(F.col("change").isNotNull()).select("date_update", "currency_from", "change", *banking.METRIC_COLUMNS[2:]))


def refresh_mart(area: StagingArea, mart_path: str, rejects_path: str) -> DataFrame:
    """Replace the run dates that newly staged rows touch; return the mart's added and changed rows.

    Metric rows that break the mart's constraints go to the reject table.
    """
    spark, cursors = area.spark, area.cursors
    through = {table: cursors.get(load.workflow_key) for table, load in STAGED.items()}
    days = sorted(set().union(*(new_days(area, table, through[table]) for table in STAGED)))
    changes = spark.createDataFrame([], CHANGES)
    if days:
        run = fresh_area(spark, "mart-refresh")
        transactions, rates = (_staged(area, table).where(F.col("day").isin(days)) for table in ("transactions", "currencies"))
        banking.daily_metrics(banking.eligible_transactions(transactions), banking.base_rates(rates)).write.parquet(f"{run}/metrics")
        metrics = spark.read.parquet(f"{run}/metrics")
        run_dates = [day + dt.timedelta(days=1) for day in days]
        before = (spark.read.schema(metrics.schema).parquet(mart_path).where(F.col("date_update").isin(run_dates))
                  if path_exists(spark, mart_path) else metrics.limit(0))
        kept = banking.metric_checks(metrics).where(F.size("bad_columns") == 0)
        mart_changes(kept, before).write.parquet(f"{run}/changes")
        banking.write_metrics(metrics, mart_path, rejects_path, run_dates)
        changes = spark.read.parquet(f"{run}/changes")
    for table, load in STAGED.items():
        cursors.save(_seen_key(load), through[table])
    return changes


def load_and_refresh(area: StagingArea, transactions: DataFrame, currencies: DataFrame, mart_path: str, rejects_path: str) -> DataFrame:
    """The scheduled load: stage everything new of both sources, then bring the mart up to date."""
    for table, source in (("transactions", transactions), ("currencies", currencies)):
        catch_up(area, source, STAGED[table], table)
    return refresh_mart(area, mart_path, rejects_path)
