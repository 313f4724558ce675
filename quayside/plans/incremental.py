"""Incremental staging loads of transactions and exchange rates.

A run reads the rows newer than the workflow's cursor, oldest first, up
to a soft limit: every row sharing the last timestamp is taken too, so
ties are never split between runs. Accepted rows and rejects are written
to folders named after the run's starting cursor and overwritten there,
and the cursor is saved last. A run that dies before saving is simply
repeated: it rewrites the same folders and adds no duplicates.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.plans import banking
from quayside.session import fresh_area
from quayside.sinks.files import path_exists, run_concurrently, write_day_partitions
from quayside.sources.settings import cursor_read
from quayside.sources.tables import read_table

TRANSACTIONS_WORKFLOW = "transactions_to_stg_workflow"
CURRENCIES_WORKFLOW = "currencies_to_stg_workflow"
TRANSACTIONS_LIMIT = 50_000
CURRENCIES_LIMIT = 10_000

_CURSOR_SCHEMA = "workflow_key string, cursor timestamp_ntz"


def time_literal(value: dt.datetime):
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


class CursorStore:
    """Cursors seeded from the settings table and advanced by appended rows.

    Each save appends ``(workflow_key, cursor)``; reading takes the greatest
    cursor per key, so a save is one small atomic file commit.
    """

    def __init__(self, spark: SparkSession, path: str, settings: DataFrame):
        self.spark = spark
        self.path = path
        self.settings = settings

    def table(self) -> DataFrame:
        seeded = cursor_read(self.settings)
        if path_exists(self.spark, self.path):
            saved = self.spark.read.schema(_CURSOR_SCHEMA).parquet(self.path)
            seeded = seeded.unionByName(saved)
        return seeded.groupBy("workflow_key").agg(F.max("cursor").alias("cursor"))

    def get(self, workflow_key: str) -> dt.datetime:
        row = self.table().where(F.col("workflow_key") == workflow_key).first()
        return row["cursor"] if row else dt.datetime(1970, 1, 1)

    def save(self, workflow_key: str, cursor: dt.datetime) -> None:
        row = self.spark.createDataFrame([(workflow_key, cursor.isoformat(sep=" "))], "workflow_key string, c string")
        row.select("workflow_key", F.col("c").cast("timestamp_ntz").alias("cursor")) \
            .coalesce(1).write.mode("append").parquet(self.path)


@dataclass(frozen=True)
class StagingLoad:
    """What distinguishes the transaction load from the rate load."""

    workflow_key: str
    time_column: str
    limit: int
    checks: Callable[[DataFrame], DataFrame]   # adds bad_columns
    accepted: Callable[[DataFrame], DataFrame]  # checked rows -> staged row shape


TRANSACTIONS_LOAD = StagingLoad(
    TRANSACTIONS_WORKFLOW, "transaction_dt", TRANSACTIONS_LIMIT, banking.with_transaction_checks,
    lambda checked: checked.select(F.lower("operation_id").alias("operation_id"), *banking.TRANSACTION_COLUMNS[1:]),
)
CURRENCIES_LOAD = StagingLoad(
    CURRENCIES_WORKFLOW, "date_update", CURRENCIES_LIMIT, banking.with_currency_checks,
    lambda checked: checked.select(*banking.CURRENCY_COLUMNS),
)


def batch_folder(start: dt.datetime) -> str:
    """Folder name of the batch that starts after ``start`` (a partition-style name)."""
    return "start=" + re.sub(r"[^0-9]", "", start.isoformat(sep=" ", timespec="microseconds"))


# Parts of a time written as text, from the day down to the whole: each cuts a time range into few pieces.
_TIME_PREFIXES = (10, 16, 19, 26)


def high_water_mark(source: DataFrame, time_column: str, after: dt.datetime, limit: int | None) -> dt.datetime | None:
    """Time of the ``limit``-th oldest row after ``after``, of the newest if there are fewer or no limit; None without rows.

    Rows are counted per day, then per minute of the day that holds the
    wanted row, then per second and per time. Each step reads the range that
    the last one left, and gathers at most some ten thousand counts, or as many
    as there are different times in one second.
    """
    ts = F.col(time_column)
    newer = source.where(ts > time_literal(after)).select(time_column)
    if limit is None:
        return newer.agg(F.max(ts)).first()[0]
    mark, left = "", limit
    for length in _TIME_PREFIXES:
        part = F.substring(ts.cast("string"), 1, length)
        counts = newer.groupBy(part.alias("part")).count().orderBy("part").collect()
        if not counts:
            return None
        for mark, rows in counts:
            if left <= rows:
                break
            left -= rows
        else:
            left = rows  # fewer than the limit: the last row of all
        newer = newer.where(part == mark)
    return dt.datetime.fromisoformat(mark)


def stage_batch(spark: SparkSession, batch: DataFrame, load: StagingLoad, staged_path: str, rejects_path: str,
                start: dt.datetime) -> DataFrame:
    """Write the rows read after ``start`` to the staging and reject tables; return the staged ones.

    Both tables are cut by day inside the batch's folder, so that later jobs
    read only the days they need.
    """
    checked = load.checks(batch).withColumn("day", F.to_date(load.time_column))
    folder = batch_folder(start)

    def write(rows: DataFrame, path: str) -> None:
        rows.hint("rebalance", F.col("day")).write.mode("overwrite").partitionBy("day").parquet(f"{path}/{folder}")

    accepted, rejected = checked.where(F.size("bad_columns") == 0), checked.where(F.size("bad_columns") > 0)
    staged = load.accepted(accepted)
    run_concurrently([lambda: write(staged.withColumn("day", F.to_date(load.time_column)), staged_path),
                      lambda: write(rejected, rejects_path)])
    return spark.read.schema(staged.schema).parquet(f"{staged_path}/{folder}").select(*staged.columns)


def run_load(spark: SparkSession, source: DataFrame, load: StagingLoad, store: CursorStore,
             staged_path: str, rejects_path: str, limit: int | None = None,
             save_cursor: bool = True) -> DataFrame | None:
    """One load run of at most ``limit`` rows and those tied with the last one; all new rows without a limit.

    Returns the accepted rows it staged, or None for an empty batch.
    """
    start = store.get(load.workflow_key)
    hi = high_water_mark(source, load.time_column, start, limit)
    if hi is None:
        return None
    ts = F.col(load.time_column)
    staged = stage_batch(spark, source.where((ts > time_literal(start)) & (ts <= time_literal(hi))), load, staged_path, rejects_path, start)
    if save_cursor:
        store.save(load.workflow_key, hi)
    return staged


def read_staged(spark: SparkSession, staged_path: str) -> DataFrame:
    """All staged rows, with the ``day`` by which their files are parted."""
    return spark.read.parquet(staged_path).drop("start")


@dataclass
class StagingArea:
    spark: SparkSession
    root: str
    settings: DataFrame

    @property
    def cursors(self) -> CursorStore:
        return CursorStore(self.spark, f"{self.root}/srv_wf_cursors", self.settings)

    def staged(self, table: str) -> str:
        return f"{self.root}/{table}"

    def rejects(self, table: str) -> str:
        return f"{self.root}/{table}_rej"


def catch_up(area: StagingArea, source: DataFrame, load: StagingLoad, table: str, limit: int | None = None) -> DataFrame:
    """Repeat the load until a run finds no rows; return everything staged.

    Without a ``limit`` the first run takes the whole backlog, so the source is
    read as often for a long backlog as for a short one.
    """
    store = area.cursors
    while run_load(area.spark, source, load, store, area.staged(table), area.rejects(table), limit) is not None:
        pass
    nothing = load.accepted(load.checks(source).where(F.lit(False)))
    if not path_exists(area.spark, area.staged(table)):
        return nothing
    return area.spark.read.schema(nothing.schema).parquet(area.staged(table)).select(*nothing.columns)


# ---------------------------------------------------------------- jobs over a data folder

def _area(spark: SparkSession, tables_dir: str) -> StagingArea:
    return StagingArea(spark, fresh_area(spark, "staging"), read_table(spark, tables_dir, "srv_wf_settings"))


def cursor_read_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cursor_read(read_table(spark, tables_dir, "srv_wf_settings"))


def _one_run(spark: SparkSession, tables_dir: str, load: StagingLoad, table: str) -> DataFrame:
    area = _area(spark, tables_dir)
    source = read_table(spark, tables_dir, table)
    out = run_load(spark, source, load, area.cursors, area.staged(table), area.rejects(table), load.limit)
    if out is None:
        return load.accepted(load.checks(source).where(F.lit(False)))
    return out


def transactions_incremental_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_run(spark, tables_dir, TRANSACTIONS_LOAD, "transactions")


def currencies_incremental_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_run(spark, tables_dir, CURRENCIES_LOAD, "currencies")


def transactions_catch_up_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catch_up(_area(spark, tables_dir), read_table(spark, tables_dir, "transactions"),
                    TRANSACTIONS_LOAD, "transactions")


def currencies_catch_up_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catch_up(_area(spark, tables_dir), read_table(spark, tables_dir, "currencies"),
                    CURRENCIES_LOAD, "currencies")


def transactions_day_partitioned_write_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All accepted transactions as a day-partitioned table sorted by time, read back."""
    staged = banking.staged_transactions(read_table(spark, tables_dir, "transactions"))
    path = f"{fresh_area(spark, 'staging')}/transactions"
    write_day_partitions(staged.withColumn("day", F.to_date("transaction_dt")), path, "day",
                         ["transaction_dt", "operation_id"])
    return spark.read.parquet(path)


def currencies_day_partitioned_write_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = banking.staged_currencies(read_table(spark, tables_dir, "currencies"))
    path = f"{fresh_area(spark, 'staging')}/currencies"
    write_day_partitions(staged.withColumn("day", F.to_date("date_update")), path, "day", ["date_update"])
    return spark.read.parquet(path)
