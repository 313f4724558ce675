"""Exact numbers of paying accounts per day and over the days before it, kept current load by load.

Counts of different accounts don't add up over days, so each load leaves behind
which accounts paid on which day. An account that paid on a day counts in a
period of n days until n days have passed or it pays again. The counts are
therefore running sums of arrivals and departures, however long the period is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.plans import banking
from quayside.session import fresh_area
from quayside.sinks.files import child_folders, path_exists, write_day_partitions
from quayside.sources.tables import read_table

PERIODS = {"accounts_day": 1, "accounts_7_days": 7, "accounts_30_days": 30}  # days that each count looks back on
PAYERS = "currency_code long, account_number_from long, load_id long, day date"
COUNTS = "currency_code long, " + ", ".join(f"{name} long" for name in PERIODS) + ", day date"


def paying_accounts(transactions: DataFrame) -> DataFrame:
    """Each account once per currency and day on which it paid."""
    eligible = banking.eligible_transactions(banking.staged_transactions(transactions))
    return eligible.select("currency_code", "account_number_from", F.col("tx_day").alias("day")).distinct()


def active_accounts(payers: DataFrame) -> DataFrame:
    """Different accounts per currency on each day with payments, and in the periods that end with it."""
    account = Window.partitionBy("currency_code", "account_number_from").orderBy("day")

    def change(at: Column, amounts: dict[str, int]) -> Column:
        return F.struct(at.alias("day"), *[F.lit(amounts.get(name, 0)).alias(name) for name in PERIODS])

    again = F.lead("day").over(account)
    changes = [change(F.col("day"), dict.fromkeys(PERIODS, 1))]
    changes += [change(F.least(F.date_add("day", days), "again"), {name: -1}) for name, days in PERIODS.items()]
    per_day = (payers.select("currency_code", "account_number_from", "day").distinct().withColumn("again", again)
               .select("currency_code", F.inline(F.array(*changes)))
               .groupBy("currency_code", "day").agg(*[F.sum(name).alias(name) for name in PERIODS]))
    so_far = Window.partitionBy("currency_code").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (per_day.select("currency_code", "day", *[F.sum(name).over(so_far).alias(name) for name in PERIODS])
            .where(F.col("accounts_day") > 0))


class ActiveAccounts:
    """The stored counts under ``root``, and the accounts of each load and day that they are made from."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.payers_path = f"{root}/paying_accounts"
        self.counts_path = f"{root}/active_accounts"

    def take_in(self, transactions: DataFrame, load_id: int) -> None:
        """Add a load's transactions and correct the days that they count in.

        Reads no transactions of other loads, and of their accounts only those
        of the days concerned. Loads may come in any order; one that is
        repeated, under its number or another, changes nothing.
        """
        load_path = f"{self.payers_path}/load_id={load_id}"
        write_day_partitions(paying_accounts(transactions), load_path, "day", ["currency_code", "account_number_from"])
        paid = [dt.date.fromisoformat(name[len("day="):]) for name in child_folders(self.spark, load_path) if name.startswith("day=")]
        reach = range(max(PERIODS.values()))
        touched = {day + dt.timedelta(days=n) for day in paid for n in reach}
        needed = {day - dt.timedelta(days=n) for day in touched for n in reach}
        if touched:
            payers = self.spark.read.schema(PAYERS).parquet(self.payers_path).where(F.col("day").isin(sorted(needed)))
            counts = active_accounts(payers).where(F.col("day").isin(sorted(touched)))
            write_day_partitions(counts, self.counts_path, "day", ["currency_code"], small=True)

    def counts(self) -> DataFrame:
        stored = (self.spark.read.schema(COUNTS).parquet(self.counts_path) if path_exists(self.spark, self.counts_path)
                  else self.spark.createDataFrame([], COUNTS))
        return stored.select("currency_code", "day", *PERIODS)


def active_accounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take in the whole table of transactions as one load."""
    stored = ActiveAccounts(spark, fresh_area(spark, "active-accounts"))
    stored.take_in(read_table(spark, tables_dir, "transactions"), 0)
    return stored.counts()
