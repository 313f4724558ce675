"""Payments converted to the base currency while they and the daily rates both stream in.

Either may come first. A payment meets the rates that are there when it comes,
and a rate meets the payments that waited for it, so every pair is converted
once whatever the order. Payments and rates are stored as they come instead of
being held as state of the stream: a rate may be weeks late, and it reads only
the payments of its own day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.operators.joins import lookup_join
from quayside.plans import banking
from quayside.session import fresh_area
from quayside.sinks.files import child_folders, write_batch_once
from quayside.sources.broker import read_topic_stream
from quayside.sources.tables import table_path

PAYMENT = ("operation_id string, account_number_from long, account_number_to long, currency_code long, status string, "
           "amount long, transaction_dt timestamp_ntz, tx_day date")
RATE = "currency_code long, tx_day date, rate_dt timestamp_ntz, rate double"
KEY = ["currency_code", "tx_day"]


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _seconds(later: Column, earlier: Column) -> Column:
    return (later - earlier).cast("interval second").cast("decimal(18,6)").cast("double")


class PaymentConversion:
    """The tables under ``root``, which one stream fills; its checkpoint lies beside them."""

    def __init__(self, spark: SparkSession, root: str, base: int = banking.BASE_CURRENCY):
        self.spark = spark
        self.root = root
        self.base = base

    def start(self, transactions: DataFrame, currencies: DataFrame, **trigger) -> StreamingQuery:
        """Convert payments of two streaming tables; ``trigger`` is that of Spark's writer, by default all there is now."""
        payments = banking.eligible_transactions(banking.staged_transactions(transactions)).where(F.col("currency_code") != self.base)
        rates = banking.staged_currencies(currencies).where(
            (F.col("currency_code_with") == self.base) & F.col("currency_with_div").isNotNull()).select(
            "currency_code", F.to_date("date_update").alias("tx_day"), F.col("date_update").alias("rate_dt"),
            F.col("currency_with_div").alias("rate"))
        both = payments.select(F.struct(*_names(PAYMENT)).alias("payment")).unionByName(
            rates.select(F.struct(*_names(RATE)).alias("rate")), allowMissingColumns=True)
        writer = both.writeStream.foreachBatch(self._take_in).option("checkpointLocation", f"{self.root}/checkpoint")
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def _take_in(self, batch: DataFrame, batch_id: int) -> None:
        """Store a batch, then convert its payments with all rates so far, and earlier payments with its rates."""
        batch = batch.persist()
        try:
            for name, table in (("payment", "payments"), ("rate", "rates")):
                write_batch_once(batch.where(F.col(name).isNotNull()).select(f"{name}.*"), f"{self.root}/{table}", batch_id,
                                 partition_by="tx_day")
        finally:
            batch.unpersist()
        now, before = F.col("batch_id") == batch_id, F.col("batch_id") < batch_id
        payments, rates = self._stored("payments", PAYMENT), self._stored("rates", RATE)
        days = [row[0] for row in rates.where(now).select("tx_day").distinct().collect()]
        pairs = self._pairs(payments.where(now), rates.where(now | before))
        if days:
            pairs = pairs.unionByName(self._pairs(payments.where(before & F.col("tx_day").isin(days)), rates.where(now)))
        write_batch_once(pairs, f"{self.root}/converted", batch_id)

    def _stored(self, table: str, schema: str) -> DataFrame:
        if not child_folders(self.spark, f"{self.root}/{table}"):
            return self.spark.createDataFrame([], f"{schema}, batch_id long")
        return self.spark.read.schema(f"{schema}, batch_id long").parquet(f"{self.root}/{table}")

    def _pairs(self, payments: DataFrame, rates: DataFrame) -> DataFrame:
        joined = lookup_join(payments.drop("batch_id"), rates.drop("batch_id"), KEY, "inner")
        return joined.select(*_names(PAYMENT), "rate_dt", "rate", banking.signed_term(self.base).alias("amount_base"))

    def converted(self) -> DataFrame:
        """Every payment with each base rate of its day."""
        return self._stored("converted", f"{PAYMENT}, rate_dt timestamp_ntz, rate double, amount_base double").drop("batch_id")

    def waiting(self) -> DataFrame:
        """Payments that have no rate yet."""
        return lookup_join(self._stored("payments", PAYMENT).drop("batch_id"), self._stored("rates", RATE).select(*KEY).distinct(), KEY, "left_anti")

    def set_aside(self) -> DataFrame:
        """Write the payments that still wait, for whoever asks for their rates; one table per state of the stream."""
        batches = [int(name.split("=")[1]) for name in child_folders(self.spark, f"{self.root}/converted") if "=" in name]
        path = write_batch_once(self.waiting(), f"{self.root}/without_rate", max(batches, default=-1))
        return self.spark.read.schema(PAYMENT).parquet(path)

    def report(self) -> DataFrame:
        """Per day and currency: payments, their first rate, how many came before it and how long they waited, and the total."""
        first = self._stored("rates", RATE).groupBy(*KEY).agg(F.min("rate_dt").alias("first_rate_dt"))
        wait = F.when(F.col("transaction_dt") < F.col("first_rate_dt"), _seconds(F.col("first_rate_dt"), F.col("transaction_dt")))
        payments = lookup_join(self._stored("payments", PAYMENT), first, KEY, "left").groupBy(*KEY).agg(
            F.count(F.lit(1)).alias("payments"), F.min("first_rate_dt").alias("first_rate_dt"),
            F.count(wait).alias("waited"), F.max(wait).alias("longest_wait"))
        signed = F.when(F.col("status") == "chargeback", -F.col("amount")).otherwise(F.col("amount")).cast("decimal(20,0)")
        totals = (self.converted().groupBy(*KEY, "rate").agg(F.sum(signed).cast("double").alias("amount"))
                  .groupBy(*KEY).agg(F.sum(F.col("amount") * F.col("rate")).alias("amount_total")))
        return payments.join(totals, KEY, "left").select(
            F.col("tx_day").alias("day"), "currency_code", "payments", "first_rate_dt", "waited", "longest_wait", "amount_total")


def payments_awaiting_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream all transactions and rates, set aside what got no rate, and report the waits."""
    conversion = PaymentConversion(spark, fresh_area(spark, "payments"))
    conversion.start(*(read_topic_stream(spark, table_path(tables_dir, name)) for name in ("transactions", "currencies"))).awaitTermination()
    conversion.set_aside()
    return conversion.report()
