"""Follow the money of accounts with a blocked payment over any number of transfers.

An account is marked when it first has a blocked payment or first receives
money from an account that was marked before. Each pass looks only at the
transfers that the last pass has newly put behind a mark: those sent after an
account's new, earlier mark and not after its old one. It ends when no mark
moves, after about as many passes as the longest chain has transfers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.joins import lookup_join
from quayside.plans import banking
from quayside.session import fresh_area
from quayside.sources.tables import read_table

MARKS = "account_number long, marked_at timestamp_ntz, before timestamp_ntz"


def blocked_funds_trace(staged: DataFrame) -> DataFrame:
    """When money of blocked accounts can first have reached each account, and from whom: ``account_number, marked_at, marked_by``.

    ``marked_by`` is null where the account's own blocked payment came first,
    else the sender of the marking transfer (of several, the smallest number).
    Transfers and the marks of each pass are written to the shared folder, so
    a lost executor costs no earlier pass.
    """
    spark = staged.sparkSession
    area = fresh_area(spark, "funds-trace")
    (staged.where(F.col("status").isin("done", "blocked") & (F.col("account_number_from") > 0) & (F.col("account_number_to") > 0))
     .select(F.col("account_number_from").alias("sender"), F.col("account_number_to").alias("receiver"), "status",
             F.col("transaction_dt").alias("sent_at")).distinct().write.parquet(f"{area}/rows"))
    rows = spark.read.parquet(f"{area}/rows")
    transfers = rows.where(F.col("status") == "done").drop("status")

    moved = (rows.where(F.col("status") == "blocked").groupBy(F.col("sender").alias("account_number"))
             .agg(F.min("sent_at").alias("marked_at")).withColumn("before", F.lit(None).cast("timestamp_ntz")))
    passes = []
    while True:
        moved.write.parquet(f"{area}/marks/{len(passes)}")
        passes.append(f"{area}/marks/{len(passes)}")
        moved = spark.read.schema(MARKS).parquet(passes[-1])
        marks = spark.read.schema(MARKS).parquet(*passes).groupBy("account_number").agg(F.min("marked_at").alias("marked_at"))
        if moved.isEmpty():
            break
        newly = (F.col("sent_at") > F.col("marked_at")) & (F.col("before").isNull() | (F.col("sent_at") <= F.col("before")))
        reached = (lookup_join(transfers, moved.withColumnRenamed("account_number", "sender"), ["sender"], "inner", salt_buckets=0).where(newly)
                   .groupBy(F.col("receiver").alias("account_number")).agg(F.min("sent_at").alias("reached_at")))
        moved = (reached.join(marks, "account_number", "left")
                 .where(F.col("marked_at").isNull() | (F.col("reached_at") < F.col("marked_at")))
                 .select("account_number", F.col("reached_at").alias("marked_at"), F.col("marked_at").alias("before")))

    own = rows.where(F.col("status") == "blocked").select(
        F.col("sender").alias("account_number"), F.col("sent_at").alias("marked_at"), F.lit(True).alias("own")).distinct()
    marking = transfers.join(marks.select(F.col("account_number").alias("receiver"), F.col("marked_at").alias("sent_at")), ["receiver", "sent_at"])
    senders = (lookup_join(marking, marks.withColumnRenamed("account_number", "sender"), ["sender"], "inner", salt_buckets=0)
               .where(F.col("marked_at") < F.col("sent_at"))
               .groupBy(F.col("receiver").alias("account_number")).agg(F.min("sender").alias("by")))
    return (marks.join(own, ["account_number", "marked_at"], "left").join(senders, "account_number", "left")
            .select("account_number", "marked_at", F.when(F.col("own").isNull(), F.col("by")).alias("marked_by")))


def blocked_funds_trace_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blocked_funds_trace(banking.staged_transactions(read_table(spark, tables_dir, "transactions")))
