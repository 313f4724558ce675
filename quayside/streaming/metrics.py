"""Daily metrics per currency kept current while transactions stream in.

Exact distinct counts cannot be kept incrementally in bounded state, so
the stream keeps HLL sketches (Apache DataSketches, ``hll_sketch_agg``)
per (run date, currency): an input row seen twice, or replayed after a
failure, leaves a sketch unchanged. Small groups stay in the sketch's list
mode, which counts them all but exactly; large ones use 2^LG_K buckets.
The converted total is a sum of doubles. The rate table is static.

The query runs in update mode: every micro-batch writes only the groups it
changed to ``<out>/batch_id=<n>``; the current table is the row of each group
that was written last, by whatever stream. The checkpoint holds the sketches,
so a restart resumes where it stopped, and a stream with a new checkpoint that
reads everything again replaces what an earlier one wrote.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.operators.latest import latest_by_key
from quayside.plans import banking
from quayside.session import fresh_area
from quayside.sinks.files import path_exists, run_batch_id, write_batch_once
from quayside.sources.broker import read_topic_stream
from quayside.sources.tables import read_table, table_path

# log2 of the sketch's bucket count: relative standard error about 1.04 / sqrt(2^16) = 0.4%.
LG_K = 16

OUTPUT_SCHEMA = ("date_update date, currency_from bigint, amount_total double, cnt_transactions double, "
                 "avg_transactions_per_account double, cnt_accounts_make_transactions double")


def approx_daily_metrics(transactions: DataFrame, currencies: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """Streaming (or batch) aggregate of the four metrics with sketched distinct counts."""
    eligible = banking.eligible_transactions(banking.staged_transactions(transactions))
    rates = banking.base_rates(banking.staged_currencies(currencies))
    conv = banking.convert(eligible, rates)
    grouped = conv.groupBy(F.date_add("tx_day", 1).alias("date_update"),
                           F.col("currency_code").alias("currency_from"))
    return grouped.agg(
        F.sum("term").alias("_total"),
        F.hll_sketch_estimate(F.hll_sketch_agg(banking._distinct_operation_key(), lg_k))
        .cast("double").alias("cnt_transactions"),
        F.hll_sketch_estimate(F.hll_sketch_agg("account_number_from", lg_k))
        .cast("double").alias("cnt_accounts_make_transactions"),
    )


def start_metrics_stream(transactions: DataFrame, currencies: DataFrame, out_path: str, checkpoint: str,
                         available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    agg = approx_daily_metrics(transactions, currencies)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch_id = run_batch_id(batch, batch_id)
        rows = batch.select("date_update", "currency_from", F.col("_total").cast("double").alias("amount_total"),
                            "cnt_transactions", "cnt_accounts_make_transactions",
                            F.lit(time.time_ns()).alias("written_at"))
        write_batch_once(rows, out_path, batch_id)

    writer = agg.writeStream.outputMode("update").foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_metrics(spark: SparkSession, out_path: str) -> DataFrame:
    """Latest row of every (run date, currency) over the written batches."""
    if not path_exists(spark, out_path):
        return spark.createDataFrame([], OUTPUT_SCHEMA)
    stored = spark.read.parquet(out_path).drop("batch_id")
    latest = latest_by_key(stored, ["date_update", "currency_from"],
                           ["amount_total", "cnt_transactions", "cnt_accounts_make_transactions"], F.col("written_at"))
    return latest.select(
        "date_update", "currency_from", "amount_total", "cnt_transactions",
        (F.col("cnt_transactions") / F.col("cnt_accounts_make_transactions")).alias("avg_transactions_per_account"),
        "cnt_accounts_make_transactions",
    )


def global_metrics_approx_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    area = fresh_area(spark, "metrics_stream")
    stream = read_topic_stream(spark, table_path(tables_dir, "transactions"))
    query = start_metrics_stream(stream, read_table(spark, tables_dir, "currencies"),
                                 f"{area}/global_metrics_approx", f"{area}/checkpoint")
    query.awaitTermination()
    return current_metrics(spark, f"{area}/global_metrics_approx")
