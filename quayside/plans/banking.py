"""Bank transactions and exchange rates: staging checks and the daily metrics mart.

Staging keeps the rows that satisfy the staging tables' declared types and
constraints; the rest go to reject tables with the names of the failing
columns. The mart holds, per run date D and currency, four metrics over the
previous day's completed and charged-back operations, converted to the base
currency with that day's rate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.checks import failing_columns, null_or_not_positive
from quayside.operators.joins import lookup_join
from quayside.session import fresh_area
from quayside.sinks.files import child_folders, run_concurrently, write_day_partitions
from quayside.sources.tables import read_table

BASE_CURRENCY = 420  # currency code of the dollar, the mart's base currency

TRANSACTION_COLUMNS = [
    "operation_id", "account_number_from", "account_number_to", "currency_code", "country",
    "status", "transaction_type", "amount", "transaction_dt",
]
CURRENCY_COLUMNS = ["date_update", "currency_code", "currency_code_with", "currency_with_div"]

# Declared text limits of the staging transactions table, in characters.
TEXT_LIMITS = {"country": 50, "status": 20, "transaction_type": 30}
# UUID text: 8-4-4-4-12 hexadecimal digits, either case, nothing around it.
UUID_PATTERN = r"\A[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"

ELIGIBLE_STATUSES = ["done", "chargeback"]

METRIC_COLUMNS = [
    "date_update", "currency_from", "amount_total", "cnt_transactions",
    "avg_transactions_per_account", "cnt_accounts_make_transactions",
]


# ---------------------------------------------------------------- staging checks

def _transaction_failures() -> dict[str, Column]:
    c = F.col
    failures = {name: c(name).isNull() for name in TRANSACTION_COLUMNS}
    failures["operation_id"] = c("operation_id").isNull() | ~c("operation_id").rlike(UUID_PATTERN)
    for name, limit in TEXT_LIMITS.items():
        failures[name] = c(name).isNull() | (F.length(c(name)) > limit)
    return failures


def transaction_is_valid() -> Column:
    """A row passes staging: no nulls, UUID text id, text within its declared length.

    A plain conjunction, so Spark pushes the null tests into the Parquet scan.
    """
    ok = F.col("operation_id").rlike(UUID_PATTERN)
    for name in TRANSACTION_COLUMNS:
        ok = ok & F.col(name).isNotNull()
    for name, limit in TEXT_LIMITS.items():
        ok = ok & (F.length(F.col(name)) <= limit)
    return ok


def with_transaction_checks(transactions: DataFrame) -> DataFrame:
    """Add ``bad_columns``: the columns of each row that break a staging constraint."""
    return transactions.select(*TRANSACTION_COLUMNS, failing_columns(_transaction_failures()).alias("bad_columns"))


def transaction_rejects(transactions: DataFrame) -> DataFrame:
    """Rows that fail the staging checks, unchanged, with their failing columns."""
    return with_transaction_checks(transactions).where(F.size("bad_columns") > 0)


def staged_transactions(transactions: DataFrame) -> DataFrame:
    """Rows that pass the staging checks, with ``operation_id`` in lower case."""
    checked = transactions.where(transaction_is_valid())
    return checked.select(F.lower("operation_id").alias("operation_id"), *TRANSACTION_COLUMNS[1:])


def with_currency_checks(currencies: DataFrame) -> DataFrame:
    """Add ``bad_columns``: rates need a date and both codes; the rate itself may be null."""
    failures = {name: F.col(name).isNull() for name in ("date_update", "currency_code", "currency_code_with")}
    return currencies.select(*CURRENCY_COLUMNS, failing_columns(failures).alias("bad_columns"))


def currency_rejects(currencies: DataFrame) -> DataFrame:
    return with_currency_checks(currencies).where(F.size("bad_columns") > 0)


def staged_currencies(currencies: DataFrame) -> DataFrame:
    valid = F.col("date_update").isNotNull() & F.col("currency_code").isNotNull() & F.col("currency_code_with").isNotNull()
    return currencies.where(valid).select(*CURRENCY_COLUMNS)


# ---------------------------------------------------------------- conversion

def base_rates(staged_rates: DataFrame, base: int = BASE_CURRENCY) -> DataFrame:
    """Rates quoted against the base currency, keyed by currency and calendar day."""
    return staged_rates.where(F.col("currency_code_with") == base).select(
        "currency_code",
        F.to_date("date_update").alias("tx_day"),
        F.col("currency_with_div").alias("rate"),
    )


def eligible_transactions(staged: DataFrame) -> DataFrame:
    """Completed and charged-back operations of real senders, with their calendar day."""
    return (staged
            .where(F.col("status").isin(ELIGIBLE_STATUSES) & (F.col("account_number_from") > 0))
            .withColumn("tx_day", F.to_date("transaction_dt")))


def signed_term(base: int = BASE_CURRENCY) -> Column:
    """amount x rate (no rate for the base currency), negated for chargebacks, as a double."""
    amount = F.col("amount").cast("double")
    converted = F.when(F.col("currency_code") == base, amount).otherwise(
        amount * F.col("rate"))
    return F.when(F.col("status") == "chargeback", -converted).otherwise(converted)


def convert(eligible: DataFrame, rates: DataFrame, base: int = BASE_CURRENCY) -> DataFrame:
    """Pair each eligible row with every same-day base rate of its currency (left join).

    A day's transactions share a few keys, so the join is salted; a transaction with two rates that day appears twice.
    """
    joined = lookup_join(eligible, rates, ["currency_code", "tx_day"], "left")
    return joined.withColumn("term", signed_term(base))


def converted_transactions(transactions: DataFrame, currencies: DataFrame, base: int = BASE_CURRENCY) -> DataFrame:
    """Every eligible transaction with its base-currency rate and signed converted amount."""
    conv = convert(eligible_transactions(staged_transactions(transactions)),
                   base_rates(staged_currencies(currencies), base), base)
    return conv.select(
        "operation_id", "account_number_from", "account_number_to", "currency_code", "status",
        "amount", "transaction_dt", F.col("rate").cast("double").alias("rate"),
        F.col("term").cast("double").alias("amount_base"),
        "tx_day", "country", "term",
    )


def _distinct_operation_key() -> Column:
    """Operation id and both accounts concatenated without a separator, as the mart counts them."""
    return F.concat(F.col("operation_id"), F.col("account_number_from").cast("string"),
                    F.col("account_number_to").cast("string"))


def daily_metrics(eligible: DataFrame, rates: DataFrame, base: int = BASE_CURRENCY) -> DataFrame:
    """Four metrics per run date (day after the transactions) and currency.

    All rows of a group share their rates, so amounts are summed exactly first
    and only the totals meet the rates. A rate published twice counts twice.
    """
    signed = F.when(F.col("status") == "chargeback", -F.col("amount")).otherwise(F.col("amount"))
    totals = eligible.groupBy("currency_code", "tx_day").agg(
        F.sum(signed.cast("decimal(20,0)")).alias("amount"),
        F.count_distinct(_distinct_operation_key()).alias("cnt_transactions"),
        F.count_distinct("account_number_from").alias("cnt_accounts_make_transactions"),
    )
    per_day = rates.groupBy("currency_code", "tx_day").agg(F.sum("rate").alias("rate"), F.count(F.lit(1)).alias("published"))
    factor = F.when(F.col("currency_code") == base, F.coalesce("published", F.lit(1))).otherwise(F.col("rate"))
    return totals.join(per_day, ["currency_code", "tx_day"], "left").select(
        F.date_add("tx_day", 1).alias("date_update"), F.col("currency_code").alias("currency_from"),
        (F.col("amount").cast("double") * factor).alias("amount_total"), "cnt_transactions",
        (F.col("cnt_transactions") / F.col("cnt_accounts_make_transactions")).alias("avg_transactions_per_account"),
        "cnt_accounts_make_transactions",
    )


def metric_checks(metrics: DataFrame) -> DataFrame:
    """Add ``bad_columns``: a null total, or a null or non-positive code, count or ratio."""
    failures = {"amount_total": F.col("amount_total").isNull()}
    for name in ("currency_from", "cnt_transactions", "avg_transactions_per_account",
                 "cnt_accounts_make_transactions"):
        failures[name] = null_or_not_positive(F.col(name))
    return metrics.withColumn("bad_columns", failing_columns(failures))


def _load_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "transactions"), read_table(spark, tables_dir, "currencies")


# ---------------------------------------------------------------- the mart

def write_metrics(metrics: DataFrame, mart_path: str, rejects_path: str,
                  run_dates: list[dt.date] | None = None) -> DataFrame:
    """Replace run dates of the mart and of its reject table with ``metrics``; return their rows.

    Rows that break the mart's constraints go to the reject table instead of
    failing the write. ``run_dates`` are the dates of ``metrics`` unless
    given; a date that has lost all its rows in one of the tables is emptied
    there, so a rerun leaves nothing of an earlier run.
    """
    spark = metrics.sparkSession
    checked = metric_checks(metrics).persist()
    tables = ((mart_path, F.size("bad_columns") == 0, METRIC_COLUMNS), (rejects_path, F.size("bad_columns") > 0, checked.columns))
    try:
        if run_dates is None:
            run_dates = [row[0] for row in checked.select("date_update").distinct().collect()]

        def replace(path: str, chosen: Column, columns: list[str]) -> None:
            rows = checked.where(chosen).select(*columns)
            held = set(child_folders(spark, path))
            write_day_partitions(rows, path, "date_update", ["date_update", "currency_from"], small=True)
            filled = {f"date_update={row[0]}" for row in rows.select("date_update").distinct().collect()}
            for folder in held & {f"date_update={date}" for date in run_dates} - filled:
                rows.where("false").drop("date_update").write.mode("overwrite").parquet(f"{path}/{folder}")

        run_concurrently([lambda table=table: replace(*table) for table in tables])
    finally:
        checked.unpersist()
    stored = [spark.read.schema(checked.select(*columns).schema).parquet(path).select(*METRIC_COLUMNS)
              for path, _, columns in tables]
    return stored[0].unionByName(stored[1]).where(F.col("date_update").isin(run_dates))


def global_metrics_for_day(transactions: DataFrame, currencies: DataFrame, run_date: dt.date,
                           base: int = BASE_CURRENCY) -> DataFrame:
    """Metrics for one run date: transactions of the day before, rates of that day."""
    day = F.lit(run_date - dt.timedelta(days=1))
    eligible = eligible_transactions(staged_transactions(transactions)).where(F.col("tx_day") == day)
    rates = base_rates(staged_currencies(currencies), base).where(F.col("tx_day") == day)
    return daily_metrics(eligible, rates, base)


def global_metrics_load(spark: SparkSession, staged_transactions_path: str, staged_currencies_path: str,
                        mart_path: str, rejects_path: str, run_date: dt.date,
                        base: int = BASE_CURRENCY) -> DataFrame:
    """The daily mart job over the day-partitioned staging tables.

    Only the previous day's partition of each staging table is read
    (partition pruning on ``day``), so the job's cost is one day of data
    however long the history grows. The run date's mart partition is
    overwritten; rows breaking the mart's constraints go to rejects.
    """
    day = F.lit(run_date - dt.timedelta(days=1))
    tx = spark.read.parquet(staged_transactions_path).where(F.col("day") == day).drop("day")
    rates = spark.read.parquet(staged_currencies_path).where(F.col("day") == day).drop("day")
    metrics = daily_metrics(eligible_transactions(tx), base_rates(rates, base), base)
    return write_metrics(metrics, mart_path, rejects_path, [run_date])


def global_metrics_all_days(transactions: DataFrame, currencies: DataFrame, base: int = BASE_CURRENCY) -> DataFrame:
    """Metrics for every run date whose previous day has eligible transactions."""
    eligible = eligible_transactions(staged_transactions(transactions))
    return daily_metrics(eligible, base_rates(staged_currencies(currencies), base), base)


# ---------------------------------------------------------------- reports

def country_daily_volume(converted: DataFrame) -> DataFrame:
    return converted.groupBy(F.col("tx_day").alias("day"), "country").agg(
        F.sum("term").cast("double").alias("amount_total"),
        F.count_distinct("operation_id").alias("operations"),
        F.count_distinct("account_number_from").alias("senders"),
    )


def account_daily_activity(converted: DataFrame) -> DataFrame:
    """Per sender and day. Partial aggregation keeps a hot account to one row per task."""
    status = F.col("status")
    return converted.groupBy("account_number_from", F.col("tx_day").alias("day")).agg(
        F.count_distinct(F.when(status == "done", F.col("operation_id"))).alias("done_operations"),
        F.count_distinct(F.when(status == "chargeback", F.col("operation_id"))).alias("chargeback_operations"),
        F.sum("term").cast("double").alias("net_amount_base"),
    )


def top_senders_per_day(activity: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the largest net volume per day.

    ``row_number() <= k`` lets Spark keep only k rows per day in each task
    before the shuffle (a window group limit), so a day is never sorted whole.
    """
    w = Window.partitionBy("day").orderBy(F.col("net_amount_base").desc(), F.col("account_number_from").asc())
    ranked = activity.where(F.col("net_amount_base").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("day", "rank", "account_number_from", "net_amount_base")


def chargeback_share_daily(staged: DataFrame) -> DataFrame:
    status = F.col("status")
    rows = staged.where((F.col("account_number_from") > 0) & status.isin(ELIGIBLE_STATUSES))
    out = rows.groupBy(F.to_date("transaction_dt").alias("day"), "currency_code").agg(
        F.count_distinct(F.when(status == "done", F.col("operation_id"))).alias("done_operations"),
        F.count_distinct(F.when(status == "chargeback", F.col("operation_id"))).alias("chargeback_operations"),
    )
    share = F.when(F.col("done_operations") > 0,
                   F.col("chargeback_operations") / F.col("done_operations"))
    return out.withColumn("chargeback_share", share.cast("double"))


def transaction_type_daily_mix(staged: DataFrame) -> DataFrame:
    return staged.groupBy(F.to_date("transaction_dt").alias("day"), "currency_code", "transaction_type", "status").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("amount").alias("amount_sum"))


def operation_final_status(staged: DataFrame) -> DataFrame:
    """Status of the latest row of each operation; ties at that time go to the greatest status."""
    latest = F.max(F.struct("transaction_dt", "status"))
    return staged.groupBy("operation_id", "account_number_from", "account_number_to").agg(
        latest.getField("status").alias("final_status"),
        F.min("transaction_dt").alias("first_dt"),
        F.max("transaction_dt").alias("last_dt"),
        F.count(F.lit(1)).alias("status_rows"),
    )


def approx_amount_quantiles(staged: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 99th percentile of completed amounts, by a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded summary per group and merges them,
    so a large group never sits whole in one task. With ``accuracy`` 10000
    the rank error is at most n/10000.
    """
    rows = staged.where((F.col("status") == "done") & (F.col("account_number_from") > 0))
    out = rows.groupBy(F.to_date("transaction_dt").alias("day"), "currency_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("amount", [0.5, 0.99], accuracy).alias("q"),
    )
    return out.select("day", "currency_code", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99"))


def account_statements(staged: DataFrame) -> DataFrame:
    """Money received and sent per account, currency and day, with the running balance.

    Each movement enters one account and leaves another; a chargeback moves the
    money back. Sums per day come first, so the running total sorts one row per
    day of an account however busy it is.
    """
    rows = staged.where(F.col("status").isin(ELIGIBLE_STATUSES) & (F.col("account_number_from") > 0)).distinct()
    amount, zero = F.col("amount").cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)")
    back = F.col("status") == "chargeback"
    sides = F.array(
        F.struct(F.col("account_number_from").alias("account_number"), F.when(back, amount).otherwise(zero).alias("received"),
                 F.when(back, zero).otherwise(amount).alias("sent")),
        F.struct(F.col("account_number_to").alias("account_number"), F.when(back, zero).otherwise(amount).alias("received"),
                 F.when(back, amount).otherwise(zero).alias("sent")))
    moves = rows.select("currency_code", F.to_date("transaction_dt").alias("day"), F.inline(sides))
    days = moves.where(F.col("account_number") > 0).groupBy("account_number", "currency_code", "day").agg(
        F.sum("received").alias("received"), F.sum("sent").alias("sent"))
    so_far = Window.partitionBy("account_number", "currency_code").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("balance", F.sum(F.col("received") - F.col("sent")).over(so_far).cast("decimal(38,0)"))


def chargeback_cohorts(staged: DataFrame) -> DataFrame:
    """Share of the operations paid on a day that were charged back after so many days, per currency."""
    at, paid_at = F.col("transaction_dt"), F.col("paid_at")
    backs = F.collect_set(F.when(F.col("status") == "chargeback", at))  # an operation has few rows
    operations = staged.where((F.col("account_number_from") > 0) & F.col("status").isin(ELIGIBLE_STATUSES)).groupBy(
        "operation_id", "account_number_from", "account_number_to", "currency_code").agg(
        F.min(F.when(F.col("status") == "done", at)).alias("paid_at"), backs.alias("backs"))
    back_at = F.array_min(F.filter("backs", lambda t: t >= paid_at))
    cohorts = operations.where(paid_at.isNotNull()).groupBy(
        F.to_date(paid_at).alias("paid_day"), "currency_code", F.date_diff(back_at, paid_at).alias("days_later")).agg(
        F.count(F.lit(1)).alias("rows"))
    cohort = Window.partitionBy("paid_day", "currency_code")
    so_far = cohort.orderBy(F.col("days_later").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    out = cohorts.select("paid_day", "currency_code", "days_later", F.sum("rows").over(cohort).alias("operations"),
                         F.col("rows").alias("chargebacks"), F.sum("rows").over(so_far).alias("_back"))
    return out.where(F.col("days_later").isNotNull()).withColumn(
        "share_so_far", F.col("_back") / F.col("operations")).drop("_back")


def transaction_key_duplicates(transactions: DataFrame) -> DataFrame:
    """Operation ids on more than one row of the source table, as stored."""
    per_row = transactions.groupBy(*TRANSACTION_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    out = per_row.groupBy("operation_id").agg(
        F.sum("copies").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.array_sort(F.collect_set("status")).alias("statuses"),
    )
    return out.where(F.col("row_count") > 1)


def duplicate_rate_keys(currencies: DataFrame) -> DataFrame:
    rows = currencies.where(F.col("currency_code").isNotNull() & F.col("currency_code_with").isNotNull())
    out = rows.groupBy(F.to_date("date_update").alias("rate_date"), "currency_code", "currency_code_with").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("currency_with_div").alias("distinct_rates"),
    )
    return out.where(F.col("row_count") > 1)


def missing_rate_days(transactions: DataFrame, currencies: DataFrame, base: int = BASE_CURRENCY) -> DataFrame:
    """Days and non-base currencies with eligible rows but no usable base rate."""
    eligible = eligible_transactions(staged_transactions(transactions)).where(F.col("currency_code") != base)
    counts = eligible.groupBy("tx_day", "currency_code").agg(F.count(F.lit(1)).alias("transactions"))
    usable = base_rates(staged_currencies(currencies), base).where(F.col("rate").isNotNull()) \
        .select("currency_code", "tx_day").distinct()
    missing = counts.join(usable, ["tx_day", "currency_code"], "left_anti")
    return missing.select(F.col("tx_day").alias("day"), "currency_code", "transactions")


# ---------------------------------------------------------------- jobs over a data folder

DEFAULT_RUN_DATE = dt.date(2023, 4, 16)


def transaction_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transaction_rejects(read_table(spark, tables_dir, "transactions"))


def currency_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return currency_rejects(read_table(spark, tables_dir, "currencies"))


def converted_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, c = _load_inputs(spark, tables_dir)
    return converted_transactions(t, c).drop("tx_day", "country", "term")


def global_metrics_day_job(spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """One run date's metrics from the previous day's rows, written to a fresh mart (rejects aside)."""
    area = fresh_area(spark, "global_metrics")
    return write_metrics(global_metrics_for_day(*_load_inputs(spark, tables_dir), run_date),
                         f"{area}/global_metrics", f"{area}/global_metrics_rej", [run_date])


def global_metrics_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run date in one job, each date's mart partition overwritten."""
    t, c = _load_inputs(spark, tables_dir)
    area = fresh_area(spark, "global_metrics")
    return write_metrics(global_metrics_all_days(t, c), f"{area}/global_metrics", f"{area}/global_metrics_rej")


def global_metrics_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, c = _load_inputs(spark, tables_dir)
    checked = metric_checks(global_metrics_all_days(t, c))
    return checked.where(F.size("bad_columns") > 0).select("date_update", "currency_from", "bad_columns")


def missing_rate_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_rate_days(*_load_inputs(spark, tables_dir))


def country_daily_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_daily_volume(converted_transactions(*_load_inputs(spark, tables_dir)))


def account_daily_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return account_daily_activity(converted_transactions(*_load_inputs(spark, tables_dir)))


def top_senders_per_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_senders_per_day(account_daily_activity(converted_transactions(*_load_inputs(spark, tables_dir))))


def chargeback_share_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chargeback_share_daily(staged_transactions(read_table(spark, tables_dir, "transactions")))


def transaction_type_daily_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transaction_type_daily_mix(staged_transactions(read_table(spark, tables_dir, "transactions")))


def operation_final_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return operation_final_status(staged_transactions(read_table(spark, tables_dir, "transactions")))


def approx_amount_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_amount_quantiles(staged_transactions(read_table(spark, tables_dir, "transactions")))


def transaction_key_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transaction_key_duplicates(read_table(spark, tables_dir, "transactions"))


def duplicate_rate_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_rate_keys(read_table(spark, tables_dir, "currencies"))


def account_statements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return account_statements(staged_transactions(read_table(spark, tables_dir, "transactions")))


def chargeback_cohorts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chargeback_cohorts(staged_transactions(read_table(spark, tables_dir, "transactions")))
