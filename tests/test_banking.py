"""Staging checks and daily metrics: a hand-worked day, then the reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from quayside.plans import banking, banking_sql
from tests.compare import rows_match
from tests.conftest import duck_for, duck_rows, write_table

TX_SCHEMA = ("operation_id string, account_number_from bigint, account_number_to bigint, currency_code bigint, "
             "country string, status string, transaction_type string, amount bigint, transaction_dt timestamp_ntz")
RATE_SCHEMA = "date_update timestamp_ntz, currency_code bigint, currency_code_with bigint, currency_with_div double"

A = "aaaaaaaa-0000-0000-0000-000000000001"
B = "bbbbbbbb-0000-0000-0000-000000000002"
C = "cccccccc-0000-0000-0000-000000000003"
D = "dddddddd-0000-0000-0000-000000000004"
E = "eeeeeeee-0000-0000-0000-000000000005"
FF = "ffffffff-0000-0000-0000-000000000006"


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def day_rows():
    """One day of operations: each row tests one rule of the metrics."""
    def r(op, f, t, cur, st, amt, at):
        return (op, f, t, cur, "usa", st, "c2c", amt, ts(at))

    return [
        r(A, 1, 2, 420, "done", 100, "2022-10-01 10:00:00"),          # base currency
        r(A, 1, 2, 420, "chargeback", 100, "2022-10-01 11:00:00"),    # nets to zero, counted once
        r(B, 1, 3, 420, "done", 50, "2022-10-01 12:00:00"),           # same sender
        r(C, 2, 3, 420, "done", 25, "2022-10-01 23:59:59.999"),       # end of day
        r(D, 1, 23, 430, "done", 200, "2022-10-01 09:00:00"),         # converted
        r(D, 12, 3, 430, "done", 100, "2022-10-01 09:00:00"),         # key collision without separator
        r(E, 5, 6, 440, "done", 70, "2022-10-01 08:00:00"),           # no rate that day
        r(FF, -1, 2, 420, "done", 999, "2022-10-01 13:00:00"),        # system sender: dropped
        (FF, 1, 2, 420, "usa", "queued", "c2c", 999, ts("2022-10-01 14:00:00")),   # status: dropped
        (FF, 1, 2, 420, "usa", "done", "c2c", 999, ts("2022-10-02 00:00:00")),     # next day: dropped
    ]


def day_rates():
    return [(ts("2022-10-01 00:00:00"), 430, 420, 0.9), (ts("2022-10-01 00:00:00"), 430, 410, 2.0),
            (ts("2022-10-02 00:00:00"), 440, 420, 1.1)]


def test_hand_worked_day(spark, tables_dir):
    write_table(spark, tables_dir, "transactions", day_rows(), TX_SCHEMA)
    write_table(spark, tables_dir, "currencies", day_rates(), RATE_SCHEMA)
    got = banking.global_metrics_day_job(spark, tables_dir, dt.date(2022, 10, 2)).collect()
    by_cur = {r.currency_from: r for r in got}
    assert set(by_cur) == {420, 430, 440}
    assert by_cur[420].amount_total == pytest.approx(75.0)
    assert (by_cur[420].cnt_transactions, by_cur[420].cnt_accounts_make_transactions) == (3, 2)
    assert by_cur[420].avg_transactions_per_account == pytest.approx(1.5)
    assert by_cur[430].amount_total == pytest.approx(270.0)
    assert (by_cur[430].cnt_transactions, by_cur[430].cnt_accounts_make_transactions) == (1, 2)
    assert by_cur[430].avg_transactions_per_account == pytest.approx(0.5)
    assert by_cur[440].amount_total is None and by_cur[440].cnt_transactions == 1
    assert all(r.date_update == dt.date(2022, 10, 2) for r in got)


def test_null_total_goes_to_rejects(spark, tables_dir):
    write_table(spark, tables_dir, "transactions", day_rows(), TX_SCHEMA)
    write_table(spark, tables_dir, "currencies", day_rates(), RATE_SCHEMA)
    rejects = banking.global_metrics_rejects_job(spark, tables_dir).collect()
    assert [(r.currency_from, r.bad_columns) for r in rejects] == [(440, ["amount_total"])]


def test_rerun_of_a_day_adds_nothing(spark, tables_dir):
    write_table(spark, tables_dir, "transactions", day_rows(), TX_SCHEMA)
    write_table(spark, tables_dir, "currencies", day_rates(), RATE_SCHEMA)
    t = spark.read.parquet(f"{tables_dir}/transactions.parquet")
    c = spark.read.parquet(f"{tables_dir}/currencies.parquet")
    mart, rej = f"{tables_dir}/mart", f"{tables_dir}/mart_rej"
    first = banking.write_metrics(banking.global_metrics_for_day(t, c, dt.date(2022, 10, 2)), mart, rej).collect()
    again = banking.write_metrics(banking.global_metrics_for_day(t, c, dt.date(2022, 10, 2)), mart, rej).collect()
    assert len(first) == len(again) == 3
    assert spark.read.parquet(mart).count() == 2


def test_backfill_equals_single_days(spark, sf001):
    t = spark.read.parquet(f"{sf001}/transactions.parquet")
    c = spark.read.parquet(f"{sf001}/currencies.parquet")
    allday = banking.global_metrics_all_days(t, c)
    for run_date in (dt.date(2023, 3, 10), dt.date(2023, 4, 16), dt.date(2023, 5, 31)):
        one = banking.global_metrics_for_day(t, c, run_date).collect()
        part = allday.where(f"date_update = DATE'{run_date}'").collect()
        ok, why = rows_match(one, part)
        assert ok, why


def test_check_names_are_sorted_and_unique(spark):
    # A deliberately invalid row, made up for the test.
    bad = [("NOT-A-UUID", None, 2, 420, "x" * 51, "done", "t", 1, ts("2023-01-01 00:00:00"))]
    df = spark.createDataFrame(bad, TX_SCHEMA)
    row = banking.transaction_rejects(df).first()
    assert row.bad_columns == ["account_number_from", "country", "operation_id"]


def test_uuid_check_rejects_trailing_newline(spark):
    rows = [(A + "\n", 1, 2, 420, "usa", "done", "t", 1, ts("2023-01-01 00:00:00")),
            (A.upper(), 1, 2, 420, "usa", "done", "t", 1, ts("2023-01-01 00:00:00"))]
    df = spark.createDataFrame(rows, TX_SCHEMA)
    staged = banking.staged_transactions(df).collect()
    assert [r.operation_id for r in staged] == [A]


SQL_CASES = {
    "global_metrics_backfill": (banking.global_metrics_backfill_job, banking_sql.GLOBAL_METRICS_BACKFILL_SQL),
    "global_metrics_day": (banking.global_metrics_day_job, banking_sql.GLOBAL_METRICS_DAY_SQL),
    "global_metrics_rejects": (banking.global_metrics_rejects_job, banking_sql.GLOBAL_METRICS_REJECTS_SQL),
    "converted_transactions": (banking.converted_transactions_job, banking_sql.CONVERTED_TRANSACTIONS_SQL),
    "missing_rate_days": (banking.missing_rate_days_job, banking_sql.MISSING_RATE_DAYS_SQL),
    "country_daily_volume": (banking.country_daily_volume_job, banking_sql.COUNTRY_DAILY_VOLUME_SQL),
    "account_daily_activity": (banking.account_daily_activity_job, banking_sql.ACCOUNT_DAILY_ACTIVITY_SQL),
    "top_senders_per_day": (banking.top_senders_per_day_job, banking_sql.TOP_SENDERS_PER_DAY_SQL),
    "chargeback_share_daily": (banking.chargeback_share_daily_job, banking_sql.CHARGEBACK_SHARE_DAILY_SQL),
    "transaction_type_daily_mix": (banking.transaction_type_daily_mix_job, banking_sql.TRANSACTION_TYPE_DAILY_MIX_SQL),
    "operation_final_status": (banking.operation_final_status_job, banking_sql.OPERATION_FINAL_STATUS_SQL),
    "transaction_rejects": (banking.transaction_rejects_job, banking_sql.TRANSACTION_REJECTS_SQL),
    "currency_rejects": (banking.currency_rejects_job, banking_sql.CURRENCY_REJECTS_SQL),
    "transaction_key_duplicates": (banking.transaction_key_duplicates_job, banking_sql.TRANSACTION_KEY_DUPLICATES_SQL),
    "duplicate_rate_keys": (banking.duplicate_rate_keys_job, banking_sql.DUPLICATE_RATE_KEYS_SQL),
}


@pytest.mark.parametrize("name", sorted(SQL_CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder):
    import os
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    job, sql = SQL_CASES[name]
    got = job(spark, tables)
    expected = duck_rows(duck_for(tables), sql, got.columns)
    ok, why = rows_match(got.collect(), expected)
    assert ok, why


def test_quantiles_rank_within_one_percent(spark, sf001):
    import math
    from pyspark.sql import functions as F
    staged = banking.staged_transactions(spark.read.parquet(f"{sf001}/transactions.parquet"))
    q = banking.approx_amount_quantiles(staged).collect()
    rows = staged.where("status = 'done' AND account_number_from > 0") \
        .groupBy(F.to_date("transaction_dt").alias("day"), "currency_code") \
        .agg(F.sort_array(F.collect_list("amount")).alias("a")).collect()
    amounts = {(r.day, r.currency_code): r.a for r in rows}
    for r in q:
        a = amounts[(r.day, r.currency_code)]
        assert r.n == len(a)
        tol = max(1, 0.01 * r.n)
        for value, p in ((r.p50, 0.5), (r.p99, 0.99)):
            target = math.ceil(p * r.n)
            ranks = [i + 1 for i, v in enumerate(a) if v == value]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_daily_load_reads_one_day_of_staged_partitions(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from quayside.sinks.files import write_day_partitions
    t = spark.read.parquet(f"{sf001}/transactions.parquet")
    c = spark.read.parquet(f"{sf001}/currencies.parquet")
    tx_path, rate_path = str(tmp_path / "stg_tx"), str(tmp_path / "stg_rates")
    write_day_partitions(banking.staged_transactions(t).withColumn("day", F.to_date("transaction_dt")), tx_path,
                         "day", ["transaction_dt", "operation_id"])
    write_day_partitions(banking.staged_currencies(c).withColumn("day", F.to_date("date_update")), rate_path,
                         "day", ["date_update"])
    run_date = dt.date(2023, 4, 16)
    got = banking.global_metrics_load(spark, tx_path, rate_path, str(tmp_path / "mart"), str(tmp_path / "rej"),
                                      run_date)
    ok, why = rows_match(got.collect(), banking.global_metrics_for_day(t, c, run_date).collect())
    assert ok, why
    scan = spark.read.parquet(tx_path).where(F.col("day") == F.lit(dt.date(2023, 4, 15)))
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
