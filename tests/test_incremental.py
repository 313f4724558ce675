"""Incremental staging loads: ties at the limit, full-precision cursors, crash safety."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quayside.plans import banking, incremental, incremental_sql
from quayside.sources.settings import cursor_read
from tests.compare import rows_match
from tests.conftest import duck_for, duck_rows
from tests.test_banking import TX_SCHEMA

SETTINGS_SCHEMA = "id string, workflow_key string, workflow_settings string"


def tx(op_suffix: str, at: str):
    return (f"aaaaaaaa-0000-0000-0000-00000000000{op_suffix}", 1, 2, 420, "usa", "done", "c2c", 10,
            dt.datetime.fromisoformat(at))


def _area(spark, folder, settings_rows):
    settings = spark.createDataFrame(settings_rows, SETTINGS_SCHEMA)
    return incremental.StagingArea(spark, f"{folder}/stage", settings)


def test_cursor_read_rules(spark):
    rows = [("2", "w1", '{"last_loaded_id": "2023-04-20 12:00:00.123456"}'),
            ("1", "w1", '{"last_loaded_id": "2023-04-20 12:00:00"}'),   # smallest id wins
            ("3", "w2", "not json"),
            ("4", "w3", '{"other": 1}'),
            ("5", "w4", '{"last_loaded_id": "2023-04-20"}')]
    got = {r.workflow_key: r.cursor for r in cursor_read(spark.createDataFrame(rows, SETTINGS_SCHEMA)).collect()}
    epoch = dt.datetime(1970, 1, 1)
    assert got == {"w1": dt.datetime(2023, 4, 20, 12), "w2": epoch, "w3": epoch, "w4": epoch}


def test_ties_are_never_split_and_cursor_keeps_precision(spark, tmp_path):
    source = spark.createDataFrame([tx("1", "2022-10-01 10:00:01.500"), tx("2", "2022-10-01 10:00:02.500"),
                                    tx("3", "2022-10-01 10:00:02.500"), tx("4", "2022-10-01 10:00:45")], TX_SCHEMA)
    area = _area(spark, str(tmp_path), [("1", incremental.TRANSACTIONS_WORKFLOW, "{}")])
    store = area.cursors

    def run():
        return incremental.run_load(spark, source, incremental.TRANSACTIONS_LOAD, store,
                                    area.staged("t"), area.rejects("t"), limit=2)

    first = run()
    assert first.count() == 3
    assert store.get(incremental.TRANSACTIONS_WORKFLOW) == dt.datetime(2022, 10, 1, 10, 0, 2, 500000)
    second = run()
    assert second.count() == 1
    assert store.get(incremental.TRANSACTIONS_WORKFLOW) == dt.datetime(2022, 10, 1, 10, 0, 45)
    assert run() is None
    assert store.get(incremental.TRANSACTIONS_WORKFLOW) == dt.datetime(2022, 10, 1, 10, 0, 45)
    assert incremental.read_staged(spark, area.staged("t")).count() == 4


def test_crash_before_cursor_save_adds_no_duplicates(spark, tmp_path):
    source = spark.createDataFrame([tx("1", "2022-10-01 10:00:00"), tx("2", "2022-10-01 11:00:00")], TX_SCHEMA)
    area = _area(spark, str(tmp_path), [("1", incremental.TRANSACTIONS_WORKFLOW, "{}")])
    store = area.cursors
    incremental.run_load(spark, source, incremental.TRANSACTIONS_LOAD, store, area.staged("t"), area.rejects("t"),
                         save_cursor=False)
    incremental.run_load(spark, source, incremental.TRANSACTIONS_LOAD, store, area.staged("t"), area.rejects("t"))
    assert incremental.read_staged(spark, area.staged("t")).count() == 2


def test_rate_load_rejects(spark, tmp_path):
    rows = [("2022-10-01 00:00:00", "430", "420", "0.9"), ("2022-10-01 00:00:00", "440", "420", "1.7"),
            ("2022-10-01 00:00:00", None, "420", "0.9")]
    src = spark.createDataFrame(rows, "d string, a string, b string, r string").select(
        F.col("d").cast("timestamp_ntz").alias("date_update"), F.col("a").cast("bigint").alias("currency_code"),
        F.col("b").cast("bigint").alias("currency_code_with"), F.col("r").cast("double").alias("currency_with_div"))
    area = _area(spark, str(tmp_path), [("1", incremental.CURRENCIES_WORKFLOW, "{}")])
    out = incremental.run_load(spark, src, incremental.CURRENCIES_LOAD, area.cursors,
                               area.staged("c"), area.rejects("c"))
    assert sorted(r.currency_code for r in out.collect()) == [430, 440]
    rej = spark.read.parquet(area.rejects("c")).collect()
    assert [r.bad_columns for r in rej] == [["currency_code"]]


def test_catch_up_does_not_depend_on_limit(spark, sf001, tmp_path):
    source = spark.read.parquet(f"{sf001}/transactions.parquet")
    settings = spark.read.parquet(f"{sf001}/srv_wf_settings.parquet")
    results = []
    for i, limit in enumerate((6000, None)):
        area = incremental.StagingArea(spark, f"{tmp_path}/run{i}", settings)
        results.append(incremental.catch_up(area, source, incremental.TRANSACTIONS_LOAD, "t", limit=limit).collect())
        assert area.cursors.get(incremental.TRANSACTIONS_WORKFLOW) == source.agg(F.max("transaction_dt")).first()[0]
    ok, why = rows_match(results[0], results[1])
    assert ok, why


def test_accepted_plus_rejected_is_the_input(spark, sf001):
    t = spark.read.parquet(f"{sf001}/transactions.parquet")
    assert banking.staged_transactions(t).count() + banking.transaction_rejects(t).count() == t.count()


def test_day_partitioned_write_replaces_only_written_days(spark, tables_dir):
    from quayside.sinks.files import write_day_partitions
    rows = [tx("1", "2022-10-01 10:00:00"), tx("2", "2022-10-02 10:00:00")]
    df = banking.staged_transactions(spark.createDataFrame(rows, TX_SCHEMA)).withColumn(
        "day", F.to_date("transaction_dt"))
    path = f"{tables_dir}/staged"
    write_day_partitions(df, path, "day", ["transaction_dt", "operation_id"])
    write_day_partitions(df.where("day = DATE'2022-10-02'"), path, "day", ["transaction_dt", "operation_id"])
    assert spark.read.parquet(path).count() == 2


SQL_CASES = {
    "cursor_read": (incremental.cursor_read_job, incremental_sql.CURSOR_READ_SQL),
    "transactions_incremental_load": (incremental.transactions_incremental_load_job,
                                      incremental_sql.TRANSACTIONS_INCREMENTAL_LOAD_SQL),
    "transactions_catch_up": (incremental.transactions_catch_up_job, incremental_sql.TRANSACTIONS_CATCH_UP_SQL),
    "currencies_incremental_load": (incremental.currencies_incremental_load_job,
                                    incremental_sql.CURRENCIES_INCREMENTAL_LOAD_SQL),
    "currencies_catch_up": (incremental.currencies_catch_up_job, incremental_sql.CURRENCIES_CATCH_UP_SQL),
    "transactions_day_partitioned_write": (incremental.transactions_day_partitioned_write_job,
                                           incremental_sql.TRANSACTIONS_DAY_PARTITIONED_WRITE_SQL),
    "currencies_day_partitioned_write": (incremental.currencies_day_partitioned_write_job,
                                         incremental_sql.CURRENCIES_DAY_PARTITIONED_WRITE_SQL),
}


def test_matches_reference_sql(spark, sf001):
    con = duck_for(sf001)
    for name, (job, sql) in SQL_CASES.items():
        got = job(spark, sf001)
        ok, why = rows_match(got.collect(), duck_rows(con, sql, got.columns))
        assert ok, f"{name}: {why}"


def test_high_water_mark_is_the_time_of_the_limit_th_row(spark, sf001):
    source = spark.read.parquet(f"{sf001}/transactions.parquet").repartition(7)
    after = dt.datetime(2023, 4, 20, 12)
    newer = source.where(F.col("transaction_dt") > F.lit("2023-04-20 12:00:00").cast("timestamp_ntz"))
    stamps = sorted(r[0] for r in newer.select("transaction_dt").collect())
    for limit in (1, 2, 999, 5000, 14_000, 10**9, None):
        wanted = stamps[min(limit or len(stamps), len(stamps)) - 1]
        assert incremental.high_water_mark(source, "transaction_dt", after, limit) == wanted
    assert incremental.high_water_mark(source, "transaction_dt", dt.datetime(2099, 1, 1), 5) is None


def test_day_partitioned_files_are_time_sorted(spark, sf001):
    import glob
    import os

    import pyarrow.parquet as pq
    written = incremental.transactions_day_partitioned_write_job(spark, sf001)
    root = written.inputFiles()[0].split("/day=")[0].replace("file://", "")
    files = glob.glob(os.path.join(root, "day=*", "*.parquet"))
    assert files
    for path in files:
        table = pq.read_table(path, columns=["transaction_dt", "operation_id"])
        keys = list(zip(table.column("transaction_dt").to_pylist(), table.column("operation_id").to_pylist()))
        assert keys == sorted(keys), path
        day = os.path.basename(os.path.dirname(path)).split("=")[1]
        assert all(str(k[0].date()) == day for k in keys)
