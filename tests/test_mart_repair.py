"""Rejected totals completed with earlier rates: the reference SQL, and what the mart and its reject table hold."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quayside.plans import banking, banking_sql, mart_repair
from tests.compare import rows_match
from tests.conftest import duck_for, duck_rows
from tests.test_banking import A, B, C, D, RATE_SCHEMA, TX_SCHEMA, ts

COLUMNS = [*banking.METRIC_COLUMNS, "rate", "rate_dt"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_against_reference_sql(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    want = duck_rows(duck_for(tables_dir), banking_sql.REJECTED_METRICS_REPAIR_SQL, COLUMNS)
    ok, difference = rows_match(mart_repair.rejected_metrics_repair_job(spark, tables_dir).select(COLUMNS).collect(), want)
    assert ok and want, difference


def test_rows_move_from_rejects_to_mart_once(spark, tmp_path):
    def paid(operation, currency, day, amount):
        return (operation, 7, 8, currency, "usa", "done", "c2c", amount, ts(f"{day} 09:00:00"))

    transactions = banking.staged_transactions(spark.createDataFrame(
        [paid(A, 420, "2023-03-03", 10), paid(B, 430, "2023-03-03", 100), paid(B, 430, "2023-03-03", 100),
         paid(C, 440, "2023-03-03", 5), paid(D, 430, "2023-03-02", 50)], TX_SCHEMA))
    rates = banking.staged_currencies(spark.createDataFrame(
        [(ts("2023-03-01 00:00:00"), 430, 420, 9.0), (ts("2023-03-02 00:00:00"), 430, 420, 3.0), (ts("2023-03-02 00:00:00"), 430, 420, 2.0),
         (ts("2023-03-03 00:00:00"), 430, 420, None), (ts("2023-03-04 00:00:00"), 440, 420, 7.0)], RATE_SCHEMA))
    mart, rejects = str(tmp_path / "mart"), str(tmp_path / "rejects")
    banking.write_metrics(banking.global_metrics_all_days(transactions, rates), mart, rejects)

    def stored(path):
        return {(str(r.date_update), r.currency_from): r.amount_total for r in spark.read.schema(mart_repair.METRICS).parquet(path).collect()}

    before = stored(mart)
    assert before == {("2023-03-04", 420): 10.0, ("2023-03-03", 430): 250.0}
    got = {r.currency_from: (r.amount_total, r.rate) for r in mart_repair.repair_mart(transactions, rates, mart, rejects).collect()}
    assert got == {430: (400.0, 2.0), 440: (None, None)}
    for _ in range(2):
        assert stored(mart) == before | {("2023-03-04", 430): 400.0}
        assert stored(rejects) == {("2023-03-04", 440): None}
        again = mart_repair.repair_mart(transactions, rates, mart, rejects)
        assert again.where(F.col("amount_total").isNotNull()).count() == 0
