"""Exact counts of paying accounts: the reference SQL, and loads in any order."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quayside.plans import active_accounts, banking_sql
from quayside.sources.tables import read_table
from tests.compare import rows_match
from tests.conftest import duck_for, duck_rows
from tests.test_banking import A, B, TX_SCHEMA, ts

COLUMNS = ["currency_code", "day", "accounts_day", "accounts_7_days", "accounts_30_days"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_against_reference_sql(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    want = duck_rows(duck_for(tables_dir), banking_sql.ACTIVE_ACCOUNTS_SQL, COLUMNS)
    ok, difference = rows_match(active_accounts.active_accounts_job(spark, tables_dir).select(COLUMNS).collect(), want)
    assert ok and want, difference


def payment(account, day):
    return (A, account, 2, 430, "usa", "done", "c2c", 5, ts(f"{day} 10:00:00"))


def test_periods_end_and_overlap(spark, tmp_path):
    stored = active_accounts.ActiveAccounts(spark, str(tmp_path))
    assert stored.counts().collect() == []
    rows = [payment(1, "2023-03-01"), payment(1, "2023-03-07"), payment(2, "2023-03-08"), payment(1, "2023-03-14"),
            payment(3, "2023-04-06"), (B, -1, 2, 430, "usa", "done", "c2c", 5, ts("2023-03-09 10:00:00"))]
    stored.take_in(spark.createDataFrame(rows, TX_SCHEMA), 1)
    got = {str(r.day): tuple(r)[2:] for r in stored.counts().collect()}
    assert got == {"2023-03-01": (1, 1, 1), "2023-03-07": (1, 1, 1), "2023-03-08": (1, 2, 2), "2023-03-14": (1, 2, 2),
                   "2023-04-06": (1, 1, 3)}
    stored.take_in(spark.createDataFrame([payment(4, "2023-03-08")], TX_SCHEMA), 2)  # late
    got = {str(r.day): tuple(r)[2:] for r in stored.counts().collect()}
    assert got == {"2023-03-01": (1, 1, 1), "2023-03-07": (1, 1, 1), "2023-03-08": (2, 3, 3), "2023-03-14": (1, 3, 3),
                   "2023-04-06": (1, 1, 4)}


def test_loads_in_any_order_and_repeated(spark, data_root, tmp_path):
    transactions = read_table(spark, os.path.join(data_root, "sf0.001"), "transactions")
    part = F.when(F.col("transaction_dt") >= "2023-04-20", 0).otherwise(1 + F.pmod("account_number_to", F.lit(2)))
    stored = active_accounts.ActiveAccounts(spark, str(tmp_path))
    for number, load in enumerate([0, 2, 1, 2]):
        stored.take_in(transactions.where(part == load), number)
    stored.take_in(transactions.where(part == 0), 0)
    stored.take_in(transactions.limit(0), 9)
    whole = active_accounts.active_accounts(active_accounts.paying_accounts(transactions)).select(COLUMNS).collect()
    ok, difference = rows_match(stored.counts().collect(), whole)
    assert ok and whole, difference
