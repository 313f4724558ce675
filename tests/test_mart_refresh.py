"""The mart after a refresh equals one made from all rows, and only what changed is reported. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from quayside.plans import banking, mart_refresh
from quayside.plans.incremental import StagingArea
from tests.compare import rows_match
from tests.test_incremental import SETTINGS_SCHEMA
from tests.test_reruns_and_bad_input import RATE, transactions

FIRST = dt.datetime(2023, 4, 15, 10)
DAY = dt.timedelta(days=1)


class Bank:
    """Sources that grow between loads."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.area = StagingArea(spark, f"{folder}/staging", spark.createDataFrame([], SETTINGS_SCHEMA))
        self.mart, self.rejects = f"{folder}/mart", f"{folder}/rejects"

    def load(self, paid, rates):
        paid, rates = transactions(self.spark, *paid), self.spark.createDataFrame(rates, RATE)
        changes = mart_refresh.load_and_refresh(self.area, paid, rates, self.mart, self.rejects).collect()
        whole = banking.metric_checks(banking.global_metrics_all_days(paid, rates)).where("size(bad_columns) = 0")
        ok, why = rows_match(self.spark.read.parquet(self.mart).select(*banking.METRIC_COLUMNS).collect(),
                             whole.select(*banking.METRIC_COLUMNS).collect())
        assert ok, why
        return {(str(r.date_update), r.currency_from, r.change, r.amount_total) for r in changes}


def test_only_added_and_changed_rows_return(spark, tmp_path):
    bank = Bank(spark, str(tmp_path))
    paid = [(420, 5, FIRST), (430, 10, FIRST), (420, 7, FIRST + DAY)]
    assert bank.load(paid, []) == {("2023-04-16", 420, "added", 5.0), ("2023-04-17", 420, "added", 7.0)}
    assert bank.load(paid, []) == set()
    late_rate = [(FIRST + 2 * DAY, 430, 420, 3.0), (FIRST, 430, 420, 2.0)]  # the older one has been there from the start
    paid += [(420, 1, FIRST + DAY * 1.2), (430, 10, FIRST + 2 * DAY)]
    assert bank.load(paid, late_rate) == {("2023-04-17", 420, "changed", 8.0), ("2023-04-16", 430, "added", 20.0),
                                          ("2023-04-18", 430, "added", 30.0)}
    assert bank.load(paid, late_rate) == set()


def test_a_refresh_that_dies_is_repeated(spark, tmp_path, monkeypatch):
    bank = Bank(spark, str(tmp_path))
    paid = [(420, 5, FIRST)]
    bank.load(paid, [])

    def crash(*_):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(banking, "write_metrics", crash)
        with pytest.raises(InterruptedError):
            bank.load([*paid, (420, 6, FIRST + DAY)], [])
    assert bank.load([*paid, (420, 6, FIRST + DAY)], []) == {("2023-04-17", 420, "added", 6.0)}
