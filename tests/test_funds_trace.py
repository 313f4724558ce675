"""Marked accounts against a walk through all rows in order of time, and hand-worked chains."""

from __future__ import annotations

import os
from itertools import groupby

import pytest

from quayside.plans import banking, funds_trace
from quayside.sources.tables import read_table
from tests.test_banking import A, TX_SCHEMA, ts


def walked(rows):
    """The same marks by going through the rows once; marks of one moment don't pass money on in it."""
    rows = sorted({(r.transaction_dt, r.account_number_from, r.account_number_to, r.status) for r in rows
                   if r.status in ("done", "blocked") and min(r.account_number_from, r.account_number_to) > 0})
    marks = {}
    for at, moment in groupby(rows, key=lambda row: row[0]):
        moment, new = list(moment), {}
        for _, sender, receiver, status in moment:
            if status == "done" and sender in marks and receiver not in marks:
                new.setdefault(receiver, sender)
        new |= {sender: None for _, sender, _, status in moment if status == "blocked" and sender not in marks}
        marks |= {account: (at, by) for account, by in new.items()}
    return {(account, at, by) for account, (at, by) in marks.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_against_a_walk_through_all_rows(spark, data_root, folder):
    staged = banking.staged_transactions(read_table(spark, os.path.join(data_root, folder), "transactions"))
    got = [tuple(row) for row in funds_trace.blocked_funds_trace(staged).collect()]
    want = walked(staged.collect())
    assert len(got) == len(want) and set(got) == want and want


def test_chains_ties_and_loops(spark):
    def row(sender, receiver, status, minute):
        return (A, sender, receiver, 430, "usa", status, "c2c", 5, ts(f"2023-03-01 10:{minute:02}:00"))

    rows = [row(1, 2, "done", 1), row(1, 9, "blocked", 2), row(1, 3, "done", 2), row(1, 4, "done", 3), row(4, 5, "done", 3),
            row(4, 1, "done", 4), row(4, 6, "done", 5), row(1, 6, "done", 5), row(6, 7, "done", 6), row(7, 9, "blocked", 6),
            row(6, -1, "done", 7), row(7, 8, "chargeback", 8), row(6, 5, "done", 9), row(6, 5, "done", 9)]
    got = {r.account_number: (r.marked_at.minute, r.marked_by)
           for r in funds_trace.blocked_funds_trace(spark.createDataFrame(rows, TX_SCHEMA)).collect()}
    assert got == {1: (2, None), 4: (3, 1), 6: (5, 1), 7: (6, None), 5: (9, 6)}
    assert funds_trace.blocked_funds_trace(spark.createDataFrame([], TX_SCHEMA)).collect() == []
