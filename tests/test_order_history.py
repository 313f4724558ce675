"""The history of order states: the reference SQL, the satellites at any time, and loads one after another."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quayside.plans import order_history, orders, orders_sql, vault
from tests.compare import rows_match
from tests.conftest import duck_for, duck_rows

COLUMNS = ["order_id", "valid_from", "valid_to", "status", "cost", "payment"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_against_reference_sql(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    want = duck_rows(duck_for(tables_dir), orders_sql.ORDER_STATE_HISTORY_SQL, COLUMNS)
    ok, difference = rows_match(order_history.order_state_history_job(spark, tables_dir).select(COLUMNS).collect(), want)
    assert ok and want, difference


def test_loads_close_periods_and_match_the_satellites(spark, data_root, tmp_path):
    stage = orders.orders_stage(orders.build_stage(spark, os.path.join(data_root, "sf0.001")))
    history = order_history.OrderHistory(spark, str(tmp_path / "states"))
    times = [row[0] for row in stage.select(F.explode(F.percentile_approx("timestamp", [0.4, 0.7, 1.0]))).collect()]
    at = F.col("timestamp")
    for number, (after, until) in enumerate(zip([None, *times], times)):
        load = stage.where((at <= F.lit(until)) & (F.lit(True) if after is None else at > F.lit(after)))
        history.take_in(load, number)
        history.take_in(load, number)
        history.take_in(load, 10 + number)
        if number == 1:
            history.compact()
    periods = history.periods().cache()
    for time in times:
        held = periods.where((F.col("valid_from") <= F.lit(time)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(time))))
        then = vault.Vault(stage.where(at <= F.lit(time)))
        satellites = then.table("s_order_status").join(then.table("s_order_cost"), "order_id")
        columns = ["order_id", "status", "cost", "payment"]
        ok, difference = rows_match(held.select(columns).collect(), satellites.select(columns).collect())
        assert ok, difference
    assert periods.where("valid_to IS NOT NULL").count() > 0


def test_same_states_and_same_times(spark):
    rows = [(1, "OPEN", None, None, 1, 0), (1, "OPEN", None, None, 2, 1), (1, "CLOSED", 2, None, 3, 2), (1, "OPEN", None, None, 3, 3),
            (1, "CLOSED", 2, None, 4, 4), (1, "OPEN", None, None, 5, 5), (2, None, None, None, 1, 6)]
    states = spark.createDataFrame(rows, "order_id long, status string, cost int, payment int, timestamp int, offset long").select(
        "order_id", *order_history.STATE, F.struct("timestamp", "offset").alias(vault.SEQ))
    got = order_history.state_changes(states).select("order_id", "status", f"{vault.SEQ}.timestamp").collect()
    assert sorted(map(tuple, got), key=repr) == [(1, "CLOSED", 4), (1, "OPEN", 1), (1, "OPEN", 5), (2, None, 1)]
