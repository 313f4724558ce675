"""Results must not depend on the session time zone: times are UTC wall-clock values."""

from __future__ import annotations

import pytest

from quayside.plans import banking, banking_sql, incremental, incremental_sql, orders_sql, promo, promo_sql, vault
from tests.compare import rows_match
from tests.conftest import duck_for, duck_rows

CASES = [
    (banking.global_metrics_backfill_job, banking_sql.GLOBAL_METRICS_BACKFILL_SQL),
    (incremental.cursor_read_job, incremental_sql.CURSOR_READ_SQL),
    (incremental.transactions_incremental_load_job, incremental_sql.TRANSACTIONS_INCREMENTAL_LOAD_SQL),
    (promo.active_campaigns_job, promo_sql.ACTIVE_CAMPAIGNS_SQL),
    (vault.h_order_job, orders_sql.H_ORDER_SQL),
]


@pytest.mark.parametrize("case", range(len(CASES)))
def test_results_hold_in_another_session_zone(spark, sf001, case):
    job, sql = CASES[case]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = job(spark, sf001)
        got, columns = df.collect(), df.columns
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    ok, why = rows_match(got, duck_rows(duck_for(sf001), sql, columns))
    assert ok, why
