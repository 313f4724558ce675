"""Every order query against its reference SQL, on the scale-0.01 and odd tables."""

from __future__ import annotations

import json
import os

import pytest

from quayside.plans import marts, order_reports, orders, orders_sql, vault
from quayside.streaming import orders as orders_stream
from tests.compare import rows_match
from tests.conftest import duck_for, duck_rows

BATCH_CASES = {
    "order_malformed_messages": orders.order_malformed_messages_job,
    "stale_order_landings": orders.stale_order_landings_job,
    "user_profiles": orders.user_profiles_job,
    "restaurant_menus": orders.restaurant_menus_job,
    "restaurant_menu_conflicts": orders.restaurant_menu_conflicts_job,
    "order_enrichment_rejects": orders.order_enrichment_rejects_job,
    "orders_stage": orders.orders_stage_job,
    "order_lines": vault.order_lines_job,
    "order_line_hub_keys": vault.order_line_hub_keys_job,
    "user_category_counters": marts.user_category_counters_job,
    "product_counters_from_vault": marts.product_counters_from_vault_job,
    "category_counters_from_vault": marts.category_counters_from_vault_job,
    "restaurant_daily_orders": order_reports.restaurant_daily_orders_job,
    "top_products_per_restaurant": order_reports.top_products_per_restaurant_job,
    "user_order_summary": order_reports.user_order_summary_job,
    **{name: getattr(vault, f"{name}_job") for name in vault.VAULT_TABLES},
}
STREAM_CASES = {
    "orders_vault": orders_stream.orders_vault_job,
    "orders_marts": orders_stream.orders_marts_job,
    "orders_end_to_end": orders_stream.orders_end_to_end_job,
}


def _folder(data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    return path


@pytest.mark.parametrize("name", sorted(BATCH_CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_batch_query_matches_reference_sql(spark, data_root, name, folder):
    tables = _folder(data_root, folder)
    got = BATCH_CASES[name](spark, tables)
    expected = duck_rows(duck_for(tables), getattr(orders_sql, f"{name.upper()}_SQL"), got.columns)
    ok, why = rows_match(got.collect(), expected)
    assert ok, why


@pytest.mark.parametrize("name", sorted(STREAM_CASES))
def test_stream_query_matches_reference_sql(spark, sf001, name):
    got = STREAM_CASES[name](spark, sf001)
    expected = duck_rows(duck_for(sf001), getattr(orders_sql, f"{name.upper()}_SQL"), got.columns)
    ok, why = rows_match(got.collect(), expected)
    assert ok, why


def test_landing_payload_keeps_every_member(spark, sf001):
    got = orders.order_events_landing_job(spark, sf001).collect()
    expected = duck_rows(duck_for(sf001), orders_sql.ORDER_EVENTS_LANDING_SQL,
                         ["object_id", "object_type", "sent_dttm", "payload"])

    def parsed(rows):
        return [(r[0], r[1], r[2], json.dumps(json.loads(r[3]), sort_keys=True) if r[3] else None) for r in rows]

    ok, why = rows_match(parsed(got), parsed(expected))
    assert ok, why
