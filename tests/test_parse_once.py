"""Messages are parsed once per row, however many columns and filters use the parsed value."""

from __future__ import annotations

import pytest

from quayside.plans import marts, orders, vault

USES = {
    "decoded orders": (lambda rows: orders.decode_order_messages(rows), 2),  # the object test and the message
    "enriched orders": (lambda rows: vault.line_rows(orders.parse_enriched_topic(rows)), 1),
    "keyed orders": (lambda rows: marts.counter_lines(vault.parse_keyed_topic(rows)), 1),
}


@pytest.mark.parametrize("use", USES)
def test_each_message_is_parsed_once(spark, use):
    rows = spark.range(1).selectExpr("string(id) AS key", "string(id) AS value", "0 AS partition", "id AS offset",
                                     "timestamp_ntz'2023-03-01 00:00:00' AS timestamp")
    if use == "decoded orders":
        rows = rows.selectExpr("binary(key) AS key", "binary(value) AS value", "partition", "offset", "timestamp")
    read, parses = USES[use]
    plan = read(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == parses
