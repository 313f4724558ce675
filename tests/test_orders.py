"""Order staging, the Data Vault and the counter marts on a hand-worked set of orders."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from quayside.plans import marts, order_reports, orders, vault
from quayside.streaming import orders as orders_stream
from tests.compare import rows_match

BROKER_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp_ntz"
ENTRY_SCHEMA = "key string, value string"

MENU = [{"_id": "p1", "name": "Soup", "price": 5, "category": "Hot"},
        {"_id": "p2", "name": "Tea", "price": 2, "category": "Drinks"},
        {"_id": "p3", "name": "Stew", "price": 9, "category": "Hot"},
        {"_id": "p1", "name": "Other", "price": 1, "category": "Cold"}]


def order_message(seq: int, order: int, user: str, status: str, items: list[tuple[str, int]]):
    """A made-up order message for the tests."""
    payload = {"restaurant": {"id": "r1"}, "date": f"2023-03-0{seq} 10:00:00", "user": {"id": user},
               "order_items": [{"id": i, "name": "as ordered", "price": 1.5, "quantity": q} for i, q in items],
               "cost": 10.25, "payment": 10.25, "final_status": status, "extra_member": [1, 2]}
    value = json.dumps({"object_id": order, "object_type": "order", "sent_dttm": f"2023-03-0{seq} 10:05:00",
                        "payload": payload})
    return (str(order).encode(), value.encode(), "orders", 0, seq, dt.datetime(2023, 3, seq, 10, 6))


def hand_case(spark):
    msgs = [order_message(1, 1, "u1", "OPEN", [("p1", 2), ("p2", 1)]),
            order_message(2, 2, "u1", "CANCELLED", [("p1", 1), ("p3", 4)]),
            order_message(3, 1, "u1", "CLOSED", [("p1", 2)]),
            order_message(4, 3, "u9", "CLOSED", [("p1", 1)]),
            order_message(5, 4, "u1", "CLOSED", [("p9", 1)]),
            order_message(6, 5, "u1", "CLOSED", []),
            # deliberately truncated message, made up for the test
            (b"7", b'{"object_id": 7, "payl', "orders", 0, 7, dt.datetime(2023, 3, 7))]
    # Made-up documents for the test: one user, one restaurant, one unrelated entry.
    entries = [("u1", json.dumps({"_id": "u1", "name": "User One", "update_ts_utc": "2023-01-01 00:00:00"})),
               ("r1", json.dumps({"_id": "r1", "name": "Rest One", "menu": MENU})),
               ("junk", "")]
    return spark.createDataFrame(msgs, BROKER_SCHEMA), spark.createDataFrame(entries, ENTRY_SCHEMA)


@pytest.fixture()
def staged(spark):
    msgs, entries = hand_case(spark)
    decoded = orders.decode_order_messages(msgs)
    enriched_all = orders.enrich(decoded, orders.OrderDimensions(entries)).cache()
    return msgs, entries, decoded, enriched_all


def test_landing_rejects_and_enrichment(spark, staged):
    msgs, _, decoded, enriched_all = staged
    assert [r.offset for r in orders.malformed_order_messages(msgs).collect()] == [7]
    landing = {r.object_id: r for r in orders.order_events_landing(decoded).collect()}
    assert len(landing) == 5
    assert json.loads(landing[1].payload)["final_status"] == "CLOSED"
    assert json.loads(landing[1].payload)["extra_member"] == [1, 2]
    rejects = sorted((r.object_id, r.reason) for r in orders.enrichment_rejects(enriched_all).collect())
    assert rejects == [(3, "unknown_user"), (4, "unknown_item")]
    stage = orders.orders_stage(enriched_all)
    assert stage.count() == 4
    first = stage.where("offset = 1").first().payload
    assert [(p.id, p.name, p.category, p.quantity) for p in first.products] == [
        ("p1", "Soup", "Hot", 2), ("p2", "Tea", "Drinks", 1)]
    assert first.user.login is None and first.user.name == "User One"
    assert stage.where("offset = 6").first().payload.products == []


def test_vault_tables(spark, staged):
    stage = orders.orders_stage(staged[3])
    v = vault.Vault(stage)
    counts = {name: v.table(name).count() for name in vault.VAULT_TABLES}
    assert counts["h_user"] == 1 and counts["h_restaurant"] == 1 and counts["h_order"] == 3
    assert counts["h_product"] == 3 and counts["h_category"] == 2
    assert counts["l_order_user"] == 3 and counts["l_order_product"] == 4
    assert counts["l_product_restaurant"] == 3 and counts["l_product_category"] == 3
    status = {r.order_id: r.status for r in v.table("s_order_status").collect()}
    assert status == {1: "CLOSED", 2: "CANCELLED", 5: "CLOSED"}
    hubs = {name: v.table(name) for name in vault.VAULT_TABLES}
    assert vault.orphan_links(hubs).count() == 0
    keys = v.table("h_user").first().h_user_pk
    assert len(keys) == 36 and keys == keys.lower() and keys.count("-") == 4


def test_counter_marts(spark, staged):
    stage = orders.orders_stage(staged[3])
    v = vault.Vault(stage)
    lines = marts.counter_lines(vault.keyed_orders(stage, keep=["timestamp"]))
    products = marts.product_counter_mart(marts.product_deltas(lines), v.table("h_user"), v.table("h_product"))
    assert {r.product_business_id: r.order_cnt for r in products.collect()} == {"p1": 5, "p2": 1, "p3": 4}
    categories = marts.category_counter_mart(marts.category_deltas(lines), v.table("h_user"))
    assert {r.category_name: r.order_cnt for r in categories.collect()} == {"Hot": 9, "Drinks": 1}
    tables = {n: v.table(n) for n in vault.VAULT_TABLES}
    from_vault = marts.category_counters_from_vault(vault.order_lines(stage), tables)
    assert {r.category_name: r.order_cnt for r in from_vault.collect()} == {"Hot": 9, "Drinks": 1}
    by_name = marts.product_counters_from_vault(vault.order_lines(stage), tables)
    assert {r.product_business_id: r.order_cnt for r in by_name.collect()} == {"p1": 5, "p2": 1, "p3": 4}


def test_split_batches_fold_to_the_same_counters(spark, staged):
    stage = orders.orders_stage(staged[3])
    lines = marts.counter_lines(vault.keyed_orders(stage, keep=["timestamp"]))
    whole = marts.reduce_product_counters(marts.product_deltas(lines))
    parts = [marts.product_deltas(lines.where(F.col("_seq.offset") <= 2)),
             marts.product_deltas(lines.where(F.col("_seq.offset") > 2))]
    folded = marts.reduce_product_counters(parts[0].unionByName(parts[1]))
    ok, why = rows_match(whole.collect(), folded.collect())
    assert ok, why


def test_reports_use_current_state(spark, staged):
    current = order_reports.current_orders(orders.orders_stage(staged[3]))
    daily = {(r.order_date, r.orders, r.closed_orders, r.cancelled_orders) for r in
             order_reports.restaurant_daily_orders(current).collect()}
    assert (dt.date(2023, 3, 3), 1, 1, 0) in daily
    summary = order_reports.user_order_summary(current).first()
    assert (summary.orders, summary.closed_orders) == (3, 2)
    top = order_reports.top_products_per_restaurant(current).collect()
    assert [(r.rank, r.product_id, r.quantity) for r in top] == [(1, "p1", 2)]


def test_enriched_topic_round_trip(spark, staged):
    stage = orders.orders_stage(staged[3])
    published = orders.enriched_topic_messages(stage, keep=list(orders.SEQUENCE))
    value = json.loads(published.where("offset = 1").first().value)
    assert value["payload"]["user"]["login"] is None and "login" in value["payload"]["user"]
    assert value["payload"]["date"] == "2023-03-01 10:00:00"
    back = orders.parse_enriched_topic(published)
    ok, why = rows_match(back.select("object_id", "payload").collect(), stage.select("object_id", "payload").collect())
    assert ok, why


def test_chained_streams_equal_batch_across_restart(spark, sf001, tmp_path):
    source = spark.read.parquet(f"{sf001}/order_messages.parquet")
    entries = spark.read.parquet(f"{sf001}/cache_entries.parquet")
    topic = str(tmp_path / "raw")
    cut = "timestamp < TIMESTAMP_NTZ'2023-04-15 00:00:00'"
    source.where(cut).repartition(2).write.parquet(topic)
    chain = orders_stream.OrderChain(str(tmp_path / "chain"))

    def drain():
        raw = spark.readStream.schema(source.schema).option("maxFilesPerTrigger", 1).parquet(topic)
        orders_stream.run_chain(spark, raw, entries, chain, max_files_per_trigger=1)

    drain()
    source.where(f"NOT ({cut})").repartition(2).write.mode("append").parquet(topic)
    drain()
    drain()
    tables = orders_stream.ChainTables(spark, chain)
    stage = orders.orders_stage(orders.enrich(orders.decode_order_messages(source), orders.OrderDimensions(entries)))
    v = vault.Vault(stage)
    lines = marts.counter_lines(vault.keyed_orders(stage, keep=["timestamp"]))
    expected = marts.category_counter_mart(marts.category_deltas(lines), v.table("h_user"))
    ok, why = rows_match(tables.category_counters().collect(), expected.collect())
    assert ok, why
    expected_products = marts.product_counter_mart(marts.product_deltas(lines), v.table("h_user"),
                                                   v.table("h_product"))
    ok, why = rows_match(tables.product_counters().collect(), expected_products.collect())
    assert ok, why
    for name in ("h_order", "s_order_status", "l_order_product", "s_product_names"):
        ok, why = rows_match(tables.vault.table(name).drop("load_dt").collect(), v.table(name).drop("load_dt").collect())
        assert ok, f"{name}: {why}"
    ok, why = rows_match(tables.landing().collect(), orders.order_events_landing(
        orders.decode_order_messages(source)).collect())
    assert ok, why
    assert spark.read.parquet(chain.path("marts/user_category_counters")).select("batch_id").distinct().count() >= 2
