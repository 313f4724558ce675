"""Compaction of appended tables: one stored row per key, whatever is retried or interrupted. All rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quayside.plans import vault
from quayside.sinks import compaction
from quayside.sinks.files import write_batch_once
from quayside.streaming import orders as orders_stream
from tests.compare import rows_match
from tests.test_orders import hand_case


def totals(rows):
    return rows.groupBy("k").agg(F.sum("n").alias("n"))


def load(spark, table, batch_id, *rows):
    write_batch_once(spark.createDataFrame(rows, "k string, n long"), table, batch_id)


def stored(spark, table):
    return sorted(map(tuple, compaction.stored_rows(spark, table).collect()))


def test_batches_count_once_and_later_loads_go_on(spark, tmp_path):
    table = str(tmp_path / "t")
    load(spark, table, 1, ("a", 1), ("b", 1))
    load(spark, table, 7, ("a", 2))
    compaction.compact(spark, table, totals)
    compaction.compact(spark, table, totals)
    assert stored(spark, table) == [("a", 3), ("b", 1)]
    assert len(compaction.child_folders(spark, compaction.snapshots_path(table))) == 1  # the second had nothing to do
    load(spark, table, 7, ("a", 2))
    load(spark, table, 8, ("b", 5))
    assert stored(spark, table) == [("a", 3), ("b", 1), ("b", 5)]
    compaction.compact(spark, table, totals)
    assert stored(spark, table) == [("a", 3), ("b", 6)]
    assert {path.rsplit("/", 1)[1] for path in compaction.replaced_folders(spark, table)} == {"batch_id=1", "batch_id=7", "batch_id=8", "1"}


def test_a_folded_batch_written_again_after_cleaning_is_ignored(spark, tmp_path):
    table = tmp_path / "t"
    load(spark, str(table), 1, ("a", 1))
    compaction.compact(spark, str(table), totals)
    (table / "batch_id=1").rename(tmp_path / "cleaned away")
    load(spark, str(table), 1, ("a", 1))
    assert stored(spark, str(table)) == [("a", 1)]


def test_an_interrupted_compaction_changes_nothing(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "t")
    load(spark, table, 1, ("a", 1))
    load(spark, table, 2, ("a", 1))

    def crash(*_):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(compaction, "rename_folder", crash)
        with pytest.raises(InterruptedError):
            compaction.compact(spark, table, totals)
    assert stored(spark, table) == [("a", 1), ("a", 1)]
    compaction.compact(spark, table, totals)
    assert stored(spark, table) == [("a", 2)]


def test_order_tables_say_the_same_after_compaction(spark, tmp_path):
    messages, entries = hand_case(spark)[:2]
    chain = orders_stream.OrderChain(str(tmp_path / "chain"))
    incoming = str(tmp_path / "incoming")
    tables = orders_stream.ChainTables(spark, chain)

    def contents():
        return {"landing": tables.landing(), "products": tables.product_counters(), "categories": tables.category_counters(),
                **{name: tables.vault.table(name) for name in vault.VAULT_TABLES}}

    for part in ("offset <= 3", "offset > 3"):
        messages.where(part).write.mode("append").parquet(incoming)
        orders_stream.run_chain(spark, spark.readStream.schema(messages.schema).parquet(incoming), entries, chain)
        before = {name: df.collect() for name, df in contents().items()}
        tables.compact()
        for name, df in contents().items():
            ok, why = rows_match(df.collect(), before[name])
            assert ok, f"{name}: {why}"
    sizes = {r.table_name: (r.row_count, r.order_cnt_total) for r in tables.stored_sizes().collect()}
    assert len(sizes) == 17
    assert sizes["order_events"] == (len(before["landing"]), None)
    assert sizes["user_product_counters"] == (len(before["products"]), sum(r.order_cnt for r in before["products"]))
    assert all(sizes[name] == (len(before[name]), None) for name in vault.VAULT_TABLES)
