"""The sketch-based metrics stream: batches, a restart and replayed rows against the exact mart."""

from __future__ import annotations

import pytest

from quayside.plans import banking
from quayside.streaming import metrics
from tests.test_reruns_and_bad_input import DAY, RATE, transactions


def test_stream_with_restart_and_replay_stays_within_bounds(spark, sf001, tmp_path):
    source = spark.read.parquet(f"{sf001}/transactions.parquet")
    rates = spark.read.parquet(f"{sf001}/currencies.parquet")
    topic, out, cp = str(tmp_path / "tx"), str(tmp_path / "out"), str(tmp_path / "cp")
    cut = "transaction_dt < TIMESTAMP_NTZ'2023-04-10 00:00:00'"
    source.where(cut).repartition(2).write.parquet(topic)

    def drain():
        stream = spark.readStream.schema(source.schema).option("maxFilesPerTrigger", 1).parquet(topic)
        metrics.start_metrics_stream(stream, rates, out, cp).awaitTermination()

    drain()
    source.where(f"NOT ({cut})").repartition(2).write.mode("append").parquet(topic)
    drain()
    got = {(r.date_update, r.currency_from): r for r in metrics.current_metrics(spark, out).collect()}
    exact = {(r.date_update, r.currency_from): r for r in banking.global_metrics_all_days(source, rates).collect()}
    assert set(got) == set(exact)
    for key, e in exact.items():
        g = got[key]
        if e.amount_total is None:
            assert g.amount_total is None
        else:
            assert g.amount_total == pytest.approx(e.amount_total, rel=1e-9)
        assert g.cnt_transactions == pytest.approx(e.cnt_transactions, rel=0.02)
        assert g.cnt_accounts_make_transactions == pytest.approx(e.cnt_accounts_make_transactions, rel=0.02)
        assert g.avg_transactions_per_account == pytest.approx(e.avg_transactions_per_account, rel=0.04)


def test_duplicated_rows_leave_the_sketches_unchanged(spark, sf001):
    source = spark.read.parquet(f"{sf001}/transactions.parquet")
    rates = spark.read.parquet(f"{sf001}/currencies.parquet")
    once = {(r.date_update, r.currency_from): r for r in metrics.approx_daily_metrics(source, rates).collect()}
    twice = metrics.approx_daily_metrics(source.unionByName(source), rates).collect()
    for r in twice:
        o = once[(r.date_update, r.currency_from)]
        assert (r.cnt_transactions, r.cnt_accounts_make_transactions) == \
            (o.cnt_transactions, o.cnt_accounts_make_transactions)


def test_a_rebuild_into_the_same_folder_replaces_the_rows(spark, tmp_path):
    rates = spark.createDataFrame([], RATE)
    for run, amount in enumerate((5, 3, 9)):  # made-up payments; each rebuild has a checkpoint of its own
        topic = str(tmp_path / f"tx{run}")
        paid = transactions(spark, (420, amount, DAY))
        paid.write.parquet(topic)
        metrics.start_metrics_stream(spark.readStream.schema(paid.schema).parquet(topic), rates, str(tmp_path / "out"),
                                     str(tmp_path / f"cp{run}")).awaitTermination()
        assert [r.amount_total for r in metrics.current_metrics(spark, str(tmp_path / "out")).collect()] == [amount]
