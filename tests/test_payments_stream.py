"""Payments and rates as two streams: the reference SQL, and files in any order with stops between them."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quayside.plans import banking_sql
from quayside.sources.tables import read_table
from quayside.streaming import payments
from tests.compare import rows_match
from tests.conftest import duck_for, duck_rows
from tests.test_banking import A, B, C, RATE_SCHEMA, TX_SCHEMA, ts

COLUMNS = ["day", "currency_code", "payments", "first_rate_dt", "waited", "longest_wait", "amount_total"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_against_reference_sql(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    want = duck_rows(duck_for(tables_dir), banking_sql.PAYMENTS_AWAITING_RATES_SQL, COLUMNS)
    ok, difference = rows_match(payments.payments_awaiting_rates_job(spark, tables_dir).select(COLUMNS).collect(), want)
    assert ok and want, difference


def test_either_side_may_come_first(spark, tmp_path):
    def paid(operation, currency, at, amount):
        return (operation, 7, 8, currency, "usa", "done", "c2c", amount, ts(at))

    def stream(name, schema):
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / name))

    def deliver(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / name))

    conversion = payments.PaymentConversion(spark, str(tmp_path / "out"))
    deliver("tx", [paid(A, 430, "2023-03-03 09:00:00.5", 100)], TX_SCHEMA)
    deliver("rates", [(ts("2023-03-04 00:00:00"), 430, 420, 3.0)], RATE_SCHEMA)
    conversion.start(stream("tx", TX_SCHEMA), stream("rates", RATE_SCHEMA)).awaitTermination()
    assert conversion.converted().count() == 0 and conversion.set_aside().count() == 1
    deliver("tx", [paid(B, 430, "2023-03-04 09:00:00", 10), paid(C, 440, "2023-03-04 09:00:00", 1)], TX_SCHEMA)
    deliver("rates", [(ts("2023-03-03 10:00:00"), 430, 420, 2.0)] * 2, RATE_SCHEMA)
    for _ in range(2):  # a restart without news repeats nothing
        conversion.start(stream("tx", TX_SCHEMA), stream("rates", RATE_SCHEMA)).awaitTermination()
        assert sorted((r.operation_id, r.amount_base) for r in conversion.converted().collect()) == [(A, 200.0), (A, 200.0), (B, 30.0)]
    assert [r.operation_id for r in conversion.set_aside().collect()] == [C]
    got = {(str(r.day), r.currency_code): tuple(r)[2:] for r in conversion.report().collect()}
    assert got == {("2023-03-03", 430): (1, ts("2023-03-03 10:00:00"), 1, 3599.5, 400.0),
                   ("2023-03-04", 430): (1, ts("2023-03-04 00:00:00"), 0, None, 30.0),
                   ("2023-03-04", 440): (1, None, 0, None, None)}


def test_batches_of_any_size_give_the_same(spark, data_root, tmp_path):
    tables_dir = os.path.join(data_root, "sf0.001")
    for name in ("transactions", "currencies"):
        read_table(spark, tables_dir, name).repartition(4, F.rand(3)).write.parquet(str(tmp_path / f"{name}.parquet"))
    conversion = payments.PaymentConversion(spark, str(tmp_path / "out"))
    streams = [payments.read_topic_stream(spark, str(tmp_path / f"{name}.parquet"), max_files_per_trigger=n)
               for name, n in (("transactions", 1), ("currencies", 2))]
    conversion.start(*streams).awaitTermination()
    want = duck_rows(duck_for(tables_dir), banking_sql.PAYMENTS_AWAITING_RATES_SQL, COLUMNS)
    ok, difference = rows_match(conversion.report().select(COLUMNS).collect(), want)
    assert ok and want, difference
