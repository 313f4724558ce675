"""Reruns into existing tables, and input that breaks its format; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quayside.functions.json import is_json_object, utf8
from quayside.plans import banking, promo
from quayside.sinks.files import write_batch_once
from quayside.sources.settings import cursor_read

DAY = dt.datetime(2023, 4, 15, 10)
TRANSACTION = "operation_id string, account_number_from long, account_number_to long, currency_code long, country string, " \
              "status string, transaction_type string, amount long, transaction_dt timestamp_ntz"
RATE = "date_update timestamp_ntz, currency_code long, currency_code_with long, currency_with_div double"


def transactions(spark, *rows):
    return spark.createDataFrame([(f"{i:08d}-0000-0000-0000-000000000000", 1, 2, code, "x", "done", "pay", amount, at)
                                  for i, (code, amount, at) in enumerate(rows)], TRANSACTION)


@pytest.mark.parametrize("text, single", [
    ('{"a":1}', True), (' {"a":{"b":[1]}} \n', True), ("{}", True), ('{"a":1}{"b":2}', False), ('{"a":1}}', False), ("{'a':1}", False),
    ('{"a":"x\ny"}', False), ('{"a":1},{"b":2}', False), ('{"a":1},"b":{"c":1}', False), ('{"a":1}] [{"b":1}', False), ("[1]", False),
    ("7", False), ("", False), (None, False), ('{"a":', False)])
def test_only_one_complete_object_counts(spark, text, single):
    assert spark.createDataFrame([(text,)], "t string").select(is_json_object(F.col("t"))).first()[0] is single


def test_text_cut_inside_a_character_is_malformed_not_fatal(spark):
    rows = spark.createDataFrame([(bytearray('{"a":"é'.encode()[:-1]),)], "value binary")
    assert rows.select(utf8(F.col("value"))).first()[0] == '{"a":"�'


def test_cursor_needs_settings_that_are_json_alone(spark):
    rows = [("1", "a", '{"last_loaded_id": "2023-01-02 03:04:05"}'), ("2", "b", '{"last_loaded_id": "2023-01-02 03:04:05"} x')]
    got = {r.workflow_key: r.cursor for r in cursor_read(spark.createDataFrame(rows, "id string, workflow_key string, workflow_settings string")).collect()}
    assert got == {"a": dt.datetime(2023, 1, 2, 3, 4, 5), "b": dt.datetime(1970, 1, 1)}


def test_mart_rerun_replaces_its_run_date_only(spark, tmp_path):
    paid = transactions(spark, (430, 10, DAY), (420, 5, DAY), (420, 7, DAY + dt.timedelta(days=1)))
    rate = spark.createDataFrame([(DAY, 430, 420, 2.0)], RATE)
    mart, rejects = str(tmp_path / "mart"), str(tmp_path / "rejects")

    def load(rates, run_date):
        got = banking.write_metrics(banking.global_metrics_for_day(paid, rates, run_date), mart, rejects, [run_date])
        return {(r.currency_from, r.amount_total) for r in got.collect()}

    first, second = dt.date(2023, 4, 16), dt.date(2023, 4, 17)
    assert load(rate.limit(0), first) == {(430, None), (420, 5.0)}
    assert load(rate, first) == {(430, 20.0), (420, 5.0)}
    assert load(rate, second) == {(420, 7.0)}
    assert spark.read.parquet(rejects).count() == 0 and spark.read.parquet(mart).count() == 3
    assert load(rate.limit(0), first) == {(430, None), (420, 5.0)}
    assert spark.read.parquet(mart).count() == 2


def test_large_and_small_rates_convert(spark):
    paid = transactions(spark, (430, 10, DAY), (440, 10, DAY))
    rates = spark.createDataFrame([(DAY, 430, 420, 2e8), (DAY, 440, 420, 1.23456789e-9)], RATE)
    got = {r.currency_code: r.amount_base for r in banking.converted_transactions(paid, rates).collect()}
    assert got == {430: 2e9, 440: pytest.approx(1.23456789e-8, rel=1e-12)}


def test_reach_counts_all_active_messages_of_a_campaign(spark):
    active = spark.createDataFrame([("c", "r1"), ("c", "nobody"), ("c", None), ("d", "nobody")], "adv_campaign_id string, restaurant_id string")
    subscribers = spark.createDataFrame([("u1", "r1"), ("u2", "r1"), ("u1", "r1")], "client_id string, restaurant_id string")
    assert [tuple(r) for r in promo.campaign_reach(active, subscribers).collect()] == [("c", 3, 2)]


def test_batch_appears_whole_and_once(spark, tmp_path):
    rows, table = spark.range(3), str(tmp_path / "topic")
    rows.write.parquet(f"{table}/_attempt-lost")  # what an interrupted attempt leaves
    for _ in range(2):
        write_batch_once(rows, table, 4)
    write_batch_once(rows, table, 5)
    assert sorted(map(tuple, spark.read.parquet(table).groupBy("batch_id").count().collect())) == [(4, 3), (5, 3)]
