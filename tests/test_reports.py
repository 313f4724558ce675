"""Reports and documents over small hand-worked inputs; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from quayside.plans import banking, order_reports, orders, promo
from quayside.sources.documents import restaurant_menus, user_profiles

STAGED = ("operation_id string, account_number_from long, account_number_to long, currency_code long, country string, "
          "status string, transaction_type string, amount long, transaction_dt timestamp_ntz")
ORDER = ("object_id long, payload struct<date: timestamp_ntz, user: struct<id: string>, products: array<struct<id: string>>>")


def at(day, hour=0):
    return dt.datetime(2023, 3, day, hour)


def payment(operation, sender, receiver, status, amount, when, currency=420):
    return (operation, sender, receiver, currency, "x", status, "pay", amount, when)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_statements_balance_over_days(spark):
    paid = payment("a", 1, 2, "done", 10, at(1))
    staged = spark.createDataFrame([
        paid, paid, payment("b", 2, 0, "done", 4, at(3)), payment("a", 1, 2, "chargeback", 10, at(3)),
        payment("c", 1, 1, "done", 5, at(2)), payment("d", -1, 2, "done", 99, at(2)), payment("e", 1, 2, "queued", 99, at(2))], STAGED)
    got = [(r.account_number, r.day.day, int(r.received), int(r.sent), int(r.balance)) for r in banking.account_statements(staged).collect()]
    assert sorted(got) == [(1, 1, 0, 10, -10), (1, 2, 5, 5, -10), (1, 3, 10, 0, 0), (2, 1, 10, 0, 10), (2, 3, 0, 14, -4)]


def test_cohorts_take_the_first_chargeback_after_payment(spark):
    staged = spark.createDataFrame([
        payment("a", 1, 2, "done", 1, at(1, 23)), payment("a", 1, 2, "chargeback", 1, at(2)), payment("a", 1, 2, "chargeback", 1, at(9)),
        payment("b", 1, 2, "done", 1, at(1, 5)), payment("b", 1, 2, "chargeback", 1, at(1, 4)), payment("b", 1, 2, "chargeback", 1, at(4)),
        payment("c", 1, 2, "done", 1, at(1)), payment("c", 1, 2, "done", 1, at(2)), payment("d", 1, 2, "done", 1, at(1)),
        payment("e", 1, 2, "chargeback", 1, at(1))], STAGED)
    day = dt.date(2023, 3, 1)
    assert rows(banking.chargeback_cohorts(staged)) == [(day, 420, 1, 4, 1, 0.25), (day, 420, 3, 4, 1, 0.5)]


def test_metrics_count_a_rate_as_often_as_published(spark):
    staged = spark.createDataFrame([
        payment("a", 1, 2, "done", 10, at(1), 430), payment("a", 1, 2, "chargeback", 4, at(1), 430),
        payment("b", 3, 2, "done", 7, at(1)), payment("c", 3, 2, "done", 7, at(1), 440)], STAGED)
    rates = spark.createDataFrame([(430, at(1).date(), 2.0), (430, at(1).date(), 3.0), (430, at(1).date(), None)],
                                  "currency_code long, tx_day date, rate double")
    got = {r.currency_from: (r.amount_total, r.cnt_transactions) for r in
           banking.daily_metrics(banking.eligible_transactions(staged), rates).collect()}
    assert got == {430: (30.0, 1), 420: (7.0, 1), 440: (None, 1)}


def test_retention_by_week(spark):
    current = spark.createDataFrame([(i, (when, (user,), [])) for i, (user, when) in enumerate([
        ("u", at(5)), ("u", at(6)), ("u", at(7)), ("v", at(6)), ("v", at(20)), ("w", at(20)), ("w", None)])], ORDER)
    first, second, third = dt.date(2023, 2, 27), dt.date(2023, 3, 6), dt.date(2023, 3, 20)
    assert rows(order_reports.customer_retention(current)) == [
        (first, 0, 1, 1, 1.0), (first, 1, 1, 1, 1.0), (second, 0, 1, 1, 1.0), (second, 2, 1, 1, 1.0), (third, 0, 1, 1, 1.0)]


def test_pairs_of_products(spark):
    current = spark.createDataFrame([(i, (at(1), ("u",), [(p,) for p in basket])) for i, basket in enumerate([
        ["b", "a", "a", None], ["a", "b", "c"], ["a"], [], ["c"]])], ORDER)
    assert rows(order_reports.products_ordered_together(current)) == [
        ("a", "b", 2, 3, 2, 4 * 2 / 6), ("a", "c", 1, 3, 2, 4 / 6), ("b", "c", 1, 2, 2, 1.0)]


def test_clients_addressed_per_day(spark):
    day = int(dt.datetime(2023, 3, 2, tzinfo=dt.timezone.utc).timestamp())
    sent = spark.createDataFrame([
        ("r", "c1", day - 5 * 86400, day + 1), ("r", "c1", day - 5 * 86400, day + 2), ("s", "c2", day - 1, day + 1),
        ("s", "c3", day, day + 1), ("r", "c4", None, day), ("r", None, 0, 2 * day), ("r", "c5", day - 1, day)],
        "restaurant_id string, adv_campaign_id string, adv_campaign_datetime_start long, adv_campaign_datetime_end long")
    follow = spark.createDataFrame([("u", "r"), ("u", "r"), ("u", "s"), ("v", "s"), (None, "r"), ("w", None)],
                                   "client_id string, restaurant_id string")
    first, second = dt.date(2023, 3, 1), dt.date(2023, 3, 2)
    assert rows(promo.client_campaign_load(sent, follow, first, dt.date(2023, 3, 9))) == [
        (first, "u", 1, 1), (second, "u", 2, 2), (second, "v", 1, 1)]


def test_a_campaign_of_two_restaurants_counts_once_for_a_client(spark):
    sent = spark.createDataFrame([("r", "both", 0, 9), ("s", "both", 0, 9), ("s", "one", 0, 9)],
                                 "restaurant_id string, adv_campaign_id string, adv_campaign_datetime_start long, adv_campaign_datetime_end long")
    follow = spark.createDataFrame([("u", "r"), ("u", "s"), ("v", "r")], "client_id string, restaurant_id string")
    day = dt.date(1970, 1, 1)
    assert rows(promo.client_campaign_load(sent, follow, day, day)) == [(day, "u", 2, 2), (day, "v", 1, 1)]


def test_document_members_of_other_types_are_null(spark):
    entries = spark.createDataFrame([
        ("r", '{"name": 5, "menu": [{"_id": "a", "name": 7, "price": "12.5"}, 3, {"_id": "a", "name": "é ", "category": "x", "price": 1.25}]}'),
        ("none", '{"name": "n", "menu": []}'), ("text", '{"name": "n", "menu": "[1]"}'), ("u", '{"name": "n", "login": 1}')], "key string, value string")
    got = [(r.position, r.restaurant_name, r.item_id, r.name, r.category, r.price and float(r.price)) for r in restaurant_menus(entries).collect()]
    assert sorted(got, key=lambda r: r[0]) == [(0, None, "a", None, None, None), (1, None, None, None, None, None), (2, None, "a", "é ", "x", 1.25)]
    assert rows(user_profiles(entries)) == [("u", "n", None, None)]


def test_items_take_the_first_menu_entry(spark):
    entries = spark.createDataFrame([
        ("r", '{"name": "R", "menu": [{"_id": "a", "name": "A", "category": "x"}, {"_id": "a", "name": "B", "category": "y"}]}'),
        ("u", '{"name": "U"}')], "key string, value string")
    def message(items):
        return '{"object_id": 1, "payload": {"restaurant": {"id": "r"}, "user": {"id": "u"}%s}}' % items
    values = [message(', "order_items": [{"id": "a", "quantity": 2}]'), message(', "order_items": [{"id": "b"}]'), message("")]
    sent = spark.createDataFrame([(0, i, at(1), b"1", v.encode()) for i, v in enumerate(values)],
                                 "partition int, offset long, timestamp timestamp_ntz, key binary, value binary")
    got = {r.offset: r for r in orders.enrich(orders.decode_order_messages(sent), orders.OrderDimensions(entries)).collect()}
    assert [got[i].reason for i in range(3)] == [None, "unknown_item", None]
    assert [(p.name, p.category, p.quantity) for p in got[0].payload.products] == [("A", "x", 2)] and got[2].payload.products == []
