"""Recommendations on made-up orders whose customers have tastes."""

from __future__ import annotations

import random

import pytest

from quayside.plans import recommendations
from quayside.plans.recommendations import best_new_products, numbered, product_recommendations
from quayside.session import fresh_area

SCHEMA = "user_business_id string, product_business_id string, order_cnt long"


def test_held_out_orders_are_hit_more_often_than_by_popular_products(spark):
    draw = random.Random(6)
    seen, held = [], {}
    for user in range(240):
        taste = user % 8
        liked = [f"t{taste}-{k}" for k in draw.sample(range(12), 7)] + [f"t{draw.randrange(8)}-{draw.randrange(12)}"]
        held[f"u{user}"] = set(liked[:2])
        seen += [(f"u{user}", product, draw.randint(1, 4)) for product in dict.fromkeys(liked[2:]) if product not in held[f"u{user}"]]
    ordered = {(user, product) for user, product, _ in seen}
    got = product_recommendations(spark.createDataFrame(seen, SCHEMA)).collect()
    assert {r.user_business_id for r in got} == set(held) and len(got) == 5 * len(held)
    assert not ordered & {(r.user_business_id, r.product_business_id) for r in got}
    hits = sum(r.product_business_id in held[r.user_business_id] for r in got)

    counts = {}
    for _, product, _ in seen:
        counts[product] = counts.get(product, 0) + 1
    popular = sorted(counts, key=lambda product: (-counts[product], product))
    by_popularity = sum(product in held[user] for user in held for product in [p for p in popular if (user, p) not in ordered][:5])
    assert hits > 3 * by_popularity


def test_customers_with_nearly_everything_and_no_counters(spark):
    rows = [("all", f"p{k}", 1) for k in range(40)] + [("most", f"p{k}", 2) for k in range(37)] + [("new", "p1", None), (None, "p1", 1)]
    got = [(r.user_business_id, r.product_business_id) for r in product_recommendations(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert {p for u, p in got if u == "most"} == {"p37", "p38", "p39"} and "all" not in {u for u, _ in got}
    assert product_recommendations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_numbers_have_no_gaps(spark):
    keys = spark.range(5000).selectExpr("concat('k', id % 3000) AS key")
    assert sorted(r.number for r in numbered(keys, "key", "number").collect()) == list(range(3000))


def _best_of_all(customers, products, count):
    """Every product scored for every customer."""
    rows = []
    for user, taste, ordered in customers:
        scores = sorted((-sum(a * b for a, b in zip(taste, features)), item) for item, features in products if item not in ordered)
        rows += [(user, rank, item, -score) for rank, (score, item) in enumerate(scores[:count], 1)]
    return rows


def _compared_customers(monkeypatch):
    """The number of customers compared with a block, for each time that blocks are searched."""
    sizes, compared = [], recommendations._compared
    monkeypatch.setattr(recommendations, "_compared", lambda asking, *rest: sizes.append(asking.count()) or compared(asking, *rest))
    return sizes


@pytest.mark.parametrize("kind", ["falling lengths", "equal lengths", "equal products", "one block"])
def test_blocks_give_the_best_of_all_products(spark, monkeypatch, kind):
    monkeypatch.setattr(recommendations, "BLOCK_PRODUCTS", 1000 if kind == "one block" else 16)
    monkeypatch.setattr(recommendations, "PART_CUSTOMERS", 7)
    draw = random.Random(3)
    def vector(size):  # sixteenths, so that all sums are exact and many scores are equal
        return [float(draw.choice((-1, 1)) * size) if kind == "equal lengths" else draw.randint(-16, 16) * size / 16 for _ in range(3)]
    products = [(item, [0.5, -1.0, 0.25] if kind == "equal products" else vector(1 if kind == "equal lengths" else 2.0 ** -(item % 7))) for item in range(150)]
    customers = [(user, vector(1), draw.sample(range(150), draw.choice((1, 5, 60)))) for user in range(40)]
    customers += [(40, vector(1), list(range(150))), (41, vector(1), list(range(3, 150))), (42, [0.0] * 3, [0, 2])]
    got = best_new_products(spark.createDataFrame(customers, "user int, features array<float>, ordered array<int>"),
                            spark.createDataFrame(products, "item int, features array<float>"), 5, fresh_area(spark, "best"))
    assert sorted(map(tuple, got.collect())) == _best_of_all(customers, products, 5)


def test_customers_are_not_compared_with_products_that_cannot_be_among_their_best(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "BLOCK_PRODUCTS", 20)
    sizes = _compared_customers(monkeypatch)
    products = [(item, [1.0 if item < 18 else 0.01, 0.001 * item]) for item in range(400)]
    customers = [(user, [1.0, 0.0], [user % 400]) for user in range(100)]
    got = best_new_products(spark.createDataFrame(customers, "user int, features array<float>, ordered array<int>"),
                            spark.createDataFrame(products, "item int, features array<float>"), 5, fresh_area(spark, "best"))
    assert got.count() == 500
    assert sizes[0] == 100 and sizes[1] < 100  # of 1,900 that the other 19 blocks would take
