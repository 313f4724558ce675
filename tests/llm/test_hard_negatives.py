"""Hard negatives against a comparison of all rows, over vectors made up for the tests."""

from __future__ import annotations

import math

import numpy as np

from quayside.llm import hard_negatives, vector_blocks

SCHEMA = "vec_id long, embedding array<double>, label int, score string"


def by_brute_force(rows, every):
    sound = {}
    for vec_id, vector, label in rows:
        if vec_id is not None and label is not None and vector and len(vector) == 8 and all(v is not None and math.isfinite(v) for v in vector):
            sound[vec_id] = min(sound.get(vec_id, (vector, label)), (vector, label))
    whole = {i: ([math.floor(256 * v) for v in vector], label) for i, (vector, label) in sound.items()}
    out = set()
    for anchor, (own, label) in whole.items():
        if anchor % every:
            continue
        scores = sorted((-sum(a * b for a, b in zip(own, vector)), i) for i, (vector, _) in whole.items() if i != anchor)
        for positive, i in [(-s, i) for s, i in scores if whole[i][1] == label][:5]:
            band = [(-s, j) for s, j in scores if whole[j][1] != label and 30 * positive <= -100 * s <= 90 * positive]
            out |= {(anchor, i, k + 1, j, positive, s) for k, (s, j) in enumerate(band[:10])}
    return out


def made_up_rows():
    random = np.random.default_rng(8)
    centres = random.standard_normal((4, 8))
    rows = [(i, (centres[i % 4] + random.standard_normal(8)).tolist(), int(random.integers(0, 5))) for i in range(900)]
    rows += [(i, rows[1][1], i % 3) for i in range(900, 990)]     # equal vectors, so ties
    rows += [rows[5], (10, [9.0] * 8, 1), (10, [-9.0] * 8, 2)]  # repeated ids
    rows += [(1000, None, 1), (1010, [None] + [1.0] * 7, 1), (1020, [float("inf")] * 8, 1), (1030, [1.0], 1), (None, [1.0] * 8, 1),
             (1040, [1.0] * 8, None), (1050, [0.0] * 8, 1), (1060, [-5.0] * 8, 77), (1070, [], 1)]
    return rows


def test_equals_comparison_of_all_rows_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_blocks, "BLOCK_ROWS", 150)
    rows = made_up_rows()
    table = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)
    got = [tuple(r) for r in hard_negatives.hard_negatives(table, "vec_id % 5 = 0").collect()]
    assert len(got) == len(set(got)) and set(got) == by_brute_force(rows, 5)


def test_few_and_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.hard_negatives(empty, "true").count() == 0
    lone = spark.createDataFrame([(0, [1.0, 0.0], 1, ""), (1, [1.0, 0.0], 1, ""), (2, [0.5, 0.5], 2, "")], SCHEMA)
    got = [tuple(r) for r in hard_negatives.hard_negatives(lone, "vec_id = 0").collect()]
    assert got == [(0, 1, 1, 2, 256 * 256, 128 * 256)]


def test_scores_are_exact_where_doubles_are_not():
    large = np.array([[float(2 ** 30), 1.0]])
    assert hard_negatives.integer_scores(large, np.array([[float(2 ** 17), 1.0]])).tolist() == [[2 ** 47 + 1]]
    assert hard_negatives.integer_scores(large * 2 ** 40, -large * 2 ** 40).tolist() == [[-2 ** 48]]
