"""Operators on documents, against brute-force versions over small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from quayside.llm import license_notices, mixture, near_duplicates, phrase_index, site_quality, subword_lattice, token_spans

SCHEMA = "doc_id long, text string, source string, lang string, n long, size long, component_id string"
PASSAGE = "one two three four five six seven eight nine ten eleven twelve"
ODD = [(1, None, None, None), (2, "", "a", "en"), (3, "  \n ", "a", None), (4, "Ünïcode wörds", None, "de"), (None, "no id here", "b", "en")]


def words(text):
    low = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x20\x09-\x0D]+", low)


def documents(spark, rows):
    return spark.createDataFrame([(*r, 0, 0, "x") for r in rows], SCHEMA)


def copies(count=60, seed=1):
    """Texts with exact copies and copies that differ in one word."""
    draw = random.Random(seed)
    base = [[f"w{draw.randrange(500)}" for _ in range(80)] for _ in range(8)]
    rows = []
    for i in range(count):
        text = list(draw.choice(base))
        for _ in range(draw.choice([0, 0, 1, 1, 2])):
            text[draw.randrange(80)] = f"new{draw.randrange(9)}"
        rows.append((100 + i, " ".join(text), f"s{i % 3}", "en"))
    return rows


def test_near_duplicate_components_match_all_pairs(spark):
    rows = ODD + copies()
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := words(t)) else set() for i, t, *_ in rows if i}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = near_duplicates.near_duplicate_components(documents(spark, rows), 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got if r.doc_id} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in sets}
    assert len(got) == len(rows)


def test_large_groups_meet_in_blocks(spark, monkeypatch):
    rows = documents(spark, copies())
    whole = sorted(near_duplicates.near_duplicate_components(rows, 85).collect())
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 4)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 300)
    assert sorted(near_duplicates.near_duplicate_components(rows, 85).collect()) == whole


def test_tasks_of_large_groups_do_not_grow_with_them(spark):
    largest = []
    for size in (400, 1600):
        rows = spark.range(size).selectExpr("id AS doc_id", "1L AS code")
        cells = near_duplicates._in_blocks(rows, "code", F.lit(size // 40))
        largest.append(near_duplicates._dealt(cells, size // 200).groupBy("task").count().agg(F.max("count")).first()[0])
    assert max(largest) < 4 * 40


def test_near_duplicate_filter_keeps_one_of_each_group_and_all_columns(spark):
    docs = documents(spark, ODD + copies())
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {1, 2, 3, 4, None} <= {r.doc_id for r in kept.collect()}
    assert kept.count() < docs.count()


@pytest.mark.parametrize("name", ["near", "leaks", "quality", "mix"])
def test_empty_tables(spark, name):
    docs = documents(spark, [])
    result = {"near": lambda: near_duplicates.drop_near_duplicates(docs),
              "leaks": lambda: phrase_index.drop_contaminated(docs, docs.selectExpr("doc_id AS item_id", "text")),
              "quality": lambda: site_quality.drop_low_quality(docs, docs.selectExpr("doc_id", "n AS quality"), F.col("source"), F.col("lang")),
              "mix": lambda: mixture.mixed_documents(docs)}[name]()
    assert result.count() == 0


def test_phrases_are_found_word_for_word_and_nearby(spark):
    docs = documents(spark, ODD + [(10, f"Start: {PASSAGE.upper()}! end", "a", "en"), (11, PASSAGE.replace("six", "6"), "a", "en"),
                                   (12, "ten nine eight seven six five four three two one", "a", "en"),
                                   (13, PASSAGE[:20], "a", "en"), (14, "short item", "a", "en")])
    items = spark.createDataFrame([(7, PASSAGE), (8, "Short, item"), (9, None), (10, ""), (11, PASSAGE)], "item_id long, text string")
    got = {r.doc_id: r for r in phrase_index.contamination_report(docs, items).collect()}
    assert {i: (r.n_words, r.n_hit, r.n_items) for i, r in got.items() if r.contaminated} == {10: (14, 12, 2), 14: (2, 2, 1)}
    assert len(got) == len(ODD) + 5
    near = phrase_index.search_index(phrase_index.build_index(docs), items, near=10)
    assert {r.doc_id for r in near.where("item_id IS NOT NULL").collect()} == {10, 12, 14}
    assert {r.doc_id for r in phrase_index.drop_contaminated(docs, items).collect()} == {1, 2, 3, 4, None, 11, 12, 13}


def test_short_benchmark_items_drop_only_texts_that_they_make_up(spark):
    docs = documents(spark, [(1, "Yes, we went to Paris in the spring", "a", "en"), (2, "Paris? Yes!", "a", "en"), (3, f"Yes {PASSAGE} " + "and more " * 50, "a", "en")])
    items = spark.createDataFrame([(1, "Yes"), (2, "Paris"), (3, PASSAGE)], "item_id long, text string")
    assert [r.doc_id for r in phrase_index.drop_contaminated(docs, items).collect()] == [1]


def test_mixture_meets_its_targets(spark):
    draw = random.Random(2)
    docs = documents(spark, ODD + [(20 + i, "w " * draw.randrange(40), f"s{min(i % 9, 3)}", "en") for i in range(300)])
    got = mixture.mixture(docs).collect()
    assert sorted(map(str, got)) == sorted(map(str, mixture.mixture(docs.repartition(7)).collect()))
    assert len(got) == 305 and all(r["size"] * 3 >= r.taken for r in got)
    total = sum(r["size"] for r in got)
    assert abs(sum(r.taken for r in got) - total) <= 6
    for size, target in {(r.source_size, r.target) for r in got}:
        assert target <= 3 * size + 1e-6
    sizes = {r.doc_id: r["size"] for r in got}
    assert sizes[1] == 0 and sizes[4] == 2


def test_quality_learns_from_labels_and_sites(spark):
    draw = random.Random(3)
    text = lambda good: " ".join((draw.choice(["river", "stone", "light"]) if good else "$$$!!") for _ in range(30))
    rows = [(100 + i, text(i % 4 > 0), f"s{i % 5}", "en") for i in range(400)]
    labels = spark.createDataFrame([(100 + i, int(i % 4 > 0)) for i in range(0, 400, 3)] + [(None, 1), (5, None)], "doc_id long, quality int")
    got = site_quality.quality_scores(documents(spark, ODD + rows), labels, F.col("source"), F.col("lang")).collect()
    assert len(got) == 405
    assert all(r.accepted == ((r.doc_id - 100) % 4 > 0) for r in got if r.doc_id and r.doc_id >= 100)


def test_quality_rejects_texts_that_repeat_themselves(spark):
    draw = random.Random(4)
    known = ["".join(draw.choice("aeioubdgklmnprst") for _ in range(6)) for _ in range(300)]
    some = lambda count: " ".join(draw.choice(known) for _ in range(count))

    def text(i):  # made up for the test: one word, or one sentence, over and over
        return [f"{some(1)} " * 60, f"{some(6)}. " * 10][i // 4 % 2] if i % 4 == 0 else ". ".join(some(6) for _ in range(10))
    rows = [(100 + i, text(i), f"s{i % 5}", "en") for i in range(600)]
    labels = spark.createDataFrame([(100 + i, int(i % 4 > 0)) for i in range(0, 600, 3)], "doc_id long, quality int")
    got = site_quality.quality_scores(documents(spark, rows), labels, F.col("source"), F.col("lang")).collect()
    assert all(r.accepted == ((r.doc_id - 100) % 4 > 0) for r in got)


def test_lattice_sums_all_segmentations():
    pieces = subword_lattice.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], subword_lattice.PIECE_FILE))
    known = dict(zip(pieces.keys.tolist(), pieces.log_p.tolist()))
    import math

    import pyarrow as pa

    def total(data):
        return 1.0 if not data else sum(math.exp(known[key]) * total(data[k:]) for k in range(1, len(data) + 1)
                                        if (key := subword_lattice._hash(data[:k])) in known)
    texts = ["the", "thing", "é", "zzz", "international"]
    for text, score in zip(texts, subword_lattice.word_scores(pieces, pa.array(texts))):
        assert score == pytest.approx(math.log(total((" " + text).encode())))
    expected = subword_lattice.expected_pieces(pieces, pa.array(["a"]))
    assert 1 <= expected.sum() <= 2


def test_likelihood_does_not_depend_on_how_words_return(spark, monkeypatch):
    docs = documents(spark, ODD + copies())
    score = lambda: sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score, 6)) for r in subword_lattice.text_likelihood(
        docs, F.col("doc_id") % 5 == 0, os.path.join(os.environ["TOKENIZER_DIR"], subword_lattice.PIECE_FILE)).collect())
    whole = score()
    monkeypatch.setattr(subword_lattice, "FREQUENT_WORDS", 7)
    assert score() == whole and len(whole) == 65


@pytest.mark.parametrize("rule", token_spans.RULES)
def test_section_tokens_add_up(spark, rule):
    text = "First line, naïve\n\n  second\nlast"
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_spans.RANK_FILE)
    got = token_spans.section_tokens(documents(spark, ODD + [(9, text, None, None)]), path, rule).where("doc_id = 9").orderBy("section").collect()
    assert "".join(text[r.first_char:r.first_char + r.n_chars] for r in got) == text and len(got) == 4
    encoding = token_spans._encoding(path).texts
    assert sum(r.n_tokens for r in got) == pytest.approx(len(encoding.encode_ordinary(text)))


def test_license_notices(spark):
    mit = license_notices.TEMPLATES[2][1]
    docs = documents(spark, ODD + [(10, "Some text stands before it\nreleased under THE MIT license\nand more text stands after it", "a", "en"), (11, mit.replace(", ", ",\n"), "a", "en"),
                                   (12, "A license to drive a car under the bridge.", "a", "en")])
    templates = spark.createDataFrame(license_notices.TEMPLATES, "license string, template string")
    got = license_notices.license_notices(docs, templates).collect()
    assert sorted((r.doc_id, r.license) for r in got) == [(10, "MIT"), (11, "MIT")]


@pytest.mark.parametrize("text, found", [
    ("Copyright 2024 Jane Doe. Released under the MIT License.", ["MIT"]),
    ("Licensed under CC BY 4.0. All rights reserved.", ["CC-BY-4.0"]),
    ("The code is released under the\nMIT License, and the photos are licensed under CC BY-SA 4.0 (see below).", ["CC-BY-SA-4.0", "MIT"]),
    ("under the MIT License", ["MIT"]),
    ("It is released under a bridge, and licensed to drive.", []),
])
def test_license_notices_among_other_words(spark, text, found):
    templates = spark.createDataFrame(license_notices.TEMPLATES, "license string, template string")
    got = license_notices.license_notices(documents(spark, [(1, text, "a", "en")]), templates).collect()
    assert sorted(r.license for r in got) == found and all(r.passage in text for r in got)


def test_license_headers_get_their_own_identifier(spark):
    header = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published "
              "by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    want = {1: "GPL-2.0-or-later", 2: "GPL-3.0-or-later", 3: "LGPL-2.1-or-later", 4: "AGPL-3.0-or-later"}
    parts = [("program", "General", "2"), ("program", "General", "3"), ("library", "Lesser General", "2.1"), ("program", "Affero General", "3")]
    docs = documents(spark, [(i, header.format(*part), "a", "en") for i, part in enumerate(parts, 1)])
    templates = spark.createDataFrame(license_notices.TEMPLATES, "license string, template string")
    assert {r.doc_id: r.license for r in license_notices.license_notices(docs, templates).collect()} == want


def test_contamination_equals_a_search_of_every_window(spark):
    random_words = random.Random(4)
    say = lambda n: " ".join(random_words.choice(["the", "a", "Cat", "dog-", "sat", "é!", "on", "7"]) for _ in range(n))
    items = [(f"i{k}", say(random_words.randint(1, 9))) for k in range(25)] + [("none", None), ("blank", " .,"), ("i1", "the cat")]
    docs = [(k, say(random_words.randint(0, 60))) for k in range(60)] + [(90, None), (91, "")]
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    want = {}
    for doc_id, text in docs:
        have, hit, found = words(text), set(), set()
        for item_id, item in items:
            own = words(item)
            size = min(5, len(own))
            for window in {tuple(own[k:k + size]) for k in range(len(own) - size + 1)} if own else ():
                for at in range(len(have) - size + 1):
                    if tuple(have[at:at + size]) == window:
                        hit |= set(range(at, at + size))
                        found.add(item_id)
        want[doc_id] = (len(have), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
    report = phrase_index.contamination_report(spark.createDataFrame(docs, "doc_id long, text string"),
                                               spark.createDataFrame(items, "item_id string, text string"), size=5)
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in report.collect()} == want


def test_long_white_space_gives_the_same_tokens(spark):
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], token_spans.RANK_FILE)
    encoding = token_spans._encoding(rank_file)
    for text in ("a" + " " * 5000 + "b c", "a" + "\n" * 1500 + "b", " " * 1200, "q" + " \n" * 900 + "\tz", "it's " + "\t" * 2000):
        assert encoding.encode(text) == encoding.texts.encode_ordinary(text)
    long = spark.createDataFrame([(1, "a" + " " * 2_000_000 + "b")], "doc_id long, text string")
    assert token_spans.section_tokens(long, rank_file).first().n_tokens > 1


def test_pipeline_stages_keep_columns_named_like_their_own(spark):
    docs = spark.createDataFrame([(1, "one two three", "s", 5, 6, 7), (2, "four five", None, 5, 6, 7)],
                                 "doc_id long, text string, source string, id int, mix_id int, mix_taken int")
    items = spark.createDataFrame([("x", "four five")], "item_id string, text string")
    assert [(r.doc_id, r.id) for r in phrase_index.drop_contaminated(docs, items).collect()] == [(1, 5)]
    mixed = mixture.mixed_documents(docs)
    assert mixed.columns == ["doc_id", "text", "source", "id", "mix_id", "mix_size", "mix_taken"]
    assert {(r.doc_id, r.mix_id, r.mix_size) for r in mixed.collect()} <= {(1, 6, 3), (2, 6, 2)}
