"""Page text, page archives and vector search over small rows made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from quayside.llm import curve_search, page_blocks, vector_blocks, warc_bundles

PAGE = """<html><head><title>T</title><script>var a="<p>no</p>"</script></head><body><nav><ul><li><a href=/>Home</a><li>About</ul></nav>
<article><h1>Head &amp; title</h1><p>First   paragraph
of text.<p>Second <b>one</b>.</article><div class="comments"><p>Nice post!</p></div><footer>&copy; 2024</footer></body></html>"""


def test_main_text_leaves_out_everything_around_the_article(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, 5), (2, None, None, 5), (3, "u", "", 5), (None, "u", "<p", 5)],
                                  "page_id long, url string, html string, text int")
    got = {r.page_id: (r.text, r.n_chars) for r in page_blocks.main_text(pages).collect()}
    text = "Head & title\n\nFirst paragraph of text.\n\nSecond one."
    assert got[1] == (text, len(text)) and got[2] == got[3] == ("", 0) and len(got) == 4


def test_labeller_on_unseen_layouts():
    random = np.random.default_rng(77)
    made = [page_blocks.layout_blocks(random) for _ in range(200)]
    labels = page_blocks.label_blocks(page_blocks.train_labeller(), [blocks for blocks, _ in made])
    right = np.concatenate([got == (want > 0) for got, (_, want) in zip(labels, made)])
    assert right.mean() > 0.98


def test_archive_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc_bundles, "FRAME_BYTES", 3000)
    monkeypatch.setattr(warc_bundles, "BUNDLE_BYTES", 2000)
    long = "é" * 700
    rows = [(1, "http://a/ b", long), (2, None, long), (3, "u", long), (4, "u", "same"), (5, "u", "same"), (6, "u", None), (None, "u", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    index = warc_bundles.write_bundles(pages, str(tmp_path))
    got = {r.page_id: r for r in warc_bundles.read_bundles(index, str(tmp_path)).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("revisit", 3), 2: ("revisit", 3), 3: ("response", None), 4: ("response", None), 5: ("response", None),
        6: ("response", None), None: ("response", None)}
    for i, _, html in rows:
        payload = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert got[i].payload in (None, payload)
    one = warc_bundles.read_bundles(index.where("page_id = 3"), str(tmp_path)).collect()
    assert [bytes(r.payload) for r in one] == [long.encode()]


def test_search_equals_brute_force(spark):
    random = np.random.default_rng(5)
    centres = random.standard_normal((20, 8))
    vectors = [(i, (centres[i % 20] + 0.1 * random.standard_normal(8)).tolist()) for i in range(1, 600)]
    vectors += [(i, vectors[0][1]) for i in range(600, 640)]  # equal vectors, so ties
    odd = [(1000, None), (1010, [0.0] * 8), (1020, [None] + [1.0] * 7), (1030, [float("nan")] * 8), (1040, [1.0]), (None, [1.0] * 8)]
    table = spark.createDataFrame([(i, v, 1) for i, v in vectors + odd], "vec_id long, embedding array<double>, score int")
    got = {}
    for r in sorted(curve_search.nearest_vectors(table, "vec_id % 10 = 0").collect(), key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append(r.vec_id)
    ids = np.array([i for i, _ in vectors])
    units = np.array([v for _, v in vectors])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    want = {}
    for i in np.flatnonzero(ids % 10 == 0):
        scores = (units * units[i]).sum(1)
        scores[i] = -9
        want[ids[i]] = ids[np.lexsort((ids, -scores))[:5]].tolist()
    assert got == want


def test_queries_alone_in_their_partitions_find_neighbours(spark):
    random = np.random.default_rng(6)
    table = spark.createDataFrame([(i, random.standard_normal(8).tolist()) for i in range(20)], "vec_id long, embedding array<double>")
    settings = {"spark.sql.shuffle.partitions": "200", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        assert curve_search.nearest_vectors(table, "true").count() == 20 * 5
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_search_without_vectors(spark):
    assert curve_search.nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), "true").count() == 0


def test_search_with_many_blocks_and_a_vector_that_fills_some(spark, monkeypatch):
    monkeypatch.setattr(vector_blocks, "BLOCK_ROWS", 40)
    random = np.random.default_rng(9)
    vectors = random.standard_normal((600, 6))
    vectors[::3] = vectors[0]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>")
    got = {(r.query_id, r["rank"]): r.vec_id for r in curve_search.nearest_vectors(table, "vec_id % 20 = 0").collect()}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for i in range(0, 600, 20):
        scores = np.round((units * units[i]).sum(1), 12)
        scores[i] = -9
        assert [got[i, k] for k in range(1, 6)] == np.lexsort((np.arange(600), -scores))[:5].tolist()


@pytest.mark.parametrize("html, text", [
    ('<article><p>Hello there world</p><p class="x', "Hello there world"), ('Hi <a href="x>broken more text', "Hi broken more text"),
    ("<p>a &lt; b</p><!doct", "a < b"), ('<p title="a>b">whole</p>', "whole")])
def test_broken_tags_are_no_text(html, text):
    assert " ".join(block.text for block in page_blocks.page_blocks(html)) == text
