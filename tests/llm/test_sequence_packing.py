"""Packing as an exact round trip: the sequences hold every token of every text, made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from quayside.llm import sequence_packing as packing

SCHEMA = "doc_id long, text string, length int, piece_number string"


@pytest.fixture(scope="module")
def vocabulary_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY_FILE)


def test_sequences_hold_all_tokens_once(spark, vocabulary_file, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_SEQUENCES", 8)
    random = np.random.default_rng(2)
    some = np.array("the The river's café CAFÉ 42nd naïve x y İstanbul don't <|endoftext|> \U0001f600\U0001f680 中文 é ...!? ΣΣ".split(" "))
    texts = [" ".join(random.choice(some, n)) for n in [*random.integers(1, 300, 150), 20_000]]
    texts += [None, "", " \t\n", "\n" * 100_000, "a" * 5000, "two  words\r\nand\x0bmore\x0c", texts[0]]
    docs = spark.createDataFrame([(i, text, 1, "") for i, text in enumerate(texts)] + [(None, "no id", 1, "")], SCHEMA)
    got = packing.packed_sequences(packing.token_pieces(docs, vocabulary_file, sequence=256, piece=64), 256).collect()

    tokenizer = Tokenizer.from_file(vocabulary_file)
    tokenizer.encode_special_tokens = True
    for i, text in [*enumerate(texts), (None, "no id")]:
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        pieces = sorted((r for r in got if r.doc_id == i), key=lambda r: r.start)
        assert {r.doc_tokens for r in pieces} == {len(want)}
        have = []
        for r in pieces:
            assert r.start == len(have) and r.length > 0
            have += np.frombuffer(r.ids, "<u4").tolist()
        assert have == want

    sequences = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 256
    assert sum(sequences.values()) > 0.9 * 256 * len(sequences)


def test_windows_come_out_nearly_equal_and_rise_with_need():
    random = np.random.default_rng(3)
    sizes = random.integers(1, 500, 900)
    sums = np.bincount(packing.even_windows(sizes, 120), weights=sizes)
    assert len(sums) == 120 and np.ptp(sums) <= 30
    assert sorted(np.bincount(packing.fill_windows(np.array([60] * 5 + [100]), 100)).tolist()) == [1] * 6
    assert packing.fill_windows(np.array([], np.int64), 100).tolist() == []


def test_no_documents(spark, vocabulary_file):
    assert packing.packed_sequences(packing.token_pieces(spark.createDataFrame([], SCHEMA), vocabulary_file)).count() == 0
