"""Score texts by the likelihood of all their segmentations into subwords.

A unigram model gives every piece of an existing subword vocabulary a
probability. A word's lattice holds all ways to build it from pieces, and the
forward recursion in log space sums them. A word of the training texts is one
more piece, which spans its lattice whole; its probability comes from its
count, less the discount that new words need. A text's probability is the
product over its words and its end.

The vocabulary is taken as it is: its own scores are where the pieces'
probabilities start, and their expected counts over all distinct training
words move them (expectation maximisation).

Words repeat, so lattices run once per distinct word. Scores return to the
documents in two ways that together cover every word: the most frequent words
go to all tasks as one small table, the others by a join, which has no hot
keys left.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.words import SPACED, find_words, mixed, text_bytes, text_chunks
from quayside.sources.tables import read_table

PIECE_FILE = "piece_bpe_32k.model"
PASSES = 3                  # rounds of expectation maximisation
FREQUENT_WORDS = 100_000    # words whose scores every task holds
LATTICE_WORDS = 100_000
END_SHARE = 1e-3            # of the probability kept for new tokens, what an unseen end would get
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Pieces(NamedTuple):
    """Subwords as sorted hashes of their bytes, a blank standing for a word's beginning."""

    keys: np.ndarray
    log_p: np.ndarray
    filter: np.ndarray    #: which leading bits of a hash any piece has
    longest: int          #: bytes of the longest piece


def _hash(data: bytes) -> int:
    key = 0
    for byte in data:
        key = (key * int(_BASE) + byte + 1) % (1 << 64)
    return key


def load_pieces(path: str) -> Pieces:
    """The pieces of a SentencePiece model that lower-cased words can hold, and every single byte.

    The file's scores give the order in which the vocabulary was built; by
    Zipf's law the first probabilities fall with that order.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    scores: dict[int, float] = {_hash(bytes([byte])): 1e-6 for byte in range(256)}
    longest = 1
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i).replace("▁", " ")
        data = piece.encode()
        if (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or " " in piece[1:]
                or any("A" <= letter <= "Z" for letter in piece)):
            continue
        scores[_hash(data)] = 1 / (2 - model.get_score(i))
        longest = max(longest, len(data))
    keys = np.array(sorted(scores), np.uint64)
    return _weighted(keys, np.array([scores[int(k)] for k in keys]), longest)


def _weighted(keys: np.ndarray, weights: np.ndarray, longest: int) -> Pieces:
    marks = np.zeros(1 << 20, bool)
    marks[mixed(keys) >> np.uint64(44)] = True
    return Pieces(keys, np.log(weights / weights.sum()), marks, longest)


def _lattice(pieces: Pieces, letters: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each piece length that occurs, the piece (or -1) and its log probability at each place of equally long words."""
    edges = {}
    keys = np.zeros(letters.shape, np.uint64)
    for length in range(1, min(pieces.longest, letters.shape[1]) + 1):
        keys = keys[:, :letters.shape[1] - length + 1] * _BASE + letters[:, length - 1:]
        piece = np.full(keys.shape, -1)
        maybe = np.nonzero(pieces.filter[mixed(keys) >> np.uint64(44)])
        found = np.minimum(np.searchsorted(pieces.keys, keys[maybe]), len(pieces.keys) - 1)
        piece[maybe] = np.where(pieces.keys[found] == keys[maybe], found, -1)
        if (piece[maybe] >= 0).any():
            edges[length] = piece, np.where(piece >= 0, pieces.log_p[piece], -np.inf)
    return edges


def _log_sum(terms: list[np.ndarray]) -> np.ndarray:
    top = np.max(terms, axis=0)
    safe = np.where(np.isfinite(top), top, 0)
    with np.errstate(divide="ignore"):
        return np.log(np.exp(np.array(terms) - safe).sum(0)) + safe


def _forward(edges: dict[int, tuple[np.ndarray, np.ndarray]], size: int) -> np.ndarray:
    """Log probability of each word's first bytes over all their segmentations; the last column is the word's."""
    ahead = np.full((size + 1, len(edges[1][0])), -np.inf)
    ahead[0] = 0
    for at in range(1, size + 1):
        ahead[at] = _log_sum([ahead[at - k] + log_p[:, at - k] for k, (_, log_p) in edges.items() if k <= at])
    return ahead


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of equal length as one matrix of bytes + 1 after a leading blank, with their places in ``words``."""
    data, offsets = text_bytes(words)
    sizes = np.diff(offsets)
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        for some in np.array_split(rows, -(-len(rows) * int(size + 1) // 500_000)):
            letters = np.full((len(some), size + 1), ord(" ") + 1, np.uint64)
            letters[:, 1:] = data[offsets[some][:, None] + np.arange(size)] + np.uint64(1)
            yield some, letters


def word_scores(pieces: Pieces, words: pa.Array) -> np.ndarray:
    """Natural log probability of each word, all segmentations together."""
    scores = np.zeros(len(words))
    for rows, letters in _by_length(words):
        scores[rows] = _forward(_lattice(pieces, letters), letters.shape[1])[-1]
    return scores


def expected_pieces(pieces: Pieces, words: pa.Array) -> np.ndarray:
    """How often each piece is expected in the segmentations of ``words``."""
    total = np.zeros(len(pieces.keys))
    for _, letters in _by_length(words):
        size = letters.shape[1]
        edges = _lattice(pieces, letters)
        ahead = _forward(edges, size)
        behind = _forward({k: (piece[:, ::-1], log_p[:, ::-1]) for k, (piece, log_p) in edges.items()}, size)[::-1]
        for length, (piece, log_p) in edges.items():
            share = np.exp(ahead[:size - length + 1].T + log_p + behind[length:].T - ahead[-1][:, None])
            known = piece >= 0
            total += np.bincount(piece[known], share[known], minlength=len(total))
    return total


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches, "text"):
        words = find_words(batch["text"], SPACED)
        _, first, word = np.unique(words.key, return_index=True, return_inverse=True)
        learns = ~batch["held_out"].to_numpy(zero_copy_only=False)
        data = words.data.tobytes()
        yield pa.RecordBatch.from_arrays(
            [pa.array([data[a:b] for a, b in zip(words.start[first].tolist(), words.end[first].tolist())], pa.binary())
             .cast(pa.string()), pa.array(np.bincount(word, learns[words.row], len(first)).astype(np.int64))],
            names=["word", "n"])


def _large_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting, rows = [], 0
    for batch in batches:
        waiting.append(batch)
        rows += batch.num_rows
        if rows >= LATTICE_WORDS:
            yield pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
            waiting, rows = [], 0
    if rows:
        yield pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]


def _expect(pieces: Pieces):
    def of_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(pieces.keys))
        for batch in _large_batches(batches):
            total += expected_pieces(pieces, batch["word"])
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["piece", "n"])
    return of_partition


def _score_words(pieces: Pieces):
    def of_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _large_batches(batches):
            keys = find_words(batch["word"], SPACED).key.view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys), batch["n"], pa.array(word_scores(pieces, batch["word"]))],
                                             names=["key", "n", "lattice"])
    return of_partition


def fit_pieces(words: DataFrame, pieces: Pieces) -> Pieces:
    """Piece probabilities learned from the distinct training words: rows of ``words`` (``word, n``) with ``n`` above 0."""
    for _ in range(PASSES):
        expected = (words.where("n > 0").mapInArrow(_expect(pieces), "piece long, n double")
                    .groupBy("piece").agg(F.sum("n").alias("n")).toArrow())
        counts = np.full(len(pieces.keys), 0.01)
        counts[expected["piece"].to_numpy()] += expected["n"].to_numpy()
        pieces = _weighted(pieces.keys, counts, pieces.longest)
    return pieces


def _sum_frequent(keys: np.ndarray, base: np.ndarray, score: np.ndarray, known: np.ndarray):
    """Sum the scores of the words in ``keys`` for each text, and list its other words."""
    def of_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text"):
            words = find_words(batch["text"], SPACED)
            own = words.key.view(np.int64)
            at = np.minimum(np.searchsorted(keys, own), max(len(keys) - 1, 0))
            frequent = keys[at] == own if len(keys) else np.zeros(len(own), bool)
            row, at, rows = words.row[frequent], at[frequent], batch.num_rows
            others = np.concatenate([[0], np.cumsum(np.bincount(words.row[~frequent], minlength=rows))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc_id"], batch["held_out"], pa.array(words.counts),
                 pa.array(np.bincount(row, known[at], rows).astype(np.int64)), pa.array(np.bincount(row, base[at], rows)),
                 pa.array(np.bincount(row, score[at], rows)), pa.ListArray.from_arrays(pa.array(others), pa.array(own[~frequent]))],
                names=["row", "doc_id", "held_out", "n_words", "known", "base", "score", "others"])
    return of_partition


def text_likelihood(docs: DataFrame, held_out: Column, piece_file: str) -> DataFrame:
    """Log10 probability of every text: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.

    The model learns from the rows that ``held_out`` doesn't mark (null counts
    as not marked). Words are parted by ASCII white space, A to Z lower-cased;
    a text's end is a token too, so a null or empty text has one token.
    ``base_score`` is that of a word unigram model that adds 0.1 to each
    count. One row per row of ``docs``, repeated or without id.
    """
    docs = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("text").cast("string").alias("text"))
    words = (docs.select("held_out", "text").mapInArrow(_count_words, "word string, n long")
             .groupBy("word").agg(F.sum("n").alias("n")).checkpoint())
    texts = docs.where("NOT held_out").count()
    tokens, distinct, once, twice = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0), F.count_if(F.col("n") == 1),
        F.count_if(F.col("n") == 2)).first()
    tokens, distinct = tokens + texts, distinct + (texts > 0)
    discount = once / (once + 2 * twice) if once and twice else 0.5
    new = discount * distinct / tokens if tokens else 1.0  # the probability of all new words together

    unseen = tokens + 0.1 * (distinct + 1)
    seen = F.greatest(F.lit(0.0), F.col("n") - discount) / max(tokens, 1)
    scored = (words.mapInArrow(_score_words(fit_pieces(words, load_pieces(piece_file))), "key long, n long, lattice double")
              .select("key", "n", F.log10((F.col("n") + 0.1) / unseen).alias("base"),
                      F.when(seen > 0, F.log10(seen + new * (1 - END_SHARE) * F.exp("lattice")))
                      .otherwise(F.col("lattice") / float(np.log(10)) + float(np.log10(new * (1 - END_SHARE)))).alias("score"))
              .checkpoint())
    top = scored.orderBy(F.desc("n"), "key").limit(FREQUENT_WORDS).toArrow().sort_by("key")
    column = lambda name: top[name].to_numpy()
    summed = docs.mapInArrow(
        _sum_frequent(column("key"), column("base"), column("score"), (column("n") > 0).astype(float)),
        "row long, doc_id long, held_out boolean, n_words long, known long, base double, score double, others array<long>"
    ).checkpoint()
    rare = (summed.select("row", F.explode("others").alias("key")).join(scored, "key")
            .groupBy("row").agg(F.count_if(F.col("n") > 0).alias("rare_known"), F.sum("base").alias("rare_base"),
                                F.sum("score").alias("rare_score")))
    end = float(np.log10((texts + 0.1) / unseen))
    likely_end = float(np.log10(max(texts - discount, 0.0) / max(tokens, 1) + new * END_SHARE))
    none = F.lit(0.0)
    return summed.drop("others").join(rare, "row", "left").select(
        "doc_id", "held_out", (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("known") + F.coalesce("rare_known", F.lit(0)) + int(texts > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", none) + end).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", none) + likely_end).alias("score"))


def text_likelihood_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; those with a checksum divisible by ten are held out from learning."""
    return text_likelihood(read_table(spark, tables_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 10 == 0,
                           os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE))
