"""Positional inverted index of training texts, searched for benchmark phrases.

The index is partitioned by document: a row holds the posting lists of one
document, each term with its sorted word positions. It is a plain DataFrame
that can be stored and searched again. Benchmark phrases are sought in every
partition from their rarest term: its positions, less the term's offset in the
phrase, are the possible beginnings, and the lists of the next rarer terms cut
them down until only true occurrences are left.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.words import PLAIN, find_words, text_chunks
from quayside.session import fresh_area
from quayside.sources.tables import read_table

WINDOW_WORDS = 10
ITEM_BLOCK = 20_000  # benchmark items that one pass over the index seeks
INDEX_SCHEMA = "doc_id long, n_words long, terms array<long>, ends array<int>, positions array<int>"
MATCH_SCHEMA = "doc_id long, n_words long, item_id string, first_word int, last_word int"


def _postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches, "text"):
        words = find_words(batch["text"], PLAIN)
        order = np.lexsort((words.index, words.key.view(np.int64), words.row))
        row, key = words.row[order], words.key.view(np.int64)[order]
        last = np.flatnonzero(np.append((np.diff(row) != 0) | (np.diff(key) != 0), len(row) > 0))
        lists = np.concatenate([[0], np.cumsum(np.bincount(row[last], minlength=batch.num_rows))]).astype(np.int32)
        texts = np.concatenate([[0], np.cumsum(words.counts)])
        ends = (last + 1 - texts[row[last]]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(words.counts), pa.ListArray.from_arrays(pa.array(lists), pa.array(key[last])),
             pa.ListArray.from_arrays(pa.array(lists), pa.array(ends)),
             pa.ListArray.from_arrays(pa.array(texts.astype(np.int32)), pa.array(words.index[order].astype(np.int32)))],
            names=["doc_id", "n_words", "terms", "ends", "positions"])


def build_index(docs: DataFrame) -> DataFrame:
    """Posting lists of every document: ``doc_id, n_words, terms, ends, positions``.

    List ``i`` of a document holds the positions from ``ends[i - 1]`` to
    ``ends[i]`` at which the word with hash ``terms[i]`` stands. A null or
    wordless text has no lists.
    """
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(_postings, INDEX_SCHEMA))


class Phrases(NamedTuple):
    """Benchmark phrases: the items that hold each, and its words as numbers of ``terms`` (-1 beyond its end)."""

    items: list[list[str | None]]
    words: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray


def phrases_of(items: list[tuple[str | None, str | None]], size: int = WINDOW_WORDS) -> Phrases:
    """Every run of ``size`` words of each item; an item of fewer words, but not none, is one phrase."""
    holders: dict[tuple[int, ...], set[str | None]] = {}
    words = find_words(pa.array([text for _, text in items], pa.string()), PLAIN)
    bounds = np.concatenate([[0], np.cumsum(words.counts)])
    for (item, _), begin, end in zip(items, bounds, bounds[1:]):
        keys = words.key[begin:end].view(np.int64).tolist()
        for k in range(max(1, len(keys) - size + 1) if keys else 0):
            holders.setdefault(tuple(keys[k:k + size]), set()).add(item)
    terms = np.array(sorted({key for phrase in holders for key in phrase}), np.int64)
    table = np.full((len(holders), size), -1)
    for i, phrase in enumerate(holders):
        table[i, :len(phrase)] = np.searchsorted(terms, phrase)
    return Phrases([sorted(x, key=str) for x in holders.values()], table, (table >= 0).sum(1), terms)


class Lists(NamedTuple):
    """The posting lists of a batch that hold a benchmark term, as one sorted array of ``term * span + place``.

    Places count through the batch's documents with a gap between two, so
    that no phrase reaches from one document into the next.
    """

    marks: np.ndarray
    span: int
    sizes: np.ndarray   #: postings of each term
    begins: np.ndarray  #: the place of each document's first word


def _gather(batch: pa.RecordBatch, terms: np.ndarray, gap: int) -> Lists:
    counts = batch["n_words"].to_numpy()
    begins = np.cumsum(counts + gap) - counts
    span = int(counts.sum()) + gap * (len(counts) + 1)
    lists = np.diff(batch["terms"].offsets.to_numpy())
    found = batch["terms"].flatten().to_numpy()
    ends = batch["ends"].flatten().to_numpy().astype(np.int64) + np.repeat(np.cumsum(counts) - counts, lists)
    begin = np.concatenate([[0], ends[:-1]])
    term = np.minimum(np.searchsorted(terms, found), max(len(terms) - 1, 0))
    sought = terms[term] == found if len(terms) else np.zeros(len(found), bool)
    size = (ends - begin)[sought]
    at = np.repeat(begin[sought] - np.cumsum(size) + size, size) + np.arange(size.sum())
    place = batch["positions"].flatten().to_numpy()[at] + np.repeat(np.repeat(begins, lists)[sought], size)
    marks = np.sort(np.repeat(term[sought], size) * span + place)
    return Lists(marks, span, np.bincount(term[sought], size, minlength=len(terms)).astype(np.int64), begins)


def _ranges(begin: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers ``begin`` to ``begin + size`` of every range, and the range of each."""
    own = np.repeat(np.arange(len(size)), size)
    return own, np.arange(len(own)) + np.repeat(begin - np.cumsum(size) + size, size)


def _within(lists: Lists, term: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Whether a posting of each term lies from place ``low`` to ``high``."""
    begin = np.searchsorted(lists.marks, term * lists.span + np.maximum(low, 0))
    end = np.searchsorted(lists.marks, term * lists.span + np.minimum(high, lists.span - 1), side="right")
    return end > begin


def _occurrences(lists: Lists, phrases: Phrases, near: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrase number, first and last place of each occurrence in a batch."""
    sizes = np.where(phrases.words >= 0, lists.sizes[phrases.words], np.iinfo(np.int64).max)
    phrase = np.flatnonzero(sizes.min(1) > 0)  # every term occurs
    order = np.argsort(sizes[phrase], axis=1, kind="stable")  # a phrase's words, the rarest first
    words = phrases.words[phrase]
    rarest = words[np.arange(len(phrase)), order[:, 0]]
    own, at = _ranges(np.searchsorted(lists.marks, rarest * lists.span), lists.sizes[rarest])
    place = lists.marks[at] - rarest[own] * lists.span
    first = place - order[own, 0] if near is None else place
    for k in range(1, words.shape[1]):
        offset = order[own, k]
        word = words[own, offset]
        low, high = (first + offset, first + offset) if near is None else (place - near, place + near)
        stays = word < 0
        stays[~stays] = _within(lists, word[~stays], low[~stays], high[~stays])
        own, first, place = own[stays], first[stays], place[stays]
    last = first + phrases.lengths[phrase[own]] - 1 if near is None else first
    return phrase[own], first, last


def _search(phrases: Phrases, near: int | None):
    def of_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in _by_words(whole):
                lists = _gather(batch, phrases.terms, 1 + (near or phrases.words.shape[1]))
                phrase, first, last = _occurrences(lists, phrases, near) if len(lists.marks) else [np.zeros(0, int)] * 3
                doc = np.searchsorted(lists.begins, first, side="right") - 1
                spans: dict[tuple[int, str | None], list[list[int]]] = {}
                for k in np.lexsort((first, doc)):
                    begin, end = int(first[k] - lists.begins[doc[k]]), int(last[k] - lists.begins[doc[k]])
                    for item in phrases.items[phrase[k]]:
                        known = spans.setdefault((int(doc[k]), item), [])
                        if known and begin <= known[-1][1] + 1:
                            known[-1][1] = max(known[-1][1], end)
                        else:
                            known.append([begin, end])
                rows = [(d, item, *s) for (d, item), known in spans.items() for s in known]
                rows += [(d, None, None, None) for d in sorted({*range(batch.num_rows)} - {d for d, _ in spans})]
                docs = pa.array([r[0] for r in rows], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(docs), batch["n_words"].take(docs), pa.array([r[1] for r in rows], pa.string()),
                     pa.array([r[2] for r in rows], pa.int32()), pa.array([r[3] for r in rows], pa.int32())],
                    names=["doc_id", "n_words", "item_id", "first_word", "last_word"])
    return of_partition


def _by_words(batch: pa.RecordBatch, limit: int = 250_000) -> Iterator[pa.RecordBatch]:
    piece = np.cumsum(batch["n_words"].to_numpy()) // limit
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def search_index(index: DataFrame, items: DataFrame, near: int | None = None, size: int = WINDOW_WORDS) -> DataFrame:
    """Passages of ``items`` (``item_id, text``) in the documents of a positional index.

    Returns ``doc_id, n_words, item_id, first_word, last_word``: a row for
    each unbroken passage that an item's phrases cover, and one row without
    item for a document that has none. With ``near``, a phrase matches where
    all its words lie at most ``near`` words from its rarest word, in any
    order; the row then names that word's place.

    Items are sought in blocks of ``ITEM_BLOCK``, one pass over the index
    each, so what a task holds is bounded. Null or wordless items match
    nothing; items with equal ids count as one.
    """
    items = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    blocks = max(1, -(-items.count() // ITEM_BLOCK))
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        phrases = phrases_of([tuple(row) for row in part.collect()], size)
        matches = index.mapInArrow(_search(phrases, near), MATCH_SCHEMA)
        found = matches if found is None else found.union(matches)
    return found


def _covered(spans: Column) -> Column:
    """The number of words in a sorted array of spans, each word once."""
    return F.aggregate(
        spans, F.struct(F.lit(0).cast("long").alias("hit"), F.lit(-1).alias("last")),
        lambda seen, s: F.struct(
            (seen.hit + F.greatest(F.lit(0), s.last_word - F.greatest(seen.last, s.first_word - 1))).alias("hit"),
            F.greatest(seen.last, s.last_word).alias("last"))).hit


def _spans() -> Column:
    return F.array_sort(F.collect_set(F.when(F.col("first_word").isNotNull(), F.struct("first_word", "last_word"))))


def _stored_index(docs: DataFrame) -> DataFrame:
    path = fresh_area(docs.sparkSession, "phrase-index")
    build_index(docs).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def contamination_report(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """How much of each document repeats benchmark items word for word.

    Returns, for each ``doc_id``: ``n_words``, ``n_hit`` (words inside any
    occurrence of ``size`` consecutive item words), ``n_items``,
    ``items_sha256`` (digest of the sorted, comma-joined item ids) and
    ``contaminated``. An item without an id marks words but isn't counted.
    Repeated rows of a document give one row.
    """
    found = search_index(_stored_index(docs), items, size=size)
    return (found.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), _spans().alias("spans"),
                                        F.array_sort(F.collect_set("item_id")).alias("items"))
            .select("doc_id", "n_words", _covered(F.col("spans")).alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                    (F.size("spans") > 0).alias("contaminated")))


def contamination_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return contamination_report(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def drop_contaminated(docs: DataFrame, items: DataFrame, share: float = 0.0, short_share: float = 0.5) -> DataFrame:
    """Documents that don't repeat benchmark items, with all their columns.

    At most ``share`` of a document's words may lie in passages of
    ``WINDOW_WORDS`` item words. Items of fewer words, such as "Yes", also
    occur by chance: they may make up to ``short_share`` of its words. Rows
    without ``doc_id`` are judged together, as one document.
    """
    text = F.col("text").cast("string")
    full = F.regexp_count(text, F.lit(r"[0-9A-Za-z[^\x00-\x7F]]+")) >= WINDOW_WORDS
    kinds = items.select(F.when(full, "full").otherwise("short").alias("item_id"), text.alias("text"))
    allowed = F.when(F.col("item_id") == "full", share).otherwise(short_share)
    bad = (search_index(_stored_index(docs), kinds).where("item_id IS NOT NULL").groupBy("doc_id", "item_id")
           .agg(F.max("n_words").alias("n_words"), _spans().alias("spans"))
           .where(_covered(F.col("spans")) > allowed * F.col("n_words")).select(F.col("doc_id").alias("id")).distinct())
    return docs.join(bad, docs["doc_id"].eqNullSafe(bad["id"]), "left_anti")
