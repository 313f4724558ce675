"""Near-duplicate documents by an inverted join over MinHash signature coordinates.

Two documents are linked when their sets of word shingles reach a Jaccard
similarity. The steps:

1. Every text becomes its set of shingle hashes, a digest of that set and a
   signature: the smallest hash under each of ``COORDINATES`` hash functions.
   Documents with equal sets are one node from here on.
2. Nodes are posted under their coordinate-value pairs. A value that only one
   node has can't collide and is skipped, and so is a node with fewer shared
   values than a link needs. Of a node's shared values, rarest first, only the
   prefix is posted in which any sufficiently similar partner must appear.
3. Inside a posting list, signatures with enough equal coordinates are joined;
   the components of these joins are families.
4. The full shingle sets of each family are compared; the components of the
   confirmed links are the result.

A posting list or family beyond a task's share is cut into blocks, and every
two blocks meet in one task, so no row is dropped and no task is unbounded.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.components import components
from quayside.llm.words import SPACED, Words, find_words, mixed, text_chunks
from quayside.sources.tables import read_table

SHINGLE_WORDS = 5
COORDINATES = 32
BLOCK_ROWS = 4096           # rows of one posting list that meet in one task
BLOCK_SHINGLES = 4_000_000  # shingles of one family that meet in one task
TASK_ROWS = 20_000

SIGNATURE_SCHEMA = "doc_id long, n_shingles long, digest binary, codes array<long>"


def shingles(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word shingles and the first shingle of each text (and the end).

    A text of fewer than ``size`` words, but not none, is one shingle.
    """
    length = words.counts[words.row]
    keys = np.append(words.key, np.zeros(size, np.uint64))
    total = np.zeros(len(words.key), np.uint64)
    for k in range(size):
        there = words.index + k < length
        total = total * np.uint64(0xD6E8FEB86659FD93) + np.where(there, keys[k:k + len(total)], np.uint64(k))
    begins = (words.index == 0) | (words.index + size <= length)
    per_text = np.where(words.counts > 0, np.maximum(words.counts - size + 1, 1), 0)
    return mixed(total[begins]), np.concatenate([[0], np.cumsum(per_text)])


def _signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    random = np.random.default_rng(7)
    seeds = random.integers(0, 1 << 63, COORDINATES, dtype=np.uint64)
    factors = random.integers(0, 1 << 63, COORDINATES, dtype=np.uint64) | np.uint64(1)
    for batch in text_chunks(batches, "text"):
        found, bounds = shingles(find_words(batch["text"], SPACED))
        sizes, digests = np.zeros(batch.num_rows, np.int64), []
        for i in range(batch.num_rows):
            own = np.unique(found[bounds[i]:bounds[i + 1]])
            sizes[i] = len(own)
            digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
        full = np.flatnonzero(sizes)
        codes = np.zeros((len(full), COORDINATES), np.int64)
        for k in range(COORDINATES if len(full) else 0):
            least = np.minimum.reduceat((found ^ seeds[k]) * factors[k], bounds[full])
            codes[:, k] = (least >> np.uint64(32)).astype(np.int64) | (k << 32)
        ends = np.concatenate([[0], np.cumsum(np.where(sizes > 0, COORDINATES, 0))]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes), pa.array(digests, pa.binary()),
             pa.ListArray.from_arrays(pa.array(ends), pa.array(codes.ravel()))],
            names=["doc_id", "n_shingles", "digest", "codes"])


def needed_matches(percent: int) -> int:
    """Equal coordinates to ask for, so that a pair just at the similarity fails in under 1 of 100,000 cases."""
    p, missed = percent / 100, 0.0
    for matches in range(COORDINATES):
        missed += comb(COORDINATES, matches) * p ** matches * (1 - p) ** (COORDINATES - matches)
        if missed > 1e-5:
            return max(matches, 1)
    return COORDINATES


def _in_blocks(rows: DataFrame, key: str, blocks: Column) -> DataFrame:
    """Copy each row so that any two rows of a key meet under one ``cell``; ``blocks`` is 1 for most keys."""
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    return (rows.withColumn("blocks", blocks.cast("long"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .withColumn("cell", F.xxhash64(key, F.least(own, "other"), F.greatest(own, "other"))))


def _dealt(rows: DataFrame, tasks: int) -> DataFrame:
    """Give each cell a ``task``: many cells share one, but a cell of a key in several blocks has its own.

    Such keys are copied once per block, so their rows outgrow any number of
    tasks that is set by the rows before.
    """
    return rows.withColumn("task", F.when(F.col("blocks") > 1, F.col("cell"))
                           .otherwise(F.pmod(F.xxhash64("cell"), F.lit(max(tasks, 1)))))


def _links_by_cell(rows: DataFrame, tasks: int, link: Callable) -> DataFrame:
    """Apply ``link`` to the rows of each cell; returns links ``(a, b)``. ``tasks`` are shared by the keys of one block."""

    def of_task(table: pa.Table) -> pa.Table:
        table = table.sort_by("cell").combine_chunks()
        cells = table["cell"].to_numpy()
        ids = table["doc_id"].to_numpy()
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(cells)) + 1, [len(cells)]])
        near, far = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        payload = table["payload"].chunk(0) if len(cells) else None
        for begin, end in zip(cuts, cuts[1:]):
            if end - begin > 1:
                root = link(payload.slice(begin, end - begin))
                own = ids[begin:end]
                moved = root != np.arange(end - begin)
                near.append(own[moved])
                far.append(own[root[moved]])
        return pa.table({"a": np.concatenate(near), "b": np.concatenate(far)})

    return (_dealt(rows, tasks).select("cell", "doc_id", "payload", "task")
            .groupBy("task").applyInArrow(of_task, "a long, b long"))


def _spread(size: int, neighbours: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of ``size`` items, the first item of its component; ``neighbours`` filters the unreached ones."""
    root, left = np.arange(size), np.arange(size)
    while len(left) > 1:
        first, queue, left = left[0], [left[0]], left[1:]
        while queue and len(left):
            near = neighbours(queue.pop(), left)
            root[left[near]] = first
            queue.extend(left[near])
            left = left[~near]
    return root


def _match_signatures(matches: int) -> Callable[[pa.Array], np.ndarray]:
    def link(lists: pa.ListArray) -> np.ndarray:
        sizes = np.diff(lists.offsets.to_numpy())
        codes = lists.flatten().to_numpy()
        own = np.repeat(np.arange(len(lists)), sizes)
        table = -1 - np.arange(len(lists))[:, None] * np.ones(COORDINATES, np.int64)  # a value of its own for what isn't shared
        table[own, codes >> 32] = codes
        return _spread(len(lists), lambda i, left: (table[left] == table[i]).sum(1) >= matches)
    return link


def _match_sets(percent: int) -> Callable[[pa.Array], np.ndarray]:
    def link(lists: pa.ListArray) -> np.ndarray:
        sizes = np.diff(lists.offsets.to_numpy())
        _, tokens = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        own = np.repeat(np.arange(len(lists)), sizes)
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        by_token = own[np.argsort(tokens, kind="stable")]
        ends = np.cumsum(np.bincount(tokens))
        begins = np.concatenate([[0], ends[:-1]])

        def near(i: int, left: np.ndarray) -> np.ndarray:
            mine = tokens[bounds[i]:bounds[i + 1]]
            holders = np.concatenate([by_token[begins[t]:ends[t]] for t in mine])
            common = np.bincount(holders, minlength=len(sizes))[left]
            return 100 * common >= percent * (sizes[i] + sizes[left] - common)
        return _spread(len(lists), near)
    return link


def _shingle_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches, "text"):
        found, bounds = shingles(find_words(batch["text"], SPACED))
        sets = [np.unique(found[a:b]).view(np.int64) for a, b in zip(bounds, bounds[1:])]
        ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["family"],
             pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets)))],
            names=["doc_id", "family", "payload"])


def near_duplicate_components(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Reads ``doc_id`` and ``text``; returns one row per row of ``docs``:
    ``doc_id, n_shingles, component_id, kept``. The component is named by
    the smallest ``doc_id`` that links reach, and that document is kept.
    Words are parted by ASCII white space, A to Z lower-cased. A null, empty
    or blank text has no shingles and no links, and is kept. Repeated rows
    share a component; a row without ``doc_id`` has a null component, joins
    nothing and is kept.
    """
    matches = needed_matches(percent)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = docs.mapInArrow(_signatures, SIGNATURE_SCHEMA).checkpoint()
    nodes = (signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("digest")
             .agg(F.min("doc_id").alias("doc_id"), F.first("codes").alias("codes")))

    posts = nodes.select("doc_id", F.explode("codes").alias("code"))
    shared = posts.groupBy("code").agg(F.count("*").alias("n")).where("n > 1")
    listed = (posts.join(shared, "code").groupBy("doc_id")
              .agg(F.sort_array(F.collect_list(F.struct("n", "code"))).alias("posts"))
              .where(F.size("posts") >= matches)
              .select("doc_id", F.col("posts.code").alias("payload"),
                      F.explode(F.slice("posts", F.lit(1), F.size("posts") - (matches - 1))).alias("post"))
              .select("doc_id", "payload", "post.*").checkpoint())
    tasks = -(-listed.count() // TASK_ROWS)
    families = components(_links_by_cell(_in_blocks(listed, "code", F.ceil(F.col("n") / BLOCK_ROWS)), tasks,
                                         _match_signatures(matches)))

    members = families.select(F.col("id").alias("doc_id"), F.col("component").alias("family"))
    sets = (docs.join(members, "doc_id").dropDuplicates(["doc_id"])
            .mapInArrow(_shingle_sets, "doc_id long, family long, payload array<long>").checkpoint())
    sizes = sets.groupBy("family").agg(F.sum(F.size("payload")).alias("n"))
    tasks = -(-(sets.agg(F.sum(F.size("payload"))).first()[0] or 0) // BLOCK_SHINGLES)
    linked = components(_links_by_cell(
        _in_blocks(sets.join(sizes, "family"), "family", F.ceil(F.col("n") / BLOCK_SHINGLES)), 4 * tasks,
        _match_sets(percent)))

    merged = (nodes.select("digest", F.col("doc_id").alias("id")).join(linked, "id", "left")
              .select("digest", F.coalesce("component", "id").alias("component")))
    return (signed.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest"))
            .join(merged, "digest", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of all documents whose shingle sets are at least 85 % alike."""
    return near_duplicate_components(read_table(spark, tables_dir, "documents"), percent=85)


def drop_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest ``doc_id``, all columns kept.

    Rows without ``doc_id`` stay; repeated rows of a kept ``doc_id`` count as one document.
    """
    dropped = near_duplicate_components(docs, percent).where("NOT kept").select("doc_id").distinct()
    kept = docs.where("doc_id IS NOT NULL").join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return kept.select(docs.columns).union(docs.where("doc_id IS NULL"))
