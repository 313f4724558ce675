"""Hard negatives for contrastive training: rows that come close to an anchor, but not as close as its positives.

Each positive of an anchor asks for the best rows of other labels whose score
lies in a band below its own. The bands overlap, so they aren't searched one by
one: the positives' upper limits cut all scores into slots that don't overlap,
every task keeps the best few rows of each slot, and a band's answer is merged
from the slots below its upper limit. One pass over all rows serves all
positives.

Scores are inner products of integers (components times 256, rounded down),
hence the same in whatever order they are added up.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.vector_blocks import block_count, column, commonest_size, matrix, met, one_per_id, packed, sound_vectors
from quayside.session import fresh_area

SCALE = 256
SLICE = 256          # anchors compared at once with a block of rows
LARGEST = 1 << 48    # scores are held within it, so that a score and a row number share 64 bits
NOTHING = np.iinfo(np.int64).min


def integer_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers (stored as doubles), held within 2^48 either way."""
    if float(np.abs(anchors).max()) * float(np.abs(rows).max()) * rows.shape[1] < 1 << 53:
        products = anchors @ rows.T  # every partial sum is a whole number that a double holds
    else:
        whole = np.frompyfunc(int, 1, 1)
        products = whole(anchors).dot(whole(rows).T)
    return np.clip(products, -LARGEST, LARGEST).astype(np.int64)


def _integers(rows: pa.StructArray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.floor(np.nan_to_num(matrix(rows) * SCALE))


def best_columns(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of the ``count`` highest allowed scores of each row, ties to the smaller id."""
    by_id = np.empty(len(ids), np.int64)
    by_id[np.argsort(ids)] = np.arange(len(ids))
    ranked = np.where(allowed, scores * (1 << 14) - by_id, NOTHING)  # a block has fewer than 2^14 rows
    count = min(count, ranked.shape[1])
    best = np.argpartition(ranked, -count, axis=1)[:, -count:]
    row, place = np.nonzero(np.take_along_axis(ranked, best, 1) > NOTHING)
    return row, best[row, place]


def _pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Slices of anchors with the rows of a block: anchors' rows, their vectors, the block's ids, labels and vectors."""
    for batch in batches:
        for k in range(batch.num_rows):
            rows, asking = batch["block_rows"][k].values, batch["asking_rows"][k].values
            ids, labels, vectors = column(rows, "vec_id"), column(rows, "label"), _integers(rows)
            for begin in range(0, len(asking), SLICE):
                some = asking.slice(begin, SLICE)
                yield some, _integers(some), ids, labels, vectors


def _positives(count: int):
    def of_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some, anchors, ids, labels, vectors in _pairs(batches):
            anchor_ids, anchor_labels = column(some, "vec_id"), column(some, "label")
            for label in np.intersect1d(anchor_labels, labels):
                asks, same = np.flatnonzero(anchor_labels == label), np.flatnonzero(labels == label)
                scores = integer_scores(anchors[asks], vectors[same])
                row, col = best_columns(scores, anchor_ids[asks][:, None] != ids[same], ids[same], count)
                yield pa.RecordBatch.from_arrays([pa.array(anchor_ids[asks][row]), pa.array(ids[same][col]), pa.array(scores[row, col])],
                                                 names=["anchor_id", "positive_id", "positive_score"])
    return of_partition


def _slots(count: int, band: tuple[int, int]):
    def of_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high = band
        for some, anchors, ids, labels, vectors in _pairs(batches):
            anchor_ids = column(some, "vec_id")
            scores = integer_scores(anchors, vectors)
            other = column(some, "label")[:, None] != labels
            positives = some.field("positive_scores")
            counts = positives.value_lengths().to_numpy(zero_copy_only=False)
            own = np.full((len(some), counts.max() + 1), NOTHING)
            own[np.arange(own.shape[1]) < counts[:, None]] = positives.flatten().to_numpy()
            upper = np.where(own > NOTHING, own * high // 100, NOTHING)  # falling limits; nothing lies below the last one
            lower = -(-own * low // 100)
            for slot in range(own.shape[1] - 1):
                inside = (scores <= upper[:, slot, None]) & (scores > upper[:, slot + 1, None]) & (scores >= lower[:, slot, None]) & other
                row, col = best_columns(scores, inside, ids, count)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor_ids[row]), pa.array(np.full(len(row), slot + 1, np.int32)), pa.array(ids[col]), pa.array(scores[row, col])],
                    names=["anchor_id", "slot", "negative_id", "negative_score"])
    return of_partition


def hard_negatives(vectors: DataFrame, asks: str, positives: int = 5, negatives: int = 10, band: tuple[int, int] = (30, 90)) -> DataFrame:
    """Hard negatives of every anchor and positive among ``vectors`` (``vec_id, embedding, label``).

    ``asks`` selects the anchors. An anchor's positives are the ``positives``
    other rows of its label with the highest scores. A positive's negatives are
    the ``negatives`` rows of other labels with the highest scores from
    ``band[0]`` to ``band[1]`` percent of the positive's, both included. Ties go
    to the smaller ``vec_id``; fewer rows are returned where fewer exist, and
    none below a negative positive score, whose band is empty.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``. Rows with a null id, label or vector, with a null or
    non-finite component or with another dimension than most take no part, rows
    that repeat an id count once, and scores are held within 2^48 either way.
    """
    spark = vectors.sparkSession
    asks = F.coalesce(F.expr(asks), F.lit(False))
    size, row_count, anchor_count = commonest_size(vectors, asks)
    rows = one_per_id(sound_vectors(vectors, size, label=F.when(F.col("label").isNotNull(), F.xxhash64("label")), asks=asks))
    area = fresh_area(spark, "hard-negatives")
    blocks, anchor_blocks = block_count(row_count, size), block_count(anchor_count, size)
    packed(rows, blocks, "block").write.parquet(f"{area}/blocks")
    stored = spark.read.parquet(f"{area}/blocks")
    anchors = stored.select(F.inline("block_rows")).where("asks").select("vec_id", "label", "vector")

    found = met(stored, blocks, packed(anchors, anchor_blocks, "asking"), anchor_blocks).mapInArrow(
        _positives(positives), "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives).write.parquet(f"{area}/positives")
    near = spark.read.parquet(f"{area}/positives")

    scores = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list("positive_score"), asc=False).alias("positive_scores"))  # a few per anchor
    asking = packed(anchors.join(scores, "vec_id"), anchor_blocks, "asking")
    in_slots = met(stored, blocks, asking, anchor_blocks).mapInArrow(
        _slots(negatives, band), "anchor_id long, slot int, negative_id long, negative_score long")
    slot_order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("negative_score"), "negative_id")
    kept = in_slots.withColumn("rank", F.row_number().over(slot_order)).where(F.col("rank") <= negatives).drop("rank")

    merged = near.join(kept, "anchor_id").where(
        (F.col("slot") >= F.col("place")) & (100 * F.col("negative_score") >= band[0] * F.col("positive_score")))
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return merged.withColumn("rank", rank).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
