"""Nearest vectors by cosine along shifted space-filling curves.

Unit vectors are projected to a few dimensions and put in the order of a
Hilbert curve, several times with other projections and shifts. Spark range-
partitions each order, and the neighbours of a query in all orders, merged and
reranked, are its first result. Stretches of the first curve then form blocks
of vectors that lie close together. A block is searched for a query only if the
angle to its centre lets it hold a vector as near as those found, so the curves
decide the cost, not the result: it is that of a search over all rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.vector_blocks import block_count, column, commonest_size, matrix, met, one_per_id, packed, sound_vectors
from quayside.llm.words import mixed
from quayside.session import fresh_area
from quayside.sources.tables import read_table

CURVES = 4
AXES, BITS = 6, 10   # dimensions and bits per dimension of a curve
REACH = 64           # rows before and after a query along a curve
SLICE = 256          # queries compared at once with a block
FOUND_SCHEMA = "query_id long, vec_id long, score double"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions along the Hilbert curve of integer points (rows), by the transposed-axes construction."""
    x = cells.T.astype(np.int64).copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in x:
            upper = (axis >> level & 1).astype(bool)
            swapped = np.where(upper, 0, (x[0] ^ axis) & low)  # nothing for the first axis itself
            x[0] ^= np.where(upper, low, swapped)
            axis ^= swapped
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= turn
    keys = np.zeros_like(turn)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            keys = keys << 1 | (axis >> level & 1)
    return keys


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _lists(matrix: np.ndarray) -> pa.ListArray:
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(matrix.ravel()))


def _place(size: int):
    """Each vector at unit length, with its key on each curve."""
    random = np.random.default_rng(3)
    curves = [(np.linalg.qr(random.standard_normal((size, size)))[0][:, :AXES], random.random(min(AXES, size))) for _ in range(CURVES)]

    def of_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch["vector"])
            unit = vectors / np.abs(vectors).max(1, keepdims=True)
            unit /= np.sqrt((unit ** 2).sum(1, keepdims=True))
            keys = []
            for axes, shift in curves:
                even = 1 / (1 + np.exp(-1.7 * np.sqrt(size) * (unit @ axes)))
                keys.append(hilbert_keys(((even + shift) / 2 * (1 << BITS)).astype(np.int64), BITS))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["asks"], _lists(unit), _lists(np.stack(keys, 1))],
                                             names=["vec_id", "asks", "vector", "keys"])
    return of_partition


def _best(query: int, unit: np.ndarray, rough: np.ndarray, ids: np.ndarray, units: np.ndarray, count: int, least: float = -2.0) -> list[tuple]:
    """The ``count`` nearest of ``units``, chosen by their ``rough`` scores and scored one by one, so that equal vectors get equal scores."""
    rough = np.where(ids == query, -3, rough)
    if len(rough) > count:
        least = max(least, np.partition(rough, -count)[-count])
    some = np.flatnonzero((rough >= least - 1e-9) & (rough > -3))
    scores = (units[some] * unit).sum(1)
    order = np.lexsort((ids[some], -scores))[:count]
    return [(query, int(ids[some[k]]), float(scores[k])) for k in order]


def _found(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[], [], []]
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                       pa.array(columns[2], pa.float64())], names=["query_id", "vec_id", "score"])


def _windows(count: int):
    """Compare each query with its neighbours along a curve; the sorted rows of a task come in batches."""
    def of_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, begin = None, 0  # the rows that later queries still need, and the first row not yet asked
        def ask(table: pa.Table, first: int, last: int) -> pa.RecordBatch:
            asks, ids = table["asks"].to_numpy(), table["vec_id"].to_numpy()
            units = _matrix(table["vector"].combine_chunks())
            rows = []
            for k in (first + np.flatnonzero(asks[first:last])).tolist():
                near = slice(max(0, k - REACH), k + REACH + 1)
                rows += _best(int(ids[k]), units[k], units[near] @ units[k], ids[near], units[near], count)
            return _found(rows)
        for batch in batches:
            table = pa.Table.from_batches([batch])
            kept = pa.concat_tables([kept, table]).combine_chunks() if kept else table
            last = max(begin, kept.num_rows - REACH)
            yield ask(kept, begin, last)
            cut = max(0, last - REACH)
            kept, begin = kept.slice(cut), last - cut
        if kept:
            yield ask(kept, begin, kept.num_rows)
    return of_partition


def _deal(bounds: np.ndarray):
    """The block of each vector: its stretch of the first curve. A key that fills several blocks is dealt to them by the ids."""
    def of_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys, ids = _matrix(batch["keys"])[:, 0], batch["vec_id"].to_numpy()
                first, last = np.searchsorted(bounds, keys, "left"), np.searchsorted(bounds, keys, "right")
                yield pa.RecordBatch.from_arrays([pa.array(first + (mixed(ids.view(np.uint64)) % (last - first + 1).astype(np.uint64)).astype(np.int64)), batch["vec_id"], batch["vector"]],
                                                 names=["stretch", "vec_id", "vector"])
    return of_partition


def _search_blocks(count: int):
    def of_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                rows, asking = batch["block_rows"][i].values, batch["asking_rows"][i].values
                ids, units = column(rows, "vec_id"), matrix(rows)
                centre = units.mean(0)
                centre /= np.linalg.norm(centre) or 1.0
                widest = np.arccos(np.clip(units @ centre, -1, 1)).max()
                queries, least = matrix(asking), column(asking, "least")
                nearest = np.cos(np.maximum(0, np.arccos(np.clip(queries @ centre, -1, 1)) - widest))
                open_ones = np.flatnonzero(nearest >= least - 1e-9)
                query_ids, found = column(asking, "vec_id"), []
                for begin in range(0, len(open_ones), SLICE):
                    some = open_ones[begin:begin + SLICE]
                    rough = queries[some] @ units.T
                    for k in np.flatnonzero(rough.max(1) >= least[some] - 1e-9):
                        q = some[k]
                        found += _best(int(query_ids[q]), queries[q], rough[k], ids, units, count, least[q])
                yield _found(found)
    return of_partition


def nearest_vectors(vectors: DataFrame, asks: str, count: int = 5) -> DataFrame:
    """The ``count`` nearest rows of ``vectors`` (``vec_id, embedding``) to each row that ``asks`` selects.

    Returns ``query_id, rank, vec_id, score``: cosine in double precision,
    nearest first, ties to the smaller ``vec_id``, never the query itself.
    Vectors that are null, zero, or hold null or non-finite components take no
    part, nor do rows without ``vec_id`` or with another dimension than most.
    Repeated ids count as one row.
    """
    spark = vectors.sparkSession
    asks = F.coalesce(F.expr(asks), F.lit(False))
    size, row_count, query_count = commonest_size(vectors, asks)
    if not size:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    area = fresh_area(spark, "nearest")
    rows = one_per_id(sound_vectors(vectors, size, asks=asks).where(F.exists("vector", lambda v: v != 0)))
    rows.mapInArrow(_place(size), "vec_id long, asks boolean, vector array<double>, keys array<long>").write.parquet(f"{area}/placed")
    placed = spark.read.parquet(f"{area}/placed")

    along = (placed.select("vec_id", "asks", "vector", F.posexplode("keys").alias("curve", "key"))
             .repartitionByRange("curve", "key", "vec_id").sortWithinPartitions("curve", "key", "vec_id"))
    near = along.mapInArrow(_windows(count), FOUND_SCHEMA).groupBy("query_id").agg(F.collect_set(F.struct("score", "vec_id")).alias("found"))
    least = near.select(F.col("query_id").alias("vec_id"), F.get(F.sort_array("found", asc=False), F.lit(count - 1))["score"].alias("least"))
    queries = placed.where("asks").select("vec_id", "vector").join(least, "vec_id", "left").withColumn("least", F.coalesce("least", F.lit(-1.0)))

    blocks, query_blocks = block_count(row_count, size), block_count(query_count, size)
    shares = [k / blocks for k in range(1, blocks)]
    bounds = placed.agg(F.percentile_approx(F.get("keys", F.lit(0)), shares, 10 * blocks)).first()[0] if shares else None
    dealt = placed.mapInArrow(_deal(np.array(bounds or [], np.int64)), "stretch long, vec_id long, vector array<double>")
    found = (met(packed(dealt, blocks, "block", F.col("stretch")), blocks, packed(queries, query_blocks, "asking"), query_blocks)
             .mapInArrow(_search_blocks(count), FOUND_SCHEMA))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest of all embeddings to every fiftieth."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), "vec_id % 50 = 0")
