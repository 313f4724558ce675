"""Vectors packed into blocks, so that a set of queries can be compared with every row.

Rows are dealt to blocks of a fixed size by a hash of their id, and each pair
of a block of rows and a block of queries is one row of a join, whose key no
other pair has. The cost is that of the comparisons; no task holds more than
two blocks, however large the table or its groups of equal vectors are.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_VALUES = 1 << 19  # components in a block
BLOCK_ROWS = 1 << 13    # rows in a block of short vectors


def commonest_size(vectors: DataFrame, asks: Column) -> tuple[int, int, int]:
    """The number of components that most vectors have, how many have it, and how many of these ``asks`` selects."""
    size = F.size("embedding")
    sizes = vectors.where(size > 0).groupBy(size.alias("size")).agg(F.count(F.lit(1)).alias("rows"), F.count_if(asks).alias("asks"))
    return tuple(sizes.orderBy(F.desc("rows"), "size").first() or (0, 0, 0))


def sound_vectors(vectors: DataFrame, size: int, **columns: Column) -> DataFrame:
    """Rows of ``vectors`` (``vec_id, embedding``) that can be compared: ``vec_id, vector`` and ``columns``.

    Rows without an id, without a vector of ``size`` components, with a null or
    non-finite component or with a null in ``columns`` are left out.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"),
                          *[column.alias(name) for name, column in columns.items()])
    whole = (F.size("vector") == size) & F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    for name in ("vec_id", *columns):
        whole = whole & F.col(name).isNotNull()
    return rows.where(whole)


def one_per_id(rows: DataFrame) -> DataFrame:
    """Of rows that repeat a ``vec_id``, the one whose other columns are the smallest."""
    others = [name for name in rows.columns if name != "vec_id"]
    return rows.groupBy("vec_id").agg(F.min(F.struct(*others)).alias("row")).select("vec_id", "row.*")


def block_count(rows: int, size: int) -> int:
    return max(1, -(-rows // max(1, min(BLOCK_ROWS, BLOCK_VALUES // max(1, size)))))


def packed(rows: DataFrame, blocks: int, name: str, block: Column | None = None) -> DataFrame:
    """All columns of ``rows`` as an array ``<name>_rows`` for each of the blocks, which ``name`` numbers from 0.

    Rows go to the given ``block``, or else to one chosen by a hash of ``vec_id``.
    """
    if block is None:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    return rows.groupBy(block.alias(name)).agg(F.collect_list(F.struct(*rows.columns)).alias(f"{name}_rows"))


def met(rows: DataFrame, row_blocks: int, queries: DataFrame, query_blocks: int) -> DataFrame:
    """Each block of rows beside each block of queries: ``block_rows, asking_rows``.

    Both sides are copied once for each block of the other and joined by the
    pair's key. The merge join is asked for since Spark estimates the size of
    a side without its copies and could broadcast it.
    """
    def copied(df: DataFrame, name: str, copies: int) -> DataFrame:
        return df.withColumn(name, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))))
    return (copied(rows, "asking", query_blocks).hint("merge").join(copied(queries, "block", row_blocks).hint("merge"), ["block", "asking"])
            .select("block_rows", "asking_rows"))


def column(rows: pa.StructArray, name: str) -> np.ndarray:
    return rows.field(name).to_numpy(zero_copy_only=False)


def matrix(rows: pa.StructArray, name: str = "vector") -> np.ndarray:
    """The lists of a column as the rows of a matrix."""
    lists: Sequence = rows.field(name)
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)
