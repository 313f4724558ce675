"""Latest-value-per-key, the set-based form of ``INSERT ... ON CONFLICT UPDATE``.

Rows carry an ordering column (arrival order). For each key the values of
the greatest ordering win, nulls included: the values travel as one struct
so a later null overwrites an earlier value. ``max_by`` aggregates
partially before the shuffle, so a hot key costs one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def arrival_order(*cols: str) -> Column:
    """Struct of the columns that order rows, compared left to right."""
    return F.struct(*[F.col(c) for c in cols])


def latest_by_key(df: DataFrame, keys: Sequence[str], values: Sequence[str], order: Column) -> DataFrame:
    """One row per key with the ``values`` of the row with the greatest ``order``."""
    picked = F.max_by(F.struct(*[F.col(v) for v in values]), order).alias("_latest")
    out = df.groupBy(*keys).agg(picked)
    return out.select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values])


def upsert(target: DataFrame | None, batch: DataFrame, keys: Sequence[str], values: Sequence[str],
           order: str) -> DataFrame:
    """Fold ``batch`` into ``target``: the row with the greatest ``order`` column wins.

    Both inputs carry ``keys``, ``values`` and the ``order`` column, which
    the result keeps so that later folds stay correct.
    """
    combined = batch if target is None else target.unionByName(batch)
    return latest_by_key(combined, keys, [*values, order], F.col(order))
