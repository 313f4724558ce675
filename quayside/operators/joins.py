"""Joins against dimension tables (rates, restaurants, campaigns) whose keys may be hot.

A dimension that Spark broadcasts needs no care: no row of the fact side
moves. Otherwise the fact side is salted and the dimension copied once per
salt value, so a hot key is spread over many tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SALT_BUCKETS = 32
GROUP_ROWS = 1000


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark broadcasts ``df`` in a join, by the optimizer's estimate of its size."""
    estimate = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return estimate <= df.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def salted_join(fact: DataFrame, dim: DataFrame, on: Sequence[str], how: str = "left",
                buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """Equi-join that spreads each key of ``fact`` over ``buckets`` tasks.

    The salt is a deterministic hash of the whole fact row, so a retried task
    sends every row to the same place. The dimension is repeated per bucket.
    """
    salt = "_join_salt"
    row_hash = F.xxhash64(*[F.col(c) for c in fact.columns])
    salted_fact = fact.withColumn(salt, F.pmod(row_hash, F.lit(buckets)))
    salted_dim = dim.withColumn(salt, F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted_fact.join(salted_dim, [*on, salt], how).drop(salt)


def lookup_join(fact: DataFrame, dim: DataFrame, on: Sequence[str], how: str = "left",
                salt_buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """Join ``fact`` with a dimension whose keys are hot, spread by :func:`salted_join`.

    A dimension small enough to broadcast is joined as it is: its salted copies
    have the same estimated size, but would fill the driver's memory.
    ``salt_buckets=0`` asks for a plain join in any case, for dimensions with one
    row per key: Spark splits a hot key's rows by itself once they are many.
    """
    plain = not salt_buckets or fits_broadcast(dim)
    return fact.join(dim, list(on), how) if plain else salted_join(fact, dim, on, how, salt_buckets)


def spread_join(fact: DataFrame, dim: DataFrame, on: Sequence[str], group_rows: int = GROUP_ROWS) -> DataFrame:
    """Inner join of two sides that both repeat their keys, such as subscriptions and campaigns of restaurants.

    The ``fact`` rows of a key are dealt into groups of about ``group_rows``, and
    its ``dim`` rows are copied to each group. So a frequent key is spread over
    many tasks, while the other keys' rows are not copied.
    """
    columns = [*fact.columns, *[c for c in dim.columns if c not in on]]
    if fits_broadcast(dim):
        return fact.join(dim, list(on)).select(columns)
    groups = fact.groupBy(*on).agg(F.ceil(F.count(F.lit(1)) / group_rows).cast("int").alias("_groups"))
    dealt = fact.join(groups, list(on)).withColumn("_group", F.pmod(F.xxhash64(*fact.columns), "_groups").cast("int"))
    copied = dim.join(groups, list(on)).withColumn("_group", F.explode(F.sequence(F.lit(0), F.col("_groups") - 1)))
    return copied.drop("_groups").join(dealt.drop("_groups"), [*on, "_group"]).select(columns)
