"""Whitening of embeddings by shifted Cholesky factors.

The centred rows A are brought to orthonormal columns in three passes. Each
pass adds up the small matrix Q'Q over all rows, takes a factor of it and
divides the rows by that factor; a shift keeps the first two triangular factors
from breaking down on dependent columns. The product R of the factors satisfies
A = QR, so the singular values and directions of the small R are those of all
rows, without the digits that a single covariance matrix loses.

Rows count as integers (components times 256, rounded down), and vectors that
occur several times count once for the fit. Only sums of the size of a vector,
or of its square, reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.vector_blocks import commonest_size, sound_vectors
from quayside.session import fresh_area
from quayside.sources.tables import read_table

SCALE = 256
LARGEST = 1 << 22  # larger components would not leave room for exact sums in 64 bits
COMPONENTS = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def gram(rows: DataFrame, size: int, of_rows: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of Q'Q over all ``rows``, where ``of_rows`` turns integer vectors into rows of Q with ``size`` columns."""
    def of_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                q = of_rows(_matrix(batch["x"]))
                total += q.T @ q
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total.tolist())], names=["i", "sums"])
    cells = (rows.mapInArrow(of_partition, "i long, sums array<double>").select("i", F.posexplode("sums").alias("j", "value"))
             .groupBy("i", "j").agg(F.sum("value").alias("value")).toArrow())
    total = np.zeros((size, size))
    total[cells["i"].to_numpy(), cells["j"].to_numpy()] = cells["value"].to_numpy()
    return (total + total.T) / 2


def shifted_factor(squares: np.ndarray, rows: int) -> np.ndarray:
    """The upper triangular factor of ``squares``, raised on its diagonal by more than its rounding errors."""
    size = len(squares)
    shift = 11 * size * (rows + size + 1) * np.finfo(float).eps / 2 * np.trace(squares)
    return np.linalg.cholesky(squares + shift * np.eye(size)).T


def root(squares: np.ndarray) -> np.ndarray:
    """A factor of ``squares`` that exists even if some of its directions are empty."""
    values, directions = np.linalg.eigh(squares)
    return np.sqrt(np.maximum(values, 0))[:, None] * directions.T


def whitened(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Coordinates of every row of ``vectors`` (``vec_id, embedding``) on the leading whitened components.

    Per row and component, numbered from 1 by falling variance: ``n`` distinct
    vectors of the fit, ``deviation`` (squared distance from their mean, times
    ``n`` squared, exact), ``whitened`` (the coordinate, with mean 0 and variance
    1 over the fit), ``explained`` (the component's share of all variance) and
    ``identity_error`` (largest entry by which the covariance of the whitened
    fit differs from the identity).

    Left out are rows with a null id or vector, with a null or non-finite
    component, with one of 2^22 or more in size, and with another dimension than
    most. Components without variance have no rows, so equal vectors give none.
    """
    spark = vectors.sparkSession
    size = commonest_size(vectors, F.lit(False))[0]
    rows = (sound_vectors(vectors, size).where(F.forall("vector", lambda v: F.abs(v) < LARGEST))
            .select("vec_id", F.transform("vector", lambda v: F.floor(v * SCALE)).alias("x")))
    path = f"{fresh_area(spark, 'whitening')}/distinct"
    rows.select("x").distinct().write.parquet(path)
    fit = spark.read.parquet(path)
    moments = (fit.select(F.posexplode("x").alias("i", "value")).groupBy("i")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("sum")).orderBy("i").collect())
    nothing = spark.createDataFrame([], COMPONENTS)
    if not moments:
        return nothing
    n, sums = moments[0]["n"], np.array([row["sum"] for row in moments], np.int64)

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n

    factor = np.eye(size)
    for last in (False, False, True):
        squares = gram(fit, size, lambda x, factor=factor: np.linalg.solve(factor.T, centred(x).T).T)
        if not squares.any():
            return nothing
        factor = (root(squares) if last else shifted_factor(squares, n)) @ factor
    _, spreads, directions = np.linalg.svd(factor / np.sqrt(n))
    kept = min(components, int((spreads > spreads[0] * size * np.finfo(float).eps).sum()))
    explained = spreads[:kept] ** 2 / (spreads ** 2).sum()
    ahead = np.sign(directions[np.arange(kept), np.abs(directions[:kept]).argmax(1)])  # one of both signs, the same on each run
    onto = (directions[:kept] * (ahead / spreads[:kept])[:, None]).T
    error = float(np.abs(gram(fit, kept, lambda x: centred(x) @ onto) / n - np.eye(kept)).max())

    def coordinates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            away = n * _matrix(batch["x"]) - sums
            if float(np.abs(away).max()) ** 2 * size >= 1 << 62:
                away = away.astype(object)  # squares beyond 64 bits
            deviation = pa.array([Decimal(v) for v in (away ** 2).sum(1).tolist()], pa.decimal128(38, 0))
            count = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(pa.array(np.repeat(np.arange(count), kept))), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), count)),
                 pa.array(np.full(count * kept, n)), deviation.take(pa.array(np.repeat(np.arange(count), kept))),
                 pa.array((away.astype(float) / n @ onto).ravel()), pa.array(np.tile(explained, count)), pa.array(np.full(count * kept, error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return rows.mapInArrow(coordinates, COMPONENTS)


def whitened_embeddings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings on their four leading whitened components; a deviation beyond 64 bits is null."""
    return whitened(read_table(spark, tables_dir, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation AS long)"))
