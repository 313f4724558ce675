"""File-table writers that are safe to re-run.

* Day-partitioned tables overwrite only the days a write contains
  (dynamic partition overwrite), and rows are range-partitioned and
  sorted so each day's files hold disjoint, ordered time ranges.
* Batch folders (``<table>/batch_id=<n>``) are written once per batch; a
  retried batch finds the committed folder and leaves it alone.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it doesn't exist."""
    fs, hpath = _fs_path(spark, path)
    return [entry.getPath().getName() for entry in fs.listStatus(hpath) if entry.isDirectory()] if fs.exists(hpath) else []


def rename_folder(spark: SparkSession, source: str, target: str) -> None:
    """Make the finished folder ``source`` appear as ``target``, which must not exist."""
    fs, hpath = _fs_path(spark, source)
    if path_exists(spark, target) or not fs.rename(hpath, _fs_path(spark, target)[1]):
        raise OSError(f"{source} can't be renamed to {target}")


def write_day_partitions(df: DataFrame, path: str, day_col: str, sort_cols: Sequence[str],
                         num_partitions: int | None = None, small: bool = False) -> None:
    """Write ``df`` partitioned by ``day_col``, replacing only the days it holds.

    Range partitioning on (day, sort columns) spreads one large day over many
    tasks; sorting inside each task keeps every file ordered, and the file
    ranges of a day do not overlap. ``small`` outputs (a handful of rows per
    day, such as a daily mart) are hashed by day instead, one file per day,
    which saves the sampling pass of range partitioning.
    """
    order = [day_col, *[c for c in sort_cols if c != day_col]]
    if num_partitions is None and not small:
        num_partitions = partitions_for(df)
    if small:
        ranged = df.repartition(num_partitions, day_col) if num_partitions else df.repartition(day_col)
    elif num_partitions:
        ranged = df.repartitionByRange(num_partitions, *order)
    else:
        ranged = df.repartitionByRange(*order)
    (ranged.sortWithinPartitions(*order)
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(day_col)
     .parquet(path))


TARGET_FILE_BYTES = 256 * 1024 * 1024


def partitions_for(df: DataFrame, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Write tasks for ``df``: its estimated size over the target file size.

    The estimate is the optimizer's (from the input files), so it costs no
    job; it never goes below the session's shuffle partitions.
    """
    spark = df.sparkSession
    estimate = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    floor = int(spark.conf.get("spark.sql.shuffle.partitions"))
    known = estimate < 1 << 60  # rows that don't come from files have no estimate but the largest number
    return max(floor, estimate // target_bytes + 1) if known else floor


def run_batch_id(batch: DataFrame, batch_id: int) -> int:
    """A number for a micro-batch that no other stream uses.

    Streams count their batches from 0. The number starts with a checksum of
    the stream's own id, which its checkpoint keeps over restarts, so a retried
    batch keeps its number and a new stream into the same tables adds to them.
    """
    query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return (crc32(query.encode()) >> 1 << 31) + batch_id if query else batch_id


def write_batch_once(df: DataFrame, table_path: str, batch_id: int, rows_per_file: int | None = None,
                     partition_by: str | None = None, rebalance: bool = True) -> str:
    """Write one micro-batch's rows to ``<table>/batch_id=<n>`` unless they are there.

    The files appear in one step, by renaming a hidden folder, so a reader or
    a following stream never sees those of an interrupted attempt. Rows are
    shuffled into files of even size, one for a small batch; without
    ``rebalance`` they stay as they are, which suits aggregated rows, whose small
    partitions Spark has joined already, and rows read from such files.
    """
    target = f"{table_path.rstrip('/')}/batch_id={batch_id}"
    if not path_exists(df.sparkSession, target):
        attempt = f"{table_path.rstrip('/')}/_attempt-{uuid.uuid4().hex}"
        keys = [partition_by] if partition_by else []
        rows = df.hint("rebalance", *keys) if rebalance else df  # one file for a small batch: following streams count files
        writer = rows.write.partitionBy(*keys)
        (writer.option("maxRecordsPerFile", rows_per_file) if rows_per_file else writer).parquet(attempt)
        rename_folder(df.sparkSession, attempt, target)
    return target


def run_concurrently(writes: Sequence[Callable[[], object]], max_workers: int = 8) -> None:
    """Run independent writes as concurrent Spark jobs.

    Each write of a micro-batch reads the same persisted input, so their
    jobs can share the cluster instead of queueing one after another; the
    first failure is raised after all have finished.
    """
    if len(writes) <= 1:
        for write in writes:
            write()
        return
    with ThreadPoolExecutor(max_workers=min(max_workers, len(writes))) as pool:
        futures = [pool.submit(write) for write in writes]
    for future in futures:
        future.result()
