"""Tables that loads append to as batch folders, kept at one stored row per key.

A load writes its rows, reduced to one per key, as ``<table>/batch_id=<n>``.
Compaction folds all folders into a snapshot with the same reduction and notes
in it which batches it holds. The table is the newest snapshot and the folders
that it doesn't hold, so a batch counts once, even if it is written again after
it was folded. A snapshot appears in one step by renaming: until then, an
interrupted compaction has changed nothing.

Folders that a snapshot replaces stay where they are, since readers may still
use them; :func:`replaced_folders` names them to whoever cleans the storage.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from quayside.sinks.files import child_folders, rename_folder

BATCH = "batch_id="


class TableState(NamedTuple):
    """What makes up a table now: its newest snapshot, if any, and the batches that it lacks."""

    snapshot: str | None
    number: int
    folded: frozenset[int]
    batches: dict[int, str]

    @property
    def open_batches(self) -> dict[int, str]:
        return {number: path for number, path in self.batches.items() if number not in self.folded}


def snapshots_path(table_path: str) -> str:
    return f"{table_path.rstrip('/')}.snapshots"


def table_state(spark: SparkSession, table_path: str) -> TableState:
    batches = {int(name[len(BATCH):]): f"{table_path.rstrip('/')}/{name}"
               for name in child_folders(spark, table_path) if name.startswith(BATCH)}
    numbers = [int(name) for name in child_folders(spark, snapshots_path(table_path)) if name.isdigit()]
    if not numbers:
        return TableState(None, 0, frozenset(), batches)
    snapshot = f"{snapshots_path(table_path)}/{max(numbers)}"
    folded = frozenset(row[0] for row in spark.read.parquet(f"{snapshot}/folded").collect())  # a number per load
    return TableState(snapshot, max(numbers), folded, batches)


def _rows(spark: SparkSession, state: TableState) -> DataFrame:
    paths = [f"{state.snapshot}/rows"] if state.snapshot else []
    return spark.read.parquet(*paths, *state.open_batches.values())


def stored_rows(spark: SparkSession, table_path: str) -> DataFrame:
    """The rows stored for a table: one per key in its snapshot and in each batch written since."""
    return _rows(spark, table_state(spark, table_path))


def compact(spark: SparkSession, table_path: str, reduce: Callable[[DataFrame], DataFrame]) -> None:
    """Fold a table's batches into a new snapshot; ``reduce`` makes one row per key of stored rows.

    Does nothing if no batch was written since the last snapshot. Batches that
    arrive meanwhile stay open. One compaction of a table may run at a time.
    """
    state = table_state(spark, table_path)
    if not state.open_batches:
        return
    attempt = f"{snapshots_path(table_path)}/_attempt-{uuid.uuid4().hex}"
    rows = _rows(spark, state)
    reduce(rows).select(*rows.columns).write.parquet(f"{attempt}/rows")
    folded = [(number,) for number in sorted(state.folded | state.open_batches.keys())]
    spark.createDataFrame(folded, "batch_id long").coalesce(1).write.parquet(f"{attempt}/folded")
    rename_folder(spark, attempt, f"{snapshots_path(table_path)}/{state.number + 1}")


def replaced_folders(spark: SparkSession, table_path: str) -> list[str]:
    """Batch folders and snapshots that the newest snapshot replaces."""
    state = table_state(spark, table_path)
    older = [f"{snapshots_path(table_path)}/{name}" for name in child_folders(spark, snapshots_path(table_path))
             if name.isdigit() and int(name) < state.number]
    return [path for number, path in state.batches.items() if number in state.folded] + older
