"""Row checks that report the names of the failing columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def failing_columns(failures: Mapping[str, Column]) -> Column:
    """Sorted array of the names whose failure condition holds.

    ``failures`` maps a column name to a boolean condition; a null condition
    counts as passing. Names are listed once, in ascending order.
    """
    flagged = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in sorted(failures.items())]
    return F.array_compact(F.array(*flagged))


def null_or_not_positive(col: Column) -> Column:
    return col.isNull() | (col <= 0)
