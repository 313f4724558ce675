"""Deterministic surrogate keys in UUID text form.

A key is the MD5 of the entity name and its business key, laid out as
8-4-4-4-12 lower-case hex. It is stable across loads, computable without
reading the hub, and equal wherever the same entity appears.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SEPARATOR = "\u001f"


def uuid_text(hex32: Column) -> Column:
    """Format 32 hex digits as 8-4-4-4-12.

    The hyphens are put in one by one, last first, so ``hex32`` is computed only once.
    """
    for position in (21, 17, 13, 9):
        hex32 = F.overlay(hex32, F.lit("-"), position, 0)
    return hex32


def surrogate_key(entity: str, *business_key: Column) -> Column:
    """Key of ``entity`` for the given business key columns.

    Null business keys give a null key, so callers reject them first.
    """
    parts = [c.cast("string") for c in business_key]
    any_null = F.lit(False)
    for p in parts:
        any_null = any_null | p.isNull()
    digest = F.md5(F.concat_ws(_SEPARATOR, F.lit(entity), *parts))
    return F.when(~any_null, uuid_text(digest))
