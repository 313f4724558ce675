"""Order-insensitive comparison of result rows, with a tolerance for floats."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _plain(v):
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dict):
        return tuple(_plain(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_plain(x) for x in v.tolist())
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 3))) if isinstance(v, float)
                 else (1, repr(v)) for v in row)


def _close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def rows_match(left, right, rel: float = 1e-9) -> tuple[bool, str]:
    """Compare two row collections as multisets; returns (ok, first difference)."""
    a = sorted((tuple(_plain(v) for v in r) for r in left), key=_sort_key)
    b = sorted((tuple(_plain(v) for v in r) for r in right), key=_sort_key)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        if not _close(x, y, rel):
            return False, f"first differing rows: {x} vs {y}"
    return True, ""
