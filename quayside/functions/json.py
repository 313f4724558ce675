"""JSON tests that stay inside Spark's built-in expressions."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Spark accepts single quotes and NaN unless told otherwise.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END = uuid4().hex  # new in every process, so no text that is read can hold it


def is_json_object(text: Column) -> Column:
    """True when ``text`` holds one complete JSON object and nothing else.

    A parser stops after the first value, so text behind it would go unseen.
    The text is therefore read as the first element of a list whose second one
    is a mark. Only behind a single value is the mark the second element: more
    values would move it, and a bracket that ends the list would hide it.
    """
    elements = F.from_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')), "array<string>", STRICT)
    return F.coalesce(text.rlike(r"\A\s*\{") & (F.get(elements, F.lit(1)) == _END), F.lit(False))


def with_document(rows: DataFrame, name: str, document: Column) -> DataFrame:
    """Add the parsed ``document`` as column ``name``, parsed once per row.

    Spark copies an expression into every filter and column that uses it, and
    each copy would parse the text again. It doesn't copy what a generator makes.
    """
    return rows.select("*", F.explode(F.array(document)).alias(name))


def has_member(text: Column, name: str) -> Column:
    """True when the JSON object ``text`` has a top-level member ``name``."""
    return F.coalesce(F.array_contains(F.json_object_keys(text), F.lit(name)), F.lit(False))


def utf8(binary: Column) -> Column:
    """Bytes read as UTF-8 text; bytes that aren't valid become replacement characters, null stays null."""
    return F.make_valid_utf8(binary.cast("string"))
