"""Documents of the key-value store: user profiles and restaurants with menus.

The store is read as a table of (key, value) rows; each value is a JSON
document. Users have a ``name`` and no ``menu``; restaurants have a
``menu`` list. Values that are empty or not JSON belong to neither.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.json import has_member, is_json_object, with_document
from quayside.sources.settings import parse_cursor_text

# Types under which a parsed document holds a JSON number.
NUMBER_TYPES = r"\A(BIGINT|DOUBLE|DECIMAL)"


def _member(doc: Column, name: str, json_type: str, cast: str) -> Column:
    """Member ``name`` of a parsed document; null if it is missing or of another JSON type."""
    kind = F.schema_of_variant(F.try_variant_get(doc, f"$.{name}", "variant"))
    return F.when(kind.rlike(json_type), F.try_variant_get(doc, f"$.{name}", cast))


def _text(doc: Column, name: str) -> Column:
    return _member(doc, name, r"\ASTRING\z", "string")


def user_profiles(entries: DataFrame) -> DataFrame:
    """One row per user document: id (the entry key), name, login, update time."""
    value = F.col("value")
    users = entries.where(is_json_object(value) & has_member(value, "name") & ~has_member(value, "menu"))
    doc = F.col("_doc")
    return with_document(users, "_doc", F.try_parse_json(value)).select(
        F.col("key").alias("user_id"),
        _text(doc, "name").alias("name"),
        _text(doc, "login").alias("login"),
        parse_cursor_text(_text(doc, "update_ts_utc")).alias("update_ts"),
    )


def restaurant_documents(entries: DataFrame) -> DataFrame:
    """Entries whose value is a JSON object with a list-valued ``menu``: id, name, menu.

    The menu keeps every element of the list, with null fields where a member
    is missing or wrongly typed or the element is no object.
    """
    value = F.col("value")
    docs = entries.where(is_json_object(value) & has_member(value, "menu")).select("key", "value")
    docs = with_document(docs, "doc", F.try_parse_json(value))
    docs = with_document(docs, "elements", F.try_variant_get("doc", "$.menu", "array<variant>"))
    menu = F.transform("elements", lambda e: F.struct(
        _text(e, "_id").alias("item_id"), _text(e, "name").alias("name"), _text(e, "category").alias("category"),
        _member(e, "price", NUMBER_TYPES, "decimal(19,5)").alias("price")))
    return docs.where(F.col("elements").isNotNull()).select(
        F.col("key").alias("restaurant_id"), _text(F.col("doc"), "name").alias("restaurant_name"), menu.alias("menu"))


def restaurant_menus(entries: DataFrame) -> DataFrame:
    """One row per menu entry of every restaurant document, in list order."""
    docs = restaurant_documents(entries)
    entry = docs.select("restaurant_id", "restaurant_name", F.posexplode("menu").alias("position", "m"))
    return entry.select("restaurant_id", "restaurant_name", F.col("position").cast("int").alias("position"),
                        "m.item_id", "m.name", "m.category", "m.price")
