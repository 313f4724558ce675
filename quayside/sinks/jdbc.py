"""Appending to relational tables over JDBC; connection settings come from the caller."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def jdbc_append(df: DataFrame, options: Mapping[str, str], table: str) -> None:
    df.write.format("jdbc").options(**dict(options)).option("dbtable", table).mode("append").save()
