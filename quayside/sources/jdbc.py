"""Relational tables over JDBC, read in parallel.

Connection settings (URL, driver, user, password) come from the caller.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def jdbc_table_scan(spark: SparkSession, options: Mapping[str, str], table: str,
                    partition_column: str | None = None, lower: int | None = None,
                    upper: int | None = None, num_partitions: int = 16) -> DataFrame:
    """Read a table, split into ``num_partitions`` ranges of a numeric column when one is given.

    ``table`` may be a parenthesised query, which is how a sort-and-limit
    reaches the database (Spark does not push a limit into JDBC reads).
    """
    reader = spark.read.format("jdbc").options(**dict(options)).option("dbtable", table)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()
