"""Looking at data while developing: a console stream or the first rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def preview_stream(stream: DataFrame, rows: int = 20, checkpoint: str | None = None) -> StreamingQuery:
    """Print every micro-batch of ``stream`` to the console."""
    writer = stream.writeStream.format("console").option("numRows", str(rows)).option("truncate", "false")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()


def preview_table(df: DataFrame, rows: int = 20) -> None:
    df.show(rows, truncate=False)
