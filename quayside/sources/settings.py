"""Load cursors of the staging workflows.

The settings table holds one JSON document per workflow; its
``last_loaded_id`` member is the time of the newest row already loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.json import is_json_object

EPOCH_TEXT = "1970-01-01 00:00:00"
# 'YYYY-MM-DD HH:MM:SS' with an optional fraction of one to six digits.
CURSOR_TEXT_PATTERN = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def epoch() -> Column:
    return F.lit(EPOCH_TEXT).cast("timestamp_ntz")


def parse_cursor_text(text: Column) -> Column:
    """Full-precision timestamp of cursor text, or null when it does not parse."""
    return F.when(text.rlike(CURSOR_TEXT_PATTERN), text.try_cast("timestamp_ntz"))


def cursor_read(settings: DataFrame) -> DataFrame:
    """One cursor per workflow key; the row with the smallest id decides.

    Settings that are not JSON, lack ``last_loaded_id`` or hold text that
    does not parse give the epoch.
    """
    picked = settings.groupBy("workflow_key").agg(F.min_by("workflow_settings", "id").alias("settings"))
    last = F.when(is_json_object(F.col("settings")), F.get_json_object(F.col("settings"), "$.last_loaded_id"))
    return picked.select("workflow_key", F.coalesce(parse_cursor_text(last), epoch()).alias("cursor"))
