"""Publishing rows to a topic: Kafka when options are given, otherwise a
Parquet topic folder with one committed sub-folder per micro-batch."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from quayside.sinks.files import write_batch_once
from quayside.sources.broker import POSITION, is_kafka, position_header


def broker_message(messages: DataFrame) -> DataFrame:
    """The columns that Kafka's sink takes; the position of the source message travels in a header.

    A ``partition`` column of its own would pick the target partition.
    """
    columns = [c for c in ("key", "value") if c in messages.columns]
    headers = [position_header()] if set(POSITION) <= set(messages.columns) else []
    return messages.select(*columns, *headers)


def publish(messages: DataFrame, batch_id: int, path: str | None = None,
            kafka_options: Mapping[str, str] | None = None, messages_per_file: int | None = None,
            rebalance: bool = True) -> None:
    """Write ``messages`` (a ``value`` column and optionally ``key``) to the topic.

    Kafka delivery is at-least-once; the folder form writes each batch once. A
    stream that takes one file per batch gets at most ``messages_per_file``.
    ``rebalance`` as in :func:`write_batch_once`.
    """
    if is_kafka(kafka_options):
        broker_message(messages).write.format("kafka").options(**dict(kafka_options)).save()
        return
    if path is None:
        raise ValueError("a topic needs a path or Kafka options")
    write_batch_once(messages, path, batch_id, messages_per_file, rebalance=rebalance)
