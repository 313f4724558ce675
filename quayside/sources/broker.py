"""Message-broker topics: Kafka when connection options are given, otherwise
a folder of Parquet files with the broker's columns (key, value, topic,
partition, offset, timestamp), read as a batch table or as a file stream."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.json import utf8

POSITION = ("timestamp", "partition", "offset")  # where and when a message arrived
_POSITION_KEY = "source_position"
_MICROSECONDS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def position_header() -> Column:
    """A message header that carries the position columns on to another topic."""
    position = F.to_json(F.struct(*POSITION), _MICROSECONDS).cast("binary")
    return F.array(F.struct(F.lit(_POSITION_KEY).alias("key"), position.alias("value"))).alias("headers")


def with_source_position(messages: DataFrame) -> DataFrame:
    """Give messages the position of the source message that they were made from, if a header tells it.

    What a stage publishes arrives in another order than the messages it read.
    Times are wall-clock times afterwards.
    """
    own = {name: F.col(name).cast("timestamp_ntz") if name == "timestamp" else F.col(name) for name in POSITION}
    if "headers" not in messages.columns:
        return messages.withColumns(own)
    sent = F.get(F.filter("headers", lambda header: header["key"] == _POSITION_KEY), F.lit(0))["value"]
    position = F.from_json(utf8(sent), "timestamp timestamp_ntz, partition int, offset bigint", _MICROSECONDS)
    return messages.withColumn("_position", position).withColumns(
        {name: F.coalesce(F.col("_position")[name], column) for name, column in own.items()}).drop("_position")


def is_kafka(options: Mapping[str, str] | None) -> bool:
    return bool(options) and "kafka.bootstrap.servers" in options


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """A topic laid out as Parquet, read as a batch table."""
    return spark.read.parquet(path)


def read_topic_stream(spark: SparkSession, path: str | None = None,
                      kafka_options: Mapping[str, str] | None = None,
                      max_files_per_trigger: int | None = None,
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A topic as a streaming DataFrame with the broker's columns.

    With Kafka options the Kafka source is used (``subscribe`` and security
    settings come from the caller, and headers are read); otherwise ``path`` is read as a
    Parquet file stream with the schema of the files already there.
    """
    if is_kafka(kafka_options):
        reader = spark.readStream.format("kafka").option("includeHeaders", "true").options(**dict(kafka_options))
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        return reader.load()
    if path is None:
        raise ValueError("a topic needs a path or Kafka options")
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_stream_path(spark, path))


def _stream_path(spark: SparkSession, path: str) -> str:
    """The file stream source watches folders; a single file is given as a one-name glob."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        parent, name = path.rstrip("/").rsplit("/", 1)
        return f"{parent}/{{{name}}}"
    return path
