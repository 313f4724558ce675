"""Clean and mix a corpus: quality filter, near-duplicate removal, benchmark decontamination, source mixing.

``run(spark, tables_dir)`` applies the stages to the table ``documents``. Each
stage takes ``(spark, docs, tables_dir)``; its result is written as Parquet in
the shared folder and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.mixture import mixed_documents
from quayside.llm.near_duplicates import drop_near_duplicates
from quayside.llm.phrase_index import drop_contaminated
from quayside.llm.site_quality import drop_low_quality
from quayside.session import fresh_area
from quayside.sources.tables import read_table


def quality_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of good quality, judged by their text and the record of their source."""
    return drop_low_quality(docs, read_table(spark, tables_dir, "labels"), F.col("source"), F.col("lang"))


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontamination_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that repeat no benchmark passage."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mixture_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of the mix, each with the words that the mix takes of it."""
    return mixed_documents(docs)


STAGES = [
    ("quality", quality_stage),
    ("near_duplicates", near_duplicate_stage),
    ("decontamination", decontamination_stage),
    ("mixture", mixture_stage),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return what the last one kept."""
    docs = read_table(spark, tables_dir, "documents")
    area = fresh_area(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{area}/{name}")
        docs = spark.read.parquet(f"{area}/{name}")
    return docs
