"""Mix sources of documents to target weights, counted in words.

Every document gets a hash as its random place in its source. Running sums of
words along those places cut each source exactly at its budget; a budget
beyond the source's size first takes whole epochs of it. Hashes are even, so
equal ranges of them part a source of any size into buckets of known order:
sums of buckets give each bucket its start, and only a bucket is sorted in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
BUCKET_ROWS = 5000


def _numbered(sources: DataFrame) -> DataFrame:
    """Number sources from 0 in code point order, null last, without passing them through one task."""
    placed = (sources.orderBy(F.col("source").asc_nulls_last())
              .withColumn("place", F.monotonically_increasing_id()).checkpoint())
    part = F.shiftright("place", 33)
    earlier = (placed.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
               .withColumn("before", F.coalesce(F.sum("n").over(
                   Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    return (placed.withColumn("part", part).join(earlier.select("part", "before"), "part")
            .withColumn("number", F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1))
            .drop("part", "place", "before"))


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.0,
                   max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Words to take from each source: ``source, number, docs, source_size, target``.

    Sources in code point order take the weights in turn and part ``share``
    of all words by them. No target exceeds ``max_epochs`` times its source;
    what is above goes to the other sources by weight.
    """
    sources = _numbered(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs")))
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                        (F.col("number") % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", turn).withColumn("most", F.col("source_size") * float(max_epochs)).checkpoint()
    rate = F.lit(0.0)
    known = None
    while True:
        full = F.col("weight") * rate >= F.col("most")
        total, taken, open_weight = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        if not total or not open_weight:
            rate = F.lit(float("inf"))
            break
        now = (share * total - (taken or 0.0)) / open_weight
        rate = F.lit(now)
        if known is not None and now <= known:
            break
        known = now
    target = F.when(F.col("most") > 0, F.least("most", F.col("weight") * rate)).otherwise(0.0)
    return sources.select("source", "number", "docs", "source_size", target.alias("target"))


def mixture(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.0,
            max_epochs: int = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """How many words of each document the mix takes.

    Reads ``doc_id``, ``text`` and ``source``; returns a row per document:
    ``doc_id, size, source_size, target, taken``. ``taken`` counts repeats;
    the last document within a budget may be taken in part. A null text has
    size 0, null is a source of its own, and reruns agree for any order of
    the rows.
    """
    sized = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
        .cast("long").alias("size")).checkpoint()
    targets = source_targets(sized, weights, share, max_epochs)
    buckets = F.ceil(F.col("docs") / BUCKET_ROWS)
    placed = (sized.withColumnRenamed("source", "name").join(targets, F.col("name").eqNullSafe(F.col("source")))
              .withColumn("place", F.xxhash64("doc_id", "size", F.lit(seed)))
              .withColumn("bucket", F.floor((F.col("place") / 2.0 ** 64 + 0.5) * buckets)))
    sums = placed.groupBy("number", "bucket").agg(F.sum("size").alias("words"))
    earlier = sums.select("number", "bucket", F.coalesce(F.sum("words").over(
        Window.partitionBy("number").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"))
    along = Window.partitionBy("number", "bucket").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    budget = F.floor("target")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size") - F.col("before")
    return (placed.join(earlier, ["number", "bucket"])
            .withColumn("before", F.col("earlier") + F.coalesce(F.sum("size").over(along), F.lit(0)))
            .select("doc_id", "size", "source_size", "target",
                    (epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))).cast("long").alias("taken")))


def mixture_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents."""
    return mixture(read_table(spark, tables_dir, "documents"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.0) -> DataFrame:
    """The documents of the mix with all their columns, ``mix_size`` and ``mix_taken`` (words the mix takes).

    A document is read ``mix_taken / mix_size`` times. Documents of which the
    mix takes nothing go. Rows that repeat a ``doc_id`` get the largest share
    of them. Columns that ``docs`` has under the new names are replaced.
    """
    docs = docs.drop("mix_size", "mix_taken")
    taken = (mixture(docs, weights, share).where("taken > 0").groupBy(F.col("doc_id").alias("mix_id"))
             .agg(F.max("size").alias("mix_size"), F.max("taken").alias("mix_taken")))
    return docs.join(taken, docs["doc_id"].eqNullSafe(taken["mix_id"])).drop(taken["mix_id"])
