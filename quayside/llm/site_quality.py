"""Document quality from text evidence and the record of the document's site.

A linear classifier over byte trigrams and over how much a text repeats itself
gives each document its evidence. The share of good documents is then estimated for hosts and for the paths on them:
sparse hosts are drawn toward the share of all documents and sparse paths
toward their host, as strongly as the spread between sites warrants (empirical
Bayes). A document's posterior joins both: its evidence moves the odds that
its path sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.words import LOWER, PLAIN, find_words, text_bytes, text_chunks
from quayside.sources.tables import read_table

SAMPLE_ROWS = 4000  # labelled documents that the classifier is fitted on, at most
FEATURES = 1 << 14
REPEATS = 3  # measures of repetition, numbered after the trigrams
STEPS = 120

#: Bytes of sentences: all but line ends and the marks that close a sentence.
SENTENCE = np.ones(256, bool)
SENTENCE[[10, 13, ord("."), ord("!"), ord("?")]] = False


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The feature number of every byte trigram, and where each text's trigrams begin and end."""
    raw, offsets = text_bytes(texts)
    data = LOWER[raw].astype(np.uint32)
    codes = (data[:-2] * 0x10001 + data[1:-1] * 0x101 + data[2:]) if len(data) > 2 else np.zeros(0, np.uint32)
    codes = (codes * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURES.bit_length() + 1)
    begins = np.minimum(offsets[:-1], len(codes))
    return codes, begins, np.maximum(np.minimum(offsets[1:] - 2, len(codes)), begins)


def _repeated(row: np.ndarray, key: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The share of each text's words (or sentences) that stood in it before."""
    order = np.lexsort((key, row))
    again = (np.diff(row[order]) == 0) & (np.diff(key[order]) == 0)
    return np.bincount(row[order][1:][again], minlength=len(counts)) / np.maximum(counts, 1)


def _repetition(texts: pa.Array) -> np.ndarray:
    """For each text, the shares of words equal to the one before, of repeated words and of repeated sentences."""
    words, sentences = find_words(texts, PLAIN), find_words(texts, SENTENCE)
    same = (np.diff(words.row) == 0) & (np.diff(words.key) == 0)
    return np.column_stack([
        np.bincount(words.row[1:][same], minlength=len(texts)) / np.maximum(words.counts, 1),
        _repeated(words.row, words.key, words.counts), _repeated(sentences.row, sentences.key, sentences.counts)])


def _features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches, "text"):
        codes, begins, ends = _trigrams(batch["text"])
        found = [np.unique(codes[a:b], return_counts=True) for a, b in zip(begins, ends)]
        after = np.arange(FEATURES, FEATURES + REPEATS)
        yield pa.RecordBatch.from_arrays(
            [batch["good"], pa.array([np.append(x, after).astype(np.int32) for x, _ in found], pa.list_(pa.int32())),
             pa.array([np.append(n / max(n.sum(), 1), again) for (_, n), again in zip(found, _repetition(batch["text"]))],
                      pa.list_(pa.float64()))], names=["good", "at", "share"])


def fit_classifier(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights of a logistic regression over trigram shares and repetition (the last one is the bias).

    ``labels`` has ``doc_id`` and ``quality`` (1 is good). The fit takes the
    ``SAMPLE_ROWS`` labelled documents with the smallest hashes; only their
    features reach the driver. Without labels all weights are 0.
    """
    sample = (labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id")
              .agg(F.max("quality").cast("double").alias("good"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS))
    rows = (docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(sample), "doc_id")
            .select("good", "text").mapInArrow(_features, "good double, at array<int>, share array<double>").toArrow())
    rows = rows.combine_chunks()
    weights = np.zeros(FEATURES + REPEATS + 1)
    if not rows.num_rows:
        return weights
    good = rows["good"].to_numpy()
    lists = rows["at"].chunk(0)
    row = np.repeat(np.arange(len(good)), np.diff(lists.offsets.to_numpy()))
    at, share = lists.flatten().to_numpy(), rows["share"].chunk(0).flatten().to_numpy() * 100
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):  # Adam over the whole sample
        odds = np.bincount(row, share * weights[at], len(good)) + weights[-1]
        error = 1 / (1 + np.exp(-odds)) - good
        slope = np.append(np.bincount(at, share * error[row], FEATURES + REPEATS), error.sum()) / len(good) + 1e-5 * weights
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope ** 2
        weights -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return weights


def _odds(weights: np.ndarray):
    def of_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text"):
            codes, begins, ends = _trigrams(batch["text"])
            sums = np.concatenate([[0.0], np.cumsum(weights[codes])])
            odds = 100 * (sums[ends] - sums[begins]) / np.maximum(ends - begins, 1)
            odds = (odds + 100 * _repetition(batch["text"]) @ weights[FEATURES:-1] + weights[-1]) * (ends > begins)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["host"], batch["path"], pa.array(odds)],
                                             names=["doc_id", "host", "path", "odds"])
    return of_partition


def _logit(p: Column | float) -> Column:
    p = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p if isinstance(p, Column) else F.lit(p)))
    return F.log(p / (1 - p))


def _strength(sites: DataFrame, mean: Column) -> float:
    """How many documents the prior of a site is worth: few if sites differ by more than chance."""
    noise = mean * (1 - mean)
    spread, expected, within = sites.agg(
        F.sum(F.col("n") * (F.col("good") / F.col("n") - mean) ** 2) / F.sum("n"),
        F.sum(noise) / F.sum("n"), F.sum(F.col("n") * noise) / F.sum("n")).first()
    if not within:
        return 1.0
    return float(min(max(within / max(spread - expected, 1e-9) - 1, 1.0), 1e6))


def quality_scores(docs: DataFrame, labels: DataFrame, host: Column, path: Column) -> DataFrame:
    """Posterior probability that a document is good: ``doc_id, host, path, text_quality, site_quality, quality, accepted``.

    One row per row of ``docs``. ``text_quality`` is the classifier's own
    probability and ``site_quality`` the posterior share of good documents on
    the path. A document without text (null or under three bytes) gets its
    site's quality. Null hosts form one host, null paths one path of each
    host. ``accepted`` asks for a quality of one half.
    """
    weights = fit_classifier(docs, labels)
    scored = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(host.cast("string"), F.lit("")).alias("host"),
                          F.coalesce(path.cast("string"), F.lit("")).alias("path"), F.col("text").cast("string").alias("text"))
              .mapInArrow(_odds(weights), "doc_id long, host string, path string, odds double").checkpoint())
    likely = 1 / (1 + F.exp(-F.col("odds")))
    paths = scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum(likely).alias("good")).checkpoint()
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    total, good = hosts.agg(F.sum("n"), F.sum("good")).first()
    overall = good / total if total else 0.5
    strength = _strength(hosts, F.lit(overall))
    hosts = hosts.select("host", ((F.col("good") + strength * overall) / (F.col("n") + strength)).alias("host_quality"))
    paths = paths.join(hosts, "host")
    strength = _strength(paths, F.col("host_quality"))
    paths = paths.select("host", "path", ((F.col("good") + strength * F.col("host_quality")) / (F.col("n") + strength))
                         .alias("site_quality")).checkpoint()
    odds = F.col("odds") - F.when(F.col("odds") != 0, _logit(overall)).otherwise(0.0) + _logit(F.col("site_quality"))
    return (scored.join(paths, ["host", "path"])
            .select("doc_id", "host", "path", likely.alias("text_quality"), "site_quality",
                    (1 / (1 + F.exp(-odds))).alias("quality"))
            .withColumn("accepted", F.col("quality") >= 0.5))


def quality_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents; a source is a host and a language a path on it."""
    return quality_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"),
                          F.col("source"), F.col("lang"))


def drop_low_quality(docs: DataFrame, labels: DataFrame, host: Column, path: Column) -> DataFrame:
    """Documents that the classifier accepts, with all their columns; rows without ``doc_id`` stay."""
    rejected = quality_scores(docs, labels, host, path).where("NOT accepted").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)
