"""Token counts of a document's sections from one encoding of the whole text.

Encoding sections one by one counts other tokens than a model sees, since
tokens cross section borders. Here the text is encoded once and its tokens'
spans are matched with the spans of the sections.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.words import text_bytes, text_chunks
from quayside.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
# How the vocabulary's texts are cut before pieces are joined.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space that is long enough to encode apart. The pattern above takes a run but for its last character as one piece,
# which it finds by going back; over a very long run that exhausts the tokenizer's stack.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")
RULES = ("start", "share")


class _Encoding(NamedTuple):
    """The tokenizer of a rank file, one that takes any white space as one piece, and how many bytes each token stands for."""

    texts: tiktoken.Encoding
    spaces: tiktoken.Encoding
    sizes: np.ndarray

    def encode(self, text: str) -> list[int]:
        ids, begin = [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))  # the last character belongs to what follows
            ids += self.texts.encode_ordinary(text[begin:run.start()]) + self.spaces.encode_ordinary(text[run.start():end])
            begin = end
        return ids + self.texts.encode_ordinary(text[begin:])


@lru_cache(maxsize=2)
def _encoding(rank_file: str) -> _Encoding:
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        sizes[rank] = len(token)
    texts, spaces = (tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
                     for name, pattern in (("texts", SPLIT_PATTERN), ("spaces", r"\s+")))
    return _Encoding(texts, spaces, sizes)


def tokens_by_section(token_ends: np.ndarray, section_ends: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section, both given by the offsets at which they end, one after the other from 0.

    A token that crosses borders goes to the section it starts in (``start``)
    or to all it touches, by their share of its bytes (``share``). Either way
    the sections' tokens add up to those of the text.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    ends = np.concatenate([[0], token_ends])
    if rule == "share":
        upto = np.interp(section_ends, ends, np.arange(len(ends)))
    else:
        upto = np.searchsorted(ends[:-1], section_ends, side="left")
    return np.diff(upto, prepend=0).astype(float)


def _count(rank_file: str, rule: str):
    def of_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(rank_file)
        for batch in text_chunks(batches, "text"):
            data, offsets = text_bytes(batch["text"])
            chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            breaks = np.flatnonzero(data == ord("\n")) + 1
            rows, numbers, firsts, lengths, tokens = [], [], [], [], []
            for i, text in enumerate(batch["text"].to_pylist()):
                if not text:
                    continue
                begin, end = offsets[i], offsets[i + 1]
                own = breaks[np.searchsorted(breaks, begin, "right"):np.searchsorted(breaks, end)]
                cuts = np.concatenate([[begin], own, [end]])
                ids = np.array(encoding.encode(text))
                tokens.append(tokens_by_section(np.cumsum(encoding.sizes[ids]), cuts[1:] - begin, rule))
                rows.append(np.full(len(cuts) - 1, i))
                numbers.append(np.arange(len(cuts) - 1))
                firsts.append(chars[cuts[:-1]] - chars[begin])
                lengths.append(np.diff(chars[cuts]))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(np.concatenate(rows))),
                     *(pa.array(np.concatenate(x).astype(np.int64)) for x in (numbers, firsts, lengths)), pa.array(np.concatenate(tokens))],
                    names=["doc_id", "section", "first_char", "n_chars", "n_tokens"])
    return of_partition


def section_tokens(docs: DataFrame, rank_file: str, rule: str = "start") -> DataFrame:
    """Tokens of every line of every text: ``doc_id, section, first_char, n_chars, n_tokens``.

    Sections count from 0; a line feed belongs to the line it ends, and one
    at the very end of a text opens no new section. Null and empty texts have
    no sections; repeated rows give repeated sections.
    """
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(_count(rank_file, rule), "doc_id long, section long, first_char long, n_chars long, n_tokens double"))


def section_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of the lines of all documents; a token counts where it starts."""
    return section_tokens(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
