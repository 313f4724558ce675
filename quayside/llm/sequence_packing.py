"""Documents packed into training sequences of nearly equal length by multiway differencing.

Documents are encoded and cut into pieces: whole sequences as long as they
last, then short pieces. Differencing (Karmarkar and Karp) starts with one
partition for each piece, which puts it into one window and leaves the others
empty, and keeps merging the two most uneven partitions, the fullest windows of
one with the emptiest of the other. If a window comes out longer than a
sequence, the pieces are dealt anew to one window more.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType
from tokenizers import Tokenizer

from quayside.llm.words import SPACED, find_words, text_chunks
from quayside.session import fresh_area
from quayside.sources.tables import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
END_ID = 1             # follows each document
SEQUENCE_TOKENS = 2048
PIECE_TOKENS = 512     # at most, for what is left of a document after its whole sequences
GROUP_SEQUENCES = 256  # sequences that are filled together
KNOWN_WORDS = 300_000
BATCH_PIECES = 4096
PIECES = "doc_id long, doc_tokens long, start long, length long, ids binary"


# A token never reaches from a letter to a sign after it, so words are cut there: fewer are different.
LETTERS, SIGNS = np.zeros(256, bool), np.zeros(256, bool)
LETTERS[ord("a"):ord("z") + 1] = True
SIGNS[33:127] = True
SIGNS[ord("0"):ord("9") + 1] = SIGNS[ord("A"):ord("Z") + 1] = SIGNS[ord("a"):ord("z") + 1] = False


class WordEncoder:
    """Token ids of texts by a vocabulary whose tokens never cross white space.

    Such a tokenizer gives a text the ids of its words, one after the other, so
    each different word is encoded once and remembered. Words of lower-case
    Latin letters skip the steps that would leave them as they are.
    """

    def __init__(self, vocabulary_file: str):
        self.tokenizer, self.plain = Tokenizer.from_file(vocabulary_file), Tokenizer.from_file(vocabulary_file)
        self.tokenizer.encode_special_tokens = self.plain.encode_special_tokens = True  # their names in a text are text
        self.plain.normalizer = self.plain.pre_tokenizer = None
        self.forget()

    def forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)                                   # known words by their hashes, in order,
        self.first, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)  # and where their ids lie
        self.ids = np.zeros(0, "<u4")

    def learn(self, keys: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        """Encode the words from ``start`` to ``end`` of ``data`` and remember them by their ``keys``."""
        latin = np.concatenate([[0], np.cumsum(LETTERS[data])])
        plain = latin[end] - latin[start] == end - start
        for tokenizer, some in ((self.plain, plain), (self.tokenizer, ~plain)):
            lengths = (end - start)[some] + 1
            ends = np.cumsum(lengths)
            spaced = data[np.minimum(np.repeat(start[some] - (ends - lengths), lengths) + np.arange(lengths.sum()), len(data) - 1)]
            spaced[ends - 1] = ord(" ")
            words = spaced.tobytes().decode(errors="replace").split(" ")[:-1]
            found = [encoding.ids for encoding in tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            self.first = np.concatenate([self.first, len(self.ids) + np.cumsum(sizes) - sizes])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), "<u4", sizes.sum())])
            self.keys = np.concatenate([self.keys, keys[some]])
        order = np.argsort(self.keys)
        self.keys, self.first, self.sizes = self.keys[order], self.first[order], self.sizes[order]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end_id``, and how many each text has."""
        words = find_words(texts, SPACED, (LETTERS, SIGNS))
        keys, at, which = np.unique(words.key, return_index=True, return_inverse=True)
        if len(self.keys) > KNOWN_WORDS:
            self.forget()
        new = np.append(self.keys, 0)[np.searchsorted(self.keys, keys)] != keys if len(self.keys) else np.ones(len(keys), bool)
        if new.any():
            self.learn(keys[new], words.data, words.start[at[new]], words.end[at[new]])
        place = np.searchsorted(self.keys, keys)[which]
        lengths = self.sizes[place]
        ends = np.cumsum(lengths)
        tokens = self.ids[np.repeat(self.first[place] - (ends - lengths), lengths) + np.arange(lengths.sum())]
        counts = np.bincount(words.row, weights=lengths, minlength=len(texts)).astype(np.int64)[:len(texts)]
        return np.insert(tokens, np.cumsum(counts), end_id), counts + 1


@lru_cache(maxsize=2)
def _encoder(vocabulary_file: str) -> WordEncoder:
    return WordEncoder(vocabulary_file)


def cut(counts: np.ndarray, sequence: int, piece: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of documents of ``counts`` tokens: the document, the first token and the length of each."""
    whole = counts // sequence
    pieces = whole + -(-(counts % sequence) // piece)
    doc = np.repeat(np.arange(len(counts)), pieces)
    number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    later = np.maximum(0, number - whole[doc])
    start = np.minimum(number, whole[doc]) * sequence + later * piece
    return doc, start, np.minimum(np.where(number < whole[doc], sequence, piece), counts[doc] - start)


def token_pieces(docs: DataFrame, vocabulary_file: str, end_id: int = END_ID, sequence: int = SEQUENCE_TOKENS,
                 piece: int = PIECE_TOKENS) -> DataFrame:
    """The encoded documents (``doc_id, text``) in pieces: ``doc_id, doc_tokens, start, length, ids``.

    ``ids`` are unsigned 32-bit numbers, least byte first. Null and empty texts
    have the end's id alone; repeated rows count as documents of their own.
    """
    def of_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary_file)
        for batch in text_chunks(batches, "text"):
            ids, counts = encoder.encode(batch["text"], end_id)
            doc, start, length = cut(counts, sequence, piece)
            ends = np.concatenate([[0], np.cumsum(length)])
            for begin in range(0, len(doc), BATCH_PIECES):
                some = slice(begin, begin + BATCH_PIECES)
                bounds = ends[begin:begin + BATCH_PIECES + 1]
                offsets = pa.array(((bounds - bounds[0]) * 4).astype(np.int32)).buffers()[1]
                data = pa.py_buffer(ids[bounds[0]:bounds[-1]].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(doc[some])), pa.array(counts[doc[some]]), pa.array(start[some]), pa.array(length[some]),
                     pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])],
                    names=["doc_id", "doc_tokens", "start", "length", "ids"])
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(of_partition, PIECES))


def even_windows(sizes: np.ndarray, count: int) -> np.ndarray:
    """The window of each piece when ``count`` windows are to hold nearly equal sums of ``sizes``."""
    sums = {}
    for number, size in enumerate(sizes.tolist()):
        sums[number] = np.zeros(count, np.int64)
        sums[number][0] = size
    uneven = [(-size, number) for number, size in enumerate(sizes.tolist())]
    heapq.heapify(uneven)
    merges = []
    while len(uneven) > 1:
        left, right = heapq.heappop(uneven)[1], heapq.heappop(uneven)[1]
        merged = sums.pop(left) + sums.pop(right)[::-1]  # both fall, so the fullest meet the emptiest
        order = np.argsort(-merged, kind="stable")
        number = len(sizes) + len(merges)
        merges.append((left, right, order))
        sums[number] = merged[order] - merged[order[-1]]
        heapq.heappush(uneven, (-int(sums[number][0]), number))
    places = {number: np.arange(count) for _, number in uneven}  # windows of each partition's sums, from the last merge back
    for number in range(len(sizes) + len(merges) - 1, len(sizes) - 1, -1):
        left, right, order = merges[number - len(sizes)]
        place = np.empty(count, np.int64)
        place[order] = places.pop(number)
        places[left], places[right] = place, place[::-1]
    return np.array([places[number][0] for number in range(len(sizes))], np.int64)


def fill_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each piece, none longer than ``capacity``, as few as differencing needs."""
    window = np.zeros(len(sizes), np.int64)
    full = sizes >= capacity
    count = -(-int(sizes[~full].sum()) // capacity)
    while count:
        window[~full] = even_windows(sizes[~full], count)
        if np.bincount(window[~full], weights=sizes[~full]).max() <= capacity:
            break
        count += 1
    window[full] = count + np.arange(full.sum())
    return window


def packed_sequences(pieces: DataFrame, sequence: int = SEQUENCE_TOKENS) -> DataFrame:
    """Put ``pieces`` (column ``length``, none above ``sequence``) into sequences.

    Adds ``sequence_id`` and ``offset``, the tokens before the piece in its
    sequence. Pieces are dealt evenly to groups of some hundred sequences, each
    of which is filled by one task, so a group's size doesn't depend on that of
    the table or of a document.
    """
    spark = pieces.sparkSession
    path = f"{fresh_area(spark, 'packing')}/pieces"
    pieces.withColumn("piece_number", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    tokens = stored.agg(F.sum("length")).first()[0] or 0
    groups = -(-tokens // (GROUP_SEQUENCES * sequence)) or 1
    schema = StructType([*pieces.schema.fields]).add("sequence_id", LongType()).add("offset", LongType())

    def fill(group: pa.Table) -> pa.Table:
        group = group.sort_by("piece_number")
        sizes = group["length"].to_numpy()
        window = fill_windows(sizes, sequence)
        order = np.argsort(window, kind="stable")
        before = np.cumsum(sizes[order]) - sizes[order]
        first = np.searchsorted(window[order], window[order])
        group = group.take(pa.array(order))
        number = (group["piece_group"].to_numpy() << 32) + window[order]
        return (group.drop_columns(["piece_number", "piece_group"]).append_column("sequence_id", pa.array(number))
                .append_column("offset", pa.array(before - before[first])))

    return (stored.withColumn("piece_group", F.pmod(F.xxhash64("piece_number"), F.lit(groups)))
            .groupBy("piece_group").applyInArrow(fill, schema))


def packed_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of all documents lies in sequences of 2048 tokens, with a checksum of its ids."""
    pieces = token_pieces(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    return packed_sequences(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
