"""Words of text columns, found and hashed over whole Arrow batches.

Texts are handled as UTF-8 bytes. Every separator the operators use is ASCII,
so a word never ends inside a character. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

#: Bytes of words parted by white space: all but tab to carriage return and blank.
SPACED = np.ones(256, bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False

#: Bytes of plain words: digits, a to z, and every character beyond ASCII.
PLAIN = np.zeros(256, bool)
PLAIN[ord("0"):ord("9") + 1] = True
PLAIN[ord("a"):ord("z") + 1] = True
PLAIN[128:] = True

_BASE = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Words(NamedTuple):
    """All words of a run of texts, in order."""

    row: np.ndarray      #: the text each word belongs to
    index: np.ndarray    #: the word's position in its text, from 0
    key: np.ndarray      #: 64-bit hash of the lower-cased word
    counts: np.ndarray   #: words of each text
    start: np.ndarray    #: first byte of each word in ``data``
    end: np.ndarray      #: byte after each word
    data: np.ndarray     #: the lower-cased bytes of all texts


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly over all 64-bit numbers (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < size:
        for slot, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[slot] = np.multiply.accumulate(table)
    return _powers[0][:size], _powers[1][:size]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets at which each begins and ends."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(offsets) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array, word_bytes: np.ndarray, apart: tuple[np.ndarray, np.ndarray] | None = None) -> Words:
    """Find the words of ``texts``: runs of ``word_bytes`` after lower-casing A to Z.

    With ``apart``, a word also ends between a byte of the first kind and one of the second.
    """
    raw, offsets = text_bytes(texts)
    data = LOWER[raw]
    inside = word_bytes[data]
    follows, precedes = np.zeros(len(data), bool), np.zeros(len(data), bool)  # a word byte stands before or after
    follows[1:], precedes[:-1] = inside[:-1], inside[1:]
    if apart and len(data):
        between = apart[0][data[:-1]] & apart[1][data[1:]]
        follows[1:] &= ~between
        precedes[:-1] &= ~between
    follows[offsets[offsets < len(data)]] = False
    precedes[offsets[offsets > 0] - 1] = False
    start = np.flatnonzero(inside & ~follows)
    end = np.flatnonzero(inside & ~precedes) + 1
    row = np.searchsorted(offsets, start, side="right") - 1
    counts = np.bincount(row, minlength=len(texts))[:len(texts)]
    index = np.arange(len(start)) - (np.cumsum(counts) - counts)[row]
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:-1], out=sums[1:])
    key = mixed((sums[end] - sums[start]) * inverse[start])
    return Words(row, index, key, counts, start, end, data)


def text_chunks(batches: Iterable[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of a piece hold about ``limit`` bytes; one text is never cut."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        piece = np.cumsum(sizes) // limit
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for begin, end in zip(cuts, cuts[1:]):
            if end > begin:
                yield batch.slice(begin, end - begin)


def hash_of(text: str, word_bytes: np.ndarray) -> np.ndarray:
    """Hashes of the words of one text."""
    return find_words(pa.array([text]), word_bytes).key
