"""Words and word n-grams of whole Arrow text columns, as numpy arrays.

A text column is handled in slices of a few megabytes.  Words are runs of bytes of one
class; since every byte of a multi-byte UTF-8 character is above 0x7F, byte classes split
exactly as the same ASCII-based character classes would.  A word is known by a 64-bit hash
of its lower-cased bytes, an n-gram by a hash of its words' hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BYTE = np.arange(256)
#: A-Z to a-z, everything else as it is.
LOWER = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE).astype(np.uint8)
#: Words between white space: space and the control characters from tab to carriage return.
SPACED = ~((_BYTE == 32) | ((_BYTE >= 9) & (_BYTE <= 13)))
#: Words of digits, letters and all characters beyond ASCII (after lower-casing).
ALPHANUMERIC = (
    (_BYTE >= 128) | ((_BYTE >= 48) & (_BYTE <= 57)) | ((LOWER >= 97) & (LOWER <= 122))
)

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(32))
    for _ in range(2):
        x *= np.uint64(0xD6E8FEB86659FD93)
        x ^= x >> np.uint64(32)
    return x


@dataclass
class Texts:
    """Some consecutive rows of a text column: their bytes and each row's first byte."""

    row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """The column's rows in order, about ``max_bytes`` at a time; a null is an empty text."""
    if not len(column):
        return
    column = column.cast(pa.large_string()).fill_null("")
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield Texts(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


@dataclass
class Words:
    """Words of several texts; the words of text i are those from first[i] to first[i + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def split_words(texts: Texts, inside: np.ndarray) -> Words:
    """Words of the class ``inside`` (a flag for each byte value), hashed in lower case."""
    data, offsets = texts.data, texts.offsets
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(offsets), np.int64))
    within = inside[data]
    begins, stops = within.copy(), within.copy()
    begins[1:] &= ~within[:-1]
    stops[:-1] &= ~within[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = within[edges]
    stops[edges - 1] = within[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), starts, ends, first)
    # each byte's code times a power of its place in the word, summed over the word
    at = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    at[~within[starts[0] :]] = 0
    powers = np.multiply.accumulate(np.full(int(at.max()) + 1, _PRIME))
    codes = np.where(inside, _BYTE_CODES[LOWER], np.uint64(0))[data[starts[0] :]]
    codes *= powers[at]
    return Words(mix(np.add.reduceat(codes, starts - starts[0])), starts, ends, first)


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places (index of the first word) of all runs of n words within a text."""
    h = words.hashes
    if len(h) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    stop = np.repeat(words.first[1:], words.counts)[: len(h) - n + 1]
    places = np.flatnonzero(np.arange(len(stop)) + n <= stop)
    out = h[places] + np.uint64(n)
    for j in range(1, n):
        out = out * _STEP + h[places + j]
    return mix(out), places


def ngrams_or_whole(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """As ``ngrams``, and a text of fewer than n words, but not none, gives them all as one.

    The second array holds where each text's n-grams begin, with the end of the last.
    """
    grams, places = ngrams(words, n)
    short = np.flatnonzero((words.counts > 0) & (words.counts < n))
    for size in np.unique(words.counts[short]):
        at = words.first[short[words.counts[short] == size]]
        out = words.hashes[at] + np.uint64(size)
        for j in range(1, size):
            out = out * _STEP + words.hashes[at + j]
        grams, places = np.concatenate([grams, mix(out)]), np.concatenate([places, at])
    if len(short):
        order = np.argsort(places, kind="stable")
        grams, places = grams[order], places[order]
    return grams, np.searchsorted(places, words.first)
