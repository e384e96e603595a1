"""Words of whole Arrow text columns as numpy arrays.

Texts are read from the Arrow buffers, in slices of about a megabyte, so that a
batch of long texts never multiplies in memory.  A word is a run of bytes of one
class; since no byte of a multi-byte UTF-8 character is ASCII, such runs never
cut a character.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE = 1 << 20

#: A-Z to a-z, all other bytes unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Digits, lower-case letters and everything outside ASCII.
LETTERS = np.zeros(256, bool)
LETTERS[48:58] = LETTERS[97:123] = LETTERS[128:] = True

#: Everything but the space, tab, line feed, vertical tab, form feed and carriage return.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


@dataclass
class Words:
    """Words of a slice of texts: text ``i`` owns words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def slices(column: pa.Array, most: int = SLICE) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The column's UTF-8 bytes and text offsets, about ``most`` bytes at a time."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + most, "right")) - 1)
        yield data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
        i = j


def find_words(data: np.ndarray, texts: np.ndarray, kind: np.ndarray = LETTERS) -> Words:
    """Runs of lower-cased bytes of ``kind``; a run never goes on into the next text."""
    data = LOWER[data]
    inside = kind[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    cuts = texts[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[cuts]
    stops[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(begins)
    return Words(data, texts, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, texts))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for factor in (_FACTOR, _INVERSE):
        row = np.full(n, factor, np.uint64)
        row[0] = 1
        both.append(np.cumprod(row, dtype=np.uint64))
    return both[0], both[1]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, block: int = SLICE) -> np.ndarray:
    """A 64-bit hash of each span of ``values``; spans are in order and don't overlap.

    Equal spans have equal hashes wherever they stand: differences of running
    sums of value times power of position, scaled back to the span's start.
    """
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + block, "right")))
        a, b = int(starts[i]), int(ends[j - 1])
        up, down = _powers(max(block, 1 << (b - a).bit_length()))
        total = np.zeros(b - a + 1, np.uint64)
        np.cumsum((values[a:b].astype(np.uint64) + np.uint64(1)) * up[:b - a], out=total[1:])
        out[i:j] = (total[ends[i:j] - a] - total[starts[i:j] - a]) * down[starts[i:j] - a]
        i = j
    return mixed(out)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of each 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: Words) -> np.ndarray:
    return span_hashes(words.data, words.starts, words.ends)


def hashes_of(text: str) -> np.ndarray:
    """Hashes of the words of one text."""
    data = np.frombuffer(text.encode(), np.uint8)
    return word_hashes(find_words(data, np.array([0, len(data)])))


class HashSet:
    """Membership of many hashes in a small set: a bit table first, then a binary search."""

    def __init__(self, hashes: np.ndarray, bits: int = 20):
        self.sorted = np.unique(np.asarray(hashes, np.uint64))
        self.shift = np.uint64(64 - bits)
        self.maybe = np.zeros(1 << bits, bool)
        self.maybe[(self.sorted >> self.shift).astype(np.int64)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``hashes`` of members, and their ranks in ``sorted``."""
        at = np.flatnonzero(self.maybe[(hashes >> self.shift).astype(np.int64)])
        if not len(self.sorted) or not len(at):
            return at[:0], at[:0]
        rank = np.minimum(np.searchsorted(self.sorted, hashes[at]), len(self.sorted) - 1)
        hit = self.sorted[rank] == hashes[at]
        return at[hit], rank[hit]


def code_points(data: np.ndarray, position: int) -> int:
    """How many characters the first ``position`` bytes hold."""
    return int(np.count_nonzero((data[:position] & 0xC0) != 0x80))
