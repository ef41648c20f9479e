"""Words and word n-grams of whole texts as numpy arrays.

A batch of texts is hashed in a few array operations instead of one Python object per
word, so that a task spends nanoseconds on a byte. Texts are cut into chunks of whole rows
to bound memory; one very long text is a chunk of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 21
WHITE_SPACE = b" \t\n\v\f\r"
PUNCTUATION = rb"""!"#$%&'()*+,-./:;<=>?@[\]^_`{|}~"""

_STEP = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_GRAM = np.uint64(0xD6E8FEB86659FD93)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _BYTE_VALUES.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (each input keeps an output of its own)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_tables(size: int) -> list[np.ndarray]:
    """Powers of the step and of its inverse, for positions below ``size``."""
    if len(_powers[0]) < size:
        size = max(size, CHUNK_BYTES + 1)
        for k, base in enumerate((_STEP, pow(_STEP, -1, 2**64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[k] = np.cumprod(factors, dtype=np.uint64)
    return _powers


def running_hashes(values: np.ndarray) -> np.ndarray:
    """The polynomial hash of the first 0, 1, 2, … of some 64-bit values."""
    powers, _ = _power_tables(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:len(values)], out=total[1:])
    return total


def byte_class(members: bytes) -> np.ndarray:
    """A table that says for each byte whether it is one of ``members``."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


def per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between consecutive bounds."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[bounds])


@dataclass
class Texts:
    """Some rows of a string column: ``data[bounds[i]:bounds[i + 1]]`` is the UTF-8 of row i."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def prefix_hashes(self, fold: bool) -> np.ndarray:
        """Running polynomial hash, from which :meth:`span_hashes` takes any span's."""
        return running_hashes((_FOLDED if fold else _BYTE_VALUES)[self.data])

    @staticmethod
    def span_hashes(total: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((total[end] - total[start]) * _power_tables(len(total))[1][start])


@dataclass
class Words:
    """Words of some texts: ``hashes[first[i]:first[i + 1]]`` belong to row i."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Chunks of whole rows with about ``limit`` bytes of text; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1)
        yield Texts(row, data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row])
        row = end


def words_of(texts: Texts, fold: bool = True, separators: bytes = WHITE_SPACE) -> Words:
    """Every maximal run of bytes outside ``separators``; ``fold`` lower-cases A to Z."""
    inside = np.zeros(len(texts.data) + 2, bool)
    inside[1:-1] = ~byte_class(separators)[texts.data]
    edge = np.zeros(len(texts.data) + 1, bool)
    edge[texts.bounds] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    hashes = texts.span_hashes(texts.prefix_hashes(fold), start, end)
    return Words(hashes, np.searchsorted(start, texts.bounds), start, end)


def ngrams_of(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within a row, and where each row's begin.

    A row with fewer than ``n`` words, but at least one, has its whole sequence as its only
    n-gram. A row without words has none.
    """
    size = np.diff(words.first)
    count = np.where(size >= n, size - n + 1, np.minimum(size, 1))
    first = np.concatenate(([0], np.cumsum(count)))
    start = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], count)
    last = np.repeat(words.first[1:], count)
    padded = np.concatenate((words.hashes, np.zeros(n, np.uint64)))
    total = np.zeros(len(start), np.uint64)
    short = np.repeat(size < n, count)
    for k in range(n):
        part = padded[start + k]
        if short.any():
            part = np.where(start + k < last, part, np.uint64(0))
        total = total * _GRAM + part
    return mix(total), first
