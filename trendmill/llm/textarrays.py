"""Texts as numpy arrays: word bounds and rolling hashes without a Python loop.

The functions work on the buffers of an Arrow string column, so a task handles
millions of words in a few array operations.  A null text counts as empty.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space between words: the space and the control characters from tab to carriage return.
SPACES = np.zeros(256, bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Odd, so that it has an inverse modulo 2**64.
_BASE = 0xD1342543DE82EF95
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
#: Texts are hashed in pieces of about this many bytes, which bounds the scratch arrays.
PIECE_BYTES = 1 << 20


class Words(NamedTuple):
    """The words of several texts in order: their hashes and rows, and each row's first word."""

    hashes: np.ndarray
    rows: np.ndarray
    firsts: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of each window of ``size`` words that lies in one text, and its first word's index."""
        if self.hashes.size < size:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        whole = np.flatnonzero(self.rows[size - 1 :] == self.rows[: self.rows.size - size + 1])
        return rolling(self.hashes, size)[whole], whole


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts of a string column, and where each text starts and the last ends."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, bounds, data = column.buffers()
    offsets = np.frombuffer(bounds, np.int64)[column.offset : column.offset + len(column) + 1]
    text = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return text[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(offsets: np.ndarray, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold about ``limit`` bytes together, one text at least."""
    row = 0
    while row < offsets.size - 1:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, end
        row = end


def row_parts(batches: Iterator[pa.RecordBatch], text: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of batches again, in parts whose texts hold about ``limit`` bytes together."""
    for batch in batches:
        for begin, end in pieces(utf8(batch.column(text))[1], limit):
            yield batch.slice(begin, end - begin)


def give_back() -> None:
    """Return memory that Arrow and numpy have freed to the system; else a worker keeps it, also for later tasks."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only glibc has it
        trim(0)


def tidy(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The same work over batches; once it has ended and holds nothing any more, its memory is given back."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        give_back()

    return run


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on all bits of the input."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse."""
    if _powers[0].size < size:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(size, PIECE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:size], _powers[1][:size]


def sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums of the values times the powers of the base: spans are hashed by differences."""
    total = np.zeros(values.size + 1, np.uint64)
    np.cumsum(values * powers(values.size)[0], dtype=np.uint64, out=total[1:])
    return total


def rolling(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive values."""
    total = sums(values.astype(np.uint64, copy=False))
    return mix((total[size:] - total[:-size]) * powers(max(values.size, 1))[1][: total.size - size])


def spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span of byte values; equal spans get equal hashes wherever they stand."""
    total = sums(values.astype(np.uint64) + np.uint64(1))
    return mix((total[ends] - total[starts]) * powers(values.size + 1)[1][starts])


def word_bounds(data: np.ndarray, offsets: np.ndarray, spaces: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word and the byte after it; a word never crosses two texts.

    ``spaces`` says for each byte value whether it parts words.
    """
    inside = ~spaces[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[:-1][offsets[:-1] < data.size]
    first[edges] = inside[edges]
    edges = offsets[1:][offsets[1:] > 0] - 1
    last[edges] = inside[edges]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def hashed_words(column: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
    """Words of each text of a column; ``lower`` folds the letters A to Z first."""
    data, offsets = utf8(column)
    hashes, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for begin, end in pieces(offsets):
        part, own = data[offsets[begin] : offsets[end]], offsets[begin : end + 1] - offsets[begin]
        starts, ends = word_bounds(part, own)
        hashes.append(spans(LOWER[part] if lower else part, starts, ends))
        rows.append(np.searchsorted(own, starts, "right") - 1 + begin)
    row = np.concatenate(rows)
    return Words(np.concatenate(hashes), row, np.searchsorted(row, np.arange(offsets.size - 1)))


def member(values: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    """Which values are among the sorted keys."""
    if not sorted_keys.size:
        return np.zeros(values.size, bool)
    at = np.searchsorted(sorted_keys, values)
    at[at == sorted_keys.size] = 0
    return sorted_keys[at] == values
