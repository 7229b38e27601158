"""Vectorised tokenising of Arrow text columns inside tasks.

A text column is one byte buffer plus offsets.  Words are found and hashed with
array operations over that buffer, so no Python code runs per word.  A word's
64-bit fingerprint is a polynomial over random byte values, finished by a
mixing step; two different words share one with a chance of about 2**-63.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: White space between words: space and the control characters 9 to 13.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
#: Lower-cases A-Z and leaves every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Everything but letters: ASCII letters, and all bytes of characters beyond ASCII.
NON_LETTERS = np.ones(256, bool)
NON_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.Generator(np.random.PCG64(20_240_117)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CHUNK_BYTES = 512 << 10


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit mixer (the finaliser of splitmix64)."""
    x = np.asarray(x, np.uint64).copy()
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def uniform(x: np.ndarray) -> np.ndarray:
    """Hashes as numbers in (0, 1)."""
    return ((mix(x) >> np.uint64(12)).astype(np.float64) + 0.5) / 2.0**52


def _powers(n: int, base: np.uint64, _kept: dict = {}) -> np.ndarray:
    have = _kept.get(base)
    if have is None or len(have) < n:
        size = max(n, _CHUNK_BYTES + 1)
        have = np.full(size, base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if size <= 4 * _CHUNK_BYTES:  # tables for a very long text are not kept
            _kept[base] = have
    return have[:n]


_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


def column_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and each row's offsets; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):  # zero chunks
        column = pa.array([], pa.large_string())
    column = column.fill_null("") if column.null_count else column
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """The words of some rows: row number, fingerprint, and place in ``data`` of each."""

    n_rows: int
    row: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray

    def counts(self) -> np.ndarray:
        """Words per row."""
        return np.bincount(self.row, minlength=self.n_rows)


def spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words; a word never reaches over the end of its row."""
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = ~separators[data]
    inner = word[1:-1]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inner & (~word[:-2] | edge[:-1]))
    ends = np.flatnonzero(inner & (~word[2:] | edge[1:])) + 1
    return starts, ends


def words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACES, fold: np.ndarray = LOWER) -> Words:
    """All words of the rows with their fingerprints."""
    starts, ends = spans(data, offsets, separators)
    folded = fold[data]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[folded] * _powers(len(data), _BASE), out=total[1:])
    found = (total[ends] - total[starts]) * _powers(len(data) + 1, _INVERSE)[starts]
    row = np.searchsorted(offsets, starts, side="right") - 1 if len(offsets) > 1 else np.zeros(0, np.int64)
    return Words(len(offsets) - 1, row, mix(found), starts, ends, folded)


def chunks(batch: pa.RecordBatch, text: str, most_bytes: int = _CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of a batch with about ``most_bytes`` of text each, so that memory is bounded by the longest text."""
    data, offsets = column_bytes(batch.column(text))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, side="right")) - 1)
        yield batch.slice(at, to - at), data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to
    pa.default_memory_pool().release_unused()


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of each row's distinct runs of ``size`` words, sorted, and their offsets by row.

    A row with fewer words has its whole sequence as one; a row without words has none.
    """
    count = found.counts()
    first = np.concatenate([[0], np.cumsum(count)])
    h = found.hash
    n = len(h)
    run = np.zeros(n, np.uint64)
    left = first[1:][found.row] - np.arange(n)  # words from here to the row's end
    for k in range(size):
        ahead = np.zeros(n, np.uint64)
        ahead[: n - k] = h[k:] if k else h
        run = np.where(left > k, mix(run * np.uint64(3) + ahead + np.uint64(k + 1)), run)
    head = np.zeros(n, bool)
    head[first[:-1][count > 0]] = True
    keep = (left >= size) | (head & (count[found.row] < size))
    run, row = run[keep], found.row[keep]
    bounds = np.searchsorted(row, np.arange(found.n_rows + 1))
    out, sizes = [], np.zeros(found.n_rows + 1, np.int64)
    for i in range(found.n_rows):
        own = np.unique(run[bounds[i] : bounds[i + 1]])
        out.append(own)
        sizes[i + 1] = len(own)
    return (np.concatenate(out) if out else np.zeros(0, np.uint64)), np.cumsum(sizes)
