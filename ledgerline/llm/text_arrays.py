"""Words and n-gram hashes of whole Arrow text columns, computed with NumPy.

A text column is one buffer of UTF-8 bytes plus offsets. Words are found as
runs of word bytes, and hashed for the whole buffer at once with a polynomial
over prefix sums, so no Python code runs per word. Bytes above 0x7F always
count as word bytes, which makes byte classes equal to the ASCII-only
character classes used for words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U64 = np.uint64
CHUNK_BYTES = 1 << 18
BLANKS = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

NOT_BLANK = np.ones(256, bool)
NOT_BLANK[list(BLANKS)] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=U64) * U64(2) + U64(1)
_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every output bit depends on every input bit (one to one)."""
    v = values ^ (values >> U64(33))
    v = v * U64(0xFF51AFD7ED558CCD)
    v = v ^ (v >> U64(33))
    v = v * U64(0xC4CEB9FE1A85EC53)
    return v ^ (v >> U64(33))


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, CHUNK_BYTES + 1), base, U64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        _powers[base] = table
    return table[:size]


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for every span; equal content gives equal hashes wherever it lies."""
    total = np.zeros(len(values) + 1, U64)
    np.cumsum(values * _power_table(_BASE, len(values)), out=total[1:])
    return mix((total[end] - total[start]) * _power_table(_BASE_INVERSE, len(values) + 1)[start])


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive values."""
    if len(values) < width:
        return np.zeros(0, U64)
    start = np.arange(len(values) - width + 1)
    return span_hashes(values, start, start + width)


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTE_VALUES[data]


def least_in_window(keys: np.ndarray, window: int) -> np.ndarray:
    """Minimum of every ``window`` consecutive keys, by doubling."""
    width = 1
    while width * 2 <= window:
        keys = np.minimum(keys[:-width], keys[width:])
        width *= 2
    return np.minimum(keys[: len(keys) - (window - width)], keys[window - width :]) if window > width else keys


@dataclass
class Texts:
    """Consecutive rows of a text column: their bytes, and where each text begins and ends."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of some texts in order: byte span, hash, and ``bounds`` (the words of text i are bounds[i]:bounds[i+1])."""

    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_chunks(column: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The column in runs of whole texts of about ``limit`` bytes; a longer text comes alone, a null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        cut = offsets[row : end + 1]
        yield Texts(row, data[cut[0] : cut[-1]], cut - cut[0])
        row = end
    # Arrow keeps freed memory, which Python processes that wait for their next task would hold.
    pa.default_memory_pool().release_unused()


def find_words(texts: Texts, word_bytes: np.ndarray = NOT_BLANK, lower: bool = False) -> Words:
    """Maximal runs of ``word_bytes`` in each text; with ``lower``, A-Z count as a-z before anything else."""
    data = LOWER[texts.data] if lower else texts.data
    inside = word_bytes[data]
    first = inside.copy()
    last = inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = texts.offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(start, end, span_hashes(byte_values(data), start, end), np.searchsorted(start, texts.offsets))


def ngram_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words that lie in one text, and the index of each run's first word."""
    hashes = rolling_hashes(words.hashes, width)
    owner = words.owner()
    at = np.flatnonzero(owner[: len(hashes)] == owner[width - 1 :]) if len(hashes) else np.zeros(0, np.int64)
    return hashes[at], at
