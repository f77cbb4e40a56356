"""Vectorised word scanning over Arrow string columns.

The functions work on the UTF-8 buffer behind a column, so a batch of texts is
scanned by a few numpy passes and no Python object is made per text or word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18
WHITESPACE = b"\t\n\x0b\x0c\r "
_ODD = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xCAF649A9E3C53B27)
    return x ^ (x >> np.uint64(29))


def distinct(x: np.ndarray) -> np.ndarray:
    """The different values of ``x`` in order, by sorting. On chunks of this size
    that is several times faster than the hash table behind ``np.unique``."""
    x = np.sort(x)
    return x[np.concatenate([[True], x[1:] != x[:-1]])] if len(x) else x


@lru_cache(4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    inverse = pow(_ODD, -1, 1 << 64)
    found = []
    for base in (_ODD, inverse):
        factors = np.full(n + 1, base, np.uint64)
        factors[0] = 1
        found.append(np.cumprod(factors))
    return tuple(found)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = CHUNK_BYTES
    while size < n:
        size *= 2
    return _powers(size)


def byte_values(fold_case: bool) -> np.ndarray:
    """One random-looking 64-bit value per byte; with ``fold_case`` A-Z have
    the values of a-z."""
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
    if fold_case:
        values[65:91] = values[97:123]
    return values


def text_chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields (first row, bytes, row bounds within them) for runs of whole rows
    of about ``size`` bytes; a longer text is a chunk of its own. NULL counts
    as empty."""
    if column.null_count:
        column = column.fill_null("")
    width = np.dtype(np.int64 if pa.types.is_large_string(column.type) else np.int32)
    _, offsets, data = column.buffers()
    if not len(column):
        return
    bounds = np.frombuffer(offsets, width, len(column) + 1, column.offset * width.itemsize).astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1)
        yield row, data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row]
        row = end


def words(data: np.ndarray, bounds: np.ndarray, separators: bytes = WHITESPACE,
          fold_case: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of each part ``bounds[i]:bounds[i + 1]`` of ``data``: their hashes,
    the byte where each starts, and per part the index of its first word (with
    the total at the end). No word crosses a bound."""
    if not len(data):
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.zeros(len(bounds), np.int64)
    table = np.ones(256, bool)
    table[list(separators)] = False
    inside = table[data]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    before = np.empty_like(inside)
    before[0] = False
    before[1:] = inside[:-1]
    before[edges] = False
    after = np.empty_like(inside)
    after[-1] = False
    after[:-1] = inside[1:]
    after[edges - 1] = False
    starts = np.flatnonzero(inside & ~before)
    last = np.flatnonzero(inside & ~after)
    up, down = powers(len(data))
    total = np.cumsum(byte_values(fold_case)[data] * up[:len(data)])
    lower = np.where(starts > 0, total[starts - 1], np.uint64(0))
    hashes = mixed((total[last] - lower) * down[starts] + (last - starts).astype(np.uint64))
    return hashes, starts, np.searchsorted(starts, bounds)


def shingles(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words within each part, and per part
    the index of its first run. A part with fewer words, but not none, has one
    run: all its words."""
    counts = np.diff(first)
    part = np.repeat(np.arange(len(counts)), counts)
    left = first[1:][part] - np.arange(len(hashes))
    size = np.minimum(counts, width)[part]
    keep = left >= size
    at = np.flatnonzero(keep)
    size = size[at]
    out = size.astype(np.uint64)
    for j in range(width):
        word = hashes[np.minimum(at + j, len(hashes) - 1)]
        out = out * np.uint64(_ODD) + np.where(j < size, word, np.uint64(0))
    return mixed(out), np.concatenate([[0], np.cumsum(np.where(counts > 0, np.maximum(counts - width + 1, 1), 0))])
