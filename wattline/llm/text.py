"""Hashing of whole texts in vectorised steps, a little at a time.

Texts arrive as Arrow string columns.  Their bytes are hashed with a polynomial
whose running sums give the hash of any span in constant time.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 128 << 10      # hashing takes some hundred times as much memory for a moment
LIBC = ctypes.CDLL(None)
if hasattr(LIBC, "mallopt"):        # arrays of a chunk come from the heap, which else goes back to the system and is taken anew each time
    LIBC.mallopt(-3, 16 << 20)      # M_MMAP_THRESHOLD
    LIBC.mallopt(-1, 32 << 20)      # M_TRIM_THRESHOLD

_rng = np.random.Generator(np.random.PCG64(20240607))
BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[65:91] = BYTE_CODES[97:123]
PLACE_CODES = _rng.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True

BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    """The first ``n`` powers of the base (``up``) or of its inverse modulo 2^64 (``down``)."""
    if len(_powers[kind]) < n:
        base = BASE if kind == "up" else pow(BASE, -1, 2**64)
        steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:n]


def powers_down(n: int) -> np.ndarray:
    return _power("down", n)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def release_memory() -> None:
    """Give freed memory back to the system, also what earlier jobs took in this worker."""
    pa.default_memory_pool().release_unused()
    if hasattr(LIBC, "malloc_trim"):
        LIBC.malloc_trim(0)


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of runs of whole texts of about ``limit`` bytes; null is empty."""
    release_memory()
    column = (pc.fill_null(column, "") if column.null_count else column).cast(pa.large_string())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = len(column)
    if not rows:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + rows + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def running_hash(data: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * _power("up", len(data)), out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each span of bytes; equal bytes hash alike wherever they stand."""
    return mix((sums[end] - sums[start]) * _power("down", len(sums))[start])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text index, hash) of every word, A-Z folded; words end at white space and text ends."""
    n = len(data)
    word = ~SPACE[data]
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    inner = offsets[(offsets > 0) & (offsets < n)]
    begins[inner] = word[inner]
    ends[inner - 1] = word[inner - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    owner = np.searchsorted(offsets, start, "right") - 1
    return owner, span_hash(running_hash(data, FOLDED_CODES), start, end)


def shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(bounds, hashes): the word shingles of text i are ``hashes[bounds[i]:bounds[i + 1]]``.

    A text with fewer words than ``size`` has its whole word sequence as one shingle;
    a text without words has none.
    """
    owner, words = word_hashes(data, offsets)
    texts = len(offsets) - 1
    counts = np.bincount(owner, minlength=texts)
    first = np.concatenate([[0], np.cumsum(counts)])
    last = np.minimum(size, np.repeat(counts, counts))      # words in the shingle that starts here
    place = np.arange(len(words)) - first[owner]
    starts = np.flatnonzero(place + last <= np.repeat(counts, counts))
    total = np.zeros(len(starts), np.uint64)
    for k in range(size):
        part = starts[k < last[starts]]
        total[k < last[starts]] += words[part + k] * PLACE_CODES[k]
    total += last[starts].astype(np.uint64)
    bounds = np.concatenate([[0], np.cumsum(np.bincount(owner[starts], minlength=texts))])
    return bounds, mix(total)
