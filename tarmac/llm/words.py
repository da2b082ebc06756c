"""Vectorised splitting and hashing of words over Arrow string columns.

Text stays in its UTF-8 buffer. Word borders come from a byte table and each
word's 64-bit hash from one running sum, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tarmac.llm.shared import ship

ship(__name__)

SLICE_BYTES = 1 << 20  # text handled at once, unless one document is longer

_STEP = np.uint64(0x9E3779B97F4A7C15 | 1)
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))
_POWERS: dict[str, np.ndarray] = {}


def byte_table(separators: bytes) -> np.ndarray:
    """True for each byte that belongs to a word. Bytes of non-ASCII letters are never separators."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(32))


def _codes() -> np.ndarray:
    """A fixed odd 64-bit code for each byte; A-Z share those of a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _STEP) | np.uint64(1)
    codes[65:91] = codes[97:123]
    return codes


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS.get("up", ())) < n:
        for key, base in (("up", _STEP), ("down", _BACK)):
            steps = np.full(max(n, SLICE_BYTES), base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[key] = np.multiply.accumulate(steps)
        _POWERS["codes"] = _codes()
    return _POWERS["up"], _POWERS["down"]


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Pieces of a string column: first row, end row, UTF-8 bytes, row borders within them.

    Null rows are empty. A piece holds about `size` bytes, or one longer row.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    n = len(column)
    _, offsets, data = column.buffers()
    borders = np.frombuffer(offsets, dtype=kind)[column.offset:column.offset + n + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    i = 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(borders, borders[i] + size, side="right")) - 1)
        yield i, j, raw[borders[i]:borders[j]], borders[i:j + 1] - borders[i]
        i = j


def find_words(data: np.ndarray, borders: np.ndarray, table: np.ndarray):
    """Word starts and ends in bytes, and per row the index of its first word (one more at the end)."""
    n = len(data)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(borders), np.int64)
    inside = table[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    full = borders[:-1] < borders[1:]
    first, last = borders[:-1][full], borders[1:][full] - 1
    begins[first], ends[last] = inside[first], inside[last]
    start = np.flatnonzero(begins)
    return start, np.flatnonzero(ends) + 1, np.searchsorted(start, borders)


def hash_words(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the given byte ranges, equal for texts that differ only in A-Z against a-z."""
    up, down = _powers(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_POWERS["codes"][data] * up[:len(data)], out=total[1:])
    return mix((total[end] - total[start]) * down[start])


def _together(h: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of `width` neighbouring words."""
    total = np.full(len(h) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        total = (total + h[k:len(h) - width + 1 + k]) * np.uint64(0xD6E8FEB86659FD93)
        total ^= total >> np.uint64(32)
    return mix(total)


def shingle_sets(column: pa.Array, table: np.ndarray, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct hashes of its `width`-word shingles.

    A row with fewer words has one shingle, the whole sequence; a row without
    words has none.
    """
    for i, j, data, borders in slices(column):
        start, end, first = find_words(data, borders, table)
        h = hash_words(data, start, end)
        runs = _together(h, width) if len(h) >= width else h[:0]
        for row in range(j - i):
            a, b = first[row], first[row + 1]
            if b - a >= width:
                s = np.sort(runs[a:b - width + 1])
                s = s[np.concatenate(([True], s[1:] != s[:-1]))]
            else:
                s = _together(h[a:b], int(b - a)) if b > a else h[:0]
            yield i + row, s
