"""Texts of an Arrow batch as flat numpy arrays, and word shingles on them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORD_FACTOR = np.uint64(0x9E3779B97F4A7C15)
BYTE_FACTOR = np.uint64(0xD6E8FEB86659FD93)
BYTE_FACTOR_INVERSE = np.uint64(pow(int(BYTE_FACTOR), -1, 1 << 64))
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset of each row (nulls: empty)."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def row_blocks(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows holding about ``size`` bytes each (one long row at least)."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def _scrambled_bytes() -> np.ndarray:
    return mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * WORD_FACTOR)


BYTE_VALUES = _scrambled_bytes()


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each white-space-separated word, and each row's first word.

    A word's hash is a polynomial over its bytes, taken from one running sum
    over the block, so that no word becomes a Python object.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~WHITE_SPACE[data]
    before = np.empty(len(data), bool)
    before[0] = False
    before[1:] = inside[:-1]
    row_starts = offsets[:-1][offsets[:-1] < len(data)]
    before[row_starts] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty(len(data), bool)
    after[-1] = False
    after[:-1] = inside[1:]
    after[row_starts[row_starts > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    powers = np.full(len(data), BYTE_FACTOR, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers, out=sums[1:])
    inverse = np.full(len(data), BYTE_FACTOR_INVERSE, np.uint64)
    inverse[0] = 1
    np.multiply.accumulate(inverse, out=inverse)
    return mix((sums[ends] - sums[starts]) * inverse[starts]), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words in a row, and the row of each.

    A row with fewer words has one shingle, its whole word sequence; a row
    without words has none.
    """
    counts = np.diff(firsts)
    number = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    rows = np.repeat(np.arange(len(counts)), number)
    begins = np.cumsum(number) - number
    at = np.arange(len(rows)) - begins[rows] + firsts[:-1][rows]
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    hashes = np.zeros(len(rows), np.uint64)
    short = np.flatnonzero(counts[rows] < size)
    for k in range(size):
        word = padded[at + k]
        if len(short):
            word[short[k >= counts[rows[short]]]] = 0
        hashes = hashes * WORD_FACTOR + word
    return mix(hashes), rows
