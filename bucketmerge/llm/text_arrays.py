"""Texts as flat byte arrays: the numpy helpers that text operators share.

Tasks get a batch of documents as an Arrow table and work on whole blocks of
bytes at once. A null text counts as empty everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that separate words: space and the controls 09-0D.
IS_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: Lower case for A-Z; all other bytes stay.
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def flat(column: pa.ChunkedArray | pa.Array, end: str = "") -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its rows; ``end`` is added to each text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if end:
        column = pc.binary_join_element_wise(column, pa.scalar(end, pa.large_string()), pa.scalar("", pa.large_string()))
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def blocks(offsets: np.ndarray, size: int = 1 << 17) -> Iterator[tuple[int, int]]:
    """Row ranges (first, last) of about ``size`` bytes each, so that work stays in the processor's cache."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, in place, so that any of their bits can serve as a hash."""
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``values``: differences of one running sum, shifted to a common power."""
    global _powers, _inverse_powers
    if len(_powers) <= len(values):
        n = max(2 * len(_powers), len(values) + 1)
        steps = np.full(n, _BASE, np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps)
        steps[1:] = pow(_BASE, -1, 1 << 64)
        _inverse_powers = np.cumprod(steps)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _powers[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _inverse_powers[starts])


def normalised_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts as words that end in one space each.

    Every text must end in a space (``flat(..., end=" ")``). Returns the bytes,
    the byte offset of each word (one more than words) and the word offset of each text.
    """
    space = IS_SPACE[data]
    last = np.zeros(len(data), bool)
    last[1:] = space[1:] & ~space[:-1]
    keep = last | ~space
    words = np.searchsorted(np.flatnonzero(last), offsets, "left")
    out = np.where(last, np.uint8(32), data)[keep]
    return out, np.concatenate([[0], np.flatnonzero(last[keep]) + 1]), words


def sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values."""
    have = 1
    while have * 2 <= width:
        x = np.minimum(x[:-have], x[have:])
        have *= 2
    return np.minimum(x[: len(x) - (width - have)], x[width - have :]) if have < width else x


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start and length, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow binary column over flat bytes."""
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(np.ascontiguousarray(data))])
