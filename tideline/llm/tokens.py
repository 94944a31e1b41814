"""Words and shingles of many texts at once, as 64-bit hashes in numpy arrays.

A chunk of texts is one byte buffer with offsets, the layout Arrow uses, so no
step loops over words in Python. A-Z count as a-z. Hashes are the same in every
process and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 500_000
"""Text that is worked on at once; the arrays for it take some hundred times as much memory."""

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each 64-bit value (the splitmix64 finisher)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _values(separator: np.ndarray) -> np.ndarray:
    """A random 64-bit value for each byte, A-Z as a-z, and 0 for separators."""
    byte = np.arange(256, dtype=np.uint64)
    byte[65:91] += np.uint64(32)
    out = mix((byte + np.uint64(1)) * _ODD)
    out[separator] = 0
    return out


_BYTES = np.arange(256)
_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_LETTER = ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) | (_BYTES >= 128) | ((_BYTES >= 48) & (_BYTES <= 57))

SPACED = _values(_SPACE)
"""Words are what stands between space, tab, line feed, vertical tab, form feed and carriage return."""

LETTERS = _values(~_LETTER)
"""Words are runs of ASCII letters and digits and of all characters beyond ASCII."""

_BLOCK = 1 << 16
"""Bytes that are hashed at once. A place's power is that of its block times that within the block, so no table grows with the text."""


def _powers(base: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` for the places within a block, and for the starts of the blocks."""
    within = np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(_BLOCK, base)]))
    return within[:-1], np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(_BLOCK - 1, within[-1])]))


_tables: tuple[np.ndarray, ...] = ()


def _places() -> tuple[np.ndarray, ...]:
    """Powers of both bases, worked out by each process when it first needs them, so that they do not travel with every task."""
    global _tables
    if not _tables:
        _tables = (*_powers(_BASE), *_powers(_INVERSE))
    return _tables


def _placed(data: np.ndarray, values: np.ndarray, out: np.ndarray) -> None:
    """Fill ``out`` with each byte's value times the power of its place; only a value of 0 gives 0."""
    within, blocks = _places()[:2]
    for block, start in enumerate(range(0, len(data), _BLOCK)):
        own = values[data[start : start + _BLOCK]]
        own *= within[: len(own)]
        if block:
            own *= blocks[block]
        out[start : start + _BLOCK] = own


def _from_start(total: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Sums over ranges of placed values as if each range began at the first place."""
    within, blocks = _places()[2:]
    return total * within[start % _BLOCK] * blocks[start // _BLOCK]


def chunks(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of ``batch`` with about ``limit`` bytes of text each, whole rows only.

    Yields the slice, its text as one byte array, and the row offsets into it.
    A null text is empty.
    """
    text = batch.column(batch.schema.get_field_index(column)).cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(text.buffers()[1], dtype=np.int64)[text.offset : text.offset + len(text) + 1]
    if not len(text):
        return
    data = np.frombuffer(text.buffers()[2], dtype=np.uint8) if text.buffers()[2] else np.zeros(0, np.uint8)
    start = 0
    while start < len(text):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1)
        own = offsets[start : end + 1]
        yield batch.slice(start, end - start), data[own[0] : own[-1]], own - own[0]
        start = end


class Words(NamedTuple):
    """The words of some rows; ``bounds[i]:bounds[i + 1]`` are those of row ``i``."""

    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray


def words(data: np.ndarray, offsets: np.ndarray, values: np.ndarray = SPACED) -> Words:
    """Every word, told apart by the bytes that ``values`` gives 0."""
    v = np.empty(len(data), dtype=np.uint64)
    _placed(data, values, v)
    inside = v != 0
    first = np.ones(len(data), dtype=bool)
    first[1:] = ~inside[:-1]
    first[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(inside & first)
    last = np.ones(len(data), dtype=bool)
    last[:-1] = first[1:] | ~inside[1:]
    ends = np.flatnonzero(inside & last) + 1
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), starts, ends, bounds)
    return Words(mix(_from_start(np.add.reduceat(v, starts), starts)), starts, ends, bounds)


EXACT = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407))
"""Every byte counts as itself."""


def spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, values: np.ndarray = EXACT) -> np.ndarray:
    """A hash of each byte range."""
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    _placed(data, values, total[1:])
    np.cumsum(total[1:], out=total[1:])
    return mix(_from_start(total[end] - total[start], start) + (end - start).astype(np.uint64))


def shingles(hashes: np.ndarray, bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of ``k`` words, with the row of each.

    A row of fewer words has all of them as its only shingle; a row without
    words has none.
    """
    n = np.diff(bounds)
    rows, out = [], []
    for size in range(1, k + 1):
        if size < k:
            row = np.flatnonzero(n == size)
            at = bounds[row]
        else:
            count = np.maximum(n - k + 1, 0)
            row = np.repeat(np.arange(len(n)), count)
            at = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(bounds[:-1], count)
        if not len(row):
            continue
        total = np.full(len(at), np.uint64(size), dtype=np.uint64)
        for j in range(size):
            total = (total ^ hashes[at + j]) * _BASE
            total ^= total >> np.uint64(29)
        rows.append(row)
        out.append(mix(total))
    if not out:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(out), np.concatenate(rows)


def distinct(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct hashes, ordered by row and hash."""
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    keep = np.ones(len(hashes), dtype=bool)
    keep[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[keep], rows[keep]


def lists(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """An Arrow column of lists; ``bounds[i]:bounds[i + 1]`` is list ``i``."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int64) if values.dtype == np.uint64 else values))
