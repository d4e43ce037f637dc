"""Arrow batches cut into pieces of bounded size, and their words as 64-bit hashes.

The Python side of every operator here works piece by piece, so a task's
memory depends on the piece size and the longest single text, not on how many
rows Spark puts into a batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 18

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)

#: Bytes that end a word: white space only, or everything that is neither a letter nor a digit.
WHITE_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def pieces(batches: Iterable[pa.RecordBatch], column: str, most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, at most ``most`` bytes of ``column`` at a time (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, done + most, side="right")))
            yield batch.slice(start, end - start)
            start = end


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; NULL is empty."""
    return [x or b"" for x in column.cast(pa.large_string()).cast(pa.large_binary()).to_pylist()]


class Words(NamedTuple):
    """Words of a piece in order: hash, byte length and row of each, and the number of words of each row."""

    hashes: np.ndarray
    prefixes: np.ndarray
    rows: np.ndarray
    counts: np.ndarray


class _Powers:
    """Powers of the hash's base and of its inverse, as many as the longest piece so far needs."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, PIECE_BYTES + 1)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps, dtype=np.uint64))
        return cls.up, cls.down


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def hash_words(column: pa.Array, breaks: np.ndarray = WHITE_SPACE, prefix: int = 0) -> Words:
    """Words of every text of ``column``, A-Z in lower case, without a Python step per word.

    Equal words have equal hashes wherever they stand; two different words
    share one with a chance of 2**-64. A hash is the word's bytes as digits of a number to an odd
    base, taken from running sums over the whole piece. With ``prefix`` the
    first so many bytes of each word are hashed as well. NULL has no words.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    first, size = int(offsets[0]), int(offsets[-1] - offsets[0])
    offsets = offsets - first
    if not size:
        none = np.zeros(0, np.uint64)
        return Words(none, none, np.zeros(0, np.int64), np.zeros(len(column), np.int64))
    data = np.frombuffer(column.buffers()[2], np.uint8)[first : first + size]
    inside = np.zeros(size + 2, bool)
    inside[1:-1] = ~breaks[data]
    edge = np.zeros(size + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    up, down = _Powers.upto(size + 1)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum((_LOWER[data] + np.uint64(1)) * up[:size], out=sums[1:])
    hashes = _mixed((sums[ends] - sums[starts]) * down[starts])
    short = hashes
    if prefix:
        short = _mixed((sums[np.minimum(ends, starts + prefix)] - sums[starts]) * down[starts])
    counts = np.diff(np.searchsorted(starts, offsets))
    return Words(hashes, short, np.repeat(np.arange(len(column)), counts), counts)
