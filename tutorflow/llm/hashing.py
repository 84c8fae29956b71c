"""Vectorised word and shingle hashes of whole Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text hashed at a time; a longer document makes a block of its own.
BLOCK_BYTES = 1 << 20

_random = np.random.default_rng(20_240_229)
_BYTE = _random.integers(1, 2**64, 256, dtype=np.uint64) | np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]  # A-Z hash like a-z
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE[_SPACE] = 0
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class _Tables:
    """Powers of the hash's base, made longer when a longer document comes."""
    up = _powers(_STEP, BLOCK_BYTES + 1)
    down = _powers(_BACK, BLOCK_BYTES + 1)

    @classmethod
    def reach(cls, n: int) -> None:
        if n > len(cls.up):
            cls.up, cls.down = _powers(_STEP, 2 * n), _powers(_BACK, 2 * n)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each value's bits over the whole word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and the offsets of its rows; null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), ends


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word and the word offsets of the texts.

    Words are runs without white space; A-Z count as a-z."""
    data, ends = data[offsets[0]:offsets[-1]], offsets - offsets[0]
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    _Tables.reach(len(data))
    letters = ~_SPACE[data]
    starts = letters.copy()
    starts[1:] &= ~letters[:-1]
    first = ends[:-1][ends[:-1] < len(data)]
    starts[first] = letters[first]
    at = np.flatnonzero(starts)
    counts = np.searchsorted(at, ends)
    if not len(at):
        return np.zeros(0, np.uint64), counts
    sums = np.add.reduceat(_BYTE[data] * _Tables.up[:len(data)], at)
    return mixed(sums * _Tables.down[at]), counts


def blocks(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of rows of about BLOCK_BYTES each."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        yield row, end
        row = end


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``size`` words of each text, and the texts' offsets.

    A text of fewer words has one shingle, all its words; a text without
    words has none."""
    words, ends = word_hashes(data, offsets)
    n = np.diff(ends)
    value = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        value += words[k:len(words) - size + 1 + k] * _Tables.up[k + 1]
    value = mixed(value)
    sets = []
    for start, count in zip(ends[:-1].tolist(), n.tolist()):
        if count >= size:
            sets.append(np.unique(value[start:start + count - size + 1]))
        else:
            few = words[start:start + count]
            whole = (few * _Tables.down[1:count + 1]).sum(dtype=np.uint64)
            sets.append(mixed(np.array([whole + np.uint64(count)] * (count > 0), np.uint64)))
    counts = np.array([len(s) for s in sets], np.int64)
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), np.concatenate([[0], np.cumsum(counts)])
