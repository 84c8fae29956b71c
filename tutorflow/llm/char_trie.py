"""Smoothed probabilities of character n-grams, and a trie of Elias-Fano levels for them.

Level k holds the first k characters of the n-grams in order; a node's successors
are neighbours on the next level.  Where they start is a monotone sequence and
stored by Elias-Fano: low bits as they are, high bits as the gaps of a bit vector.
Probabilities are quantised to two bytes.  The whole trie is one block of bytes
that is mapped into memory.
"""

from __future__ import annotations

import io
import tempfile

import numpy as np

ORDER = 6
# Nearest probability is 10 to the power of minus code / STEPS_PER_TEN.
STEPS_PER_TEN = 2048


class EliasFano:
    """A monotone sequence of whole numbers with random access."""

    def __init__(self, low: np.ndarray, high: np.ndarray, low_bits: int):
        self.low, self.high, self.low_bits = low, high, low_bits
        ones = np.add.accumulate(np.bitwise_count(high), dtype=np.int64)
        self.before = np.concatenate([[0], ones])

    @classmethod
    def parts(cls, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        n, top = len(values), int(values[-1]) + 1
        low_bits = min(8, max(0, (top // n).bit_length() - 1))
        low = (values & ((1 << low_bits) - 1)).astype(np.uint8)
        bits = np.zeros(n + (top >> low_bits) + 1, bool)
        bits[(values >> low_bits) + np.arange(n)] = True
        return low, np.packbits(bits, bitorder="little"), low_bits

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        byte = np.searchsorted(self.before, at, "right") - 1
        place = _SELECT[self.high[byte], at - self.before[byte]]
        return ((byte * 8 + place - at) << self.low_bits) | self.low[at]


_SELECT = np.zeros((256, 8), np.int64)
for _byte in range(256):
    _places = [k for k in range(8) if _byte >> k & 1]
    _SELECT[_byte, :len(_places)] = _places


def smoothed(grams: np.ndarray, counts: np.ndarray, lengths: range,
             shorter: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The grams' ends of the last of ``lengths``, in order, and each one's probability after its context.

    The last byte of a gram is the lowest.  A length's estimate is mixed with that
    of the next shorter context in proportion to how many different characters
    followed the context (Witten-Bell).  ``shorter`` is the result for the length
    before the first.  All grams that share a context must be there, also those
    of count 0 whose probability is wanted."""
    ends = lambda keys, k: keys & np.uint64((1 << 8 * k) - 1)
    for k in lengths:
        own, at = np.unique(ends(grams, k), return_inverse=True)
        held = np.bincount(at, counts, len(own))
        _, of = np.unique(own >> np.uint64(8), return_inverse=True)
        total, kinds = np.bincount(of, held), np.bincount(of, held > 0)
        unseen = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
        lower = 1 / 256 if shorter is None else shorter[1][np.searchsorted(shorter[0], ends(own, k - 1))]
        shorter = own, held / np.maximum(total + kinds, 1)[of] + unseen[of] * lower
    return shorter


def build_trie(grams: np.ndarray, scores: np.ndarray) -> bytes:
    """The trie's bytes, from different grams in order and their log10 probabilities."""
    levels = [grams]
    for _ in range(ORDER - 1):
        levels.insert(0, np.unique(levels[0] >> np.uint64(8)))
    arrays: dict[str, np.ndarray] = {}
    for k, keys in enumerate(levels, 1):
        arrays[f"char{k}"] = (keys & np.uint64(255)).astype(np.uint8)
        if k < ORDER:
            starts = np.searchsorted(levels[k] >> np.uint64(8), np.append(keys, keys[-1] + np.uint64(1)))
            arrays[f"low{k}"], arrays[f"high{k}"], low_bits = EliasFano.parts(starts.astype(np.int64))
            arrays[f"bits{k}"] = np.array([low_bits], np.uint8)
    arrays["p"] = np.clip(np.rint(-scores * STEPS_PER_TEN), 0, 65535).astype(np.uint16).view(np.uint8)
    out = io.BytesIO()
    head = ";".join(f"{name}:{len(a)}" for name, a in arrays.items()).encode()
    out.write(len(head).to_bytes(4, "little") + head)
    for a in arrays.values():
        out.write(a.tobytes())
    return out.getvalue()


class CharTrie:
    """Probabilities of characters after up to ORDER - 1 others."""

    def __init__(self, data: bytes):
        with tempfile.TemporaryFile() as file:  # has no name, so it is gone with the mapping
            file.write(data)
            file.flush()
            levels = np.memmap(file, np.uint8, "r")
        size = int.from_bytes(data[:4], "little")
        at, self.part = 4 + size, {}
        for item in data[4:at].decode().split(";"):
            name, n = item.split(":")
            self.part[name] = levels[at:at + int(n)]
            at += int(n)
        self.starts = [None] + [EliasFano(self.part[f"low{k}"], self.part[f"high{k}"], int(self.part[f"bits{k}"][0]))
                                for k in range(1, ORDER)]
        self.known = np.full(1 << 20, ~np.uint64(0)), np.zeros(1 << 20, np.float32)

    def _successor(self, level: int, node: np.ndarray, char: np.ndarray) -> np.ndarray:
        """The node for ``char`` among the successors of ``node`` (-1 if none), by halving their range."""
        chars = self.part[f"char{level + 1}"]
        if level:
            found = np.maximum(node, 0)
            low, high = self.starts[level][found], self.starts[level][found + 1]
        else:
            low, high = np.zeros(len(char), np.int64), np.full(len(char), len(chars))
        end = high
        for _ in range(8):
            middle = (low + high) >> 1
            right = (middle < high) & (chars[np.minimum(middle, len(chars) - 1)] < char)
            low, high = np.where(right, middle + 1, low), np.where(right, high, middle)
        hit = (low < end) & (chars[np.minimum(low, len(chars) - 1)] == char) & (node >= 0)
        return np.where(hit, low, -1)

    def search(self, grams: np.ndarray) -> np.ndarray:
        """log10 probability of each gram's last character after the others; NaN if the trie lacks the gram."""
        node = np.zeros(len(grams), np.int64)
        for level in range(ORDER):
            node = self._successor(level, node, ((grams >> np.uint64(8 * (ORDER - 1 - level))) & np.uint64(255)).astype(np.uint8))
        return np.where(node >= 0, self.part["p"].view(np.uint16)[np.maximum(node, 0)] / -STEPS_PER_TEN, np.nan)

    def score(self, grams: np.ndarray) -> np.ndarray:
        """Like ``search``; results of grams seen before are kept in a table of fixed size."""
        keys, values = self.known
        slot = ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64)
        new = np.flatnonzero(keys[slot] != grams)
        out = values[slot].astype(np.float64)
        if len(new):
            distinct, where = np.unique(grams[new], return_inverse=True)
            found = self.search(distinct)
            out[new] = found[where]
            keys[slot[new]], values[slot[new]] = grams[new], found[where]
        return out
