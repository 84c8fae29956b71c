"""Encoding with a byte-level BPE vocabulary given as a tokenizers JSON file."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The vocabulary's rule for splitting text before pairs are merged, written so that no run is tried twice.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def byte_characters() -> dict[str, int]:
    """The character by which such vocabularies write each byte.

    Printable bytes stand for themselves, the others for the characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class ByteBpe:
    """Token ids of whole texts.

    tiktoken encodes, as it takes a quarter of the time; texts with a run of
    white space that is too long for its pattern go to tokenizers."""

    def __init__(self, vocabulary: str):
        stored, byte_of = json.loads(vocabulary), byte_characters()
        special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): rank for token, rank in stored["model"]["vocab"].items() if token not in special}
        self._fast = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self._vocabulary = vocabulary
        self.token_bytes = [b""] * (max([*ranks.values(), *special.values()]) + 1)
        for token, rank in [*ranks.items(), *((t.encode(), rank) for t, rank in special.items())]:
            self.token_bytes[rank] = token

    def encode(self, text: str, special: bool = False) -> np.ndarray:
        """The ids of ``text``; with ``special`` the vocabulary's special tokens count where the text holds them."""
        try:
            return self._fast.encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=())
        except ValueError:
            other = Tokenizer.from_str(self._vocabulary)
            other.encode_special_tokens = not special
            return np.array(other.encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=2)
def byte_bpe(vocabulary: str) -> ByteBpe:
    """The encoder of a vocabulary, made once in each process."""
    return ByteBpe(vocabulary)
