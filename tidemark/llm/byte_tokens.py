"""Byte-level BPE ids, with each distinct word encoded once per worker."""

from __future__ import annotations

import base64
import os
import re
import sys
from array import array
from functools import lru_cache

#: How the vocabulary splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    held = array("I", ids)
    if sys.byteorder == "big":
        held.byteswap()
    return held.tobytes()


class _Words(dict):
    """Packed ids of words. It is emptied when it is full, so a worker's memory is bounded."""

    def __init__(self, encode, before: str, most: int):
        super().__init__()
        self.encode, self.before, self.most = encode, before, most

    def __missing__(self, word: str) -> bytes:
        ids = packed(self.encode(self.before + word))
        if len(word) <= 64:
            if len(self) >= self.most:
                self.clear()
            self[word] = ids
        return ids


class ByteTokens:
    """Encodes texts to unsigned 32-bit ids, little-endian.

    ``folder`` holds the vocabulary's rank file; by default the environment
    variable TOKENIZER_DIR names it. Strings that name special tokens are
    ordinary text."""

    def __init__(self, folder: str | None = None, most_words: int = 1_000_000):
        import tiktoken

        path = os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS)
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
        self.encode = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.first, self.later = _Words(self.encode, "", most_words // 10), _Words(self.encode, " ", most_words)
        self.run_of_space = re.compile(r"\s\s").search

    def ids(self, text: str | None) -> bytes:
        """No token spans a space that follows a word, so words between single
        spaces are encoded on their own, each once; other texts are encoded whole."""
        if not text:
            return b""
        if self.run_of_space(text):
            return packed(self.encode(text))
        head, *rest = text.split(" ")
        return self.first[head] + b"".join(map(self.later.__getitem__, rest))


@lru_cache(maxsize=1)
def byte_tokens(folder: str | None = None) -> ByteTokens:
    """The encoder of this Python process, which tasks one after another share."""
    return ByteTokens(folder)
