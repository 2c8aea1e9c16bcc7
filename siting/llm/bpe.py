"""Byte-pair encoding with a public rank file, shipped to tasks with the job."""

from __future__ import annotations

import base64
import os
import re
from itertools import chain

import numpy as np

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACE_RUN = re.compile(r" (?:\s|\Z)")
_CACHED_WORDS = 300_000
_encodings: dict[int, object] = {}


class BpeFile:
    """The ranks of a tokenizer; under a megabyte, so tasks receive them with their function."""

    def __init__(self, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        with open(path, "rb") as f:
            self.content = f.read()

    def encoding(self):
        """The tiktoken encoding, built once in each Python worker."""
        import tiktoken

        key = hash(self.content)
        if key not in _encodings:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, self.content.splitlines())}
            _encodings[key] = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        return _encodings[key]


class WordCache(dict):
    """Ids of a space and the word after it, as little-endian 32-bit bytes.

    The pattern never joins a word to what stands before its space, so a text
    whose spaces all precede a visible character can be encoded word by word.
    """

    def __init__(self, encoding):
        super().__init__()
        self.encode = encoding.encode_ordinary

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.encode(" " + word), "<u4").tobytes()
        if len(word) <= 40:
            if len(self) >= _CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        """All ids of `text`, equal to encoding it in one piece."""
        if _SPACE_RUN.search(text):
            return np.array(self.encode(text), "<u4").tobytes()
        first, *words = text.split(" ")
        return b"".join(chain((np.array(self.encode(first), "<u4").tobytes(),), map(self.__getitem__, words)))
