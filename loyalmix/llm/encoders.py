"""Fast exact token ids for whole texts, shared by the jobs that count, pack or write tokens.

A byte-level BPE encodes each match of its split pattern alone, and no match runs across
a single space between two words. So a text's ids are those of its words, each with the
space before it, and frequent words come from a cache. Texts in which a space touches
other white space take the plain way.
"""

from __future__ import annotations

import base64
import os
import sys
from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import islice

import numpy as np

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Words a Python worker remembers; about 100 MB.
CACHED_WORDS = 400_000
#: Longer words are rare and would fill the cache.
LONGEST_CACHED = 64


def rank_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


@lru_cache(maxsize=2)
def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class _TouchingSpaces(Exception):
    """A space stands beside other white space, so words can't be encoded alone."""


def stands_alone(word: str) -> bool:
    """Whether a word between two spaces is encoded as if there were no other text."""
    return bool(word) and not word[0].isspace() and not word[-1].isspace()


class Words(dict):
    """Ids of " " + word by word."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if not stands_alone(word):
            raise _TouchingSpaces
        ids = self.encode(" " + word)
        self.remember(word, ids)
        return ids

    def remember(self, word: str, ids: bytes) -> None:
        if len(word) <= LONGEST_CACHED:
            if len(self) >= CACHED_WORDS:
                # The older half goes; frequent words among it come back soon.
                for old in list(islice(self, CACHED_WORDS // 2)):
                    del self[old]
            self[word] = ids


class TextEncoder:
    """Text to ids as little-endian unsigned 32-bit integers, by an exact but slower ``encode``."""

    def __init__(self, encode: Callable[[str], bytes]):
        self._encode, self.words = encode, Words(encode)

    def __call__(self, text: str | None) -> bytes:
        return self.join(text, text.split(" ")) if text else b""

    def join(self, text: str, words: list[str]) -> bytes:
        """Ids of a text that has been split at its spaces."""
        first = words[0]
        if not first[-1:].isspace():
            try:
                return b"".join([self._encode(first) if first else b"", *map(self.words.__getitem__, islice(words, 1, None))])
            except _TouchingSpaces:
                pass
        return self._encode(text) if text else b""


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """This process's encoder for a rank file, without special tokens."""
    import tiktoken

    library = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    return TextEncoder(lambda text: little_endian(library.encode_ordinary(text)))


def little_endian(ids: list[int]) -> bytes:
    return array("I", ids).tobytes() if sys.byteorder == "little" else np.array(ids, "<u4").tobytes()
