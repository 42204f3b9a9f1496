"""Byte-level BPE encoding and decoding with a bitmap queue of merge ranks.

Pre-tokens that haven't been met before are merged together, as one linked list of parts.
The pairs that can merge wait in buckets by rank; a bucket holds positions in the list. A
two-level bitmap marks the buckets in use, so two find-first-set steps give the next rank.
Entries whose pair has changed meanwhile are skipped. n bytes take about n steps, whether
they are many words or one very long pre-token, where scanning for the lowest rank after
each merge takes n squared.

Defined results: a null text encodes as an empty one, to no ids.
"""

from __future__ import annotations

from functools import lru_cache
from heapq import heappop, heappush
from itertools import islice

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from loyalmix.llm.encoders import SPLIT_PATTERN, TextEncoder, little_endian, rank_path, read_ranks, stands_alone

#: Ranks per word of the lower bitmap.
WORD_BITS = 8
LOW_BITS = (1 << WORD_BITS) - 1
#: Pre-tokens a Python worker remembers, since merging costs more than splitting.
CACHED_PIECES = 1_000_000
#: Pre-tokens merged at a time: as many as the processor's cache holds.
MERGED_PIECES = 1000
#: Texts whose words are learnt together.
TEXTS_AHEAD = 500
#: Parts pre-tokens that are merged together. No token of two bytes or more holds it, as UTF-8 never uses it.
BARRIER = b"\xff"


class Merger:
    """Merges pre-tokens by the ranks of one vocabulary.

    Each rank has a bucket of positions, a heap, so that the leftmost comes first. ``words``
    has a bit for each bucket in use, and ``top`` in ``__call__`` one for each such word.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        self.double = np.full(1 << 16, -1)
        for token, rank in ranks.items():
            if len(token) == 2:
                self.double[token[0] << 8 | token[1]] = rank
        size = max(ranks.values()) + 1
        self.buckets: list[list[int]] = [[] for _ in range(size)]
        self.words = [0] * ((size >> WORD_BITS) + 1)

    def __call__(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each pre-token, in four bytes each: the lowest rank merges first, the
        leftmost of equals. A pre-token that is a token stays whole."""
        data = BARRIER.join([BARRIER, *pieces, BARRIER])
        codes = np.frombuffer(data, np.uint8).astype(np.int64)
        n = len(data)
        tokens = self.single[codes].tolist()
        pair = np.append(self.double[codes[:-1] << 8 | codes[1:]], -1)
        order = np.argsort(pair, kind="stable")[np.count_nonzero(pair < 0) :]
        pair = pair.tolist()
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        rank_of, buckets, words, top = self.ranks.get, self.buckets, self.words, 0
        # Buckets start as slices of the positions in order of rank.
        sorted_ranks, positions = np.array(pair)[order], order.tolist()
        starts = np.flatnonzero(np.diff(sorted_ranks, prepend=-1)).tolist()
        for rank, lo, hi in zip(sorted_ranks[starts].tolist(), starts, [*starts[1:], len(positions)]):
            buckets[rank] = positions[lo:hi]
            word = rank >> WORD_BITS
            words[word] |= 1 << (rank & LOW_BITS)
            top |= 1 << word
        waiting: list[tuple[int, int]] = []
        while waiting or top:
            for new, i in waiting:
                bucket = buckets[new]
                if bucket:
                    heappush(bucket, i)
                else:
                    bucket.append(i)
                    word = new >> WORD_BITS
                    words[word] |= 1 << (new & LOW_BITS)
                    top |= 1 << word
            word = (top & -top).bit_length() - 1
            bits = words[word]
            rank = word << WORD_BITS | (bits & -bits).bit_length() - 1
            bucket = buckets[rank]
            waiting = []  # pairs made by merges of this rank
            lower = False  # whether one of them must merge before the rest of the bucket
            while bucket and not lower:
                i = heappop(bucket)
                if pair[i] != rank:
                    continue
                gone = after[i]
                end = after[i] = after[gone]
                before[end] = i
                tokens[i], tokens[gone], pair[gone] = rank, -1, -1
                new = pair[i] = rank_of(data[i : after[end]], -1)
                if new >= 0:
                    waiting.append((new, i))
                    lower = new < rank
                left = before[i]
                new = pair[left] = rank_of(data[left:end], -1)
                if new >= 0:
                    waiting.append((new, left))
                    lower = lower or new < rank
            if not bucket:
                words[word] = bits = bits & bits - 1
                if not bits:
                    top &= top - 1
        # What is left between two barriers is one pre-token's ids.
        ids = np.array(tokens)
        barrier = np.flatnonzero(codes == BARRIER[0])
        stops = np.cumsum(ids >= 0)[barrier]
        left_over = ids[ids >= 0].astype("<u4").tobytes()
        whole = map(self.ranks.get, pieces)
        return [
            left_over[4 * lo : 4 * hi - 4] if rank is None else little_endian([rank])
            for rank, lo, hi in zip(whole, stops[1:].tolist(), stops[2:].tolist())
        ]


def merge_ranks(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one pre-token."""
    return np.frombuffer(Merger(ranks)([piece])[0], "<u4").tolist()


class BytePairEncoder:
    """Encodes and decodes whole texts by the ranks of one file."""

    def __init__(self, path: str):
        ranks = read_ranks(path)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._merge = Merger(ranks)
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._pieces: dict[str, bytes] = {}
        self.encode = TextEncoder(self._encode)

    def learn(self, words: set[str]) -> None:
        """Encode the new ones of some words together, which is faster than one by one."""
        if len(self._pieces) > CACHED_PIECES:
            # The older half goes; frequent pre-tokens among it come back with their next text.
            for piece in list(islice(self._pieces, len(self._pieces) // 2)):
                del self._pieces[piece]
        split = {word: self._split(" " + word) for word in words.difference(self.encode.words) if stands_alone(word)}
        self._remember(list(set().union(*split.values()).difference(self._pieces)))
        for word, pieces in split.items():
            self.encode.words.remember(word, self._ids(pieces))

    def _remember(self, pieces: list[str]) -> None:
        for i in range(0, len(pieces), MERGED_PIECES):
            some = pieces[i : i + MERGED_PIECES]
            self._pieces.update(zip(some, self._merge([p.encode() for p in some])))

    def _ids(self, pieces: list[str]) -> bytes:
        try:
            return b"".join(map(self._pieces.__getitem__, pieces))
        except KeyError:
            self._remember(list(set(pieces).difference(self._pieces)))
            return b"".join(map(self._pieces.__getitem__, pieces))

    def _encode(self, text: str) -> bytes:
        return self._ids(self._split(text))

    def encode_all(self, texts: pd.Series) -> pd.Series:
        """Ids of each text; new words are learnt a few texts ahead, while they are remembered."""
        found = []
        for i in range(0, len(texts), TEXTS_AHEAD):
            some = [text or "" for text in texts.iloc[i : i + TEXTS_AHEAD]]
            split = [text.split(" ") for text in some]
            self.learn(set().union(*split))
            found += map(self.encode.join, some, split)
        return pd.Series(found, texts.index, object)

    def decode(self, ids: bytes | None) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


@lru_cache(maxsize=2)
def encoder(path: str) -> BytePairEncoder:
    return BytePairEncoder(path)


def encode(text: Column, path: str | None = None) -> Column:
    """Token ids of ``text`` as little-endian unsigned 32-bit integers (binary)."""
    path = path or rank_path()

    @F.pandas_udf("binary")
    def token_ids(texts: pd.Series) -> pd.Series:
        return encoder(path).encode_all(texts)

    return token_ids(text)


def decode(ids: Column, path: str | None = None) -> Column:
    """The bytes that token ids stand for (binary)."""
    path = path or rank_path()

    @F.pandas_udf("binary")
    def token_bytes(rows: pd.Series) -> pd.Series:
        return rows.map(encoder(path).decode)

    return token_bytes(ids)


def encode_and_decode(text: Column, path: str | None = None) -> Column:
    """``ids`` as ``encode`` gives them and ``decoded``, the bytes that they stand for, in one pass."""
    path = path or rank_path()

    @F.pandas_udf("ids binary, decoded binary")
    def both(texts: pd.Series) -> pd.DataFrame:
        coder = encoder(path)
        ids = coder.encode_all(texts)
        return pd.DataFrame({"ids": ids, "decoded": ids.map(coder.decode)})

    return both(text)
