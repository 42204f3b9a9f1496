"""Packing documents into fixed-length sequences by a histogram of their lengths.

Documents are tokenized, ended with an end token and cut into pieces no longer than a
sequence. Only the counts of each piece length are needed to plan: lengths are placed
longest first, each into the least filled packs that have room, updating how often each
pattern of lengths occurs. A piece then finds its place by its rank among the pieces of
its length. The plan is as small for a billion documents as for a thousand.

Defined results: a null text counts as empty and is a piece of just the end token.
"""

from __future__ import annotations

import zlib
from heapq import heappop, heappush
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loyalmix.llm.encoders import little_endian, rank_path, text_encoder
from loyalmix.storage import checkpoint_root

SEQUENCE_TOKENS = 2048
END_TOKEN = 1

PIECES = "array<struct<start long, length long, ids_crc32 long, doc_tokens long>>"


def token_pieces(
    text: Column, path: str | None = None, size: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN
) -> Column:
    """The pieces of a text's ids with the end token: start, length, checksum and the text's count."""
    path, end = path or rank_path(), little_endian([end_token])

    def pieces(texts: pd.Series) -> pd.Series:
        encode = text_encoder(path)

        def of(text: str | None) -> list[tuple[int, int, int, int]]:
            ids = encode(text) + end
            n = len(ids) // 4
            return [(i, min(size, n - i), zlib.crc32(ids[4 * i : 4 * (i + size)]), n) for i in range(0, n, size)]

        return texts.map(of)

    return F.pandas_udf(pieces, PIECES)(text)


def plan(histogram: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, tuple[int, ...]]]:
    """Packing patterns: how many sequences hold which lengths.

    Shortest pack first: each length, from the longest, goes to the packs with the most
    room, or to new ones if it fits in none. Each step splits at most one group of equal
    packs, so there are at most two patterns per length.
    """
    order = count()
    packs: list[tuple[int, int, int, tuple[int, ...]]] = []  # -room, order, number of packs, lengths
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if packs and -packs[0][0] >= length:
                room, _, number, lengths = heappop(packs)
                if number > left:
                    heappush(packs, (room, next(order), number - left, lengths))
            else:
                room, number, lengths = -size, left, ()
            used = min(number, left)
            heappush(packs, (room + length, next(order), used, (*lengths, length)))
            left -= used
    return [(number, lengths) for _, _, number, lengths in sorted(packs)]


class Places:
    """Where the piece of a length and rank goes, looked up in the plan."""

    def __init__(self, patterns: list[tuple[int, tuple[int, ...]]]):
        found: dict[int, list[tuple[int, int, int]]] = {}
        taken: dict[int, int] = {}
        sequence = 0
        for number, lengths in patterns:
            offset = 0
            for length in lengths:
                first = taken.get(length, 0)
                found.setdefault(length, []).append((first, sequence, offset))
                taken[length] = first + number
                offset += length
            sequence += number
        self.by_length = {length: np.array(rows, np.int64) for length, rows in found.items()}

    def __call__(self, lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        length, rank = lengths.to_numpy(), ranks.to_numpy()
        out = np.empty((len(length), 2), np.int64)
        for value in np.unique(length):
            rows = np.flatnonzero(length == value)
            places = self.by_length[int(value)]
            at = places[np.searchsorted(places[:, 0], rank[rows], "right") - 1]
            out[rows, 0] = at[:, 1] + rank[rows] - at[:, 0]
            out[rows, 1] = at[:, 2]
        return pd.DataFrame(out, columns=["sequence_id", "offset"])


def pack(pieces: DataFrame, length: str = "length", size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each piece.

    The pieces are checkpointed, so that ranks hold even if a task runs again. The driver
    gets one count per length, at most ``size`` of them.
    """
    checkpoint_root(pieces.sparkSession)
    pieces = pieces.withColumn("chunk__", F.spark_partition_id()).checkpoint()
    counts = pieces.groupBy("chunk__", length).agg(F.count(F.lit(1)).alias("n__"))
    histogram = {r[0]: r[1] for r in counts.groupBy(length).agg(F.sum("n__")).collect()}
    place = Places(plan(histogram, size))

    def places(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        return place(lengths, ranks)

    # A length may be that of most pieces, so ranks are counted within chunks.
    before = Window.partitionBy(length).orderBy("chunk__").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("chunk__", length, F.coalesce(F.sum("n__").over(before), F.lit(0)).alias("first__"))
    within = Window.partitionBy("chunk__", length).orderBy("row__")
    ranked = (
        pieces.withColumn("row__", F.monotonically_increasing_id())
        .withColumn("rank__", F.row_number().over(within) - 1)
        .join(first, ["chunk__", length])
        .withColumn("place__", F.pandas_udf(places, "sequence_id long, offset long")(length, F.col("first__") + F.col("rank__")))
    )
    return ranked.select(*[c for c in pieces.columns if c != "chunk__"], "place__.*")
