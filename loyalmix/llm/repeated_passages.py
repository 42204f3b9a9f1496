"""Removing passages that occur more than once, by windows of words that double in length.

A passage is repeated if its window of ``window`` words starts anywhere else. Comparing
all windows would shuffle a hash for every word of the corpus. Instead, windows of half
the length are compared first, and of those only the smallest hash within each full
window, which is the same wherever the passage occurs. Full windows are compared where
the half within them is repeated.

Defined results: a null text counts as empty and stays null; a text shorter than a window
is left alone; the rest of a text keeps its own white space.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

WINDOW_WORDS = 35
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
MIX = 0x9E3779B97F4A7C15
MOST = np.uint64(2**64 - 1)
#: Hashes of a task that are looked through for repeats at once.
BLOCK_HASHES = 1_000_000

KEY = ["key1__", "key2__"]
HASHES = "key1__ long, key2__ long, start int, hash long, repeated boolean"


def word_hashes(text: str | None) -> np.ndarray:
    words = (text or "").encode().split()  # bytes split at exactly the ASCII white space
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each window of ``length``, put together from windows that double in length."""
    total, done, part, size = None, 0, hashes, 1
    while True:
        if length & size:
            if total is None:
                total = part
            else:
                n = len(part) - done
                total = total[:n] * np.uint64(pow(MIX, size, 1 << 64)) + part[done:]
            done += size
        if 2 * size > length:
            return total
        part = part[: len(part) - size] * np.uint64(pow(MIX, size, 1 << 64)) + part[size:]
        size *= 2


def _sliding(choose: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``choose`` (minimum or maximum) over each ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values = choose(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return choose(values[: len(values) - rest], values[rest:]) if rest else values


def chosen(
    hashes: np.ndarray, length: int, window: int, known: tuple[int, np.ndarray] | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the ``length``-word windows that stand for full windows.

    ``known`` has a shorter length and the starts of its windows found repeated; full
    windows without one of those are passed over.
    """
    if len(hashes) < window:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    width = window - length + 1
    short = window_hashes(hashes, length)
    lowest = _sliding(np.minimum, short, width)
    if known:
        before, starts = known
        half = window_hashes(hashes, before)
        again = np.full(len(half), MOST)
        again[starts] = half[starts]
        reach = window - before + 1
        lowest = np.where(_sliding(np.minimum, again, reach) == _sliding(np.minimum, half, reach), lowest, 0)
    edge = np.zeros(width - 1, np.uint64)
    at = np.flatnonzero(short == _sliding(np.maximum, np.concatenate([edge, lowest, edge]), width))
    return at, short[at]


def _told(rows: list[tuple[int, int, np.ndarray, np.ndarray]]) -> pd.DataFrame:
    """One row per hash. Of a hash that occurs more than once here, one row goes to meet
    those of other tasks; the others are known to be repeated and get a hash of their document,
    so that a passage of very many documents doesn't gather in one task."""
    sizes = [len(at) for _, _, at, _ in rows]
    key1, key2 = (np.repeat(np.array([row[i] for row in rows], np.int64), sizes) for i in (0, 1))
    start = np.concatenate([at for _, _, at, _ in rows])
    hashes = np.concatenate([found for _, _, _, found in rows])
    _, first, which, count = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    repeated = count[which] > 1
    others = repeated.copy()
    others[first] = False
    own = (key1.view(np.uint64) ^ hashes[0]) * np.uint64(MIX)
    hashes = np.where(others, own, hashes)
    return pd.DataFrame({
        "key1__": key1, "key2__": key2, "start": start.astype(np.int32), "hash": hashes.view(np.int64), "repeated": repeated
    })


def _level(keyed: DataFrame, text: str, length: int, window: int, before: int | None) -> DataFrame:
    """For each document, the starts of its chosen windows of ``length`` that occur again.

    ``keyed`` has the starts found at length ``before`` in column ``starts__``.
    """

    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, held = [], 0
        for batch in batches:
            starts = batch["starts__"] if before else [None] * len(batch)
            for key1, key2, body, found in zip(batch["key1__"], batch["key2__"], batch[text], starts):
                at, values = chosen(word_hashes(body), length, window, (before, found) if before else None)
                if len(at):
                    rows.append((key1, key2, at, values))
                    held += len(at)
                if held >= BLOCK_HASHES:
                    yield _told(rows)
                    rows, held = [], 0
        if rows:
            yield _told(rows)

    same = F.count(F.lit(1)).over(Window.partitionBy("hash"))
    return (
        keyed.mapInPandas(hashes, HASHES)
        .withColumn("n", same)
        .where(F.col("repeated") | (F.col("n") > 1))
        .groupBy(*KEY)
        .agg(F.collect_list("start").alias("starts__"))
    )


def repeated_starts(keyed: DataFrame, text: str, window: int = WINDOW_WORDS, shortest: int | None = None) -> DataFrame:
    """For each document with any, the starts (word numbers) of its repeated windows.

    Lengths double from ``shortest``, by default half the window, up to the window.
    """
    length = min(shortest or (window + 1) // 2, window)
    found = _level(keyed, text, length, window, None)
    while length < window:
        before, length = length, min(2 * length, window)
        found = _level(keyed.join(found, KEY), text, length, window, before)
    return found


def without(text: str | None, starts: np.ndarray | None, window: int) -> tuple[str | None, int, int]:
    """The text without the words of the windows at ``starts``; its words, and those removed."""
    raw = (text or "").encode()
    if starts is None or not len(starts):
        return text, len(raw.split()), 0
    words = np.array([m.start() for m in WORD.finditer(raw)] + [len(raw)])
    change = np.zeros(len(words) + window, np.int64)
    starts = np.unique(starts)
    change[starts] += 1
    change[starts + window] -= 1
    kept = np.concatenate([[0], np.cumsum(change[: len(words) - 1]) == 0, [0]]).astype(np.int8)
    turns = np.flatnonzero(np.diff(kept))  # where runs of kept words begin and end, in turn
    parts = [raw[words[a] if a else 0 : words[b]] for a, b in zip(turns[::2], turns[1::2])]
    rest = b"".join(parts) if kept[-2] else b"".join(parts).rstrip()
    return rest.decode(), len(words) - 1, len(words) - 1 - int(kept.sum())


def remove_repeated(
    documents: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW_WORDS, shortest: int | None = None,
    counts: bool = True,
) -> DataFrame:
    """The documents with what is left of ``text``, and their ``n_words`` and ``n_removed``.

    These two replace columns of the same name. Without ``counts`` all columns stay as they are, but for the text.

    The texts are shuffled once, by a hash of key and text, and that shuffle is used again
    for every length.
    """
    keyed = documents.withColumns({"key1__": F.xxhash64(key), "key2__": F.xxhash64(text, key)})
    starts = repeated_starts(keyed, text, window, shortest)

    def cut(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [without(t, s, window) for t, s in zip(texts, starts)], columns=["text", "n_words", "n_removed"]
        )

    names = ("n_words", "n_removed") if counts else ()
    return (
        keyed.join(starts, KEY, "left")
        .withColumn("cut__", F.pandas_udf(cut, "text string, n_words long, n_removed long")(text, "starts__"))
        .select(
            *[F.col("cut__.text").alias(c) if c == text else F.col(c) for c in documents.columns if c not in names],
            *[f"cut__.{name}" for name in names],
        )
    )
