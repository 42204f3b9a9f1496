"""Quality rules on repetition: how much of a text lies inside repeated n-grams and lines.

Words are hashed, and rolling sums of those hashes stand for the n-grams of each length,
so repeated n-grams are found with array operations. A text fails when too large a share
of its characters lies in n-grams or lines that it has had before, or in one short n-gram
alone. The shares are returned beside the verdict.

Defined results: a null text counts as empty; an empty text has no words and is rejected.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Highest share of characters inside n-grams that the text has had before, by n. The
#: shares are those published with the MassiveText corpus.
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Highest share of characters that one n-gram may take with all its occurrences, by n,
#: as published there. Twice is no pattern in a short text, so three occurrences are needed.
COMMON_LIMITS = {2: 0.20, 3: 0.18, 4: 0.16}
COMMON_TIMES = 3
#: Highest share of characters in lines equal to an earlier one.
LINE_LIMIT = 0.20
FEWEST_WORDS = 10
#: Words of the windows that the base rule counts, and the share of words it allows in repeated ones, in percent.
BASE_WINDOW = 5
BASE_PERCENT = 20

SYMBOLS = [c.encode() for c in "#*$%&|<>"]
SPACES = [bytes([c]) for c in b" \t\n\v\f\r"]
MIX = np.uint64(0x9E3779B97F4A7C15)


class Repetition(NamedTuple):
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    base_failed: bool
    kept: bool
    line_share: float
    common_shares: list[float]
    ngram_shares: list[float]


def rolled(hashes: np.ndarray, n: int) -> np.ndarray:
    """One hash for each window of n words."""
    count = max(0, len(hashes) - n + 1)
    rolling = np.zeros(count, np.uint64)
    for i in range(n):
        rolling = rolling * MIX + hashes[i : i + count]
    return rolling


def commonest(hashes: np.ndarray, lengths: np.ndarray, n: int) -> int:
    """Characters in all windows of the n-gram that takes the most, of those found often enough."""
    _, which, times = np.unique(rolled(hashes, n), return_inverse=True, return_counts=True)
    if not len(times) or times.max() < COMMON_TIMES:
        return 0
    ends = np.concatenate([[0], np.cumsum(lengths)])
    taken = np.bincount(which, ends[n:] - ends[:-n])
    return int(taken[times >= COMMON_TIMES].max())


def covered(hashes: np.ndarray, n: int, first: bool = True) -> np.ndarray | None:
    """Which words lie in n-word windows found twice or more; None if there are none.

    Without ``first``, a window's first occurrence doesn't count.
    """
    rolling = rolled(hashes, n)
    ordered = np.sort(rolling)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(repeated):
        return None
    if first:
        starts = np.flatnonzero(np.isin(rolling, repeated))
    else:
        later = np.ones(len(rolling), bool)
        later[np.unique(rolling, return_index=True)[1]] = False
        starts = np.flatnonzero(later)
    change = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + n, -1)
    return np.cumsum(change[:-1]) > 0


def measure(text: str | None) -> Repetition:
    """All counts and shares of one text, and whether the rules keep it.

    The shares are of the characters in words: in lines had before, in the n-gram of each
    length of ``COMMON_LIMITS`` that takes the most (its overlaps count twice), and in
    n-grams of each length of ``NGRAM_LIMITS`` that the text has had before.
    """
    raw = (text or "").encode()
    words = raw.split()  # bytes split at exactly the ASCII white space
    chars = len(text or "") - sum(map(raw.count, SPACES))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    seen: set[bytes] = set()
    line_chars = 0
    if len(set(lines)) < len(lines):
        for line in lines:
            if line in seen:
                line_chars += len(b"".join(line.split()).decode())
            seen.add(line)
        duplicates = len(lines) - len(seen)
    else:
        duplicates = 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    base = covered(hashes, BASE_WINDOW)
    repeat_words = 0 if base is None else int(base.sum())
    failed = len(words) < FEWEST_WORDS or 100 * repeat_words > BASE_PERCENT * len(words)
    lengths = np.fromiter(map(len, words) if raw.isascii() else (len(w.decode()) for w in words), np.int64, len(words))
    repeated = dict.fromkeys(NGRAM_LIMITS, 0)
    for n in NGRAM_LIMITS if base is not None else ():
        inside = covered(hashes, n, first=False)
        if inside is None:
            break  # no longer n-gram repeats either
        repeated[n] = int(lengths[inside].sum())
    common = {n: commonest(hashes, lengths, n) for n in COMMON_LIMITS}
    kept = not failed and line_chars <= LINE_LIMIT * chars and all(
        found[n] <= limit * chars for found, limits in ((common, COMMON_LIMITS), (repeated, NGRAM_LIMITS)) for n, limit in limits.items()
    )
    share = lambda part: part / max(1, chars)
    return Repetition(
        len(words), chars, sum(map(raw.count, SYMBOLS)), duplicates, repeat_words, failed, kept,
        share(line_chars), [*map(share, common.values())], [*map(share, repeated.values())],
    )


SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,"
    " kept boolean, line_share double, common_shares array<double>, ngram_shares array<double>"
)


def _measured(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure(t) for t in texts], columns=Repetition._fields)


def repetition(text: Column) -> Column:
    """The fields of ``Repetition`` for each text, as a struct."""
    return F.pandas_udf(_measured, SCHEMA)(text)
