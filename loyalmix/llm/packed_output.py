"""Training-ready output: token ids packed into rows of one length, with segment bounds.

Every task packs its own documents, so nothing is shuffled. Documents longer than a row
are split without loss; pieces go longest first to the row where they fit best, found by
a segment tree over free capacities. A row of the result is a row of the id matrix, with
the cumulative lengths of its segments and position ids that restart at each segment.

Defined results: a null text counts as empty and is a segment of just the end token; a
null document id stays null in the row's list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalmix.llm.encoders import rank_path, text_encoder

ROW_TOKENS = 2048
END_TOKEN = 1
PAD_TOKEN = 0
#: Tokens that a task gathers before it packs them; bounds its memory at about 50 MB.
BLOCK_TOKENS = 8_000_000
#: Rows handed to Spark at once.
BATCH_ROWS = 512

SCHEMA = (
    "row_id long, n_tokens int, input_ids binary, position_ids binary, cumulative_lengths array<int>,"
    " doc_ids array<long>, doc_starts array<long>"
)


class FreeRows:
    """Open rows by free capacity, in a segment tree that finds the tightest fit."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(size + 1)]

    def _add(self, capacity: int, change: int) -> None:
        at = capacity + self.leaves
        while at:
            self.counts[at] += change
            at >>= 1

    def put(self, row: int, capacity: int) -> None:
        self.rows[capacity].append(row)
        self._add(capacity, 1)

    def take(self, needed: int) -> tuple[int, int] | None:
        """The row with the least capacity of at least ``needed``, and that capacity."""
        at, counts = needed + self.leaves, self.counts
        if not counts[at]:
            while at & 1 or not counts[at + 1]:  # no open row to the right under this parent
                at >>= 1
                if at <= 1:
                    return None
            at += 1
            while at < self.leaves:
                at = 2 * at if counts[2 * at] else 2 * at + 1
        capacity = at - self.leaves
        self._add(capacity, -1)
        return self.rows[capacity].pop(), capacity


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Rows as lists of item numbers: longest first, each to the fullest row with room."""
    rows: list[list[int]] = []
    free = FreeRows(size)
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        found = free.take(lengths[item])
        if found is None:
            row, capacity = len(rows), size
            rows.append([])
        else:
            row, capacity = found
        rows[row].append(item)
        if capacity > lengths[item]:
            free.put(row, capacity - lengths[item])
    return rows


def packed_rows(
    documents: DataFrame, key: str = "doc_id", text: str = "text", path: str | None = None, size: int = ROW_TOKENS,
    end_token: int = END_TOKEN, pad_token: int = PAD_TOKEN, dtype: str = "<u2", block: int = BLOCK_TOKENS,
) -> DataFrame:
    """One row per packed sequence; ``input_ids`` and ``position_ids`` are ``size`` numbers of ``dtype``.

    Read them with ``numpy.frombuffer``. ``doc_starts`` tells how many of its document's
    tokens precede each segment.
    """
    path = path or rank_path()

    def write(pieces: list[tuple[int | None, int, np.ndarray]], first: int) -> Iterator[pd.DataFrame]:
        rows = best_fit([len(ids) for _, _, ids in pieces], size)
        count = np.arange(size, dtype=dtype)
        for at in range(0, len(rows), BATCH_ROWS):
            out = []
            for number, row in enumerate(rows[at : at + BATCH_ROWS], first + at):
                held = [pieces[i] for i in row]
                lengths = [len(ids) for _, _, ids in held]
                rest = size - sum(lengths)
                ids = np.concatenate([ids for _, _, ids in held] + [np.full(rest, pad_token, dtype)])
                positions = np.concatenate([count[:n] for n in [*lengths, rest]])
                out.append((
                    number, size - rest, ids.tobytes(), positions.tobytes(), np.cumsum([0, *lengths]).tolist(),
                    [key for key, _, _ in held], [start for _, start, _ in held],
                ))
            yield pd.DataFrame(out, columns=[field.split()[0] for field in SCHEMA.split(", ")])

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = text_encoder(path), np.array([end_token], dtype)
        number = TaskContext.get().partitionId() << 33
        pieces: list[tuple[int | None, int, np.ndarray]] = []
        held = 0
        for batch in batches:
            for doc, text in zip(batch["key"].tolist(), batch["text"]):
                ids = np.append(np.frombuffer(encode(text), "<u4").astype(dtype), end)
                doc = None if pd.isna(doc) else int(doc)
                pieces += [(doc, i, ids[i : i + size]) for i in range(0, len(ids), size)]
                held += len(ids)
                if held >= block:
                    yield from write(pieces, number)
                    number += len(pieces)
                    pieces, held = [], 0
        yield from write(pieces, number)

    return documents.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(pack, SCHEMA)
