"""Aligning the tokens of two tokenizers over the same texts.

Both token sequences tile a text's bytes. For each token start, ``merge_asof`` finds the
other side's covering token, keyed by document; the two directions together are all
overlapping pairs. Where tokens of both sides end together, the text is cut into groups,
and the two tokens that end there are linked. How often an id pair is linked in the whole
corpus tells which ids stand for each other.

The texts are encoded with a space before them, since one of the tokenizers adds it.
Defined results: null and empty texts have no tokens, and neither has a text that the
tokens of one side don't spell byte by byte (one with U+2581, for instance).
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalmix.llm.encoders import TextEncoder, little_endian, rank_path, read_ranks, text_encoder
from loyalmix.storage import checkpoint_root

PIECE_FILE = "piece_bpe_32k.model"
#: Characters aligned at a time; a longer text is aligned alone.
BLOCK_CHARS = 1_000_000
#: Id pairs sent to every task, some 100 MB; more are matched by a shuffle.
BROADCAST_PAIRS = 2_000_000

ALIGNED = (
    "n_a long, n_b long, n_groups long, n_links long, groups string, links array<struct<a int, b int, n int>>"
)
LINK = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int32())])


def piece_path(folder: str | None = None) -> str:
    """The piece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_FILE)


class Side:
    """One tokenizer: how it encodes, and what its ids stand for."""

    def __init__(self, encode, tokens: list[bytes]):
        self.encode, self.tokens = encode, tokens
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        # The ways an id is written in the text form of groups, by the sign after it.
        self.written = {sign: np.array([f"{i}{sign}" for i in range(len(tokens))], object) for sign in ",|;"}

    def spells(self, ids: np.ndarray, text: bytes) -> bool:
        return b"".join(map(self.tokens.__getitem__, ids.tolist())) == text


@lru_cache(maxsize=2)
def byte_side(path: str) -> Side:
    """A byte-level BPE by its rank file."""
    encode, ranks = text_encoder(path), read_ranks(path)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return Side(lambda texts: [np.frombuffer(encode(" " + t), "<u4") for t in texts], tokens)


@lru_cache(maxsize=2)
def piece_side(path: str) -> Side:
    """A piece model with byte fallback, which adds the space before a text itself."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [
        bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
        for i in range(model.get_piece_size())
    ]
    # No piece holds a space after something else, so words are encoded alone and remembered.
    encode = TextEncoder(lambda spaced: little_endian(model.encode(spaced[1:])))
    return Side(lambda texts: [np.frombuffer(encode(" " + t), "<u4") for t in texts], pieces)


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """All pairs of tokens that share bytes, from tables of ``document``, ``start``, ``end``
    and ``id`` in order, whose offsets rise over all documents."""
    found = []
    for left, right, names in ((a, b, ("_a", "_b")), (b, a, ("_b", "_a"))):
        covering = right.assign(covers=right["start"])
        pairs = pd.merge_asof(left, covering, on="start", by="document", suffixes=names)
        # Two tokens that start together are found from both sides; one finding is enough.
        found.append(pairs if left is a else pairs[pairs["start"] != pairs["covers"]])
    return pd.concat([f[["document", "id_a", "end_a", "id_b", "end_b"]] for f in found], ignore_index=True)


def tokens_of(ids: list[np.ndarray], side: Side) -> pd.DataFrame:
    """Documents' tokens with their byte ranges, counted on from document to document."""
    every = np.concatenate(ids).astype(np.int64)
    end = np.cumsum(side.lengths[every])
    document = np.repeat(np.arange(len(ids)), [len(i) for i in ids])
    return pd.DataFrame({"document": document, "start": end - side.lengths[every], "end": end, "id": every})


def align_block(texts: list[str | None], first: Side, second: Side) -> list[pa.Array]:
    """The columns of ``ALIGNED`` for some texts."""
    ids = [side.encode([t or "" for t in texts]) for side in (first, second)]
    none = np.array([], np.uint32)
    for i, text in enumerate(texts):
        # The first side has a token for every byte, so it spells any text.
        if not text or not second.spells(ids[1][i], (" " + text).encode()):
            ids[0][i] = ids[1][i] = none
    a, b = tokens_of(ids[0], first), tokens_of(ids[1], second)
    pairs = overlaps(a, b)
    links = pairs[pairs["end_a"] == pairs["end_b"]]
    cuts = np.sort(links["end_a"].to_numpy())
    n_a, n_b = (np.array([len(i) for i in found]) for found in ids)
    n_links = np.bincount(links["document"], minlength=len(texts))

    # A token's group is the number of cuts before its end; each group lists a's ids, then b's.
    group_a, group_b = (np.searchsorted(cuts, side["end"].to_numpy()) for side in (a, b))
    parts = np.empty(len(a) + len(b), object)
    for tokens, side, group, others, where, last in (
        (a, first, group_a, group_b, "left", "|"), (b, second, group_b, group_a, "right", ";")
    ):
        at = np.arange(len(tokens)) + np.searchsorted(others, group, where)
        number, closes = tokens["id"].to_numpy(), cuts[group] == tokens["end"].to_numpy() if len(cuts) else []
        parts[at] = np.where(closes, side.written[last][number], side.written[","][number])
    stops = np.cumsum(n_a + n_b).tolist()
    groups = ["".join(parts[lo:hi].tolist())[:-1] for lo, hi in zip([0, *stops], stops)]

    sizes = len(first.tokens), len(second.tokens)
    keys = (links["document"].to_numpy() * sizes[0] + links["id_a"].to_numpy()) * sizes[1] + links["id_b"].to_numpy()
    keys, times = np.unique(keys, return_counts=True)
    document, id_a, id_b = keys // (sizes[0] * sizes[1]), keys // sizes[1] % sizes[0], keys % sizes[1]
    offsets = np.searchsorted(document, np.arange(len(texts) + 1))
    linked = pa.StructArray.from_arrays([pa.array(v.astype(np.int32)) for v in (id_a, id_b, times)], fields=list(LINK))
    counts = [pa.array(n.astype(np.int64)) for n in (n_a, n_b, n_links, n_links)]
    return [*counts, pa.array(groups, pa.string()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), linked)]


def align(
    documents: DataFrame, text: str = "text", ranks: str | None = None, pieces: str | None = None
) -> DataFrame:
    """Add to ``documents``, in place of ``text``, what aligning its tokens finds.

    ``n_a`` and ``n_b`` count the tokens; ``groups`` lists them as ``a1,a2|b1;a3|b2,b3``;
    ``links`` has each pair of ids that end together and how often they do. Columns of
    ``documents`` with these names are replaced.
    """
    ranks, pieces = ranks or rank_path(), pieces or piece_path()
    results = ["n_a", "n_b", "n_groups", "n_links", "groups", "links"]
    kept = [c for c in documents.columns if c not in (text, *results)]

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = byte_side(ranks), piece_side(pieces)
        for batch in batches:
            texts = batch[text].to_pylist()
            stops = np.cumsum([len(t or "") for t in texts]) // BLOCK_CHARS
            edges = [0, *(np.flatnonzero(np.diff(stops)) + 1).tolist(), len(texts)]
            for lo, hi in zip(edges, edges[1:]):
                if lo < hi:
                    rest = [batch[c].slice(lo, hi - lo) for c in kept]
                    yield pa.RecordBatch.from_arrays([*rest, *align_block(texts[lo:hi], *sides)], names)

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select(*kept).schema]
    names = [*kept, *results]
    return documents.select(*kept, text).mapInArrow(blocks, ", ".join([*fields, ALIGNED]))


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Add, in place of ``links``, how common each document's links are in the corpus.

    A link's count is how many links hold its two ids. ``n_best`` counts the links that no
    other id is linked with b's id more often than; ``count_sum`` adds up the counts.
    """
    checkpoint_root(aligned.sparkSession)
    rows = aligned.withColumn("row__", F.monotonically_increasing_id()).checkpoint()
    links = rows.select("row__", F.inline("links"))
    counts = links.groupBy("a", "b").agg(F.sum("n").alias("count"))
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    pairs = counts.join(highest, "b").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best")).checkpoint()
    if pairs.count() <= BROADCAST_PAIRS:
        pairs = F.broadcast(pairs)
    found = links.join(pairs, ["a", "b"]).groupBy("row__").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum")
    )
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    kept = [c for c in aligned.columns if c not in ("links", "n_best", "count_sum")]
    return rows.join(found, "row__", "left").select(*kept, zero("n_best"), zero("count_sum"))
