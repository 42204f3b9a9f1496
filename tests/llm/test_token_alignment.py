"""Token alignment against the tokenizers' own output and a plain search for common ends."""

from __future__ import annotations

import os
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from loyalmix.llm import token_alignment as alignment
from tests.llm.rows import corpus

FOLDER = os.environ["TOKENIZER_DIR"]


def _plain_tokens(text):
    """Ids and byte lengths of both sides' tokens, from the libraries' vocabularies."""
    t = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    t.encode_special_tokens = True
    # The visible characters that stand for bytes in the vocabulary.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    a = t.encode(" " + text, add_special_tokens=False)
    side_a = [(i, bytes(byte_of[c] for c in token)) for i, token in zip(a.ids, a.tokens)]
    sp = SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    side_b = [
        (i, bytes([int(p[3:-1], 16)]) if sp.is_byte(i) else p.replace("▁", " ").encode())
        for i, p in ((i, sp.id_to_piece(i)) for i in sp.encode(text))
    ]
    whole = (" " + text).encode()
    return [side if b"".join(t for _, t in side) == whole else None for side in (side_a, side_b)]


def _plain(text):
    sides = _plain_tokens(text) if text else [None]
    if None in sides:
        return 0, 0, "", Counter()
    ends = []
    for side in sides:
        at, found = 0, {}
        for i, token in side:
            at += len(token)
            found[at] = i
        ends.append(found)
    groups, last = [], 0
    for cut in sorted(ends[0].keys() & ends[1].keys()):
        groups.append("|".join(",".join(str(found[e]) for e in sorted(found) if last < e <= cut) for found in ends))
        last = cut
    return len(sides[0]), len(sides[1]), ";".join(groups), Counter((ends[0][c], ends[1][c]) for c in ends[0].keys() & ends[1].keys())


@pytest.mark.parametrize("broadcast", [alignment.BROADCAST_PAIRS, 0])
def test_alignment_and_counts_equal_a_plain_search(spark, monkeypatch, broadcast):
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", broadcast)
    rows = corpus(60)[-50:] + [(1, "a▁b"), (2, "two▁ words")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit("other") for c in ("a", "n", "start", "best")})
    got = alignment.with_link_counts(alignment.align(documents.repartition(3))).collect()
    plain = [(i, *_plain(t)) for i, t in rows]
    counts = sum((p[4] for p in plain), Counter())
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    want = [
        (i, n_a, n_b, sum(links.values()), groups, sum(n for p, n in links.items() if counts[p] == highest[p[1]]),
         sum(n * counts[p] for p, n in links.items()))
        for i, n_a, n_b, groups, links in plain
    ]
    key = lambda r: tuple(map(str, r))
    assert sorted(((r.doc_id, r.n_a, r.n_b, r.n_links, r.groups, r.n_best, r.count_sum) for r in got), key=key) == sorted(want, key=key)
    assert all(r.n_groups == len(r.groups.split(";")) * (r.groups != "") and r.best == "other" for r in got)


def test_small_blocks_change_nothing(spark, monkeypatch):
    rows = [(i, t) for i, (_, t) in enumerate(corpus(40))]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    whole = sorted(map(tuple, alignment.align(documents).collect()))
    texts, sides = [t for _, t in rows], (alignment.byte_side(alignment.rank_path()), alignment.piece_side(alignment.piece_path()))
    single = [[c.to_pylist()[0] for c in alignment.align_block([t], *sides)] for t in texts]
    assert [list(r[1:6]) for r in whole] == [s[:5] for s in single]


def test_overlaps_finds_each_pair_once():
    a = pd.DataFrame({"document": 0, "start": [0, 3], "end": [3, 6], "id": [1, 2]})
    b = pd.DataFrame({"document": 0, "start": [0, 2, 5], "end": [2, 5, 6], "id": [7, 8, 9]})
    got = alignment.overlaps(a, b)
    assert sorted(zip(got.id_a, got.id_b)) == [(1, 7), (1, 8), (2, 8), (2, 9)]


def test_no_documents(spark):
    assert alignment.with_link_counts(alignment.align(spark.createDataFrame([], "doc_id long, text string"))).collect() == []
