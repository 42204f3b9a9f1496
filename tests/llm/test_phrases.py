"""Phrase mining against a plain count of everything, on small rows with odd ones among them."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loyalmix.llm import phrases
from tests.llm.rows import ODD_TEXTS

SCHEMA = "text string, lang string"


def _rows():
    rnd = random.Random(3)
    words = ["The", "cat", "new", "york", "city", "été", "x", "of"]
    text = lambda: "".join(rnd.choice(words) + rnd.choice([" ", " ", " ", "\t", ", ", "\n", ". "]) for _ in range(rnd.randint(0, 60)))
    rows = [(text(), rnd.choice(["en", "en", "de", None, "und"])) for _ in range(150)]
    rows += [("New York city hall", "en")] * 40 + [("a a a a a a a a a a a a a", "fr")] + [(t, "en") for t in ODD_TEXTS]
    return rows


def _plain(rows, least, top, percent=50):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i : i + k])) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = {}
    for (lang, p), a in counts.items():
        if len(p) > 1 and a >= least:
            cuts = [(1000000 * a * a // (counts[lang, p[:k]] * counts[lang, p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            found[lang, p] = (a, counts[lang, p[:k]], counts[lang, p[k:]], score)
    out = []
    for lang in totals:
        kept = [
            (-f[3], -f[0], " ".join(p).encode(), f) for (at, p), f in found.items() if at == lang and not any(
                b == lang and len(q) > len(p) and p in (q[:2], q[1:]) and 100 * g[0] >= percent * f[0] for (b, q), g in found.items()
            )
        ]
        for rank, (_, _, phrase, (a, l, r, score)) in enumerate(sorted(kept)[:top], 1):
            out.append((lang, rank, phrase.decode(), a, l, r, totals[lang], score))
    return sorted(out)


@pytest.mark.parametrize("sample", [0.0, 0.3, 1.0])
def test_collocations_equal_a_plain_count_whatever_the_sample_holds(spark, sample):
    rows = _rows()
    documents = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("other") for c in ("n", "phrase", "size")})
    got = phrases.collocations(documents.repartition(4), least=5, top=12, sample=sample).collect()
    assert sorted(map(tuple, got)) == _plain(rows, 5, 12)


def test_a_block_counts_proposed_phrases_by_name_and_their_border_by_hash():
    ids = [1, 2, 1, 2, 0, 2, 1, 2]
    names = [("", b""), ("en", b"a"), ("en", b"b")]
    every = phrases.Bitmap(np.full(1 << (phrases.BITMAP_LOG2 - 6), -1).view(np.uint64))
    words = phrases.Bitmap()
    for batch in phrases.count_block(np.array(ids), names, None, None, 1):
        for slot in phrases.slots_of(np.array(batch["hash"]).view(np.uint64)).tolist():
            words.bits[slot >> 6] |= np.uint64(1 << (slot & 63))
    for known, want in ((every, {"a b": 3, "b a": 2, "a b a": 1, "b a b": 2}), (words, {None: 5})):
        got = Counter()
        for batch in phrases.count_block(np.array(ids), names, known, None, 3):
            for row in batch.to_pylist():
                got[row["phrase"]] += row["n"]
        assert got == want


def _shuffled_bytes(plan) -> int:
    """What the shuffles of an executed plan wrote."""
    below = [plan.children().apply(i) for i in range(plan.children().size())]
    if plan.nodeName() == "AdaptiveSparkPlan":
        below.append(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        below.append(plan.plan())
    written = plan.metrics().get("shuffleBytesWritten")
    own = written.get().value() if plan.nodeName() == "Exchange" and written.isDefined() else 0
    return own + sum(map(_shuffled_bytes, below))


def test_a_rare_phrase_takes_few_bytes_of_a_shuffle(spark):
    rnd = random.Random(5)
    texts = [" ".join(f"w{rnd.randrange(3000)}" for _ in range(1000)) for _ in range(300)]
    documents = spark.createDataFrame([(t, "en") for t in texts], SCHEMA).coalesce(1)
    words = phrases.bitmap(phrases.count_phrases(documents, None, longest=1).where("phrase != ''"))
    # A few pairs share a bit with a word and are counted by name.
    pairs = phrases.count_phrases(documents, words, longest=2).where("phrase is null or phrase != ''").agg(F.count("*"), F.sum("n"))
    found, occurrences = pairs.collect()[0]
    assert (found, occurrences) == (len({p for t in texts for p in zip(t.split(), t.split()[1:])}), 300 * 999)
    assert 0 < _shuffled_bytes(pairs._jdf.queryExecution().executedPlan()) < 8 * found


def test_large_counts_are_exact(spark):
    big = 3_000_000_019
    rows = [("en", "a", 1, big + 2), ("en", "b", 1, big + 5), ("en", "a b", 2, big)]
    got = phrases.phrase_scores(spark.createDataFrame(rows, "lang string, phrase string, size int, n long")).first()
    assert got.score == 1000000 * big * big // ((big + 2) * (big + 5))


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
