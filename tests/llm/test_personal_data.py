"""Personal data: the rules against their patterns taken literally, the model on texts it hasn't seen.

All names and numbers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from loyalmix.llm import jobs, personal_data as personal
from tests.llm.rows import corpus


def _plain(text):
    """Spans by the plain patterns, which take quadratic time on long words."""
    def luhn(digits):
        total = 0
        for i, d in enumerate(map(int, reversed(digits))):
            total += d if i % 2 == 0 else (2 * d) // 10 + (2 * d) % 10
        return total % 10 == 0

    digits = lambda v: re.sub("[^0-9]", "", v)
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= len(digits(v)) <= 19 and luhn(digits(v))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= len(digits(v)) <= 15),
    ]
    return [(k, *m.span()) for k, (p, ok) in enumerate(rules) for m in re.finditer(p, text or "") if ok(m[0])]


def _card(rnd):
    head = "4" + "".join(rnd.choices("0123456789", k=14))
    return next(head + d for d in "0123456789" if personal.checksum_holds(head + d))


def _value(rnd):
    return rnd.choice([
        _card(rnd), f"+1 ({rnd.randint(200, 999)}) 555-{rnd.randint(0, 9999):04}", ".".join(str(rnd.randint(0, 255)) for _ in range(4)),
        f"{rnd.choice(['jo', 'ann.k', 'x'])}{rnd.randint(1, 99)}@mail{rnd.randint(1, 9)}.example.com",
    ])


def _text(rnd, join=" "):
    words = [rnd.choice(["the", "of", "house", "été", "no.", "and,", "a7f", "B2B"]) for _ in range(rnd.randint(20, 60))]
    words.insert(rnd.randint(0, len(words)), join.join(_value(rnd) for _ in range(1 if join == " " else 2)))
    return " ".join(words)


def test_rules_equal_the_plain_patterns():
    rnd = random.Random(5)
    pieces = ["a", "Z9", "@", ".", "..", "-", " ", "+1", "(", ")", "12", "255", "256", "007", "4111111111111111", "é", "@x.y", "a@b", "\t", "1.2.3.4", "_%"]
    texts = ["".join(rnd.choices(pieces, k=rnd.randint(1, 30))) for _ in range(20000)] + [t for _, t in corpus(30)]
    assert all(personal.rule_spans(t) == _plain(t) for t in texts)


def test_rules_take_linear_time_on_long_runs():
    for run in ("a", "1", "@", "1.", "+1 ", "a@b", "1-"):
        personal.rule_spans(run * 300_000)


def test_slopes_are_those_of_the_loss(monkeypatch):
    monkeypatch.setattr(personal, "HIDDEN", 2)
    rnd = np.random.default_rng(1)
    model = personal.Model(*[rnd.normal(0, 0.4, s) for s in ((2, personal.CLASSES, 8), (2, 2, 8), (5, 5), (5, 5))])
    ids, tags = rnd.integers(0, 4, (2, 5)), rnd.integers(0, 5, (2, 5))
    _, slopes = personal.slopes(ids, tags, model)
    for weights, slope in zip(model, slopes):
        at = np.unravel_index(np.argmax(np.abs(slope)), slope.shape)
        loss = []
        for step in (1e-3, -2e-3):
            weights[at] += step
            loss.append(personal.slopes(ids, tags, model)[0])
        weights[at] += 1e-3
        assert (loss[0] - loss[1]) / 2e-3 == pytest.approx(slope[at], rel=1e-2)


def test_model_finds_values_in_new_texts_and_side_by_side(spark):
    rnd = random.Random(8)
    texts = [(_text(rnd), "other") for _ in range(400)] + [(None, None), ("", None)]
    documents = spark.createDataFrame(texts, "text string, ids string").repartition(4)
    model = personal.fit(documents)
    fresh = [_text(rnd) for _ in range(150)]
    found = [set(s) for s in personal.model_spans(fresh, model)]
    known = [set(personal.rule_spans(t)) for t in fresh]
    assert sum(len(a & b) for a, b in zip(found, known)) >= 0.9 * sum(map(len, known))
    cards = [f"of the house {_card(rnd)} {_card(rnd)} and of the" for _ in range(100)]
    every = personal.all_spans(cards, model)
    assert not any(base for base, _ in every)
    assert sum([(2, 13, 29), (2, 30, 46)] == spans for _, spans in every) >= 80
    long = "the house of " * 3000 + cards[0]
    assert personal.all_spans([long], model)[0][1][-1][2] > 39_000


def test_job_keeps_what_the_rules_find(spark, tmp_path):
    rnd = random.Random(2)
    rows = [(i, _text(rnd)) for i in range(60)] + [(60, None), (None, "a@b.c"), (61, ""), (61, "4111 1111 1111 1111")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {(r.doc_id, r.base_sha256): r for r in jobs.personal_data_spans(spark, str(tmp_path)).collect()}
    for doc_id, text in rows:
        listed = [f"{personal.KINDS[k]}:{a}:{b}" for k, a, b in _plain(text)]
        row = got[doc_id, hashlib.sha256(",".join(listed).encode()).hexdigest()]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s.startswith(k + ":") for s in listed) for k in personal.KINDS]
        assert set(listed) <= set(row.spans.split(","))


def test_no_documents_and_nothing_to_learn(spark):
    empty = spark.createDataFrame([], "text string")
    assert personal.fit(empty) is None
    assert personal.fit(spark.createDataFrame([("12 apples",)], "text string")) is None
    assert empty.select(personal.find(F.col("text"), None)).collect() == []
