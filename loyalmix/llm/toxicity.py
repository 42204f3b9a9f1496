"""Toxicity scores from subword vectors averaged into a linear softmax.

A word is the bag of its character n-grams, each with a vector; a text is the average of
its words, and a linear softmax tells toxic from clean. Vectors and softmax are trained
together, in numpy, so a misspelt word that was never seen shares most of its n-grams
with the word it comes from.

Training takes a bounded sample of labelled texts to the driver; scoring runs on all
texts. Defined results: a null text counts as empty; a text without words gets the score
of a text of neutral words. Without labels of both kinds every score is the share of
toxic labels, about 0 if there are none.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled texts that training takes of each label, at most.
SAMPLE_TEXTS = 1500
#: Lengths of character n-grams; a word's ends count as characters.
SHORTEST, LONGEST = 3, 6
DIMENSIONS = 8
STEPS = 200
RATE = 0.05
DECAY = 1e-5
#: N-grams of fewer texts, or spread as evenly over the labels as chance would (in
#: standard deviations), are not trained.
LEAST_TEXTS = 3
LEAST_DIFFERENCE = 4.0
#: Factor on averages, since a few words among hundreds must be able to decide.
SHARPNESS = 100.0
CACHED_WORDS = 500_000


class Model(NamedTuple):
    """What scoring needs: the pull of each trained subword towards toxic, and a constant."""

    pull: dict[str, float]
    bias: float


def subwords(word: bytes) -> set[str]:
    """A word's character n-grams and the word itself, with its ends marked."""
    marked = f"<{word.decode().lower()}>"
    n = len(marked)
    parts = {marked[i : i + size] for size in range(SHORTEST, LONGEST + 1) for i in range(n - size + 1)}
    parts.add(marked)
    return parts


def features(texts: list[str | None], labels: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """Share of each subword in the average of each text's words, as a matrix, and the
    subwords of its columns: those whose presence in a text clearly differs by label."""
    numbers: dict[bytes, int] = {}
    docs = []
    for text in texts:
        found = np.array([numbers.setdefault(w, len(numbers)) for w in (text or "").encode().split()], np.int64)
        docs.append((*np.unique(found, return_counts=True), len(found)))
    names: dict[str, int] = {}
    grams = [np.array([names.setdefault(g, len(names)) for g in subwords(w)], np.int32) for w in numbers]
    held = np.zeros((2, len(names)), np.int64)
    for (words, _, n), label in zip(docs, labels):
        if n:
            held[label, np.unique(np.concatenate([grams[w] for w in words]))] += 1
    sizes = np.maximum(np.bincount(labels, minlength=2), 1)[:, None]
    both = held.sum(0) / max(1, len(texts))
    spread = np.sqrt(both * (1 - both) * (1 / sizes).sum()) + 1e-9
    differs = np.abs(np.subtract(*held / sizes)) / spread
    used = np.flatnonzero((held.sum(0) >= LEAST_TEXTS) & (differs >= LEAST_DIFFERENCE))
    column = np.full(len(names), -1)
    column[used] = np.arange(len(used))
    table = np.zeros((len(texts), len(used)), np.float32)
    for row, (words, times, n) in zip(table, docs):
        if n:
            at = column[np.concatenate([grams[w] for w in words])]
            parts = np.array([len(grams[w]) for w in words])
            row += np.bincount(at[at >= 0], np.repeat(times / n / parts, parts)[at >= 0], len(used))
    listed = list(names)
    return table, [listed[i] for i in used]


def train(texts: list[str | None], labels: np.ndarray, weights: np.ndarray, seed: int = 0) -> Model:
    """Fit vectors and softmax together to texts with labels 0 or 1, by full-batch Adam steps."""
    table, used = features(texts, labels)
    rnd = np.random.default_rng(seed)
    vectors = rnd.normal(0, 0.1, (len(used), DIMENSIONS)).astype(np.float32)
    softmax = rnd.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    truth = np.stack([1 - labels, labels], 1).astype(np.float32)
    weights = (weights / weights.sum()).astype(np.float32)[:, None]
    state = [(np.zeros_like(p), np.zeros_like(p)) for p in (vectors, softmax, bias)]
    for step in range(1, STEPS + 1):
        average = table @ vectors * SHARPNESS
        out = average @ softmax + bias
        out = np.exp(out - out.max(1, keepdims=True))
        error = (out / out.sum(1, keepdims=True) - truth) * weights
        slopes = (
            table.T @ (error @ softmax.T) * SHARPNESS + DECAY * vectors, average.T @ error + DECAY * softmax, error.sum(0)
        )
        for p, slope, (mean, square) in zip((vectors, softmax, bias), slopes, state):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            p -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    pull = vectors @ (softmax[:, 1] - softmax[:, 0]) * SHARPNESS
    return Model(dict(zip(used, pull.tolist())), float(bias[1] - bias[0]))


class WordPulls(dict):
    """What each word adds to a text's score; frequent words are remembered."""

    def __init__(self, model: Model):
        self.of = model.pull.get

    def __missing__(self, word: bytes) -> float:
        parts = subwords(word)
        value = sum(self.of(p, 0.0) for p in parts) / len(parts)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value
        return value


def score(text: str | None, model: Model, words: WordPulls) -> float:
    """Probability (0 to 1) that the text is toxic."""
    found = (text or "").encode().split()
    total = sum(map(words.__getitem__, found)) / max(1, len(found)) + model.bias
    return 1 / (1 + math.exp(-max(-500.0, min(500.0, total))))


def fit(
    documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
    sample: int = SAMPLE_TEXTS,
) -> Model:
    """Train on at most ``sample`` documents of each label, picked by a hash of their key.

    Rows of ``labels`` without a key or a label of 0 or 1 are left out. Of documents with
    the same key, the text that sorts first is learnt. The weights bring the sample back to
    the labels' true shares.
    """
    known = labels.select(F.col(key).alias("id__"), F.col(label).cast("int").alias("label__")).where("id__ is not null")
    sizes = {r[0]: r[1] for r in known.where("label__ in (0, 1)").groupBy("label__").count().collect()}
    picked = [
        known.where(F.col("label__") == value).dropDuplicates(["id__"]).orderBy(F.xxhash64("id__"), "id__").limit(sample)
        for value in (0, 1)
    ]
    # At most 2 * sample ids: small enough to send to every task.
    rows = documents.select(key, text).join(F.broadcast(picked[0].unionByName(picked[1])), F.col(key) == F.col("id__"))
    # One text for each id and label, however often a key repeats, in an order that doesn't change between runs.
    found = rows.groupBy("id__", "label__").agg(F.min(text).alias("text__")).toPandas()
    found = found.sort_values(["label__", "id__"], ignore_index=True)
    truth = found["label__"].to_numpy(np.int64)
    counts = np.bincount(truth, minlength=2)
    if not counts.all():
        toxic = sizes.get(1, 0) / max(1, sum(sizes.values()))
        return Model({}, math.log(max(toxic, 1e-9) / max(1 - toxic, 1e-9)))
    weights = np.array([sizes.get(0, 0), sizes.get(1, 0)]) / counts
    return train(found["text__"].tolist(), truth, weights[truth])


def toxicity(text: Column, model: Model) -> Column:
    """Score of each text (double, 0 to 1)."""
    words = WordPulls(model)

    def scores(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: score(t, model, words)).astype("float64")

    return F.pandas_udf(scores, "double")(text)
