"""Personal data in texts: rules, and a character model for what the rules leave out.

The rules find e-mail addresses, IP addresses, card and phone numbers of the usual form.
A bidirectional LSTM over characters with CRF transitions, trained in numpy from labelled
spans, adds spans that the rules pass over, such as two card numbers side by side. What it
adds must still pass the check of its kind (a card's checksum, an address's parts).

All of a text is tiled with overlapping windows. Windows without a digit or an at sign hold
no span, as every kind has one, and are not decoded. In the overlaps the window whose middle
is nearest decides; spans are then read off the whole text, so they may cross windows.

Defined results: a null text counts as empty and has no spans. Without labelled spans to
learn from, the model adds nothing.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from random import Random
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loyalmix.storage import checkpoint_root

KINDS = ("email", "ip", "card", "phone")
OUTSIDE = len(KINDS)  # the tag of all other characters

#: Texts that training takes its windows from, at most.
SAMPLE_TEXTS = 5000
#: Windows that training takes of each sort, with and without a span, at most.
SAMPLE_WINDOWS = 3000
WINDOW, STRIDE = 96, 48
HIDDEN = 16
STEPS, BATCH, RATE = 250, 128, 0.02
DECODED_WINDOWS = 1024  # at a time

#: Letters, digits and white space are one character class each; these have their own.
SIGNS = "@.+-()_%:/,;=\"'[]#"
LETTER, DIGIT, SPACE, OTHER, PAST_END = range(len(SIGNS), len(SIGNS) + 5)
CLASSES = PAST_END + 1
CLASS_OF = np.full(256, OTHER, np.uint8)
for _code in range(256):
    _char = chr(_code)
    CLASS_OF[_code] = (
        SIGNS.index(_char) if _char in SIGNS else DIGIT if "0" <= _char <= "9" else LETTER if _char.isalpha()
        else SPACE if _char.isspace() else OTHER
    )
TRIGGERS = np.isin(np.arange(CLASSES), [DIGIT, SIGNS.index("@")])

Span = tuple[int, int, int]  # kind, start, end

# ---- rules ---------------------------------------------------------------------------------------------

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive, and only from the start of a run of digits: the same matches in linear time.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")


def emails(text: str) -> list[tuple[int, int]]:
    """Addresses, found from their at signs, so that long words take linear time."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            last = domain.end()
            found.append((start, last))
        at = text.find("@", max(at + 1, last))
    return found


def checksum_holds(digits: str) -> bool:
    """Luhn's check of card numbers."""
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def holds(kind: int, value: str) -> bool:
    """Whether a value found as ``kind`` can be one."""
    digits = NOT_DIGIT.sub("", value)
    if KINDS[kind] == "email":
        return bool(value.partition("@")[0]) and "." in value.partition("@")[2]
    if KINDS[kind] == "ip":
        parts = [p.lstrip("0") or "0" for p in value.split(".")]
        return bool(ADDRESS.fullmatch(value)) and all(len(p) <= 3 and int(p) <= 255 for p in parts)
    if KINDS[kind] == "card":
        return 16 <= len(digits) <= 19 and checksum_holds(digits)
    return 8 <= len(digits) <= 15


def candidates(text: str) -> list[Span]:
    """What looks like personal data, by kind and place, before the checks."""
    matches = [(0, *span) for span in emails(text)]
    for kind, pattern in enumerate((ADDRESS, CARD, PHONE), 1):
        matches += [(kind, *m.span()) for m in pattern.finditer(text)]
    return matches


def rule_spans(text: str | None) -> list[Span]:
    """The spans that the rules find: leftmost first, without overlaps within a kind."""
    return [s for s in candidates(text or "") if holds(s[0], text[s[1] : s[2]])]


# ---- windows -------------------------------------------------------------------------------------------


def classes(text: str) -> np.ndarray:
    """The class of each character."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return np.where(codes < 256, CLASS_OF[np.minimum(codes, 255)], LETTER).astype(np.uint8)


def window_starts(found: np.ndarray) -> np.ndarray:
    """Starts of the windows that have a digit or an at sign, of all that tile a text."""
    at = np.flatnonzero(TRIGGERS[found]) // STRIDE * STRIDE
    starts = np.union1d(at, at - (WINDOW - STRIDE))
    return starts[starts >= 0]


def cut(values: np.ndarray, starts: np.ndarray, filler: int) -> np.ndarray:
    """The windows at ``starts``, one a row."""
    return np.pad(values, (0, WINDOW), constant_values=filler)[starts[:, None] + np.arange(WINDOW)]


# ---- model ---------------------------------------------------------------------------------------------


class Model(NamedTuple):
    """Weights; the first axis of ``enter`` and ``recur`` is the reading direction."""

    enter: np.ndarray  # direction, class, gates
    recur: np.ndarray  # direction, hidden, gates
    emit: np.ndarray  # both hidden states and a constant, tag
    follow: np.ndarray  # tag, next tag


def read(ids: np.ndarray, model: Model, trace: list | None = None) -> np.ndarray:
    """Hidden states of both directions at each character: window, place, 2 * hidden + 1."""
    n, length = ids.shape
    h = c = np.zeros((2, n, HIDDEN), np.float32)
    both = np.stack([ids, ids[:, ::-1]])
    out = np.ones((n, length, 2 * HIDDEN + 1), np.float32)
    for t in range(length):
        gates = np.stack([model.enter[d][both[d, :, t]] for d in (0, 1)]) + h @ model.recur
        squashed = np.tanh(gates)
        i, f, o = (0.5 + 0.5 * squashed[..., k * HIDDEN : (k + 1) * HIDDEN] for k in range(3))
        g = squashed[..., 3 * HIDDEN :]
        if trace is not None:
            trace.append((i, f, o, g, c, h))
        c = f * c + i * g
        h = o * np.tanh(c)
        out[:, t, :HIDDEN], out[:, length - 1 - t, HIDDEN : 2 * HIDDEN] = h
    return out


def decode(ids: np.ndarray, model: Model) -> np.ndarray:
    """The likeliest tags of each window (Viterbi)."""
    scores = read(ids, model) @ model.emit
    best, back = scores[:, 0], []
    for t in range(1, ids.shape[1]):
        ways = best[:, :, None] + model.follow
        back.append(ways.argmax(1))
        best = ways.max(1) + scores[:, t]
    tags = [best.argmax(1)]
    for came_from in reversed(back):
        tags.append(np.take_along_axis(came_from, tags[-1][:, None], 1)[:, 0])
    return np.stack(tags[::-1], 1)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def slopes(ids: np.ndarray, tags: np.ndarray, model: Model) -> tuple[float, list[np.ndarray]]:
    """The CRF's loss per character and its derivative by each weight."""
    n, length = ids.shape
    trace: list = []
    states = read(ids, model, trace)
    scores = states @ model.emit
    ahead, behind = np.empty_like(scores), np.zeros_like(scores)
    ahead[:, 0] = scores[:, 0]
    for t in range(1, length):
        ahead[:, t] = _log_sum(ahead[:, t - 1, :, None] + model.follow, 1) + scores[:, t]
        s = length - 1 - t
        behind[:, s] = _log_sum(model.follow + (scores[:, s + 1] + behind[:, s + 1])[:, None], 2)
    whole = _log_sum(ahead[:, -1], 1)
    truth = np.eye(OUTSIDE + 1, dtype=np.float32)[tags]
    pairs = np.exp(ahead[:, :-1, :, None] + model.follow + (scores + behind)[:, 1:, None] - whole[:, None, None, None])
    scale = 1 / (n * length)
    d_follow = (pairs.sum((0, 1)) - np.einsum("nta,ntb->ab", truth[:, :-1], truth[:, 1:])) * scale
    loss = (whole.sum() - (scores * truth).sum() - (model.follow * np.einsum("nta,ntb->ab", truth[:, :-1], truth[:, 1:])).sum()) * scale
    d_scores = (np.exp(ahead + behind - whole[:, None, None]) - truth) * scale
    d_emit = np.einsum("nth,ntk->hk", states, d_scores)
    d_states = d_scores @ model.emit.T

    d_enter, d_recur = np.zeros_like(model.enter), np.zeros_like(model.recur)
    both = np.stack([ids, ids[:, ::-1]])
    d_h = d_c = np.zeros((2, n, HIDDEN), np.float32)
    for t in reversed(range(length)):
        i, f, o, g, c_before, h_before = trace[t]
        d_h = d_h + np.stack([d_states[:, t, :HIDDEN], d_states[:, length - 1 - t, HIDDEN : 2 * HIDDEN]])
        squashed = np.tanh(f * c_before + i * g)
        d_c = d_c + d_h * o * (1 - squashed**2)
        # A gate is 0.5 + 0.5 * tanh(x), so its slope is 2 * gate * (1 - gate).
        d_gates = np.concatenate([
            d_c * g * 2 * i * (1 - i), d_c * c_before * 2 * f * (1 - f), d_h * squashed * 2 * o * (1 - o), d_c * i * (1 - g**2)
        ], 2)
        for d in (0, 1):
            np.add.at(d_enter[d], both[d, :, t], d_gates[d])
        d_recur += h_before.transpose(0, 2, 1) @ d_gates
        d_h = d_gates @ model.recur.transpose(0, 2, 1)
        d_c = d_c * f
    return float(loss), [d_enter, d_recur, d_emit, d_follow]


def train(ids: np.ndarray, tags: np.ndarray, steps: int = STEPS, seed: int = 0) -> Model:
    """Fit the model to windows of character classes and their tags, by Adam steps."""
    rnd = np.random.default_rng(seed)
    shapes = (2, CLASSES, 4 * HIDDEN), (2, HIDDEN, 4 * HIDDEN), (2 * HIDDEN + 1, OUTSIDE + 1), (OUTSIDE + 1, OUTSIDE + 1)
    model = Model(*[rnd.normal(0, 0.2, shape).astype(np.float32) for shape in shapes])
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in model]
    for step in range(1, steps + 1):
        batch = rnd.integers(0, len(ids), BATCH)
        rate = RATE * (1 - step / (steps + 1))
        for w, slope, (mean, square) in zip(model, slopes(ids[batch], tags[batch], model)[1], moments):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return model


# ---- learning from labelled texts ----------------------------------------------------------------------


def side_by_side(text: str, spans: Iterable[Span]) -> tuple[str, list[Span]]:
    """The text with some labelled values followed by others, of any kind, as lists have them."""
    spans = sorted(spans, key=lambda s: s[1:])
    values = [(kind, text[start:end]) for kind, start, end in spans]
    out, found, at, last = [], [], 0, 0
    for kind, start, end in spans:
        if start < last:
            continue
        out.append(text[last:start])
        at += start - last
        value = text[start:end]
        rnd = Random(crc32(value.encode()))
        row = [(kind, value), *[rnd.choice(values + [(kind, value)]) for _ in range(rnd.choice((0, 1, 1, 2)))]]
        for i, (k, v) in enumerate(row):
            if i:
                out.append(" ")
                at += 1
                # Other digits each time, so that the shape is learnt and not the number.
                v = re.sub("[0-9]", lambda _: rnd.choice("0123456789"), v)
            out.append(v)
            found.append((k, at, at + len(v)))
            at += len(v)
        last = end
    out.append(text[last:])
    return "".join(out), found


def labelled_windows(text: str, spans: Iterable[Span]) -> list[tuple[bytes, bytes, bool]]:
    """Windows of a labelled text: character classes, tags, and whether any span is in it."""
    found = classes(text)
    tags = np.full(len(text), OUTSIDE, np.uint8)
    for kind, start, end in spans:
        tags[start:end] = kind
    starts = window_starts(found)
    ids, tags = cut(found, starts, PAST_END), cut(tags, starts, OUTSIDE)
    return [(i.tobytes(), t.tobytes(), bool((t != OUTSIDE).any())) for i, t in zip(ids, tags)]


def shaped_like(text: str) -> list[Span]:
    """Labels by form alone: a card number of 16 to 19 digits looks the same with a wrong checksum."""
    sizes = {"card": (16, 19), "phone": (8, 15)}
    return [
        s for s in candidates(text)
        if sizes.get(KINDS[s[0]], (0, 99))[0] <= len(NOT_DIGIT.sub("", text[s[1] : s[2]])) <= sizes.get(KINDS[s[0]], (0, 99))[1]
    ]


def fit(
    documents: DataFrame, text: str = "text", label: Callable[[str], list[Span]] = shaped_like, sample: int = SAMPLE_TEXTS,
    windows: int = SAMPLE_WINDOWS,
) -> Model | None:
    """Train on windows of at most ``sample`` different texts with a digit or an at sign.

    ``label`` gives the spans of a text. The texts are picked by their hash. Spark's driver
    gets at most ``windows`` windows with a span and as many without, all of one length.
    """
    rows = documents.where(F.col(text).rlike("[0-9@]")).select(F.col(text).alias("text"), F.xxhash64(text).alias("order"))
    last = rows.select("order").distinct().orderBy("order").limit(sample).agg(F.max("order")).first()[0]
    if last is None:
        return None
    rows = rows.where(F.col("order") <= last).groupBy("order").agg(F.min("text").alias("text"))

    def cut_out(texts: pd.Series) -> pd.Series:
        def of(value: str) -> list[tuple[bytes, bytes, bool]]:
            spans = label(value)
            return labelled_windows(value, spans) + labelled_windows(*side_by_side(value, spans))

        return texts.map(of)

    kind = "array<struct<ids binary, tags binary, marked boolean>>"
    checkpoint_root(documents.sparkSession)
    told = rows.select(F.inline(F.pandas_udf(cut_out, kind)("text"))).distinct().checkpoint()
    order = F.xxhash64("ids", "tags"), "ids", "tags"
    picked = [told.where(F.col("marked") == marked).orderBy(*order).limit(windows).collect() for marked in (True, False)]
    if not picked[0]:
        return None
    found = picked[0] + picked[1]
    return train(*[np.frombuffer(b"".join(r[c] for r in found), np.uint8).reshape(-1, WINDOW) for c in ("ids", "tags")])


# ---- finding spans -------------------------------------------------------------------------------------


def model_spans(texts: list[str], model: Model) -> list[list[Span]]:
    """What the model tags in each text, before the checks."""
    found = [classes(t) for t in texts]
    starts = [window_starts(f) for f in found]
    ids = np.concatenate([cut(f, s, PAST_END) for f, s in zip(found, starts)])
    tags = [decode(ids[i : i + DECODED_WINDOWS], model) for i in range(0, len(ids), DECODED_WINDOWS)]
    rows = iter(np.concatenate(tags) if tags else [])
    out = []
    for text, begins in zip(texts, starts):
        at, tag = [np.array([], np.int64)], [np.array([], np.int64)]
        margin = (WINDOW - STRIDE) // 2
        for start in begins.tolist():
            row = next(rows)
            # Each window decides on its middle; a text's first one also on its start.
            lo, hi = (margin if start else 0), min(WINDOW - margin, len(text) - start)
            if len(text) - start <= WINDOW:
                hi = len(text) - start
            at.append(np.arange(start + lo, start + hi))
            tag.append(row[lo:hi])
        places, first = np.unique(np.concatenate(at), return_index=True)
        values = np.concatenate(tag)[first]
        inside = values != OUTSIDE
        places, values = places[inside], values[inside]
        breaks = np.flatnonzero((np.diff(places) != 1) | (np.diff(values) != 0)) + 1
        edges = [0, *breaks.tolist(), len(places)]
        out.append([(int(values[a]), int(places[a]), int(places[b - 1]) + 1) for a, b in zip(edges, edges[1:]) if a < b])
    return out


def all_spans(texts: list[str | None], model: Model | None) -> list[tuple[list[Span], list[Span]]]:
    """For each text the spans of the rules, and these with what the model adds, in order."""
    texts = [t or "" for t in texts]
    added = model_spans(texts, model) if model and texts else [[] for _ in texts]
    out = []
    for text, more in zip(texts, added):
        base = rule_spans(text)
        more = [s for s in more if holds(s[0], text[s[1] : s[2]])]
        if more:
            taken = np.zeros(len(text), bool)
            for _, start, end in base:
                taken[start:end] = True
            more = [s for s in more if not taken[s[1] : s[2]].any()]
        out.append((base, sorted(base + more)))
    return out


def find(text: Column, model: Model | None) -> Column:
    """Spans of personal data: ``base`` from the rules, ``spans`` with what the model adds.

    Both are arrays of ``kind``, ``start`` and ``end`` (code points, end exclusive), by kind
    as in ``KINDS`` and then by place.
    """
    named = lambda spans: [(KINDS[kind], start, end) for kind, start, end in spans]

    def spans(texts: pd.Series) -> pd.DataFrame:
        found = [pair for lo in range(0, len(texts), 256) for pair in all_spans(texts.iloc[lo : lo + 256].tolist(), model)]
        return pd.DataFrame({"base": [named(b) for b, _ in found], "spans": [named(s) for _, s in found]})

    kind = "array<struct<kind string, start long, end long>>"
    return F.pandas_udf(spans, f"base {kind}, spans {kind}")(text)
