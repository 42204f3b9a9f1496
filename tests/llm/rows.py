"""Small tables that tests build, and the plain ways to compute what operators return."""

from __future__ import annotations

import random
import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")

#: Texts with odd white space, letters and lengths, made up for the tests.
ODD_TEXTS = [
    None, "", " ", "\n\n", "one", "a b", " lead and trail \n", "two  spaces and　wide\tones\r\nend",
    "it's don't WE'LL 12,345.67!! été 日本語 \U0001f600", "x" * 5000, "ab" * 3000 + " " + "é" * 2000, "%$#*|<>& " * 40,
    "<|endoftext|> is ordinary text",
]


def corpus(size: int = 120, seed: int = 7) -> list[tuple[int | None, str | None]]:
    """Ids and texts: random words, copies, near copies, shared passages and odd rows."""
    rnd = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    text = lambda n: " ".join(rnd.choices(words, k=n))
    shared = [text(40), text(60), text(34)]
    rows = [text(rnd.randint(1, 200)) for _ in range(size)]
    for i in range(0, size, 9):
        rows[i] = f"{text(20)}\n{rnd.choice(shared)}\n{text(15)}"
    rows += [rows[1]] * 5 + [rows[2] + " more", "again " * 50, text(10) + " " + " ".join([shared[0]] * 2)]
    found: list[tuple[int | None, str | None]] = [(3 * i, t) for i, t in enumerate(rows + ODD_TEXTS)]
    found += [found[4], found[4], (found[5][0], "same id, other text"), (None, rows[3]), (None, None)]
    return found


def removed_words(texts: list[str | None], window: int) -> list[tuple[int, list[str]]]:
    """Number of words, and the words left, when repeated windows are removed."""
    split = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for w in split:
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for j in range(i, i + window)}
        out.append((len(w), [x for j, x in enumerate(w) if j not in gone]))
    return out
