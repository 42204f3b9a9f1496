"""The jobs over a folder of documents: every column they return, against plain versions."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest
import tiktoken
from xxhash import xxh64_intdigest

from loyalmix.llm import encoders, jobs
from tests.llm.rows import WORD, corpus, removed_words

TEXTS = dict(row for row in reversed(corpus()) if row[0] is not None)
ORDER = sorted(TEXTS)


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("jobs"))
    documents = spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string").repartition(4)
    documents.write.parquet(f"{path}/documents.parquet")
    labels = spark.createDataFrame([(i, int(k % 3 == 0)) for k, i in enumerate(ORDER)], "doc_id long, toxic int")
    labels.write.parquet(f"{path}/labels.parquet")
    return path


def rows(df):
    found = {r.doc_id: r for r in df.collect()}
    assert found.keys() == TEXTS.keys()
    return found


def shingles(text, n=5):
    words = WORD.findall(text)
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


def test_fingerprints_of_texts_and_their_edited_copies(spark, folder):
    got = rows(jobs.document_fingerprints(spark, folder))
    same: dict[str, set[str]] = {}
    for at, i in enumerate(ORDER):
        text, after = TEXTS[i] or "", TEXTS[ORDER[(at + 1) % len(ORDER)]] or ""
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + after[:quarter]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), sha(edited))
        for other, near in ((edited, got[i].near_edited), (after, got[i].near_next)):
            a, b = shingles(text), shingles(other)
            assert near == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0, abs=0.2)
        same.setdefault(text, set()).add(got[i].fingerprint)
        same.setdefault(edited, set()).add(got[i].edited_fingerprint)
    assert all(len(prints) == 1 for prints in same.values())


def test_token_ids_are_those_of_the_library(spark, folder):
    ranks = encoders.read_ranks(encoders.rank_path())
    library = tiktoken.Encoding("t", pat_str=encoders.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for i, r in rows(jobs.token_ids(spark, folder)).items():
        ids = np.array(library.encode_ordinary(TEXTS[i] or ""), "<u4")
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha(ids.tobytes()), sha(TEXTS[i] or ""))


def test_texts_without_repeats(spark, folder):
    want = dict(zip(ORDER, removed_words([TEXTS[i] for i in ORDER], 35)))
    for i, r in rows(jobs.texts_without_repeats(spark, folder)).items():
        n_words, left = want[i]
        assert (r.n_words, r.n_removed, r.kept_sha256) == (n_words, n_words - len(left), sha(" ".join(left)))


def test_near_duplicate_groups(spark, folder):
    prints = {}
    for i, text in TEXTS.items():
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        found = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(s.encode(), 42) for s in found]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = {i: i for i in ORDER}
    for _ in ORDER:
        before = dict(root)
        for i in ORDER:
            root[i] = min(root[k] for k in ORDER if (prints[i] ^ prints[k]).bit_count() <= 2)
        if root == before:
            break
    for i, r in rows(jobs.near_duplicate_groups(spark, folder)).items():
        assert (r.fingerprint, r.component_id) == (f"{prints[i]:016x}", root[i])


def test_toxicity_never_learns_from_held_out_labels(spark, folder, tmp_path):
    got = rows(jobs.toxicity_scores(spark, folder))
    for i, r in got.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5)
    os.symlink(f"{folder}/documents.parquet", tmp_path / "documents.parquet")
    turned = [(i, int(k % 3 == 0) ^ got[i].held_out) for k, i in enumerate(ORDER)]
    spark.createDataFrame(turned, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    again = rows(jobs.toxicity_scores(spark, str(tmp_path)))
    assert {i: r.score for i, r in again.items()} == {i: r.score for i, r in got.items()}
