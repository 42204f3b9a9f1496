"""What each stage of the corpus pipeline keeps, on made-up documents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import WORD

rnd = random.Random(11)
WORDS = [f"word{i}" for i in range(3000)]
FOUL = ["grubnak", "vorzil", "mulkrat"]  # made up to stand for toxic words


def _text(n, extra=()):
    found = rnd.choices(WORDS, k=n) + list(extra) * 3
    rnd.shuffle(found)
    return " ".join(found)


CLEAN = {i: _text(120) for i in range(200)}
TOXIC = {i: _text(60, FOUL) for i in range(200, 300)}
REJECTED = {300: None, 301: "", 302: " \n ", 303: "too short", 304: "buy now and save " * 40}
PASSAGE = _text(60)
SHARING = {310 + i: f"{_text(50)} {PASSAGE} {_text(50)}" for i in range(4)}
COPIES = {320 + i: CLEAN[0] for i in range(3)}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "kept as it is") for part in (CLEAN, TOXIC, REJECTED, SHARING, COPIES) for i, t in part.items()]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    documents.withColumn("n_chars", F.length("text").cast("long")).repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i in TOXIC)) for i in (*CLEAN, *TOXIC) if i % 2]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_what_they_should(spark, folder):
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = documents.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        documents = stage(spark, documents, folder).checkpoint()
        assert documents.columns == columns
        kept.append({r.doc_id: r for r in documents.collect()})
    formed, civil, single, rest = kept
    assert formed.keys() == CLEAN.keys() | TOXIC.keys() | SHARING.keys() | COPIES.keys()
    assert civil.keys() == formed.keys() - TOXIC.keys()
    assert single.keys() == civil.keys() - COPIES.keys()  # the smallest id stays
    assert rest.keys() == single.keys()
    for i, r in rest.items():
        words = WORD.findall(single[i].text)
        want = words[:50] + words[110:] if i in SHARING else words
        assert WORD.findall(r.text) == want
        assert (r.n_chars, r.n_words) == (len(r.text), "kept as it is")


def test_pipeline_packs_what_is_left(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    pieces = packed.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all")).collect()
    assert {r.doc_id for r in pieces} == CLEAN.keys() | SHARING.keys()
    assert all(r.n == r["all"] for r in pieces)


def test_no_documents(spark, folder):
    documents = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents, folder).count() == 0
