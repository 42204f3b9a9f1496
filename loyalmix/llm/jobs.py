"""The corpus operators applied to whole tables of a folder, with digests of their results.

Each job takes (spark, folder), where the folder holds ``documents.parquet``,
``pages.parquet`` and ``labels.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalmix.llm import (
    byte_bpe, fingerprints, histogram_packing, main_text, packed_output, personal_data, phrases, repeated_passages,
    repetition, simhash, token_alignment, token_lengths, toxicity,
)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each text and of an edited copy, whose last quarter is taken from
    the start of the next document, and how alike the fingerprints are."""
    sketched = lambda df: fingerprints.with_fingerprint(df, "text", "sketch")
    rows = fingerprints.with_next_document(
        _documents(spark, folder), "doc_id", {"next_text": "text", "next_sketch": "sketch"}, sketched
    )
    n = F.length("text")
    quarter = F.floor(n / 4).cast("int")
    rows = rows.withColumn("n_chars", n.cast("long")).withColumn(
        "edited", F.concat(F.substring("text", F.lit(1), n - quarter), F.substring("next_text", F.lit(1), quarter))
    )
    rows = fingerprints.with_fingerprint(rows, "edited", "edited_sketch")
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text(F.col("sketch")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        fingerprints.resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        fingerprints.resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
    )


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of each text and the bytes they decode to, as digests."""
    coded = _documents(spark, folder).select("doc_id", byte_bpe.encode_and_decode(F.col("text")).alias("c"))
    return coded.select(
        "doc_id", F.floor(F.length("c.ids") / 4).alias("n_tokens"), F.sha2("c.ids", 256).alias("ids_sha256"),
        F.sha2("c.decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return main_text.extract(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of each text, and whether the rules keep it."""
    return _documents(spark, folder).select("doc_id", repetition.repetition(F.col("text")).alias("r")).select("doc_id", "r.*")


def context_limits(spark: SparkSession, folder: str) -> DataFrame:
    """What each context limit keeps and cuts of the documents' tokens."""
    return token_lengths.context_limits(
        _documents(spark, folder).select(token_lengths.encoded_length(F.col("text")).alias("n_tokens"))
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return pack_documents(_documents(spark, folder))


def pack_documents(documents: DataFrame) -> DataFrame:
    """As ``packed_pieces``, for the given documents."""
    pieces = documents.select("doc_id", F.explode(histogram_packing.token_pieces(F.col("text"))).alias("p"))
    return histogram_packing.pack(pieces.select("doc_id", "p.*"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each text, and the group of documents it is linked with."""
    return simhash.near_duplicates(_documents(spark, folder)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each text is left without passages of 35 words that occur again."""
    words = F.array_remove(F.split("text", fingerprints.WORD_BREAK), "")
    return repeated_passages.remove_repeated(_documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.array_join(words, " "), 256).alias("kept_sha256")
    )


def packed_token_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed rows of 2048 token ids."""
    return packed_output.packed_rows(_documents(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each text, learnt from the labels of four fifths of the documents."""
    documents = _documents(spark, folder)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    model = toxicity.fit(documents, labels)
    return documents.select(
        "doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases that mark each language's texts, best first."""
    return phrases.collocations(spark.read.parquet(f"{folder}/documents.parquet").select("lang", "text"))


def token_alignment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers align in each text, and how common its links are."""
    aligned = token_alignment.align(_documents(spark, folder)).withColumn(
        "groups_sha256", F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    )
    return token_alignment.with_link_counts(aligned.drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each text: what the rules find, and all spans with those the model adds."""
    documents = _documents(spark, folder)
    found = documents.select("doc_id", personal_data.find(F.col("text"), personal_data.fit(documents)).alias("f")).select("doc_id", "f.*")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(of_kind, personal_data.KINDS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
