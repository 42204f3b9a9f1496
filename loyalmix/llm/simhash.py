"""Near-duplicate documents by SimHash, matched by meeting in the middle.

A fingerprint bit is set if more than half of a text's shingle hashes have it. To find
fingerprints within a radius, each one emits all variants within half of it; two that are
close enough emit a common variant, on which they meet after a shuffle. Fingerprints are
made distinct first, so many copies of a text cost one set of variants.

Defined results: a null text counts as empty; texts without words have fingerprint zero,
which links like any other. A group whose documents all lack an id has a null component.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from loyalmix.llm.components import component_roots
from loyalmix.storage import checkpoint_root

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
BITS = 64


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one text as a signed 64-bit integer; letters A-Z count as lower case."""
    found = (text or "").encode().lower().split()  # bytes know ASCII letters and white space only
    if not found:
        return 0
    shingles = map(b" ".join, zip(*[found[i:] for i in range(words)])) if len(found) >= words else [b" ".join(found)]
    hashes = np.array([xxh64_intdigest(s, SEED) for s in shingles], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    most = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(most, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """SimHash of each text (long)."""

    def fingerprints(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: simhash(t, words)).astype("int64")

    return F.pandas_udf(fingerprints, "long")(text)


def close_pairs(fingerprints: DataFrame, column: str = "fingerprint", max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``src``, ``dst``) that connect all distinct fingerprints within ``max_bits``.

    Fingerprints that meet on a variant are each within half the radius of it, so within
    the radius of each other: a link from each to the smallest of them connects the same
    documents as all their pairs would. The number of bits must be even.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even, for variants to meet halfway")
    flips = [sum(1 << b for b in bits) for n in range(max_bits // 2 + 1) for bits in combinations(range(BITS), n)]
    signed = F.array(*[F.lit(f - (1 << BITS) if f >> (BITS - 1) else f).cast("long") for f in flips])
    variants = (
        fingerprints.select(F.col(column).alias("src")).distinct()
        .select("src", F.explode(signed).alias("flip"))
        .select("src", F.col("src").bitwiseXOR(F.col("flip")).alias("variant"))
        .repartition("variant")
    )
    met = variants.groupBy("variant").agg(F.min("src").alias("dst"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return (
        variants.join(met.hint("shuffle_hash"), "variant")
        .where((F.col("src") != F.col("dst")) & (F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits))
        .select("src", "dst").distinct()
    )


def near_duplicates(
    documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row per document: ``key``, ``text_hash``, ``fingerprint``, ``group_fingerprint``, ``component_id``.

    Documents whose fingerprints are linked, directly or over others, share a component,
    named by its smallest key; ``group_fingerprint`` is the same for all of them and only
    for them, even where keys repeat.
    """
    checkpoint_root(documents.sparkSession)
    rows = documents.select(
        F.col(key), F.xxhash64(text).alias("text_hash"), fingerprint(F.col(text), words).alias("fingerprint")
    ).checkpoint()
    roots = component_roots(close_pairs(rows, max_bits=max_bits))
    groups = (
        rows.groupBy("fingerprint").agg(F.min(key).alias("low"))
        .join(roots, F.col("fingerprint") == F.col("src"), "left")
        .select("fingerprint", "low", F.coalesce("dst", "fingerprint").alias("group_fingerprint"))
    )
    names = groups.groupBy("group_fingerprint").agg(F.min("low").alias("component_id"))
    return rows.join(groups.join(names, "group_fingerprint").drop("low"), "fingerprint").select(
        key, "text_hash", "fingerprint", "group_fingerprint", "component_id"
    )


def one_per_group(documents: DataFrame, key: str = "doc_id", text: str = "text", **options: int) -> DataFrame:
    """The documents without near duplicates: of each group, the one with the smallest key stays."""
    order = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("id"), F.col("text_hash"))
    best = near_duplicates(documents, key, text, **options).groupBy("group_fingerprint").agg(F.min(order).alias("best"))
    best = best.select(F.col("best.id").alias("id__"), F.col("best.text_hash").alias("hash__"))
    same = F.col(key).eqNullSafe(F.col("id__")) & (F.xxhash64(text) == F.col("hash__"))
    # Rows repeated as a whole all match; one of them stays.
    return documents.join(best, same).dropDuplicates(["id__", "hash__"]).drop("id__", "hash__")
