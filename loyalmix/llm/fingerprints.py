"""Document fingerprints: bottom-k sketches of word-shingle hashes.

A fingerprint is the ascending array of the ``size`` smallest distinct 64-bit hashes of a
text's word shingles. Sketches merge (the bottom-k of a union is the bottom-k of the
merged sketches), and two sketches estimate resemblance, containment and the number of
distinct shingles without the texts. Everything here is a column expression or a
DataFrame transformation; no Python runs on the executors.

Defined results: a null text counts as empty; an empty text has an empty fingerprint; a
text of fewer words than a shingle is one shingle. Two empty fingerprints resemble each
other fully (1), an empty and a non-empty one not at all (0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What separates words: ASCII space and tab to carriage return.
WORD_BREAK = r"[\x20\x09-\x0D]+"
SHINGLE_WORDS = 5
SKETCH_SIZE = 128
LOWEST_ID = -(2**63)


def with_fingerprint(
    df: DataFrame, text: str, name: str, words: int = SHINGLE_WORDS, size: int = SKETCH_SIZE
) -> DataFrame:
    """Add ``name``, the fingerprint of column ``text``."""
    hashes = f"{name}__word_hashes"
    split = F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), WORD_BREAK), "")
    df = df.withColumn(hashes, F.transform(split, lambda w: F.xxhash64(w)))
    h = F.col(hashes)
    shingles = (
        F.when(
            F.size(h) >= words,
            F.transform(
                F.slice(h, 1, F.greatest(F.size(h) - (words - 1), F.lit(0))),
                lambda first, i: F.xxhash64(first, *[F.get(h, i + j) for j in range(1, words)]),
            ),
        )
        .when(F.size(h) > 0, F.array(F.xxhash64(h)))
        .otherwise(F.array().cast("array<bigint>"))
    )
    return df.withColumn(name, F.slice(F.sort_array(F.array_distinct(shingles)), 1, size)).drop(hashes)


def merged(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """The fingerprint of two parts taken together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def merge_by(df: DataFrame, keys: list[str], fingerprint: str, size: int = SKETCH_SIZE) -> DataFrame:
    """One fingerprint per group of ``keys``, merged from the parts' fingerprints.

    Each map task keeps only its ``size`` smallest hashes of a group before the shuffle,
    so a group holding most of the rows stays small. Groups whose parts are all empty
    have no row.
    """
    smallest = Window.partitionBy(*keys).orderBy("hash__")
    return (
        df.select(*keys, F.explode(fingerprint).alias("hash__"))
        .distinct()
        .withColumn("rank__", F.row_number().over(smallest))
        .where(F.col("rank__") <= size)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("hash__")).alias(fingerprint))
    )


def resemblance(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of distinct shingles of either text that both have (0 to 1)."""
    union = merged(a, b, size)
    common = F.size(F.array_intersect(union, F.array_intersect(a, b)))
    return F.when(F.size(union) == 0, F.lit(1.0)).otherwise(common / F.size(union))


def distinct_shingles(a: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    reach = (F.element_at(a, -1).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / reach)


def containment(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of ``a``'s distinct shingles that ``b`` has too (0 to 1)."""
    both = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), both / distinct_shingles(a, size)))


def as_text(a: Column) -> Column:
    """A fingerprint as a string: 16 hexadecimal digits per hash."""
    return F.lower(F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), ""))


def _blocks(df: DataFrame, blocks: int) -> tuple[Column, list[int | None], list[int | None]]:
    """Cut the id range into about even blocks: the block of an id, each block's lowest
    id, and the block before each. Only these few numbers per block reach the driver."""
    cuts = [i / blocks for i in range(1, blocks)]
    found = df.agg(F.percentile_approx("order_id", cuts, 20 * blocks).alias("c")).first().c if cuts else []
    bounds = sorted(set(found or []))
    steps = [1 << k for k in reversed(range(len(bounds).bit_length()))]
    edges = F.array(*[F.lit(x).cast("long") for x in bounds]).cast("array<bigint>")
    # Binary search: how many bounds are at or below the id.
    block = F.aggregate(
        F.array(*[F.lit(s) for s in steps or [1]]),
        F.lit(0),
        lambda at, step: F.when(
            (at + step <= len(bounds)) & (F.get(edges, at + step - 1) <= F.col("order_id")), at + step
        ).otherwise(at),
    )
    lowest = {r.block: r.low for r in df.groupBy(block.alias("block")).agg(F.min("order_id").alias("low")).collect()}
    used = sorted(lowest)
    before = {b: used[i - 1] for i, b in enumerate(used)}
    size = len(bounds) + 1
    return block, [lowest.get(b) for b in range(size)], [before.get(b) for b in range(size)]


def with_next_document(df: DataFrame, key: str, columns: dict[str, str], prepare=lambda df: df) -> DataFrame:
    """Add, for each new name in ``columns``, the named column of the next row by ``key``.

    The last row gets the first one's. Rows without a key sort first, repeated keys sort
    by text. Rows are shuffled once, to blocks of neighbouring keys; each block also gets
    a guest copy of the row that follows it. ``prepare`` runs after that shuffle, for
    columns that are too large to shuffle.
    """
    spark = df.sparkSession
    df = df.withColumn("order_id", F.coalesce(F.col(key).cast("long"), F.lit(LOWEST_ID)))
    block, lowest, before = _blocks(df.select("order_id"), 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    longs = lambda xs: F.array(*[F.lit(x).cast("long") for x in xs])
    df = df.withColumn("block", block)
    own = F.struct(F.col("block").cast("long").alias("at"), F.lit(False).alias("guest"))
    guest = F.struct(F.get(longs(before), F.col("block")).alias("at"), F.lit(True).alias("guest"))
    starts = F.get(longs(lowest), F.col("block")) == F.col("order_id")
    df = df.withColumn("seat", F.explode(F.when(starts, F.array(own, guest)).otherwise(F.array(own))))
    df = prepare(df.select("*", "seat.at", "seat.guest").drop("seat", "block").repartition("at"))
    by = Window.partitionBy("at").orderBy("guest", "order_id", "text")
    following = {new: F.lead(old).over(by) for new, old in columns.items()}
    return df.withColumns(following).where(~F.col("guest")).drop("at", "guest", "order_id")
