"""Connected components of a graph given as an edge table, found without leaving Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalmix.storage import checkpoint_root


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    low = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("low"))
    return both.join(low, "src").where(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    low = edges.groupBy("src").agg(F.min("dst").alias("low"))
    return (
        edges.join(low, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        .where(F.col("src") != F.col("dst"))
        .unionByName(low.select("src", F.col("low").alias("dst")))
        .distinct()
    )


def component_roots(edges: DataFrame) -> DataFrame:
    """``src``, ``dst`` for every linked node but its component's smallest, which is ``dst``.

    ``edges`` has ``src`` and ``dst`` in either direction. The two star steps alternate
    until nothing changes, in a number of rounds that grows with the logarithm of the
    size. Each round's edges are checkpointed; the driver sees one checksum per round.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    ).distinct().checkpoint()
    last = None
    while True:
        edges = _small_star(_large_star(edges)).checkpoint()
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == last or not state[0]:
            return edges
        last = state
