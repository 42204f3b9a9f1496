"""Report order as a column: a 1-based ``position`` computed without a single-task sort.

Sorted reports are returned with an explicit rank so that any consumer (a writer, a
comparison, a dashboard) can restore the order. Ranking all rows with an unpartitioned
window would pull the whole table into one task, so the rank is built the distributed
way: a range-partitioned sort, a per-partition row count, and a running offset over
those counts (one row per partition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loyalmix.storage import checkpoint_root


def with_position(df: DataFrame, *order: Column | str, name: str = "position") -> DataFrame:
    """Add ``name``, the 1-based rank of each row in the total order ``order``.

    ``order`` must be a total order (end it with the key) for the rank to be unique.
    The sorted rows are checkpointed to the session's checkpoint folder, so the
    partition layout the offsets refer to cannot change if a task is recomputed.
    """
    checkpoint_root(df.sparkSession)
    ordered = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = ordered.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    # One row per partition: a tiny table, so an unpartitioned running sum is fine here.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("long"))
        .drop("_part", "_row", "_first", "_offset")
    )
