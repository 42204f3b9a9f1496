"""Publish the daily tables as compact JSON, and read publications back.

A publication folder holds three JSON Lines datasets written by Spark, each with an
explicit schema on the way back in:

* ``store_daily/``   - compact store-day records, in (d, sc) order
* ``overall_daily/`` - compact chain-wide day records, in date order
* ``meta/``          - one summary record

NULL fields are written as ``null`` and non-ASCII text is not escaped. The records are
written in report order: the range-partitioned sort puts the smallest keys in the first
part file, so reading the parts in name order gives position order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalmix import schemas
from loyalmix.operators.stores import compact_overall_rows, compact_store_rows

JSON_OPTIONS = {"ignoreNullFields": "false", "encoding": "UTF-8"}


def export_meta(store_rows: DataFrame, now: dt.datetime) -> DataFrame:
    """Summary of the exported store records: first and last date (NULL when none),
    distinct stores and distinct dates; the export time as second-precision text."""
    return store_rows.agg(
        F.min("d").alias("min_date"),
        F.max("d").alias("max_date"),
        F.lit(now.strftime("%Y-%m-%d %H:%M:%S")).alias("exported_at"),
        F.count_distinct("sc").cast("long").alias("store_count"),
        F.count_distinct("d").cast("long").alias("day_count"),
    )


def store_row_order() -> list:
    return [F.col("d").asc(), F.col("sc").asc()]


def _write_json(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").options(**JSON_OPTIONS).json(path)


def write_export(
    store_daily: DataFrame, overall_daily: DataFrame, path: str, now: dt.datetime
) -> DataFrame:
    """Write store, overall and summary records under ``path``; return the summary
    record as written (read back from the folder)."""
    store_rows = compact_store_rows(store_daily)
    overall_rows = compact_overall_rows(overall_daily)
    _write_json(store_rows.orderBy(*store_row_order()), f"{path}/store_daily")
    _write_json(overall_rows.orderBy("d"), f"{path}/overall_daily")
    spark = store_daily.sparkSession
    # The summary is computed from the written records, so it describes exactly them.
    written = spark.read.schema(schemas.EXPORT_STORE).json(f"{path}/store_daily")
    _write_json(export_meta(written, now).coalesce(1), f"{path}/meta")
    return read_export(spark, path)[2]


def read_export(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Store records, overall records and the summary of a publication, typed."""
    return (
        spark.read.schema(schemas.EXPORT_STORE).json(f"{path}/store_daily"),
        spark.read.schema(schemas.EXPORT_OVERALL).json(f"{path}/overall_daily"),
        spark.read.schema(schemas.EXPORT_META).json(f"{path}/meta"),
    )


# ---- change feed -----------------------------------------------------------------------------------------


def record_changes(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """The records that turn ``old`` into ``new``, with ``change``: added, changed or removed.

    A removed record has only its key. Records that are equal in every column have no row.
    """
    values = [c for c in new.columns if c not in keys]
    side = lambda df, name: df.select(*keys, F.struct(*values).alias(name))
    change = (
        F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed")
        .when(~F.col("before").eqNullSafe(F.col("after")), "changed")
    )
    both = side(old, "before").join(side(new, "after"), keys, "full_outer").withColumn("change", change)
    return both.where(F.col("change").isNotNull()).select(*keys, "change", *[F.col(f"after.{c}").alias(c) for c in values])


def write_changes(
    before: Sequence[DataFrame], after: Sequence[DataFrame], path: str, now: dt.datetime
) -> DataFrame:
    """Write how store and overall records changed, and the new summary; return the store changes as written."""
    store = record_changes(before[0], after[0], ["d", "sc"])
    _write_json(store, f"{path}/store_daily")
    _write_json(record_changes(before[1], after[1], ["d"]), f"{path}/overall_daily")
    _write_json(export_meta(after[0], now).coalesce(1), f"{path}/meta")
    return store.sparkSession.read.schema(store.schema).json(f"{path}/store_daily")
