"""Consistency checks between the ways the same measures can be computed.

Each returns one row per compared key with both sides and a ``matches`` flag (or only
the differing keys), so a job can assert on it or publish it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalmix.functions.expressions import has_visible_char
from loyalmix.schemas import AMOUNT


def store_overall_reconcile(store_days: DataFrame, overall_days: DataFrame) -> DataFrame:
    """Per date of the chain-wide table: summed store-day measures against it."""
    summed = store_days.groupBy("biz_date").agg(
        F.sum("total_amount").cast(AMOUNT).alias("store_total"),
        F.sum("order_count").cast("long").alias("store_count"),
    )
    overall = overall_days.select(
        "biz_date",
        F.col("total_amount").alias("overall_total"),
        F.col("order_count").alias("overall_count"),
    )
    return overall.join(summed, "biz_date", "left").select(
        "biz_date",
        "store_total",
        "overall_total",
        "store_count",
        "overall_count",
        (
            F.col("store_total").eqNullSafe(F.col("overall_total"))
            & F.col("store_count").eqNullSafe(F.col("overall_count"))
        ).alias("matches"),
    )


def offline_live_reconcile(store_days: DataFrame, range_rows: DataFrame) -> DataFrame:
    """Per visible store code: range totals summed from store-days against totals
    computed straight from orders; NULL on a side that lacks the code."""
    daily = (
        store_days.where(has_visible_char("shop_code"))
        .groupBy("shop_code")
        .agg(
            F.sum("total_amount").cast(AMOUNT).alias("daily_total"),
            F.sum("order_count").cast("long").alias("daily_count"),
        )
    )
    ranged = range_rows.where(has_visible_char("shop_code")).select(
        "shop_code",
        F.col("total_amount").alias("range_total"),
        F.col("order_count").alias("range_count"),
    )
    return daily.join(ranged, "shop_code", "full_outer").select(
        "shop_code",
        "daily_total",
        "range_total",
        "daily_count",
        "range_count",
        (
            F.col("daily_total").eqNullSafe(F.col("range_total"))
            & F.col("daily_count").eqNullSafe(F.col("range_count"))
        ).alias("matches"),
    )


def stale_store_days(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Stored store-days whose orders are gone ('no_orders') or whose total or count
    changed ('changed'); recomputed keys absent from the stored table are not reported."""
    keys = ["biz_date", "shop_code"]
    s = stored.select(
        *keys, F.col("total_amount").alias("stored_total"), F.col("order_count").alias("stored_count")
    )
    c = current.select(
        *keys,
        F.col("total_amount").alias("current_total"),
        F.col("order_count").alias("current_count"),
        F.lit(True).alias("_present"),
    )
    joined = s.join(c, keys, "left")
    reason = (
        F.when(F.col("_present").isNull(), F.lit("no_orders"))
        .when(
            ~F.col("stored_total").eqNullSafe(F.col("current_total"))
            | ~F.col("stored_count").eqNullSafe(F.col("current_count")),
            F.lit("changed"),
        )
    )
    return (
        joined.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(*keys, "stored_total", "current_total", "stored_count", "current_count", "reason")
    )


def replay_drift(replayed: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Store-days on which two versions of the table disagree, and the orders missed."""
    keys = ["biz_date", "shop_code"]
    r = replayed.select(
        *keys, F.col("total_amount").alias("replay_total"), F.col("order_count").alias("replay_count"),
        F.lit(True).alias("_r"),
    )
    f = recomputed.select(
        *keys, F.col("total_amount").alias("full_total"), F.col("order_count").alias("full_count"),
        F.lit(True).alias("_f"),
    )
    joined = r.join(f, keys, "full_outer")
    differs = (
        F.col("_r").isNull()
        | F.col("_f").isNull()
        | ~F.col("replay_total").eqNullSafe(F.col("full_total"))
        | ~F.col("replay_count").eqNullSafe(F.col("full_count"))
    )
    return joined.where(differs).select(
        *keys,
        "replay_total",
        "full_total",
        "replay_count",
        "full_count",
        (F.coalesce("full_count", F.lit(0)) - F.coalesce("replay_count", F.lit(0)))
        .cast("long")
        .alias("late_orders"),
    )
