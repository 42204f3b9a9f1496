"""Member-mix breakdowns: by store type, by region, by band, between ranges, quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loyalmix import config
from loyalmix.schemas import AMOUNT
from loyalmix.functions.expressions import mix_band, store_type_label
from loyalmix.operators.sales import resum_aggregates, store_range_sums, with_ratio
from loyalmix.operators.stores import kpi_aggregates, weighted_mix
from loyalmix.storage import checkpoint_root


def type_daily_mix(store_days: DataFrame) -> DataFrame:
    """Measures per business date and store-type label, re-summed from store-days."""
    grouped = store_days.withColumn("store_type", store_type_label("store_type")).groupBy(
        "biz_date", "store_type"
    )
    sums = grouped.agg(*resum_aggregates(), F.count(F.lit(1)).cast("long").alias("stores"))
    return with_ratio(sums).select(
        "biz_date", "store_type", "total_amount", "member_amount", "member_ratio",
        "order_count", "stores",
    )


def rolling_mix(store_days: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day measures and member mix for every store-day.

    A range window over each store's days (one row per calendar day at most, so no
    store forms a large group): the sums cover the store-days from ``days - 1`` days
    before through the row's own date, and the ratio is recomputed from those sums.
    """
    trailing = (
        Window.partitionBy("shop_code")
        .orderBy(F.unix_date("biz_date"))
        .rangeBetween(-(days - 1), 0)
    )
    rolled = store_days.select(
        "biz_date",
        "shop_code",
        F.sum("total_amount").over(trailing).cast(AMOUNT).alias("total_amount"),
        F.sum("member_amount").over(trailing).cast(AMOUNT).alias("member_amount"),
        F.sum("order_count").over(trailing).cast("long").alias("order_count"),
        F.count(F.lit(1)).over(trailing).cast("long").alias("days_with_orders"),
    )
    return with_ratio(rolled).select(
        "biz_date", "shop_code", "total_amount", "member_amount", "member_ratio", "order_count",
        "days_with_orders",
    )


def area_range_mix(store_rows: DataFrame) -> DataFrame:
    """Measures per store region (NULL area is one group), re-summed from store rows."""
    sums = store_rows.groupBy("area").agg(
        *resum_aggregates(), F.count(F.lit(1)).cast("long").alias("stores")
    )
    return with_ratio(sums).select(
        "area", "total_amount", "member_amount", "member_ratio", "order_count", "stores"
    )


def band_summary(view: DataFrame) -> DataFrame:
    """Stores, sales and weighted mix in each of the ten mix bands, empty bands included.

    The band list is a fixed ten-row table, so joining it is a bounded broadcast.
    """
    spark: SparkSession = view.sparkSession
    per_band = (
        view.withColumn("band", mix_band("mix"))
        .groupBy("band")
        .agg(*kpi_aggregates())
        .select(
            "band",
            F.col("store_count").alias("stores"),
            F.col("_sa").cast("double").alias("amt_sum"),
            weighted_mix().alias("weighted_mix"),
        )
    )
    bands = spark.range(len(config.MIX_BAND_COLORS)).select(F.col("id").cast("int").alias("band"))
    return bands.join(per_band, "band", "left").select(
        "band",
        F.coalesce("stores", F.lit(0)).cast("long").alias("stores"),
        F.coalesce("amt_sum", F.lit(0.0)).alias("amt_sum"),
        F.coalesce("weighted_mix", F.lit(0.0)).alias("weighted_mix"),
    )


def store_mix_change(view_a: DataFrame, view_b: DataFrame) -> DataFrame:
    """Mix and sales of each store in two ranges, and the change of mix from A to B."""
    a = view_a.select("store_id", F.col("mix").alias("mix_a"), F.col("amt").alias("amt_a"))
    b = view_b.select("store_id", F.col("mix").alias("mix_b"), F.col("amt").alias("amt_b"))
    return a.join(b, "store_id", "full_outer").select(
        "store_id", "mix_a", "mix_b", "amt_a", "amt_b",
        (F.col("mix_b") - F.col("mix_a")).alias("change"),
    )


def approx_mix_quantiles(
    view: DataFrame,
    probabilities: Sequence[float] = (0.1, 0.25, 0.5, 0.75, 0.9),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate percentiles of store mix (one row per probability; none when empty).

    ``percentile_approx`` keeps a bounded sketch per task and merges them, so the cost
    does not grow with the number of stores; its rank error is at most 1 / accuracy.
    """
    probs = [float(p) for p in probabilities]
    q = view.agg(
        F.percentile_approx("mix", F.array(*[F.lit(p) for p in probs]), accuracy).alias("q")
    )
    return q.where(F.col("q").isNotNull()).select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("q")))
    ).select(F.col("col.p").alias("p"), F.col("col.q").alias("value"))



def mix_change_drivers(orders_a: DataFrame, orders_b: DataFrame) -> DataFrame:
    """Each store's part in the change of the chain's member share between two sets of orders.

    ``effect`` is in percentage points and adds up to the whole change. ``mix_effect`` is what
    the store's own share changed, at its mean weight; ``weight_effect`` is the rest, from
    stores gaining or losing weight. All are NULL if either set has no sales.
    """
    sums = [
        store_range_sums(orders).select("shop_code", F.col("total_amount").alias(f"total_{x}"), F.col("member_amount").alias(f"member_{x}"))
        for x, orders in (("a", orders_a), ("b", orders_b))
    ]
    names = ["total_a", "member_a", "total_b", "member_b"]
    checkpoint_root(orders_a.sparkSession)
    stores = sums[0].join(sums[1], "shop_code", "full_outer").select(
        "shop_code", *[F.coalesce(n, F.lit(0)).cast(AMOUNT).alias(n) for n in names]
    ).checkpoint()
    total_a, member_a, total_b, member_b = (float(x or 0) for x in stores.agg(*[F.sum(n) for n in names]).first())
    if not total_a or not total_b:
        return stores.select("*", *[F.lit(None).cast("double").alias(n) for n in ("effect", "mix_effect", "weight_effect")])
    share = 50 * (member_a / total_a + member_b / total_b)
    t_a, m_a, t_b, m_b = (F.col(n).cast("double") for n in names)
    weight_a, weight_b = t_a / total_a, t_b / total_b
    effect = 100 * (m_b / total_b - m_a / total_a) - share * (weight_b - weight_a)
    own = F.when((t_a == 0) | (t_b == 0), F.lit(0.0)).otherwise(50 * (weight_a + weight_b) * (F.try_divide(m_b, t_b) - F.try_divide(m_a, t_a)))
    rounded = lambda c, name: (F.round(c, 6) + 0.0).alias(name)
    return stores.select("*", rounded(effect, "effect"), rounded(own, "mix_effect"), rounded(effect - own, "weight_effect"))
