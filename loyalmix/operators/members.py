"""Loyalty members over time: who comes back, and what each member's purchases look like."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loyalmix.functions.expressions import is_member, member_ratio, micros_of
from loyalmix.schemas import AMOUNT

#: Orders are compared within days, so that a card used for very many orders is spread out.
SECONDS_PER_BLOCK = 86_400


def member_retention(qualifying: DataFrame) -> DataFrame:
    """Members of each starting month who buy again in later months.

    ``qualifying`` has ``biz_date``, ``member_id`` and ``price``. A member's cohort is the
    month of the first order among them. Orders are summed to one row per member and month
    before anything else is compared.
    """
    monthly = (
        qualifying.where(is_member("member_id"))
        .groupBy(F.trim("member_id").alias("member"), F.trunc("biz_date", "month").alias("month"))
        .agg(F.sum("price").alias("amount"))
    )
    cohorts = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("member")))
    counted = cohorts.groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("members"), F.sum("amount").cast(AMOUNT).alias("total_amount")
    )
    # Every member of a cohort has an order in its first month. One row per pair of months is left here.
    first = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("members")))
    sized = counted.withColumn("cohort_size", first.over(Window.partitionBy("cohort_month")))
    exact = lambda name: F.col(name).cast("decimal(20,0)")
    return sized.select(
        "cohort_month", "month", "members", "cohort_size",
        member_ratio(exact("members"), exact("cohort_size")).alias("retention"), "total_amount",
    )


def _clashes(orders: DataFrame, minutes: int) -> DataFrame:
    """Orders with ``clash``: the member has an order at another store within ``minutes``.

    Around each order, all of the member's orders are counted and those at its own store;
    if the numbers differ, there is another store. Orders close to the end of a block are
    also shown to the next one, as guests.
    """
    reach = 60 * minutes
    blocks = max(SECONDS_PER_BLOCK, reach)
    rows = orders.withColumn("at", micros_of("created_at"))
    block = lambda micros: F.floor(micros / (blocks * 1_000_000)).cast("long")
    own, around = block(F.col("at")), [block(F.col("at") + side * reach * 1_000_000) for side in (-1, 1)]
    shown = rows.withColumn("own", own).withColumn("block", F.explode(F.array_distinct(F.array(own, *around))))
    near = lambda *keys: Window.partitionBy("member_id", "block", *keys).orderBy("at").rangeBetween(
        -reach * 1_000_000, reach * 1_000_000
    )
    counted = shown.withColumn("all_near", F.count(F.lit(1)).over(near())).withColumn(
        "same_near", F.count(F.lit(1)).over(near("shop_code"))
    )
    return counted.where(F.col("block") == F.col("own")).withColumn("clash", F.col("all_near") > F.col("same_near"))


def member_profile(orders: DataFrame, minutes: int = 10) -> DataFrame:
    """One record per member of cleaned ``orders`` (each with a member ID).

    ``clashes`` counts orders with another of the same member at a different store within
    ``minutes``: a sign that several people share the card. The main store is the one with
    most orders, the first in text order among equals.
    """
    per_store = _clashes(orders, minutes).groupBy("member_id", "shop_code").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("amount"), F.min("biz_date").alias("first"),
        F.max("biz_date").alias("last"), F.count_if("clash").alias("clashes"),
    )
    return per_store.groupBy("member_id").agg(
        F.min("first").alias("first_date"), F.max("last").alias("last_date"), F.sum("n").alias("order_count"),
        F.sum("amount").cast(AMOUNT).alias("total_amount"), F.count(F.lit(1)).alias("stores"),
        F.min(F.struct((-F.col("n")).alias("fewest"), "shop_code")).alias("main"), F.sum("clashes").alias("clashes"),
    ).select("member_id", "first_date", "last_date", "order_count", "total_amount", "stores", F.col("main.shop_code").alias("main_store"), "clashes")
