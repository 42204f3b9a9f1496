"""Loyalty-member sales measures aggregated from orders.

All aggregates share four measures over *qualifying* orders (completed status, a store
code that is not NULL and not excluded):

* ``total_amount``  - sum of price, NULL prices skipped (NULL when all are NULL)
* ``member_amount`` - sum of price over member orders, 0 for other orders
* ``member_ratio``  - member_amount * 100 / total_amount, 2 places, NULL for a 0 total
* ``order_count``   - qualifying rows, NULL prices and repeated rows included

Aggregation is partial on the map side, so a store holding a large share of all orders
reaches the shuffle as one row per task. Store dimensions are joined afterwards, onto
one row per store-day or store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loyalmix import config
from loyalmix.schemas import AMOUNT
from loyalmix.functions.expressions import (
    business_date,
    has_visible_char,
    is_member,
    member_ratio,
)
from loyalmix.sources.dimensions import Dimensions, attach_store_attributes
from loyalmix.sources.orders import restrict_orders

def filter_status(orders: DataFrame, status: str = config.COMPLETED_STATUS) -> DataFrame:
    """Orders with exactly this status text ('20 ' is not '20')."""
    return orders.where(F.col("status") == status)


def exclude_shops(orders: DataFrame, codes: tuple[str, ...] = config.EXCLUDED_SHOP_CODES) -> DataFrame:
    """Drop the excluded store codes and NULL codes; '' and ' ' stay."""
    shop = F.col("shop_code")
    return orders.where(shop.isNotNull() & ~shop.isin(*codes))


def qualifying_orders(
    orders: DataFrame,
    start: dt.date | None,
    end: dt.date | None,
    status: str = config.COMPLETED_STATUS,
    excluded: tuple[str, ...] = config.EXCLUDED_SHOP_CODES,
    offset_hours: int = config.LOCAL_OFFSET_HOURS,
) -> DataFrame:
    """Completed orders of real stores with local business date in ``[start, end)``.

    Codes compare as exact text: '' and ' ' are stores, lower-case or padded codes are
    different stores, and NULL codes are dropped.
    """
    windowed = restrict_orders(orders, start, end, None, offset_hours)
    return exclude_shops(filter_status(windowed, status), excluded).withColumn(
        "biz_date", business_date("created_at", offset_hours)
    )


def measure_aggregates() -> list:
    price = F.col("price")
    return [
        F.sum(price).alias("total_amount"),
        F.sum(F.when(is_member("member_id"), price).otherwise(F.lit(0))).alias("member_amount"),
        F.count(F.lit(1)).alias("order_count"),
    ]


def resum_aggregates() -> list:
    """Measures re-summed from already aggregated rows (NULL adds nothing)."""
    return [
        F.sum("total_amount").cast(AMOUNT).alias("total_amount"),
        F.sum("member_amount").cast(AMOUNT).alias("member_amount"),
        F.sum("order_count").cast("long").alias("order_count"),
    ]


def with_ratio(df: DataFrame) -> DataFrame:
    return df.withColumn("member_ratio", member_ratio("member_amount", "total_amount"))


def store_day_sums(qualifying: DataFrame) -> DataFrame:
    """Measures per (biz_date, shop_code), without ratio or dimensions."""
    return qualifying.groupBy("biz_date", "shop_code").agg(*measure_aggregates())


def store_range_sums(qualifying: DataFrame) -> DataFrame:
    """Measures per store over all given orders, without ratio or dimensions."""
    return qualifying.groupBy("shop_code").agg(*measure_aggregates())


STORE_DAILY_BATCH_COLUMNS = [
    "biz_date", "shop_code", "store_type", "shop_name", "total_amount", "member_amount",
    "member_ratio", "order_count", "area", "addr1", "addr2", "addr3", "phone",
    "opening_time", "lon", "lat", "is_enable", "is_delivery", "sms_addr",
]


def enrich_store_days(sums: DataFrame, dims: Dimensions) -> DataFrame:
    """Store-day sums with ratio and the full set of store attributes, in table order."""
    return attach_store_attributes(with_ratio(sums), dims, "full").select(
        *STORE_DAILY_BATCH_COLUMNS
    )


def store_daily(orders: DataFrame, dims: Dimensions, start: dt.date, end: dt.date) -> DataFrame:
    """Measures per local business date and store over ``[start, end)``, with store
    name, type and location. Store-days without qualifying orders have no row."""
    return enrich_store_days(store_day_sums(qualifying_orders(orders, start, end)), dims)


def overall_from_store_days(sums: DataFrame) -> DataFrame:
    """Chain-wide day measures re-summed from store-day sums (all codes included)."""
    return with_ratio(sums.groupBy("biz_date").agg(*resum_aggregates())).select(
        "biz_date", "total_amount", "member_amount", "member_ratio", "order_count"
    )


def overall_daily(orders: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Chain-wide measures per local business date over ``[start, end)``; no dimensions."""
    sums = qualifying_orders(orders, start, end).groupBy("biz_date").agg(*measure_aggregates())
    return with_ratio(sums).select(
        "biz_date", "total_amount", "member_amount", "member_ratio", "order_count"
    )


RANGE_COLUMNS = [
    "shop_code", "store_type", "shop_name", "total_amount", "member_amount", "member_ratio",
    "order_count", "area", "addr1", "lon", "lat",
]


def store_range(orders: DataFrame, dims: Dimensions, start: dt.date, end: dt.date) -> DataFrame:
    """Measures per store over the inclusive local range ``[start, end]``, with name,
    type, area, first address line and coordinates."""
    qualifying = qualifying_orders(orders, start, end + dt.timedelta(days=1))
    sums = with_ratio(store_range_sums(qualifying))
    return attach_store_attributes(sums, dims, "range").select(*RANGE_COLUMNS)


def range_order() -> list:
    """Report order of store rows: lowest member ratio first, missing ratios first."""
    return [F.col("member_ratio").asc_nulls_first(), F.col("shop_code").asc()]


def overall_range(orders: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One row of chain-wide measures over the inclusive local range ``[start, end]``.

    With no qualifying order the amounts and ratio are NULL and the count is 0.
    """
    qualifying = qualifying_orders(orders, start, end + dt.timedelta(days=1))
    return with_ratio(qualifying.agg(*measure_aggregates())).select(
        "total_amount", "member_amount", "member_ratio", "order_count"
    )


# ---- on-demand report --------------------------------------------------------------------


def live_report_stores(range_rows: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Display-ready store rows of a range report.

    Codes without a visible character are dropped; missing text becomes '', missing
    amounts and ratios 0, and zero coordinates NULL (each on its own). The type code
    keeps '0'. The range is echoed as ISO text. ``member_ratio`` is kept for ordering.
    """
    zero = F.lit(0.0)
    return range_rows.where(has_visible_char("shop_code")).select(
        F.col("shop_code").alias("sc"),
        F.coalesce("store_type", F.lit("")).alias("st"),
        F.coalesce("shop_name", F.lit("")).alias("sn"),
        F.coalesce(F.col("total_amount").cast("double"), zero).alias("ta"),
        F.coalesce(F.col("member_amount").cast("double"), zero).alias("ma"),
        F.coalesce(F.col("member_ratio"), zero).alias("mr"),
        F.col("order_count").alias("oc"),
        F.coalesce("addr1", F.lit("")).alias("addr"),
        F.nullif(F.col("lon"), zero).alias("lon"),
        F.nullif(F.col("lat"), zero).alias("lat"),
        F.lit(start.isoformat()).alias("range_from"),
        F.lit(end.isoformat()).alias("range_to"),
        F.col("member_ratio"),
    )


def live_report_overall(overall_row: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """The chain-wide total of a range report, zeros instead of NULLs, range echoed."""
    zero = F.lit(0.0)
    return overall_row.select(
        F.coalesce(F.col("total_amount").cast("double"), zero).alias("ta"),
        F.coalesce(F.col("member_amount").cast("double"), zero).alias("ma"),
        F.coalesce(F.col("member_ratio"), zero).alias("mr"),
        F.coalesce(F.col("order_count"), F.lit(0)).cast("long").alias("oc"),
        F.lit(start.isoformat()).alias("range_from"),
        F.lit(end.isoformat()).alias("range_to"),
    )


def require_dates(start: dt.date | None, end: dt.date | None) -> tuple[dt.date, dt.date]:
    """Reject a report request that lacks either date."""
    if start is None or end is None:
        raise ValueError("a range report needs both a start and an end date")
    return start, end


# ---- how late orders arrive ----------------------------------------------------------------


def day_completeness(qualifying: DataFrame) -> DataFrame:
    """How complete a business day is after each number of days.

    ``delay`` is the number of local days from an order's business date to its last change.
    The shares count the orders, and their amount, with this delay or a shorter one.
    """
    changed = business_date("updated_at")
    delays = qualifying.groupBy(F.greatest(F.datediff(changed, "biz_date"), F.lit(0)).alias("delay")).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("price").cast(AMOUNT).alias("total_amount")
    )
    # One row per delay is left: at most one for each day of the history.
    every = Window.orderBy("delay").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    until = Window.orderBy("delay").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    exact = lambda c: c.cast("decimal(20,0)")
    orders, amount = F.sum("order_count"), F.sum("total_amount")
    reached = F.when(amount.over(every).isNotNull(), F.coalesce(amount.over(until), F.lit(0)).cast(AMOUNT))
    return delays.select(
        "delay", "order_count", "total_amount",
        member_ratio(exact(orders.over(until)), exact(orders.over(every))).alias("orders_percent"),
        member_ratio(reached, amount.over(every).cast(AMOUNT)).alias("amount_percent"),
    )
