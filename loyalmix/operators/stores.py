"""Per-store dashboard views and the operators that select from them.

A *store view* has one row per store for a date range (``schemas.STORE_VIEW``). It is
built either from published store-day records (``offline_store_view``) or from the live
range report (``live_store_view``); every filter, KPI, list and map operator takes a view
and returns a DataFrame, so both paths share them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loyalmix import config
from loyalmix.functions.expressions import (
    bar_width,
    build_address,
    calendar_days,
    display_address,
    exact_amount,
    finite_or_zero,
    format_amount,
    format_percent,
    is_finite,
    mix_band,
    rollup_mix,
    round2,
    store_number,
    store_type_label,
)

# ---- published (compact) records ------------------------------------------------------------


def compact_store_rows(daily: DataFrame) -> DataFrame:
    """Store-day records in the published short-key form.

    Accepts a store-day table with ISO-text or date ``biz_date`` and float or decimal
    amounts. Rows whose code is NULL or '' are left out (' ' stays). Amounts, ratio and
    coordinates are rounded to 2 places like Python's ``round``; the three address parts
    become one string.
    """
    return daily.where(F.col("shop_code").isNotNull() & (F.col("shop_code") != "")).select(
        F.col("biz_date").cast("string").alias("d"),
        F.col("shop_code").alias("sc"),
        F.col("store_type").alias("st"),
        F.col("shop_name").alias("sn"),
        round2(F.col("total_amount").cast("double")).alias("ta"),
        round2(F.col("member_amount").cast("double")).alias("ma"),
        round2(F.col("member_ratio").cast("double")).alias("mr"),
        F.col("order_count").cast("long").alias("oc"),
        round2(F.col("lat")).alias("lat"),
        round2(F.col("lon")).alias("lon"),
        build_address("addr1", "addr2", "addr3").alias("addr"),
    )


def compact_overall_rows(overall: DataFrame) -> DataFrame:
    """Chain-wide day records in the published short-key form, rounded to 2 places."""
    return overall.select(
        F.col("biz_date").cast("string").alias("d"),
        round2(F.col("total_amount").cast("double")).alias("ta"),
        round2(F.col("member_amount").cast("double")).alias("ma"),
        round2(F.col("member_ratio").cast("double")).alias("mr"),
        F.col("order_count").cast("long").alias("oc"),
    )


def in_date_range(rows: DataFrame, start: dt.date, end: dt.date, column: str = "d") -> DataFrame:
    """Records with ``start <= d <= end`` (ISO text compares like dates)."""
    return rows.where(F.col(column).between(start.isoformat(), end.isoformat()))


def observed_day_count(rows: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One row: distinct dates with any record in the range, across all stores, at least 1."""
    return in_date_range(rows, start, end).agg(
        F.greatest(F.lit(1), F.count_distinct("d")).cast("long").alias("day_count")
    )


def first_attributes(rows: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Each store's name, type, coordinates and address from its earliest date in range."""
    first = F.min_by(F.struct("sn", "st", "lat", "lon", "addr"), "d")
    return (
        in_date_range(rows, start, end)
        .groupBy("sc")
        .agg(F.min("d").alias("first_d"), first.alias("_f"))
        .select("sc", "first_d", "_f.sn", "_f.st", "_f.lat", "_f.lon", "_f.addr")
    )


def _view_columns(
    store_id: Column,
    address: Column,
    lat: Column,
    lng: Column,
    mix: Column,
    tc: Column,
    tc_daily: Column,
    amt: Column,
    amt_daily: Column,
    store_type: Column,
    shop_name: Column,
) -> list[Column]:
    null = F.lit(None).cast("double")
    return [
        store_id.alias("store_id"),
        address.alias("address"),
        lat.alias("lat"),
        lng.alias("lng"),
        mix.alias("mix"),
        null.alias("phone_mix"),
        null.alias("qr_mix"),
        null.alias("coupon_mix"),
        tc.cast("long").alias("tc"),
        tc_daily.cast("double").alias("tc_daily"),
        amt.cast("double").alias("amt"),
        amt_daily.cast("double").alias("amt_daily"),
        store_type.alias("store_type"),
        F.lit("").alias("hardware"),
        shop_name.alias("shop_name"),
    ]


def offline_store_view(rows: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per-store view of an inclusive range, rolled up from compact store-day records.

    Amounts and counts are summed exactly (NULL adds 0) and the mix is recomputed from
    the sums, never averaged. Attributes come from each store's earliest record in
    range. Daily averages divide by the dates observed in range across all stores; that
    count is a scalar subquery, evaluated once.
    """
    in_range = in_date_range(rows, start, end)
    day_count = in_range.agg(F.greatest(F.lit(1), F.count_distinct("d"))).scalar()
    sums = in_range.groupBy("sc").agg(
        F.sum(F.coalesce(exact_amount("ta"), F.lit(0))).alias("_amt"),
        F.sum(F.coalesce(exact_amount("ma"), F.lit(0))).alias("_msum"),
        F.sum(F.coalesce("oc", F.lit(0))).alias("_tc"),
        F.min_by(F.struct("sn", "st", "lat", "lon", "addr"), "d").alias("_f"),
    )
    amt = F.col("_amt").cast("double")
    msum = F.col("_msum").cast("double")
    return sums.select(
        *_view_columns(
            store_id=F.col("sc"),
            address=display_address("_f.addr", "_f.sn"),
            lat=F.col("_f.lat"),
            lng=F.col("_f.lon"),
            mix=rollup_mix(msum, amt),
            tc=F.col("_tc"),
            tc_daily=F.col("_tc").cast("double") / day_count,
            amt=amt,
            amt_daily=amt / day_count,
            store_type=store_type_label("_f.st"),
            shop_name=F.coalesce("_f.sn", F.lit("")),
        )
    )


def live_store_view(report_rows: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per-store view built from live report rows; daily averages over calendar days."""
    n = float(calendar_days(start, end))
    return report_rows.select(
        *_view_columns(
            store_id=F.col("sc"),
            address=display_address("addr", "sn"),
            lat=F.col("lat"),
            lng=F.col("lon"),
            mix=F.col("mr"),
            tc=F.col("oc"),
            tc_daily=F.coalesce(F.col("oc"), F.lit(0)).cast("double") / F.lit(n),
            amt=F.col("ta"),
            amt_daily=F.coalesce(F.col("ta"), F.lit(0.0)) / F.lit(n),
            store_type=store_type_label("st"),
            shop_name=F.col("sn"),
        )
    )


def recent_week_range(today: dt.date) -> tuple[dt.date, dt.date]:
    """Default dashboard range: a week before ``today`` through ``today`` (eight dates)."""
    return today - dt.timedelta(days=7), today


# ---- filters ---------------------------------------------------------------------------------


@dataclass(frozen=True)
class StoreFilters:
    """The dashboard's filter settings. Defaults keep every store."""

    bands: tuple[int, ...] = config.ALL_BANDS
    lo: int | None = None
    hi: int | None = None
    label: str | None = None
    hardware: str | None = None


def band_condition(bands: Iterable[int]) -> Column:
    bands = sorted(set(int(b) for b in bands))
    if not bands:
        return F.lit(False)
    return mix_band("mix").isin(*bands)


def store_number_condition(lo: int | None, hi: int | None) -> Column:
    n = store_number("store_id")
    inside = F.lit(True)
    if lo is not None:
        inside = inside & (n >= F.lit(lo))
    if hi is not None:
        inside = inside & (n <= F.lit(hi))
    return n.isNull() | inside


def store_type_condition(label: str | None) -> Column:
    return F.lit(True) if not label else (F.col("store_type") == F.lit(label))


def hardware_condition(value: str | None) -> Column:
    return F.lit(True) if not value else (F.col("hardware") == F.lit(value))


def filter_by_bands(view: DataFrame, bands: Iterable[int] = config.ALL_BANDS) -> DataFrame:
    return view.where(band_condition(bands))


def filter_by_store_number(view: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    return view.where(store_number_condition(lo, hi))


def filter_by_store_type(view: DataFrame, label: str | None = None) -> DataFrame:
    return view.where(store_type_condition(label))


def filter_by_hardware(view: DataFrame, value: str | None = None) -> DataFrame:
    return view.where(hardware_condition(value))


def filter_stores(view: DataFrame, filters: StoreFilters = StoreFilters()) -> DataFrame:
    """Stores passing the band, store-number, type and hardware filters together."""
    return view.where(
        band_condition(filters.bands)
        & store_number_condition(filters.lo, filters.hi)
        & store_type_condition(filters.label)
        & hardware_condition(filters.hardware)
    )


def geolocated(view: DataFrame) -> DataFrame:
    """Stores whose lat and lng are both finite (zero counts as finite)."""
    return view.where(is_finite("lat") & is_finite("lng"))


def locate_store(view: DataFrame, store_id: str) -> DataFrame:
    """Coordinates of one store when it is in the view with finite coordinates."""
    return geolocated(view.where(F.col("store_id") == F.lit(store_id))).select(
        "store_id", "lat", "lng"
    )


# ---- cohorts ----------------------------------------------------------------------------------


def cohort_ids(selection: DataFrame) -> DataFrame:
    """Distinct store IDs of a selection: the content of a locked cohort."""
    return selection.select("store_id").distinct()


def apply_cohort(view: DataFrame, cohort: DataFrame) -> DataFrame:
    """Rows of a view whose store is in the cohort; filters are not applied again."""
    return view.join(cohort.select("store_id"), "store_id", "left_semi")


def cohort_missing_stores(view: DataFrame, cohort: DataFrame) -> DataFrame:
    """Cohort stores that have no row in the view."""
    return cohort.select("store_id").join(view.select("store_id"), "store_id", "left_anti")


def select_stores(
    view: DataFrame, filters: StoreFilters = StoreFilters(), cohort: DataFrame | None = None
) -> DataFrame:
    """The dashboard selection: the cohort's rows when one is locked, else the filters."""
    return apply_cohort(view, cohort) if cohort is not None else filter_stores(view, filters)


# ---- headline figures ---------------------------------------------------------------------------


def kpi_aggregates() -> list[Column]:
    """Store count, sales-weighted mix, highest and lowest finite mix (0 when none).

    The weighted mix uses the stores' (already rounded) mixes with their sales as
    weights: sum(amt * mix) / sum(amt), non-finite values taken as 0, and 0 for a zero
    sales total. The sums are exact decimals, so the figure does not depend on row order.
    """
    a = exact_amount(finite_or_zero("amt"))
    m = exact_amount(finite_or_zero("mix"))
    finite_mix = F.when(is_finite("mix"), F.col("mix"))
    return [
        F.count(F.lit(1)).cast("long").alias("store_count"),
        F.sum(a).alias("_sa"),
        F.sum(a * m).alias("_sam"),
        F.coalesce(F.max(finite_mix), F.lit(0.0)).alias("highest_mix"),
        F.coalesce(F.min(finite_mix), F.lit(0.0)).alias("lowest_mix"),
    ]


def weighted_mix(sum_amt: str = "_sa", sum_amt_mix: str = "_sam") -> Column:
    sa = F.col(sum_amt)
    return F.when(
        sa.isNotNull() & (sa != 0), F.col(sum_amt_mix).cast("double") / sa.cast("double")
    ).otherwise(F.lit(0.0))


def kpi_summary(selection: DataFrame) -> DataFrame:
    """One row of headline figures; an empty selection gives zeros."""
    return selection.agg(*kpi_aggregates()).select(
        "store_count",
        weighted_mix().alias("weighted_mix"),
        "highest_mix",
        "lowest_mix",
    )


# ---- list, types and sort orders -------------------------------------------------------------------


def natural_order() -> list[Column]:
    """Numbered IDs first by their number, then the rest, ties by binary text order."""
    return [store_number("store_id").asc_nulls_last(), F.col("store_id").asc()]


def mix_order() -> list[Column]:
    return [F.col("mix").asc(), F.col("store_id").asc()]


def store_cards(selection: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Store list rows: formatted mix and sales, range label and bar width."""
    return selection.select(
        "store_id",
        "store_type",
        "hardware",
        "address",
        F.lit(f"{start.isoformat()}～{end.isoformat()}").alias("range_label"),
        format_percent(finite_or_zero("mix")).alias("mix_text"),
        format_amount("amt").alias("sales_text"),
        bar_width("mix").alias("bar_width"),
    )


def distinct_store_types(view: DataFrame) -> DataFrame:
    """Distinct non-empty store-type labels of an unfiltered view."""
    return view.select("store_type").where(F.col("store_type") != "").distinct()

