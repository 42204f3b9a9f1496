"""Dashboard jobs over the published store-day records.

The records are the compact form of a store-day table (``prior_store_daily`` in the
source folder, or any table with the store_daily columns). Every job builds the store
view of an inclusive local date range and derives its figures, lists and map data from
it, exactly as the dashboard does, but distributed.

Reference SQL (DuckDB dialect) sits beside the jobs for the test-suite; ``render_sql``
from ``loyalmix.plans.reports`` fills its placeholders.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalmix import config, schemas
from loyalmix.functions.expressions import exact_amount, mix_band, rollup_mix, store_number
from loyalmix.operators import geo, mixes, stores
from loyalmix.operators.ordering import with_position
from loyalmix.operators.stores import StoreFilters
from loyalmix.sources.orders import table_path
from loyalmix.storage import scratch_dir

START = config.REPORT_START
END = config.REPORT_END

# The cohort the tracking jobs lock by default: mid-mix stores (40-60 %) of January,
# followed over the rest of the period.
COHORT_START = dt.date(2026, 1, 1)
COHORT_END = dt.date(2026, 1, 31)
COHORT_FILTERS = StoreFilters(bands=(4, 5))
FOLLOW_START = dt.date(2026, 2, 1)


def published_records(spark: SparkSession, root: str) -> DataFrame:
    """Compact store-day records of the store-day table kept in ``root``."""
    prior = spark.read.schema(schemas.PRIOR_STORE_DAILY).parquet(table_path(root, "prior_store_daily"))
    return stores.compact_store_rows(prior)


def published_overall(spark: SparkSession, root: str) -> DataFrame:
    prior = spark.read.schema(schemas.PRIOR_OVERALL_DAILY).parquet(table_path(root, "prior_overall_daily"))
    return stores.compact_overall_rows(prior)


def store_view(spark: SparkSession, root: str, start: dt.date = START, end: dt.date = END) -> DataFrame:
    return stores.offline_store_view(published_records(spark, root), start, end)


# ---- reference SQL -------------------------------------------------------------------------------------


def _r2(c: str) -> str:
    """Python-style rounding to 2 places: printf rounds the exact binary value, ties even."""
    return f"CASE WHEN {c} IS NULL OR NOT isfinite({c}) THEN {c} ELSE CAST(printf('%.2f', {c}) AS DOUBLE) END"


EXPORT_ROWS_SQL = f"""
SELECT biz_date AS d, shop_code AS sc, store_type AS st, shop_name AS sn,
       {_r2('total_amount')} AS ta, {_r2('member_amount')} AS ma, {_r2('member_ratio')} AS mr,
       order_count AS oc, {_r2('lat')} AS lat, {_r2('lon')} AS lon,
       concat_ws('', addr1, addr2, addr3) AS addr
FROM prior_store_daily WHERE shop_code IS NOT NULL AND shop_code <> ''
"""

EXPORT_STORE_ROWS_SQL = f"SELECT *, row_number() OVER (ORDER BY d, sc) AS position FROM ({EXPORT_ROWS_SQL}) e"

EXPORT_OVERALL_ROWS_SQL = f"""
SELECT biz_date AS d, {_r2('total_amount')} AS ta, {_r2('member_amount')} AS ma, {_r2('member_ratio')} AS mr,
       order_count AS oc, row_number() OVER (ORDER BY biz_date) AS position
FROM prior_overall_daily
"""

IN_RANGE_SQL = f"SELECT * FROM ({EXPORT_ROWS_SQL}) e WHERE d BETWEEN '{{start}}' AND '{{end}}'"

STORE_LABEL_SQL = "CASE {c} WHEN '0' THEN '一般店' WHEN '1' THEN '數位店' ELSE coalesce({c}, '') END"


def _view_sql(in_range: str) -> str:
    return f"""
WITH r AS ({in_range}),
n AS (SELECT greatest(1, count(DISTINCT d)) AS n FROM r),
g AS (SELECT sc, sum(coalesce(CAST(ta AS DECIMAL(38,4)), 0)) AS amt, sum(coalesce(CAST(ma AS DECIMAL(38,4)), 0)) AS msum,
             sum(coalesce(oc, 0)) AS tc, arg_min(struct_pack(sn := sn, st := st, lat := lat, lon := lon, addr := addr), d) AS f
      FROM r GROUP BY sc)
SELECT sc AS store_id, coalesce(nullif(f.addr, ''), nullif(f.sn, ''), '') AS address, f.lat AS lat, f.lon AS lng,
       CASE WHEN amt > 0 THEN floor(CAST(msum AS DOUBLE) / CAST(amt AS DOUBLE) * 10000 + 0.5) / 100 ELSE 0 END AS mix,
       CAST(NULL AS DOUBLE) AS phone_mix, CAST(NULL AS DOUBLE) AS qr_mix, CAST(NULL AS DOUBLE) AS coupon_mix,
       CAST(tc AS BIGINT) AS tc, CAST(tc AS DOUBLE) / n AS tc_daily, CAST(amt AS DOUBLE) AS amt,
       CAST(amt AS DOUBLE) / n AS amt_daily, {STORE_LABEL_SQL.format(c='f.st')} AS store_type,
       '' AS hardware, coalesce(f.sn, '') AS shop_name
FROM g, n
"""


OFFLINE_STORE_VIEW_SQL = _view_sql(IN_RANGE_SQL)

RECENT_WEEK_VIEW_SQL = _view_sql(
    f"""SELECT e.* FROM ({EXPORT_ROWS_SQL}) e,
        (SELECT max(CAST(d AS DATE)) AS today FROM ({EXPORT_ROWS_SQL}) x) t
        WHERE CAST(e.d AS DATE) BETWEEN t.today - 7 AND t.today"""
)

OBSERVED_DAY_COUNT_SQL = f"SELECT CAST(greatest(1, count(DISTINCT d)) AS BIGINT) AS day_count FROM ({IN_RANGE_SQL}) r"

STORE_FIRST_ATTRIBUTES_SQL = f"""
SELECT sc, first_d, f.sn AS sn, f.st AS st, f.lat AS lat, f.lon AS lon, f.addr AS addr FROM (
  SELECT sc, min(d) AS first_d, arg_min(struct_pack(sn := sn, st := st, lat := lat, lon := lon, addr := addr), d) AS f
  FROM ({IN_RANGE_SQL}) r GROUP BY sc) x
"""

BAND_SQL = "CASE WHEN {m} IS NULL OR NOT isfinite({m}) OR {m} < 10 THEN 0 WHEN {m} >= 90 THEN 9 ELSE CAST(floor({m} / 10) AS INTEGER) END"
STORE_NUMBER_SQL = "TRY_CAST(nullif(regexp_extract({c}, '([0-9]+)$', 1), '') AS BIGINT)"
COLORS_SQL = "[" + ", ".join(f"'{c}'" for c in config.MIX_BAND_COLORS) + "]"
LABELS_SQL = "[" + ", ".join(f"'{c}'" for c in config.MIX_BAND_LABELS) + "]"

FILTER_BY_BANDS_SQL = f"""
SELECT store_id, mix, {BAND_SQL.format(m='mix')} AS band FROM ({OFFLINE_STORE_VIEW_SQL}) v
WHERE {BAND_SQL.format(m='mix')} IN ({{bands}})
"""

FILTER_BY_STORE_NUMBER_SQL = f"""
SELECT store_id, {STORE_NUMBER_SQL.format(c='store_id')} AS store_number FROM ({OFFLINE_STORE_VIEW_SQL}) v
"""

FILTER_BY_STORE_TYPE_SQL = f"SELECT store_id, store_type FROM ({OFFLINE_STORE_VIEW_SQL}) v"
FILTER_BY_HARDWARE_SQL = f"SELECT store_id, hardware FROM ({OFFLINE_STORE_VIEW_SQL}) v"
FILTER_STORES_SQL = f"SELECT * FROM ({OFFLINE_STORE_VIEW_SQL}) v"
GEOLOCATED_STORES_SQL = f"SELECT * FROM ({OFFLINE_STORE_VIEW_SQL}) v WHERE isfinite(lat) AND isfinite(lng)"
LOCATE_STORE_SQL = (
    f"SELECT store_id, lat, lng FROM ({OFFLINE_STORE_VIEW_SQL}) v "
    "WHERE store_id = '{store_id}' AND isfinite(lat) AND isfinite(lng)"
)


def kpi_sql(selection: str, group: str = "") -> str:
    select_group = f"{group}, " if group else ""
    group_by = f"GROUP BY {group}" if group else ""
    return f"""
SELECT {select_group}count(*) AS store_count,
       CASE WHEN sum(a) IS NOT NULL AND sum(a) <> 0 THEN CAST(sum(a * m) AS DOUBLE) / CAST(sum(a) AS DOUBLE) ELSE 0 END AS weighted_mix,
       coalesce(max(CASE WHEN isfinite(mix) THEN mix END), 0) AS highest_mix,
       coalesce(min(CASE WHEN isfinite(mix) THEN mix END), 0) AS lowest_mix,
       CAST(sum(a) AS DOUBLE) AS amt_sum
FROM (SELECT *, CAST(CASE WHEN isfinite(amt) THEN amt ELSE 0 END AS DECIMAL(38,4)) AS a,
             CAST(CASE WHEN isfinite(mix) THEN mix ELSE 0 END AS DECIMAL(38,4)) AS m FROM ({selection}) s0) s
{group_by}
"""


DASHBOARD_KPIS_SQL = (
    f"SELECT store_count, weighted_mix, highest_mix, lowest_mix FROM ({kpi_sql(FILTER_STORES_SQL)}) k"
)

# Text with one decimal, exact ties rounded up (JavaScript toFixed).
PERCENT_SQL = (
    "printf('%.1f', CASE WHEN {v} * 4 = floor({v} * 4) AND CAST(floor({v} * 4) AS BIGINT) % 2 <> 0 "
    "THEN round({v}, 1) ELSE {v} END) || '%'"
)
AMOUNT_SQL = "'NT$ ' || regexp_replace(format('{{{{:,.3f}}}}', {v}), '\\.?0+$', '')"

DASHBOARD_STORE_LIST_SQL = f"""
SELECT store_id, store_type, hardware, address, '{{start}}～{{end}}' AS range_label,
       {PERCENT_SQL.format(v='(CASE WHEN isfinite(mix) THEN mix ELSE 0 END)')} AS mix_text,
       {AMOUNT_SQL.format(v='(CASE WHEN isfinite(amt) THEN amt ELSE 0 END)')} AS sales_text,
       CASE WHEN isfinite(mix) THEN greatest(0, least(100, mix)) ELSE mix END AS bar_width,
       row_number() OVER (ORDER BY {STORE_NUMBER_SQL.format(c='store_id')} ASC NULLS LAST, store_id) AS position
FROM ({FILTER_STORES_SQL}) v
"""

DASHBOARD_HEAT_POINTS_SQL = f"SELECT store_id, lat, lng, mix / 100.0 AS weight FROM ({GEOLOCATED_STORES_SQL}) g"

DASHBOARD_MARKERS_SQL = f"""
SELECT store_id, lat, lng, {BAND_SQL.format(m='mix')} AS band, {COLORS_SQL}[{BAND_SQL.format(m='mix')} + 1] AS color,
       greatest(6, least(20, (CASE WHEN isfinite(amt_daily) THEN amt_daily WHEN isfinite(amt) THEN amt ELSE 0 END) / 15000.0)) AS radius
FROM ({GEOLOCATED_STORES_SQL}) g
"""

HEAT_GRID_SQL = f"""
SELECT CAST(floor(lat / {{cell}}) AS BIGINT) AS lat_cell, CAST(floor(lng / {{cell}}) AS BIGINT) AS lng_cell,
       CAST(sum(CAST(mix AS DECIMAL(38,4))) AS DOUBLE) / 100.0 AS weight_sum, count(*) AS store_count
FROM ({GEOLOCATED_STORES_SQL}) g GROUP BY 1, 2
"""

MIX_BAND_STYLES_SQL = f"""
SELECT store_id, mix, {BAND_SQL.format(m='mix')} AS band, {COLORS_SQL}[{BAND_SQL.format(m='mix')} + 1] AS color,
       {LABELS_SQL}[{BAND_SQL.format(m='mix')} + 1] AS label
FROM ({OFFLINE_STORE_VIEW_SQL}) v
"""

BAND_SUMMARY_SQL = f"""
WITH k AS ({kpi_sql(f"SELECT *, {BAND_SQL.format(m='mix')} AS band FROM ({OFFLINE_STORE_VIEW_SQL}) v", 'band')})
SELECT CAST(b.band AS INTEGER) AS band, coalesce(k.store_count, 0) AS stores, coalesce(k.amt_sum, 0) AS amt_sum,
       coalesce(k.weighted_mix, 0) AS weighted_mix
FROM range(10) b(band) LEFT JOIN k ON k.band = b.band
"""

DISTINCT_STORE_TYPES_SQL = f"""
SELECT store_type, row_number() OVER (ORDER BY store_type) AS position
FROM (SELECT DISTINCT store_type FROM ({OFFLINE_STORE_VIEW_SQL}) v WHERE store_type <> '') t
"""

SORT_STORES_BY_MIX_SQL = f"SELECT store_id, mix, row_number() OVER (ORDER BY mix, store_id) AS position FROM ({OFFLINE_STORE_VIEW_SQL}) v"

SORT_STORES_NATURAL_SQL = f"""
SELECT store_id, {STORE_NUMBER_SQL.format(c='store_id')} AS store_number,
       row_number() OVER (ORDER BY {STORE_NUMBER_SQL.format(c='store_id')} ASC NULLS LAST, store_id) AS position
FROM ({OFFLINE_STORE_VIEW_SQL}) v
"""

STORE_MIX_CHANGE_SQL = f"""
WITH a AS ({_view_sql(IN_RANGE_SQL.replace('{start}', '{start_a}').replace('{end}', '{end_a}'))}),
b AS ({_view_sql(IN_RANGE_SQL.replace('{start}', '{start_b}').replace('{end}', '{end_b}'))})
SELECT coalesce(a.store_id, b.store_id) AS store_id, a.mix AS mix_a, b.mix AS mix_b, a.amt AS amt_a, b.amt AS amt_b,
       b.mix - a.mix AS change
FROM a FULL OUTER JOIN b ON a.store_id = b.store_id
"""

_LOCKED_SQL = f"""
SELECT DISTINCT store_id FROM ({_view_sql(IN_RANGE_SQL.replace('{start}', '{lock_start}').replace('{end}', '{lock_end}'))}) v
WHERE {BAND_SQL.format(m='mix')} IN ({{bands}})
"""

LOCK_COHORT_SQL = _LOCKED_SQL

APPLY_COHORT_SQL = f"""
SELECT * FROM ({OFFLINE_STORE_VIEW_SQL}) v WHERE store_id IN ({_LOCKED_SQL})
"""

COHORT_MISSING_STORES_SQL = f"""
SELECT store_id FROM ({_LOCKED_SQL}) c WHERE store_id NOT IN (SELECT store_id FROM ({OFFLINE_STORE_VIEW_SQL}) v)
"""

COHORT_KPIS_BY_WEEK_SQL = f"""
WITH weeks AS (
  SELECT greatest(CAST(w AS DATE), DATE '{{start}}') AS week_start, least(CAST(w AS DATE) + 6, DATE '{{end}}') AS week_end
  FROM generate_series(CAST(date_trunc('week', DATE '{{start}}') AS TIMESTAMP), CAST(DATE '{{end}}' AS TIMESTAMP), INTERVAL 7 DAY) t(w)),
r AS (SELECT e.*, greatest(CAST(date_trunc('week', CAST(d AS DATE)) AS DATE), DATE '{{start}}') AS week_start
      FROM ({IN_RANGE_SQL}) e WHERE sc IN ({_LOCKED_SQL})),
g AS (SELECT week_start, sc, sum(coalesce(CAST(ta AS DECIMAL(38,4)), 0)) AS amt_d, sum(coalesce(CAST(ma AS DECIMAL(38,4)), 0)) AS msum
      FROM r GROUP BY week_start, sc),
v AS (SELECT week_start, CAST(amt_d AS DOUBLE) AS amt,
             CASE WHEN amt_d > 0 THEN floor(CAST(msum AS DOUBLE) / CAST(amt_d AS DOUBLE) * 10000 + 0.5) / 100 ELSE 0 END AS mix
      FROM g),
k AS ({kpi_sql('SELECT * FROM v', 'week_start')})
SELECT w.week_start, w.week_end, coalesce(k.store_count, 0) AS store_count, coalesce(k.weighted_mix, 0) AS weighted_mix,
       coalesce(k.highest_mix, 0) AS highest_mix, coalesce(k.lowest_mix, 0) AS lowest_mix
FROM weeks w LEFT JOIN k ON k.week_start = w.week_start
"""


# ---- published records -------------------------------------------------------------------------------


def export_store_rows(spark: SparkSession, root: str) -> DataFrame:
    """Compact store-day records in publication order (``position`` by date, then code)."""
    return with_position(published_records(spark, root), F.col("d"), F.col("sc"))


def export_overall_rows(spark: SparkSession, root: str) -> DataFrame:
    """Compact chain-wide day records in date order."""
    return with_position(published_overall(spark, root), F.col("d"))


def offline_store_view(spark: SparkSession, root: str, start: dt.date = START, end: dt.date = END) -> DataFrame:
    """Per-store view of an inclusive range rolled up from the published records."""
    return store_view(spark, root, start, end)


def observed_day_count(spark: SparkSession, root: str, start: dt.date = START, end: dt.date = END) -> DataFrame:
    """Dates with any published store record in the range, at least 1."""
    return stores.observed_day_count(published_records(spark, root), start, end)


def store_first_attributes(
    spark: SparkSession, root: str, start: dt.date = START, end: dt.date = END
) -> DataFrame:
    """Each store's attributes as recorded on its earliest date in the range."""
    return stores.first_attributes(published_records(spark, root), start, end)


def recent_week_view(spark: SparkSession, root: str, today: dt.date | None = None) -> DataFrame:
    """The default dashboard range: the eight dates from a week before ``today``
    through ``today``. Without ``today``, the latest published date is used."""
    records = published_records(spark, root)
    if today is None:
        latest = records.agg(F.max("d")).first()[0]
        today = dt.date.fromisoformat(latest) if latest else config.REPORT_END
    start, end = stores.recent_week_range(today)
    return stores.offline_store_view(records, start, end)


def distinct_store_types(spark: SparkSession, root: str, start: dt.date = START, end: dt.date = END) -> DataFrame:
    """Store-type labels of the unfiltered view, in code point order, for the selector."""
    return with_position(stores.distinct_store_types(store_view(spark, root, start, end)), F.col("store_type"))


def sort_stores_by_mix(spark: SparkSession, root: str, start: dt.date = START, end: dt.date = END) -> DataFrame:
    """Stores from the lowest to the highest member mix."""
    view = store_view(spark, root, start, end).select("store_id", "mix")
    return with_position(view, *stores.mix_order())


def sort_stores_natural(spark: SparkSession, root: str, start: dt.date = START, end: dt.date = END) -> DataFrame:
    """Stores in natural store-number order, numbered IDs first."""
    view = store_view(spark, root, start, end).select(
        "store_id", store_number("store_id").alias("store_number")
    )
    return with_position(view, *stores.natural_order())


# ---- filters -------------------------------------------------------------------------------------------


def filter_by_bands(
    spark: SparkSession, root: str, start: dt.date = START, end: dt.date = END,
    bands: Iterable[int] = config.ALL_BANDS,
) -> DataFrame:
    """Stores whose mix band is among ``bands`` (all ten by default; none keeps none)."""
    view = stores.filter_by_bands(store_view(spark, root, start, end), bands)
    return view.select("store_id", "mix", mix_band("mix").alias("band"))


def filter_by_store_number(
    spark: SparkSession, root: str, start: dt.date = START, end: dt.date = END,
    lo: int | None = None, hi: int | None = None,
) -> DataFrame:
    """Stores whose numeric ID suffix lies in the optional bounds; IDs without one pass."""
    view = stores.filter_by_store_number(store_view(spark, root, start, end), lo, hi)
    return view.select("store_id", store_number("store_id").alias("store_number"))


def filter_by_store_type(
    spark: SparkSession, root: str, start: dt.date = START, end: dt.date = END, label: str | None = None
) -> DataFrame:
    """Stores whose type label equals ``label`` exactly; unset or '' keeps all."""
    return stores.filter_by_store_type(store_view(spark, root, start, end), label).select("store_id", "store_type")


def filter_by_hardware(
    spark: SparkSession, root: str, start: dt.date = START, end: dt.date = END, value: str | None = None
) -> DataFrame:
    """Stores whose hardware equals ``value`` exactly; unset or '' keeps all."""
    return stores.filter_by_hardware(store_view(spark, root, start, end), value).select("store_id", "hardware")


def filter_stores(
    spark: SparkSession, root: str, start: dt.date = START, end: dt.date = END,
    filters: StoreFilters = StoreFilters(),
) -> DataFrame:
    """The dashboard selection: view rows passing all four filters."""
    return stores.filter_stores(store_view(spark, root, start, end), filters)


def geolocated_stores(
    spark: SparkSession, root: str, start: dt.date = START, end: dt.date = END,
    filters: StoreFilters = StoreFilters(),
) -> DataFrame:
    """Selected stores with finite coordinates."""
    return stores.geolocated(filter_stores(spark, root, start, end, filters))


def locate_store(
    spark: SparkSession, root: str, start: dt.date = START, end: dt.date = END,
    store_id: str = config.FLAGSHIP_STORE,
) -> DataFrame:
    """Coordinates of one store of the range's view, when it has finite ones."""
    return stores.locate_store(store_view(spark, root, start, end), store_id)


# ---- selection outputs ---------------------------------------------------------------------------------


def _selection(spark, root, start, end, filters, cohort) -> DataFrame:
    return stores.select_stores(store_view(spark, root, start, end), filters, cohort)


def dashboard_kpis(
    spark: SparkSession, root: str, start: dt.date = START, end: dt.date = END,
    filters: StoreFilters = StoreFilters(), cohort: DataFrame | None = None,
) -> DataFrame:
    """Headline figures of the selection (or of a locked cohort's rows)."""
    return stores.kpi_summary(_selection(spark, root, start, end, filters, cohort))


def dashboard_store_list(
    spark: SparkSession, root: str, start: dt.date = START, end: dt.date = END,
    filters: StoreFilters = StoreFilters(), cohort: DataFrame | None = None,
) -> DataFrame:
    """Store list rows of the selection in natural store-number order."""
    selection = _selection(spark, root, start, end, filters, cohort)
    return with_position(stores.store_cards(selection, start, end), *stores.natural_order())


def dashboard_heat_points(
    spark: SparkSession, root: str, start: dt.date = START, end: dt.date = END,
    filters: StoreFilters = StoreFilters(), cohort: DataFrame | None = None,
) -> DataFrame:
    """Heat-map points of the selection."""
    return geo.heat_points(_selection(spark, root, start, end, filters, cohort))


def dashboard_markers(
    spark: SparkSession, root: str, start: dt.date = START, end: dt.date = END,
    filters: StoreFilters = StoreFilters(), cohort: DataFrame | None = None,
) -> DataFrame:
    """Map markers of the selection: position, band colour and radius."""
    return geo.marker_features(_selection(spark, root, start, end, filters, cohort))


def heat_grid(
    spark: SparkSession, root: str, start: dt.date = START, end: dt.date = END,
    filters: StoreFilters = StoreFilters(), cohort: DataFrame | None = None,
    cell: float = config.DEFAULT_HEAT_CELL_DEG,
) -> DataFrame:
    """Heat-map density per grid cell of the selection."""
    return geo.heat_grid(_selection(spark, root, start, end, filters, cohort), cell)


def dashboard_outputs(
    spark: SparkSession, root: str, start: dt.date = START, end: dt.date = END,
    filters: StoreFilters = StoreFilters(), cohort: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """One dashboard refresh: the selection is built once and kept in memory, and the
    headline figures, heat points, markers and store list are all derived from it.

    Call ``unpersist()`` on ``outputs["selection"]`` when the refresh is done.
    """
    selection = _selection(spark, root, start, end, filters, cohort).persist()
    return {
        "selection": selection,
        "kpis": stores.kpi_summary(selection),
        "heat_points": geo.heat_points(selection),
        "markers": geo.marker_features(selection),
        "store_list": with_position(stores.store_cards(selection, start, end), *stores.natural_order()),
    }


def mix_band_styles(spark: SparkSession, root: str, start: dt.date = START, end: dt.date = END) -> DataFrame:
    """Each store's mix band with its legend colour and label."""
    from loyalmix.functions.expressions import band_color, band_label

    band = mix_band("mix")
    return store_view(spark, root, start, end).select(
        "store_id", "mix", band.alias("band"), band_color(band).alias("color"), band_label(band).alias("label")
    )


def band_summary(spark: SparkSession, root: str, start: dt.date = START, end: dt.date = END) -> DataFrame:
    """Stores, sales and weighted mix in each of the ten bands."""
    return mixes.band_summary(store_view(spark, root, start, end))


def store_mix_change(
    spark: SparkSession, root: str,
    start_a: dt.date = COHORT_START, end_a: dt.date = COHORT_END,
    start_b: dt.date = FOLLOW_START, end_b: dt.date = END,
) -> DataFrame:
    """Per store, mix and sales in range A against range B."""
    records = published_records(spark, root)
    return mixes.store_mix_change(
        stores.offline_store_view(records, start_a, end_a),
        stores.offline_store_view(records, start_b, end_b),
    )


def approx_store_mix_quantiles(
    spark: SparkSession, root: str, start: dt.date = START, end: dt.date = END,
    probabilities: Sequence[float] = (0.1, 0.25, 0.5, 0.75, 0.9),
) -> DataFrame:
    """Approximate percentiles of store mix across the range's stores."""
    return mixes.approx_mix_quantiles(store_view(spark, root, start, end), probabilities)


# ---- cohorts -------------------------------------------------------------------------------------------


def lock_cohort(
    spark: SparkSession, root: str, start: dt.date = COHORT_START, end: dt.date = COHORT_END,
    filters: StoreFilters = StoreFilters(), path: str | None = None,
) -> DataFrame:
    """Freeze the IDs of the stores passing the filters as a stored snapshot.

    The IDs are written to ``path`` (by default a new folder under the checkpoint
    root) and read back, so later changes to the daily tables cannot alter them.
    """
    path = path or scratch_dir(spark, "cohort")
    selection = stores.filter_stores(store_view(spark, root, start, end), filters)
    stores.cohort_ids(selection).write.mode("errorifexists").parquet(path)
    return spark.read.schema("store_id string").parquet(path)


def apply_cohort(
    spark: SparkSession, root: str, start: dt.date = FOLLOW_START, end: dt.date = END,
    cohort: DataFrame | None = None,
) -> DataFrame:
    """Rows of the range's view for exactly the cohort's stores (default: the January
    mid-mix cohort)."""
    cohort = cohort if cohort is not None else lock_cohort(spark, root, filters=COHORT_FILTERS)
    return stores.apply_cohort(store_view(spark, root, start, end), cohort)


def cohort_missing_stores(
    spark: SparkSession, root: str, start: dt.date = FOLLOW_START, end: dt.date = END,
    cohort: DataFrame | None = None,
) -> DataFrame:
    """Cohort stores without any record in the range."""
    cohort = cohort if cohort is not None else lock_cohort(spark, root, filters=COHORT_FILTERS)
    return stores.cohort_missing_stores(store_view(spark, root, start, end), cohort)


def weeks_between(start: dt.date, end: dt.date) -> list[tuple[dt.date, dt.date]]:
    """Monday-to-Sunday weeks overlapping ``[start, end]``, clipped to it."""
    monday = start - dt.timedelta(days=start.weekday())
    out = []
    while monday <= end:
        out.append((max(monday, start), min(monday + dt.timedelta(days=6), end)))
        monday += dt.timedelta(days=7)
    return out


def cohort_kpis_by_week(
    spark: SparkSession, root: str, start: dt.date = START, end: dt.date = END,
    cohort: DataFrame | None = None,
) -> DataFrame:
    """Headline figures of a locked cohort for each Monday-to-Sunday week of a span.

    One grouped pass: records are tagged with their (clipped) week, rolled up per week
    and store, and summarised per week; weeks without cohort records give zeros.
    """
    cohort = cohort if cohort is not None else lock_cohort(spark, root, filters=COHORT_FILTERS)
    records = stores.in_date_range(published_records(spark, root), start, end)
    day = F.to_date("d")
    monday = F.date_sub(day, (F.dayofweek(day) + 5) % 7)
    tagged = records.join(cohort.select(F.col("store_id").alias("sc")), "sc", "left_semi").withColumn(
        "week_start", F.greatest(monday, F.lit(start))
    )
    per_store = tagged.groupBy("week_start", "sc").agg(
        F.sum(F.coalesce(exact_amount("ta"), F.lit(0))).alias("_amt"),
        F.sum(F.coalesce(exact_amount("ma"), F.lit(0))).alias("_msum"),
    )
    amt = F.col("_amt").cast("double")
    week_view = per_store.select(
        "week_start", amt.alias("amt"), rollup_mix(F.col("_msum").cast("double"), amt).alias("mix")
    )
    figures = week_view.groupBy("week_start").agg(*stores.kpi_aggregates()).select(
        "week_start", "store_count", stores.weighted_mix().alias("weighted_mix"), "highest_mix", "lowest_mix"
    )
    # The calendar of weeks is one row per week of the span.
    weeks = spark.createDataFrame(weeks_between(start, end), "week_start date, week_end date")
    return weeks.join(figures, "week_start", "left").select(
        "week_start",
        "week_end",
        F.coalesce("store_count", F.lit(0)).cast("long").alias("store_count"),
        F.coalesce("weighted_mix", F.lit(0.0)).alias("weighted_mix"),
        F.coalesce("highest_mix", F.lit(0.0)).alias("highest_mix"),
        F.coalesce("lowest_mix", F.lit(0.0)).alias("lowest_mix"),
    )
