"""Report jobs over the order source and the store dimensions.

Each job takes a Spark session and the folder holding the source tables
(``kiosk_orders``, ``shop``, ``shop_config``, ``shops_area`` as ``<name>.parquet``), or a
``Source`` with orders and dimensions from elsewhere, and returns a DataFrame. Date parameters default to the reporting period in ``config``.

Beside each job is its reference SQL (DuckDB dialect, over views named like the
tables), used by the test-suite to check the Spark plan on real data. Placeholders in
braces are filled by ``render_sql`` with the job's parameters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalmix import config
from loyalmix.functions.expressions import local_midnight_utc
from loyalmix.operators import mixes, reconcile, sales, stores
from loyalmix.operators.ordering import with_position
from loyalmix.sources.dimensions import checked, store_types
from loyalmix.sources.dimensions import dimension_key_audit as _audit
from loyalmix.sources.source import dimensions_of, orders_of

START = config.REPORT_START
END = config.REPORT_END
WINDOW_END = config.REPORT_END + dt.timedelta(days=1)


def _orders(spark: SparkSession, root: str, start: dt.date, end: dt.date) -> DataFrame:
    return orders_of(spark, root, start, end)


def _dims(spark: SparkSession, root: str):
    return checked(dimensions_of(spark, root))


def render_sql(sql: str, **params) -> str:
    """Fill a reference SQL template: dates become ISO text, the window bounds become
    the UTC instants at which the local dates start."""
    values = {}
    for key, value in params.items():
        values[key] = value.isoformat() if isinstance(value, (dt.date, dt.datetime)) else value
    if "start" in params:
        values["lo"] = local_midnight_utc(params["start"]).strftime("%Y-%m-%d %H:%M:%S")
    if "end" in params:
        values["hi"] = local_midnight_utc(params["end"]).strftime("%Y-%m-%d %H:%M:%S")
        values["hi_incl"] = local_midnight_utc(params["end"] + dt.timedelta(days=1)).strftime(
            "%Y-%m-%d %H:%M:%S"
        )
    return sql.format(**values)


# ---- shared SQL fragments ------------------------------------------------------------------------

# member * 100 / total, exact, half away from zero, 2 places; NULL for a 0 or NULL total.
RATIO_SQL = (
    "CASE WHEN {t} IS NULL OR {t} = 0 OR {m} IS NULL THEN NULL ELSE "
    "sign({m}) * sign({t}) * ((2 * abs(CAST({m} * 100 AS HUGEINT)) * 10000 "
    "+ abs(CAST({t} * 100 AS HUGEINT))) // (2 * abs(CAST({t} * 100 AS HUGEINT)))) / 100.0 END"
)


def _ratio(m: str, t: str) -> str:
    return RATIO_SQL.format(m=m, t=t)


QUALIFYING_SQL = """
SELECT CAST(created_at + INTERVAL 8 HOUR AS DATE) AS biz_date, shop_code, price,
       (member_id IS NOT NULL AND trim(member_id, ' ') <> '') AS is_member
FROM kiosk_orders
WHERE status = '20' AND shop_code IS NOT NULL AND shop_code <> 'TWI000'
  AND created_at >= TIMESTAMP '{{lo}}' AND created_at < TIMESTAMP '{{{hi}}}'
"""

MEASURES_SQL = """
CAST(sum(price) AS DECIMAL(28,2)) AS total_amount,
CAST(sum(CASE WHEN is_member THEN price ELSE 0 END) AS DECIMAL(28,2)) AS member_amount,
count(*) AS order_count
"""

AREA_SQL = """
SELECT shopcode AS shop_code, area, addr1, addr2, addr3, phone, openingtime AS opening_time,
       lon, lat, isenable AS is_enable, isdelivery AS is_delivery, sms_addr
FROM shops_area
"""

STORE_DAILY_WINDOW_SQL = f"""
WITH q AS ({QUALIFYING_SQL.format(hi='hi')}),
s AS (SELECT biz_date, shop_code, {MEASURES_SQL} FROM q GROUP BY biz_date, shop_code)
SELECT s.biz_date, s.shop_code, CAST(c.digital AS VARCHAR) AS store_type, sh.shop_name,
       s.total_amount, s.member_amount, {_ratio('s.member_amount', 's.total_amount')} AS member_ratio,
       s.order_count, a.area, a.addr1, a.addr2, a.addr3, a.phone, a.opening_time, a.lon, a.lat,
       a.is_enable, a.is_delivery, a.sms_addr
FROM s LEFT JOIN shop sh ON sh.shop_code = s.shop_code
       LEFT JOIN shop_config c ON c.shop_code = s.shop_code
       LEFT JOIN ({AREA_SQL}) a ON a.shop_code = s.shop_code
"""

OVERALL_DAILY_WINDOW_SQL = f"""
WITH q AS ({QUALIFYING_SQL.format(hi='hi')}),
s AS (SELECT biz_date, {MEASURES_SQL} FROM q GROUP BY biz_date)
SELECT biz_date, total_amount, member_amount, {_ratio('member_amount', 'total_amount')} AS member_ratio,
       order_count
FROM s
"""

RANGE_ROWS_SQL = f"""
WITH q AS ({QUALIFYING_SQL.format(hi='hi_incl')}),
s AS (SELECT shop_code, {MEASURES_SQL} FROM q GROUP BY shop_code)
SELECT s.shop_code, CAST(c.digital AS VARCHAR) AS store_type, sh.shop_name,
       s.total_amount, s.member_amount, {_ratio('s.member_amount', 's.total_amount')} AS member_ratio,
       s.order_count, a.area, a.addr1, a.lon, a.lat
FROM s LEFT JOIN shop sh ON sh.shop_code = s.shop_code
       LEFT JOIN shop_config c ON c.shop_code = s.shop_code
       LEFT JOIN shops_area a ON a.shopcode = s.shop_code
"""

STORE_RANGE_TOTALS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY member_ratio ASC NULLS FIRST, shop_code) AS position
FROM ({RANGE_ROWS_SQL}) r
"""

OVERALL_RANGE_TOTALS_SQL = f"""
WITH q AS ({QUALIFYING_SQL.format(hi='hi_incl')}),
s AS (SELECT {MEASURES_SQL} FROM q)
SELECT total_amount, member_amount, {_ratio('member_amount', 'total_amount')} AS member_ratio, order_count
FROM s
"""

# A code is kept when it holds a character that is not whitespace. RE2's \\s covers
# ASCII only, so the other characters Python's str.isspace() accepts are listed.
UNICODE_SPACES = "\x0b\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
VISIBLE_CODE_SQL = "regexp_matches({c}, '[^\\s" + UNICODE_SPACES + "]')"

LIVE_REPORT_STORES_SQL = f"""
SELECT shop_code AS sc, coalesce(store_type, '') AS st, coalesce(shop_name, '') AS sn,
       coalesce(CAST(total_amount AS DOUBLE), 0) AS ta, coalesce(CAST(member_amount AS DOUBLE), 0) AS ma,
       coalesce(member_ratio, 0) AS mr, order_count AS oc, coalesce(addr1, '') AS addr,
       nullif(lon, 0) AS lon, nullif(lat, 0) AS lat,
       '{{start}}' AS range_from, '{{end}}' AS range_to,
       row_number() OVER (ORDER BY member_ratio ASC NULLS FIRST, shop_code) AS position
FROM ({RANGE_ROWS_SQL}) r
WHERE {VISIBLE_CODE_SQL.format(c='shop_code')}
"""

LIVE_REPORT_OVERALL_SQL = f"""
SELECT coalesce(CAST(total_amount AS DOUBLE), 0) AS ta, coalesce(CAST(member_amount AS DOUBLE), 0) AS ma,
       coalesce(member_ratio, 0) AS mr, order_count AS oc, '{{start}}' AS range_from, '{{end}}' AS range_to
FROM ({OVERALL_RANGE_TOTALS_SQL}) o
"""

LIVE_STORE_VIEW_SQL = f"""
SELECT sc AS store_id, coalesce(nullif(addr, ''), nullif(sn, ''), '') AS address, lat, lon AS lng, mr AS mix,
       CAST(NULL AS DOUBLE) AS phone_mix, CAST(NULL AS DOUBLE) AS qr_mix, CAST(NULL AS DOUBLE) AS coupon_mix,
       oc AS tc, coalesce(oc, 0) / {{days}} AS tc_daily, ta AS amt, coalesce(ta, 0) / {{days}} AS amt_daily,
       CASE st WHEN '0' THEN '一般店' WHEN '1' THEN '數位店' ELSE coalesce(st, '') END AS store_type,
       '' AS hardware, sn AS shop_name
FROM ({LIVE_REPORT_STORES_SQL}) l
"""

STORE_DAILY_BY_RATIO_SQL = f"""
SELECT biz_date, shop_code, member_ratio,
       row_number() OVER (ORDER BY biz_date, member_ratio ASC NULLS FIRST, shop_code) AS position
FROM ({STORE_DAILY_WINDOW_SQL}) w
"""

TYPE_DAILY_MIX_SQL = f"""
WITH w AS ({STORE_DAILY_WINDOW_SQL}),
g AS (
  SELECT biz_date,
         CASE store_type WHEN '0' THEN '一般店' WHEN '1' THEN '數位店' ELSE coalesce(store_type, '') END AS store_type,
         CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_amount, CAST(sum(member_amount) AS DECIMAL(28,2)) AS member_amount,
         sum(order_count) AS order_count, count(*) AS stores
  FROM w GROUP BY 1, 2)
SELECT biz_date, store_type, total_amount, member_amount, {_ratio('member_amount', 'total_amount')} AS member_ratio,
       CAST(order_count AS BIGINT) AS order_count, stores
FROM g
"""

AREA_RANGE_MIX_SQL = f"""
WITH r AS ({RANGE_ROWS_SQL}),
g AS (SELECT area, CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_amount, CAST(sum(member_amount) AS DECIMAL(28,2)) AS member_amount,
             sum(order_count) AS order_count, count(*) AS stores FROM r GROUP BY area)
SELECT area, total_amount, member_amount, {_ratio('member_amount', 'total_amount')} AS member_ratio,
       CAST(order_count AS BIGINT) AS order_count, stores
FROM g
"""

# Trailing-window mix: render with start = first date minus (days - 1), report_start = first date.
STORE_ROLLING_MIX_SQL = f"""
WITH w AS ({STORE_DAILY_WINDOW_SQL}),
r AS (
  SELECT biz_date, shop_code,
         CAST(sum(total_amount) OVER t AS DECIMAL(28,2)) AS total_amount,
         CAST(sum(member_amount) OVER t AS DECIMAL(28,2)) AS member_amount,
         CAST(sum(order_count) OVER t AS BIGINT) AS order_count,
         count(*) OVER t AS days_with_orders
  FROM w
  WINDOW t AS (PARTITION BY shop_code ORDER BY biz_date RANGE BETWEEN INTERVAL {{days_back}} DAY PRECEDING AND CURRENT ROW))
SELECT biz_date, shop_code, total_amount, member_amount, {_ratio('member_amount', 'total_amount')} AS member_ratio,
       order_count, days_with_orders
FROM r WHERE biz_date >= DATE '{{report_start}}'
"""

DIMENSION_KEY_AUDIT_SQL = """
SELECT table_name, code, count(*) AS copies FROM (
  SELECT 'shop' AS table_name, shop_code AS code FROM shop
  UNION ALL SELECT 'shop_config', shop_code FROM shop_config
  UNION ALL SELECT 'shops_area', shopcode FROM shops_area) k
WHERE code IS NOT NULL
GROUP BY table_name, code HAVING count(*) > 1
"""

STORE_OVERALL_RECONCILE_SQL = f"""
WITH w AS ({STORE_DAILY_WINDOW_SQL}), o AS ({OVERALL_DAILY_WINDOW_SQL}),
s AS (SELECT biz_date, CAST(sum(total_amount) AS DECIMAL(28,2)) AS store_total, CAST(sum(order_count) AS BIGINT) AS store_count
      FROM w GROUP BY biz_date)
SELECT o.biz_date, s.store_total, o.total_amount AS overall_total, s.store_count, o.order_count AS overall_count,
       (s.store_total IS NOT DISTINCT FROM o.total_amount AND s.store_count IS NOT DISTINCT FROM o.order_count) AS matches
FROM o LEFT JOIN s ON s.biz_date = o.biz_date
"""

OFFLINE_LIVE_RECONCILE_SQL = f"""
WITH d AS (
  SELECT shop_code, CAST(sum(total_amount) AS DECIMAL(28,2)) AS daily_total, CAST(sum(order_count) AS BIGINT) AS daily_count
  FROM ({STORE_DAILY_WINDOW_SQL.replace('{hi}', '{hi_incl}')}) w
  WHERE {VISIBLE_CODE_SQL.format(c='shop_code')} GROUP BY shop_code),
r AS (SELECT shop_code, total_amount AS range_total, order_count AS range_count
      FROM ({RANGE_ROWS_SQL}) x WHERE {VISIBLE_CODE_SQL.format(c='shop_code')})
SELECT coalesce(d.shop_code, r.shop_code) AS shop_code, d.daily_total, r.range_total, d.daily_count, r.range_count,
       (d.daily_total IS NOT DISTINCT FROM r.range_total AND d.daily_count IS NOT DISTINCT FROM r.range_count) AS matches
FROM d FULL OUTER JOIN r ON d.shop_code = r.shop_code
"""

ADOPTED_STORE_DAILY_SQL = """
SELECT CAST(biz_date AS DATE) AS biz_date, shop_code, store_type, shop_name,
       CAST(total_amount AS DECIMAL(28,2)) AS total_amount, CAST(member_amount AS DECIMAL(28,2)) AS member_amount,
       member_ratio, order_count, area, addr1, addr2, addr3, phone, opening_time, lon, lat,
       is_enable, is_delivery, sms_addr, CAST(synced_at AS TIMESTAMP) AS synced_at
FROM prior_store_daily
"""

STALE_STORE_DAYS_SQL = f"""
WITH s AS (SELECT * FROM ({ADOPTED_STORE_DAILY_SQL}) a
           WHERE biz_date >= DATE '{{start}}' AND biz_date < DATE '{{end}}'),
c AS ({STORE_DAILY_WINDOW_SQL})
SELECT s.biz_date, s.shop_code, s.total_amount AS stored_total, c.total_amount AS current_total,
       s.order_count AS stored_count, c.order_count AS current_count,
       CASE WHEN c.shop_code IS NULL THEN 'no_orders' ELSE 'changed' END AS reason
FROM s LEFT JOIN c ON c.biz_date = s.biz_date AND c.shop_code = s.shop_code
WHERE c.shop_code IS NULL
   OR s.total_amount IS DISTINCT FROM c.total_amount OR s.order_count IS DISTINCT FROM c.order_count
"""


# ---- jobs ------------------------------------------------------------------------------------------


def store_daily_window(
    spark: SparkSession, root: str, start: dt.date = START, end: dt.date = WINDOW_END
) -> DataFrame:
    """Member sales measures per local business date and store over ``[start, end)``,
    with store name, type and location. Fails on repeated dimension keys."""
    return sales.store_daily(_orders(spark, root, start, end), _dims(spark, root), start, end)


def _store_day_sums(spark: SparkSession, root: str, start: dt.date, end: dt.date) -> DataFrame:
    """Store-day measures of ``[start, end)`` for reports that show no store attributes.

    Repeated dimension keys fail here too, so all store-day reports accept the same folders.
    """
    _dims(spark, root)
    return sales.store_day_sums(sales.qualifying_orders(_orders(spark, root, start, end), start, end))


def overall_daily_window(
    spark: SparkSession, root: str, start: dt.date = START, end: dt.date = WINDOW_END
) -> DataFrame:
    """Chain-wide measures per local business date over ``[start, end)``."""
    return sales.overall_daily(_orders(spark, root, start, end), start, end)


def _range_rows(spark: SparkSession, root: str, start: dt.date, end: dt.date) -> DataFrame:
    orders = _orders(spark, root, start, end + dt.timedelta(days=1))
    return sales.store_range(orders, _dims(spark, root), start, end)


def store_range_totals(
    spark: SparkSession, root: str, start: dt.date = START, end: dt.date = END
) -> DataFrame:
    """Measures per store over the inclusive range, ranked from the lowest ratio."""
    return with_position(_range_rows(spark, root, start, end), *sales.range_order())


def overall_range_totals(
    spark: SparkSession, root: str, start: dt.date = START, end: dt.date = END
) -> DataFrame:
    """One row of chain-wide measures over the inclusive range."""
    return sales.overall_range(_orders(spark, root, start, end + dt.timedelta(days=1)), start, end)


def _live_rows(spark: SparkSession, root: str, start: dt.date | None, end: dt.date | None) -> DataFrame:
    start, end = sales.require_dates(start, end)
    return sales.live_report_stores(_range_rows(spark, root, start, end), start, end)


def live_report_stores(
    spark: SparkSession, root: str, start: dt.date | None = START, end: dt.date | None = END
) -> DataFrame:
    """On-demand store rows of an inclusive range: blank codes dropped, gaps filled for
    display, ranked from the lowest ratio. Both dates are required."""
    rows = _live_rows(spark, root, start, end)
    return with_position(rows, F.col("member_ratio").asc_nulls_first(), F.col("sc").asc()).drop(
        "member_ratio"
    )


def live_report_overall(
    spark: SparkSession, root: str, start: dt.date | None = START, end: dt.date | None = END
) -> DataFrame:
    """On-demand chain-wide total of an inclusive range; zeros instead of NULLs."""
    start, end = sales.require_dates(start, end)
    return sales.live_report_overall(overall_range_totals(spark, root, start, end), start, end)


def live_store_view(
    spark: SparkSession, root: str, start: dt.date | None = START, end: dt.date | None = END
) -> DataFrame:
    """The dashboard's store view built from the live report (calendar-day averages)."""
    start, end = sales.require_dates(start, end)
    return stores.live_store_view(_live_rows(spark, root, start, end), start, end)


def live_dashboard_kpis(
    spark: SparkSession,
    root: str,
    start: dt.date = START,
    end: dt.date = END,
    filters: stores.StoreFilters = stores.StoreFilters(),
) -> DataFrame:
    """Headline figures of the filtered live store view."""
    view = live_store_view(spark, root, start, end)
    return stores.kpi_summary(stores.filter_stores(view, filters))


def store_daily_by_ratio(
    spark: SparkSession, root: str, start: dt.date = START, end: dt.date = WINDOW_END
) -> DataFrame:
    """Store-days in report order: by date, then lowest ratio first (missing first)."""
    days = sales.with_ratio(_store_day_sums(spark, root, start, end)).select("biz_date", "shop_code", "member_ratio")
    return with_position(
        days, F.col("biz_date"), F.col("member_ratio").asc_nulls_first(), F.col("shop_code")
    )


def type_daily_mix(
    spark: SparkSession, root: str, start: dt.date = START, end: dt.date = WINDOW_END
) -> DataFrame:
    """Member mix per business date and store-type label."""
    days = _store_day_sums(spark, root, start, end)
    return mixes.type_daily_mix(days.join(store_types(dimensions_of(spark, root)), "shop_code", "left"))


def area_range_mix(
    spark: SparkSession, root: str, start: dt.date = START, end: dt.date = END
) -> DataFrame:
    """Member mix per store region over an inclusive range, straight from orders."""
    return mixes.area_range_mix(_range_rows(spark, root, start, end))


def store_rolling_mix(
    spark: SparkSession, root: str, start: dt.date = START, end: dt.date = WINDOW_END, days: int = 7
) -> DataFrame:
    """Trailing ``days``-day member mix per store and business date in ``[start, end)``.

    The store-days of the ``days - 1`` dates before ``start`` are read too, so the first
    dates of the window have full trailing sums.
    """
    lead_in = start - dt.timedelta(days=days - 1)
    rolled = mixes.rolling_mix(_store_day_sums(spark, root, lead_in, end), days)
    return rolled.where(F.col("biz_date") >= F.lit(start))


def dimension_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Store codes held more than once by a store dimension table."""
    return _audit(dimensions_of(spark, root))


def store_overall_reconcile(
    spark: SparkSession, root: str, start: dt.date = START, end: dt.date = WINDOW_END
) -> DataFrame:
    """Per date: summed store-day measures against the chain-wide day measures."""
    return reconcile.store_overall_reconcile(
        _store_day_sums(spark, root, start, end), overall_daily_window(spark, root, start, end)
    )


def offline_live_reconcile(
    spark: SparkSession, root: str, start: dt.date = START, end: dt.date = END
) -> DataFrame:
    """Per visible code: store-day sums against range totals from orders."""
    until = end + dt.timedelta(days=1)
    ranged = sales.store_range_sums(sales.qualifying_orders(_orders(spark, root, start, until), start, until))
    return reconcile.offline_live_reconcile(_store_day_sums(spark, root, start, until), ranged)


def stale_store_days(
    spark: SparkSession,
    root: str,
    start: dt.date = dt.date(2026, 1, 1),
    end: dt.date = dt.date(2026, 2, 16),
) -> DataFrame:
    """Stored store-days of the previous system that the order source no longer backs."""
    from loyalmix.plans.sync import adopt_store_daily, read_prior_tables

    stored = adopt_store_daily(read_prior_tables(spark, root)[0]).where(
        F.col("biz_date").between(F.lit(start), F.lit(end - dt.timedelta(days=1)))
    )
    return reconcile.stale_store_days(stored, _store_day_sums(spark, root, start, end))
