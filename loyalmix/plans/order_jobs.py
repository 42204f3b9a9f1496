"""Jobs on single orders: cleaning them, and what they tell about members and late arrivals.

Each job takes a Spark session and the folder of source tables, or a ``Source``. The
reference SQL beside them (DuckDB dialect) is filled by ``render_sql``.
"""

from __future__ import annotations

import datetime as dt
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalmix import config
from loyalmix.operators import cleaning, members, mixes, sales
from loyalmix.plans.reports import QUALIFYING_SQL, RATIO_SQL
from loyalmix.sources.source import Source, dimensions_of, orders_of
from loyalmix.storage import scratch_dir

START = config.REPORT_START
WINDOW_END = config.REPORT_END + dt.timedelta(days=1)

#: Two neighbouring months, compared by default.
RANGE_A = (dt.date(2026, 3, 1), dt.date(2026, 3, 31))
RANGE_B = (dt.date(2026, 4, 1), dt.date(2026, 4, 30))


def clean_orders(spark: SparkSession, root: str | Source, path: str | None = None) -> DataFrame:
    """Each order once, with codes and member IDs in one spelling, written to ``path``.

    Orders that can't be used lie apart, under ``quarantined=true``, with their reason.
    Returns both parts as written. Cleaning the result again changes nothing.
    """
    path = path or scratch_dir(spark, "clean-orders")
    cleaned = cleaning.clean_orders(orders_of(spark, root), dimensions_of(spark, root))
    cleaned.withColumn("quarantined", F.col("reason").isNotNull()).write.partitionBy("quarantined").parquet(path)
    return spark.read.schema(cleaned.schema).parquet(path).select(*cleaned.columns)


def _qualifying(spark: SparkSession, root: str | Source, start: dt.date, end: dt.date) -> DataFrame:
    return sales.qualifying_orders(orders_of(spark, root, start, end), start, end)


def member_retention(
    spark: SparkSession, root: str | Source, start: dt.date = START, end: dt.date = WINDOW_END
) -> DataFrame:
    """Members of each starting month who buy again in later months of ``[start, end)``, and what they spend."""
    return members.member_retention(_qualifying(spark, root, start, end))


def member_profile(
    spark: SparkSession, root: str | Source, start: dt.date = START, end: dt.date = WINDOW_END, minutes: int = 10
) -> DataFrame:
    """One record per loyalty member over ``[start, end)``, for campaigns and for finding shared cards."""
    cleaned = cleaning.clean_orders(orders_of(spark, root, start, end), dimensions_of(spark, root)).where("reason is null")
    usable = sales.exclude_shops(sales.filter_status(cleaned)).where(F.col("member_id").isNotNull())
    return members.member_profile(usable, minutes)


def day_completeness(
    spark: SparkSession, root: str | Source, start: dt.date = START, end: dt.date = WINDOW_END
) -> DataFrame:
    """How complete a business day's sales are after each number of days: how far back the
    nightly sync must reach, and how long a stream must wait."""
    return sales.day_completeness(_qualifying(spark, root, start, end))


def mix_change_drivers(
    spark: SparkSession, root: str | Source,
    range_a: tuple[dt.date, dt.date] = RANGE_A, range_b: tuple[dt.date, dt.date] = RANGE_B,
) -> DataFrame:
    """Which stores moved the chain's member share between two inclusive ranges, and how."""
    day = dt.timedelta(days=1)
    return mixes.mix_change_drivers(*[_qualifying(spark, root, start, end + day) for start, end in (range_a, range_b)])


# ---- reference SQL -------------------------------------------------------------------------------------

_CODE = f"translate(trim({{c}}, ' '), '{string.ascii_lowercase}', '{string.ascii_uppercase}')"

CLEAN_ORDERS_SQL = f"""
WITH o AS (
  SELECT order_id, CAST(created_at + INTERVAL 8 HOUR AS DATE) AS biz_date, {_CODE.format(c='shop_code')} AS shop_code,
         status, price, nullif(trim(member_id, ' '), '') AS member_id, created_at, updated_at
  FROM (SELECT DISTINCT * FROM kiosk_orders) d),
k AS (SELECT {_CODE.format(c='shop_code')} AS code FROM shop UNION SELECT {_CODE.format(c='shop_code')} FROM shop_config
      UNION SELECT {_CODE.format(c='shopcode')} FROM shops_area)
SELECT o.*, CASE WHEN coalesce(shop_code, '') = '' THEN 'no_code' WHEN shop_code NOT IN (SELECT code FROM k WHERE code IS NOT NULL)
       THEN 'unknown_code' WHEN biz_date < DATE '2026-01-01' THEN 'before_start' END AS reason
FROM o
"""

MEMBER_RETENTION_SQL = f"""
WITH q AS ({QUALIFYING_SQL.format(hi='hi').replace('price,', 'price, member_id,', 1)}),
m AS (SELECT trim(member_id, ' ') AS member, date_trunc('month', biz_date) AS month, sum(price) AS amount
      FROM q WHERE is_member GROUP BY ALL),
c AS (SELECT *, min(month) OVER (PARTITION BY member) AS cohort_month FROM m),
s AS (SELECT cohort_month, count(DISTINCT member) AS cohort_size FROM c GROUP BY ALL),
r AS (SELECT cohort_month, month, count(*) AS members, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount FROM c GROUP BY ALL)
SELECT CAST(cohort_month AS DATE) AS cohort_month, CAST(month AS DATE) AS month, members, cohort_size,
       {RATIO_SQL.format(m='members', t='cohort_size')} AS retention, total_amount
FROM r JOIN s USING (cohort_month)
"""

MEMBER_PROFILE_SQL = f"""
WITH o AS (SELECT * FROM ({CLEAN_ORDERS_SQL}) c
           WHERE reason IS NULL AND status = '20' AND shop_code <> 'TWI000' AND member_id IS NOT NULL
             AND biz_date >= DATE '{{start}}' AND biz_date < DATE '{{end}}'),
p AS (SELECT member_id, shop_code, count(*) AS n FROM o GROUP BY ALL),
m AS (SELECT member_id, shop_code AS main_store FROM p
      QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY n DESC, shop_code) = 1),
x AS (SELECT DISTINCT a.order_id FROM o a JOIN o b ON a.member_id = b.member_id AND a.shop_code <> b.shop_code
        AND b.created_at BETWEEN a.created_at - INTERVAL {{minutes}} MINUTE AND a.created_at + INTERVAL {{minutes}} MINUTE)
SELECT member_id, min(biz_date) AS first_date, max(biz_date) AS last_date, count(*) AS order_count,
       CAST(sum(price) AS DECIMAL(28,2)) AS total_amount, count(DISTINCT shop_code) AS stores, any_value(main_store) AS main_store,
       count(x.order_id) AS clashes
FROM o JOIN m USING (member_id) LEFT JOIN x USING (order_id) GROUP BY member_id
"""

DAY_COMPLETENESS_SQL = f"""
WITH q AS ({QUALIFYING_SQL.format(hi='hi').replace('price,', 'price, updated_at,', 1)}),
d AS (SELECT greatest(date_diff('day', biz_date, CAST(updated_at + INTERVAL 8 HOUR AS DATE)), 0) AS delay, count(*) AS order_count,
             CAST(sum(price) AS DECIMAL(28,2)) AS total_amount FROM q GROUP BY ALL),
s AS (SELECT *, CAST(sum(order_count) OVER w AS BIGINT) AS n, CAST(sum(order_count) OVER () AS BIGINT) AS all_n,
             coalesce(CAST(sum(total_amount) OVER w AS DECIMAL(28,2)), 0) AS t, CAST(sum(total_amount) OVER () AS DECIMAL(28,2)) AS all_t
      FROM d WINDOW w AS (ORDER BY delay))
SELECT delay, order_count, total_amount, {RATIO_SQL.format(m='n', t='all_n')} AS orders_percent,
       {RATIO_SQL.format(m='t', t='all_t')} AS amount_percent
FROM s
"""

_RANGE_SUMS_SQL = """
SELECT shop_code, coalesce(sum(price), 0) AS total, coalesce(sum(CASE WHEN trim(member_id, ' ') <> '' THEN price END), 0) AS member
FROM kiosk_orders
WHERE status = '20' AND shop_code <> 'TWI000' AND CAST(created_at + INTERVAL 8 HOUR AS DATE) BETWEEN DATE '{{{0}_from}}' AND DATE '{{{0}_to}}'
GROUP BY shop_code
"""

MIX_CHANGE_DRIVERS_SQL = f"""
WITH a AS ({_RANGE_SUMS_SQL.format('a')}), b AS ({_RANGE_SUMS_SQL.format('b')}),
s AS (SELECT coalesce(a.shop_code, b.shop_code) AS shop_code,
             CAST(coalesce(a.total, 0) AS DECIMAL(28,2)) AS total_a, CAST(coalesce(a.member, 0) AS DECIMAL(28,2)) AS member_a,
             CAST(coalesce(b.total, 0) AS DECIMAL(28,2)) AS total_b, CAST(coalesce(b.member, 0) AS DECIMAL(28,2)) AS member_b
      FROM a FULL JOIN b ON a.shop_code = b.shop_code),
t AS (SELECT CAST(sum(total_a) AS DOUBLE) AS ta, CAST(sum(member_a) AS DOUBLE) AS ma, CAST(sum(total_b) AS DOUBLE) AS tb,
             CAST(sum(member_b) AS DOUBLE) AS mb FROM s),
e AS (SELECT s.*, 100 * (CAST(member_b AS DOUBLE) / tb - CAST(member_a AS DOUBLE) / ta)
               - 50 * (ma / ta + mb / tb) * (CAST(total_b AS DOUBLE) / tb - CAST(total_a AS DOUBLE) / ta) AS effect,
             CASE WHEN total_a = 0 OR total_b = 0 THEN 0 ELSE
               50 * (CAST(total_a AS DOUBLE) / ta + CAST(total_b AS DOUBLE) / tb)
               * (CAST(member_b AS DOUBLE) / CAST(total_b AS DOUBLE) - CAST(member_a AS DOUBLE) / CAST(total_a AS DOUBLE)) END AS mix_effect
      FROM s, t)
SELECT shop_code, total_a, member_a, total_b, member_b, round(effect, 6) AS effect, round(mix_effect, 6) AS mix_effect,
       round(effect - mix_effect, 6) AS weight_effect
FROM e
"""
