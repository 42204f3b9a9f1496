"""Scheduled jobs that maintain and publish the daily tables.

Every job takes a Spark session and the folder of source tables (orders, store
dimensions and the previous system's ``prior_*`` tables). Jobs that write start from a
tables folder seeded with the adopted previous-system tables; by default that folder is
new and lies under the session's checkpoint root, or the caller names one with
``tables_root``. Each returns the table or record its run produced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalmix import config, schemas
from loyalmix.operators import geo, reconcile, stores
from loyalmix.operators.ordering import with_position
from loyalmix.plans import publish, sync
from loyalmix.plans.reports import (
    ADOPTED_STORE_DAILY_SQL,
    OVERALL_DAILY_WINDOW_SQL,
    RATIO_SQL,
    STORE_DAILY_WINDOW_SQL,
    store_daily_window,
)
from loyalmix.plans.dashboard import EXPORT_ROWS_SQL
from loyalmix.sources.dimensions import Dimensions, checked, read_dimensions
from loyalmix.sources.orders import table_path
from loyalmix.storage import scratch_dir

START = config.REPORT_START
NOW = config.REPORT_RUN_AT
TODAY = (NOW + dt.timedelta(hours=config.LOCAL_OFFSET_HOURS)).date()
WINDOW_END = config.REPORT_END + dt.timedelta(days=1)

# Nightly runs replayed by default: from the first night after the previous system's
# last sync to the night after the period closes, with the job stopped for five nights.
REPLAY_FIRST = dt.date(2026, 2, 16)
REPLAY_LAST = dt.date(2026, 7, 1)
REPLAY_STOPPED = tuple(dt.date(2026, 4, 5) + dt.timedelta(days=i) for i in range(5))


# A first load goes month by month.
BACKFILL_ENDS = tuple(dt.date(2026, month, 1) for month in range(2, 8))


def seeded_tables(spark: SparkSession, root: str, tables_root: str | None = None) -> sync.DailyTables:
    """The daily tables to run on: ``tables_root`` as it is when it already holds a
    store-day table, otherwise a folder (new by default) seeded with the adopted
    previous-system tables. A seeding that was stopped is completed."""
    tables = sync.DailyTables(tables_root or scratch_dir(spark, "daily-tables"))
    if not sync.table_exists(spark, tables.store_daily):
        sync.adopt_prior_tables(spark, root, tables)
    return tables


# ---- adoption and the high-water mark ------------------------------------------------------------------


def adopt_prior_store_daily(spark: SparkSession, root: str, tables_root: str | None = None) -> DataFrame:
    """The previous system's store-day table, typed and written as ``store_daily``."""
    return sync.read_store_daily(spark, seeded_tables(spark, root, tables_root))


def adopt_prior_overall_daily(spark: SparkSession, root: str, tables_root: str | None = None) -> DataFrame:
    """The previous system's chain-wide day table, typed and written as ``overall_daily``."""
    return sync.read_overall_daily(spark, seeded_tables(spark, root, tables_root))


def last_synced_date(spark: SparkSession, root: str) -> DataFrame:
    """High-water mark of the adopted store-day table; NULL when it is empty or missing."""
    prior = sync.read_table(spark, table_path(root, "prior_store_daily"), schemas.PRIOR_STORE_DAILY)
    if prior is None:
        return spark.createDataFrame([(None,)], "last_date date")
    return sync.adopt_store_daily(prior).agg(F.max("biz_date").alias("last_date"))


def resolve_sync_window(
    spark: SparkSession,
    root: str,
    today: dt.date = TODAY,
    start: dt.date | None = None,
    end: dt.date | None = None,
    full: bool = False,
) -> DataFrame:
    """The ``[date_from, date_to)`` window a run on ``today`` would cover."""
    mark = last_synced_date(spark, root).first()[0]
    date_from, date_to = sync.resolve_sync_window(mark, today, start, end, full)
    return spark.createDataFrame([(date_from, date_to)], "date_from date, date_to date")


LAST_SYNCED_DATE_SQL = "SELECT max(CAST(biz_date AS DATE)) AS last_date FROM prior_store_daily"

RESOLVE_SYNC_WINDOW_SQL = (
    "SELECT max(CAST(biz_date AS DATE)) AS date_from, DATE '{today}' + 1 AS date_to FROM prior_store_daily"
)

ADOPT_PRIOR_OVERALL_DAILY_SQL = """
SELECT CAST(biz_date AS DATE) AS biz_date, CAST(total_amount AS DECIMAL(28,2)) AS total_amount,
       CAST(member_amount AS DECIMAL(28,2)) AS member_amount, member_ratio, order_count,
       CAST(synced_at AS TIMESTAMP) AS synced_at
FROM prior_overall_daily
"""

# ---- window, incremental and full syncs ----------------------------------------------------------------


def checked_dimensions(spark: SparkSession, root: str) -> Dimensions:
    """Store dimensions with their keys checked; jobs call this before any write."""
    return checked(read_dimensions(spark, root))


def _run_window(spark, root, start, end, now, tables_root) -> sync.DailyTables:
    dims = checked_dimensions(spark, root)
    tables = seeded_tables(spark, root, tables_root)
    sync.sync_window(spark, root, tables, start, end, now, dims=dims)
    return tables


def sync_window(
    spark: SparkSession, root: str, start: dt.date = START, end: dt.date = WINDOW_END,
    now: dt.datetime = NOW, tables_root: str | None = None,
) -> DataFrame:
    """store_daily after recomputing and upserting ``[start, end)``."""
    return sync.read_store_daily(spark, _run_window(spark, root, start, end, now, tables_root))


def sync_overall_daily(
    spark: SparkSession, root: str, start: dt.date = START, end: dt.date = WINDOW_END,
    now: dt.datetime = NOW, tables_root: str | None = None,
) -> DataFrame:
    """overall_daily after the same window sync."""
    return sync.read_overall_daily(spark, _run_window(spark, root, start, end, now, tables_root))


def sync_log_entry(
    spark: SparkSession, root: str, start: dt.date = START, end: dt.date = WINDOW_END,
    now: dt.datetime = NOW, tables_root: str | None = None,
) -> DataFrame:
    """sync_log after the same window sync: earlier records plus the new one."""
    return sync.read_sync_log(spark, _run_window(spark, root, start, end, now, tables_root))


def incremental_sync(
    spark: SparkSession, root: str, today: dt.date = TODAY, now: dt.datetime = NOW,
    start: dt.date | None = None, tables_root: str | None = None, end: dt.date | None = None,
) -> DataFrame:
    """store_daily after a nightly run: from the stored mark through tomorrow, or up to ``end``."""
    dims = checked_dimensions(spark, root)
    tables = seeded_tables(spark, root, tables_root)
    sync.incremental_sync(spark, root, tables, today, now, start, dims=dims, end=end)
    return sync.read_store_daily(spark, tables)


def full_sync(
    spark: SparkSession, root: str, today: dt.date = TODAY, now: dt.datetime = NOW,
    start: dt.date | None = None, tables_root: str | None = None, end: dt.date | None = None,
) -> DataFrame:
    """store_daily after a backfill from the epoch through tomorrow, or up to ``end``."""
    dims = checked_dimensions(spark, root)
    tables = seeded_tables(spark, root, tables_root)
    sync.full_sync(spark, root, tables, today, now, start, dims=dims, end=end)
    return sync.read_store_daily(spark, tables)


def sync_crash_recovery(
    spark: SparkSession, root: str, today: dt.date = TODAY,
    now1: dt.datetime = NOW, now2: dt.datetime = NOW + dt.timedelta(hours=1),
    tables_root: str | None = None,
) -> DataFrame:
    """store_daily after a run that stopped once overall_daily was written, followed by
    a complete rerun. The stopped run did not move the mark, so the rerun covers the
    same window."""
    dims = checked_dimensions(spark, root)
    tables = seeded_tables(spark, root, tables_root)
    mark = sync.high_water_mark(spark, tables)
    date_from, date_to = sync.resolve_sync_window(mark, today)
    stopped = sync.prepare_sync(spark, root, tables, date_from, date_to, now1, dims=dims)
    stopped.write_overall()
    sync.incremental_sync(spark, root, tables, today, now2, dims=dims)
    return sync.read_store_daily(spark, tables)


_UPSERT_SQL = """
WITH b AS (SELECT *, TIMESTAMP '{{now}}' AS synced_at FROM ({batch}) w),
a AS ({adopted})
SELECT * FROM b
UNION ALL
SELECT a.* FROM a WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.biz_date = a.biz_date AND b.shop_code = a.shop_code)
"""

SYNC_WINDOW_SQL = _UPSERT_SQL.format(batch=STORE_DAILY_WINDOW_SQL, adopted=ADOPTED_STORE_DAILY_SQL)

# The incremental window starts at the stored mark, a date of the adopted table.
_MARK_LO = "(SELECT CAST(max(CAST(biz_date AS DATE)) AS TIMESTAMP) - INTERVAL 8 HOUR FROM prior_store_daily)"
INCREMENTAL_SYNC_SQL = SYNC_WINDOW_SQL.replace("TIMESTAMP '{lo}'", _MARK_LO)

SYNC_OVERALL_DAILY_SQL = f"""
WITH b AS (SELECT biz_date, coalesce(total_amount, 0) AS total_amount, coalesce(member_amount, 0) AS member_amount,
                  coalesce(member_ratio, 0) AS member_ratio, order_count, TIMESTAMP '{{now}}' AS synced_at
           FROM ({OVERALL_DAILY_WINDOW_SQL}) w),
a AS ({ADOPT_PRIOR_OVERALL_DAILY_SQL})
SELECT * FROM b UNION ALL SELECT a.* FROM a WHERE a.biz_date NOT IN (SELECT biz_date FROM b)
"""

# ---- nightly replay --------------------------------------------------------------------------------------


def _run_nights(spark, root, first, last, stopped, tables_root) -> sync.DailyTables:
    dims = checked_dimensions(spark, root)
    tables = seeded_tables(spark, root, tables_root)
    sync.run_nights(spark, root, tables, sync.nightly_schedule(first, last, stopped), dims=dims)
    return tables


def daily_sync_replay(
    spark: SparkSession, root: str,
    first: dt.date = REPLAY_FIRST, last: dt.date = REPLAY_LAST,
    stopped: tuple[dt.date, ...] = REPLAY_STOPPED, tables_root: str | None = None,
) -> DataFrame:
    """store_daily after a nightly incremental run for each date, except those when the job
    was stopped, against the source as it had arrived by then. Every night is a full sync run,
    so a long span takes minutes."""
    return sync.read_store_daily(spark, _run_nights(spark, root, first, last, stopped, tables_root))


def daily_sync_replay_log(
    spark: SparkSession, root: str,
    first: dt.date = REPLAY_FIRST, last: dt.date = REPLAY_LAST,
    stopped: tuple[dt.date, ...] = REPLAY_STOPPED, tables_root: str | None = None,
) -> DataFrame:
    """What each night of the same replay covered and fetched; earlier runs in the log are left out."""
    tables = seeded_tables(spark, root, tables_root)
    before = sync.read_sync_log(spark, tables).agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    _run_nights(spark, root, first, last, stopped, tables.root)
    log = sync.read_sync_log(spark, tables).where(F.col("id") > before)
    return log.select("id", "date_from", "date_to", "store_rows", "overall_rows")


def replay_drift(
    spark: SparkSession, root: str,
    first: dt.date = REPLAY_FIRST, last: dt.date = REPLAY_LAST,
    stopped: tuple[dt.date, ...] = REPLAY_STOPPED, tables_root: str | None = None,
) -> DataFrame:
    """Store-days where the nightly replay differs from a recompute over the complete
    source, from the previous system's last date on: what late orders cost."""
    since = first - dt.timedelta(days=1)
    tables = _run_nights(spark, root, first, last, stopped, tables_root)
    recomputed = store_daily_window(spark, root, since, last + dt.timedelta(days=1))
    return reconcile.replay_drift(sync.read_store_daily(spark, tables, since), recomputed)


# ---- publication -----------------------------------------------------------------------------------------


def _prior_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    store, overall, _ = sync.read_prior_tables(spark, root)
    return store, overall


def export_snapshot(
    spark: SparkSession, root: str, now: dt.datetime = NOW, path: str | None = None
) -> DataFrame:
    """Publish the store-day and chain-wide tables as JSON; return the summary record."""
    store, overall = _prior_tables(spark, root)
    return publish.write_export(store, overall, path or scratch_dir(spark, "export"), now)


def load_export(spark: SparkSession, root: str, path: str | None = None, now: dt.datetime = NOW) -> DataFrame:
    """Store records of a publication, typed; publishes the tables first when no
    publication folder is given."""
    if path is None:
        path = scratch_dir(spark, "export")
        export_snapshot(spark, root, now, path)
    return publish.read_export(spark, path)[0]


def nightly_sync_and_export(
    spark: SparkSession, root: str, today: dt.date = TODAY, now: dt.datetime = NOW,
    mode: str = "incremental", start: dt.date | None = None, end: dt.date | None = None,
    tables_root: str | None = None, path: str | None = None,
) -> DataFrame:
    """The nightly job: sync (incremental, full or an explicit window), then publish
    the synced tables once the sync has committed; returns the summary record."""
    if mode not in ("incremental", "full", "window"):
        raise ValueError(f"unknown sync mode {mode!r}")
    if mode == "window" and (start is None or end is None):
        raise ValueError("a window sync needs start and end")
    dims = checked_dimensions(spark, root)
    tables = seeded_tables(spark, root, tables_root)
    if mode == "incremental":
        sync.incremental_sync(spark, root, tables, today, now, start, dims=dims, end=end)
    elif mode == "full":
        sync.full_sync(spark, root, tables, today, now, start, dims=dims, end=end)
    else:
        sync.sync_window(spark, root, tables, start, end, now, dims=dims)
    store = sync.read_store_daily(spark, tables)
    overall = sync.read_overall_daily(spark, tables)
    return publish.write_export(store, overall, path or scratch_dir(spark, "export"), now)


def nightly_dashboard(
    spark: SparkSession, root: str, today: dt.date = TODAY, now: dt.datetime = NOW,
    mode: str = "incremental", start: dt.date | None = None, end: dt.date | None = None,
    view_from: dt.date | None = None, view_to: dt.date | None = None, filters: stores.StoreFilters = stores.StoreFilters(),
    tables_root: str | None = None, path: str | None = None,
) -> DataFrame:
    """The whole nightly chain: sync, publish, then build the dashboard from that publication.

    Nothing but the new publication is read for the dashboard, so days that this sync changed
    show with their new values. The selected stores of ``[view_from, view_to]`` (by default
    the week up to ``today``) are written to ``path/dashboard/stores`` and returned; beside
    them lie ``kpis``, ``store_list``, ``heat_points`` and ``markers`` of the same selection.
    """
    path = path or scratch_dir(spark, "export")
    nightly_sync_and_export(spark, root, today, now, mode, start, end, tables_root, path)
    week = stores.recent_week_range(today)
    view_from, view_to = view_from or week[0], view_to or week[1]
    records = publish.read_export(spark, path)[0]
    selection = stores.filter_stores(stores.offline_store_view(records, view_from, view_to), filters)
    selection.write.parquet(f"{path}/dashboard/stores")
    selection = spark.read.schema(selection.schema).parquet(f"{path}/dashboard/stores")
    for name, rows in (
        ("kpis", stores.kpi_summary(selection)),
        ("store_list", with_position(stores.store_cards(selection, view_from, view_to), *stores.natural_order())),
        ("heat_points", geo.heat_points(selection)),
        ("markers", geo.marker_features(selection)),
    ):
        rows.write.parquet(f"{path}/dashboard/{name}")
    return selection


# ---- syncs driven by changes, and their publication ------------------------------------------------------


def changed_orders_sync(
    spark: SparkSession, root: str, now: dt.datetime = NOW, tables_root: str | None = None
) -> DataFrame:
    """store_daily after bringing every store-day up to date whose orders changed since it was computed."""
    dims = checked_dimensions(spark, root)
    tables = seeded_tables(spark, root, tables_root)
    sync.changed_orders_sync(spark, root, tables, now, dims)
    return sync.read_store_daily(spark, tables)


def publish_changes(
    spark: SparkSession, root: str, now: dt.datetime = NOW, tables_root: str | None = None, path: str | None = None
) -> DataFrame:
    """Sync changed orders, then publish only the records that were added, changed or removed.

    Readers apply ``path/store_daily`` and ``path/overall_daily`` to what they have;
    ``path/meta`` summarises the new state. Returns the store records as written.
    """
    dims = checked_dimensions(spark, root)
    tables = seeded_tables(spark, root, tables_root)
    path = path or scratch_dir(spark, "changes")
    records = lambda: (
        stores.compact_store_rows(sync.read_store_daily(spark, tables)),
        stores.compact_overall_rows(sync.read_overall_daily(spark, tables)),
    )
    # The sync rewrites the tables, so their old state is kept first.
    before = [df.checkpoint() for df in records()]
    sync.changed_orders_sync(spark, root, tables, now, dims)
    return publish.write_changes(before, records(), path, now)


def sliced_backfill(
    spark: SparkSession, root: str, ends: tuple[dt.date, ...] = BACKFILL_ENDS, first_run: dt.datetime = NOW,
    tables_root: str | None = None,
) -> DataFrame:
    """store_daily after a first load in slices up to each of ``ends``, an hour apart.

    Starts from empty tables, or continues where those in ``tables_root`` stopped.
    """
    tables = sync.DailyTables(tables_root or scratch_dir(spark, "daily-tables"))
    slices = [(end, first_run + dt.timedelta(hours=i)) for i, end in enumerate(ends)]
    sync.sliced_backfill(spark, root, tables, slices)
    return sync.read_store_daily(spark, tables)


EXPORT_SNAPSHOT_SQL = f"""
SELECT min(d) AS min_date, max(d) AS max_date, '{{exported_at}}' AS exported_at,
       count(DISTINCT sc) AS store_count, count(DISTINCT d) AS day_count
FROM ({EXPORT_ROWS_SQL}) e
"""

LOAD_EXPORT_SQL = EXPORT_ROWS_SQL

NIGHTLY_SYNC_AND_EXPORT_SQL = f"""
SELECT min(CAST(biz_date AS VARCHAR)) AS min_date, max(CAST(biz_date AS VARCHAR)) AS max_date,
       '{{exported_at}}' AS exported_at, count(DISTINCT shop_code) AS store_count, count(DISTINCT biz_date) AS day_count
FROM ({INCREMENTAL_SYNC_SQL}) s WHERE shop_code IS NOT NULL AND shop_code <> ''
"""

# A store-day is due if an order changed after the stored row was computed, or if it has none.
CHANGED_ORDERS_SYNC_SQL = f"""
WITH a AS ({ADOPTED_STORE_DAILY_SQL}),
o AS (SELECT CAST(created_at + INTERVAL 8 HOUR AS DATE) AS biz_date, shop_code, max(updated_at) AS changed_at
      FROM kiosk_orders WHERE shop_code IS NOT NULL AND created_at >= TIMESTAMP '2025-12-31 16:00:00' GROUP BY ALL),
due AS (SELECT o.biz_date, o.shop_code FROM o LEFT JOIN a ON a.biz_date = o.biz_date AND a.shop_code = o.shop_code
        WHERE a.biz_date IS NULL OR o.changed_at > a.synced_at),
w AS ({STORE_DAILY_WINDOW_SQL})
SELECT w.*, TIMESTAMP '{{now}}' AS synced_at FROM w SEMI JOIN due ON due.biz_date = w.biz_date AND due.shop_code = w.shop_code
UNION ALL
SELECT a.* FROM a ANTI JOIN due ON due.biz_date = a.biz_date AND due.shop_code = a.shop_code
"""
