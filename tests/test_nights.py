"""Replayed nights against the same nights run one after another in DuckDB."""

from __future__ import annotations

import datetime as dt
import threading
import uuid

import duckdb
import pytest

from loyalmix.plans import daily_jobs, sync
from loyalmix.plans.reports import ADOPTED_STORE_DAILY_SQL, STORE_DAILY_WINDOW_SQL, render_sql
from tests.conftest import sf_dir

FIRST, LAST = dt.date(2026, 4, 2), dt.date(2026, 4, 11)
STOPPED = tuple(dt.date(2026, 4, 5) + dt.timedelta(days=i) for i in range(5))
MEASURES = "biz_date, shop_code, total_amount, member_amount, order_count"


@pytest.fixture(scope="module")
def nights():
    """A DuckDB session with table ``stored`` as the last night left it, and each night's log values."""
    con = duckdb.connect()
    for name in ("shop", "shop_config", "shops_area", "prior_store_daily"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf_dir('sf0.001')}/{name}.parquet')")
    orders = f"SELECT * FROM read_parquet('{sf_dir('sf0.001')}/kiosk_orders.parquet')"
    con.execute(f"CREATE TABLE stored AS SELECT {MEASURES}, synced_at FROM ({ADOPTED_STORE_DAILY_SQL}) a")
    log = []
    for night in (FIRST + dt.timedelta(days=i) for i in range((LAST - FIRST).days + 1)):
        if night in STOPPED:
            continue
        run_at = dt.datetime.combine(night, dt.time()) - dt.timedelta(hours=7)  # 01:00 at UTC+8
        con.execute(f"CREATE OR REPLACE VIEW kiosk_orders AS {orders} WHERE updated_at <= TIMESTAMP '{run_at}'")
        window = con.execute("SELECT max(biz_date) FROM stored").fetchone()[0], night + dt.timedelta(days=1)
        batch = render_sql(STORE_DAILY_WINDOW_SQL, start=window[0], end=window[1])
        con.execute(f"CREATE OR REPLACE TABLE batch AS SELECT {MEASURES}, TIMESTAMP '{run_at}' FROM ({batch}) w")
        log.append((*window, *con.execute("SELECT count(*), count(DISTINCT biz_date) FROM batch").fetchone()))
        con.execute("DELETE FROM stored USING batch b WHERE b.biz_date = stored.biz_date AND b.shop_code = stored.shop_code")
        con.execute("INSERT INTO stored SELECT * FROM batch")
    con.execute(f"CREATE OR REPLACE VIEW kiosk_orders AS {orders}")
    return con, log


def _sorted(rows):
    return sorted(map(tuple, rows), key=repr)


def test_replay_leaves_the_table_of_its_last_night(spark, nights):
    con, _ = nights
    got = daily_jobs.daily_sync_replay(spark, sf_dir("sf0.001"), FIRST, LAST, STOPPED)
    want = con.execute("SELECT * FROM stored").fetchall()
    assert _sorted(got.selectExpr(*MEASURES.split(", "), "synced_at").collect()) == _sorted(want)


def test_replay_logs_each_night(spark, nights):
    _, log = nights
    got = daily_jobs.daily_sync_replay_log(spark, sf_dir("sf0.001"), FIRST, LAST, STOPPED).orderBy("id").collect()
    assert [tuple(r)[1:] for r in got] == log
    assert [r.id - got[0].id for r in got] == list(range(len(log)))
    assert got[3].date_from < STOPPED[0]  # the night after the stop starts where the last one ended


def test_drift_lists_what_arrived_too_late(spark, nights):
    con, _ = nights
    since = FIRST - dt.timedelta(days=1)
    complete = render_sql(STORE_DAILY_WINDOW_SQL, start=since, end=LAST + dt.timedelta(days=1))
    want = con.execute(f"""
        SELECT coalesce(s.biz_date, w.biz_date), coalesce(s.shop_code, w.shop_code), s.total_amount, w.total_amount,
               s.order_count, w.order_count, coalesce(w.order_count, 0) - coalesce(s.order_count, 0)
        FROM (SELECT * FROM stored WHERE biz_date >= DATE '{since}') s
        FULL JOIN ({complete}) w ON w.biz_date = s.biz_date AND w.shop_code = s.shop_code
        WHERE s.biz_date IS NULL OR w.biz_date IS NULL
           OR s.total_amount IS DISTINCT FROM w.total_amount OR s.order_count <> w.order_count
    """).fetchall()
    got = daily_jobs.replay_drift(spark, sf_dir("sf0.001"), FIRST, LAST, STOPPED).collect()
    assert want and _sorted(got) == _sorted(want)


def _night_jobs(spark, source, tables, night):
    """How many Spark jobs the writes of one night start."""
    instant = sync.nightly_run_instant(night)
    run = sync.prepare_sync(spark, source, tables, night - dt.timedelta(days=1), night, instant, instant)
    group = f"writes-{uuid.uuid4()}"
    spark.sparkContext.setJobGroup(group, "one night's writes")
    try:
        run.write_overall()
        run.write_store()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def test_a_night_joins_store_attributes_once(spark, workdir):
    tables = daily_jobs.seeded_tables(spark, sf_dir("sf0.001"), f"{workdir}/tables")
    _night_jobs(spark, sf_dir("sf0.001"), tables, FIRST)
    # Were the attributes joined for the keys too, these would be 16.
    assert _night_jobs(spark, sf_dir("sf0.001"), tables, FIRST + dt.timedelta(days=1)) <= 12


def test_the_next_night_is_computed_while_one_is_written(spark, workdir, monkeypatch):
    tables = daily_jobs.seeded_tables(spark, sf_dir("sf0.001"), f"{workdir}/tables")
    second, prepare, log = threading.Event(), sync.prepare_sync, sync.SyncRun.append_log
    begun, waited = [], []

    def noted(*args, **kwargs):
        begun.append(args[3:5])
        if len(begun) == 2:
            second.set()
        return prepare(*args, **kwargs)

    def logged(run):
        waited.append(second.wait(30))
        log(run)

    monkeypatch.setattr(sync, "prepare_sync", noted)
    monkeypatch.setattr(sync.SyncRun, "append_log", logged)
    runs = sync.run_nights(spark, sf_dir("sf0.001"), tables, [FIRST, LAST])
    assert waited == [True, True]
    assert begun == [(r.date_from, r.date_to) for r in runs]  # none was computed twice


def test_a_batch_of_another_window_is_not_written(spark, workdir):
    source = sf_dir("sf0.001")
    tables = daily_jobs.seeded_tables(spark, source, f"{workdir}/tables")
    instant = sync.nightly_run_instant(FIRST)
    other = sync.prepare_sync(spark, source, tables, LAST, LAST + dt.timedelta(days=1), instant)
    run = sync.incremental_sync(spark, source, tables, FIRST, instant, arrived_by=instant, prepared=other)
    assert run is not other and run.date_to == FIRST + dt.timedelta(days=1)


def test_nights_read_the_source_once(spark, workdir, monkeypatch):
    tables = daily_jobs.seeded_tables(spark, sf_dir("sf0.001"), f"{workdir}/tables")
    reads, read = [], sync.read_orders
    monkeypatch.setattr(sync, "read_orders", lambda *args: reads.append(args[2:]) or read(*args))
    nights = [LAST - dt.timedelta(days=1), LAST]
    sync.run_nights(spark, sf_dir("sf0.001"), tables, nights)
    assert len(reads) == 1
