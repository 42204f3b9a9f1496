"""Sync runs over the hand-made chain: replays, late orders, voided orders, a stopped
run, and nights run one by one."""

from __future__ import annotations

import datetime as dt
import shutil
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loyalmix import schemas
from loyalmix.plans import sync
from loyalmix.sources.dimensions import DimensionKeyError
from tests.conftest import sf_dir
from tests.fixture_tables import ORDERS, SHOP, WINDOW_END, order, write_source

NOW = dt.datetime(2026, 6, 4, 17, 0, 0)
TODAY = dt.date(2026, 6, 4)


def D(x):
    return Decimal(str(x)).quantize(Decimal("0.01"))


def synced(spark, folder, orders=ORDERS):
    """Source tables with ``orders`` and daily tables after syncing the fixture window."""
    source = write_source(spark, f"{folder}/source", orders=orders)
    tables = sync.DailyTables(f"{folder}/tables")
    sync.sync_window(spark, source, tables, dt.date(2026, 6, 1), WINDOW_END, NOW)
    return source, tables


def store_rows(spark, tables):
    return {
        (str(r.biz_date), r.shop_code): (r.total_amount, r.member_amount, r.member_ratio, r.order_count, r.synced_at)
        for r in sync.read_store_daily(spark, tables).collect()
    }


def test_rerun_changes_only_audit_data(spark, workdir):
    source, tables = synced(spark, workdir)
    before = store_rows(spark, tables)
    assert sync.high_water_mark(spark, tables) == dt.date(2026, 6, 4)
    run = sync.incremental_sync(spark, source, tables, TODAY, NOW + dt.timedelta(days=1))
    after = store_rows(spark, tables)
    assert {k: v[:4] for k, v in after.items()} == {k: v[:4] for k, v in before.items()}
    assert (run.date_from, run.date_to, run.store_rows, run.overall_rows) == (TODAY, WINDOW_END, 1, 1)
    log = sync.read_sync_log(spark, tables).orderBy("id").collect()
    assert [r.id for r in log] == [1, 2]
    assert log[-1].sync_start <= log[-1].sync_end


def test_late_order_on_the_mark_day_is_picked_up(spark, workdir):
    source, tables = synced(spark, workdir)
    late = ORDERS + [order(15, "2026-06-04 05:00:00", "POPUP", "20", 20, None)]
    write_source(spark, source, orders=late)
    sync.incremental_sync(spark, source, tables, TODAY, NOW)
    assert store_rows(spark, tables)[("2026-06-04", "POPUP")][:4] == (D(100), D(80), 80.0, 3)


def test_late_order_before_the_mark_needs_a_backfill(spark, workdir):
    source, tables = synced(spark, workdir)
    late = ORDERS + [order(15, "2026-06-02 05:00:00", "TWI001", "20", 50, None)]
    write_source(spark, source, orders=late)
    sync.incremental_sync(spark, source, tables, TODAY, NOW)
    assert store_rows(spark, tables)[("2026-06-02", "TWI001")][:4] == (D(100), D(100), 100.0, 1)
    sync.sync_window(spark, source, tables, dt.date(2026, 6, 2), WINDOW_END, NOW)
    assert store_rows(spark, tables)[("2026-06-02", "TWI001")][:4] == (D(150), D(100), 66.67, 2)


def test_voided_orders_leave_the_store_day_stale(spark, workdir):
    source, tables = synced(spark, workdir)
    voided = [o if o[0] not in (5, 6) else o[:3] + ("90",) + o[4:] for o in ORDERS]
    write_source(spark, source, orders=voided)
    sync.sync_window(spark, source, tables, dt.date(2026, 6, 1), WINDOW_END, NOW)
    assert store_rows(spark, tables)[("2026-06-01", "TWI002")][:4] == (D(100), D(0), 0.0, 2)
    overall = {str(r.biz_date): r for r in sync.read_overall_daily(spark, tables).collect()}
    o = overall["2026-06-01"]
    assert (o.total_amount, o.member_amount, o.member_ratio, o.order_count) == (D(340), D(140), 41.18, 3)


def test_zero_total_is_null_in_store_days_and_zero_in_chain_days(spark, workdir):
    only_zero = [order(1, "2026-06-02 02:00:00", "TWI010", "20", 0, "M5")]
    source, tables = synced(spark, workdir, orders=only_zero)
    assert store_rows(spark, tables)[("2026-06-02", "TWI010")][2] is None
    o = sync.read_overall_daily(spark, tables).first()
    assert (o.total_amount, o.member_ratio) == (D(0), 0.0)


def test_repeated_key_fails_before_any_write(spark, workdir):
    source = write_source(spark, f"{workdir}/source", shop=SHOP + [("TWI002", "Twice")])
    tables = sync.DailyTables(f"{workdir}/tables")
    with pytest.raises(DimensionKeyError):
        sync.sync_window(spark, source, tables, dt.date(2026, 6, 1), WINDOW_END, NOW)
    assert sync.read_store_daily(spark, tables) is None
    assert sync.read_overall_daily(spark, tables) is None
    assert sync.read_sync_log(spark, tables) is None


def test_missing_table_means_no_mark(spark, workdir):
    tables = sync.DailyTables(f"{workdir}/none")
    assert sync.high_water_mark(spark, tables) is None
    assert sync.resolve_sync_window(None, TODAY) == (dt.date(2026, 1, 1), WINDOW_END)
    assert sync.resolve_sync_window(dt.date(2026, 6, 3), TODAY) == (dt.date(2026, 6, 3), WINDOW_END)
    assert sync.resolve_sync_window(dt.date(2026, 6, 3), TODAY, full=True)[0] == dt.date(2026, 1, 1)


def test_stopped_run_is_repaired_by_rerunning(spark, workdir):
    source, tables = synced(spark, workdir)
    late = ORDERS + [order(15, "2026-06-04 05:00:00", "POPUP", "20", 20, None)]
    write_source(spark, source, orders=late)
    stopped = sync.prepare_sync(spark, source, tables, TODAY, WINDOW_END, NOW + dt.timedelta(hours=1))
    stopped.write_overall()
    assert sync.read_sync_log(spark, tables).count() == 1
    sync.incremental_sync(spark, source, tables, TODAY, NOW + dt.timedelta(hours=2))
    rows = store_rows(spark, tables)
    assert rows[("2026-06-04", "POPUP")][:4] == (D(100), D(80), 80.0, 3)
    assert rows[("2026-06-04", "POPUP")][4] == NOW + dt.timedelta(hours=2)
    assert sync.read_sync_log(spark, tables).count() == 2


def test_nights_run_one_by_one_with_a_stop(spark, workdir):
    """The order of 06-02 arrives on the evening of 06-03; the night of 06-03 is left out."""
    late = [
        order(1, "2026-06-01 02:00:00", "TWI001", "20", 100, "M1"),
        order(2, "2026-06-02 02:00:00", "TWI001", "20", 50, None, updated="2026-06-03 12:00:00"),
        order(3, "2026-06-02 03:00:00", "TWI001", "20", 50, "M1"),
        order(4, "2026-06-01 04:00:00", "TWI001", "20", 7, "M1", updated="2026-06-04 12:00:00"),
    ]
    source = write_source(spark, f"{workdir}/source", orders=late)
    tables = sync.DailyTables(f"{workdir}/tables")
    nights = sync.nightly_schedule(dt.date(2026, 6, 2), dt.date(2026, 6, 5), [dt.date(2026, 6, 3)])
    runs = sync.run_nights(spark, source, tables, nights)
    assert [(r.date_from.isoformat(), r.date_to.isoformat(), r.store_rows) for r in runs] == [
        ("2026-01-01", "2026-06-03", 1), ("2026-06-01", "2026-06-05", 2), ("2026-06-02", "2026-06-06", 1),
    ]
    rows = store_rows(spark, tables)
    assert rows[("2026-06-01", "TWI001")] == (D(100), D(100), 100.0, 1, dt.datetime(2026, 6, 3, 17))
    assert rows[("2026-06-02", "TWI001")] == (D(100), D(50), 50.0, 2, dt.datetime(2026, 6, 4, 17))
    assert sync.read_sync_log(spark, tables).count() == 3


@pytest.mark.parametrize("written", [1, 2, 3])
def test_stopped_adoption_is_completed(spark, workdir, written):
    from loyalmix.plans import daily_jobs

    root, tables = sf_dir("sf0.001"), sync.DailyTables(f"{workdir}/t")
    whole = sync.DailyTables(f"{workdir}/whole")
    sync.adopt_prior_tables(spark, root, whole)
    for name in ["sync_log", "overall_daily", "store_daily"][:written]:
        shutil.copytree(f"{workdir}/whole/{name}", f"{workdir}/t/{name}")
    daily_jobs.seeded_tables(spark, root, tables.root)
    for read in (sync.read_store_daily, sync.read_overall_daily, sync.read_sync_log):
        assert sorted(map(str, read(spark, tables).collect())) == sorted(map(str, read(spark, whole).collect()))


def test_an_upsert_reads_and_writes_only_the_months_it_touches(spark, workdir):
    source, tables = synced(spark, workdir, ORDERS + [order(20, "2026-05-03 02:00:00", "TWI001", "20", 5, None)])
    sync.sync_window(spark, source, tables, dt.date(2026, 5, 1), dt.date(2026, 6, 1), NOW)
    table = lambda: {f for f in sync.read_store_daily(spark, tables).inputFiles()}
    before = table()
    june = sync.read_partitions(spark, tables.store_daily, schemas.STORE_DAILY, sync.MONTH, ["2026-06", "2026-07"])
    assert len(before) == 2 and set(june.inputFiles()) == {f for f in before if "month=2026-06" in f}
    sync.incremental_sync(spark, source, tables, TODAY, NOW)
    assert {f for f in before & table()} == {f for f in before if "month=2026-05" in f}
    assert len(sync.read_overall_daily(spark, tables).inputFiles()) == 2
    assert sync.read_partitions(spark, tables.store_daily, schemas.STORE_DAILY, sync.MONTH, ["2026-07"]) is None


def test_every_mode_honours_the_end_date(spark, workdir):
    source, tables = synced(spark, workdir)
    end = dt.date(2026, 6, 2)
    run = sync.full_sync(spark, source, tables, TODAY, NOW, end=end)
    assert (run.date_from, run.date_to) == (dt.date(2026, 1, 1), end)
    end = dt.date(2026, 6, 9)
    run = sync.incremental_sync(spark, source, tables, TODAY, NOW, end=end)
    assert (run.date_from, run.date_to) == (TODAY, end)


def test_orders_and_dimensions_may_come_from_anywhere(spark, workdir):
    from loyalmix.sources.dimensions import read_dimensions

    source = write_source(spark, f"{workdir}/source")
    orders = spark.createDataFrame([order(1, "2026-06-01 02:00:00", "TWI001", "20", 100, "M1")], schemas.ORDERS)
    tables = sync.DailyTables(f"{workdir}/tables")
    sync.full_sync(spark, "", tables, TODAY, NOW, dims=read_dimensions(spark, source), orders=orders)
    assert store_rows(spark, tables) == {("2026-06-01", "TWI001"): (D(100), D(100), 100.0, 1, NOW)}


def test_missing_prior_table_has_no_last_date(spark, workdir):
    from loyalmix.plans import daily_jobs

    assert daily_jobs.last_synced_date(spark, workdir).first().last_date is None
    window = daily_jobs.resolve_sync_window(spark, workdir, dt.date(2026, 6, 4)).first()
    assert (window.date_from, window.date_to) == (dt.date(2026, 1, 1), dt.date(2026, 6, 5))


def test_nightly_job_reuses_an_existing_tables_folder(spark, workdir):
    from loyalmix.plans import daily_jobs

    root = sf_dir("sf0.001")
    first = daily_jobs.nightly_sync_and_export(
        spark, root, dt.date(2026, 2, 20), dt.datetime(2026, 2, 19, 17, 0), tables_root=f"{workdir}/t",
        path=f"{workdir}/p1",
    ).first()
    second = daily_jobs.nightly_sync_and_export(
        spark, root, dt.date(2026, 2, 21), dt.datetime(2026, 2, 20, 17, 0), tables_root=f"{workdir}/t",
        path=f"{workdir}/p2",
    ).first()
    assert first.max_date <= second.max_date
    log = sync.read_sync_log(spark, sync.DailyTables(f"{workdir}/t")).orderBy("id").collect()
    assert [r.date_to for r in log[-2:]] == [dt.date(2026, 2, 21), dt.date(2026, 2, 22)]


def test_adoption_round_trips_to_the_stored_forms(spark):
    """Turning adopted dates, decimals and timestamps back into text and floats gives
    the previous system's rows."""
    from loyalmix import schemas
    from loyalmix.functions.expressions import format_time

    prior = sync.read_prior_tables(spark, sf_dir("sf0.01"))[0]
    back = sync.adopt_store_daily(prior).select(
        *[
            format_time(c).alias(c) if c in ("biz_date", "synced_at")
            else F.col(c).cast("double").alias(c) if c in ("total_amount", "member_amount")
            else F.col(c)
            for c in [f.name for f in schemas.PRIOR_STORE_DAILY.fields]
        ]
    )
    assert back.exceptAll(prior).count() == 0 and prior.exceptAll(back).count() == 0


def test_nightly_job_rejects_bad_modes_before_writing(spark, workdir):
    import os

    from loyalmix.plans import daily_jobs

    root = sf_dir("sf0.001")
    with pytest.raises(ValueError):
        daily_jobs.nightly_sync_and_export(spark, root, mode="weekly", tables_root=f"{workdir}/t")
    with pytest.raises(ValueError):
        daily_jobs.nightly_sync_and_export(spark, root, mode="window", start=dt.date(2026, 2, 1),
                                           tables_root=f"{workdir}/t")
    assert not os.path.exists(f"{workdir}/t")


# ---- syncs driven by changes ------------------------------------------------------------------------------


def test_changed_orders_reach_days_the_window_has_passed(spark, workdir):
    source, tables = synced(spark, workdir)
    late = "2026-06-05 03:00:00"
    changed = [o for o in ORDERS if o[0] not in (5, 6, 11)] + [
        order(5, "2026-06-01 04:00:00", "TWI002", "90", 50, "", updated=late),  # cancelled
        order(6, "2026-06-01 05:00:00", "TWI002", "30", 50, "  ", updated=late),  # refunded
        order(11, "2026-06-02 02:00:00", "TWI010", "20", 0, "M5"),
        order(16, "2026-06-02 03:00:00", "TWI001", "20", 60, None, updated=late),  # late
    ]
    write_source(spark, source, orders=changed)
    before, now = store_rows(spark, tables), dt.datetime(2026, 6, 5, 17)
    assert sync.changed_orders_sync(spark, source, tables, now, since=dt.date(2026, 6, 1)) == 3
    after = store_rows(spark, tables)
    assert ("2026-06-01", "TWI002") not in after
    assert after[("2026-06-02", "TWI001")] == (D(160), D(100), 62.5, 2, now)
    assert after[("2026-06-05", "TWI001")][4] == now  # had no row yet
    kept = set(before) - {("2026-06-01", "TWI002"), ("2026-06-02", "TWI001")}
    assert {k: after[k] for k in kept} == {k: before[k] for k in kept}
    overall = {str(r.biz_date): (r.total_amount, r.order_count, r.synced_at) for r in sync.read_overall_daily(spark, tables).collect()}
    assert overall["2026-06-01"] == (D(340), 3, now) and overall["2026-06-04"][2] == NOW
    assert sync.changed_orders_sync(spark, source, tables, now + dt.timedelta(days=1), since=dt.date(2026, 6, 1)) == 0
    assert store_rows(spark, tables) == after


def test_a_month_may_lose_all_its_rows(spark, workdir):
    only = [order(1, "2026-05-03 02:00:00", "TWI001", "20", 5, None), order(2, "2026-06-03 02:00:00", "TWI001", "20", 5, None)]
    source = write_source(spark, f"{workdir}/source", orders=only)
    tables = sync.DailyTables(f"{workdir}/tables")
    sync.changed_orders_sync(spark, source, tables, NOW)
    assert len(store_rows(spark, tables)) == 2
    gone = [only[0], order(2, "2026-06-03 02:00:00", "TWI001", "90", 5, None, updated="2026-06-05 02:00:00")]
    write_source(spark, source, orders=gone)
    sync.changed_orders_sync(spark, source, tables, NOW + dt.timedelta(days=1))
    assert list(store_rows(spark, tables)) == [("2026-05-03", "TWI001")]
    assert sync.read_overall_daily(spark, tables).count() == 1
    assert sync.high_water_mark(spark, tables) == dt.date(2026, 5, 3)


def test_changes_are_not_synced_with_repeated_keys(spark, workdir):
    source = write_source(spark, f"{workdir}/source", shop=SHOP + [("TWI002", "Twice")])
    tables = sync.DailyTables(f"{workdir}/tables")
    with pytest.raises(DimensionKeyError):
        sync.changed_orders_sync(spark, source, tables, NOW)
    assert sync.read_store_daily(spark, tables) is None


def test_slices_change_only_the_time_of_the_run(spark, workdir):
    source = write_source(spark, f"{workdir}/source")
    ends = [dt.date(2026, 6, 2), dt.date(2026, 6, 3), dt.date(2026, 6, 6)]
    slices = [(end, NOW + dt.timedelta(hours=i)) for i, end in enumerate(ends)]
    whole, cut, stopped = (sync.DailyTables(f"{workdir}/{name}") for name in ("whole", "cut", "stopped"))
    sync.sliced_backfill(spark, source, whole, slices[-1:])
    runs = sync.sliced_backfill(spark, source, cut, slices)
    assert [(r.date_from, r.date_to) for r in runs] == [
        (dt.date(2026, 1, 1), ends[0]), (dt.date(2026, 6, 1), ends[1]), (dt.date(2026, 6, 2), ends[2]),
    ]
    sync.sliced_backfill(spark, source, stopped, slices[:2])
    sync.sliced_backfill(spark, source, stopped, slices)  # continued after a stop
    rows = store_rows(spark, cut)
    assert {k: v[:4] for k, v in rows.items()} == {k: v[:4] for k, v in store_rows(spark, whole).items()}
    assert {k: v[:4] for k, v in rows.items()} == {k: v[:4] for k, v in store_rows(spark, stopped).items()}
    assert rows[("2026-06-01", "TWI001")][4] == slices[1][1] and rows[("2026-06-02", "TWI001")][4] == slices[2][1]
    assert sync.read_sync_log(spark, cut).count() == 3
