"""The hand-made 14-order chain through every path: store-days, chain days, range
totals, live report, offline roll-up, dashboard figures, maps and cohorts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from loyalmix.operators import geo, stores
from loyalmix.plans import reports
from loyalmix.sources.orders import read_orders, table_path
from tests.fixture_tables import RANGE_END, RANGE_START, WINDOW_END, write_source


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    return write_source(spark, str(tmp_path_factory.mktemp("edge")))


def D(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def test_store_daily(spark, source):
    rows = reports.store_daily_window(spark, source, RANGE_START, WINDOW_END).collect()
    got = {(str(r.biz_date), r.shop_code): (r.total_amount, r.member_amount, r.member_ratio, r.order_count) for r in rows}
    assert got == {
        ("2026-06-01", ""): (D(40), D(40), 100.0, 1),
        ("2026-06-01", "TWI001"): (D(300), D(100), 33.33, 2),
        ("2026-06-01", "TWI002"): (D(100), D(0), 0.0, 2),
        ("2026-06-02", "TWI001"): (D(100), D(100), 100.0, 1),
        ("2026-06-02", "TWI010"): (D(0), D(0), None, 1),
        ("2026-06-04", "POPUP"): (D(80), D(80), 100.0, 2),
    }
    twi1 = [r for r in rows if r.shop_code == "TWI001"][0]
    assert (twi1.shop_name, twi1.store_type, twi1.addr1, twi1.lat) == ("North", "0", "甲市", 25.0412)
    popup = [r for r in rows if r.shop_code == "POPUP"][0]
    assert popup.shop_name is None and popup.store_type is None


def test_overall_daily_and_range(spark, source):
    got = {
        str(r.biz_date): (r.total_amount, r.member_amount, r.member_ratio, r.order_count)
        for r in reports.overall_daily_window(spark, source, RANGE_START, WINDOW_END).collect()
    }
    assert got == {
        "2026-06-01": (D(440), D(140), 31.82, 5),
        "2026-06-02": (D(100), D(100), 100.0, 2),
        "2026-06-04": (D(80), D(80), 100.0, 2),
    }
    total = reports.overall_range_totals(spark, source, RANGE_START, RANGE_END).first()
    assert tuple(total) == (D(620), D(320), 51.61, 9)


def test_empty_range_gives_one_row_of_nulls(spark, source):
    total = reports.overall_range_totals(spark, source, dt.date(2027, 1, 1), dt.date(2027, 1, 2)).first()
    assert tuple(total) == (None, None, None, 0)
    live = reports.live_report_overall(spark, source, dt.date(2027, 1, 1), dt.date(2027, 1, 2)).first()
    assert tuple(live) == (0.0, 0.0, 0.0, 0, "2027-01-01", "2027-01-02")


def test_range_totals_and_live_report(spark, source):
    ranged = reports.store_range_totals(spark, source, RANGE_START, RANGE_END).collect()
    ordered = [r.shop_code for r in sorted(ranged, key=lambda r: r.position)]
    assert ordered == ["TWI010", "TWI002", "TWI001", "", "POPUP"]
    live = {r.sc: r for r in reports.live_report_stores(spark, source, RANGE_START, RANGE_END).collect()}
    assert set(live) == {"TWI001", "TWI002", "TWI010", "POPUP"}
    assert (live["TWI001"].ta, live["TWI001"].ma, live["TWI001"].mr, live["TWI001"].oc) == (400.0, 200.0, 50.0, 3)
    assert (live["TWI002"].lat, live["TWI002"].lon, live["TWI002"].addr) == (None, None, "")
    assert (live["TWI010"].mr, live["TWI010"].st) == (0.0, "2")
    assert (live["POPUP"].st, live["POPUP"].sn) == ("", "")
    assert sorted(live[k].position for k in live) == [1, 2, 3, 4]


def test_live_report_requires_both_dates(spark, source):
    with pytest.raises(ValueError):
        reports.live_report_stores(spark, source, RANGE_START, None)


def _offline_view(spark, source, start=RANGE_START, end=RANGE_END):
    daily = reports.store_daily_window(spark, source, RANGE_START, WINDOW_END)
    return stores.offline_store_view(stores.compact_store_rows(daily), start, end)


def test_offline_and_live_views(spark, source):
    off = {r.store_id: r for r in _offline_view(spark, source).collect()}
    assert set(off) == {"TWI001", "TWI002", "TWI010", "POPUP"}
    assert (off["TWI001"].amt, off["TWI001"].mix, off["TWI001"].tc) == (400.0, 50.0, 3)
    assert off["TWI001"].amt_daily == pytest.approx(400 / 3)
    assert (off["TWI001"].address, off["TWI001"].lat, off["TWI001"].lng) == ("甲市乙區1號", 25.04, 121.57)
    assert (off["TWI002"].address, off["TWI002"].mix, off["TWI002"].store_type) == ("South", 0.0, "數位店")
    assert (off["TWI010"].mix, off["TWI010"].store_type) == (0.0, "2")
    assert (off["POPUP"].address, off["POPUP"].mix, off["POPUP"].shop_name) == ("", 100.0, "")
    live = {r.store_id: r for r in reports.live_store_view(spark, source, RANGE_START, RANGE_END).collect()}
    assert live["TWI001"].amt_daily == 100.0
    assert (live["TWI001"].address, live["TWI001"].lat, live["TWI001"].lng) == ("甲市", 25.0412, 121.5678)


def test_kpis_differ_from_chain_total(spark, source):
    k = stores.kpi_summary(_offline_view(spark, source)).first()
    assert k.store_count == 4
    assert k.weighted_mix == pytest.approx(28000 / 580)
    assert (k.highest_mix, k.lowest_mix) == (100.0, 0.0)
    empty = stores.kpi_summary(_offline_view(spark, source).where("false")).first()
    assert tuple(empty) == (0, 0.0, 0.0, 0.0)


def test_heat_points_offline_and_live(spark, source):
    off = {r.store_id for r in geo.heat_points(_offline_view(spark, source)).collect()}
    assert off == {"TWI001", "TWI002"}
    live = {r.store_id for r in geo.heat_points(reports.live_store_view(spark, source, RANGE_START, RANGE_END)).collect()}
    assert live == {"TWI001"}


def test_store_number_filter_and_natural_order(spark, source):
    view = _offline_view(spark, source)
    assert {r.store_id for r in stores.filter_by_store_number(view, 2, 9).collect()} == {"TWI002", "POPUP"}
    from loyalmix.operators.ordering import with_position

    ordered = with_position(view.select("store_id"), *stores.natural_order()).orderBy("position").collect()
    assert [r.store_id for r in ordered] == ["TWI001", "TWI002", "TWI010", "POPUP"]


def test_filters(spark, source):
    view = _offline_view(spark, source)
    assert {r.store_id for r in stores.filter_by_bands(view, [5]).collect()} == {"TWI001"}
    assert stores.filter_by_bands(view, []).count() == 0
    assert {r.store_id for r in stores.filter_by_store_type(view, "數位店").collect()} == {"TWI002"}
    assert stores.filter_by_store_type(view, "").count() == 4
    assert stores.filter_by_hardware(view, "A").count() == 0
    assert stores.filter_by_hardware(view, None).count() == 4
    both = stores.filter_stores(view, stores.StoreFilters(bands=(0, 9), lo=2))
    assert {r.store_id for r in both.collect()} == {"TWI002", "TWI010", "POPUP"}


def test_cohort_survives_range_change(spark, source, workdir):
    view = _offline_view(spark, source)
    path = f"{workdir}/cohort"
    stores.cohort_ids(stores.filter_by_bands(view, [5])).write.parquet(path)
    cohort = spark.read.parquet(path)
    later = _offline_view(spark, source, dt.date(2026, 6, 2), dt.date(2026, 6, 2))
    rows = stores.apply_cohort(later, cohort).collect()
    assert [(r.store_id, r.mix) for r in rows] == [("TWI001", 100.0)]
    missing = stores.cohort_missing_stores(_offline_view(spark, source, dt.date(2026, 6, 4), dt.date(2026, 6, 4)), cohort)
    assert [r.store_id for r in missing.collect()] == ["TWI001"]


def test_markers_and_grid(spark, source):
    view = _offline_view(spark, source)
    markers = {r.store_id: r for r in geo.marker_features(view).collect()}
    assert (markers["TWI001"].band, markers["TWI001"].color, markers["TWI001"].radius) == (5, "#22dd55", 6.0)
    grid = geo.heat_grid(view, 1.0).collect()
    assert sorted((r.lat_cell, r.lng_cell, r.store_count) for r in grid) == [(0, 0, 1), (25, 121, 1)]


def test_reads_push_time_bounds_to_the_scan(spark, source):
    orders = read_orders(spark, table_path(source, "kiosk_orders"), RANGE_START, WINDOW_END)
    plan = orders._jdf.queryExecution().executedPlan().toString()
    assert "created_at" in plan and "PushedFilters" in plan and "GreaterThanOrEqual(created_at" in plan


def test_small_dimensions_are_broadcast_and_no_python_runs(spark, source):
    df = reports.store_daily_window(spark, source, RANGE_START, WINDOW_END)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_repeated_dimension_key_fails(spark, tmp_path_factory):
    from loyalmix.sources.dimensions import DimensionKeyError
    from tests.fixture_tables import SHOP

    folder = write_source(spark, str(tmp_path_factory.mktemp("dup")), shop=SHOP + [("TWI001", "Again")])
    with pytest.raises(DimensionKeyError):
        reports.store_daily_window(spark, folder, RANGE_START, WINDOW_END)
    audit = reports.dimension_key_audit(spark, folder).collect()
    assert [(r.table_name, r.code, r.copies) for r in audit] == [("shop", "TWI001", 2)]


def test_store_daily_sums_equal_chain_days(spark, source):
    rec = reports.store_overall_reconcile(spark, source, RANGE_START, WINDOW_END).collect()
    assert rec and all(r.matches for r in rec)
    off = reports.offline_live_reconcile(spark, source, RANGE_START, RANGE_END).collect()
    assert off and all(r.matches for r in off)


def test_reconciliation_reports_what_differs(spark, source, tmp_path_factory):
    """A store-day table and a chain total that disagree by one order of 40."""
    from loyalmix.operators import reconcile

    day = dt.date(2026, 6, 1)
    columns = "biz_date date, total_amount decimal(28,2), member_amount decimal(28,2), order_count long"
    stored = spark.createDataFrame([(day, Decimal(440), Decimal(140), 5)], columns)
    chain = spark.createDataFrame([(day, Decimal(400), Decimal(140), 4)], columns)
    row = reconcile.store_overall_reconcile(stored, chain).first()
    assert (row.store_total, row.overall_total, row.store_count, row.overall_count, row.matches) == (440, 400, 5, 4, False)
    days = spark.createDataFrame([("TWI001", Decimal(40), 1)], "shop_code string, total_amount decimal(28,2), order_count long")
    ranged = spark.createDataFrame([("TWI001", Decimal(50), 1)], days.schema)
    assert not reconcile.offline_live_reconcile(days, ranged).first().matches


def test_one_refresh_feeds_every_panel(spark):
    from loyalmix.plans import dashboard
    from tests.conftest import sf_dir

    root = sf_dir("sf0.001")
    out = dashboard.dashboard_outputs(spark, root, filters=stores.StoreFilters(bands=(3, 4, 5, 6)))
    try:
        n = out["selection"].count()
        assert out["kpis"].first().store_count == n
        assert out["store_list"].count() == n
        assert out["markers"].count() == out["heat_points"].count() <= n
    finally:
        out["selection"].unpersist()
