"""Breakdowns of the hand-made chain, against values worked out by hand from its orders."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from loyalmix.operators import mixes, reconcile, stores
from loyalmix.operators.ordering import with_position
from loyalmix.plans import reports
from tests.fixture_tables import RANGE_END, RANGE_START, WINDOW_END, write_source


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    return write_source(spark, str(tmp_path_factory.mktemp("breakdowns")))


@pytest.fixture(scope="module")
def records(spark, source):
    return stores.compact_store_rows(reports.store_daily_window(spark, source, RANGE_START, WINDOW_END))


def test_store_types_per_day(spark, source):
    rows = reports.type_daily_mix(spark, source, RANGE_START, WINDOW_END).collect()
    got = {(r.biz_date.day, r.store_type): (r.total_amount, r.member_amount, r.member_ratio, r.order_count, r.stores) for r in rows}
    assert got == {
        (1, "一般店"): (300, 100, 33.33, 2, 1),
        (1, "數位店"): (100, 0, 0.0, 2, 1),
        (1, ""): (40, 40, 100.0, 1, 1),
        (2, "一般店"): (100, 100, 100.0, 1, 1),
        (2, "2"): (0, 0, None, 1, 1),
        (4, ""): (80, 80, 100.0, 2, 1),
    }


def test_regions_of_a_range(spark, tmp_path_factory):
    areas = [("TWI001", "北", *[None] * 10), ("TWI002", "北", *[None] * 10)]
    folder = write_source(spark, str(tmp_path_factory.mktemp("areas")), shops_area=areas)
    rows = reports.area_range_mix(spark, folder, RANGE_START, RANGE_END).collect()
    got = {r.area: (r.total_amount, r.member_amount, r.member_ratio, r.order_count, r.stores) for r in rows}
    assert got == {"北": (500, 200, 40.0, 5, 2), None: (120, 120, 100.0, 4, 3)}


def test_trailing_days(spark, source):
    rows = reports.store_rolling_mix(spark, source, dt.date(2026, 6, 2), WINDOW_END, days=2).collect()
    got = {(r.biz_date.day, r.shop_code): (r.total_amount, r.member_amount, r.member_ratio, r.order_count, r.days_with_orders) for r in rows}
    assert got == {
        (2, "TWI001"): (400, 200, 50.0, 3, 2),
        (2, "TWI010"): (0, 0, None, 1, 1),
        (4, "POPUP"): (80, 80, 100.0, 2, 1),
    }


def test_store_days_from_the_lowest_ratio(spark, source):
    rows = reports.store_daily_by_ratio(spark, source, RANGE_START, WINDOW_END).orderBy("position").collect()
    assert [(r.position, r.biz_date.day, r.shop_code) for r in rows] == [
        (1, 1, "TWI002"), (2, 1, "TWI001"), (3, 1, ""), (4, 2, "TWI010"), (5, 2, "TWI001"), (6, 4, "POPUP"),
    ]


def test_stored_days_that_orders_no_longer_back(spark):
    schema = "biz_date date, shop_code string, total_amount decimal(28,2), order_count long"
    day = dt.date(2026, 6, 1)
    stored = [(day, "same", Decimal(5), 1), (day, "gone", Decimal(7), 2), (day, "more", None, 1)]
    current = [(day, "same", Decimal(5), 1), (day, "more", Decimal(3), 1), (day, "new", Decimal(9), 1)]
    rows = reconcile.stale_store_days(spark.createDataFrame(stored, schema), spark.createDataFrame(current, schema)).collect()
    assert sorted((r.shop_code, r.stored_total, r.current_total, r.stored_count, r.current_count, r.reason) for r in rows) == [
        ("gone", 7, None, 2, None, "no_orders"), ("more", None, 3, 1, 1, "changed"),
    ]


def test_attributes_and_days_of_the_records(records):
    first = {r.sc: (r.first_d, r.sn, r.st) for r in stores.first_attributes(records, RANGE_START, RANGE_END).collect()}
    assert {k: v[0] for k, v in first.items()} == {
        "TWI001": "2026-06-01", "TWI002": "2026-06-01", "TWI010": "2026-06-02", "POPUP": "2026-06-04",
    }
    assert first["TWI002"][1:] == ("South", "1")
    assert stores.observed_day_count(records, RANGE_START, RANGE_END).first().day_count == 3
    assert stores.observed_day_count(records, dt.date(2027, 1, 1), dt.date(2027, 1, 2)).first().day_count == 1


def test_the_recent_week_has_eight_dates():
    assert stores.recent_week_range(dt.date(2026, 6, 8)) == (dt.date(2026, 6, 1), dt.date(2026, 6, 8))


def test_view_breakdowns(records):
    view = stores.offline_store_view(records, RANGE_START, RANGE_END)
    assert sorted(r.store_type for r in stores.distinct_store_types(view).collect() if r.store_type) == ["2", "一般店", "數位店"]
    ordered = with_position(view.select("store_id", "mix"), *stores.mix_order()).orderBy("position").collect()
    assert [r.mix for r in ordered] == [0.0, 0.0, 50.0, 100.0]
    bands = {r.band: (r.stores, r.amt_sum, r.weighted_mix) for r in mixes.band_summary(view).collect()}
    assert len(bands) == 10
    assert {b: v for b, v in bands.items() if v[0]} == {0: (2, 100.0, 0.0), 5: (1, 400.0, 50.0), 9: (1, 80.0, 100.0)}
    assert bands[3] == (0, 0.0, 0.0)
    assert [r.store_id for r in stores.locate_store(view, "TWI001").collect()] == ["TWI001"]
    assert stores.locate_store(view, "POPUP").count() == 0


def test_change_between_two_ranges(records):
    on = lambda day: stores.offline_store_view(records, dt.date(2026, 6, day), dt.date(2026, 6, day))
    rows = mixes.store_mix_change(on(1), on(2)).collect()
    assert {r.store_id: (r.mix_a, r.mix_b) for r in rows} == {"TWI001": (33.33, 100.0), "TWI002": (0.0, None), "TWI010": (None, 0.0)}
    assert {r.store_id: r.change for r in rows}["TWI001"] == pytest.approx(66.67)
