"""The small odd copy of the tables: repeated dimension keys, repeated order rows and
NULLs. Jobs that join dimensions must refuse it; the others must still be exact."""

from __future__ import annotations

import os

import pytest

from loyalmix.plans import dashboard as D
from loyalmix.plans import reports as R
from loyalmix.plans.reports import render_sql
from loyalmix.sources.dimensions import DimensionKeyError
from tests.conftest import DATA_DIR
from tests.sql_check import connect, same_rows

ODD = os.path.join(DATA_DIR, "odd")


@pytest.fixture(scope="module")
def duck():
    return connect(ODD)


def test_audit_lists_repeated_codes(spark, duck):
    df = R.dimension_key_audit(spark, ODD)
    assert df.count() > 0
    assert same_rows(df, duck, R.DIMENSION_KEY_AUDIT_SQL)


@pytest.mark.parametrize("job", [R.store_daily_window, R.store_range_totals, R.live_report_stores])
def test_dimension_jobs_refuse_repeated_keys(spark, job):
    with pytest.raises(DimensionKeyError):
        job(spark, ODD).collect()


def test_chain_days_count_repeated_rows(spark, duck):
    df = R.overall_daily_window(spark, ODD)
    assert same_rows(df, duck, render_sql(R.OVERALL_DAILY_WINDOW_SQL, start=R.START, end=R.WINDOW_END))


def test_published_views_are_exact(spark, duck):
    rng = {"start": D.START, "end": D.END}
    assert same_rows(D.export_store_rows(spark, ODD), duck, render_sql(D.EXPORT_STORE_ROWS_SQL))
    assert same_rows(D.offline_store_view(spark, ODD), duck, render_sql(D.OFFLINE_STORE_VIEW_SQL, **rng))
    assert same_rows(D.dashboard_kpis(spark, ODD), duck, render_sql(D.DASHBOARD_KPIS_SQL, **rng))


ODD_RANGE = {"start": D.START, "end": D.END}
LOCK = {"lock_start": D.COHORT_START, "lock_end": D.COHORT_END, "bands": "4,5"}

ODD_CASES = [
    ("export_overall_rows", D.export_overall_rows, D.EXPORT_OVERALL_ROWS_SQL, {}),
    ("store_first_attributes", D.store_first_attributes, D.STORE_FIRST_ATTRIBUTES_SQL, ODD_RANGE),
    ("recent_week_view", D.recent_week_view, D.RECENT_WEEK_VIEW_SQL, {}),
    ("distinct_store_types", D.distinct_store_types, D.DISTINCT_STORE_TYPES_SQL, ODD_RANGE),
    ("sort_stores_natural", D.sort_stores_natural, D.SORT_STORES_NATURAL_SQL, ODD_RANGE),
    ("sort_stores_by_mix", D.sort_stores_by_mix, D.SORT_STORES_BY_MIX_SQL, ODD_RANGE),
    ("dashboard_store_list", D.dashboard_store_list, D.DASHBOARD_STORE_LIST_SQL, ODD_RANGE),
    ("dashboard_markers", D.dashboard_markers, D.DASHBOARD_MARKERS_SQL, ODD_RANGE),
    ("heat_grid", D.heat_grid, D.HEAT_GRID_SQL, dict(ODD_RANGE, cell=0.05)),
    ("band_summary", D.band_summary, D.BAND_SUMMARY_SQL, ODD_RANGE),
    ("mix_band_styles", D.mix_band_styles, D.MIX_BAND_STYLES_SQL, ODD_RANGE),
    ("cohort_kpis_by_week", D.cohort_kpis_by_week, D.COHORT_KPIS_BY_WEEK_SQL, dict(LOCK, **ODD_RANGE)),
]


@pytest.mark.parametrize("name,job,sql,params", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_dashboard_jobs_on_odd_records(spark, duck, name, job, sql, params):
    assert same_rows(job(spark, ODD), duck, render_sql(sql, **params))


@pytest.mark.parametrize(
    "job,sql",
    [(R.overall_range_totals, R.OVERALL_RANGE_TOTALS_SQL), (R.live_report_overall, R.LIVE_REPORT_OVERALL_SQL)],
    ids=["overall_range_totals", "live_report_overall"],
)
def test_chain_totals_on_odd_orders(spark, duck, job, sql):
    assert same_rows(job(spark, ODD), duck, render_sql(sql, start=R.START, end=R.END))
