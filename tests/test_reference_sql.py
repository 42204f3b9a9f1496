"""Each job against its reference SQL on the smallest scale of the real tables."""

from __future__ import annotations

import datetime as dt

import pytest

from loyalmix.plans import daily_jobs as J
from loyalmix.plans import dashboard as D
from loyalmix.plans import reports as R
from loyalmix.plans.reports import render_sql
from tests.conftest import sf_dir
from tests.sql_check import connect, same_rows

WINDOW = {"start": R.START, "end": R.WINDOW_END}
RANGE = {"start": R.START, "end": R.END}
LOCK = {"lock_start": D.COHORT_START, "lock_end": D.COHORT_END, "bands": "4,5"}
FOLLOW = {"start": D.FOLLOW_START, "end": D.END}
NIGHT = {"start": R.START, "end": J.TODAY + dt.timedelta(days=1)}
STAMP = J.NOW.strftime("%Y-%m-%d %H:%M:%S")

CASES = [
    ("store_daily_window", R.store_daily_window, R.STORE_DAILY_WINDOW_SQL, WINDOW),
    ("overall_daily_window", R.overall_daily_window, R.OVERALL_DAILY_WINDOW_SQL, WINDOW),
    ("store_range_totals", R.store_range_totals, R.STORE_RANGE_TOTALS_SQL, RANGE),
    ("overall_range_totals", R.overall_range_totals, R.OVERALL_RANGE_TOTALS_SQL, RANGE),
    ("live_report_stores", R.live_report_stores, R.LIVE_REPORT_STORES_SQL, RANGE),
    ("live_report_overall", R.live_report_overall, R.LIVE_REPORT_OVERALL_SQL, RANGE),
    ("live_store_view", R.live_store_view, R.LIVE_STORE_VIEW_SQL, dict(RANGE, days=181.0)),
    ("store_daily_by_ratio", R.store_daily_by_ratio, R.STORE_DAILY_BY_RATIO_SQL, WINDOW),
    ("type_daily_mix", R.type_daily_mix, R.TYPE_DAILY_MIX_SQL, WINDOW),
    ("area_range_mix", R.area_range_mix, R.AREA_RANGE_MIX_SQL, RANGE),
    ("store_rolling_mix", R.store_rolling_mix, R.STORE_ROLLING_MIX_SQL,
     {"start": R.START - dt.timedelta(days=6), "end": R.WINDOW_END, "days_back": 6, "report_start": R.START}),
    ("store_overall_reconcile", R.store_overall_reconcile, R.STORE_OVERALL_RECONCILE_SQL, WINDOW),
    ("offline_live_reconcile", R.offline_live_reconcile, R.OFFLINE_LIVE_RECONCILE_SQL, RANGE),
    ("stale_store_days", R.stale_store_days, R.STALE_STORE_DAYS_SQL,
     {"start": dt.date(2026, 1, 1), "end": dt.date(2026, 2, 16)}),
    ("export_store_rows", D.export_store_rows, D.EXPORT_STORE_ROWS_SQL, {}),
    ("export_overall_rows", D.export_overall_rows, D.EXPORT_OVERALL_ROWS_SQL, {}),
    ("offline_store_view", D.offline_store_view, D.OFFLINE_STORE_VIEW_SQL, RANGE),
    ("store_first_attributes", D.store_first_attributes, D.STORE_FIRST_ATTRIBUTES_SQL, RANGE),
    ("recent_week_view", D.recent_week_view, D.RECENT_WEEK_VIEW_SQL, {}),
    ("distinct_store_types", D.distinct_store_types, D.DISTINCT_STORE_TYPES_SQL, RANGE),
    ("sort_stores_by_mix", D.sort_stores_by_mix, D.SORT_STORES_BY_MIX_SQL, RANGE),
    ("sort_stores_natural", D.sort_stores_natural, D.SORT_STORES_NATURAL_SQL, RANGE),
    ("dashboard_kpis", D.dashboard_kpis, D.DASHBOARD_KPIS_SQL, RANGE),
    ("dashboard_store_list", D.dashboard_store_list, D.DASHBOARD_STORE_LIST_SQL, RANGE),
    ("dashboard_markers", D.dashboard_markers, D.DASHBOARD_MARKERS_SQL, RANGE),
    ("heat_grid", D.heat_grid, D.HEAT_GRID_SQL, dict(RANGE, cell=0.05)),
    ("band_summary", D.band_summary, D.BAND_SUMMARY_SQL, RANGE),
    ("mix_band_styles", D.mix_band_styles, D.MIX_BAND_STYLES_SQL, RANGE),
    ("store_mix_change", D.store_mix_change, D.STORE_MIX_CHANGE_SQL,
     {"start_a": D.COHORT_START, "end_a": D.COHORT_END, "start_b": D.FOLLOW_START, "end_b": D.END}),
    ("lock_cohort", D.lock_cohort, D.LOCK_COHORT_SQL, dict(LOCK, bands="0,1,2,3,4,5,6,7,8,9")),
    ("apply_cohort", D.apply_cohort, D.APPLY_COHORT_SQL, dict(LOCK, **FOLLOW)),
    ("cohort_missing_stores", D.cohort_missing_stores, D.COHORT_MISSING_STORES_SQL, dict(LOCK, **FOLLOW)),
    ("cohort_kpis_by_week", D.cohort_kpis_by_week, D.COHORT_KPIS_BY_WEEK_SQL, dict(LOCK, **RANGE)),
    ("sync_window", J.sync_window, J.SYNC_WINDOW_SQL, dict(WINDOW, now=STAMP)),
    ("sync_overall_daily", J.sync_overall_daily, J.SYNC_OVERALL_DAILY_SQL, dict(WINDOW, now=STAMP)),
    ("incremental_sync", J.incremental_sync, J.INCREMENTAL_SYNC_SQL, dict(NIGHT, now=STAMP)),
    ("export_snapshot", J.export_snapshot, J.EXPORT_SNAPSHOT_SQL, {"exported_at": STAMP}),
]


@pytest.fixture(scope="module")
def duck():
    return connect(sf_dir("sf0.001"))


@pytest.mark.parametrize("name,job,sql,params", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, duck, name, job, sql, params):
    assert same_rows(job(spark, sf_dir("sf0.001")), duck, render_sql(sql, **params))


def test_approx_quantiles_lie_within_rank_error(spark):
    root = sf_dir("sf0.01")
    mixes = sorted(r.mix for r in D.offline_store_view(spark, root).collect())
    n = len(mixes)
    for row in D.approx_store_mix_quantiles(spark, root).collect():
        target = -(-int(row.p * n * 1000000) // 1000000)
        ranks = [i + 1 for i, m in enumerate(mixes) if m == row.value]
        assert ranks and min(abs(r - target) for r in ranks) <= max(1, -(-n // 100))
