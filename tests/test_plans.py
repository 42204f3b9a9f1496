"""Physical plans: date filters prune the daily tables' partitions, ranks do not pull
all rows into one task, and no job evaluates Python per row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loyalmix.operators.ordering import with_position
from loyalmix.plans import daily_jobs, dashboard, reports, sync
from tests.conftest import sf_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_table_reads_prune_months(spark, workdir):
    tables = daily_jobs.seeded_tables(spark, sf_dir("sf0.001"), f"{workdir}/t")
    start, end = dt.date(2026, 1, 30), dt.date(2026, 2, 1)
    store = sync.read_store_daily(spark, tables, start, end)
    text = plan_text(store)
    filters = text.split("PartitionFilters: [")[1].split("]")[0]
    assert "(month" in filters and ">= 2026-01)" in filters and "<= 2026-02)" in filters
    assert "GreaterThanOrEqual(biz_date,2026-01-30)" in text
    whole = sync.read_store_daily(spark, tables).where(F.col("biz_date").between(F.lit(start), F.lit(end)))
    assert store.columns == whole.columns and store.exceptAll(whole).isEmpty() and store.count() == whole.count()


def test_rank_is_not_a_single_partition_window(spark):
    ranked = with_position(spark.range(1000).withColumnRenamed("id", "k"), F.col("k"))
    text = plan_text(ranked)
    assert "SinglePartition" not in text.split("BroadcastExchange")[0]
    assert sorted(r.position for r in ranked.collect()) == list(range(1, 1001))
    assert ranked.where(F.col("position") != F.col("k") + 1).count() == 0


def test_no_python_evaluation_in_jobs(spark):
    root = sf_dir("sf0.001")
    for df in (
        reports.store_range_totals(spark, root),
        reports.live_store_view(spark, root),
        dashboard.dashboard_store_list(spark, root),
        dashboard.dashboard_markers(spark, root),
        dashboard.cohort_kpis_by_week(spark, root),
    ):
        text = plan_text(df)
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_order_scan_reads_only_needed_columns(spark):
    df = reports.overall_daily_window(spark, sf_dir("sf0.001"))
    text = plan_text(df)
    expected = "ReadSchema: struct<created_at:timestamp_ntz,shop_code:string,status:string,price:decimal(18,2),member_id:string>"
    assert expected in text
    assert "PushedFilters: [IsNotNull(created_at), IsNotNull(status), GreaterThanOrEqual(created_at," in text


def test_rank_of_an_empty_input_is_empty(spark):
    empty = spark.range(0).withColumnRenamed("id", "k")
    ranked = with_position(empty, F.col("k"))
    assert ranked.count() == 0 and "position" in ranked.columns
