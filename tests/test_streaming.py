"""Streaming jobs: several micro-batches, a stop and restart, repeated rows, and the
watermark that closes business days."""

from __future__ import annotations

import datetime as dt
import os
from functools import partial

from pyspark.sql import functions as F

from loyalmix import schemas
from loyalmix.plans import reports
from loyalmix.plans.sync import DailyTables, normalize_overall, read_overall_daily, read_store_daily
from loyalmix.sources.dimensions import read_dimensions
from loyalmix.streaming import daily as streams
from tests.fixture_tables import ORDERS, write_source

FAR = dt.date(9999, 12, 31)


def write_order_files(spark, folder, rows, start_index=0):
    """One Parquet file per group of rows, as an extract would land them."""
    os.makedirs(folder, exist_ok=True)
    for i, group in enumerate(rows, start=start_index):
        spark.createDataFrame(group, schemas.ORDERS).coalesce(1).write.parquet(f"{folder}/part-{i:03d}")


def by_arrival(rows, parts):
    ordered = sorted(rows, key=lambda r: r[6])
    size = max(1, len(ordered) // parts + 1)
    return [ordered[i:i + size] for i in range(0, len(ordered), size)]


def test_store_daily_stream_survives_restart_and_counts_repeats(spark, workdir):
    rows = ORDERS + [ORDERS[1], ORDERS[11]]  # two exact copies, counted like any row
    source = write_source(spark, f"{workdir}/source", orders=rows)
    dims = partial(read_dimensions, spark, source)
    incoming = f"{workdir}/incoming"
    groups = by_arrival(rows, 4)
    tables = DailyTables(f"{workdir}/tables")
    checkpoint = f"{workdir}/checkpoint"
    write_order_files(spark, incoming, groups[:2])
    streams.stream_store_daily(spark, f"{incoming}/*", dims, tables, checkpoint, max_files_per_trigger=1)
    write_order_files(spark, incoming, groups[2:], start_index=2)
    streams.stream_store_daily(spark, f"{incoming}/*", dims, tables, checkpoint, max_files_per_trigger=1)
    streamed = read_store_daily(spark, tables).drop("synced_at")
    batch = reports.store_daily_window(spark, source, dt.date(2026, 1, 1), FAR)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    popup = streamed.where(F.col("shop_code") == "POPUP").first()
    assert popup.order_count == 3


def test_overall_and_range_streams_equal_batch(spark, workdir):
    source = write_source(spark, f"{workdir}/source")
    incoming = f"{workdir}/incoming"
    write_order_files(spark, incoming, by_arrival(ORDERS, 3))
    tables = DailyTables(f"{workdir}/tables")
    streams.stream_overall_daily(spark, f"{incoming}/*", tables, f"{workdir}/c1", max_files_per_trigger=1)
    streamed = read_overall_daily(spark, tables).drop("synced_at")
    batch = normalize_overall(reports.overall_daily_window(spark, source, dt.date(2026, 1, 1), FAR))
    assert sorted(streamed.collect()) == sorted(batch.collect())
    dims = partial(read_dimensions, spark, source)
    start, end = dt.date(2026, 6, 1), dt.date(2026, 6, 4)
    streams.stream_range_totals(spark, f"{incoming}/*", dims, f"{workdir}/totals", f"{workdir}/c2", start, end,
                                max_files_per_trigger=1)
    got = streams.read_range_totals(spark, f"{workdir}/totals")
    want = reports.store_range_totals(spark, source, start, end).drop("position")
    assert sorted(got.collect()) == sorted(want.select(got.columns).collect())


def test_watermark_closes_days_and_drops_late_orders(spark, workdir):
    """A day closes once the watermark (latest order time minus the allowance) passes
    its end; an order of a closed day that arrives in a later micro-batch is dropped."""
    from tests.fixture_tables import order

    first = [order(1, "2026-06-01 02:00:00", "TWI001", "20", 10, "M1"),
             order(2, "2026-06-05 02:00:00", "TWI001", "20", 20, "M1")]
    second = [order(4, "2026-06-09 02:00:00", "TWI001", "20", 40, "M1")]
    late = [order(3, "2026-06-01 03:00:00", "TWI001", "20", 30, "M1", updated="2026-06-09 03:00:00")]
    source = write_source(spark, f"{workdir}/source", orders=first + second + late)
    incoming = f"{workdir}/incoming"
    write_order_files(spark, incoming, [first, second, late])
    streams.stream_store_daily_closed(
        spark, f"{incoming}/*", partial(read_dimensions, spark, source), f"{workdir}/closed", f"{workdir}/ck",
        lateness="1 day", max_files_per_trigger=1,
    )
    closed = {str(r.biz_date): (r.order_count, r.total_amount) for r in spark.read.parquet(f"{workdir}/closed").collect()}
    assert closed["2026-06-01"][0] == 1
    assert closed["2026-06-05"][0] == 1
    assert "2026-06-09" not in closed


def test_continuous_stream_picks_up_new_files(spark, workdir):
    source = write_source(spark, f"{workdir}/source")
    incoming = f"{workdir}/incoming"
    groups = by_arrival(ORDERS, 2)
    write_order_files(spark, incoming, groups[:1])
    tables = DailyTables(f"{workdir}/tables")
    query = streams.stream_overall_daily(
        spark, f"{incoming}/*", tables, f"{workdir}/ck", processing_time="1 second"
    )
    try:
        query.processAllAvailable()
        write_order_files(spark, incoming, groups[1:], start_index=1)
        query.processAllAvailable()
    finally:
        query.stop()
    streamed = read_overall_daily(spark, tables).drop("synced_at")
    batch = normalize_overall(reports.overall_daily_window(spark, source, dt.date(2026, 1, 1), FAR))
    assert sorted(streamed.collect()) == sorted(batch.collect())


def test_running_stream_follows_the_dimensions(spark, workdir):
    source = write_source(spark, f"{workdir}/source")
    incoming, tables = f"{workdir}/incoming", DailyTables(f"{workdir}/tables")
    groups = by_arrival(ORDERS, 2)
    write_order_files(spark, incoming, groups[:1])
    query = streams.stream_store_daily(
        spark, f"{incoming}/*", partial(read_dimensions, spark, source), tables, f"{workdir}/ck", processing_time="1 second"
    )
    try:
        query.processAllAvailable()
        write_source(spark, source, shop=[("POPUP", "New name")])
        write_order_files(spark, incoming, groups[1:], start_index=1)
        query.processAllAvailable()
    finally:
        query.stop()
    names = {r.shop_code: r.shop_name for r in read_store_daily(spark, tables).collect()}
    assert names["POPUP"] == "New name"
