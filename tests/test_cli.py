"""The command-line entry: incremental sync, explicit window, export and report."""

from __future__ import annotations

from loyalmix.__main__ import build_parser, run
from loyalmix.plans import sync
from tests.fixture_tables import write_source


def test_sync_export_and_report_commands(spark, workdir):
    source = write_source(spark, f"{workdir}/source")
    tables = f"{workdir}/tables"
    parse = build_parser().parse_args
    first = run(spark, parse(["sync", "--source", source, "--tables", tables, "--from", "2026-06-01",
                              "--to", "2026-06-05"]))
    assert (first["date_from"], first["date_to"], first["store_rows"], first["overall_rows"]) == \
        ("2026-06-01", "2026-06-05", 6, 3)
    again = run(spark, parse(["sync", "--source", source, "--tables", tables, "--today", "2026-06-04"]))
    assert (again["date_from"], again["date_to"]) == ("2026-06-04", "2026-06-05")
    assert sync.read_sync_log(spark, sync.DailyTables(tables)).count() == 2
    meta = run(spark, parse(["export", "--tables", tables, "--out", f"{workdir}/pub"]))
    assert (meta["min_date"], meta["max_date"], meta["store_count"], meta["day_count"]) == \
        ("2026-06-01", "2026-06-04", 4, 3)
    total = run(spark, parse(["report", "--source", source, "--from", "2026-06-01", "--to", "2026-06-04",
                              "--out", f"{workdir}/report"]))
    assert (total["ta"], total["oc"]) == (620.0, 9)
    assert spark.read.json(f"{workdir}/report/stores").count() == 4


def test_stream_command_catches_up(spark, workdir):
    import datetime as dt

    from loyalmix.plans import reports

    source = write_source(spark, f"{workdir}/source")
    tables = f"{workdir}/tables"
    run(spark, build_parser().parse_args([
        "stream", "--source", source, "--orders", f"{source}/kiosk_orders.parquet", "--tables", tables,
        "--checkpoint", f"{workdir}/ck",
    ]))
    streamed = sync.read_store_daily(spark, sync.DailyTables(tables)).drop("synced_at")
    batch = reports.store_daily_window(spark, source, dt.date(2026, 1, 1), dt.date(9999, 12, 31))
    assert sorted(streamed.collect()) == sorted(batch.collect())
    overall = sync.read_overall_daily(spark, sync.DailyTables(tables)).drop("synced_at")
    want = sync.normalize_overall(reports.overall_daily_window(spark, source, dt.date(2026, 1, 1), dt.date(9999, 12, 31)))
    assert sorted(overall.collect()) == sorted(want.collect())
