"""Command-line entry: ``python -m loyalmix <command>`` (or through ``spark-submit``).

Commands:

* ``sync``   - incremental sync by default; ``--full`` backfills from the epoch;
               ``--from``/``--to`` sync an explicit local window (``--to`` exclusive).
* ``export`` - publish the daily tables as JSON Lines with a summary record.
* ``report`` - on-demand store and chain-wide totals of an inclusive local range,
               written as JSON.
* ``stream`` - keep store_daily and overall_daily current from a folder receiving order
               files; processes what is there and stops, or keeps running with
               ``--every``.

The Spark session comes from the environment (``spark-submit`` settings, or a local
session); ``spark.checkpoint.dir`` should name a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys
from functools import partial

from pyspark.sql import SparkSession


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loyalmix", description="Loyalty-member sales mix jobs")
    commands = parser.add_subparsers(dest="command", required=True)

    sync_cmd = commands.add_parser("sync", help="upsert store-day and chain-wide day tables")
    sync_cmd.add_argument("--source", required=True, help="folder of <table>.parquet source tables")
    sync_cmd.add_argument("--tables", required=True, help="folder of the daily tables")
    sync_cmd.add_argument("--from", dest="date_from", type=_date, help="first local date")
    sync_cmd.add_argument("--to", dest="date_to", type=_date, help="local end date, exclusive (default: tomorrow)")
    sync_cmd.add_argument("--full", action="store_true", help="backfill from the epoch")
    sync_cmd.add_argument("--today", type=_date, help="local date of the run (default: today at UTC+8)")
    sync_cmd.add_argument("--seed-from-prior", action="store_true",
                          help="start a new tables folder from the previous system's tables")

    export_cmd = commands.add_parser("export", help="publish the daily tables as JSON")
    export_cmd.add_argument("--tables", required=True)
    export_cmd.add_argument("--out", required=True, help="new folder for the publication")

    report_cmd = commands.add_parser("report", help="on-demand totals of an inclusive range")
    report_cmd.add_argument("--source", required=True)
    report_cmd.add_argument("--from", dest="date_from", type=_date, required=True)
    report_cmd.add_argument("--to", dest="date_to", type=_date, required=True)
    report_cmd.add_argument("--out", required=True, help="new folder for the report")
    stream_cmd = commands.add_parser("stream", help="keep the daily tables current from arriving order files")
    stream_cmd.add_argument("--source", required=True, help="folder of the store dimension tables")
    stream_cmd.add_argument("--orders", required=True, help="folder (or folder/name) receiving order files")
    stream_cmd.add_argument("--tables", required=True)
    stream_cmd.add_argument("--checkpoint", required=True, help="checkpoint folder of the two streams")
    stream_cmd.add_argument("--every", help="processing interval, e.g. '5 minutes'; default: catch up and stop")
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Run one command; returns a small summary for the console."""
    from loyalmix import config
    from loyalmix.plans import daily_jobs, publish, reports, sync

    if args.command == "sync":
        now = _now()
        today = args.today or (now + dt.timedelta(hours=config.LOCAL_OFFSET_HOURS)).date()
        dims = daily_jobs.checked_dimensions(spark, args.source)
        if args.seed_from_prior:
            tables = daily_jobs.seeded_tables(spark, args.source, args.tables)
        else:
            tables = sync.DailyTables(args.tables)
        if args.full:
            result = sync.full_sync(spark, args.source, tables, today, now, args.date_from, dims=dims, end=args.date_to)
        elif args.date_from is not None:
            end = args.date_to or today + dt.timedelta(days=1)
            result = sync.sync_window(spark, args.source, tables, args.date_from, end, now, dims=dims)
        else:
            result = sync.incremental_sync(spark, args.source, tables, today, now, dims=dims, end=args.date_to)
        return {
            "date_from": result.date_from.isoformat(),
            "date_to": result.date_to.isoformat(),
            "store_rows": result.store_rows,
            "overall_rows": result.overall_rows,
        }
    if args.command == "export":
        tables = sync.DailyTables(args.tables)
        store, overall = sync.read_store_daily(spark, tables), sync.read_overall_daily(spark, tables)
        if store is None or overall is None:
            raise SystemExit(f"no daily tables under {args.tables}")
        meta = publish.write_export(store, overall, args.out, _now()).first()
        return meta.asDict()
    if args.command == "report":
        stores = reports.live_report_stores(spark, args.source, args.date_from, args.date_to)
        overall = reports.live_report_overall(spark, args.source, args.date_from, args.date_to)
        stores.orderBy("position").write.mode("errorifexists").json(f"{args.out}/stores")
        overall.coalesce(1).write.mode("errorifexists").json(f"{args.out}/overall")
        return overall.first().asDict()
    if args.command == "stream":
        from loyalmix.sources.dimensions import read_dimensions
        from loyalmix.streaming import daily as streams

        tables = sync.DailyTables(args.tables)
        dims = partial(read_dimensions, spark, args.source)
        queries = [
            streams.stream_store_daily(
                spark, args.orders, dims, tables, f"{args.checkpoint}/store_daily", processing_time=args.every
            ),
            streams.stream_overall_daily(
                spark, args.orders, tables, f"{args.checkpoint}/overall_daily", processing_time=args.every
            ),
        ]
        if args.every:
            spark.streams.awaitAnyTermination()
        return {"queries": [q.id for q in queries]}
    raise SystemExit(f"unknown command {args.command}")


def main(argv: list[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"loyalmix-{args.command}").getOrCreate()
    print(json.dumps(run(spark, args), ensure_ascii=False, default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
