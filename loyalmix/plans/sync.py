"""Keep the daily tables current: store_daily, overall_daily and sync_log.

Layout under a tables folder ``root``:

* ``root/store_daily``   - Parquet partitioned by month, key (biz_date, shop_code)
* ``root/overall_daily`` - Parquet partitioned by month, key biz_date
* ``root/sync_log``      - append-only Parquet, one row per run

A sync recomputes the store-days of a local date window from the order source and
*upserts* them: the months it touches are rewritten with the batch rows plus the stored
rows the batch does not replace (an anti join), so nothing is deleted and other months are
neither read nor written. ``changed_orders_sync`` picks the store-days by when their orders
changed instead, and also removes those that no order backs any more. Writes go
overall_daily, then store_daily (which carries the high-water mark), then the log, so a run
stopped part-way is repaired by running again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from loyalmix import config, schemas
from loyalmix.functions.expressions import business_date, local_midnight_utc, ntz_literal, parse_time
from loyalmix.operators.sales import (
    enrich_store_days,
    overall_from_store_days,
    qualifying_orders,
    store_day_sums,
)
from loyalmix.sources.dimensions import Dimensions, checked, read_dimensions
from loyalmix.sources.orders import read_orders, restrict_orders, table_path
from loyalmix.storage import checkpoint_root, folder_names, scratch_dir

# ---- table locations and I/O -----------------------------------------------------------------------


@dataclass(frozen=True)
class DailyTables:
    """The three tables a sync maintains, under one folder."""

    root: str

    @property
    def store_daily(self) -> str:
        return f"{self.root.rstrip('/')}/store_daily"

    @property
    def overall_daily(self) -> str:
        return f"{self.root.rstrip('/')}/overall_daily"

    @property
    def sync_log(self) -> str:
        return f"{self.root.rstrip('/')}/sync_log"


def read_table(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """Read a table with its schema; None when the folder does not exist."""
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return df.select(*[f.name for f in schema.fields])


def table_exists(spark: SparkSession, path: str) -> bool:
    return bool(folder_names(spark, path))


def partition_values(spark: SparkSession, path: str, partition: str) -> set[str]:
    """The stored values of a table's partition column, from the names of its folders."""
    start = f"{partition}="  # how Spark names the folders of a partitioned table
    return {name.removeprefix(start) for name in folder_names(spark, path) if name.startswith(start)}


def read_partitions(spark: SparkSession, path: str, schema, partition: str, values: list) -> DataFrame | None:
    """The rows of some partitions; no other folder is listed. None if none is stored."""
    stored = partition_values(spark, path, partition)
    found = [f"{path}/{partition}={v}" for v in values if str(v) in stored]
    if not found:
        return None
    columns = [f.name for f in schema.fields]
    typed = schema if partition in columns else StructType([*schema.fields, StructField(partition, StringType())])
    return spark.read.schema(typed).option("basePath", path).parquet(*found).select(*columns)


def _read_daily(spark: SparkSession, path: str, schema, start: dt.date | None, end: dt.date | None) -> DataFrame | None:
    """A daily table, or its rows from ``start`` to ``end``, both inclusive; other months aren't read."""
    if start is None and end is None:
        return read_table(spark, path, schema)
    rows = read_table(spark, path, StructType([*schema.fields, StructField(MONTH, StringType())]))
    if rows is None:
        return None
    for bound, after in ((start, True), (end, False)):
        if bound is not None:
            date, month, limit = F.col("biz_date"), F.col(MONTH), F.lit(month_of(bound))
            rows = rows.where((month >= limit) & (date >= F.lit(bound)) if after else (month <= limit) & (date <= F.lit(bound)))
    return rows.drop(MONTH)


def read_store_daily(
    spark: SparkSession, tables: DailyTables, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame | None:
    return _read_daily(spark, tables.store_daily, schemas.STORE_DAILY, start, end)


def read_overall_daily(
    spark: SparkSession, tables: DailyTables, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame | None:
    return _read_daily(spark, tables.overall_daily, schemas.OVERALL_DAILY, start, end)


def read_sync_log(spark: SparkSession, tables: DailyTables) -> DataFrame | None:
    return read_table(spark, tables.sync_log, schemas.SYNC_LOG)


MONTH = "month"


def month_of(date: dt.date) -> str:
    """The name of a date's partition in the daily tables."""
    return date.strftime("%Y-%m")


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn(MONTH, F.date_format("biz_date", "yyyy-MM"))


def _write_by_month(df: DataFrame, path: str, mode: str) -> None:
    # The rebalance gives each month one file, and more only where a month is large.
    writer = _with_month(df).hint("rebalance", MONTH).write.mode(mode)
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(path)


def init_tables(spark: SparkSession, tables: DailyTables) -> None:
    """Create whichever of the three tables is missing, empty; existing ones are kept."""
    for path, schema, partitioned in (
        (tables.store_daily, schemas.STORE_DAILY, True),
        (tables.overall_daily, schemas.OVERALL_DAILY, True),
        (tables.sync_log, schemas.SYNC_LOG, False),
    ):
        if not table_exists(spark, path):
            empty = spark.createDataFrame([], schema)
            if partitioned:
                _write_by_month(empty, path, "append")
            else:
                empty.write.mode("append").parquet(path)


def upsert_partitions(
    spark: SparkSession,
    path: str,
    schema,
    batch: DataFrame,
    keys: list[str],
    partition: str,
    touched: list | None = None,
) -> None:
    """Replace whole rows by key in the partitions the batch touches; keep all others.

    Only the touched partitions of ``partition`` are read and rewritten (dynamic
    partition overwrite). Stored rows and batch rows meet in one shuffle by partition
    value: a batch row wins over the stored row with the same key, and stored rows
    without a batch row are kept. The batch must be deterministic (checkpointed or
    derived from a checkpoint), since it may be read more than once.
    """
    if touched is None:
        touched = [r[0] for r in batch.select(partition).distinct().collect()]
    if not touched:
        return
    columns = [f.name for f in schema.fields]
    incoming = batch.select(*columns, F.lit(1).alias("_priority"))
    existing = read_partitions(spark, path, schema, partition, touched)
    if existing is not None:
        stored = existing.select(*columns, F.lit(0).alias("_priority"))
        incoming = stored.unionByName(incoming)
    newest = Window.partitionBy(*keys).orderBy(F.col("_priority").desc())
    merged = (
        incoming.repartition(partition)
        .withColumn("_rank", F.row_number().over(newest))
        .where(F.col("_rank") == 1)
        .select(*columns)
    )
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(path)
    )


def upsert_by_date(
    spark: SparkSession,
    path: str,
    schema,
    batch: DataFrame,
    keys: list[str],
    touched: list[dt.date] | None = None,
    replaced: DataFrame | None = None,
    batch_keys: DataFrame | Column | None = None,
) -> None:
    """Upsert into a daily table; only the months of the ``touched`` dates are read and written.

    Stored rows whose key is in ``replaced`` give way to the batch. By default these are the
    batch's own keys; more keys delete rows that the batch has no successor for. The batch
    must be deterministic (derived from a checkpoint), since it may be read more than once.
    ``batch_keys`` may name the batch's own keys in a form that is cheaper to compute than the
    batch: rows that hold them, or a condition that is true for stored rows with such a key.
    """
    if touched is None:
        touched = [r[0] for r in batch.select("biz_date").distinct().collect()]
    months = sorted({month_of(date) for date in touched})
    if not months:
        return
    columns = [f.name for f in schema.fields]
    rows = batch.select(*columns)
    existing = read_partitions(spark, path, schema, MONTH, months)
    if existing is not None:
        gone = next(k for k in (replaced, batch_keys, batch) if k is not None)
        kept = existing.where(~gone) if isinstance(gone, Column) else existing.join(gone.select(*keys), keys, "left_anti")
        rows = kept.select(*columns).unionByName(rows)
    emptied = []
    if existing is not None and replaced is not None:
        # An overwrite leaves months alone that it has no row for, so these are emptied apart.
        left = {r[0] for r in _with_month(rows).select(MONTH).distinct().collect()}
        emptied = [m for m in months if m not in left]
    _write_by_month(rows, path, "overwrite")
    stored = partition_values(spark, path, MONTH) if emptied else set()
    for month in emptied:
        if month in stored:
            spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{path}/{MONTH}={month}")


def append_log_row(spark: SparkSession, tables: DailyTables, row: dict) -> None:
    """Append one run record with the next id (1 for an empty log); earlier rows stay."""
    log = read_sync_log(spark, tables)
    if log is None:
        log = spark.createDataFrame([], schemas.SYNC_LOG)
    values = {c: ntz_literal(v) if isinstance(v, dt.datetime) else F.lit(v) for c, v in row.items()}
    record = log.agg((F.coalesce(F.max("id"), F.lit(0)) + 1).alias("id")).withColumns(values)
    typed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.SYNC_LOG.fields]
    record.select(*typed).write.mode("append").parquet(tables.sync_log)


# ---- adopting the previous system's tables ------------------------------------------------------------


def adopt_store_daily(prior: DataFrame) -> DataFrame:
    """Type the old store-day table: ISO text to date, float amounts to decimals rounded
    half away from zero, audit text to a naive timestamp; everything else unchanged."""
    return prior.select(
        F.to_date("biz_date").alias("biz_date"),
        "shop_code",
        "store_type",
        "shop_name",
        F.col("total_amount").cast(schemas.AMOUNT).alias("total_amount"),
        F.col("member_amount").cast(schemas.AMOUNT).alias("member_amount"),
        "member_ratio",
        "order_count",
        "area",
        "addr1",
        "addr2",
        "addr3",
        "phone",
        "opening_time",
        "lon",
        "lat",
        "is_enable",
        "is_delivery",
        "sms_addr",
        parse_time("synced_at").alias("synced_at"),
    )


def adopt_overall_daily(prior: DataFrame) -> DataFrame:
    return prior.select(
        F.to_date("biz_date").alias("biz_date"),
        F.col("total_amount").cast(schemas.AMOUNT).alias("total_amount"),
        F.col("member_amount").cast(schemas.AMOUNT).alias("member_amount"),
        "member_ratio",
        "order_count",
        parse_time("synced_at").alias("synced_at"),
    )


def adopt_sync_log(prior: DataFrame) -> DataFrame:
    return prior.select(
        "id",
        parse_time("sync_start").alias("sync_start"),
        parse_time("sync_end").alias("sync_end"),
        F.to_date("date_from").alias("date_from"),
        F.to_date("date_to").alias("date_to"),
        "store_rows",
        "overall_rows",
    )


def read_prior_tables(spark: SparkSession, source_root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        spark.read.schema(schemas.PRIOR_STORE_DAILY).parquet(table_path(source_root, "prior_store_daily")),
        spark.read.schema(schemas.PRIOR_OVERALL_DAILY).parquet(table_path(source_root, "prior_overall_daily")),
        spark.read.schema(schemas.PRIOR_SYNC_LOG).parquet(table_path(source_root, "prior_sync_log")),
    )


def adopt_prior_tables(spark: SparkSession, source_root: str, tables: DailyTables) -> None:
    """Write the old system's three tables, typed, as the starting daily tables.

    Tables already written are kept, and ``store_daily`` comes last: a run that stopped
    in between is completed by the next one.
    """
    store, overall, log = read_prior_tables(spark, source_root)
    if not table_exists(spark, tables.sync_log):
        adopt_sync_log(log).coalesce(1).write.mode("append").parquet(tables.sync_log)
    if not table_exists(spark, tables.overall_daily):
        _write_by_month(adopt_overall_daily(overall), tables.overall_daily, "append")
    if not table_exists(spark, tables.store_daily):
        _write_by_month(adopt_store_daily(store), tables.store_daily, "append")


# ---- window resolution -----------------------------------------------------------------------------------


def high_water_mark(spark: SparkSession, tables: DailyTables) -> dt.date | None:
    """The largest stored biz_date; None for a missing or empty table. Only the newest month
    that has rows is read."""
    for month in sorted(partition_values(spark, tables.store_daily, MONTH), reverse=True):
        rows = read_partitions(spark, tables.store_daily, schemas.STORE_DAILY, MONTH, [month])
        latest = rows.agg(F.max("biz_date")).first()[0]
        if latest is not None:
            return latest
    return None


def resolve_sync_window(
    mark: dt.date | None,
    today: dt.date,
    start: dt.date | None = None,
    end: dt.date | None = None,
    full: bool = False,
    epoch: dt.date = config.SYNC_EPOCH,
) -> tuple[dt.date, dt.date]:
    """``[date_from, date_to)`` of a run: an explicit start, else the epoch for a full
    sync, else the high-water mark itself (that day may have been partial), else the
    epoch. The exclusive end is the explicit end, else tomorrow."""
    if start is not None:
        date_from = start
    elif full or mark is None:
        date_from = epoch
    else:
        date_from = mark
    date_to = end if end is not None else today + dt.timedelta(days=1)
    return date_from, date_to


# ---- one sync run, as separate steps ------------------------------------------------------------------------


def normalize_overall(overall: DataFrame) -> DataFrame:
    """Chain-wide rows as stored: every missing measure, the ratio included, is 0."""
    zero = F.lit(0)
    return overall.select(
        "biz_date",
        F.coalesce("total_amount", zero).cast(schemas.AMOUNT).alias("total_amount"),
        F.coalesce("member_amount", zero).cast(schemas.AMOUNT).alias("member_amount"),
        F.coalesce("member_ratio", F.lit(0.0)).alias("member_ratio"),
        F.coalesce("order_count", zero).cast("long").alias("order_count"),
    )


@dataclass
class SyncRun:
    """A computed sync batch and the steps that commit it.

    ``prepare_sync`` scans the source once; both batches derive from one checkpointed
    store-day aggregate, so they reflect the same snapshot of the source.
    """

    spark: SparkSession
    tables: DailyTables
    date_from: dt.date
    date_to: dt.date
    now: dt.datetime
    started: dt.datetime
    sums: DataFrame
    store_batch: DataFrame
    overall_batch: DataFrame
    store_rows: int
    overall_rows: int
    touched: list[dt.date]

    def write_overall(self) -> None:
        upsert_by_date(
            self.spark,
            self.tables.overall_daily,
            schemas.OVERALL_DAILY,
            self.overall_batch,
            ["biz_date"],
            self.touched,
            batch_keys=F.col("biz_date").isin(self.touched),
        )

    def write_store(self) -> None:
        upsert_by_date(
            self.spark,
            self.tables.store_daily,
            schemas.STORE_DAILY,
            self.store_batch,
            ["biz_date", "shop_code"],
            self.touched,
            batch_keys=self.sums,
        )

    def append_log(self) -> None:
        append_log_row(
            self.spark,
            self.tables,
            {
                "sync_start": self.started,
                "sync_end": max(self.started, _utcnow()),
                "date_from": self.date_from,
                "date_to": self.date_to,
                "store_rows": self.store_rows,
                "overall_rows": self.overall_rows,
            },
        )

    def commit(self) -> None:
        self.write_overall()
        self.write_store()
        self.append_log()


def _utcnow() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _checked_dims(spark: SparkSession, source_root: str, dims: Dimensions | None) -> Dimensions:
    """The store dimensions with their keys checked (once per run)."""
    if dims is not None and dims.checked_keys:
        return dims
    return checked(dims if dims is not None else read_dimensions(spark, source_root))


def prepare_sync(
    spark: SparkSession,
    source_root: str,
    tables: DailyTables,
    date_from: dt.date,
    date_to: dt.date,
    now: dt.datetime,
    arrived_by: dt.datetime | None = None,
    dims: Dimensions | None = None,
    orders: DataFrame | None = None,
) -> SyncRun:
    """Compute the batches of a window sync without writing anything.

    ``orders`` and ``dims`` may come from any source, such as ``read_orders_jdbc``; by
    default they are the Parquet tables of ``source_root``. Fails on repeated dimension
    keys before any write.
    """
    started = _utcnow()
    dims = _checked_dims(spark, source_root, dims)
    if orders is None:
        orders = read_orders(spark, table_path(source_root, "kiosk_orders"), date_from, date_to, arrived_by)
    elif arrived_by is not None:
        orders = orders.where(F.col("updated_at") <= ntz_literal(arrived_by))
    sums = store_day_sums(qualifying_orders(orders, date_from, date_to)).checkpoint(eager=True)
    # One small job: the fetched row counts and the dates the batch touches (at most
    # one per day of the window). Dimension keys are unique, so the left joins keep
    # one store row per store-day.
    summary = sums.agg(F.count(F.lit(1)).alias("rows"), F.collect_set("biz_date").alias("dates")).first()
    touched = sorted(summary["dates"])
    stamp = ntz_literal(now).alias("synced_at")
    store_batch = enrich_store_days(sums, dims).select("*", stamp)
    overall_batch = normalize_overall(overall_from_store_days(sums)).select("*", stamp)
    return SyncRun(
        spark=spark,
        tables=tables,
        date_from=date_from,
        date_to=date_to,
        now=now,
        started=started,
        sums=sums,
        store_batch=store_batch,
        overall_batch=overall_batch,
        store_rows=int(summary["rows"]),
        overall_rows=len(touched),
        touched=touched,
    )


def sync_window(
    spark: SparkSession,
    source_root: str,
    tables: DailyTables,
    date_from: dt.date,
    date_to: dt.date,
    now: dt.datetime,
    arrived_by: dt.datetime | None = None,
    dims: Dimensions | None = None,
    orders: DataFrame | None = None,
    prepared: SyncRun | None = None,
) -> SyncRun:
    """Recompute ``[date_from, date_to)`` and upsert it: overall, store, then log.

    The dimension keys are checked before anything is written, the missing-table setup
    included. ``prepared`` is this run as ``prepare_sync`` computed it earlier; it is left
    unused if it covers another window.
    """
    dims = _checked_dims(spark, source_root, dims)
    init_tables(spark, tables)
    run = prepared
    if run is None or (run.date_from, run.date_to) != (date_from, date_to):
        run = prepare_sync(spark, source_root, tables, date_from, date_to, now, arrived_by, dims, orders)
    run.commit()
    return run


def incremental_sync(
    spark: SparkSession,
    source_root: str,
    tables: DailyTables,
    today: dt.date,
    now: dt.datetime,
    start: dt.date | None = None,
    arrived_by: dt.datetime | None = None,
    dims: Dimensions | None = None,
    end: dt.date | None = None,
    orders: DataFrame | None = None,
    prepared: SyncRun | None = None,
) -> SyncRun:
    """Resume from the stored high-water mark (inclusive) through tomorrow, or up to ``end`` (exclusive)."""
    date_from, date_to = resolve_sync_window(high_water_mark(spark, tables), today, start, end)
    return sync_window(spark, source_root, tables, date_from, date_to, now, arrived_by, dims, orders, prepared)


def full_sync(
    spark: SparkSession,
    source_root: str,
    tables: DailyTables,
    today: dt.date,
    now: dt.datetime,
    start: dt.date | None = None,
    dims: Dimensions | None = None,
    end: dt.date | None = None,
    orders: DataFrame | None = None,
) -> SyncRun:
    """Backfill from the epoch (or ``start``) through tomorrow, or up to ``end`` (exclusive); never truncates."""
    date_from, date_to = resolve_sync_window(None, today, start, end, full=True)
    return sync_window(spark, source_root, tables, date_from, date_to, now, dims=dims, orders=orders)


# ---- syncs driven by changes -----------------------------------------------------------------------------


def due_store_days(orders: DataFrame, stored: DataFrame | None, since: dt.date = config.SYNC_EPOCH) -> DataFrame:
    """Store-days to compute again: ``biz_date``, ``shop_code``.

    A store-day is due if one of its orders, whatever its status, changed after the stored
    row's ``synced_at``, or if it has qualifying orders and no stored row.
    """
    counts = restrict_orders(orders, since).where(F.col("shop_code").isNotNull()).groupBy(
        business_date("created_at").alias("biz_date"), "shop_code"
    ).agg(
        F.max("updated_at").alias("changed_at"),
        F.bool_or(F.coalesce((F.col("status") == config.COMPLETED_STATUS), F.lit(False))).alias("completed"),
    )
    new = F.col("completed") & ~F.col("shop_code").isin(*config.EXCLUDED_SHOP_CODES)
    if stored is None:
        return counts.where(new).select("biz_date", "shop_code")
    known = stored.select("biz_date", "shop_code", F.col("synced_at").alias("stored_at"))
    changed = F.when(F.col("stored_at").isNull(), new).otherwise(F.col("changed_at") > F.col("stored_at"))
    return counts.join(known, ["biz_date", "shop_code"], "left").where(changed).select("biz_date", "shop_code")


def changed_orders_sync(
    spark: SparkSession,
    source_root: str,
    tables: DailyTables,
    now: dt.datetime,
    dims: Dimensions | None = None,
    orders: DataFrame | None = None,
    since: dt.date = config.SYNC_EPOCH,
) -> int:
    """Bring every store-day up to date whose orders changed since it was computed.

    Late, cancelled and refunded orders thus reach days that the nightly window has passed.
    A due store-day gets its row from all its orders, or loses it if none qualifies; the
    chain-wide rows of its date are computed again. Two scans of the orders: three columns
    of all to find what is due, then the due dates alone. Returns the number of due
    store-days. With ``now`` later than every change, a second run finds none.
    """
    dims = _checked_dims(spark, source_root, dims)
    if orders is None:
        orders = spark.read.schema(schemas.ORDERS).parquet(table_path(source_root, "kiosk_orders"))
    init_tables(spark, tables)
    checkpoint_root(spark)
    due = due_store_days(orders, read_store_daily(spark, tables), since).checkpoint()
    # At most one date for each day of the history.
    dates = sorted(r[0] for r in due.select("biz_date").distinct().collect())
    if not dates:
        return 0
    qualifying = qualifying_orders(orders, dates[0], dates[-1] + dt.timedelta(days=1))
    sums = store_day_sums(qualifying.where(F.col("biz_date").isin(dates))).checkpoint()
    stamp = ntz_literal(now).alias("synced_at")
    overall = normalize_overall(overall_from_store_days(sums)).select("*", stamp)
    days = spark.createDataFrame([(d,) for d in dates], "biz_date date")
    upsert_by_date(spark, tables.overall_daily, schemas.OVERALL_DAILY, overall, ["biz_date"], dates, days)
    rows = enrich_store_days(sums.join(due, ["biz_date", "shop_code"], "left_semi"), dims).select("*", stamp)
    upsert_by_date(spark, tables.store_daily, schemas.STORE_DAILY, rows, ["biz_date", "shop_code"], dates, due)
    return due.count()


def sliced_backfill(
    spark: SparkSession,
    source_root: str,
    tables: DailyTables,
    slices: Iterable[tuple[dt.date, dt.datetime]],
    dims: Dimensions | None = None,
    orders: DataFrame | None = None,
) -> list[SyncRun]:
    """Load a long history in slices, each up to an exclusive end date and with its own run time.

    The first slice starts at the epoch, each later one at the last stored date, so a
    backfill that stopped continues where its tables are: slices that end on or before the
    stored date are passed over. The choice of slices changes only ``synced_at``.
    """
    dims = _checked_dims(spark, source_root, dims)
    runs = []
    for end, now in slices:
        date_from, date_to = resolve_sync_window(high_water_mark(spark, tables), end, end=end)
        if date_from < date_to:
            runs.append(sync_window(spark, source_root, tables, date_from, date_to, now, dims=dims, orders=orders))
    return runs


# ---- nights --------------------------------------------------------------------------------------------


def nightly_run_instant(run_date: dt.date, hour: int = config.NIGHTLY_RUN_LOCAL_HOUR) -> dt.datetime:
    """UTC instant of the nightly run on local date ``run_date`` at ``hour`` local."""
    return local_midnight_utc(run_date) + dt.timedelta(hours=hour)


def nightly_schedule(
    first: dt.date, last: dt.date, stopped: Iterable[dt.date] = ()
) -> list[dt.date]:
    """Local run dates from ``first`` to ``last``, without the nights the job was stopped."""
    skip = set(stopped)
    days = (first + dt.timedelta(days=i) for i in range((last - first).days + 1))
    return [d for d in days if d not in skip]


def orders_by_time(
    spark: SparkSession, source_root: str, start: dt.date, end: dt.date, arrived_by: dt.datetime
) -> DataFrame:
    """A copy of the orders of ``[start, end)`` in a scratch folder, in order of creation.

    The source is in order of arrival, and one early order in a block of rows makes every
    window before that block's last order read it. Here a window reads only its own part.
    """
    orders = read_orders(spark, table_path(source_root, "kiosk_orders"), start, end, arrived_by)
    path = scratch_dir(spark, "orders-by-time")
    orders.repartitionByRange("created_at").sortWithinPartitions("created_at").write.parquet(path)
    return spark.read.schema(orders.schema).parquet(path)


def run_nights(
    spark: SparkSession,
    source_root: str,
    tables: DailyTables,
    run_dates: list[dt.date],
    hour: int = config.NIGHTLY_RUN_LOCAL_HOUR,
    dims: Dimensions | None = None,
) -> list[SyncRun]:
    """The nightly incremental sync for each date in turn, on the orders that had arrived by then.

    While a night is written, the next one's batch is computed from the date that the stored
    tables will have reached. Each night still starts from the date it finds stored. Several
    nights read the source once, into a copy in which each finds its orders together.
    """
    dims = _checked_dims(spark, source_root, dims)
    instants = [(date, nightly_run_instant(date, hour)) for date in sorted(run_dates)]
    stored = high_water_mark(spark, tables)
    orders = None
    if len(instants) > 1:
        start, end = resolve_sync_window(stored, instants[-1][0])
        orders = orders_by_time(spark, source_root, start, end, instants[-1][1])

    def prepare(mark: dt.date | None, date: dt.date, instant: dt.datetime) -> SyncRun:
        window = resolve_sync_window(mark, date)
        return prepare_sync(spark, source_root, tables, *window, instant, instant, dims, orders)

    runs = []
    with ThreadPoolExecutor(1) as ahead:
        following = [ahead.submit(prepare, stored, *night) for night in instants[:1]]
        for i, (date, instant) in enumerate(instants):
            run = following.pop().result()
            reached = run.touched[-1] if run.touched else run.date_from
            following = [ahead.submit(prepare, reached, *night) for night in instants[i + 1 : i + 2]]
            runs.append(
                incremental_sync(
                    spark, source_root, tables, date, instant, arrived_by=instant, dims=dims, orders=orders, prepared=run
                )
            )
    return runs
