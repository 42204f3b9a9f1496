"""Structured Streaming jobs that keep the daily tables current from the order source.

The order source is read as a file stream (new files of the order table arrive over
time). Measures are kept in Spark's state store by a streaming aggregation in *update*
mode: each micro-batch emits the full running totals of the keys it touched, and
``foreachBatch`` upserts those rows into the table. Because the rows carry totals and
not increments, replaying a micro-batch after a failure rewrites the same values; the
checkpoint then guarantees every source file is counted exactly once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loyalmix import config, schemas
from loyalmix.functions.expressions import member_ratio, ntz_literal
from loyalmix.operators.sales import (
    RANGE_COLUMNS,
    STORE_DAILY_BATCH_COLUMNS,
    measure_aggregates,
    qualifying_orders,
)
from loyalmix.plans.sync import (
    DailyTables,
    init_tables,
    normalize_overall,
    read_table,
    upsert_by_date,
    upsert_partitions,
)
from loyalmix.sources.dimensions import Dimensions, attach_store_attributes, checked, read_dimensions
from loyalmix.storage import scratch_dir


def _exact_glob(path: str) -> str:
    """A glob pattern matching exactly ``path``: its last character as a one-character
    class. The file stream source needs a folder or a pattern; as a pattern the same
    path may name one Parquet file or a folder of part files."""
    path = path.rstrip("/")
    if any(ch in path for ch in "*?[]{}") or not path:
        return path
    return f"{path[:-1]}[{path[-1]}]"


def order_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The order files at ``path`` as a stream.

    ``path`` is the order table (one Parquet file or a folder receiving part files) or a
    glob pattern of order files. Files that arrive later are picked up by later
    micro-batches.
    """
    reader = spark.readStream.schema(schemas.ORDERS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_exact_glob(path))


def _run(query_writer, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
    """Start the query. With ``processing_time`` (e.g. ``"1 minute"``) it keeps running
    and the handle is returned; otherwise it processes everything available and stops."""
    writer = query_writer.option("checkpointLocation", checkpoint)
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _batch_time() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def _with_store_attributes(totals: DataFrame, dims: Dimensions, columns: str) -> DataFrame:
    rated = totals.withColumn("member_ratio", member_ratio("member_amount", "total_amount"))
    return attach_store_attributes(rated, dims, columns)


def stream_store_daily(
    spark: SparkSession,
    orders_path: str,
    read_dims: Callable[[], Dimensions],
    tables: DailyTables,
    checkpoint: str,
    since: dt.date = config.SYNC_EPOCH,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep ``store_daily`` current: upsert every store-day a micro-batch touches.

    The dimensions are read and checked for each micro-batch, so a running stream follows
    their changes; repeated keys fail it, before it starts if they are there already.
    """
    checked(read_dims())
    init_tables(spark, tables)
    totals = (
        qualifying_orders(order_stream(spark, orders_path, max_files_per_trigger), since, None)
        .groupBy("biz_date", "shop_code")
        .agg(*measure_aggregates())
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = (
            _with_store_attributes(batch, checked(read_dims()), "full")
            .select(*STORE_DAILY_BATCH_COLUMNS, ntz_literal(_batch_time()).alias("synced_at"))
            .persist()
        )
        upsert_by_date(spark, tables.store_daily, schemas.STORE_DAILY, rows, ["biz_date", "shop_code"])
        rows.unpersist()

    return _run(totals.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, processing_time)


def stream_overall_daily(
    spark: SparkSession,
    orders_path: str,
    tables: DailyTables,
    checkpoint: str,
    since: dt.date = config.SYNC_EPOCH,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep ``overall_daily`` current; missing measures are stored as 0."""
    init_tables(spark, tables)
    totals = (
        qualifying_orders(order_stream(spark, orders_path, max_files_per_trigger), since, None)
        .groupBy("biz_date")
        .agg(*measure_aggregates())
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rated = batch.withColumn("member_ratio", member_ratio("member_amount", "total_amount"))
        rows = normalize_overall(rated).select("*", ntz_literal(_batch_time()).alias("synced_at")).persist()
        upsert_by_date(spark, tables.overall_daily, schemas.OVERALL_DAILY, rows, ["biz_date"])
        rows.unpersist()

    return _run(totals.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, processing_time)


# ---- running range totals -----------------------------------------------------------------------------

# Part of the table's layout: rows of a store must always land in the same partition.
RANGE_BUCKETS = 16


def _bucketed(df: DataFrame) -> DataFrame:
    return df.withColumn("bucket", F.pmod(F.xxhash64("shop_code"), F.lit(RANGE_BUCKETS)).cast("int"))


def stream_range_totals(
    spark: SparkSession,
    orders_path: str,
    read_dims: Callable[[], Dimensions],
    path: str,
    checkpoint: str,
    start: dt.date,
    end: dt.date,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Running per-store totals of the inclusive range ``[start, end]`` at ``path``.

    The table is partitioned by a hash bucket of the store code, so an upsert rewrites
    only the buckets of the stores a micro-batch touched.
    """
    checked(read_dims())
    orders = order_stream(spark, orders_path, max_files_per_trigger)
    totals = (
        qualifying_orders(orders, start, end + dt.timedelta(days=1))
        .groupBy("shop_code")
        .agg(*measure_aggregates())
    )
    schema = RANGE_TOTALS_SCHEMA

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = _bucketed(_with_store_attributes(batch, checked(read_dims()), "range").select(*RANGE_COLUMNS)).persist()
        upsert_partitions(spark, path, schema, rows, ["shop_code"], "bucket")
        rows.unpersist()

    return _run(totals.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, processing_time)


def read_range_totals(spark: SparkSession, path: str) -> DataFrame:
    table = read_table(spark, path, RANGE_TOTALS_SCHEMA)
    if table is None:
        return spark.createDataFrame([], RANGE_TOTALS_SCHEMA).drop("bucket")
    return table.drop("bucket")


RANGE_TOTALS_SCHEMA = schemas.struct_of(
    ("shop_code", schemas.StringType()),
    ("store_type", schemas.StringType()),
    ("shop_name", schemas.StringType()),
    ("total_amount", schemas.AMOUNT),
    ("member_amount", schemas.AMOUNT),
    ("member_ratio", schemas.DoubleType()),
    ("order_count", schemas.LongType()),
    ("area", schemas.StringType()),
    ("addr1", schemas.StringType()),
    ("lon", schemas.DoubleType()),
    ("lat", schemas.DoubleType()),
    ("bucket", schemas.IntegerType()),
)


# ---- store-days closed by a watermark ----------------------------------------------------------------


def _event_time(ts: str) -> F.Column:
    """The instant of a naive-UTC timestamp, built without the session time zone."""
    c = F.col(ts)
    return F.make_timestamp_ltz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
        F.extract(F.lit("SECOND"), c), F.lit("UTC"),
    )


def stream_store_daily_closed(
    spark: SparkSession,
    orders_path: str,
    read_dims: Callable[[], Dimensions],
    path: str,
    checkpoint: str,
    lateness: str = "3 days",
    since: dt.date = config.SYNC_EPOCH,
    offset_hours: int = config.LOCAL_OFFSET_HOURS,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Store-day measures that are written once, when their business day closes.

    A business day is a one-day event-time window starting at local midnight. It closes
    when the watermark (latest order time seen minus ``lateness``) passes its end, and
    its row is written then, once. Orders of a closed day that arrive in a later
    micro-batch are dropped, and the state of closed days is released, so the state
    stays bounded by the days still open.
    """
    checked(read_dims())
    orders = qualifying_orders(order_stream(spark, orders_path, max_files_per_trigger), since, None)
    start_offset = f"{24 - offset_hours} hours"
    days = (
        orders.withColumn("event_time", _event_time("created_at"))
        .withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 day", "1 day", start_offset), "shop_code")
        .agg(*measure_aggregates())
    )
    local_day = F.date_from_unix_date(
        F.floor((F.unix_seconds(F.col("window.start")) + F.lit(offset_hours * 3600)) / F.lit(86400)).cast("int")
    )
    closed = days.withColumn("biz_date", local_day).drop("window")

    def append(batch: DataFrame, batch_id: int) -> None:
        rows = _with_store_attributes(batch, checked(read_dims()), "full").select(
            *STORE_DAILY_BATCH_COLUMNS, ntz_literal(_batch_time()).alias("synced_at")
        )
        rows.persist()
        upsert_by_date(spark, path, schemas.STORE_DAILY, rows, ["biz_date", "shop_code"])
        rows.unpersist()

    return _run(closed.writeStream.outputMode("append").foreachBatch(append), checkpoint, processing_time)


# ---- jobs over a folder of source tables -----------------------------------------------------------------


def _paths(spark: SparkSession, root: str) -> tuple[str, str]:
    return f"{root.rstrip('/')}/kiosk_orders.parquet", scratch_dir(spark, "stream")


def stream_store_daily_job(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """store_daily as the streaming job leaves it once the whole order table is read."""
    orders_path, scratch = _paths(spark, root)
    work = work or scratch
    tables = DailyTables(f"{work}/tables")
    stream_store_daily(spark, orders_path, partial(read_dimensions, spark, root), tables, f"{work}/checkpoint")
    return read_table(spark, tables.store_daily, schemas.STORE_DAILY)


def stream_overall_daily_job(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """overall_daily as the streaming job leaves it once the whole order table is read."""
    orders_path, scratch = _paths(spark, root)
    work = work or scratch
    tables = DailyTables(f"{work}/tables")
    stream_overall_daily(spark, orders_path, tables, f"{work}/checkpoint")
    return read_table(spark, tables.overall_daily, schemas.OVERALL_DAILY)


def stream_range_totals_job(
    spark: SparkSession, root: str, start: dt.date = config.REPORT_START, end: dt.date = config.REPORT_END,
    work: str | None = None,
) -> DataFrame:
    """Running per-store totals of the reporting period after the whole table is read."""
    orders_path, scratch = _paths(spark, root)
    work = work or scratch
    stream_range_totals(
        spark, orders_path, partial(read_dimensions, spark, root), f"{work}/totals", f"{work}/checkpoint", start, end
    )
    return read_range_totals(spark, f"{work}/totals")


def stream_store_daily_watermarked_job(
    spark: SparkSession, root: str, lateness: str = "3 days", work: str | None = None
) -> DataFrame:
    """Store-days closed by the watermark after the whole order table is read."""
    orders_path, scratch = _paths(spark, root)
    work = work or scratch
    stream_store_daily_closed(
        spark, orders_path, partial(read_dimensions, spark, root), f"{work}/closed", f"{work}/checkpoint", lateness
    )
    table = read_table(spark, f"{work}/closed", schemas.STORE_DAILY)
    return table if table is not None else spark.createDataFrame([], schemas.STORE_DAILY)

