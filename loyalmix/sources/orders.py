"""Readers for the order source.

Orders are read with a declared schema and only the columns a job needs. Date windows are
turned into bounds on the raw ``created_at`` column so that they reach the Parquet (or
JDBC) scan as pushed filters; a filter on the derived business date would not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalmix import config, schemas
from loyalmix.functions.expressions import local_midnight_utc, ntz_literal

ORDER_COLUMNS = ("created_at", "shop_code", "status", "price", "member_id")


def table_path(root: str, name: str) -> str:
    """Location of the table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def restrict_orders(
    orders: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    arrived_by: dt.datetime | None = None,
    offset_hours: int = config.LOCAL_OFFSET_HOURS,
) -> DataFrame:
    """Keep orders whose local business date lies in ``[start, end)``.

    ``arrived_by`` keeps only rows the source had written by that UTC instant
    (``updated_at <= arrived_by``), i.e. the source as an extract at that time saw it.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("created_at") >= ntz_literal(local_midnight_utc(start, offset_hours)))
    if end is not None:
        cond = cond & (F.col("created_at") < ntz_literal(local_midnight_utc(end, offset_hours)))
    if arrived_by is not None:
        cond = cond & (F.col("updated_at") <= ntz_literal(arrived_by))
    return orders.where(cond)


def read_orders(
    spark: SparkSession,
    path: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    arrived_by: dt.datetime | None = None,
    offset_hours: int = config.LOCAL_OFFSET_HOURS,
) -> DataFrame:
    """Read the order table at ``path`` (Parquet), restricted to a half-open local window."""
    orders = spark.read.schema(schemas.ORDERS).parquet(path)
    orders = restrict_orders(orders, start, end, arrived_by, offset_hours)
    columns = list(ORDER_COLUMNS) + (["updated_at"] if arrived_by is not None else [])
    return orders.select(*columns)


def read_orders_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    start: dt.date,
    end: dt.date,
    num_partitions: int = 64,
    properties: dict[str, str] | None = None,
    offset_hours: int = config.LOCAL_OFFSET_HOURS,
) -> DataFrame:
    """Read orders from a relational source in ``num_partitions`` parallel slices.

    The slices split ``created_at`` between the UTC bounds of the window, and the same
    bounds are pushed to the database as a predicate. Connection options such as user,
    password and driver come from ``properties``; nothing is built in.
    """
    lo = local_midnight_utc(start, offset_hours)
    hi = local_midnight_utc(end, offset_hours)
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", "created_at")
        .option("lowerBound", lo.strftime("%Y-%m-%d %H:%M:%S"))
        .option("upperBound", hi.strftime("%Y-%m-%d %H:%M:%S"))
        .option("numPartitions", str(num_partitions))
        .option("preferTimestampNTZ", "true")
    )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    orders = reader.load()
    return restrict_orders(orders, start, end, None, offset_hours).select(*ORDER_COLUMNS)
