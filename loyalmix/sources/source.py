"""Where report jobs get their orders and store dimensions from."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loyalmix import schemas
from loyalmix.sources.dimensions import Dimensions, read_dimensions
from loyalmix.sources.orders import restrict_orders, table_path


@dataclass(frozen=True)
class Source:
    """Orders and dimensions from anywhere, such as ``read_orders_jdbc``. Report jobs take
    one in place of a folder of tables."""

    orders: DataFrame
    dims: Dimensions


def orders_of(spark: SparkSession, source: str | Source, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """The source's orders with local business date in ``[start, end)``. A job reads only the columns it uses."""
    if isinstance(source, Source):
        return restrict_orders(source.orders, start, end)
    return restrict_orders(spark.read.schema(schemas.ORDERS).parquet(table_path(source, "kiosk_orders")), start, end)


def dimensions_of(spark: SparkSession, source: str | Source) -> Dimensions:
    return source.dims if isinstance(source, Source) else read_dimensions(spark, source)
