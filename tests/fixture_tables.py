"""A small hand-made chain: 14 orders around a four-day range and three stores.

The rows are made up for the tests. They plant the cases the jobs must get right: the
16:00 UTC day boundary, empty and blank member IDs, another status, the excluded store,
a NULL code, an empty code, a zero total, a store without dimensions or a numeric
suffix, a NULL price and orders just outside the range.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import SparkSession

from loyalmix import schemas

RANGE_START = dt.date(2026, 6, 1)
RANGE_END = dt.date(2026, 6, 4)
WINDOW_END = dt.date(2026, 6, 5)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def order(n, created, code, status, price, member, updated=None):
    created_at = ts(created)
    return (
        n,
        created_at,
        code,
        status,
        None if price is None else Decimal(str(price)).quantize(Decimal("0.01")),
        member,
        ts(updated) if updated else created_at + dt.timedelta(minutes=5),
    )


ORDERS = [
    order(1, "2026-05-31 15:59:59", "TWI001", "20", 999, "M1"),
    order(2, "2026-05-31 16:00:00", "TWI001", "20", 100, "M1"),
    order(3, "2026-06-01 15:59:59", "TWI001", "20", 200, None),
    order(4, "2026-06-01 16:00:00", "TWI001", "20", 100, "M2"),
    order(5, "2026-06-01 04:00:00", "TWI002", "20", 50, ""),
    order(6, "2026-06-01 05:00:00", "TWI002", "20", 50, "  "),
    order(7, "2026-06-01 06:00:00", "TWI002", "90", 500, "M3"),
    order(8, "2026-06-01 06:00:00", "TWI000", "20", 500, "M3"),
    order(9, "2026-06-01 06:00:00", None, "20", 500, "M3"),
    order(10, "2026-06-01 07:00:00", "", "20", 40, "M4"),
    order(11, "2026-06-02 02:00:00", "TWI010", "20", 0, "M5"),
    order(12, "2026-06-04 02:00:00", "POPUP", "20", 80, "M6"),
    order(13, "2026-06-04 03:00:00", "POPUP", "20", None, None),
    order(14, "2026-06-04 16:00:00", "TWI001", "20", 999, "M1"),
]

SHOP = [("TWI001", "North"), ("TWI002", "South"), ("TWI010", "East")]
SHOP_CONFIG = [("TWI001", 0), ("TWI002", 1), ("TWI010", 2)]
SHOPS_AREA = [
    ("TWI001", None, "甲市", "乙區", "1號", None, None, 121.5678, 25.0412, None, None, None),
    ("TWI002", None, None, "", None, None, None, 0.0, 0.0, None, None, None),
    ("TWI010", None, "丙市", None, "3號", None, None, None, None, None, None, None),
]


def write_source(
    spark: SparkSession,
    folder: str,
    orders=ORDERS,
    shop=SHOP,
    shop_config=SHOP_CONFIG,
    shops_area=SHOPS_AREA,
) -> str:
    """Write the source tables as ``<name>.parquet`` under ``folder``; return it."""
    os.makedirs(folder, exist_ok=True)
    for name, rows, schema in (
        ("kiosk_orders", orders, schemas.ORDERS),
        ("shop", shop, schemas.SHOP),
        ("shop_config", shop_config, schemas.SHOP_CONFIG),
        ("shops_area", shops_area, schemas.SHOPS_AREA),
    ):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder
