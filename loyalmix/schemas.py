"""Declared schemas of every table the library reads or writes.

Nothing is inferred: sources are read with these schemas, and sinks are written in them.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRICE = DecimalType(18, 2)
AMOUNT = DecimalType(28, 2)


def struct_of(*fields: tuple) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in fields])


# ---- sources -------------------------------------------------------------------------

ORDERS = struct_of(
    ("order_id", LongType()),
    ("created_at", TimestampNTZType()),
    ("shop_code", StringType()),
    ("status", StringType()),
    ("price", PRICE),
    ("member_id", StringType()),
    ("updated_at", TimestampNTZType()),
)

SHOP = struct_of(("shop_code", StringType()), ("shop_name", StringType()))

SHOP_CONFIG = struct_of(("shop_code", StringType()), ("digital", IntegerType()))

SHOPS_AREA = struct_of(
    ("shopcode", StringType()),
    ("area", StringType()),
    ("addr1", StringType()),
    ("addr2", StringType()),
    ("addr3", StringType()),
    ("phone", StringType()),
    ("openingtime", StringType()),
    ("lon", DoubleType()),
    ("lat", DoubleType()),
    ("isenable", IntegerType()),
    ("isdelivery", IntegerType()),
    ("sms_addr", StringType()),
)

# ---- materialised daily tables ----------------------------------------------------------

STORE_DAILY = struct_of(
    ("biz_date", DateType()),
    ("shop_code", StringType()),
    ("store_type", StringType()),
    ("shop_name", StringType()),
    ("total_amount", AMOUNT),
    ("member_amount", AMOUNT),
    ("member_ratio", DoubleType()),
    ("order_count", LongType()),
    ("area", StringType()),
    ("addr1", StringType()),
    ("addr2", StringType()),
    ("addr3", StringType()),
    ("phone", StringType()),
    ("opening_time", StringType()),
    ("lon", DoubleType()),
    ("lat", DoubleType()),
    ("is_enable", IntegerType()),
    ("is_delivery", IntegerType()),
    ("sms_addr", StringType()),
    ("synced_at", TimestampNTZType()),
)
STORE_DAILY_COLUMNS = [f.name for f in STORE_DAILY.fields]

OVERALL_DAILY = struct_of(
    ("biz_date", DateType()),
    ("total_amount", AMOUNT),
    ("member_amount", AMOUNT),
    ("member_ratio", DoubleType()),
    ("order_count", LongType()),
    ("synced_at", TimestampNTZType()),
)
OVERALL_DAILY_COLUMNS = [f.name for f in OVERALL_DAILY.fields]

SYNC_LOG = struct_of(
    ("id", LongType()),
    ("sync_start", TimestampNTZType()),
    ("sync_end", TimestampNTZType()),
    ("date_from", DateType()),
    ("date_to", DateType()),
    ("store_rows", LongType()),
    ("overall_rows", LongType()),
)
SYNC_LOG_COLUMNS = [f.name for f in SYNC_LOG.fields]

# ---- tables left by the previous system (text dates, float amounts) -------------------

PRIOR_STORE_DAILY = struct_of(
    ("biz_date", StringType()),
    ("shop_code", StringType()),
    ("store_type", StringType()),
    ("shop_name", StringType()),
    ("total_amount", DoubleType()),
    ("member_amount", DoubleType()),
    ("member_ratio", DoubleType()),
    ("order_count", LongType()),
    ("area", StringType()),
    ("addr1", StringType()),
    ("addr2", StringType()),
    ("addr3", StringType()),
    ("phone", StringType()),
    ("opening_time", StringType()),
    ("lon", DoubleType()),
    ("lat", DoubleType()),
    ("is_enable", IntegerType()),
    ("is_delivery", IntegerType()),
    ("sms_addr", StringType()),
    ("synced_at", StringType()),
)

PRIOR_OVERALL_DAILY = struct_of(
    ("biz_date", StringType()),
    ("total_amount", DoubleType()),
    ("member_amount", DoubleType()),
    ("member_ratio", DoubleType()),
    ("order_count", LongType()),
    ("synced_at", StringType()),
)

PRIOR_SYNC_LOG = struct_of(
    ("id", LongType()),
    ("sync_start", StringType()),
    ("sync_end", StringType()),
    ("date_from", StringType()),
    ("date_to", StringType()),
    ("store_rows", LongType()),
    ("overall_rows", LongType()),
)

# ---- published export ---------------------------------------------------------------------

EXPORT_STORE = struct_of(
    ("d", StringType()),
    ("sc", StringType()),
    ("st", StringType()),
    ("sn", StringType()),
    ("ta", DoubleType()),
    ("ma", DoubleType()),
    ("mr", DoubleType()),
    ("oc", LongType()),
    ("lat", DoubleType()),
    ("lon", DoubleType()),
    ("addr", StringType()),
)
EXPORT_STORE_COLUMNS = [f.name for f in EXPORT_STORE.fields]

EXPORT_OVERALL = struct_of(
    ("d", StringType()),
    ("ta", DoubleType()),
    ("ma", DoubleType()),
    ("mr", DoubleType()),
    ("oc", LongType()),
)
EXPORT_OVERALL_COLUMNS = [f.name for f in EXPORT_OVERALL.fields]

EXPORT_META = struct_of(
    ("min_date", StringType()),
    ("max_date", StringType()),
    ("exported_at", StringType()),
    ("store_count", LongType()),
    ("day_count", LongType()),
)
EXPORT_META_COLUMNS = [f.name for f in EXPORT_META.fields]

# ---- dashboard store view --------------------------------------------------------------------

STORE_VIEW = struct_of(
    ("store_id", StringType()),
    ("address", StringType()),
    ("lat", DoubleType()),
    ("lng", DoubleType()),
    ("mix", DoubleType()),
    ("phone_mix", DoubleType()),
    ("qr_mix", DoubleType()),
    ("coupon_mix", DoubleType()),
    ("tc", LongType()),
    ("tc_daily", DoubleType()),
    ("amt", DoubleType()),
    ("amt_daily", DoubleType()),
    ("store_type", StringType()),
    ("hardware", StringType()),
    ("shop_name", StringType()),
)
STORE_VIEW_COLUMNS = [f.name for f in STORE_VIEW.fields]
