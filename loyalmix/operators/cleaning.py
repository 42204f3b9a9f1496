"""Orders prepared for analysis: each once, codes and member IDs in one spelling."""

from __future__ import annotations

import datetime as dt
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loyalmix import config
from loyalmix.functions.expressions import business_date
from loyalmix.sources.dimensions import Dimensions

CLEAN_COLUMNS = [
    "order_id", "biz_date", "shop_code", "status", "price", "member_id", "created_at", "updated_at", "reason",
]


def clean_code(code: str | Column) -> Column:
    """A store code without outer spaces and with the letters a-z in upper case."""
    return F.translate(F.trim(code), string.ascii_lowercase, string.ascii_uppercase)


def clean_member(member_id: str | Column) -> Column:
    """A member ID without outer spaces; NULL if nothing is left. A tab is part of an ID."""
    return F.nullif(F.trim(member_id), F.lit(""))


def known_codes(dims: Dimensions) -> DataFrame:
    """Every store code that any dimension has, cleaned, once."""
    tables = dims.shop.select("shop_code"), dims.shop_config.select("shop_code"), dims.shops_area.select("shopcode")
    codes = tables[0].union(tables[1]).union(tables[2]).toDF("code")
    return codes.select(clean_code("code").alias("shop_code")).where(F.col("shop_code").isNotNull()).distinct()


def clean_orders(orders: DataFrame, dims: Dimensions, since: dt.date = config.SYNC_EPOCH) -> DataFrame:
    """One row per ``order_id``, with the ``reason`` why an order can't be used, or NULL.

    Of copies that differ, the one that changed last counts. Reasons, the first that
    applies: ``no_code``, ``unknown_code`` (no dimension has it) and ``before_start``.
    Repeated keys in the dimensions neither fail nor repeat orders.
    """
    fields = ["updated_at", "status", "price", "shop_code", "member_id", "created_at"]
    newest = orders.groupBy("order_id").agg(F.max(F.struct(*fields)).alias("o")).select("order_id", "o.*")
    cleaned = newest.withColumns({
        "biz_date": business_date("created_at"), "shop_code": clean_code("shop_code"), "member_id": clean_member("member_id"),
    })
    found = cleaned.join(known_codes(dims).withColumn("known", F.lit(True)), "shop_code", "left")
    reason = (
        F.when(F.coalesce("shop_code", F.lit("")) == "", "no_code")
        .when(F.col("known").isNull(), "unknown_code")
        .when(F.col("biz_date") < F.lit(since), "before_start")
    )
    return found.withColumn("reason", reason).select(*CLEAN_COLUMNS)
