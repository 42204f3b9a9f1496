"""Store dimensions: names, type configuration and location/contact rows.

The three tables are keyed by store code and must hold each code at most once; a
repeated key would multiply or split sales in the joins, so jobs check the keys before
they use the tables.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalmix import schemas
from loyalmix.sources.orders import table_path


class DimensionKeyError(ValueError):
    """A store code appears more than once in a store dimension."""


@dataclass(frozen=True)
class Dimensions:
    shop: DataFrame
    shop_config: DataFrame
    shops_area: DataFrame
    checked_keys: bool = False


def read_dimensions(spark: SparkSession, root: str) -> Dimensions:
    """Read ``shop``, ``shop_config`` and ``shops_area`` from a folder of Parquet tables."""
    return Dimensions(
        shop=spark.read.schema(schemas.SHOP).parquet(table_path(root, "shop")),
        shop_config=spark.read.schema(schemas.SHOP_CONFIG).parquet(table_path(root, "shop_config")),
        shops_area=spark.read.schema(schemas.SHOPS_AREA).parquet(table_path(root, "shops_area")),
    )


def _keys(dims: Dimensions) -> DataFrame:
    return (
        dims.shop.select(F.lit("shop").alias("table_name"), F.col("shop_code").alias("code"))
        .unionByName(
            dims.shop_config.select(
                F.lit("shop_config").alias("table_name"), F.col("shop_code").alias("code")
            )
        )
        .unionByName(
            dims.shops_area.select(
                F.lit("shops_area").alias("table_name"), F.col("shopcode").alias("code")
            )
        )
    )


def dimension_key_audit(dims: Dimensions) -> DataFrame:
    """Store codes held by more than one row of a dimension table, with their row counts.

    Codes compare as exact text; NULL codes are left out since they match no order.
    """
    return (
        _keys(dims)
        .where(F.col("code").isNotNull())
        .groupBy("table_name", "code")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def checked(dims: Dimensions) -> Dimensions:
    """Fail on repeated keys; otherwise return the tables marked as checked.

    One small job counts repeated codes per table; only three summary rows reach the
    driver.
    """
    per_code = _keys(dims).groupBy("table_name", "code").agg(F.count(F.lit(1)).alias("n"))
    summary = (
        per_code.groupBy("table_name")
        .agg(F.count_if((F.col("n") > 1) & F.col("code").isNotNull()).alias("repeated"))
        .collect()
    )
    repeated = {r["table_name"]: r["repeated"] for r in summary if r["repeated"]}
    if repeated:
        examples = dimension_key_audit(dims).limit(10).collect()
        detail = ", ".join(f"{r['table_name']}:{r['code']!r}x{r['copies']}" for r in examples)
        raise DimensionKeyError(f"repeated store codes in dimension tables ({repeated}): {detail}")
    return replace(dims, checked_keys=True)


def store_types(dims: Dimensions) -> DataFrame:
    """Type code of each store, as text."""
    return dims.shop_config.select("shop_code", F.col("digital").cast("string").alias("store_type"))


def attach_store_attributes(df: DataFrame, dims: Dimensions, columns: str = "full") -> DataFrame:
    """Left-join store name, type and location onto rows keyed by ``shop_code``.

    ``columns="full"`` adds the eleven location and contact columns of the daily table;
    ``"range"`` adds only area, addr1, lon and lat. Rows without a match keep NULLs.
    The joins run after aggregation, on one row per store or store-day.
    """
    shop = dims.shop.select("shop_code", "shop_name")
    if columns == "full":
        area_cols = [
            F.col("area"),
            F.col("addr1"),
            F.col("addr2"),
            F.col("addr3"),
            F.col("phone"),
            F.col("openingtime").alias("opening_time"),
            F.col("lon"),
            F.col("lat"),
            F.col("isenable").alias("is_enable"),
            F.col("isdelivery").alias("is_delivery"),
            F.col("sms_addr"),
        ]
    elif columns == "range":
        area_cols = [F.col("area"), F.col("addr1"), F.col("lon"), F.col("lat")]
    else:
        raise ValueError(f"unknown column set {columns!r}")
    area = dims.shops_area.select(F.col("shopcode").alias("shop_code"), *area_cols)
    return (
        df.join(shop, "shop_code", "left")
        .join(store_types(dims), "shop_code", "left")
        .join(area, "shop_code", "left")
    )
