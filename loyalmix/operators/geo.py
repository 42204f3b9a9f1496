"""Map data of a store selection: heat points, styled markers and a density grid.

Only stores with finite coordinates are placed; KPIs and the store list are not
affected by that check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalmix import config
from loyalmix.functions.expressions import band_color, exact_amount, marker_radius, mix_band
from loyalmix.operators.stores import geolocated


def heat_points(selection: DataFrame) -> DataFrame:
    """Position of each located store weighted by mix / 100 (not clamped)."""
    return geolocated(selection).select(
        "store_id", "lat", "lng", (F.col("mix") / F.lit(100.0)).alias("weight")
    )


def marker_features(selection: DataFrame) -> DataFrame:
    """Position, band colour and sales-scaled radius of each located store."""
    band = mix_band("mix")
    return geolocated(selection).select(
        "store_id",
        "lat",
        "lng",
        band.alias("band"),
        band_color(band).alias("color"),
        marker_radius("amt_daily", "amt").alias("radius"),
    )


def heat_grid(selection: DataFrame, cell: float = config.DEFAULT_HEAT_CELL_DEG) -> DataFrame:
    """Summed heat weights and store counts per occupied cell of a fixed degree grid.

    Cells are ``floor(lat / cell)`` and ``floor(lng / cell)``. Weights are summed as
    exact decimals of the mixes and divided by 100 once, so the sum does not depend on
    row order.
    """
    if not cell > 0:
        raise ValueError("cell size must be positive")
    located = geolocated(selection)
    return located.groupBy(
        F.floor(F.col("lat") / F.lit(cell)).cast("long").alias("lat_cell"),
        F.floor(F.col("lng") / F.lit(cell)).cast("long").alias("lng_cell"),
    ).agg(
        (F.sum(exact_amount("mix")).cast("double") / F.lit(100.0)).alias("weight_sum"),
        F.count(F.lit(1)).cast("long").alias("store_count"),
    )
