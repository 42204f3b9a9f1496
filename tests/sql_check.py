"""Compare a Spark DataFrame with a reference SQL query run by DuckDB over the same
Parquet tables."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb

TABLES = ("kiosk_orders", "shop", "shop_config", "shops_area", "prior_store_daily", "prior_overall_daily",
          "prior_sync_log")


def connect(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return float(v)
    return v


def canonical(rows):
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def same_rows(df, con, sql) -> bool:
    return canonical(df.collect()) == canonical(con.execute(sql).fetchall())
