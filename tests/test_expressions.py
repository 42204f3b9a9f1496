"""Scalar rules: ratios, roundings, labels, store numbers, bands, radii, formatting."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loyalmix.functions import expressions as X


def values(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_member_ratio_is_exact_and_half_away_from_zero(spark):
    rows = [(Decimal("57"), Decimal("800")), (Decimal("0"), Decimal("0")), (Decimal("-10"), Decimal("-40")),
            (Decimal("100"), Decimal("50")), (Decimal("1"), Decimal("3")), (Decimal("-1"), Decimal("8")),
            (None, Decimal("5")), (Decimal("5"), None)]
    got = values(spark, rows, "m decimal(28,2), t decimal(28,2)", X.member_ratio("m", "t"))
    assert got == [7.13, None, 25.0, 200.0, 33.33, -12.5, None, None]


def test_rollup_mix_uses_double_arithmetic(spark):
    got = values(spark, [(57.0, 800.0), (0.0, 0.0), (-10.0, -40.0), (50.0, 100.0)], "m double, t double",
                 X.rollup_mix("m", "t"))
    assert got == [7.12, 0.0, 0.0, 50.0]


def test_round2_matches_python_round(spark):
    xs = [2.675, 0.125, 25.045, -2.675, 1.005, 123456.785, 0.0, None]
    got = values(spark, [(x,) for x in xs], "x double", X.round2("x"))
    assert got == [None if x is None else round(x, 2) for x in xs]


def test_round2_agrees_with_python_on_many_values(spark):
    xs = [i / 1000 + 0.0005 * (i % 3) for i in range(-3000, 3000, 7)]
    got = values(spark, [(x,) for x in xs], "x double", X.round2("x"))
    assert got == [round(x, 2) for x in xs]


def test_store_type_label(spark):
    got = values(spark, [("0",), ("1",), ("2",), (None,), ("",)], "c string", X.store_type_label("c"))
    assert got == ["一般店", "數位店", "2", "", ""]


def test_store_number(spark):
    got = values(spark, [("TWI007",), ("A1B22",), ("12A",), ("",), (None,), ("X9\n",)], "c string",
                 X.store_number("c"))
    assert got == [7, 22, None, None, None, None]


def test_mix_band(spark):
    xs = [-5.0, 9.99, math.nan, None, 10.0, 89.99, 90.0, 100.0, 200.0, math.inf]
    got = values(spark, [(x,) for x in xs], "x double", X.mix_band("x"))
    assert got == [0, 0, 0, 0, 1, 8, 9, 9, 9, 0]


def test_marker_radius(spark):
    rows = [(None, None), (90000.0, None), (150000.0, None), (450000.0, None), (None, 150000.0), (math.nan, 30.0)]
    got = values(spark, rows, "d double, a double", X.marker_radius("d", "a"))
    assert got == [6.0, 6.0, 10.0, 20.0, 10.0, 6.0]


def test_format_percent_rounds_exact_ties_up(spark):
    xs = [1.45, 0.25, None, 0.75, -0.25, 48.2758, math.nan]
    got = values(spark, [(x,) for x in xs], "x double", X.format_percent("x"))
    assert got == ["1.4%", "0.3%", "—", "0.8%", "-0.3%", "48.3%", "—"]


def test_format_amount(spark):
    xs = [1234567.891, 0.0625, 400.0, None, -1234.5]
    got = values(spark, [(x,) for x in xs], "x double", X.format_amount("x"))
    assert got == ["NT$ 1,234,567.891", "NT$ 0.063", "NT$ 400", "NT$ 0", "NT$ -1,234.5"]


def test_member_test_trims_only_spaces(spark):
    ids = [None, "", " ", "  ", "\t", "　", " M1 ", "M000000007"]
    got = values(spark, [(i,) for i in ids], "m string", X.is_member("m"))
    assert got == [False, False, False, False, True, True, True, True]


def test_visible_code(spark):
    codes = ["", " ", "\t", "　", " ", " A", "TWI001"]
    got = values(spark, [(c,) for c in codes], "c string", X.has_visible_char("c"))
    assert got == [False, False, False, False, False, True, True]


def test_build_and_display_address(spark):
    rows = [("甲市", "乙區", "1號", "North"), (None, "", None, "South"), (None, None, None, None), (" ", None, "x", "n")]
    df = spark.createDataFrame(rows, "a1 string, a2 string, a3 string, sn string")
    got = df.select(X.build_address("a1", "a2", "a3").alias("a"), "sn").select(
        "a", X.display_address("a", "sn")
    ).collect()
    assert [tuple(r) for r in got] == [("甲市乙區1號", "甲市乙區1號"), ("", "South"), ("", ""), (" x", " x")]


@pytest.mark.parametrize("offset", [8])
def test_business_date_rolls_over_at_16_utc(spark, offset):
    rows = [(X.local_midnight_utc(__import__("datetime").date(2026, 6, 1)),)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    got = df.select(X.business_date("t", offset), X.business_date(F.col("t") - F.expr("INTERVAL 1 SECOND"), offset)).first()
    assert str(got[0]) == "2026-06-01" and str(got[1]) == "2026-05-31"


def test_zero_has_no_sign(spark):
    from pyspark.sql import functions as F

    from loyalmix.functions import expressions as E

    row = spark.range(1).select(
        E.member_ratio(F.lit("0.00").cast("decimal(28,2)"), F.lit("-5.00").cast("decimal(28,2)")).alias("ratio"),
        E.format_percent(F.lit(-0.0)).alias("text"),
    ).first()
    assert (str(row.ratio), row.text) == ("0.0", "0.0%")
