"""Property checks of the rounding rules against exact Python references, many values
per Spark job."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from loyalmix.functions import expressions as X

cents = st.integers(min_value=-10**12, max_value=10**12).map(lambda c: Decimal(c).scaleb(-2))
finite = st.floats(min_value=-1e9, max_value=1e9, allow_nan=False, allow_infinity=False)


def spark_values(spark, values, schema, expr):
    df = spark.createDataFrame([(i, *v) for i, v in enumerate(values)], f"i int, {schema}")
    return [r[1] for r in df.select("i", expr).orderBy("i").collect()]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(cents, cents.filter(lambda t: t != 0)), min_size=1, max_size=200))
def test_member_ratio_matches_exact_decimal(spark, pairs):
    from decimal import localcontext

    got = spark_values(spark, pairs, "m decimal(28,2), t decimal(28,2)", X.member_ratio("m", "t"))
    with localcontext() as ctx:
        ctx.prec = 60
        want = [float((m * 100 / t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) for m, t in pairs]
    assert got == want


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(finite, st.integers(-10**15, 10**15).map(lambda k: k / 100)), min_size=1, max_size=300))
def test_round2_matches_python(spark, xs):
    got = spark_values(spark, [(x,) for x in xs], "x double", X.round2("x"))
    assert got == [round(x, 2) for x in xs]


def to_fixed_1(x: float) -> str:
    """One decimal from the exact binary value, exact ties away from zero."""
    return str(Decimal(x).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(finite, st.integers(-4000, 4000).map(lambda k: k / 4)), min_size=1, max_size=300))
def test_format_percent_matches_exact_half_up(spark, xs):
    got = spark_values(spark, [(x,) for x in xs], "x double", X.format_percent("x"))
    assert got == [to_fixed_1(x) + "%" for x in xs]
