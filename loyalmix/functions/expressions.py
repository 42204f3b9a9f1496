"""Column expressions: business dates, member tests, ratios, rounding rules, labels.

Every function returns a native Spark ``Column`` so that it stays inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from loyalmix import config

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---- time ----------------------------------------------------------------------------------


def business_date(ts: ColumnOrName, offset_hours: int = config.LOCAL_OFFSET_HOURS) -> Column:
    """Local business date of a naive-UTC timestamp at a fixed offset.

    The arithmetic stays in ``timestamp_ntz`` so the result never depends on the
    session time zone.
    """
    return F.to_date(_col(ts) + F.make_dt_interval(F.lit(0), F.lit(offset_hours)))


def local_midnight_utc(day: dt.date, offset_hours: int = config.LOCAL_OFFSET_HOURS) -> dt.datetime:
    """UTC instant (naive) at which the local date ``day`` starts."""
    return dt.datetime(day.year, day.month, day.day) - dt.timedelta(hours=offset_hours)


def ntz_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def micros_of(ts: ColumnOrName) -> Column:
    """Microseconds since 1970 of a naive-UTC timestamp, whatever the session time zone."""
    c = _col(ts)
    seconds = F.unix_date(F.to_date(c)).cast("long") * 86_400 + F.hour(c) * 3600 + F.minute(c) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("long")


def calendar_days(start: dt.date, end: dt.date) -> int:
    """Inclusive number of calendar days between two dates, at least 1."""
    return max(1, (end - start).days + 1)


def format_time(c: ColumnOrName) -> Column:
    """Second-precision text ``YYYY-MM-DD HH:MM:SS`` of a timestamp, or ISO text of a date."""
    return F.substring(_col(c).cast("string"), 1, 19)


def parse_time(c: ColumnOrName) -> Column:
    """Naive timestamp from ``YYYY-MM-DD HH:MM:SS`` text."""
    return F.to_timestamp_ntz(_col(c), F.lit("yyyy-MM-dd HH:mm:ss"))


# ---- order tests ---------------------------------------------------------------------------


def is_member(member_id: ColumnOrName) -> Column:
    """A loyalty order: the ID is non-NULL and non-empty after trimming ASCII spaces.

    Only the space character is trimmed, so a tab or an ideographic space counts as an ID.
    """
    c = _col(member_id)
    return c.isNotNull() & (F.trim(c) != F.lit(""))


def has_visible_char(code: ColumnOrName) -> Column:
    """True when a code holds a character that is not Unicode whitespace."""
    return _col(code).rlike(r"(?U)[^\s\x1c-\x1f]")


# ---- ratios and rounding ----------------------------------------------------------------------


def member_ratio(member: ColumnOrName, total: ColumnOrName) -> Column:
    """``member * 100 / total`` rounded half away from zero to 2 places, as a double.

    Computed exactly in integer hundredths of a percent from the decimal sums, so no
    intermediate rounding can move a value across a tie. NULL for a zero or NULL total.
    """
    m = _col(member)
    t = _col(total)
    # |m| * 100 / |t| in hundredths, half up: (2 * |m| * 10000 + |t|) div (2 * |t|)
    numerator = F.abs(m) * F.lit(2_000_000) + F.abs(t) * F.lit(100)
    denominator = F.abs(t) * F.lit(200)
    hundredths = F.call_function("div", numerator, denominator)
    ratio = (hundredths * F.signum(m) * F.signum(t)) / F.lit(100.0)
    missing = t.isNull() | (t == 0) | m.isNull()
    return F.when(missing, F.lit(None).cast("double")).otherwise(_unsigned_zero(ratio))


def _unsigned_zero(c: Column) -> Column:
    """0.0 for a negative zero, which would otherwise be published and shown as -0.0."""
    return F.when(c == 0, F.lit(0.0)).otherwise(c)


def rollup_mix(member: ColumnOrName, total: ColumnOrName) -> Column:
    """Member mix of re-summed amounts in double arithmetic: ``round(m / t * 10000) / 100``.

    Rounds half up like the dashboard does, and is 0 unless the total is positive.
    """
    m = _col(member)
    t = _col(total)
    return F.when(t > 0, F.floor(m / t * 10000 + 0.5) / 100).otherwise(F.lit(0.0))


def is_finite(c: ColumnOrName) -> Column:
    """Not NULL, not NaN and not infinite."""
    x = _col(c)
    return (
        x.isNotNull()
        & ~F.isnan(x)
        & (x != F.lit(float("inf")))
        & (x != F.lit(float("-inf")))
    )


def finite_or_zero(c: ColumnOrName) -> Column:
    return F.when(is_finite(c), _col(c)).otherwise(F.lit(0.0))


def _format_pattern(x: Column, pattern: str) -> Column:
    """``format_number`` with a decimal pattern (the SQL form; the Python helper only
    takes a number of places)."""
    return F.call_function("format_number", x, F.lit(pattern))


def round2(c: ColumnOrName) -> Column:
    """Round a double to 2 places from its exact binary value, exact ties to even.

    This is the rounding of Python's ``round(x, 2)``: 2.675 gives 2.67, 0.125 gives 0.12
    and 25.045 gives 25.05. NULL, NaN and infinities pass through.

    Only values with more places are formatted as text, which is slow; most amounts have two.
    """
    x = _col(c)
    formatted = _format_pattern(x, "0.00").cast("double")
    return F.when(F.rint(x * 100) / 100 == x, x).when(is_finite(x), formatted).otherwise(x)


def exact_amount(c: ColumnOrName, scale: int = 4) -> Column:
    """A double amount as a decimal, for order-independent summation."""
    return _col(c).cast(f"decimal(38,{scale})")


# ---- addresses and labels --------------------------------------------------------------------


def build_address(*parts: ColumnOrName) -> Column:
    """Join the non-NULL, non-empty parts without a separator; '' when none is left."""
    return F.concat_ws("", *[_col(p) for p in parts])


def display_address(address: ColumnOrName, name: ColumnOrName) -> Column:
    """First non-empty of the address and the store name, else ''."""
    return F.coalesce(
        F.nullif(_col(address), F.lit("")), F.nullif(_col(name), F.lit("")), F.lit("")
    )


def store_type_label(code: ColumnOrName, labels: dict[str, str] | None = None) -> Column:
    """Decode a store type code: '0' regular, '1' digital, others unchanged, NULL to ''."""
    labels = config.STORE_TYPE_LABELS if labels is None else labels
    c = _col(code)
    out = None
    for key, label in labels.items():
        out = (F.when(c == key, F.lit(label)) if out is None else out.when(c == key, F.lit(label)))
    fallback = F.coalesce(c, F.lit(""))
    return fallback if out is None else out.otherwise(fallback)


def store_number(store_id: ColumnOrName) -> Column:
    """Integer value of the trailing ASCII digits of a store ID, NULL without any.

    ``\\z`` anchors at the true end of the text (``$`` would also match before a final
    line break).
    """
    digits = F.regexp_extract(_col(store_id), r"([0-9]+)\z", 1)
    return F.when(digits == "", F.lit(None).cast("long")).otherwise(digits.try_cast("long"))


# ---- member-mix bands and map styling ------------------------------------------------------


def mix_band(mix: ColumnOrName) -> Column:
    """Band 0-9 of a mix: non-finite or below 10 is 0, 90 and above is 9, else mix // 10."""
    m = _col(mix)
    return (
        F.when(~is_finite(m) | (m < 10), F.lit(0))
        .when(m >= 90, F.lit(9))
        .otherwise(F.floor(m / 10).cast("int"))
        .cast("int")
    )


def band_color(band: ColumnOrName) -> Column:
    colors = F.array(*[F.lit(c) for c in config.MIX_BAND_COLORS])
    return F.element_at(colors, _col(band) + 1)


def band_label(band: ColumnOrName) -> Column:
    labels = F.array(*[F.lit(c) for c in config.MIX_BAND_LABELS])
    return F.element_at(labels, _col(band) + 1)


def marker_radius(
    amt_daily: ColumnOrName,
    amt: ColumnOrName,
    per_unit: float = config.MARKER_SALES_PER_UNIT,
    lo: float = config.MARKER_MIN_RADIUS,
    hi: float = config.MARKER_MAX_RADIUS,
) -> Column:
    """Marker radius: first finite of daily sales, total sales and 0, scaled and clamped."""
    v = (
        F.when(is_finite(amt_daily), _col(amt_daily))
        .when(is_finite(amt), _col(amt))
        .otherwise(F.lit(0.0))
    )
    return F.greatest(F.lit(lo), F.least(F.lit(hi), v / F.lit(per_unit)))


def bar_width(mix: ColumnOrName) -> Column:
    """Mix clamped to [0, 100]; non-finite values pass through."""
    m = _col(mix)
    return F.when(is_finite(m), F.greatest(F.lit(0.0), F.least(F.lit(100.0), m))).otherwise(m)


# ---- display formatting --------------------------------------------------------------------


def _fixed_half_up(x: Column, decimals: int, pattern: str) -> Column:
    """Text of ``x`` at ``decimals`` places, rounded from the exact binary value, ties up.

    ``format_number`` rounds the exact binary value half to even. A double lies exactly
    half-way at ``decimals`` places only when ``x * 2 ** (decimals + 1)`` is an odd
    integer (0.25 at one place, 0.0625 at three); those values are first rounded half
    away from zero with ``round``, which is exact for them.
    """
    tie_scale = {1: 4.0, 2: 8.0, 3: 16.0}[decimals]
    scaled = x * F.lit(tie_scale)
    is_tie = (scaled == F.floor(scaled)) & (F.pmod(F.floor(scaled), F.lit(2)) == 1)
    rounded = F.when(is_tie, F.round(x, decimals)).otherwise(x)
    return _format_pattern(rounded, pattern)


def format_percent(value: ColumnOrName, missing: str = "—") -> Column:
    """One decimal and '%', rounded from the exact value with exact ties up; ``missing``
    when the value is not finite."""
    v = _col(value)
    return F.when(is_finite(v), F.concat(_fixed_half_up(_unsigned_zero(v), 1, "0.0"), F.lit("%"))).otherwise(
        F.lit(missing)
    )


def format_amount(value: ColumnOrName, prefix: str = "NT$ ") -> Column:
    """``prefix`` and the amount with comma thousands groups and at most three decimals,
    rounded half away from zero; non-finite amounts are shown as 0."""
    v = finite_or_zero(value)
    return F.concat(F.lit(prefix), _fixed_half_up(v, 3, "#,##0.###"))
