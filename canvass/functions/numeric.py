"""Exact rounding and ordering helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_half_up(numerator: Column, denominator: Column, scale: int = 100,
                  places: int = 1) -> Column:
    """``scale * n / d`` rounded half up to ``places`` decimals, from integers.

    Exact for non-negative integers: ``floor((2·scale·10^p·n + d) / (2d)) / 10^p``
    (so 23 of 80 gives 28.8, where a double division would give 28.7).
    NULL when the denominator is 0 or NULL.
    """
    factor = 10 ** places
    num = F.lit(2 * scale * factor).cast("decimal(38,0)") * numerator.cast("decimal(38,0)") \
        + denominator.cast("decimal(38,0)")
    den = F.lit(2).cast("decimal(38,0)") * denominator.cast("decimal(38,0)")
    q = F.when(denominator > 0, F.call_function("div", num, den))
    return (q.cast("double") / F.lit(float(factor))).cast("double")


RATING_UNITS = 1_000_000  # ratings are summed exactly in millionths


def rating_units(rating: Column) -> Column:
    """A double rating as an exact count of millionths (its shortest decimal form)."""
    return (rating.cast("decimal(20,6)") * F.lit(RATING_UNITS)).cast("decimal(38,0)")


def mean_half_up(total: Column, count: Column, unit: int = 1, places: int = 0) -> Column:
    """Mean ``total / (unit * count)`` rounded half up to ``places`` decimals, exactly.

    ``total`` is an exact integer sum (of values scaled by ``unit``).
    """
    factor = 10 ** places
    num = F.lit(2 * factor).cast("decimal(38,0)") * total.cast("decimal(38,0)") \
        + F.lit(unit).cast("decimal(38,0)") * count.cast("decimal(38,0)")
    den = F.lit(2 * unit).cast("decimal(38,0)") * count.cast("decimal(38,0)")
    q = F.when(count > 0, F.call_function("div", num, den))
    return (q.cast("double") / F.lit(float(factor))).cast("double")


def ntz_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock ``timestamp_ntz``.

    Computed from the date and time-of-day fields alone, so the result does
    not depend on the session time zone (no daylight-saving shifts).
    """
    t = ts.cast("timestamp_ntz")
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("bigint")
    seconds = F.date_part(F.lit("SECOND"), t)             # decimal seconds with micros
    return (days * F.lit(86_400_000_000)
            + F.hour(t).cast("bigint") * F.lit(3_600_000_000)
            + F.minute(t).cast("bigint") * F.lit(60_000_000)
            + (seconds * F.lit(1_000_000)).cast("bigint"))


def hours_between(start: Column, end: Column) -> Column:
    """Hours from ``start`` to ``end`` as a double."""
    return (ntz_micros(end) - ntz_micros(start)).cast("double") / F.lit(3_600_000_000.0)


def newest_first_key(ts: Column, tiebreak: Column) -> Column:
    """Sort key whose minimum is the newest row (NULL time newest), then the
    smallest tiebreak text (NULL last)."""
    return F.struct(
        ts.isNotNull().alias("k0"),
        (-ntz_micros(ts)).alias("k1"),
        tiebreak.isNull().alias("k2"),
        tiebreak.alias("k3"),
    )


def wall_clock(value) -> Column:
    """A ``timestamp_ntz`` literal for a naive ``datetime`` (or ISO text).

    Built from the ISO text, so the session time zone never shifts it (a
    Python ``datetime`` literal would first become a zoned instant).
    """
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")
