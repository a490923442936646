"""Exact decimal measures and guarded ratios.

Spark's ``avg`` of a decimal rounds to six places before any final
rounding and ``avg`` of an integer is a double, either of which can flip the
last cent.  These helpers keep sums as decimals and divide once, rounding
half away from zero.  Divisions use ``try_divide`` so a zero denominator is
NULL instead of an ANSI error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def decimal_mean(values: Column | str, scale: int, type_name: str) -> Column:
    """Mean of the non-NULL values as an exact decimal rounded to ``scale`` places.

    NULL when every value is NULL.  Integer inputs are widened to decimals so
    the division is exact to well past the rounding position.
    """
    v = _c(values)
    quotient = F.try_divide(F.sum(v.cast("decimal(14,2)")).cast("decimal(24,2)"), F.count(v).cast("decimal(12,0)"))
    return F.round(quotient, scale).cast(type_name)


def exact_mean(total: Column | str, count: Column | str, type_name: str) -> Column:
    """total / count rounded once, half away from zero, to two places; NULL if count is 0.

    The operand types leave the quotient 15 decimals.  Wider ones would make
    Spark cut it to six before the final rounding.
    """
    quotient = F.try_divide(_c(total).cast("decimal(24,2)"), _c(count).cast("decimal(12,0)"))
    return F.round(quotient, 2).cast(type_name)


def percent(numerator: Column | str, denominator: Column | str,
            scale: int = 2, type_name: str = "decimal(7,2)") -> Column:
    """round(100 x num / den, scale); NULL when den is 0 or NULL."""
    num = _c(numerator).cast("decimal(20,0)") * F.lit(100)
    den = _c(denominator).cast("decimal(20,0)")
    return F.round(F.try_divide(num, F.nullif(den, F.lit(0))), scale).cast(type_name)


def pct_change(current: Column | str, previous: Column | str,
               type_name: str = "decimal(12,2)") -> Column:
    """round(100 x (x - prev) / prev, 2); NULL without a previous value or when it is 0."""
    cur = _c(current).cast("decimal(20,0)")
    prev = _c(previous).cast("decimal(20,0)")
    return F.round(F.try_divide((cur - prev) * F.lit(100), F.nullif(prev, F.lit(0))), 2).cast(type_name)


def per_unit(total: Column | str, units: Column | str, type_name: str = "decimal(14,2)",
             default_when_empty: Column | None = None) -> Column:
    """round(total / units, 2); ``default_when_empty`` when units is 0 (NULL otherwise)."""
    tot = _c(total)
    u = _c(units)
    ratio = F.round(F.try_divide(tot, F.nullif(u, F.lit(0)).cast("decimal(20,0)")), 2).cast(type_name)
    if default_when_empty is None:
        return ratio
    return F.when(u > 0, ratio).otherwise(default_when_empty.cast(type_name))


def median_of_cents(cents: Column | str, frequency: Column | str | None = None) -> Column:
    """Exact interpolated median of integer cents, returned as decimal(10,2).

    ``percentile`` keeps a value->count map per group, so its memory grows
    with the number of distinct prices rather than with rows, and partial
    maps are merged map-side.  The interpolated median of integers is a whole
    or half cent, which a double holds exactly, so the final rounding is
    exact.
    """
    c = _c(cents)
    if frequency is None:
        med = F.percentile(c, F.lit(0.5))
    else:
        med = F.percentile(c, F.lit(0.5), _c(frequency))
    return F.round(med.cast("decimal(20,1)") / F.lit(100), 2).cast("decimal(10,2)")


def to_cents(money: Column | str) -> Column:
    """decimal(10,2) money as an exact bigint number of cents."""
    return (_c(money) * F.lit(100)).cast("bigint")
