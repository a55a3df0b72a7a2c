"""Exact money arithmetic.

Spark rounds decimal division to a fixed scale before any later ``round``,
which can round twice. These helpers work in whole cents with integral
division, so a result is rounded half away from zero exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def cents(amount: Column | str) -> Column:
    """A two-place decimal amount as whole cents, decimal(38,0)."""
    return (_c(amount) * 100).cast("decimal(38,0)")


def ratio_round_half_up(numerator: Column, denominator: Column) -> Column:
    """Integral numerator / denominator, rounded half away from zero.

    NULL when the denominator is 0 or either side is NULL.
    """
    n = numerator.cast("decimal(38,0)")
    d = denominator.cast("decimal(38,0)")
    an, ad = F.abs(n), F.abs(d)
    # floor((2|n| + |d|) / 2|d|) is |n/d| rounded half up; ``div`` is exact.
    q = F.call_function("div", (an * 2 + ad).cast("decimal(38,0)"), (ad * 2).cast("decimal(38,0)"))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(ad == 0, F.lit(None)).otherwise(signed).cast("decimal(38,0)")


def to_decimal_2(whole_cents: Column, precision: int) -> Column:
    """Whole cents as a decimal(precision, 2) amount."""
    return (whole_cents.cast("decimal(38,0)") * F.lit(0.01).cast("decimal(3,2)")).cast(
        f"decimal({precision},2)"
    )


def mean_2dp(total: Column | str, count: Column | str, precision: int = 16) -> Column:
    """total / count for a two-place decimal total, rounded half up to cents."""
    return to_decimal_2(ratio_round_half_up(cents(total), _c(count)), precision)


def pct_2dp(part: Column | str, whole: Column | str, precision: int = 38) -> Column:
    """100 * part / whole to 2 places, rounded half up from the exact ratio."""
    return to_decimal_2(ratio_round_half_up(cents(part) * 10000, cents(whole)), precision)
