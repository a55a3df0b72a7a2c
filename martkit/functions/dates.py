"""Calendar columns, all built from Spark's JVM-side date functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def date_key(d: Column | str) -> Column:
    """The date as a yyyymmdd integer, e.g. 2024-03-05 -> 20240305."""
    d = _c(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def iso_weekday(d: Column | str) -> Column:
    """ISO day of week: Monday 1 ... Sunday 7."""
    return (F.weekday(_c(d)) + 1).cast("smallint")


def day_name(d: Column | str) -> Column:
    """Full English day name, blank-padded to 9 characters ('Monday   ')."""
    return F.rpad(F.date_format(_c(d), "EEEE"), 9, " ")


def month_name(d: Column | str) -> Column:
    """Full English month name, blank-padded to 9 characters ('May      ')."""
    return F.rpad(F.date_format(_c(d), "MMMM"), 9, " ")


def month_label(d: Column | str) -> Column:
    """Year and month as 'yyyy-MM'."""
    return F.date_format(_c(d), "yyyy-MM")


def completed_months(start: Column | str, end: Column | str) -> Column:
    """Whole months from ``start`` to ``end``.

    A month completes only when the day of month is reached: 31 January to
    28 February is 0 months, 29 February 2024 to 28 February 2025 is 11.
    """
    s, e = _c(start), _c(end)
    months = (F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)
    return (months - F.when(F.dayofmonth(e) < F.dayofmonth(s), 1).otherwise(0)).cast("int")


def completed_years(start: Column | str, end: Column | str) -> Column:
    """Whole years from ``start`` to ``end``; a year completes on the birthday.

    A 29 February birthday completes on 1 March in years without one.
    """
    s, e = _c(start), _c(end)
    before_birthday = (F.month(e) < F.month(s)) | (
        (F.month(e) == F.month(s)) & (F.dayofmonth(e) < F.dayofmonth(s))
    )
    return (F.year(e) - F.year(s) - F.when(before_birthday, 1).otherwise(0)).cast("int")
