"""Column helpers on hand-picked dates, amounts and addresses."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from martkit.functions import (
    completed_months,
    completed_years,
    date_key,
    day_name,
    iso_weekday,
    mean_2dp,
    month_name,
    pct_2dp,
    second_comma_field,
)


def test_completed_months_waits_for_the_day(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 1, 31), dt.date(2024, 2, 28), 0),
         (dt.date(2024, 2, 29), dt.date(2025, 2, 28), 11),
         (dt.date(2024, 2, 29), dt.date(2025, 3, 1), 12),
         (dt.date(2022, 3, 15), dt.date(2026, 1, 1), 45),
         (dt.date(2026, 1, 1), dt.date(2026, 1, 1), 0)],
        "b date, d date, want int",
    )
    got = df.select(completed_months("b", "d").alias("m"), "want").collect()
    assert all(r.m == r.want for r in got)


def test_completed_years_leap_birthday(spark):
    df = spark.createDataFrame(
        [(dt.date(2020, 2, 29), dt.date(2021, 2, 28), 0),
         (dt.date(2020, 2, 29), dt.date(2021, 3, 1), 1),
         (dt.date(2019, 6, 10), dt.date(2024, 6, 10), 5),
         (dt.date(2019, 6, 10), dt.date(2024, 6, 9), 4)],
        "b date, d date, want int",
    )
    assert all(r.y == r.want for r in df.select(completed_years("b", "d").alias("y"), "want").collect())


def test_calendar_columns(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 10),), (dt.date(2024, 5, 6),)], "d date")
    got = df.select(date_key("d"), iso_weekday("d"), day_name("d"), month_name("d")).collect()
    assert tuple(got[0]) == (20240310, 7, "Sunday   ", "March    ")
    assert tuple(got[1]) == (20240506, 1, "Monday   ", "May      ")


def test_mean_rounds_half_away_from_zero_once(spark):
    df = spark.createDataFrame(
        [(Decimal("49.99"), 2), (Decimal("100.00"), 20001), (Decimal("-0.05"), 2), (Decimal("1.00"), 0)],
        "total decimal(22,2), n long",
    )
    got = [r[0] for r in df.select(mean_2dp("total", "n")).collect()]
    assert got == [Decimal("25.00"), Decimal("0.00"), Decimal("-0.03"), None]


def test_percentage_from_exact_ratio(spark):
    df = spark.createDataFrame([(Decimal("1.00"), Decimal("3.00")), (Decimal("1.00"), Decimal("8.00"))],
                               "a decimal(22,2), b decimal(22,2)")
    assert [r[0] for r in df.select(pct_2dp("a", "b")).collect()] == [Decimal("33.33"), Decimal("12.50")]


def test_city_is_second_comma_field(spark):
    # Made-up addresses covering no comma, one, two and extra spaces.
    df = spark.createDataFrame(
        [("1 Hill Rd, Varnholm",), ("no comma here",), ("a, Middle Town , z",), (None,), ("x,  Two  Words  ",)],
        "address string",
    )
    got = [r[0] for r in df.select(second_comma_field("address")).collect()]
    assert got == ["Varnholm", "", "Middle Town", None, "Two  Words"]


def test_blank_nullif_keeps_spaces(spark):
    from martkit.functions import blank_to_null

    df = spark.createDataFrame([("",), (" ",), (None,), ("x",)], "s string")
    assert [r[0] for r in df.select(blank_to_null(F.col("s"))).collect()] == [None, " ", None, "x"]
