"""The warehouse model: calendar, dimensions, facts and the order-goat bridge.

Functions here are pure: they take DataFrames and return the rows to add.
``martkit.plans.pipeline`` decides where they are stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions import (
    date_key,
    day_name,
    iso_weekday,
    month_name,
    ratio_round_half_up,
    second_comma_field,
)
from martkit.operators import scd2
from martkit.operators.joins import left_join_nullable
from martkit.plans.load import valid_goats
from martkit.sources.schemas import WAREHOUSE

CALENDAR_START = dt.date(2021, 1, 1)
CALENDAR_END = dt.date(2026, 12, 31)
GOAT_TRACKED = ("health_status", "available")


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    Its size is bounded by the date range (366 rows a year), never by the data.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("d")
    )
    return days.select(
        date_key("d").alias("date_key"),
        F.col("d").alias("full_date"),
        iso_weekday("d").alias("day_of_week"),
        day_name("d").alias("day_name"),
        F.dayofmonth("d").cast("smallint").alias("day_of_month"),
        F.month("d").cast("smallint").alias("month_num"),
        month_name("d").alias("month_name"),
        F.quarter("d").cast("smallint").alias("quarter"),
        F.year("d").cast("smallint").alias("year"),
        (F.weekday("d") >= 5).alias("is_weekend"),
    )


def calendar_bounds(calendar: DataFrame) -> tuple[dt.date, dt.date]:
    row = calendar.agg(F.min("full_date"), F.max("full_date")).first()
    return row[0], row[1]


def breed_rows(breeds: DataFrame) -> DataFrame:
    """Dimension rows of accepted breeds; the description is not kept."""
    return breeds.select("breed_code", "breed_name", "size_category", "origin_country")


def customer_rows(customers: DataFrame) -> DataFrame:
    """Dimension rows of accepted customers: city from the address; no phone or address."""
    return customers.select(
        "customer_code", "email", "first_name", "last_name",
        second_comma_field("address").alias("city"), "registration_date",
    )


def category_rows(categories: DataFrame) -> DataFrame:
    """Dimension rows of accepted categories with the direct parent's name inlined."""
    parent = categories.select(
        F.col("category_code").alias("__pc"), F.col("category_name").alias("parent_category_name")
    )
    return categories.join(parent, categories["parent_category_code"] == parent["__pc"], "left").select(
        "category_code", "category_name", "parent_category_code", "parent_category_name"
    )


def product_rows(products: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Dimension rows of accepted products, pointing at the category dimension."""
    cats = dim_category.select("category_code", "category_key")
    return products.join(cats, "category_code").select(
        "product_code", "category_key", "product_name", "unit_price", "unit"
    )


def valid_goat_snapshots(raw_goat: DataFrame, breeds: DataFrame) -> DataFrame:
    """Valid snapshot rows of goats whose breed is accepted; repeats collapse."""
    valid, _ = valid_goats(raw_goat)
    return valid.join(breeds.select("breed_code"), "breed_code", "left_semi").dropDuplicates(
        ["goat_code", "snapshot_date"]
    )


def goat_history(snapshots: DataFrame) -> DataFrame:
    """Goat versions from all snapshots (without surrogate keys)."""
    cols = ["goat_code", "breed_code", "name", "birth_date", "gender", "color", "health_status", "available"]
    return scd2.history(snapshots.select(*cols, "snapshot_date"), "goat_code", GOAT_TRACKED, "snapshot_date")


def sales_rows(lines: DataFrame, orders: DataFrame, calendar: DataFrame, dim_customer: DataFrame,
               dim_product: DataFrame, dim_goat: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(fact rows, lines dated outside the calendar) for accepted order lines.

    Codes are swapped for dimension keys; the goat key is the goat's current
    version. Cancelled orders are kept: the status is a fact column.
    """
    head = orders.select("order_code", "customer_code", "order_date", "payment_method",
                         F.col("status").alias("order_status"))
    joined = lines.join(head, "order_code")
    lo, hi = calendar_bounds(calendar)
    inside = F.col("order_date").between(F.lit(lo), F.lit(hi))
    outside = joined.filter(~inside).select(
        F.lit("fact_sales").alias("tbl"), F.lit("date_key").alias("col"),
        "order_line_code", "order_date",
    )
    cust = dim_customer.select("customer_code", "customer_key")
    # An order takes its customer's key before its lines join it: there are fewer orders to shuffle than lines.
    keep = lines.join(head.filter(inside).join(cust, "customer_code"), "order_code")
    prod = dim_product.select("product_code", "product_key")
    goat = dim_goat.filter("is_current").select("goat_code", "goat_key")
    # Goat lines have no product and product lines no goat: NULL keys skip those joins.
    fact = (
        left_join_nullable(left_join_nullable(keep, prod, "product_code"), goat, "goat_code")
        .select(
            "order_code", "order_line_code", date_key("order_date").alias("date_key"),
            "customer_key", "product_key", "goat_key",
            F.when(F.col("goat_code").isNotNull(), F.lit("goat")).otherwise(F.lit("product")).alias("line_type"),
            "quantity", "unit_price", "line_total", "payment_method", "order_status",
        )
    )
    return fact, outside


def goat_weight(goats: str) -> Column:
    """1 / goat lines of an order, as decimal(5,4), rounded half away from zero."""
    return (ratio_round_half_up(F.lit(10000), F.col(goats)) * F.lit(0.0001).cast("decimal(5,4)")).cast("decimal(5,4)")


def bridge_rows(goat_lines: DataFrame, dim_goat: DataFrame, per_order: DataFrame) -> DataFrame:
    """One row per accepted goat line, weighted by the goat lines of its order.

    ``per_order`` counts them (``order_code, goats``): an aggregate joined
    back, not a window, so a huge order is combined map-side.
    """
    goat = dim_goat.filter("is_current").select("goat_code", "goat_key")
    return goat_lines.join(per_order, "order_code").join(goat, "goat_code").select(
        "order_code", "order_line_code", "goat_key", goat_weight("goats").alias("weight_factor")
    )


def rental_rows(rentals: DataFrame, calendar: DataFrame, dim_customer: DataFrame,
                dim_goat: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(fact rows, bookings that start or end outside the calendar) for accepted bookings."""
    lo, hi = calendar_bounds(calendar)
    inside = F.col("rental_date").between(F.lit(lo), F.lit(hi)) & F.col("return_date").between(F.lit(lo), F.lit(hi))
    cust = dim_customer.select("customer_code", "customer_key")
    goat = dim_goat.filter("is_current").select("goat_code", "goat_key")
    outside = rentals.filter(~inside).select(
        F.lit("fact_rental").alias("tbl"),
        F.when(F.col("rental_date").between(F.lit(lo), F.lit(hi)), "end_date_key").otherwise("start_date_key").alias("col"),
        "rental_code", "rental_date", "return_date")
    fact = (
        rentals.filter(inside)
        .join(cust, "customer_code")
        .join(goat, "goat_code")
        .select(
            "rental_code",
            date_key("rental_date").alias("start_date_key"),
            date_key("return_date").alias("end_date_key"),
            "customer_key", "goat_key", "event_type",
            (F.datediff("return_date", "rental_date") + 1).cast("int").alias("rental_days"),
            "rental_price", F.col("status").alias("rental_status"),
        )
    )
    return fact, outside


def conform(df: DataFrame, table: str) -> DataFrame:
    """Columns of a warehouse table, in order and with their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in WAREHOUSE[table].fields])
