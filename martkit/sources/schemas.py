"""Declared schemas of the raw extracts, the operational tables and the warehouse.

Nothing is inferred: every read names its schema, so a drifted extract
fails loudly instead of changing a column's type downstream.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S = StringType()
D = DateType()
TS = TimestampNTZType()
PRICE = DecimalType(10, 2)
TOTAL = DecimalType(12, 2)
WEIGHT = DecimalType(5, 4)

# Raw extracts, in file column order.
RAW = {
    "breed": _schema(
        ("breed_code", S), ("breed_name", S), ("size_category", S),
        ("origin_country", S), ("description", S),
    ),
    "product_category": _schema(
        ("category_code", S), ("category_name", S), ("parent_category_code", S),
    ),
    "product": _schema(
        ("product_code", S), ("category_code", S), ("product_name", S),
        ("description", S), ("unit_price", PRICE), ("unit", S), ("extracted_at", TS),
    ),
    "shop_customer": _schema(
        ("customer_code", S), ("email", S), ("first_name", S), ("last_name", S),
        ("phone", S), ("address", S), ("registration_date", D), ("extracted_at", TS),
    ),
    "goat": _schema(
        ("goat_code", S), ("breed_code", S), ("name", S), ("birth_date", D),
        ("gender", S), ("color", S), ("health_status", S), ("available", BooleanType()),
        ("snapshot_date", D),
    ),
    "order_header": _schema(
        ("order_code", S), ("customer_code", S), ("order_date", D), ("status", S),
        ("payment_method", S), ("total_amount", TOTAL), ("extracted_at", TS),
    ),
    "order_line": _schema(
        ("order_line_code", S), ("order_code", S), ("goat_code", S), ("product_code", S),
        ("quantity", IntegerType()), ("unit_price", PRICE), ("extracted_at", TS),
    ),
    "rental": _schema(
        ("rental_code", S), ("customer_code", S), ("goat_code", S), ("rental_date", D),
        ("return_date", D), ("event_type", S), ("rental_price", PRICE), ("status", S),
        ("extracted_at", TS),
    ),
}

# Operational tables: one row per business key.
OPERATIONAL = {
    "breed": _schema(
        ("breed_code", S), ("breed_name", S), ("size_category", S),
        ("origin_country", S), ("description", S),
    ),
    "product_category": _schema(
        ("category_code", S), ("category_name", S), ("parent_category_code", S),
    ),
    "product": _schema(
        ("product_code", S), ("category_code", S), ("product_name", S),
        ("description", S), ("unit_price", PRICE), ("unit", S),
    ),
    "customer": _schema(
        ("customer_code", S), ("email", S), ("first_name", S), ("last_name", S),
        ("phone", S), ("address", S), ("registration_date", D),
    ),
    "goat": _schema(
        ("goat_code", S), ("breed_code", S), ("name", S), ("birth_date", D),
        ("gender", S), ("color", S), ("health_status", S), ("available", BooleanType()),
    ),
    "order_header": _schema(
        ("order_code", S), ("customer_code", S), ("order_date", D), ("status", S),
        ("payment_method", S), ("total_amount", TOTAL),
    ),
    "order_line": _schema(
        ("order_line_code", S), ("order_code", S), ("goat_code", S), ("product_code", S),
        ("quantity", IntegerType()), ("unit_price", PRICE), ("line_total", TOTAL),
    ),
    "rental": _schema(
        ("rental_code", S), ("customer_code", S), ("goat_code", S), ("rental_date", D),
        ("return_date", D), ("event_type", S), ("rental_price", PRICE), ("status", S),
    ),
}

QUARANTINE = _schema(("tbl", S), ("rule", S), ("key", S), ("raw_row", S))

COUNTS = _schema(("tbl", S), ("rows", LongType()))

SMALLINT = ShortType()

WAREHOUSE = {
    "dim_date": _schema(
        ("date_key", IntegerType()), ("full_date", D), ("day_of_week", SMALLINT),
        ("day_name", S), ("day_of_month", SMALLINT), ("month_num", SMALLINT),
        ("month_name", S), ("quarter", SMALLINT), ("year", SMALLINT),
        ("is_weekend", BooleanType()),
    ),
    "dim_breed": _schema(
        ("breed_key", LongType()), ("breed_code", S), ("breed_name", S),
        ("size_category", S), ("origin_country", S),
    ),
    "dim_goat": _schema(
        ("goat_key", LongType()), ("goat_code", S), ("breed_key", LongType()),
        ("breed_code", S), ("name", S), ("birth_date", D), ("gender", S), ("color", S),
        ("health_status", S), ("available", BooleanType()), ("valid_from", D),
        ("valid_to", D), ("is_current", BooleanType()),
    ),
    "dim_customer": _schema(
        ("customer_key", LongType()), ("customer_code", S), ("email", S),
        ("first_name", S), ("last_name", S), ("city", S), ("registration_date", D),
    ),
    "dim_product_category": _schema(
        ("category_key", LongType()), ("category_code", S), ("category_name", S),
        ("parent_category_code", S), ("parent_category_name", S),
    ),
    "dim_product": _schema(
        ("product_key", LongType()), ("product_code", S), ("category_key", LongType()),
        ("product_name", S), ("unit_price", PRICE), ("unit", S),
    ),
    "bridge_order_goat": _schema(
        ("bridge_key", LongType()), ("order_code", S), ("order_line_code", S),
        ("goat_key", LongType()), ("weight_factor", WEIGHT),
    ),
    "fact_sales": _schema(
        ("sales_key", LongType()), ("order_code", S), ("order_line_code", S),
        ("date_key", IntegerType()), ("customer_key", LongType()),
        ("product_key", LongType()), ("goat_key", LongType()), ("line_type", S),
        ("quantity", IntegerType()), ("unit_price", PRICE), ("line_total", TOTAL),
        ("payment_method", S), ("order_status", S),
    ),
    "fact_rental": _schema(
        ("rental_key", LongType()), ("rental_code", S), ("start_date_key", IntegerType()),
        ("end_date_key", IntegerType()), ("customer_key", LongType()),
        ("goat_key", LongType()), ("event_type", S), ("rental_days", IntegerType()),
        ("rental_price", PRICE), ("rental_status", S),
    ),
}
