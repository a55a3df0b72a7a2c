"""The shop's integrity rules, declared once and shared by loads and checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Allowed values of the fixed-list columns; matching is exact (case and spaces count).
SIZE_CATEGORIES = ("mini", "dwarf", "standard")
GENDERS = ("male", "female")
HEALTH_STATUSES = ("healthy", "vaccinated", "quarantine")
ORDER_STATUSES = ("new", "processing", "shipped", "delivered", "cancelled")
PAYMENT_METHODS = ("card", "cash", "transfer")
EVENT_TYPES = ("photoshoot", "birthday", "petting_zoo", "corporate", "other")
RENTAL_STATUSES = ("booked", "active", "completed", "cancelled")

CANCELLED = "cancelled"

DOMAINS = {
    "breed": {"size_category": SIZE_CATEGORIES},
    "goat": {"gender": GENDERS, "health_status": HEALTH_STATUSES},
    "order_header": {"status": ORDER_STATUSES, "payment_method": PAYMENT_METHODS},
    "rental": {"event_type": EVENT_TYPES, "status": RENTAL_STATUSES},
}

# Columns the operational schema requires, per raw table.
REQUIRED = {
    "breed": ("breed_code", "breed_name", "size_category"),
    "product_category": ("category_code", "category_name"),
    "product": ("product_code", "category_code", "product_name", "unit_price", "unit"),
    "shop_customer": ("customer_code", "email", "first_name", "last_name", "registration_date"),
    "goat": ("goat_code", "breed_code", "name", "birth_date", "gender", "health_status", "available"),
    "order_header": ("order_code", "customer_code", "order_date", "status", "payment_method", "total_amount"),
    "order_line": ("order_line_code", "order_code", "quantity", "unit_price"),
    "rental": ("rental_code", "customer_code", "goat_code", "rental_date", "return_date",
               "event_type", "rental_price", "status", "extracted_at"),
}

# Declared maximum lengths in characters; description and address are unbounded.
LENGTHS = {
    "breed": {"breed_code": 20, "breed_name": 100, "size_category": 20, "origin_country": 100},
    "product_category": {"category_code": 20, "category_name": 100, "parent_category_code": 20},
    "product": {"product_code": 20, "category_code": 20, "product_name": 150, "unit": 20},
    "shop_customer": {"customer_code": 20, "email": 150, "first_name": 80, "last_name": 80, "phone": 30},
    "goat": {"goat_code": 20, "breed_code": 20, "name": 100, "gender": 10, "color": 50,
             "health_status": 30},
    "order_header": {"order_code": 20, "customer_code": 20, "status": 30, "payment_method": 30},
    "order_line": {"order_line_code": 20, "order_code": 20, "goat_code": 20, "product_code": 20},
    "rental": {"rental_code": 20, "customer_code": 20, "goat_code": 20, "event_type": 50, "status": 20},
}


def _set(c: str) -> Column:
    """An item code counts as set when it is neither NULL nor ''."""
    return F.col(c).isNotNull() & (F.col(c) != "")


def ranges() -> dict[str, dict[str, Column]]:
    """Value ranges per table: the predicate must hold; NULL passes."""
    return {
        "product": {"unit_price": F.col("unit_price") > 0},
        "order_line": {"unit_price": F.col("unit_price") > 0, "quantity": F.col("quantity") > 0},
        "rental": {"rental_price": F.col("rental_price") > 0},
        "order_header": {"total_amount": F.col("total_amount") >= 0},
    }


def row_rules() -> dict[str, dict[str, Column]]:
    """Cross-column rules per table: the predicate must hold; NULL passes."""
    return {
        "order_line": {"item_xor": _set("goat_code") != _set("product_code")},
        "rental": {"dates_ordered": F.col("return_date") >= F.col("rental_date")},
    }


# (child table, column, parent table, parent code column)
FOREIGN_KEYS = (
    ("goat", "breed_code", "breed", "breed_code"),
    ("product", "category_code", "product_category", "category_code"),
    ("product_category", "parent_category_code", "product_category", "category_code"),
    ("order_header", "customer_code", "shop_customer", "customer_code"),
    ("rental", "customer_code", "shop_customer", "customer_code"),
    ("order_line", "order_code", "order_header", "order_code"),
    ("order_line", "goat_code", "goat", "goat_code"),
    ("rental", "goat_code", "goat", "goat_code"),
    ("order_line", "product_code", "product", "product_code"),
)

# Alternate keys: (table, value column, code column)
UNIQUE = (("breed", "breed_name", "breed_code"), ("shop_customer", "email", "customer_code"))

# Warehouse columns that hold no value twice, and surrogate or date keys with the dimension that holds them.
WAREHOUSE_PRIMARY_KEYS = {
    "dim_date": "date_key", "dim_breed": "breed_key", "dim_goat": "goat_key", "dim_customer": "customer_key",
    "dim_product_category": "category_key", "dim_product": "product_key", "bridge_order_goat": "bridge_key",
    "fact_sales": "sales_key", "fact_rental": "rental_key",
}
WAREHOUSE_UNIQUE = {
    "dim_date": "full_date", "dim_breed": "breed_code", "dim_customer": "customer_code",
    "dim_product_category": "category_code", "dim_product": "product_code",
    "fact_sales": "order_line_code", "fact_rental": "rental_code",
}
WAREHOUSE_REFERENCES = {
    "dim_goat": {"breed_key": "dim_breed"},
    "dim_product": {"category_key": "dim_product_category"},
    "bridge_order_goat": {"goat_key": "dim_goat"},
    "fact_sales": {"date_key": "dim_date", "customer_key": "dim_customer", "product_key": "dim_product",
                   "goat_key": "dim_goat"},
    "fact_rental": {"start_date_key": "dim_date", "end_date_key": "dim_date", "customer_key": "dim_customer",
                    "goat_key": "dim_goat"},
}


def is_live(status: str | Column = "status") -> Column:
    """A sale or booking counts as revenue unless it is cancelled."""
    c = F.col(status) if isinstance(status, str) else status
    return c != CANCELLED
