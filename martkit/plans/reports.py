"""The shop's revenue, rental and customer reports.

The first five read the operational tables, the rest the warehouse.
"Live" means not cancelled: new, processing and booked count as revenue.
Line revenue is pre-aggregated per order before it meets order headers, so
the big line table is combined map-side and each join moves one row per
order rather than one per line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions import completed_months, mean_2dp, month_label, pct_2dp
from martkit.plans.rules import is_live

def _sum_or_zero(col: str, precision: int) -> F.Column:
    return F.coalesce(F.col(col), F.lit(0)).cast(f"decimal({precision},2)")


# -- operational reports ------------------------------------------------------

def available_catalog(goats: DataFrame, breeds: DataFrame, as_of: dt.date) -> DataFrame:
    """Available goats with breed details and age as '<years> y <months> m'."""
    months = completed_months("birth_date", F.lit(as_of))
    age = F.concat(F.floor(months / 12).cast("int").cast("string"), F.lit(" y "),
                   (months % 12).cast("string"), F.lit(" m"))
    return (
        goats.filter(F.col("available"))
        .join(breeds.select("breed_code", "breed_name", "size_category"), "breed_code")
        .select("goat_code", "name", "breed_name", "size_category", "gender", "color",
                "health_status", age.alias("age"))
        .orderBy(F.col("breed_name").asc_nulls_last(), F.col("name").asc_nulls_last(), "goat_code")
    )


def order_sales(lines: DataFrame) -> DataFrame:
    """Per order: goat and product line totals, all lines, and the line count."""
    goat = F.col("goat_code").isNotNull()
    return lines.groupBy("order_code").agg(
        F.sum(F.when(goat, F.col("line_total"))).alias("goat_sales"),
        F.sum(F.when(~goat, F.col("line_total"))).alias("product_sales"),
        F.sum("line_total").alias("sales"),
        F.count(F.lit(1)).alias("lines"),
    )


def customer_spend(customers: DataFrame, orders: DataFrame, lines: DataFrame, rentals: DataFrame) -> DataFrame:
    """Live sales and rental totals and counts for every customer, 0 when none.

    An order with no accepted line is not counted.
    """
    per_order = order_sales(lines).join(
        orders.filter(is_live("status")).select("order_code", "customer_code"), "order_code"
    )
    sales = per_order.groupBy("customer_code").agg(
        F.sum("sales").alias("sales_total"), F.count(F.lit(1)).alias("orders")
    )
    rents = rentals.filter(is_live("status")).groupBy("customer_code").agg(
        F.sum("rental_price").alias("rentals_total"), F.count(F.lit(1)).alias("rentals")
    )
    out = customers.select("customer_code", "first_name", "last_name", "email").join(
        sales, "customer_code", "left"
    ).join(rents, "customer_code", "left")
    st = _sum_or_zero("sales_total", 22)
    rt = _sum_or_zero("rentals_total", 20)
    return out.select(
        "customer_code",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("customer_name"),
        "email",
        st.alias("sales_total"),
        rt.alias("rentals_total"),
        (st + rt).cast("decimal(23,2)").alias("grand_total"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("rentals", F.lit(0)).cast("long").alias("rentals"),
    ).orderBy(F.col("grand_total").desc(), "customer_code")


def monthly_revenue(orders: DataFrame, lines: DataFrame, rentals: DataFrame) -> DataFrame:
    """Live revenue per month: goat sales, product sales and rentals.

    A booking counts wholly in the month it starts; idle months have no row.
    """
    per_order = order_sales(lines).join(
        orders.filter(is_live("status")).select("order_code", "order_date"), "order_code"
    )
    sales = per_order.select(
        month_label("order_date").alias("month"), "goat_sales", "product_sales",
        F.lit(None).cast("decimal(22,2)").alias("rental_revenue"),
    )
    rents = rentals.filter(is_live("status")).select(
        month_label("rental_date").alias("month"),
        F.lit(None).cast("decimal(22,2)").alias("goat_sales"),
        F.lit(None).cast("decimal(22,2)").alias("product_sales"),
        F.col("rental_price").cast("decimal(22,2)").alias("rental_revenue"),
    )
    agg = sales.unionByName(rents).groupBy("month").agg(
        F.sum("goat_sales").alias("g"), F.sum("product_sales").alias("p"), F.sum("rental_revenue").alias("r")
    )
    g, p, r = _sum_or_zero("g", 22), _sum_or_zero("p", 22), _sum_or_zero("r", 22)
    return agg.select(
        "month", g.alias("goat_sales"), p.alias("product_sales"), r.alias("rental_revenue"),
        (g + p + r).cast("decimal(24,2)").alias("total_revenue"),
    ).orderBy("month")


def rental_utilization(goats: DataFrame, breeds: DataFrame, rentals: DataFrame) -> DataFrame:
    """Live rental use of every goat; never-rented goats get 0 and NULL sums."""
    live = rentals.filter(is_live("status")).groupBy("goat_code").agg(
        F.count(F.lit(1)).alias("times_rented"),
        F.sum(F.datediff("return_date", "rental_date") + 1).alias("total_days_rented"),
        F.sum("rental_price").alias("total_rental_revenue"),
    )
    out = goats.select("goat_code", "name", "breed_code").join(
        breeds.select("breed_code", "breed_name"), "breed_code"
    ).join(live, "goat_code", "left")
    return out.select(
        "goat_code", "name", "breed_name",
        F.coalesce("times_rented", F.lit(0)).cast("long").alias("times_rented"),
        F.col("total_days_rented").cast("long").alias("total_days_rented"),
        F.col("total_rental_revenue").cast("decimal(20,2)").alias("total_rental_revenue"),
        mean_2dp("total_rental_revenue", "times_rented", 14).alias("avg_rental_price"),
    ).orderBy(F.col("times_rented").desc(), F.col("total_rental_revenue").desc_nulls_last(), "goat_code")


def category_sales(orders: DataFrame, lines: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Live product sales by top category name and sub category name.

    The top category is the direct parent, or the category itself for a root.
    """
    parent = categories.select(F.col("category_code").alias("__pc"), F.col("category_name").alias("__pn"))
    cats = categories.join(parent, categories["parent_category_code"] == parent["__pc"], "left").select(
        "category_code",
        F.coalesce(F.col("__pn"), F.col("category_name")).alias("top_category"),
        F.col("category_name").alias("sub_category"),
    )
    live_orders = orders.filter(is_live("status")).select("order_code")
    per_product = (
        lines.filter(F.col("product_code").isNotNull())
        .join(live_orders, "order_code", "left_semi")
        .groupBy("product_code")
        .agg(F.sum("quantity").alias("units"), F.sum("line_total").alias("revenue"))
    )
    named = per_product.join(products.select("product_code", "category_code"), "product_code").join(cats, "category_code")
    return named.groupBy("top_category", "sub_category").agg(
        F.count(F.lit(1)).alias("distinct_products"),
        F.sum("units").cast("long").alias("units_sold"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
    ).orderBy(F.col("revenue").desc(), "top_category", "sub_category")


# -- warehouse reports --------------------------------------------------------

def sales_rollup(fact_sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Live sales by year, quarter and line type with subtotals and a grand total.

    Rolled-up keys are NULL. With no live line there is still one
    grand-total row, with 0 transactions and NULL sums.
    """
    live = fact_sales.filter(is_live("order_status")).join(
        dim_date.select("date_key", "year", "quarter"), "date_key"
    )
    rolled = live.rollup("year", "quarter", "line_type").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("quantity").cast("long").alias("units_sold"),
        F.sum("line_total").cast("decimal(22,2)").alias("revenue"),
    )
    # Spark's rollup of no rows gives no rows; the report always has a
    # grand-total row, so an empty one is merged in (the result is tiny).
    grand = fact_sales.sparkSession.createDataFrame(
        [(None, None, None, 0, None, None)],
        "year smallint, quarter smallint, line_type string, transactions bigint, "
        "units_sold bigint, revenue decimal(22,2)",
    )
    rolled = rolled.unionByName(grand).groupBy("year", "quarter", "line_type").agg(
        F.max("transactions").alias("transactions"),
        F.max("units_sold").alias("units_sold"),
        F.max("revenue").alias("revenue"),
    )
    return rolled.select(
        F.col("year").cast("smallint").alias("year"),
        F.col("quarter").cast("smallint").alias("quarter"),
        "line_type", "transactions", "units_sold", "revenue",
        mean_2dp("revenue", "transactions", 16).alias("avg_transaction"),
    ).orderBy(F.col("year").asc_nulls_last(), F.col("quarter").asc_nulls_last(), F.col("line_type").asc_nulls_last())


def distinct_buyers_rollup(fact_sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """How many customers and orders had live sales, by year, quarter and line type with subtotals.

    A customer counts once in each subtotal. Customer keys become bits of
    bitmaps, one for each 32,768 keys, so that a subtotal merges its parts'
    bitmaps instead of moving customers again. With no live line there is
    one grand-total row of zeros.
    """
    live = fact_sales.filter(is_live("order_status")).join(dim_date.select("date_key", "year", "quarter"), "date_key")
    # An order belongs to one quarter and customer; of its line types, one stands for it in subtotals.
    orders = live.groupBy("order_code", "year", "quarter", "customer_key").agg(F.collect_set("line_type").alias("types")).select(
        "year", "quarter", "customer_key", F.posexplode("types").alias("nth", "line_type"))
    bits = orders.groupBy("year", "quarter", "line_type", F.bitmap_bucket_number("customer_key").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("customer_key")).alias("bits"),
        F.count(F.lit(1)).alias("of_type"), F.count_if(F.col("nth") == 0).alias("orders"))
    keys = ["year", "quarter", "line_type"]
    merged = bits.groupingSets([[*keys[:n], "bucket"] for n in range(4)], *keys, "bucket").agg(
        F.bitmap_count(F.bitmap_or_agg("bits")).alias("customers"), F.sum("orders").alias("orders"), F.sum("of_type").alias("of_type"))
    counts = merged.select(*keys, "customers", F.when(F.col("line_type").isNull(), F.col("orders")).otherwise(F.col("of_type")).alias("orders"))
    nothing = fact_sales.sparkSession.createDataFrame(
        [(None, None, None, 0, 0)], "year smallint, quarter smallint, line_type string, customers long, orders long")
    return counts.unionByName(nothing).groupBy(*keys).agg(
        F.sum("customers").alias("customers"), F.sum("orders").alias("orders")
    ).orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def rental_seasonality(fact_rental: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Live bookings by start month and event type, with days, revenue and mean price."""
    live = fact_rental.filter(is_live("rental_status")).join(
        dim_date.select(F.col("date_key").alias("start_date_key"), "year", "month_name", "month_num"),
        "start_date_key",
    )
    agg = live.groupBy("year", "month_num", "month_name", "event_type").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum("rental_days").cast("long").alias("total_days"),
        F.sum("rental_price").cast("decimal(20,2)").alias("revenue"),
    )
    return agg.select(
        "year", "month_name", "month_num", "event_type", "bookings", "total_days", "revenue",
        mean_2dp("revenue", "bookings", 14).alias("avg_price_per_booking"),
    ).orderBy("year", "month_num", F.col("revenue").desc(), "event_type")


def _goat_fact_totals(fact_sales: DataFrame, fact_rental: DataFrame, live_sales_only: bool):
    """Per goat version: sales sum and row count, live rental sum and row count."""
    sales = fact_sales.filter(F.col("goat_key").isNotNull())
    if live_sales_only:
        sales = sales.filter(is_live("order_status"))
    s = sales.groupBy("goat_key").agg(
        F.sum("line_total").alias("s_sum"), F.count(F.lit(1)).alias("s_n"), F.sum("quantity").alias("s_qty")
    )
    r = fact_rental.filter(is_live("rental_status")).groupBy("goat_key").agg(
        F.sum("rental_price").alias("r_sum"), F.count(F.lit(1)).alias("r_n")
    )
    return s, r


def breed_revenue(dim_breed: DataFrame, dim_goat: DataFrame, fact_sales: DataFrame,
                  fact_rental: DataFrame) -> DataFrame:
    """Sales and rental revenue per breed, multiplied as a two-fact join would.

    Joining both raw facts to one goat repeats each sale once per booking of
    that goat and vice versa; this reproduces those totals from per-goat
    aggregates, so the facts are never joined row to row. Sales of any
    status count; facts on expired goat versions do not.
    """
    current = dim_goat.filter("is_current").select("goat_key", "breed_key")
    s, r = _goat_fact_totals(fact_sales, fact_rental, live_sales_only=False)
    per_goat = current.join(s, "goat_key", "left").join(r, "goat_key", "left")
    one = F.lit(1)
    per_breed = per_goat.groupBy("breed_key").agg(
        F.sum(F.col("s_sum") * F.greatest(one, F.coalesce("r_n", F.lit(0)))).alias("sales_revenue"),
        F.sum(F.col("r_sum") * F.greatest(one, F.coalesce("s_n", F.lit(0)))).alias("rental_revenue"),
        F.sum("r_n").alias("rental_bookings"),
    )
    orders = (
        fact_sales.filter(F.col("goat_key").isNotNull()).select("goat_key", "order_code")
        .join(current, "goat_key").select("breed_key", "order_code").distinct()
        .groupBy("breed_key").agg(F.count(F.lit(1)).alias("goats_sold"))
    )
    out = per_breed.join(orders, "breed_key", "left").join(
        dim_breed.select("breed_key", "breed_name", "size_category"), "breed_key"
    )
    sr = F.coalesce("sales_revenue", F.lit(0)).cast("decimal(38,2)")
    rr = F.coalesce("rental_revenue", F.lit(0)).cast("decimal(38,2)")
    return out.select(
        "breed_name", "size_category",
        F.coalesce("goats_sold", F.lit(0)).cast("long").alias("goats_sold"),
        sr.alias("sales_revenue"),
        F.coalesce("rental_bookings", F.lit(0)).cast("long").alias("rental_bookings"),
        rr.alias("rental_revenue"),
        (sr + rr).cast("decimal(38,2)").alias("total_revenue"),
    ).orderBy(F.col("total_revenue").desc(), "breed_name")


def breed_revenue_corrected(dim_breed: DataFrame, dim_goat: DataFrame, fact_sales: DataFrame,
                            fact_rental: DataFrame) -> DataFrame:
    """Live goat sales and rentals per breed, each fact counted once, over all versions."""
    versions = dim_goat.select("goat_key", "breed_key")
    s, r = _goat_fact_totals(fact_sales, fact_rental, live_sales_only=True)
    per_breed_s = s.join(versions, "goat_key").groupBy("breed_key").agg(
        F.sum("s_qty").alias("goats_sold"), F.sum("s_sum").alias("sales_revenue")
    )
    per_breed_r = r.join(versions, "goat_key").groupBy("breed_key").agg(
        F.sum("r_n").alias("rental_bookings"), F.sum("r_sum").alias("rental_revenue")
    )
    breeds = dim_goat.filter("is_current").select("breed_key").distinct().join(
        dim_breed.select("breed_key", "breed_name", "size_category"), "breed_key"
    )
    out = breeds.join(per_breed_s, "breed_key", "left").join(per_breed_r, "breed_key", "left")
    sr = _sum_or_zero("sales_revenue", 22)
    rr = _sum_or_zero("rental_revenue", 20)
    return out.select(
        "breed_name", "size_category",
        F.coalesce("goats_sold", F.lit(0)).cast("long").alias("goats_sold"),
        sr.alias("sales_revenue"),
        F.coalesce("rental_bookings", F.lit(0)).cast("long").alias("rental_bookings"),
        rr.alias("rental_revenue"),
        (sr + rr).cast("decimal(23,2)").alias("total_revenue"),
    ).orderBy(F.col("total_revenue").desc(), "breed_name")


def _customer_fact_totals(fact_sales: DataFrame, fact_rental: DataFrame):
    """Per customer: live sales sum, rows and distinct orders; live rental sum and rows."""
    per_order = fact_sales.filter(is_live("order_status")).groupBy("customer_key", "order_code").agg(
        F.sum("line_total").alias("o_sum"), F.count(F.lit(1)).alias("o_n")
    )
    s = per_order.groupBy("customer_key").agg(
        F.sum("o_sum").alias("s_sum"), F.sum("o_n").alias("s_n"), F.count(F.lit(1)).alias("total_orders")
    )
    r = fact_rental.filter(is_live("rental_status")).groupBy("customer_key").agg(
        F.sum("rental_price").alias("r_sum"), F.count(F.lit(1)).alias("total_rentals")
    )
    return s, r


def _ltv_frame(dim_customer: DataFrame, fact_sales: DataFrame, fact_rental: DataFrame) -> DataFrame:
    s, r = _customer_fact_totals(fact_sales, fact_rental)
    return dim_customer.select(
        "customer_key", "customer_code", "first_name", "last_name", "city", "registration_date"
    ).join(s, "customer_key", "left").join(r, "customer_key", "left")


def _ltv_select(df: DataFrame, sales, rentals, precision_s: int, precision_r: int, precision_t: int) -> DataFrame:
    sl = F.coalesce(sales, F.lit(0)).cast(f"decimal({precision_s},2)")
    rl = F.coalesce(rentals, F.lit(0)).cast(f"decimal({precision_r},2)")
    return df.select(
        "customer_code",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("customer_name"),
        "city",
        F.year("registration_date").cast("int").alias("cohort_year"),
        F.coalesce("total_orders", F.lit(0)).cast("long").alias("total_orders"),
        sl.alias("sales_ltv"),
        F.coalesce("total_rentals", F.lit(0)).cast("long").alias("total_rentals"),
        rl.alias("rental_ltv"),
        (sl + rl).cast(f"decimal({precision_t},2)").alias("lifetime_value"),
    ).orderBy(F.col("lifetime_value").desc(), "customer_code")


def customer_ltv(dim_customer: DataFrame, fact_sales: DataFrame, fact_rental: DataFrame) -> DataFrame:
    """Lifetime value and cohort per customer, with sums multiplied as a two-fact join would.

    Each sales sum is repeated once per live booking and each rental sum
    once per live sale line (at least once), computed from per-customer
    aggregates rather than by joining the facts row to row.
    """
    df = _ltv_frame(dim_customer, fact_sales, fact_rental)
    one = F.lit(1)
    sales = F.col("s_sum") * F.greatest(one, F.coalesce("total_rentals", F.lit(0)))
    rentals = F.col("r_sum") * F.greatest(one, F.coalesce("s_n", F.lit(0)))
    return _ltv_select(df, sales, rentals, 38, 38, 38)


def customer_ltv_corrected(dim_customer: DataFrame, fact_sales: DataFrame, fact_rental: DataFrame) -> DataFrame:
    """Lifetime value and cohort per customer, each sale and booking counted once."""
    df = _ltv_frame(dim_customer, fact_sales, fact_rental)
    return _ltv_select(df, F.col("s_sum"), F.col("r_sum"), 22, 20, 23)


def category_share(fact_sales: DataFrame, dim_date: DataFrame, dim_product: DataFrame,
                   dim_category: DataFrame) -> DataFrame:
    """Each category's percentage of its quarter's live product revenue.

    The top category is the direct parent's name, NULL for a root.
    """
    live = fact_sales.filter(is_live("order_status") & F.col("product_key").isNotNull())
    per_product = live.groupBy("date_key", "product_key").agg(F.sum("line_total").alias("rev"))
    named = (
        per_product.join(dim_date.select("date_key", "year", "quarter"), "date_key")
        .join(dim_product.select("product_key", "category_key"), "product_key")
        .join(dim_category.select("category_key", "parent_category_name", "category_name"), "category_key")
    )
    agg = named.groupBy("year", "quarter", "parent_category_name", "category_name").agg(
        F.sum("rev").cast("decimal(22,2)").alias("revenue")
    )
    quarter = agg.groupBy("year", "quarter").agg(F.sum("revenue").alias("__q"))
    return agg.join(quarter, ["year", "quarter"]).select(
        "year", "quarter",
        F.col("parent_category_name").alias("top_category"),
        F.col("category_name").alias("sub_category"),
        "revenue",
        pct_2dp("revenue", "__q", 38).alias("pct_of_quarter_revenue"),
    ).orderBy("year", "quarter", F.col("revenue").desc(), "sub_category")
