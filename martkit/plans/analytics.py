"""Further questions about sales, rentals, customers and the herd.

Inputs are accepted operational tables, warehouse tables or raw extracts,
as each function's docstring says. None of them pulls a group into one
task: order-dependent steps use range-partitioned slices
(``operators.sequences``), and ranks are computed per distinct value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.functions import (
    completed_years,
    month_label,
    pct_2dp,
)
from martkit.operators import hierarchy
from martkit.operators.dedup import last_per_key
from martkit.operators.sequences import count_below, next_in_order, top_k_per_group
from martkit.plans.reports import order_sales
from martkit.plans.rules import ORDER_STATUSES, is_live

AS_OF = dt.date(2026, 1, 1)


def _live_order_sales(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per live order with at least one accepted line, with its line totals."""
    return order_sales(lines).join(
        orders.filter(is_live("status")).select("order_code", "customer_code", "order_date", "payment_method"),
        "order_code",
    )


def _live_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Accepted lines of live orders, with the order's customer and date."""
    return lines.join(
        orders.filter(is_live("status")).select("order_code", "customer_code", "order_date"), "order_code"
    )


# -- orders -------------------------------------------------------------------

def order_total_mismatch(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders whose entered total differs from the sum of their accepted lines."""
    per_order = lines.groupBy("order_code").agg(F.sum("line_total").alias("lines_total"))
    return orders.join(per_order, "order_code").filter(F.col("total_amount") != F.col("lines_total")).select(
        "order_code", "status", "total_amount",
        F.col("lines_total").cast("decimal(22,2)").alias("lines_total"),
        (F.col("total_amount") - F.col("lines_total")).cast("decimal(23,2)").alias("difference"),
    )


def status_transitions(raw_orders: DataFrame) -> DataFrame:
    """Counts of status changes between consecutive extracts of the same order.

    Only rows with an exactly valid status count; exact repeats collapse.
    """
    # Extracts equal in (order, time) are copies, so collapsing on that pair
    # removes exact repeats and leaves rows uniquely ordered within an order.
    rows = raw_orders.filter(F.col("status").isin(list(ORDER_STATUSES))).select(
        "order_code", "extracted_at", "status").dropDuplicates(["order_code", "extracted_at"])
    seq = next_in_order(rows, ["order_code"], ["extracted_at"], ["status"])
    return seq.filter(F.col("next_status").isNotNull() & (F.col("next_status") != F.col("status"))).groupBy(
        F.col("status").alias("from_status"), F.col("next_status").alias("to_status")
    ).agg(F.count(F.lit(1)).alias("transitions"))


def late_arrivals(raw_orders: DataFrame, raw_rentals: DataFrame) -> DataFrame:
    """Raw order and rental rows per business month, and how many arrived late.

    A row is late when it left the shop system more than 2 days after its
    business date.
    """
    def per_month(df: DataFrame, tbl: str, day: str) -> DataFrame:
        lag = F.datediff(F.to_date("extracted_at"), F.col(day))
        return df.filter(F.col(day).isNotNull()).groupBy(
            F.lit(tbl).alias("tbl"), month_label(day).alias("month")
        ).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(lag > 2, 1)).alias("late_rows"),
            F.max(lag).cast("int").alias("max_lag_days"),
        )
    return per_month(raw_orders, "order_header", "order_date").unionByName(
        per_month(raw_rentals, "rental", "rental_date"))


def payment_mix_monthly(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Live orders and sales per month and payment method, with each method's share."""
    per = _live_order_sales(orders, lines).groupBy(
        month_label("order_date").alias("month"), "payment_method"
    ).agg(F.count(F.lit(1)).alias("orders"), F.sum("sales").cast("decimal(22,2)").alias("sales"))
    month = per.groupBy("month").agg(F.sum("sales").alias("__m"))
    return per.join(month, "month").select(
        "month", "payment_method", "orders", "sales",
        (F.col("sales").cast("double") / F.col("__m").cast("double")).alias("share"),
    )


def cohort_retention(customers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Share of each registration-month cohort active in each later month."""
    cust = customers.select("customer_code", F.trunc("registration_date", "month").alias("__cm"))
    sizes = cust.groupBy("__cm").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = _live_order_sales(orders, lines).select(
        "customer_code", F.trunc("order_date", "month").alias("__om")
    ).distinct().join(cust, "customer_code")
    months = (F.year("__om") - F.year("__cm")) * 12 + F.month("__om") - F.month("__cm")
    per = active.withColumn("months_since", months.cast("int")).filter(F.col("months_since") >= 0).groupBy(
        "__cm", "months_since").agg(F.count(F.lit(1)).alias("active_customers"))
    return per.join(sizes, "__cm").select(
        month_label("__cm").alias("cohort"), "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("share"),
    )


def rfm_scores(orders: DataFrame, lines: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 for every buying customer.

    A score is 1 + floor(5 w / N) with w the customers strictly worse on
    that measure; ties share a score.
    """
    per = _live_order_sales(orders, lines).groupBy("customer_code").agg(
        F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("sales").cast("decimal(22,2)").alias("monetary"),
    ).checkpoint(eager=True)
    n = per.count()
    # Worse recency is larger, so count the rows below the negated value.
    ranked = per.withColumn("__neg_r", -F.col("recency_days"))
    ranked = count_below(ranked, "__neg_r", "__wr")
    ranked = count_below(ranked, "frequency", "__wf")
    ranked = count_below(ranked, "monetary", "__wm")

    def score(w: str) -> Column:
        return (F.floor(F.col(w) * 5 / F.lit(n)) + 1).cast("int")

    return ranked.select(
        "customer_code", F.col("recency_days").cast("int").alias("recency_days"), "frequency", "monetary",
        score("__wr").alias("r_score"), score("__wf").alias("f_score"), score("__wm").alias("m_score"),
    )


def basket_pairs(orders: DataFrame, lines: DataFrame, min_support: float = 0.002, min_orders: int = 2) -> DataFrame:
    """Product pairs bought in the same live order, with support and confidence.

    A pair is never more frequent than either product, so pairs are only
    formed among products that alone reach the support threshold: exact,
    and the number of such products is bounded by 1 / min_support times the
    mean basket size, whatever the data volume.
    """
    live = orders.filter(is_live("status")).select("order_code")
    baskets = lines.filter(F.col("product_code").isNotNull()).join(live, "order_code", "left_semi").select(
        "order_code", "product_code").distinct().checkpoint(eager=True)
    b = baskets.select("order_code").distinct().count()
    item = baskets.groupBy("product_code").agg(F.count(F.lit(1)).alias("__item_orders"))
    frequent = item.filter((F.col("__item_orders") >= F.lit(min_support * b)) & (F.col("__item_orders") >= min_orders))
    kept = baskets.join(frequent.select("product_code"), "product_code", "left_semi")
    a = kept.select("order_code", F.col("product_code").alias("product_a"))
    c = kept.select("order_code", F.col("product_code").alias("product_b"))
    pairs = a.join(c, "order_code").filter(F.col("product_a") < F.col("product_b")).groupBy(
        "product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    pairs = pairs.filter((F.col("orders") >= F.lit(min_support * b)) & (F.col("orders") >= min_orders))
    counts_a = frequent.select(F.col("product_code").alias("product_a"), "__item_orders")
    return pairs.join(counts_a, "product_a").select(
        "product_a", "product_b", "orders",
        (F.col("orders") / F.lit(b)).cast("double").alias("support"),
        (F.col("orders") / F.col("__item_orders")).cast("double").alias("confidence"),
    )


def top_customers_by_year(orders: DataFrame, lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest live sales in each year."""
    per = _live_order_sales(orders, lines).groupBy(
        F.year("order_date").cast("int").alias("year"), "customer_code"
    ).agg(F.sum("sales").cast("decimal(22,2)").alias("sales"))
    top = top_k_per_group(per, ["year"], [F.col("sales").desc(), F.col("customer_code")], k,
                          salt="customer_code")
    return top.select("year", "rank", "customer_code", "sales")


def revenue_running_total(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Daily live sales with a running total and a trailing 28-day sum.

    After the daily aggregate there is one row per selling day (bounded by
    the calendar, not the data), which the running windows then scan.
    """
    daily = _live_order_sales(orders, lines).groupBy(F.col("order_date").alias("sale_date")).agg(
        F.sum("sales").cast("decimal(22,2)").alias("daily_sales"))
    day_no = F.datediff("sale_date", F.lit(dt.date(1970, 1, 1)))
    daily = daily.withColumn("__d", day_no)
    run = Window.orderBy("__d").rowsBetween(Window.unboundedPreceding, 0)
    trail = Window.orderBy("__d").rangeBetween(-27, 0)
    return daily.select(
        "sale_date", "daily_sales",
        F.sum("daily_sales").over(run).cast("decimal(32,2)").alias("running_total"),
        F.sum("daily_sales").over(trail).cast("decimal(32,2)").alias("trailing_28d"),
    )


def category_paths(categories: DataFrame) -> DataFrame:
    """Every category resolved to its root: root code, depth and 'Root > ... > Name' path."""
    tree = hierarchy.resolve(categories, "category_code", "parent_category_code", "category_name")
    return tree.select("category_code", F.col("root").alias("root_code"), F.col("depth").cast("int"), "path")


def yoy_root_category_growth(orders: DataFrame, lines: DataFrame, products: DataFrame,
                             categories: DataFrame) -> DataFrame:
    """Live product revenue per root category and year, with growth over the previous year."""
    roots = category_paths(categories).select("category_code", "root_code")
    per_product = _live_lines(orders, lines).filter(F.col("product_code").isNotNull()).groupBy(
        "product_code", F.year("order_date").cast("int").alias("year")).agg(F.sum("line_total").alias("__r"))
    per = per_product.join(products.select("product_code", "category_code"), "product_code").join(
        roots, "category_code").groupBy("root_code", "year").agg(F.sum("__r").cast("decimal(22,2)").alias("revenue"))
    prev = per.select("root_code", (F.col("year") + 1).alias("year"), F.col("revenue").alias("prev_revenue"))
    out = per.join(prev, ["root_code", "year"], "left")
    return out.select(
        "root_code", "year", "revenue", "prev_revenue",
        pct_2dp(F.col("revenue") - F.col("prev_revenue"), "prev_revenue", 38).alias("growth_pct"),
    )


def discount_by_category(orders: DataFrame, lines: DataFrame, products: DataFrame, categories: DataFrame,
                         price_extracts: DataFrame) -> DataFrame:
    """Discount on live product lines per root category and year, against the list price of the order date.

    ``price_extracts`` are valid product extracts. The last one up to a day
    sets that day's list price; the first one of all holds for earlier days.
    """
    daily = last_per_key(
        price_extracts.select("product_code", F.to_date("extracted_at").alias("day"), "extracted_at",
                              F.col("unit_price").alias("list_price")),
        ["product_code", "day"], ["extracted_at"])
    by_day = Window.partitionBy("product_code").orderBy("day")
    prices = daily.select("product_code", "list_price", F.col("day").alias("since"), F.lead("day").over(by_day).alias("until"))
    first = price_extracts.groupBy("product_code").agg(
        F.min_by("unit_price", "extracted_at").alias("list_price"), F.lit(None).cast("date").alias("since"),
        F.to_date(F.min("extracted_at")).alias("until"))
    prices = prices.unionByName(first)
    # One row per product and day meets the prices, however many lines a bestseller has.
    sold = _live_lines(orders, lines).filter(F.col("product_code").isNotNull()).groupBy("product_code", "order_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("units"), F.sum("line_total").alias("sold"))
    priced = sold.join(prices, "product_code").filter(
        (F.col("since").isNull() | (F.col("order_date") >= F.col("since")))
        & (F.col("until").isNull() | (F.col("order_date") < F.col("until"))))
    roots = products.select("product_code", "category_code").join(
        category_paths(categories).select("category_code", "root_code"), "category_code")
    totals = priced.join(roots, "product_code").groupBy("root_code", F.year("order_date").alias("year")).agg(
        F.sum("n").alias("lines"),
        F.sum(F.col("units").cast("decimal(20,0)") * F.col("list_price")).cast("decimal(22,2)").alias("list_value"),
        F.sum("sold").cast("decimal(22,2)").alias("sold_value"))
    return totals.withColumn("discount_pct", pct_2dp(F.col("list_value") - F.col("sold_value"), "list_value", 38))


def revenue_restatement(orders: DataFrame, lines: DataFrame, rentals: DataFrame, order_extracts: DataFrame,
                        rental_extracts: DataFrame) -> DataFrame:
    """Monthly revenue by the status as loaded, and by that of the latest valid extract.

    Orders and bookings keep the status they were loaded with, so a later
    cancellation only shows in the restated figures.
    """
    def restated(rows: DataFrame, extracts: DataFrame, code: str, day: str, amount: str, name: str) -> DataFrame:
        latest = last_per_key(extracts.select(code, "extracted_at", F.col("status").alias("latest")), [code], ["extracted_at"])
        both = rows.join(latest, code).filter(is_live("status") | is_live("latest"))
        return both.select(
            month_label(day).alias("month"),
            F.when(is_live("status"), F.col(amount)).alias(f"reported_{name}"),
            F.when(is_live("latest"), F.col(amount)).alias(f"restated_{name}"))

    totals = lines.groupBy("order_code").agg(F.sum("line_total").alias("sales"))
    sales = restated(orders.join(totals, "order_code"), order_extracts, "order_code", "order_date", "sales", "sales")
    bookings = restated(rentals, rental_extracts, "rental_code", "rental_date", "rental_price", "rentals")
    columns = {"reported_sales": 22, "restated_sales": 22, "reported_rentals": 20, "restated_rentals": 20}
    months = sales.unionByName(bookings, allowMissingColumns=True).groupBy("month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(f"decimal({p},2)").alias(c) for c, p in columns.items()])
    return months.withColumn("change", (
        F.col("restated_sales") + F.col("restated_rentals") - F.col("reported_sales") - F.col("reported_rentals")
    ).cast("decimal(24,2)"))


def order_backlog_monthly(order_extracts: DataFrame, first: dt.date = dt.date(2021, 1, 31),
                          last: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Open orders at each month end from ``first`` to ``last``, by the status known then, with their mean age in days.

    An order is open until an extract says that it is delivered or
    cancelled. Extracts with an unknown status or without a code are ignored.
    """
    day = F.to_date("extracted_at")
    known = order_extracts.filter(
        F.col("order_code").isNotNull() & F.col("status").isin(*ORDER_STATUSES) & (day <= F.lit(last)))
    # The last status of each month, so an order has no more rows than there are months.
    monthly = known.groupBy("order_code", F.trunc(F.greatest(day, F.lit(first)), "month").alias("month")).agg(
        F.max_by("status", "extracted_at").alias("status"), F.min(day).alias("day"))
    by_month = Window.partitionBy("order_code").orderBy("month")
    spells = monthly.select(
        "status", "month",
        F.coalesce(F.add_months(F.lead("month").over(by_month), -1), F.trunc(F.lit(last), "month")).alias("until"),
        F.unix_date(F.min("day").over(Window.partitionBy("order_code"))).alias("placed"))
    # Equal spells are counted before they are laid out over their months.
    counted = spells.filter(F.col("status").isin("new", "processing", "shipped")).groupBy("status", "month", "until").agg(
        F.count(F.lit(1)).alias("n"), F.sum("placed").alias("placed"))
    ends = counted.select("status", "n", "placed", F.explode(F.expr("sequence(month, until, interval 1 month)")).alias("month"))
    return ends.groupBy(F.last_day("month").alias("month_end"), "status").agg(
        F.sum("n").alias("orders"), F.sum("placed").alias("placed")).select(
        "month_end", "status", "orders",
        ((F.unix_date("month_end") * F.col("orders") - F.col("placed")) / F.col("orders")).alias("avg_age_days"))


# -- rentals ------------------------------------------------------------------

def goats_out_daily(rentals: DataFrame, goats: DataFrame) -> DataFrame:
    """Goats of each breed that live bookings hold on each day, and how many of them are booked twice or more."""
    held = rentals.filter(is_live("status")).select(
        "goat_code", F.explode(F.sequence("rental_date", "return_date")).alias("day"))
    per_goat = held.groupBy("goat_code", "day").agg(F.count(F.lit(1)).alias("bookings"))
    return per_goat.join(goats.select("goat_code", "breed_code"), "goat_code").groupBy("day", "breed_code").agg(
        F.count(F.lit(1)).alias("goats_out"), F.count_if(F.col("bookings") > 1).alias("double_booked"))


def rental_overlaps(rentals: DataFrame) -> DataFrame:
    """Pairs of live bookings that hold the same goat on a shared day.

    Each booking is matched only with bookings that start on a day it
    covers, so every candidate pair is a real overlap: the work follows the
    output, never all pairs of a goat's bookings.
    """
    live = rentals.filter(is_live("status")).select("rental_code", "goat_code", "rental_date", "return_date")
    covering = live.select(
        F.col("rental_code").alias("a_code"), "goat_code",
        F.col("rental_date").alias("a_start"), F.col("return_date").alias("a_end"),
        F.explode(F.sequence(F.col("rental_date"), F.col("return_date"))).alias("day"),
    )
    starting = live.select(
        F.col("rental_code").alias("b_code"), "goat_code",
        F.col("rental_date").alias("day"), F.col("return_date").alias("b_end"),
    )
    pairs = covering.join(starting, ["goat_code", "day"]).filter(
        (F.col("a_start") < F.col("day"))
        | ((F.col("a_start") == F.col("day")) & (F.col("a_code") < F.col("b_code")))
    )
    return pairs.select(
        "goat_code",
        F.least("a_code", "b_code").alias("rental_code_a"),
        F.greatest("a_code", "b_code").alias("rental_code_b"),
        (F.datediff(F.least("a_end", "b_end"), F.col("day")) + 1).cast("int").alias("overlap_days"),
    )


def goat_idle_gaps(rentals: DataFrame) -> DataFrame:
    """Idle days between each live booking of a goat and its next one (negative: overlap)."""
    live = rentals.filter(is_live("status")).select("goat_code", "rental_code", "rental_date", "return_date")
    seq = next_in_order(live, ["goat_code"], ["rental_date", "rental_code"], ["rental_code", "rental_date"])
    return seq.filter(F.col("next_rental_code").isNotNull()).select(
        "goat_code", "rental_code", "next_rental_code",
        (F.datediff("next_rental_date", "return_date") - 1).cast("int").alias("gap_days"),
    )


def goat_age_at_rental(rentals: DataFrame, goats: DataFrame) -> DataFrame:
    """Live bookings by event type and the goat's completed years on the rental date."""
    live = rentals.filter(is_live("status")).join(goats.select("goat_code", "birth_date"), "goat_code")
    age = F.when(F.col("birth_date") > F.col("rental_date"), F.lit(None)).otherwise(
        completed_years("birth_date", "rental_date"))
    return live.groupBy("event_type", age.cast("int").alias("age_years")).agg(
        F.count(F.lit(1)).alias("bookings"), F.sum("rental_price").cast("decimal(20,2)").alias("revenue"))


# -- herd and customers ---------------------------------------------------------

def goat_snapshot_changes(raw_goats: DataFrame) -> DataFrame:
    """Goats added, removed, changed (health or availability) and renamed per snapshot."""
    rows = raw_goats.dropDuplicates().select("goat_code", "snapshot_date", "name", "health_status", "available")
    dates = rows.select("snapshot_date").distinct()
    # One row per snapshot date: bounded by the number of snapshots.
    nxt = dates.select("snapshot_date", F.lead("snapshot_date").over(Window.orderBy("snapshot_date")).alias("__next"))
    prev_side = rows.join(F.broadcast(nxt), "snapshot_date").filter(F.col("__next").isNotNull()).select(
        "goat_code", F.col("__next").alias("snapshot_date"),
        F.col("name").alias("p_name"), F.col("health_status").alias("p_h"), F.col("available").alias("p_a"),
    )
    later = rows.join(F.broadcast(nxt.filter(F.col("__next").isNotNull()).select(
        F.col("__next").alias("snapshot_date"))), "snapshot_date", "left_semi")
    both = later.join(prev_side, ["goat_code", "snapshot_date"], "full_outer")
    here, there = F.col("name").isNotNull(), F.col("p_name").isNotNull()
    changed = here & there & (~F.col("health_status").eqNullSafe(F.col("p_h")) | ~F.col("available").eqNullSafe(F.col("p_a")))
    renamed = here & there & ~F.col("name").eqNullSafe(F.col("p_name"))
    return both.groupBy("snapshot_date").agg(
        F.count(F.when(here & ~there, 1)).alias("added"),
        F.count(F.when(~here & there, 1)).alias("removed"),
        F.count(F.when(changed, 1)).alias("changed"),
        F.count(F.when(renamed, 1)).alias("renamed"),
    )


def duplicate_customer_emails(raw_customers: DataFrame) -> DataFrame:
    """E-mails shared by several customer codes once case and outer white space are ignored."""
    key = F.lower(F.regexp_replace("email", r"(?U)^\s+|\s+$", ""))
    pairs = raw_customers.filter(F.col("email").isNotNull()).select(
        key.alias("email_key"), "customer_code").distinct()
    return pairs.groupBy("email_key").agg(
        F.count(F.lit(1)).alias("codes"), F.array_sort(F.collect_list("customer_code")).alias("customer_codes")
    ).filter(F.col("codes") >= 2)


# -- warehouse-based ------------------------------------------------------------

def sales_by_health_at_sale(fact_sales: DataFrame, dim_goat: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Live goat sales by the goat's health on the sale date, from the version valid then.

    Each line meets only the versions of its own goat (a handful per goat),
    then keeps the one whose validity covers the sale date.
    """
    lines = fact_sales.filter(is_live("order_status") & F.col("goat_key").isNotNull()).join(
        dim_date.select("date_key", F.col("full_date").alias("sale_date")), "date_key")
    goat_of = dim_goat.select("goat_key", F.col("goat_code").alias("__g"))
    lines = lines.join(goat_of, "goat_key").select("order_line_code", "__g", "sale_date", "line_total")
    versions = dim_goat.select(F.col("goat_code").alias("__g"), "valid_from", "valid_to", "health_status")
    covered = F.col("valid_from") <= F.col("sale_date")
    covered = covered & (F.col("valid_to").isNull() | (F.col("sale_date") <= F.col("valid_to")))
    matched = lines.join(versions, "__g", "left").withColumn("__ok", covered)
    picked = matched.groupBy("order_line_code", "line_total").agg(
        F.max(F.when(F.col("__ok"), F.col("health_status"))).alias("health_status"))
    return picked.groupBy(F.coalesce("health_status", F.lit("unknown")).alias("health_status")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("line_total").cast("decimal(22,2)").alias("revenue"))


def weekend_revenue_share(fact_sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Share of live sales made on Saturdays and Sundays, per year."""
    live = fact_sales.filter(is_live("order_status")).join(
        dim_date.select("date_key", "year", "is_weekend"), "date_key")
    per = live.groupBy("year").agg(
        F.sum(F.when(F.col("is_weekend"), F.col("line_total"))).alias("__we"),
        F.sum(F.when(~F.col("is_weekend"), F.col("line_total"))).alias("__wd"),
    )
    we = F.coalesce("__we", F.lit(0)).cast("decimal(22,2)")
    wd = F.coalesce("__wd", F.lit(0)).cast("decimal(22,2)")
    return per.select(
        "year", we.alias("weekend_sales"), wd.alias("weekday_sales"),
        (we.cast("double") / (we + wd).cast("double")).alias("weekend_share"),
    )


def city_revenue(dim_customer: DataFrame, fact_sales: DataFrame, fact_rental: DataFrame) -> DataFrame:
    """Live sales and rental revenue per customer city ('' and NULL are cities of their own)."""
    s = fact_sales.filter(is_live("order_status")).groupBy("customer_key").agg(F.sum("line_total").alias("__s"))
    r = fact_rental.filter(is_live("rental_status")).groupBy("customer_key").agg(F.sum("rental_price").alias("__r"))
    active = s.join(r, "customer_key", "full_outer").join(dim_customer.select("customer_key", "city"), "customer_key")
    per = active.groupBy("city").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("__s").alias("__s"), F.sum("__r").alias("__r"))
    sales = F.coalesce("__s", F.lit(0)).cast("decimal(22,2)")
    rents = F.coalesce("__r", F.lit(0)).cast("decimal(20,2)")
    return per.select("city", "customers", sales.alias("sales"), rents.alias("rentals"),
                      (sales + rents).cast("decimal(23,2)").alias("total"))


# -- approximate ----------------------------------------------------------------

def approx_distinct_customers_monthly(orders: DataFrame, lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per month (HyperLogLog++, ~1% error)."""
    return _live_order_sales(orders, lines).groupBy(month_label("order_date").alias("month")).agg(
        F.approx_count_distinct("customer_code", rsd).cast("long").alias("customers_est"))


def approx_line_value_quantiles(orders: DataFrame, lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of live line totals per year."""
    q = F.percentile_approx("line_total", [0.5, 0.9, 0.99], accuracy)
    per = _live_lines(orders, lines).groupBy(F.year("order_date").cast("int").alias("year")).agg(q.alias("__q"))
    return per.select(
        "year", *[F.col("__q")[i].cast("decimal(12,2)").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def approx_top_products(orders: DataFrame, lines: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Products on at least ``threshold`` of live product lines, with their line counts.

    Counting per product is an aggregate combined map-side, so the counts
    are exact at no extra cost; exact counts meet any error bound.
    """
    live = lines.filter(F.col("product_code").isNotNull()).join(
        orders.filter(is_live("status")).select("order_code"), "order_code", "left_semi")
    per = live.groupBy("product_code").agg(F.count(F.lit(1)).alias("lines_est")).checkpoint(eager=True)
    n = per.agg(F.sum("lines_est")).first()[0] or 0
    return per.filter(F.col("lines_est") >= F.lit(n * threshold)).select("product_code", "lines_est")


def sample_monthly_revenue(orders: DataFrame, lines: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Monthly live sales estimated from a random sample of order lines, scaled up.

    Each line is kept with probability ``fraction`` (Bernoulli sampling);
    the sampled sum divided by ``fraction`` estimates the month's sales.
    """
    sampled = lines.sample(fraction=fraction, seed=seed)
    per = _live_lines(orders, sampled).groupBy(month_label("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("sampled_lines"), F.sum("line_total").alias("__s"))
    return per.select(
        "month", "sampled_lines",
        (F.col("__s") / F.lit(fraction)).cast("decimal(22,2)").alias("est_sales"),
    )


def category_subtree_sales(orders: DataFrame, lines: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Live product sales of every category alone, and of its whole subtree.

    Categories are numbered so that a subtree is a range of numbers; sums
    over it are then differences of running totals, whatever its depth. An
    order that buys from several branches counts once above them: taking its
    categories in turn, each counts one, and the node where it meets the one
    before takes one back.
    """
    tree = hierarchy.intervals(categories, "category_code", "parent_category_code").checkpoint()
    sold = _live_lines(orders, lines).filter(F.col("product_code").isNotNull()).groupBy("order_code", "product_code").agg(
        F.sum("line_total").alias("revenue"), F.sum("quantity").alias("units"))
    placed = sold.join(products.select("product_code", "category_code"), "product_code").groupBy("order_code", "category_code").agg(
        F.sum("revenue").alias("revenue"), F.sum("units").alias("units"))
    # At most one row per order and category.
    visits = placed.join(tree.select("category_code", "first", "way"), "category_code")
    before = F.lag("way").over(Window.partitionBy("order_code").orderBy("first"))
    visits = visits.withColumn("meet", F.array_intersect("way", before)).checkpoint()
    met = visits.filter(F.size("meet") > 0).select(F.element_at("meet", -1).alias("category_code"), F.lit(-1).alias("orders"))
    own = visits.select("category_code", "revenue", "units", F.lit(1).alias("orders")).unionByName(met, allowMissingColumns=True)
    own = own.groupBy("category_code").agg(*[F.sum(c).alias(c) for c in ("revenue", "units", "orders")])

    # One row per category: bounded by the catalog, not by its sales.
    values = {c: F.coalesce(c, F.lit(0)) for c in ("revenue", "units", "orders")}
    numbered = tree.join(own, "category_code", "left").withColumns(values)
    up_to = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = numbered.select("category_code", "first", "last", F.col("revenue").alias("own"),
                             *[F.sum(c).over(up_to).alias(f"upto_{c}") for c in values], *values)
    ends = totals.select(F.col("first").alias("last"), *[F.col(f"upto_{c}").alias(f"end_{c}") for c in values])
    within = {c: F.col(f"end_{c}") - F.col(f"upto_{c}") + F.col(c) for c in values}
    return totals.join(ends, "last").select(
        "category_code", F.col("own").cast("decimal(22,2)").alias("own_revenue"),
        within["revenue"].cast("decimal(22,2)").alias("subtree_revenue"),
        within["units"].cast("long").alias("subtree_units"), within["orders"].cast("long").alias("subtree_orders"))
