"""Runnable jobs: each takes a session and a folder of raw extracts.

An operational table is loaded by the first job that needs it, and the warehouse
refreshed by the first that reads it, once per session and state of the input
folder, under the session's checkpoint folder; later jobs read the committed
tables, until an extract is added or replaced. Every job returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.defaults import with_generated
from martkit.operators.dependencies import column_dependencies as find_dependencies
from martkit.operators.keys import current_max
from martkit.plans import analytics as A
from martkit.plans import checks as C
from martkit.plans import load as L
from martkit.plans import models as M
from martkit.plans import reconcile
from martkit.plans import reports as R
from martkit.plans.incremental import TABLES, Batches, DailyLoad
from martkit.plans.load import line_total
from martkit.plans.pipeline import OPERATIONAL_ORDER, REPORT_AS_OF, ShopPipeline
from martkit.session import checkpoint_root
from martkit.sources.raw import RAW_TABLES, RawTables
from martkit.sources.store import folder_state
from martkit.streaming import jobs as S

_LOCK = threading.RLock()
#: The store of each session and state of an input folder, and what was loaded or built there so far.
_STORES: dict[tuple[str, str], tuple[str, set[str]]] = {}


def new_run_root(spark: SparkSession, label: str = "run") -> str:
    """A fresh folder for one run, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/martkit/{label}-{uuid.uuid4().hex[:12]}"


def _key(spark: SparkSession, raw_dir: str) -> tuple[str, str]:
    return spark.sparkContext.applicationId, folder_state(spark, raw_dir)


def _loaded(spark: SparkSession, raw_dir: str, key: tuple[str, str], tables: Iterable[str]) -> ShopPipeline:
    """The store under ``key`` with the operational ``tables`` and all that they refer to."""
    with _LOCK:
        if key not in _STORES:
            _STORES[key] = new_run_root(spark, "warehouse"), set()
        root, done = _STORES[key]
        pipeline, raw, needed = ShopPipeline(spark, root), RawTables(spark, raw_dir), set(tables)
        for name in reversed(OPERATIONAL_ORDER):  # children come before their parents here
            if name in needed:
                needed.update(parent for _, parent in TABLES[name][2])
        for name in OPERATIONAL_ORDER:
            if name in needed and name not in done:
                pipeline.load_table(name, raw)
                done.add(name)
    return pipeline


def operational(spark: SparkSession, raw_dir: str) -> Callable[[str], DataFrame]:
    """The operational tables of ``raw_dir`` by name; each is loaded when it is first asked for."""
    key = _key(spark, raw_dir)
    return lambda name: _loaded(spark, raw_dir, key, [name]).operational(name)


def prepared(spark: SparkSession, raw_dir: str) -> ShopPipeline:
    """The loaded and refreshed warehouse for ``raw_dir`` in this session."""
    key = _key(spark, raw_dir)
    with _LOCK:
        pipeline = _loaded(spark, raw_dir, key, OPERATIONAL_ORDER)
        done = _STORES[key][1]
        if "warehouse" not in done:
            pipeline.refresh(RawTables(spark, raw_dir))
            done.add("warehouse")
    return pipeline


# -- loads ------------------------------------------------------------------

def load_breed(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Accepted breeds, as written to the operational store."""
    return operational(spark, raw_dir)("breed")


def load_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    return operational(spark, raw_dir)("product_category")


def load_product(spark: SparkSession, raw_dir: str) -> DataFrame:
    return operational(spark, raw_dir)("product")


def load_customer(spark: SparkSession, raw_dir: str) -> DataFrame:
    return operational(spark, raw_dir)("customer")


def load_goat(spark: SparkSession, raw_dir: str) -> DataFrame:
    return operational(spark, raw_dir)("goat")


def load_order_header(spark: SparkSession, raw_dir: str) -> DataFrame:
    return operational(spark, raw_dir)("order_header")


def load_order_line(spark: SparkSession, raw_dir: str) -> DataFrame:
    return operational(spark, raw_dir)("order_line")


def load_rental(spark: SparkSession, raw_dir: str) -> DataFrame:
    return operational(spark, raw_dir)("rental")


def audit_operational(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _loaded(spark, raw_dir, _key(spark, raw_dir), OPERATIONAL_ORDER).audit_operational()


def load_operational(spark: SparkSession, raw_dir: str) -> DataFrame:
    """A whole load into a fresh store: eight tables, quarantine, then counts."""
    pipeline = ShopPipeline(spark, new_run_root(spark, "load"))
    return pipeline.load(RawTables(spark, raw_dir))


def load_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How many raw rows were accepted, rejected, superseded, invalid or repeated, per table."""
    return reconcile.load_reconciliation(RawTables(spark, raw_dir), prepared(spark, raw_dir))


# -- warehouse --------------------------------------------------------------

def warehouse_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """A whole load and warehouse build into a fresh store, then counts."""
    pipeline = ShopPipeline(spark, new_run_root(spark, "refresh"))
    raw = RawTables(spark, raw_dir)
    pipeline.load(raw)
    return pipeline.refresh(raw)


def incremental_warehouse(spark: SparkSession, raw_dir: str,
                          ends: tuple[dt.date, ...] = (dt.date(2025, 4, 30), dt.date(2025, 8, 31))) -> DataFrame:
    """Every fact after loads up to each day of ``ends`` and of the rest, with the batch that brought it.

    The warehouse is refreshed after each load. Keys only grow, so a fact's
    batch follows from its key and the largest keys after each refresh.
    """
    daily = DailyLoad(spark, new_run_root(spark, "batches"))
    facts = {"fact_sales": "sales_key", "fact_rental": "rental_key"}
    last_keys = {fact: [] for fact in facts}
    for through in (*ends, None):
        daily.run(raw_dir, through)
        for fact, key in facts.items():
            last_keys[fact].append(current_max(daily.pipeline.warehouse(fact), key))
    return daily.pipeline.facts_by_batch(last_keys)


def reset_and_reload(spark: SparkSession, raw_dir: str, good_until: dt.date = dt.date(2025, 6, 30)) -> DataFrame:
    """Load and build, recreate all tables empty, and start over from extracts up to ``good_until``.

    Returns each table's row counts before, between and after.
    """
    shop = ShopPipeline(spark, new_run_root(spark, "reset"))
    counts = []
    for step, raw in (("before", RawTables(spark, raw_dir)), ("after", Batches(spark, raw_dir, None, good_until))):
        if counts:
            counts.append(shop.reset().withColumnRenamed("rows", "rows_reset").checkpoint())
        loaded = shop.load(raw).withColumn("store", F.lit("operational"))
        built = shop.refresh(raw).withColumn("store", F.lit("warehouse"))
        counts.append(loaded.unionByName(built).withColumnRenamed("rows", f"rows_{step}").checkpoint())
    before, reset, after = counts
    return before.join(reset, "tbl").join(after, ["store", "tbl"]).select("store", "tbl", "rows_before", "rows_reset", "rows_after")


def audit_warehouse(spark: SparkSession, raw_dir: str) -> DataFrame:
    return prepared(spark, raw_dir).audit_warehouse()


def dim_breed(spark: SparkSession, raw_dir: str) -> DataFrame:
    return prepared(spark, raw_dir).warehouse("dim_breed").select(
        "breed_key", "breed_code", "breed_name", "size_category", "origin_country")


def dim_goat_scd2(spark: SparkSession, raw_dir: str) -> DataFrame:
    return prepared(spark, raw_dir).dim_goat_view()


def dim_customer(spark: SparkSession, raw_dir: str) -> DataFrame:
    return prepared(spark, raw_dir).warehouse("dim_customer").select(
        "customer_code", "email", "first_name", "last_name", "city", "registration_date")


def dim_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    return prepared(spark, raw_dir).warehouse("dim_product_category").select(
        "category_code", "category_name", "parent_category_code", "parent_category_name")


def dim_product(spark: SparkSession, raw_dir: str) -> DataFrame:
    p = prepared(spark, raw_dir)
    cats = p.warehouse("dim_product_category").select("category_key", "category_code")
    return p.warehouse("dim_product").join(cats, "category_key").select(
        "product_code", "category_code", "product_name", "unit_price", "unit")


def fact_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    return prepared(spark, raw_dir).fact_sales_view()


def fact_rental(spark: SparkSession, raw_dir: str) -> DataFrame:
    return prepared(spark, raw_dir).fact_rental_view()


def bridge_weights(spark: SparkSession, raw_dir: str) -> DataFrame:
    return prepared(spark, raw_dir).bridge_view()


# -- reports ----------------------------------------------------------------

def available_catalog(spark: SparkSession, raw_dir: str) -> DataFrame:
    op = operational(spark, raw_dir)
    return R.available_catalog(op("goat"), op("breed"), REPORT_AS_OF)


def customer_spend(spark: SparkSession, raw_dir: str) -> DataFrame:
    op = operational(spark, raw_dir)
    return R.customer_spend(op("customer"), op("order_header"), op("order_line"), op("rental"))


def monthly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    op = operational(spark, raw_dir)
    return R.monthly_revenue(op("order_header"), op("order_line"), op("rental"))


def rental_utilization(spark: SparkSession, raw_dir: str) -> DataFrame:
    op = operational(spark, raw_dir)
    return R.rental_utilization(op("goat"), op("breed"), op("rental"))


def category_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    op = operational(spark, raw_dir)
    return R.category_sales(op("order_header"), op("order_line"), op("product"), op("product_category"))


def sales_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = prepared(spark, raw_dir).warehouse
    return R.sales_rollup(wh("fact_sales"), wh("dim_date"))


def distinct_buyers_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = prepared(spark, raw_dir).warehouse
    return R.distinct_buyers_rollup(wh("fact_sales"), wh("dim_date"))


def rental_seasonality(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = prepared(spark, raw_dir).warehouse
    return R.rental_seasonality(wh("fact_rental"), wh("dim_date"))


def breed_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = prepared(spark, raw_dir).warehouse
    return R.breed_revenue(wh("dim_breed"), wh("dim_goat"), wh("fact_sales"), wh("fact_rental"))


def breed_revenue_corrected(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = prepared(spark, raw_dir).warehouse
    return R.breed_revenue_corrected(wh("dim_breed"), wh("dim_goat"), wh("fact_sales"), wh("fact_rental"))


def customer_ltv(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = prepared(spark, raw_dir).warehouse
    return R.customer_ltv(wh("dim_customer"), wh("fact_sales"), wh("fact_rental"))


def customer_ltv_corrected(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = prepared(spark, raw_dir).warehouse
    return R.customer_ltv_corrected(wh("dim_customer"), wh("fact_sales"), wh("fact_rental"))


def category_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = prepared(spark, raw_dir).warehouse
    return R.category_share(wh("fact_sales"), wh("dim_date"), wh("dim_product"), wh("dim_product_category"))


def nightly_run(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load, refresh the warehouse and publish the ten reports into a fresh store.

    Returns the published sales rollup. A failed load stops the run before
    any report is written.
    """
    pipeline = ShopPipeline(spark, new_run_root(spark, "nightly"))
    return pipeline.nightly(RawTables(spark, raw_dir), REPORT_AS_OF)


# -- data quality -----------------------------------------------------------

def _raw(spark: SparkSession, raw_dir: str) -> RawTables:
    checkpoint_root(spark)  # some jobs checkpoint; a fresh session may not have a folder yet
    return RawTables(spark, raw_dir)


def check_not_null(spark: SparkSession, raw_dir: str) -> DataFrame:
    return C.check_not_null(_raw(spark, raw_dir))


def check_domain(spark: SparkSession, raw_dir: str) -> DataFrame:
    return C.check_domain(_raw(spark, raw_dir))


def check_range(spark: SparkSession, raw_dir: str) -> DataFrame:
    return C.check_range(_raw(spark, raw_dir))


def check_row_rule(spark: SparkSession, raw_dir: str) -> DataFrame:
    return C.check_row_rule(_raw(spark, raw_dir))


def check_type_fit(spark: SparkSession, raw_dir: str) -> DataFrame:
    return C.check_type_fit(_raw(spark, raw_dir))


def check_foreign_key(spark: SparkSession, raw_dir: str) -> DataFrame:
    return C.check_foreign_key(_raw(spark, raw_dir))


def check_unique(spark: SparkSession, raw_dir: str) -> DataFrame:
    return C.check_unique(_raw(spark, raw_dir))


def check_primary_key(spark: SparkSession, raw_dir: str) -> DataFrame:
    return C.check_primary_key(_raw(spark, raw_dir))


def column_dependencies(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Which columns of each raw table determine which others, but for 1% of its rows.

    Shows which keys and references the extracts keep, before constraints are
    declared. Extraction times are left out: they differ between equal rows.
    """
    raw = _raw(spark, raw_dir)
    tables = {name: raw.read(name).drop("extracted_at") for name in RAW_TABLES}
    with ThreadPoolExecutor(len(tables)) as pool:  # most of a search is waiting for short Spark jobs
        found = dict(zip(tables, pool.map(find_dependencies, tables.values())))
    rules = [(name, *rule) for name, of_table in found.items() for rule in of_table]
    return spark.createDataFrame(rules, "tbl string, determinants array<string>, dependent string, exceptions bigint")


def data_quality_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every rule's findings written in detail and summarized; the load behind it holds rejected rows back.

    Findings go to ``findings/``, accepted rows to ``operational/`` and
    rejected ones to ``quarantine/``, all in a fresh store.
    """
    raw = _raw(spark, raw_dir)
    shop = ShopPipeline(spark, new_run_root(spark, "quality"))
    for name, check in C.CHECKS.items():
        shop.store.write_snapshot(f"findings/{name}", check(raw))
    shop.load(raw)
    return C.data_quality_report({name: shop.store.read(f"findings/{name}") for name in C.CHECKS})


# -- analytics --------------------------------------------------------------

def order_total_mismatch(spark: SparkSession, raw_dir: str) -> DataFrame:
    op = operational(spark, raw_dir)
    return A.order_total_mismatch(op("order_header"), op("order_line"))


def rental_overlaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    return A.rental_overlaps(operational(spark, raw_dir)("rental"))


def goat_idle_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    return A.goat_idle_gaps(operational(spark, raw_dir)("rental"))


def category_paths(spark: SparkSession, raw_dir: str) -> DataFrame:
    return A.category_paths(operational(spark, raw_dir)("product_category"))


def category_subtree_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    op = operational(spark, raw_dir)
    return A.category_subtree_sales(op("order_header"), op("order_line"), op("product"), op("product_category"))


def sales_by_health_at_sale(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = prepared(spark, raw_dir).warehouse
    return A.sales_by_health_at_sale(wh("fact_sales"), wh("dim_goat"), wh("dim_date"))


def duplicate_customer_emails(spark: SparkSession, raw_dir: str) -> DataFrame:
    return A.duplicate_customer_emails(_raw(spark, raw_dir).shop_customer)


def goat_age_at_rental(spark: SparkSession, raw_dir: str) -> DataFrame:
    op = operational(spark, raw_dir)
    return A.goat_age_at_rental(op("rental"), op("goat"))


def late_arrivals(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = _raw(spark, raw_dir)
    return A.late_arrivals(raw.order_header, raw.rental)


def status_transitions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return A.status_transitions(_raw(spark, raw_dir).order_header)


def goat_snapshot_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    return A.goat_snapshot_changes(_raw(spark, raw_dir).goat)


def cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    op = operational(spark, raw_dir)
    return A.cohort_retention(op("customer"), op("order_header"), op("order_line"))


def rfm_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    op = operational(spark, raw_dir)
    return A.rfm_scores(op("order_header"), op("order_line"))


def basket_pairs(spark: SparkSession, raw_dir: str) -> DataFrame:
    op = operational(spark, raw_dir)
    return A.basket_pairs(op("order_header"), op("order_line"))


def top_customers_by_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    op = operational(spark, raw_dir)
    return A.top_customers_by_year(op("order_header"), op("order_line"))


def revenue_running_total(spark: SparkSession, raw_dir: str) -> DataFrame:
    op = operational(spark, raw_dir)
    return A.revenue_running_total(op("order_header"), op("order_line"))


def yoy_root_category_growth(spark: SparkSession, raw_dir: str) -> DataFrame:
    op = operational(spark, raw_dir)
    return A.yoy_root_category_growth(op("order_header"), op("order_line"), op("product"), op("product_category"))


def discount_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    op = operational(spark, raw_dir)
    prices, _ = L.valid_products(_raw(spark, raw_dir).product)
    return A.discount_by_category(op("order_header"), op("order_line"), op("product"), op("product_category"), prices)


def revenue_restatement(spark: SparkSession, raw_dir: str) -> DataFrame:
    op, raw = operational(spark, raw_dir), _raw(spark, raw_dir)
    return A.revenue_restatement(op("order_header"), op("order_line"), op("rental"),
                                 L.valid_orders(raw.order_header)[0], L.valid_rentals(raw.rental)[0])


def order_backlog_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return A.order_backlog_monthly(_raw(spark, raw_dir).order_header)


def goats_out_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    op = operational(spark, raw_dir)
    return A.goats_out_daily(op("rental"), op("goat"))


def payment_mix_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    op = operational(spark, raw_dir)
    return A.payment_mix_monthly(op("order_header"), op("order_line"))


def weekend_revenue_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = prepared(spark, raw_dir).warehouse
    return A.weekend_revenue_share(wh("fact_sales"), wh("dim_date"))


def city_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = prepared(spark, raw_dir).warehouse
    return A.city_revenue(wh("dim_customer"), wh("fact_sales"), wh("fact_rental"))


def approx_distinct_customers_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    op = operational(spark, raw_dir)
    return A.approx_distinct_customers_monthly(op("order_header"), op("order_line"))


def approx_line_value_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    op = operational(spark, raw_dir)
    return A.approx_line_value_quantiles(op("order_header"), op("order_line"))


def approx_top_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    op = operational(spark, raw_dir)
    return A.approx_top_products(op("order_header"), op("order_line"))


def sample_monthly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    op = operational(spark, raw_dir)
    return A.sample_monthly_revenue(op("order_header"), op("order_line"))


# -- maintenance ------------------------------------------------------------

def generated_column(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each distinct raw order line with its derived line total (quantity x unit price)."""
    lines = _raw(spark, raw_dir).order_line.dropDuplicates()
    return with_generated(lines, "line_total", line_total()).select(
        "order_line_code", "extracted_at", "quantity", "unit_price", "line_total")


def upsert_order_status(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Loaded orders updated from their latest valid extract, committed as a new snapshot."""
    pipeline = ShopPipeline(spark, new_run_root(spark, "orders"))
    raw = _raw(spark, raw_dir)
    pipeline.load(raw)
    return pipeline.apply_order_updates(raw.order_header)


def write_partitioned_facts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Facts laid out by year and month; returns rows per written month."""
    return prepared(spark, raw_dir).publish_partitioned_facts()


# -- streams ----------------------------------------------------------------

def stream_order_lines_dedup(spark: SparkSession, raw_dir: str) -> DataFrame:
    return S.order_lines_dedup(spark, raw_dir, new_run_root(spark, "stream"))


def stream_order_status_latest(spark: SparkSession, raw_dir: str) -> DataFrame:
    return S.order_status_latest(spark, raw_dir, new_run_root(spark, "stream"))


def stream_daily_bookings(spark: SparkSession, raw_dir: str) -> DataFrame:
    return S.daily_bookings(spark, raw_dir, new_run_root(spark, "stream"))


def stream_quarantine_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    return S.quarantine_lines(spark, raw_dir, new_run_root(spark, "stream"))


def stream_rental_late_drop(spark: SparkSession, raw_dir: str) -> DataFrame:
    return S.rental_weeks_with_watermark(spark, raw_dir, new_run_root(spark, "stream"))


def stream_customer_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    return S.customer_changes(spark, raw_dir, new_run_root(spark, "stream"))


def stream_goat_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    return S.goat_history(spark, raw_dir, new_run_root(spark, "stream"), operational(spark, raw_dir)("breed"))


def stream_monthly_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    op = operational(spark, raw_dir)
    return S.monthly_sales(spark, raw_dir, new_run_root(spark, "stream"), op("customer"), op("goat"), op("product"))


# -- models -----------------------------------------------------------------

def rental_price_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Predicted prices of accepted 2025 bookings; the fitted model is saved with the run."""
    root = new_run_root(spark, "model")
    return M.rental_price_model(operational(spark, raw_dir)("rental"), f"{root}/rental_price_model")


def rental_cancellation_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cancellation chance of valid 2025 bookings; the fitted model is saved with the run."""
    root = new_run_root(spark, "model")
    return M.rental_cancellation_model(_raw(spark, raw_dir).rental, f"{root}/rental_cancellation_model")


def monthly_demand_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    op = operational(spark, raw_dir)
    return M.monthly_demand_forecast(op("order_header"), op("order_line"), op("product"), op("product_category"))


def customer_segments(spark: SparkSession, raw_dir: str) -> DataFrame:
    op = operational(spark, raw_dir)
    root = new_run_root(spark, "model")
    return M.customer_segments(op("order_header"), op("order_line"), f"{root}/customer_segments")


def incremental_daily_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    """All daily batches of the raw extracts, in extraction order, into a fresh store; then counts."""
    return DailyLoad(spark, new_run_root(spark, "daily")).run(raw_dir)


def dim_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The calendar dimension as stored in the warehouse."""
    return prepared(spark, raw_dir).warehouse("dim_date")
