"""Warehouse refreshes over several loads, late extracts, resets and publications."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from martkit.plans import analytics as A
from martkit.plans import jobs, reconcile
from martkit.plans.incremental import DailyLoad
from martkit.plans.pipeline import ShopPipeline
from martkit.sources.csv import CsvTables, write_text
from martkit.sources.raw import RawTables
from martkit.sources.schemas import RAW
from martkit.sources.store import folder_state


def _rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_three_batches_equal_one_build(spark, sample_dir):
    found = jobs.incremental_warehouse(spark, sample_dir).collect()
    whole = jobs.prepared(spark, sample_dir)
    codes = [(r.fact, r.code) for r in found]
    lines, bookings = (whole.warehouse(t).collect() for t in ("fact_sales", "fact_rental"))
    assert Counter(codes) == Counter([("fact_sales", r.order_line_code) for r in lines] + [("fact_rental", r.rental_code) for r in bookings])
    assert {r.batch for r in found} == {1, 2, 3}
    weights = {r.order_line_code: r.weight_factor for r in whole.warehouse("bridge_order_goat").collect()}
    assert {r.code: r.weight_factor for r in found if r.weight_factor is not None} == {
        c: w for c, w in weights.items() if ("fact_sales", c) in set(codes)}
    # A goat's version is the one that was current when the batch ended.
    ends = {1: dt.date(2025, 4, 30), 2: dt.date(2025, 8, 31), 3: dt.date(2025, 12, 31)}
    dated = [r for r in found if r.goat_valid_from]
    assert dated and all(r.goat_valid_from <= ends[r.batch] for r in dated)


def test_extracts_that_arrive_late_are_loaded(spark, sample_dir, tmp_path):
    raw = RawTables(spark, sample_dir)
    for name in RAW:
        (tmp_path / f"in/{name}.parquet").mkdir(parents=True)
    late = F.pmod(F.xxhash64("order_line_code"), F.lit(3)) == 0
    for name in RAW:
        rows = raw.read(name)
        (rows.filter(~late) if name == "order_line" else rows).write.mode("append").parquet(str(tmp_path / f"in/{name}.parquet"))
    daily = DailyLoad(spark, str(tmp_path / "store"))
    daily.run(str(tmp_path / "in"))
    raw.order_line.filter(late).write.mode("append").parquet(str(tmp_path / "in/order_line.parquet"))
    daily.run(str(tmp_path / "in"))
    whole = jobs.prepared(spark, sample_dir)
    assert _rows(daily.pipeline.operational("order_line")) == _rows(whole.operational("order_line"))
    assert daily.pipeline.warehouse("fact_sales").count() == whole.warehouse("fact_sales").count()


def test_a_reset_store_builds_like_a_new_one(spark, sample_dir):
    found = {r.tbl: r for r in jobs.reset_and_reload(spark, sample_dir).collect()}
    assert len(found) == 17 and all(r.rows_reset == 0 for r in found.values())
    whole = {r.tbl: r.rows for r in jobs.audit_warehouse(spark, sample_dir).collect()}
    assert {t: r.rows_before for t, r in found.items() if r.store == "warehouse"} == whole
    assert 0 < found["order_line"].rows_after < found["order_line"].rows_before


def test_an_absent_table_can_be_reset(spark, tmp_path):
    shop = ShopPipeline(spark, str(tmp_path / "new"))
    assert all(r.rows == 0 for r in shop.reset().collect())
    assert shop.warehouse("fact_sales").schema["line_total"].dataType.simpleString() == "decimal(12,2)"


def test_unchanged_months_keep_their_files(spark, sample_dir, tmp_path):
    shop = ShopPipeline(spark, str(tmp_path / "store"))
    source = jobs.prepared(spark, sample_dir)
    for t in ("dim_date", "fact_rental", "fact_sales"):
        shop.store.write_snapshot(f"warehouse/{t}", source.warehouse(t))
    shop.publish_partitioned_facts()
    files = lambda: set(folder_state(spark, f"{shop.store.root}/published/fact_sales").split("\n"))
    before = files()
    shop.publish_partitioned_facts()
    assert files() == before
    one = shop.warehouse("fact_sales").orderBy("sales_key").limit(1).withColumns({
        "sales_key": F.lit(10**9).cast("long"), "order_line_code": F.lit("OL-new")})
    shop.store.append("warehouse/fact_sales", one.checkpoint())
    counts = shop.publish_partitioned_facts()
    months = {line.split("year_month=")[1][:7] for line in before ^ files() if "year_month=" in line}
    assert len(months) == 1
    assert _rows(shop.published("fact_sales").drop("year_month")) == _rows(shop.warehouse("fact_sales"))
    assert counts.filter("fact = 'fact_sales'").agg(F.sum("rows")).first()[0] == shop.warehouse("fact_sales").count()
    shop.store.write_snapshot("warehouse/fact_sales", one.checkpoint())  # all other months vanish
    shop.publish_partitioned_facts()
    assert shop.published("fact_sales").count() == 1


def test_every_raw_row_has_one_outcome(spark, sample_dir):
    found = jobs.load_reconciliation(spark, sample_dir).collect()
    total = Counter()
    for r in found:
        total[r.tbl] += r.rows
    raw = RawTables(spark, sample_dir)
    assert total == {("customer" if t == "shop_customer" else t): raw.read(t).count() for t in RAW}
    audit = {r.tbl: r.rows for r in jobs.audit_operational(spark, sample_dir).collect()}
    assert {r.tbl: r.rows for r in found if r.outcome == "accepted"} == audit


def test_outcomes_of_one_table(spark):
    rows = [("A", "one", "mini", "", None)] * 2 + [("A", "one", "mini", None, None), ("B", "one", "mini", None, None),
                                                   ("C", "x", "huge", None, None), (None, "y", "mini", None, None)]
    stored = spark.createDataFrame([("A",)], "breed_code string")
    found = {(r.key, r.outcome): r.rows for r in reconcile.outcomes("breed", spark.createDataFrame(rows, RAW["breed"]), stored).collect()}
    assert found == {("A", "repeated"): 1, ("A", "superseded"): 1, ("A", "accepted"): 1, ("B", "rejected"): 1,
                     ("C", "invalid"): 1, (None, "invalid"): 1}


def test_csv_keeps_empty_text_and_null_apart(spark, tmp_path):
    rows = [("a", "", None, 'say "hi", all', "two\nlines "), ("b", None, "", " x", "é")]
    df = spark.createDataFrame(rows, RAW["breed"])
    write_text(df, str(tmp_path / "breed.csv"))
    assert _rows(CsvTables(spark, str(tmp_path)).breed) == Counter(rows)


def test_defaults_fill_only_omitted_columns(spark, tmp_path):
    rows = [("OR1", "CU1", "card", Decimal("1.00"), dt.datetime(2025, 1, 1))]
    spark.createDataFrame(rows, "order_code string, customer_code string, payment_method string, total_amount decimal(12,2), "
                                "extracted_at timestamp_ntz").write.parquet(str(tmp_path / "order_header.parquet"))
    spark.createDataFrame([("OL1", None)], "order_line_code string, quantity int").write.parquet(str(tmp_path / "order_line.parquet"))
    raw = RawTables(spark, str(tmp_path), as_of=dt.date(2024, 2, 29))
    order = raw.order_header.first()
    assert (order.order_date, order.status) == (dt.date(2024, 2, 29), "new")
    assert raw.order_line.first().quantity is None


def test_orders_before_any_price_take_the_first_one(spark):
    day = lambda d, h=0: dt.datetime(2025, 1, d, h)
    prices = spark.createDataFrame([("P", Decimal("10.00"), day(5, 1)), ("P", Decimal("20.00"), day(5, 9)), ("P", Decimal("30.00"), day(8))],
                                   "product_code string, unit_price decimal(10,2), extracted_at timestamp_ntz")
    orders = spark.createDataFrame([(str(d), "CU", dt.date(2025 - (d == 1), 1, d), "new") for d in (1, 5, 9)],
                                   "order_code string, customer_code string, order_date date, status string")
    lines = spark.createDataFrame([(str(d), "P", None, 1, Decimal("5.00")) for d in (1, 5, 9)],
                                  "order_code string, product_code string, goat_code string, quantity int, line_total decimal(12,2)")
    products = spark.createDataFrame([("P", "C")], "product_code string, category_code string")
    categories = spark.createDataFrame([("C", None, "c")], "category_code string, parent_category_code string, category_name string")
    found = {r.year: r.list_value for r in A.discount_by_category(orders, lines, products, categories, prices).collect()}
    assert found == {2024: Decimal("10.00"), 2025: Decimal("50.00")}


def test_subtree_sales_of_a_deep_tree(spark):
    parents = {f"c{i}": (f"c{i // 2 if i % 5 else i - 1}" if i > 1 else None) for i in range(1, 40)} | {"root2": None}
    above = lambda c: [] if c is None else [c, *above(parents[c])]
    sales = [(f"o{i % 17}", f"c{1 + i * 7 % 39}", i) for i in range(1, 90)]
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    found = A.category_subtree_sales(
        frame([(f"o{i}", "CU", dt.date(2025, 1, 1), "cancelled" if i == 3 else "new") for i in range(17)],
              "order_code string, customer_code string, order_date date, status string"),
        frame([(o, f"p{c}", None, n, Decimal(n)) for o, c, n in sales],
              "order_code string, product_code string, goat_code string, quantity int, line_total decimal(12,2)"),
        frame([(f"p{c}", c) for c in parents], "product_code string, category_code string"),
        frame(list(parents.items()), "category_code string, parent_category_code string"))
    for r in found.collect():
        under = [(o, n) for o, c, n in sales if o != "o3" and r.category_code in above(c)]
        assert (r.subtree_revenue, r.subtree_orders) == (sum(n for _, n in under), len({o for o, _ in under})), r
