"""Whole-pipeline laws: reruns, restarts, accounting and agreeing totals."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from martkit.operators.dedup import first_per_key
from martkit.plans import jobs, reports
from martkit.plans import load as L
from martkit.plans.pipeline import OPERATIONAL_ORDER, ShopPipeline
from martkit.sources.raw import RawTables
from martkit.sources.store import TableStore


@pytest.fixture(scope="module")
def built(spark, sample_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("warehouse"))
    p = ShopPipeline(spark, root)
    raw = RawTables(spark, sample_dir)
    p.load(raw)
    p.refresh(raw)
    return p, raw


def _snapshot(p: ShopPipeline) -> dict:
    out = {n: sorted(map(repr, p.operational(n).collect())) for n in OPERATIONAL_ORDER}
    for n in ("dim_breed", "dim_goat", "dim_customer", "dim_product", "fact_sales", "fact_rental",
              "bridge_order_goat"):
        out[n] = sorted(map(repr, p.warehouse(n).collect()))
    return out


def test_second_run_changes_nothing(built):
    p, raw = built
    before = _snapshot(p)
    p.load(raw)
    p.refresh(raw)
    assert _snapshot(p) == before


def test_facts_point_at_existing_keys(built):
    p, _ = built
    f = p.warehouse("fact_sales")
    assert f.join(p.warehouse("dim_customer"), "customer_key", "left_anti").count() == 0
    assert f.filter(F.col("goat_key").isNotNull()).join(p.warehouse("dim_goat"), "goat_key", "left_anti").count() == 0
    assert f.groupBy("order_line_code").count().filter("count > 1").count() == 0
    keys = p.warehouse("dim_goat").select("goat_key")
    assert keys.distinct().count() == keys.count()


def test_goat_versions_do_not_overlap(built):
    p, _ = built
    g = p.warehouse("dim_goat")
    assert g.filter("is_current").groupBy("goat_code").count().filter("count > 1").count() == 0
    a, b = g.alias("a"), g.alias("b")
    overlap = a.join(b, (F.col("a.goat_code") == F.col("b.goat_code")) & (F.col("a.goat_key") != F.col("b.goat_key"))
                     & (F.col("a.valid_from") <= F.coalesce(F.col("b.valid_to"), F.lit("9999-12-31").cast("date")))
                     & (F.col("b.valid_from") <= F.coalesce(F.col("a.valid_to"), F.lit("9999-12-31").cast("date"))))
    assert overlap.count() == 0


def test_quarantine_accounts_for_every_raw_row(built):
    p, raw = built
    pairs = [("breed", "breed", "breed_code", None), ("product", "product", "product_code", "extracted_at"),
             ("customer", "shop_customer", "customer_code", "extracted_at"),
             ("order_header", "order_header", "order_code", "extracted_at"),
             ("order_line", "order_line", "order_line_code", "extracted_at"),
             ("rental", "rental", "rental_code", "extracted_at")]
    for table, raw_name, key, order in pairs:
        raw_rows = raw.read(raw_name).count()
        accepted = p.operational(table).count()
        quarantined = p.quarantine(table).count()
        assert accepted + quarantined <= raw_rows
        # Every accepted key is the first extract of a raw row.
        if order:
            first = first_per_key(raw.read(raw_name), [key], [order]).select(key)
            assert p.operational(table).join(first, key, "left_anti").count() == 0


def test_revenue_totals_agree(built):
    p, _ = built
    op, wh = p.operational, p.warehouse
    spend = reports.customer_spend(op("customer"), op("order_header"), op("order_line"), op("rental"))
    monthly = reports.monthly_revenue(op("order_header"), op("order_line"), op("rental"))
    a = spend.agg(F.sum("grand_total")).first()[0]
    b = monthly.agg(F.sum("total_revenue")).first()[0]
    assert a == b
    rollup = reports.sales_rollup(wh("fact_sales"), wh("dim_date"))
    grand = rollup.filter(F.col("year").isNull()).first()
    live = wh("fact_sales").filter("order_status != 'cancelled'").agg(F.sum("line_total"), F.count("*")).first()
    assert (grand.revenue, grand.transactions) == (live[0], live[1])
    ltv = reports.customer_ltv_corrected(wh("dim_customer"), wh("fact_sales"), wh("fact_rental"))
    facts = live[0] + wh("fact_rental").filter("rental_status != 'cancelled'").agg(F.sum("rental_price")).first()[0]
    assert ltv.agg(F.sum("lifetime_value")).first()[0] == facts


def test_rollup_of_no_live_sales_has_one_grand_total(spark, built):
    p, _ = built
    cancelled = p.warehouse("fact_sales").withColumn("order_status", F.lit("cancelled"))
    got = [tuple(r) for r in reports.sales_rollup(cancelled, p.warehouse("dim_date")).collect()]
    assert got == [(None, None, None, 0, None, None, None)]


def test_uncommitted_write_is_invisible(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write_snapshot("t", spark.createDataFrame([(1,)], "x int"))
    # A crashed job leaves a numbered folder without its _SUCCESS marker.
    broken = tmp_path / "t" / "c000002-append"
    broken.mkdir()
    spark.createDataFrame([(2,)], "x int").write.parquet(str(broken / "data"))
    assert [r.x for r in store.read("t").collect()] == [1]
    store.append("t", spark.createDataFrame([(3,)], "x int"))
    assert sorted(r.x for r in store.read("t").collect()) == [1, 3]


def test_restart_after_partial_fact_write(spark, sample_dir, tmp_path):
    raw = RawTables(spark, sample_dir)
    p = ShopPipeline(spark, str(tmp_path))
    p.load(raw)
    full = ShopPipeline(spark, str(tmp_path / "full"))
    full.load(raw)
    full.refresh(raw)
    p.refresh(raw)
    keys_before = sorted(map(tuple, p.warehouse("dim_customer").select("customer_code", "customer_key").collect()))
    # Simulate a stop: only half of the sales facts committed, then a rerun.
    half = p.warehouse("fact_sales").filter(F.pmod(F.hash("order_line_code"), F.lit(2)) == 0)
    partial = ShopPipeline(spark, str(tmp_path / "partial"))
    for n in OPERATIONAL_ORDER:
        partial.store.write_snapshot(f"operational/{n}", p.operational(n))
    for n in ("dim_date", "dim_breed", "dim_goat", "dim_customer", "dim_product_category", "dim_product"):
        partial.store.write_snapshot(f"warehouse/{n}", p.warehouse(n))
    partial.store.write_snapshot("warehouse/fact_sales", half)
    partial.refresh(raw)
    assert sorted(map(tuple, partial.audit_warehouse().collect())) == sorted(map(tuple, full.audit_warehouse().collect()))
    assert partial.warehouse("fact_sales").groupBy("order_line_code").count().filter("count > 1").count() == 0
    after = sorted(map(tuple, partial.warehouse("dim_customer").select("customer_code", "customer_key").collect()))
    assert after == keys_before


def test_odd_tables_load_and_report(spark, data_dir, tmp_path):
    odd = os.path.join(data_dir, "..", "odd") if not os.path.isdir(os.path.join(data_dir, "odd")) else os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    p = ShopPipeline(spark, str(tmp_path))
    raw = RawTables(spark, odd)
    counts = dict(map(tuple, p.load(raw).collect()))
    assert set(counts) == set(OPERATIONAL_ORDER)
    p.refresh(raw)
    for name, df in p.reports().items():
        df.collect()
    # Loads are deterministic: the same raw rows give the same accepted rows.
    again = L.load_customer(raw.shop_customer).accepted
    assert sorted(map(repr, again.collect())) == sorted(map(repr, p.operational("customer").collect()))


def test_entry_style_job_runs(spark, sample_dir):
    df = jobs.sales_rollup(spark, sample_dir)
    assert df.columns == ["year", "quarter", "line_type", "transactions", "units_sold", "revenue", "avg_transaction"]


def test_daily_batches_end_where_the_whole_load_ends(spark, sample_dir, tmp_path):
    import datetime as dt

    from martkit.plans.incremental import DailyLoad

    whole = ShopPipeline(spark, str(tmp_path / "whole"))
    expect = sorted(map(tuple, whole.load(RawTables(spark, sample_dir)).collect()))
    daily = DailyLoad(spark, str(tmp_path / "daily"))
    for day in (dt.date(2022, 9, 30), dt.date(2023, 6, 30)):
        daily.run(sample_dir, day)
        assert daily.last_day() == day
    got = sorted(map(tuple, daily.run(sample_dir).collect()))
    assert got == expect
    assert sorted(map(tuple, daily.run(sample_dir).collect())) == expect
    held = lambda p, t: sorted(map(repr, p.quarantine(t).select("rule", "key", "raw_row").collect()))
    for table in OPERATIONAL_ORDER:
        assert held(daily.pipeline, table) == held(whole, table)
        rows = lambda p: sorted(map(repr, p.operational(table).collect()))
        assert rows(daily.pipeline) == rows(whole)
    assert daily.pipeline.warehouse("fact_sales").count() > 0
    lines = daily.accepted_on("order_line")
    orders = daily.accepted_on("order_header").select(F.col("key").alias("order_code"), F.col("accepted_on").alias("o"))
    joined = lines.join(daily.pipeline.operational("order_line").select(F.col("order_line_code").alias("key"),
                                                                         "order_code"), "key").join(orders, "order_code")
    # A line is never accepted before its order.
    assert joined.filter(F.col("accepted_on") < F.col("o")).count() == 0
    assert lines.count() == lines.select("key").distinct().count() == expect[[t for t, _ in expect].index("order_line")][1]


def test_failed_load_publishes_no_report(spark, sample_dir, tmp_path):
    from martkit.plans.pipeline import LoadFailed

    # A raw folder whose order lines are missing: the load fails part way.
    broken = tmp_path / "raw"
    for name in ("breed", "product_category", "product", "shop_customer", "goat", "order_header", "rental"):
        spark.read.parquet(f"{sample_dir}/{name}.parquet").write.parquet(str(broken / f"{name}.parquet"))
    p = ShopPipeline(spark, str(tmp_path / "store"))
    with pytest.raises(LoadFailed):
        p.nightly(RawTables(spark, str(broken)))
    assert not p.store.exists("reports/sales_rollup")
    assert not p.store.exists("warehouse/fact_sales")


def test_compaction_keeps_content_in_one_snapshot(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write_snapshot("t", spark.createDataFrame([(1,)], "x int"))
    for v in (2, 3):
        store.append("t", spark.createDataFrame([(v,)], "x int"))
    store.compact("t")
    assert sorted(r.x for r in store.read("t").collect()) == [1, 2, 3]
    assert len(store._visible("t")) == 1


def test_command_line_runs_a_job_and_a_load(spark, sample_dir, tmp_path, capsys):
    from martkit.__main__ import main

    assert main(["job", "rental_overlaps", "--raw", sample_dir, "--out", str(tmp_path / "overlaps")]) == 0
    assert spark.read.parquet(str(tmp_path / "overlaps")).count() == jobs.rental_overlaps(spark, sample_dir).count()
    assert main(["load", "--raw", sample_dir, "--store", str(tmp_path / "store")]) == 0
    assert "order_line" in capsys.readouterr().out
