"""Physical plans stay on the JVM, push filters to the scan and avoid hot tasks."""

from __future__ import annotations

import contextlib
import io

import pytest

from martkit.plans import jobs
from martkit.plans.pipeline import ShopPipeline

REPORTS = ["customer_spend", "monthly_revenue", "category_sales", "sales_rollup", "rental_seasonality",
           "breed_revenue", "customer_ltv", "category_share", "goat_idle_gaps", "rental_overlaps",
           "top_customers_by_year", "status_transitions", "cohort_retention", "order_total_mismatch"]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_report_plan(spark, sample_dir, name):
    plan = _plan(getattr(jobs, name)(spark, sample_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_live_filter_reaches_the_scan(spark, sample_dir):
    plan = _plan(jobs.sales_rollup(spark, sample_dir))
    assert "Not(EqualTo(order_status,cancelled))" in plan
    assert "ReadSchema: struct<date_key:int,line_type:string,quantity:int,line_total:decimal(12,2),order_status:string>" in plan


def test_published_facts_prune_by_month(spark, sample_dir):
    p = jobs.prepared(spark, sample_dir)
    months = {r.year_month for r in p.publish_partitioned_facts().collect()}
    month = sorted(months)[len(months) // 2]
    df = p.published("fact_sales").filter(f"year_month = '{month}'")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(year_month" in plan and month in plan
    assert df.count() == p.warehouse("fact_sales").join(
        p.warehouse("dim_date").filter(f"date_format(full_date, 'yyyy-MM') = '{month}'"), "date_key").count()


def test_order_lines_are_combined_before_the_header_join(spark, sample_dir):
    plan = _plan(jobs.customer_spend(spark, sample_dir))
    # The line table is read with only the columns the per-order sums need.
    assert "ReadSchema: struct<order_code:string,line_total:decimal(12,2)>" in plan


def test_first_build_has_no_facts_to_compare_with(spark, tmp_path):
    shop = ShopPipeline(spark, str(tmp_path))
    lines = spark.createDataFrame([("L1",), ("L2",)], "order_line_code string")
    assert "Join" not in _plan(shop._not_yet_in("fact_sales", lines, "order_line_code"))
    stored = spark.createDataFrame([("L1",)], "order_line_code string")
    shop.store.append("warehouse/fact_sales", stored)
    assert [r[0] for r in shop._not_yet_in("fact_sales", lines, "order_line_code").collect()] == ["L2"]
