"""The warehouse audit finds nothing in a sound warehouse, and every row that breaks a rule."""

from __future__ import annotations

from pyspark.sql import functions as F

from martkit.plans import jobs
from martkit.plans.checks import check_warehouse
from martkit.plans.pipeline import WAREHOUSE_ORDER


def test_warehouse_audit(spark, sample_dir):
    stored = jobs.prepared(spark, sample_dir)
    tables = {n: stored.warehouse(n) for n in WAREHOUSE_ORDER}
    assert check_warehouse(tables).collect() == []

    sales = tables["fact_sales"]
    one = sales.filter(F.col("product_key").isNotNull()).orderBy("sales_key").limit(1)
    # An orphan key made up for the test, in a second copy of one sale.
    tables["fact_sales"] = sales.unionByName(one.withColumn("product_key", F.lit(-1).cast("long")))
    assert sorted(map(tuple, check_warehouse(tables).collect())) == [
        ("fact_sales", "foreign_key", "product_key", 1),
        ("fact_sales", "primary_key", "sales_key", 2),
        ("fact_sales", "unique", "order_line_code", 2),
    ]
