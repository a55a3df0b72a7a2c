"""Jobs without a reference statement: held-out accuracy, error bounds and brute force."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martkit.operators.dedup import last_per_key
from martkit.plans import analytics as A
from martkit.plans import jobs, models
from martkit.plans.load import valid_rentals
from martkit.sources.raw import RawTables
from martkit.sources.schemas import RAW
from martkit.streaming import jobs as S


@pytest.fixture(scope="module")
def mid_dir(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


def test_price_model_beats_median_baseline(spark, mid_dir, tmp_path):
    rentals = jobs.prepared(spark, mid_dir).operational("rental")
    pred = models.rental_price_model(rentals, str(tmp_path / "m")).join(rentals, "rental_code")
    med = rentals.filter(F.col("rental_date") < F.lit(models.SCORING_START)).groupBy("event_type").agg(
        F.percentile(F.col("rental_price").cast("double"), 0.5).alias("med"))
    err = pred.join(med, "event_type", "left").select(
        F.avg(F.abs(F.col("predicted_price") - F.col("rental_price")) / F.col("rental_price")).alias("m"),
        F.avg(F.abs(F.col("med") - F.col("rental_price")) / F.col("rental_price")).alias("b"),
        F.min("predicted_price").alias("lo"), F.count(F.lit(1)).alias("n")).first()
    n2025 = rentals.filter(F.col("rental_date") >= F.lit(models.SCORING_START)).count()
    assert err.n == n2025 and err.lo >= 0
    assert err.m <= 0.8 * err.b


def test_cancellation_model_is_calibrated(spark, mid_dir, tmp_path):
    raw = RawTables(spark, mid_dir).rental
    scored = models.rental_cancellation_model(raw, str(tmp_path / "m"))
    valid, _ = valid_rentals(raw)
    last = last_per_key(valid.select("rental_code", "status", "extracted_at", "rental_date"),
                        ["rental_code"], ["extracted_at"])
    lab = last.select("rental_code", "rental_date", (F.col("status") == "cancelled").cast("double").alias("y"))
    base = lab.filter(F.col("rental_date") < F.lit(models.SCORING_START)).agg(F.avg("y")).first()[0]
    j = scored.join(lab, "rental_code")
    m = j.select(
        F.avg("p_cancel").alias("p"), F.avg("y").alias("obs"), F.min("p_cancel").alias("lo"),
        F.max("p_cancel").alias("hi"), F.count(F.lit(1)).alias("n"),
        F.avg(-(F.col("y") * F.log("p_cancel") + (1 - F.col("y")) * F.log(1 - F.col("p_cancel")))).alias("ll"),
    ).first()
    baseline = -(m.obs * math.log(base) + (1 - m.obs) * math.log(1 - base))
    assert 0 <= m.lo and m.hi <= 1
    assert m.n == lab.filter(F.col("rental_date") >= F.lit(models.SCORING_START)).count()
    assert abs(m.p - m.obs) <= 0.02
    assert m.ll <= 1.02 * baseline


def test_demand_forecast_covers_three_months_after_the_data(spark, sample_dir):
    out = jobs.monthly_demand_forecast(spark, sample_dir).collect()
    months = sorted({r.month for r in out})
    assert len(months) == 3 and all(r.units_forecast >= 0 for r in out)
    last_sale = jobs.prepared(spark, sample_dir).operational("order_header").agg(F.max("order_date")).first()[0]
    assert months[0] > last_sale.strftime("%Y-%m")


def test_segments_assign_every_buyer_once(spark, sample_dir):
    seg = jobs.customer_segments(spark, sample_dir)
    rfm = jobs.rfm_scores(spark, sample_dir)
    assert seg.count() == rfm.count() == seg.select("customer_code").distinct().count()
    assert {r.segment for r in seg.collect()} <= set(range(4))


def test_approximate_jobs_meet_their_bounds(spark, mid_dir):
    op = jobs.prepared(spark, mid_dir).operational
    orders, lines = op("order_header"), op("order_line")
    live = lines.join(orders.filter("status != 'cancelled'").select("order_code", "customer_code", "order_date"),
                      "order_code")
    exact = {r.month: r.n for r in live.groupBy(F.date_format("order_date", "yyyy-MM").alias("month")).agg(
        F.countDistinct("customer_code").alias("n")).collect()}
    est = {r.month: r.customers_est for r in A.approx_distinct_customers_monthly(orders, lines).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)

    per_year = {}
    for r in live.select(F.year("order_date").alias("y"), "line_total").collect():
        per_year.setdefault(r.y, []).append(r.line_total)
    for r in A.approx_line_value_quantiles(orders, lines).collect():
        values = sorted(per_year[r.year])
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1

    product_lines = live.filter(F.col("product_code").isNotNull())
    n = product_lines.count()
    counts = {r.product_code: r.c for r in product_lines.groupBy("product_code").agg(F.count("*").alias("c")).collect()}
    top = {r.product_code: r.lines_est for r in A.approx_top_products(orders, lines).collect()}
    assert all(p in top for p, c in counts.items() if c >= 0.011 * n)
    assert all(counts[p] >= 0.009 * n and abs(top[p] - counts[p]) <= 0.001 * n for p in top)


def test_sampling_is_unbiased_at_full_fraction(spark, sample_dir):
    op = jobs.prepared(spark, sample_dir).operational
    orders, lines = op("order_header"), op("order_line")
    full = {r.month: r.est_sales for r in A.sample_monthly_revenue(orders, lines, fraction=1.0).collect()}
    exact = {r.month: r.goat_sales + r.product_sales for r in
             jobs.monthly_revenue(spark, sample_dir).collect() if r.goat_sales + r.product_sales > 0}
    assert full == exact


def test_watermark_drops_rows_behind_it(spark, tmp_path):
    d, t = dt.date, dt.datetime
    rows = [("R1", "C", "G", d(2024, 6, 3), d(2024, 6, 3), "other", Decimal("1.00"), "booked", t(2024, 1, 1)),
            ("R2", "C", "G", d(2024, 9, 2), d(2024, 9, 2), "other", Decimal("1.00"), "booked", t(2024, 1, 2)),
            ("R3", "C", "G", d(2024, 6, 4), d(2024, 6, 4), "other", Decimal("1.00"), "booked", t(2024, 1, 3))]
    src = str(tmp_path / "in")
    # Made-up bookings, one file per micro-batch: R3 arrives after the watermark passed June.
    for i, row in enumerate(rows):
        spark.createDataFrame([row], RAW["rental"]).write.mode("append").parquet(f"{src}/rental.parquet")
        S.rental_weeks_with_watermark(spark, src, str(tmp_path / "out"))
    got = {r.week_start: r.rows for r in S.rental_weeks_with_watermark(spark, src, str(tmp_path / "out")).collect()}
    assert got == {d(2024, 6, 3): 1, d(2024, 9, 2): 1}


def test_quality_report_sums_the_checks(spark, sample_dir):
    raw = RawTables(spark, sample_dir)
    from martkit.plans import checks as C

    report = {(r.tbl, r.rule): (r.findings, r.raw_rows) for r in C.data_quality_report(raw).collect()}
    expect: dict = {}

    def add(tbl, rule, weight):
        f, w = expect.get((tbl, rule), (0, 0))
        expect[(tbl, rule)] = (f + 1, w + weight)

    for r in C.check_not_null(raw).collect():
        add(r.tbl, "not_null", r.rows)
    for r in C.check_row_rule(raw).collect():
        add(r.tbl, r.rule, r.rows)
    for r in C.check_unique(raw).collect():
        add(r.tbl, "unique", r.codes)
    for r in C.check_primary_key(raw).collect():
        if r.distinct_rows > 1:
            add(r.tbl, "key_conflict", r.rows)
    for key, value in expect.items():
        assert report[key] == value
