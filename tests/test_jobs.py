"""Jobs load the tables they need, and no others."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from martkit.plans import jobs
from martkit.sources.schemas import RAW


def _write(spark, folder, name, rows) -> None:
    spark.createDataFrame(rows, RAW[name]).write.parquet(f"{folder}/{name}.parquet")


def test_a_job_needs_only_the_extracts_behind_its_tables(spark, tmp_path):
    d, t, folder = dt.date, dt.datetime, str(tmp_path)
    # Made-up customer and orders; O2 is from an unknown customer. No other extract is there.
    _write(spark, folder, "shop_customer", [
        ("C1", "c1@example.invalid", "Ann", "Lee", None, None, d(2024, 1, 1), t(2024, 1, 1))])
    _write(spark, folder, "order_header", [
        (f"O{i}", customer, d(2024, 2, 1), "delivered", "card", Decimal("5.00"), t(2024, 2, 1)) for i, customer in ((1, "C1"), (2, "C9"))])
    assert [r.customer_code for r in jobs.load_customer(spark, folder).collect()] == ["C1"]
    assert [r.order_code for r in jobs.load_order_header(spark, folder).collect()] == ["O1"]


def test_goat_history_stream_needs_only_goats_and_breeds(spark, tmp_path):
    d, folder = dt.date, str(tmp_path)
    # A made-up goat and its breed.
    _write(spark, folder, "breed", [("B1", "Alder", "dwarf", None, None)])
    _write(spark, folder, "goat", [("G1", "B1", "Kim", d(2023, 1, 1), "female", None, "healthy", True, d(2025, 1, 1))])
    assert [r.goat_code for r in jobs.stream_goat_history(spark, folder).collect()] == ["G1"]
