"""Stream jobs over many micro-batches, out of order, and across a restart."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martkit.plans import warehouse as W
from martkit.sources.schemas import RAW
from martkit.sources.store import TableStore
from martkit.streaming import jobs as S
from martkit.streaming import sources

SHARED_BATCH = sources.BATCH_BYTES


@pytest.fixture(autouse=True)
def one_file_a_batch(monkeypatch):
    """Small test files would share a micro-batch; one for each shows that the cuts don't matter."""
    monkeypatch.setattr(sources, "BATCH_BYTES", 1)


def _lines(spark):
    t = dt.datetime
    # Made-up order lines: repeats, a late earlier extract, invalid rows.
    rows = [
        ("L1", "O1", None, "P1", 2, Decimal("5.00"), t(2024, 1, 5)),
        ("L1", "O1", None, "P1", 3, Decimal("5.00"), t(2024, 1, 9)),
        ("L2", "O1", "G1", None, 1, Decimal("80.00"), t(2024, 1, 6)),
        ("L2", "O1", "G1", None, 1, Decimal("80.00"), t(2024, 1, 6)),
        ("L3", "O2", "", "", 1, Decimal("1.00"), t(2024, 2, 1)),
        ("L4", "O2", None, "P2", 0, Decimal("1.00"), t(2024, 2, 2)),
        ("L5", "O2", None, "P2", None, Decimal("0.00"), t(2024, 2, 3)),
        ("L1", "O1", None, "P1", 1, Decimal("5.00"), t(2023, 12, 30)),
    ]
    return spark.createDataFrame(rows, RAW["order_line"])


def _write_batches(df, folder, table, parts):
    """Write ``df`` as ``parts`` files of ``<folder>/<table>.parquet``, latest rows first."""
    ordered = df.orderBy(F.col("extracted_at").desc())
    chunks = ordered.withColumn("__i", F.monotonically_increasing_id())
    for i in range(parts):
        chunk = chunks.filter(F.pmod(F.col("__i"), F.lit(parts)) == i).drop("__i")
        chunk.coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")


def test_dedup_keeps_first_extract_across_batches(spark, tmp_path):
    lines = _lines(spark)
    _write_batches(lines, str(tmp_path / "in"), "order_line", 4)
    got = {r.order_line_code: (r.quantity, r.extracted_at) for r in
           S.order_lines_dedup(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()}
    assert got["L1"] == (1, dt.datetime(2023, 12, 30))
    assert len(got) == 5


@pytest.mark.parametrize("limit, batches", [(SHARED_BATCH, 1), (1, 4)])
def test_small_files_share_a_micro_batch(spark, tmp_path, monkeypatch, limit, batches):
    monkeypatch.setattr(sources, "BATCH_BYTES", limit)
    _write_batches(_lines(spark), str(tmp_path / "in"), "order_line", 4)
    assert S.order_lines_dedup(spark, str(tmp_path / "in"), str(tmp_path / "out")).count() == 5
    assert len(TableStore(spark, str(tmp_path / "out"))._commits("order_line_first")) == batches


def test_quarantine_reasons(spark, tmp_path):
    _write_batches(_lines(spark), str(tmp_path / "in"), "order_line", 3)
    got = sorted((r.order_line_code, r.reason) for r in
                 S.quarantine_lines(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect())
    assert got == [("L3", "item"), ("L4", "quantity"), ("L5", "quantity")]


def test_restart_resumes_without_loss_or_repeats(spark, tmp_path):
    lines = _lines(spark)
    first = lines.filter(F.col("extracted_at") < F.lit(dt.datetime(2024, 1, 7)))
    rest = lines.subtract(first)
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    _write_batches(first, src, "order_line", 2)
    S.order_lines_dedup(spark, src, out)
    _write_batches(rest, src, "order_line", 2)
    again = S.order_lines_dedup(spark, src, out)
    fresh = S.order_lines_dedup(spark, src, str(tmp_path / "fresh"))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, fresh.collect()))


def test_daily_bookings_retracts_cancelled(spark, tmp_path):
    t, d = dt.datetime, dt.date
    # Made-up bookings: R1 cancelled later, R2 stays, R3 is invalid.
    rows = [
        ("R1", "C1", "G1", d(2024, 6, 1), d(2024, 6, 2), "birthday", Decimal("50.00"), "booked", t(2024, 5, 1)),
        ("R2", "C1", "G2", d(2024, 6, 1), d(2024, 6, 1), "birthday", Decimal("70.00"), "booked", t(2024, 5, 2)),
        ("R1", "C1", "G1", d(2024, 6, 1), d(2024, 6, 2), "birthday", Decimal("50.00"), "cancelled", t(2024, 5, 20)),
        ("R3", "C1", "G1", d(2024, 6, 1), None, "birthday", Decimal("10.00"), "booked", t(2024, 5, 3)),
    ]
    _write_batches(spark.createDataFrame(rows, RAW["rental"]), str(tmp_path / "in"), "rental", 4)
    got = [tuple(r) for r in S.daily_bookings(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()]
    assert got == [(d(2024, 6, 1), "birthday", 1, Decimal("70.00"))]


def test_goat_history_takes_late_snapshots(spark, tmp_path):
    d = dt.date
    # Made-up goats: G1 is in quarantine for a month, G2 never changes, G3 has an unknown breed.
    row = lambda code, health, month, breed="B1": (
        code, breed, f"Goat {code}", d(2023, 1, 1), "female", None, health, True, d(2025, month, 1))
    rows = [row("G1", "quarantine" if m == 3 else "healthy", m) for m in (1, 2, 3, 4)]
    rows += [row("G2", "healthy", m) for m in (1, 2, 4)] + [row("G3", "healthy", 1, "none")]
    breeds = spark.createDataFrame([("B1",)], "breed_code string")
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    arrived = []
    # The snapshots come out of order and twice; the stream restarts after each.
    for month in (4, 1, 3, 2, 3):
        arrived += (new := [r for r in rows if r[-1].month == month])
        spark.createDataFrame(new, RAW["goat"]).repartition(2).write.mode("append").parquet(f"{src}/goat.parquet")
        got = S.goat_history(spark, src, out, breeds)
        batch = W.goat_history(W.valid_goat_snapshots(spark.createDataFrame(arrived, RAW["goat"]), breeds))
        assert sorted(map(repr, got.select(*batch.columns).collect())) == sorted(map(repr, batch.collect()))
    assert [(r.valid_from.month, r.health_status, r.is_current) for r in got.filter("goat_code = 'G1'").orderBy("valid_from").collect()] == [
        (1, "healthy", False), (3, "quarantine", False), (4, "healthy", True)]


def test_monthly_sales_wait_for_lines_without_computing_orders(spark, tmp_path):
    t = dt.datetime
    # Made-up orders and lines; O2's lines never come, at first none do.
    heads = [("O1", "C1", dt.date(2024, 1, 3), "new", "card", Decimal("10.00"), t(2024, 1, 3)),
             ("O2", "C1", dt.date(2024, 2, 3), "new", "card", Decimal("10.00"), t(2024, 2, 3))]
    lines = [("L1", "O1", None, "P1", 2, Decimal("5.00"), t(2024, 1, 5))]
    raw, root = str(tmp_path / "raw"), str(tmp_path / "root")
    spark.createDataFrame(heads, RAW["order_header"]).write.parquet(f"{raw}/order_header.parquet")
    spark.createDataFrame([], RAW["order_line"]).write.parquet(f"{raw}/order_line.parquet")
    parents = [spark.createDataFrame([(code,)], f"{name} string") for name, code in (
        ("customer_code", "C1"), ("goat_code", "G1"), ("product_code", "P1"))]
    store = TableStore(spark, root)

    S.monthly_sales(spark, raw, root, *parents)
    before = store.read("order_contribution").count() if store.exists("order_contribution") else 0
    spark.createDataFrame(lines, RAW["order_line"]).write.mode("append").parquet(f"{raw}/order_line.parquet")
    after = S.monthly_sales(spark, raw, root, *parents).collect()

    assert before == 0
    assert [tuple(r) for r in after] == [("2024-01", Decimal("0.00"), Decimal("10.00"))]
