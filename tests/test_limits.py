"""Inputs beyond the usual: late snapshots, late lines, huge totals, many commits, foreign headings."""

from __future__ import annotations

import datetime as dt
import glob
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from martkit.operators import hierarchy
from martkit.plans import load as L
from martkit.plans import warehouse as W
from martkit.plans.pipeline import OPERATIONAL_ORDER, ShopPipeline
from martkit.sources import csv
from martkit.sources.raw import RawTables
from martkit.sources.schemas import RAW
from martkit.sources.store import TableStore


def test_commit_numbers_beyond_six_digits(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for number in ("999999", "1000000"):
        spark.range(int(number) % 10 + 1).write.parquet(f"{tmp_path}/t/c{number}-snapshot")
    assert store.read("t").count() == 1
    assert store.append("t", spark.range(3)).endswith("c1000001-append")
    assert store.read("t").count() == 4


def test_hierarchy_ends_at_a_cycle(spark):
    nodes = spark.createDataFrame([("a", None), ("b", "a"), ("c", "b"), ("x", "y"), ("y", "x")], "n string, p string")
    found = hierarchy.resolve(nodes.withColumn("name", F.col("n")), "n", "p", "name").collect()
    assert sorted((r.n, r.depth) for r in found) == [("a", 0), ("b", 1), ("c", 2)]


def test_a_total_that_does_not_fit_is_null(spark):
    rows = spark.createDataFrame([(2, Decimal("1.50")), (2_000_000_000, Decimal("99999.00"))], "quantity int, unit_price decimal(10,2)")
    assert [r[0] for r in rows.select(L.line_total()).collect()] == [Decimal("3.00"), None]


def test_csv_columns_bind_by_position(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Datum,Wert\n2021-03-28 02:30:00.000000,5\n2021-03-28,6\n")
    schema = spark.createDataFrame([], "at timestamp_ntz, n int").schema
    good, bad = csv.parse_typed(csv.read_text(spark, str(tmp_path / "a.csv"), ["at", "n"]), schema)
    assert [tuple(r) for r in good.collect()] == [(dt.datetime(2021, 3, 28, 2, 30), 5)]
    assert [r.reason for r in bad.collect()] == ["type:at"]


def test_csv_exports_load_like_the_extracts(spark, shop, sample_dir, tmp_path):
    raw = RawTables(spark, sample_dir)
    for name in RAW:
        csv.write_text(raw.read(name), f"{tmp_path}/{name}.csv")
    (tmp_path / "breed.csv" / "part-made-up.csv").write_text("a,b,c,d,e\nB-short,only two\n")
    loaded = ShopPipeline(spark, f"{tmp_path}/store")
    loaded.load(csv.CsvTables(spark, str(tmp_path)))
    for name in OPERATIONAL_ORDER:
        assert sorted(map(repr, loaded.operational(name).collect())) == sorted(map(repr, shop.operational(name).collect()))
    assert [r.key for r in loaded.quarantine("breed").filter("rule = 'field_count'").collect()] == ["B-short"]


def test_csv_columns_left_out_take_their_defaults(spark, tmp_path):
    (tmp_path / "goat.csv").write_text("code,breed\nG1,B1\n")
    goat = csv.CsvTables(spark, str(tmp_path), {"goat": ["goat_code", "breed_code"]}).goat.first()
    assert (goat.goat_code, goat.health_status, goat.available, goat.color) == ("G1", "healthy", True, None)


@pytest.fixture(scope="module")
def shop(spark, sample_dir, tmp_path_factory):
    shop = ShopPipeline(spark, str(tmp_path_factory.mktemp("shop")))
    shop.load(RawTables(spark, sample_dir))
    shop.refresh(RawTables(spark, sample_dir))
    return shop


def test_weights_follow_a_late_goat_line(shop):
    before = {r.order_line_code: (r.bridge_key, r.weight_factor) for r in shop.warehouse("bridge_order_goat").collect()}
    lines = shop.operational("order_line")
    one = next(c for c, (_, weight) in sorted(before.items()) if weight == 1)
    second = lines.filter(F.col("order_line_code") == one).withColumn("order_line_code", F.lit("OL-late"))
    shop._refresh_bridge(lines.unionByName(second), shop.warehouse("dim_goat"))
    after = {r.order_line_code: (r.bridge_key, r.weight_factor) for r in shop.warehouse("bridge_order_goat").collect()}
    assert after[one] == (before[one][0], Decimal("0.5")) and after["OL-late"][1] == Decimal("0.5")
    assert {k: v for k, v in after.items() if k in before and k != one} == {k: v for k, v in before.items() if k != one}


def test_published_files_are_sorted_by_customer(shop):
    shop.publish_partitioned_facts()
    files = glob.glob(f"{shop.store.root}/published/fact_sales/year_month=*/*.parquet")
    assert files
    for f in files:
        keys = pq.ParquetFile(f).read(["customer_key"]).column(0).to_pylist()
        assert keys == sorted(keys)


def test_a_late_goat_snapshot_is_set_aside_once(shop, spark, sample_dir):
    raw = RawTables(spark, sample_dir)
    days = {r[0] for r in raw.goat.select("snapshot_date").distinct().collect()}
    late = sorted(days)[2]
    shop._remember_goats(days - {late})
    versions = shop.warehouse("dim_goat").count()
    for _ in range(2):
        shop._refresh_goats(raw)
    aside = shop.quarantine("dim_goat")
    assert aside.count() == raw.goat.filter(F.col("snapshot_date") == F.lit(late)).count()
    assert [r[0] for r in aside.select("rule").distinct().collect()] == ["late_snapshot"]
    assert shop.warehouse("dim_goat").count() == versions


def test_a_csv_table_is_split_into_fields_once(spark, tmp_path):
    (tmp_path / "breed.csv").write_text('code,name,size,country,text\nB1,Boer,standard,,""\nB2,Kiko\n')
    tables = csv.CsvTables(spark, str(tmp_path))
    rows, unreadable = tables.breed, tables.unreadable("breed")
    assert [tuple(r) for r in rows.collect()] == [("B1", "Boer", "standard", None, "")]
    assert [r.reason for r in unreadable.collect()] == ["field_count"]
    assert rows.inputFiles() and set(rows.inputFiles()) == set(unreadable.inputFiles())
    assert all(f.endswith(".parquet") for f in rows.inputFiles())


def test_a_small_load_is_written_as_one_file(spark, tmp_path):
    at = dt.datetime(2025, 1, 1)
    raw = spark.createDataFrame([(f"C{i}", f"c{i}@shop.test", "Ann", "Lee", None, None, at.date(), at) for i in range(50)],
                                RAW["shop_customer"])
    result = L.load_customer(raw)
    result.accepted.write.parquet(str(tmp_path / "customer"))
    result.release()
    assert len(glob.glob(str(tmp_path / "customer" / "*.parquet"))) == 1
    assert spark.read.parquet(str(tmp_path / "customer")).count() == 50
