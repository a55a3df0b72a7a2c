"""Records of CSV files that several tasks read, against the csv module and Spark's own reader."""

from __future__ import annotations

import csv
import io
import random

import pytest

from martkit.sources.csv import read_text
from martkit.sources.records import csv_records

SPLITS = {"spark.sql.files.maxPartitionBytes": "97b", "spark.sql.files.openCostInBytes": "1b",
          "spark.sql.execution.arrow.maxRecordsPerBatch": "3"}


@pytest.fixture
def small_splits(spark):
    """Files are read in splits of 97 bytes, and lines reach Python three at a time."""
    before = {k: spark.conf.get(k) for k in SPLITS}
    for k, v in SPLITS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def made_up(rng: random.Random, n: int) -> list[list[str]]:
    """Invented rows; some fields hold commas, quotes, line breaks or many lines."""
    odd = ["plain", "a,b", 'say "hi"', "two\nlines", "\n", '"', '""\n"', "é\n\nü", "long\n" * 40, " spaced ", "x" * 150]
    return [[str(i), rng.choice(odd), rng.choice(odd)] for i in range(n)]


def written(rows: list[list[str]], end: str = "\n", heading: tuple[str, ...] = ("id", "first\nname", "b")) -> str:
    out = io.StringIO()
    writer = csv.writer(out, lineterminator=end)
    writer.writerow(heading)
    writer.writerows(rows)
    return out.getvalue()


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_records_over_many_splits(spark, tmp_path, small_splits, end):
    rng, rows = random.Random(5), []
    for part in range(3):
        some = [[f"{part}-{r[0]}", *r[1:]] for r in made_up(rng, 60)]
        (tmp_path / f"part-{part}.csv").write_bytes(written(some, end).encode())
        rows += some
    found = read_text(spark, str(tmp_path), ["id", "a", "b"])
    assert csv_records(spark, str(tmp_path)).rdd.getNumPartitions() > 20
    assert sorted(map(tuple, found.collect())) == sorted((*r, None) for r in rows)


def test_a_long_heading_reaches_over_splits(spark, tmp_path, small_splits):
    (tmp_path / "a.csv").write_text(written([["1", "x", "y"]], heading=("id", "many\n" * 60, "b")))
    assert [tuple(r) for r in read_text(spark, str(tmp_path), ["id", "a", "b"]).collect()] == [("1", "x", "y", None)]


def test_wrong_field_counts_empty_lines_and_empty_files(spark, tmp_path, small_splits):
    (tmp_path / "a.csv").write_text('id,a\n1,""\n\n2,\n3\n4,x,y\n')
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "headed.csv").write_text("id,a\n")
    found = {r[0]: tuple(r[1:]) for r in read_text(spark, str(tmp_path), ["id", "a"]).collect()}
    assert found == {"1": ("", None), "2": (None, None), "3": (None, "3"), "4": ("x", "4,x,y")}


def test_a_quote_that_is_never_closed_ends_with_its_file(spark, tmp_path, small_splits):
    (tmp_path / "a.csv").write_text('id,a\n1,ok\n2,"open\n' + "3,lost\n" * 50)
    (tmp_path / "b.csv").write_text("id,a\n9,other file\n")
    records = sorted(r[0] for r in csv_records(spark, str(tmp_path)).collect())
    assert records == ["1,ok", ('2,"open\n' + "3,lost\n" * 50).rstrip("\n"), "9,other file"]
