"""Generic operators against brute-force versions on small, odd inputs."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from martkit.operators import hierarchy, quality, scd2
from martkit.operators.dedup import first_per_key, last_per_key
from martkit.operators.joins import left_join_nullable
from martkit.operators.keys import assign_keys
from martkit.operators.merge import insert_if_absent, update_from_latest
from martkit.operators.sequences import count_below, next_in_order, top_k_per_group


def test_first_per_key_earliest_wins_and_nulls_survive(spark):
    df = spark.createDataFrame(
        [("a", 2, "late"), ("a", 1, "early"), ("a", 1, "early"), ("b", 5, None), (None, 3, "nokey")],
        "k string, t int, v string",
    )
    got = sorted(first_per_key(df, ["k"], ["t"]).collect(), key=lambda r: (r.k is None, r.k or ""))
    assert [tuple(r) for r in got] == [("a", 1, "early"), ("b", 5, None), (None, 3, "nokey")]
    latest = {r.k: r.v for r in last_per_key(df, ["k"], ["t"]).collect()}
    assert latest["a"] == "late"


def test_insert_if_absent_is_idempotent(spark):
    target = spark.createDataFrame([("a", 1)], "k string, v int")
    batch = spark.createDataFrame([("a", 9), ("b", 2), ("b", 3)], "k string, v int")
    once = insert_if_absent(target, batch, ["k"], ["v"])
    twice = insert_if_absent(once, batch, ["k"], ["v"])
    assert sorted(map(tuple, once.collect())) == [("a", 1), ("b", 2)]
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_update_from_latest_changes_only_matches(spark):
    target = spark.createDataFrame([("o1", "new"), ("o2", "new")], "k string, s string")
    updates = spark.createDataFrame([("o1", "shipped", 2), ("o1", "delivered", 3), ("o9", "x", 1)],
                                    "k string, s string, t int")
    got = sorted(map(tuple, update_from_latest(target, updates, ["k"], ["t"], ["s"]).collect()))
    assert got == [("o1", "delivered"), ("o2", "new")]


def test_assign_keys_equals_global_row_number(spark):
    codes = [f"C{i:05d}" for i in random.Random(3).sample(range(100000), 500)]
    df = spark.createDataFrame([(c,) for c in codes], "code string")
    got = assign_keys(df, "key", ["code"], start_after=100, partitions=7)
    expect = df.withColumn("key", F.row_number().over(Window.orderBy("code")) + 100)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expect.collect()))


def test_keys_of_a_small_table_take_one_task(spark):
    codes = [f"C{i:03d}" for i in range(300)]
    got = assign_keys(spark.createDataFrame([(c,) for c in reversed(codes)], "code string"), "key", ["code"])
    assert got.rdd.getNumPartitions() == 1
    assert sorted(map(tuple, got.collect())) == [(c, i) for i, c in enumerate(codes, 1)]


def _brute_next(rows, group, order):
    out = {}
    by = {}
    for r in rows:
        by.setdefault(r[group], []).append(r)
    for g, rs in by.items():
        rs.sort(key=lambda r: tuple(r[o] for o in order))
        for a, b in zip(rs, rs[1:] + [None]):
            out[a["id"]] = None if b is None else b["id"]
    return out


def test_next_in_order_splits_a_hot_group(spark):
    rnd = random.Random(5)
    # One group holds most rows so that it spans several slices.
    data = [{"g": "hot" if rnd.random() < 0.7 else f"g{rnd.randint(0, 9)}", "t": rnd.randint(0, 50), "id": i}
            for i in range(600)]
    df = spark.createDataFrame([(d["g"], d["t"], d["id"]) for d in data], "g string, t int, id int")
    got = next_in_order(df, ["g"], ["t", "id"], ["id"], partitions=6)
    expect = _brute_next(data, "g", ["t", "id"])
    assert {r.id: r.next_id for r in got.collect()} == expect


def test_count_below_matches_brute_force(spark):
    rnd = random.Random(8)
    vals = [rnd.choice([1, 1, 1, 2, 3, 5, 8, None]) if i % 7 else 4 for i in range(300)]
    vals = [v for v in vals if v is not None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, v int")
    got = {r.id: r.below for r in count_below(df, "v", "below", partitions=5).collect()}
    assert got == {i: sum(1 for w in vals if w < v) for i, v in enumerate(vals)}


def test_top_k_per_group_matches_sort(spark):
    rnd = random.Random(2)
    data = [(rnd.choice("ab"), f"c{i:03d}", rnd.randint(0, 20)) for i in range(200)]
    df = spark.createDataFrame(data, "g string, c string, s int")
    got = top_k_per_group(df, ["g"], [F.col("s").desc(), F.col("c")], 5, salt="c", buckets=8)
    want = []
    for g in "ab":
        rs = sorted([d for d in data if d[0] == g], key=lambda d: (-d[2], d[1]))[:5]
        want += [(g, d[1], d[2], i + 1) for i, d in enumerate(rs)]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_left_join_nullable_spreads_null_keys(spark):
    rows = [(i, None if i % 10 else f"G{i % 7}") for i in range(400)]
    df = spark.createDataFrame(rows, "id int, goat string")
    lookup = spark.createDataFrame([(f"G{i}", i * 10) for i in range(5)], "goat string, w int")
    got = left_join_nullable(df, lookup, "goat")
    expect = {i: (g, int(g[1:]) * 10 if g and int(g[1:]) < 5 else None) for i, g in rows}
    assert {r.id: (r.goat, r.w) for r in got.collect()} == expect
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = got.groupBy(F.spark_partition_id().alias("p")).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # 360 NULL keys: no single partition holds most of them.
    assert max(r["count"] for r in sizes) < 200


def test_long_keys_get_negative_sentinels(spark):
    df = spark.createDataFrame([(1, None), (2, 7)], "id int, k long")
    lookup = spark.createDataFrame([(7, "x"), (-1, "never")], "k long, v string")
    assert sorted(map(tuple, left_join_nullable(df, lookup, "k").collect())) == [(1, None, None), (2, 7, "x")]


def test_hierarchy_skips_orphans_and_cycles(spark):
    nodes = spark.createDataFrame(
        [("R", None, "Root"), ("A", "R", "Alpha"), ("B", "A", "Beta"), ("X", "MISSING", "Lost"),
         ("C1", "C2", "Loop1"), ("C2", "C1", "Loop2")],
        "code string, parent string, name string",
    )
    got = {r.code: (r.root, r.depth, r.path) for r in hierarchy.resolve(nodes, "code", "parent", "name").collect()}
    assert got == {"R": ("R", 0, "Root"), "A": ("R", 1, "Root > Alpha"), "B": ("R", 2, "Root > Alpha > Beta")}


def _snapshots(spark, rows):
    return spark.createDataFrame(rows, "k string, name string, h string, a boolean, snap date")


def test_scd2_history_equals_incremental_merges(spark):
    d1, d2, d3 = dt.date(2025, 1, 1), dt.date(2025, 2, 1), dt.date(2025, 3, 1)
    rows = [
        ("g1", "Ann", "healthy", True, d1), ("g1", "Anna", "healthy", True, d2), ("g1", "Anna", "sick", True, d3),
        ("g2", "Bo", "healthy", True, d1), ("g2", "Bo", "healthy", False, d2),
        ("g3", "Cy", "healthy", None, d2), ("g3", "Cy", "healthy", None, d3),
    ]
    snaps = _snapshots(spark, rows)
    hist = scd2.history(snaps, "k", ["h", "a"], "snap")
    got = sorted((r.k, r.name, r.h, r.a, r.valid_from, r.valid_to, r.is_current) for r in hist.collect())
    assert got == [
        ("g1", "Ann", "healthy", True, d1, dt.date(2025, 2, 28), False),
        ("g1", "Anna", "sick", True, d3, None, True),
        ("g2", "Bo", "healthy", False, d2, None, True),
        ("g2", "Bo", "healthy", True, d1, dt.date(2025, 1, 31), False),
        ("g3", "Cy", "healthy", None, d2, None, True),
    ]
    dim = scd2.history(snaps.filter(F.col("snap") == d1), "k", ["h", "a"], "snap")
    for day in (d2, d3):
        snap = snaps.filter(F.col("snap") == day).drop("snap")
        kept, fresh = scd2.merge_snapshot(dim, snap, "k", ["h", "a"], day, None)
        dim = kept.unionByName(fresh.select(*kept.columns))
    merged = sorted((r.k, r.name, r.h, r.a, r.valid_from, r.valid_to, r.is_current) for r in dim.collect())
    assert merged == got
    # Re-merging the latest snapshot changes nothing; an older one is refused.
    snap3 = snaps.filter(F.col("snap") == d3).drop("snap")
    kept, fresh = scd2.merge_snapshot(dim, snap3, "k", ["h", "a"], d3, d3)
    again = sorted((r.k, r.name, r.h, r.a, r.valid_from, r.valid_to, r.is_current)
                   for r in kept.unionByName(fresh.select(*kept.columns)).collect())
    assert again == got
    with pytest.raises(ValueError):
        scd2.merge_snapshot(dim, snap3, "k", ["h", "a"], d2, d3)


def test_quality_checks_find_planted_violations(spark):
    # Made-up order lines with one violation of each kind.
    lines = spark.createDataFrame(
        [("L1", "O1", "G1", None, 1, 10.0), ("L2", "O1", "G1", "P1", 1, 10.0), ("L3", "O1", "", None, 1, 10.0),
         ("L4", "O1", None, "P1", 0, 10.0), ("L5", None, None, "P1", 1, -1.0), ("L5", None, None, "P1", 1, -1.0)],
        "code string, order_code string, goat string, product string, qty int, price double",
    )
    nn = quality.not_null(lines, "order_line", ["order_code", "qty"])
    assert sorted(map(tuple, nn.collect())) == [("order_line", "order_code", "L5", 2)]
    rules = {"item_xor": (F.coalesce(F.col("goat"), F.lit("")) != "") != (F.coalesce(F.col("product"), F.lit("")) != "")}
    rr = quality.row_rules(lines, "order_line", rules)
    assert sorted(r.key for r in rr.collect()) == ["L2", "L3"]
    rg = quality.ranges(lines, "order_line", {"qty": F.col("qty") > 0, "price": F.col("price") > 0})
    assert sorted((r.col, r.key, r.rows) for r in rg.collect()) == [("price", "L5", 2), ("qty", "L4", 1)]
    pk = quality.primary_key(lines, "order_line")
    assert [tuple(r) for r in pk.collect()] == [("order_line", "L5", 2, 1)]
    parents = spark.createDataFrame([("P1",)], "p string")
    fk = quality.foreign_key(lines.union(spark.createDataFrame([("L9", "O1", None, "P2", 1, 1.0)], lines.schema)),
                             "order_line", "product", parents)
    assert [tuple(r) for r in fk.collect()] == [("order_line", "product", "P2", 1)]
