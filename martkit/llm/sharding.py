"""Histogram sort: shards of near-equal bytes over an ordered key.

The exact bytes below some candidate keys are counted in one pass over all
partitions. The candidates around each wanted boundary are then refined,
until every boundary lies within the tolerance or between two neighbouring
keys. Only then do the rows move, once.
"""

from __future__ import annotations

from bisect import bisect_right
from functools import reduce
from itertools import accumulate
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.work import stored

#: Candidates tried in each round between the closest known keys of a boundary.
PROBES = 15
#: Rows that one task sorts and numbers.
ROWS_PER_TASK = 200_000

_Found = tuple[int, int, int]  # key, bytes below it, bytes below the next key


def _bytes_below(rows: DataFrame, column: str, probes: list[int]) -> list[int]:
    """The bytes of the rows below each of the sorted ``probes``, counted exactly."""
    cell = reduce(add, [(F.col(column) >= F.lit(p)).cast("int") for p in probes])
    counted = dict(rows.groupBy(cell.alias("cell")).agg(F.sum("size")).collect())  # a row for each probe
    return list(accumulate(counted.get(i, 0) for i in range(len(probes))))


def find_splitters(rows: DataFrame, column: str, targets: list[int], tolerance: float) -> list[_Found]:
    """For each target the key whose preceding bytes come nearest from below, as refined by counting."""
    low, high, total = rows.agg(F.min(column), F.max(column), F.sum("size")).first()
    if low is None:
        return [(0, 0, 0) for _ in targets]
    known = {low: 0, high + 1: total}
    while True:
        keys = sorted(known)
        sums = [known[k] for k in keys]
        probes, found = set(), []
        for t in targets:
            i = min(bisect_right(sums, t) - 1, len(keys) - 2)
            a, b = keys[i], keys[i + 1]
            found.append((a, known[a], known[b]))
            if b - a > 1 and min(t - known[a], known[b] - t) > tolerance:
                probes |= {a + (b - a) * j // (PROBES + 1) for j in range(1, PROBES + 1)} - {a, b}
            elif known[b] - t <= tolerance and known[b] - t < t - known[a]:
                found[-1] = (b, known[b], known[b])
        if not probes:
            return found
        probes = sorted(probes)
        known |= dict(zip(probes, _bytes_below(rows, column, probes)))


def _from_splitter(key: int, tie: int | None) -> Column:
    """Whether a row stands at or after a splitter."""
    after = F.col("__key") > F.lit(key)
    return after | (F.col("__key") == F.lit(key)) & (F.lit(True) if tie is None else F.col("__tie") >= F.lit(tie))


def shard_by_bytes(docs: DataFrame, size: Column, key: str = "doc_id", shards: int = 8,
                   tolerance: float = 0.001) -> DataFrame:
    """``docs`` with ``size``, ``shard`` (0 to ``shards - 1``) and ``slot`` (0, 1, ... in each shard).

    Shards follow the order of ``key``, an integer (NULL comes first), and
    hold near-equal sums of ``size``: boundaries are off by ``tolerance`` of
    a shard at most, or by one row. Rows that share a key are told apart by
    a hash of all columns, so that a very common key is split too; only rows
    equal in every column stay together. Input columns named like the new
    ones are replaced. An empty table gives an empty result.
    """
    tie = F.xxhash64(*[F.col(c) for c in docs.columns]).bitwiseAND(F.lit((1 << 62) - 1))
    tagged = docs.withColumn("__tie", tie).withColumn("size", size.cast("long")).withColumn(
        "__key", F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63)))
    )
    rows = stored(tagged.select("__key", "__tie", "size"))
    count, total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    slack = tolerance * total / shards
    targets = [total * i // shards for i in range(1, shards)]
    splitters: list[tuple[int, int | None]] = []
    for target, (k, below, upto) in zip(targets, find_splitters(rows, "__key", targets, slack)):
        if upto - below <= slack or target - below <= slack:
            splitters.append((k, None))
        else:  # the rows of one key go to both sides
            [(t, left, right)] = find_splitters(rows.filter(F.col("__key") == F.lit(k)), "__tie",
                                                [target - below], slack)
            splitters.append((k, t if 2 * (target - below) < left + right else t + 1))
    shard = reduce(add, [_from_splitter(*s).cast("int") for s in splitters], F.lit(0))
    part = F.pmod(F.xxhash64("__key", "__tie"), F.lit(max(1, count // shards // ROWS_PER_TASK + 1)))
    place = lambda df: df.withColumn("shard", shard).withColumn("__part", part)
    before = Window.partitionBy("shard").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = place(rows).groupBy("shard", "__part").agg(F.count(F.lit(1)).alias("__n")).select(
        "shard", "__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start")
    )
    order = Window.partitionBy("shard", "__part").orderBy("__key", "__tie")
    moved = place(tagged).withColumn("__at", F.row_number().over(order))
    return moved.join(starts, ["shard", "__part"]).select(
        *[c for c in docs.columns if c.lower() not in ("size", "shard", "slot")],
        "size", "shard", (F.col("__start") + F.col("__at") - 1).alias("slot"),
    )
