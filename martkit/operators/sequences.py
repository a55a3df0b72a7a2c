"""Order-dependent operators that stay parallel when one group is huge.

A window partitioned by a key sends the whole key to one task. Here rows
are range-partitioned by (group, order) instead, so a group larger than a
partition is split across tasks; each task works on its slice, and the
slices are stitched together through a table with one row per slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _slices(df: DataFrame, group: Sequence[str], order: Sequence[str], partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *group, *order)
    # Materialized, so every later pass sees the same slice of each row.
    return ranged.withColumn("__slice", F.spark_partition_id()).checkpoint(eager=True)


def next_in_order(df: DataFrame, group: Sequence[str], order: Sequence[str], carry: Sequence[str],
                  partitions: int | None = None) -> DataFrame:
    """Add ``next_<c>`` for each ``carry`` column: that column of the next row of the group.

    Rows of a group are ordered by ``order`` (which must be unique within
    the group); the last row of a group gets NULLs.
    """
    group, order, carry = list(group), list(order), list(carry)
    sliced = _slices(df, group, order, partitions)
    key = group + ["__slice"]
    w = Window.partitionBy(*key).orderBy(*order)
    inner = sliced
    for c in carry:
        inner = inner.withColumn(f"next_{c}", F.lead(c).over(w))
    inner = inner.withColumn("__last", F.lead(F.lit(True)).over(w).isNull())
    # First row of every (group, slice): at most one row per slice and group.
    firsts = sliced.groupBy(*key).agg(
        F.min(F.struct(*[F.col(o) for o in order], *[F.col(c).alias(f"__c_{c}") for c in carry])).alias("__f")
    )
    wf = Window.partitionBy(*group).orderBy("__slice")
    following = firsts.select(
        *key, *[F.lead(F.col(f"__f.__c_{c}")).over(wf).alias(f"__n_{c}") for c in carry]
    )
    out = inner.join(following, key, "left")
    return out.select(
        *df.columns,
        *[
            F.when(F.col("__last"), F.col(f"__n_{c}")).otherwise(F.col(f"next_{c}")).alias(f"next_{c}")
            for c in carry
        ],
    )


def count_below(df: DataFrame, value: str, name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name``: how many rows of ``df`` have a strictly smaller ``value``.

    Rows are first counted per distinct value (combined map-side, so a hot
    value costs nothing extra); the distinct values are then ranked in
    range-partitioned slices with per-slice offsets, never in one task.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("__n"))
    sliced = _slices(counts, [], [value], partitions)
    w = Window.partitionBy("__slice").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    local = sliced.withColumn("__local", F.coalesce(F.sum("__n").over(w), F.lit(0)))
    totals = sliced.groupBy("__slice").agg(F.sum("__n").alias("__t"))
    offsets = totals.select(
        "__slice",
        F.coalesce(F.sum("__t").over(Window.orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("__off"),
    )
    # One row per slice: bounded by the partition count.
    below = local.join(F.broadcast(offsets), "__slice").select(
        value, (F.col("__off") + F.col("__local")).cast("long").alias(name)
    )
    return df.join(below, value)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence, k: int, rank_name: str = "rank",
                    salt: str | None = None, buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k in ``rank_name``.

    Rows are first cut to the top ``k`` within hash buckets of ``salt``
    (default: all columns), so a huge group is ranked in many tasks; only
    ``k`` rows per bucket reach the final ranking.
    """
    group = list(group)
    salt_col = F.hash(*[F.col(c) for c in ([salt] if salt else df.columns)])
    bucketed = df.withColumn("__b", F.pmod(salt_col, F.lit(buckets)))
    w1 = Window.partitionBy(*group, "__b").orderBy(*order)
    pre = bucketed.withColumn("__r", F.row_number().over(w1)).filter(F.col("__r") <= k).drop("__r", "__b")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return pre.withColumn(rank_name, F.row_number().over(w2).cast("int")).filter(F.col(rank_name) <= k)
