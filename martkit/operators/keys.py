"""Surrogate keys that stay put.

New rows get consecutive keys above the current maximum; existing keys
never change. A global ``row_number()`` would pull every row into one task,
so keys are assigned per partition: rows are range-partitioned by their
business order, written to the checkpoint folder so the partitioning is
fixed, counted per partition (one small row per partition), and each row's
key is the partition's offset plus its position inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def current_max(df: DataFrame, key: str) -> int:
    """Largest key in ``df`` (0 for an empty table)."""
    value = df.agg(F.max(key)).first()[0]
    return int(value or 0)


def assign_keys(rows: DataFrame, key: str, order: Sequence[str], start_after: int = 0,
                partitions: int | None = None) -> DataFrame:
    """Add ``key`` numbering ``rows`` 1, 2, ... above ``start_after`` in ``order``.

    The numbering equals a global ``row_number()`` over ``order`` but runs
    in parallel. ``order`` must identify rows uniquely for keys to be
    repeatable. Unless ``partitions`` is given, their number follows the size
    of ``rows``, so a small table takes a few tasks and files only.
    """
    ranges = rows.repartitionByRange(partitions, *order) if partitions else rows.repartitionByRange(*order)
    ordered = ranges.sortWithinPartitions(*order).checkpoint(eager=True)
    mid = F.monotonically_increasing_id()
    tagged = ordered.withColumn("__mid", mid)
    tagged = tagged.withColumn("__pid", F.shiftright("__mid", 33)).withColumn(
        "__pos", F.col("__mid").bitwiseAND(F.lit(_LOW_BITS))
    )
    # One row per partition: bounded by the partition count, not the data.
    sizes = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__pid",
        (F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__before"),
    ).fillna(0, ["__before"])
    out = tagged.join(F.broadcast(offsets), "__pid").withColumn(
        key, (F.lit(start_after) + F.col("__before") + F.col("__pos") + 1).cast("long")
    )
    return out.drop("__mid", "__pid", "__pos", "__before")
