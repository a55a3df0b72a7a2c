"""Picking one row per key without windows.

A window over a key sends every row of that key to one task, so a key
holding a third of the table would stall the job. These helpers are
aggregates instead: Spark combines rows map-side before the shuffle, so a
hot key ships one partial row per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], agg) -> DataFrame:
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    packed = F.struct(
        *[o.alias(f"__o{i}") for i, o in enumerate(order_cols)],
        *[F.col(c).alias(c) for c in payload],
    )
    picked = df.groupBy(*keys).agg(agg(packed).alias("__w"))
    return picked.select(*keys, *[F.col(f"__w.{c}").alias(c) for c in payload]).select(*df.columns)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the one with the smallest ``order`` values.

    Remaining ties go to the smallest row over all columns, so the result
    never depends on how the input happened to be partitioned.
    """
    return _pick(df, keys, order, F.min)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the one with the largest ``order`` values."""
    return _pick(df, keys, order, F.max)
