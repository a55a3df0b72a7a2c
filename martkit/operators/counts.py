"""Labelled row counts, for load and warehouse audits."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One (tbl, rows) row per table, in the given order; empty tables give 0."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
            F.lit(name).alias("tbl"), "rows"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
