"""Declared defaults and generated columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def apply_defaults(df: DataFrame, schema: StructType, defaults: Mapping[str, object]) -> DataFrame:
    """Fill columns that ``df`` omits with their declared defaults.

    Only absent columns are filled; a NULL that is present stays NULL.
    The result has the columns of ``schema``, in its order and types.
    """
    types = {f.name: f.dataType for f in schema.fields}
    missing = {c: F.lit(v).cast(types[c]) for c, v in defaults.items() if c not in df.columns}
    unknown = [f.name for f in schema.fields if f.name not in df.columns and f.name not in missing]
    filled = df.withColumns(missing).withColumns({c: F.lit(None).cast(types[c]) for c in unknown})
    return filled.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def with_generated(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Store a derived column, computed from the row's own columns."""
    return df.withColumn(name, expr)
