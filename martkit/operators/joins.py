"""Joins on keys that are often NULL.

In a shuffled join every NULL key hashes to the same partition, so a
column that is NULL on most rows (the goat of a product line, say) sends
most of the table to one task. NULL never matches anyway, so each NULL is
replaced by a per-row value that no real key takes: the rows spread over
all partitions, still match nothing, and the input is read only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

_JOIN_KEY = "__join_key"


def _sentinel(df: DataFrame, on: str) -> Column:
    """A value per row that no real key of column ``on`` can equal.

    Codes never start with U+0000 and surrogate keys are positive, so a
    U+0000-prefixed hash or a negative hash is safe.
    """
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    dtype = df.schema[on].dataType
    if isinstance(dtype, StringType):
        return F.concat(F.lit("\u0000"), row_hash.cast("string"))
    if isinstance(dtype, IntegralType):
        return (-(F.abs(row_hash % F.lit(1 << 62)) + 1)).cast(dtype)
    raise TypeError(f"no sentinel for join keys of type {dtype.simpleString()}")


def left_join_nullable(df: DataFrame, lookup: DataFrame, on: str) -> DataFrame:
    """``df`` left-joined to ``lookup`` on column ``on``, with NULL keys spread out."""
    keyed = df.withColumn(_JOIN_KEY, F.coalesce(F.col(on), _sentinel(df, on)))
    right = lookup.withColumnRenamed(on, _JOIN_KEY)
    return keyed.join(right, _JOIN_KEY, "left").drop(_JOIN_KEY)
