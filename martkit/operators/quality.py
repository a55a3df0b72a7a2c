"""Integrity rules as data-quality jobs.

Parquet tables cannot enforce constraints, so each rule is a job that
returns its findings as rows. Every check is a single scan plus an
aggregate (combined map-side before the shuffle), so hot values cost one
partial row per partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _first_col(df: DataFrame) -> str:
    return df.columns[0]


def _explode_findings(df: DataFrame, tagged: Mapping[str, Column], name: str) -> DataFrame:
    """One row per (input row, failing item): items come from ``tagged``."""
    items = F.filter(
        F.array(*[F.when(cond, F.lit(item)) for item, cond in tagged.items()]),
        lambda x: x.isNotNull(),
    )
    return df.withColumn(name, F.explode(items))


def not_null(df: DataFrame, tbl: str, required: Sequence[str], key: str | None = None) -> DataFrame:
    """(tbl, col, key, rows): raw rows with a NULL in a required column."""
    key = key or _first_col(df)
    found = _explode_findings(df, {c: F.col(c).isNull() for c in required}, "col")
    return found.groupBy(F.lit(tbl).alias("tbl"), "col", F.col(key).alias("key")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def domain(df: DataFrame, tbl: str, lists: Mapping[str, Sequence[str]]) -> DataFrame:
    """(tbl, col, value, rows): values outside a column's allowed list; NULL passes."""
    parts = []
    for col, values in lists.items():
        bad = df.select(F.col(col).alias("value")).filter(~F.col("value").isin(list(values)))
        parts.append(
            bad.groupBy("value").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(tbl).alias("tbl"), F.lit(col).alias("col"), "value", "rows")
        )
    return _union(parts)


def ranges(df: DataFrame, tbl: str, rules: Mapping[str, Column], key: str | None = None) -> DataFrame:
    """(tbl, col, key, rows): rows whose value breaks its range; NULL passes."""
    key = key or _first_col(df)
    found = _explode_findings(df, {c: ~pred for c, pred in rules.items()}, "col")
    return found.groupBy(F.lit(tbl).alias("tbl"), "col", F.col(key).alias("key")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def row_rules(df: DataFrame, tbl: str, rules: Mapping[str, Column], key: str | None = None) -> DataFrame:
    """(tbl, rule, key, rows): rows breaking a cross-column rule; NULL passes."""
    key = key or _first_col(df)
    found = _explode_findings(df, {r: ~pred for r, pred in rules.items()}, "rule")
    return found.groupBy(F.lit(tbl).alias("tbl"), "rule", F.col(key).alias("key")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def lengths(df: DataFrame, tbl: str, limits: Mapping[str, int], key: str | None = None) -> DataFrame:
    """(tbl, col, key, max_length): text longer than its declared length in characters."""
    key = key or _first_col(df)
    parts = []
    for col, limit in limits.items():
        n = F.char_length(F.col(col))
        parts.append(
            df.filter(n > limit)
            .groupBy(F.col(key).alias("key"))
            .agg(F.max(n).cast("int").alias("max_length"))
            .select(F.lit(tbl).alias("tbl"), F.lit(col).alias("col"), "key", "max_length")
        )
    return _union(parts)


def foreign_key(child: DataFrame, tbl: str, col: str, parent_codes: DataFrame) -> DataFrame:
    """(tbl, col, value, rows): references to codes absent from ``parent_codes``.

    NULL and '' refer to nothing and pass. Child values are counted before
    the anti join, so a hot code ships one row per partition.
    """
    refs = (
        child.select(F.col(col).alias("value"))
        .filter(F.col("value").isNotNull() & (F.col("value") != ""))
        .groupBy("value").agg(F.count(F.lit(1)).alias("rows"))
    )
    parents = parent_codes.select(F.col(parent_codes.columns[0]).alias("value")).distinct()
    missing = refs.join(parents, "value", "left_anti")
    return missing.select(F.lit(tbl).alias("tbl"), F.lit(col).alias("col"), "value", "rows")


def unique(df: DataFrame, tbl: str, col: str, code: str) -> DataFrame:
    """(tbl, col, value, codes): non-NULL values held by two or more codes."""
    pairs = df.select(F.col(col).alias("value"), F.col(code).alias("code")).filter(
        F.col("value").isNotNull()
    ).distinct()
    return (
        pairs.groupBy("value").agg(F.count(F.lit(1)).alias("codes"))
        .filter(F.col("codes") > 1)
        .select(F.lit(tbl).alias("tbl"), F.lit(col).alias("col"), "value", "codes")
    )


def primary_key(df: DataFrame, tbl: str, key: Column | None = None) -> DataFrame:
    """(tbl, key, rows, distinct_rows): keys held by two or more raw rows.

    ``distinct_rows`` 1 means exact repeats only; more means conflicting
    versions. Exact repeats are counted first, so one key's copies shuffle
    as one row per partition.
    """
    key = key if key is not None else F.col(_first_col(df))
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    per_key = copies.groupBy(key.alias("key")).agg(
        F.sum("__n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_key.filter(F.col("rows") > 1).select(F.lit(tbl).alias("tbl"), "key", "rows", "distinct_rows")


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first failing check for a row, NULL when all pass.

    Each check is (name, violated); a NULL ``violated`` counts as passing.
    """
    return F.coalesce(*[F.when(cond, F.lit(name)) for name, cond in checks], F.lit(None).cast("string"))
