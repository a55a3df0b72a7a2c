"""Data-quality jobs over the raw extracts: the load's integrity rules as findings.

Each check returns one row per finding, keyed by table and column (or
rule); ``data_quality_report`` summarizes them all as the load's gate.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.operators import quality as Q
from martkit.plans.rules import (
    DOMAINS,
    FOREIGN_KEYS,
    LENGTHS,
    REQUIRED,
    UNIQUE,
    WAREHOUSE_PRIMARY_KEYS,
    WAREHOUSE_REFERENCES,
    WAREHOUSE_UNIQUE,
    ranges,
    row_rules,
)
from martkit.sources.raw import RAW_TABLES, RawTables


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_null(raw: RawTables) -> DataFrame:
    """(tbl, col, key, rows): raw rows missing a required column; '' is a value."""
    return _union([Q.not_null(raw.read(t), t, REQUIRED[t]) for t in RAW_TABLES])


def check_domain(raw: RawTables) -> DataFrame:
    """(tbl, col, value, rows): values outside a fixed list; exact match, NULL passes."""
    return _union([Q.domain(raw.read(t), t, lists) for t, lists in DOMAINS.items()])


def check_range(raw: RawTables) -> DataFrame:
    """(tbl, col, key, rows): prices, quantities and totals out of range; NULL passes."""
    return _union([Q.ranges(raw.read(t), t, rules) for t, rules in ranges().items()])


def check_row_rule(raw: RawTables) -> DataFrame:
    """(tbl, rule, key, rows): one item per order line; return not before rental."""
    return _union([Q.row_rules(raw.read(t), t, rules) for t, rules in row_rules().items()])


def check_type_fit(raw: RawTables) -> DataFrame:
    """(tbl, col, key, max_length): text longer than its declared length."""
    return _union([Q.lengths(raw.read(t), t, limits) for t, limits in LENGTHS.items()])


def check_foreign_key(raw: RawTables) -> DataFrame:
    """(tbl, col, value, rows): references no raw parent row holds."""
    return _union([
        Q.foreign_key(raw.read(child), child, col, raw.read(parent).select(key))
        for child, col, parent, key in FOREIGN_KEYS
    ])


def check_unique(raw: RawTables) -> DataFrame:
    """(tbl, col, value, codes): breed names and e-mails held by several codes."""
    return _union([Q.unique(raw.read(t), t, col, code) for t, col, code in UNIQUE])


def check_primary_key(raw: RawTables) -> DataFrame:
    """(tbl, key, rows, distinct_rows): keys held by several raw rows.

    The goat key is the pair (goat_code, snapshot_date), shown as
    'code@yyyy-MM-dd'.
    """
    parts = []
    for t in RAW_TABLES:
        df = raw.read(t)
        key = None
        if t == "goat":
            key = F.concat(F.col("goat_code"), F.lit("@"), F.date_format("snapshot_date", "yyyy-MM-dd"))
        parts.append(Q.primary_key(df, t, key))
    return _union(parts)


#: Every rule's check, by the name its findings are stored under.
CHECKS = {
    "not_null": check_not_null, "domain": check_domain, "range": check_range, "row_rule": check_row_rule,
    "length": check_type_fit, "foreign_key": check_foreign_key, "unique": check_unique, "key_conflict": check_primary_key,
}


def data_quality_report(findings: Mapping[str, DataFrame] | RawTables) -> DataFrame:
    """(tbl, rule, findings, raw_rows): the findings of ``CHECKS`` summarized per table and rule.

    Given the raw extracts instead of stored findings, the checks run first.
    Of repeated keys, only those with conflicting versions count.
    """
    if isinstance(findings, RawTables):
        findings = {name: check(findings) for name, check in CHECKS.items()}
    weights = {"length": F.lit(1), "unique": F.col("codes")}

    def summary(name: str, df: DataFrame) -> DataFrame:
        if name == "key_conflict":
            df = df.filter("distinct_rows > 1")
        rule = F.col("rule") if name == "row_rule" else F.lit(name)
        return df.groupBy("tbl", rule.alias("rule")).agg(
            F.count(F.lit(1)).alias("findings"), F.sum(weights.get(name, F.col("rows"))).cast("long").alias("raw_rows"))

    return _union([summary(name, df) for name, df in findings.items()])



def check_warehouse(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(tbl, rule, col, rows): warehouse rows that break a declared key, unique column or reference.

    ``tables`` has the nine warehouse tables by name. NULL breaks no rule,
    and a rule that holds has no row. Rows are counted per value before
    anything is compared, so a frequent value weighs no more than a rare one.
    """
    def finding(counts: DataFrame, tbl: str, rule: str, col: str) -> DataFrame:
        return counts.agg(F.sum("n").alias("rows")).filter("rows > 0").select(
            F.lit(tbl).alias("tbl"), F.lit(rule).alias("rule"), F.lit(col).alias("col"), "rows")

    def counts(tbl: str, col: str) -> DataFrame:
        return tables[tbl].filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n"))

    parts = [finding(counts(t, c).filter("n > 1"), t, rule, c)
             for rule, declared in (("primary_key", WAREHOUSE_PRIMARY_KEYS), ("unique", WAREHOUSE_UNIQUE))
             for t, c in declared.items()]
    for t, references in WAREHOUSE_REFERENCES.items():
        for c, dimension in references.items():
            keys = tables[dimension].select(F.col(WAREHOUSE_PRIMARY_KEYS[dimension]).alias("value"))
            parts.append(finding(counts(t, c).join(keys, "value", "left_anti"), t, "foreign_key", c))
    return _union(parts)
