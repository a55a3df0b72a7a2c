"""Accounting for every raw row of a load.

Each raw row has one outcome: it is a further copy of an equal row, breaks a
rule by itself, yields to another valid row of its key, is rejected for its
parent or a taken name, or is accepted. The outcomes are found from the raw
rows and the stored tables, apart from the load itself, so rows that a load
loses or invents show up as a difference.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.plans import load as L
from martkit.plans.pipeline import OPERATIONAL_ORDER, ShopPipeline
from martkit.sources.raw import RawTables
from martkit.sources.schemas import OPERATIONAL

#: The rules that concern a row alone, by operational table.
VALID: dict[str, Callable[[DataFrame], tuple[DataFrame, DataFrame]]] = {
    "breed": L.valid_breeds,
    "product_category": L.valid_categories,
    "product": L.valid_products,
    "customer": L.valid_customers,
    "goat": L.valid_goats,
    "order_header": L.valid_orders,
    "order_line": L.valid_lines,
    "rental": L.valid_rentals,
}
COPIES = "__copies"


def outcomes(tbl: str, raw: DataFrame, stored: DataFrame) -> DataFrame:
    """``tbl, key, outcome, rows``: what became of the raw rows of each key of one table.

    Rows are counted per distinct row and then per key, both combined before
    they are shuffled, so neither repeats nor hot keys pile up in a task.
    """
    key = OPERATIONAL[tbl].names[0]
    distinct = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias(COPIES))
    valid, invalid = VALID[tbl](distinct)
    repeats = F.sum(F.col(COPIES) - 1).alias("repeated")
    broken = invalid.groupBy(key).agg(repeats, F.count(F.lit(1)).alias("invalid"))
    known = stored.select(key, F.lit(1).alias("here"))
    competing = valid.groupBy(key).agg(repeats, (F.count(F.lit(1)) - 1).alias("superseded")).join(known, key, "left").withColumns({
        "accepted": F.coalesce("here", F.lit(0)), "rejected": 1 - F.coalesce("here", F.lit(0))}).drop("here")
    parts = []
    for df in (broken, competing):
        names = [c for c in df.columns if c != key]
        counts = F.explode(F.array(*[F.struct(F.lit(c).alias("outcome"), F.col(c).cast("long").alias("rows")) for c in names]))
        parts.append(df.select(F.lit(tbl).alias("tbl"), F.col(key).cast("string").alias("key"), counts.alias("o")).select("tbl", "key", "o.*"))
    return parts[0].unionByName(parts[1]).filter("rows > 0")


def load_reconciliation(raw: RawTables, shop: ShopPipeline) -> DataFrame:
    """``tbl, outcome, rows``: how many raw rows of each table had which outcome."""
    parts = [outcomes(t, raw.read("shop_customer" if t == "customer" else t), shop.operational(t)) for t in OPERATIONAL_ORDER]
    return reduce(DataFrame.unionByName, [p.groupBy("tbl", "outcome").agg(F.sum("rows").alias("rows")) for p in parts])
