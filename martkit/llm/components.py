"""Connected components of a large graph by contraction.

In each round every node hooks on to its smallest neighbour, chains of hooks
are cut short to their roots, and the links are moved to those. At least half
of the nodes that still have links vanish in a round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.work import stored


def _root_of(df: DataFrame, end: str, roots: DataFrame) -> DataFrame:
    """``df`` with the root of column ``end`` in its place, if it has one."""
    found = roots.select(F.col("node").alias(end), F.col("root").alias("__found"))
    return df.join(found, end, "left").withColumn(end, F.coalesce("__found", end)).select(*df.columns)


def _cut_short(hooks: DataFrame) -> DataFrame:
    """``hooks`` (``node, root``, the smaller one) with the last root of each chain."""
    while True:
        further = hooks.select(F.col("node").alias("root"), F.col("root").alias("next"))
        doubled = stored(hooks.join(further, "root", "left").select(
            "node", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        hooks = doubled.select("node", "root")
        if doubled.filter("moved").isEmpty():
            return hooks


def connected_components(links: DataFrame, roots: DataFrame | None = None) -> DataFrame:
    """``node, root`` for each node of ``links`` (``a, b``) that isn't its component's smallest.

    ``roots`` is an earlier result that ``links`` add to: only links between
    its components cost work. No links give an empty result.
    """
    if roots is not None:
        links = _root_of(_root_of(links.select("a", "b"), "a", roots), "b", roots)
    links = stored(links.select("a", "b").filter("a != b"))
    while not links.isEmpty():
        ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("root")),
                                              F.struct(F.col("b").alias("node"), F.col("a").alias("root")))).alias("e"))
        hooks = _cut_short(stored(ends.select("e.*").groupBy("node").agg(F.min("root").alias("root")).filter("root < node")))
        roots = hooks if roots is None else stored(_root_of(roots, "root", hooks).unionByName(hooks))
        links = stored(_root_of(_root_of(links, "a", hooks), "b", hooks).filter("a != b"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")) if roots is None else roots
