"""Parent-pointer hierarchies resolved level by level from their roots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.operators.keys import assign_keys


def resolve(nodes: DataFrame, node: str, parent: str, name: str, sep: str = " > ") -> DataFrame:
    """(node, root, depth, path) for every node reachable from a root.

    A root has a NULL parent, depth 0 and its own name as path; each level
    below adds one to the depth and appends its name. Nodes whose chain
    never reaches a root (a missing parent or a cycle) are not returned.
    Each level is one join; the loop runs once per level of the deepest
    chain, and ends by itself, since no cycle is reached from a root.
    """
    level = nodes.filter(F.col(parent).isNull()).select(
        F.col(node).alias("node"), F.col(node).alias("root"),
        F.lit(0).alias("depth"), F.col(name).alias("path"),
    ).checkpoint(eager=True)
    levels = [level]
    children = nodes.filter(F.col(parent).isNotNull()).select(
        F.col(node).alias("__c"), F.col(parent).alias("__p"), F.col(name).alias("__n")
    )
    while True:
        nxt = children.join(level, children["__p"] == level["node"]).select(
            F.col("__c").alias("node"), F.col("root"), (F.col("depth") + 1).alias("depth"),
            F.concat(F.col("path"), F.lit(sep), F.col("__n")).alias("path"),
        # Each level is written to the checkpoint folder: the lineage stays one
        # join long however deep the tree, and nothing stays pinned in memory.
        ).checkpoint(eager=True)
        if nxt.isEmpty():
            break
        levels.append(nxt)
        level = nxt
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out.withColumnRenamed("node", node)


def intervals(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """(node, first, last, way) for every node reachable from a root.

    Nodes are numbered from 1 with each subtree in one run: that of a node
    is ``first`` to ``last``, beginning with itself. ``way`` lists the nodes
    from the root down to it. Codes must not contain U+0000.
    """
    separator = "\u0000"
    tree = resolve(nodes.select(node, parent), node, parent, node, separator)
    tree = tree.select(F.col(node).alias("node"), "path", F.split("path", separator).alias("way"))
    sizes = tree.select(F.explode("way").alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("size"))
    # Paths sort each node before its subtree and that before the next sibling, as the separator sorts first.
    numbered = assign_keys(tree.join(sizes, "node"), "first", ["path"])
    return numbered.select(F.col("node").alias(node), "first", (F.col("first") + F.col("size") - 1).alias("last"), "way")
