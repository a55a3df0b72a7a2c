"""A trie over conversations: each node is a sequence of turns with which some of them start.

Turns are numbered, and their prefixes hashed, in even slices of the sorted
turns, so that a very long conversation spans several tasks. A node is the
128-bit hash of its turns; its members are counted by one aggregation.

Totals over subtrees are rolled up in depth bands of a fixed height. First
each node adds its values to its ancestors within its own band, at most
``BAND`` of them. The topmost nodes of the bands then form a smaller tree,
which is rolled up the same way, and their completed totals pass to the
ancestors in the band above. The rounds grow with the logarithm of the depth.

Nodes with one member have trivial totals, so only shared ones are rolled up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.work import BROADCAST_ROWS, stored

#: Levels of one band.
BAND = 8
#: Ids that are joined to one piece of text before they are hashed.
PIECE = 1000
_WORD = r"[^\x20\x09-\x0D]+"
_ROOT = "named_struct('a', 0L, 'b', 0L)"


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (``conv_id, turn, role, text``) with their ``position`` from 1 on, by turn, NULL first.

    Equal turn numbers are ordered by role and text. NULL roles and texts
    become empty. Rows without a conversation are left out.
    """
    empty = {c: F.coalesce(c, F.lit("")) for c in ("role", "text")}
    hashed = turns.filter("conv_id IS NOT NULL").withColumns(empty).withColumns({
        "said_a": F.xxhash64("role", "text"), "said_b": F.xxhash64(F.lit(1), "text", "role")})
    order = ["turn", "said_a", "said_b"]
    tasks = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = stored(hashed.repartitionByRange(tasks, "conv_id", *order).withColumn("slice", F.spark_partition_id()))
    before = _from_earlier_slices(sliced, F.count("*"), F.sum)
    place = F.row_number().over(Window.partitionBy("slice", "conv_id").orderBy(*order))
    return sliced.join(F.broadcast(before), ["slice", "conv_id"], "left").withColumn(
        "position", place + F.coalesce("carried", F.lit(0))).drop("carried")


def _from_earlier_slices(sliced: DataFrame, value, over) -> DataFrame:
    """``slice, conv_id, carried`` for conversations that go on from an earlier slice: at most one a slice."""
    parts = sliced.groupBy("conv_id", "slice").agg(value.alias("value"))
    earlier = Window.partitionBy("conv_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    return stored(parts.withColumn("carried", over("value").over(earlier)).filter("carried IS NOT NULL").select(
        "slice", "conv_id", "carried"))


def _prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, node, parent, words`` for each turn; ``node`` stands for all turns up to it."""
    # Exclusive or of one hash per turn and place: as the place is hashed too, order matters.
    marks = {c: F.xxhash64("position", c, *other) for c, other in (("said_a", ["said_b"]), ("said_b", ["said_a"]))}
    words = F.regexp_count("text", F.lit(_WORD)).cast("long")
    rows = stored(numbered_turns(turns).select("slice", "conv_id", "position", words.alias("words"), *[
        m.alias(c[-1]) for c, m in marks.items()]))
    out = Window.partitionBy("slice", "conv_id").orderBy("position")
    prefix = {}
    for c in "ab":
        carried = _from_earlier_slices(rows, F.bit_xor(c), F.bit_xor).withColumnRenamed("carried", f"carried_{c}")
        rows = rows.join(F.broadcast(carried), ["slice", "conv_id"], "left")
        prefix[c] = F.bit_xor(c).over(out).bitwiseXOR(F.coalesce(f"carried_{c}", F.lit(0)))
    rows = rows.select("conv_id", F.col("position").cast("long").alias("depth"), "words", "a", "b",
                       *[p.alias(f"to_{c}") for c, p in prefix.items()])
    before = lambda c: F.when(F.col("depth") == 1, 0).otherwise(F.col(f"to_{c}").bitwiseXOR(F.col(c))).cast("long").alias(c)
    return rows.select("conv_id", "depth", F.struct(F.col("to_a").alias("a"), F.col("to_b").alias("b")).alias("node"),
                       F.struct(before("a"), before("b")).alias("parent"), "words")


def _rolled_up(nodes: DataFrame, paths: DataFrame, deepest: int, step: int = 1) -> DataFrame:
    """``node, leaves, saved`` summed over each subtree of ``nodes``, whose depths are multiples of ``step``.

    ``nodes`` has ``node, conv_id, depth`` and the values; ``paths`` has the
    nodes of the same depths on the way to each of them, by ``conv_id``.
    """
    height = step * BAND
    banded = paths.select("conv_id", "depth", "node", F.expr(f"depth div {height}").alias("band"))
    sums = [F.sum(c).alias(c) for c in ("leaves", "saved")]

    def to_ancestors(from_nodes: DataFrame, up: int) -> DataFrame:
        lower = from_nodes.select("conv_id", F.expr(f"depth div {height} - {up}").alias("band"),
                                  F.col("depth").alias("below"), "leaves", "saved")
        return banded.join(lower, ["conv_id", "band"]).filter("depth <= below").groupBy("node").agg(*sums)

    within = stored(to_ancestors(nodes, 0))
    if deepest < height:
        return within
    tops = stored(nodes.filter(f"depth % {height} = 0").select("node", "conv_id", "depth").join(within, "node"))
    complete = _rolled_up(tops, paths.filter(f"depth % {height} = 0"), deepest, height)
    handed = tops.filter("depth > 0").select("node", "conv_id", "depth").join(complete, "node")
    return stored(within.unionByName(to_ancestors(handed, 1)).groupBy("node").agg(*sums))


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted ids as texts of up to ``PIECE`` of them, each of one node."""
    held, ids = None, []
    def piece():
        return {"node": {"a": held[0], "b": held[1]}, "first": ids[0], "ids": ",".join(map(str, ids))}
    kind = pa.schema([("node", pa.struct([("a", pa.int64()), ("b", pa.int64())])), ("first", pa.int64()), ("ids", pa.string())])
    for batch in batches:
        done = []
        for node, conv_id in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
            if ids and (held != (node["a"], node["b"]) or len(ids) == PIECE):
                done.append(piece())
                ids = []
            held = node["a"], node["b"]
            ids.append(conv_id)
        yield pa.RecordBatch.from_pylist(done, kind)
    if ids:
        yield pa.RecordBatch.from_pylist([piece()], kind)


def _hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's texts of ids, joined by commas, one text in memory at a time."""
    held, digest = None, None
    kind = pa.schema([("node", pa.struct([("a", pa.int64()), ("b", pa.int64())])), ("ends", pa.string())])
    for batch in batches:
        done = []
        for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids")):
            if node == held:
                digest.update(b",")
            else:
                if held:
                    done.append({"node": held, "ends": digest.hexdigest()})
                held, digest = node, hashlib.sha256()
            digest.update(ids.as_buffer())
        yield pa.RecordBatch.from_pylist(done, kind)
    if held:
        yield pa.RecordBatch.from_pylist([{"node": held, "ends": digest.hexdigest()}], kind)


def _ends(last: DataFrame) -> DataFrame:
    """``node, ends``: the hash of the ids of the conversations that end at each node."""
    pieces = stored(last.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(
        _joined_ids, "node struct<a: long, b: long>, first long, ids string"))
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(
        _hashed_ids, "node struct<a: long, b: long>, ends string")


def build(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie over ``turns`` (``conv_id, turn, role, text``; ids are integers).

    ``conversations`` (``conv_id``) names those that may have no turns; they
    are members of the root. Returns ``conv_id`` (the smallest member),
    ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``
    and ``saved_tokens`` of the subtree (words of a node's last turn, for
    each member but one), and ``ends_sha256`` of the ids of the members that
    end here. No conversations give an empty result.
    """
    prefixes = _prefixes(turns)
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id"))
    root = ids.filter("conv_id IS NOT NULL").distinct().select(
        "conv_id", F.lit(0).cast("long").alias("depth"), F.expr(_ROOT).alias("node"),
        F.lit(None).cast("struct<a: long, b: long>").alias("parent"), F.lit(0).cast("long").alias("words"))
    rows = stored(prefixes.unionByName(root))
    nodes = stored(rows.groupBy("node", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        F.first("parent").alias("parent"), F.max("words").alias("words")))

    children = nodes.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("lone"))
    shared = stored(nodes.filter("n_convs > 1").join(children, "node", "left").select(
        "node", "conv_id", "depth", F.when(F.col("n_children").isNull(), 1).otherwise(F.col("lone")).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved"), F.coalesce("n_children", F.lit(0)).alias("n_children")))
    deepest = shared.agg(F.max("depth")).first()[0] or 0
    totals = _rolled_up(shared, rows.filter(F.col("depth") <= deepest).select("conv_id", "depth", "node"), deepest)

    last = stored(rows.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node")))
    # One aggregation puts together what is known of each node.
    known = {"n_children": "long", "leaves": "long", "saved": "long", "ends": "string"}
    facts = [nodes, children.select("node", "n_children"), totals, _ends(last)]
    every = {"depth": "long", "conv_id": "long", "n_convs": "long", "parent": "struct<a: long, b: long>"} | known
    padded = [f.select("node", *[(F.col(c) if c in f.columns else F.lit(None)).cast(t).alias(c) for c, t in every.items()]) for f in facts]
    whole = padded[0]
    for other in padded[1:]:
        whole = whole.unionByName(other)
    whole = stored(whole.groupBy("node").agg(*[F.max(c).alias(c) for c in every]))

    # A parent with one member has its child's; only shared ones are looked up.
    parents = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    parents = F.broadcast(parents) if parents.count() <= BROADCAST_ROWS else parents
    return whole.join(parents, "parent", "left").select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id")).alias("parent_conv_id"),
        "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), F.coalesce("leaves", F.lit(1)).alias("n_leaves"),
        F.coalesce("saved", F.lit(0)).alias("saved_tokens"), F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
