"""Near duplicates by an LSH forest over MinHash signatures.

The signature of a document's shingle set is sorted in several orders, each
starting at another place of the signature. Documents that share the start
of an order stand side by side in it, those with the longest common prefix
closest. Neighbours become candidates, and so do each region's members with
its smallest one; crowded regions are also split at greater depth. All
candidates are confirmed on their full shingle sets before they count; where
there are many, those that a sketch of both sets rules out for certain are
left out first, so that their texts needn't be brought together.

A large group of edits of one text also holds documents that are similar
enough only to a few others of the group. A second walk through the forest
seeks these: it compares whole signatures of documents that stand near each
other but aren't connected yet. Where a region holds more documents than the
walk compares, it is repeated with fresh signatures, and so in new orders,
until such a walk confirms no new link.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.components import connected_components
from martkit.llm.shingles import mixed, shingle_set
from martkit.llm.work import ROW, numbered, stored, with_rows

#: Sorted orders, and the signature values that two documents must share at an order's start. Sets
#: with a similarity of 0.8 do so in one of the orders with a probability of 0.99997.
ORDERS, DEPTH = 20, 4
VALUES = ORDERS * DEPTH
#: Values by which an order is sorted, and members above which a region is split DEPTH values deeper.
SORTED, CROWDED = 3 * DEPTH, 32
#: The second walk compares each row with so many before and after it, and takes the most similar ones.
AROUND, TAKEN = 32, 2
#: Closest candidates of each document that are compared one after the other, before all that are left.
CLOSEST = 2
#: Bits of a set's sketch. Sets of a few hundred shingles hardly share any; far larger ones fill them, and rule out nothing.
BITS = 1024


@cache
def _seeds(turn: int) -> tuple[np.ndarray, np.ndarray]:
    seeds = mixed(np.arange(1, 2 * VALUES + 1, dtype=np.uint64) + np.uint64(2 * VALUES * turn))
    return seeds[:VALUES, None], seeds[VALUES:, None] | np.uint64(1)


def signature(shingles: np.ndarray, turn: int = 0) -> bytes:
    """16 bits of the smallest hash under each of ``VALUES`` hash functions, others in each ``turn``."""
    xor, times = _seeds(turn)
    least = np.full(VALUES, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 1024):
        np.minimum(least, ((shingles[i:i + 1024] ^ xor) * times).min(axis=1), out=least)
    return mixed(least).astype(np.uint16).tobytes()


def sketch(shingles: np.ndarray) -> bytes:
    """``BITS`` bits, of which each shingle sets one."""
    bits = np.zeros(BITS, bool)
    bits[(shingles % np.uint64(BITS)).astype(np.int64)] = True
    return np.packbits(bits).tobytes()


def may_link(sizes: tuple[np.ndarray, np.ndarray], sketches: tuple[np.ndarray, np.ndarray], percent: int) -> np.ndarray:
    """Whether pairs of sets can share ``percent`` of their union, by their sizes and sketches (a row of bytes each).

    Each bit that only one set has stands for at least one shingle that the
    other lacks, so no pair that is similar enough is ever ruled out.
    """
    (size_a, size_b), (a, b) = sizes, sketches
    common = np.minimum(size_a - np.bitwise_count(a & ~b).sum(axis=1, dtype=np.int64),
                        size_b - np.bitwise_count(b & ~a).sum(axis=1, dtype=np.int64))
    return 100 * common >= percent * (size_a + size_b - common)


def _profiles(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t, width) for t in batch.column("text").to_pylist()]
            spread = [(s ^ (s >> np.uint64(32))) * s for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch.column(ROW),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                pa.array(np.array([s.sum(dtype=np.uint64) for s in spread], np.uint64).view(np.int64)),
                pa.array([signature(s) if len(s) else None for s in sets], pa.binary()),
                pa.array([sketch(s) for s in sets], pa.binary()),
            ], [ROW, "n_shingles", "set_a", "set_b", "signature", "sketch"])
    return run


def _signatures(width: int, turn: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [signature(shingle_set(t, width), turn) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(ROW), pa.array(found, pa.binary())], ["node", "signature"])
    return run


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate pairs of one sorted slice of the forest."""
    parts = [b for b in batches if b.num_rows]
    if not parts:
        return
    table = pa.Table.from_batches(parts)
    order, node = (table.column(c).to_numpy() for c in ("order", "node"))
    label = np.frombuffer(b"".join(table.column("label").to_pylist()), np.uint16).reshape(-1, SORTED)
    same = (label[1:] == label[:-1]) & (order[1:] == order[:-1])[:, None]
    shared = np.concatenate([[0], np.logical_and.accumulate(same, axis=1).sum(axis=1)])  # with the row before
    near = np.flatnonzero(shared >= DEPTH)
    pairs = [(node[near], node[near - 1], shared[near])]
    # The most common label of a region is that of its typical text, of which the others are edits.
    starts = np.flatnonzero(shared < SORTED)
    alike = np.repeat(np.diff(np.append(starts, len(node))), np.diff(np.append(starts, len(node))))
    typical = np.lexsort((node, -alike, np.cumsum(shared < DEPTH)))
    inside = np.ones(len(node), bool)
    for depth in range(DEPTH, SORTED + 1, DEPTH):
        starts = np.flatnonzero(shared < depth)
        sizes = np.diff(np.append(starts, len(node)))
        size = np.repeat(sizes, sizes)
        middle = node[typical[starts]] if depth == DEPTH else np.minimum.reduceat(node, starts)
        for one in (np.minimum.reduceat(node, starts), middle)[: 1 + (depth == DEPTH)]:
            first = np.repeat(one, sizes)
            at = np.flatnonzero(inside & (size > 2) & (first != node))
            pairs.append((node[at], first[at], np.full(len(at), depth)))
        inside &= size > CROWDED
    a, b, weight = (np.concatenate(x) for x in zip(*pairs))
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.array(weight.astype(np.int64))], ["a", "b", "weight"])


def _unconnected(percent: int):
    """Candidate pairs of one sorted slice whose ends are in different components.

    A node that wasn't compared with its whole region, or had more candidates
    than are taken, also comes with a NULL for ``b``.
    """
    least = VALUES * (percent - 15) // 100  # an estimate over VALUES values is hardly ever 15 points off

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = []
        for batch in batches:
            rows = pa.Table.from_batches([*last, batch]).combine_chunks()
            last = rows.slice(max(0, rows.num_rows - AROUND)).to_batches()
            node, root = (rows.column(c).to_numpy() for c in ("node", "root"))
            label = np.frombuffer(b"".join(rows.column("label").to_pylist()), np.uint16).reshape(-1, VALUES)
            alike = np.zeros((len(node), 2 * AROUND), np.int16)
            unseen = np.zeros(len(node), bool)
            for step in range(1, min(AROUND, len(node) - 1) + 1):
                region = (label[step:, :DEPTH] == label[:-step, :DEPTH]).all(axis=1)
                if step == AROUND:
                    unseen[step:] |= region
                    unseen[:-step] |= region
                at = np.flatnonzero(region & (root[step:] != root[:-step]))
                alike[at + step, AROUND - step] = alike[at, AROUND + step - 1] = (label[at + step] == label[at]).sum(axis=1)
            best = np.argsort(-alike, axis=1, kind="stable")[:, :TAKEN]
            at, nth = np.nonzero(np.take_along_axis(alike, best, axis=1) >= least)
            place = best[at, nth]
            other = node[at + place - AROUND + (place >= AROUND)]
            # Both ends of a pair mostly find each other.
            a, b = np.unique([np.minimum(node[at], other), np.maximum(node[at], other)], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
            more = np.unique(node[unseen | ((alike >= least).sum(axis=1) > TAKEN)])
            yield pa.RecordBatch.from_arrays([pa.array(more), pa.nulls(len(more), pa.int64())], ["a", "b"])
    return run


def _possible(pairs: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a, b``) that the sketches of their sets don't rule out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = tuple(batch.column(f"{end}_size").to_numpy() for end in "ab")
            sketches = tuple(np.frombuffer(b"".join(batch.column(f"{end}_sketch").to_pylist()), np.uint8).reshape(-1, BITS // 8)
                             for end in "ab")
            yield batch.select(["a", "b"]).filter(pa.array(may_link(sizes, sketches, percent)))

    of = lambda end: profiles.select(
        F.col(ROW).alias(end), F.col("n_shingles").alias(f"{end}_size"), F.col("sketch").alias(f"{end}_sketch"))
    return stored(pairs.select("a", "b").join(of("a"), "a").join(of("b"), "b").mapInArrow(run, "a long, b long"))


def _confirmed(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text, known = None, None  # of the last right side: pairs that share it follow each other
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                if (right := right.as_py()) != text:
                    text, known = right, shingle_set(right, width)
                other = shingle_set(left.as_py(), width)
                common = len(np.intersect1d(other, known, assume_unique=True))
                keep.append(100 * common >= percent * (len(other) + len(known) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _confirm(pairs: DataFrame, rows: DataFrame, width: int, percent: int) -> DataFrame:
    """The ``pairs`` (``a, b``) whose full shingle sets are similar enough."""
    nodes = stored(pairs.select(F.explode(F.array("a", "b")).alias(ROW)).distinct())
    texts = stored(with_rows(rows.select(ROW, "text"), nodes))
    left = texts.select(F.col(ROW).alias("b"), F.col("text").cast("binary").alias("left"))
    right = texts.select(F.col(ROW).alias("a"), F.col("text").cast("binary").alias("right"))
    return stored(pairs.select("a", "b").join(left, "b").join(right, "a").select("a", "b", "left", "right").mapInArrow(
        _confirmed(width, percent), "a long, b long"))


def _apart(pairs: DataFrame, roots: DataFrame, *columns: str) -> DataFrame:
    """The ``pairs`` whose ends aren't connected yet."""
    of = lambda end: roots.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root"))
    return pairs.join(of("a"), "a", "left").join(of("b"), "b", "left").filter(
        F.coalesce("a_root", "a") != F.coalesce("b_root", "b")).select("a", "b", *columns)


def _forest(nodes: DataFrame, values: int, *columns: str) -> DataFrame:
    """``nodes`` once in each order, sorted by the ``values`` signature values from its start on."""
    turned = F.substring(F.concat("signature", "signature"), F.col("order") * 2 * DEPTH + 1, F.lit(2 * values))
    orders = F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("order")
    forest = nodes.select("node", "signature", *columns, orders).select("order", turned.alias("label"), "node", *columns)
    slices = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["order", "label", "node"]
    return forest.repartitionByRange(slices, *order).sortWithinPartitions(*order)


def find_near_duplicates(rows: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``rows`` (``doc_id, text, __row``): its component of similar documents.

    Returns ``__row, doc_id, n_shingles, component_id, kept``. Documents are
    linked when the intersection of their sets of ``width``-word shingles
    makes up ``percent`` of the union. ``component_id`` is the smallest
    ``doc_id`` that links reach, and one row of each component is kept: that
    with this id, the first of several. A text without words is linked with
    nothing. A NULL id comes last. An empty table gives an empty result.
    """
    text = rows.select(ROW, F.col("text").cast("binary").alias("text"))
    profiles = stored(text.mapInArrow(
        _profiles(width), f"{ROW} long, n_shingles long, set_a long, set_b long, signature binary, sketch binary"))
    # Equal sets need one place in the forest.
    key = ["set_a", "set_b", "signature"]
    nodes = stored(profiles.filter("n_shingles > 0").groupBy(*key).agg(F.min(ROW).alias("node")))
    candidates = stored(_forest(nodes, SORTED).mapInArrow(
        _neighbours, "a long, b long, weight long").groupBy("a", "b").agg(F.sum("weight").alias("weight")))

    # A document's closest candidates usually settle its component; the others are compared if they don't.
    rest, roots = candidates, None
    for _ in range(CLOSEST):
        closest = stored(rest.groupBy("b").agg(F.max_by("a", F.struct("weight", -F.col("a"))).alias("a")))
        roots = connected_components(_confirm(closest, rows, width, percent), roots)
        untried = rest.join(closest, ["a", "b"], "left_anti")
        rest = stored(_apart(untried, roots, "weight"))
    roots = connected_components(_confirm(_possible(rest, profiles, percent), rows, width, percent), roots)

    # Only documents that have met others can have missed some.
    met = candidates.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    mates = stored(nodes.join(met, "node").join(roots, "node", "left").select(
        "node", "signature", F.coalesce("root", "node").alias("root")))
    tried, turn = candidates.select("a", "b"), 0
    while True:
        walked = stored(_forest(mates, VALUES, "root").mapInArrow(_unconnected(percent), "a long, b long").distinct())
        missed = stored(walked.filter("b IS NOT NULL").join(tried, ["a", "b"], "left_anti"))
        found = _confirm(_possible(missed, profiles, percent), rows, width, percent)
        if news := not found.isEmpty():
            roots = connected_components(found, roots)
        crowd = walked.filter("b IS NULL").select(F.col("a").alias(ROW))
        if crowd.isEmpty() or (turn and not news):
            break
        tried, turn = tried.unionByName(missed), turn + 1
        fresh = with_rows(text, crowd).mapInArrow(_signatures(width, turn), "node long, signature binary")
        mates = stored(fresh.join(roots, "node", "left").select("node", "signature", F.coalesce("root", "node").alias("root")))

    placed = profiles.join(nodes, key, "left").join(roots, "node", "left").select(
        ROW, "n_shingles", F.coalesce("root", "node", ROW).alias("component"))
    placed = stored(placed.join(rows.select(ROW, "doc_id"), ROW))
    first = placed.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", ROW)).alias("first"))
    return placed.join(stored(first), "component").select(
        ROW, "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"),
        (F.col(ROW) == F.col(f"first.{ROW}")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of similar documents, in its own columns."""
    rows = numbered(docs)
    dropped = stored(find_near_duplicates(rows, width, percent).filter("NOT kept").select(ROW))
    return with_rows(rows, dropped, "left_anti").select(*docs.columns)
