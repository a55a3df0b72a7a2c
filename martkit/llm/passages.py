"""Passages that repeat across documents, found with a sparse suffix array.

Only suffixes that start at minimisers are kept: the words whose following
``SEED`` words hash lowest in a window. Equal passages have equal minimisers,
and a passage of ``LEAST_WORDS`` words has at least one. The suffixes that
share their first words are sorted, neighbours are compared, and each match
is extended to the left and to the right.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.shingles import windows, word_hashes
from martkit.llm.work import ROW, stored, with_rows

#: Words of a repeated passage, at least, and words by which suffixes find each other.
LEAST_WORDS, SEED = 50, 20
#: Words kept to each side of a minimiser for sorting and extending; matches of neighbouring minimisers join up.
REACH = 64
#: Suffixes with equal first words that one task may hold together.
CROWD = 2_000


def minimisers(seeds: np.ndarray, width: int) -> np.ndarray:
    """The places that hold the smallest value (the last of equal ones) of some ``width`` neighbours."""
    if not len(seeds):
        return np.zeros(0, np.int64)
    if len(seeds) <= width:
        return np.array([len(seeds) - 1 - int(seeds[::-1].argmin())])
    views = np.lib.stride_tricks.sliding_window_view(seeds, width)[:, ::-1]
    found = np.unique(np.arange(len(views)) + width - 1 - views.argmin(axis=1))
    if not (seeds[found[1:]] == seeds[found[:-1]]).any():
        return found
    kept = [found[0]]  # the same few words over and over: one place in half a window will do
    for place in found[1:]:
        if seeds[place] != seeds[kept[-1]] or place - kept[-1] >= width // 2:
            kept.append(place)
    return np.array(kept)


def _lowered(text: bytes | None) -> np.ndarray:
    return word_hashes((text or b"").lower())


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, seeds, places = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for row, text in zip(batch.column(ROW).to_pylist(), batch.column("text").to_pylist()):
            all_seeds = windows(_lowered(text), SEED)
            at = minimisers(all_seeds, LEAST_WORDS - SEED + 1) if len(all_seeds) > LEAST_WORDS - SEED else np.zeros(0, np.int64)
            rows.append(np.full(len(at), row))
            seeds.append(all_seeds[at])
            places.append(at)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.concatenate(rows)), pa.array(np.concatenate(seeds).view(np.int64)),
            pa.array(np.concatenate(places).astype(np.int32))], [ROW, "seed", "place"])


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words around each repeated minimiser, 4 bytes of hash for each, to the right and to the left."""
    for whole in batches:
        for batch in (whole.slice(i, 64) for i in range(0, whole.num_rows, 64)):
            rows, seeds, counts, places, right, left = [], [], [], [], [], []
            for row, text, found in zip(*(batch.column(c).to_pylist() for c in (ROW, "text", "found"))):
                words = _lowered(text).astype(">u4")
                back = words[::-1]
                for f in found:
                    place = f["place"]
                    rows.append(row)
                    seeds.append(f["seed"])
                    counts.append(f["n"])
                    places.append(place)
                    right.append(words[place:place + REACH].tobytes())
                    left.append(back[len(words) - place:len(words) - place + REACH].tobytes())
            yield pa.RecordBatch.from_arrays([
                pa.array(rows, pa.int64()), pa.array(seeds, pa.int64()), pa.array(counts, pa.int64()), pa.array(places, pa.int32()),
                pa.array(right, pa.binary()), pa.array(left, pa.binary())], [ROW, "seed", "n", "place", "right", "left"])


def _common(a: bytes, b: bytes) -> int:
    """Words that two sides share from the start."""
    if a == b:
        return len(a) // 4
    n = min(len(a), len(b)) // 4
    x, y = np.frombuffer(a, np.uint32, n), np.frombuffer(b, np.uint32, n)
    differ = np.flatnonzero(x != y)
    return int(differ[0]) if len(differ) else n


def _nearest(suffixes: list[tuple]) -> Iterator[tuple]:
    """Spans that sorted suffixes share with the nearest ones of other documents, before and after them."""
    for way in (suffixes, suffixes[::-1]):
        last = other = (None, None, 0, b"", b"")
        for suffix in way:
            row, seed, place, right, left = suffix
            if row != last[0]:
                other = last
            last = suffix
            if other[1] == seed:
                before, after = _common(left, other[4]), _common(right, other[3])
                if before + after >= LEAST_WORDS:
                    yield row, place - before, place + after, other[0]


def _matches(whole_seeds: bool):
    """Compares the suffixes of a slice, sorted by one side; by the other one too if the slice holds ``whole_seeds``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if not parts:
            return
        table = pa.Table.from_batches(parts).select([ROW, "seed", "place", "right", "left"])
        suffixes = list(zip(*(c.to_pylist() for c in table.columns)))
        spans = set(_nearest(suffixes))
        if whole_seeds:
            suffixes.sort(key=itemgetter(1, 4, 3, 0, 2))
            spans.update(_nearest(suffixes))
        spans = sorted(spans)
        yield pa.RecordBatch.from_arrays([pa.array([s[i] for s in spans], pa.int64()) for i in range(4)], [ROW, "start", "stop", "other"])
    return run


def find_repeats(rows: DataFrame) -> DataFrame:
    """Passages of ``LEAST_WORDS`` or more words that another document has too.

    ``rows`` has ``doc_id, text, __row``. Returns ``__row, doc_id, start,
    stop`` (in words, ``stop`` excluded) and ``other_id``, the smallest id of
    the documents that a part of the passage was matched with. Spans of a
    document don't overlap. A-Z and a-z are the same; white space doesn't
    matter. Texts with fewer words, or NULL, have no passages.
    """
    texts = rows.select(ROW, F.col("text").cast("binary").alias("text"))
    seeds = stored(texts.mapInArrow(_seeds, f"{ROW} long, seed long, place int"))
    # Seeds in two documents or more, counted within tasks first.
    repeated = stored(seeds.groupBy("seed").agg(F.count(F.lit(1)).alias("n"), F.min(ROW).alias("a"), F.max(ROW).alias("b")).filter(
        "a < b").select("seed", "n"))
    found = stored(seeds.join(repeated, "seed").groupBy(ROW).agg(F.collect_list(F.struct("seed", "place", "n")).alias("found")))
    suffixes = with_rows(texts, found).join(found, ROW).mapInArrow(
        _suffixes, f"{ROW} long, seed long, n long, place int, right binary, left binary")

    # Sorted once by what follows and once by what precedes, a suffix stands next to its longest match either way.
    # All suffixes of a seed meet in one task, which sorts them both ways. Where a crowd shares a seed, they spread
    # over slices in sorted order instead, once for each way.
    around = stored(suffixes)
    slices = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    span = f"{ROW} long, start long, stop long, other long"
    spans = around.filter(F.col("n") <= CROWD).drop("n").repartition(slices, "seed").sortWithinPartitions(
        "seed", "right", "left", ROW, "place").mapInArrow(_matches(whole_seeds=True), span)
    for first, second in (("right", "left"), ("left", "right")):
        order = ["seed", first, second, ROW, "place"]
        spans = spans.unionByName(around.filter(F.col("n") > CROWD).drop("n").repartitionByRange(
            slices, *order[:3]).sortWithinPartitions(*order).mapInArrow(_matches(whole_seeds=False), span))

    # Overlapping spans of a document become one; their number is bounded by its minimisers.
    order = Window.partitionBy(ROW).orderBy("start", "stop")
    reached = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    runs = spans.withColumn("new", (F.coalesce(reached, F.lit(-1)) < F.col("start")).cast("int")).withColumn(
        "run", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    merged = runs.groupBy(ROW, "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"), F.min("other").alias("other"))
    ids = stored(rows.select(ROW, "doc_id"))
    return merged.join(ids, ROW).join(ids.select(F.col(ROW).alias("other"), F.col("doc_id").alias("other_id")), "other").select(
        ROW, "doc_id", "start", "stop", "other_id")
