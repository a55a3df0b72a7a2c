"""The records of large CSV files, read by many tasks even where quotes hold line breaks.

Whether a line begins inside quotes depends on all quotes before it. So each
split of a file first only counts its quotes; running totals over the splits
then tell every task how its own lines begin. Records that reach into another
split are put together from their pieces, at most two a split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_OUT = pa.schema([("record", pa.string()), ("split", pa.int64()), ("piece", pa.int32()), ("opens", pa.bool_()),
                  ("heading", pa.bool_())])


class _Split:
    """Joins the lines of one split to records."""

    def __init__(self, number: int, inside: bool, heading: bool):
        self.number, self.inside, self.heading = number, inside, heading
        self.continues = inside  # the first record began in an earlier split
        self.held: list[str] = []  # lines of a record that hasn't ended yet

    def _row(self, record: str, piece: int | None, opens: bool) -> pa.RecordBatch:
        row = pa.RecordBatch.from_pylist([{
            "record": record, "split": self.number, "piece": piece, "opens": opens, "heading": self.heading}], _OUT)
        self.heading = False
        return row

    def add(self, lines: pa.Array) -> Iterator[pa.RecordBatch]:
        quotes = pc.count_substring(lines, '"').to_numpy(zero_copy_only=False)
        unfinished = (np.cumsum(quotes) + self.inside) % 2
        self.inside = bool(unfinished[-1])
        ends = np.flatnonzero(unfinished == 0) + 1
        if not len(ends):
            self.held += lines.to_pylist()
            return
        yield self._row("\n".join(self.held + lines[:ends[0]].to_pylist()), 0 if self.continues else None, False)
        self.continues = False
        records = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), lines), "\n")
        n = len(records)
        yield pa.RecordBatch.from_arrays([records, pa.array(np.full(n, self.number)), pa.nulls(n, pa.int32()),
                                          pa.array(np.zeros(n, bool)), pa.array(np.zeros(n, bool))], schema=_OUT)
        self.held = lines[ends[-1]:].to_pylist()

    def close(self) -> Iterator[pa.RecordBatch]:
        if self.held:
            yield self._row("\n".join(self.held), 1, not self.continues)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of the splits that a task reads, one after the other."""
    split = None
    for batch in batches:
        number = batch.column("split").to_numpy()
        starts = np.flatnonzero(np.diff(number, prepend=-1))
        starts = np.unique(np.append(0, starts)) if len(number) else starts
        for start, end in zip(starts, np.append(starts[1:], len(number))):
            if split is None or split.number != number[start]:
                if split:
                    yield from split.close()
                split = _Split(int(number[start]), batch.column("inside")[start].as_py(), batch.column("heading")[start].as_py())
            yield from split.add(batch.column("value")[start:end])
    if split:
        yield from split.close()


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``record``: each record below the headings of the CSV file or folder ``path``, as its raw text.

    Records end with a line break outside quotes (``\\n`` or ``\\r\\n``). A quote
    always begins or ends quoted text, wherever it stands, so a file whose
    last quote is never closed ends in one long record. Empty lines are left out.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    before = Window.partitionBy("file").orderBy("start")
    # One row per split of some 128 MB, so these stay small beside the data.
    splits = lines.groupBy("file", "start").agg(F.sum(quotes).alias("quotes")).select(
        "file", "start", F.row_number().over(Window.orderBy("file", "start")).cast("long").alias("split"),
        (F.sum("quotes").over(before) % 2 == 1).alias("unfinished"),
        ((F.sum("quotes").over(before) - F.col("quotes")) % 2 == 1).alias("inside"))

    def records(of: DataFrame) -> DataFrame:
        return lines.join(F.broadcast(of), ["file", "start"]).select(
            "value", "split", "inside", (F.col("start") == 0).alias("heading")).mapInArrow(
            _joined, "record string, split long, piece int, opens boolean, heading boolean")

    whole = records(splits).filter("piece IS NULL AND NOT heading").select("record")
    # Only splits that begin or end inside a record are read for pieces.
    pieces = records(splits.filter("inside OR unfinished")).filter("piece IS NOT NULL").join(
        F.broadcast(splits.select("split", "file")), "split")
    nth = F.sum(F.col("opens").cast("int")).over(Window.partitionBy("file").orderBy("split", "piece"))
    joined = pieces.withColumn("nth", nth).groupBy("file", "nth").agg(
        F.array_sort(F.collect_list(F.struct("split", "piece", "record"))).alias("pieces"),
        F.max("heading").alias("heading")).filter("NOT heading").select(
        F.array_join("pieces.record", "\n").alias("record"))
    return whole.unionByName(joined).select(F.rtrim("record", F.lit("\r")).alias("record")).filter("record != ''")
