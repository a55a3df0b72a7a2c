"""A quality score for every document, from boosted trees over statistics of its whole text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.boosting import Trees, fit
from martkit.llm.line_rules import text_counts
from martkit.llm.work import stored

#: Labelled rows, at most, that the trees are fitted to. They are drawn by a hash of the id.
TRAINING_ROWS = 50_000

#: Groups of ASCII characters whose shares are features, and code points above ASCII.
_GROUPS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "stop": b".", "comma": b",", "loud": b"!?",
    "symbol": b"#*$%&|<>", "bracket": b"()[]{}", "link": b"/:@=_\\", "quote": b"\"'`", "line": b"\n",
}
_GROUP_OF = np.full(256, len(_GROUPS), np.uint8)
for _i, _group in enumerate(_GROUPS.values()):
    _GROUP_OF[list(_group)] = _i
FEATURES = ["words", "word_length", "word_spread", "longest_word", "new_words", "symbols", "repeated_lines", "repeated_words",
            "lines", "short_lines", "beyond_ascii", *_GROUPS]


def statistics(text: bytes) -> np.ndarray:
    """The ``FEATURES`` of a text; all 0 for an empty one."""
    words = text.split()
    if not words:
        return np.zeros(len(FEATURES), np.float32)
    n, points, symbols, same_lines, same_words = text_counts(text)
    lengths = np.fromiter(map(len, words), np.int64, n)
    lines = [len(x.split()) for x in text.split(b"\n") if x.strip()]
    codes = np.frombuffer(text, np.uint8)
    groups = np.bincount(_GROUP_OF[codes], minlength=len(_GROUPS) + 1)[:-1]
    return np.array([
        np.log1p(n), points / n, lengths.std(), lengths.max(), len(set(words)) / n**0.8, symbols / n, same_lines / len(lines),
        same_words / n, n / len(lines), sum(x < 4 for x in lines) / len(lines), (codes > 127).mean(), *groups / len(codes),
    ], np.float32)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = [statistics(t or b"") for t in batch.column("text").to_pylist()]
        flat = np.concatenate(values) if values else np.zeros(0, np.float32)
        ends = np.arange(len(values) + 1, dtype=np.int32) * len(FEATURES)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(ends, flat)], ["doc_id", "features"])


def _matrix(column) -> np.ndarray:
    return np.asarray(column.combine_chunks().flatten() if isinstance(column, pa.ChunkedArray) else column.flatten(),
                      np.float32).reshape(-1, len(FEATURES))


def _scored(trees: Trees):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.drop_columns("features").append_column("score", pa.array(trees.scores(_matrix(batch.column("features")))))
    return run


def held_out(doc_id: str) -> Column:
    """Whether a document's label is for tests only: a quarter of all ids, by their CRC-32."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Per row of ``docs`` (``doc_id, text``): ``doc_id, held_out, score, predicted``.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; others are ignored).
    Only labels of documents that aren't held out are learned from. An empty
    or NULL text is scored like any other. Without labels every score is 0.5.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    measured = stored(rows.mapInArrow(_measured, "doc_id long, features array<float>"))
    known = measured.filter(~held_out("doc_id")).join(
        labels.filter("quality IN (0, 1)").select("doc_id", "quality"), "doc_id").select("doc_id", "features", "quality")
    share = training_rows / max(known.count(), 1)
    if share < 1:  # a little less, so that chance doesn't exceed the bound
        known = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(0.97 * share * 1_000_000))
    sample = known.orderBy("doc_id", "quality", "features").toArrow()
    trees = fit(_matrix(sample.column("features")), np.asarray(sample.column("quality"), float))
    scored = measured.mapInArrow(_scored(trees), "doc_id long, score double")
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))

