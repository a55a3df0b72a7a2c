"""Quality rules: text statistics, and lines that too many documents of a host share.

Every line is hashed in normalised form. A line that many distinct documents
of one host have is boilerplate and is removed; a document that loses most
of its words that way is rejected. Copies of one text must not make their
own lines look common, so a line's documents are counted by the hash of their
whole normalised text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.shingles import windows, word_hashes
from martkit.llm.work import ROW, numbered, stored, with_length, with_rows

#: Distinct documents of a host that may share a line: this share of all it has, but at least so many.
#: A share treats text of one kind alike in hosts of any size; ordinary short lines stay below it.
LINE_SHARE, LINE_LIMIT = 0.05, 20
#: Share of its words that a document must keep when common lines are gone.
LEAST_LEFT = 0.25
#: A document needs this many words, and at most this percentage of them in repeated windows of 8 words.
LEAST_WORDS, MOST_REPEATED = 20, 30

_SYMBOLS = b"#*$%&|<>"
_SPACE = b" \t\n\v\f\r"
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def line_key(line: bytes) -> int:
    """Hash of a line with A-Z in lower case and single spaces; signed, 64 bits."""
    return xxhash.xxh3_64_intdigest(b" ".join(line.lower().split())) - (1 << 63)


def repeated_words(hashes: np.ndarray, width: int = 8) -> int:
    """Words inside windows of ``width`` words that occur twice or more, the first time included."""
    found = windows(hashes, width)
    if len(found) < 2:
        return 0
    _, group, counts = np.unique(found, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[group] > 1)
    edges = np.zeros(len(hashes) + 1, np.int64)
    edges[starts] += 1
    np.subtract.at(edges, starts + width, 1)
    return int((np.cumsum(edges) > 0).sum())


def text_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, their code points, symbols, repeated lines and words in repeated windows of a UTF-8 text."""
    hashes = word_hashes(text)
    raw = text.translate(None, _SPACE)
    points = len(raw.decode("utf-8", "replace"))
    lines = [x for x in text.split(b"\n") if x.strip(_SPACE)]
    return (len(hashes), points, len(raw) - len(raw.translate(None, _SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(hashes))


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, ends, keys, words, wholes = [], [0], [], [], []
        for text in batch.column("text").to_pylist():
            text = text or b""
            counts.append(text_counts(text))
            wholes.append(line_key(text))
            lines: dict[int, int] = {}
            for line in text.split(b"\n"):
                if n := len(line.split()):
                    key = line_key(line)
                    lines[key] = lines.get(key, 0) + n
            keys += lines
            words += lines.values()
            ends.append(len(keys))
        lines = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(keys, pa.int64()), pa.array(words, pa.int32())], ["line", "words"]))
        columns = [pa.array([c[i] for c in counts], pa.int64()) for i in range(len(_COUNTS))]
        yield pa.RecordBatch.from_arrays([batch.column(ROW), batch.column("host"), pa.array(wholes, pa.int64()), *columns, lines],
                                         [ROW, "host", "whole", *_COUNTS, "lines"])


def judge(rows: DataFrame, host: str = "source", line_limit: int = LINE_LIMIT, least_left: float = LEAST_LEFT,
          line_share: float = LINE_SHARE) -> DataFrame:
    """Per row of ``rows`` (``doc_id, text, __row`` and the ``host`` column): counts and verdicts.

    Returns ``__row, doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, common_lines``; the last is the list
    of line hashes to remove, or NULL. A NULL text has no words and fails; a
    NULL host is a host of its own. An empty table gives an empty result.
    """
    texts = rows.select(ROW, F.struct(F.col(host).cast("string").alias("name")).alias("host"),
                        F.col("text").cast("binary").alias("text"))
    schema = ", ".join([f"{ROW} long, host struct<name: string>, whole long", *(f"{c} long" for c in _COUNTS),
                        "lines array<struct<line: long, words: int>>"])
    profiles = stored(texts.mapInArrow(_profile, schema))
    lines = profiles.select(ROW, "host", "whole", F.explode("lines").alias("l")).select(ROW, "host", "whole", "l.*")
    # Distinct first, so that the copies and documents of a very common line are spread over all tasks.
    shared = lines.select("host", "line", "whole").distinct().groupBy("host", "line").agg(F.count(F.lit(1)).alias("documents"))
    sizes = profiles.select("host", "whole").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("size"))
    common = stored(shared.filter(F.col("documents") > line_limit).join(sizes, "host").filter(
        F.col("documents") > line_share * F.col("size")).select("host", "line"))
    removed = lines.join(common, ["host", "line"]).groupBy(ROW).agg(
        F.sum("words").alias("lost"), F.collect_list("line").alias("common_lines"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("lost", F.lit(0))
    return profiles.drop("lines", "host", "whole").join(removed, ROW, "left").join(rows.select(ROW, "doc_id"), ROW).select(
        ROW, "doc_id", *_COUNTS, failed.alias("base_failed"),
        (~failed & (left >= least_left * F.col("n_words"))).alias("kept"), "common_lines")


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, common in zip(batch.column("text").to_pylist(), batch.column("__common").to_pylist()):
            common = set(common)
            texts.append("\n".join(x for x in text.split("\n") if line_key(x.encode()) not in common))
        yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))


def apply_rules(docs: DataFrame, host: str = "source", **limits) -> DataFrame:
    """``docs`` without rejected documents and without common lines, in its own columns.

    ``n_chars``, if there, follows the text where lines were removed.
    """
    rows = numbered(docs)
    verdicts = judge(rows, host, **limits).select(ROW, "kept", F.col("common_lines").alias("__common"))
    # Most documents stay as they are: only the rows of the others are looked up.
    others = stored(verdicts.filter("NOT kept OR __common IS NOT NULL"))
    lines = others.filter("kept").select(ROW, "__common")
    changed = with_rows(rows, lines).join(lines, ROW)
    cleaned = with_length(changed.mapInArrow(_without_lines, changed.schema), docs)
    return with_rows(rows, others, "left_anti").select(*docs.columns).unionByName(cleaned)
