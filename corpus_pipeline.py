"""From raw documents to training data, in stages that each read what the one before has written.

A stage's result must be written before the next one begins: that one
deletes the tables that the stage before it has worked with.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from martkit.llm import exact, line_rules, mixing, neardup, pieces
from martkit.llm.work import release, stored, tables_in

#: Work tables of the latest stage.
_made: list[str] = []


@contextmanager
def _fresh_tables(spark: SparkSession) -> Iterator[None]:
    """Deletes the work tables of the stage before, and lists those of this one."""
    release(spark, _made)
    with tables_in(_made):
        yield


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rejects poor texts, and removes lines that many documents of a source share."""
    with _fresh_tables(spark):
        return line_rules.apply_rules(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each text."""
    with _fresh_tables(spark):
        return exact.drop_exact_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares 80% of its 5-word shingles."""
    with _fresh_tables(spark):
        return neardup.drop_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Brings the sources to their target weights, by leaving out or repeating blocks of words."""
    with _fresh_tables(spark):
        return mixing.mixed_documents(docs)


def subword_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes every text, and checks that it decodes to the same."""
    with _fresh_tables(spark):
        return pieces.encode_and_check(docs, pieces.default_model())


STAGES = [
    ("quality rules", quality_rules),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("source mix", source_mix),
    ("subword ids", subword_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; each is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
