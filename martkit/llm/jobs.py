"""Corpus jobs as functions of (spark, folder of Parquet tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import exact, line_rules, mixing, neardup, passages, pieces, quality_model, sharding, whitening
from martkit.llm.work import ROW, stored


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays for its text."""
    return exact.find_exact_duplicates(_table(spark, folder, "documents")).drop(ROW)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 8 shards of near-equal bytes, in order of doc_id."""
    content = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select("doc_id", "text", F.crc32(content.cast("binary")).alias("text_crc32"))
    return sharding.shard_by_bytes(docs, F.octet_length(content) + 1).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by weight takes of every document."""
    return mixing.mix_report(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its component of documents alike in 80% of their 4-word shingles."""
    rows = _table(spark, folder, "documents").select("doc_id", "text", F.monotonically_increasing_id().alias(ROW))
    return neardup.find_near_duplicates(stored(rows), width=4).drop(ROW)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learned from the labels that aren't held out."""
    return quality_model.score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text counts, and whether the quality rules keep it."""
    rows = _table(spark, folder, "documents").select("doc_id", "text", "source", F.monotonically_increasing_id().alias(ROW))
    return line_rules.judge(stored(rows)).drop(ROW, "common_lines")


def subword_ids(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Every document's subword ids; ``model`` defaults to the BPE model in the folder TOKENIZER_DIR."""
    return pieces.encode_and_check(_table(spark, folder, "documents"), model or pieces.default_model())


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of 50 or more words that documents share, in each of them."""
    rows = _table(spark, folder, "documents").select("doc_id", "text", F.monotonically_increasing_id().alias(ROW))
    return passages.find_repeats(stored(rows)).drop(ROW)


#: Embedding entries are rounded down to 1/64 and shifted, so that sums over them are exact.
STEPS, SHIFT = 64, 1_000_000


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding on the 16 directions of most variance, each scaled to variance 1.

    ``deviation`` is the squared distance from the mean, times the square of
    the number ``n`` of distinct vectors; NULL if it doesn't fit in a long.
    """
    rows = _table(spark, folder, "embeddings").filter(whitening.usable(F.col("embedding")))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS).cast("long") + SHIFT)
    rows = rows.select(F.col("vec_id").alias(ROW), steps.alias("vector"))
    found = whitening.whiten(rows, 16)
    if found is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    placed, fit = found
    sums = F.array(*[F.lit(s).cast("long") for s in fit.sums])
    off = F.zip_with("vector", sums, lambda x, s: F.lit(fit.n).cast("long") * x - s)
    deviation = F.aggregate(off, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    explained = F.array(*[F.lit(float(v / fit.total_variance)) for v in fit.variances])
    return placed.select(F.col(ROW).alias("vec_id"), deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("at")].alias("explained"), F.lit(fit.identity_error).alias("identity_error"))
