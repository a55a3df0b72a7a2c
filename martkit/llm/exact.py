"""Exact duplicates by comparing chunk recipes instead of long texts.

Every text is cut where its own content says so, which gives equal texts
equal chunks. A chunk becomes a 64-bit identifier, verified against the
chunk's SHA-256; a text becomes the ordered list of its identifiers. Only
these lists are shuffled and compared, never the texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.work import ROW, numbered, stored, with_rows

#: Runs of ASCII white space other than one plain space.
_ODD_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
#: 256 to 4096 characters up to a sentence end after one of some characters; else 4096, or the rest.
_CHUNK = r"(?s).{256,4096}?[a-h0-4][.!?] |.{1,4096}"


def normalized(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; NULL is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _ODD_SPACE, " ")


def _recipes(docs: DataFrame, chunk_id: Callable[[Column], Column]) -> DataFrame:
    texts = docs.withColumn("normal", normalized(F.col("text"))).withColumn(
        "chunks", F.regexp_extract_all("normal", F.lit(_CHUNK), F.lit(0))
    )
    return stored(texts.select(
        "doc_id", ROW,
        F.sha2("normal", 256).alias("text_sha256"),
        F.transform("chunks", lambda c: chunk_id(c)).alias("recipe"),
        F.transform("chunks", lambda c: F.unhex(F.sha2(c, 256))).alias("digests"),
    ))


def find_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          chunk_id: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Per row: ``doc_id, keep_id, group_size, kept, text_sha256`` and its row number.

    Texts are equal when identical once white-space runs are single spaces;
    NULL counts as empty. The row with the smallest ``doc_id`` of a group
    stays; a NULL id comes last, and of rows that share the id one stays.
    An empty table gives an empty result. ``docs`` may carry ``__row``.
    """
    row = F.col(ROW) if ROW in docs.columns else F.monotonically_increasing_id()
    recipes = _recipes(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), row.alias(ROW)),
                       chunk_id)
    meanings = recipes.select(F.explode(F.arrays_zip("recipe", "digests")).alias("c")).select("c.*").distinct()
    if not meanings.groupBy("recipe").count().filter("count > 1").isEmpty():
        # An identifier stands for two chunks: compare the chunks' digests themselves.
        recipes = recipes.withColumn("recipe", F.col("digests"))
    recipes = recipes.drop("digests")
    groups = stored(
        recipes.groupBy("recipe").agg(
            F.count(F.lit(1)).alias("group_size"),
            F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", ROW)).alias("keep"),
        ).filter("group_size > 1")
    )
    found = recipes.join(groups, "recipe", "left")
    alone = F.col("keep").isNull()
    return found.select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col(f"keep.{ROW}") == F.col(ROW))).alias("kept"),
        "text_sha256",
        ROW,
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, in its own columns."""
    rows = numbered(docs)
    dropped = stored(find_exact_duplicates(rows).filter("NOT kept").select(ROW))
    return with_rows(rows, dropped, "left_anti").select(*docs.columns)
