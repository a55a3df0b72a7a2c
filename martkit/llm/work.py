"""Intermediate tables in the shared folder, and joins that spare long rows a shuffle."""

from __future__ import annotations

import gc
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.session import checkpoint_root

ROW = "__row"
#: Row-key tables up to this many rows (8 bytes each) are broadcast; larger ones are shuffled.
BROADCAST_ROWS = 1_000_000


#: The list that takes the paths of tables which ``stored`` makes, while ``tables_in`` is open.
_listed: ContextVar[list[str] | None] = ContextVar("listed", default=None)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Later passes read the files instead of repeating the work, and a lost
    executor loses nothing. Columns keep their names and types.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/work/{uuid.uuid4().hex}"
    if (listed := _listed.get()) is not None:
        listed.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def tables_in(made: list[str]) -> Iterator[None]:
    """While open, ``made`` takes the path of each table that ``stored`` makes."""
    before = _listed.set(made)
    try:
        yield
    finally:
        _listed.reset(before)


def release(spark: SparkSession, made: list[str]) -> None:
    """Delete the tables in ``made``, once all results that read them are written.

    Spark drops broadcast tables only when the driver's references to them
    are collected, so that is done too.
    """
    while made:
        path = spark._jvm.org.apache.hadoop.fs.Path(made.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    gc.collect()
    spark._jvm.System.gc()


def numbered(df: DataFrame) -> DataFrame:
    """``df`` stored with ``__row``, a number that no two rows share, even equal ones."""
    return stored(df.drop(ROW).withColumn(ROW, F.monotonically_increasing_id()))


def indexed(df: DataFrame) -> DataFrame:
    """``df`` stored with ``index``, which numbers its rows from 0 without gaps."""
    rows = numbered(df.drop("index"))
    task = F.shiftright(ROW, 33)
    sizes = rows.groupBy(task.alias("task")).agg(F.count(F.lit(1)).alias("size"))
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("task", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    # One row per task that wrote the table, however many rows that has.
    return rows.join(F.broadcast(starts), task == F.col("task")).withColumn(
        "index", F.col("start") + F.col(ROW).bitwiseAND((1 << 33) - 1)).drop("task", "start", ROW)


def with_rows(df: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of ``df`` whose ``__row`` is in ``keys`` (or isn't, for ``left_anti``).

    ``keys`` should be a stored table. It is counted first: a small one is
    broadcast, so that long texts stay where they are; a large one is joined
    by a shuffle.
    """
    keys = keys.select(ROW)
    small = keys.count() <= BROADCAST_ROWS
    return df.join(F.broadcast(keys) if small else keys, ROW, how)


def with_length(changed: DataFrame, like: DataFrame) -> DataFrame:
    """``changed`` in the columns of ``like``; ``n_chars``, if it is one, is that of the text now."""
    if "n_chars" in like.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(like.schema["n_chars"].dataType))
    return changed.select(*like.columns)
