"""Streaming reads of the raw extracts and keyed upsert tables for their results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from martkit.operators.dedup import last_per_key
from martkit.sources.schemas import RAW
from martkit.sources.store import TableStore, _Fs

BATCH_ID = "_batch_id"
#: A micro-batch takes files up to this size together. Each one costs a commit of all state, so their number
#: must follow the amount of data that waits, not the number of files it is cut into.
BATCH_BYTES = 1 << 30


def read_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Stream the files of raw ``table`` under ``folder``, with its declared schema.

    ``<folder>/<table>.parquet`` may be one file or a folder of part files
    (for example, one file per extraction day); new files are picked up
    as they land, up to ``BATCH_BYTES`` of them (at least one) per micro-batch.
    """
    base = folder.rstrip("/")
    path = f"{base}/{table}.parquet"
    reader = spark.readStream.schema(RAW[table]).option("maxBytesPerTrigger", BATCH_BYTES)
    fs = _Fs(spark, base)
    if fs.children(path) or _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(base)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


class UpsertTable:
    """A table keyed by ``keys`` that micro-batches upsert into.

    Each micro-batch appends its changed rows, tagged with the batch id;
    readers see the row of the latest batch per key. Appends are cheap at
    any size, and a micro-batch replayed after a restart appends the same
    rows again under the same id, which changes nothing a reader sees.
    """

    def __init__(self, store: TableStore, name: str, keys: Sequence[str]):
        self.store = store
        self.name = name
        self.keys = list(keys)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        self.store.append(self.name, rows.withColumn(BATCH_ID, F.lit(batch_id).cast("long")))

    def read(self) -> DataFrame:
        if not self.store.exists(self.name):
            raise FileNotFoundError(self.name)
        log = self.store.read(self.name)
        # Rows of one key within one batch are identical, so the latest batch decides.
        return last_per_key(log, self.keys, [BATCH_ID]).drop(BATCH_ID)


class AppendTable:
    """An append-only table written by micro-batches; replays add identical rows."""

    def __init__(self, store: TableStore, name: str, schema: StructType | None = None):
        self.store = store
        self.name = name
        self.schema = None if schema is None else StructType(
            list(schema.fields) + [StructField(BATCH_ID, LongType(), True)])

    def append(self, rows: DataFrame, batch_id: int) -> None:
        self.store.append(self.name, rows.withColumn(BATCH_ID, F.lit(batch_id).cast("long")))

    def rows(self) -> DataFrame:
        """All rows as they were written, those of a replayed batch once more."""
        return self.store.read(self.name, self.schema).drop(BATCH_ID)

    def read(self) -> DataFrame:
        log = self.store.read(self.name, self.schema)
        # A replayed batch repeats its rows under the same id; keep one copy.
        return log.dropDuplicates().drop(BATCH_ID)
