"""Loading the raw extracts day by day, in extraction order.

Rows are cut into daily batches by the date they left the shop system
(goats by snapshot date; breeds and categories all in the first batch).
Each batch is loaded insert-if-absent: a key once accepted never
changes, and a row whose parent has not arrived yet waits and is retried
with every later batch.

Day-by-day processing has a closed form, which is what runs here: a key
is accepted on the later of the day of its first valid extract and the
days its parents were accepted, and the accepted row is always that first
valid extract (an earlier valid extract of a waiting key would have been
the one waiting). So any run of batches is one Spark pass per table,
however many days it covers, and the accepted keys are appended with
their acceptance day, in day order. The warehouse is refreshed once at the
end of a run.

Markers record the last processed day and the files read so far. The next
run reads only raw rows extracted after that day, and all rows of files that
are new or were replaced, so extracts that arrive late aren't lost. It also
retries the rows that the quarantine holds for a missing parent or a taken
name. Breeds and categories carry no date and are read whole.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from martkit.operators.joins import left_join_nullable
from martkit.plans.load import BATCH_DAY
from martkit.plans.pipeline import OPERATIONAL_ORDER, ShopPipeline
from martkit.sources.raw import RawTables
from martkit.sources.schemas import RAW
from martkit.sources.store import folder_state

# Raw table, operational table, business key and the parents' (column, table).
TABLES = {
    "breed": ("breed", "breed_code", []),
    "product_category": ("product_category", "category_code", []),
    "product": ("product", "product_code", [("category_code", "product_category")]),
    "customer": ("shop_customer", "customer_code", []),
    "goat": ("goat", "goat_code", [("breed_code", "breed")]),
    "order_header": ("order_header", "order_code", [("customer_code", "customer")]),
    "order_line": ("order_line", "order_line_code",
                   [("order_code", "order_header"), ("goat_code", "goat"), ("product_code", "product")]),
    "rental": ("rental", "rental_code", [("customer_code", "customer"), ("goat_code", "goat")]),
}
ACCEPTED_ON = StructType([StructField("key", StringType()), StructField("accepted_on", DateType())])


UNDATED = ("breed", "product_category")


def extraction_column(raw_name: str) -> str:
    """The column that says when a raw row left the shop system."""
    return "snapshot_date" if raw_name == "goat" else "extracted_at"


class Batches(RawTables):
    """Raw rows extracted after day ``after`` (None: all), up to and with day ``through``.

    Rows without an extraction date belong to the first batch. ``seen``
    lists the files of earlier runs; older rows of any other file count too.
    """

    def __init__(self, spark: SparkSession, folder: str, after: dt.date | None, through: dt.date | None,
                 seen: frozenset[str] = frozenset()):
        super().__init__(spark, folder)
        self.after, self.through, self.seen = after, through, seen

    def files(self) -> set[str]:
        """Path, size and time of each file of the dated tables."""
        return {line for t in RAW if t not in UNDATED for line in self._data_files(t)}

    def _data_files(self, name: str) -> list[str]:
        lines = folder_state(self.spark, self.path(name)).split("\n")
        return [line for line in lines if line and not line.rsplit("/", 1)[-1].startswith(("_", "."))]

    def arrived_late(self, name: str) -> list[str]:
        """Files of a table that no earlier run has read."""
        if self.after is None:
            return []
        return [line.rsplit(" ", 2)[0] for line in self._data_files(name) if line not in self.seen]

    def read(self, name: str) -> DataFrame:
        df = super().read(name)
        if name in UNDATED:
            return df
        at = F.col(extraction_column(name))
        midnight_after = lambda day: F.lit(day + dt.timedelta(days=1)).cast(df.schema[extraction_column(name)].dataType)
        if self.through is not None:
            before = at < midnight_after(self.through)
            df = df.filter(before if self.after is not None else before | at.isNull())
        if self.after is None:
            return df
        new = df.filter(at >= midnight_after(self.after))
        late = self.arrived_late(name)
        if late:
            old = self.conformed(name, self.spark.read.parquet(*late))
            new = new.unionByName(old.filter(at.isNull() | (at < midnight_after(self.after))))
        return new

    def days(self) -> tuple[dt.date | None, dt.date | None]:
        """The first and the last day with rows."""
        day = lambda t: F.to_date(extraction_column(t))
        spans = [self.read(t).agg(F.min(day(t)).alias("first"), F.max(day(t)).alias("last")) for t in RAW if t not in UNDATED]
        return tuple(reduce(DataFrame.unionByName, spans).agg(F.min("first"), F.max("last")).first())


class _ToLoad(Batches):
    """The same rows tagged with their batch day, and those of earlier batches that still wait."""

    def __init__(self, batches: Batches, waiting: Callable[[str], DataFrame]):
        super().__init__(batches.spark, batches.folder, batches.after, batches.through, batches.seen)
        self.waiting = waiting

    def read(self, name: str) -> DataFrame:
        df = super().read(name)
        if name in UNDATED:
            return df.withColumn(BATCH_DAY, F.lit(None).cast("date"))
        if self.after is not None:
            df = df.unionByName(self.waiting(name))
        return df.withColumn(BATCH_DAY, F.to_date(extraction_column(name)))


class DailyLoad:
    """Daily batches of raw extracts into one operational store."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.pipeline = ShopPipeline(spark, root)
        self.store = self.pipeline.store

    def last_day(self) -> dt.date | None:
        text = self.store.get_marker("daily_load")
        return dt.date.fromisoformat(text.strip()) if text else None

    def waiting(self, raw_name: str) -> DataFrame:
        """Raw rows in quarantine that a later batch may still accept."""
        table = next(t for t in OPERATIONAL_ORDER if TABLES[t][0] == raw_name)
        held = self.pipeline.quarantine(table).filter(F.col("rule").isin("foreign_key", "unique"))
        return held.select(F.from_json("raw_row", RAW[raw_name]).alias("row")).select("row.*")

    def accepted_on(self, table: str) -> DataFrame:
        return self.store.read(f"accepted_on/{table}", ACCEPTED_ON)

    def run(self, raw_folder: str, through: dt.date | None = None) -> DataFrame:
        """Process every batch after the last processed one, up to ``through``; returns the audit."""
        done = self.last_day()
        seen = frozenset((self.store.get_marker("daily_files") or "").split("\n"))
        batches = Batches(self.spark, raw_folder, done, through, seen)
        files = batches.files()
        first, last = batches.days()
        through = max(filter(None, [through or last, done]), default=None)
        if through is None or (through == done and files <= seen):
            return self.pipeline.audit_operational()
        batches.through = through
        raw = _ToLoad(batches, self.waiting)
        earliest = F.lit(first or through if done is None else done + dt.timedelta(days=1))
        for table in OPERATIONAL_ORDER:
            _, key, parents = TABLES[table]
            result = self.pipeline.load_step(table, raw)
            new = result.accepted
            day = F.greatest(F.col(BATCH_DAY), earliest)
            for i, (col, parent) in enumerate(parents):
                on = self.accepted_on(parent).select(F.col("key").alias(col), F.col("accepted_on").alias(f"__d{i}"))
                new = left_join_nullable(new, on, col)
                day = F.greatest(day, F.col(f"__d{i}"))
            days = new.select(F.col(key).alias("key"), day.alias("accepted_on"))
            # Days are recorded first and insert-if-absent, so a run stopped
            # between the two commits is completed by the next one.
            if self.store.exists(f"accepted_on/{table}"):
                days = days.join(self.accepted_on(table).select("key"), "key", "left_anti")
            # One append per run, laid out in day order: each file spans a few days,
            # so Parquet statistics let a reader of one day skip the rest.
            days = days.repartitionByRange("accepted_on").sortWithinPartitions("accepted_on", "key")
            self.store.append(f"accepted_on/{table}", days)
            self.pipeline.commit_load(table, result)
        self.pipeline.refresh(batches)
        self.store.put_marker("daily_files", "\n".join(sorted(files | seen)))
        self.store.put_marker("daily_load", through.isoformat())
        return self.pipeline.audit_operational()
