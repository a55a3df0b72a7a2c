"""Headed CSV exports: read every field as text, then parse it strictly.

Fields bind by position to a declared list of columns, whatever the headings say. Quotes are '"' and
are doubled inside fields; quoted fields may hold commas and line breaks;
an empty field is NULL, a quoted empty one the empty text. A row with too many or too few fields is
rejected, and so is text that does not parse as its column's type.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from martkit.session import checkpoint_root
from martkit.sources.raw import RawTables
from martkit.sources.records import csv_records
from martkit.sources.schemas import RAW

CORRUPT = "_corrupt_record"
DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{6}$"


def read_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Every field as a string; malformed rows keep their raw line in ``_corrupt_record``."""
    fields = ", ".join(f"`{c}` string" for c in [*columns, CORRUPT])
    parsed = F.from_csv("record", fields, {
        "quote": '"',
        "escape": '"',
        "multiLine": "true",
        # What stands for an unquoted empty field; otherwise a quoted one would be NULL too.
        "nullValue": "\u0000",
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": CORRUPT,
    })
    return csv_records(spark, path).select(parsed.alias("fields")).select("fields.*")


def _parse(text: Column, dtype) -> Column:
    if isinstance(dtype, StringType):
        return text
    if isinstance(dtype, DateType):
        # A strict pattern: '2020' and '2020-01-05 junk' are not dates.
        return F.try_to_timestamp(text, F.lit(DATE_FORMAT)).cast(DateType())
    if isinstance(dtype, TimestampNTZType):
        # Never through the session's time zone, which skips an hour in spring.
        return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast(TimestampNTZType()))
    if isinstance(dtype, BooleanType):
        return F.when(F.lower(text).isin("true", "t", "1"), True).when(F.lower(text).isin("false", "f", "0"), False)
    return text.try_cast(dtype)


def parse_typed(text_rows: DataFrame, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """(typed rows, rejected text rows with their reason).

    A row is rejected when its field count is wrong or a non-empty field
    does not parse as its type.
    """
    typed = text_rows.select(
        *[_parse(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields],
        *[F.col(f.name).alias(f"__text_{f.name}") for f in schema.fields],
        F.col(CORRUPT),
    )
    bad_field = F.coalesce(*[
        F.when(F.col(f"__text_{f.name}").isNotNull() & F.col(f.name).isNull(), F.lit(f"type:{f.name}"))
        for f in schema.fields
    ], F.lit(None).cast("string"))
    reason = F.when(F.col(CORRUPT).isNotNull(), F.lit("field_count")).otherwise(bad_field)
    tagged = typed.withColumn("__reason", reason)
    good = tagged.filter(F.col("__reason").isNull()).select(*schema.fieldNames())
    bad = tagged.filter(F.col("__reason").isNotNull()).select(
        F.col("__reason").alias("reason"), *[F.col(f"__text_{f.name}").alias(f.name) for f in schema.fields])
    return good, bad


class CsvTables(RawTables):
    """The eight raw extracts as CSV exports, one ``<table>.csv`` file or folder each.

    ``columns`` names the columns of exports that leave some out, in their
    order; those left out take their defaults, or NULL. A load reads a table
    several times, for its accepted and its rejected rows, so the fields are
    found once and kept as Parquet under the session's checkpoint folder.
    """

    def __init__(self, spark: SparkSession, folder: str, columns: Mapping[str, Sequence[str]] | None = None,
                 as_of: dt.date | None = None):
        super().__init__(spark, folder, as_of)
        self.columns = columns or {}
        self._fields: dict[str, str] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.csv"

    def _parsed(self, name: str) -> tuple[DataFrame, DataFrame]:
        schema = StructType([RAW[name][c] for c in self.columns.get(name, RAW[name].names)])
        if name not in self._fields:
            kept = f"{checkpoint_root(self.spark)}/martkit/fields-{uuid.uuid4().hex[:12]}"
            read_text(self.spark, self.path(name), schema.names).write.parquet(kept)
            self._fields[name] = kept
        text = StructType([StructField(c, StringType()) for c in (*schema.names, CORRUPT)])
        return parse_typed(self.spark.read.schema(text).parquet(self._fields[name]), schema)

    def read(self, name: str) -> DataFrame:
        return self.conformed(name, self._parsed(name)[0])

    def unreadable(self, name: str) -> DataFrame:
        """Rows that don't fit their columns, as text, with the ``reason``."""
        return self._parsed(name)[1]


def write_text(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV in the format :func:`read_text` reads."""
    out = df.select(*[
        F.date_format(F.col(f.name), DATE_FORMAT).alias(f.name) if isinstance(f.dataType, DateType)
        else F.date_format(F.col(f.name), TIMESTAMP_FORMAT).alias(f.name) if isinstance(f.dataType, TimestampNTZType)
        else F.col(f.name).cast("string").alias(f.name)
        for f in df.schema.fields
    ])
    (out.write.option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", "").option("emptyValue", '""').mode("errorifexists").csv(path))
