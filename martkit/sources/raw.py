"""Reading the raw shop extracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from martkit.operators.defaults import apply_defaults
from martkit.sources.schemas import RAW

RAW_TABLES = tuple(RAW)

#: Values of columns that an extract leaves out, by raw table.
DEFAULTS = {
    "goat": {"health_status": "healthy", "available": True},
    "product": {"unit": "pcs"},
    "order_header": {"status": "new"},
    "order_line": {"quantity": 1},
    "rental": {"status": "booked"},
}
#: Dates that are those of the load where an extract leaves them out.
DATED_AS_OF = {"shop_customer": "registration_date", "order_header": "order_date"}


class RawTables:
    """The eight raw extracts of one export folder, read with their schemas.

    ``folder`` holds one Parquet file (or folder) per table, named after it.
    Reads are lazy: filters and column selections reach the Parquet scan.
    Columns that an extract leaves out take their declared defaults, dates
    that of ``as_of`` (today, if not given); a NULL that is there stays.
    """

    def __init__(self, spark: SparkSession, folder: str, as_of: dt.date | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.as_of = as_of or dt.date.today()
        self._columns: dict[str, list[str]] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        if name not in self._columns:
            self._columns[name] = self.spark.read.parquet(self.path(name)).columns
        declared = self.spark.read.schema(RAW[name]).parquet(self.path(name))
        if set(RAW[name].names) <= set(self._columns[name]):
            return declared
        return self.conformed(name, declared.select(*[c for c in RAW[name].names if c in self._columns[name]]))

    def conformed(self, name: str, df: DataFrame) -> DataFrame:
        """``df`` in the columns of a raw table; those left out take their defaults."""
        dated = {DATED_AS_OF[name]: self.as_of} if name in DATED_AS_OF else {}
        return apply_defaults(df, RAW[name], DEFAULTS.get(name, {}) | dated)

    def unreadable(self, name: str) -> DataFrame | None:
        """Rows that could not be read as their types, with a ``reason``; None where types are stored."""
        return None

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW:
            return self.read(name)
        raise AttributeError(name)
