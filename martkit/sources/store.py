"""A folder of Parquet tables with all-or-nothing commits.

Each table is a folder of numbered commits. A commit is either a
``snapshot`` (all rows of the table) or an ``append`` (rows added to the
previous state). A commit counts only once Spark's job committer has
written its ``_SUCCESS`` marker, so a job that dies half way leaves nothing
visible, and a rerun simply starts the next number. Readers see the latest
snapshot plus the appends after it; writers never touch a folder that a
reader may be reading.

Layout::

    <root>/<table>/c000001-snapshot/part-*.parquet
    <root>/<table>/c000002-append/part-*.parquet
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_COMMIT = re.compile(r"^c(\d{6,})-(snapshot|append)$")


class _Fs:
    """Thin access to the Hadoop file system behind a path."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path_cls(path).getFileSystem(conf)
        self._io = jvm.org.apache.commons.io.IOUtils

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._path_cls(path)))

    def children(self, path: str) -> list[str]:
        p = self._path_cls(path)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p) if s.isDirectory()]

    def state(self, path: str) -> str:
        """Name, size and time of every file below ``path``: changes when any of them does."""
        found, folders = [], [self._path_cls(path)]
        while folders:
            for s in self._fs.listStatus(folders.pop()):
                if s.isDirectory():
                    folders.append(s.getPath())
                else:
                    found.append(f"{s.getPath()} {s.getLen()} {s.getModificationTime()}")
        return "\n".join(sorted(found))

    def write_text(self, path: str, text: str) -> None:
        out = self._fs.create(self._path_cls(path), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str | None:
        p = self._path_cls(path)
        if not self._fs.exists(p):
            return None
        stream = self._fs.open(p)
        try:
            return str(self._io.toString(stream, "UTF-8"))
        finally:
            stream.close()


def folder_state(spark: SparkSession, path: str) -> str:
    """Tells whether the files below ``path`` are still the same."""
    return _Fs(spark, path).state(path)


class TableStore:
    """Named Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _Fs(spark, self.root)

    # -- locating commits -------------------------------------------------
    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _commits(self, name: str) -> list[tuple[int, str, str, bool]]:
        base = self.table_path(name)
        found = []
        for child in self._fs.children(base):
            m = _COMMIT.match(child)
            if m:
                done = self._fs.exists(f"{base}/{child}/_SUCCESS")
                found.append((int(m.group(1)), m.group(2), f"{base}/{child}", done))
        return sorted(found)

    def _visible(self, name: str) -> list[str]:
        committed = [c for c in self._commits(name) if c[3]]
        start = 0
        for i, (_, kind, _, _) in enumerate(committed):
            if kind == "snapshot":
                start = i
        return [path for _, _, path, _ in committed[start:]]

    def exists(self, name: str) -> bool:
        return bool(self._visible(name))

    # -- reading ----------------------------------------------------------
    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        paths = self._visible(name)
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"table {name!r} has no committed data under {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        # Each commit is its own root, so partitioned commits keep their partition columns.
        parts = [reader.option("basePath", p).parquet(p) for p in paths]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    # -- writing ----------------------------------------------------------
    def _next(self, name: str, kind: str) -> str:
        commits = self._commits(name)
        number = commits[-1][0] + 1 if commits else 1
        return f"{self.table_path(name)}/c{number:06d}-{kind}"

    def write_snapshot(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Commit ``df`` as the whole new content of ``name``."""
        path = self._next(name, "snapshot")
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Commit ``df`` as rows added to ``name``; the first commit is a snapshot."""
        kind = "append" if self.exists(name) else "snapshot"
        path = self._next(name, kind)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def compact(self, name: str, schema: StructType | None = None) -> str:
        """Commit the current content of ``name`` as one snapshot.

        Readers then open one folder instead of a snapshot plus every
        append since; older commits stay in place, unread.
        """
        return self.write_snapshot(name, self.read(name, schema))

    # -- small markers (progress of incremental jobs) ---------------------
    def put_marker(self, name: str, text: str) -> None:
        self._fs.write_text(f"{self.root}/_markers/{name}", text)

    def get_marker(self, name: str) -> str | None:
        return self._fs.read_text(f"{self.root}/_markers/{name}")
