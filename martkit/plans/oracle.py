"""Reference SQL for the jobs, stated independently of Spark.

Each ``sql/<job>.sql`` states what one job returns, in DuckDB's dialect,
over the raw extracts registered as views under their table names. They
share ``sql/accepted.sql``, which states the load rules. Tests run both
sides and compare. A file that begins with ``,`` continues the shared
definitions with its own; any other file is a plain query.
"""

from __future__ import annotations

from pathlib import Path

_SQL = Path(__file__).with_name("sql")


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in _SQL.glob("*.sql") if p.stem != "accepted")


def reference_sql(name: str) -> str:
    """The complete reference statement for job ``name``."""
    return with_shared((_SQL / f"{name}.sql").read_text())


def with_shared(body: str) -> str:
    """``body`` preceded by the shared definitions of accepted rows."""
    shared = (_SQL / "accepted.sql").read_text()
    body = body.strip()
    if body.startswith(","):
        return f"WITH RECURSIVE\n{shared}{body}"
    return f"WITH RECURSIVE\n{shared}\n{body}"


def register_views(con, folder: str, tables: list[str]) -> None:
    """Register each ``<folder>/<table>.parquet`` as a DuckDB view named after it."""
    for t in tables:
        con.execute(f"CREATE OR REPLACE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
