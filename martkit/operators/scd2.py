"""Type-2 slowly changing dimensions from periodic snapshots.

A version of an entity starts when it is first seen, or when one of its
tracked columns differs from its current version. Untracked changes wait
for the next tracked change; entities missing from a snapshot stay current.
A version ends the day before the next version of the same entity starts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _changed(a: Sequence[Column], b: Sequence[Column]) -> Column:
    """NULL-safe: true when any pair differs."""
    out = F.lit(False)
    for x, y in zip(a, b):
        out = out | ~x.eqNullSafe(y)
    return out


def history(snapshots: DataFrame, key: str, tracked: Sequence[str], snapshot_col: str) -> DataFrame:
    """All versions from a set of snapshots, in one pass.

    ``snapshots`` holds at most one row per (key, snapshot date). Each
    entity's rows are compared with its previous present row: since a new
    version starts at every tracked change, the previous row always carries
    the current version's tracked values. The window spans one entity's
    snapshots only, so its size is bounded by the number of snapshots.
    """
    w = Window.partitionBy(key).orderBy(snapshot_col)
    prev = F.lag(F.struct(*[F.col(c) for c in tracked])).over(w)
    starts = snapshots.withColumn("__prev", prev).filter(
        F.col("__prev").isNull()
        | _changed([F.col(f"__prev.{c}") for c in tracked], [F.col(c) for c in tracked])
    ).drop("__prev")
    wv = Window.partitionBy(key).orderBy(snapshot_col)
    nxt = F.lead(F.col(snapshot_col)).over(wv)
    versions = starts.withColumn("valid_from", F.col(snapshot_col)).withColumn(
        "valid_to", F.date_sub(nxt, 1)
    )
    return versions.withColumn("is_current", F.col("valid_to").isNull()).drop(snapshot_col)


def merge_snapshot(dim: DataFrame, snapshot: DataFrame, key: str, tracked: Sequence[str],
                   as_of: dt.date, latest_merged: dt.date | None) -> tuple[DataFrame, DataFrame]:
    """Merge one snapshot taken on ``as_of`` into the versions in ``dim``.

    Returns (kept_and_expired_versions, new_versions_without_keys). New
    versions copy every column of the snapshot row. A snapshot older than
    the latest merged one is refused; re-merging the latest changes nothing.
    """
    if latest_merged is not None and as_of < latest_merged:
        raise ValueError(f"snapshot {as_of} is older than the latest merged one, {latest_merged}")
    day = F.lit(as_of)
    current = dim.filter("is_current")
    probe = snapshot.select(key, *[F.col(c).alias(f"__s_{c}") for c in tracked])
    joined = current.join(probe, key, "inner")
    changed_keys = joined.filter(
        _changed([F.col(c) for c in tracked], [F.col(f"__s_{c}") for c in tracked])
    ).select(key)
    flag = changed_keys.withColumn("__chg", F.lit(True))
    marked = dim.join(flag, key, "left")
    expire = F.col("is_current") & F.col("__chg").isNotNull()
    kept = marked.select(
        *[
            F.when(expire, F.date_sub(day, 1)).otherwise(F.col("valid_to")).alias(c)
            if c == "valid_to"
            else F.when(expire, F.lit(False)).otherwise(F.col("is_current")).alias(c)
            if c == "is_current"
            else F.col(c)
            for c in dim.columns
        ]
    )
    still_current = current.select(key).join(changed_keys, key, "left_anti")
    fresh = snapshot.join(still_current, key, "left_anti").withColumns({
        "valid_from": day, "valid_to": F.lit(None).cast("date"), "is_current": F.lit(True),
    })
    return kept, fresh
