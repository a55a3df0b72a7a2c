"""Insert-if-absent and update-from merges for immutable Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.operators.dedup import first_per_key, last_per_key


def new_rows(target: DataFrame, batch: DataFrame, keys: Sequence[str],
             order: Sequence[Column | str]) -> DataFrame:
    """Rows of ``batch`` to append to ``target``: unknown keys only, first row per key.

    Known keys are never updated. Within the batch the row with the
    smallest ``order`` wins.
    """
    known = target.select(*keys)
    return first_per_key(batch, keys, order).join(known, list(keys), "left_anti")


def insert_if_absent(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                     order: Sequence[Column | str]) -> DataFrame:
    """The target after appending ``new_rows``; re-applying the batch adds nothing."""
    return target.unionByName(new_rows(target, batch.select(*target.columns), keys, order))


def update_from_latest(target: DataFrame, updates: DataFrame, keys: Sequence[str],
                       order: Sequence[Column | str], columns: Sequence[str]) -> DataFrame:
    """Overwrite ``columns`` of matching target rows with the latest update per key.

    Target rows without an update are unchanged; no row is added or removed.
    """
    keys = list(keys)
    latest = last_per_key(updates.select(*keys, *columns, *[o for o in order if isinstance(o, str) and o not in columns and o not in keys]), keys, order)
    latest = latest.select(*keys, *[F.col(c).alias(f"__new_{c}") for c in columns],
                           F.lit(True).alias("__hit"))
    joined = target.join(latest, keys, "left")
    return joined.select(
        *[
            F.when(F.col("__hit"), F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c)
            if c in columns else F.col(c)
            for c in target.columns
        ]
    )
