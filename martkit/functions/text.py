"""String columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_to_null(col: Column | str) -> Column:
    """An empty string becomes NULL; nothing is trimmed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(c, F.lit(""))


def second_comma_field(address: Column | str) -> Column:
    """The second ','-separated field with outer blanks (U+0020) removed.

    '' when there is no comma, the middle field when there are two commas,
    NULL for a NULL address. Inner spaces stay.
    """
    a = F.col(address) if isinstance(address, str) else address
    return F.trim(F.split_part(a, F.lit(","), F.lit(2)))
