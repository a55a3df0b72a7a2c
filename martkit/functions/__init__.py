"""Column helpers where Spark's built-in default differs from the warehouse's rules."""

from martkit.functions.dates import (
    completed_months,
    completed_years,
    date_key,
    day_name,
    iso_weekday,
    month_label,
    month_name,
)
from martkit.functions.numeric import cents, mean_2dp, pct_2dp, ratio_round_half_up, to_decimal_2
from martkit.functions.text import blank_to_null, second_comma_field

__all__ = [
    "blank_to_null",
    "cents",
    "completed_months",
    "completed_years",
    "date_key",
    "day_name",
    "iso_weekday",
    "month_label",
    "mean_2dp",
    "month_name",
    "pct_2dp",
    "ratio_round_half_up",
    "second_comma_field",
    "to_decimal_2",
]
