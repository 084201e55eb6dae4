"""Column expressions shared by the loaders, builders and reports.

Everything here returns a `Column` built from Spark's own functions, so it runs
inside whole-stage codegen and is independent of the session time zone and of
ANSI mode.
"""

from playmart.functions.keys import songplay_key
from playmart.functions.numbers import (
    double_to_plain_text,
    fail_if,
    truncate_decimal,
)
from playmart.functions.time import (
    calendar_parts,
    epoch_ms_to_start_time,
    int_div,
    iso_week_year,
    utc_date_from_ms,
)

__all__ = [
    "calendar_parts",
    "double_to_plain_text",
    "epoch_ms_to_start_time",
    "fail_if",
    "int_div",
    "iso_week_year",
    "songplay_key",
    "truncate_decimal",
    "utc_date_from_ms",
]
