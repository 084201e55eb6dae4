"""Numeric coercion used when loading JSON values into typed staging columns.

Loads are strict: a value that cannot take its column type stops the job
(`fail_if`) rather than silently becoming NULL, so a load either stages every
row or fails as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON number as text: optional minus, integer part, optional fraction and exponent.
JSON_NUMBER_PATTERN = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# A plain decimal integer with an optional sign.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# Wide decimal used to hold parsed numbers before they are checked and narrowed.
WIDE_DECIMAL = "decimal(38,18)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fail_if(condition: Column, value: Column, message: str) -> Column:
    """`value`, or stop the job with `message` on any row where `condition` holds."""
    return F.when(condition, F.raise_error(F.lit(message))).otherwise(value)


def truncate_decimal(d: Column | str, scale: int) -> Column:
    """Truncate a decimal toward zero to `scale` fractional digits."""
    c = _col(d)
    return F.when(c >= 0, F.floor(c, F.lit(scale))).otherwise(F.ceil(c, F.lit(scale)))


def wide_decimal(text: Column | str) -> Column:
    """The text of a number as a wide decimal, cut after 18 decimals; NULL if it isn't one.

    Casting rounds, which would turn 0.99999999999999999999 into 1.
    """
    return F.regexp_replace(_col(text), r"(\.[0-9]{18})[0-9]+$", "$1").try_cast(WIDE_DECIMAL)


def double_to_plain_text(x: Column | str) -> Column:
    """Shortest plain decimal text that reads back as the same double, with at
    least one digit after the point: 35.1497 -> '35.1497', -12.0 -> '-12.0',
    0.00012 -> '0.00012' (never exponent notation)."""
    # Spark writes the shortest digits, but small and large values as d.dddE[-]n.
    text = _col(x).cast("string")
    part = lambda i: F.regexp_extract(text, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$", i)
    decimals = F.when(part(3) == "0", "").otherwise(part(3))
    power = part(4).try_cast("int")
    digits = F.concat(part(2), decimals)
    small = F.concat(part(1), F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    padded = F.rpad(digits, F.greatest(power + 1, F.length(digits)), F.lit("0"))
    after = F.substring(padded, power + 2, F.length(padded))
    large = F.concat(
        part(1), F.substring(padded, F.lit(1), power + 1), F.lit("."), F.when(after == "", "0").otherwise(after)
    )
    return F.when(power < 0, small).when(power >= 0, large).otherwise(text)
