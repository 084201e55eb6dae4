"""Coercion of loaded values to the declared staging column types.

The rules, shared by the typed-table loaders and the raw JSON loaders:

* text columns keep their value unchanged (no trim, case change or Unicode
  normalization);
* integer columns take a number or a text that spells a number; empty text is
  NULL; the value must be whole and fit the column type;
* decimal columns are truncated toward zero to their scale and must fit the
  precision;
* anything else is a bad value. `coerce_column` reports it through a separate
  boolean so callers can either stop the job or route the row to a quarantine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NumericType,
    ShortType,
    StringType,
)

from playmart.functions.numbers import JSON_NUMBER_PATTERN, WIDE_DECIMAL, truncate_decimal, wide_decimal

_INTEGER_RANGES = {
    ByteType: (-(2**7), 2**7 - 1),
    ShortType: (-(2**15), 2**15 - 1),
    IntegerType: (-(2**31), 2**31 - 1),
    LongType: (-(2**63), 2**63 - 1),
}


_INTEGERS = tuple(_INTEGER_RANGES)
_PLAIN_INTEGER = r"^-?(0|[1-9][0-9]{0,17})$"


@dataclass(frozen=True)
class Coerced:
    """A coerced value and whether the source value failed to take the type."""

    value: Column
    bad: Column


def wide_number(value: Column, source_type: DataType) -> tuple[Column, Column]:
    """Parse a value into DECIMAL(38,18).

    Returns (number, bad). Text must spell a JSON number (after no trimming);
    empty text is NULL and not bad. Doubles convert through their shortest text.
    """
    if isinstance(source_type, StringType):
        is_empty = value == F.lit("")
        spelled = value.rlike(JSON_NUMBER_PATTERN)
        number = F.when(spelled, wide_decimal(value))
        bad = value.isNotNull() & ~is_empty & number.isNull()
        return number, F.coalesce(bad, F.lit(False))
    if isinstance(source_type, NumericType):
        # Doubles convert through their shortest text; NaN, infinities and
        # values beyond 10^20 do not convert and are bad.
        number = value.try_cast(WIDE_DECIMAL)
        bad = value.isNotNull() & number.isNull()
        return number, F.coalesce(bad, F.lit(False))
    # Booleans, structs and others never take a numeric type.
    return F.lit(None).cast(WIDE_DECIMAL), value.isNotNull()


def whole_number(value: Column, source_type: DataType) -> tuple[Column, Column]:
    """A value as BIGINT, and whether it isn't a whole number of that range.

    Plain integers are cast; only unusual forms (1.7e12, 5.0, very large numbers) go
    through a wide decimal.
    """
    if isinstance(source_type, _INTEGERS):
        return value.cast("bigint"), F.lit(False)
    number, _ = wide_number(value, source_type)
    cut = number.try_cast("bigint")
    whole = F.coalesce(cut == number, F.lit(False))
    given = value.isNotNull()
    if isinstance(source_type, StringType):
        plain, given = value.rlike(_PLAIN_INTEGER), given & (value != "")
    elif isinstance(source_type, (FloatType, DoubleType)):
        plain = (F.abs(value) < float(1 << 53)) & (value == F.floor(value))
    else:
        plain = F.lit(False)
    plain = F.coalesce(plain, F.lit(False))
    return F.when(plain, value.try_cast("bigint")).when(whole, cut), given & ~plain & ~whole


def to_integer(number: Column, target: DataType) -> Coerced:
    """Narrow a BIGINT to an integer type; what doesn't fit is bad."""
    if isinstance(target, LongType):
        return Coerced(number, F.lit(False))
    fits = number.between(*_INTEGER_RANGES[type(target)])
    return Coerced(F.when(fits, number.cast(target.simpleString())), F.coalesce(~fits, F.lit(False)))


def to_decimal(number: Column, target: DecimalType) -> Coerced:
    """Truncate toward zero to the target scale; values beyond its precision are bad."""
    limit = 10 ** (target.precision - target.scale)
    truncated = truncate_decimal(number, target.scale)
    ok = (truncated > F.lit(-limit)) & (truncated < F.lit(limit))
    bad = number.isNotNull() & ~ok
    value = F.when(ok, truncated.cast(target.simpleString()))
    return Coerced(value, F.coalesce(bad, F.lit(False)))


def number_for(value: Column, source_type: DataType, target: DataType) -> tuple[Column, Column]:
    """The number that `narrow` takes for a numeric target, and whether the value is none."""
    return (wide_number if isinstance(target, DecimalType) else whole_number)(value, source_type)


def narrow(number: Column, target: DataType) -> Coerced:
    return (to_decimal if isinstance(target, DecimalType) else to_integer)(number, target)


def coerce_column(value: Column, source_type: DataType, target: DataType) -> Coerced:
    """Coerce one loaded value of `source_type` to the staging `target` type."""
    if isinstance(target, StringType):
        return Coerced(value.cast("string"), F.lit(False))
    number, parse_bad = number_for(value, source_type, target)
    narrowed = narrow(number, target)
    return Coerced(narrowed.value, parse_bad | narrowed.bad)
