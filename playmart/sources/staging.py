"""Staging of already-parsed log records and song metadata records.

The input is any DataFrame whose columns carry the staging column names with
the types a JSON reader infers (numbers as BIGINT/DOUBLE, ids as text). The
output has exactly the staging schema. A value that cannot take its type stops
the job, so an append of the result to a table is all-or-nothing: Spark's file
commit protocol publishes no file of a failed job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from playmart import schemas
from playmart.functions.numbers import double_to_plain_text, fail_if
from playmart.sources.coerce import narrow, number_for


def coerce_to_schema(
    df: DataFrame,
    target: StructType,
    text_overrides: dict[str, Column] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Coerced value (named as the target column) and bad-value flag
    (`<column>__bad`) for every field of `target`, plus the `keep` columns.

    Runs as two projections: the first parses every numeric value once, the
    second narrows it and flags bad values. Keeping the parse in its own projection stops it from being repeated inside every
    check, which keeps the generated code small. Missing source columns load
    as NULL.
    """
    text_overrides = text_overrides or {}
    present = {f.name: f.dataType for f in df.schema.fields}
    first: list[Column] = [F.col(c) for c in keep]
    second: list[Column] = [F.col(c) for c in keep]
    for field in target.fields:
        name = field.name
        if name in text_overrides:
            first.append(text_overrides[name].alias(f"{name}__raw"))
            second += [F.col(f"{name}__raw").alias(name), F.lit(False).alias(f"{name}__bad")]
        elif name not in present:
            second += [F.lit(None).cast(field.dataType).alias(name), F.lit(False).alias(f"{name}__bad")]
        elif isinstance(field.dataType, StringType):
            first.append(F.col(name).cast("string").alias(f"{name}__raw"))
            second += [F.col(f"{name}__raw").alias(name), F.lit(False).alias(f"{name}__bad")]
        else:
            number, parse_bad = number_for(F.col(name), present[name], field.dataType)
            first += [number.alias(f"{name}__number"), parse_bad.alias(f"{name}__parse_bad")]
            narrowed = narrow(F.col(f"{name}__number"), field.dataType)
            second += [
                narrowed.value.alias(name),
                (F.col(f"{name}__parse_bad") | narrowed.bad).alias(f"{name}__bad"),
            ]
    return df.select(*first).select(*second)


def _strict(
    df: DataFrame, target: StructType, what: str, overrides=None, keep: Sequence[str] = ()
) -> DataFrame:
    # Each column guards its own value, so the check rides along the projection
    # in one pass and survives column pruning: a job stops on the first bad
    # value it reads, and a table write reads every column.
    coerced = coerce_to_schema(df, target, overrides, keep)
    guarded = [
        fail_if(
            F.col(f"{f.name}__bad"), F.col(f.name), f"{what}.{f.name}: a value cannot take its staging type"
        ).alias(f.name)
        for f in target.fields
    ]
    return coerced.select(*guarded, *[F.col(c) for c in keep])


def stage_events(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parsed log records -> rows of the staging_events table.

    One row per record (repeats stay); extra columns such as source_file are
    dropped. userId text becomes its integer ('' is NULL), registration the
    integer of its whole-number float, length its shortest decimal text
    truncated to 5 decimals. Fails the job on any value that does not fit.
    `keep` passes source columns (such as source_file) through unchanged.
    """
    return _strict(records, schemas.STAGING_EVENTS, "staging_events", keep=keep)


def stage_songs(records: DataFrame) -> DataFrame:
    """Parsed song metadata records -> rows of the staging_songs table.

    Coordinates become their shortest plain decimal text, duration is truncated
    to whole seconds, year and num_songs must fit SMALLINT and INT.
    """
    present = {f.name: f.dataType for f in records.schema.fields}
    overrides: dict[str, Column] = {}
    for name in ("artist_latitude", "artist_longitude"):
        if name in present and not isinstance(present[name], StringType):
            overrides[name] = double_to_plain_text(F.col(name))
    return _strict(records, schemas.STAGING_SONGS, "staging_songs", overrides)


def stage_with_flag(df: DataFrame, target: StructType, overrides=None) -> DataFrame:
    """Coerced columns plus a `_bad` flag, for loads that quarantine instead of failing."""
    coerced = coerce_to_schema(df, target, overrides)
    any_bad = F.lit(False)
    for f in target.fields:
        any_bad = any_bad | F.col(f"{f.name}__bad")
    return coerced.select(*[f.name for f in target.fields], any_bad.alias("_bad"))
