"""Comparison of two copies of a set of tables, row by row."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_COUNTS = ("first_rows", "second_rows", "only_first", "only_second")


def differing_rows(first: DataFrame, second: DataFrame) -> DataFrame:
    """The rows that one table has more often than the other.

    `row` holds the row, `found_in` the copy with more of it (first or second), `excess`
    how many more. Rows are equal if all columns are, NULL being equal to NULL; their
    order doesn't matter, and neither does that of the columns.
    """
    if sorted(first.columns) != sorted(second.columns):
        raise ValueError(f"different columns: {first.columns} and {second.columns}")
    row = F.struct(*(F.col(f"`{name}`") for name in first.columns)).alias("row")
    surplus = F.col("surplus")
    return (
        first.select(row, F.lit(1).alias("side"))
        .unionAll(second.select(row, F.lit(-1).alias("side")))
        .repartition("row")  # most rows are single: counting before the shuffle would keep all that a task reads in memory
        .groupBy("row")
        .agg(F.sum("side").alias("surplus"))
        .where(surplus != 0)
        .select("row", F.when(surplus > 0, "first").otherwise("second").alias("found_in"), F.abs(surplus).alias("excess"))
    )


def compare_copies(first: Mapping[str, DataFrame], second: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Compare the tables of two copies by name; one row per table, also if it is empty.

    Returns `source`, the row counts of both copies and how many rows each has that the
    other lacks. The differing rows themselves are written to `folder`/<table>.
    """
    if set(first) != set(second):
        raise ValueError(f"tables in one copy only: {sorted(set(first) ^ set(second))}")
    parts = []
    for name, table in first.items():
        path = f"{folder}/{name}"
        differing_rows(table, second[name]).write.parquet(path)
        found = table.sparkSession.read.schema("found_in string, excess bigint").parquet(path)
        one, excess, in_second = F.lit(1).cast("bigint"), F.col("excess"), F.col("found_in") == "second"
        # The copies have as many rows in common, so the second has the first's rows but for the excess.
        more_in_second = F.when(in_second, excess).otherwise(-excess)
        for rows, counts in (
            (table, {"first_rows": one, "second_rows": one}),
            (found, {"second_rows": more_in_second, "only_first": F.when(~in_second, excess), "only_second": F.when(in_second, excess)}),
        ):
            sums = [F.coalesce(F.sum(counts.get(count, F.lit(0))), F.lit(0)).alias(count) for count in _COUNTS]
            parts.append(rows.agg(*sums).select(F.lit(name).alias("source"), *_COUNTS))
    return reduce(DataFrame.unionAll, parts).groupBy("source").agg(*(F.sum(count).alias(count) for count in _COUNTS))
