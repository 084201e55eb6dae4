"""A join for keys that hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 32


def join_in_parts(rows: DataFrame, facts: DataFrame, key: str, parts: int = PARTS) -> DataFrame:
    """Inner join of `rows` with `facts`, which has at most one row per `key`.

    Each key's rows are dealt over `parts` parts by their content, and its fact goes to
    each of them. So one heavy listener doesn't fill a task, also not in an aggregation
    by the same key that follows: it combines the parts' partial results. All columns of
    `rows` are read for this, so select the few that are needed first.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*(F.col(f"`{name}`") for name in rows.columns)), F.lit(parts)).cast("int"))
    copied = facts.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return dealt.join(copied, [key, "_part"]).drop("_part")
