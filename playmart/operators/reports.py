"""The warehouse's three standing reports: row counts, weekly engagement and top artists.

Each takes star-schema DataFrames (stored tables or freshly built ones) and
returns a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def record_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One (source, count) row per non-empty table, in the mapping's order.

    Counting is grouped by the constant label, so an empty table yields no row
    rather than a count of 0. Each branch is a partial count per task plus one
    tiny final aggregate.
    """
    branches = [
        df.groupBy(F.lit(name).alias("source")).agg(F.count(F.lit(1)).alias("count"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, branches)


def weekly_plays(songplays: DataFrame, time: DataFrame) -> DataFrame:
    """Plays, distinct listeners and whole plays per listener by (week, level).

    The week comes from the time dimension (NULL when the start time has no
    row there) and ignores the year. songplay_per_user is integer division,
    NULL for a group without listeners. Ordered by week descending with NULL
    first, then level.
    """
    weeks = time.select("start_time", "week")
    base = songplays.select("start_time", "level", "songplay_id", "user_id").join(
        weeks, "start_time", "left"
    )
    grouped = base.groupBy("week", "level").agg(
        F.count("songplay_id").alias("count_songplays"),
        F.count_distinct("user_id").alias("count_users"),
    )
    ratio = F.when(
        F.col("count_users") > 0,
        (F.col("count_songplays").cast("decimal(20,0)") / F.col("count_users")).cast("bigint"),
    )
    return grouped.select(
        "week", "level", "count_songplays", "count_users", ratio.alias("songplay_per_user")
    ).orderBy(F.col("week").desc_nulls_first(), F.col("level").asc_nulls_last())


def artist_level_plays(songplays: DataFrame, artists: DataFrame) -> DataFrame:
    """Plays per (artist name, level): every dimension row of the play's artist
    id pairs with it (an id with n rows counts each play n times) and ids that
    share a name merge. Rows with no artist name are dropped."""
    names = artists.select("artist_id", "artist_name").where(F.col("artist_name").isNotNull())
    # Counted per artist id first, so that a much played artist joins as a few rows.
    plays = songplays.groupBy("artist_id", "level").agg(F.count("songplay_id").alias("plays"))
    return (
        plays.join(names, "artist_id", "inner")
        .groupBy("artist_name", "level")
        .agg(F.sum("plays").alias("count_plays"))
    )


def top_artists(songplays: DataFrame, artists: DataFrame, k: int = 10) -> DataFrame:
    """The k most played (artist name, level) pairs over all levels together.

    Ties go to the smaller artist name (byte order), then level. The sort is a
    top-k (each task keeps k rows), not a full sort.
    """
    return (
        artist_level_plays(songplays, artists)
        .orderBy(
            F.col("count_plays").desc(),
            F.col("artist_name").asc_nulls_last(),
            F.col("level").asc_nulls_last(),
        )
        .limit(k)
    )


def combine_reports(named: Mapping[str, DataFrame]) -> DataFrame:
    """Stack small reports into one table for printing or storing: `report`, `rank`
    (the row's place in its report, from 1) and `row_json` with all its fields.

    Only for reports of bounded size (the audit, the weekly report, a top-k).
    """
    parts = [
        df.select(
            F.lit(name).alias("report"),
            F.monotonically_increasing_id().alias("_at"),
            F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row_json"),
        ).select("report", F.row_number().over(Window.partitionBy("report").orderBy("_at")).alias("rank"), "row_json")
        for name, df in named.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def weekly_plays_per_year(songplays: DataFrame, time: DataFrame) -> DataFrame:
    """Weekly engagement with the ISO week-year kept apart: the same counts as
    `weekly_plays`, grouped by (ISO year, week, level), so week 1 of two years
    never merges."""
    weeks = time.select("start_time", "week")
    base = songplays.select("start_time", "level", "songplay_id", "user_id").join(
        weeks, "start_time", "left"
    )
    grouped = base.groupBy(
        F.extract(F.lit("YEAROFWEEK"), F.col("start_time")).cast("int").alias("iso_year"),
        "week",
        "level",
    ).agg(
        F.count("songplay_id").alias("count_songplays"),
        F.count_distinct("user_id").alias("count_users"),
    )
    ratio = F.when(
        F.col("count_users") > 0,
        (F.col("count_songplays").cast("decimal(20,0)") / F.col("count_users")).cast("bigint"),
    )
    return grouped.select(
        "iso_year", "week", "level", "count_songplays", "count_users", ratio.alias("songplay_per_user")
    ).orderBy(
        F.col("iso_year").desc_nulls_first(),
        F.col("week").desc_nulls_first(),
        F.col("level").asc_nulls_last(),
    )
