"""Listening-activity reports over staged log records and the star schema.

Grouped aggregations throughout; ranking reports filter `row_number() <= k`
per level, which Spark plans as a per-task group limit before the shuffle, so a
level's ranking never gathers all of its artists or songs in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.time import epoch_ms_to_start_time, int_div, iso_week_year
from playmart.operators.hot_keys import join_in_parts
from playmart.operators.reports import artist_level_plays
from playmart.operators.star import PLAY_PAGE



def is_play():
    """True for a play record."""
    return F.col("page") == PLAY_PAGE


def _top_per_level(grouped: DataFrame, item: str, count: str, k: int) -> DataFrame:
    order = Window.partitionBy("level").orderBy(F.col(count).desc(), F.col(item).asc_nulls_last())
    return (
        grouped.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("level", F.col("rank").cast("int").alias("rank"), item, count)
    )


def top_artists_per_level(songplays: DataFrame, artists: DataFrame, k: int = 10) -> DataFrame:
    """The k most played artist names within each level (ties: smaller name first)."""
    return _top_per_level(artist_level_plays(songplays, artists), "artist_name", "count_plays", k)


def top_songs_by_level(songplays: DataFrame, k: int = 10) -> DataFrame:
    """The k most played catalog songs within each level (ties: smaller song id first)."""
    plays = (
        songplays.where(F.col("song_id").isNotNull() & F.col("songplay_id").isNotNull())
        .groupBy("level", "song_id")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    return _top_per_level(plays, "song_id", "plays", k)


def paid_vs_free_profiles(events: DataFrame) -> DataFrame:
    """Listeners and plays per (level, gender) among records with a user id."""
    return (
        events.where(F.col("userId").isNotNull())
        .groupBy("level", "gender")
        .agg(
            F.count_distinct("userId").alias("users"),
            F.count_if(is_play()).alias("plays"),
        )
        .withColumn("plays_per_user", F.col("plays").cast("double") / F.col("users"))
    )


def daily_active_users_by_level(events: DataFrame) -> DataFrame:
    """Active listeners, plays and logged-out records per UTC day and level."""
    day = F.to_date(epoch_ms_to_start_time("ts"))
    return events.groupBy(day.alias("day"), "level").agg(
        F.count_distinct("userId").alias("active_users"),
        F.count_if(is_play()).alias("plays"),
        F.count_if(F.col("userId").isNull()).alias("logged_out_records"),
    )


def hourly_weekday_plays(songplays: DataFrame, time: DataFrame) -> DataFrame:
    """Plays and listeners per (weekday, hour, level), hour and weekday from the
    time dimension."""
    slots = time.select("start_time", "weekday", "hour")
    return (
        songplays.select("start_time", "level", "songplay_id", "user_id")
        .join(slots, "start_time", "inner")
        .groupBy("weekday", "hour", "level")
        .agg(
            F.count("songplay_id").alias("plays"),
            F.count_distinct("user_id").alias("users"),
        )
    )


def listening_seconds_by_week_level(events: DataFrame) -> DataFrame:
    """Exact listening seconds, plays and listeners per ISO (year, week) and level."""
    start = epoch_ms_to_start_time("ts")
    return (
        events.where(is_play())
        .groupBy(
            iso_week_year(start).cast("int").alias("iso_year"),
            F.weekofyear(start).cast("int").alias("week"),
            "level",
        )
        .agg(
            F.sum("length").cast("decimal(20,5)").alias("seconds"),
            F.count(F.lit(1)).alias("plays"),
            F.count_distinct("userId").alias("users"),
        )
    )


def region_of(location: str = "location"):
    """Text after the last ', ' of a location; NULL without one."""
    loc = F.col(location)
    return F.when(F.instr(loc, ", ") > 0, F.substring_index(loc, ", ", -1))


def plays_by_region_and_level(events: DataFrame) -> DataFrame:
    return (
        events.where(is_play())
        .groupBy(region_of().alias("region"), "level")
        .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("userId").alias("users"))
    )


def weekly_new_registrations(events: DataFrame) -> DataFrame:
    """Listeners per ISO week of their (earliest) registration time."""
    first = (
        events.where(F.col("userId").isNotNull() & F.col("registration").isNotNull())
        .groupBy("userId")
        .agg(F.min("registration").alias("registration"))
    )
    registered = F.timestamp_add(
        "SECOND", int_div("registration", 1000), F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    return first.groupBy(
        iso_week_year(registered).cast("int").alias("iso_year"),
        F.weekofyear(registered).cast("int").alias("week"),
    ).agg(F.count(F.lit(1)).alias("new_users"))


def page_mix_by_level(events: DataFrame) -> DataFrame:
    return events.groupBy("page", "level", "auth").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("userId").alias("users"),
        F.count_if(F.col("status") == 404).alias("errors"),
    )


def _play_pair():
    return F.when(
        is_play() & F.col("artist").isNotNull() & F.col("song").isNotNull(),
        F.struct("artist", "song"),
    )


def session_summary(events: DataFrame) -> DataFrame:
    """One row per (listener, logged session)."""
    return (
        events.where(F.col("userId").isNotNull())
        .groupBy(F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count(F.lit(1)).alias("records"),
            F.count_if(is_play()).alias("plays"),
            F.count_distinct(_play_pair()).alias("distinct_songs"),
            F.sum("length").cast("decimal(20,5)").alias("seconds"),
            F.count_distinct("level").alias("levels"),
        )
    )


# Order of a listener's records: time, then session, item and level.
def record_order():
    return F.struct("ts", "sessionId", "itemInSession", "level")


def user_listening_summary(events: DataFrame) -> DataFrame:
    """One row per listener; the last level comes from a max-by aggregate, which
    combines map-side instead of sorting the listener's records."""
    return (
        events.where(F.col("userId").isNotNull())
        .groupBy(F.col("userId").alias("user_id"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count_distinct("sessionId").alias("sessions"),
            F.count_if(is_play()).alias("plays"),
            F.count_if(is_play() & (F.col("level") == "paid")).alias("paid_plays"),
            F.count_distinct(_play_pair()).alias("distinct_songs"),
            F.max_by("level", record_order()).alias("last_level"),
        )
    )


CANCEL_PAGE = "Cancellation Confirmation"


def cancelled_listeners(events: DataFrame) -> DataFrame:
    """Listeners with a cancellation, their level then and plays before it."""
    known = events.where(F.col("userId").isNotNull())
    cancels = (
        known.where(F.col("page") == CANCEL_PAGE)
        .groupBy("userId")
        .agg(F.min(F.struct("ts", "level")).alias("c"))
        .select("userId", F.col("c.ts").alias("cancelled_ts"), F.col("c.level").alias("level_at_cancel"))
    )
    plays = known.where(is_play()).select("userId", F.col("ts").alias("play_ts"))
    before = (
        join_in_parts(plays, cancels.select("userId", "cancelled_ts"), "userId")
        .where(F.col("play_ts") < F.col("cancelled_ts"))
        .groupBy("userId")
        .agg(F.count(F.lit(1)).alias("plays_before"))
    )
    return cancels.join(before, "userId", "left").select(
        F.col("userId").alias("user_id"),
        "cancelled_ts",
        "level_at_cancel",
        F.coalesce("plays_before", F.lit(0)).cast("bigint").alias("plays_before"),
    )
