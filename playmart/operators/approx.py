"""Estimated counts and quantiles with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.activity import session_summary
from playmart.operators.star import PLAY_PAGE


def approx_weekly_distinct_users(
    songplays: DataFrame, time: DataFrame, relative_sd: float = 0.01
) -> DataFrame:
    """Weekly engagement by level with a HyperLogLog++ estimate of listeners.

    Groups and play counts are exact; each group's listener sketch is a fixed
    few kilobytes whatever the group's size, so no group's listeners are ever
    gathered in one place. With relative_sd = 0.01 the estimate stays well
    inside 5% of the exact count.
    """
    weeks = time.select("start_time", "week")
    return (
        songplays.select("start_time", "level", "songplay_id", "user_id")
        .join(weeks, "start_time", "left")
        .groupBy("week", "level")
        .agg(
            F.count("songplay_id").alias("count_songplays"),
            F.approx_count_distinct("user_id", relative_sd).alias("approx_users"),
        )
    )


def heavy_artists(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Artists named by at least `share` of all plays, with their play counts.

    Counting per artist combines map-side, so the shuffle carries one partial
    row per (task, artist) and its cost already matches a sketch's; the
    counts are therefore exact, which meets any stated error. The total is a
    scalar subquery, evaluated once.
    """
    plays = events.where((F.col("page") == PLAY_PAGE) & F.col("artist").isNotNull())
    total = plays.agg(F.count(F.lit(1))).scalar()
    per_artist = plays.groupBy("artist").agg(F.count(F.lit(1)).alias("est_plays"))
    return per_artist.where(F.col("est_plays") >= F.lit(share) * total)


def session_length_quantiles(
    events: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of session length in seconds (Greenwald-Khanna
    summaries merged across tasks; rank error at most n / accuracy)."""
    lengths = session_summary(events).select(
        ((F.col("last_ts") - F.col("first_ts")).cast("double") / 1000.0).alias("seconds")
    )
    qs = list(quantiles)
    estimates = lengths.agg(
        F.percentile_approx("seconds", qs, accuracy).alias("values")
    )
    return estimates.select(
        F.posexplode("values").alias("i", "value")
    ).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("value").cast("double").alias("value"),
    )
