"""How many listeners of each sign-up week still play in later weeks.

A listener's active weeks are bits of a few 64-bit words, one word for 64 weeks, so
a listener's plays shrink to some bytes before they leave a task. Listeners with the
same sign-up week and the same word are then counted together, and only those
counts are unfolded into weeks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.listeners import known_listeners
from playmart.operators.star import PLAY_PAGE

_WEEK_MS = 7 * 86_400_000
_MONDAY_MS = 3 * 86_400_000  # 1970-01-01 was a Thursday


def week_number(epoch_ms: str) -> Column:
    """Whole weeks since Monday, 1969-12-29, UTC."""
    since = F.col(epoch_ms) + _MONDAY_MS
    return ((since - F.pmod(since, F.lit(_WEEK_MS))) / _WEEK_MS).cast("bigint")


def _monday(week: Column) -> Column:
    return F.date_from_unix_date((week * 7 - 3).cast("int"))


def weekly_retention(events: DataFrame) -> DataFrame:
    """Per sign-up week and week with plays: its listeners, those who play, and those who play at level paid.

    A listener signs up at its smallest registration time; those without one are left out.
    """
    played = F.col("page") == PLAY_PAGE
    bit = lambda condition: F.bit_or(F.when(condition, F.expr("shiftleft(1L, int(pmod(week, 64)))")))
    words = (
        known_listeners(events)
        .withColumn("week", week_number("ts"))
        .groupBy("userId", F.floor(F.col("week") / 64).alias("word"))
        .agg(F.min("registration").alias("registration"), bit(played).alias("active"), bit(played & (F.col("level") == "paid")).alias("paid"))
    )
    listeners = (
        words.groupBy("userId")
        .agg(F.min("registration").alias("registration"), F.collect_list(F.struct("word", "active", "paid")).alias("words"))
        .where("registration is not null")
        .withColumn("signup", week_number("registration"))
    )
    sizes = listeners.groupBy("signup").agg(F.count("*").alias("signup_listeners"))
    set_in = lambda word: F.expr(f"coalesce(shiftright({word}, int(place)) & 1, 0) = 1")
    weeks = (
        listeners.select("signup", F.explode("words").alias("at"))
        .select("signup", "at.*")
        .where("active is not null")
        .groupBy("signup", "word", "active", "paid")
        .agg(F.count("*").alias("n"))
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .where(set_in("active"))
        .groupBy("signup", (F.col("word") * 64 + F.col("place")).alias("week"))
        .agg(F.sum("n").alias("active_listeners"), F.sum(F.when(set_in("paid"), F.col("n")).otherwise(0)).alias("paid_listeners"))
    )
    return weeks.join(sizes, "signup").select(
        _monday(F.col("signup")).alias("signup_week"),
        _monday(F.col("week")).alias("play_week"),
        "signup_listeners",
        "active_listeners",
        "paid_listeners",
        (F.col("active_listeners") / F.col("signup_listeners")).alias("retention"),
    )
