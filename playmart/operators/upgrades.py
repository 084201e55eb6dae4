"""Listening before and after the upgrade to paid, and accounts that several people seem to share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.hot_keys import join_in_parts
from playmart.operators.listeners import paid_conversions
from playmart.operators.star import PLAY_PAGE

WEEK_MS = 604_800_000
HOUR_MS = 3_600_000


def _floor_div(value: Column, unit: int) -> Column:
    """Integer division rounded down, exact for negative values too."""
    return F.call_function("div", value - F.pmod(value, F.lit(unit)), F.lit(unit))


def listening_around_upgrade(events: DataFrame) -> DataFrame:
    """Plays per listener in each week before and after their first upgrade to paid.

    Week 0 starts with the upgrade. A listener counts in the weeks that lie wholly
    within the log, also when they played nothing.
    """
    span = events.agg(F.struct(F.min("ts").alias("first"), F.max("ts").alias("last"))).scalar()
    upgraded_at = F.col("converted_ts")
    observed = paid_conversions(events).select(
        "user_id",
        "converted_ts",
        (-_floor_div(upgraded_at - span["first"], WEEK_MS)).alias("from_week"),
        (_floor_div(span["last"] + 1 - upgraded_at, WEEK_MS) - 1).alias("to_week"),
    ).where("from_week <= to_week")
    listeners = (
        observed.select(F.explode(F.sequence("from_week", "to_week")).alias("week"))
        .groupBy("week")
        .agg(F.count(F.lit(1)).alias("listeners"))
    )
    plays = events.where((F.col("page") == PLAY_PAGE) & F.col("userId").isNotNull()).select(
        F.col("userId").alias("user_id"), "ts"
    )
    active = (
        join_in_parts(plays, observed, "user_id")
        .withColumn("week", _floor_div(F.col("ts") - upgraded_at, WEEK_MS))
        .where("week between from_week and to_week")
        .groupBy("user_id", "week")
        .agg(F.count(F.lit(1)).alias("plays"))
        .groupBy("week")
        .agg(F.count(F.lit(1)).alias("active_listeners"), F.sum("plays").alias("plays"))
    )
    return (
        listeners.join(active, "week", "left")
        .fillna(0, ["active_listeners", "plays"])
        .select(
            F.col("week").cast("int").alias("week_offset"),
            "listeners",
            "active_listeners",
            "plays",
            (F.col("plays") / F.col("listeners")).alias("plays_per_listener"),
        )
    )


def shared_accounts(events: DataFrame, slot_ms: int = HOUR_MS) -> DataFrame:
    """Listeners who play music in several sessions at once, with the most at one moment and for how long.

    A record plays from its time on for its length. Time is cut into slots of
    `slot_ms`, and each moment lies in one slot, so a listener's slots are worked out
    apart and then added up: no task has to hold all records of a heavy listener.
    """
    start, end = F.col("start"), F.col("end")
    playing = (
        events.where((F.col("page") == PLAY_PAGE) & F.col("userId").isNotNull() & F.col("sessionId").isNotNull())
        .select("userId", "sessionId", F.col("ts").alias("start"), (F.col("ts") + F.floor(F.col("length") * 1000)).alias("end"))
        .where(start < end)
        .withColumn("slot", F.explode(F.sequence(_floor_div(start, slot_ms), _floor_div(end - 1, slot_ms))))
        .select(
            "userId",
            "slot",
            "sessionId",
            F.greatest(start, F.col("slot") * slot_ms).alias("start"),
            F.least(end, (F.col("slot") + 1) * slot_ms).alias("end"),
        )
        .repartition("userId", "slot")
    )
    # A record adds to its session only what the session's earlier records don't cover.
    earlier = Window.partitionBy("userId", "slot", "sessionId").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    own = playing.withColumn("start", F.greatest(start, F.max("end").over(earlier))).where(start < end)
    changes = (
        own.select("userId", "slot", F.explode(F.array(
            F.struct(start.alias("at"), F.lit(1).alias("change")), F.struct(end.alias("at"), F.lit(-1).alias("change"))
        )).alias("edge"))
        .groupBy("userId", "slot", "edge.at")
        .agg(F.sum("edge.change").alias("change"))
    )
    in_time = Window.partitionBy("userId", "slot").orderBy("at")
    return (
        changes.select(
            "userId", F.sum("change").over(in_time).alias("sessions"), (F.lead("at").over(in_time) - F.col("at")).alias("ms")
        )
        .where("sessions > 1")
        .groupBy(F.col("userId").alias("user_id"))
        .agg(F.max("sessions").alias("max_sessions"), F.sum("ms").alias("shared_ms"))
    )
