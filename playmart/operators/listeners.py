"""Per-listener sequences: level changes, level history, conversions, latest
attributes and inactivity sessions.

A listener's records are ordered by (ts, sessionId, itemInSession, level). One
listener may hold a large share of the log, so no step orders all records of
a listener in one task. Records are ordered per (listener, time chunk), and only
a per-chunk summary (first and last record of each chunk, or per-chunk partial
sessions) is ordered per listener to stitch chunk boundaries. The number of
chunks per listener is bounded by the time span, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.time import int_div
from playmart.operators.hot_keys import join_in_parts
from playmart.operators.star import PLAY_PAGE

# Default chunk of the time line in milliseconds (one hour): small enough that
# one listener's chunk fits a task, large enough that the per-chunk summary is
# far smaller than the log.
DEFAULT_CHUNK_MS = 3_600_000

ORDER_COLUMNS = ("ts", "sessionId", "itemInSession", "level")


def _order() -> Column:
    return F.struct(*ORDER_COLUMNS)


def known_listeners(events: DataFrame) -> DataFrame:
    return events.where(F.col("userId").isNotNull())


def level_transitions(events: DataFrame, chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """Every change of a listener's level: (user_id, changed_ts, from_level, to_level).

    A record whose level differs from the previous record's (in the order
    above) gives one row; a listener's first record never does, and repeated
    records cannot create a change.
    """
    recs = known_listeners(events).select(
        "userId", *ORDER_COLUMNS, int_div("ts", chunk_ms).alias("_chunk")
    )
    within = Window.partitionBy("userId", "_chunk").orderBy(*ORDER_COLUMNS)
    inside = (
        recs.withColumn("_prev", F.lag("level").over(within))
        .where(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("level")))
        .select(
            F.col("userId").alias("user_id"),
            F.col("ts").alias("changed_ts"),
            F.col("_prev").alias("from_level"),
            F.col("level").alias("to_level"),
        )
    )
    chunks = recs.groupBy("userId", "_chunk").agg(
        F.min_by(F.struct("ts", "level"), _order()).alias("first"),
        F.max_by("level", _order()).alias("last_level"),
    )
    across = Window.partitionBy("userId").orderBy("_chunk")
    boundary = (
        chunks.withColumn("_prev", F.lag("last_level").over(across))
        .where(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("first.level")))
        .select(
            F.col("userId").alias("user_id"),
            F.col("first.ts").alias("changed_ts"),
            F.col("_prev").alias("from_level"),
            F.col("first.level").alias("to_level"),
        )
    )
    return inside.unionByName(boundary)


def first_records(events: DataFrame) -> DataFrame:
    """Each listener's first record (ts, level) in record order, and first ts."""
    return (
        known_listeners(events)
        .groupBy("userId")
        .agg(F.min_by(F.struct("ts", "level"), _order()).alias("first"))
        .select(
            F.col("userId").alias("user_id"),
            F.col("first.ts").alias("first_ts"),
            F.col("first.level").alias("first_level"),
        )
    )


def level_history(events: DataFrame, chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """Validity intervals of each listener's level (slowly changing dimension, type 2).

    A run of consecutive records at one level is one interval; valid_to_ts is
    the next run's start (NULL for the current run).
    """
    starts = first_records(events).select(
        "user_id", F.col("first_level").alias("level"), F.col("first_ts").alias("valid_from_ts")
    )
    changes = level_transitions(events, chunk_ms).select(
        "user_id", F.col("to_level").alias("level"), F.col("changed_ts").alias("valid_from_ts")
    )
    return join_intervals(starts.unionByName(changes))


def join_intervals(starts: DataFrame) -> DataFrame:
    """Validity intervals from their starts (`user_id`, `level`, `valid_from_ts`): each ends where the
    next begins, and neighbours of one level are one interval."""
    # Ordered per listener over level changes only, not over records.
    order = Window.partitionBy("user_id").orderBy("valid_from_ts")
    runs = starts.withColumn("_same", F.col("level").eqNullSafe(F.lag("level").over(order)) & (F.row_number().over(order) > 1))
    return runs.where("not _same").select(
        "user_id",
        "level",
        "valid_from_ts",
        F.lead("valid_from_ts").over(order).alias("valid_to_ts"),
        F.lead("valid_from_ts").over(order).isNull().alias("is_current"),
    )


def paid_conversions(events: DataFrame, chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """Listeners with a free-to-paid change: the first change, their first
    record and their free plays before converting."""
    converted = (
        level_transitions(events, chunk_ms)
        .where((F.col("from_level") == "free") & (F.col("to_level") == "paid"))
        .groupBy("user_id")
        .agg(F.min("changed_ts").alias("converted_ts"))
    )
    known = known_listeners(events)
    seen = known.groupBy(F.col("userId").alias("user_id")).agg(F.min("ts").alias("first_seen_ts"))
    free_plays = known.where((F.col("page") == PLAY_PAGE) & (F.col("level") == "free")).select(
        F.col("userId").alias("user_id"), F.col("ts").alias("play_ts")
    )
    before = (
        join_in_parts(free_plays, converted, "user_id")
        .where(F.col("play_ts") < F.col("converted_ts"))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("free_plays_before"))
    )
    return (
        converted.join(seen, "user_id", "inner")
        .join(before, "user_id", "left")
        .select(
            "user_id",
            "converted_ts",
            "first_seen_ts",
            F.coalesce("free_plays_before", F.lit(0)).cast("bigint").alias("free_plays_before"),
        )
    )


# Latest attributes per listener (merge / upsert) ----------------------------

USER_STATE_COLUMNS = ("user_id", "first_name", "last_name", "gender", "level", "updated_ts")
# The attributes decide between records that are equal in the order of records.
_RANK_FIELDS = ("updated_ts", "_session", "_item", "level", "first_name", "last_name", "gender")


def user_candidates(events: DataFrame) -> DataFrame:
    """Log records as candidate rows of the latest-attributes table."""
    return known_listeners(events).select(
        F.col("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
        F.col("ts").alias("updated_ts"),
        F.col("sessionId").alias("_session"),
        F.col("itemInSession").alias("_item"),
    )


def merge_latest_users(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of log records into the latest-attributes table.

    Rows are (user_id, attributes, updated_ts, _session, _item). A user's row
    is replaced only by a later record in (ts, sessionId, itemInSession,
    level) order, unseen users are inserted, and re-merging a batch changes
    nothing: the result is a max-by per user, which is order-independent and
    combines map-side, so a hot listener costs one partial row per task.
    """
    candidates = user_candidates(batch)
    if current is not None:
        candidates = current.select(*candidates.columns).unionByName(candidates)
    rank = F.struct(*_RANK_FIELDS)
    latest = candidates.groupBy("user_id").agg(
        F.max_by(F.struct(*[c for c in candidates.columns if c != "user_id"]), rank).alias("r")
    )
    return latest.select("user_id", "r.*")


def latest_users(events: DataFrame) -> DataFrame:
    """One row per listener from its last record."""
    return merge_latest_users(None, events).select(*USER_STATE_COLUMNS)


# Inactivity sessions ----------------------------------------------------------

DEFAULT_GAP_MS = 1_800_000


def sessionize(
    events: DataFrame,
    gap_ms: int = DEFAULT_GAP_MS,
    chunk_ms: int = DEFAULT_CHUNK_MS,
    session_ids: bool = False,
) -> DataFrame:
    """Sessions rebuilt from event times: a record more than `gap_ms` after the
    listener's previous record starts a new session; equal times never split.

    Records are first cut into partial sessions inside each (listener, chunk);
    the partials, a few per chunk, are then chained per listener, and a
    partial continues the previous one unless the gap between them exceeds
    `gap_ms`. With `session_ids` the logged session ids of each session are
    returned as a sorted array (`log_session_ids`) instead of their count, so
    sessions built separately can be merged exactly.
    """
    recs = known_listeners(events).select(
        "userId", "ts", "sessionId", "page", int_div("ts", chunk_ms).alias("_chunk")
    )
    within = Window.partitionBy("userId", "_chunk").orderBy("ts")
    gap = F.col("ts") - F.lag("ts").over(within)
    cut = recs.withColumn("_start", F.when(gap.isNull() | (gap > gap_ms), 1).otherwise(0))
    cut = cut.withColumn(
        "_part",
        F.sum("_start").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    parts = cut.groupBy("userId", "_chunk", "_part").agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("page") == PLAY_PAGE).alias("plays"),
    )
    chain = Window.partitionBy("userId").orderBy("_chunk", "_part")
    prev_end = F.lag("end_ts").over(chain)
    numbered = parts.withColumn(
        "_new", F.when(prev_end.isNull() | (F.col("start_ts") - prev_end > gap_ms), 1).otherwise(0)
    ).withColumn(
        "_session",
        F.sum("_new").over(chain.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    sessions = numbered.groupBy("userId", "_session").agg(
        F.min("start_ts").alias("session_start_ts"),
        F.max("end_ts").alias("session_end_ts"),
        F.sum("records").cast("bigint").alias("records"),
        F.sum("plays").cast("bigint").alias("plays"),
    )
    # Distinct logged session ids per derived session: deduplicated per
    # partial first, then mapped to sessions through the small partial table.
    logged = cut.select("userId", "_chunk", "_part", "sessionId").distinct()
    mapping = numbered.select("userId", "_chunk", "_part", "_session")
    per_session = logged.join(mapping, ["userId", "_chunk", "_part"], "inner").groupBy(
        "userId", "_session"
    )
    if session_ids:
        ids = per_session.agg(F.sort_array(F.collect_set("sessionId")).alias("log_session_ids"))
        return sessions.join(ids, ["userId", "_session"], "left").select(
            F.col("userId").alias("user_id"),
            "session_start_ts",
            "session_end_ts",
            "records",
            "plays",
            F.coalesce("log_session_ids", F.array().cast("array<int>")).alias("log_session_ids"),
        )
    log_sessions = per_session.agg(F.count_distinct("sessionId").alias("log_sessions"))
    return sessions.join(log_sessions, ["userId", "_session"], "left").select(
        F.col("userId").alias("user_id"),
        "session_start_ts",
        "session_end_ts",
        "records",
        "plays",
        F.coalesce("log_sessions", F.lit(0)).cast("bigint").alias("log_sessions"),
    )


def merge_sessions(
    current: DataFrame, new_sessions: DataFrame, gap_ms: int = DEFAULT_GAP_MS
) -> DataFrame:
    """Merge newly built sessions into stored ones (both with log_session_ids).

    Only listeners present in `new_sessions` are re-chained: their stored and
    new sessions are ordered by start, and a session joins the previous one
    unless it starts more than `gap_ms` after the latest end so far. Ordering
    is over sessions, which the time span bounds, not over records.
    """
    columns = ["user_id", "session_start_ts", "session_end_ts", "records", "plays", "log_session_ids"]
    touched = new_sessions.select("user_id").distinct()
    untouched = current.select(*columns).join(touched, "user_id", "left_anti")
    parts = current.select(*columns).join(touched, "user_id", "left_semi").unionByName(
        new_sessions.select(*columns)
    )
    chain = Window.partitionBy("user_id").orderBy("session_start_ts", "session_end_ts")
    latest_end = F.max("session_end_ts").over(chain.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(
        latest_end.isNull() | (F.col("session_start_ts") - latest_end > gap_ms), 1
    ).otherwise(0)
    numbered = parts.withColumn("_new", starts).withColumn(
        "_session", F.sum("_new").over(chain.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    merged = numbered.groupBy("user_id", "_session").agg(
        F.min("session_start_ts").alias("session_start_ts"),
        F.max("session_end_ts").alias("session_end_ts"),
        F.sum("records").cast("bigint").alias("records"),
        F.sum("plays").cast("bigint").alias("plays"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("log_session_ids")))).alias(
            "log_session_ids"
        ),
    )
    return untouched.unionByName(merged.select(*columns))
