"""Structured Streaming jobs over delivery files of the log.

Append-only outputs (staged records, fact rows, parsed lines, first copies)
use the file sink, whose commit log makes each micro-batch's files visible
exactly once, also across restarts from the checkpoint.

Reports with exact distinct counts and the latest-attributes table keep what they
must remember in Spark's state store, on disk. Each micro-batch adds its changes to
a folder of its own, which a replay after a failure writes again, and reading the
result sums them up. A batch therefore costs as much as its own records, and no
watermark drops late ones.

The inactivity sessions keep a state table that `foreachBatch` replaces whole after
each micro-batch. The replacement is tagged with the batch id, so a replayed batch
is recognised and skipped.

Every job runs with `availableNow`: it takes all files present, in several
micro-batches, and stops; started again later it takes only new files.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from playmart import schemas
from playmart.functions.time import epoch_ms_to_start_time, minute_floor
from playmart.operators import listeners, star
from playmart.plans.maintenance import USER_STATE, VersionedTable
from playmart.session import STATE_SETTINGS, setting
from playmart.sources import raw_json
from playmart.sources.staging import stage_events
from playmart.streaming.sources import LOG_RECORDS, log_line_stream, log_record_stream

_BATCH_TAG = re.compile(r"/b(\d{12})-[0-9a-f]+/?$")


class BatchState:
    """A state table replaced whole after each micro-batch, tagged with its batch id."""

    def __init__(self, spark: SparkSession, database: str, name: str, schema: StructType, root: str):
        self.table = VersionedTable(spark, database, name, schema, root)

    def last_batch(self) -> int:
        m = _BATCH_TAG.search(self.table.location())
        return int(m.group(1)) if m else -1

    def update(self, batch_id: int, step: Callable[[DataFrame], DataFrame]) -> None:
        """Apply one batch: skipped when this or a later batch is already in."""
        if batch_id <= self.last_batch():
            return
        self.table.replace(step(self.table.read()), version=f"b{batch_id:012d}-{uuid.uuid4().hex[:8]}")

    def read(self) -> DataFrame:
        return self.table.read()


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def _file_sink(df: DataFrame, path: str, checkpoint: str) -> None:
    _run(
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )


# Append-only streams -------------------------------------------------------------


def stage_events_stream(spark: SparkSession, landing: str, out: str, max_files: int = 16) -> DataFrame:
    """Stage log records as their files arrive; returns the staged rows."""
    staged = stage_events(log_record_stream(spark, landing, max_files))
    _file_sink(staged, f"{out}/staging_events", f"{out}/_checkpoints/staging_events")
    return spark.read.parquet(f"{out}/staging_events")


def songplays_stream(
    spark: SparkSession, landing: str, staged_songs: DataFrame, out: str, max_files: int = 16
) -> DataFrame:
    """Append fact rows for streamed log records, looking songs up in the
    (static, fully staged) song table with a stream-static left join."""
    fact = star.build_songplays(stage_events(log_record_stream(spark, landing, max_files)), staged_songs)
    _file_sink(fact, f"{out}/fct_songplays", f"{out}/_checkpoints/fct_songplays")
    return spark.read.parquet(f"{out}/fct_songplays")


CONTENT_COLUMNS = [f.name for f in LOG_RECORDS.fields if f.name != "source_file"]


def dedup_stream(spark: SparkSession, landing: str, out: str, max_files: int = 16) -> DataFrame:
    """Drop log records delivered more than once, keeping each first copy.

    Copies are recognised by a SHA-256 of all columns but the file name. Every
    digest stays in Spark's state store, because a watermark would also drop
    first copies that arrive late. Keep that state on disk with the RocksDB
    store (`playmart.session.SCALE_SETTINGS`).
    """
    records = log_record_stream(spark, landing, max_files)
    keyed = records.withColumn(
        "_key", F.sha2(F.to_json(F.struct(*CONTENT_COLUMNS)), 256)
    )
    firsts = keyed.dropDuplicates(["_key"])
    _file_sink(stage_events(firsts), f"{out}/distinct_events", f"{out}/_checkpoints/distinct_events")
    return spark.read.parquet(f"{out}/distinct_events")


def raw_lines_stream(spark: SparkSession, landing: str, mapping: DataFrame, out: str, max_files: int = 16):
    """Parse raw log lines as they arrive: valid records to the staged output,
    bad lines (with the reason) to the quarantine; a bad line never stops the
    stream. Returns (staged records, quarantined lines)."""
    columns = raw_json.path_mapping(mapping, schemas.STAGING_EVENTS)
    lines = log_line_stream(spark, landing, max_files)
    parsed = raw_json.parse_text(lines, "line", columns)
    valid = raw_json.explode_valid(parsed, ["file_path", "line_no"], columns)
    rejected = parsed.where(F.col("_reason").isNotNull()).select(
        "file_path", "line_no", F.col("_reason").alias("reason"), "line"
    )
    _file_sink(valid, f"{out}/staged_lines", f"{out}/_checkpoints/staged_lines")
    _file_sink(rejected, f"{out}/quarantine", f"{out}/_checkpoints/quarantine")
    return spark.read.parquet(f"{out}/staged_lines"), spark.read.parquet(f"{out}/quarantine")


# Streams that remember ------------------------------------------------------------


class Changes:
    """What each micro-batch changes in a result, in a folder for each batch."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.path, self.schema = spark, path, schema

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Store a batch's changes; a replay replaces what a stopped attempt has written of them."""
        rows.select(*self.schema.names).write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def read(self) -> DataFrame:
        """All changes with their `batch`."""
        # A folder that has no batch yet holds this empty one.
        self.write(self.spark.createDataFrame([], self.schema), -1)
        return self.spark.read.schema(self.schema).parquet(self.path)


def _remembering(spark: SparkSession):
    """Settings for queries whose state lies on the executors' disks and is saved by its changes."""
    store = ExitStack()
    for name, value in STATE_SETTINGS.items():
        store.enter_context(setting(spark, name, value))
    return store


def _count_stream(
    spark: SparkSession, plays: DataFrame, played_by: DataFrame, groups: StructType, play: Column, root: str
) -> DataFrame:
    """`plays` and distinct `users` per group, from a stream of plays and one of their `user_id`.

    Plays are counted batch by batch. A listener counts in the batch in which the
    state store first sees it in a group.
    """
    counted = Changes(spark, f"{root}/plays", StructType([*groups, *schemas.struct("plays BIGINT")]))
    met = Changes(spark, f"{root}/users", StructType([*groups, *schemas.struct("users BIGINT")]))
    firsts = played_by.where("user_id is not null").select(*groups.names, "user_id").dropDuplicates()
    with _remembering(spark):
        queries = [
            rows.writeStream.foreachBatch(apply)
            .option("checkpointLocation", f"{root}/_checkpoints/{name}")
            .trigger(availableNow=True)
            .start()
            for name, rows, apply in (
                ("plays", plays, lambda batch, i: counted.write(batch.groupBy(*groups.names).agg(F.count(play).alias("plays")), i)),
                ("users", firsts, lambda batch, i: met.write(batch.groupBy(*groups.names).agg(F.count("*").alias("users")), i)),
            )
        ]
    for query in queries:
        query.awaitTermination()
    none = F.lit(0).cast("bigint")
    both = counted.read().select(*groups.names, "plays", none.alias("users")).unionByName(
        met.read().select(*groups.names, none.alias("plays"), "users")
    )
    return both.groupBy(*groups.names).agg(F.sum("plays").alias("plays"), F.sum("users").alias("users"))


def weekly_plays_stream(
    spark: SparkSession, landing: str, staged_songs: DataFrame, root: str, max_files: int = 16
) -> DataFrame:
    """Keep the weekly engagement report current while log files stream in.

    Every start time has its own row in the time dimension, so the week is taken
    from the start time directly. Listeners are taken from the log alone: looking a
    play's song up can repeat the play, but never adds or removes its listener.
    """
    def week(start_time: Column) -> Column:
        return F.weekofyear(start_time).cast("smallint").alias("week")

    events = stage_events(log_record_stream(spark, landing, max_files))
    # Spark doesn't drop unused columns of a stream that is written batch by batch.
    plays = star.build_songplays(events, staged_songs).select(week(F.col("start_time")), "level", "songplay_id")
    played_by = events.where(F.col("page") == star.PLAY_PAGE).select(
        week(epoch_ms_to_start_time("ts")), "level", F.col("userId").alias("user_id")
    )
    report = _count_stream(spark, plays, played_by, schemas.struct("week SMALLINT, level STRING"), F.col("songplay_id"), root)
    ratio = F.when(F.col("users") > 0, F.expr("plays div users"))
    return report.select(
        "week", "level", F.col("plays").alias("count_songplays"), F.col("users").alias("count_users"),
        ratio.alias("songplay_per_user"),
    )


def plays_per_minute_stream(spark: SparkSession, landing: str, root: str, max_files: int = 16) -> DataFrame:
    """Plays and distinct listeners per whole UTC minute of event time and
    level; late records count in their own minute whenever they arrive."""
    plays = (
        stage_events(log_record_stream(spark, landing, max_files))
        .where(F.col("page") == star.PLAY_PAGE)
        .withColumn("window_start", minute_floor(epoch_ms_to_start_time("ts")))
        .withColumnRenamed("userId", "user_id")
    )
    return _count_stream(spark, plays, plays, schemas.struct("window_start TIMESTAMP_NTZ, level STRING"), F.lit(1), root)


def user_level_upserts_stream(spark: SparkSession, landing: str, root: str, max_files: int = 16) -> DataFrame:
    """One row per listener with the attributes of its last record, kept current by each batch.

    The state store holds that record, so an earlier one that arrives late changes
    nothing. A batch adds the listeners that it replaces or inserts.
    """
    users = Changes(spark, f"{root}/users", USER_STATE)
    latest = listeners.merge_latest_users(None, stage_events(log_record_stream(spark, landing, max_files)))
    with _remembering(spark):
        query = (
            latest.writeStream.outputMode("update")
            .foreachBatch(users.write)
            .option("checkpointLocation", f"{root}/_checkpoints/users")
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()
    columns = [name for name in USER_STATE.names if name != "user_id"]
    newest = users.read().groupBy("user_id").agg(F.max_by(F.struct(*columns), "batch").alias("r"))
    return newest.select("user_id", "r.*").select(*listeners.USER_STATE_COLUMNS)


SESSION_STATE = StructType(
    list(
        schemas.struct(
            "user_id INT, session_start_ts BIGINT, session_end_ts BIGINT, records BIGINT, plays BIGINT"
        ).fields
    )
    + [StructField("log_session_ids", ArrayType(IntegerType()), True)]
)


def session_windows_stream(
    spark: SparkSession, landing: str, database: str, root: str, max_files: int = 16,
    gap_ms: int = listeners.DEFAULT_GAP_MS,
) -> DataFrame:
    """Inactivity sessions per listener, kept current as files arrive.

    Each batch is cut into sessions on its own, then merged with the stored
    sessions of the same listeners; a late record that falls between two
    stored sessions joins them. Exact whatever the arrival order.
    """
    state = BatchState(spark, database, "sessions_state", SESSION_STATE, f"{root}/sessions_state")

    def apply(batch: DataFrame, batch_id: int) -> None:
        new = listeners.sessionize(stage_events(batch), gap_ms=gap_ms, session_ids=True)
        state.update(batch_id, lambda current: listeners.merge_sessions(current, new, gap_ms))

    _run(
        log_record_stream(spark, landing, max_files)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{root}/_checkpoints/sessions")
    )
    return state.read().select(
        "user_id", "session_start_ts", "session_end_ts", "records", "plays",
        F.size("log_session_ids").cast("bigint").alias("log_sessions"),
    )
