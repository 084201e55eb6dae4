"""Table maintenance: upserts, restartable loads, incremental loads and
single-day rebuilds, erasure of listeners and the stored level history.

Atomic replacement uses two catalog features only:

* a table's new content is written to a fresh folder and the table is
  pointed at it (`ALTER TABLE ... SET LOCATION`), so a reader sees either the
  previous or the complete new content, never a half-written table;
* a day of a date-partitioned table is replaced with a static
  `INSERT OVERWRITE ... PARTITION`, which touches no other day.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmart import schemas
from playmart.operators import listeners, reports, star
from playmart.plans.warehouse import Warehouse
from playmart.sources.staging import stage_events, stage_songs


class VersionedTable:
    """A catalog table whose content is replaced whole by swapping its folder."""

    def __init__(self, spark: SparkSession, database: str, name: str, schema: StructType, root: str):
        self.spark = spark
        self.qualified = f"`{database}`.`{name}`"
        self.root = root.rstrip("/")
        self.schema = schema
        if not spark.catalog.tableExists(f"{database}.{name}"):
            spark.catalog.createTable(f"{database}.{name}", source="parquet", schema=schema)

    def read(self) -> DataFrame:
        return self.spark.table(self.qualified)

    def location(self) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified}").where(
            F.col("col_name") == "Location"
        ).collect()
        return rows[0]["data_type"] if rows else ""

    def replace(self, content: DataFrame, version: str | None = None) -> str:
        """Write `content` to a new folder, then point the table at it."""
        folder = f"{self.root}/{version or uuid.uuid4().hex}"
        # A fresh folder per version: nothing written earlier is ever overwritten.
        content.select(*[f.name for f in self.schema.fields]).write.parquet(folder)
        self.spark.sql(f"ALTER TABLE {self.qualified} SET LOCATION '{folder}'")
        self.spark.catalog.refreshTable(self.qualified.replace("`", ""))
        return folder


# Latest attributes per listener ------------------------------------------------

USER_STATE = schemas.struct(
    "user_id INT, first_name STRING, last_name STRING, gender STRING, level STRING, "
    "updated_ts BIGINT, _session INT, _item INT"
)


def upsert_latest_users(table: VersionedTable, batch_events: DataFrame) -> None:
    """Merge a batch of staged log records into the one-row-per-listener table:
    a row is replaced only by a later record, unseen listeners are inserted."""
    current = table.read()
    merged = listeners.merge_latest_users(current, batch_events)
    table.replace(merged)


def monthly_batches(records: DataFrame) -> list[str]:
    """Months of the delivery files (YYYY/MM under log_data/): a handful of
    values per year, collected to drive batch-by-batch merges."""
    months = records.select(
        F.regexp_extract("source_file", r"(\d{4}/\d{2})/", 1).alias("m")
    ).distinct()
    return sorted(r["m"] for r in months.collect())


# Song catalog merge ------------------------------------------------------------

SONG_STATE = schemas.struct(
    "song_id STRING, title STRING, artist_id STRING, artist_name STRING, duration DOUBLE, "
    "year BIGINT, source_file STRING"
)


def merge_songs(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert song records into a one-row-per-song table.

    When a song id has several records, the row with the greatest
    (source_file, title, artist_id, artist_name, duration, year) wins, so the
    result is the same whatever the batches and their order, and re-merging a
    batch changes nothing.
    """
    columns = [f.name for f in SONG_STATE.fields]
    candidates = batch.select(*columns)
    if current is not None:
        candidates = current.select(*columns).unionByName(candidates)
    rank = F.struct("source_file", "title", "artist_id", "artist_name", "duration", "year")
    winner = F.max_by(F.struct(*[c for c in columns if c != "song_id"]), rank)
    return candidates.groupBy("song_id").agg(winner.alias("r")).select("song_id", "r.*")


# Restartable load ----------------------------------------------------------------

LoadStep = tuple[str, Callable[[Warehouse], DataFrame]]


def load_steps(event_records: DataFrame, song_records: DataFrame) -> list[LoadStep]:
    """The seven writes of one clean load, each a pure function of its inputs
    and of the staging tables written before it."""
    return [
        ("staging_events", lambda w: stage_events(event_records)),
        ("staging_songs", lambda w: stage_songs(song_records)),
        ("fct_songplays", lambda w: star.build_songplays(w.table("staging_events"), w.table("staging_songs"))),
        ("dim_users", lambda w: star.build_users(w.table("staging_events"))),
        ("dim_songs", lambda w: star.build_songs(w.table("staging_songs"))),
        ("dim_artists", lambda w: star.build_artists(w.table("staging_songs"))),
        ("dim_time", lambda w: star.build_time(w.table("staging_events"))),
    ]


class RestartableLoad:
    """A load that can be stopped at any point and started again.

    Each table is written whole into a new folder named after the load and
    the attempt, then swapped in. A table already pointing at a folder of this
    load is complete and is skipped on restart; any other step is redone from
    scratch into a new folder, so nothing is doubled or left half-written, and
    a folder left by a stopped attempt is never read.
    """

    def __init__(self, warehouse: Warehouse, load_id: str, root: str):
        self.warehouse = warehouse
        self.load_id = load_id
        self.root = root.rstrip("/")

    def _table(self, name: str) -> VersionedTable:
        return VersionedTable(
            self.warehouse.spark,
            self.warehouse.database,
            name,
            self.warehouse.tables[name],
            f"{self.root}/{name}",
        )

    def completed(self) -> list[str]:
        """Tables already holding this load's content."""
        marker = f"/{self.load_id}-"
        return [n for n in self.warehouse.tables if marker in self._table(n).location()]

    def run(self, steps: Sequence[LoadStep], stop_after: int | None = None) -> None:
        """Run the missing steps; `stop_after` stops after that many writes
        (to exercise a restart)."""
        done = set(self.completed())
        written = 0
        for name, build in steps:
            if name in done:
                continue
            if stop_after is not None and written >= stop_after:
                raise InterruptedError(f"load {self.load_id} stopped before {name}")
            attempt = f"{self.load_id}-{uuid.uuid4().hex[:12]}"
            self._table(name).replace(build(self.warehouse), version=attempt)
            written += 1


# Incremental loads by delivery file --------------------------------------------------

LOADED_FILES = schemas.struct(
    "source_file STRING, staged_rows BIGINT, plays BIGINT, fact_rows BIGINT"
)


def store_by_delivery(warehouse: Warehouse) -> None:
    """Let the next reset create staging_events and the fact with a partition for each delivery file."""
    for name in ("staging_events", "fct_songplays"):
        warehouse.store_in_partitions(name, "source_file", "string", "source_file")


def load_new_files(warehouse: Warehouse, records: DataFrame) -> None:
    """Stage and fact-load the records of delivery files not loaded before.

    Files listed in `loaded_files` are skipped whole. The others' partitions are
    written, first in staging, then in the fact, and the files are listed last. A
    load that was stopped at any point is simply run again: what it has written of
    an unlisted file is replaced. Plays are looked up in the stored song table.
    """
    warehouse.add_side_table("loaded_files", LOADED_FILES)
    done = warehouse.table("loaded_files").select("source_file")
    fresh = records.join(done, "source_file", "left_anti")
    warehouse.replace_partitions(stage_events(fresh, keep=("source_file",)), "staging_events")
    files = fresh.select("source_file").distinct()
    staged = warehouse.table("staging_events").join(files, "source_file", "left_semi")
    fact = star.build_songplays(staged, warehouse.table("staging_songs"), extra=("source_file",))
    warehouse.replace_partitions(fact, "fct_songplays")
    per_file = staged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.count_if(F.col("page") == star.PLAY_PAGE).alias("plays"),
    )
    loaded = warehouse.table("fct_songplays").join(files, "source_file", "left_semi")
    fact_rows = loaded.groupBy("source_file").agg(F.count(F.lit(1)).alias("fact_rows"))
    summary = per_file.join(fact_rows, "source_file", "left").withColumn("fact_rows", F.coalesce("fact_rows", F.lit(0)))
    warehouse.append(summary, "loaded_files")


# Tables in groups of listeners ------------------------------------------------------

LISTENER_GROUPS = 64
LISTENER_COLUMNS = {"staging_events": "userId", "fct_songplays": "user_id", "dim_users": "user_id"}


def store_by_listener(warehouse: Warehouse, groups: int = LISTENER_GROUPS) -> None:
    """Let the next reset create the tables with listeners' rows in partitions by listener, each
    holding an equal share of them."""
    for name, column in LISTENER_COLUMNS.items():
        warehouse.store_in_partitions(name, "listener_group", "int", f"pmod(xxhash64(`{column}`), {groups})")


def erase_listeners(warehouse: Warehouse, listeners_to_erase: DataFrame) -> DataFrame:
    """Erase every row of the given listeners (`user_id`) from the stored tables.

    Returns one row per warehouse table: `source`, `rows_before` and `rows_erased`.
    Only partitions that hold one of the listeners are written anew
    (`store_by_listener`), and Spark removes their earlier files, so no erased row
    stays in a stored file. The listeners are noted first, in `erased_listeners`: an
    erasure that was stopped is completed by the next one.
    """
    warehouse.add_side_table("erased_listeners", schemas.struct("user_id INT"))
    noted = warehouse.table("erased_listeners")
    new = listeners_to_erase.select("user_id").where("user_id is not null").distinct()
    warehouse.append(new.join(noted, "user_id", "left_anti"), "erased_listeners")
    noted = warehouse.table("erased_listeners").withColumnRenamed("user_id", "erased_id")
    before = {row["source"]: row["count"] for row in reports.record_counts(warehouse.stored()).collect()}
    erased = dict.fromkeys(before, 0)
    for name, column in LISTENER_COLUMNS.items():
        stored = warehouse.table(name)
        groups = (
            stored.join(noted, stored[column] == noted["erased_id"], "left")
            .groupBy("listener_group")
            .agg(F.count(F.lit(1)).alias("rows"), F.count("erased_id").alias("erased"))
            .where("erased > 0")
            .collect()
        )
        erased[name] = sum(group["erased"] for group in groups)
        kept = [group["listener_group"] for group in groups if group["rows"] > group["erased"]]
        if kept:
            left = stored.where(F.col("listener_group").isin(kept)).join(
                noted, stored[column] == noted["erased_id"], "left_anti"
            )
            warehouse.replace_partitions(left, name)
        for group in groups:
            if group["rows"] == group["erased"]:
                warehouse.drop_partition(name, group["listener_group"])
    counts = [(name, before[name], erased[name]) for name in before]
    return warehouse.spark.createDataFrame(counts, "source STRING, rows_before BIGINT, rows_erased BIGINT")


# Level history ------------------------------------------------------------------------

LEVEL_HISTORY = schemas.struct(
    "user_id INT, level STRING, valid_from_ts BIGINT, valid_to_ts BIGINT, is_current BOOLEAN"
)


def merge_level_history(warehouse: Warehouse, batch: DataFrame) -> None:
    """Merge a batch of staged log records into `user_level_history`.

    The batch must be in staging_events already. From a listener's first record in
    the batch on, its intervals are cut anew from the stored log, so a late record
    splits the interval that it falls into; the interval before is closed or goes
    on. Other listeners' rows stay. Merging a batch again changes nothing.
    """
    rule = warehouse.partitions["staging_events"][2].replace("`userId`", "`user_id`")
    warehouse.store_in_partitions("user_level_history", "listener_group", "int", rule)
    warehouse.add_side_table("user_level_history", LEVEL_HISTORY)
    group = warehouse.partitions["staging_events"][2]
    since = listeners.known_listeners(batch).groupBy("userId").agg(F.min("ts").alias("since_ts"))
    since = since.withColumn("since_group", F.expr(group).cast("int")).checkpoint()
    touched = [row[0] for row in since.select("since_group").distinct().collect()]
    log = warehouse.table("staging_events").where(F.col("listener_group").isin(touched))
    again = log.join(since.select("userId", "since_ts"), "userId").where("ts >= since_ts")
    stored = warehouse.table("user_level_history").where(F.col("listener_group").isin(touched))
    earlier = stored.join(since, stored["user_id"] == since["userId"], "left").where(
        "since_ts is null or valid_from_ts < since_ts"
    )
    columns = ["user_id", "level", "valid_from_ts"]
    merged = listeners.join_intervals(
        earlier.select(*columns).unionByName(listeners.level_history(again).select(*columns))
    )
    warehouse.replace_partitions(merged, "user_level_history")


# Single-day rebuild of a date-partitioned fact -------------------------------------

FACT_BY_DAY = schemas.struct(
    "songplay_id STRING, start_time TIMESTAMP_NTZ, user_id INT, level STRING, song_id STRING, "
    "artist_id STRING, session_id INT, location STRING, user_agent STRING, play_date DATE"
)


def create_fact_by_day(spark: SparkSession, database: str) -> str:
    """Create the fact table partitioned by play date (the date of start_time)."""
    name = f"`{database}`.`fct_songplays_by_day`"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in FACT_BY_DAY.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet PARTITIONED BY (play_date)")
    return name


def with_play_date(fact: DataFrame) -> DataFrame:
    return fact.withColumn("play_date", F.to_date("start_time"))


def load_fact_by_day(spark: SparkSession, table: str, fact: DataFrame) -> None:
    """Append fact rows to the table that `create_fact_by_day` made.

    Rows are dealt out by date first. So a task sorts a bounded part of them by date,
    however large the files are that they come from, and each date gets few files.
    """
    columns = [f.name for f in FACT_BY_DAY.fields]
    with_play_date(fact).select(*columns).hint("rebalance", "play_date").write.insertInto(table)


def replace_fact_day(spark: SparkSession, table: str, fact: DataFrame, day: str) -> None:
    """Recompute one play date's fact rows and overwrite exactly that partition."""
    rows = with_play_date(fact).where(F.col("play_date") == F.lit(day).cast("date"))
    view = f"fact_day_{uuid.uuid4().hex}"
    rows.drop("play_date").createOrReplaceTempView(view)
    try:
        columns = ", ".join(f"`{f.name}`" for f in FACT_BY_DAY.fields if f.name != "play_date")
        spark.sql(
            f"INSERT OVERWRITE TABLE {table} PARTITION (play_date = DATE'{day}') "
            f"SELECT {columns} FROM {view}"
        )
    finally:
        spark.catalog.dropTempView(view)
