"""Data-quality reports on the raw inputs and on the built star schema.

All are grouped aggregations: Spark combines map-side before the shuffle, so a
hot key (a listener with a large share of the log, a popular song) arrives at
its reducer as a handful of partial rows, not as its raw records.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from playmart.functions.numbers import truncate_decimal
from playmart.functions.time import utc_date_from_ms
from playmart.operators.star import PLAY_PAGE, build_songplays


def songplay_key_collisions(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Play keys produced by two or more distinct (user, session, ts) triples.

    The key concatenates its parts without separators, so user 1 in session 23
    and user 12 in session 3 at one time share a key. fact_rows counts the fact
    rows carrying the key (fan-out included).
    """
    fact = build_songplays(events, songs, extra=("ts",)).where(F.col("songplay_id").isNotNull())
    return (
        fact.groupBy("songplay_id")
        .agg(
            F.count_distinct("user_id", "session_id", "ts").alias("triples"),
            F.count(F.lit(1)).alias("fact_rows"),
        )
        .where(F.col("triples") >= 2)
    )


def unmatched_plays_by_song(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Played (artist, song) pairs with no song record, with plays and listeners.

    A left anti join against the catalog keys: a NULL artist or song never
    matches and forms its own group; case or accent variants stay separate.
    Plays are counted before the join, so a hot song meets the catalog as one row.
    """
    plays = events.where(F.col("page") == PLAY_PAGE).groupBy("artist", "song").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("userId").alias("users")
    )
    keys = songs.select(F.col("artist_name").alias("artist"), F.col("title").alias("song"))
    return plays.join(keys, ["artist", "song"], "left_anti")


def song_match_fanout(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Played (artist name, title) pairs that match two or more song records.

    Both sides are aggregated to one row per pair before they meet, so the
    join sees pair counts rather than plays.
    """
    catalog = (
        songs.where(F.col("artist_name").isNotNull() & F.col("title").isNotNull())
        .groupBy("artist_name", "title")
        .agg(
            F.count(F.lit(1)).alias("catalog_rows"),
            F.count_distinct("song_id").alias("song_ids"),
        )
        .where(F.col("catalog_rows") >= 2)
    )
    plays = (
        events.where(F.col("page") == PLAY_PAGE)
        .groupBy(F.col("artist").alias("artist_name"), F.col("song").alias("title"))
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    return catalog.join(plays, ["artist_name", "title"], "inner").select(
        "artist_name",
        "title",
        "catalog_rows",
        "song_ids",
        "plays",
        (F.col("plays") * F.col("catalog_rows")).alias("fact_rows"),
    )


def artist_location_conflicts(catalog: DataFrame) -> DataFrame:
    """Artist ids whose song records disagree on location or coordinates."""
    return (
        catalog.groupBy("artist_id")
        .agg(
            F.count_distinct(
                F.struct("artist_location", "artist_latitude", "artist_longitude")
            ).alias("variants"),
            F.count_distinct("song_id").alias("songs"),
            F.sort_array(F.collect_set("artist_location")).alias("locations"),
        )
        .where(F.col("variants") >= 2)
    )


def artist_names_shared_by_ids(catalog: DataFrame) -> DataFrame:
    """Artist names carried by two or more artist ids (they merge in name-based reports)."""
    return (
        catalog.groupBy("artist_name")
        .agg(
            F.sort_array(F.collect_set("artist_id")).alias("artist_ids"),
            F.count_distinct("song_id").alias("songs"),
        )
        .where(F.size("artist_ids") >= 2)
    )


def duplicate_log_records(records: DataFrame) -> DataFrame:
    """Log records delivered more than once, within a file or across files.

    Records are equal when every column but source_file is equal (NULLs equal).
    """
    content = [c for c in records.columns if c != "source_file"]
    return (
        records.groupBy(*content)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("source_file").alias("files"),
        )
        .where(F.col("copies") >= 2)
        .select("userId", "sessionId", "itemInSession", "ts", "page", "copies", "files")
    )


FILE_DATE_PATTERN = r"(\d{4}-\d{2}-\d{2})-events\.json$"


def file_date(path_col: str = "source_file"):
    return F.to_date(F.regexp_extract(F.col(path_col), FILE_DATE_PATTERN, 1), "yyyy-MM-dd")


def late_log_records(records: DataFrame) -> DataFrame:
    """Per log file: records, records whose UTC event day is before the file's
    date, and the largest delay in days (0 when none is late)."""
    dated = records.select(
        "source_file",
        file_date().alias("file_date"),
        utc_date_from_ms("ts").alias("event_date"),
    )
    delay = F.datediff("file_date", "event_date")
    late = F.col("file_date") > F.col("event_date")
    return dated.groupBy("source_file", "file_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(late).alias("late_records"),
        F.coalesce(F.max(F.when(late, delay)), F.lit(0)).cast("int").alias("max_days_late"),
    )


def catalog_duplicate_songs(catalog: DataFrame) -> DataFrame:
    """Song ids with two or more records, and whether durations agree in whole seconds."""
    whole = truncate_decimal(F.col("duration").cast("decimal(38,18)"), 0)
    return (
        catalog.groupBy("song_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("source_file").alias("files"),
            F.count_distinct("duration").alias("durations"),
            F.count_distinct(whole).alias("whole_durations"),
        )
        .where(F.col("rows") >= 2)
    )


def column_profile(records: DataFrame) -> DataFrame:
    """Per column: non-NULL, NULL and empty-text values and exact distinct values.

    The table is unpivoted to (column, value) pairs, so a single two-level
    aggregation (per value, then per column) counts distinct values of every
    column at once, combining map-side at both levels.
    """
    fields = records.schema.fields
    text_columns = {f.name for f in fields if isinstance(f.dataType, StringType)}
    pairs = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.col(f.name).cast("string").alias("value"),
                )
                for f in fields
            ]
        )
    )
    long = records.select(pairs.alias("p")).select("p.column_name", "p.value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    per_column = per_value.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).cast("bigint").alias("non_null"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("nulls"),
        F.sum(F.when(F.col("value") == "", F.col("n")).otherwise(0)).cast("bigint").alias("empty_text"),
        F.count("value").alias("distinct_values"),
    )
    empty = F.when(F.col("column_name").isin(*sorted(text_columns)), F.col("empty_text"))
    return per_column.select(
        "column_name", "non_null", "nulls", empty.alias("empty_text"), "distinct_values"
    )


def session_continuity(records: DataFrame) -> DataFrame:
    """Sessions with gaps in item numbering or shared by several listeners."""
    listener = F.when(F.col("userId") != "", F.col("userId"))
    return (
        records.groupBy("sessionId")
        .agg(
            F.count_distinct(listener).alias("users"),
            F.count_distinct("itemInSession").alias("items"),
            F.max("itemInSession").alias("max_item"),
        )
        .withColumn("missing_items", F.col("max_item") + 1 - F.col("items"))
        .where((F.col("users") > 1) | (F.col("missing_items") > 0))
    )


def star_referential_check(
    fact: DataFrame, users: DataFrame, songs: DataFrame, artists: DataFrame, time: DataFrame
) -> DataFrame:
    """Per fact foreign key: non-NULL rows, rows with no dimension row, NULL rows.

    Each check is a left anti join against the dimension's distinct keys, so a
    dimension with repeated keys cannot multiply fact rows.
    """
    checks = [
        ("user_id", users, "user_id"),
        ("song_id", songs, "song_id"),
        ("artist_id", artists, "artist_id"),
        ("start_time", time, "start_time"),
    ]
    parts = []
    for column, dim, key in checks:
        keys = (
            dim.select(F.col(key).alias(column))
            .where(F.col(column).isNotNull())
            .distinct()
            .withColumn("_found", F.lit(True))
        )
        # The dimension keys are distinct, so the left join keeps one row per fact row.
        marked = fact.select(column).join(keys, column, "left")
        parts.append(
            marked.agg(
                F.count(column).alias("fact_rows"),
                F.count_if(F.col(column).isNotNull() & F.col("_found").isNull()).alias("orphan_rows"),
                F.count_if(F.col(column).isNull()).alias("null_rows"),
            ).select(F.lit(column).alias("check"), "fact_rows", "orphan_rows", "null_rows")
        )
    return reduce(DataFrame.unionByName, parts)


def dimension_key_duplicates(users: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Declared dimension keys with two or more rows (NULL keys not reported)."""
    parts = []
    for name, dim, key in (
        ("dim_users", users, "user_id"),
        ("dim_songs", songs, "song_id"),
        ("dim_artists", artists, "artist_id"),
    ):
        parts.append(
            dim.where(F.col(key).isNotNull())
            .groupBy(F.col(key).cast("string").alias("key_value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") >= 2)
            .select(F.lit(name).alias("dimension"), "key_value", "rows")
        )
    return reduce(DataFrame.unionByName, parts)


def hot_join_keys(events: DataFrame, songs: DataFrame, k: int = 50) -> DataFrame:
    """The k most played (artist, song) keys of the song lookup, with their
    share of all plays and the song records each matches: the keys that make
    the fact join skewed and the fan-out they cause.

    Plays are counted per key map-side, so the hottest key costs one partial
    row per task; the total is a scalar subquery.
    """
    plays = events.where(F.col("page") == PLAY_PAGE)
    total = plays.agg(F.count(F.lit(1))).scalar()
    per_key = plays.groupBy("artist", "song").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("userId").alias("users")
    )
    matches = songs.groupBy(F.col("artist_name").alias("artist"), F.col("title").alias("song")).agg(
        F.count(F.lit(1)).alias("catalog_rows")
    )
    return (
        per_key.join(matches, ["artist", "song"], "left")
        .select(
            "artist",
            "song",
            "plays",
            "users",
            (F.col("plays") / F.lit(total)).alias("play_share"),
            F.coalesce("catalog_rows", F.lit(0)).cast("bigint").alias("catalog_rows"),
        )
        .orderBy(
            F.col("plays").desc(),
            F.col("artist").asc_nulls_last(),
            F.col("song").asc_nulls_last(),
        )
        .limit(k)
    )


def quarantine_summary(lines: DataFrame, docs: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Rejected log lines and song files per delivery day (UTC) and reason.

    `lines` and `docs` are the quarantine tables, `deliveries` has a `delivered_ts`
    per `file_path`. Files without one have no day.
    """
    per_file = [
        table.groupBy("file_path", "reason").agg(
            F.sum(F.lit(kind == "lines").cast("int")).alias("rejected_lines"),
            F.sum(F.lit(kind == "docs").cast("int")).alias("rejected_files"),
        )
        for kind, table in (("lines", lines), ("docs", docs))
    ]
    days = deliveries.groupBy("file_path").agg(utc_date_from_ms(F.min("delivered_ts")).alias("delivery_day"))
    return (
        per_file[0].unionByName(per_file[1])
        .join(days, "file_path", "left")
        .groupBy("delivery_day", "reason")
        .agg(F.sum("rejected_lines").alias("rejected_lines"), F.sum("rejected_files").alias("rejected_files"))
    )
