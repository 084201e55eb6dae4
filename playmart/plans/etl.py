"""The warehouse's entry points: reset, stage, build the star, report.

Staging is written first and the star is built from the stored staging tables,
so the JSON (or any other source) is parsed once and each staging table feeds
several builders from columnar Parquet.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart import schemas
from playmart.operators import reports, star
from playmart.plans.warehouse import Warehouse
from playmart.sources import json_files, raw_json
from playmart.sources.staging import stage_events, stage_songs

STAR_TABLES = ("fct_songplays", "dim_users", "dim_songs", "dim_artists", "dim_time")


def reset(warehouse: Warehouse) -> None:
    """Drop the seven tables if present and create them empty."""
    warehouse.reset()


def load_staging(warehouse: Warehouse, event_records: DataFrame, song_records: DataFrame) -> None:
    """Append parsed log records, then parsed song records, to the staging tables."""
    warehouse.append(stage_events(event_records), "staging_events")
    warehouse.append(stage_songs(song_records), "staging_songs")


def append_staged(warehouse: Warehouse, staged_events: DataFrame, staged_songs: DataFrame) -> None:
    """Append rows that already have the staging schema."""
    warehouse.append(staged_events, "staging_events")
    warehouse.append(staged_songs, "staging_songs")


def build_star(warehouse: Warehouse) -> None:
    """Build the fact and the four dimensions from the stored staging tables and
    append them. The builders read only staging tables, so order is free."""
    built = star.build_star(warehouse.table("staging_events"), warehouse.table("staging_songs"))
    for name in STAR_TABLES:
        warehouse.append(built[name], name)


def load_and_transform(
    warehouse: Warehouse, event_records: DataFrame, song_records: DataFrame
) -> DataFrame:
    """Stage both inputs, build the star, and return the row-count audit."""
    load_staging(warehouse, event_records, song_records)
    build_star(warehouse)
    return reports.record_counts(warehouse.stored())


def run_reports(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Row-count audit, weekly engagement and top artists over the stored tables."""
    return {
        "record_counts": reports.record_counts(warehouse.stored()),
        "weekly_plays_by_level": reports.weekly_plays(
            warehouse.table("fct_songplays"), warehouse.table("dim_time")
        ),
        "top_artists_by_level": reports.top_artists(
            warehouse.table("fct_songplays"), warehouse.table("dim_artists")
        ),
    }


class LoadRejected(RuntimeError):
    """A strict load met input it cannot stage; the target table is unchanged."""


def _strict_append(warehouse: Warehouse, rows: DataFrame, name: str) -> None:
    try:
        warehouse.append(rows, name)
    except Exception as err:  # Spark wraps the raised error in its own exception types
        if "USER_RAISED_EXCEPTION" in str(err) or "abandoned" in str(err):
            raise LoadRejected(f"{name}: load abandoned, table unchanged") from err
        raise


def load_log_lines_strict(warehouse: Warehouse, lines: DataFrame, mapping: DataFrame) -> None:
    """Stage every record of the raw log lines through the path mapping, or
    nothing: any line that is not JSON objects or holds a value that cannot be
    staged abandons the load (`LoadRejected`) and staging_events is unchanged.
    The mapping is validated before any line is read."""
    columns = raw_json.path_mapping(mapping, schemas.STAGING_EVENTS)
    _strict_append(warehouse, raw_json.strict_log_records(lines, columns), "staging_events")


def load_song_docs_strict(warehouse: Warehouse, docs: DataFrame) -> None:
    """Stage every song file by key name, or nothing (`LoadRejected`)."""
    _strict_append(warehouse, raw_json.strict_song_rows(docs), "staging_songs")


def load_log_folder(warehouse: Warehouse, logs: str, mapping_file: str) -> None:
    """Stage the JSON lines of all files of a folder, at any depth, through the mapping
    file's paths. A bad line leaves staging_events unchanged (`LoadRejected`)."""
    spark = warehouse.spark
    load_log_lines_strict(warehouse, json_files.log_lines(spark, logs), json_files.path_mapping_file(spark, mapping_file))


def load_json_files(warehouse: Warehouse, logs: str, mapping_file: str, songs: str) -> None:
    """Stage the JSON files of two folders, at any depth: log lines through the
    mapping file's paths, song files by key name. A bad file leaves its table
    unchanged (`LoadRejected`)."""
    load_log_folder(warehouse, logs, mapping_file)
    load_song_docs_strict(warehouse, json_files.song_docs(warehouse.spark, songs))


def run_from_folders(warehouse: Warehouse, logs: str, mapping_file: str, songs: str) -> dict[str, DataFrame]:
    """The full run from JSON files: reset, stage both folders, build the star, and
    return the reports over the stored tables."""
    reset(warehouse)
    load_json_files(warehouse, logs, mapping_file, songs)
    build_star(warehouse)
    return run_reports(warehouse)


def stage_log_lines(
    warehouse: Warehouse, lines: DataFrame, mapping: DataFrame, quarantine: str
) -> None:
    """Stage the records of valid log lines and write the other lines, with
    their reason, to the `quarantine` table. Lines are parsed once: the parsed
    result is persisted (recomputed from its source if an executor is lost)
    and both writes read it."""
    columns = raw_json.path_mapping(mapping, schemas.STAGING_EVENTS)
    parsed = raw_json.parse_text(lines, "line", columns).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid = raw_json.explode_valid(parsed, ["file_path", "line_no"], columns)
        warehouse.append(valid, "staging_events")
        rejected = parsed.where(F.col("_reason").isNotNull()).select(
            "file_path", "line_no", F.col("_reason").alias("reason"), "line"
        )
        warehouse.append(rejected, quarantine)
    finally:
        parsed.unpersist()


def stage_song_docs(warehouse: Warehouse, docs: DataFrame, quarantine: str) -> None:
    """Stage the rows of valid song files; write rejected files to `quarantine`."""
    parsed = raw_json.parse_text(docs, "body", raw_json.SONG_COLUMNS).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        valid = raw_json.explode_valid(parsed, ["file_path"], raw_json.SONG_COLUMNS)
        warehouse.append(valid, "staging_songs")
        rejected = parsed.where(F.col("_reason").isNotNull()).select(
            "file_path", F.col("_reason").alias("reason"), "body"
        )
        warehouse.append(rejected, quarantine)
    finally:
        parsed.unpersist()
