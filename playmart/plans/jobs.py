"""Runnable jobs over a folder of source tables.

Each job takes a SparkSession and the folder holding the source tables
(`listen_events`, `song_catalog`, `log_lines`, `song_docs`, `event_paths`, as
`<name>.parquet`) and returns a lazy DataFrame with the job's result. Jobs that
maintain tables write them into a fresh warehouse database under the session's
work root and return a DataFrame over what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import schemas
from playmart.operators import (
    activity,
    approx,
    artist_profiles,
    clusters,
    drifted,
    listeners,
    propensity,
    quality,
    recommendations,
    related,
    reports,
    retention,
    star,
    unique_star,
    upgrades,
)
from playmart.plans import etl, maintenance
from playmart.plans.warehouse import Warehouse
from playmart.session import new_work_dir
from playmart.sources import raw_json
from playmart.sources.staging import stage_events, stage_songs
from playmart.sources.tables import read_table


def staged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_events(read_table(spark, data_dir, "listen_events"))


def staged_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_songs(read_table(spark, data_dir, "song_catalog"))


def _sources(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "listen_events"), read_table(spark, data_dir, "song_catalog")


def _loaded_warehouse(spark: SparkSession, data_dir: str, label: str) -> Warehouse:
    """A fresh warehouse after one clean load of the source tables."""
    warehouse = Warehouse.fresh(spark, label)
    etl.reset(warehouse)
    events, songs = _sources(spark, data_dir)
    etl.load_staging(warehouse, events, songs)
    etl.build_star(warehouse)
    return warehouse


# Staging ------------------------------------------------------------------


def stage_listen_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed staging rows of the parsed log records (appended to staging_events)."""
    warehouse = Warehouse.fresh(spark, "stage_events")
    warehouse.reset()
    warehouse.append(staged_events(spark, data_dir), "staging_events")
    return warehouse.table("staging_events")


def stage_song_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed staging rows of the parsed song records (appended to staging_songs)."""
    warehouse = Warehouse.fresh(spark, "stage_songs")
    warehouse.reset()
    warehouse.append(staged_songs(spark, data_dir), "staging_songs")
    return warehouse.table("staging_songs")


# Star tables ----------------------------------------------------------------


def _stored(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    """Append rows to an empty warehouse's table and return what it then holds."""
    warehouse = Warehouse.fresh(spark, table)
    warehouse.reset()
    warehouse.append(rows, table)
    return warehouse.table(table)


def fct_songplays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, "fct_songplays", star.build_songplays(staged_events(spark, data_dir), staged_songs(spark, data_dir)))


def dim_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, "dim_users", star.build_users(staged_events(spark, data_dir)))


def dim_songs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, "dim_songs", star.build_songs(staged_songs(spark, data_dir)))


def dim_artists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, "dim_artists", star.build_artists(staged_songs(spark, data_dir)))


def dim_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, "dim_time", star.build_time(staged_events(spark, data_dir)))


# Reports --------------------------------------------------------------------


def record_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the seven tables after one clean load."""
    return reports.record_counts(_loaded_warehouse(spark, data_dir, "record_counts").stored())


def weekly_plays_by_level_job(spark: SparkSession, data_dir: str) -> DataFrame:
    events, songs = staged_events(spark, data_dir), staged_songs(spark, data_dir)
    return reports.weekly_plays(star.build_songplays(events, songs), star.build_time(events))


def top_artists_by_level_job(spark: SparkSession, data_dir: str) -> DataFrame:
    events, songs = staged_events(spark, data_dir), staged_songs(spark, data_dir)
    return reports.top_artists(star.build_songplays(events, songs), star.build_artists(songs))


# Warehouse entry points -----------------------------------------------------


def reset_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop and recreate the seven tables (twice, to show a reset is repeatable)
    and describe the result."""
    warehouse = Warehouse.fresh(spark, "reset")
    etl.reset(warehouse)
    etl.reset(warehouse)
    return warehouse.describe()


def etl_load_and_transform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = Warehouse.fresh(spark, "etl")
    etl.reset(warehouse)
    events, songs = _sources(spark, data_dir)
    return etl.load_and_transform(warehouse, events, songs)


def run_analysis_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three standing reports over a freshly loaded warehouse, as one table
    of (report, rank, row) with each report row rendered as JSON text."""
    warehouse = _loaded_warehouse(spark, data_dir, "analysis")
    return reports.combine_reports(etl.run_reports(warehouse))


def etl_end_to_end_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset, stage, build into stored tables, then weekly engagement from them."""
    warehouse = _loaded_warehouse(spark, data_dir, "end_to_end")
    return etl.run_reports(warehouse)["weekly_plays_by_level"]


def etl_unique_star_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the star with unique ids and returns its fact table."""
    warehouse = Warehouse.fresh(spark, "unique_star")
    warehouse.reset()
    for name, rows in unique_star.build_unique_star(
        read_table(spark, data_dir, "listen_events"), staged_songs(spark, data_dir)
    ).items():
        warehouse.append(rows, name)
    return warehouse.table("fct_songplays")


def load_twice_without_reset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = Warehouse.fresh(spark, "twice")
    etl.reset(warehouse)
    events, songs = _sources(spark, data_dir)
    etl.load_and_transform(warehouse, events, songs)
    return etl.load_and_transform(warehouse, events, songs)


def reset_and_reload_job(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = Warehouse.fresh(spark, "reload")
    etl.reset(warehouse)
    events, songs = _sources(spark, data_dir)
    etl.load_and_transform(warehouse, events, songs)
    etl.reset(warehouse)
    return etl.load_and_transform(warehouse, events, songs)


# Raw JSON loads ---------------------------------------------------------------


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")


def _mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_paths")


def _log_columns(spark: SparkSession, data_dir: str):
    return raw_json.path_mapping(_mapping(spark, data_dir), schemas.STAGING_EVENTS)


def event_path_mapping_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_json.check_path_count(_mapping(spark, data_dir), schemas.STAGING_EVENTS)
    return raw_json.mapping_report(_mapping(spark, data_dir), schemas.STAGING_EVENTS)


def load_events_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict load of the raw log lines; returns staging_events afterwards.

    Any bad line abandons the whole load with LoadRejected and leaves the table
    as it was."""
    warehouse = Warehouse.fresh(spark, "load_events")
    warehouse.reset()
    etl.load_log_lines_strict(warehouse, _lines(spark, data_dir), _mapping(spark, data_dir))
    return warehouse.table("staging_events")


def load_songs_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict load of the raw song files; returns staging_songs afterwards.

    Any bad file abandons the whole load with LoadRejected."""
    warehouse = Warehouse.fresh(spark, "load_songs")
    warehouse.reset()
    etl.load_song_docs_strict(warehouse, read_table(spark, data_dir, "song_docs"))
    return warehouse.table("staging_songs")


def _quarantined_warehouse(spark: SparkSession, data_dir: str, label: str) -> Warehouse:
    warehouse = Warehouse.fresh(spark, label)
    warehouse.reset()
    warehouse.add_side_table("quarantine_log_lines", schemas.QUARANTINE_LOG_LINES)
    warehouse.add_side_table("quarantine_song_docs", schemas.QUARANTINE_SONG_DOCS)
    return warehouse


def stage_valid_log_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stages valid lines and quarantines the rest; returns the staged records
    with the file, line and position they came from."""
    warehouse = _quarantined_warehouse(spark, data_dir, "valid_lines")
    lines, mapping = _lines(spark, data_dir), _mapping(spark, data_dir)
    etl.stage_log_lines(warehouse, lines, mapping, "quarantine_log_lines")
    return raw_json.valid_log_records(lines, _log_columns(spark, data_dir))


def quarantine_bad_log_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = _quarantined_warehouse(spark, data_dir, "bad_lines")
    etl.stage_log_lines(
        warehouse, _lines(spark, data_dir), _mapping(spark, data_dir), "quarantine_log_lines"
    )
    return warehouse.table("quarantine_log_lines")


def quarantine_bad_song_docs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = _quarantined_warehouse(spark, data_dir, "bad_docs")
    etl.stage_song_docs(warehouse, read_table(spark, data_dir, "song_docs"), "quarantine_song_docs")
    return warehouse.table("quarantine_song_docs")


def quarantine_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines and files per delivery day and reason."""
    return quality.quarantine_summary(
        quarantine_bad_log_lines_job(spark, data_dir),
        quarantine_bad_song_docs_job(spark, data_dir),
        read_table(spark, data_dir, "raw_deliveries"),
    )


LOG_PREFIX = "log_data/"


def load_nested_prefix_job(spark: SparkSession, data_dir: str, prefix: str = LOG_PREFIX) -> DataFrame:
    """Per file under `prefix` (any depth): lines, staged records, rejected lines."""
    lines = _lines(spark, data_dir).where(F.col("file_path").startswith(prefix))
    return raw_json.lines_by_file(lines, _log_columns(spark, data_dir))


def load_type_coercion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_json.coercion_profile(_lines(spark, data_dir), _log_columns(spark, data_dir))


def etl_from_raw_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full load from raw text: check the mapping, stage valid lines and song
    files, quarantine the rest, build the star; audit all nine tables."""
    warehouse = _quarantined_warehouse(spark, data_dir, "raw_etl")
    lines, mapping = _lines(spark, data_dir), _mapping(spark, data_dir)
    etl.stage_log_lines(warehouse, lines, mapping, "quarantine_log_lines")
    etl.stage_song_docs(warehouse, read_table(spark, data_dir, "song_docs"), "quarantine_song_docs")
    etl.build_star(warehouse)
    quarantines = [
        warehouse.table(name).agg(F.count(F.lit(1)).alias("count")).select(
            F.lit(name).alias("source"), "count"
        )
        for name in ("quarantine_log_lines", "quarantine_song_docs")
    ]
    audit = reports.record_counts(warehouse.stored())
    return audit.unionByName(quarantines[0]).unionByName(quarantines[1])


# Data quality -------------------------------------------------------------------


def songplay_key_collisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.songplay_key_collisions(staged_events(spark, data_dir), staged_songs(spark, data_dir))


def unmatched_plays_by_song_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unmatched_plays_by_song(staged_events(spark, data_dir), staged_songs(spark, data_dir))


def song_match_fanout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.song_match_fanout(staged_events(spark, data_dir), staged_songs(spark, data_dir))


def artist_location_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.artist_location_conflicts(read_table(spark, data_dir, "song_catalog"))


def artist_names_shared_by_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.artist_names_shared_by_ids(read_table(spark, data_dir, "song_catalog"))


def duplicate_log_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_log_records(read_table(spark, data_dir, "listen_events"))


def late_log_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_log_records(read_table(spark, data_dir, "listen_events"))


def catalog_duplicate_songs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.catalog_duplicate_songs(read_table(spark, data_dir, "song_catalog"))


def log_column_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.column_profile(read_table(spark, data_dir, "listen_events"))


def session_continuity_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.session_continuity(read_table(spark, data_dir, "listen_events"))


def _built_star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return star.build_star(staged_events(spark, data_dir), staged_songs(spark, data_dir))


def star_referential_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _loaded_warehouse(spark, data_dir, "referential").stored()
    return quality.star_referential_check(
        t["fct_songplays"], t["dim_users"], t["dim_songs"], t["dim_artists"], t["dim_time"]
    )


def dimension_key_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _built_star(spark, data_dir)
    return quality.dimension_key_duplicates(t["dim_users"], t["dim_songs"], t["dim_artists"])


# Listening activity -----------------------------------------------------------------


def top_artists_per_level_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _built_star(spark, data_dir)
    return activity.top_artists_per_level(t["fct_songplays"], t["dim_artists"])


def top_songs_by_level_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.top_songs_by_level(_built_star(spark, data_dir)["fct_songplays"])


def paid_vs_free_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.paid_vs_free_profiles(staged_events(spark, data_dir))


def daily_active_users_by_level_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.daily_active_users_by_level(staged_events(spark, data_dir))


def hourly_weekday_plays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _built_star(spark, data_dir)
    return activity.hourly_weekday_plays(t["fct_songplays"], t["dim_time"])


def listening_seconds_by_week_level_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.listening_seconds_by_week_level(staged_events(spark, data_dir))


def plays_by_region_and_level_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.plays_by_region_and_level(staged_events(spark, data_dir))


def weekly_new_registrations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.weekly_new_registrations(staged_events(spark, data_dir))


def page_mix_by_level_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.page_mix_by_level(staged_events(spark, data_dir))


def session_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.session_summary(staged_events(spark, data_dir))


def user_listening_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.user_listening_summary(staged_events(spark, data_dir))


def cancelled_listeners_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.cancelled_listeners(staged_events(spark, data_dir))


# Estimates ------------------------------------------------------------------------


def approx_weekly_distinct_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _built_star(spark, data_dir)
    return approx.approx_weekly_distinct_users(t["fct_songplays"], t["dim_time"])


def approx_top_artists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.heavy_artists(staged_events(spark, data_dir))


def approx_session_length_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.session_length_quantiles(staged_events(spark, data_dir))


# Listener sequences -----------------------------------------------------------------


def level_transitions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return listeners.level_transitions(staged_events(spark, data_dir))


def paid_conversions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return listeners.paid_conversions(staged_events(spark, data_dir))


def scd2_user_level_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the log month by month into a stored level history, newest month first, so that
    every later batch is late and splits or closes intervals."""
    warehouse = Warehouse.fresh(spark, "level_history")
    maintenance.store_by_listener(warehouse)
    warehouse.reset()
    records = read_table(spark, data_dir, "listen_events")
    month_of = F.regexp_extract("source_file", r"(\d{4}/\d{2})/", 1)
    for month in reversed(maintenance.monthly_batches(records)):
        batch = stage_events(records.where(month_of == month))
        warehouse.append(batch, "staging_events")
        maintenance.merge_level_history(warehouse, batch)
    return warehouse.table("user_level_history").select(*maintenance.LEVEL_HISTORY.names)


def sessionize_by_inactivity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return listeners.sessionize(staged_events(spark, data_dir))


# Table maintenance ------------------------------------------------------------------


def upsert_dim_users_latest_level_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the log month by month, newest month first (late files arrive
    after newer ones), then re-merges the oldest month: the table keeps each
    listener's latest attributes whatever the order."""
    warehouse = Warehouse.fresh(spark, "latest_users")
    table = maintenance.VersionedTable(
        spark, warehouse.database, "dim_users_latest", maintenance.USER_STATE,
        new_work_dir(spark, "latest_users_versions"),
    )
    records = read_table(spark, data_dir, "listen_events")
    months = maintenance.monthly_batches(records)
    month_of = F.regexp_extract("source_file", r"(\d{4}/\d{2})/", 1)
    for month in list(reversed(months)) + months[:1]:
        maintenance.upsert_latest_users(table, stage_events(records.where(month_of == month)))
    return table.read().select(*listeners.USER_STATE_COLUMNS)


def merge_song_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the song catalog in two batches (by delivery folder), then the
    first batch again; one row per song id."""
    warehouse = Warehouse.fresh(spark, "songs_merge")
    table = maintenance.VersionedTable(
        spark, warehouse.database, "songs", maintenance.SONG_STATE,
        new_work_dir(spark, "songs_versions"),
    )
    catalog = read_table(spark, data_dir, "song_catalog")
    first_half = F.regexp_extract("source_file", r"^song_data/(.)/", 1) < "I"
    for batch in (catalog.where(first_half), catalog.where(~first_half | first_half.isNull()),
                  catalog.where(first_half)):
        table.replace(maintenance.merge_songs(table.read(), batch))
    return table.read()


def restart_after_failed_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A load stopped after three table writes, restarted and stopped again
    inside a write, then restarted to the end; audits the stored tables."""
    warehouse = Warehouse.fresh(spark, "restart")
    warehouse.reset()
    events, songs = _sources(spark, data_dir)
    load = maintenance.RestartableLoad(warehouse, "load1", new_work_dir(spark, "restart_versions"))
    steps = maintenance.load_steps(events, songs)
    try:
        load.run(steps, stop_after=3)
    except InterruptedError:
        pass
    # The next attempt fails while writing its first missing table.
    missing = next(name for name, _ in steps if name not in load.completed())
    stop = F.raise_error(F.lit("stopped during the write"))

    def broken(build):
        def rows(stored):
            built = build(stored)
            first = built.schema[0]
            return built.withColumn(first.name, stop.cast(first.dataType))

        return rows

    try:
        load.run([(name, broken(build) if name == missing else build) for name, build in steps])
    except Exception as err:
        if "stopped during the write" not in str(err):
            raise
    else:
        raise RuntimeError(f"the write of {missing} was meant to fail")
    load.run(steps)
    return reports.record_counts(warehouse.stored())


def incremental_daily_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the log files month by month in reverse order, then reloads the
    first month (skipped); returns the record of loaded files."""
    warehouse = Warehouse.fresh(spark, "incremental")
    maintenance.store_by_delivery(warehouse)
    warehouse.reset()
    warehouse.append(staged_songs(spark, data_dir), "staging_songs")
    records = read_table(spark, data_dir, "listen_events")
    months = maintenance.monthly_batches(records)
    month_of = F.regexp_extract("source_file", r"(\d{4}/\d{2})/", 1)
    for month in list(reversed(months)) + months[-1:]:
        maintenance.load_new_files(warehouse, records.where(month_of == month))
    return warehouse.table("loaded_files")


def erase_cancelled_listeners_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erases all rows of listeners who cancelled from the stored tables of one full load."""
    warehouse = Warehouse.fresh(spark, "erasure")
    maintenance.store_by_listener(warehouse)
    warehouse.reset()
    etl.load_and_transform(warehouse, *_sources(spark, data_dir))
    return maintenance.erase_listeners(warehouse, activity.cancelled_listeners(warehouse.table("staging_events")))


def replace_fact_day_partition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the fact partitioned by play date, then rebuilds the first and
    the last play date in place; returns the whole stored table."""
    warehouse = Warehouse.fresh(spark, "fact_by_day")
    table = maintenance.create_fact_by_day(spark, warehouse.database)
    fact = star.build_songplays(staged_events(spark, data_dir), staged_songs(spark, data_dir))
    maintenance.load_fact_by_day(spark, table, fact)
    bounds = spark.table(table).agg(
        F.min("play_date").alias("first"), F.max("play_date").alias("last")
    ).first()
    for day in (bounds["first"], bounds["last"], bounds["first"]):
        if day is not None:
            maintenance.replace_fact_day(spark, table, fact, day.isoformat())
    return spark.table(table).select(
        "play_date", "songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
        "session_id", "location", "user_agent",
    )


# Artists ----------------------------------------------------------------------------


def related_artists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten artists most closely tied to each artist by shared sessions."""
    return related.related_artists(star.build_songplays(staged_events(spark, data_dir), staged_songs(spark, data_dir)))


def artist_identity_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clusters.artist_identity_clusters(read_table(spark, data_dir, "song_catalog"))


def artist_genre_popularity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalog artist's main genre and how many listeners and plays it has."""
    return artist_profiles.artist_genre_popularity(
        staged_events(spark, data_dir), staged_songs(spark, data_dir), read_table(spark, data_dir, "song_genres")
    )


def paid_artist_breakdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What lies behind each artist's plays by paid listeners."""
    events, songs = staged_events(spark, data_dir), staged_songs(spark, data_dir)
    return artist_profiles.paid_artist_breakdown(
        events, star.build_songplays(events, songs), songs, star.build_artists(songs)
    )


# Listener models ------------------------------------------------------------------------


def paid_conversion_propensity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return propensity.conversion_scores(staged_events(spark, data_dir))


def listener_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return propensity.listener_segments(staged_events(spark, data_dir))


def genre_conversion_drivers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genres that lead free listeners to convert to paid, at equal listening volume."""
    return propensity.genre_conversion_drivers(
        staged_events(spark, data_dir), staged_songs(spark, data_dir), read_table(spark, data_dir, "song_genres")
    )


def weekly_retention_by_signup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.weekly_retention(staged_events(spark, data_dir))


def recommend_songs_job(spark: SparkSession, data_dir: str, before: str = "2026-01-01") -> DataFrame:
    """Ten songs for each listener that it hadn't played before a day; later plays are left out, to judge the result by."""
    plays = star.build_songplays(staged_events(spark, data_dir), staged_songs(spark, data_dir))
    return recommendations.recommend_songs(plays.where(F.col("start_time") < F.lit(before).cast("timestamp_ntz")))


def listening_around_upgrade_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per listener in each week before and after the upgrade to paid."""
    return upgrades.listening_around_upgrade(staged_events(spark, data_dir))


def shared_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners who play music in several sessions at the same time."""
    return upgrades.shared_accounts(staged_events(spark, data_dir))


def recover_drifted_matches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Played songs that miss the catalog only by case, white space or accent form."""
    return drifted.recover_drifted_matches(staged_events(spark, data_dir), staged_songs(spark, data_dir))


# Companion reports ----------------------------------------------------------------------


def weekly_plays_by_level_per_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    events, songs = staged_events(spark, data_dir), staged_songs(spark, data_dir)
    return reports.weekly_plays_per_year(star.build_songplays(events, songs), star.build_time(events))


def hot_join_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.hot_join_keys(staged_events(spark, data_dir), staged_songs(spark, data_dir))
