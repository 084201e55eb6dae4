"""The star schema with unique ids: one row per play, listener, song, artist and second.

A log record is identified by its content, all columns but the delivery file, so a
record delivered again is the same record and gets the same 128-bit id on every
run. Each lookup table has one row per key, so joins never multiply plays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart import schemas
from playmart.functions.time import epoch_ms_to_start_time
from playmart.operators import listeners, star
from playmart.sources.staging import stage_events


def distinct_records(records: DataFrame) -> DataFrame:
    """Each different log record once, with `record_id`."""
    content = [name for name in records.columns if name != "source_file"]
    text = F.to_json(F.struct(*content), {"ignoreNullFields": "false"})
    return records.select(*content).distinct().withColumn("record_id", F.md5(text))


def song_lookup(songs: DataFrame) -> DataFrame:
    """One song for each artist name and title: the smallest song id, then the smallest artist id."""
    return (
        songs.where("artist_name is not null and title is not null")
        .groupBy("artist_name", "title")
        .agg(F.min(F.struct("song_id", "artist_id")).alias("found"))
        .select("artist_name", "title", "found.*")
    )


def _one_row(table: DataFrame, key: str, *preferred: Column) -> DataFrame:
    """One row per key: the smallest, by `preferred` and then by all columns."""
    rest = [name for name in table.columns if name != key]
    order = [column.alias(f"_{i}") for i, column in enumerate(preferred)]
    first = F.min(F.struct(*order, *rest)).alias("first")
    found = table.where(F.col(key).isNotNull()).groupBy(key).agg(first)
    return found.select(*(F.col(name) if name == key else F.col(f"first.{name}") for name in table.columns))


def build_unique_star(records: DataFrame, songs: DataFrame) -> dict[str, DataFrame]:
    """The fact and the four dimensions from parsed log records and staged songs, by table name.

    A listener's row is its latest, as in `latest_users`. Of several rows of a song
    or artist one is taken, for artists one with a location if there is any.
    """
    staged = stage_events(distinct_records(records), keep=("record_id",))
    plays = star.build_songplays(staged, song_lookup(songs), extra=("record_id",))
    no_location = F.coalesce(F.trim("artist_location"), F.lit("")) == ""
    return {
        "fct_songplays": plays.withColumn("songplay_id", F.col("record_id")).select(*schemas.FCT_SONGPLAYS.names),
        "dim_users": listeners.latest_users(staged).select(*schemas.DIM_USERS.names),
        "dim_songs": _one_row(star.build_songs(songs), "song_id"),
        "dim_artists": _one_row(star.build_artists(songs), "artist_id", no_location),
        "dim_time": star.build_time(staged.where(epoch_ms_to_start_time("ts").isNotNull())),
    }
