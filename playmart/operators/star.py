"""Builders of the star schema from the staging tables.

Each builder is a pure DataFrame -> DataFrame function that triggers no Spark
action. Their rows follow the warehouse's definitions exactly:

* the fact keeps one row per play and matching song record (a duplicated song
  record duplicates the play) and one row with NULL song and artist ids for a
  play with no match; nothing is deduplicated;
* the dimensions are DISTINCT over whole attribute tuples, so a declared key
  such as user_id can repeat (a listener seen at two levels has two rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.keys import songplay_key
from playmart.functions.time import calendar_parts, epoch_ms_to_start_time

PLAY_PAGE = "NextSong"


def build_songplays(
    events: DataFrame, songs: DataFrame, extra: Sequence[str] = (), parts: int = 1
) -> DataFrame:
    """Song-play fact from staged log records and staged songs.

    The song lookup is an exact left equi-join on (artist name, title): case,
    blanks and accent forms matter and a NULL side never matches. A popular
    song is a hot join key; the join is a plain equi-join so that adaptive
    execution can split skewed partitions or broadcast the catalog when its
    measured size is small. `extra` carries more record columns (such as the
    raw ts or the delivery file) through for audits and per-file counts.
    With more than one of `parts`, a song's plays are dealt over so many tasks,
    and its records go to each of them.
    """
    wanted = ["artist", "song", "userId", "sessionId", "ts", "level", "location", "userAgent"]
    plays = events.where(F.col("page") == F.lit(PLAY_PAGE)).select(
        *wanted, *[c for c in extra if c not in wanted]
    )
    catalog = songs.select("artist_name", "title", "song_id", "artist_id")
    if parts > 1:
        plays = plays.withColumn("_part", F.pmod(F.xxhash64("userId", "sessionId", "ts"), F.lit(parts)).cast("int"))
        catalog = catalog.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    match = (plays["artist"] == catalog["artist_name"]) & (plays["song"] == catalog["title"])
    if parts > 1:
        match &= plays["_part"] == catalog["_copy"]
    joined = plays.join(catalog, match, "left")
    return joined.select(
        songplay_key("userId", "sessionId", "ts").alias("songplay_id"),
        epoch_ms_to_start_time("ts").alias("start_time"),
        F.col("userId").alias("user_id"),
        F.col("level"),
        F.col("song_id"),
        F.col("artist_id"),
        F.col("sessionId").alias("session_id"),
        F.col("location"),
        F.col("userAgent").alias("user_agent"),
        *[F.col(c) for c in extra],
    )


def build_users(events: DataFrame) -> DataFrame:
    """Distinct (user, first name, last name, gender, level) over records of every
    page that carry a user id. NULLs compare equal inside DISTINCT."""
    return (
        events.where(F.col("userId").isNotNull())
        .select(
            F.col("userId").alias("user_id"),
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
            F.col("gender"),
            F.col("level"),
        )
        .distinct()
    )


def build_songs(songs: DataFrame) -> DataFrame:
    """Distinct (song_id, title, artist_id, year, duration) over all staged songs."""
    return songs.select(
        "song_id",
        "title",
        "artist_id",
        F.col("year").cast("int").alias("year"),
        "duration",
    ).distinct()


def build_artists(songs: DataFrame) -> DataFrame:
    """Distinct artist attribute tuples; an id with two locations keeps two rows."""
    return songs.select(
        "artist_id", "artist_name", "artist_location", "artist_latitude", "artist_longitude"
    ).distinct()


def build_time(events: DataFrame) -> DataFrame:
    """One row per distinct second with any logged event, with its calendar parts.

    Seconds are deduplicated before the parts are derived, so the shuffle
    carries one timestamp column. A NULL ts gives one all-NULL row.
    """
    seconds = events.select(epoch_ms_to_start_time("ts").alias("start_time")).distinct()
    return seconds.select("start_time", *calendar_parts("start_time"))


def build_star(events: DataFrame, songs: DataFrame) -> dict[str, DataFrame]:
    """All five star tables, keyed by table name."""
    return {
        "fct_songplays": build_songplays(events, songs),
        "dim_users": build_users(events),
        "dim_songs": build_songs(songs),
        "dim_artists": build_artists(songs),
        "dim_time": build_time(events),
    }
