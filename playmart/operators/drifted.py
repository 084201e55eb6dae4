"""Plays that miss the song catalog only by the way their names are written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.text import alike
from playmart.operators.quality import unmatched_plays_by_song


def recover_drifted_matches(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Unmatched (artist, song) pairs that are like a catalog song's artist and title.

    `candidates` counts the catalog songs that are alike, `song_id` is the smallest.
    """
    missed = unmatched_plays_by_song(events, songs).where("artist is not null and song is not null")
    catalog = songs.select("artist_name", "title", "song_id").where("artist_name is not null and title is not null").distinct()
    known = (
        catalog.join(alike(catalog, "artist_name"), "artist_name")
        .join(alike(catalog, "title"), "title")
        .groupBy(F.col("artist_name_key").alias("artist_key"), F.col("title_key").alias("song_key"))
        .agg(F.min("song_id").alias("song_id"), F.count_distinct("song_id").alias("candidates"))
    )
    return (
        missed.join(alike(missed, "artist"), "artist")
        .join(alike(missed, "song"), "song")
        .join(known, ["artist_key", "song_key"])
        .select("artist", "song", "song_id", "candidates", "plays")
    )
