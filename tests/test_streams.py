"""Streams equal their batch reports after late files, a restart and a replayed batch."""

import os

import pytest
from pyspark.sql import functions as F

from playmart.operators import listeners, reports, star
from playmart.sources.staging import stage_events, stage_songs
from playmart.streaming import jobs as streams

from helpers import rows, same_multiset


@pytest.fixture(scope="module")
def records(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/listen_events.parquet")


def per_minute(records):
    plays = stage_events(records).where("page = 'NextSong'")
    minute = F.expr("timestamp_ntz '1970-01-01' + make_interval(0, 0, 0, 0, 0, ts div 60000)")
    return plays.groupBy(minute.alias("window_start"), "level").agg(
        F.count("*").alias("plays"), F.count_distinct("userId").alias("users")
    )


@pytest.fixture
def deliver(tmp_path, records):
    """Deliver a third of the records, spread over the whole time, so that each delivery is late."""
    def write(part):
        rows = records.where(F.pmod(F.xxhash64("ts", "userId"), F.lit(3)) == part)
        rows.repartition(2).write.parquet(f"{tmp_path}/landing/delivery={part}")
        return f"{tmp_path}/landing"

    return write


def test_plays_per_minute(tmp_path, spark, records, deliver):
    for part in (2, 0, 1):
        found = streams.plays_per_minute_stream(spark, deliver(part), f"{tmp_path}/minutes", max_files=1)
    assert same_multiset(rows(found), rows(per_minute(records)))
    # What one batch writes is its own changes, not the whole result.
    sizes = [spark.read.parquet(f"{tmp_path}/minutes/plays/{name}").count() for name in os.listdir(f"{tmp_path}/minutes/plays") if "batch=" in name]
    assert len(sizes) > 5 and max(sizes) < found.count() / 2
    # A batch that was stopped before it was committed runs again and counts once.
    for query in ("plays", "users"):
        commits = f"{tmp_path}/minutes/_checkpoints/{query}/commits"
        last = max((name for name in os.listdir(commits) if name.isdigit()), key=int)
        for name in (last, f".{last}.crc"):
            os.remove(f"{commits}/{name}")
    again = streams.plays_per_minute_stream(spark, f"{tmp_path}/landing", f"{tmp_path}/minutes", max_files=1)
    assert same_multiset(rows(again), rows(per_minute(records)))


def test_weekly_plays(tmp_path, spark, small_dir, records, deliver):
    songs = stage_songs(spark.read.parquet(f"{small_dir}/song_catalog.parquet"))
    for part in (1, 2, 0):
        found = streams.weekly_plays_stream(spark, deliver(part), songs, f"{tmp_path}/weeks")
    staged = stage_events(records)
    assert same_multiset(rows(found), rows(reports.weekly_plays(star.build_songplays(staged, songs), star.build_time(staged))))


def test_weekly_listeners_are_counted_without_looking_songs_up(tmp_path, monkeypatch, spark, small_dir, records):
    # Every record twice, some without a listener, and every song twice.
    odd = records.unionAll(records).withColumn("userId", F.when(F.col("sessionId") % 5 == 0, "").otherwise(F.col("userId")))
    odd.write.parquet(f"{tmp_path}/landing")
    songs = stage_songs(spark.read.parquet(f"{small_dir}/song_catalog.parquet"))
    songs, streamed, count = songs.unionAll(songs), {}, streams._count_stream

    def watched(spark, plays, played_by, *rest):
        streamed.update(plays=plays, played_by=played_by)
        return count(spark, plays, played_by, *rest)

    monkeypatch.setattr(streams, "_count_stream", watched)
    found = streams.weekly_plays_stream(spark, f"{tmp_path}/landing", songs, f"{tmp_path}/weeks")
    staged = stage_events(odd)
    assert same_multiset(rows(found), rows(reports.weekly_plays(star.build_songplays(staged, songs), star.build_time(staged))))
    assert streamed["plays"].columns == ["week", "level", "songplay_id"]
    assert "Join" not in streamed["played_by"]._jdf.queryExecution().analyzed().toString()


def test_latest_users(tmp_path, spark, records, deliver):
    for part in (0, 2, 1):
        found = streams.user_level_upserts_stream(spark, deliver(part), f"{tmp_path}/users", max_files=1)
    assert same_multiset(rows(found), rows(listeners.latest_users(stage_events(records))))
