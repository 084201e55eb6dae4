"""Hand-written rows that separate a correct star schema from plausible wrong ones.

The rows are made up for the test: two songs that are equal only when
durations truncate, an artist id with two locations, two ids sharing a name,
plays whose key text collides, a case-mismatched play, an anonymous play, a
Sunday/Monday week boundary and an ISO week 1 in December.
"""

import datetime

import pytest
from pyspark.sql import functions as F

from playmart.operators import reports, star
from playmart.sources.staging import stage_events, stage_songs

from helpers import rows

SONG_SCHEMA = (
    "num_songs BIGINT, artist_id STRING, artist_location STRING, artist_latitude DOUBLE, "
    "artist_longitude DOUBLE, artist_name STRING, song_id STRING, title STRING, duration DOUBLE, "
    "year BIGINT, source_file STRING"
)
SONGS = [
    (1, "AR1", "Oslo", None, None, "Ann", "SO1", "Alpha", 218.93179, 2001, "f1"),
    (1, "AR1", "Bergen", None, None, "Ann", "SO2", "Beta", 100.5, 0, "f2"),
    (1, "AR2", None, None, None, "Bob", "SO3", "Gamma", 59.99999, 1999, "f3"),
    (1, "AR2", None, None, None, "Bob", "SO3", "Gamma", 59.2, 1999, "f4"),
    (1, "AR3", "Rome", None, None, "Bob", "SO4", "Delta", 300.0, 2010, "f5"),
]

EVENT_SCHEMA = (
    "artist STRING, auth STRING, firstName STRING, gender STRING, itemInSession BIGINT, "
    "lastName STRING, length DOUBLE, level STRING, location STRING, method STRING, page STRING, "
    "registration DOUBLE, sessionId BIGINT, song STRING, status BIGINT, ts BIGINT, userAgent STRING, "
    "userId STRING, source_file STRING"
)


def event(user, session, ts, page, level, artist, song):
    return (artist, "Logged In", None, None, 0, None, None, level, None, "PUT", page, None,
            session, song, 200, ts, None, user, "log_data/x.json")


EVENTS = [
    event("1", 23, 1541105830796, "NextSong", "free", "Ann", "Alpha"),
    event("12", 3, 1541105830796, "NextSong", "paid", "Bob", "Gamma"),
    event("1", 24, 1541375999999, "NextSong", "paid", "Bob", "Delta"),
    event("1", 24, 1541376000000, "NextSong", "paid", "ann", "Alpha"),
    event("", 30, 1541376000500, "Home", "free", None, None),
    event("7", 31, 1543622400000, "Home", "free", None, None),
    event("", 32, 1541376001000, "NextSong", "paid", "Bob", "Delta"),
    event("12", 4, 1546214400000, "NextSong", "paid", None, None),
]


@pytest.fixture(scope="module")
def staged(spark):
    events = stage_events(spark.createDataFrame(EVENTS, EVENT_SCHEMA))
    songs = stage_songs(spark.createDataFrame(SONGS, SONG_SCHEMA))
    return events, songs


@pytest.fixture(scope="module")
def built(staged):
    return star.build_star(*staged)


def test_row_counts(staged, built):
    events, songs = staged
    counts = dict(rows(reports.record_counts({"staging_events": events, "staging_songs": songs, **built})))
    assert counts == {
        "staging_events": 8, "staging_songs": 5, "fct_songplays": 7, "dim_users": 4,
        "dim_songs": 4, "dim_artists": 4, "dim_time": 6,
    }


def test_play_keys_collide_and_null(built):
    fact = built["fct_songplays"]
    shared = fact.where(F.col("songplay_id") == "4b47d2472ad6835e6389719ac10f7558").count()
    assert shared == 3
    assert fact.where(F.col("songplay_id").isNull()).count() == 1
    unmatched = fact.where(F.col("song_id").isNull()).select("user_id", "session_id").collect()
    assert sorted((r.user_id, r.session_id) for r in unmatched) == [(1, 24), (12, 4)]


def test_users_keep_both_levels(built):
    got = sorted(rows(built["dim_users"].select("user_id", "level")))
    assert got == [(1, "free"), (1, "paid"), (7, "free"), (12, "paid")]


def test_song_durations_truncate(built):
    got = sorted(rows(built["dim_songs"].select("song_id", "duration")))
    assert got == [("SO1", 218), ("SO2", 100), ("SO3", 59), ("SO4", 300)]


def test_time_parts(built):
    got = sorted(rows(built["dim_time"]))
    assert got == [
        (datetime.datetime(2018, 11, 1, 20, 57, 10), 20, 1, 44, 11, 2018, 4),
        (datetime.datetime(2018, 11, 4, 23, 59, 59), 23, 4, 44, 11, 2018, 0),
        (datetime.datetime(2018, 11, 5, 0, 0, 0), 0, 5, 45, 11, 2018, 1),
        (datetime.datetime(2018, 11, 5, 0, 0, 1), 0, 5, 45, 11, 2018, 1),
        (datetime.datetime(2018, 12, 1, 0, 0, 0), 0, 1, 48, 12, 2018, 6),
        (datetime.datetime(2018, 12, 31, 0, 0, 0), 0, 31, 1, 12, 2018, 1),
    ]


def test_weekly_report_order(built):
    got = rows(reports.weekly_plays(built["fct_songplays"], built["dim_time"]))
    assert got == [(45, "paid", 1, 1, 1), (44, "free", 1, 1, 1), (44, "paid", 3, 2, 1), (1, "paid", 1, 1, 1)]


def test_weekly_report_group_without_listeners(spark):
    changed = [e if e[13] != "Delta" or e[17] != "" else e[:7] + ("free",) + e[8:] for e in EVENTS]
    events = stage_events(spark.createDataFrame(changed, EVENT_SCHEMA))
    songs = stage_songs(spark.createDataFrame(SONGS, SONG_SCHEMA))
    got = rows(reports.weekly_plays(star.build_songplays(events, songs), star.build_time(events)))
    assert (45, "free", 0, 0, None) in got


def test_top_artists_counts_each_dimension_row(built):
    got = rows(reports.top_artists(built["fct_songplays"], built["dim_artists"]))
    assert got == [("Bob", "paid", 3), ("Ann", "free", 2)]


def test_bad_value_stops_the_load(spark):
    bad = [EVENTS[0][:17] + ("abc",) + EVENTS[0][18:]]
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION|cannot take"):
        stage_events(spark.createDataFrame(bad, EVENT_SCHEMA)).collect()


def test_length_and_registration_coercion(spark):
    record = list(EVENTS[0])
    record[6] = 246.308129
    record[11] = 1540919166796.0
    got = stage_events(spark.createDataFrame([tuple(record)], EVENT_SCHEMA)).collect()[0]
    assert str(got.length) == "246.30812"
    assert got.registration == 1540919166796


def test_coordinates_become_plain_text(spark):
    song = list(SONGS[0])
    song[3], song[4] = 35.1497, -12.0
    got = stage_songs(spark.createDataFrame([tuple(song)], SONG_SCHEMA)).collect()[0]
    assert (got.artist_latitude, got.artist_longitude) == ("35.1497", "-12.0")
    song[3] = 0.00012
    got = stage_songs(spark.createDataFrame([tuple(song)], SONG_SCHEMA)).collect()[0]
    assert got.artist_latitude == "0.00012"
