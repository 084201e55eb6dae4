"""Reports with hand-written or planted results. All records are made up for the tests."""

import datetime
import decimal
import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from playmart import schemas
from playmart.operators import drifted, quality, reports, retention, unique_star, upgrades
from playmart.sources.staging import stage_events, stage_songs

DAY = 86_400_000
EVENTS = {name: None for name in schemas.STAGING_EVENTS.names}


def staged(spark, rows):
    return spark.createDataFrame([EVENTS | row for row in rows], schemas.STAGING_EVENTS)


def catalog(spark, rows):
    columns = "artist_name string, title string, song_id string, artist_id string"
    return spark.createDataFrame(rows, columns)


def ms(*day):
    return int(datetime.datetime(*day, tzinfo=datetime.timezone.utc).timestamp() * 1000)


def test_retention_across_the_year_change(spark):
    signup = ms(2025, 12, 28, 23, 59)  # a Sunday
    play = {"page": "NextSong", "level": "free"}
    events = [
        play | {"userId": 1, "registration": signup, "ts": ms(2025, 12, 28, 23, 59)},
        play | {"userId": 1, "registration": signup + 5 * DAY, "ts": ms(2025, 12, 29)},
        play | {"userId": 1, "ts": ms(2026, 1, 4, 23, 59), "level": "paid"},
        play | {"userId": 2, "registration": signup, "ts": ms(2026, 1, 1)},
        play | {"userId": 2, "registration": signup, "ts": ms(2026, 1, 1)},
        {"userId": 3, "registration": signup, "ts": ms(2026, 1, 1), "page": "Home", "level": "paid"},
        play | {"userId": 4, "ts": ms(2026, 1, 1)},
        play | {"userId": None, "registration": signup, "ts": ms(2026, 1, 1)},
        play | {"userId": 5, "registration": ms(1969, 12, 28), "ts": ms(2027, 6, 1)},  # more than a year later, and before 1970
    ]
    date = datetime.date
    assert sorted(map(tuple, retention.weekly_retention(staged(spark, events)).collect())) == [
        (date(1969, 12, 22), date(2027, 5, 31), 1, 1, 0, 1.0),
        (date(2025, 12, 22), date(2025, 12, 22), 3, 1, 0, 1 / 3),
        (date(2025, 12, 22), date(2025, 12, 29), 3, 2, 1, 2 / 3),
    ]


def test_names_that_differ_in_case_accents_and_blanks_are_recovered(spark):
    songs = catalog(spark, [
        ("Straße", "Café am Meer", "SO2", "A"), ("STRASSE", "CAFÉ AM MEER", "SO1", "B"), ("Exact", "Song", "SO3", "C"),
        ("Exact", "Other", "SO4", "C"), (None, "Song", "SO5", "C"),
    ])
    played = [
        ("strasse", "Café　am  meer "), ("strasse", "Café　am  meer "), ("Exact", "Song"), ("exact", "song"),
        ("Exact", "Unknown"), ("Strase", "Café am Meer"), (None, "Song"), ("Exact", None),
    ]
    events = staged(spark, [{"page": "NextSong", "artist": a, "song": s} for a, s in played])
    assert sorted(map(tuple, drifted.recover_drifted_matches(events, songs).collect())) == [
        ("exact", "song", "SO3", 1, 1), ("strasse", "Café　am  meer ", "SO1", 2, 2),
    ]


@pytest.fixture(scope="module")
def sources(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/listen_events.parquet"), spark.read.parquet(f"{small_dir}/song_catalog.parquet")


def test_star_with_unique_ids(spark, sources):
    records, songs = sources
    built = unique_star.build_unique_star(records, stage_songs(songs))
    content = [name for name in records.columns if name != "source_file"]
    plays = records.where("page = 'NextSong'").select(*content).distinct().count()
    assert plays < records.where("page = 'NextSong'").count()
    fact = built["fct_songplays"]
    assert fact.count() == fact.where("songplay_id is not null").select("songplay_id").distinct().count() == plays
    joined = fact
    for name, key in {"dim_users": "user_id", "dim_songs": "song_id", "dim_artists": "artist_id", "dim_time": "start_time"}.items():
        assert built[name].columns == schemas.WAREHOUSE_TABLES[name].names
        assert built[name].groupBy(key).count().where(f"count > 1 or {key} is null").isEmpty()
        joined = joined.join(built[name].select(key), key, "left")
    assert joined.count() == plays
    # Every file delivered again, under another name and in another order.
    again = records.union(records.withColumn("source_file", F.lit("again")).orderBy(F.desc("ts")))
    twice = unique_star.build_unique_star(again, stage_songs(songs.union(songs)))["fct_songplays"]
    assert Counter(map(tuple, twice.collect())) == Counter(map(tuple, fact.collect()))


def test_songs_with_several_matches_give_one_play(spark):
    songs = catalog(spark, [("A", "S", "SO2", "AR1"), ("A", "S", "SO1", "AR9"), ("A", "S", "SO1", "AR3"), (None, "S", "SO0", "AR0")])
    assert list(map(tuple, unique_star.song_lookup(songs).collect())) == [("A", "S", "SO1", "AR3")]


def conversions(r, effect):
    """Listeners with a favourite genre each. Heavy ones convert more often and favour jazz, which
    itself has no effect; fans of folk convert more often if there is an effect."""
    genres = ["folk", "jazz", "rock", "soul"]
    events = []
    for user in range(3000):
        heavy = r.random() < 0.4
        favourite = "jazz" if heavy and r.random() < 0.6 else r.choice(genres)
        chance = (0.5 if heavy else 0.1) + (effect if favourite == "folk" else 0)
        n = r.randint(40, 60) if heavy else r.randint(8, 15)
        for i, genre in enumerate(r.choices([favourite, *genres], [4, 1, 1, 1, 1], k=n)):
            events.append((user, "free", "NextSong", genre, i))
        if r.random() < chance:
            events.append((user, "paid", "Home", None, n))
    return events


def test_rejected_input_by_day_and_reason(spark):
    lines = spark.createDataFrame([("a", "not_json"), ("a", "not_json"), ("b", "bad_value"), ("lost", "not_json")], "file_path string, reason string")
    docs = spark.createDataFrame([("c", "not_json"), ("lost too", "not_json")], "file_path string, reason string")
    deliveries = spark.createDataFrame([("a", 0), ("b", DAY - 1), ("c", 1), ("d", 1)], "file_path string, delivered_ts long")
    first = datetime.date(1970, 1, 1)
    found = quality.quarantine_summary(lines, docs, deliveries).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(first, "not_json", 2, 1), (first, "bad_value", 1, 0), (None, "not_json", 1, 1)], key=str
    )


def test_stacked_reports_keep_their_order_and_empty_fields(spark):
    table = spark.createDataFrame([(i, None if i == 2 else "x") for i in range(5)], "n int, t string").repartition(3)
    found = reports.combine_reports({"down": table.orderBy(F.desc("n")), "up": table.orderBy("n")}).collect()
    by_rank = {(row.report, row["rank"]): json.loads(row.row_json) for row in found}
    assert [by_rank["down", i]["n"] for i in range(1, 6)] == [4, 3, 2, 1, 0]
    assert by_rank["up", 3] == {"n": 2, "t": None}


def test_time_shared_by_sessions_counts_each_moment_once(spark):
    hour = upgrades.HOUR_MS
    play = {"page": "NextSong"}
    heard = [  # listener, session, start, seconds
        (1, 1, hour - 60_000, 120), (1, 2, hour - 30_000, 60), (1, 3, hour + 10_000, 100),  # across a full hour
        (1, 1, hour - 60_000, 120),  # delivered twice
        (2, 1, 0, 10), (2, 2, 10_000, 10),  # only touch
        (3, 1, 0, 100), (3, 1, 50_000, 100),  # one session, song skipped
        (4, 7, -5_000, 10), (4, 8, -1_000, 3 * 3600),  # before 1970, and for hours
        (5, 1, 0, 10), (6, 1, 0, 10),  # two listeners, one session number
        (7, 1, 0, 0), (7, 2, 0, None), (None, 1, 0, 9), (None, 2, 0, 9),
    ]
    events = [
        play | {"userId": u, "sessionId": s, "ts": ts, "length": None if n is None else decimal.Decimal(n)} for u, s, ts, n in heard
    ]
    # Listener 1: sessions 1 and 2 for 60 s, 1 and 3 go on for 30 s after that, all three for 20 s.
    assert sorted(map(tuple, upgrades.shared_accounts(staged(spark, events)).collect())) == [(1, 3, 90_000), (4, 2, 6_000)]
    assert upgrades.shared_accounts(staged(spark, [])).count() == 0


def test_weeks_around_an_upgrade_count_only_if_the_log_covers_them(spark):
    week = upgrades.WEEK_MS
    play = {"page": "NextSong", "sessionId": 1}
    events = [
        play | {"userId": 1, "ts": 0, "level": "free"},
        play | {"userId": 1, "ts": week - 1, "level": "free"},
        play | {"userId": 1, "ts": week, "level": "paid"},
        play | {"userId": 1, "ts": 2 * week - 1, "level": "free"},
        play | {"userId": 2, "ts": week + 4, "level": "free"},
        {"userId": 2, "ts": week + 5, "level": "paid", "page": "Home", "sessionId": 2},
        play | {"userId": 2, "ts": 2 * week + 5, "level": "paid"},
        {"userId": 3, "ts": 3 * week + 3, "level": "free", "page": "Home"},
    ]
    assert sorted(map(tuple, upgrades.listening_around_upgrade(staged(spark, events)).collect())) == [
        (-1, 2, 2, 3, 1.5), (0, 2, 1, 2, 1.0), (1, 1, 0, 0, 0.0),
    ]
