"""Values, white space and links at the edges of what loads and reports accept."""

import pytest
from pyspark.sql import functions as F
from playmart.functions.numbers import double_to_plain_text, wide_decimal
from playmart.operators.clusters import artist_identity_clusters
from playmart.operators.reports import artist_level_plays
from playmart.streaming.jobs import dedup_stream
from playmart.streaming.sources import LOG_RECORDS


def test_doubles_keep_all_their_digits(spark):
    values = [0.00012345678901234567, -1.5e-7, 35.1497, -12.0, 0.0, 1e7, 123456789.25, -4.5e20, 1e-4, None]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", double_to_plain_text("v").alias("t"))
    for row in rows.collect():
        if row.v is None:
            assert row.t is None
        else:
            assert float(row.t) == row.v and "E" not in row.t and "." in row.t
    assert {r.t for r in rows.collect()} >= {"0.00012345678901234567", "-12.0", "10000000.0", "123456789.25", "0.0001"}


def test_long_fractions_are_cut_not_rounded(spark):
    rows = spark.createDataFrame([("0.99999999999999999999",), ("-1.5",), ("x",)], "t string")
    found = [r[0] for r in rows.select(F.floor(wide_decimal("t"))).collect()]
    assert found == [0, -2, None]


def test_long_chains_of_shared_names_are_one_cluster(spark):
    songs = [(f"AR{i:04}", name, f"song {i} {name}", 1.0 + i) for i in range(200) for name in (f"\tn{i}", f"N{i + 1} ")]
    songs.append(("AR9999", "alone", "by itself", 5000.0))
    found = artist_identity_clusters(spark.createDataFrame(songs, "artist_id string, artist_name string, title string, duration double"))
    assert {(r.cluster_id, r.cluster_size) for r in found.collect()} == {("AR0000", 200), ("AR9999", 1)}


def test_names_with_unusual_blanks_are_one_artist(spark):
    names = ["Foo Bar", "Foo\u00a0Bar", "foo\u3000 bar\u2003", "FooBar"]
    songs = [(f"AR{i}", name, f"song {i}", 1.0 + i) for i, name in enumerate(names)]
    found = artist_identity_clusters(spark.createDataFrame(songs, "artist_id string, artist_name string, title string, duration double"))
    assert {r.artist_id: r.cluster_id for r in found.collect()} == {"AR0": "AR0", "AR1": "AR0", "AR2": "AR0", "AR3": "AR3"}


def test_plays_are_counted_before_they_meet_the_artists(spark):
    plays = spark.createDataFrame([("A", "free", "1"), ("A", "free", None), ("A", "paid", "2"), ("B", "free", "3"), (None, "free", "4")], "artist_id string, level string, songplay_id string")
    artists = spark.createDataFrame([("A", "x"), ("A", "x"), ("B", "x"), ("B", None)], "artist_id string, artist_name string")
    found = artist_level_plays(plays, artists)
    assert {tuple(r) for r in found.collect()} == {("x", "free", 3), ("x", "paid", 2)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.rindex("Aggregate")


def test_first_copies_stay_however_late_they_arrive(spark, tmp_path):
    day = 86_400_000
    for i, times in enumerate([[100 * day], [100 * day, 101 * day], [70 * day, 101 * day]]):
        rows = [{"page": "Home", "ts": t, "userId": "1", "itemInSession": 0, "sessionId": 1, "status": 200} for t in times]
        spark.createDataFrame(rows, LOG_RECORDS).coalesce(1).write.mode("append").parquet(str(tmp_path / f"landing/{i}"))
    found = dedup_stream(spark, str(tmp_path / "landing"), str(tmp_path / "out"), max_files=1)
    assert sorted(r.ts // day for r in found.select("ts").collect()) == [70, 100, 101]
