"""Deliveries in any order, and the comparison of two copies of stored tables."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from playmart.operators import star
from playmart.plans import comparison, deliveries
from playmart.plans.warehouse import Warehouse
from playmart.session import setting
from playmart.sources.staging import stage_events, stage_songs

from helpers import rows, same_multiset


@pytest.fixture(scope="module")
def records(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/listen_events.parquet")


@pytest.fixture(scope="module")
def songs(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/song_catalog.parquet")


def fact(warehouse):
    return rows(warehouse.table("fct_songplays").drop("part"))


def test_fact_is_up_to_date_after_each_delivery(spark, records, songs):
    warehouse = Warehouse.fresh(spark, "deliveries")
    deliveries.store_by_song(warehouse, groups=5)
    warehouse.reset()
    late = F.pmod(F.xxhash64("source_file"), F.lit(3)) == 0
    steps = [
        ("plays-1", records.where(~late), None), ("songs-1", None, songs.where(late)), ("both", records.where(late), songs.where(~late))
    ]
    events, catalog = records.limit(0), songs.limit(0)
    for name, more_events, more_songs in steps:
        events = events if more_events is None else events.unionAll(more_events)
        catalog = catalog if more_songs is None else catalog.unionAll(more_songs)
        deliveries.absorb_delivery(warehouse, name, more_events, more_songs)
        assert same_multiset(fact(warehouse), rows(star.build_songplays(stage_events(events), stage_songs(catalog))))
    before = fact(warehouse)
    deliveries.absorb_delivery(warehouse, *steps[1])
    assert same_multiset(fact(warehouse), before)


@pytest.mark.parametrize("write", ["staging_events", "staging_songs", "fct_songplays", "deliveries"])
def test_stopped_delivery_is_run_again(spark, monkeypatch, records, songs, write):
    warehouse = Warehouse.fresh(spark, "deliveries")
    deliveries.store_by_song(warehouse, groups=3)
    warehouse.reset()
    late = F.col("year") == 0
    deliveries.absorb_delivery(warehouse, "early", song_records=songs.where(~late))

    def stopping(method):
        def run(self, df, name):
            if name == write:
                raise InterruptedError
            method(self, df, name)

        return run

    with monkeypatch.context() as patch:
        for name in ("append", "replace_partitions"):
            patch.setattr(Warehouse, name, stopping(getattr(Warehouse, name)))
        with pytest.raises(InterruptedError):
            deliveries.absorb_delivery(warehouse, "rest", records, songs.where(late))
    deliveries.absorb_delivery(warehouse, "rest", records, songs.where(late))
    assert same_multiset(fact(warehouse), rows(star.build_songplays(stage_events(records), stage_songs(songs))))


def test_plays_of_one_song_are_looked_up_in_several_tasks(spark, monkeypatch, records, songs):
    song = songs.limit(1).collect()[0]
    plays = records.where("page = 'NextSong'").withColumns({"artist": F.lit(song.artist_name), "song": F.lit(song.title)})
    warehouse, tasks = Warehouse.fresh(spark, "one_song"), {}
    deliveries.store_by_song(warehouse)
    warehouse.reset()
    write = warehouse.replace_partitions

    def watched(df, name):
        tasks[name] = df.select(F.spark_partition_id()).distinct().count()
        write(df, name)

    monkeypatch.setattr(warehouse, "replace_partitions", watched)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"), setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        deliveries.absorb_delivery(warehouse, "1", plays, songs)
    assert tasks["fct_songplays"] > 1


def test_copies_differ_by_rows_and_their_repeats(spark, tmp_path):
    pick = random.Random(4)
    values = [(None, None), (None, "a"), (1, None), (1, "a"), (1, "A"), (1, "a "), (2, "é"), (2, "é")]
    first, second = (Counter(pick.choices(values, k=30)) for _ in range(2))
    table = lambda counts: spark.createDataFrame(list(counts.elements()), "`row` int, `a.b` string")
    empty = spark.createDataFrame([], "x int")
    one = {"mixed": table(first), "empty": empty, "same": table(first), "gone": table(first)}
    two = {"mixed": table(second).select("`a.b`", "row"), "empty": empty, "same": table(first), "gone": table(Counter())}
    found = {row[0]: tuple(row)[1:] for row in comparison.compare_copies(one, two, str(tmp_path / "out")).collect()}
    assert found == {
        "mixed": (30, 30, (first - second).total(), (second - first).total()), "empty": (0, 0, 0, 0), "same": (30, 30, 0, 0), "gone": (30, 0, 30, 0),
    }
    written = spark.read.parquet(str(tmp_path / "out" / "mixed")).collect()
    for copy, expected in (("first", first - second), ("second", second - first)):
        assert Counter({tuple(row["row"]): row.excess for row in written if row.found_in == copy}) == expected
    with pytest.raises(ValueError):
        comparison.differing_rows(empty, table(first))


def test_second_copy_is_not_read_again_for_its_row_count(spark, tmp_path):
    copies = []
    for name, rows in (("first", [(1, "a"), (1, "a"), (None, None)]), ("second", [(1, "a"), (2, "b"), (3, "c"), (None, None)])):
        spark.createDataFrame(rows, "x int, y string").write.parquet(str(tmp_path / name))
        copies.append({"table": spark.read.parquet(str(tmp_path / name))})
    found = comparison.compare_copies(*copies, str(tmp_path / "out"))
    assert list(map(tuple, found.collect())) == [("table", 3, 4, 1, 2)]
    assert {path.split("/")[-2] for path in found.inputFiles()} == {"first", "table"}


def test_rows_are_dealt_out_before_they_are_counted(spark):
    table = spark.createDataFrame([(1, "a")], "x int, y string")
    plan = comparison.differing_rows(table, table)._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan.split("Exchange")[0] and "Aggregate" not in plan.split("Exchange")[-1]
