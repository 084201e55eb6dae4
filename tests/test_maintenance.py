"""Loads, erasures and histories over stored tables, also after a stop."""

import glob
import os
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from playmart import schemas
from playmart.operators import activity, listeners, star
from playmart.plans import etl, maintenance
from playmart.plans.warehouse import Warehouse
from playmart.sources.staging import stage_events, stage_songs

from helpers import rows, same_multiset


@pytest.fixture(scope="module")
def records(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/listen_events.parquet")


@pytest.fixture(scope="module")
def songs(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/song_catalog.parquet")


def stored(warehouse, name):
    return rows(warehouse.table(name).select(*schemas.WAREHOUSE_TABLES[name].names))


@pytest.mark.parametrize("write", [0, 1, 2])
@pytest.mark.parametrize("after", [False, True])
def test_stopped_load_is_completed_by_the_next(spark, monkeypatch, records, songs, write, after):
    """A stop before or after any of the three writes."""
    warehouse = Warehouse.fresh(spark, "stopped")
    maintenance.store_by_delivery(warehouse)
    warehouse.reset()
    warehouse.append(stage_songs(songs), "staging_songs")
    early = F.col("source_file").contains("/2025/10/")
    maintenance.load_new_files(warehouse, records.where(early))
    writes = 0

    def stopping(method):
        def run(self, df, name):
            nonlocal writes
            if writes == write and not after:
                raise InterruptedError
            method(self, df, name)
            if writes == write:
                raise InterruptedError
            writes += 1

        return run

    with monkeypatch.context() as patch:
        for name in ("append", "replace_partitions"):
            patch.setattr(Warehouse, name, stopping(getattr(Warehouse, name)))
        with pytest.raises(InterruptedError):
            maintenance.load_new_files(warehouse, records.where(~early))
    maintenance.load_new_files(warehouse, records)
    staged = stage_events(records)
    assert same_multiset(stored(warehouse, "staging_events"), rows(staged))
    assert same_multiset(stored(warehouse, "fct_songplays"), rows(star.build_songplays(staged, stage_songs(songs))))
    loaded = warehouse.table("loaded_files")
    assert loaded.count() == loaded.select("source_file").distinct().count() == records.select("source_file").distinct().count()
    assert loaded.agg(F.sum("staged_rows")).first()[0] == records.count()


def files_of(warehouse, name):
    where = warehouse.spark.sql(f"DESCRIBE TABLE EXTENDED {warehouse.qualified(name)}").where("col_name = 'Location'").first()
    return glob.glob(f"{unquote(where['data_type']).removeprefix('file:')}/**/*.parquet", recursive=True)


def test_erased_listeners_are_in_no_stored_file(spark, records, songs):
    warehouse = Warehouse.fresh(spark, "erase")
    maintenance.store_by_listener(warehouse, groups=40)
    warehouse.reset()
    etl.load_and_transform(warehouse, records, songs)
    gone = activity.cancelled_listeners(warehouse.table("staging_events"))
    # A listener that fills a partition on its own goes too.
    alone = (
        warehouse.table("staging_events").groupBy("listener_group")
        .agg(F.count_distinct("userId").alias("n"), F.max("userId").alias("user_id"), F.count_if(F.col("userId").isNull()).alias("unknown"))
        .where("n = 1 and unknown = 0").select("user_id")
    )
    assert alone.count() > 0
    ids = {row.user_id for row in gone.select("user_id").union(alone).collect()}
    untouched = {name: stored(warehouse, name) for name in ("staging_songs", "dim_songs", "dim_artists", "dim_time")}
    result = {row.source: row for row in maintenance.erase_listeners(warehouse, gone.select("user_id").union(alone)).collect()}
    staged = stage_events(records)
    left = staged.where(F.col("userId").isNull() | ~F.col("userId").isin(list(ids)))
    assert result["staging_events"].rows_erased == staged.count() - left.count() > 0
    assert same_multiset(stored(warehouse, "staging_events"), rows(left))
    assert same_multiset(stored(warehouse, "fct_songplays"), rows(star.build_songplays(left, stage_songs(songs))))
    assert same_multiset(stored(warehouse, "dim_users"), rows(star.build_users(left)))
    for name, column in maintenance.LISTENER_COLUMNS.items():
        found = spark.read.parquet(*files_of(warehouse, name)).select(column).distinct().collect()
        assert ids.isdisjoint(row[0] for row in found)
    for name, before in untouched.items():
        assert result[name].rows_erased == 0 and result[name].rows_before == len(before)
        assert same_multiset(stored(warehouse, name), before)
    again = maintenance.erase_listeners(warehouse, gone.select("user_id"))
    assert {row.rows_erased for row in again.collect()} == {0}


def test_stopped_erasure_is_completed_by_the_next(spark, monkeypatch, records, songs):
    warehouse = Warehouse.fresh(spark, "erase")
    maintenance.store_by_listener(warehouse, groups=8)
    warehouse.reset()
    etl.load_and_transform(warehouse, records, songs)
    replace = Warehouse.replace_partitions

    def stop_at_the_fact(self, df, name):
        if name == "fct_songplays":
            raise InterruptedError
        replace(self, df, name)

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "replace_partitions", stop_at_the_fact)
        with pytest.raises(InterruptedError):
            maintenance.erase_listeners(warehouse, activity.cancelled_listeners(warehouse.table("staging_events")))
    # The log no longer shows who cancelled, but the erasure was noted.
    maintenance.erase_listeners(warehouse, activity.cancelled_listeners(warehouse.table("staging_events")))
    gone = activity.cancelled_listeners(stage_events(records)).select("user_id")
    assert gone.count() > 0
    for name in ("fct_songplays", "dim_users"):
        assert warehouse.table(name).join(gone, "user_id", "left_semi").isEmpty()


def test_level_history_is_the_same_whatever_the_batches(spark, records):
    warehouse = Warehouse.fresh(spark, "history")
    maintenance.store_by_listener(warehouse, groups=3)
    warehouse.reset()
    staged = stage_events(records, keep=("source_file",))
    part = F.pmod(F.xxhash64("ts", "userId"), F.lit(3))  # every batch is spread over the whole time
    for number in (2, 0, 1, 0):
        batch = staged.where(part == number)
        warehouse.append(batch, "staging_events")
        maintenance.merge_level_history(warehouse, batch)
    found = warehouse.table("user_level_history").select(*maintenance.LEVEL_HISTORY.names)
    assert same_multiset(rows(found), rows(listeners.level_history(staged)))
    assert found.where("valid_to_ts is not null").count() > 0


def test_latest_attributes_do_not_depend_on_the_order_of_equal_records(spark):
    """Made-up records of one listener, equal in all but the name."""
    columns = "userId int, firstName string, lastName string, gender string, level string, ts long, sessionId int, itemInSession int"
    one, two = (spark.createDataFrame([(1, name, "X", "F", "free", 5, 1, 1)], columns) for name in ("Ada", "Bea"))
    merge = listeners.merge_latest_users
    assert merge(merge(None, one), two).collect() == merge(merge(None, two), one).collect()


def test_each_day_of_the_fact_gets_few_files(spark, records, songs):
    warehouse = Warehouse.fresh(spark, "by_day")
    table = maintenance.create_fact_by_day(spark, warehouse.database)
    fact = star.build_songplays(stage_events(records.repartition(6)), stage_songs(songs))
    maintenance.load_fact_by_day(spark, table, fact)
    stored = spark.table(table)
    files = stored.select("play_date", F.input_file_name()).distinct()
    assert files.count() == stored.select("play_date").distinct().count()
    assert same_multiset(rows(stored), rows(maintenance.with_play_date(fact)))
