"""Table lifecycle: reset, append-only loads, strict loads that leave tables unchanged."""

import pytest

from playmart import schemas
from playmart.plans import etl, jobs
from playmart.plans.warehouse import Warehouse
from playmart.sources.tables import read_table

from helpers import rows


def test_reset_describes_empty_typed_tables(spark, small_dir):
    got = rows(jobs.reset_warehouse_job(spark, small_dir))
    assert len(got) == sum(len(s.fields) for s in schemas.WAREHOUSE_TABLES.values())
    types = {(t, c): d for t, _, c, d, _ in got}
    assert types[("staging_events", "length")] == "DECIMAL(10,5)"
    assert types[("staging_songs", "duration")] == "DECIMAL(18,0)"
    assert types[("dim_time", "start_time")] == "TIMESTAMP_NTZ"
    assert types[("dim_time", "hour")] == "SMALLINT"
    assert {r[4] for r in got} == {0}


def test_empty_tables_have_no_count_rows(spark):
    warehouse = Warehouse.fresh(spark, "empty")
    warehouse.reset()
    assert etl.run_reports(warehouse)["record_counts"].count() == 0


def test_twice_without_reset_and_reload(spark, small_dir):
    once = dict(rows(jobs.record_counts_job(spark, small_dir)))
    twice = dict(rows(jobs.load_twice_without_reset_job(spark, small_dir)))
    reloaded = dict(rows(jobs.reset_and_reload_job(spark, small_dir)))
    assert reloaded == once
    for name in ("staging_events", "staging_songs", "dim_users", "dim_songs", "dim_artists", "dim_time"):
        assert twice[name] == 2 * once[name]
    assert twice["fct_songplays"] > 2 * once["fct_songplays"]


def test_strict_load_leaves_table_unchanged(spark, small_dir):
    warehouse = Warehouse.fresh(spark, "strict")
    warehouse.reset()
    lines = read_table(spark, small_dir, "log_lines")
    mapping = read_table(spark, small_dir, "event_paths")
    valid_only = lines.limit(0)
    etl.load_log_lines_strict(warehouse, valid_only, mapping)
    with pytest.raises(etl.LoadRejected):
        etl.load_log_lines_strict(warehouse, lines, mapping)
    assert warehouse.table("staging_events").count() == 0


def test_end_to_end_round_trip(spark, small_dir):
    stored = rows(jobs.etl_end_to_end_job(spark, small_dir))
    direct = rows(jobs.weekly_plays_by_level_job(spark, small_dir))
    assert stored == direct


def test_restart_after_a_failed_write_equals_one_load(spark, small_dir):
    restarted = rows(jobs.restart_after_failed_load_job(spark, small_dir))
    assert sorted(restarted) == sorted(rows(jobs.record_counts_job(spark, small_dir)))
