"""Per-listener sequences cut into tiny time chunks equal the unchunked answer.

Chunks of a few seconds force most consecutive records across a chunk
boundary, so the stitching of chunk boundaries is what these tests check.
"""

import pytest

from playmart.operators import listeners
from playmart.plans import jobs
from playmart.reference_sql import reference_sql

from helpers import duckdb_over, rows, same_multiset


@pytest.mark.parametrize("chunk_ms", [1_000, 60_000, 86_400_000])
def test_level_transitions_any_chunk(spark, small_dir, chunk_ms):
    events = jobs.staged_events(spark, small_dir)
    got = rows(listeners.level_transitions(events, chunk_ms))
    expected = rows(duckdb_over(small_dir).execute(reference_sql("level_transitions")).fetchall())
    assert same_multiset(got, expected)


@pytest.mark.parametrize("chunk_ms", [1_000, 600_000, 86_400_000])
def test_sessions_any_chunk(spark, small_dir, chunk_ms):
    events = jobs.staged_events(spark, small_dir)
    got = rows(listeners.sessionize(events, chunk_ms=chunk_ms))
    expected = rows(duckdb_over(small_dir).execute(reference_sql("sessionize_by_inactivity")).fetchall())
    assert same_multiset(got, expected)


def test_level_history_small_chunks(spark, small_dir):
    events = jobs.staged_events(spark, small_dir)
    got = rows(listeners.level_history(events, 1_000))
    expected = rows(duckdb_over(small_dir).execute(reference_sql("scd2_user_level_history")).fetchall())
    assert same_multiset(got, expected)


def test_latest_users_merge_in_any_order(spark, small_dir):
    events = jobs.staged_events(spark, small_dir)
    early = events.where("ts < 1764000000000")
    late = events.where("ts >= 1764000000000")
    forward = listeners.merge_latest_users(listeners.merge_latest_users(None, early), late)
    backward = listeners.merge_latest_users(listeners.merge_latest_users(None, late), early)
    again = listeners.merge_latest_users(forward, late)
    cols = list(listeners.USER_STATE_COLUMNS)
    expected = rows(duckdb_over(small_dir).execute(reference_sql("upsert_dim_users_latest_level")).fetchall())
    for table in (forward, backward, again):
        assert same_multiset(rows(table.select(*cols)), expected)
