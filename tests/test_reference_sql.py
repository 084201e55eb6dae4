"""Every job that has a DuckDB reference statement returns exactly its rows."""

import pytest

from playmart.plans import jobs
from playmart.reference_sql import reference_sql

from helpers import duckdb_over, rows, same_multiset

NAMES = sorted(
    name[: -len("_job")]
    for name in dir(jobs)
    if name.endswith("_job") and reference_sql(name[: -len("_job")]) is not None
)
ORDERED = {"weekly_plays_by_level", "top_artists_by_level"}


def test_reference_statements_exist():
    assert len(NAMES) >= 40


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference(spark, small_dir, name):
    got = rows(getattr(jobs, f"{name}_job")(spark, small_dir))
    expected = rows(duckdb_over(small_dir).execute(reference_sql(name)).fetchall())
    assert same_multiset(got, expected)
    if name in ORDERED:
        assert got == expected
