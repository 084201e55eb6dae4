"""Estimates stay within their stated error bounds of the exact answers."""

import os

import pytest
from playmart.plans import jobs
from playmart.reference_sql import reference_sql

from helpers import duckdb_over


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_heavy_artists(spark, folder):
    con = duckdb_over(folder)
    sql = reference_sql("stage_listen_events").replace("SELECT * FROM se", "")
    counts = dict(con.execute(
        sql + "SELECT artist, COUNT(*) FROM se WHERE page = 'NextSong' AND artist IS NOT NULL GROUP BY 1"
    ).fetchall())
    total = sum(counts.values())
    got = {r.artist: r.est_plays for r in jobs.approx_top_artists_job(spark, folder).collect()}
    for artist, plays in counts.items():
        if plays >= 0.01 * total:
            assert artist in got
        if plays < 0.005 * total:
            assert artist not in got
    for artist, est in got.items():
        assert abs(est - counts[artist]) <= 0.005 * total


def test_session_length_quantiles(spark, folder):
    con = duckdb_over(folder)
    lengths = sorted(
        (last - first) / 1000.0
        for _, _, first, last, *_ in con.execute(reference_sql("session_summary")).fetchall()
    )
    n = len(lengths)
    got = {r.q: r.value for r in jobs.approx_session_length_quantiles_job(spark, folder).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for q, value in got.items():
        ranks = [i + 1 for i, v in enumerate(lengths) if v == value]
        assert ranks, value
        assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_conversion_scores_shape(spark, folder):
    rows = jobs.paid_conversion_propensity_job(spark, folder).collect()
    assert rows
    assert all(0.0 <= r.score <= 1.0 for r in rows)
    assert all(r.in_training == (r.user_id % 5 != 0) for r in rows)
    held = [(r.score, r.label) for r in rows if not r.in_training]
    positives = [s for s, label in held if label == 1]
    negatives = [s for s, label in held if label == 0]
    if len(positives) >= 20 and len(negatives) >= 20:
        wins = sum((p > n) + 0.5 * (p == n) for p in positives for n in negatives)
        assert wins / (len(positives) * len(negatives)) >= 0.65
