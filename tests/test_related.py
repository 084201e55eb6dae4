import random
from collections import defaultdict

import pytest

from playmart.operators.related import related_artists


def expected(rows, k):
    sessions = defaultdict(set)
    for session, artist in rows:
        if session is not None and artist is not None:
            sessions[artist].add(session)
    found = []
    for a, own in sessions.items():
        partners = [(-len(own & s) / len(own | s), -len(own & s), b) for b, s in sessions.items() if b != a and own & s]
        found += [(a, rank, b, -j, -n) for rank, (j, n, b) in enumerate(sorted(partners)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("part", [500, 7])
def test_best_partners_equal_a_comparison_of_all_artists(spark, part):
    r = random.Random(part)
    artists = [f"A{i:03}" for i in range(120)]
    rows = [(s, a) for s in range(150) for a in r.choices(artists, [1 / (i + 1) for i in range(120)], k=r.choice([1, 3, 12]))]
    rows += [(999, a) for a in artists]  # a session with every artist
    rows += [(1000 + i, "A000") for i in range(300)]  # an artist in most sessions
    rows += [(5000, "alone"), (None, "A001"), (3, None)] + rows[:50]
    frame = spark.createDataFrame(rows, "session_id int, artist_id string")
    assert sorted(map(tuple, related_artists(frame, session_part=part).collect())) == expected(rows, 10)
    assert sorted(map(tuple, related_artists(frame, k=2, session_part=part).collect())) == expected(rows, 2)
    assert related_artists(frame.limit(0)).count() == 0


def test_pairs_of_very_different_size_are_not_counted(spark):
    """Each rare artist meets a popular one, but has enough rare partners."""
    rows = [(s, f"rare{s}-{i}") for s in range(20) for i in range(12)] + [(s, "popular") for s in range(400)]
    frame = spark.createDataFrame(rows, "session_id int, artist_id string")
    found = related_artists(frame)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    partners = {tuple(r)[:3:2] for r in found.collect()}
    assert all("popular" not in pair or pair[0] == "popular" for pair in partners)


def test_sessions_are_not_merged_into_few_tasks_before_pairs_are_made(spark):
    frame = spark.createDataFrame([(1, "a"), (1, "b")], "session_id int, artist_id string")
    assert "REPARTITION_BY_NUM" in related_artists(frame)._jdf.queryExecution().executedPlan().toString()
