import re

import pytest
from pyspark.sql import functions as F

from playmart.llm.mixing import mix, repeat, source_targets, word_count

ROWS = (
    [(i, "w " * (1 + i % 7), "a") for i in range(400)]
    + [(1000 + i, "x\ty\n" * (i % 5), "b") for i in range(100)]
    + [(2000 + i, " one  two ", None) for i in range(20)]
    + [(3000, None, "c"), (3001, "", "c"), (None, "lost\x0bid", "b"), (5, "w " * 6, "a"), (5, "w " * 6, "a")]
)


def filled(sizes, weights, cap):
    """Deal out by weight, clamp those above their cap, and deal out the rest again."""
    targets, open_sources, left = {}, dict(zip(sizes, weights)), sum(sizes.values())
    while open_sources:
        level = left / sum(open_sources.values())
        above = [s for s, w in open_sources.items() if level * w > cap * sizes[s]]
        for s in above or list(open_sources):
            targets[s] = cap * sizes[s] if above else level * open_sources[s]
            left -= targets[s]
            del open_sources[s]
    return targets


@pytest.mark.parametrize("sizes", [[100, 100, 100, 100], [1000, 10, 10, 10, 1], [5, 0, 7], [0, 0], [3]])
def test_targets_equal_repeated_clamping(spark, sizes):
    names = [*"abcdefgh"[: len(sizes) - 1], None]
    frame = spark.createDataFrame(list(zip(names, sizes)), "source string, source_size long")
    found = {r.source: r.target for r in source_targets(frame, [5.0, 2.0, 1.0], 3.0).collect()}
    weights = [(5, 2, 1)[i % 3] for i in range(len(sizes))]
    assert found == pytest.approx(filled(dict(zip(names, sizes)), weights, 3))
    assert sum(found.values()) == pytest.approx(sum(sizes))


def test_mix_meets_its_targets_and_repeats_itself(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, source string").withColumn("mix", F.lit("mine"))
    mixed = mix(docs, [5.0, 2.0, 1.0])
    rows = mixed.select("doc_id", "text", "source", "mix.*").collect()
    assert len(rows) == len(ROWS)
    assert all(r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in rows)
    for source in ("a", "b", "c", None):
        mine = [r for r in rows if r.source == source]
        assert {r.source_size for r in mine} == {sum(r.size for r in mine)}
        assert abs(sum(r.size * r.copies for r in mine) - mine[0].target) <= 12
    assert all(0 <= r.copies <= 3 for r in rows)
    again = mix(docs.repartition(5), [5.0, 2.0, 1.0]).select("doc_id", "text", "source", "mix.*").collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))
    other = mix(docs, [5.0, 2.0, 1.0], seed=1).select("doc_id", "text", "source", "mix.*").collect()
    assert sorted(map(str, other)) != sorted(map(str, rows))
    assert repeat(mixed, F.col("mix.copies")).count() == sum(r.copies for r in rows)


def test_empty_table_and_plan(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, source string")
    assert mix(docs.limit(0), [1.0]).count() == 0
    plan = mix(docs, [1.0])._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert docs.select(F.max(word_count(F.col("text")))).first()[0] == 8
