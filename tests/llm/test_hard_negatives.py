import math
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from playmart.llm import hard_negatives as module
from playmart.llm.hard_negatives import Windows, hard_negatives, hilbert_keys


@pytest.mark.parametrize("axes,bits", [(2, 3), (3, 2), (4, 2)])
def test_neighbours_on_the_curve_are_neighbours_in_space(axes, bits):
    points = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes), axis=-1).reshape(-1, axes)
    keys = [key.tobytes() for key in hilbert_keys(points, bits)]
    assert len(set(keys)) == len(points)
    path = points[sorted(range(len(points)), key=keys.__getitem__)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def mined(rows, anchor, scale=256):
    """The contract's rows by comparing all pairs."""
    ok = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v)
    rows = [(i, [math.floor(scale * x) for x in v], l) for i, v, l in rows if i is not None and l is not None and ok(v)]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    found = []
    for i, v, l in {row[0]: row for row in rows if anchor(row[0])}.values():
        good = sorted((-score(v, w), j) for j, w, m in rows if m == l and j != i)[:5]
        bad = sorted((-score(v, w), j) for j, w, m in rows if m != l and j != i)
        for p, j in good:
            window = [(s, k) for s, k in bad if 50 * -p <= 100 * -s <= 95 * -p][:3]
            found += [(i, j, rank, k, -p, -s) for rank, (s, k) in enumerate(window, 1)]
    return sorted(found)


def vectors(r, n, width):
    """Random vectors around a few centres, many of them equal, and odd rows."""
    centres = [[r.gauss(0, 0.3) for _ in range(width)] for _ in range(6)]
    rows = []
    for i in range(n):
        centre = r.choice(centres)
        rows.append((i, centre if i % 3 == 0 else [x + r.gauss(0, 0.1) for x in centre], r.randrange(4)))
    odd = [None, [], [None] * width, [float("nan")] * width, [float("inf")] + [0.0] * (width - 1), centres[0][:2], [0.0] * width]
    rows += [(n + i, v, 1) for i, v in enumerate(odd)]
    return rows + [(n + 20, centres[0], None), (None, centres[0], 1), (n + 21, centres[0], 77)]


@pytest.mark.parametrize("width", [3, 64])
def test_negatives_equal_a_comparison_of_all_pairs(spark, monkeypatch, width):
    monkeypatch.setattr(module, "FILE_ROWS", 150)
    monkeypatch.setattr(module, "FILES_PER_TASK", 2)
    monkeypatch.setattr(module, "BATCH_ROWS", 20)
    rows = vectors(random.Random(width), 600, width)
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 as anchor", "2 as curve", "3 as id")
    found = hard_negatives(frame, F.col("vec_id") % 9 == 0)
    assert sorted(map(tuple, found.collect())) == mined(rows, lambda i: i % 9 == 0)
    assert hard_negatives(frame.limit(0), F.col("vec_id") % 9 == 0).count() == 0
    assert hard_negatives(frame, F.lit(False)).count() == 0


def test_large_components(spark):
    rows = [(i, [float(i % 7) * 2.0**20, 1.0 * i], i % 3) for i in range(60)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert sorted(map(tuple, hard_negatives(frame, F.col("vec_id") < 20).collect())) == mined(rows, lambda i: i < 20)


def test_only_row_groups_within_reach_are_read(tmp_path):
    r = np.random.default_rng(1)
    points = r.integers(-100, 100, (4000, 2))
    points = points[np.argsort([key.tobytes() for key in hilbert_keys(points + 100, 8)])]
    table = pa.table({"id": np.arange(4000), "label": np.zeros(4000, np.int64), "v0": points[:, 0].copy(), "v1": points[:, 1].copy()})
    pq.write_table(table, tmp_path / "points.parquet", row_group_size=100)
    anchor = np.array([-1]), np.array([0]), np.array([[60, 80]])
    windows = Windows(anchor, np.array([0]), np.array([module._NONE + 1]), np.array([module._MOST]), 5, same_label=True)
    windows.search(module._File(str(tmp_path / "points.parquet"), fs.LocalFileSystem()))
    best = sorted(((-int(s), i) for i, s in enumerate(points @ [60, 80])))[:5]
    assert [(-int(s), int(i)) for _, i, s in zip(*windows.found())] == best
    assert windows.groups_read < 10
