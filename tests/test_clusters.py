"""Artist identity clusters against a brute-force union-find."""

import os
import re
import unicodedata

import duckdb
import pytest

from playmart.operators import clusters


def brute_clusters(rows):
    def norm(text):
        return re.sub(r"\s+", " ", unicodedata.normalize("NFC", text).casefold().strip())

    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    groups = {}
    for artist_id, name, title, duration in rows:
        if artist_id is None:
            continue
        parent.setdefault(artist_id, artist_id)
        if name is not None:
            groups.setdefault(("n", norm(name)), []).append(artist_id)
        if title is not None and duration is not None:
            whole = int(str(duration).split(".")[0].lstrip("-") or 0) * (-1 if duration < 0 else 1)
            groups.setdefault(("s", norm(title), whole), []).append(artist_id)
    for members in groups.values():
        for m in members[1:]:
            union(members[0], m)
    roots = {a: find(a) for a in parent}
    sizes = {}
    for r in roots.values():
        sizes[r] = sizes.get(r, 0) + 1
    return {a: (min(x for x in parent if roots[x] == r), sizes[r]) for a, r in roots.items()}


def test_made_up_links(spark):
    # Made-up catalog: case and accent variants of one name, a shared song, a loner.
    rows = [
        ("AR3", "Björk", "Song A", 200.4),
        ("AR1", "björk ", "Other", 100.0),
        ("AR2", "Someone", "song  a", 200.9),
        ("AR4", "Alone", "Unique", 50.0),
    ]
    df = spark.createDataFrame(rows, "artist_id STRING, artist_name STRING, title STRING, duration DOUBLE")
    got = {r.artist_id: (r.cluster_id, r.cluster_size) for r in clusters.artist_identity_clusters(df).collect()}
    assert got == {"AR1": ("AR1", 3), "AR2": ("AR1", 3), "AR3": ("AR1", 3), "AR4": ("AR4", 1)}


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_matches_union_find(spark, data_root, which):
    folder = os.path.join(data_root, which)
    rows = duckdb.connect().execute(
        f"SELECT artist_id, artist_name, title, duration FROM '{folder}/song_catalog.parquet'"
    ).fetchall()
    expected = brute_clusters(rows)
    catalog = spark.read.parquet(f"{folder}/song_catalog.parquet")
    got = {r.artist_id: (r.cluster_id, r.cluster_size) for r in clusters.artist_identity_clusters(catalog).collect()}
    assert got == expected
