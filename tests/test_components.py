import random

from playmart.operators.components import connected_components


def labels(edges):
    label = {n: n for e in edges if None not in e for n in e}
    while True:
        changed = False
        for a, b in edges:
            if a is not None and b is not None and label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
        if not changed:
            return label


def test_components_of_chains_stars_and_random_graphs(spark):
    r = random.Random(2)
    chain = [(i, i + 1) for i in range(200)]
    r.shuffle(chain)
    star = [(1000, i) for i in range(1001, 1200)]
    loose = [(r.randrange(2000, 2300), r.randrange(2000, 2300)) for _ in range(120)]
    edges = [*chain, *star, *loose, (5000, 5000), (5001, 5001), (5001, 5002), (6000, None), (None, None), (1, 2)]
    found = connected_components(spark.createDataFrame(edges, "from long, to long")).collect()
    assert len(found) == len({row.node for row in found})
    assert {row.node: row.component for row in found} == labels(edges)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0
