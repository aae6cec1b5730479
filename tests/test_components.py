import random

from tidewater.operators.components import connected_components


def _least(edges):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {x: root(x) for x in parent}


def test_chain_star_and_random_edges(spark, tmp_path):
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1400)]
    edges += [(rng.randrange(2000, 2600), rng.randrange(2000, 2600)) for _ in range(400)] + [(7, 7), (None, 3), (1, 0), (1, 0)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long"), str(tmp_path / "w")).collect()
    assert dict(map(tuple, got)) == _least(edges)
    assert len(got) == len(_least(edges))
    rounds = len(list((tmp_path / "w").iterdir())) - 1
    assert rounds <= 16  # twice the logarithm of the longest chain, which has 300 links


def test_no_edges(spark, tmp_path):
    assert connected_components(spark.createDataFrame([], "a long, b long"), str(tmp_path / "w")).collect() == []
