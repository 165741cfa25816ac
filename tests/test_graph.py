import random

from listinglens.operators.graph import connected_components


def _smallest(edges):
    parent = {}

    def top(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        low, high = sorted((top(a), top(b)))
        parent[high] = low
    return {x: top(x) for x in parent}


def test_components_of_chains_stars_and_random_edges(spark):
    draw = random.Random(3)
    chain = [(i, i + 1) for i in range(300)]
    star = [(1000, 1000 + i) for i in range(1, 40)] + [(1039, 990), (5000, 5000)]
    loose = [(2000 + draw.randrange(200), 2000 + draw.randrange(200)) for _ in range(120)]
    edges = chain + star + loose
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"), "a", "b", lambda c: c).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.label for r in found} == _smallest(edges)
