"""Communities of small networks built here."""

import itertools
import random

from zonecast.operators.graph import communities


def _ratio(edges, a, b):
    """Trips between two groups for those expected; merging raises modularity if it is above 1."""
    ends = lambda g: sum(w * ((s in g) + (d in g)) for s, d, w in edges)
    between = sum(w for s, d, w in edges if (s in a and d in b) or (s in b and d in a))
    return between * 2 * sum(w for *_, w in edges) / (ends(a) * ends(b))


def _plain(edges):
    groups = {z: {z} for s, d, _ in edges for z in (s, d)}
    while True:
        best = {}
        for a in groups:
            ratios = [(_ratio(edges, groups[a], groups[b]), -b) for b in groups if b != a]
            top = max(ratios, default=(0, 0))
            if top[0] > 1:
                best[a] = -top[1]
        pairs = [(a, b) for a, b in best.items() if a < b and best.get(b) == a]
        if not pairs:
            return groups
        for a, b in pairs:
            groups[a] |= groups.pop(b)


def test_communities_match_plain_merging(spark):
    rng = random.Random(5)
    block = lambda z: z % 3
    edges = [(a, b, float(rng.randint(20, 40) if block(a) == block(b) else rng.randint(0, 4)))
             for a, b in itertools.product(range(1, 16), repeat=2)]
    got = communities(spark.createDataFrame(edges, "src int, dst int, w double")).collect()
    expected = _plain(edges)
    assert {r.zone: r.community for r in got} == {z: c for c, g in expected.items() for z in g}
    assert {r.zone: r.community for r in got} == {z: block(z) or 3 for z in range(1, 16)}  # the planted groups
    for r in got:
        group = expected[r.community]
        inside = sum(2 * w for s, d, w in edges if s in group and d in group)
        ends = sum(w * ((s in group) + (d in group)) for s, d, w in edges)
        assert r.n_zones == 5 and abs(r.inside_share - inside / ends) < 1e-12


def test_communities_with_ties_loops_and_no_edges(spark):
    rows = lambda *edges: {r.zone: r.community for r in communities(
        spark.createDataFrame(edges, "src int, dst int, w double")).collect()}
    square = [(1, 2, 1.0), (2, 3, 1.0), (3, 4, 1.0), (4, 1, 1.0)]
    assert rows(*square, (9, 9, 5.0)) == {1: 1, 2: 1, 3: 1, 4: 1, 9: 9}
    assert rows() == {}
