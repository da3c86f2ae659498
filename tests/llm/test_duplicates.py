"""Near-duplicate texts and vectors, and vector search, against brute force."""

import random
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
import xxhash

from zonecast.llm import neighbours, simhash, topk
from zonecast.llm.components import connected_components
from zonecast.llm.queries import nearest_embeddings


def smallest_reachable(ids, linked):
    """Brute force: repeat until no label falls."""
    label = dict(enumerate(ids))
    changed = True
    while changed:
        changed = False
        for i, j in linked:
            low = min(label[i], label[j])
            changed |= label[i] != low or label[j] != low
            label[i] = label[j] = low
    return [label[k] for k in range(len(ids))]


def test_components_of_long_chains_and_stars(spark):
    chain = [(k, k + 1) for k in range(100, 160)]
    star = [(7, k) for k in range(200, 260)] + [(7, 7), (None, 3)]
    got = {r.node: r.root for r in connected_components(
        spark.createDataFrame(chain + star, "a long, b long"), "a", "b").collect()}
    assert got == {**{k: 100 for k in range(100, 161)}, 7: 7, **{k: 7 for k in range(200, 260)}}
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def plain_fingerprint(text):
    words = (text or "").translate({k: k + 32 for k in range(65, 91)}).encode().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[k:k + 3]), 42) for k in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("crowded", [64, 1])
def test_simhash_groups_match_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED_BLOCK", crowded)
    rng = random.Random(5)
    texts = [None, "", " \t\n", "One", "one", "ÄB cd", "äb cd", "x " * 50_000]
    for _ in range(12):
        base = [rng.choice("abcdefgh") * rng.randint(1, 4) for _ in range(400)]
        for _ in range(6):
            copy = list(base)
            copy[rng.randrange(400)] = "changed"
            texts += [" ".join(copy)] * rng.randint(1, 2)
    ids = list(range(3, 3 + len(texts)))
    rng.shuffle(ids)
    docs = spark.createDataFrame([(i, t, "mine", 1) for i, t in zip(ids, texts)],
                                 "doc_id long, text string, fingerprint string, component_id int")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    links = [(i, j) for i in range(len(ids)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    assert [got[i].fingerprint for i in ids] == [f"{p:016x}" for p in prints]
    assert [got[i].component_id for i in ids] == smallest_reachable(ids, links)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(smallest_reachable(ids, links)))


def test_simhash_of_odd_tables(spark):
    schema = "doc_id long, text string"
    assert simhash.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = spark.createDataFrame([(4, "a b c d"), (4, "a b c d"), (None, "a b c d"), (None, "other words here")], schema)
    assert sorted(str(r.component_id) for r in simhash.near_duplicates(rows).collect()) == ["4", "4", "4", "None"]
    assert sorted(str(r.doc_id) for r in simhash.drop_near_duplicates(rows).collect()) == ["4", "None"]


def test_unlike_texts_without_own_ids_all_stay(spark):
    rows = [(None, "first text without any id"), (None, "another one that is quite different"), (None, "first text without any id"),
            (7, "a text whose id is repeated"), (7, "something else under that same id"), (8, "a text whose id is repeated")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [rows[0], rows[1], rows[3], rows[4]]))


ODD_VECTORS = [None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [float("inf")] + [1.0] * 23, [None] + [1.0] * 23, [1.0, 2.0]]


def vector_table(spark, x, first=10):
    rows = [(first + k, [float(v) for v in row], 1) for k, row in enumerate(x)]
    odd = [(1000 + k, row, 1) for k, row in enumerate(ODD_VECTORS)]
    return spark.createDataFrame(rows + odd + [(None, rows[0][1], 1)], "vec_id long, embedding array<double>, n_links int")


def test_similar_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((40, 24))
    x = np.concatenate([c + rng.standard_normal((k % 7 + 1, 24)) * 0.12 for k, c in enumerate(centres)])
    x = np.concatenate([x, x[:9], x[:5] * 3])  # equal and parallel vectors
    table = vector_table(spark, x)
    got = neighbours.near_duplicates(table).toPandas()
    assert len(got) == table.count()
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    cosine = unit @ unit.T
    assert not ((cosine > 0.88) & (cosine < 0.92)).any()  # the found links are then the exact ones
    linked = [(i, j) for i in range(len(x)) for j in range(i) if cosine[i, j] >= 0.9]
    own = got[got.vec_id.between(10, 999)].sort_values("vec_id")
    assert own.n_links.tolist() == ((cosine >= 0.9).sum(axis=1) - 1).tolist()
    assert own.component_id.tolist() == smallest_reachable(list(range(10, 10 + len(x))), linked)
    odd = got[got.vec_id >= 1000]
    assert (odd.n_links == 0).all() and odd.kept.all()
    assert neighbours.near_duplicates(table.limit(0)).count() == 0


@pytest.mark.parametrize("vectors", [100, 2_000, 50_000])
def test_enough_windows_are_shared_at_every_size(vectors):
    rng = np.random.default_rng(1)
    tail, directions = neighbours.plan_directions(vectors, 8, 0.9, 0.95)
    shared = np.zeros(1000, int)
    for _ in range(0, directions, 500):
        a = rng.standard_normal((1000, min(500, directions)), dtype=np.float32)
        b = 0.9 * a + np.sqrt(1 - 0.81) * rng.standard_normal(a.shape, dtype=np.float32)
        shared += ((np.abs(a) > tail) & (np.abs(b) > tail) & (a * b > 0) & (np.abs(a - b) <= neighbours.WINDOW)).sum(axis=1)
    assert (shared >= neighbours.COLLISIONS).mean() >= 0.93


def test_ends_hold_as_many_vectors_at_every_size():
    for vectors in (10_000, 1_000_000):
        tail, _ = neighbours.plan_directions(vectors, 8, 0.9, 0.95)
        assert abs(vectors * (1 - NormalDist().cdf(tail)) - 8) < 0.01


@pytest.mark.parametrize("first_search", [1000, 40, 1])
def test_top_k_matches_brute_force(spark, monkeypatch, first_search):
    monkeypatch.setattr(topk, "QUERY_BLOCK", 7)
    monkeypatch.setattr(topk, "CANDIDATE_NUMBERS", 24 * 30)
    monkeypatch.setattr(topk, "FIRST_SEARCH", first_search)
    rng = np.random.default_rng(4)
    x = rng.integers(-3, 4, (200, 24)).astype(float)  # small numbers, so that scores tie
    table = vector_table(spark, x)
    got = topk.top_k(table.where("vec_id % 10 = 0"), table, k=5).toPandas()
    expected = []
    for q in range(0, 200, 10):
        scores = [(-float(x[q] @ x[j]), 10 + j) for j in range(200) if j != q]
        expected += [(10 + q, r + 1, j, -s) for r, (s, j) in enumerate(sorted(scores)[:5])]
    got = got[got.query_id < 1000].sort_values(["query_id", "rank"])
    assert list(got.itertuples(index=False, name=None)) == expected
    few = table.where("vec_id in (10, 11, 12)")
    assert topk.top_k(few, few, k=5).count() == 6
    assert topk.top_k(table.limit(0), table.limit(0)).count() == 0


def test_nearest_embeddings_compare_whole_numbers(spark, scratch):
    rng = np.random.default_rng(8)
    x = rng.standard_normal((150, 16)) / 4
    vector_table(spark, x, first=0).write.parquet(f"{scratch}/embeddings.parquet")
    whole = np.floor(256 * x).astype(int)
    expected = []
    for q in (0, 50, 100):
        scores = sorted((-int(whole[q] @ whole[j]), j) for j in range(150) if j != q)
        expected += [(q, r + 1, j, -s) for r, (s, j) in enumerate(scores[:5])]
    assert sorted(map(tuple, nearest_embeddings(spark, scratch).where("query_id < 1000").collect())) == expected
