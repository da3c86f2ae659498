"""The tree of conversations that begin alike, against a plain count."""

import hashlib
import random

import pytest

from zonecast.llm import prefixes


def plain_tree(conversations):
    """Brute force over all beginnings; the words of a turn are split at white space."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    below = lambda p: [q for q in members if q[:len(p)] == p]
    next_ = lambda p: [q for q in below(p) if len(q) == len(p) + 1]
    return sorted((
        min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(next_(p)), sum(not next_(q) for q in below(p)),
        sum((len(members[q]) - 1) * len(q[-1][1].split()) for q in below(p) if q),
        ",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(p))) for p, m in members.items())


@pytest.mark.parametrize("block", [4096, 3])
def test_tree_matches_a_plain_count(spark, monkeypatch, block):
    monkeypatch.setattr(prefixes, "BLOCK_CONVERSATIONS", block)
    rng = random.Random(3)
    # Turns are made up for the test; a third of the conversations are copies of one.
    conversations = {c: [(rng.choice(["user", ""]), rng.choice(["hi", "hi  you", "", "é a b"])) for _ in range(rng.randint(0, 5))]
                     for c in range(90)}
    conversations |= {c: [("user", "hi"), ("user", "same\tas before")] for c in range(1000, 1045)}
    rows = [(c, t or None, role or None, text or None, 7) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows + [(None, 1, "user", "lost", 7)], "conv_id long, turn long, role string, text string, depth int")
    nodes, ends = prefixes.prefix_tree(table, spark.createDataFrame([(c,) for c in [*conversations] * 2], "conv_id long"))
    digests = {(r.conv_id, r.depth): r.digest for r in prefixes.end_digests(ends).collect()}
    expected = plain_tree(conversations)
    got = sorted(tuple(r) for r in nodes.collect())
    assert got == [x[:-1] for x in expected]
    assert digests == {x[:2]: hashlib.sha256(x[-1].encode()).hexdigest() for x in expected if x[-1]}


def test_tree_of_odd_tables(spark):
    schema = "conv_id long, turn long, role string, text string"
    nodes, ends = prefixes.prefix_tree(spark.createDataFrame([], schema))
    assert nodes.count() == ends.count() == 0
    # Rows of one turn number come in a fixed order, and a turn of nulls is a turn.
    rows = [(1, 5, "a", "x"), (1, 5, "b", "y"), (2, 5, "b", "y"), (2, 5, "a", "x"), (3, None, None, None)]
    nodes, _ = prefixes.prefix_tree(spark.createDataFrame(rows, schema))
    assert sorted((r.conv_id, r.depth, r.n_convs) for r in nodes.collect()) == [(1, 0, 3), (1, 1, 2), (1, 2, 2), (3, 1, 1)]
    long = spark.range(30_000).selectExpr("0L as conv_id", "id as turn", "'user' as role", "'a b' as text")
    nodes, _ = prefixes.prefix_tree(long.union(long.selectExpr("1L", "turn", "role", "text")))
    assert nodes.count() == 30_001 and nodes.where("depth = 0").first().saved_tokens == 60_000
