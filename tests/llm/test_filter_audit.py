"""What filters remove in every order, against applying them one after another."""

import random
import re
from itertools import permutations

import numpy as np

from zonecast.llm import filter_audit


def failed(text, seen):
    words = [w for w in re.split(r"[ \t-\r]+", text) if w]
    rules = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
             "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": re.search("[#$%&*|]", text), "E": text in seen}
    return {name for name, fails in rules.items() if fails}


def test_every_order_matches_plain_filtering(spark):
    rng = random.Random(1)
    word = lambda: rng.choice(["ab", "AB", "é", "x#"] + [f"w{k}" for k in range(60)])
    texts = [None, "", " \t", "same"] + [" ".join(word() for _ in range(rng.randint(40, 90))) for _ in range(60)]
    rows = [(k, rng.choice(texts), rng.choice([None, "", "s1", "s2"]), 1) for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mask int").repartition(5)
    marks = {k: (rng.choice([0, 1, None]), rng.choice([0, 1])) for k in range(0, 400, 2)}
    labels = spark.createDataFrame([(k, *v) for k, v in marks.items()] + [(0, 0, 0)], "doc_id long, quality int, toxic int")
    got = {tuple(r) for r in filter_audit.audit_orders(filter_audit.failure_counts(docs, labels)).collect()}

    seen, parts = set(), {}
    for k, text, source, _ in rows:
        parts.setdefault(source or "", []).append((failed(text or "", seen), *marks.get(k, (None, None))))
        seen.add(text or "")
    expected, total = [], {}
    for part, own in parts.items():
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order):
                gone, left = [x for x in left if name in x[0]], [x for x in left if name not in x[0]]
                total[part, name] = total.get((part, name), 0) + len(gone)
                expected.append((part, order, step + 1, len(left), len(gone), sum(name in x[0] for x in own) - len(gone),
                                 sum(x[0] == {name} for x in own), sum(x[1] == 1 for x in gone), sum(x[2] == 1 for x in gone)))
    assert got == {(*x, total[x[0], x[1][x[2] - 1]]) for x in expected}
    assert filter_audit.audit_orders(filter_audit.failure_counts(docs.limit(0), labels)).count() == 0


def test_repeated_and_missing_ids(spark):
    rows = [(1, "x", "a"), (1, "x", "a"), (None, "x", "b"), (None, "y", "b")]
    counts = filter_audit.failure_counts(spark.createDataFrame(rows, "doc_id long, text string, source string"),
                                         spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    copies = {(r.part, r["mask"] >> 4): r.n for r in counts.collect() if r.n}
    assert copies == {("a", 0): 1, ("a", 1): 1, ("b", 0): 1, ("b", 1): 1}


def test_ranges_cover_every_order_once():
    mask, step, begin, end = filter_audit.removal_ranges(5)
    assert (np.bincount(mask, weights=end - begin)[1:] == 120).all()
    assert len(mask) < 31 * 120 / 4
