"""Benchmark passages in documents, against comparing every place with every passage."""

import random
import re

import pytest

from zonecast.llm import contamination


def plain_search(text, items):
    find = lambda t: re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, inside, found = find(text), set(), set()
    for item, test in items:
        test = find(test)
        n = min(10, len(test))
        runs = {tuple(test[k:k + n]) for k in range(len(test) - n + 1) if n}
        for k in range(len(words) - n + 1):
            if tuple(words[k:k + n]) in runs:
                inside |= set(range(k, k + n))
                found.add(item)
    return len(words), sorted(inside), sorted(str(x) for x in found - {None})


@pytest.mark.parametrize("table_words, piece_words", [(500_000, 4096), (60, 7)])
def test_passages_match_plain_search(spark, monkeypatch, table_words, piece_words):
    monkeypatch.setattr(contamination, "TABLE_WORDS", table_words)
    monkeypatch.setattr(contamination, "PIECE_WORDS", piece_words)
    rng = random.Random(4)
    some = lambda n: [rng.choice(["a", "b", "É", "ü9", "the", "x1"]) for _ in range(n)]
    items = [(k, " ".join(some(rng.randint(10, 30)))) for k in range(12)]
    items += [(3, "Q!"), (20, "two-words"), (21, None), (22, "..."), (None, "lost item here"), (10, items[0][1]), (23, "the " * 12)]
    texts = [None, "", "?", "q", "TWO words, lost ITEM... here", "the " * 3000]
    for k in range(60):
        text = some(rng.randint(0, 700))
        text[rng.randint(0, len(text)):0] = rng.choice(items[:12])[1].upper().split()[rng.randint(0, 3):]
        texts.append(rng.choice([" ", "-", "\n, "]).join(text))
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)] + [(None, "q", "x")], "doc_id long, text string, items string")
    tests = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, [k for s in r.spans for k in range(s.first, s.last + 1)], r["items"])
           for r in contamination.find_passages(docs, tests).collect()}
    assert got == {**{k: plain_search(t, items) for k, t in enumerate(texts)}, None: (1, [0], ["3"])}


def test_passages_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    tests = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in contamination.find_passages(docs, tests).collect()] == [(1, 2, [], [])]
    assert contamination.find_passages(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0
