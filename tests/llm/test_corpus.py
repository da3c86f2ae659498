"""Mixing, packing and the pipeline that joins them."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from zonecast.llm import mixing, packing
from zonecast.llm.tokens import token_count


def test_shortages_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "x", 30), ("b", None, 20)], "top string, leaf string, tokens long")
    got = {(r.top, r.leaf): r.budget for r in mixing.leaf_budgets(leaves, ["top", "leaf"], {}, 200, 1).collect()}
    # b can't use its half of 200: its 50 tokens go in whole, and a gets what is left over.
    assert got == pytest.approx({("a", "x"): 10, ("a", "y"): 140, ("b", "x"): 30, ("b", None): 20})
    weights = {("a",): 3, ("b",): 1, ("a", "x"): 0, ("b", ""): 0}
    got = {(r.top, r.leaf): r.budget for r in mixing.leaf_budgets(leaves, ["top", "leaf"], weights, 80, 2).collect()}
    assert got == pytest.approx({("a", "x"): 0, ("a", "y"): 60, ("b", "x"): 20, ("b", None): 0})


def test_mix_takes_whole_epochs_and_a_prefix(spark):
    rows = [(k, " ".join(["w"] * (k % 9 + 1)), "s1" if k % 3 else None, k) for k in range(600)]
    docs = spark.createDataFrame(rows + [(700, None, "s2", 1), (701, "", "s2", 1)], "doc_id long, text string, source string, tokens long")
    total = docs.agg(F.sum(token_count(F.col("text")))).first()[0]
    taken = mixing.mix(docs, ["source"], {("",): 3}, total, max_epochs=2)
    assert taken.columns == docs.columns
    used = {r.source: r.n for r in taken.groupBy("source").agg(F.sum(token_count(F.col("text"))).alias("n")).collect()}
    own = {r.source: r.n for r in docs.groupBy("source").agg(F.sum(token_count(F.col("text"))).alias("n")).collect()}
    assert used[None] == 2 * own[None]
    assert 0 <= total - used[None] - used["s1"] < 9
    assert mixing.mix(docs.limit(0), ["source"], {}).count() == 0


def test_sources_with_missing_or_repeated_ids_fill_their_budgets(spark):
    rows = [(k, f"a b c{k} d", "own ids", 1) for k in range(50)] + [(None, f"e f g{k} h", "no ids", 1) for k in range(50)]
    rows += [(7, f"i j k{k} l", "one id", 1) for k in range(50)] + [(9, "m n o p", "copies", k % 2) for k in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, part_rows int")
    for target, per_source in ((400, 25), (1000, 62)):
        got = [tuple(r) for r in mixing.mix(docs, ["source"], {}, target, max_epochs=2).collect()]
        taken = Counter(r[2] for r in got)
        assert taken == dict.fromkeys(["own ids", "no ids", "one id", "copies"], per_source)
        # No row is taken once more than another one before all have been taken as often.
        times = Counter(got)
        assert all(times[r] - n * (per_source // 50) in range(n + 1) for r, n in Counter(rows).items())


def test_prefix_matches_a_plain_loop(spark):
    rng = np.random.default_rng(2)
    rows = [(int(k), " ".join(["w"] * int(n)), f"s{s}") for k, n, s in zip(rng.integers(0, 90, 200), rng.integers(1, 9, 200), rng.integers(0, 3, 200))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = {r.source: r.budget for r in mixing.mix_plan(docs, ["source"], {("s0",): 2}, 300, 1).collect()}
    key = mixing._order_key(mixing._row_key("doc_id", "text"), 7, F.lit(0))
    expected = Counter()
    for r in docs.withColumn("key", key).orderBy("key").collect():
        plan[r.source] -= len(r.text.split())
        if plan[r.source] < -1e-6:
            plan[r.source] = -1e9  # the first document that does not fit ends the prefix
        else:
            expected[tuple(r)[:3]] += 1
    assert Counter(map(tuple, mixing.mix(docs, ["source"], {("s0",): 2}, 300, 1).collect())) == expected


def test_best_fit_takes_the_tightest_compatible_bin():
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 101, 400)
    sources = [None if s == 9 else int(s) for s in rng.choice(10, 400, p=[0.4] + [0.6 / 9] * 9)]
    groups = [int(g) for g in rng.integers(0, 200, 400)]
    got = packing.best_fit(sizes, sources, groups, 100)
    bins: list[list[int]] = []
    for k in np.argsort(-sizes, kind="stable"):
        clash = lambda b: any(sources[k] is not None and sources[k] == sources[j] or groups[k] == groups[j] for j in b)
        rooms = [100 - sum(sizes[j] for j in b) for b in bins]
        fits = [r for r, b in zip(rooms, bins) if r >= sizes[k] and not clash(b)]
        mine = next((b for b in bins if got[b[0]] == got[k]), None)
        if fits:
            assert 100 - sum(sizes[j] for j in mine) == min(fits) and not clash(mine)
            mine.append(k)
        else:
            assert mine is None
            bins.append([k])


def test_packed_texts_round_trip(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_TEXTS", 50)
    texts = [" lead " + "wörd  \n" * (k * 7 % 90) + f"end{k % 40}" for k in range(200)] + [None, "", "   ", "z " * 5000]
    docs = spark.createDataFrame([(k, t, ["s0", "s1", None][k % 3], 1) for k, t in enumerate(texts)],
                                 "doc_id long, text string, source string, start int")
    placed = packing.pack(docs, capacity=64)
    pieces = packing.piece_texts(docs, placed).toPandas().sort_values(["doc_id", "start"])
    assert pieces.groupby("doc_id").piece.sum().to_dict() == {k: t for k, t in enumerate(texts) if t}
    assert pieces.groupby("sequence_id").tokens.sum().max() <= 64
    pieces["text"] = [texts[k] for k in pieces.doc_id]
    pieces["source"] = [["s0", "s1", None][k % 3] for k in pieces.doc_id]
    assert not pieces.duplicated(["sequence_id", "text"]).any()
    assert not pieces[pieces.source.notna()].duplicated(["sequence_id", "source"]).any()
    assert packing.pack(docs.limit(0)).count() == 0
    assert packing.pack(spark.createDataFrame([(None, "a b", None)] * 3, "doc_id long, text string, source string")).count() == 3


def test_near_copies_are_packed_apart(spark):
    rng = np.random.default_rng(6)
    rows = []
    for group in range(20):
        words = [f"w{x}" for x in rng.integers(0, 10_000, 80)]
        for copy in range(6):
            changed = [*words]
            changed[int(rng.integers(80))] = f"changed{copy}"
            rows.append((len(rows), " ".join(changed), f"s{len(rows)}", group))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copied long")
    placed = packing.pack(docs, capacity=1024).join(docs, "doc_id").toPandas()
    assert len(placed) == len(rows)
    assert not placed.duplicated(["sequence_id", "copied"]).any()
    assert placed.sequence_id.nunique() <= 14  # unlike texts still share


def test_pipeline_keeps_clean_texts_and_survives_odd_ones(spark, data_root, scratch):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").withColumn("form", F.lit(1))
    odd = docs.limit(3).select(F.lit(None).cast("long").alias("doc_id"), *[F.lit(None).cast(t).alias(c) for c, t in docs.dtypes[1:]])
    kept = docs.union(odd).union(docs.limit(20))
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, kept, scratch).write.parquet(f"{scratch}/{k}")
        before, kept = kept, spark.read.parquet(f"{scratch}/{k}")
        assert kept.columns == docs.columns
        if k < 2:
            assert kept.select("doc_id").distinct().count() >= 0.9 * before.select("doc_id").distinct().count()
    assert kept.where("text is null").count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, scratch)
    assert packed.agg(F.sum("tokens")).first()[0] == kept.agg(F.sum(token_count(F.col("text")))).first()[0]
    docs.limit(0).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
