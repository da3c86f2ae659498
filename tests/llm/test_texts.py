"""Archives, extraction, languages, licences and chat formatting."""

import gzip
import hashlib
import itertools
import json
import textwrap
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from zonecast.llm import chat, extraction, language, licenses, queries, warc


def test_archives_round_trip(spark, scratch):
    long = "<p>été</p>" * 500
    rows = [(1, "http://a/ b\r\nc", long), (2, None, long), (3, "http://c", None), (4, "http://d", ""), (5, "http://e", long),
            (6, "http://f", "short\r\n\r\nWARC/1.1"), (7, "http://g", "short\r\n\r\nWARC/1.1"), (8, "http://h", "x" * 3_000_000)]
    pages = spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, offset int")
    index = warc.write_archives(pages, f"{scratch}/warc")
    got = {r.id: r for r in warc.read_records(index, f"{scratch}/warc").collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        **{i: ("response", None) for i in (3, 4, 5, 6, 7, 8)}, 1: ("revisit", 5), 2: ("revisit", 5)}
    assert all((got[i].payload or b"").decode() == (h or "") for i, _, h in rows if i > 2)
    assert {r.id: r.digest for r in index.collect()} == {i: hashlib.sha1((h or "").encode()).hexdigest() for i, _, h in rows}
    some = warc.read_records(index.where("id in (3, 6)"), f"{scratch}/warc")
    assert sorted(r.id for r in some.collect()) == [3, 6]
    # The files are plain gzip members in a row, and the index lists each of them.
    for name, group in index.toPandas().groupby("archive"):
        with open(f"{scratch}/warc/{name}", "rb") as f:
            raw = f.read()
        assert gzip.decompress(raw).count(b"\r\nWARC-Record-ID: ") == len(group)
        assert group["length"].sum() == len(raw)
    assert warc.write_archives(pages.limit(0), f"{scratch}/none").count() == 0


def test_archived_pages_are_described_once_each(spark, scratch):
    long, other = "<p>été</p>" * 500, "x" * 1000
    rows = [(1, "a", long), (2, "b", long), (2, "c", other), (3, "d", other), (4, "e", None), (5, "f", "s"), (6, "g", "s"), (None, "h", other)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    got = sorted(map(tuple, queries.archive_pages(spark, scratch).collect()), key=str)
    raw = lambda h: (len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest())
    first = {1: 2, (2, "c"): 3, None: 3}
    expected = [(i, *raw(h), *(("revisit", r) if (r := first.get((i, u), first.get(i))) else ("response", None))) for i, u, h in rows]
    assert got == sorted(expected, key=str)


PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style><script>var a="</p>x";</script></head><body>
<header>Site <a href=/>home</a></header><nav><ul><li><a href="/a>b">Menu</a></ul></nav><div class="cookie-notice">We use cookies.</div>
<div id="main"><h1>A &amp; B</h1><p>First <b>bo</b>ld&nbsp; line.<p>Second<br>line &lt;3.</p><table><tr><td>Cell one.<td>Cell two.</table>
<span class="ad">Buy <span>now</span></span> Still here.<form>Name <input></form></div><aside>Side</aside>
<section class="comments"><p>A reader's long comment about the article, which is no part of it at all.</p></section>
<!-- <p>hidden</p> --><footer>&copy; 2024</footer>"""


def test_main_text_of_a_page_without_article():
    assert extraction.main_text(PAGE) == "A & B First bold line. Second line <3. Cell one. Cell two. Still here."
    assert [extraction.main_text(x) for x in (None, "", "<p>", "<nav>x</nav>")] == [""] * 4
    assert extraction.main_text("<article>" + "<p>One two.</p>" * 3000 + "</article>") == " ".join(["One two."] * 3000)


def test_names_of_containers_do_not_hide_the_article():
    page = ('<body class="has-sidebar"><main id="content" class="with-sidebar"><article class="post comments-open"><p>Text one.</p>'
            '</article><article class="comment"><p>A reader writes.</p></article></main>')
    assert extraction.main_text(page) == "Text one."


@pytest.mark.parametrize("name", ["site has-sidebar", "no-sidebar", "fixed-header", "content-sidebar-wrap"])
def test_names_of_layouts_do_not_hide_the_article(name):
    page = (f'<body><div class="{name}"><div class="site-header">Site name.</div><div><article><p>Text one.</p>'
            '<div class="related-posts">Read more.</div><p>Text two.</p></article></div><div class="cookie-notice">We use cookies.</div></div>')
    assert extraction.main_text(page) == "Text one. Text two."


@pytest.mark.parametrize("page, text", [
    ("<article><p title=Bob's>One.</p><p>We don't stop.</p></article>", "One. We don't stop."),
    ('<article><p class="x"">One.</p><p class="y"">Two.</p></article>', "One. Two."),
    ("<article><a title='a > b' href = \"/c>d\">One</a> two.</article>", "One two."),
    ("<form id=f><nav>Menu</nav><article><p>One.</p></article><footer>End</footer></form>", "One."),
    (f"<form><div><p>{'One long text. ' * 9}</p></div></form><div>Menu</div>", ("One long text. " * 9).strip()),
    ('<article class="post share"><p>One.</p></article>', "One."),
    ('<div class="content banner"><p>One.</p></div><div class="banner">Buy.</div>', "One."),
    ('<article class="post ad"><p>Buy.</p></article><article class="comment">No.</article>', ""),
    (f"<article><p>{'One long text. ' * 9}</p><form>Your name <input></form></article>", ("One long text. " * 9).strip()),
    ('<article><header><h1>The title</h1></header><p>One.</p></article>', "The title One."),
])
def test_articles_survive_odd_markup(page, text):
    assert extraction.main_text(page) == text


def test_neighbours_decide_on_unclear_blocks():
    # The same short line is kept between paragraphs and dropped between links.
    paragraph, link = "<p>A sentence that says something.</p>", "<p><a href=/>Elsewhere</a></p>"
    assert "Short line" in extraction.main_text(paragraph * 3 + "<p>Short line</p>" + paragraph * 3)
    assert "Short line" not in extraction.main_text(link * 3 + "<p>Short line</p>" + link * 3)


def test_long_pages_take_time_in_proportion():
    page = "".join(f"<p>Short {k}</p><p>{'A longer text that says something. ' * 3}</p>" for k in range(8000))  # 1 MB
    start = time.monotonic()
    assert len(extraction.main_text(page)) > 800_000
    assert time.monotonic() - start < 20


def test_odd_pages_through_spark(spark):
    pages = spark.createDataFrame([(None,), ("",), ("<nav>x</nav>",), ("<article>Yes &eacute;</article>",)], "html string")
    assert [r[0] for r in pages.select(extraction.extract_text(F.col("html"))).collect()] == ["", "", "", "Yes é"]


def test_minimum_cut_matches_enumeration():
    rng = np.random.default_rng(2)
    for _ in range(60):
        n = int(rng.integers(1, 8))
        surplus = rng.normal(0, 1, n).round(2).tolist()
        edges = {(i, j): float(rng.integers(1, 20)) / 10 for i in range(n) for j in range(i + 1, n) if rng.random() < 0.5}
        cost = lambda label: sum(-s if keep else 0 for s, keep in zip(surplus, label)) + sum(
            w for (i, j), w in edges.items() if label[i] != label[j])
        best = min(map(cost, itertools.product([False, True], repeat=n)))
        assert cost(extraction.minimum_cut(surplus, edges)) == pytest.approx(best)


def test_languages_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").withColumn("score", F.lit("x"))
    held = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    model = language.train(docs.where(~held))
    predict = language.predictor(spark, model)
    right = docs.where(held & F.col("lang").isNotNull() & (F.length("text") > 100)).select(
        F.avg((predict(F.col("text"))["lang"] == F.col("lang")).cast("int"))).first()[0]
    assert right >= 0.98
    # The probabilities of what may follow a context add up to nearly one; letters never seen have the rest.
    letters = [c for c in map(chr, range(0x110000)) if c.isalpha() and c == c.lower()[0]] + [" "]
    follows = np.concatenate([language.runs_of(np.array([*map(ord, "the" + c)]), 4) for c in letters if ord(c) < 0x600], axis=1)
    assert np.exp(model.log_probabilities(follows)).sum(axis=0) == pytest.approx(1, abs=0.01)
    odd = model.predict([None, "", "12 %", "zxqj wvkq qqzx jjkw " * 30, "a" * 3_000_000])
    assert odd.lang.tolist()[:3] == ["und"] * 3 and odd.score.tolist()[:3] == [0, 0, 0]
    assert not odd.accepted[:4].any() and odd.score.between(0, 1).all()
    nothing = language.train(docs.limit(0))
    assert docs.limit(5).select(language.predictor(spark, nothing)(F.col("text"))["lang"]).distinct().collect()[0][0] == "und"


def plain_kneser_ney(texts, order):
    """The probability of a letter after others, from interpolated Kneser-Ney counts in dictionaries."""
    padded = [" " * (order - 1) + " ".join(t.split()) + " " for t in texts]
    counts = [Counter(t[i:i + order] for t in padded for i in range(len(t) - order + 1))]
    for _ in range(order - 1):
        counts.insert(0, Counter(g[1:] for g in counts[0]))

    def probability(gram):
        if not gram:
            return 1 / language.LETTERS
        own = counts[len(gram) - 1]
        once, twice = (sum(n == k for n in own.values()) for k in (1, 2))
        discount = min(0.95, max(0.05, once / max(1, once + 2 * twice)))
        after = [n for g, n in own.items() if g[:-1] == gram[:-1]]
        if not after:
            return probability(gram[1:])
        return (max(0, own[gram] - discount) + discount * len(after) * probability(gram[1:])) / sum(after)
    return probability


def test_probabilities_match_plain_counts(spark):
    # Made-up words; a text's hash decides whether it is counted or used to calibrate.
    rng = np.random.default_rng(7)
    texts = [" ".join("".join(rng.choice(list("abcdé"), 3)) for _ in range(6)) for _ in range(40)]
    table = spark.createDataFrame([(t, "x") for t in texts], "text string, lang string")
    model = language.train(table)
    counted = [r.text for r in table.where(F.pmod(F.xxhash64("text"), F.lit(10)) != 0).collect()]
    plain = plain_kneser_ney(counted, 4)
    for gram in ["abcd", " abc", "  ab", "zzab", "abz ", "éabé", texts[0][:4]]:
        got = np.exp(model.log_probabilities(language.runs_of(np.array([*map(ord, gram)]), 4)))[0, 0]
        assert got == pytest.approx(plain(gram), rel=1e-4)


def test_scripts_with_thousands_of_letters_keep_them_all(spark):
    # Two made-up languages share their 40 frequent signs; each has 3,000 rare ones of its own.
    rng = np.random.default_rng(9)
    signs = [chr(0x4E00 + k) for k in range(6040)]
    def text(own):
        rare = rng.integers(0, 3000, 30) + 40 + 3000 * own
        return "".join(x for k in rare for x in (*(signs[j] for j in rng.integers(0, 40, 4)), signs[k]))
    model = language.train(spark.createDataFrame([(text(k % 2), "xy"[k % 2]) for k in range(1600)], "text string, lang string"))
    assert model.predict([text(k % 2) for k in range(200)]).lang.tolist() == ["x", "y"] * 100


def test_only_the_lowest_hashes_are_ranked(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("lang"), F.xxhash64("id").alias("key"))
    keys = rows.toPandas().groupby("lang").key.apply(sorted)
    assert language._lowest_keys(rows.union(rows), 200) == {x: keys[x][199] for x in "ab"}
    assert language._lowest_keys(rows, 10_000) == {x: keys[x][-1] for x in "ab"}


def test_one_odd_labelled_text_leaves_rejection_on(spark):
    # Made-up words of two languages; one text has the wrong label, and one is junk.
    rng = np.random.default_rng(8)
    text = lambda letters: " ".join("".join(rng.choice(list(letters), 4)) for _ in range(80))
    rows = [(text("abcde"), "x") for _ in range(300)] + [(text("vwxyz"), "y") for _ in range(300)]
    odd = spark.createDataFrame([(text("vwxyz"),) for _ in range(60)] + [("klmn opqr " * 40,)], "text string").where(
        F.pmod(F.xxhash64("text"), F.lit(10)) == 0).limit(1).withColumn("lang", F.lit("x"))
    model = language.train(spark.createDataFrame(rows, "text string, lang string").union(odd))
    assert odd.count() == 1 and model.tolerance.tolist() == [9.0, 9.0]
    assert model.predict([text("abcde"), text("vwxyz"), text("fghijklmn")]).accepted.tolist() == [True, True, False]


def test_license_notices(spark):
    text = ("Some prose.\nThis file is licensed under the Apache License, Version 2.0. See the file.\r\n"
            "This work is licensed under the GNU General Public Licence, version 3.\nHer driving license is new.")
    docs = spark.createDataFrame([(1, text, "x"), (2, None, "x"), (3, "", "x"), (None, "Released under the MIT License.", "x")],
                                 "doc_id long, text string, license string")
    got = {(r.doc_id, r.line): r for r in licenses.scan_licenses(docs).collect()}
    assert {k: (r.license, r.version, r.changes) for k, r in got.items()} == {
        (1, 1): ("Apache", "2.0", []), (1, 2): ("GPL", "3", ["-license", "+licence"]), (None, 0): ("MIT", None, [])}


def test_only_templates_that_save_bytes_are_compared(monkeypatch):
    text = "Released under the MIT License. " + licenses._GNU_HEADER.format(
        work="program", license="Affero General Public License").format(version=3)
    scanner = licenses.Scanner(licenses.TEMPLATES, 0.2)
    assert [x[3] for x in scanner.scan(text)] == ["MIT", "AGPL"]
    compared = []
    compare = scanner._compare
    monkeypatch.setattr(scanner, "_compare", lambda found, t: compared.append(t.license) or compare(found, t))
    scanner.scan(text)
    assert compared[0] == "AGPL" and not {"GPL", "LGPL"} & set(compared)  # their words are taken by the better template
    monkeypatch.setattr(scanner, "plain", type("Flat", (), {"compress": lambda self, raw: b"x"})())
    assert scanner.scan(text) == []


def test_license_notices_in_long_and_wrapped_lines():
    scan = licenses.Scanner(licenses.TEMPLATES, 0.2).scan
    prose = " ".join(f"word{chr(97 + k % 26)} under the" for k in range(3000))
    mit = licenses.TEMPLATES["MIT-text"]
    text = f"{prose} {mit} {prose} Released under the MIT License. Licensed under the Apache License, Version 2.0. {prose}"
    got = scan(text)
    assert [(x[3], x[4], x[6]) for x in got] == [("MIT-text", None, []), ("MIT", None, []), ("Apache", "2.0", [])]
    assert text[got[0][1]:][:got[0][2]] == mit
    wrapped = "\n".join(["int x;", *(f" * {line}" for line in textwrap.wrap(mit, 70))])
    assert [(x[0], x[3], x[6]) for x in scan(wrapped)] == [(1, "MIT-text", [])]
    many = scan(f"{mit}\n" * 50)
    assert [(x[0], x[6]) for x in many] == [(k, []) for k in range(50)]


@pytest.mark.parametrize("license_, version, header", [
    ("GPL", "2", """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version."""),
    ("LGPL", "2.1", """ * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version."""),
    ("AGPL", "3", """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU Affero General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""),
    ("MPL", "2.0", """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"""),
    ("Apache", "2.0", """   Licensed under the Apache License, Version 2.0 (the "License");
   you may not use this file except in compliance with the License."""),
    ("BSD", None, """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""),
    ("MIT", None, "SPDX-License-Identifier: MIT"),
    ("MIT", None, "The MIT License (MIT)"),
    ("Apache", "2.0", "License: Apache-2.0"),
    ("BSD", "3", "// SPDX-License-Identifier: BSD-3-Clause"),
    ("GPL", "2.0", "/* SPDX-License-Identifier: GPL-2.0 */"),
    ("ISC", None, """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""),
    ("Unlicense", None, "This is free and unencumbered software released into the public domain."),
    ("EPL", "2.0", """ * This program and the accompanying materials are made available under the
 * terms of the Eclipse Public License 2.0 which is available at"""),
    ("CC-BY-NC-SA", "4.0", """This work is licensed under a Creative Commons
Attribution-NonCommercial-ShareAlike 4.0 International License."""),
])
def test_published_license_headers(license_, version, header):
    got = licenses.Scanner(licenses.TEMPLATES, 0.2).scan(f"Some file.\n{header}\nMore text.")
    assert [(x[0], x[3], x[4], x[6]) for x in got] == [(1, license_, version, [])]


def test_chat_items(spark):
    # Turns and tools are made up for the test.
    call = lambda id_, name, args: {"id": id_, "name": name, "arguments": args}
    turns = spark.createDataFrame([
        (1, 0, "user", "Weather?", None, None, 9),
        (1, 1, "assistant", "", [call("b", "weather", '{"city": "Rome", "days": 2}'), call("a", "weather", '{"days": "x", "z": 1}')], None, 9),
        (1, 2, "user", "And?", None, None, 9),
        (1, 3, "tool", "sunny", None, "b", 9),
        (2, 0, None, None, [call("c", "nothing", "[1]")], None, 9),
        (2, None, "tool", None, None, "zz", 9)],
        "conv_id long, turn long, role string, text string, tool_calls array<struct<id:string,name:string,arguments:string>>, "
        "tool_call_id string, errors int")
    tools = spark.createDataFrame([("weather", json.dumps({
        "required": ["city"], "properties": {"city": {"type": "string"}, "days": {"type": "integer"}}}))],
        "name string, parameters string")
    got = [(r.conv_id, r.position, r.item, r.errors) for r in chat.format_conversations(turns, tools).orderBy(
        "conv_id", "position").collect()]
    assert got[:5] == [
        (1, 1, '{"content":"Weather?","role":"user","type":"message"}', []),
        (1, 2, '{"arguments":{"city":"Rome","days":2},"call_id":"b","name":"weather","type":"function_call"}', []),
        (1, 3, '{"arguments":{"days":"x","z":1},"call_id":"a","name":"weather","type":"function_call"}',
         ["no answer", "missing city", "type days"]),
        (1, 4, '{"call_id":"b","output":"sunny","type":"function_call_output"}', []),
        (1, 5, '{"content":"And?","role":"user","type":"message"}', [])]
    assert sorted(x[3] for x in got[5:]) == [["no answer", "unknown tool", "arguments are no object"], ["no call"]]
    assert "Python" not in chat.format_conversations(turns, tools)._jdf.queryExecution().toString()
    assert chat.format_conversations(turns.limit(0), tools.limit(0)).count() == 0


@pytest.mark.parametrize("rules, arguments, errors", [
    ({"properties": {"a": {"type": "string"}}}, {"a": "x", "b": 1}, []),
    ({"properties": {"a": {"type": "string"}}, "additionalProperties": True}, {"b": 1}, []),
    ({"properties": {"a": {"type": "string"}}, "additionalProperties": False}, {"a": "x", "b": 1}, ["unknown b"]),
    ({"properties": {"a": {"type": "integer"}}}, {"a": 2.0}, []),
    ({"properties": {"a": {"type": "integer"}}}, {"a": 2.5}, ["type a"]),
    ({"properties": {"a": {"type": "integer"}}}, {"a": "2"}, ["type a"]),
    ({"properties": {"a": {"type": ["string", "null"]}}}, {"a": None}, []),
    ({"properties": {"a": {"type": ["string", "null"]}}}, {"a": 1}, ["type a"]),
    ({"properties": {"a": {"enum": ["x", 2, None]}}}, {"a": 2.0}, []),
    ({"properties": {"a": {"enum": ["x", 2]}, "b": {"enum": ["2"]}}}, {"a": "y", "b": 2}, ["value a", "value b"]),
    ({"properties": {"a": {"minimum": 1, "maximum": 3}}}, {"a": 3}, []),
    ({"properties": {"a": {"minimum": 1}, "b": {"maximum": 3}, "c": {"exclusiveMinimum": 1}}}, {"a": 0.5, "b": 4, "c": 1},
     ["limit a", "limit b", "limit c"]),
    ({"properties": {"a": {"type": "array"}, "b": {"type": "object"}, "c": {"type": "boolean"}}}, {"a": [1], "b": {}, "c": 0}, ["type c"]),
    ({"required": ["a", "b"]}, {"a": None}, ["missing b"]),
    ({}, {"a": 1}, []),
])
def test_arguments_under_a_schema(spark, rules, arguments, errors):
    row = spark.createDataFrame([(json.dumps(arguments), json.dumps(rules))], "arguments string, rules string")
    assert row.select(chat.argument_errors(F.col("arguments"), F.from_json("rules", chat.SCHEMA))).first()[0] == errors
