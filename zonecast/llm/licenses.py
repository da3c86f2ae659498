"""Find licence notices in documents by conditional compression.

A text is read as a row of words, so line breaks and comment marks do not matter.
Blocks of it that hold most words of a licence template are compressed once on
their own and once with the template as a raw dictionary.  The pair of block and
template that saves most comes first: the block is compared with the template word
by word, and a notice confirmed there is closed to all templates that save less.
Where a template saves nothing, nothing is compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_GNU_HEADER = (
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {license} as "
    "published by the Free Software Foundation, either version {{version}} of the License, or (at your option) any "
    "later version.")
_CC_HEADER = "This work is licensed under a Creative Commons {terms} {{version}} International License."
# Short names that follow "SPDX-License-Identifier:" or "License:".
_TAGS = {"AGPL": "AGPL-{version}", "Apache": "Apache-{version}", "BSD": "BSD-{version}-Clause", "EPL": "EPL-{version}",
         "GPL": "GPL-{version}", "ISC": "ISC", "LGPL": "LGPL-{version}", "MIT": "MIT", "MPL": "MPL-{version}",
         "Unlicense": "Unlicense"}
# Usual notices of common licences, in one or more wordings; {version} stands for any version number.
_NOTICES = {
    "AGPL": _GNU_HEADER.format(work="program", license="Affero General Public License"),
    "Apache": "Licensed under the Apache License, Version {version}.",
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met:",
            "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    "CC-BY": _CC_HEADER.format(terms="Attribution"),
    "CC-BY-NC": ("Licensed under CC BY-NC {version}.", _CC_HEADER.format(terms="Attribution-NonCommercial")),
    "CC-BY-NC-ND": _CC_HEADER.format(terms="Attribution-NonCommercial-NoDerivatives"),
    "CC-BY-NC-SA": _CC_HEADER.format(terms="Attribution-NonCommercial-ShareAlike"),
    "CC-BY-ND": _CC_HEADER.format(terms="Attribution-NoDerivatives"),
    "CC-BY-SA": ("Licensed under CC BY-SA {version}.", _CC_HEADER.format(terms="Attribution-ShareAlike")),
    "EPL": "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
           "{version}",
    "GPL": ("This work is licensed under the GNU General Public License, version {version}.",
            _GNU_HEADER.format(work="program", license="General Public License")),
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
           "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "LGPL": ("This library is licensed under the GNU Lesser General Public License, version {version}.",
             _GNU_HEADER.format(work="library", license="Lesser General Public License")),
    "MIT": ("Released under the MIT License.", "The MIT License (MIT)"),
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "MPL": "This Source Code Form is subject to the terms of the Mozilla Public License, v. {version}.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}


def _with_tags(name: str, wordings: str | tuple[str, ...]) -> str | tuple[str, ...]:
    if name not in _TAGS:
        return wordings
    own = (wordings,) if isinstance(wordings, str) else wordings
    return (*own, *(f"{label}: {_TAGS[name]}" for label in ("SPDX-License-Identifier", "License")))


TEMPLATES = {name: _with_tags(name, wordings) for name, wordings in _NOTICES.items()}
_WORD = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+(?:-[^\W\d_]+)*")


def _words(text: str) -> list[str]:
    return [w.lower() for w in _WORD.findall(text)]


def _compressor(**settings) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=3, write_content_size=False, **settings)


@dataclass
class _Template:
    license: str
    words: list[str]  # "0" stands for the version
    versioned: bool
    most: int  # changes allowed
    compressor: zstandard.ZstdCompressor


@dataclass
class _Notice:
    first: int  # word, and the one after the last
    end: int
    license: str
    version: str | None
    changes: list[str]
    saving: float


class Scanner:
    """Compares texts with a set of templates."""

    def __init__(self, templates: Mapping[str, str | tuple[str, ...]], most_changes: float) -> None:
        self.plain = _compressor()
        self.known = []
        for name, wordings in templates.items():
            for text in (wordings,) if isinstance(wordings, str) else wordings:
                words = _words(text.replace("{version}", " 0 "))
                known = " ".join(_words(text.replace("{version}", " "))).encode()
                self.known.append(_Template(name, words, "{version}" in text, int(most_changes * len(words)), _compressor(
                    dict_data=zstandard.ZstdCompressionDict(known, dict_type=zstandard.DICT_TYPE_RAWCONTENT))))

    def scan(self, text: str) -> list[tuple]:
        """``line, start, length, license, version, saving, changes`` of each notice, in order."""
        words = _words(text)
        present = set(words)
        ranked = []
        for k, t in enumerate(self.known):
            for lo, hi in self._stretches(words, present, t):
                for block in self._blocks(lo, hi, len(t.words) + t.most):
                    if (gain := self._saved(words[block[0]:block[1]], t)[0]) > 0:
                        ranked.append((-gain, k, block))
        taken, kept = bytearray(len(words)), []
        for _, k, (lo, hi, core, core_end) in sorted(ranked):
            t = self.known[k]
            for a, b in self._free(taken, lo, hi, len(t.words) - t.most):
                for n in self._notices(words, a, b, t):
                    if core <= n.first < core_end:
                        taken[n.first:n.end] = b"\1" * (n.end - n.first)
                        kept.append(n)
        if not kept:
            return []
        at = [m.span() for m in _WORD.finditer(text)]
        rows, line, upto = [], 0, 0
        for n in sorted(kept, key=lambda n: n.first):
            start = at[n.first][0]
            line, upto = line + text.count("\n", upto, start), start
            rows.append((line, start, at[n.end - 1][1] - start, n.license, n.version, n.saving, n.changes))
        return rows

    def _saved(self, words: list[str], t: _Template) -> tuple[int, float]:
        """The bytes that the template saves when the words are compressed, and their share."""
        raw = " ".join(words).encode("utf-8", "replace")
        alone = len(self.plain.compress(raw))
        gain = alone - len(t.compressor.compress(raw))
        return gain, gain / alone

    @staticmethod
    def _blocks(lo: int, hi: int, width: int) -> Iterator[tuple[int, int, int, int]]:
        """Overlapping blocks of a stretch, each with the part of it in which its notices begin.

        A notice is whole in the block that it belongs to; a part of one at a block's edge is left to the next.
        """
        core = lo
        while core < hi:
            last = hi - core <= 3 * width
            core_end = hi if last else core + 2 * width
            yield max(lo, core - width), hi if last else core_end + width, core, core_end
            core = core_end

    @staticmethod
    def _free(taken: bytearray, lo: int, hi: int, least: int) -> list[tuple[int, int]]:
        """The runs of at least ``least`` words between those taken."""
        edges = [lo - 1, *(k for k in range(lo, hi) if taken[k]), hi]
        return [(a + 1, b) for a, b in zip(edges, edges[1:]) if b - a > least]

    @staticmethod
    def _stretches(words: list[str], present: set[str], t: _Template) -> list[tuple[int, int]]:
        """Where the text holds enough of the template's words close together; no notice lies elsewhere."""
        wanted, least = set(t.words), len(t.words) - t.most
        if sum(w in present or t.versioned and w == "0" for w in t.words) < least:
            return []
        hit = np.fromiter((w in wanted or t.versioned and w[0].isdigit() for w in words), dtype=bool, count=len(words))
        width = len(t.words) + t.most
        upto = np.concatenate([[0], np.cumsum(hit)])
        begin = np.arange(len(words))
        begin = begin[upto[np.minimum(begin + width, len(words))] - upto[begin] >= least]
        return [(int(part[0]), min(int(part[-1]) + width, len(words)))
                for part in np.split(begin, np.flatnonzero(np.diff(begin) > width) + 1) if len(part)]

    def _notices(self, words: list[str], lo: int, hi: int, t: _Template) -> Iterator[_Notice]:
        """Each notice in a stretch, from left to right."""
        width = len(t.words) + t.most
        while lo < hi:
            block = words[lo:min(hi, lo + 3 * width)]  # a notice that ends in the last third is left to the next block
            rows = self._compare(block, t)
            costs = [cost for cost, _ in rows[-1]]
            last = len(block) if lo + len(block) == hi else 2 * width
            first = next((j for j in range(1, last + 1) if costs[j] <= t.most), None)
            if first is None:
                lo += width
                continue
            end = min(range(first, min(first + t.most, len(block)) + 1), key=costs.__getitem__)
            start, changes, version = self._changes(block, t, rows, end)
            yield _Notice(lo + start, lo + end, t.license, version, changes, self._saved(block[start:end], t)[1])
            lo += end

    @staticmethod
    def _compare(found: list[str], t: _Template) -> list[list[tuple]]:
        """By template words and found words used: the least changes so far, and the last step there."""
        rows = [[(0, None)] * (len(found) + 1)]  # a notice may begin anywhere
        for i, w in enumerate(t.words):
            any_version, above = t.versioned and w == "0", rows[i]
            row = [(i + 1, "-")]
            for j, f in enumerate(found):
                same = w == f or any_version and f[0].isdigit()
                row.append(min((above[j][0] + (0 if same else 2), "=" if same else "x"),
                               (above[j + 1][0] + 1, "-"), (row[j][0] + 1, "+")))
            rows.append(row)
        return rows

    @staticmethod
    def _changes(found: list[str], t: _Template, rows: list[list[tuple]], j: int) -> tuple[int, list[str], str | None]:
        """The first word of the notice that ends before word ``j``, its changes and its version."""
        i, changes, version = len(t.words), [], None
        while i:
            step = rows[i][j][1]
            if step in ("-", "x"):
                changes.append(f"-{t.words[i - 1]}")
            if step in ("+", "x"):
                changes.append(f"+{found[j - 1]}")
            if step == "=" and t.versioned and t.words[i - 1] == "0":
                version = found[j - 1]
            i, j = i - (step != "+"), j - (step != "-")
        return j, changes[::-1], version


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: Mapping[str, str | tuple[str, ...]] = TEMPLATES, most_changes: float = 0.2) -> DataFrame:
    """``<id_col>, line, license, version, saving, changes, start, length``: a row per licence notice found.

    ``line`` is the line a notice begins in, counted from 0; ``start`` and
    ``length`` give its place in the text in characters.  ``saving`` is the share
    of the notice's compressed size that the template saves.  ``changes`` lists the
    words missing from the template's wording (``-``) and those in their place
    (``+``); a stretch with more than ``most_changes`` times the template's words
    changed is no notice.  A licence may have several wordings.  Null and empty
    texts have no notice.  Repeated rows are reported each.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = Scanner(templates, most_changes)
        for batch in batches:
            found = [(i, *notice) for i, text in zip(batch["id"], batch["text"]) for notice in scanner.scan(text)]
            yield pd.DataFrame(found, columns=[
                "id", "line", "start", "length", "license", "version", "saving", "changes"]).astype({"id": "Int64"})

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where(
        "text is not null").mapInPandas(
        scan, "id long, line int, license string, version string, saving double, changes array<string>, "
              "start int, length int").withColumnRenamed("id", id_col)
