"""URL filter, licence rules and nearest neighbours against plain versions."""

from __future__ import annotations

import re
import time

import numpy as np

from shelfwise.llm.bit_codes import build_index, nearest, run_nearest
from shelfwise.llm.licences import SENTENCES, normalised, recognise, run_licences
from shelfwise.llm.url_filter import RULES, judge, run_url_filter
from shelfwise.session import run_folder
from shelfwise.sources.tables import read_raw
from pyspark.sql import functions as F


def verdict(url, rules):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(h + p), h + p, v) for h, p, v in rules if host and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_urls(spark, sf001):
    urls = {r.page_id: r.url for r in read_raw(spark, sf001, "pages").select("page_id", "url").collect()}
    assert {r.page_id: tuple(r)[1:] for r in run_url_filter(spark, sf001).collect()} == {k: verdict(u, RULES) for k, u in urls.items()}
    odd = [None, "", "no scheme", "http://", "HTTP://A.Example.ORG/es/x?q=/de/", "x://notexample.org/es/", "http://org", "http://com/de/",
           "http://a.com?x=/de/", "ftp://a://b.com/de/", "http://example.org/en/1", "http://a..com/de/\n", "http://example.org/en/" + "1" * 5000]
    pages = spark.createDataFrame([(u, "x", 1) for u in odd * 2], "url string, host string, best int")
    rules = spark.createDataFrame([*RULES, (None, "/", "block"), RULES[0]], "host string, path string, verdict string")
    got = judge(pages, rules).select("url", "host", "path", "rule", "verdict").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(u, *verdict(u, RULES)) for u in odd * 2], key=str)
    assert judge(pages, rules.limit(0)).where("verdict = 'allow' AND rule IS NULL").count() == len(got)


def test_licences(spark, sf001):
    lines = {"MIT": "Released under the MIT License.", "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
             "Apache-2.0": "Licensed under the Apache License, Version 2.0.", "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0."}
    text = {r.doc_id: r.text or "" for r in read_raw(spark, sf001, "documents").select("doc_id", "text").collect()}
    got = {r.doc_id: set(r.licences) for r in run_licences(spark, sf001).collect()}
    assert got == {k: {name for name, line in lines.items() if line in t} for k, t in text.items()} and any(got.values())


def test_licence_texts(spark):
    s = {v: k for k, v in SENTENCES.items()}
    bsd = ["BSD-grant", "BSD-source", "BSD-binary"]
    texts = [None, "", ".\n".join(s[i] for i in [*bsd, "BSD-endorse", "BSD-warranty"]), "; ".join(s[i].upper() for i in [*bsd, "BSD-warranty"]),
             ". ".join(s[i] for i in reversed(bsd)), "# Licensed under\n#  the MIT licence.", "a license. " * 9000, "licensed"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, licences string")
    got = {r.doc_id: r.licences for r in recognise(docs).collect()}
    assert got == {0: [], 1: [], 2: ["BSD-3-Clause"], 3: ["BSD-2-Clause"], 4: [], 5: ["MIT"], 6: [], 7: []}
    known = spark.createDataFrame([(k,) for k in SENTENCES], "s string")
    assert known.where(F.regexp_replace(normalised(F.col("s")), " +", " ") != F.col("s")).count() == 0


def test_licence_notices(spark):
    gnu = ("This {0} is free software{1} you can redistribute it and/or modify\n * it under the terms of the GNU {2}General Public License as published "
           "by\n * the Free Software Foundation{3} either version {4} of the License, or\n * (at your option) any later version.\n")
    texts = {
        gnu.format("program", ":", "", ",", 3): "GPL-3.0", gnu.format("program", ";", "", ";", 2): "GPL-2.0",
        gnu.format("library", ";", "Lesser ", ";", 2.1): "LGPL-2.1", gnu.format("program", ":", "Affero ", ",", 3): "AGPL-3.0",
        "    GNU GENERAL PUBLIC LICENSE\n     Version 3, 29 June 2007\n\n Copyright (C) 2007 Free Software Foundation, Inc.": "GPL-3.0",
        "GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\n": "LGPL-3.0", "Mozilla Public License Version 2.0\n=====\n\n1. Definitions": "MPL-2.0",
        "// This Source Code Form is subject to the terms of the Mozilla Public\n// License, v. 2.0. If a copy of the MPL was not": "MPL-2.0",
        "Copyright (c) A\n\nPermission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, "
        "provided that the above\ncopyright notice and this permission notice appear in all copies.": "ISC",
        "It is licensed under the GNU Affero General Public License v3.": "AGPL-3.0"}
    docs = spark.createDataFrame(list(texts.items()), "text string, want string")
    assert {r.text: r.licences for r in recognise(docs).collect()} == {t: [name] for t, name in texts.items()}
    own = recognise(spark.createDataFrame([("Hello. Use it as you like! Bye.",)], "text string"), sentences={"Use it, as you like": "own-1"}, rules=(("Own", ("own-1",)),))
    assert own.first().licences == ["Own"]


def brute(ids, m, k=5):
    unit = m / np.linalg.norm(m, axis=1, keepdims=True)
    out = {}
    for q in np.flatnonzero(ids % 50 == 0):
        score = unit @ unit[q]
        out[ids[q]] = [ids[j] for j in np.lexsort((ids, -np.round(score, 12))) if ids[j] != ids[q]][:k]
    return out


def test_neighbours(spark, sf001):
    rows = [r for r in read_raw(spark, sf001, "embeddings").collect() if r.embedding]
    want = brute(np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], dtype=float))
    got = {}
    for r in run_nearest(spark, sf001).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got.keys() == want.keys()
    assert sum(len(set(got[q]) & set(want[q])) for q in want) >= 0.99 * sum(map(len, want.values()))


def test_repeated_vectors(spark):
    """Copies of near rows, and other vectors of the same item, take no places from the next items."""
    rng = np.random.default_rng(4)
    items = [(k, rng.standard_normal(8).tolist()) for k in range(40)]
    near = [(k, (np.array(items[0][1]) + 0.01 * k).tolist()) for k in (41, 42)]
    far = [(41, v) for _, v in items[1:4]]
    rows = items + near * 9 + far + items[:1] * 3
    best = {}
    for k, v in rows:
        if k:
            score = np.dot(v, items[0][1]) / np.linalg.norm(v) / np.linalg.norm(items[0][1])
            best[k] = max(score, best.get(k, -2))
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for parts in (1, 4):
        index = build_index(df.repartition(parts), f"{run_folder(spark, 't')}/i", 8)
        got = nearest(index, index.where("id = 0").select("id", "vector"), 8, run_folder(spark, "t")).orderBy("rank").collect()
        assert [(r["rank"], r.vec_id) for r in got] == list(enumerate(sorted(best, key=best.get, reverse=True)[:5], 1))


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0, 0.0]), (3, [2.0, 0.0, 0.0]), (2, [5.0, 0.0, 0.0]), (4, [0.0, 1.0, 0.0]), (5, None), (6, [0.0, 0.0, 0.0]), (7, [nan, 1.0, 1.0]),
            (8, [inf, 1.0, 1.0]), (9, [None, 1.0, 1.0]), (50, [1e-200, 1e-200, 0.0]), (50, [1e-200, 1e-200, 0.0])]
    df = spark.createDataFrame([(*r, 1.0) for r in rows], "vec_id long, embedding array<double>, score double")
    index = build_index(df, f"{run_folder(spark, 't')}/i", 3)
    got = nearest(index, index.where("id % 50 = 0").select("id", "vector"), 3, run_folder(spark, "t")).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id) for r in got] == [(0, 1, 2), (0, 2, 3), (0, 3, 50), (0, 4, 4), (50, 1, 0), (50, 2, 2), (50, 3, 3), (50, 4, 4)]
    empty = build_index(df.limit(0), f"{run_folder(spark, 't')}/i", 3)
    assert nearest(empty, empty.select("id", "vector"), 3, run_folder(spark, "t")).count() == 0


def test_long_rows_of_dots(spark):
    """Tables of contents and odd signs do not stall the search for sentences."""
    texts = ["copyright " + "." * 100_000 + "5", "license " + ".)" * 50_000 + "x", "Text (the end).) Licensed under the MIT License."]
    start = time.time()
    rows = recognise(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert time.time() - start < 30
    assert [r.licences for r in rows] == [[], [], ["MIT"]]
