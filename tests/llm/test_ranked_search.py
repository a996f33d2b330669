"""Rankings against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from shelfwise.llm import ranked_search
from shelfwise.llm.ranked_search import bounds, build_index, run_search, search
from shelfwise.session import run_folder
from shelfwise.sources.tables import read_raw


def terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def expected(docs, items, best=50):
    counted = [(d, Counter(terms(t))) for d, t in docs]
    counted = [(d, c, c.total()) for d, c in counted if c]
    held, total = len(counted), sum(n for *_, n in counted)
    holders = Counter(t for _, c, _ in counted for t in c)
    out = []
    for item, text in set(items):
        scores = []
        for d, c, n in counted:
            length = 50 + 50 * n * held // total
            score = sum(math.floor(1000 * math.log((2 * held + 2) / (2 * holders[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 20 * length))
                        for t in set(terms(text)) if t in c)
            if score > 0 and d is not None:
                scores.append((-score, d))
        out += [(item, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:best], 1)]
    return sorted(out, key=repr)


def test_tables(spark, sf001):
    docs = read_raw(spark, sf001, "documents").select("doc_id", "text").collect()
    items = read_raw(spark, sf001, "benchmark").select("item_id", "text").collect()
    assert sorted((tuple(r) for r in run_search(spark, sf001).collect()), key=repr) == expected([tuple(r) for r in docs], [tuple(r) for r in items])


def test_many_shards_and_odd_rows(spark, monkeypatch):
    """Small shards and blocks, ties, repeated rows and rows without text or id."""
    monkeypatch.setattr(ranked_search, "BLOCK_ITEMS", 7)
    rng = random.Random(2)
    word = lambda: f"w{int(rng.paretovariate(0.7)) % 300}"
    docs = [(k, " ".join(word() for _ in range(rng.choice([1, 5, 40, 200])))) for k in range(600)]
    docs += [(900 - k, "Same TEXT é1, w1") for k in range(60)] + [(7, docs[7][1])] * 3 + [(950, None), (951, ""), (952, "..."), (None, "w1 w2 w3")]
    items = [(k, " ".join(word() for _ in range(12))) for k in range(20)] + [(30, "same text É1 é1"), (31, None), (32, "unknown"), (None, "w5 w6"), (3, "w9")]
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, terms string").repartition(5)
    asked = spark.createDataFrame(items + items[:3], "item_id int, text string")
    folder = run_folder(spark, "t")
    index = build_index(df, folder)
    got = sorted((tuple(r) for r in search(index, asked, folder).collect()), key=repr)
    assert got == expected(docs, items)
    empty = run_folder(spark, "t")
    assert search(build_index(df.limit(0), empty), asked, empty).count() == 0


def test_pair_bounds_hold_and_are_tighter():
    rng = np.random.default_rng(1)
    impact = rng.integers(0, 100, (8, 40)) * (rng.random((8, 40)) < 0.5)
    joint = np.array([np.where((impact > 0) & (row > 0), impact + row, 0).max(axis=1) for row in impact])
    maxima = impact.max(axis=1).tolist()
    found = bounds(maxima, [0, 1, 2, 3, 4, 5, -1, -1], joint)
    for k in range(9):
        assert impact[:k].sum(axis=0).max(initial=0) <= found[k] <= sum(maxima[:k])
    assert found[6] < sum(maxima[:6])
