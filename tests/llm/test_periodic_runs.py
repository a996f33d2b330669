"""Runs against a direct search of every period, on small texts that the tests make up."""

from __future__ import annotations

import hashlib
import random
import time

import numpy as np

from shelfwise.llm.periodic_runs import SHORTEST, periodic_runs, run_summary, word_runs


def expected(words, shortest=SHORTEST):
    """Each run as (start, length, smallest period), found by comparing all words one period apart."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - q:
            end = start
            while end < len(words) - q and words[end] == words[end + q]:
                end += 1
            if end - start >= q and end - start + q >= shortest:
                found.setdefault((start, end - start + q), q)
            start = end + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def some_words(rng):
    """Words of a small alphabet, often with a repeating end."""
    n, kinds = rng.choice([0, 1, 11, 12, 40, 90, 250]), rng.choice([1, 2, 3, 6, 80])
    words = [f"w{rng.randrange(kinds)}" for _ in range(n)]
    if n and rng.random() < 0.6:
        start = rng.randrange(n)
        period = 1 + rng.randrange(max(1, (n - start) // 2))
        words = [words[k if k < start else start + (k - start) % period] for k in range(n)]
    return words


def test_all_runs(spark):
    rng = random.Random(8)
    texts = [None, "", " \n ", "One\t" * 30, "à la " * 9] + [rng.choice(" \n\t").join(some_words(rng)) for _ in range(400)]
    df = spark.createDataFrame([(k, t, b"x") for k, t in enumerate(texts)], "doc_id long, text string, runs binary")
    rows = {r.doc_id: r for r in periodic_runs(df).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        words = (text or "").split()
        runs = expected(words)
        assert [tuple(r) for r in rows[k].runs] == runs
        gone = {w for s, n, q in runs for w in range(s + q, s + n)}
        assert rows[k].text == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_summary(spark):
    texts = ["x a b c a b c a b c a b c a b y", "none here", "k " * 12 + "m " * 12]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    rows = [tuple(r) for r in run_summary(df).orderBy("doc_id").collect()]
    assert rows == [
        (0, 1, 1, 14, 3, 4666, sha("1,14,3\n"), sha("x a b c y")),
        (1, 0, None, None, None, None, sha(""), sha("none here")),
        (2, 2, 0, 12, 1, 12000, sha("0,12,1\n12,12,1\n"), sha("k m")),
    ]
    assert run_summary(df.limit(0)).count() == 0


def test_long_repetitions_take_seconds():
    start = time.time()
    assert word_runs([np.zeros(100_000, np.int32)])[0].tolist() == [[0, 100_000, 1]]
    assert word_runs([np.arange(200_000, dtype=np.int32) % 1000])[0].tolist() == [[0, 200_000, 1000]]
    assert time.time() - start < 60
