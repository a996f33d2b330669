"""Removed bytes against a plain count of every 400-byte string."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from shelfwise.llm.repeated_bytes import COMPARED, PASSAGE, remove_repeats, run_remove_repeats
from shelfwise.session import run_folder
from shelfwise.sources.tables import read_raw


def expected(docs):
    texts = [(k, (t or "").encode()) for k, t in docs]
    seen = Counter(hash(t[i:i + PASSAGE]) for _, t in texts for i in range(len(t) - PASSAGE + 1))
    out = []
    for k, t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - PASSAGE + 1):
            if seen[hash(t[i:i + PASSAGE])] > 1:
                gone[i:i + PASSAGE] = b"\1" * PASSAGE
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((k, len(t), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(t, gone) if not g)).hexdigest()))
    return sorted(out, key=str)


def test_tables(spark, sf001):
    docs = read_raw(spark, sf001, "documents").select("doc_id", "text").collect()
    rows = run_remove_repeats(spark, sf001).collect()
    got = sorted((tuple(r)[:5] for r in rows), key=str)
    assert got == expected(docs) and any(r[3] > 1 for r in got)
    whole = dict(map(tuple, docs))
    for r in rows:
        assert r.text == (whole[r.doc_id] or "") if not r.n_removed else len(r.text.encode()) >= r.n_bytes - r.n_removed


@pytest.mark.parametrize("frequent", [1, 3, COMPARED])
def test_odd_rows(spark, frequent):
    rng = random.Random(1)
    line = lambda n: "".join(rng.choices("abcdefgh é", k=n))
    passage = line(450)
    docs = [(1, None), (2, ""), (3, passage), (4, line(90) + passage[20:] + line(500)), (5, passage[:399]), (6, "x" * 1000), (7, "ab" * 199), (8, "ab" * 201),
            (9, line(700)), (9, "other " + line(700)), (10, line(600) + passage[:380] + "!" + passage[:380]), (None, line(410))]
    docs += [(11, docs[8][1])] * 2
    df = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, kept int")
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in remove_repeats(df, run_folder(spark, "t"), frequent=frequent).collect()]
    assert sorted(got, key=str) == expected(docs)
    assert remove_repeats(df.limit(0), run_folder(spark, "t")).count() == 0


def test_frequent_anchors_give_the_same(spark, sf001):
    docs = read_raw(spark, sf001, "documents")
    digest = lambda **more: sorted(map(tuple, remove_repeats(docs, run_folder(spark, "t"), **more).collect()), key=str)
    assert digest(frequent=2) == digest()
