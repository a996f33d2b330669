"""Phrase search against a plain scan of every window."""

from __future__ import annotations

import hashlib
import re
import time

from shelfwise.llm.phrase_index import WINDOW, build_index, contamination, run_contamination, search
from shelfwise.session import run_folder
from shelfwise.sources.tables import read_raw

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def expected(docs, items):
    phrases = {}
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - WINDOW + 1) if w else 0):
            phrases.setdefault(tuple(w[k:k + WINDOW]), set()).add(str(item))
    sizes, out = {len(p) for p in phrases}, []
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for n in sizes:
            for k in range(len(w) - n + 1):
                if items_of := phrases.get(tuple(w[k:k + n])):
                    hit |= set(range(k, k + n))
                    found |= items_of - {"None"}
        out.append((doc_id, len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(),
                    bool(hit) and 20 * len(hit) >= len(w)))
    return sorted(out, key=str)


def rows(df):
    return sorted((tuple(r)[:6] for r in df.collect()), key=str)


def test_matches_plain_scan_on_tables(spark, sf001):
    docs = read_raw(spark, sf001, "documents").select("doc_id", "text").collect()
    items = read_raw(spark, sf001, "benchmark").select("item_id", "text").collect()
    got = rows(run_contamination(spark, sf001))
    assert got == expected(docs, items)
    assert any(r[5] for r in got)


def test_odd_rows(spark):
    phrase = " ".join(f"w{k}" for k in range(20))
    docs = [(1, None), (2, ""), (3, phrase.upper()), (4, "x " * 30 + phrase[:50]), (5, "short item, twice. Short item"),
            (5, "short item, twice. Short item"), (6, "short"), (7, "item " * 500 + phrase), (8, "é ü " + phrase)]
    items = [(1, phrase), (2, "Short ITEM"), (2, phrase), (3, None), (4, ""), (None, "item item"), (10, "é-ü")]
    left = spark.createDataFrame([(*d, "extra") for d in docs], "doc_id long, text string, item string")
    right = spark.createDataFrame(items, "item_id long, text string")
    got = rows(contamination(left, right, run_folder(spark, "t")))
    assert got == expected(docs, items)
    assert rows(contamination(left.limit(0), right, run_folder(spark, "t"))) == []
    assert len(rows(contamination(left, right.limit(0), run_folder(spark, "t")))) == len(docs)


def test_proximity_is_reported_apart(spark):
    docs = spark.createDataFrame([(1, "a b x c d e"), (2, "a b c d e"), (3, "a b x y z x y c d e")], "doc_id long, text string")
    item = spark.createDataFrame([(9, "a b c d e")], "item_id long, text string")
    found = search(build_index(docs, run_folder(spark, "t")), item, slop=1).collect()
    assert {(r.doc_id, r.exact) for r in found} == {(1, False), (2, True)}


def test_items_without_id_and_repetitive_texts(spark):
    """An item without an id marks words and is not named; a long grid of equal words is searched in seconds."""
    same = " ".join(["x"] * 20_000)
    item = spark.createDataFrame([(None, "one two three four"), (5, " ".join(["x"] * 2_000))], "item_id long, text string")
    docs = spark.createDataFrame([(1, "zero one two three four five"), (2, same)], "doc_id long, text string")
    start = time.time()
    rows = {r.doc_id: r for r in contamination(docs, item, run_folder(spark, "t")).collect()}
    assert time.time() - start < 60
    assert (rows[1].n_hit, rows[1].n_items, rows[1].contaminated) == (4, 0, True)
    assert (rows[2].n_hit, rows[2].n_items) == (20_000, 1)
