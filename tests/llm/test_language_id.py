"""Accuracy on documents kept from training, and defined results for odd texts."""

from __future__ import annotations

from shelfwise.llm.language_id import identify, run_language_id, train
from shelfwise.sources.tables import read_raw


def test_held_out_accuracy(spark, sf001):
    lang = read_raw(spark, sf001, "documents").select("doc_id", "lang")
    rows = run_language_id(spark, sf001).join(lang, "doc_id").where("held_out AND lang IS NOT NULL").collect()
    assert len(rows) > 150 and sum(r.lang == r.lang_pred for r in rows) > 0.98 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_rare_language(spark):
    """A language with few of many labelled rows is learned, though its words are rarer than all others."""
    rows = [(k, f"{lang}a{k} {lang}b{k % 50} {lang}c", lang) for k in range(6000) for lang in ("en", "fr", "de")]
    rare = [(k, "ეს არის ქართული ტექსტი", "ka") for k in range(6000, 6003)]
    model = train(spark.createDataFrame(rows + rare, "doc_id long, text string, lang string"), documents=100)
    got = identify(spark.createDataFrame([(1, "ქართული ტექსტი"), (2, "frc frb7")], "doc_id long, text string"), model).collect()
    assert {r.doc_id: r.lang_pred for r in got} == {1: "ka", 2: "fr"} and all(r.score > 0.5 for r in got)


def test_odd_rows(spark):
    known = [(1, "the cat and the dog", "en"), (2, "le chat et le chien", "fr"), (3, None, "en"), (4, "no label", None)]
    model = train(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    rows = [(1, None), (2, ""), (3, "12 + 34 = 46 ²"), (4, "THE DOG"), (4, "THE DOG"), (5, "chiens " * 20_000), (6, "日本"), (None, "le")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, score string")
    got = sorted(((r.doc_id or 0, r.lang_pred) for r in identify(docs, model).collect()))
    assert got[:8] == [(0, "fr"), (1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en"), (5, "fr"), (6, got[-1][1])]
    assert got[-1][1] in ("en", "fr")
    assert identify(docs.limit(0), model).count() == 0
    nothing = train(docs.selectExpr("doc_id", "text", "cast(null as string) lang"))
    assert {r.lang_pred for r in identify(docs, nothing).collect()} == {"und"}
