"""What each stage drops, changes and leaves alone."""

from __future__ import annotations

import corpus_pipeline as p
from shelfwise.llm import pieces
from shelfwise.llm.secret_scan import MASK
from shelfwise.sources.tables import read_raw


def test_whole_run(spark, sf001):
    docs = {r.doc_id: r for r in read_raw(spark, sf001, "documents").collect()}
    kept = p.run(spark, sf001)
    texts = {r.doc_id: r.text for r in pieces.decode(kept, pieces.read_vocabulary(pieces.default_model())).collect()}
    assert 0.5 * len(docs) < len(texts) < len(docs)
    changed = {k for k, t in texts.items() if t != docs[k].text}
    assert changed and all(MASK in texts[k] for k in changed) and len(changed) < 0.1 * len(texts)


def test_stages_keep_columns_and_odd_rows(spark, sf0001):
    # The token is made up for the test.
    words = " ".join(f"the word{k}" for k in range(40))
    rows = [(1, words), (1, words), (2, words + " more"), (3, None), (4, ""), (5, "123 456"), (None, "the word with no id"),
            (6, "the token = abcdef0123456789abcdef0123456789 is here")]
    docs = spark.createDataFrame([(*r, "en", None, 7) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    ids = []
    for _, stage in p.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        ids.append(sorted(r.doc_id or 0 for r in docs.collect()))
    assert ids == [[0, 1, 1, 2, 6], [0, 1, 6], [0, 1, 6], [0, 1, 6]]
    assert {r.text for r in docs.collect()} == {words, "the word with no id", f"the {MASK} is here"}
    for _, stage in p.STAGES[:-1]:
        assert stage(spark, docs.limit(0), sf0001).count() == 0


def test_texts_with_one_id_are_judged_apart(spark, sf0001):
    """A clean document stays when another one with its id goes."""
    words = lambda letter: " ".join(f"the {letter} word{k}" for k in range(40))
    rows = [(1, words("a")), (1, words("b")), (1, "123 456"), (2, words("b") + " end")]
    docs = spark.createDataFrame([(*r, "en", None, 7) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = p.keep_one_of_similar(spark, p.keep_known_languages(spark, docs, sf0001), sf0001)
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, words("a")), (1, words("b"))]
