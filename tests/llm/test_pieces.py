"""Round trips, and best paths against trying every way to cut a word."""

from __future__ import annotations

import tracemalloc

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.llm.pieces import Encoder, decode, default_model, encode, read_vocabulary, run_encode, vocabulary

BYTES = [(f"<0x{b:02X}>", 0.0) for b in range(256)]
TINY = vocabulary([*BYTES, ("▁", -3.5), ("▁a", -2.25), ("a", -2.5), ("b", -3.5), ("ab", -4.25), ("ba", -4.5),
                   ("aba", -6.25), ("▁ab", -5.5), ("é", -4.5), ("<s>", 0.0)], list(range(256)), {265})


def best_score(word: bytes) -> float:
    usable = {p: s for k, (p, s) in enumerate(zip(TINY.pieces, TINY.scores)) if 256 <= k < 265}
    best = [0.0] + [-np.inf] * len(word)
    for end in range(1, len(word) + 1):
        best[end] = max([best[k] + usable[word[k:end]] for k in range(end) if word[k:end] in usable], default=-np.inf)
        if word[end - 1:end] not in usable and word[end - 1] not in "é".encode():
            best[end] = max(best[end], best[end - 1] + TINY.unknown)
    return best[-1]


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text("abcé", max_size=9), min_size=1, max_size=4))
def test_best_path(words):
    text = " ".join(words).encode()
    numbers, counts = Encoder(TINY).encode([text])
    assert Encoder(TINY).decode(numbers, counts) == [text]
    got = sum(TINY.scores[n] if n >= 256 else TINY.unknown for n in numbers)
    assert not text or np.isclose(got, sum(best_score(b" " + w) for w in text.split(b" ")))


@settings(deadline=None, max_examples=200)
@given(st.lists(st.binary(max_size=30), max_size=5))
def test_any_bytes_come_back(texts):
    encoder = Encoder(TINY)
    assert encoder.decode(*encoder.encode(texts)) == texts


def test_memory_of_many_new_words():
    """Made-up words, all different: a text of them needs less than 70 times its size in memory."""
    text = " ".join(f"w{k * 7919 % 1_000_003:06d}" for k in range(500_000)).encode()
    encoder = Encoder(TINY)
    tracemalloc.start()
    try:
        numbers, counts = encoder.encode([text])
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert encoder.decode(numbers, counts) == [text] and peak < 70 * len(text)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "  two  spaces "), (4, "▁ <s> \n\t\U0001f600"), (5, "x" * 50_000), (5, "x" * 50_000), (None, "a")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, pieces int")
    v = read_vocabulary(default_model())
    coded = encode(docs, v)
    assert all(r.restored for r in coded.collect())
    key = lambda r: (str(r[0]), str(r[1]))
    assert sorted(map(tuple, decode(coded, v).collect()), key=key) == sorted(rows, key=key)
    assert encode(docs.limit(0), v).count() == 0


def test_documents_come_back(spark, sf0001):
    got = run_encode(spark, sf0001).selectExpr("min(restored)", "sum(n_pieces)", "sum(size(pieces))").first()
    assert got[0] and got[1] == got[2] > 0
