"""Groups of near copies against comparing every pair, for sets that fit their sketch and larger ones."""

from __future__ import annotations

import random
import re

from shelfwise.llm.sketch_groups import near_copies, run_near_copies
from shelfwise.session import run_folder
from shelfwise.sources.tables import read_raw


def expected(docs):
    """Size and smallest linked id of each (id, text)."""
    sets, by = {}, {}
    for doc_id, text in docs:
        w = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
        for shingle in sets[doc_id]:
            by.setdefault(shingle, []).append(doc_id)
    group, seen = {d: {d} for d in sets}, set()
    for together in by.values():
        for i, a in enumerate(together):
            for b in together[:i]:
                if group[a] is not group[b] and (a, b) not in seen:
                    seen.add((a, b))
                    if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                        group[a] |= group[b]
                        for d in group[b]:
                            group[d] = group[a]
    return {d: (len(s), min(group[d]), min(group[d]) == d) for d, s in sets.items()}


def result(df):
    rows = df.collect()
    assert df.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows}


def test_tables(spark, sf001):
    docs = read_raw(spark, sf001, "documents").select("doc_id", "text").collect()
    assert result(run_near_copies(spark, sf001)) == expected(docs)


def test_chains_of_short_and_long_texts(spark):
    """Texts drift away from each other word by word, so that many pairs lie close to the threshold."""
    rng, docs = random.Random(4), [(0, None), (1, ""), (2, " \t\n"), (3, "one"), (4, "ONE"), (5, "a b c d"), (6, "a  b\nc d"), (7, "a " * 9000)]
    for start in range(15):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.choice([30, 90, 250, 900]))]
        for _ in range(25):
            docs.append((len(docs), "shared line of seven words stands here\n" + " ".join(words)))
            for _ in range(max(1, len(words) // 90)):
                words[rng.randrange(len(words))] = f"w{rng.randrange(500)}"
    rng.shuffle(docs)
    df = spark.createDataFrame([(*d, 1, b"x") for d in docs], "doc_id long, text string, n int, sketch binary")
    want = expected(docs)
    assert result(near_copies(df, run_folder(spark, "t"))) == want
    assert 20 < len({c for _, c, _ in want.values()}) < len(docs) - 50
    assert near_copies(df.limit(0), run_folder(spark, "t")).count() == 0


def test_repeated_and_missing_ids(spark):
    """Different texts under one id are each compared, repeated rows share their fate, rows without an id stay."""
    one, two = " ".join(f"a{k}" for k in range(300)), " ".join(f"b{k}" for k in range(300))
    rows = [(5, one), (5, two), (3, one + " end"), (4, two + " end"), (9, two), (9, two), (None, one), (7, "alone")]
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string"), run_folder(spark, "t")).collect()
    got = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found)
    assert got == [(0, 0, True), (3, 3, True), (4, 4, True), (5, 3, False), (5, 4, False), (7, 7, True), (9, 4, False), (9, 4, False)]
