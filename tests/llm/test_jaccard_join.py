"""Components against comparing every pair."""

from __future__ import annotations

import random
import re

from shelfwise.llm.jaccard_join import run_similar_groups, similar_groups
from shelfwise.session import run_folder
from shelfwise.sources.tables import read_raw


def expected(docs):
    sets = {}
    for doc_id, text in docs:
        w = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    label, by = {d: d for d in sets}, {}
    for d, s in sets.items():
        for x in s:
            by.setdefault(x, []).append(d)

    def top(d):
        while label[d] != d:
            d = label[d]
        return d

    seen = set()
    for group in by.values():
        for i, a in enumerate(group):
            for b in group[:i]:
                if (a, b) not in seen:
                    seen.add((a, b))
                    if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                        low, high = sorted((top(a), top(b)))
                        label[high] = low
    return {d: (len(s), top(d)) for d, s in sets.items()}


def result(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_tables(spark, sf001):
    docs = read_raw(spark, sf001, "documents").select("doc_id", "text").collect()
    assert result(run_similar_groups(spark, sf001)) == expected(docs)


def test_chains_and_odd_rows(spark):
    """Texts drift away from each other word by word, so that links lie at the threshold and between hubs."""
    rng, docs = random.Random(3), [(0, None), (1, ""), (2, " \t\n"), (3, "one"), (4, "ONE"), (5, "a b c d"), (6, "a  b\nc d"), (7, "a " * 9000)]
    for start in range(12):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice([12, 40, 90]))]
        for _ in range(30):
            docs.append((len(docs), "shared line of seven words stands here\n" + " ".join(words)))
            words[rng.randrange(len(words))] = f"w{rng.randrange(400)}"
            if rng.random() < 0.3:
                words.insert(rng.randrange(len(words)), "new")
    rng.shuffle(docs)
    df = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, n int, hub string")
    want = expected(docs)
    assert result(similar_groups(df, run_folder(spark, "t"))) == want
    assert 20 < len({c for _, c in want.values()}) < len(docs) - 50
    assert similar_groups(df.limit(0), run_folder(spark, "t")).count() == 0


def test_large_groups_need_few_comparisons(spark):
    """Copies of one source are not compared in all pairs, though the first is unlike the others."""
    rng, source = random.Random(5), [f"w{k}" for k in range(200)]
    docs = []
    for doc_id in range(300):
        words = list(source)
        for _ in range(rng.choice([2, 3]) if doc_id else 9):
            words[rng.randrange(200)] = f"new{rng.randrange(10 ** 9)}"
        docs.append((doc_id, " ".join(words)))
    folder = run_folder(spark, "t")
    assert result(similar_groups(spark.createDataFrame(docs, "doc_id long, text string"), folder)) == expected(docs)
    assert spark.read.parquet(f"{folder}/hub-answers").count() < len(docs)
