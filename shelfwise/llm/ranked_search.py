"""Ranked lexical search with MaxScore, its bounds tightened by pairs of terms.

The documents are indexed in shards of a few megabytes of text, each one row of a
parquet table. For every term a shard lists the documents that hold it and how
much an occurrence there is worth. For each pair of the corpus's most common
terms it also stores the greatest joint impact of the documents that hold both.

A search keeps the k best documents found so far. The terms that together cannot
lift a document among them never bring up candidates; they are only looked up for
those that the other terms found. Adding up the terms' own maxima overstates that
bound, as the best document for one common word is rarely the best for another, so
the stored maxima of pairs take the place of their sums.

Impacts are whole numbers, so scores do not depend on the order of adding.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shelfwise.llm.text import alnum_words, chunks
from shelfwise.session import run_folder
from shelfwise.sources.tables import read_raw

BEST = 50
SHARD_BYTES = 8 << 20
#: Common terms whose pairs have joint maxima.
COMMON = 64
#: Terms and items of the questions that are sent to the shards at once.
BLOCK_TERMS, BLOCK_ITEMS = 200_000, 4_096

_POSTINGS = "doc_ids array<bigint>, words binary, terms binary, ends binary, docs binary, counts binary, held bigint, total bigint, top array<binary>"
_SHARD = "doc_ids array<bigint>, terms binary, ends binary, docs binary, worth binary, joint binary"


@dataclass
class Index:
    """The shards and what is true of the whole corpus."""

    shards: DataFrame
    documents: int
    common: list[bytes]


def _postings(documents: DataFrame) -> DataFrame:
    """Shards with the documents of each term and how often they hold it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in chunks(batches, "text", SHARD_BYTES):
            words = [alnum_words(t) for t in texts]
            sizes = np.array([len(w) for w in words])
            coded = pa.array([x for w in words for x in w], pa.large_binary()).dictionary_encode()
            place = coded.indices.to_numpy().astype(np.int64) * len(texts) + np.repeat(np.arange(len(texts)), sizes)
            place, counts = np.unique(place, return_counts=True)
            holders = np.bincount(place // len(texts), minlength=len(coded.dictionary))
            terms = coded.dictionary.to_pylist()
            yield pa.RecordBatch.from_pydict({
                "doc_ids": pa.array([rows.column(0).to_pylist()], pa.list_(pa.int64())),
                "words": [sizes.astype(np.int32).tobytes()], "terms": [b" ".join(terms)],
                "ends": [np.cumsum(holders).astype(np.int32).tobytes()],
                "docs": [(place % len(texts)).astype(np.int32).tobytes()], "counts": [counts.astype(np.int32).tobytes()],
                "held": [int((sizes > 0).sum())], "total": [int(sizes.sum())],
                "top": pa.array([[terms[k] for k in np.argsort(-holders, kind="stable")[:COMMON]]], pa.list_(pa.binary()))})

    return documents.mapInArrow(run, _POSTINGS)


def _lists(shard: dict, wanted: list[bytes]) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Places of the wanted terms in the shard's vocabulary (-1: absent) and where each term's list begins and ends."""
    ends = np.frombuffer(shard["ends"], np.int32)
    known = dict(zip(shard["terms"].split(b" "), range(len(ends))))
    return [known.get(t, -1) for t in wanted], np.concatenate([[0], ends[:-1]]), ends


def _weights(shards: DataFrame, terms: list[bytes], documents: int) -> np.ndarray:
    """Weight of each term, from the number of documents that hold it."""
    sent = shards.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders = np.zeros(len(sent.value), np.int64)
        for batch in batches:
            for shard in batch.to_pylist():
                places, begins, ends = _lists(shard, sent.value)
                own = np.array(places)
                holders[own >= 0] += (ends - begins)[own[own >= 0]]
        there = np.flatnonzero(holders)
        yield pa.RecordBatch.from_pydict({"term": there, "holders": holders[there]})

    found = shards.select("terms", "ends").mapInArrow(run, "term bigint, holders bigint").groupBy("term").agg(F.sum("holders")).toArrow()
    weights = np.zeros(len(terms), np.int64)
    for term, holders in zip(found.column(0).to_pylist(), found.column(1).to_pylist()):
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))
    sent.destroy()
    return weights


def build_index(documents: DataFrame, folder: str, doc_id: str = "doc_id", text: str = "text") -> Index:
    """Indexes all documents below ``folder``, which all executors must share.

    Terms are runs of ASCII letters and digits and of other characters beyond ASCII; only A-Z are
    lower-cased. A null text has none. Repeated rows count as documents of their own. Rows without
    an id count in the statistics and are never found. Other columns are not read.
    """
    spark = documents.sparkSession
    _postings(documents.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))).write.parquet(f"{folder}/postings")
    postings = spark.read.parquet(f"{folder}/postings")
    held, total = postings.agg(F.coalesce(F.sum("held"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))).first()
    # A term is common if it is among the most frequent ones of most shards.
    common = [bytes(r.term) for r in postings.select(F.explode("top").alias("term")).groupBy("term").count()
              .orderBy(F.desc("count"), "term").limit(COMMON).collect()]
    weights = _weights(postings, common, held)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                docs, counts = np.frombuffer(shard["docs"], np.int32), np.frombuffer(shard["counts"], np.int32).astype(np.int64)
                length = 50 + 50 * np.frombuffer(shard["words"], np.int32).astype(np.int64) * held // max(total, 1)
                worth = 1_000_000_000 * counts // (1000 * counts + 20 * length[docs])
                places, begins, ends = _lists(shard, common)
                impact = np.zeros((len(common), len(length)), np.int64)
                for row, weight, k in zip(impact, weights, places):
                    if k >= 0:
                        row[docs[begins[k]:ends[k]]] = weight * worth[begins[k]:ends[k]]
                joint = np.array([np.where((impact > 0) & (row > 0), impact + row, 0).max(axis=1) for row in impact], np.int64)
                yield pa.RecordBatch.from_pydict({
                    "doc_ids": pa.array([shard["doc_ids"]], pa.list_(pa.int64())), "terms": [shard["terms"]], "ends": [shard["ends"]],
                    "docs": [shard["docs"]], "worth": [worth.astype(np.int32).tobytes()], "joint": [joint.tobytes()]})

    postings.select("doc_ids", "words", "terms", "ends", "docs", "counts").mapInArrow(finish, _SHARD).write.parquet(f"{folder}/shards")
    return Index(spark.read.parquet(f"{folder}/shards"), held, common)


def bounds(maxima: list[int], common: list[int], joint: np.ndarray) -> list[int]:
    """What the first 0, 1, 2, ... terms can add to a document at most.

    ``common`` holds each term's row in ``joint``, or -1. A document that holds two common terms
    gets no more from them than their joint maximum; one that holds either gets no more than its own.
    """
    out, single = [0], {}
    for k, (own, row) in enumerate(zip(maxima, common)):
        saved, partner = 0, None
        if row >= 0:
            for other, (value, other_row) in single.items():
                gain = own + value - max(own, value, int(joint[row, other_row]))
                if gain > saved:
                    saved, partner = gain, other
            if partner is None:
                single[k] = own, row
            else:
                del single[partner]
        out.append(out[-1] + own - saved)
    return out


def best_in_shard(shard: dict, terms: list[bytes], weights: np.ndarray, items: list[np.ndarray], common: dict[bytes, int],
                  scores: np.ndarray, found: np.ndarray) -> None:
    """Merges a shard's documents into each item's best so far (``scores`` and ``found``, best first)."""
    places, begins, ends = _lists(shard, terms)
    docs, worth = np.frombuffer(shard["docs"], np.int32), np.frombuffer(shard["worth"], np.int32).astype(np.int64)
    ids = np.array([-1 if i is None else i for i in shard["doc_ids"]], np.int64)
    named = np.array([i is not None for i in shard["doc_ids"]])
    joint = np.frombuffer(shard["joint"], np.int64).reshape(len(common), len(common))
    holders = [docs[begins[k]:ends[k]] if k >= 0 else docs[:0] for k in places]
    impacts = [weight * worth[begins[k]:ends[k]] if k >= 0 else worth[:0] for k, weight in zip(places, weights)]
    maxima = [int(i.max()) if len(i) else 0 for i in impacts]
    rows = [common.get(t, -1) for t in terms]
    for n, item in enumerate(items):
        own = sorted((t for t in item.tolist() if maxima[t]), key=lambda t: maxima[t])
        least = int(scores[n, -1])
        limit = bounds([maxima[t] for t in own], [rows[t] for t in own], joint)
        optional = max(k for k, most in enumerate(limit) if most < max(least, 1))
        if optional == len(own):
            continue
        total = np.zeros(len(ids), np.int64)
        for t in own[optional:]:
            total[holders[t]] += impacts[t]
        candidates = np.flatnonzero((total > 0) & named)
        for k in range(optional - 1, -1, -1):
            candidates = candidates[total[candidates] + limit[k + 1] >= least]
            if not len(candidates):
                break
            t = own[k]
            at = np.minimum(np.searchsorted(holders[t], candidates), len(holders[t]) - 1)
            total[candidates] += np.where(holders[t][at] == candidates, impacts[t][at], 0)
        candidates = candidates[total[candidates] >= least]
        score, doc = np.concatenate([scores[n], total[candidates]]), np.concatenate([found[n], ids[candidates]])
        first = np.lexsort((doc, -score))[:scores.shape[1]]
        scores[n], found[n] = score[first], doc[first]


def search(index: Index, questions: DataFrame, folder: str, item_id: str = "item_id", text: str = "text", best: int = BEST) -> DataFrame:
    """The ``best`` highest-scoring documents of each question: item_id, rank, doc_id, score.

    Only scores above 0 count, and equal ones are ranked by doc_id. A repeated question is asked once;
    different texts under one id are ranked each on its own. A question without terms finds nothing.
    Questions are asked in blocks of bounded size, one block after another.
    """
    spark = questions.sparkSession
    kind = questions.schema[item_id].dataType

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in chunks(batches):
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array([sorted(set(alnum_words(t))) for t in texts], pa.list_(pa.binary()))], ["item_id", "terms"])

    questions.select(F.col(item_id).alias("item_id"), F.col(text).alias("text")).distinct() \
        .mapInArrow(split, f"item_id {kind.simpleString()}, terms array<binary>") \
        .withColumn("item", F.monotonically_increasing_id()).write.parquet(f"{folder}/items")
    items = spark.read.parquet(f"{folder}/items")
    count, words = items.agg(F.count("*"), F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()
    blocks = max(-(-count // BLOCK_ITEMS), -(-words // BLOCK_TERMS), 1)
    common = {t: k for k, t in enumerate(index.common)}
    for block in range(blocks):
        asked = items.where((F.pmod(F.xxhash64("item"), F.lit(blocks)) == block) & (F.size("terms") > 0)).select("item", "terms").collect()
        terms = sorted({bytes(t) for r in asked for t in r.terms})
        number = {t: k for k, t in enumerate(terms)}
        own = [np.array([number[bytes(t)] for t in r.terms]) for r in asked]
        sent = spark.sparkContext.broadcast((terms, _weights(index.shards, terms, index.documents), np.array([r.item for r in asked], np.int64), own))

        def look(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            terms, weights, names, own = sent.value
            scores, found = np.zeros((len(own), best), np.int64), np.full((len(own), best), np.iinfo(np.int64).max)
            for batch in batches:
                for k in range(batch.num_rows):
                    best_in_shard(batch.slice(k, 1).to_pylist()[0], terms, weights, own, common, scores, found)
            n, k = np.nonzero(scores)
            yield pa.RecordBatch.from_pydict({"item": names[n], "doc_id": found[n, k], "score": scores[n, k]})

        index.shards.mapInArrow(look, "item bigint, doc_id bigint, score bigint").write.parquet(f"{folder}/found/block={block}")
        sent.destroy()
    order = W.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = spark.read.parquet(f"{folder}/found").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(items, "item").select("item_id", "rank", "doc_id", "score")


def run_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    folder = run_folder(spark, "ranked-search")
    return search(build_index(read_raw(spark, source_dir, "documents"), folder), read_raw(spark, source_dir, "benchmark"), folder)
