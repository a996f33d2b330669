"""Benchmark decontamination with a distributed positional inverted index.

The training texts are indexed in shards. A shard covers a few megabytes of
text and is one row of a parquet table: its terms, and for each term the sorted
word positions at which it occurs. Phrases are searched shard by shard: the
positions of a phrase's rarest term, shifted by its offset in the phrase, are
the candidate starts, and the lists of the other terms, from rare to frequent,
are intersected with them. Only shards that hold every term of a phrase do any
work for it, and no list leaves its shard, so frequent words, hot sources and
copied documents need no shuffle at all.

Phrases come from the benchmark in blocks of bounded size; each block is sent to
all shards. Besides exact occurrences the search reports proximity matches, in
which every word lies at most ``slop`` places from where the phrase has it.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shelfwise.llm.text import alnum_words, chunks
from shelfwise.session import run_folder
from shelfwise.sources.tables import read_raw

WINDOW = 13
SLOP = 2
SHARD_BYTES = 8 << 20
#: Words of benchmark text sent to the shards at once.
BLOCK_WORDS = 400_000
#: An item longer than this is cut into overlapping parts, so that blocks stay even.
PART_WORDS = 20_000

INDEX_SCHEMA = "shard string, doc_ids array<bigint>, doc_words array<int>, terms binary, ends binary, places binary"
HIT_SCHEMA = "shard string, doc int, doc_id bigint, item string, first int, last int, exact boolean"


def build_index(documents: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Writes the index of ``documents`` to ``path`` and returns it.

    Every row gets its own entry, so repeated rows and repeated ids are kept
    apart; a null or empty text has no words. Other columns are not read.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for n, (rows, texts) in enumerate(chunks(batches, "text", SHARD_BYTES)):
            ids = defaultdict(itertools.count().__next__)
            lengths, terms = [], []
            for one in texts:
                words = alnum_words(one)
                lengths.append(len(words))
                terms.extend(map(ids.__getitem__, words))
            terms = np.array(terms, dtype=np.int32)
            places = np.argsort(terms, kind="stable").astype(np.uint32)
            ends = np.cumsum(np.bincount(terms, minlength=len(ids))).astype(np.uint32)
            yield pa.RecordBatch.from_pydict({
                "shard": [f"{part}-{n}"],
                "doc_ids": pa.array([rows.column(0).to_pylist()], pa.list_(pa.int64())),
                "doc_words": pa.array([lengths], pa.list_(pa.int32())),
                "terms": [b" ".join(ids)], "ends": [ends.tobytes()], "places": [places.tobytes()],
            })

    picked = documents.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    picked.mapInArrow(index, INDEX_SCHEMA).write.parquet(path)
    return documents.sparkSession.read.parquet(path)


def benchmark_parts(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Words of each benchmark item, long items in overlapping parts: ``item``, ``words``.

    Items without words have no phrases. Those without an id are searched like the others.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in chunks(batches):
            out = []
            for item, one in zip(rows.column(0).to_pylist(), texts):
                words = alnum_words(one)
                step = PART_WORDS - window + 1
                out += [(item, words[k:k + PART_WORDS]) for k in range(0, max(1, len(words) - window + 1), step) if words]
            yield pa.RecordBatch.from_pydict({
                "item": pa.array([x[0] for x in out], pa.string()),
                "words": pa.array([x[1] for x in out], pa.list_(pa.binary())),
            })

    picked = benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
    return picked.mapInArrow(split, "item string, words array<binary>")


class Phrases:
    """Different windows of consecutive words of each item, as a matrix of term numbers (-1 beyond a short item's end)."""

    def __init__(self, parts: list[tuple[str | None, list[bytes]]], window: int):
        ids = defaultdict(itertools.count().__next__)
        self.items, items, rows = list({item for item, _ in parts}), [], []
        number = {item: k for k, item in enumerate(self.items)}
        for item, words in parts:
            terms = np.array([ids[bytes(w)] for w in words], dtype=np.int32)
            if len(terms) < window:
                terms = np.pad(terms, (0, window - len(terms)), constant_values=-1)
            found = np.lib.stride_tricks.sliding_window_view(terms, window)
            rows.append(found)
            items.append(np.full(len(found), number[item], dtype=np.int32))
        once = np.unique(np.column_stack([np.concatenate(items), np.concatenate(rows)]), axis=0)
        self.terms, self.windows, self.item = list(ids), once[:, 1:], once[:, 0]


def matches(shard: dict, phrases: Phrases, slop: int) -> Iterator[tuple[int, int, int, int, bool]]:
    """Occurrences in one shard as (document, item, first word, end, exact), runs of windows merged."""
    ends = np.frombuffer(shard["ends"], np.uint32).astype(np.int64)
    places = np.frombuffer(shard["places"], np.uint32).astype(np.int64)
    if not len(places):
        return
    vocabulary = {term: k for k, term in enumerate(shard["terms"].split(b" "))}
    begins, total = np.concatenate([[0], ends[:-1]]), len(places)
    # Lists one after another: term * total + position is sorted, so one binary search finds a position in a list.
    lists = np.repeat(np.arange(len(ends)), ends - begins) * total + places

    known = np.array([vocabulary.get(t, -1) for t in phrases.terms] + [-2], dtype=np.int64)
    windows = known[phrases.windows]
    keep = np.flatnonzero((windows != -1).all(axis=1))
    if not len(keep):
        return
    windows = windows[keep]
    length = (windows >= 0).sum(axis=1)
    frequency = np.where(windows >= 0, (ends - begins)[windows], np.iinfo(np.int64).max)
    by_rarity = np.argsort(frequency, axis=1, kind="stable")

    every = np.arange(len(windows))
    rarest = windows[every, by_rarity[:, 0]]
    counts = (ends - begins)[rarest]
    which = np.repeat(every, counts)
    listed = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts) + begins[rarest][which]
    starts = places[listed] - by_rarity[which, 0]
    doc_end = np.cumsum(np.array(shard["doc_words"], dtype=np.int64))
    doc = np.searchsorted(doc_end, places[listed], side="right")
    low, high = (doc_end - np.array(shard["doc_words"]))[doc], doc_end[doc]
    inside = (starts >= low) & (starts + length[which] <= high)
    which, starts, doc, low, high = (x[inside] for x in (which, starts, doc, low, high))
    exact = np.ones(len(which), dtype=bool)

    for k in range(1, windows.shape[1]):
        offset = by_rarity[which, k]
        term = windows[which, offset]
        wanted = starts + offset
        at = lambda place: lists[np.minimum(np.searchsorted(lists, term * total + place), total - 1)] - term * total
        over = term < 0
        there = over | (at(wanted) == wanted)
        near = there
        if slop:
            lowest, highest = np.maximum(wanted - slop, low), np.minimum(wanted + slop, high - 1)
            found = at(lowest)
            near = there | ((found >= lowest) & (found <= highest))
        exact &= there
        which, starts, doc, low, high, exact = (x[near] for x in (which, starts, doc, low, high, exact))
        if not len(which):
            return

    item, end = phrases.item[keep][which], starts + length[which]
    order = np.lexsort((starts, doc, item, exact))
    item, starts, end, doc, low, exact = (x[order] for x in (item, starts, end, doc, low, exact))
    new = np.ones(len(item), dtype=bool)
    new[1:] = (item[1:] != item[:-1]) | (doc[1:] != doc[:-1]) | (exact[1:] != exact[:-1]) | (starts[1:] > end[:-1])
    first = np.flatnonzero(new)
    last = np.maximum.reduceat(end, first)
    yield from zip(doc[first].tolist(), item[first].tolist(), (starts - low)[first].tolist(),
                   (last - low[first]).tolist(), exact[first].tolist())


def search(index: DataFrame, benchmark: DataFrame, window: int = WINDOW, slop: int = SLOP) -> DataFrame:
    """Where phrases of ``benchmark`` occur: shard, doc, doc_id, item, first, last, exact.

    ``first`` to ``last`` (exclusive) are word positions within the document.
    """
    spark = index.sparkSession
    parts = benchmark_parts(benchmark, window).withColumn("place", F.xxhash64("item", "words"))
    words = parts.agg(F.sum(F.size("words"))).first()[0] or 0
    blocks = -(-words // BLOCK_WORDS)
    found = []
    for block in range(blocks):
        rows = parts.where(F.pmod("place", F.lit(blocks)) == block).select("item", "words").distinct().collect()
        if not rows:
            continue
        sent = spark.sparkContext.broadcast(Phrases([tuple(r) for r in rows], window))

        def look(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            phrases = sent.value
            for batch in batches:
                for k in range(batch.num_rows):
                    shard = batch.slice(k, 1).to_pylist()[0]
                    hits = [(shard["shard"], doc, shard["doc_ids"][doc], phrases.items[item], *rest)
                            for doc, item, *rest in matches(shard, phrases, slop)]
                    if hits:
                        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*hits), (
                            pa.string(), pa.int32(), pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.bool_()))],
                            ["shard", "doc", "doc_id", "item", "first", "last", "exact"])

        found.append(index.mapInArrow(look, HIT_SCHEMA))
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], HIT_SCHEMA)


def contamination(documents: DataFrame, benchmark: DataFrame, folder: str, doc_id: str = "doc_id") -> DataFrame:
    """One row per document: how much of it repeats benchmark phrases, and whose.

    A document is contaminated when benchmark phrases cover at least a twentieth
    of its words. Items matched only by proximity are counted in ``n_near`` and
    do not contaminate. ``folder`` takes the index and must be shared by all
    executors. Repeated rows each get a row; a document without words has zeros.
    """
    index = build_index(documents, f"{folder}/index", doc_id)
    before = W.partitionBy("shard", "doc").orderBy("first", "last").rowsBetween(W.unboundedPreceding, -1)
    hits = search(index, benchmark).withColumn(
        "covered", F.when(F.col("exact"), F.greatest(F.lit(0), F.col("last") - F.greatest(
            "first", F.coalesce(F.max(F.when(F.col("exact"), F.col("last"))).over(before), F.lit(0))))).otherwise(0)
    ).groupBy("shard", "doc").agg(
        F.sum("covered").alias("n_hit"),
        F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("item")))).alias("items"),
        F.collect_set("item").alias("any_items"),
    )
    words = index.select("shard", F.posexplode(F.arrays_zip("doc_ids", "doc_words")).alias("doc", "d")).select(
        "shard", "doc", F.col("d.doc_ids").alias(doc_id), F.col("d.doc_words").cast("bigint").alias("n_words"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("bigint")
    return words.join(hits, ["shard", "doc"], "left").select(
        doc_id, "n_words", n_hit.alias("n_hit"), F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
        F.greatest(F.lit(0), F.size(F.coalesce("any_items", F.array().cast("array<string>"))) - F.size(items))
        .cast("bigint").alias("n_near"),
    )


def run_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contamination of every document by the benchmark table."""
    return contamination(read_raw(spark, source_dir, "documents"), read_raw(spark, source_dir, "benchmark"),
                         run_folder(spark, "phrase-index"))
