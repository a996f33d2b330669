"""Exact Jaccard join of documents on five-word shingles, using relations between sets.

Documents with equal shingle sets form a class, and one of them stands for all.
Classes that share a smallest hashed shingle are compared with one of
them. Classes linked so far, over any number of steps, take one of them as their
hub, with their distance from it.

An inverted index over the rarest shingles of each class (prefix filter) then
finds every remaining pair that could reach the threshold. Its lists are read by
hub: the documents of one hub form a block with a range of sizes and positions,
and two blocks are skipped if no pair between them can share enough shingles.
For the other blocks only the hubs are compared. Jaccard distance obeys the
triangle inequality, so the answers for a hub settle those for the documents
near it: members are compared one by one only where the distance of the hubs
leaves the outcome open. Large groups of near copies thus cost one comparison
per document, never all pairs, and no link between different groups is lost.

Texts are large, so they are read only for pairs that may be similar: each set
has a row of bits, and a bit that one set has and the other lacks proves a
shingle that they do not share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.listed import listed_apart
from shelfwise.llm.text import chunks, spaced_words
from shelfwise.session import run_folder
from shelfwise.sources.tables import read_raw

SHINGLE = 5
#: Similar means 100 * shared >= 75 * united.
PERCENT = 75
#: Independent smallest hashes by which similar classes meet.
MEETINGS = 4
#: Frequent shingles that are put last in the index order. Any order gives the same links.
FREQUENT = 65_536
#: Classes per part of the index, about.
PART = 2_000
#: Bits by which sets are told apart before their texts are compared. Any number gives the same links.
BITS = 4096
_SEGMENT = 200_000

_rng = np.random.default_rng(5)
_BYTE = _rng.integers(1, 2 ** 63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2 ** 64))
_TURNS = _rng.integers(1, 2 ** 63, MEETINGS, dtype=np.uint64) | np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, factor in enumerate((_BASE, _INVERSE)):
            _powers[k] = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(2 * n, factor)]))
    return _powers[0][:n], _powers[1][:n]


def shingles(text: bytes | None, size: int = SHINGLE) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``size`` words; of all words if there are fewer."""
    words, found = spaced_words(text), []
    size = min(size, len(words)) or 1
    for k in range(0, len(words) - size + 1, _SEGMENT):
        line = np.frombuffer(b" ".join(words[k:k + _SEGMENT + size - 1]) + b" ", np.uint8)
        power, inverse = _powers_to(len(line))
        sums = np.cumsum(_BYTE[line] * power)
        ends = np.flatnonzero(line == 32)
        starts = np.concatenate([[0], ends[:-1] + 1])[:len(ends) - size + 1]
        before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
        h = (sums[ends[size - 1:]] - before) * inverse[starts]
        h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        found.append(h ^ (h >> np.uint64(29)))
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64)


def _long(x: np.ndarray) -> np.ndarray:
    return x.astype(np.uint64).view(np.int64)


def _bits(values: np.ndarray) -> np.ndarray:
    """A row of bits in which each shingle sets one."""
    marks = np.zeros(BITS, np.uint8)
    marks[(values % np.uint64(BITS)).astype(np.int64)] = 1
    return np.packbits(marks).view(np.int64)


def profile(documents: DataFrame, path: str) -> DataFrame:
    """One row per document: set size, a key equal for equal sets, its smallest hashes and its bits.

    The first row of each chunk also carries the shingles that several of its documents share.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in chunks(batches):
            sets = [shingles(t) for t in texts]
            some = [s if len(s) else np.zeros(1, np.uint64) for s in sets]
            keys = [np.array([s.sum(), (s * (s | np.uint64(1)) >> np.uint64(7)).sum()]) for s in some]
            shared, counts = np.unique(np.concatenate(some), return_counts=True)
            shared, counts = shared[counts > 1], counts[counts > 1]
            rest = [None] * (len(sets) - 1)
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column(0), "n": pa.array([len(s) for s in sets], pa.int64()),
                "key": pa.array([_long(k) for k in keys], pa.list_(pa.int64())),
                "least": pa.array([_long(np.array([(s * t).min() for t in _TURNS])) for s in some], pa.list_(pa.int64())),
                "bits": pa.array([_bits(s) for s in sets], pa.list_(pa.int64())),
                "shared": pa.array([_long(shared), *rest], pa.list_(pa.int64())),
                "counts": pa.array([counts, *rest], pa.list_(pa.int64()))})

    documents.mapInArrow(run, "doc_id bigint, n bigint, key array<bigint>, least array<bigint>, bits array<bigint>, "
                              "shared array<bigint>, counts array<bigint>") \
        .write.parquet(path)
    return documents.sparkSession.read.parquet(path)


def plausible(pairs: DataFrame, profiles: DataFrame, least: Column) -> DataFrame:
    """The pairs (a, b) whose sizes and bits do not rule out a similarity of ``least``."""
    side = lambda k: profiles.select(F.col("doc_id").alias(k), F.col("n").alias(f"n_{k}"), F.col("bits").alias(f"bits_{k}"))

    def most(x: str, y: str) -> Column:
        """Shingles of x that y may have."""
        lacking = F.zip_with(f"bits_{x}", f"bits_{y}", lambda own, other: F.bit_count(own.bitwiseAND(F.bitwise_not(other))))
        return F.col(f"n_{x}") - F.aggregate(lacking, F.lit(0), lambda total, n: total + n)

    reaches = F.least(most("a", "b"), most("b", "a")) * (1 + least) >= (F.col("n_a") + F.col("n_b")) * least - 1e-6
    return pairs.join(side("a"), "a").join(side("b"), "b").where(reaches).select(*pairs.columns).distinct()


def compare(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """Jaccard similarity of each pair (a, b): ``common`` and ``united`` shingles."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = listed_apart(documents, wanted, "doc_id")[0].join(wanted, "doc_id", "left_semi")
    side = lambda k: texts.select(F.col("doc_id").alias(k), F.col("text").alias(f"text_{k}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple = (None, None)  # joined on b, so its rows mostly follow each other
        for rows, texts in chunks(batches, "text_a"):
            common, united = [], []
            for a, b, key in zip(texts, rows.column(3), rows.column(1).to_pylist()):
                if held[0] != key:
                    held = key, shingles((b.as_py() or "").encode())
                x = shingles(a)
                common.append(len(np.intersect1d(x, held[1], assume_unique=True)))
                united.append(len(x) + len(held[1]) - common[-1])
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(common, pa.int64()), pa.array(united, pa.int64())],
                                             ["a", "b", "common", "united"])

    return both.mapInArrow(run, "a bigint, b bigint, common bigint, united bigint")


def _planes(x: np.ndarray) -> bytes:
    """Bytes of equal weight side by side: small numbers then compress well."""
    return x.view(np.uint8).reshape(-1, x.itemsize).T.tobytes()


def _unplaned(data: list[bytes], kind) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.concatenate([np.ascontiguousarray(np.frombuffer(d, np.uint8).reshape(size, -1).T).view(kind).ravel() for d in data])


_COLUMNS = {"token": np.uint64, "doc": np.int64, "hub": np.int64, "away": np.float32, "n": np.int32, "place": np.int32}


def contested(classes: DataFrame, frequent: tuple[np.ndarray, np.ndarray], parts: int) -> DataFrame:
    """Index entries of the shingles that documents of several hubs share.

    ``classes`` has doc_id, hub, away (distance from the hub) and text.
    """
    sent = classes.sparkSession.sparkContext.broadcast(frequent)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, counts = sent.value
        for rows, texts in chunks(batches):
            entries = {k: [] for k in _COLUMNS}
            for doc, hub, away, text in zip(*(rows.column(k).to_pylist() for k in range(3)), texts):
                own = shingles(text)
                at = np.minimum(np.searchsorted(tokens, own), len(tokens) - 1)
                order = np.argsort(np.where(tokens[at] == own, counts[at], 0), kind="stable")
                first = own[order[:len(own) - -(-PERCENT * len(own) // 100) + 1]]
                for name, value in (("doc", doc), ("hub", hub ^ doc), ("away", away), ("n", len(own))):
                    entries[name].append(np.full(len(first), value, _COLUMNS[name]))
                entries["token"].append(first)
                entries["place"].append(np.arange(len(first), dtype=np.int32))
            joined = {k: np.concatenate(v) for k, v in entries.items()}
            order = np.argsort(joined["token"])
            part = (joined["token"][order] >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
            edges = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
            filled = np.flatnonzero(np.diff(edges))
            yield pa.RecordBatch.from_pydict({"part": pa.array(filled, pa.int32())} | {
                k: pa.array([_planes(v[order[edges[p]:edges[p + 1]]]) if k != "token" else
                             _planes(np.diff(v[order[edges[p]:edges[p + 1]]], prepend=np.uint64(0))) for p in filled], pa.binary())
                for k, v in joined.items()})

    def lists(table: pa.Table) -> pa.Table:
        x = {k: _unplaned(table.column(k).to_pylist(), kind) for k, kind in _COLUMNS.items() if k != "token"}
        x["token"] = np.concatenate([np.cumsum(_unplaned([d], np.uint64)) for d in table.column("token").to_pylist()])
        x["hub"] = x["hub"] ^ x["doc"]
        order = np.lexsort((x["hub"], x["token"]))
        x = {k: v[order] for k, v in x.items()}
        new = np.concatenate([[True], x["token"][1:] != x["token"][:-1]])
        first = np.flatnonzero(new)
        last = np.concatenate([first[1:], [len(new)]]) - 1
        keep = (x["hub"][first] != x["hub"][last])[np.cumsum(new) - 1]
        return pa.table({"token": _long(x["token"][keep])} | {k: x[k][keep] for k in list(_COLUMNS)[1:]})

    kinds = "part int, token binary, doc binary, hub binary, away binary, n binary, place binary"
    return classes.select("doc_id", "hub", "away", "text").mapInArrow(index, kinds).groupBy("part").applyInArrow(
        lists, "token bigint, doc bigint, hub bigint, away float, n int, place int")


def similar_groups(documents: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (smallest id reachable over links) of every document.

    ``documents`` has a whole-number ``doc_id`` and ``text``; other columns are not read. A null
    text, or one without words, has no shingles and is linked with nothing. Repeated rows each
    get a row. ``folder`` takes the steps' tables and must be shared by all executors.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    every = profile(documents, f"{folder}/profile")
    some = every.where("n > 0 AND doc_id IS NOT NULL")
    classes = kept(some.groupBy("n", "key").agg(F.min("doc_id").alias("doc_id"), F.min("least").alias("least")), "classes")

    meetings = classes.select("doc_id", F.posexplode("least").alias("turn", "hash"))
    # Each turn has another order, so that one unusual class is not the first of its group every time.
    first = meetings.groupBy("turn", "hash").agg(F.min(F.struct(F.xxhash64("doc_id", "turn"), "doc_id")).alias("first"), F.count("*").alias("met")) \
        .where("met > 1").select("turn", "hash", F.col("first.doc_id").alias("b"))
    met = meetings.join(first, ["turn", "hash"]).where("doc_id <> b").select(F.col("doc_id").alias("a"), "b").distinct()
    linked = F.col("common") * 100 >= F.col("united") * PERCENT
    near = kept(compare(kept(plausible(met, some, F.lit(PERCENT / 100)), "met"), documents).where(linked), "near")

    # The hub of linked classes is the one that most of them were compared with.
    joined = connected_components(near, f"{folder}/joined")
    chosen = near.groupBy(F.col("b").alias("id")).count().join(joined, "id").groupBy("component") \
        .agg(F.min(F.struct(-F.col("count"), "id")).alias("hub")).select("component", F.col("hub.id").alias("b"))
    members = kept(joined.join(chosen, "component").where("id <> b").select(F.col("id").alias("a"), "b"), "members")
    hubs = compare(members, documents).groupBy(F.col("a").alias("doc_id"), F.col("b").alias("hub")) \
        .agg(F.max(1 - F.col("common") / F.col("united")).cast("float").alias("away"))
    # Most documents stand for themselves only; a short list of the others spares moving all texts.
    unlisted = every.where("doc_id IS NOT NULL").select("doc_id").distinct().join(classes, "doc_id", "left_anti")
    others = kept(hubs.unionByName(unlisted, allowMissingColumns=True), "others")
    maybe, alone = listed_apart(documents.where("doc_id IS NOT NULL"), others, "doc_id")
    placed = maybe.join(others.withColumn("other", F.lit(True)), "doc_id", "left") \
        .where("other IS NULL OR hub IS NOT NULL").unionByName(alone, allowMissingColumns=True).select(
            "doc_id", F.coalesce("hub", "doc_id").alias("hub"), F.coalesce("away", F.lit(0).cast("float")).alias("away"), "text")

    counts = every.where("shared IS NOT NULL").select(F.explode(F.arrays_zip("shared", "counts")).alias("s")) \
        .groupBy(F.col("s.shared").alias("token")).agg(F.sum("s.counts").alias("n")).orderBy(F.desc("n"), "token").limit(FREQUENT).toArrow()
    tokens = np.append(counts.column("token").to_numpy().view(np.uint64), np.uint64(0))
    order = np.argsort(tokens, kind="stable")
    frequent = tokens[order], np.append(counts.column("n").to_numpy(), 0)[order]

    parts = classes.count() // PART + 1
    entries = kept(contested(placed, frequent, parts), "contested")
    blocks = entries.groupBy("token", "hub").agg(
        F.max("away").alias("away"), F.min("n").alias("low"), F.max("n").alias("high"), F.max(F.col("n") - F.col("place")).alias("left"))
    side = lambda k: blocks.select("token", *[F.col(c).alias(f"{c}_{k}") for c in blocks.columns[1:]])
    needed = F.ceil((F.col("low_a") + F.col("low_b")) * PERCENT / (100 + PERCENT) - 1e-6)
    fits = (F.col("hub_b") < F.col("hub_a")) & (F.col("high_a") * 100 >= F.col("low_b") * PERCENT) \
        & (F.col("high_b") * 100 >= F.col("low_a") * PERCENT) & (F.least("left_a", "left_b") >= needed)
    meeting = side("a").join(side("b"), "token").where(fits)
    hub_pairs = meeting.groupBy(F.col("hub_a").alias("a"), F.col("hub_b").alias("b")) \
        .agg(F.max(F.col("away_a") + F.col("away_b")).alias("slack"))
    hub_pairs = kept(plausible(hub_pairs, some, F.greatest(PERCENT / 100 - F.col("slack") - 1e-5, F.lit(0))), "hub-pairs")
    settled = kept(compare(hub_pairs, documents).join(hub_pairs, ["a", "b"]), "hub-answers")

    links = near.select("a", "b").unionByName(settled.where(linked).select("a", "b"))
    groups = connected_components(links, f"{folder}/components")
    group_of = lambda k: groups.select(F.col("id").alias(k), F.col("component").alias(f"group_{k}"))
    grouped = lambda df: df.join(group_of("a"), "a", "left").join(group_of("b"), "b", "left") \
        .withColumns({f"group_{k}": F.coalesce(f"group_{k}", k) for k in "ab"}).where("group_a <> group_b")

    # Members may still link two groups whose hubs are not similar, if they lie between them.
    limit = 1 - PERCENT / 100
    open_pairs = grouped(settled).where(~linked & (F.col("slack") > 0) & (1 - F.col("common") / F.col("united") <= limit + F.col("slack") + 1e-5))
    member = lambda k, hub: entries.select("token", F.col("doc").alias(k), F.col("hub").alias(hub), F.col("n").alias(f"n_{k}"), (F.col("n") - F.col("place")).alias(f"left_{k}"), F.col("away").alias(f"away_{k}"))
    apart = 1 - F.col("common") / F.col("united")
    open_pairs = kept(open_pairs.select(F.col("a").alias("hub_a"), F.col("b").alias("hub_b"), "common", "united"), "open-pairs")
    open_members = meeting.select("token", "hub_a", "hub_b").join(open_pairs, ["hub_a", "hub_b"]) \
        .join(member("a", "hub_a"), ["token", "hub_a"]).join(member("b", "hub_b"), ["token", "hub_b"]) \
        .where((apart <= limit + F.col("away_a") + F.col("away_b") + 1e-5)
               & (F.least("left_a", "left_b") >= F.ceil((F.col("n_a") + F.col("n_b")) * PERCENT / (100 + PERCENT) - 1e-6))
               & (F.col("n_a") * 100 >= F.col("n_b") * PERCENT) & (F.col("n_b") * 100 >= F.col("n_a") * PERCENT)) \
        .select("a", "b").distinct()
    open_members = kept(plausible(open_members, some, F.lit(PERCENT / 100)), "open-members")
    between = grouped(compare(open_members, documents).where(linked)).select(F.col("group_a").alias("a"), F.col("group_b").alias("b"))
    merged = connected_components(between, f"{folder}/merged").select(F.col("id").alias("group"), F.col("component").alias("whole"))

    named = classes.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left") \
        .withColumn("group", F.coalesce("component", "doc_id")).join(merged, "group", "left") \
        .select("n", "key", F.coalesce("whole", "group").alias("component_id"))
    return every.join(named, ["n", "key"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def run_similar_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return similar_groups(read_raw(spark, source_dir, "documents"), run_folder(spark, "jaccard-join"))
