"""Near copies from bottom-k sketches: the smallest hashes of one hash function over a document's shingles.

Documents with equal shingle sets count as one set. A set's sketch holds its
``SKETCH`` smallest hashes; a set that is no larger is held whole. Inverted lists
of retained values bring sets together, the smallest ``SKETCH`` values of both
sketches' union estimate their similarity, and what may reach the threshold is
confirmed on the full sets.

Two sets of the wanted similarity share so many retained values that one of them
is among the rarest of each. Only those are listed, so common passages need no
lists. Large groups of near copies need no comparison of every pair either: sets
first meet at their very smallest values and take the first similar one as their
hub. Distance obeys the triangle inequality, so hubs that are far apart settle
all pairs of their members.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.jaccard_join import shingles
from shelfwise.llm.text import chunks
from shelfwise.session import run_folder
from shelfwise.sources.tables import read_raw

#: Similar means 100 * shared >= 85 * united.
PERCENT = 85
#: Retained values of a set.
SKETCH = 512
#: Smallest values at which sets look for a hub.
MEETINGS = 4
#: The estimate's room for chance: a set at the threshold falls below it less than once in a billion times.
MARGIN = 2.63
#: Counters of how common values are. Any order of the values gives the same links.
COUNTERS = 1 << 22


def _key(values: np.ndarray) -> list[int]:
    """Two numbers that are the same for equal sets only, for all purposes."""
    mixed = np.array([values.sum(), (values * (values | np.uint64(1)) >> np.uint64(7)).sum()], np.uint64)
    return mixed.view(np.int64).tolist()


def _profile(documents: DataFrame) -> DataFrame:
    """Set size, key and sketch of each row; each chunk's first row also counts the values that its rows share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in chunks(batches):
            sets = [shingles(t) for t in texts]
            sketches = [s[:SKETCH] for s in sets]
            values, counts = np.unique(np.concatenate(sketches), return_counts=True)
            shared, counts = (values[counts > 1] % np.uint64(COUNTERS)).astype(np.int64), counts[counts > 1]
            rest = [None] * (len(sets) - 1)
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column(0), "n": pa.array([len(s) for s in sets], pa.int64()),
                "key": pa.array([_key(s) for s in sets], pa.list_(pa.int64())),
                "sketch": pa.array([s.tobytes() for s in sketches], pa.binary()),
                "least": pa.array([s[:MEETINGS].view(np.int64) for s in sketches], pa.list_(pa.int64())),
                "counters": pa.array([shared, *rest], pa.list_(pa.int64())),
                "counts": pa.array([counts, *rest], pa.list_(pa.int64()))})

    return documents.mapInArrow(run, "doc_id bigint, n bigint, key array<bigint>, sketch binary, least array<bigint>, "
                                     "counters array<bigint>, counts array<bigint>")


def _overlap(pairs: DataFrame, sets: DataFrame, smallest: int | None = None) -> DataFrame:
    """``common`` and ``united`` of each pair (a, b), over all values or the smallest ones of the union.

    ``sets`` has set_id and values. With ``smallest``, pairs of whole sets are still compared in full.
    """
    side = lambda k: sets.select(F.col("set_id").alias(k), F.col("values").alias(f"values_{k}"))
    both = pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b").select("a", "b", "values_a", "values_b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            common, united = [], []
            for a, b in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (a, b))
                shared, size = np.intersect1d(x, y, assume_unique=True), len(x) + len(y)
                size -= len(shared)
                if smallest and max(len(x), len(y)) == smallest:
                    last = np.partition(np.union1d(x, y), smallest - 1)[smallest - 1]
                    shared, size = shared[shared <= last], smallest
                common.append(len(shared))
                united.append(size)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(common, pa.int64()), pa.array(united, pa.int64())],
                ["a", "b", "common", "united"])

    return both.mapInArrow(run, "a bigint, b bigint, common bigint, united bigint")


def _full_sets(wanted: DataFrame, sets: DataFrame, documents: DataFrame) -> DataFrame:
    """All shingles of the wanted sets (set_id), read from the text of one of their documents."""
    texts = sets.join(wanted, "set_id").select("doc_id", "set_id", "key").join(documents, "doc_id").select("set_id", "key", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, found in chunks(batches):
            values = [shingles(t) for t in found]
            own = [_key(v) == k for v, k in zip(values, rows.column(1).to_pylist())]  # other texts may share the id
            yield pa.RecordBatch.from_pydict({
                "set_id": rows.column(0).filter(pa.array(own)),
                "values": pa.array([v.tobytes() for v, is_own in zip(values, own) if is_own], pa.binary())})

    return texts.mapInArrow(run, "set_id bigint, values binary")


def _ranked(sets: DataFrame, common: np.ndarray) -> DataFrame:
    """How typical each set's values are of all sets, and the rare ones by which it must meet every similar set.

    All sets list their values in the same order, rarest first.
    """
    sent = sets.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            typical, rare = [], []
            for n, sketch in zip(batch.column(1).to_pylist(), batch.column(2)):
                values = np.frombuffer(sketch.as_buffer(), np.uint64)
                counts = sent.value[values % np.uint64(COUNTERS)]
                largest = n * 100 / PERCENT  # set that can be similar; beyond the sketch, chance decides what is shared
                chance = MARGIN * math.sqrt(SKETCH * max(0, 1 - SKETCH / largest))
                shared = math.ceil(len(values) * PERCENT / 100 - chance - 1e-6)
                typical.append(np.log1p(counts).mean())
                rare.append(values[np.argsort(counts, kind="stable")[:len(values) - shared + 1]].view(np.int64))
            yield pa.RecordBatch.from_pydict({
                "set_id": batch.column(0), "n": batch.column(1), "typical": pa.array(typical, pa.float64()),
                "rare": pa.array(rare, pa.list_(pa.int64()))})

    return sets.select("set_id", "n", "values").mapInArrow(run, "set_id bigint, n bigint, typical double, rare array<bigint>")


def _enough_left(low_a: Column, low_b: Column, high: Column) -> Column:
    """Whether two lists can still share enough values, if this is the first one that they share.

    ``low_a`` and ``low_b`` are the least sizes of the sets, ``high`` is the greatest.
    """
    shared, kept = (low_a + low_b) * PERCENT / (100 + PERCENT), F.least(high, F.lit(SKETCH))
    return F.least("left_a", "left_b") >= kept * shared / high - MARGIN * F.sqrt(kept * (1 - kept / high)) - 1e-6


def _may_reach(similarity: Column) -> Column:
    """Whether an estimate leaves it possible that the true similarity reaches a value."""
    room = F.when(F.col("united") == SKETCH, MARGIN * F.sqrt("united")).otherwise(0)
    return F.col("common") >= similarity * F.col("united") - room - 1e-6


def near_copies(documents: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (smallest id reachable over links) and ``kept`` of every document.

    ``documents`` has a whole-number ``doc_id`` and ``text``; other columns are not read. A null text, or
    one without words, has no shingles and is linked with nothing. Repeated rows each get a row and stay
    or go together; a row without an id is compared with nothing and kept. ``folder`` takes the steps'
    tables and must be shared by all executors.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")

    def staged(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    # A set goes by the row number of the first document that has it, so sketches are stored once.
    every = staged(_profile(documents).withColumn("set_id", F.monotonically_increasing_id()), "profile")
    sketches = every.select("set_id", "n", F.col("sketch").alias("values"))
    sets = staged(every.where("n > 0 AND doc_id IS NOT NULL").groupBy("n", "key").agg(
        F.min(F.struct("doc_id", "set_id")).alias("first"), F.first("least").alias("least")
    ).select("n", "key", "first.*", "least"), "sets")
    similar = F.col("common") * 100 >= F.col("united") * PERCENT

    def confirmed(pairs: DataFrame, least: Column, name: str) -> DataFrame:
        """Exact overlaps of the pairs whose estimate leaves a similarity of ``least`` possible."""
        pairs = staged(pairs, f"{name}-pairs")
        members = staged(pairs.select(F.col("a").alias("set_id")).unionByName(pairs.select(F.col("b").alias("set_id"))).distinct(), f"{name}-members")
        met = staged(sketches.join(members, "set_id").select("set_id", "values"), f"{name}-sketches")
        # The estimate drops the columns beside a and b, so they are joined again where the bound needs them.
        guessed = staged(_overlap(pairs, met, SKETCH).join(pairs, ["a", "b"]).where(_may_reach(least)), f"{name}-guessed")
        whole = guessed.where(F.col("united") != SKETCH)
        rest = guessed.where(F.col("united") == SKETCH)
        wanted = rest.select(F.col("a").alias("set_id")).unionByName(rest.select(F.col("b").alias("set_id"))).distinct()
        full = staged(_full_sets(wanted, sets, documents), f"{name}-sets")
        exact = _overlap(rest, full).distinct().join(rest.drop("common", "united"), ["a", "b"])
        return staged(whole.unionByName(exact.select(*whole.columns)), name)

    counted = every.where("counters IS NOT NULL").select(F.explode(F.arrays_zip("counters", "counts")).alias("c")) \
        .groupBy(F.col("c.counters").cast("int").alias("counter")) \
        .agg(F.least(F.sum("c.counts"), F.lit(2 ** 31 - 1)).cast("int").alias("count")).toArrow()
    common = np.zeros(COUNTERS, np.int32)
    common[counted.column("counter").to_numpy()] = counted.column("count").to_numpy()
    ranked = staged(_ranked(sketches.join(sets.select("set_id"), "set_id"), common), "ranked")

    # Every set compares itself with the most typical one at each of its smallest values.
    meetings = sets.join(ranked.select("set_id", "typical"), "set_id").select("set_id", "typical", F.explode("least").alias("value"))
    first = meetings.groupBy("value").agg(F.min(F.struct(-F.col("typical"), "set_id")).alias("first"), F.count("*").alias("met"))
    met = meetings.join(first.where("met > 1").select("value", F.col("first.set_id").alias("b")), "value") \
        .where("set_id <> b").select(F.col("set_id").alias("a"), "b").distinct()
    near = confirmed(met, F.lit(PERCENT / 100), "near").where(similar)
    roots = near.join(near.select(F.col("a").alias("b")).distinct(), "b", "left_anti")
    hubs = staged(roots.groupBy(F.col("a").alias("set_id")).agg(F.min(F.struct(
        F.col("b").alias("hub"), (1 - F.col("common") / F.col("united")).cast("float").alias("away"))).alias("h")), "hubs")

    # Lists of rare values; only those that sets of several hubs share can link anything new.
    listed = ranked.join(hubs, "set_id", "left").select(
        "set_id", "n", F.coalesce("h.hub", "set_id").alias("hub"), F.coalesce("h.away", F.lit(0).cast("float")).alias("away"),
        F.posexplode("rare").alias("place", "token")).withColumn("left", F.least("n", F.lit(SKETCH)) - F.col("place")).drop("place")
    listed = staged(listed, "listed")
    contested = staged(listed.groupBy("token").agg(F.min("hub").alias("low"), F.max("hub").alias("high"))
                       .where("low <> high").select("token"), "contested")
    lists = staged(listed.join(contested, "token"), "lists")

    blocks = lists.groupBy("token", "hub").agg(F.max("away").alias("away"), F.min("n").alias("low"), F.max("n").alias("high"), F.max("left").alias("left"))
    side = lambda k: blocks.select("token", *[F.col(c).alias(f"{c}_{k}") for c in blocks.columns[1:]])
    fits = (F.col("hub_b") < F.col("hub_a")) & (F.col("high_a") * 100 >= F.col("low_b") * PERCENT) \
        & (F.col("high_b") * 100 >= F.col("low_a") * PERCENT) \
        & _enough_left(F.col("low_a"), F.col("low_b"), F.greatest("high_a", "high_b"))
    meeting = side("a").join(side("b"), "token").where(fits)
    hub_pairs = meeting.groupBy(F.col("hub_a").alias("a"), F.col("hub_b").alias("b")) \
        .agg(F.max(F.col("away_a") + F.col("away_b")).alias("slack"))
    settled = confirmed(hub_pairs, PERCENT / 100 - F.col("slack") - 1e-5, "settled")
    links = near.select("a", "b").unionByName(settled.where(similar).select("a", "b"))
    groups = connected_components(links, f"{folder}/components")

    # Hubs that are not similar may still have similar members between them.
    def apart_groups(pairs: DataFrame) -> DataFrame:
        for k in "ab":
            pairs = pairs.join(groups.select(F.col("id").alias(k), F.col("component").alias(f"group_{k}")), k, "left") \
                .withColumn(f"group_{k}", F.coalesce(f"group_{k}", k))
        return pairs.where("group_a <> group_b")

    apart, limit = 1 - F.col("common") / F.col("united"), 1 - PERCENT / 100
    open_hubs = staged(apart_groups(settled.where(~similar & (F.col("slack") > 0))).select(
        F.col("a").alias("hub_a"), F.col("b").alias("hub_b"), apart.alias("apart")), "open-hubs")
    member = lambda k: lists.select("token", F.col("set_id").alias(k), *[F.col(c).alias(f"{c}_{k}") for c in ("hub", "away", "n", "left")])
    # Members are looked up only under the values at which their hubs' lists meet.
    shared = meeting.select("token", "hub_a", "hub_b").join(open_hubs, ["hub_a", "hub_b"])
    members = shared.join(member("a"), ["token", "hub_a"]).join(member("b"), ["token", "hub_b"]).where(
        (F.col("apart") <= limit + F.col("away_a") + F.col("away_b") + 1e-5)
        & _enough_left(F.col("n_a"), F.col("n_b"), F.greatest("n_a", "n_b"))
        & (F.col("n_a") * 100 >= F.col("n_b") * PERCENT) & (F.col("n_b") * 100 >= F.col("n_a") * PERCENT)).select("a", "b").distinct()
    between = confirmed(members, F.lit(PERCENT / 100), "between").where(similar)
    merged = connected_components(links.unionByName(between.select("a", "b")), f"{folder}/merged")

    named = sets.select("n", "key", "set_id", "doc_id").join(merged.withColumnRenamed("id", "set_id"), "set_id", "left") \
        .withColumn("component", F.coalesce("component", "set_id"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_set = named.join(smallest, "component").select("n", "key", "component_id")
    return every.select("doc_id", "n", "key").join(of_set, ["n", "key"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def run_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near copies among all documents, and which document of each is kept."""
    return near_copies(read_raw(spark, source_dir, "documents"), run_folder(spark, "near-copies"))
