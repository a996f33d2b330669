"""Sharding documents with a k-d tree over their metadata.

All documents start in one node. A node is split at the weighted median (by
bytes) of the metadata dimension in which it is widest, until a leaf holds about
the target bytes. Documents that are alike thus share a shard, and shards are of
nearly equal size.

A split point is found by summing bytes in a histogram and looking closer at the
one bin where half is reached. All nodes of a level are treated in the same
passes, and only the histogram reaches the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shelfwise.session import run_folder
from shelfwise.sources.tables import read_raw

#: A position on a dimension has 31 bits; 31 more, from a hash, order rows that share it.
BITS = 31
BINS = 4096
#: Rows that are numbered together within a shard, about.
NUMBERED = 5_000


def dimension(value: Column, low: float, high: float) -> Column:
    """A number's place between ``low`` and ``high`` as a whole number of 31 bits (null: 0)."""
    share = (value - F.lit(low)) / max(float(high) - float(low), 1e-9)
    return F.coalesce((F.greatest(F.lit(0.0), F.least(F.lit(1.0), share)) * (2 ** BITS - 1)).cast("bigint"), F.lit(0).cast("bigint"))


def split_points(nodes: DataFrame, share: dict[int, float]) -> dict[int, tuple[int, int]]:
    """For each node its widest dimension and the place that leaves ``share`` of the bytes below.

    ``nodes`` has ``node``, ``size`` and ``axes`` (array of places).
    """
    n_axes = nodes.select(F.size("axes")).first()[0]
    spread = nodes.groupBy("node").agg(F.sum("size").alias("size"), F.array(*[
        F.max(F.shiftright(F.get("axes", F.lit(k)), BITS)) - F.min(F.shiftright(F.get("axes", F.lit(k)), BITS))
        for k in range(n_axes)]).alias("spread")).collect()
    axis = {r.node: max(range(n_axes), key=lambda k: r.spread[k]) for r in spread if r.node in share}
    wanted = {r.node: r["size"] * share[r.node] for r in spread if r.node in share}
    low, width, below = dict.fromkeys(axis, 0), dict.fromkeys(axis, 2 ** (2 * BITS) // BINS), dict.fromkeys(axis, 0)
    found: dict[int, tuple[int, int]] = {}
    most = max(share) + 1
    listed = lambda values, kind: F.get(F.array(*[F.lit(values.get(k)).cast(kind) for k in range(most)]), F.col("node"))
    while searched := [k for k in axis if k not in found]:
        place = F.get("axes", listed(axis, "int"))
        bins = nodes.where(F.col("node").isin(searched)).select(
            "node", "size", F.floor((place - listed(low, "bigint")) / listed(width, "bigint")).alias("bin"))
        sums: dict[int, dict[int, int]] = {k: {} for k in searched}
        for r in bins.where(F.col("bin").between(0, BINS - 1)).groupBy("node", "bin").agg(F.sum("size").alias("size")).collect():
            sums[r.node][r.bin] = r["size"]
        for k in searched:
            total = below[k]
            for number in sorted(sums[k]):
                if total + sums[k][number] >= wanted[k]:
                    break
                total += sums[k][number]
            here = sums[k][number]
            if width[k] == 1 or here < wanted[k] / 10_000:
                found[k] = axis[k], low[k] + (number + (wanted[k] - total > here / 2)) * width[k]
            low[k], below[k], width[k] = low[k] + number * width[k], total, max(1, -(-width[k] // BINS))
    return found


def kd_shards(rows: DataFrame, size: str, axes: dict[str, Column], key: list[str], n_shards: int, folder: str) -> DataFrame:
    """Adds ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (its rows, numbered from 0) to ``rows``.

    ``axes`` are numeric metadata columns, ``key`` the columns that tell rows apart. The leaf
    size is the total over ``n_shards``; other counts than powers of two split unevenly so that
    leaves still come out even. Nulls sort first. Rows equal in all of these stay together,
    so many copies of one row can overfill a shard. ``folder`` takes the levels of the tree.
    """
    spark, names = rows.sparkSession, list(axes)
    placed = rows.withColumns({f"__axis_{k}": axes[k].cast("double") for k in names})
    ends = placed.agg(*[f(f"__axis_{k}").alias(f"{f.__name__}_{k}") for k in names for f in (F.min, F.max)]).first()
    tie = F.shiftright(F.xxhash64(*key), 64 - BITS) + 2 ** (BITS - 1)
    places = [F.shiftleft(dimension(F.col(f"__axis_{k}"), ends[f"min_{k}"] or 0.0, ends[f"max_{k}"] or 0.0), BITS) + tie for k in names]
    level = placed.withColumns({"axes": F.array(*places), "node": F.lit(0), "size": F.col(size)}).drop(*[f"__axis_{k}" for k in names])
    leaves, depth = {0: (0, n_shards)}, 0  # node: first shard and number of shards below it
    while True:
        level.write.parquet(f"{folder}/level-{depth}")
        level = spark.read.parquet(f"{folder}/level-{depth}")
        share = {k: (n // 2) / n for k, (_, n) in leaves.items() if n > 1}
        if not share or ends[0] is None:
            break
        cuts, below = split_points(level, share), {}
        for k, (first, n) in leaves.items():
            below[2 * k] = first, n // 2 if n > 1 else 1
            if n > 1:
                below[2 * k + 1] = first + n // 2, n - n // 2
        most = max(leaves) + 1
        at = lambda n, kind: F.get(F.array(*[F.lit(cuts[k][n] if k in cuts else None).cast(kind) for k in range(most)]), F.col("node"))
        over = F.coalesce(F.get("axes", at(0, "int")) >= at(1, "bigint"), F.lit(False))
        level, leaves, depth = level.withColumn("node", 2 * F.col("node") + over.cast("int")), below, depth + 1
    shard = F.get(F.array(*[F.lit(leaves[k][0] if k in leaves else None).cast("int") for k in range(max(leaves) + 1)]), F.col("node"))
    groups = max(1, level.count() // (NUMBERED * n_shards))
    done = level.withColumns({"shard": shard, "__part": F.pmod(F.xxhash64(*key), F.lit(groups))}).drop("axes", "node")
    counts = done.groupBy("shard", "__part").agg(F.count("*").alias("__n"))
    before = F.sum("__n").over(W.partitionBy("shard").orderBy("__part")) - F.col("__n")
    own = F.row_number().over(W.partitionBy("shard", "__part").orderBy(*key))
    return done.withColumn("slot", own - 1).join(counts.withColumn("__before", before).drop("__n"), ["shard", "__part"]) \
        .withColumn("slot", (F.col("slot") + F.col("__before")).cast("bigint")).drop("__part", "__before")


def run_kd_shards(spark: SparkSession, source_dir: str, n_shards: int = 8) -> DataFrame:
    """Deals all documents to shards of nearly equal bytes, alike ones together."""
    number = lambda c: F.crc32(F.coalesce(F.col(c), F.lit("")).cast("binary"))
    documents = read_raw(spark, source_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        number("text").alias("text_crc32"), number("lang").alias("lang"), number("source").alias("source"))
    axes = {"lang": F.col("lang"), "source": F.col("source"), "length": F.log("size"), "age": F.col("doc_id")}
    return kd_shards(documents, "size", axes, ["doc_id", "text_crc32"], n_shards, run_folder(spark, "kd-shards")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
