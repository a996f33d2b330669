"""Nearest neighbours from randomly rotated one-bit codes.

Vectors are scaled to length one and rotated at random; the signs of the
components are the code, 64 components to 8 bytes. With one correction number per
vector, the inner product of a query and a code estimates that of the query and
the vector, and its error has a known bound. A query keeps, for each byte of a code,
the sums of its own components for all 256 values, so an estimate takes one look-up
for 8 dimensions. Only vectors whose upper bound reaches the k-th best score so far
are compared in full precision.

Queries are dealt in blocks of bounded size, one block after another, each sent to all
parts of the index. Every part returns its k best, so the last ranking reads few rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shelfwise.session import run_folder
from shelfwise.sources.tables import read_raw

#: Queries sent to the index at once.
BLOCK = 4096
#: Vectors compared with a block of queries at once.
ROWS = 2048
#: Width of the error bound in standard deviations. At 2, one true neighbour in 40 is expected to be missed.
ERROR = 2.0
_INDEX = "id bigint, vector array<double>, code binary, correction double"
_FOUND = "query_id bigint, vec_id bigint, score double"


def rotation(size: int, seed: int = 7) -> np.ndarray:
    """A random rotation of ``size`` dimensions."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def vectors(rows: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of the rows whose vector has ``size`` finite components and is not zero."""
    kept = [(i, v) for i, v in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist())
            if i is not None and v is not None and len(v) == size and None not in v]
    matrix = np.array([v for _, v in kept], dtype=np.float64).reshape(len(kept), size)
    good = np.isfinite(matrix).all(axis=1) & (matrix != 0).any(axis=1)
    return np.array([i for i, _ in kept], dtype=np.int64)[good], matrix[good]


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosines of rows of ``a`` with rows of ``b``, in double precision; huge and tiny vectors are scaled first."""
    a, b = a / np.abs(a).max(axis=1, keepdims=True), b / np.abs(b).max(axis=1, keepdims=True)
    return (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def build_index(items: DataFrame, path: str, size: int, item_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Writes codes and corrections beside the vectors; unusable vectors are left out."""
    turn = rotation(size)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, matrix = vectors(batch, size)
            turned = _unit(matrix) @ turn if len(ids) else matrix
            packed = np.packbits(turned > 0, axis=1)
            yield pa.RecordBatch.from_pydict({
                "id": ids, "vector": pa.array(list(matrix), pa.list_(pa.float64())),
                "code": pa.array([p.tobytes() for p in packed], pa.binary()),
                "correction": np.abs(turned).sum(axis=1) / np.sqrt(size)})

    items.select(F.col(item_id).cast("bigint"), F.col(vector).cast("array<double>")).mapInArrow(code, _INDEX).write.parquet(path)
    return items.sparkSession.read.parquet(path)


def byte_sums(turned: np.ndarray) -> np.ndarray:
    """For every byte of a code, each query's sum of signed components for all 256 values: (bytes, queries, 256)."""
    queries, size = turned.shape
    padded = np.pad(turned, ((0, 0), (0, -size % 8))).reshape(queries, -1, 8)
    signs = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float64) * 2 - 1
    return np.ascontiguousarray((padded @ signs.T).transpose(1, 0, 2).astype(np.float32))


def best_in_part(batches: Iterator[pa.RecordBatch], ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """The k nearest items of one part of the index to each query (the query's own rows left out).

    An item with several rows takes one place, by its nearest row.
    """
    size = queries.shape[1]
    sums = byte_sums(_unit(queries) @ rotation(size))
    top_score, top_id = np.full((len(ids), k), -np.inf), np.full((len(ids), k), np.iinfo(np.int64).max)
    for batch in (b.slice(start, ROWS) for b in batches for start in range(0, b.num_rows, ROWS)):
        own, matrix = batch.column(0).to_numpy(), np.array(batch.column(1).flatten()).reshape(-1, size)
        codes = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(len(own), -1)
        estimate = np.zeros((len(ids), len(own)), np.float32)
        for table, values in zip(sums, codes.T):
            estimate += table[:, values]
        correction = batch.column(3).to_numpy()
        estimate /= (np.sqrt(size) * correction).astype(np.float32)
        # A correction of 1 means that the code is the vector; rounding is left some room.
        error = (ERROR * np.sqrt(np.maximum(0, 1 / correction ** 2 - 1) / max(1, size - 1)) + 1e-6).astype(np.float32)
        least = top_score[:, -1]
        if least.min() == -np.inf:
            once = np.unique(own, return_index=True)[1]
            lower = np.where(ids[:, None] == own[once], -np.inf, estimate[:, once] - error[once])
            least = np.maximum(least, np.partition(lower, -k, axis=1)[:, -k] if len(once) > k else -np.inf)
        q, v = np.nonzero(estimate >= (least[:, None] - error).astype(np.float32))
        other = ids[q] != own[v]
        q, v = q[other], v[other]
        scores = np.concatenate([cosine(queries[q[n:n + 65536]], matrix[v[n:n + 65536]]) for n in range(0, len(q), 65536)] or [np.zeros(0)])
        every = np.repeat(np.arange(len(ids)), k)
        whose, score, found = np.concatenate([every, q]), np.concatenate([top_score.ravel(), scores]), np.concatenate([top_id.ravel(), own[v]])
        order = np.lexsort((-score, found, whose))
        again = order[1:][(np.diff(whose[order]) == 0) & (found[order][1:] == found[order][:-1])]
        score[again], found[again] = -np.inf, np.iinfo(np.int64).max
        order = np.lexsort((found, -score, whose))
        first = np.searchsorted(whose[order], np.arange(len(ids)))
        picked = order[first[:, None] + np.arange(k)]
        top_score, top_id = score[picked], found[picked]
    q, n = np.nonzero(top_score > -np.inf)
    yield pa.RecordBatch.from_pydict({"query_id": ids[q], "vec_id": top_id[q, n], "score": top_score[q, n]})


def nearest(index: DataFrame, queries: DataFrame, size: int, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` nearest vectors by cosine for each row (id, vector) of ``queries``.

    Columns query_id, rank, vec_id and score; ties go to the smaller id. Rows that share an id
    count as one item, so a query never finds rows with its own id. ``folder`` takes each block's
    answers and must be shared by all executors.
    """
    spark = index.sparkSession
    blocks = max(1, -(-queries.count() // BLOCK))
    for block in range(blocks):
        ids, matrix = vectors(queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow(), size)
        sent = spark.sparkContext.broadcast((ids, matrix))
        index.mapInArrow(lambda batches, sent=sent: best_in_part(batches, *sent.value, k) if len(sent.value[0]) else iter(()), _FOUND) \
            .write.parquet(f"{folder}/found/block={block}")
        sent.destroy()
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = spark.read.schema(_FOUND).parquet(f"{folder}/found")
    return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order)) \
        .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_nearest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five nearest neighbours of every fiftieth vector among all others."""
    items = read_raw(spark, source_dir, "embeddings").select("vec_id", "embedding")
    some = items.where("size(embedding) > 0").select(F.size("embedding").alias("n")).first()
    size = some.n if some else 1
    folder = run_folder(spark, "bit-codes")
    index = build_index(items, f"{folder}/index", size)
    return nearest(index, index.where(F.col("id") % 50 == 0).select("id", "vector"), size, folder)
