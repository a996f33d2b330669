"""Removing every byte of long passages that occur more than once.

A passage is any string of 400 bytes. Comparing all of them would move hundreds
of times the corpus, so passages are first told apart by an anchor: the 200-byte
string with the smallest hash within the passage. Equal passages have equal
anchors at equal places, and neighbouring passages share theirs, so there is
about one anchor per hundred bytes. Anchors that occur once, nearly all of
them, rule out every passage they stand for. For the others, the surrounding
text is brought together by anchor, and all passages in it are compared. Where
an anchor is very frequent, its passages are dealt out by their own hashes, so
that a passage found in most documents never gathers in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.text import chunks
from shelfwise.session import run_folder
from shelfwise.sources.tables import read_raw

PASSAGE, ANCHOR = 400, 200
#: Surroundings of anchors compared in one task, about.
COMPARED = 20_000
_PLACE = np.uint64((1 << 31) - 1)
_BASE = 0x9E3779B97F4A7C15
_BYTE = np.random.default_rng(11).integers(1, 2 ** 63, 256, dtype=np.uint64)
_power = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` bytes."""
    if len(_power[0]) <= len(data):
        for k, factor in enumerate((_BASE, pow(_BASE, -1, 2 ** 64))):
            _power[k] = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(2 * len(data), factor, np.uint64)]))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * _power[0][:len(data)])])
    h = (sums[size:] - sums[:-size]) * _power[1][:len(data) - size + 1]
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hashes, and the first and last passage start that each stands for."""
    if len(text) < PASSAGE:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    h = _hashes(np.frombuffer(text, np.uint8), ANCHOR)
    # Hash above, place below: the smallest value is the leftmost smallest hash.
    marked = (h & ~_PLACE) | np.arange(len(h), dtype=np.uint64)
    width, n = PASSAGE - ANCHOR + 1, len(text) - PASSAGE + 1
    blocks = np.full(-(-len(h) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(h)] = marked
    blocks = blocks.reshape(-1, width)
    onward = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    place = (np.minimum(back[:n], onward[width - 1:width - 1 + n]) & _PLACE).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1])
    last = np.concatenate([first[1:], [n]]) - 1
    return h[place[first]].view(np.int64), first, last


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in chunks(batches):
        found = [anchors(t or b"") for t in texts]
        yield pa.RecordBatch.from_pydict({
            "row": np.repeat(rows.column(0).to_numpy(), [len(x[0]) for x in found]),
            **{name: np.concatenate([x[k] for x in found]) for k, name in enumerate(("anchor", "first", "last"))}})


def _runs(h: np.ndarray, row: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Rows, starts and ends of the runs of bytes covered by passages whose hash occurs more than once."""
    _, which, counts = np.unique(h, return_inverse=True, return_counts=True)
    again = counts[which] > 1
    row, start = row[again], start[again]
    order = np.lexsort((start, row))
    row, start = row[order], start[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (start[1:] > start[:-1] + 1)
    low = np.flatnonzero(new)
    high = np.concatenate([low[1:], [len(row)]])[:len(low)] - 1
    return np.stack([row[low], start[low], start[high] + PASSAGE])


def _passages(row: int, first: int, text: bytes) -> np.ndarray:
    """Hash, row and start of every passage in a text that begins at ``first`` of its row."""
    h = _hashes(np.frombuffer(text, np.uint8), PASSAGE).view(np.int64)
    return np.stack([h, np.full(len(h), row, np.int64), first + np.arange(len(h))])


def _dealt(found: np.ndarray, parts: int) -> Iterator[tuple]:
    """Passages of frequent anchors: runs that repeat among them, then the passages by hash.

    Of equal passages two are sent on, enough to show elsewhere that they repeat.
    """
    yield int(found[0, 0]) % parts, None, None, None, None, _runs(*found).tobytes()
    order = np.argsort(found[0], kind="stable")
    h, sent = found[0, order], np.ones(len(order), dtype=bool)
    sent[2:] = h[2:] != h[:-2]
    found = found[:, np.sort(order[sent])]
    part = found[0] % parts
    order = np.argsort(part, kind="stable")
    numbers, edges = np.unique(part[order], return_index=True)
    for number, places in zip(numbers.tolist(), np.split(order, edges[1:])):
        yield number, None, None, None, found[:, places].tobytes(), None


_COMPARED_SCHEMA = "part bigint, row bigint, first bigint, text binary, passages binary, runs binary"


def _surroundings(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Texts around anchors, by anchor; for frequent anchors single passages, by their own hash."""
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
    for rows, texts in chunks(batches):
        out, frequent = [], []
        for row, text, found in zip(rows.column(0).to_pylist(), texts, rows.column(2).to_pylist()):
            for a in found:
                near = text[a["first"]:a["last"] + PASSAGE]
                if a["frequent"]:
                    frequent.append(_passages(row, a["first"], near))
                else:
                    out.append((a["anchor"] % parts, row, a["first"], near, None, None))
        if frequent:
            out += _dealt(np.concatenate(frequent, axis=1), parts)
        yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*out), kinds)],
                                         ["part", "row", "first", "text", "passages", "runs"])


def _repeats(table: pa.Table) -> pa.Table:
    """Runs of bytes covered by passages that occur more than once in one part."""
    unpacked = lambda name: [np.frombuffer(x, np.int64).reshape(3, -1) for x in table.column(name).drop_null().to_pylist()]
    found = [_passages(*x) for x in zip(*(table.column(k).to_pylist() for k in ("row", "first", "text"))) if x[2] is not None]
    found = np.concatenate([np.zeros((3, 0), np.int64), *found, *unpacked("passages")], axis=1)
    return pa.table(dict(zip(("row", "start", "end"), np.concatenate([_runs(*found), *unpacked("runs")], axis=1))))


def _kept(text: bytes, runs: list[dict]) -> tuple[list[bytes], int]:
    """What is left of a text, and how many separate runs were removed."""
    kept, at, spans = [], 0, 0
    for r in sorted(runs, key=lambda r: r["start"]):
        if r["start"] > at or not spans:
            kept.append(text[at:r["start"]])
            spans += 1
        at = max(at, r["end"])
    return [*kept, text[at:]], spans


def remove_repeats(documents: DataFrame, folder: str, doc_id: str = "doc_id", text: str = "text",
                   frequent: int = COMPARED) -> DataFrame:
    """``doc_id``, ``kept`` (bytes left), ``n_bytes``, ``n_removed`` and ``n_spans`` of every row.

    A null text counts as empty; texts under 400 bytes stay whole. Repeated rows are copies of
    each other, so both lose what they share. An anchor found more than ``frequent``
    times has its passages compared by their own hashes, spread over all tasks; the result is the
    same. ``folder`` takes the steps' tables.
    """
    spark = documents.sparkSession
    rows = documents.select(F.xxhash64(doc_id, text).alias("row"), F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows.select("row", "text").mapInArrow(_find, "row bigint, anchor bigint, first bigint, last bigint").write.parquet(f"{folder}/anchors")
    found = spark.read.parquet(f"{folder}/anchors")
    # Read back from a table, so that Spark can split a frequent anchor's rows in the join.
    found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1") \
        .select("anchor", (F.col("n") > frequent).alias("frequent")).write.parquet(f"{folder}/common")
    common = spark.read.parquet(f"{folder}/common")
    listed = found.join(common, "anchor").groupBy("row").agg(F.collect_set(F.struct("anchor", "first", "last", "frequent")).alias("found"))
    near = rows.join(listed, "row").select("row", "text", "found")
    parts = found.count() // COMPARED + 1
    near.mapInArrow(lambda batches: _surroundings(batches, parts), _COMPARED_SCHEMA) \
        .groupBy("part").applyInArrow(_repeats, "row bigint, start bigint, end bigint") \
        .write.parquet(f"{folder}/repeats")
    runs = spark.read.parquet(f"{folder}/repeats").groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in chunks(batches):
            done = [_kept(t, r or []) for t, r in zip(texts, part.column(2).to_pylist())]
            kept = [b"".join(k) for k, _ in done]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(kept, pa.binary()), pa.array([len(t) for t in texts], pa.int64()),
                                              pa.array([len(t) - len(k) for t, k in zip(texts, kept)], pa.int64()),
                                              pa.array([s for _, s in done], pa.int64())], [doc_id, "kept", "n_bytes", "n_removed", "n_spans"])

    kind = documents.schema[doc_id].dataType.simpleString()
    return rows.join(runs, "row", "left").select("id", "text", "runs").mapInArrow(
        cut, f"`{doc_id}` {kind}, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")


def run_remove_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What repeated passages leave of every document, as text and as a digest of its bytes.

    Where a cut lies within a character, the text shows a replacement character.
    """
    done = remove_repeats(read_raw(spark, source_dir, "documents"), run_folder(spark, "repeated-bytes"))
    return done.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                       F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
