"""Shards are even, whole and numbered without gaps."""

from __future__ import annotations

import zlib

from pyspark.sql import functions as F

from shelfwise.llm.kd_shards import kd_shards, run_kd_shards
from shelfwise.session import run_folder
from shelfwise.sources.tables import read_raw


def slots_whole(rows):
    by = {}
    for r in rows:
        by.setdefault(r.shard, []).append(r.slot)
    return all(sorted(v) == list(range(len(v))) for v in by.values())


def test_even_bytes(spark, sf001):
    text = {r.doc_id: (r.text or "").encode() for r in read_raw(spark, sf001, "documents").collect()}
    rows = run_kd_shards(spark, sf001).collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in rows} == {k: (len(t) + 1, zlib.crc32(t)) for k, t in text.items()}
    total = [sum(r["size"] for r in rows if r.shard == k) for k in range(8)]
    assert slots_whole(rows) and max(total) - min(total) <= 4 * max(r["size"] for r in rows)


def test_odd_rows(spark):
    rows = [(k, "same", 10) for k in range(300)] + [(1000, None, 10), (None, "x", 10), (None, "x", 10)]
    df = spark.createDataFrame(rows, "id long, kind string, size long")
    axes = {"kind": F.crc32(F.col("kind").cast("binary")), "id": F.col("id")}
    got = kd_shards(df, "size", axes, ["id", "kind"], 3, run_folder(spark, "t")).collect()
    assert len(got) == 303 and slots_whole(got)
    assert all(98 <= sum(r.shard == k for r in got) <= 104 for k in range(3))
    assert kd_shards(df.limit(0), "size", axes, ["id", "kind"], 8, run_folder(spark, "t")).count() == 0
    assert kd_shards(df.limit(1), "size", axes, ["id", "kind"], 8, run_folder(spark, "t")).count() == 1
