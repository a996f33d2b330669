"""Table helpers: create-if-absent, append by name, count-file reader, partition replace."""

from __future__ import annotations

import os

from shelfwise.operators.tables import (
    create_table_if_absent,
    high_water_mark,
    insert_by_name,
    read_table,
    replace_from_mark,
)
from shelfwise.schemas import INVENTORY
from shelfwise.session import run_folder
from shelfwise.sources.stock_counts import read_count_files


def test_create_if_absent_keeps_existing_rows(spark):
    root = run_folder(spark, "test_create")
    path = f"{root}/raw/inventory"
    assert create_table_if_absent(spark, path, INVENTORY)
    assert spark.read.parquet(path).schema == INVENTORY
    insert_by_name(spark.createDataFrame([(4, 3, 2, 1)], INVENTORY).select(
        "inv_quantity_on_hand", "inv_warehouse_sk", "inv_item_sk", "inv_date_sk"), path,
        [f.name for f in INVENTORY.fields])
    assert not create_table_if_absent(spark, path, INVENTORY)
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(4, 3, 2, 1)]
    assert create_table_if_absent(spark, path, INVENTORY, replace=True)
    assert spark.read.parquet(path).count() == 0


def test_count_file_reader_keeps_carriage_returns(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "a.csv").write_bytes(b"inv_date_sk,inv_item_sk,inv_warehouse_sk,inv_quantity_on_hand\r\n"
                                   b"106,10,1,3\r\n106,11,1,\n106,12,1,4\r\r\n\n")
    rows = read_count_files(spark, str(folder)).collect()
    assert [r.reject_reason for r in rows] == ["bad_value", None, None, "bad_value", "blank"]
    assert all(os.path.basename(r.drop_file) == "a.csv" for r in rows)


def test_replace_from_mark_empties_partitions_without_rows(spark):
    root = run_folder(spark, "test_empty_partition")
    target = f"{root}/fact"
    cols = ["k", "v"]
    first = spark.createDataFrame([(1, 1), (5, 1), (9, 1)], "k bigint, v bigint")
    replace_from_mark(spark, target, first, "k", None, 4, f"{root}/s1", cols)
    assert high_water_mark(spark, target, "k") == 9
    # Recompute from key 5 on, but key 9's row is gone from the new input.
    again = spark.createDataFrame([(5, 2)], "k bigint, v bigint")
    replace_from_mark(spark, target, again, "k", 5, 4, f"{root}/s2", cols, sort_by=["k"])
    got = sorted(tuple(r) for r in spark.read.parquet(target).select(*cols).collect())
    assert got == [(1, 1), (5, 2)]
    assert high_water_mark(spark, target, "k") == 5


def _stopped(spark, monkeypatch, stop, target, root):
    """Runs a refresh that dies at ``stop``, then a plain one; returns the table."""
    from shelfwise.operators import tables

    rows = lambda low, high, v: spark.createDataFrame([(k, v) for k in range(low, high)], "k long, v string")
    cols = ["k", "v"]
    tables.replace_from_mark(spark, target, rows(0, 10, "old"), "k", None, 1, f"{root}/s0", cols)

    def dies(*args):
        if stop == "published":
            whole(*args)
        elif stop == "half_published":
            tables.write_table(rows(0, 0, ""), f"{target}/period=8")  # one folder emptied, its new rows not yet there
        raise KeyboardInterrupt

    whole = tables.replace_partitions
    with monkeypatch.context() as m:
        m.setattr(tables, "replace_partitions", dies)
        try:
            tables.replace_from_mark(spark, target, rows(7, 12, "new"), "k", 7, 1, f"{root}/s1", cols)
        except KeyboardInterrupt:
            pass
    tables.finish_publishing(spark, target)
    mark = tables.high_water_mark(spark, target, "k")
    tables.replace_from_mark(spark, target, rows(mark, 12, "new"), "k", mark, 1, f"{root}/s2", cols)
    return sorted(map(tuple, read_table(spark, target, cols).collect()))


def test_a_stop_at_any_point_changes_nothing(spark, monkeypatch):
    for stop in ("staged", "half_published", "published"):
        root = run_folder(spark, "stops")
        got = _stopped(spark, monkeypatch, stop, f"{root}/t", root)
        assert got == [(k, "old") for k in range(7)] + [(k, "new") for k in range(7, 12)], stop


def test_a_batch_is_added_once(spark):
    from pyspark.sql import functions as F

    from shelfwise.operators.tables import merge_additive

    root = run_folder(spark, "added")
    batch = spark.createDataFrame([(1, 5)], "k long, n long")
    for run in ("batch-0", "batch-0", "batch-1"):
        merge_additive(spark, f"{root}/t", batch, ["k"], ["n"], F.col("k"), f"{root}/s-{run}", run)
    assert read_table(spark, f"{root}/t", ["k", "n"]).collect() == [(1, 10)]


def test_an_upsert_survives_a_stop(spark, monkeypatch):
    """Rows beside the replaced ones are in the finished stage, and the next upsert publishes it first."""
    from pyspark.sql import functions as F

    from shelfwise.operators import tables

    target = f"{run_folder(spark, 'upserts')}/t"
    upsert = lambda rows, n: tables.replace_keys_in_partitions(
        spark, target, spark.createDataFrame(rows, "k long, v string"), ["k"], F.expr("k div 10"), f"{target}-s{n}")
    upsert([(1, "old"), (2, "old"), (11, "old")], 0)

    def dies(*args):
        tables.write_table(spark.createDataFrame([], "k long, v string"), f"{target}/period=0")
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(tables, "replace_partitions", dies)
        try:
            upsert([(1, "new")], 1)
        except KeyboardInterrupt:
            pass
    upsert([(3, "new")], 2)
    assert sorted(map(tuple, read_table(spark, target, ["k", "v"]).collect())) == [(1, "new"), (2, "old"), (3, "new"), (11, "old")]


def test_the_journal_stays_short(spark):
    """Refreshes leave no notes behind, however many there were."""
    from shelfwise.operators.tables import published_runs

    target = f"{run_folder(spark, 'journal')}/t"
    for n in range(3):
        replace_from_mark(spark, target, spark.createDataFrame([(1, n)], "k long, v long"), "k", None, 4, f"{target}-s{n}", ["k", "v"])
    assert published_runs(spark, target) == set()
