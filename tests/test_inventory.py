"""Stock-count parsing, ingest and reports."""

from __future__ import annotations

import pytest

from oracle import assert_matches_reference
from shelfwise.plans.inventory import (
    inventory_ingest,
    run_inventory_csv_rejects,
    run_inventory_drop_lateness,
    run_inventory_ingest,
    run_inventory_weekly_stock,
)
from shelfwise.session import run_folder
from shelfwise.sources.stock_counts import classify_lines

CASES = [
    ("inv_date_sk,inv_item_sk,inv_warehouse_sk,inv_quantity_on_hand", "bad_value"),
    ("106,10,1,3", None),
    ("106,11,1,", None),
    ("106,12,1,x", "bad_value"),
    ("106,13", "field_count"),
    ("106,14,1,5,9", "field_count"),
    ("", "blank"),
    ("   \r", "blank"),
    (" 106 , 15 , 1 , 7 \r", None),
    ("106,16,1,12.5", "bad_value"),
    ("106,17,1,1e3", "bad_value"),
    ('106,18,1,"7"', "bad_value"),
    ("106,19,1,12345678901234567890123", "bad_value"),
    ("106,,1,4", "bad_value"),
    ("+106,20,-1,-4", None),
    ("106,21,1,4\r\r", "bad_value"),
]


def test_line_classification(spark):
    df = spark.createDataFrame([(i, x) for i, (x, _) in enumerate(CASES)], "line_no bigint, line string")
    got = {r.line_no: r for r in classify_lines(df).collect()}
    for i, (_, reason) in enumerate(CASES):
        assert got[i].reject_reason == reason, CASES[i]
        assert got[i].is_valid == (reason is None)
    assert (got[1].inv_date_sk, got[1].inv_item_sk, got[1].inv_warehouse_sk, got[1].inv_quantity_on_hand) == (106, 10, 1, 3)
    assert got[2].inv_quantity_on_hand is None and got[2].is_valid
    assert got[8].inv_item_sk == 15 and got[8].inv_quantity_on_hand == 7
    assert (got[14].inv_date_sk, got[14].inv_warehouse_sk, got[14].inv_quantity_on_hand) == (106, -1, -4)


def test_ingest_replaces_table_and_splits_rejects(spark):
    import datetime as dt

    rows = [("f_new", dt.datetime(2024, 1, 2), i + 1, x) for i, (x, _) in enumerate(CASES[:6])]
    rows.append(("f_old", dt.datetime(2024, 1, 1), 1, "1,1,1,1"))
    drops = spark.createDataFrame(rows, "drop_file string, drop_ts timestamp_ntz, line_no bigint, line string")
    root = run_folder(spark, "test_ingest")
    old = spark.createDataFrame([(9, 9, 9, 9)], "inv_date_sk bigint, inv_item_sk bigint, inv_warehouse_sk bigint, inv_quantity_on_hand bigint")
    old.write.parquet(f"{root}/inv")
    table = inventory_ingest(spark, drops, f"{root}/inv", f"{root}/rej", f"{root}/stage")
    assert sorted(tuple(r) for r in table.collect()) == [(106, 10, 1, 3), (106, 11, 1, None)]
    rejects = spark.read.parquet(f"{root}/rej")
    assert rejects.count() == 4
    assert table.count() + rejects.count() == 6


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rejects_matches_sql(spark, request, folder):
    src = request.getfixturevalue(folder)
    assert assert_matches_reference(run_inventory_csv_rejects(spark, src), src, "inventory_csv_rejects") > 0


def test_weekly_stock_matches_sql(spark, odd):
    assert assert_matches_reference(run_inventory_weekly_stock(spark, odd), odd, "inventory_weekly_stock") > 0


def test_drop_lateness_matches_sql(spark, odd):
    assert assert_matches_reference(run_inventory_drop_lateness(spark, odd), odd, "inventory_drop_lateness") > 0
