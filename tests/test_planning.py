"""Stock planning, shoppers and the key audit against their SQL definitions, and the laws that they keep."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_matches_reference
from shelfwise.plans import key_audit, shoppers, stock_planning
from shelfwise.session import run_folder

JOBS = {
    "stock_count_reconciliation": stock_planning.run_stock_count_reconciliation,
    "replenishment_plan": stock_planning.run_replenishment_plan,
    "items_bought_together": shoppers.run_items_bought_together,
    "customer_retention": shoppers.run_customer_retention,
    "dangling_keys": key_audit.run_dangling_keys,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_matches_sql(spark, data_root, name, folder):
    source = os.path.join(data_root, folder)
    assert assert_matches_reference(JOBS[name](spark, source), source, name)


def test_spares_fill_shortages_in_order(spark):
    """Two shortages of 8 and 5 share spares of 6 and 4; equal ones go by warehouse, and 3 units are ordered."""
    balance = [(1, 4), (2, -5), (3, 6), (4, -8), (5, 0)]
    df = spark.createDataFrame([(2000, 1, 7, w, b) for w, b in balance] + [(2000, 2, 7, 1, -2), (2000, 2, 8, 1, 9)],
                               "yr_num long, wk_num long, item_sk long, warehouse_sk long, balance long")
    plan = stock_planning.replenishment_plan(df)
    assert {tuple(r)[1:] for r in plan.collect()} == {
        (1, 7, 3, 4, 6), (1, 7, 1, 4, 2), (1, 7, 1, 2, 2), (1, 7, None, 2, 3), (2, 7, None, 1, 2)}


def test_large_order_is_paired_in_parts(spark, monkeypatch):
    monkeypatch.setattr(shoppers, "ORDER_PART", 3)
    lines = [("web", 1, k, 1) for k in range(12)] * 2 + [("catalog", 1, 0, 1), ("catalog", 1, 11, 2), ("web", 2, 0, 1), ("web", 2, 5, -1)]
    df = spark.createDataFrame(lines, "channel string, order_number long, item_sk long, quantity long")
    rows = {(r.item_sk, r.rank): r for r in shoppers.items_bought_together(df, run_folder(spark, "t")).collect()}
    top = rows[0, 1]
    assert (top.other_item_sk, top.orders_both, top.orders_item) == (11, 2, 3)
    assert top.lift == pytest.approx((2 / 3) / (2 / 3))
    assert [rows[3, k].other_item_sk for k in range(1, 11)] == [0, 1, 2, 4, 5, 6, 7, 8, 9, 10]


def test_tasks_follow_the_number_of_pairs(spark, monkeypatch):
    """An order of 40 items has 780 pairs: at ten for each task they go to more tasks than the session's eight."""
    monkeypatch.setattr(shoppers, "TASK_PAIRS", 10, raising=False)
    df = spark.createDataFrame([("web", 1, k, 1) for k in range(40)], "channel string, order_number long, item_sk long, quantity long")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = shoppers.items_bought_together(df, run_folder(spark, "t"))
        assert found.count() == 400 and len(found.inputFiles()) > int(before)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_unexplained_units_add_up(spark, sf0001):
    """Over an item and warehouse, unexplained units are the last count minus the first plus all units sold between."""
    rows = stock_planning.run_stock_count_reconciliation(spark, sf0001)
    sums = rows.groupBy("item_sk", "warehouse_sk").agg(
        F.sum("unexplained").alias("all"), F.sum("sold").alias("sold"),
        F.max_by("counted", "count_day_sk").alias("last"), F.min_by("prev_counted", "count_day_sk").alias("first"))
    assert sums.filter("all <> last - first + sold").count() == 0 < sums.count()
