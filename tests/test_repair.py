"""Repairs after late data, and bringing up a new warehouse."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle import normalized
from shelfwise.operators.facts import DAILY_COLUMNS, WEEKLY_COLUMNS
from shelfwise.operators.tables import read_table
from shelfwise.plans import repair, warehouse
from shelfwise.plans.customers import customer_history, extract_dates, read_snapshot, refresh_customer_history
from shelfwise.plans.refresh import maintained_facts
from shelfwise.plans.sales import daily_sales, weekly_sales_inventory
from shelfwise.session import run_folder
from shelfwise.sources.tables import RawLayer


def rows(df):
    return normalized(df.collect())


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_facts_are_whole_after_the_repair(spark, request, folder):
    raw, root = RawLayer(spark, request.getfixturevalue(folder)), run_folder(spark, "test_repair")
    daily, weekly = maintained_facts(spark, raw, root)
    before = read_table(spark, weekly, WEEKLY_COLUMNS).toPandas()
    report = repair.repair_facts(spark, raw, daily, weekly, f"{root}/stage/one").collect()
    right = daily_sales(raw.catalog_sales, raw.web_sales, raw.date_dim)
    after = weekly_sales_inventory(right, raw.inventory_drops, raw.date_dim)
    assert rows(read_table(spark, daily, DAILY_COLUMNS)) == rows(right)
    assert rows(read_table(spark, weekly, WEEKLY_COLUMNS)) == rows(after)
    old = {w: sorted(map(repr, g.values.tolist())) for w, g in before.groupby("sold_wk_sk")}
    new = {w: sorted(map(repr, g.values.tolist())) for w, g in after.toPandas().groupby("sold_wk_sk")}
    assert {r.sold_wk_sk for r in report} == {w for w in old.keys() | new.keys() if old.get(w) != new.get(w)} != set()
    for r in report:
        assert (r.rows_before, r.rows_after) == (len(old.get(r.sold_wk_sk, [])), len(new.get(r.sold_wk_sk, [])))
    assert repair.repair_facts(spark, raw, daily, weekly, f"{root}/stage/two").count() == 0


@pytest.mark.parametrize("late", [0, 1, 2])
def test_late_copy_gives_the_history_of_copies_in_order(spark, sf0001, late):
    extract, root = RawLayer(spark, sf0001).customer_extract, run_folder(spark, "test_restate")
    day = extract_dates(extract)[late]
    refresh_customer_history(spark, extract.filter(F.col("extract_date") != F.lit(day)), root)
    path = f"{root}/intermediate/customer_snapshot"
    before = read_snapshot(spark, path).toPandas()
    changed = repair.restate_customer_history(spark, extract, day, root).collect()
    assert rows(read_snapshot(spark, path)) == rows(customer_history(extract))
    versions = lambda df: {k: sorted(map(repr, g.values.tolist())) for k, g in df.groupby("customer_sk")}
    old, new = versions(before), versions(read_snapshot(spark, path).toPandas())
    assert {r.customer_sk: (r.versions_before, r.versions_after) for r in changed} == {
        k: (len(old.get(k, [])), len(new[k])) for k in new if old.get(k) != new[k]}
    assert repair.restate_customer_history(spark, extract, day, root).count() == 0
    assert rows(refresh_customer_history(spark, extract, root)) == rows(customer_history(extract))


def test_copies_not_yet_applied_stay_out(spark, sf0001):
    extract, root = RawLayer(spark, sf0001).customer_extract, run_folder(spark, "test_restate")
    first, second, third, *_ = extract_dates(extract)
    refresh_customer_history(spark, extract.filter(F.col("extract_date").isin(first, third)), root)
    repair.restate_customer_history(spark, extract, second, root)
    assert rows(read_snapshot(spark, f"{root}/intermediate/customer_snapshot")) == rows(
        customer_history(extract.filter(F.col("extract_date") <= F.lit(third))))


def test_new_warehouse(spark, sf0001):
    result = {(r.phase, r.table_name): (r.column_count, r.row_count) for r in warehouse.run_warehouse_first_load(spark, sf0001).collect()}
    sizes = {r.table_name: r.row_count for r in warehouse.run_warehouse_refresh(spark, sf0001).collect()}
    columns = {"customer_snapshot": 20, "customer_dim": 45, "daily_aggregated_sales": 8, "weekly_sales_inventory": 12}
    assert result == {
        (phase, name): (columns[name], sizes[name] if phase in ("loaded", "created_again") else 0)
        for phase in ("created", "no_data", "loaded", "created_again") for name in columns}
