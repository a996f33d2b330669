"""Daily and weekly facts: reference SQL at two scales and a hand-worked case."""

from __future__ import annotations

from decimal import Decimal

import pytest
from shelfwise.operators.facts import stock_by_week, weekly_fact
from shelfwise.plans.sales import (
    daily_sales,
    run_daily_sales,
    run_sales_lines_unified,
    run_weekly_sales_inventory,
)
from shelfwise.sources.stock_counts import classify_lines


CAL = [(100 + i, 1 if i < 7 else 2, 2024, i % 7) for i in range(14)]

# (channel, warehouse, item, date, qty, price, profit)
SALES = [
    ("c", 1, 10, 101, 10, "2.50", "5.00"),
    ("w", 1, 10, 101, 4, "3.00", None),
    ("c", 1, 10, 103, 7, "2.00", "-1.00"),
    ("w", 1, 11, 102, 15, "1.00", "2.00"),
    ("w", None, 10, 102, 1, "9.99", None),
    ("c", 1, 10, None, 5, "1.00", "1.00"),
    ("c", 1, 10, 101, None, "1.00", "1.00"),
    ("w", 1, 10, 101, 5, None, "1.00"),
    ("c", 2, 10, 104, 0, "4.00", "0.00"),
    ("c", 1, 10, 108, 64, "1.00", "3.00"),
    ("w", 1, 10, 108, 64, "1.00", "3.00"),
    ("w", 2, 11, 99, 3, "1.00", "1.00"),
    ("c", 2, 11, 108, 2, "5.00", "1.00"),
]
STOCK_LINES = ["106,10,1,3", "106,11,1,2", "106,10,2,50", "113,10,1,1", "113,11,2,", "113,12,1,40"]


def _sales(spark, channel):
    p = "cs_" if channel == "c" else "ws_"
    rows = [
        (w, i, d, q, None if pr is None else Decimal(pr), None if pf is None else Decimal(pf))
        for ch, w, i, d, q, pr, pf in SALES
        if ch == channel
    ]
    schema = (
        f"{p}warehouse_sk bigint, {p}item_sk bigint, {p}sold_date_sk bigint, {p}quantity bigint, "
        f"{p}sales_price decimal(7,2), {p}net_profit decimal(7,2)"
    )
    return spark.createDataFrame(rows, schema)


def _calendar(spark):
    return spark.createDataFrame(CAL, "d_date_sk bigint, wk_num bigint, yr_num bigint, day_of_wk_num bigint")


def test_worked_daily_and_weekly_case(spark):
    cal = _calendar(spark)
    daily = daily_sales(_sales(spark, "c"), _sales(spark, "w"), cal)
    got = {(r[0], r[1], r[2]): tuple(r[3:]) for r in daily.collect()}
    assert got[(1, 10, 101)] == (1, 2024, 14, Decimal("37.00"), Decimal("5.00"))
    assert got[(None, 10, 102)] == (1, 2024, 1, Decimal("9.99"), None)
    assert got[(1, 10, 108)] == (2, 2024, 128, Decimal("128.00"), Decimal("6.00"))
    assert got[(2, 11, 99)] == (None, None, 3, Decimal("3.00"), Decimal("1.00"))
    assert len(got) == 8

    lines = spark.createDataFrame([(x,) for x in STOCK_LINES], "line string")
    stock = classify_lines(lines).filter("is_valid")
    weekly = weekly_fact(daily, stock_by_week(stock, cal), cal)
    rows = {(r.warehouse_sk, r.item_sk, r.sold_wk_sk): r for r in weekly.collect()}
    assert len(rows) == 5
    r = rows[(1, 10, 100)]
    assert (r.sum_qty_wk, r.avg_qty_dy, r.inv_qty_wk, r.wks_sply, r.low_stock_flg_wk) == (
        21, Decimal("3.000000"), 3, Decimal("0.142857"), False)
    r = rows[(1, 10, 107)]
    assert (r.avg_qty_dy, r.wks_sply, r.low_stock_flg_wk) == (Decimal("18.285714"), Decimal("0.007813"), True)
    r = rows[(None, 10, 100)]
    assert (r.inv_qty_wk, r.wks_sply, r.low_stock_flg_wk, r.sum_profit_wk) == (0, Decimal("0.000000"), True, None)
    r = rows[(2, 11, 107)]
    assert (r.inv_qty_wk, r.low_stock_flg_wk) == (0, True)
    assert (2, 10, 100) not in rows  # zero-quantity week


def test_repeated_stock_rows_do_not_multiply_sales(spark):
    cal = _calendar(spark)
    daily = daily_sales(_sales(spark, "c"), _sales(spark, "w"), cal)
    lines = spark.createDataFrame([(x,) for x in STOCK_LINES + ["105,10,1,4"]], "line string")
    stock = classify_lines(lines).filter("is_valid")
    r = [x for x in weekly_fact(daily, stock_by_week(stock, cal), cal).collect()
         if (x.warehouse_sk, x.item_sk, x.sold_wk_sk) == (1, 10, 100)][0]
    assert (r.sum_qty_wk, r.inv_qty_wk) == (21, 7)


def test_worked_incremental_refresh(spark):
    from shelfwise.operators.facts import DAILY_COLUMNS, WEEKLY_COLUMNS
    from shelfwise.operators.tables import high_water_mark, read_table
    from shelfwise.plans.refresh import refresh_daily_sales, refresh_weekly_sales_inventory
    from shelfwise.session import run_folder

    cal = _calendar(spark)
    lines = spark.createDataFrame([(x,) for x in STOCK_LINES], "line string")
    stock = classify_lines(lines).filter("is_valid")
    root = run_folder(spark, "test_worked_incremental")
    daily_t, weekly_t = f"{root}/daily", f"{root}/weekly"

    def refresh(catalog, web, tag):
        refresh_daily_sales(spark, daily_t, catalog, web, cal, f"{root}/sd_{tag}", period_days=7)
        refresh_weekly_sales_inventory(spark, weekly_t, read_table(spark, daily_t), stock, cal,
                                       f"{root}/sw_{tag}", period_days=7)

    catalog, web = _sales(spark, "c"), _sales(spark, "w")
    refresh(catalog, web, "1")
    assert high_water_mark(spark, daily_t, "sold_date_sk") == 108
    assert high_water_mark(spark, weekly_t, "sold_wk_sk") == 107
    more = spark.createDataFrame(
        [(1, 10, d, q, Decimal("1.00"), Decimal("1.00")) for d, q in ((108, 2), (109, 10), (103, 100))],
        catalog.schema,
    )
    catalog = catalog.unionByName(more)
    refresh(catalog, web, "2")
    daily = {(r.warehouse_sk, r.item_sk, r.sold_date_sk): r for r in read_table(spark, daily_t, DAILY_COLUMNS).collect()}
    assert (daily[(1, 10, 108)].daily_qty, daily[(1, 10, 108)].daily_sales_amt) == (130, Decimal("130.00"))
    assert daily[(1, 10, 109)].daily_qty == 10 and daily[(1, 10, 103)].daily_qty == 7
    weekly = {(r.warehouse_sk, r.item_sk, r.sold_wk_sk): r for r in read_table(spark, weekly_t, WEEKLY_COLUMNS).collect()}
    r = weekly[(1, 10, 107)]
    assert (r.sum_qty_wk, r.sum_amt_wk, r.sum_profit_wk, r.avg_qty_dy, r.inv_qty_wk, r.wks_sply, r.low_stock_flg_wk) == (
        140, Decimal("140.00"), Decimal("8.00"), Decimal("20.000000"), 1, Decimal("0.007143"), True)
    assert len(daily) == 9 and len(weekly) == 5
    from oracle import normalized

    before = normalized(read_table(spark, weekly_t, WEEKLY_COLUMNS).collect())
    refresh(catalog, web, "3")
    assert normalized(read_table(spark, weekly_t, WEEKLY_COLUMNS).collect()) == before
