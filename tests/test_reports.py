"""Reports over facts, lines, calendar and customers."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from oracle import duck_rows
from shelfwise.plans import reference_sql
from shelfwise.plans import reports as R

WITH_SQL = [
    ("weekly_item_sales", R.run_weekly_item_sales),
    ("weekly_star_view", R.run_weekly_star_view),
    ("low_stock_alerts", R.run_low_stock_alerts),
    ("stockout_weeks", R.run_stockout_weeks),
    ("stock_without_sales", R.run_stock_without_sales),
    ("item_moving_average", R.run_item_moving_average),
    ("top_items_per_week", R.run_top_items_per_week),
    ("warehouse_weekly_summary", R.run_warehouse_weekly_summary),
    ("yearly_item_profit", R.run_yearly_item_profit),
    ("category_sales_by_year", R.run_category_sales_by_year),
    ("inventory_turnover", R.run_inventory_turnover),
    ("abc_item_classes", R.run_abc_item_classes),
    ("slow_moving_items", R.run_slow_moving_items),
    ("daily_sales_by_channel", R.run_daily_sales_by_channel),
    ("sales_rejects", R.run_sales_rejects),
    ("sales_unknown_dates", R.run_sales_unknown_dates),
    ("duplicate_sales_lines", R.run_duplicate_sales_lines),
    ("calendar_check", R.run_calendar_check),
    ("sales_by_customer_state", R.run_sales_by_customer_state),
    ("customer_first_sale_mismatch", R.run_customer_first_sale_mismatch),
]


def test_star_view_is_registered(spark, sf0001):
    R.run_weekly_star_view(spark, sf0001)
    assert spark.table(R.STAR_VIEW).count() == R.Facts(spark, sf0001).weekly().count()


def test_calendar_check_finds_broken_calendar(spark):
    cal = spark.createDataFrame(
        [(10, 1, 2024, 0), (11, 1, 2024, 1), (11, 1, 2024, 2), (13, 2, 2024, 1)],
        "d_date_sk bigint, wk_num bigint, yr_num bigint, day_of_wk_num bigint",
    )
    got = {(r.rule, r.subject) for r in R.calendar_violations(cal).collect()}
    assert got == {
        ("duplicate_key", 11), ("week_start", 202402), ("week_size", 202401),
        ("week_size", 202402), ("gap", 11),
    }


def _lines_sql():
    return """SELECT 'catalog' AS channel, cs_item_sk AS item_sk, cs_warehouse_sk AS warehouse_sk,
       cs_sold_date_sk AS d FROM catalog_sales WHERE cs_quantity IS NOT NULL AND cs_sales_price IS NOT NULL
       AND cs_sold_date_sk >= 0
       UNION ALL SELECT 'web', ws_item_sk, ws_warehouse_sk, ws_sold_date_sk FROM web_sales
       WHERE ws_quantity IS NOT NULL AND ws_sales_price IS NOT NULL AND ws_sold_date_sk >= 0"""


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_distinct_within_bounds(spark, request, folder):
    src = request.getfixturevalue(folder)
    got = {(r.warehouse_sk, r.yr_num, r.wk_num): r.items_est
           for r in R.run_approx_distinct_items_per_warehouse_week(spark, src).collect()}
    _, exact = duck_rows(src, f"""SELECT l.warehouse_sk, c.yr_num, c.wk_num, COUNT(DISTINCT l.item_sk)
        FROM ({_lines_sql()}) l JOIN date_dim c ON c.d_date_sk = l.d GROUP BY ALL""")
    assert len(got) == len(exact)
    for w, y, k, n in exact:
        est = got[(w, y, k)]
        assert est == n if n < 100 else abs(est - n) <= 0.05 * n


def test_quantiles_within_rank_bounds(spark, odd):
    got = R.run_approx_weekly_qty_quantiles(spark, odd).collect()
    weekly = R.Facts(spark, odd).weekly().filter("warehouse_sk IS NOT NULL").select(
        "warehouse_sk", "sold_yr_num", "sum_qty_wk").collect()
    groups = {}
    for r in weekly:
        groups.setdefault((r[0], r[1]), []).append(r[2])
    assert len(got) == len(groups)
    for r in got:
        vals = sorted(groups[(r.warehouse_sk, r.sold_yr_num)])
        n = len(vals)
        assert r.rows == n
        for v, q in ((r.p50, 0.5), (r.p90, 0.9)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_frequent_items_bounds(spark, request, folder):
    src = request.getfixturevalue(folder)
    got = {r.item_sk: r.lines_est for r in R.run_approx_top_items(spark, src).collect()}
    _, exact = duck_rows(src, f"SELECT item_sk, COUNT(*) FROM ({_lines_sql()}) GROUP BY item_sk")
    n = sum(c for _, c in exact)
    for item, c in exact:
        if c > 0.01 * n:
            assert item in got and abs(got[item] - c) <= 0.005 * n
        if c < 0.005 * n:
            assert item not in got


def test_clone_dimensions_counts(spark, sf0001):
    got = {r.table_name: r.row_count for r in R.run_clone_dimensions(spark, sf0001).collect()}
    raw = R.RawLayer(spark, sf0001)
    assert got == {
        "analytics.item_dim": raw.item.count(),
        "analytics.warehouse_dim": raw.warehouse.count(),
        "analytics.date_dim": raw.date_dim.count(),
    }


def test_item_classes_follow_the_running_share(spark):
    """Ties go by item, negative amounts come last, and a year without amounts has no shares."""
    rows = [(2001, 1, "50.00"), (2001, 2, "30.00"), (2001, 4, "10.00"), (2001, 3, "10.00"),
            (2001, 5, "5.00"), (2001, 6, "-5.00"), (2002, 7, None)]
    yearly = spark.createDataFrame(rows, "sold_yr_num int, item_sk int, amount string") \
        .withColumn("amount", F.col("amount").cast("decimal(17,2)"))
    found = {r.item_sk: (r.cum_share, r.abc) for r in R.abc_item_classes(yearly).collect()}
    assert found == {1: (0.5, "A"), 2: (0.8, "A"), 3: (0.9, "B"), 4: (1.0, "C"), 5: (1.05, "C"), 6: (1.0, "C"), 7: (None, "C")}
