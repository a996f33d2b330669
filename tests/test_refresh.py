"""Incremental refreshes, run-by-run replay versus one-pass reconstruction."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from oracle import assert_matches_reference, normalized
from shelfwise.operators.facts import DAILY_COLUMNS, WEEKLY_COLUMNS, daily_fact
from shelfwise.operators.tables import high_water_mark, read_table
from shelfwise.plans import refresh as R
from shelfwise.plans.inventory import stock_rows
from shelfwise.plans.sales import daily_sales, weekly_sales_inventory
from shelfwise.session import run_folder

CAL = [(1000 + i, 1 + i // 7, 2024, i % 7) for i in range(35)]

# (load day, sale day, warehouse, item, quantity)
LINES = [
    ("2023-12-27", 1000, 2, 2, 1),
    ("2024-01-05", 1001, 1, 1, 5),
    ("2024-01-05", 1002, 1, 1, 3),
    ("2024-01-05", 1004, 1, 2, 4),
    ("2024-01-06", 1003, 1, 1, 4),
    ("2024-01-06", 1001, 1, 1, 2),
    ("2024-01-07", 1005, 1, 1, 1),
    ("2024-01-07", 1003, 2, 1, 2),
    ("2024-01-09", 1008, 1, 1, 7),
    ("2024-01-09", 1004, 1, 1, -1),
    ("2024-01-14", 1012, 1, 3, 3),
    ("2024-01-14", 1009, 1, 1, -7),
    ("2024-01-16", 1015, 1, 1, 2),
    ("2024-01-16", 1010, 1, 1, 1),
    ("2024-01-16", 1016, None, 1, 6),
]
# (file, landed, line)
DROPS = [
    ("f1", "2024-01-07 08:00:00", "1006,1,1,3"),
    ("f2", "2024-01-15 08:00:00", "1013,1,1,1"),
    ("f2", "2024-01-15 08:00:00", "1013,3,1,"),
    ("f3", "2024-02-20 08:00:00", "1006,2,1,9"),
    ("f4", "2024-01-21 08:00:00", "1020,1,1,50"),
]


@pytest.fixture(scope="module")
def tables(spark):
    cal = spark.createDataFrame(CAL, "d_date_sk bigint, wk_num bigint, yr_num bigint, day_of_wk_num bigint")
    rows = [
        (i, d, w, it, q, Decimal("1.00"), Decimal("0.50"), dt.datetime.fromisoformat(ld + " 06:00:00"))
        for i, (ld, d, w, it, q) in enumerate(LINES)
    ]
    schema = (
        "{p}order_number bigint, {p}sold_date_sk bigint, {p}warehouse_sk bigint, {p}item_sk bigint, "
        "{p}quantity bigint, {p}sales_price decimal(7,2), {p}net_profit decimal(7,2), {p}load_ts timestamp_ntz"
    )
    catalog = spark.createDataFrame(rows[0::2], schema.format(p="cs_"))
    web = spark.createDataFrame(rows[1::2], schema.format(p="ws_"))
    drops = spark.createDataFrame(
        [(f, dt.datetime.fromisoformat(ts), i + 1, line) for i, (f, ts, line) in enumerate(DROPS)],
        "drop_file string, drop_ts timestamp_ntz, line_no bigint, line string",
    )
    return cal, catalog, web, drops


def _replay_run_by_run(spark, cal, catalog, web, drops, weekly_runs_out=None):
    root = run_folder(spark, "test_replay")
    daily_t, weekly_t = f"{root}/daily", f"{root}/weekly"
    days = sorted({dt.date.fromisoformat(d) for d, *_ in LINES})
    stocks = stock_rows(drops)
    for i, day in enumerate(days):
        end = F.lit(day + dt.timedelta(days=1)).cast("timestamp_ntz")
        R.refresh_daily_sales(
            spark, daily_t, catalog.filter(F.col("cs_load_ts") < end), web.filter(F.col("ws_load_ts") < end),
            cal, f"{root}/sd{i}", period_days=3,
        )
        if day.isoweekday() == 7:
            done = R.refresh_weekly_sales_inventory(
                spark, weekly_t, read_table(spark, daily_t), stocks.filter(F.col("drop_ts") < end), cal,
                f"{root}/sw{i}", period_days=7,
            )
            if weekly_runs_out is not None:
                weekly_runs_out.append((day, done.mark))
    done = R.refresh_weekly_sales_inventory(
        spark, weekly_t, read_table(spark, daily_t), stocks, cal, f"{root}/swf", period_days=7)
    if weekly_runs_out is not None:
        weekly_runs_out.append((None, done.mark))
    return read_table(spark, daily_t, DAILY_COLUMNS), read_table(spark, weekly_t, WEEKLY_COLUMNS)


def test_late_stock_files_match_run_marks(spark, tables):
    cal, catalog, web, drops = tables
    runs = []
    _replay_run_by_run(spark, cal, catalog, web, drops, runs)
    # Brute force: a week's last recompute is the last run whose mark was not after it.
    def state_day(week):
        last = None
        for day, mark in runs:
            if (mark or 0) <= week:
                last = ("run", day)
        return last[1]

    expected = {}
    for f, ts, line in DROPS:
        d, item, wh, qty = line.split(",")
        week = 1000 + 7 * ((int(d) - 1000) // 7)
        sd = state_day(week)
        landed = dt.datetime.fromisoformat(ts).date()
        if sd is not None and landed > sd:
            n, q = expected.get((f, week), (0, 0))
            expected[(f, week)] = (n + 1, q + (int(qty) if qty else 0))
    got = {(r.drop_file, r.week_start_sk): (r.late_lines, r.late_qty)
           for r in R.late_stock_files(spark, R.DailyReplay(catalog, web), drops, cal).collect()}
    assert got == expected
    assert ("f3", 1000) in got


def test_one_pass_reconstruction_equals_run_by_run(spark, tables):
    cal, catalog, web, drops = tables
    daily_runs, weekly_runs = _replay_run_by_run(spark, cal, catalog, web, drops)
    replay = R.DailyReplay(catalog, web)
    assert normalized(replay.daily_as_of(cal).collect()) == normalized(daily_runs.collect())
    rebuilt = R.weekly_replay(spark, replay, stock_rows(drops), cal)
    assert normalized(rebuilt.select(*WEEKLY_COLUMNS).collect()) == normalized(weekly_runs.collect())
    # Late lines and the late stock file are what differ from a full build.
    full_daily = daily_sales(catalog, web, cal)
    assert full_daily.count() >= daily_runs.count()
    missed = {(r.sold_date_sk, r.quantity) for r in replay.missed().collect()}
    assert missed == {(1001, 2), (1003, 4), (1003, 2), (1004, -1), (1010, 1)}
    full_weekly = {(r.warehouse_sk, r.item_sk, r.sold_wk_sk): r.inv_qty_wk
                   for r in weekly_sales_inventory(full_daily, drops, cal).collect()}
    inc_weekly = {(r.warehouse_sk, r.item_sk, r.sold_wk_sk): r.inv_qty_wk for r in weekly_runs.collect()}
    assert full_weekly[(1, 2, 1000)] == 9 and inc_weekly[(1, 2, 1000)] == 0


def test_weekly_drift_matches_brute_force(spark, tables):
    cal, catalog, web, drops = tables
    _, weekly_runs = _replay_run_by_run(spark, cal, catalog, web, drops)
    full = weekly_sales_inventory(daily_sales(catalog, web, cal), drops, cal)
    kept = {(r.warehouse_sk, r.item_sk, r.sold_wk_sk): (r.sum_qty_wk, r.sum_amt_wk, r.inv_qty_wk)
            for r in weekly_runs.collect()}
    rebuilt = {(r.warehouse_sk, r.item_sk, r.sold_wk_sk): (r.sum_qty_wk, r.sum_amt_wk, r.inv_qty_wk)
               for r in full.collect()}
    expected = {}
    for key in set(kept) | set(rebuilt):
        if key not in kept:
            expected[key] = "missing_week"
        elif key not in rebuilt:
            expected[key] = "extra_week"
        elif kept[key][:2] != rebuilt[key][:2]:
            expected[key] = "sales_differ"
        elif kept[key][2] != rebuilt[key][2]:
            expected[key] = "stock_differ"
    replay = R.DailyReplay(catalog, web)
    drift = R.weekly_drift(R.weekly_replay(spark, replay, stock_rows(drops), cal), full)
    got = {(r.warehouse_sk, r.item_sk, r.sold_wk_sk): r.drift for r in drift.collect()}
    assert got == expected
    assert got[(1, 2, 1000)] == "stock_differ"


def test_rerun_changes_nothing_and_keeps_earlier_partitions(spark, tables):
    cal, catalog, web, drops = tables
    root = run_folder(spark, "test_rerun_daily")
    target = f"{root}/daily"
    R.refresh_daily_sales(spark, target, catalog, web, cal, f"{root}/s1", period_days=3)
    before = normalized(read_table(spark, target).collect())
    import glob
    import os

    base = target.replace("file:", "")
    old_files = {p: os.path.getmtime(p) for p in glob.glob(f"{base}/period=33[3-7]/*.parquet")}
    R.refresh_daily_sales(spark, target, catalog, web, cal, f"{root}/s2", period_days=3)
    assert normalized(read_table(spark, target).collect()) == before
    assert old_files and all(os.path.getmtime(p) == t for p, t in old_files.items())
    assert high_water_mark(spark, target, "sold_date_sk") == 1016


def test_stopped_refresh_restarts_with_old_mark(spark, tables):
    cal, catalog, web, drops = tables
    root = run_folder(spark, "test_restart")
    target = f"{root}/daily"
    early = catalog.filter("cs_load_ts < TIMESTAMP_NTZ'2024-01-10 00:00:00'")
    R.refresh_daily_sales(spark, target, early, web.limit(0), cal, f"{root}/s0", period_days=3)
    stopped = R.refresh_daily_sales(spark, target, catalog, web, cal, f"{root}/s1", period_days=3, publish=False)
    assert not stopped.published
    R.refresh_daily_sales(spark, target, catalog, web, cal, f"{root}/s2", mark=stopped.mark, period_days=3)
    clean = f"{root}/clean"
    R.refresh_daily_sales(spark, clean, early, web.limit(0), cal, f"{root}/c0", period_days=3)
    R.refresh_daily_sales(spark, clean, catalog, web, cal, f"{root}/c1", period_days=3)
    assert normalized(read_table(spark, target).collect()) == normalized(read_table(spark, clean).collect())


@pytest.mark.parametrize(
    "name,job",
    [
        ("daily_sales_incremental", R.run_daily_sales_incremental),
        ("late_sales_lines", R.run_late_sales_lines),
    ],
)
def test_replay_jobs_match_sql_on_dirty_copy(spark, odd, name, job):
    assert_matches_reference(job(spark, odd), odd, name)


def test_weekly_incremental_matches_reconstruction(spark, sf001):
    from shelfwise.sources.tables import RawLayer

    got = R.run_weekly_sales_inventory_incremental(spark, sf001)
    raw = RawLayer(spark, sf001)
    replay = R.DailyReplay(raw.catalog_sales, raw.web_sales)
    rebuilt = R.weekly_replay(spark, replay, stock_rows(raw.inventory_drops), raw.date_dim)
    assert normalized(got.collect()) == normalized(rebuilt.select(*WEEKLY_COLUMNS).collect())
    assert got.groupBy("warehouse_sk", "item_sk", "sold_wk_sk").count().filter("count > 1").count() == 0
