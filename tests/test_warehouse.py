"""The scheduled refresh of every table."""

from __future__ import annotations

import pytest

from oracle import assert_matches_reference, normalized
from shelfwise.operators.calendar import CalendarContractError, check_calendar
from shelfwise.plans.warehouse import run_warehouse_refresh, warehouse_refresh
from shelfwise.session import run_folder
from shelfwise.sources.tables import RawLayer


def test_refresh_counts_match_sql(spark, sf001):
    assert_matches_reference(run_warehouse_refresh(spark, sf001), sf001, "warehouse_refresh")


def test_second_refresh_changes_nothing(spark, sf0001):
    raw = RawLayer(spark, sf0001)
    root = run_folder(spark, "test_refresh_twice")
    warehouse_refresh(spark, raw, root)
    tables = ["intermediate/customer_snapshot", "analytics/customer_dim",
              "intermediate/daily_aggregated_sales", "analytics/weekly_sales_inventory"]
    before = {t: normalized(spark.read.parquet(f"{root}/{t}").collect()) for t in tables}
    warehouse_refresh(spark, raw, root)
    after = {t: normalized(spark.read.parquet(f"{root}/{t}").collect()) for t in tables}
    assert before == after


def test_broken_calendar_stops_refresh(spark):
    cal = spark.createDataFrame([(1, 1, 2024, 0), (1, 1, 2024, 1)],
                                "d_date_sk bigint, wk_num bigint, yr_num bigint, day_of_wk_num bigint")
    with pytest.raises(CalendarContractError):
        check_calendar(cal)
