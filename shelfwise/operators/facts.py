"""Aggregations of the daily and weekly facts.

Shuffle plan: sales lines are summed by (warehouse, item, day) with a map-side
partial aggregate, so a best-selling item or a busy warehouse is combined
before the exchange and no task sees a hot key's raw lines. The calendar is a
size-checked broadcast. Weekly sales and weekly stock are each aggregated on
the same four keys in the same order, so the sales-to-stock join reuses both
hash partitionings instead of shuffling again, and stock is summed per week
before the join so a week with several counts never multiplies sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.measures import (
    avg_daily_quantity,
    low_stock_flag,
    null_as_zero,
    weeks_of_supply,
)
from shelfwise.operators.calendar import day_weeks, week_starts
from shelfwise.schemas import DAILY_SALES, MONEY, WEEKLY_SALES_INVENTORY

DAILY_KEYS = ["warehouse_sk", "item_sk", "sold_date_sk"]
WEEK_KEYS = ["warehouse_sk", "item_sk", "sold_yr_num", "sold_wk_num"]
DAILY_COLUMNS = [f.name for f in DAILY_SALES.fields]
WEEKLY_COLUMNS = [f.name for f in WEEKLY_SALES_INVENTORY.fields]


def aggregate_daily(lines: DataFrame) -> DataFrame:
    """Sums countable lines (with ``sales_amt``) per warehouse, item and day."""
    return lines.groupBy(*DAILY_KEYS).agg(
        F.sum("quantity").alias("daily_qty"),
        F.sum("sales_amt").cast(MONEY).alias("daily_sales_amt"),
        F.sum("net_profit").cast(MONEY).alias("daily_net_profit"),
    )


def add_calendar_week(daily: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Adds the calendar week and year of the sale day; unknown days keep NULLs."""
    cal = day_weeks(date_dim).withColumnsRenamed(
        {"d_date_sk": "sold_date_sk", "wk_num": "sold_wk_num", "yr_num": "sold_yr_num"}
    )
    return daily.join(cal, "sold_date_sk", "left").select(*DAILY_COLUMNS)


def daily_fact(lines: DataFrame, date_dim: DataFrame) -> DataFrame:
    """The daily sales fact from countable lines with amounts."""
    return add_calendar_week(aggregate_daily(lines), date_dim)


def aggregate_weekly(daily: DataFrame) -> DataFrame:
    """Sums daily rows of calendar days per warehouse, item, year and week."""
    return (
        daily.filter(F.col("sold_yr_num").isNotNull())
        .groupBy(*WEEK_KEYS)
        .agg(
            F.sum("daily_qty").alias("sum_qty_wk"),
            F.sum("daily_sales_amt").cast(MONEY).alias("sum_amt_wk"),
            F.sum("daily_net_profit").cast(MONEY).alias("sum_profit_wk"),
        )
    )


def stock_by_week(stock_rows: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Stock per warehouse, item and calendar week of the count day.

    Rows whose count day is not in the calendar are dropped. ``inv_qty_wk``
    sums quantities with NULL as 0; ``stock_rows`` and ``null_qty_rows`` count
    the rows summed and those of unknown quantity.
    """
    cal = day_weeks(date_dim).withColumnRenamed("d_date_sk", "inv_date_sk")
    return (
        stock_rows.join(cal, "inv_date_sk", "inner")
        .select(
            F.col("inv_warehouse_sk").alias("warehouse_sk"),
            F.col("inv_item_sk").alias("item_sk"),
            F.col("yr_num"),
            F.col("wk_num"),
            F.col("inv_quantity_on_hand").alias("qty"),
        )
        .groupBy("warehouse_sk", "item_sk", "yr_num", "wk_num")
        .agg(
            F.sum(null_as_zero("qty")).alias("inv_qty_wk"),
            F.count(F.lit(1)).alias("stock_rows"),
            F.count_if(F.col("qty").isNull()).alias("null_qty_rows"),
        )
    )


def weekly_fact(daily: DataFrame, weekly_stock: DataFrame, date_dim: DataFrame) -> DataFrame:
    """The weekly sales and inventory fact.

    One row per warehouse, item and calendar week with positive quantity;
    ``sold_wk_sk`` is the key of the week's day 0. Stock of the same item,
    warehouse and week is joined after both sides are summed to the week.
    """
    return weekly_from_sums(aggregate_weekly(daily), weekly_stock, date_dim)


def weekly_from_sums(weekly_sales: DataFrame, weekly_stock: DataFrame, date_dim: DataFrame) -> DataFrame:
    """The weekly fact from weekly sales sums (``WEEK_KEYS`` + three sums) and weekly stock."""
    sales = weekly_sales.filter(F.col("sum_qty_wk") > 0)
    starts = week_starts(date_dim).withColumnsRenamed(
        {"yr_num": "sold_yr_num", "wk_num": "sold_wk_num", "week_start_sk": "sold_wk_sk"}
    )
    stock = weekly_stock.select(
        "warehouse_sk",
        "item_sk",
        F.col("yr_num").alias("sold_yr_num"),
        F.col("wk_num").alias("sold_wk_num"),
        "inv_qty_wk",
    )
    joined = sales.join(starts, ["sold_yr_num", "sold_wk_num"], "inner").join(
        stock, WEEK_KEYS, "left"
    )
    return weekly_measures(joined)


def weekly_measures(weekly: DataFrame) -> DataFrame:
    """Adds average daily quantity, weeks of supply and the low-stock flag."""
    stock = null_as_zero("inv_qty_wk")
    avg = avg_daily_quantity("sum_qty_wk")
    return weekly.select(
        "warehouse_sk",
        "item_sk",
        "sold_wk_sk",
        "sold_wk_num",
        "sold_yr_num",
        "sum_qty_wk",
        "sum_amt_wk",
        "sum_profit_wk",
        avg.alias("avg_qty_dy"),
        stock.alias("inv_qty_wk"),
        weeks_of_supply(stock, "sum_qty_wk").alias("wks_sply"),
        low_stock_flag(avg, stock).alias("low_stock_flg_wk"),
    )
