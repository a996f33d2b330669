"""Daily sales fact and weekly sales-and-inventory fact.

``daily_sales`` sums both channels' countable lines per warehouse, item and
sale day and adds the calendar week and year. ``weekly_sales_inventory`` rolls
calendar days up to (warehouse, item, year, week), keeps weeks with positive
quantity, keys each on the week's first day, joins that week's stock and adds
average daily quantity, weeks of supply and the low-stock flag.

The ``run_*`` functions are the published jobs: they read the raw layer from a
folder, write the fact under the session's shared folder and return the rows
read back from what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators.channels import countable, unify_channels, with_amount
from shelfwise.operators.facts import (
    DAILY_COLUMNS,
    WEEKLY_COLUMNS,
    daily_fact,
    stock_by_week,
    weekly_fact,
)
from shelfwise.operators.tables import PERIOD, period_of, write_and_read_back
from shelfwise.plans.inventory import stock_rows
from shelfwise.session import run_folder
from shelfwise.sources.tables import RawLayer

# Partition width (in day keys) of the published facts. Four weeks keeps file
# counts small over years of history; deployments whose days hold millions of
# rows pass a width of 1 (daily fact) or 7 (weekly fact) to the refresh jobs.
DAILY_PERIOD_DAYS = 28
WEEKLY_PERIOD_DAYS = 28

SALES_FIELDS = ("sold_date_sk", "item_sk", "warehouse_sk", "quantity", "sales_price", "net_profit")


def countable_lines(catalog: DataFrame, web: DataFrame, extra=()) -> DataFrame:
    """Both channels' lines that the daily fact counts, with ``sales_amt``."""
    return with_amount(countable(unify_channels(catalog, web, SALES_FIELDS + tuple(extra))))


def daily_sales(catalog: DataFrame, web: DataFrame, date_dim: DataFrame) -> DataFrame:
    """The daily sales fact over all lines of both channels."""
    return daily_fact(countable_lines(catalog, web), date_dim)


def weekly_sales_inventory(daily: DataFrame, drops: DataFrame, date_dim: DataFrame) -> DataFrame:
    """The weekly fact from daily rows and every landed stock-count file."""
    return weekly_fact(daily, stock_by_week(stock_rows(drops), date_dim), date_dim)


def run_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds the daily sales fact, publishes it and returns it as read back."""
    raw = RawLayer(spark, source_dir)
    daily = daily_sales(raw.catalog_sales, raw.web_sales, raw.date_dim)
    path = f"{run_folder(spark, 'daily_sales')}/intermediate/daily_aggregated_sales"
    partitioned = daily.withColumn(PERIOD, period_of("sold_date_sk", DAILY_PERIOD_DAYS))
    return write_and_read_back(spark, partitioned, path, DAILY_COLUMNS, [PERIOD])


def run_weekly_sales_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds the weekly sales and inventory fact, publishes it and returns it as read back."""
    raw = RawLayer(spark, source_dir)
    daily = daily_sales(raw.catalog_sales, raw.web_sales, raw.date_dim)
    weekly = weekly_sales_inventory(daily, raw.inventory_drops, raw.date_dim)
    path = f"{run_folder(spark, 'weekly_sales_inventory')}/analytics/weekly_sales_inventory"
    partitioned = weekly.withColumn(PERIOD, period_of("sold_wk_sk", WEEKLY_PERIOD_DAYS))
    return write_and_read_back(spark, partitioned, path, WEEKLY_COLUMNS, [PERIOD])


def run_sales_lines_unified(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both channels' countable lines in one shape with the line amount."""
    from shelfwise.operators.channels import unified_sales_lines

    raw = RawLayer(spark, source_dir)
    return unified_sales_lines(raw.catalog_sales, raw.web_sales)
