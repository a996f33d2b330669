"""What the stock counts say about goods: received, lost, missing for a week's sales, and where to take them from.

Every job makes one ordered pass over sums, with a running total per group,
instead of comparing ranges of days or amounts with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.plans.inventory import stock_rows, weekly_stock
from shelfwise.plans.sales import countable_lines, daily_sales, weekly_sales_inventory
from shelfwise.sources.tables import RawLayer

PAIR = ["item_sk", "warehouse_sk"]
WEEK = ["yr_num", "wk_num", "item_sk"]


def stock_counts(stocks: DataFrame) -> DataFrame:
    """Counts with a known quantity: item_sk, warehouse_sk, day_sk, counted (repeated lines each add to it)."""
    return (
        stocks.filter(F.col("inv_quantity_on_hand").isNotNull())
        .groupBy(F.col("inv_item_sk").alias("item_sk"), F.col("inv_warehouse_sk").alias("warehouse_sk"),
                 F.col("inv_date_sk").alias("day_sk"))
        .agg(F.sum("inv_quantity_on_hand").alias("counted"))
    )


def units_sold(lines: DataFrame) -> DataFrame:
    """Units per item, warehouse and sale day (returns subtracted): item_sk, warehouse_sk, day_sk, sold."""
    return lines.groupBy("item_sk", "warehouse_sk", F.col("sold_date_sk").alias("day_sk")).agg(F.sum("quantity").alias("sold"))


def stock_count_reconciliation(stocks: DataFrame, lines: DataFrame) -> DataFrame:
    """Each count against the one before: units sold between them, and those received (positive) or lost.

    Sales and counts of an item and warehouse are read in day order with one running total of units
    sold; a count's day belongs to the time before it.
    """
    events = units_sold(lines).unionByName(stock_counts(stocks), allowMissingColumns=True)
    by_day = Window.partitionBy(*PAIR).orderBy("day_sk")
    counts = events.withColumn("sold_so_far", F.coalesce(F.sum("sold").over(by_day), F.lit(0))).filter(F.col("counted").isNotNull())
    previous = lambda c: F.lag(c).over(by_day)
    return (
        counts.select(
            *PAIR, F.col("day_sk").alias("count_day_sk"), "counted", previous("day_sk").alias("prev_day_sk"),
            previous("counted").alias("prev_counted"), (F.col("sold_so_far") - previous("sold_so_far")).alias("sold"))
        .filter(F.col("prev_day_sk").isNotNull())
        .withColumn("unexplained", F.col("counted") - F.col("prev_counted") + F.col("sold"))
    )


def stock_balance(weekly: DataFrame, stock: DataFrame) -> DataFrame:
    """Stock minus the week's sales per week, item and warehouse; a side without a row counts as 0."""
    sold = weekly.select(F.col("sold_yr_num").alias("yr_num"), F.col("sold_wk_num").alias("wk_num"), *PAIR, (-F.col("sum_qty_wk")).alias("units"))
    held = stock.select("yr_num", "wk_num", *PAIR, F.col("inv_qty_wk").alias("units"))
    return (
        sold.unionByName(held).filter(F.col("warehouse_sk").isNotNull())
        .groupBy(*WEEK, "warehouse_sk").agg(F.sum("units").alias("balance"))
    )


def replenishment_plan(balance: DataFrame) -> DataFrame:
    """Which warehouse's spare stock fills which shortage of the same week and item, and what must be ordered.

    Spares and shortages, each from large to small, are laid end to end on two rulers; units at the same
    place of both belong together. Every spare and shortage marks its end, so between two marks
    neither changes: each mark's spare and shortage are the next ones that end there or later.
    Orders from outside have no from_warehouse_sk.
    """
    size = F.abs("balance")
    laid = Window.partitionBy(*WEEK, "is_spare").orderBy(F.desc("size"), "warehouse_sk")
    marks = (
        balance.filter(F.col("balance") != 0)
        .select(*WEEK, "warehouse_sk", size.alias("size"), (F.col("balance") > 0).alias("is_spare"))
        .withColumn("end", F.sum("size").over(laid))
    )
    places = Window.partitionBy(*WEEK).orderBy("end", "is_spare")
    ahead = places.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    owner = lambda is_spare: F.first(F.when(F.col("is_spare") == is_spare, F.col("warehouse_sk")), ignorenulls=True).over(ahead)
    return (
        marks.select(
            *WEEK, owner(True).alias("from_warehouse_sk"), owner(False).alias("to_warehouse_sk"),
            (F.col("end") - F.coalesce(F.lag("end").over(places), F.lit(0))).alias("units"))
        .filter((F.col("units") > 0) & F.col("to_warehouse_sk").isNotNull())
    )


# Jobs over a raw-layer folder -------------------------------------------------


def run_stock_count_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Goods received or lost between consecutive stock counts."""
    raw = RawLayer(spark, source_dir)
    return stock_count_reconciliation(stock_rows(raw.inventory_drops), countable_lines(raw.catalog_sales, raw.web_sales))


def run_replenishment_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly transfers between warehouses and outside orders that cover a week's sales."""
    raw = RawLayer(spark, source_dir)
    weekly = weekly_sales_inventory(daily_sales(raw.catalog_sales, raw.web_sales, raw.date_dim), raw.inventory_drops, raw.date_dim)
    return replenishment_plan(stock_balance(weekly, weekly_stock(raw.inventory_drops, raw.date_dim)))
