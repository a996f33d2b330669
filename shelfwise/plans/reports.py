"""Reports over the facts, the sales lines, the calendar and the dimensions.

All are declarative DataFrame plans over the lazily built facts; nothing is
collected. Windows partition by a business key whose size is bounded by the
calendar (weeks per item and warehouse, items per year or week). Sketches are
used where the question is approximate by nature (distinct items, quantiles).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.measures import avg_daily_quantity
from shelfwise.operators.calendar import (
    calendar_violations,
    day_weeks,
    week_starts,
)
from shelfwise.operators.channels import unify_channels, with_amount, countable
from shelfwise.operators.facts import WEEKLY_COLUMNS
from shelfwise.operators.tables import write_and_read_back, write_table
from shelfwise.plans.customers import customer_dim_from_raw
from shelfwise.plans.inventory import weekly_stock
from shelfwise.plans.sales import SALES_FIELDS, daily_sales, weekly_sales_inventory
from shelfwise.schemas import MONEY, RATIO
from shelfwise.session import run_folder
from shelfwise.sources.tables import RawLayer


class Facts:
    """Lazily built facts of one raw-layer folder, shared by the reports."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.raw = RawLayer(spark, source_dir)

    def daily(self) -> DataFrame:
        return daily_sales(self.raw.catalog_sales, self.raw.web_sales, self.raw.date_dim)

    def weekly(self) -> DataFrame:
        return weekly_sales_inventory(self.daily(), self.raw.inventory_drops, self.raw.date_dim)

    def weekly_stock(self) -> DataFrame:
        return weekly_stock(self.raw.inventory_drops, self.raw.date_dim)

    def lines(self, *extra: str) -> DataFrame:
        """Countable lines of both channels with ``sales_amt`` and any extra fields."""
        return with_amount(
            countable(unify_channels(self.raw.catalog_sales, self.raw.web_sales, SALES_FIELDS + extra))
        )


# Calendar-keyed sales metrics ---------------------------------------------------


def weekly_item_sales(catalog: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Catalog-only weekly quantity, amount, profit and daily average per item and week."""
    cat = with_amount(
        countable(
            catalog.select(
                F.lit("catalog").alias("channel"),
                *[F.col("cs_" + f).alias(f) for f in SALES_FIELDS],
            )
        )
    )
    cal = day_weeks(date_dim).withColumnsRenamed(
        {"d_date_sk": "sold_date_sk", "yr_num": "sold_yr_num", "wk_num": "sold_wk_num"}
    )
    weekly = (
        cat.join(cal, "sold_date_sk", "inner")
        .groupBy("sold_yr_num", "sold_wk_num", "item_sk")
        .agg(
            F.sum("quantity").alias("sum_qty_wk"),
            F.sum("sales_amt").cast(MONEY).alias("sum_amt_wk"),
            F.sum("net_profit").cast(MONEY).alias("sum_profit_wk"),
        )
    )
    return weekly.withColumn("avg_qty_dy", avg_daily_quantity("sum_qty_wk"))


def weekly_star_view(weekly: DataFrame, item: DataFrame, warehouse: DataFrame, date_dim: DataFrame) -> DataFrame:
    """The weekly fact with item, warehouse and week-start attributes (left joins)."""
    items = item.select(
        F.col("i_item_sk").alias("item_sk"), "i_item_id", "i_product_name", "i_category"
    )
    whs = warehouse.select(F.col("w_warehouse_sk").alias("warehouse_sk"), "w_warehouse_name", "w_state")
    days = date_dim.select(F.col("d_date_sk").alias("sold_wk_sk"), "d_date", "d_year")
    return (
        weekly.join(items, "item_sk", "left")
        .join(whs, "warehouse_sk", "left")
        .join(days, "sold_wk_sk", "left")
        .select(
            *WEEKLY_COLUMNS,
            "i_item_id", "i_product_name", "i_category", "w_warehouse_name", "w_state", "d_date", "d_year",
        )
    )


def low_stock_alerts(star: DataFrame) -> DataFrame:
    """Rows flagged low on stock with a known warehouse, and the daily shortfall."""
    return star.filter(F.col("low_stock_flg_wk") & F.col("warehouse_sk").isNotNull()).select(
        "warehouse_sk", "item_sk", "sold_wk_sk", "i_item_id", "w_warehouse_name", "avg_qty_dy", "inv_qty_wk",
        (F.col("avg_qty_dy") - F.col("inv_qty_wk")).cast(RATIO).alias("shortfall"),
    )


def _stock_keys(stock: DataFrame) -> DataFrame:
    return stock.select(
        "warehouse_sk", "item_sk", F.col("yr_num").alias("sold_yr_num"), F.col("wk_num").alias("sold_wk_num")
    )


def stockout_weeks(weekly: DataFrame, stock: DataFrame) -> DataFrame:
    """Weeks with sales from a warehouse that reported no stock row at all that week."""
    keys = ["warehouse_sk", "item_sk", "sold_yr_num", "sold_wk_num"]
    return (
        weekly.filter(F.col("warehouse_sk").isNotNull())
        .join(_stock_keys(stock), keys, "left_anti")
        .select("warehouse_sk", "item_sk", "sold_wk_sk", "sum_qty_wk")
    )


def stock_without_sales(weekly: DataFrame, stock: DataFrame) -> DataFrame:
    """Counted stock in weeks where the weekly fact has no row (no positive sales)."""
    sold = weekly.select(
        "warehouse_sk", "item_sk", F.col("sold_yr_num").alias("yr_num"), F.col("sold_wk_num").alias("wk_num")
    )
    return stock.join(sold, ["warehouse_sk", "item_sk", "yr_num", "wk_num"], "left_anti").select(
        "item_sk", "warehouse_sk", "yr_num", "wk_num", "inv_qty_wk"
    )


def item_moving_average(weekly: DataFrame) -> DataFrame:
    """Average weekly quantity over the 28 days ending at each week, per warehouse and item."""
    w = Window.partitionBy("warehouse_sk", "item_sk").orderBy("sold_wk_sk").rangeBetween(-27, 0)
    return weekly.filter(F.col("warehouse_sk").isNotNull()).select(
        "warehouse_sk", "item_sk", "sold_wk_sk", "sum_qty_wk",
        F.avg("sum_qty_wk").over(w).cast("double").alias("ma4_qty"),
        F.count(F.lit(1)).over(w).cast("int").alias("weeks_in_window"),
    )


def top_items_per_week(weekly: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling items by amount per week (ties share a rank)."""
    per_item = weekly.groupBy("sold_wk_sk", "item_sk").agg(F.sum("sum_amt_wk").cast(MONEY).alias("amount"))
    w = Window.partitionBy("sold_wk_sk").orderBy(F.col("amount").desc())
    return per_item.withColumn("rank", F.rank().over(w).cast("int")).filter(F.col("rank") <= k)


def warehouse_weekly_summary(weekly: DataFrame) -> DataFrame:
    """Per warehouse and week: items sold, totals, and items flagged low."""
    return (
        weekly.groupBy("warehouse_sk", "sold_wk_sk")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.sum("sum_qty_wk").alias("qty"),
            F.sum("sum_amt_wk").cast(MONEY).alias("amount"),
            F.count_if("low_stock_flg_wk").alias("low_items"),
        )
        .withColumn("low_share", (F.col("low_items") / F.col("items")).cast("double"))
    )


def yearly_item_profit(daily: DataFrame) -> DataFrame:
    """Yearly quantity, amount, profit and margin per item over both channels."""
    yearly = (
        daily.filter(F.col("sold_yr_num").isNotNull())
        .groupBy("sold_yr_num", "item_sk")
        .agg(
            F.sum("daily_qty").alias("qty"),
            F.sum("daily_sales_amt").cast(MONEY).alias("amount"),
            F.sum("daily_net_profit").cast(MONEY).alias("profit"),
        )
    )
    margin = F.when(
        F.col("amount") != 0, F.col("profit").cast("double") / F.col("amount").cast("double")
    )
    return yearly.withColumn("margin", margin)


def category_sales_by_year(yearly: DataFrame, item: DataFrame) -> DataFrame:
    """Yearly amount and quantity per item category and class (NULL when unknown)."""
    items = item.select(F.col("i_item_sk").alias("item_sk"), "i_category", "i_class")
    return (
        yearly.join(items, "item_sk", "left")
        .groupBy("sold_yr_num", "i_category", "i_class")
        .agg(F.sum("qty").alias("qty"), F.sum("amount").cast(MONEY).alias("amount"))
    )


def inventory_turnover(weekly: DataFrame, stock: DataFrame) -> DataFrame:
    """Yearly units sold over average weekly stock per item and warehouse."""
    avg_stock = stock.groupBy("item_sk", "warehouse_sk", "yr_num").agg(
        F.avg("inv_qty_wk").cast("double").alias("avg_stock")
    )
    sold = weekly.groupBy("item_sk", "warehouse_sk", F.col("sold_yr_num").alias("yr_num")).agg(
        F.sum("sum_qty_wk").alias("units_sold")
    )
    return (
        avg_stock.join(sold, ["item_sk", "warehouse_sk", "yr_num"], "left")
        .withColumn("units_sold", F.coalesce("units_sold", F.lit(0)).cast("bigint"))
        .withColumn(
            "turnover", F.when(F.col("avg_stock") != 0, F.col("units_sold") / F.col("avg_stock"))
        )
        .select("item_sk", "warehouse_sk", "yr_num", "avg_stock", "units_sold", "turnover")
    )


def abc_item_classes(yearly: DataFrame) -> DataFrame:
    """Per year, items classed A/B/C by cumulative share of the year's amount.

    Running totals are built within narrow bands of amounts and added to the
    total of the bands above, so no task sorts all items of a year.
    """
    place = F.signum(F.col("amount")) * F.floor(F.log1p(F.abs(F.col("amount").cast("double"))) * 50)
    banded = yearly.select(
        "sold_yr_num", "item_sk", "amount", F.coalesce(place, F.lit(float("-inf"))).alias("band")
    )
    year = Window.partitionBy("sold_yr_num")
    above = year.orderBy(F.col("band").desc()).rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        banded.groupBy("sold_yr_num", "band")
        .agg(F.sum("amount").alias("band_amount"))
        .select(
            F.col("sold_yr_num").alias("total_yr_num"),
            F.col("band").alias("total_band"),
            F.coalesce(F.sum("band_amount").over(above), F.lit(0)).alias("amount_above"),
            F.sum("band_amount").over(year).alias("year_amount"),
        )
    )
    within = (
        Window.partitionBy("sold_yr_num", "band")
        .orderBy(F.col("amount").desc(), F.col("item_sk").asc())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running = F.col("amount_above") + F.coalesce(F.sum("amount").over(within), F.lit(0))
    same = F.col("sold_yr_num").eqNullSafe(F.col("total_yr_num")) & (F.col("band") == F.col("total_band"))
    classed = banded.join(totals, same).select(
        "sold_yr_num", "item_sk", "amount",
        F.try_divide(running.cast("double"), F.col("year_amount").cast("double")).alias("cum_share"),
    )
    return classed.withColumn(
        "abc",
        F.when(F.col("cum_share") <= 0.8, "A").when(F.col("cum_share") <= 0.95, "B").otherwise("C"),
    )


def calendar_weeks(date_dim: DataFrame) -> DataFrame:
    """``(yr_num, wk_num, week_start_sk, week_index)`` with weeks numbered in order."""
    starts = week_starts(date_dim)
    return starts.withColumn("week_index", F.row_number().over(Window.orderBy("week_start_sk")))


def slow_moving_items(weekly: DataFrame, stock: DataFrame, date_dim: DataFrame, weeks_back: int = 12) -> DataFrame:
    """Pairs with stock in the last counted week and no weekly sales in the last ``weeks_back`` weeks."""
    weeks = calendar_weeks(date_dim)
    stocked = stock.join(weeks, ["yr_num", "wk_num"], "inner")
    last = stocked.agg(F.max("week_index")).first()[0]
    if last is None:
        return stock.limit(0).select("item_sk", "warehouse_sk", "inv_qty_wk")
    holding = stocked.filter((F.col("week_index") == last) & (F.col("inv_qty_wk") > 0))
    recent = (
        weekly.join(
            weeks.select(F.col("week_start_sk").alias("sold_wk_sk"), "week_index"), "sold_wk_sk", "inner"
        )
        .filter(F.col("week_index").between(last - weeks_back + 1, last))
        .select("item_sk", "warehouse_sk")
    )
    return holding.join(recent, ["item_sk", "warehouse_sk"], "left_anti").select(
        "item_sk", "warehouse_sk", "inv_qty_wk"
    )


# Sales-line audits ------------------------------------------------------------------


def daily_sales_by_channel(lines: DataFrame) -> DataFrame:
    """Daily quantity, amount, profit and line count per channel and warehouse."""
    return lines.groupBy("channel", "warehouse_sk", "sold_date_sk").agg(
        F.sum("quantity").alias("qty"),
        F.sum("sales_amt").cast(MONEY).alias("amount"),
        F.sum("net_profit").cast(MONEY).alias("profit"),
        F.count(F.lit(1)).alias("lines"),
    )


def rejected_sales_lines(catalog: DataFrame, web: DataFrame) -> DataFrame:
    """Lines the daily fact leaves out, with the first reason that applies."""
    lines = unify_channels(catalog, web)
    no_date = F.col("sold_date_sk").isNull() | (F.col("sold_date_sk") < 0)
    reason = (
        F.when(no_date, "no_date")
        .when(F.col("quantity").isNull(), "no_quantity")
        .when(F.col("sales_price").isNull(), "no_price")
    )
    return lines.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def sales_rejects(rejected: DataFrame) -> DataFrame:
    """Left-out lines per channel, reason and sale day (no day for 'no_date')."""
    day = F.when(F.col("reason") != "no_date", F.col("sold_date_sk"))
    return rejected.groupBy("channel", "reason", day.alias("sold_date_sk")).agg(
        F.count(F.lit(1)).alias("lines")
    )


def sales_unknown_dates(lines: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Countable lines whose sale day is not in the calendar, per channel and day."""
    cal = day_weeks(date_dim).select(F.col("d_date_sk").alias("sold_date_sk"))
    return (
        lines.join(cal, "sold_date_sk", "left_anti")
        .groupBy("channel", "sold_date_sk")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("qty"))
    )


def duplicate_sales_lines(catalog: DataFrame, web: DataFrame) -> DataFrame:
    """Extra copies of exactly repeated lines, per channel and load day."""
    out = None
    for channel, table, prefix in (("catalog", catalog, "cs_"), ("web", web, "ws_")):
        groups = table.groupBy(*table.columns).count().filter(F.col("count") > 1)
        per_day = groups.groupBy(F.to_date(prefix + "load_ts").alias("load_day")).agg(
            F.sum(F.col("count") - 1).alias("extra_copies")
        )
        per_day = per_day.select(F.lit(channel).alias("channel"), "load_day", "extra_copies")
        out = per_day if out is None else out.unionByName(per_day)
    return out


# Customer-linked sales ------------------------------------------------------------------


def sales_by_customer_state(lines: DataFrame, date_dim: DataFrame, dim: DataFrame) -> DataFrame:
    """Yearly amount and distinct customers per customer state and income band.

    Lines are first summed per paying customer and year (combined map-side),
    so the join with the customer dimension moves one row per customer-year
    instead of every line; each matched row is then exactly one customer.
    """
    years = date_dim.select(F.col("d_date_sk").alias("sold_date_sk"), "d_year")
    per_customer = (
        lines.join(years, "sold_date_sk", "inner")
        .groupBy("bill_customer_sk", "d_year")
        .agg(F.sum("sales_amt").alias("amount"))
    )
    customers = dim.select(
        F.col("customer_sk").alias("bill_customer_sk"),
        F.col("customer_sk").alias("matched_customer"),
        F.upper(F.trim("state")).alias("state"),
        "income_band_sk",
    )
    return (
        per_customer.join(customers, "bill_customer_sk", "left")
        .groupBy("d_year", "state", "income_band_sk")
        .agg(
            F.sum("amount").cast(MONEY).alias("amount"),
            F.count("matched_customer").alias("customers"),
        )
    )


def customer_first_sale_mismatch(lines: DataFrame, dim: DataFrame) -> DataFrame:
    """Current customers whose recorded first-sale day is missing or differs from their first sale."""
    first = lines.groupBy(F.col("bill_customer_sk").alias("customer_sk")).agg(
        F.min("sold_date_sk").alias("first_actual")
    )
    return (
        dim.select("customer_sk", F.col("first_sales_date_sk").alias("recorded"))
        .join(first, "customer_sk", "inner")
        .filter(F.col("recorded").isNull() | (F.col("recorded") != F.col("first_actual")))
    )


# Approximate answers ------------------------------------------------------------------


def approx_distinct_items(lines: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Distinct items per warehouse and calendar week.

    Lines are first reduced to one row per group and item within each task, so the
    count is exact for any group at the cost of one shuffle of distinct items.
    """
    cal = day_weeks(date_dim).withColumnRenamed("d_date_sk", "sold_date_sk")
    keys = ["warehouse_sk", "yr_num", "wk_num"]
    items = lines.join(cal, "sold_date_sk", "inner").select(*keys, "item_sk").where("item_sk IS NOT NULL").distinct()
    return items.groupBy(*keys).agg(F.count("item_sk").alias("items_est"))


def approx_weekly_qty_quantiles(weekly: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of weekly item quantity per warehouse and year."""
    q = F.percentile_approx("sum_qty_wk", [0.5, 0.9], accuracy)
    return (
        weekly.filter(F.col("warehouse_sk").isNotNull())
        .groupBy("warehouse_sk", "sold_yr_num")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
        .select(
            "warehouse_sk", "sold_yr_num", "rows",
            F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90"),
        )
    )


def frequent_items(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Items on more than ``share`` of all lines, with their line counts.

    Counts per item are combined map-side (at most one row per item per task
    crosses the shuffle), so a single pass over the lines gives exact counts,
    well inside any heavy-hitter error bound; the total is summed from the
    per-item counts, not from the lines.
    """
    per_item = lines.groupBy("item_sk").agg(F.count(F.lit(1)).alias("lines_est"))
    total = per_item.agg(F.sum("lines_est").alias("total"))
    return per_item.join(F.broadcast(total)).where(F.col("lines_est") > F.col("total") * share).drop("total")


# Jobs over a raw-layer folder -----------------------------------------------------


def run_weekly_item_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog-only weekly metrics per item as first specified."""
    raw = RawLayer(spark, source_dir)
    return weekly_item_sales(raw.catalog_sales, raw.date_dim)


STAR_VIEW = "weekly_star_view"


def run_weekly_star_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The weekly fact with item, warehouse and calendar attributes, registered as a view."""
    f = Facts(spark, source_dir)
    star = weekly_star_view(f.weekly(), f.raw.item, f.raw.warehouse, f.raw.date_dim)
    star.createOrReplaceTempView(STAR_VIEW)
    return spark.table(STAR_VIEW)


def run_low_stock_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Low-stock alerts with item and warehouse names."""
    f = Facts(spark, source_dir)
    return low_stock_alerts(weekly_star_view(f.weekly(), f.raw.item, f.raw.warehouse, f.raw.date_dim))


def run_stockout_weeks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weeks with sales and no stock row at all."""
    f = Facts(spark, source_dir)
    return stockout_weeks(f.weekly(), f.weekly_stock())


def run_stock_without_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counted stock in weeks without positive sales."""
    f = Facts(spark, source_dir)
    return stock_without_sales(f.weekly(), f.weekly_stock())


def run_item_moving_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four-week moving average of weekly quantity."""
    return item_moving_average(Facts(spark, source_dir).weekly())


def run_top_items_per_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten best-selling items by amount per week."""
    return top_items_per_week(Facts(spark, source_dir).weekly())


def run_warehouse_weekly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per warehouse and week: items, totals and low-stock items."""
    return warehouse_weekly_summary(Facts(spark, source_dir).weekly())


def run_yearly_item_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly quantity, amount, profit and margin per item."""
    return yearly_item_profit(Facts(spark, source_dir).daily())


def run_category_sales_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly amount and quantity per category and class."""
    f = Facts(spark, source_dir)
    return category_sales_by_year(yearly_item_profit(f.daily()), f.raw.item)


def run_inventory_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly stock turnover per item and warehouse."""
    f = Facts(spark, source_dir)
    return inventory_turnover(f.weekly(), f.weekly_stock())


def run_abc_item_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """A/B/C classes of items per year by cumulative amount share."""
    return abc_item_classes(yearly_item_profit(Facts(spark, source_dir).daily()))


def run_slow_moving_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stocked pairs without positive sales over the last twelve weeks."""
    f = Facts(spark, source_dir)
    return slow_moving_items(f.weekly(), f.weekly_stock(), f.raw.date_dim)


def run_daily_sales_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily totals per channel and warehouse."""
    return daily_sales_by_channel(Facts(spark, source_dir).lines())


def run_sales_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines the daily fact leaves out, written to a side table and summarised by reason."""
    raw = RawLayer(spark, source_dir)
    side = f"{run_folder(spark, 'sales_rejects')}/quarantine/sales_rejects"
    rejected = write_and_read_back(
        spark, rejected_sales_lines(raw.catalog_sales, raw.web_sales), side, None
    )
    return sales_rejects(rejected)


def run_sales_unknown_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Countable lines on days missing from the calendar."""
    f = Facts(spark, source_dir)
    return sales_unknown_dates(f.lines(), f.raw.date_dim)


def run_duplicate_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extra copies of re-sent lines per channel and load day."""
    raw = RawLayer(spark, source_dir)
    return duplicate_sales_lines(raw.catalog_sales, raw.web_sales)


def run_calendar_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Breaches of the calendar contract (empty when the calendar is sound)."""
    return calendar_violations(RawLayer(spark, source_dir).date_dim)


def run_sales_by_customer_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly sales per customer state and income band."""
    f = Facts(spark, source_dir)
    return sales_by_customer_state(f.lines("bill_customer_sk"), f.raw.date_dim, customer_dim_from_raw(f.raw))


def run_customer_first_sale_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current customers whose recorded first sale disagrees with their sales."""
    f = Facts(spark, source_dir)
    return customer_first_sale_mismatch(f.lines("bill_customer_sk"), customer_dim_from_raw(f.raw))


def run_approx_distinct_items_per_warehouse_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct items per warehouse and week."""
    f = Facts(spark, source_dir)
    return approx_distinct_items(f.lines(), f.raw.date_dim)


def run_approx_weekly_qty_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate weekly-quantity quantiles per warehouse and year."""
    return approx_weekly_qty_quantiles(Facts(spark, source_dir).weekly())


def run_approx_top_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items on more than 1% of countable lines."""
    return frequent_items(Facts(spark, source_dir).lines())


CLONED_DIMENSIONS = (("item", "item_dim"), ("warehouse", "warehouse_dim"), ("date_dim", "date_dim"))


def clone_dimensions(spark: SparkSession, raw: RawLayer, analytics_dir: str) -> DataFrame:
    """Physical copies of item, warehouse and calendar under ``analytics_dir``; row counts read back."""
    counts = []
    for source, target in CLONED_DIMENSIONS:
        path = f"{analytics_dir}/{target}"
        write_table(raw.table(source), path)
        counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(f"analytics.{target}").alias("table_name"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def run_clone_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publishes independent analytics copies of item, warehouse and calendar."""
    root = run_folder(spark, "clone_dimensions")
    return clone_dimensions(spark, RawLayer(spark, source_dir), f"{root}/analytics")
