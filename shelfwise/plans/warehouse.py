"""The scheduled warehouse refresh: every table in dependency order in one application.

Order: calendar contract check, customer history (every copy not yet
applied), customer dimension, daily fact, weekly fact. Each step publishes
only after its stage is written, and a failing step raises before later
tables are touched. Every step is safe to rerun: history skips copies already
applied, the dimension is a full replace, and the facts recompute from their
high-water marks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.calendar import check_calendar
from shelfwise.operators.tables import PERIOD, create_table_if_absent, read_table, replace_table
from shelfwise.plans.customers import CLOSED_ON, customer_dim, read_snapshot, refresh_customer_history
from shelfwise.plans.inventory import stock_rows
from shelfwise.plans.refresh import refresh_daily_sales, refresh_weekly_sales_inventory
from shelfwise.plans.sales import DAILY_PERIOD_DAYS, WEEKLY_PERIOD_DAYS
from shelfwise.schemas import CUSTOMER_DIM, CUSTOMER_SNAPSHOT, DAILY_SALES, WEEKLY_SALES_INVENTORY
from shelfwise.session import run_folder
from shelfwise.sources.tables import RawLayer

#: Published tables: folder below the warehouse's root, columns, and the partition column beside them.
TABLES = {
    "customer_snapshot": ("intermediate/customer_snapshot", CUSTOMER_SNAPSHOT, CLOSED_ON),
    "customer_dim": ("analytics/customer_dim", CUSTOMER_DIM, None),
    "daily_aggregated_sales": ("intermediate/daily_aggregated_sales", DAILY_SALES, PERIOD),
    "weekly_sales_inventory": ("analytics/weekly_sales_inventory", WEEKLY_SALES_INVENTORY, PERIOD),
}


def create_warehouse(spark: SparkSession, root: str) -> list[str]:
    """Creates the missing tables under ``root``, typed and empty; tables that exist stay as they are.

    Returns the names of those created.
    """
    return [name for name, (path, schema, partition) in TABLES.items()
            if create_table_if_absent(spark, f"{root}/{path}", schema, partition_by=partition)]


def table_sizes(spark: SparkSession, root: str) -> list[tuple[str, int, int]]:
    """(table, columns, rows) of every published table; each must have its declared columns."""
    sizes = []
    for name, (path, schema, partition) in TABLES.items():
        table = spark.read.parquet(f"{root}/{path}")
        table = table.drop(partition) if partition else table
        if [(f.name, f.dataType) for f in table.schema] != [(f.name, f.dataType) for f in schema]:
            raise RuntimeError(f"{name} has the columns {table.schema.simpleString()}, not {schema.simpleString()}")
        sizes.append((name, len(table.columns), table.count()))
    return sizes


def warehouse_refresh(spark: SparkSession, raw: RawLayer, root: str) -> DataFrame:
    """Runs one refresh of all tables under ``root``; returns each published table's row count."""
    check_calendar(raw.date_dim)
    snapshot_path = f"{root}/intermediate/customer_snapshot"
    refresh_customer_history(spark, raw.customer_extract, root)
    dim_path = f"{root}/analytics/customer_dim"
    dim = customer_dim(
        read_snapshot(spark, snapshot_path),
        raw.customer_address,
        raw.customer_demographics,
        raw.household_demographics,
        raw.income_band,
    )
    replace_table(spark, dim, dim_path, f"{root}/stage/customer_dim")
    daily_path = f"{root}/intermediate/daily_aggregated_sales"
    refresh_daily_sales(
        spark, daily_path, raw.catalog_sales, raw.web_sales, raw.date_dim,
        f"{root}/stage/daily", period_days=DAILY_PERIOD_DAYS,
    )
    weekly_path = f"{root}/analytics/weekly_sales_inventory"
    refresh_weekly_sales_inventory(
        spark, weekly_path, read_table(spark, daily_path), stock_rows(raw.inventory_drops), raw.date_dim,
        f"{root}/stage/weekly", period_days=WEEKLY_PERIOD_DAYS, daily_period_days=DAILY_PERIOD_DAYS,
    )
    counts = None
    for name, (path, _, _) in TABLES.items():
        c = spark.read.parquet(f"{root}/{path}").agg(F.count(F.lit(1)).alias("row_count"))
        c = c.select(F.lit(name).alias("table_name"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def run_warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """One refresh of every table from empty targets; row count per published table."""
    return warehouse_refresh(spark, RawLayer(spark, source_dir), run_folder(spark, "warehouse_refresh"))


class _NothingDelivered(RawLayer):
    """A raw layer in which only the calendar has rows."""

    def table(self, name: str) -> DataFrame:
        return super().table(name) if name == "date_dim" else super().table(name).limit(0)


def run_warehouse_first_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """A new warehouse: typed tables, a refresh before any delivery, the first load, and setting up again.

    Returns each table's columns and rows after every phase.
    """
    root, rows = run_folder(spark, "warehouse_first_load"), []
    phases = {
        "created": lambda: create_warehouse(spark, root),
        "no_data": lambda: warehouse_refresh(spark, _NothingDelivered(spark, source_dir), root),
        "loaded": lambda: warehouse_refresh(spark, RawLayer(spark, source_dir), root),
        "created_again": lambda: create_warehouse(spark, root),
    }
    for phase, act in phases.items():
        act()
        rows += [(phase, *size) for size in table_sizes(spark, root)]
    return spark.createDataFrame(rows, "phase string, table_name string, column_count bigint, row_count bigint")
