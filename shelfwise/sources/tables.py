"""Reading the raw layer.

The raw layer is a folder holding one parquet table per source table, named
``<table>.parquet`` (the layout the replication tool and the file drop deliver).
Reads are lazy: Catalyst prunes columns and pushes filters into the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "catalog_sales",
    "web_sales",
    "inventory_drops",
    "customer_extract",
    "customer_address",
    "customer_demographics",
    "household_demographics",
    "income_band",
    "item",
    "warehouse",
    "date_dim",
)


def raw_table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One raw table of the folder ``source_dir``."""
    return spark.read.parquet(raw_table_path(source_dir, table))


class RawLayer:
    """Lazy accessors for the raw tables of one folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def table(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.source_dir, name)

    @property
    def catalog_sales(self) -> DataFrame:
        return self.table("catalog_sales")

    @property
    def web_sales(self) -> DataFrame:
        return self.table("web_sales")

    @property
    def inventory_drops(self) -> DataFrame:
        return self.table("inventory_drops")

    @property
    def customer_extract(self) -> DataFrame:
        return self.table("customer_extract")

    @property
    def customer_address(self) -> DataFrame:
        return self.table("customer_address")

    @property
    def customer_demographics(self) -> DataFrame:
        return self.table("customer_demographics")

    @property
    def household_demographics(self) -> DataFrame:
        return self.table("household_demographics")

    @property
    def income_band(self) -> DataFrame:
        return self.table("income_band")

    @property
    def item(self) -> DataFrame:
        return self.table("item")

    @property
    def warehouse(self) -> DataFrame:
        return self.table("warehouse")

    @property
    def date_dim(self) -> DataFrame:
        return self.table("date_dim")
