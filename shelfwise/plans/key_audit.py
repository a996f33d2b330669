"""Audit of the keys by which the raw tables refer to each other.

The joins of the dimension and the star view turn a key without a target into
NULLs, so broken references never fail a job. This audit counts them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.plans.inventory import stock_rows
from shelfwise.sources.tables import RawLayer

#: Column that refers -> column referred to.
REFERENCES = {
    "cs_sold_date_sk": "d_date_sk", "ws_sold_date_sk": "d_date_sk", "inv_date_sk": "d_date_sk",
    "c_first_sales_date_sk": "d_date_sk", "c_first_shipto_date_sk": "d_date_sk", "c_last_review_date_sk": "d_date_sk",
    "cs_item_sk": "i_item_sk", "ws_item_sk": "i_item_sk", "inv_item_sk": "i_item_sk",
    "cs_warehouse_sk": "w_warehouse_sk", "ws_warehouse_sk": "w_warehouse_sk", "inv_warehouse_sk": "w_warehouse_sk",
    "cs_bill_customer_sk": "c_customer_sk", "ws_bill_customer_sk": "c_customer_sk",
    "c_current_addr_sk": "ca_address_sk", "c_current_cdemo_sk": "cd_demo_sk", "c_current_hdemo_sk": "hd_demo_sk",
    "hd_income_band_sk": "ib_income_band_sk",
}


def dangling_keys(tables: list[DataFrame], references: dict[str, str] = REFERENCES) -> DataFrame:
    """Rows, NULL keys and keys without a target for each reference, from one read of each table.

    A row of a table gives one entry for each of its columns that refers or is referred to. Entries are
    counted per column and key before they are exchanged, so frequent keys cost no more than rare ones.
    """
    spark, targets = tables[0].sparkSession, set(references.values())

    def entries(table: DataFrame) -> DataFrame:
        columns = [c for c in table.columns if c in references or c in targets]
        return table.select(F.inline(F.array(*[F.struct(
            F.lit(references.get(c, c)).alias("target"), F.lit(c).alias("source_column"), F.col(c).cast("bigint").alias("key"))
            for c in columns])))

    counted = reduce(DataFrame.unionByName, map(entries, tables)).groupBy("target", "key", "source_column").agg(F.count(F.lit(1)).alias("n"))
    found = F.max(F.col("source_column") == F.col("target")).over(Window.partitionBy("target", "key"))
    dangles = F.col("key").isNotNull() & ~F.col("found")
    sums = (
        counted.withColumn("found", found).filter(F.col("source_column") != F.col("target")).groupBy("source_column").agg(
            F.sum("n").alias("rows"), F.sum(F.when(F.col("key").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
            F.sum(F.when(dangles, F.col("n")).otherwise(0)).alias("dangling_rows"), F.count_if(dangles).alias("dangling_keys"))
    )
    every = spark.createDataFrame([(c,) for c in references], "source_column string")
    return every.join(sums, "source_column", "left").na.fill(0)


def run_dangling_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dangling keys of every reference between the raw tables."""
    raw = RawLayer(spark, source_dir)
    return dangling_keys([
        raw.catalog_sales, raw.web_sales, stock_rows(raw.inventory_drops), raw.customer_extract, raw.date_dim, raw.item,
        raw.warehouse, raw.customer_address, raw.customer_demographics, raw.household_demographics, raw.income_band])
