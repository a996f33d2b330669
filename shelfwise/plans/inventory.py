"""Stock-count loads and reports.

Landed count files are kept in ``inventory_drops`` as raw text lines (file,
landing time, line number, line). Jobs here parse them with the fixed
four-column schema of ``sources.stock_counts``:

- ``inventory_ingest``: replace the raw inventory table with the valid rows of
  the newest file (greatest landing time, then greatest path), staging first
  and writing the rejected lines with reasons to a side table;
- ``stock_rows``: valid rows of every landed file, the stock the weekly fact uses;
- ``weekly_stock``: stock per item, warehouse and calendar week;
- ``csv_rejects`` and ``drop_lateness``: quarantine and landing reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.facts import stock_by_week
from shelfwise.operators.tables import remove_own_folder, write_table
from shelfwise.schemas import INVENTORY
from shelfwise.session import run_folder
from shelfwise.sources.stock_counts import FIELD_NAMES, classify_lines, rejected_lines
from shelfwise.sources.tables import RawLayer

REJECT_COLUMNS = ["drop_file", "line_no", "line", "reason"]


def newest_file(drops: DataFrame) -> str | None:
    """Path of the newest landed file: greatest drop_ts, ties by greatest path."""
    top = drops.agg(F.max(F.struct("drop_ts", "drop_file")).alias("m")).first()["m"]
    return None if top is None else top["drop_file"]


def stock_rows(drops: DataFrame) -> DataFrame:
    """Valid stock rows of every landed file, with the file and its landing time."""
    return (
        classify_lines(drops.select("drop_file", "drop_ts", "line"))
        .filter(F.col("is_valid"))
        .select("drop_file", "drop_ts", *FIELD_NAMES)
    )


def csv_rejects(drops: DataFrame) -> DataFrame:
    """Every rejected line of every landed file with the reason."""
    classified = classify_lines(drops.select("drop_file", "line_no", "line"))
    return rejected_lines(classified, "drop_file", "line_no", "line").withColumnRenamed(
        "reject_reason", "reason"
    )


def weekly_stock(drops: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Stock per item, warehouse and calendar week from all landed files."""
    return stock_by_week(stock_rows(drops), date_dim).select(
        "item_sk", "warehouse_sk", "yr_num", "wk_num", "inv_qty_wk", "stock_rows", "null_qty_rows"
    )


def drop_lateness(drops: DataFrame) -> DataFrame:
    """Per landed file: its count day, landing time and valid and rejected line counts.

    The count day is the most common day key among the file's valid lines
    (smallest on ties), NULL when the file has no valid line.
    """
    classified = classify_lines(drops.select("drop_file", "drop_ts", "line"))
    per_day = classified.groupBy("drop_file", "inv_date_sk", "is_valid").agg(
        F.count(F.lit(1)).alias("n"), F.max("drop_ts").alias("drop_ts")
    )
    valid_n = F.when(F.col("is_valid"), F.col("n")).otherwise(0)
    return per_day.groupBy("drop_file").agg(
        F.min(
            F.when(F.col("is_valid"), F.struct((-F.col("n")).alias("neg_n"), F.col("inv_date_sk")))
        ).alias("top"),
        F.max("drop_ts").alias("drop_ts"),
        F.sum(valid_n).alias("valid_lines"),
        F.sum(F.col("n") - valid_n).alias("rejected_lines"),
    ).select(
        "drop_file",
        F.col("top.inv_date_sk").alias("count_day_sk"),
        "drop_ts",
        F.col("valid_lines").cast("bigint"),
        F.col("rejected_lines").cast("bigint"),
    )


def inventory_ingest(
    spark: SparkSession,
    drops: DataFrame,
    inventory_path: str,
    rejects_path: str,
    stage_path: str,
) -> DataFrame:
    """Replaces the raw inventory table with the newest file's valid rows.

    The valid rows are staged first, then the table is overwritten from the
    stage with the fixed schema (the result never depends on what the table
    held before). Rejected lines go to ``rejects_path``. Returns the table.
    """
    newest = newest_file(drops)
    lines = drops.filter(F.col("drop_file") == F.lit(newest)).select("drop_file", "line_no", "line")
    classified = classify_lines(lines)
    write_table(classified, stage_path)
    staged = spark.read.parquet(stage_path)
    valid = staged.filter(F.col("is_valid")).select(
        *[F.col(f.name).cast(f.dataType) for f in INVENTORY.fields]
    )
    write_table(valid, inventory_path)
    rejects = rejected_lines(staged, "drop_file", "line_no", "line").withColumnRenamed(
        "reject_reason", "reason"
    )
    write_table(rejects, rejects_path)
    remove_own_folder(spark, stage_path)
    return spark.read.schema(INVENTORY).parquet(inventory_path)


def run_inventory_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads the newest landed count file of ``source_dir`` into a fresh raw inventory table."""
    root = run_folder(spark, "inventory_ingest")
    raw = RawLayer(spark, source_dir)
    return inventory_ingest(
        spark,
        raw.inventory_drops,
        f"{root}/raw/inventory",
        f"{root}/quarantine/inventory_rejects",
        f"{root}/stage/inventory",
    )


def run_inventory_csv_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine report of every rejected line of every landed count file."""
    return csv_rejects(RawLayer(spark, source_dir).inventory_drops)


def run_inventory_weekly_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock per item, warehouse and calendar week from all landed count files."""
    raw = RawLayer(spark, source_dir)
    return weekly_stock(raw.inventory_drops, raw.date_dim)


def run_inventory_drop_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing report: count day, landing time and line counts per landed file."""
    return drop_lateness(RawLayer(spark, source_dir).inventory_drops)
