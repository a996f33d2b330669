"""Repairs of stored tables after data that arrived too late for the scheduled refreshes.

``repair_facts`` brings late sales lines and late stock files into both facts.
``restate_customer_history`` takes a customer copy that arrived after later ones
into the type-2 history. Both compare what is stored with what it should hold,
replace only what differs, and change nothing when run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.compare import rows_equal
from shelfwise.operators.calendar import check_calendar
from shelfwise.operators.facts import DAILY_COLUMNS, WEEKLY_COLUMNS, stock_by_week, weekly_fact
from shelfwise.operators.history import extract_rows, split_conflicting_keys
from shelfwise.operators.tables import PERIOD, finish_publishing, period_of, publish, read_table, write_table
from shelfwise.plans.customers import (
    CLOSED_ON, applied_run_dates, customer_history, extract_dates, log_applied_run, quarantine_conflicts, read_snapshot, refresh_customer_history,
)
from shelfwise.plans.inventory import stock_rows
from shelfwise.plans.refresh import maintained_facts
from shelfwise.plans.sales import DAILY_PERIOD_DAYS, WEEKLY_PERIOD_DAYS, daily_sales
from shelfwise.schemas import CUSTOMER_ATTRIBUTES, CUSTOMER_KEY, SNAPSHOT_COLUMNS
from shelfwise.session import run_folder
from shelfwise.sources.tables import RawLayer


def _fingerprints(rows: DataFrame, key: str, columns: list[str], side: str) -> DataFrame:
    """Row count and two order-free digests of the rows of each key (a day or a week)."""
    digest = F.xxhash64(*columns)
    return rows.groupBy(key).agg(F.struct(
        F.count(F.lit(1)), F.sum(digest.cast("decimal(38,0)")), F.bit_xor(F.xxhash64(F.lit(1), *columns))).alias(side))


def _hashable(rows: DataFrame, columns: list[str]) -> DataFrame:
    """NULLs as values of their own: a hash over columns skips NULLs, so which column is NULL must show."""
    return rows.withColumn("_nulls", F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns]))


def differing_keys(stored: DataFrame, right: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Values of ``key`` whose rows differ between two tables in any column (NULL equals NULL)."""
    a, b = (_fingerprints(_hashable(df, columns), key, [*columns, "_nulls"], side) for df, side in ((stored, "a"), (right, "b")))
    return a.join(b, key, "full_outer").filter(~F.col("a").eqNullSafe(F.col("b"))).select(key)


def replace_differing(
    spark: SparkSession, target: str, right: DataFrame, key: str, columns: list[str], width: int, stage: str,
) -> DataFrame:
    """Replaces the days or weeks of ``target`` that differ from ``right``; returns the differing keys.

    Only partitions that hold such a key are written; their other rows are carried over as stored.
    """
    finish_publishing(spark, target)
    stored = spark.read.parquet(target)
    write_table(right.select(*columns), f"{stage}/right")
    right = spark.read.parquet(f"{stage}/right")
    write_table(differing_keys(stored, right, key, columns), f"{stage}/keys")
    keys = spark.read.parquet(f"{stage}/keys")
    periods = keys.select(period_of(key, width).alias(PERIOD)).distinct()
    touched = [r[0] for r in periods.collect()]
    if not touched:
        return keys
    kept = stored.filter(F.col(PERIOD).isin(touched)).join(keys, key, "left_anti").select(*columns)
    rows = kept.unionByName(right.join(keys, key, "left_semi")).withColumn(PERIOD, period_of(key, width))
    write_table(rows, f"{stage}/rows", [PERIOD])
    filled = {r[0] for r in spark.read.parquet(f"{stage}/rows").select(PERIOD).distinct().collect()}
    publish(spark, target, f"{stage}/rows", PERIOD, emptied=[p for p in touched if p not in filled])
    return keys


def _week_sums(weekly: DataFrame, weeks: DataFrame, when: str) -> DataFrame:
    return weekly.join(weeks, "sold_wk_sk", "left_semi").groupBy("sold_wk_sk").agg(
        F.count(F.lit(1)).alias(f"rows_{when}"), F.sum("sum_qty_wk").alias(f"qty_{when}"), F.sum("inv_qty_wk").alias(f"stock_{when}"))


def repair_facts(spark: SparkSession, raw: RawLayer, daily_target: str, weekly_target: str, stage: str) -> DataFrame:
    """Brings everything that arrived late into the daily and then the weekly fact.

    Returns one row per week of the weekly fact that changed, with its rows, units sold and stock
    before and after. ``stage`` is a new folder for this repair.
    """
    check_calendar(raw.date_dim)
    replace_differing(spark, daily_target, daily_sales(raw.catalog_sales, raw.web_sales, raw.date_dim),
                      "sold_date_sk", DAILY_COLUMNS, DAILY_PERIOD_DAYS, f"{stage}/daily")
    stock = stock_by_week(stock_rows(raw.inventory_drops), raw.date_dim)
    right = weekly_fact(read_table(spark, daily_target, DAILY_COLUMNS), stock, raw.date_dim)
    finish_publishing(spark, weekly_target)
    write_table(spark.read.parquet(weekly_target).groupBy("sold_wk_sk").agg(
        F.count(F.lit(1)).alias("rows_before"), F.sum("sum_qty_wk").alias("qty_before"), F.sum("inv_qty_wk").alias("stock_before")), f"{stage}/before")
    weeks = replace_differing(spark, weekly_target, right, "sold_wk_sk", WEEKLY_COLUMNS, WEEKLY_PERIOD_DAYS, f"{stage}/weekly")
    after = _week_sums(spark.read.parquet(weekly_target), weeks, "after")
    return weeks.join(spark.read.parquet(f"{stage}/before"), "sold_wk_sk", "left").join(after, "sold_wk_sk", "left").na.fill(0).select(
        "sold_wk_sk", "rows_before", "rows_after", "qty_before", "qty_after", "stock_before", "stock_after")


def restate_customer_history(spark: SparkSession, extract: DataFrame, late_day, root: str) -> DataFrame:
    """Takes the copy of ``late_day`` into the history under ``root`` as if it had come in time.

    The late copy matters only to customers whose attributes it shows otherwise than the version that
    the history holds for that day, or for whom it holds none. Only their versions are worked out
    again, from the copies in ``extract`` that have been applied, and replaced. Conflicting keys
    of the late copy are quarantined. Returns customer_sk, versions_before and versions_after of
    every customer whose versions changed.
    """
    snapshot, stage = f"{root}/intermediate/customer_snapshot", f"{root}/stage/restated-{uuid.uuid4().hex[:12]}"
    finish_publishing(spark, snapshot)
    copy = extract.filter(F.col("extract_date") == F.lit(late_day))
    accepted, conflicting = split_conflicting_keys(extract_rows(copy, keep=()))
    quarantine_conflicts(copy, conflicting, late_day, f"{root}/quarantine/customer_conflicts")
    history, day = read_snapshot(spark, snapshot), F.lit(late_day).cast("timestamp_ntz")
    valid = history.filter((F.col("start_date") <= day) & (F.col("end_date").isNull() | (F.col("end_date") > day)))
    seen = accepted.alias("s").join(valid.alias("v"), F.col(f"s.{CUSTOMER_KEY}") == F.col(f"v.{CUSTOMER_KEY}"), "left")
    other = F.col(f"v.{CUSTOMER_KEY}").isNull() | ~rows_equal("s", "v", CUSTOMER_ATTRIBUTES)
    write_table(seen.filter(other).select(F.col(f"s.{CUSTOMER_KEY}").alias(CUSTOMER_KEY)), f"{stage}/affected")
    affected = spark.read.parquet(f"{stage}/affected")

    applied = [late_day, *applied_run_dates(spark, f"{root}/intermediate/customer_snapshot_runs")]
    copies = extract.filter(F.col("extract_date").isin(applied)).join(affected.withColumnRenamed(CUSTOMER_KEY, "c_customer_sk"), "c_customer_sk", "left_semi")
    versions = lambda df: df.select(*SNAPSHOT_COLUMNS, F.to_date("end_date").alias(CLOSED_ON))
    write_table(versions(customer_history(copies)), f"{stage}/right")
    write_table(versions(history.join(affected, CUSTOMER_KEY, "left_semi")), f"{stage}/wrong")
    right, wrong = spark.read.parquet(f"{stage}/right"), spark.read.parquet(f"{stage}/wrong")
    # NULL (open versions) is a partition of its own.
    closed = [r[0] for r in right.select(CLOSED_ON).unionByName(wrong.select(CLOSED_ON)).distinct().collect()]
    if closed:
        same_place = F.col(CLOSED_ON).isin([d for d in closed if d is not None])
        same_place = same_place | F.col(CLOSED_ON).isNull() if None in closed else same_place
        kept = versions(history).filter(same_place).join(affected, CUSTOMER_KEY, "left_anti")
        write_table(kept.unionByName(right), f"{stage}/rows", [CLOSED_ON])
        filled = {r[0] for r in spark.read.parquet(f"{stage}/rows").select(F.to_date(CLOSED_ON)).distinct().collect()}
        empty = ["__HIVE_DEFAULT_PARTITION__" if d is None else str(d) for d in closed if d not in filled]
        publish(spark, snapshot, f"{stage}/rows", CLOSED_ON, emptied=empty)
    log_applied_run(spark, f"{root}/intermediate/customer_snapshot_runs", late_day)
    count = lambda df, name: df.groupBy(CUSTOMER_KEY).agg(F.count(F.lit(1)).alias(name))
    return affected.join(count(wrong, "versions_before"), CUSTOMER_KEY, "left").join(
        count(right, "versions_after"), CUSTOMER_KEY, "left").na.fill(0)


# Jobs over a raw-layer folder -------------------------------------------------


def run_late_data_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repairs both facts as the scheduled refreshes leave them; returns the weeks that changed."""
    raw, root = RawLayer(spark, source_dir), run_folder(spark, "late_data_repair")
    daily, weekly = maintained_facts(spark, raw, root)
    return repair_facts(spark, raw, daily, weekly, f"{root}/stage/repair")


def run_customer_history_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """History built without its second copy, which then arrives late; returns the customers it changes."""
    raw, root = RawLayer(spark, source_dir), run_folder(spark, "customer_history_restatement")
    days = extract_dates(raw.customer_extract)
    if len(days) < 2:
        return spark.createDataFrame([], "customer_sk bigint, versions_before bigint, versions_after bigint")
    refresh_customer_history(spark, raw.customer_extract.filter(F.col("extract_date") != F.lit(days[1])), root)
    return restate_customer_history(spark, raw.customer_extract, days[1], root)
