"""Customer history (type 2) and the current-customer dimension.

The history table (``customer_snapshot``) is partitioned by ``closed_on``, the
day a version was closed (NULL for open versions). A run rewrites only the open
partition and the partition of its own run date: closed history is append-only
and its files are never rewritten, so a run costs the size of the current
customer base, not of all history. Rerunning the same extract changes nothing.

Two ways to build history:

- ``apply_customer_extract``: one daily run (quarantine conflicting keys, stage,
  publish), what the scheduled refresh executes;
- ``customer_history``: the same result for a whole series of copies in one
  pass (one shuffle on the customer key and a window over each key's copies),
  used to backfill history from archived copies and by the reports below.

``customer_history_compat`` replays the legacy merges run by run, defects
included, for comparison with the history they produced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.compare import count_differences
from shelfwise.operators.history import (
    apply_source,
    apply_source_compat,
    attribute_struct,
    extract_rows,
    split_conflicting_keys,
)
from shelfwise.operators.tables import (
    finish_publishing,
    path_exists,
    publish,
    published_runs,
    replace_table,
    write_table,
)
from shelfwise.schemas import (
    ADDRESS_COLUMNS,
    CUSTOMER_ATTRIBUTES,
    CUSTOMER_COLUMNS,
    CUSTOMER_DIM_COLUMNS,
    CUSTOMER_KEY,
    CUSTOMER_SNAPSHOT,
    DEMOGRAPHICS_COLUMNS,
    HOUSEHOLD_COLUMNS,
    INCOME_BAND_COLUMNS,
    SNAPSHOT_COLUMNS,
)
from shelfwise.session import run_folder
from shelfwise.sources.tables import RawLayer

CLOSED_ON = "closed_on"


def _ts(day) -> F.Column:
    return F.lit(day).cast("date").cast("timestamp_ntz")


def extract_dates(extract: DataFrame) -> list[dt.date]:
    """The distinct copy dates, ascending (one per daily copy, so a short list)."""
    return [r[0] for r in extract.select("extract_date").distinct().orderBy("extract_date").collect()]


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """All versions of a history table, in snapshot column order."""
    return spark.read.parquet(path).select(
        *[F.col(f.name).cast(f.dataType) for f in CUSTOMER_SNAPSHOT.fields]
    )


def quarantine_conflicts(copy: DataFrame, conflicting: DataFrame, run_date, path: str) -> None:
    """Sets aside the copy's rows of conflicting keys, replacing what an earlier try of the run wrote."""
    rows = copy.join(conflicting.select(F.col(CUSTOMER_KEY).alias("c_customer_sk")), "c_customer_sk", "left_semi")
    (
        rows.withColumn("run_date", F.lit(run_date).cast("date"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_date")
        .parquet(path)
    )


def apply_customer_extract(
    spark: SparkSession,
    snapshot_path: str,
    copy: DataFrame,
    run_date,
    quarantine_path: str,
    stage_path: str,
) -> DataFrame:
    """Applies one customer copy (``c_``-prefixed columns) as the run of ``run_date``.

    Keys whose rows differ within the copy are written to ``quarantine_path``
    (partitioned by run date) and change nothing. A run date is applied once. The open versions and the
    versions closed by this run are staged, then published by overwriting
    exactly those two partitions. Returns the history table.
    """
    finish_publishing(spark, snapshot_path)
    if f"run-{run_date}" in published_runs(spark, snapshot_path):
        return read_snapshot(spark, snapshot_path)
    rows = extract_rows(copy, keep=())
    accepted, conflicting = split_conflicting_keys(rows)
    quarantine_conflicts(copy, conflicting, run_date, quarantine_path)
    exists = path_exists(spark, snapshot_path)
    if exists:
        open_versions = read_snapshot(spark, snapshot_path).filter(F.col("end_date").isNull())
    else:
        open_versions = spark.createDataFrame([], CUSTOMER_SNAPSHOT)
    changed = apply_source(open_versions, accepted, _ts(run_date))
    staged = changed.withColumn(CLOSED_ON, F.to_date("end_date"))
    write_table(staged, stage_path, [CLOSED_ON])
    publish(spark, snapshot_path, stage_path, CLOSED_ON, f"run-{run_date}")
    return read_snapshot(spark, snapshot_path)


def applied_run_dates(spark: SparkSession, log_path: str) -> list[dt.date]:
    """Run dates already applied to a history table, from its run log."""
    if not path_exists(spark, log_path):
        return []
    return [r[0] for r in spark.read.parquet(log_path).select("run_date").distinct().collect()]


def log_applied_run(spark: SparkSession, log_path: str, run_date) -> None:
    """Records ``run_date`` as applied (idempotent: one partition per run date)."""
    row = spark.createDataFrame([(run_date,)], "run_date date").withColumn("applied", F.lit(True))
    (
        row.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_date")
        .parquet(log_path)
    )


def refresh_customer_history(spark: SparkSession, extract: DataFrame, root: str) -> DataFrame:
    """Applies, in date order, every copy newer than the last one applied to the history under ``root``.

    The run log makes a repeated refresh a no-op: copies already applied (or
    older than the last applied one) are never applied again.
    """
    snapshot = f"{root}/intermediate/customer_snapshot"
    log = f"{root}/intermediate/customer_snapshot_runs"
    finish_publishing(spark, snapshot)
    done = applied_run_dates(spark, log)
    last = max(done) if done else None
    for day in extract_dates(extract):
        if last is not None and day <= last:
            continue
        apply_customer_extract(
            spark,
            snapshot,
            extract.filter(F.col("extract_date") == F.lit(day)),
            day,
            f"{root}/quarantine/customer_conflicts",
            f"{root}/stage/customer_snapshot",
        )
        log_applied_run(spark, log, day)
    if not path_exists(spark, snapshot):
        empty = spark.createDataFrame([], CUSTOMER_SNAPSHOT).withColumn(CLOSED_ON, F.to_date("end_date"))
        write_table(empty, snapshot, [CLOSED_ON])
    return read_snapshot(spark, snapshot)


def replay_customer_extracts(spark: SparkSession, extract: DataFrame, root: str) -> DataFrame:
    """Runs ``apply_customer_extract`` for every copy in date order from an empty history."""
    return refresh_customer_history(spark, extract, root)


def customer_history(extract: DataFrame) -> DataFrame:
    """History after applying every copy in date order, from an empty start, in one pass.

    A version starts at each accepted copy whose attributes differ (NULL-safe,
    exact text) from the key's previous accepted copy, and ends where the next
    version starts. Rejected and missing copies change nothing, as in a run.
    """
    rows = extract_rows(extract).repartition(CUSTOMER_KEY)
    accepted, _ = split_conflicting_keys(rows, by=("extract_date",))
    by_key = Window.partitionBy(CUSTOMER_KEY).orderBy("extract_date")
    prev = F.lag(attribute_struct()).over(by_key)
    starts = accepted.withColumn("_prev", prev).filter(
        F.col("_prev").isNull() | ~attribute_struct().eqNullSafe(F.col("_prev"))
    )
    return starts.select(
        *CUSTOMER_COLUMNS,
        _ts(F.col("extract_date")).alias("start_date"),
        _ts(F.lead("extract_date").over(by_key)).alias("end_date"),
    )


def customer_history_compat(spark: SparkSession, extract: DataFrame, root: str) -> DataFrame:
    """History as the legacy insert and update merges leave it after every copy."""
    path = f"{root}/intermediate/customer_snapshot_compat"
    snapshot = spark.createDataFrame([], CUSTOMER_SNAPSHOT)
    for i, day in enumerate(extract_dates(extract)):
        source = extract_rows(extract.filter(F.col("extract_date") == F.lit(day)), keep=())
        nxt = apply_source_compat(snapshot, source, _ts(day))
        snapshot = replace_table(spark, nxt, f"{path}/v{i % 2}", f"{root}/stage/compat_{i}")
    return snapshot.select(*SNAPSHOT_COLUMNS)


def customer_dim(
    history: DataFrame,
    address: DataFrame,
    demographics: DataFrame,
    household: DataFrame,
    income_band: DataFrame,
) -> DataFrame:
    """Open versions with address, demographics, household and income band attributes.

    Left joins in dependency order (income band through household); a NULL or
    dangling key leaves that lookup's columns NULL. Lookup keys are unique, so
    no customer is dropped or repeated.
    """
    current = history.filter(F.col("end_date").isNull())
    addr = address.select(
        F.col("ca_address_sk").alias("current_addr_sk"), *[F.col(a).alias(b) for a, b in ADDRESS_COLUMNS]
    )
    cdemo = demographics.select(
        F.col("cd_demo_sk").alias("current_cdemo_sk"), *[F.col(a).alias(b) for a, b in DEMOGRAPHICS_COLUMNS]
    )
    hdemo = household.select(
        F.col("hd_demo_sk").alias("current_hdemo_sk"), *[F.col(a).alias(b) for a, b in HOUSEHOLD_COLUMNS]
    )
    band = income_band.select(
        F.col("ib_income_band_sk").alias("income_band_sk"), *[F.col(a).alias(b) for a, b in INCOME_BAND_COLUMNS]
    )
    return (
        current.join(addr, "current_addr_sk", "left")
        .join(cdemo, "current_cdemo_sk", "left")
        .join(hdemo, "current_hdemo_sk", "left")
        .join(band, "income_band_sk", "left")
        .select(*CUSTOMER_DIM_COLUMNS)
    )


def customer_dim_from_raw(raw: RawLayer) -> DataFrame:
    return customer_dim(
        customer_history(raw.customer_extract),
        raw.customer_address,
        raw.customer_demographics,
        raw.household_demographics,
        raw.income_band,
    )


# Jobs over a raw-layer folder -------------------------------------------------


def run_customer_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replays every customer copy, one run per copy date, and returns all versions."""
    raw = RawLayer(spark, source_dir)
    return replay_customer_extracts(spark, raw.customer_extract, run_folder(spark, "customer_scd2"))


def run_customer_scd2_compat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replays every copy through the legacy merges and returns the resulting history."""
    raw = RawLayer(spark, source_dir)
    return customer_history_compat(spark, raw.customer_extract, run_folder(spark, "customer_scd2_compat"))


def run_customer_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds the current-customer dimension and replaces the dimension table with it."""
    raw = RawLayer(spark, source_dir)
    root = run_folder(spark, "customer_dim")
    return replace_table(
        spark, customer_dim_from_raw(raw), f"{root}/analytics/customer_dim", f"{root}/stage/customer_dim"
    ).select(*CUSTOMER_DIM_COLUMNS)


def run_customer_as_of(spark: SparkSession, source_dir: str, as_of: str = "2003-01-08") -> DataFrame:
    """The version of each customer valid on ``as_of`` (versions read as [start, end))."""
    history = customer_history(RawLayer(spark, source_dir).customer_extract)
    return customer_as_of(history, as_of)


def customer_as_of(history: DataFrame, as_of) -> DataFrame:
    t = _ts(as_of)
    return history.filter(
        (F.col("start_date") <= t) & (F.col("end_date").isNull() | (F.col("end_date") > t))
    ).select("customer_sk", "customer_id", "email_address", "current_addr_sk", "last_name", "start_date")


def copy_calendar(extract: DataFrame) -> DataFrame:
    """``extract_date -> previous_date`` over the distinct copy dates (one row per copy)."""
    dates = extract.select("extract_date").distinct()
    w = Window.orderBy("extract_date")
    return dates.select("extract_date", F.lag("extract_date").over(w).alias("previous_date"))


def customer_change_set(extract: DataFrame) -> DataFrame:
    """Each copy compared with the previous one: every key new, changed, unchanged or removed.

    Keys with differing rows within either copy are left out for that pair.
    """
    rows = extract_rows(extract)
    accepted, conflicting = split_conflicting_keys(rows, by=("extract_date",))
    cal = copy_calendar(extract)
    current = accepted.join(cal, "extract_date").filter(F.col("previous_date").isNotNull())
    nxt = cal.select(F.col("previous_date").alias("p"), F.col("extract_date").alias("e"))
    previous = accepted.join(nxt, accepted["extract_date"] == nxt["p"]).drop("extract_date", "p")
    previous = previous.withColumnRenamed("e", "extract_date")
    c = current.select("extract_date", CUSTOMER_KEY, attribute_struct().alias("a")).alias("c")
    p = previous.select("extract_date", CUSTOMER_KEY, attribute_struct().alias("a")).alias("p")
    joined = c.join(p, ["extract_date", CUSTOMER_KEY], "full_outer")
    bad_now = conflicting.select("extract_date", CUSTOMER_KEY)
    bad_before = conflicting.join(nxt, conflicting["extract_date"] == nxt["p"]).select(
        F.col("e").alias("extract_date"), CUSTOMER_KEY
    )
    joined = joined.join(bad_now.unionByName(bad_before), ["extract_date", CUSTOMER_KEY], "left_anti")
    diffs = count_differences("c.a", "p.a", CUSTOMER_ATTRIBUTES)
    has_c, has_p = F.col("c.a").isNotNull(), F.col("p.a").isNotNull()
    kind = (
        F.when(~has_p, "new")
        .when(~has_c, "removed")
        .when(diffs > 0, "changed")
        .otherwise("unchanged")
    )
    return joined.select(
        "extract_date",
        CUSTOMER_KEY,
        kind.alias("change_type"),
        F.when(has_c & has_p, diffs).otherwise(0).cast("int").alias("changed_columns"),
    )


def customer_duplicate_keys(extract: DataFrame) -> DataFrame:
    """Keys occurring more than once in one copy, with row and distinct-row counts."""
    all_cols = F.struct(*[F.col(c) for c in extract.columns])
    return (
        extract.groupBy("extract_date", "c_customer_sk")
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(all_cols).alias("distinct_rows"))
        .filter(F.col("row_count") > 1)
        .select(
            "extract_date",
            "c_customer_sk",
            "row_count",
            F.col("distinct_rows").cast("bigint"),
            (F.col("distinct_rows") > 1).alias("conflicting"),
        )
    )


def customers_removed(extract: DataFrame, history: DataFrame) -> DataFrame:
    """Open versions of customers missing from the latest copy, with when they were last seen."""
    latest = extract.agg(F.max("extract_date")).first()[0]
    seen = extract.groupBy(F.col("c_customer_sk").alias(CUSTOMER_KEY)).agg(
        F.max("extract_date").alias("last_seen")
    )
    in_latest = extract.filter(F.col("extract_date") == F.lit(latest)).select(
        F.col("c_customer_sk").alias(CUSTOMER_KEY)
    )
    return (
        history.filter(F.col("end_date").isNull())
        .join(in_latest, CUSTOMER_KEY, "left_anti")
        .join(seen, CUSTOMER_KEY, "left")
        .select(CUSTOMER_KEY, "last_seen", F.col("start_date").alias("open_since"))
    )


def customer_version_stats(history: DataFrame) -> DataFrame:
    """Per tracked attribute: how many version changes altered it and for how many customers."""
    by_key = Window.partitionBy(CUSTOMER_KEY).orderBy("start_date")
    changes = history.select(
        CUSTOMER_KEY,
        F.lag(CUSTOMER_KEY).over(by_key).isNotNull().alias("_has_prev"),
        *[(~F.col(c).eqNullSafe(F.lag(c).over(by_key))).alias(c) for c in CUSTOMER_ATTRIBUTES],
    ).filter(F.col("_has_prev"))
    per_customer = changes.groupBy(CUSTOMER_KEY).agg(
        *[F.count_if(F.col(c)).alias(c) for c in CUSTOMER_ATTRIBUTES]
    )
    totals = per_customer.agg(
        *[F.sum(c).alias(f"{c}__changes") for c in CUSTOMER_ATTRIBUTES],
        *[F.count_if(F.col(c) > 0).alias(f"{c}__customers") for c in CUSTOMER_ATTRIBUTES],
    )
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("attribute"),
                    F.coalesce(F.col(f"{c}__changes"), F.lit(0)).cast("bigint").alias("changes"),
                    F.coalesce(F.col(f"{c}__customers"), F.lit(0)).cast("bigint").alias("customers"),
                )
                for c in CUSTOMER_ATTRIBUTES
            ]
        )
    )
    return totals.select(stacked.alias("s")).select("s.*")


def customer_email_clashes(dim: DataFrame) -> DataFrame:
    """Normalised e-mails (outer white space removed, lower-cased) held by several customers."""
    norm = F.lower(F.regexp_replace("email_address", r"(?U)^\s+|\s+$", ""))
    return (
        dim.filter(F.col("email_address").isNotNull())
        .select(norm.alias("email_norm"), CUSTOMER_KEY)
        .groupBy("email_norm")
        .agg(F.count_distinct(CUSTOMER_KEY).alias("customers"))
        .filter(F.col("customers") >= 2)
        .select("email_norm", F.col("customers").cast("bigint"))
    )


def new_customers_per_extract(extract: DataFrame) -> DataFrame:
    """Per copy: distinct customers, first appearances and returns after an absence."""
    keys = extract.select("extract_date", F.col("c_customer_sk").alias(CUSTOMER_KEY)).distinct()
    by_key = Window.partitionBy(CUSTOMER_KEY).orderBy("extract_date")
    seen = keys.withColumn("last_seen", F.lag("extract_date").over(by_key))
    cal = copy_calendar(extract)
    return (
        seen.join(cal, "extract_date")
        .groupBy("extract_date")
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(F.col("last_seen").isNull()).alias("first_seen"),
            F.count_if(
                F.col("last_seen").isNotNull() & (F.col("last_seen") != F.col("previous_date"))
            ).alias("returned"),
        )
    )


def column_fill_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs and the filled share (0 when there are no rows)."""
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(c)).alias(f"__f{i}") for i, c in enumerate(cols)]
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__f{i}").alias("filled")) for i, c in enumerate(cols)])
    )
    rows = F.col("__rows")
    return counts.select(rows, stacked.alias("s")).select(
        F.col("s.column_name").alias("column_name"),
        rows.alias("rows"),
        (rows - F.col("s.filled")).alias("nulls"),
        F.when(rows > 0, F.col("s.filled") / rows).otherwise(F.lit(0.0)).cast("double").alias("fill_rate"),
    )


def null_first_sales_date_count(dim: DataFrame) -> DataFrame:
    return dim.agg(
        F.count_if(F.col("first_sales_date_sk").isNull()).alias("null_first_sales"),
        F.count(F.lit(1)).alias("total"),
    )


def run_customer_change_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every key of every copy classified against the previous copy."""
    return customer_change_set(RawLayer(spark, source_dir).customer_extract)


def run_customer_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine report of keys repeated within a copy; the rows are written to a side table."""
    extract = RawLayer(spark, source_dir).customer_extract
    report = customer_duplicate_keys(extract)
    side = f"{run_folder(spark, 'customer_duplicate_keys')}/quarantine/customer_duplicates"
    repeated = extract.join(
        report.select("extract_date", "c_customer_sk"), ["extract_date", "c_customer_sk"], "left_semi"
    )
    write_table(repeated, side)
    return report


def run_customers_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers absent from the latest copy whose version is still open."""
    extract = RawLayer(spark, source_dir).customer_extract
    return customers_removed(extract, customer_history(extract))


def run_customer_version_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """History churn per tracked attribute."""
    return customer_version_stats(customer_history(RawLayer(spark, source_dir).customer_extract))


def run_customer_email_clashes(spark: SparkSession, source_dir: str) -> DataFrame:
    """E-mail addresses shared by several current customers once case and spaces are ignored."""
    return customer_email_clashes(customer_dim_from_raw(RawLayer(spark, source_dir)))


def run_new_customers_per_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """New and returning customers per daily copy."""
    return new_customers_per_extract(RawLayer(spark, source_dir).customer_extract)


def run_column_fill_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """How completely each column of the customer dimension is filled."""
    return column_fill_profile(customer_dim_from_raw(RawLayer(spark, source_dir)))


def run_null_first_sales_date_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current customers whose first-sale date is unknown, and all current customers."""
    return null_first_sales_date_count(customer_dim_from_raw(RawLayer(spark, source_dir)))
