"""Publishing tables on plain parquet folders.

Parquet folders support neither MERGE nor DELETE, so changing a table means
rewriting whole partitions:

- ``replace_table`` stages the new rows, then overwrites the table from the
  stage. Overwriting a path that the same plan reads would delete the input
  first, so anything that reads its own target goes through a stage.
- ``replace_from_mark`` maintains a fact partitioned on ``period = key div
  width``: it stages the increment (rows with key >= mark) together with the
  rows of the mark's partition that lie before the mark, then overwrites only
  those partitions (dynamic partition overwrite). Earlier partitions' files are
  never rewritten.
- ``publish`` moves a finished stage into its table so that a stop at any point
  does no harm: what is to be replaced is first noted in a journal beside the
  table, and the next start (``finish_publishing``) publishes a noted stage as
  it is, whole partitions at a time, before it reads the table.

One writer per table is assumed.
"""

from __future__ import annotations

import json
import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PERIOD = "period"
log = logging.getLogger("shelfwise.tables")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Deletes a folder or file this process created earlier in the same run (stages and notes)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def partition_values(spark: SparkSession, path: str, column: str = PERIOD) -> list[int]:
    """Values of an integer partition column, read from the folder listing (no data scan)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    prefix = column + "="
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            value = name[len(prefix):]
            if value.lstrip("-").isdigit():
                out.append(int(value))
    return sorted(out)


def _has_folders(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return any(s.isDirectory() for s in fs.listStatus(p))


def _journal(target: str) -> str:
    return f"{target.rstrip('/')}_journal"


def _note(spark: SparkSession, path: str, text: str) -> None:
    """Writes a small file under its name only once it is complete."""
    fs, p = _fs(spark, path)
    part = _fs(spark, f"{path}.{uuid.uuid4().hex[:8]}.part")[1]
    out = fs.create(part, True)
    out.write(bytearray(text.encode()))
    out.close()
    fs.rename(part, p)


def _notes(spark: SparkSession, target: str, ending: str) -> list[str]:
    """Names of the journal's entries with an ending, oldest first."""
    fs, p = _fs(spark, _journal(target))
    if not fs.exists(p):
        return []
    files = sorted((s.getModificationTime(), s.getPath().getName()) for s in fs.listStatus(p))
    return [name.removesuffix(ending) for _, name in files if name.endswith(ending)]


def published_runs(spark: SparkSession, target: str) -> set[str]:
    """Runs whose stage is completely published."""
    return set(_notes(spark, target, ".done"))


def plan_publishing(spark: SparkSession, target: str, stage_path: str, column: str, run: str, emptied: list[int] = ()) -> None:
    """Notes that the finished stage replaces its partitions of ``target``, and which become empty."""
    _note(spark, f"{_journal(target)}/{run}.planned", json.dumps({"stage": stage_path, "column": column, "emptied": list(emptied)}))


def replace_partitions(spark: SparkSession, target: str, stage_path: str, column: str, emptied: list[int]) -> None:
    """Overwrites the staged partitions of ``target`` and empties others; doing it again changes nothing.

    The stage's files are already arranged by partition, so nothing is shuffled.
    """
    staged = spark.read.parquet(stage_path)
    if staged.schema[column].dataType.typeName() == "void":  # every value is NULL
        staged = staged.withColumn(column, F.col(column).cast("string"))
    if not path_exists(spark, target):
        write_table(staged, target, [column], arranged=True)
        return
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(target)
    )
    for value in emptied:
        write_table(staged.limit(0).drop(column), f"{target.rstrip('/')}/{column}={value}")


def finish_publishing(spark: SparkSession, target: str) -> list[str]:
    """Publishes every noted stage that an earlier run left unfinished; returns their runs."""
    planned = _notes(spark, target, ".planned")
    done = published_runs(spark, target) if planned else set()
    open_runs = [r for r in planned if r not in done]
    for run in open_runs:
        text = spark.read.text(f"{_journal(target)}/{run}.planned", wholetext=True).first()[0]
        plan = json.loads(text)
        replace_partitions(spark, target, plan["stage"], plan["column"], plan["emptied"])
        _note(spark, f"{_journal(target)}/{run}.done", "")
        log.info("published %s from %s (run %s)", target, plan["stage"], run)
    return open_runs


def publish(spark: SparkSession, target: str, stage_path: str, column: str, run: str | None = None, emptied: list[int] = ()) -> None:
    """Replaces partitions of ``target`` by a stage written in this run, then removes the stage.

    A named ``run`` stays in the journal as published. The other notes of this run are removed, so the
    journal holds named runs only and stays short.
    """
    name = run or uuid.uuid4().hex
    plan_publishing(spark, target, stage_path, column, name, emptied)
    finish_publishing(spark, target)
    for ending in (".planned",) if run else (".planned", ".done"):
        remove_own_folder(spark, f"{_journal(target)}/{name}{ending}")
    remove_own_folder(spark, stage_path)


def for_partitioned_write(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Groups rows by their output partition before writing.

    The REBALANCE hint lets adaptive execution size the write tasks: rows of
    one partition go to few tasks (few files per folder instead of one per
    shuffle task), while a large partition is still split across tasks.
    """
    return df.hint("rebalance", *partition_by)


def write_table(
    df: DataFrame, path: str, partition_by: list[str] | None = None, arranged: bool = False
) -> None:
    """Overwrites ``path`` with ``df`` (a full replace of rows and schema).

    ``arranged`` says the caller already grouped (and maybe sorted) the rows
    for a partitioned write.
    """
    if partition_by and not arranged:
        df = for_partitioned_write(df, partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if partition_by and not _has_folders(df.sparkSession, path):
        # A partitioned write of no rows leaves no file, and so no columns to read back.
        nowhere = "/".join(f"{c}=__HIVE_DEFAULT_PARTITION__" for c in partition_by)
        df.sparkSession.createDataFrame([], df.drop(*partition_by).schema).write.parquet(f"{path.rstrip('/')}/{nowhere}")


def read_table(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def write_and_read_back(
    spark: SparkSession, df: DataFrame, path: str, columns: list[str], partition_by=None
) -> DataFrame:
    """Publishes ``df`` at ``path`` and returns the published rows as read back."""
    write_table(df, path, partition_by)
    return read_table(spark, path, columns)


def replace_table(spark: SparkSession, df: DataFrame, path: str, stage_path: str) -> DataFrame:
    """Stages ``df``, then replaces all rows of ``path`` with the stage; returns the table."""
    write_table(df, stage_path)
    staged = spark.read.parquet(stage_path)
    write_table(staged, path)
    remove_own_folder(spark, stage_path)
    return spark.read.parquet(path)


def period_of(key_col: str, width: int):
    return F.expr(f"{key_col} div {int(width)}")


def high_water_mark(spark: SparkSession, path: str, key_col: str) -> int | None:
    """``MAX(key_col)`` of a period-partitioned table; None when absent or empty.

    Only the newest non-empty partition is scanned: partition values come from
    the folder listing and the filter on the partition column prunes the rest.
    """
    for value in reversed(partition_values(spark, path)):
        top = (
            spark.read.parquet(path)
            .filter(F.col(PERIOD) == value)
            .agg(F.max(key_col))
            .first()[0]
        )
        if top is not None:
            return int(top)
    return None


@dataclass
class PeriodReplace:
    """What one ``replace_from_mark`` call did."""

    mark: int | None
    stage_path: str
    published: bool
    replaced_periods: list[int]


def replace_from_mark(
    spark: SparkSession,
    target: str,
    increment: DataFrame,
    key_col: str,
    mark: int | None,
    width: int,
    stage_path: str,
    columns: list[str],
    publish_now: bool = True,
    sort_by: list[str] | None = None,
) -> PeriodReplace:
    """Replaces rows with ``key_col >= mark`` of ``target`` by ``increment``.

    ``increment`` must hold exactly the new rows for keys >= mark (all rows
    when ``mark`` is None). Rows of the mark's partition before the mark are
    copied into the stage, so each staged partition is complete. Partitions at
    or after the mark's that the increment no longer fills are emptied.
    With ``publish=False`` the job stops after staging; the next start publishes the stage.
    ``sort_by`` orders rows within each staged file, which tightens parquet
    min/max statistics so later key filters skip row groups.
    """
    finish_publishing(spark, target)
    staged = increment.select(*columns).withColumn(PERIOD, period_of(key_col, width))
    existing = partition_values(spark, target)
    if mark is not None and existing:
        mark_period = int(mark) // int(width)
        kept = (
            spark.read.parquet(target)
            .filter((F.col(PERIOD) == mark_period) & (F.col(key_col) < F.lit(mark)))
            .select(*columns, PERIOD)
        )
        staged = staged.unionByName(kept)
    arranged = bool(sort_by)
    if arranged:
        staged = for_partitioned_write(staged, [PERIOD]).sortWithinPartitions(PERIOD, *sort_by)
    write_table(staged, stage_path, [PERIOD], arranged=arranged)
    staged_periods = partition_values(spark, stage_path)
    log.info("staged %s from mark %s at %s (periods %s)", target, mark, stage_path, staged_periods)
    first = None if mark is None else int(mark) // int(width)
    emptied = [p for p in existing if (first is None or p >= first) and p not in staged_periods]
    if not publish_now:
        plan_publishing(spark, target, stage_path, PERIOD, uuid.uuid4().hex, emptied)
        return PeriodReplace(mark, stage_path, False, staged_periods)
    publish(spark, target, stage_path, PERIOD, emptied=emptied)
    return PeriodReplace(mark, stage_path, True, staged_periods)


def merge_additive(
    spark: SparkSession,
    target: str,
    batch: DataFrame,
    keys: list[str],
    sums: list[str],
    period: Column,
    stage_path: str,
    run: str,
) -> list[int]:
    """Adds ``batch``'s measures into ``target`` row by row on ``keys``.

    Only the partitions (``period`` values) the batch touches are read, summed
    with the batch, once per ``run`` however often it is retried (SQL SUM semantics: NULL stays NULL only when every input is
    NULL), staged, and written back by dynamic partition overwrite. Returns the
    touched partition values.
    """
    batch = batch.withColumn(PERIOD, period).persist()
    try:
        touched = [r[0] for r in batch.select(PERIOD).distinct().collect()]
        finish_publishing(spark, target)
        if not touched or run in published_runs(spark, target):
            return touched
        combined = batch.select(PERIOD, *keys, *sums)
        if partition_values(spark, target):
            old = spark.read.parquet(target).filter(F.col(PERIOD).isin(touched)).select(PERIOD, *keys, *sums)
            combined = old.unionByName(combined)
        types = {f.name: f.dataType for f in batch.schema.fields}
        merged = combined.groupBy(PERIOD, *keys).agg(*[F.sum(c).cast(types[c]).alias(c) for c in sums])
        write_table(merged, stage_path, [PERIOD])
        publish(spark, target, stage_path, PERIOD, run)
        return touched
    finally:
        batch.unpersist()


def replace_keys_in_partitions(
    spark: SparkSession,
    target: str,
    rows: DataFrame,
    keys: list[str],
    period: Column,
    stage_path: str,
) -> list[int]:
    """Upserts ``rows`` into ``target`` by ``keys`` (NULL-safe), rewriting only touched partitions.

    A stop while the partitions are replaced does no harm: the next call first publishes the finished stage.
    """
    finish_publishing(spark, target)
    rows = rows.withColumn(PERIOD, period)
    touched = [r[0] for r in rows.select(PERIOD).distinct().collect()]
    if not touched:
        return []
    combined = rows
    if partition_values(spark, target):
        old = spark.read.parquet(target).filter(F.col(PERIOD).isin(touched))
        cond = [old[k].eqNullSafe(rows[k]) for k in keys]
        kept = old.join(rows.select(*keys), cond, "left_anti")
        combined = kept.unionByName(rows.select(*kept.columns))
    write_table(combined, stage_path, [PERIOD])
    publish(spark, target, stage_path, PERIOD)
    return touched


def create_table_if_absent(
    spark: SparkSession, path: str, schema, replace: bool = False, partition_by: str | None = None
) -> bool:
    """Creates an empty typed table at ``path`` unless one exists.

    ``partition_by`` names a partition column beside those of ``schema``. Returns True when a table was written. Existing rows are never wiped by
    accident: replacing needs ``replace=True``.
    """
    if path_exists(spark, path) and not replace:
        return False
    empty = spark.createDataFrame([], schema)
    if partition_by:
        empty = empty.withColumn(partition_by, F.lit(None).cast("int"))
    write_table(empty, path, [partition_by] if partition_by else None)
    return True


def insert_by_name(df: DataFrame, path: str, columns: list[str]) -> None:
    """Appends ``df``'s rows to the table at ``path``, matching columns by name."""
    df.select(*columns).write.mode("append").parquet(path)
