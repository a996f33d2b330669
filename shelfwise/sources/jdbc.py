"""Replicating relational source tables into the raw layer.

Each table is read in parallel: its key range is split into
``num_partitions`` slices (``partitionColumn``/``lowerBound``/``upperBound``),
each read by its own task over its own connection, and written as a full
overwrite of the raw copy. The bounds come from one ``MIN``/``MAX`` query the
database answers, so no rows pass through the driver. Column types map through
the JDBC driver; decimals keep precision and scale.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.tables import write_table


@dataclass
class SourceTable:
    name: str
    key: str


def key_bounds(spark: SparkSession, url: str, table: SourceTable, properties: dict) -> tuple:
    bounds = spark.read.jdbc(
        url,
        f"(SELECT MIN({table.key}) AS lo, MAX({table.key}) AS hi FROM {table.name}) b",
        properties=properties,
    ).first()
    return bounds[0], bounds[1]


def read_table_in_slices(
    spark: SparkSession, url: str, table: SourceTable, num_partitions: int, properties: dict
) -> DataFrame:
    lo, hi = key_bounds(spark, url, table, properties)
    if lo is None:
        return spark.read.jdbc(url, table.name, properties=properties)
    return spark.read.jdbc(
        url,
        table.name,
        column=table.key,
        lowerBound=int(lo),
        upperBound=int(hi) + 1,
        numPartitions=num_partitions,
        properties=properties,
    )


def replicate_tables(
    spark: SparkSession,
    url: str,
    tables: list[SourceTable],
    raw_dir: str,
    num_partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """Overwrites ``raw_dir/<table>.parquet`` for every table; returns rows read back per table."""
    properties = properties or {}
    counts = None
    for table in tables:
        path = f"{raw_dir.rstrip('/')}/{table.name.lower()}.parquet"
        write_table(read_table_in_slices(spark, url, table, num_partitions, properties), path)
        c = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(table.name.lower()).alias("table_name"), "row_count"
        )
        counts = c if counts is None else counts.unionByName(c)
    return counts
