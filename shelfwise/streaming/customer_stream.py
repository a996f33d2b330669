"""Customer copies applied to the type-2 history as they land, one copy per batch.

Each landed file holds one daily copy; the file source hands over one file per
micro-batch, oldest first. A batch applies its copy as the history run dated
that copy's day (quarantining conflicting keys). The history's run log skips a
copy already applied, so a re-run batch or a restarted stream never applies a
copy twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.plans.customers import read_snapshot, refresh_customer_history


def start_customer_extract_stream(
    spark: SparkSession,
    landing_dir: str,
    schema,
    history_root: str,
    checkpoint_dir: str,
):
    copies = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing_dir)

    def batch(df: DataFrame, batch_id: int) -> None:
        refresh_customer_history(spark, df, history_root)

    return (
        copies.writeStream.foreachBatch(batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def read_history(spark: SparkSession, history_root: str) -> DataFrame:
    return read_snapshot(spark, f"{history_root}/intermediate/customer_snapshot")
