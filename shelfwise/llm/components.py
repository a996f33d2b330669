"""Connected components of a link table, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) for every id in ``links`` (columns a, b).

    Labels spread to neighbours and then jump to their label's label, so the number of rounds
    grows with the logarithm of a component's width. Each round is written to ``folder``.
    """
    spark = links.sparkSession
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a <> b").distinct()
    both.write.parquet(f"{folder}/links")
    both = spark.read.parquet(f"{folder}/links")
    labels = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("b")).select("id", F.least("id", "b").alias("component"))
    turn = 0
    while True:
        labels.write.parquet(f"{folder}/labels-{turn}")
        labels = spark.read.parquet(f"{folder}/labels-{turn}")
        if turn and not labels.where("changed").limit(1).count():
            return labels.select("id", "component")
        old = labels.select("id", "component")
        near = both.join(old.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        spread = old.join(near, "id").select("id", F.col("component").alias("before"), F.least("component", "near").alias("component"))
        above = old.select(F.col("id").alias("component"), F.col("component").alias("above"))
        labels = spread.join(above, "component", "left").select(
            "id", F.least("component", "above").alias("component"), (F.least("component", "above") < F.col("before")).alias("changed"))
        turn += 1
