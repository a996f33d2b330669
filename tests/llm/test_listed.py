"""Rows are told apart by a list of ids, and texts that are not listed stay where they are."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfwise.llm.jaccard_join import compare
from shelfwise.llm.listed import listed_apart


def test_every_row_is_in_one_table_and_listed_rows_are_found(spark):
    rows = spark.range(20_000).select((F.col("id") * 7 - 500).alias("key"), F.col("id").cast("string").alias("text"))
    rows = rows.unionByName(spark.createDataFrame([(None, "no key"), (7, "again")], "key long, text string"))
    ids = spark.range(0, 140_000, 70).select((F.col("id") - 500).alias("key"))
    maybe, rest = listed_apart(rows, ids, "key")
    assert maybe.columns == rest.columns == ["key", "text"]
    assert sorted(maybe.unionByName(rest).collect(), key=str) == sorted(rows.collect(), key=str)
    assert maybe.join(ids, "key", "left_semi").count() == rows.join(ids, "key", "left_semi").count() == 2000
    assert maybe.count() < 2100
    nothing = listed_apart(rows, ids.limit(0), "key")
    assert [df.count() for df in nothing] == [0, 20_002]


def test_comparing_few_texts_does_not_move_the_others(spark, tmp_path):
    """However long lists may be that Spark sends to all tasks, only texts of the given pairs are shuffled."""
    spark.range(4000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit("one two three four five"), (F.col("id") % 2).cast("string")).alias("text")) \
        .write.parquet(f"{tmp_path}/documents")
    spark.createDataFrame([(2, 4), (2, 5)], "a long, b long").write.parquet(f"{tmp_path}/pairs")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = compare(spark.read.parquet(f"{tmp_path}/pairs"), spark.read.parquet(f"{tmp_path}/documents"))
        assert sorted(map(tuple, found.collect())) == [(2, 4, 2, 2), (2, 5, 1, 3)]
        moved = []

        def visit(node):
            name = node.getClass().getSimpleName()
            if name == "ShuffleExchangeExec" and "text" in node.output().mkString(","):
                moved.append(node.metrics().apply("shuffleRecordsWritten").value())
            inner = "executedPlan" if name == "AdaptiveSparkPlanExec" else "plan" if name.endswith("QueryStageExec") else None
            below = [getattr(node, inner)()] if inner else [node.children().apply(k) for k in range(node.children().size())]
            for child in below:
                visit(child)

        visit(found._jdf.queryExecution().executedPlan())
        assert moved and max(moved) < 100
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
