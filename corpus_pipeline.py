"""From raw documents to training tokens, in five stages.

Each stage takes all documents that the one before kept and returns a table with
the same columns; the last returns the tokens. ``run`` writes each stage's
result below the session's shared folder and reads it back, so a later failure
never repeats an earlier stage's work within a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import jaccard_join, language_id, phrase_index, pieces, secret_scan
from shelfwise.llm.listed import listed_apart
from shelfwise.session import run_folder
from shelfwise.sources.tables import read_raw


def _by_row(docs: DataFrame) -> DataFrame:
    """Documents under a number for their id and text, so that different texts with one id are judged apart."""
    return docs.withColumn("doc_id", F.xxhash64("doc_id", "text"))


def _without(docs: DataFrame, judged: DataFrame, folder: str) -> DataFrame:
    """Documents that are not among those judged; only the judged ones' texts are moved."""
    judged.select(F.col("doc_id").alias("__row")).distinct().write.parquet(f"{folder}/dropped")
    dropped = docs.sparkSession.read.parquet(f"{folder}/dropped")
    maybe, kept = listed_apart(docs.withColumn("__row", F.xxhash64("doc_id", "text")), dropped, "__row")
    return kept.unionByName(maybe.join(dropped, "__row", "left_anti")).select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in no language: without text or letters, or with no language ahead of all others together."""
    found = language_id.identify(_by_row(docs), language_id.train(docs))
    unknown = (F.col("lang_pred") == language_id.UNDETERMINED) | (F.col("score") < 0.5)
    return _without(docs, found.where(unknown), run_folder(spark, "languages"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies, and one of repeated rows."""
    folder = run_folder(spark, "similar")
    groups = jaccard_join.similar_groups(_by_row(docs), folder).select(F.col("doc_id").alias("row"), "component_id").distinct()
    rows = docs.groupBy(F.xxhash64("doc_id", "text").alias("row")).agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    first = groups.join(rows, "row").groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row", "copies")).alias("first")).select("first.row", "first.copies")
    # Only rows that go or are repeated are listed: all others stay where they are.
    rows.select("row").join(first, "row", "left").where("copies IS NULL OR copies > 1").write.parquet(f"{folder}/listed")
    listed = spark.read.parquet(f"{folder}/listed").select(F.col("row").alias("__row"), F.coalesce("copies", F.lit(0)).alias("__copies"))
    maybe, alone = listed_apart(docs.withColumn("__row", F.xxhash64("doc_id", "text")), listed, "__row")
    found = maybe.join(listed, "__row", "left")
    repeated = found.where("__copies > 1").select(*docs.columns).dropDuplicates(["doc_id", "text"])
    return alone.select(*docs.columns).unionByName(found.where("__copies IS NULL").select(*docs.columns)).unionByName(repeated)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which benchmark passages make up a twentieth or more."""
    folder = run_folder(spark, "contamination")
    found = phrase_index.contamination(_by_row(docs), read_raw(spark, sf_dir, "benchmark"), folder)
    return _without(docs, found.where("contaminated"), folder)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks secrets within the texts; every document stays."""
    clean = secret_scan.redact(docs, secret_scan.train(secret_scan.pattern_samples(docs)))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def to_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokens of every document."""
    return pieces.encode(docs, pieces.read_vocabulary(pieces.default_model()))


STAGES = [
    ("language", keep_known_languages),
    ("similar", keep_one_of_similar),
    ("benchmark", drop_contaminated),
    ("secrets", mask_secrets),
    ("pieces", to_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table."""
    docs, folder = read_raw(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
