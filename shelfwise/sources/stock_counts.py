"""Parsing stock-count files.

A data line of a count file is ``inv_date_sk,inv_item_sk,inv_warehouse_sk,
inv_quantity_on_hand``: four comma-separated integers. The files arrive dirty
(headers, blank lines, spaces, carriage returns, decimals, quoted numbers, too
many or too few fields), so every line is classified in one pass of built-in
column expressions:

- one trailing carriage return is dropped;
- valid: exactly four comma-separated fields, each (spaces trimmed) an
  optionally signed run of ASCII digits that fits a 64-bit integer; the fourth
  may be empty (unknown stock, loaded as NULL);
- rejected lines get a reason: ``blank`` (nothing but spaces), ``field_count``
  (not four fields) or ``bad_value`` (anything else, including the header).

The schema is fixed, never inferred. Parsing stays inside whole-stage codegen:
no Python runs per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.schemas import INVENTORY

FIELD_NAMES = [f.name for f in INVENTORY.fields]

# The shape of a valid data line: three signed integers and an optional
# fourth, comma separated, each field optionally surrounded by spaces.
_FIELD = r" *([+-]?[0-9]+) *"
VALID_LINE = "^" + ",".join([_FIELD] * 3) + r", *([+-]?[0-9]+)? *\z"


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds the four typed fields, ``is_valid`` and ``reject_reason`` to each line.

    Every input row is kept, so valid plus rejected lines always equal the input.
    One anchored regular expression validates the shape of a line and the
    fields are taken from a plain split; a field that overflows 64 bits makes
    the line invalid. The verdict leaves through a one-row generator
    (``inline``): filters on validity then stay above the parse instead of
    being pushed below it with the whole parse inlined, so every line is
    parsed exactly once.
    """
    keep = lines.columns
    body = F.regexp_replace(F.col(line_col), "\r\\z", "")
    staged = lines.select(*keep, body.alias("_body"))
    shaped = staged.select(
        *keep, "_body", F.col("_body").rlike(VALID_LINE).alias("_shape"), F.split("_body", ",", -1).alias("_f")
    )
    texts = [F.trim(F.get(F.col("_f"), i)) for i in range(4)]
    shaped = shaped.select(
        *keep,
        "_body",
        "_shape",
        F.size("_f").alias("_n"),
        *[F.when(F.col("_shape"), t.try_cast("bigint")).alias(f"_v{i}") for i, t in enumerate(texts)],
        (texts[3] == "").alias("_no_qty"),
    )
    fields_ok = (
        F.col("_shape")
        & F.col("_v0").isNotNull()
        & F.col("_v1").isNotNull()
        & F.col("_v2").isNotNull()
        & (F.col("_no_qty") | F.col("_v3").isNotNull())
    )
    reason = (
        F.when(fields_ok, F.lit(None).cast("string"))
        .when(F.trim("_body") == "", F.lit("blank"))
        .when(F.col("_n") != 4, F.lit("field_count"))
        .otherwise(F.lit("bad_value"))
    )
    verdict = F.struct(
        *[F.when(fields_ok, F.col(f"_v{i}")).alias(FIELD_NAMES[i]) for i in range(4)],
        fields_ok.alias("is_valid"),
        reason.alias("reject_reason"),
    )
    return shaped.select(*keep, F.inline(F.array(verdict)))


def valid_stock_rows(classified: DataFrame, *keep: str) -> DataFrame:
    """The typed stock rows of classified lines (repeated lines each give a row)."""
    return classified.filter(F.col("is_valid")).select(*keep, *FIELD_NAMES)


def rejected_lines(classified: DataFrame, *keep: str) -> DataFrame:
    """Rejected lines with the columns in ``keep`` and the reason."""
    return classified.filter(~F.col("is_valid")).select(*keep, "reject_reason")


def read_count_files(spark, path: str) -> DataFrame:
    """Lines of landed count files under ``path`` with each line's file, classified.

    Lines are split on ``\\n`` only, so a carriage return stays part of its
    line and is judged exactly as in the raw-table load.
    """
    lines = (
        spark.read.format("text").option("lineSep", "\n").load(path)
        .select(F.col("_metadata.file_path").alias("drop_file"), F.col("value").alias("line"))
    )
    return classify_lines(lines)
