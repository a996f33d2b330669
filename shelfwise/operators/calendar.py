"""Calendar lookups.

The calendar (``date_dim``) has one row per day, so its size is bounded by the
span of days it covers, not by the sales volume. Spark knows the size of its file
and broadcasts it only below its own threshold.
Weeks and years always come from the calendar's ``wk_num``/``yr_num`` (never
from ``weekofyear``), because the calendar defines where weeks start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def day_weeks(date_dim: DataFrame) -> DataFrame:
    """``d_date_sk -> (wk_num, yr_num)``."""
    cal = date_dim.select("d_date_sk", "wk_num", "yr_num")
    return cal


def week_starts(date_dim: DataFrame) -> DataFrame:
    """``(yr_num, wk_num) -> week_start_sk``: the key of the week's day 0.

    Should a week carry two day-0 rows (a broken calendar), the earlier one is
    used so that measures are never multiplied; ``calendar_violations`` reports it.
    """
    starts = (
        date_dim.filter(F.col("day_of_wk_num") == 0)
        .groupBy("yr_num", "wk_num")
        .agg(F.min("d_date_sk").alias("week_start_sk"))
    )
    return starts


def day_week_starts(date_dim: DataFrame) -> DataFrame:
    """``d_date_sk -> (yr_num, wk_num, week_start_sk)`` for days whose week has a day 0."""
    days = date_dim.select("d_date_sk", "yr_num", "wk_num")
    starts = (
        date_dim.filter(F.col("day_of_wk_num") == 0)
        .groupBy("yr_num", "wk_num")
        .agg(F.min("d_date_sk").alias("week_start_sk"))
    )
    joined = days.join(starts, ["yr_num", "wk_num"], "inner")
    return joined


def calendar_violations(date_dim: DataFrame) -> DataFrame:
    """Rows ``(rule, subject)`` for each breach of the calendar contract.

    - ``duplicate_key``: a day key on more than one row (subject: the key);
    - ``week_start``: a week without exactly one day-0 row (subject: yr*100+wk);
    - ``week_size``: a week without exactly seven rows (subject: yr*100+wk);
    - ``gap``: a day key, not the largest, whose successor is absent (subject: the key).
    """
    keys = date_dim.select("d_date_sk")
    dup = (
        keys.groupBy("d_date_sk")
        .count()
        .filter(F.col("count") > 1)
        .select(F.lit("duplicate_key").alias("rule"), F.col("d_date_sk").alias("subject"))
    )
    weeks = date_dim.groupBy("yr_num", "wk_num").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("day_of_wk_num") == 0).alias("starts"),
    )
    week_id = (F.col("yr_num") * 100 + F.col("wk_num")).alias("subject")
    bad_start = weeks.filter(F.col("starts") != 1).select(F.lit("week_start").alias("rule"), week_id)
    bad_size = weeks.filter(F.col("days") != 7).select(F.lit("week_size").alias("rule"), week_id)
    distinct_keys = keys.filter(F.col("d_date_sk").isNotNull()).distinct()
    successors = distinct_keys.select((F.col("d_date_sk") - 1).alias("d_date_sk"))
    top = distinct_keys.agg(F.max("d_date_sk")).first()[0]
    gaps = (
        distinct_keys.join(successors, "d_date_sk", "left_anti")
        .filter(F.col("d_date_sk") < F.lit(top))
        .select(F.lit("gap").alias("rule"), F.col("d_date_sk").alias("subject"))
    )
    return dup.unionByName(bad_start).unionByName(bad_size).unionByName(gaps)


class CalendarContractError(RuntimeError):
    """The calendar breaks the rules the facts rely on; the fact refresh must not run."""


def check_calendar(date_dim: DataFrame) -> None:
    """Stops with all violations, counted by rule, if there are any."""
    bad = calendar_violations(date_dim)
    by_rule = bad.groupBy(bad.columns[0]).count().collect()
    if by_rule:
        raise CalendarContractError(f"calendar violations: {dict(map(tuple, by_rule))}")
