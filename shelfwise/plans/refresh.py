"""Incremental refresh of the daily and weekly facts, and reconstruction of their history.

Refresh jobs (one run each, what the schedule executes):

- ``refresh_daily_sales``: read the high-water mark M (greatest sale day in the
  target), recompute days >= M from lines with ``sold_date_sk >= M`` (the
  filter reaches both parquet scans), stage, then replace the partitions from
  M's on. Earlier partitions are never rewritten.
- ``refresh_weekly_sales_inventory``: the same on the weekly fact, keyed on the
  week's first day, reading the daily fact and the landed stock.

A caller may pass an earlier mark (backfill) or, after a failed publish, the
mark of the failed run; the result is then the same as an uninterrupted run.

Reconstruction (``DailyReplay`` / ``weekly_replay``): what the day-by-day
refresh leaves behind, computed in one pass instead of one job per load day.
Before the run of load day L the mark is the greatest countable sale day among
lines loaded on earlier days (a running maximum over load days, one row per
day). A line is counted iff that mark is NULL or not after its sale day; lines
loaded after the mark passed their day are never counted. The weekly refresh
runs after each Sunday's daily run and once at the end; its week mark moves the
same way, so each week's stored row is the one computed by the last run whose
week mark was not after that week, from the lines and stock files visible then.
"""

from __future__ import annotations

import bisect
import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.operators.calendar import check_calendar, day_week_starts
from shelfwise.operators.facts import (
    DAILY_COLUMNS,
    WEEKLY_COLUMNS,
    daily_fact,
    stock_by_week,
    weekly_fact,
)
from shelfwise.operators.tables import (
    PERIOD,
    PeriodReplace,
    finish_publishing,
    high_water_mark,
    read_table,
    replace_from_mark,
    write_table,
)
from shelfwise.plans.inventory import stock_rows
from shelfwise.plans.sales import DAILY_PERIOD_DAYS, WEEKLY_PERIOD_DAYS, countable_lines
from shelfwise.session import run_folder
from shelfwise.sources.tables import RawLayer



def week_lower_bound(date_dim: DataFrame, week_mark: int) -> int | None:
    """Smallest day key of any week whose first day is at or after ``week_mark``."""
    days = day_week_starts(date_dim)
    return days.filter(F.col("week_start_sk") >= F.lit(week_mark)).agg(F.min("d_date_sk")).first()[0]


def refresh_daily_sales(
    spark: SparkSession,
    target: str,
    catalog: DataFrame,
    web: DataFrame,
    date_dim: DataFrame,
    stage_path: str,
    mark: int | None = None,
    period_days: int = 1,
    publish: bool = True,
) -> PeriodReplace:
    """One daily refresh; ``mark=None`` reads the mark from the target.

    A publication that an earlier run left unfinished is finished first.
    """
    check_calendar(date_dim)
    finish_publishing(spark, target)
    if mark is None:
        mark = high_water_mark(spark, target, "sold_date_sk")
    lines = countable_lines(catalog, web)
    if mark is not None:
        lines = lines.filter(F.col("sold_date_sk") >= F.lit(mark))
    increment = daily_fact(lines, date_dim)
    return replace_from_mark(
        spark, target, increment, "sold_date_sk", mark, period_days, stage_path, DAILY_COLUMNS, publish,
        sort_by=["sold_date_sk", "warehouse_sk", "item_sk"],
    )


def refresh_weekly_sales_inventory(
    spark: SparkSession,
    target: str,
    daily: DataFrame,
    stock: DataFrame,
    date_dim: DataFrame,
    stage_path: str,
    mark: int | None = None,
    period_days: int = 7,
    publish: bool = True,
    daily_period_days: int | None = None,
) -> PeriodReplace:
    """One weekly refresh from the daily fact and valid stock rows.

    Only weeks whose first day is at or after the mark are recomputed; the
    daily fact and stock are first cut to the days of those weeks (a bound
    taken from the calendar). When ``daily`` is the published daily fact with
    its ``period`` partition column and ``daily_period_days`` gives its width,
    the cut is also stated on the partition column, so older partitions are
    neither listed nor opened. A publication that an earlier run left
    unfinished is finished first.
    """
    check_calendar(date_dim)
    finish_publishing(spark, target)
    if mark is None:
        mark = high_water_mark(spark, target, "sold_wk_sk")
    if mark is not None:
        lower = week_lower_bound(date_dim, mark)
        lower = mark if lower is None else min(lower, mark)
        if daily_period_days and PERIOD in daily.columns:
            daily = daily.filter(F.col(PERIOD) >= F.lit(int(lower) // int(daily_period_days)))
        daily = daily.filter(F.col("sold_date_sk") >= F.lit(lower))
        stock = stock.filter(F.col("inv_date_sk") >= F.lit(lower))
    increment = weekly_fact(daily, stock_by_week(stock, date_dim), date_dim)
    if mark is not None:
        increment = increment.filter(F.col("sold_wk_sk") >= F.lit(mark))
    return replace_from_mark(
        spark, target, increment, "sold_wk_sk", mark, period_days, stage_path, WEEKLY_COLUMNS, publish,
        sort_by=["sold_wk_sk", "warehouse_sk", "item_sk"],
    )


# Reconstruction ---------------------------------------------------------------


class DailyReplay:
    """Lines of both channels split by what the day-by-day daily refresh did with them."""

    def __init__(self, catalog: DataFrame, web: DataFrame):
        self.catalog = catalog
        self.web = web
        self._marks: DataFrame | None = None
        self.lines = countable_lines(catalog, web, extra=("load_ts",)).withColumn(
            "load_date", F.to_date("load_ts")
        )

    def load_days(self) -> DataFrame:
        """Distinct load days over all lines of both tables: one daily run each."""
        days = self.catalog.select(F.to_date("cs_load_ts").alias("load_date")).unionByName(
            self.web.select(F.to_date("ws_load_ts").alias("load_date"))
        )
        return days.filter(F.col("load_date").isNotNull()).distinct()

    def marks(self) -> DataFrame:
        """``load_date -> mark_before``: the daily mark just before that day's run.

        Found once and staged: one small row per load day, of a size that Spark then knows.
        """
        if self._marks is None:
            path = f"{run_folder(self.lines.sparkSession, 'daily_marks')}/marks"
            write_table(self._find_marks(), path)
            self._marks = self.lines.sparkSession.read.parquet(path)
        return self._marks

    def _find_marks(self) -> DataFrame:
        per_day = self.lines.groupBy("load_date").agg(F.max("sold_date_sk").alias("day_max"))
        before = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, -1)
        return per_day.select("load_date", F.max("day_max").over(before).alias("mark_before"))

    def _tagged(self) -> DataFrame:
        marks = self.marks()
        return self.lines.join(marks, "load_date", "left")

    def counted(self) -> DataFrame:
        """Lines the refresh counts (mark NULL or not after the sale day)."""
        t = self._tagged()
        return t.filter(F.col("mark_before").isNull() | (F.col("sold_date_sk") >= F.col("mark_before")))

    def missed(self) -> DataFrame:
        """Lines loaded after the mark had passed their sale day, with that mark."""
        t = self._tagged()
        return t.filter(F.col("mark_before").isNotNull() & (F.col("sold_date_sk") < F.col("mark_before")))

    def daily_as_of(self, date_dim: DataFrame, last_load_day=None) -> DataFrame:
        """The daily fact as left by the run of ``last_load_day`` (all runs when None)."""
        counted = self.counted()
        if last_load_day is not None:
            counted = counted.filter(F.col("load_date") <= F.lit(last_load_day))
        return daily_fact(counted, date_dim)

    def last_load_day(self) -> dt.date | None:
        return self.load_days().agg(F.max("load_date")).first()[0]


def _sunday_on_or_after(day_col):
    return F.date_add(day_col, ((F.lit(8) - F.dayofweek(day_col)) % 7).cast("int"))


def weekly_runs(load_days: DataFrame) -> list[dt.date]:
    """Load days that are Sundays, ascending: one weekly run after each (a short list)."""
    rows = load_days.filter(F.dayofweek("load_date") == 1).orderBy("load_date").collect()
    return [r[0] for r in rows]


def _run_index_table(spark: SparkSession, sundays: list[dt.date]) -> DataFrame:
    """``sunday -> run``: the first weekly run on or after each Sunday up to the last run."""
    rows = []
    if sundays:
        day, idx = sundays[0], 0
        while day <= sundays[-1]:
            while sundays[idx] < day:
                idx += 1
            rows.append((day, idx + 1))
            day += dt.timedelta(days=7)
    return spark.createDataFrame(rows, "sunday date, run int")


def _states_from_marks(marks: list, weeks: list[int], sundays: list, final_run: int) -> list[tuple]:
    """``(week, state_day)`` for each week: the load day of the last run whose week mark
    was not after the week (``None`` for the final run). ``marks[i]`` is the mark
    before run i+1; both lists are bounded by the calendar."""
    thresholds = [0 if m is None else m for m in marks]
    ordered = all(a <= b for a, b in zip(thresholds, thresholds[1:]))
    state = []
    for w in weeks:
        if ordered:
            run = bisect.bisect_right(thresholds, w)
        else:
            run = max((i + 1 for i, t in enumerate(thresholds) if t <= w), default=0)
        if run >= 1:
            state.append((w, None if run == final_run else sundays[run - 1]))
    return state


def week_states(
    spark: SparkSession,
    replay: DailyReplay,
    stocks: DataFrame,
    date_dim: DataFrame,
    through_run: int | None = None,
) -> DataFrame:
    """``week_start_sk -> state_day``: the load day of the weekly run that last recomputed
    each week (NULL when that is the final run, which sees every line and file)."""
    sundays = weekly_runs(replay.load_days())
    final_run = len(sundays) + 1
    last = final_run if through_run is None else through_run
    marks = _week_marks(spark, replay, date_dim, sundays, last)
    if marks is None:
        _, marks = _weekly_replay_by_runs(spark, replay, stocks, date_dim, sundays, last)
    weeks = [r[0] for r in day_week_starts(date_dim).select("week_start_sk").distinct().collect()]
    state = _states_from_marks(marks, weeks, sundays, final_run)
    return spark.createDataFrame(state, "week_start_sk bigint, state_day date")


def _week_marks(spark, replay: DailyReplay, date_dim: DataFrame, sundays: list, last: int):
    """Week marks before runs 1..last (``None`` first), or None if a mark would move back."""
    final_run = len(sundays) + 1
    runs = _run_index_table(spark, sundays)
    days = day_week_starts(date_dim).select(
        F.col("d_date_sk").alias("sold_date_sk"), F.col("week_start_sk")
    )
    key = _sunday_on_or_after(F.col("load_date")).alias("sunday")
    tagged = replay.counted().join(days, "sold_date_sk", "inner").withColumn("sunday", key)
    tagged = tagged.join(runs, "sunday", "left")
    run = F.coalesce(F.col("run"), F.lit(final_run))
    if sundays:
        run = F.when(F.col("sunday") <= F.lit(sundays[0]), F.lit(1)).otherwise(run)
    lines = tagged.withColumn("run", run).drop("sunday")

    # Greatest week with a positive row after each run, from per-group running sums.
    per_run = lines.groupBy("warehouse_sk", "item_sk", "week_start_sk", "run").agg(
        F.sum("quantity").alias("q")
    )
    g = Window.partitionBy("warehouse_sk", "item_sk", "week_start_sk").orderBy("run")
    spans = (
        per_run.withColumn("cum", F.sum("q").over(g.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("until", F.coalesce(F.lead("run").over(g), F.lit(final_run + 1)))
        .filter(F.col("cum") > 0)
        .select("week_start_sk", F.col("run").alias("lo"), F.col("until").alias("hi"))
        .distinct()
    )
    top = (
        spans.select("week_start_sk", F.explode(F.sequence("lo", F.col("hi") - 1)).alias("run"))
        .groupBy("run")
        .agg(F.max("week_start_sk").alias("top_week"))
        .collect()
    )
    top_week = {r["run"]: r["top_week"] for r in top}
    marks: list[int | None] = [None]
    for r in range(1, last):
        p, m = top_week.get(r), marks[-1]
        if m is not None and (p is None or p < m):
            return None
        marks.append(p)
    return marks


def weekly_replay(
    spark: SparkSession,
    replay: DailyReplay,
    stocks: DataFrame,
    date_dim: DataFrame,
    through_run: int | None = None,
) -> DataFrame:
    """The weekly fact as the weekly refresh leaves it after runs 1..``through_run``.

    Runs are numbered 1..R for the Sunday load days and R+1 for the final run
    (all lines, all files); ``None`` means through the final run. ``stocks``
    are valid stock rows with ``drop_ts``. Each week's row is the one computed
    by the last run whose week mark was not after it, from the lines and files
    visible on that run's day.
    """
    sundays = weekly_runs(replay.load_days())
    final_run = len(sundays) + 1
    last = final_run if through_run is None else through_run
    marks = _week_marks(spark, replay, date_dim, sundays, last)
    if marks is None:
        table, _ = _weekly_replay_by_runs(spark, replay, stocks, date_dim, sundays, last)
        return table
    weeks = [r[0] for r in day_week_starts(date_dim).select("week_start_sk").distinct().collect()]
    week_state = spark.createDataFrame(_states_from_marks(marks, weeks, sundays, final_run),
                              "week_start_sk bigint, state_day date")
    days = day_week_starts(date_dim).select(
        F.col("d_date_sk").alias("sold_date_sk"), F.col("week_start_sk")
    )
    visible = F.col("state_day").isNull()
    counted = (
        replay.counted()
        .join(days, "sold_date_sk", "inner")
        .join(week_state, "week_start_sk", "inner")
        .filter(visible | (F.col("load_date") <= F.col("state_day")))
    )
    stock_days = days.withColumnRenamed("sold_date_sk", "inv_date_sk")
    stock = (
        stocks.join(stock_days, "inv_date_sk", "inner")
        .join(week_state, "week_start_sk", "inner")
        .filter(visible | (F.to_date("drop_ts") <= F.col("state_day")))
    )
    return weekly_fact(daily_fact(counted, date_dim), stock_by_week(stock, date_dim), date_dim)


def _weekly_replay_by_runs(spark, replay, stocks, date_dim, sundays, last):
    """Exact replay run by run (used when the week mark ever moves backwards).

    Returns the weekly table and the week mark before each run.
    """
    root = run_folder(spark, "weekly_replay")
    target = f"{root}/weekly"
    marks: list[int | None] = []
    for r in range(1, last + 1):
        day = sundays[r - 1] if r <= len(sundays) else None
        counted = replay.counted()
        stock = stocks
        if day is not None:
            counted = counted.filter(F.col("load_date") <= F.lit(day))
            stock = stock.filter(F.to_date("drop_ts") <= F.lit(day))
        done = refresh_weekly_sales_inventory(
            spark, target, daily_fact(counted, date_dim), stock, date_dim, f"{root}/stage_{r}",
            period_days=WEEKLY_PERIOD_DAYS,
        )
        marks.append(done.mark)
    return read_table(spark, target, WEEKLY_COLUMNS), marks


# Jobs over a raw-layer folder -------------------------------------------------


def _daily_before_last_run(spark, raw: RawLayer, root: str):
    """Daily target as the refresh left it before the last load day's run."""
    replay = DailyReplay(raw.catalog_sales, raw.web_sales)
    last = replay.last_load_day()
    target = f"{root}/intermediate/daily_aggregated_sales"
    if last is not None:
        earlier = replay.daily_as_of(raw.date_dim, last - dt.timedelta(days=1))
        replace_from_mark(
            spark, target, earlier, "sold_date_sk", None, DAILY_PERIOD_DAYS,
            f"{root}/stage/daily_rebuild", DAILY_COLUMNS,
        )
    return replay, target


def _weekly_before_last_run(spark, raw: RawLayer, replay: DailyReplay, stocks, root: str):
    """Weekly target as the refresh left it after the last Sunday run."""
    target = f"{root}/analytics/weekly_sales_inventory"
    sundays = weekly_runs(replay.load_days())
    if sundays:
        earlier = weekly_replay(spark, replay, stocks, raw.date_dim, through_run=len(sundays))
        replace_from_mark(
            spark, target, earlier, "sold_wk_sk", None, WEEKLY_PERIOD_DAYS,
            f"{root}/stage/weekly_rebuild", WEEKLY_COLUMNS,
        )
    return target


def run_daily_sales_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily fact as maintained by day-by-day refreshes over the load history.

    The target is rebuilt as the refreshes left it before the last load day,
    then the last day's refresh runs for real (mark from the target, stage,
    partition replace). Returns the target as read back.
    """
    raw = RawLayer(spark, source_dir)
    root = run_folder(spark, "daily_sales_incremental")
    _, target = _daily_before_last_run(spark, raw, root)
    refresh_daily_sales(
        spark, target, raw.catalog_sales, raw.web_sales, raw.date_dim,
        f"{root}/stage/daily", period_days=DAILY_PERIOD_DAYS,
    )
    return read_table(spark, target, DAILY_COLUMNS)


def maintained_facts(spark: SparkSession, raw: RawLayer, root: str) -> tuple[str, str]:
    """Paths below ``root`` of the daily and weekly fact as the scheduled refreshes leave them."""
    replay, daily_target = _daily_before_last_run(spark, raw, root)
    refresh_daily_sales(
        spark, daily_target, raw.catalog_sales, raw.web_sales, raw.date_dim,
        f"{root}/stage/daily", period_days=DAILY_PERIOD_DAYS,
    )
    stocks = stock_rows(raw.inventory_drops)
    target = _weekly_before_last_run(spark, raw, replay, stocks, root)
    refresh_weekly_sales_inventory(
        spark, target, read_table(spark, daily_target), stocks, raw.date_dim,
        f"{root}/stage/weekly", period_days=WEEKLY_PERIOD_DAYS, daily_period_days=DAILY_PERIOD_DAYS,
    )
    return daily_target, target


def run_weekly_sales_inventory_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly fact as maintained by the weekly refreshes after each Sunday and at the end."""
    root = run_folder(spark, "weekly_sales_inventory_incremental")
    _, target = maintained_facts(spark, RawLayer(spark, source_dir), root)
    return read_table(spark, target, WEEKLY_COLUMNS)


def run_fact_refresh_restart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The last refresh stopped after staging, then simply started again.

    The next start publishes the kept stages. Both facts end as an uninterrupted refresh leaves them; returns the daily fact.
    """
    raw = RawLayer(spark, source_dir)
    root = run_folder(spark, "fact_refresh_restart")
    replay, daily_target = _daily_before_last_run(spark, raw, root)
    stocks = stock_rows(raw.inventory_drops)
    weekly_target = _weekly_before_last_run(spark, raw, replay, stocks, root)

    refresh_daily_sales(
        spark, daily_target, raw.catalog_sales, raw.web_sales, raw.date_dim,
        f"{root}/stage/daily_stopped", period_days=DAILY_PERIOD_DAYS, publish=False,
    )
    refresh_daily_sales(
        spark, daily_target, raw.catalog_sales, raw.web_sales, raw.date_dim,
        f"{root}/stage/daily", period_days=DAILY_PERIOD_DAYS,
    )
    daily = read_table(spark, daily_target)
    refresh_weekly_sales_inventory(
        spark, weekly_target, daily, stocks, raw.date_dim,
        f"{root}/stage/weekly_stopped", period_days=WEEKLY_PERIOD_DAYS, publish=False,
        daily_period_days=DAILY_PERIOD_DAYS,
    )
    refresh_weekly_sales_inventory(
        spark, weekly_target, daily, stocks, raw.date_dim,
        f"{root}/stage/weekly", period_days=WEEKLY_PERIOD_DAYS,
        daily_period_days=DAILY_PERIOD_DAYS,
    )
    return read_table(spark, daily_target, DAILY_COLUMNS)


BACKFILL_FROM = "2002-10-01"


def run_fact_backfill(spark: SparkSession, source_dir: str, from_day: str = BACKFILL_FROM) -> DataFrame:
    """Daily fact maintained day by day, then backfilled from ``from_day`` with all lines."""
    raw = RawLayer(spark, source_dir)
    root = run_folder(spark, "fact_backfill")
    _, target = _daily_before_last_run(spark, raw, root)
    refresh_daily_sales(
        spark, target, raw.catalog_sales, raw.web_sales, raw.date_dim,
        f"{root}/stage/daily", period_days=DAILY_PERIOD_DAYS,
    )
    mark = (
        raw.date_dim.filter(F.col("d_date") == F.lit(from_day).cast("date"))
        .agg(F.min("d_date_sk"))
        .first()[0]
    )
    refresh_daily_sales(
        spark, target, raw.catalog_sales, raw.web_sales, raw.date_dim,
        f"{root}/stage/backfill", mark=mark, period_days=DAILY_PERIOD_DAYS,
    )
    return read_table(spark, target, DAILY_COLUMNS)


def run_late_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines the day-by-day refresh never counts, per channel and sale day."""
    raw = RawLayer(spark, source_dir)
    missed = DailyReplay(raw.catalog_sales, raw.web_sales).missed()
    return missed.groupBy("channel", "sold_date_sk").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("qty")
    )


DRIFT_KEYS = ["warehouse_sk", "item_sk", "sold_wk_sk"]


def weekly_drift(kept: DataFrame, full: DataFrame) -> DataFrame:
    """Rows where the maintained weekly fact (``kept``) differs from a full rebuild (``full``).

    ``drift`` is 'missing_week' (only in the rebuild), 'extra_week' (only in the
    maintained fact), 'sales_differ' (weekly quantity or amount differ) or
    'stock_differ' (same sales, different stock). Keys match NULL-safely, so a
    NULL warehouse is compared like any other.
    """
    f = full.select(
        *DRIFT_KEYS, F.col("sum_qty_wk").alias("full_qty"), F.col("sum_amt_wk").alias("full_amt"),
        F.col("inv_qty_wk").alias("full_stock"),
    ).alias("f")
    k = kept.select(
        *[F.col(c).alias(f"k_{c}") for c in DRIFT_KEYS], F.col("sum_qty_wk").alias("kept_qty"),
        F.col("sum_amt_wk").alias("kept_amt"), F.col("inv_qty_wk").alias("kept_stock"),
    ).alias("k")
    on = [F.col(c).eqNullSafe(F.col(f"k_{c}")) for c in DRIFT_KEYS]
    joined = f.join(k, on[0] & on[1] & on[2], "full_outer")
    in_f, in_k = F.col("full_qty").isNotNull(), F.col("kept_qty").isNotNull()
    sales_same = F.col("full_qty").eqNullSafe(F.col("kept_qty")) & F.col("full_amt").eqNullSafe(F.col("kept_amt"))
    drift = (
        F.when(~in_k, "missing_week")
        .when(~in_f, "extra_week")
        .when(~sales_same, "sales_differ")
        .when(~F.col("full_stock").eqNullSafe(F.col("kept_stock")), "stock_differ")
    )
    return joined.select(
        *[F.when(in_f, F.col(c)).otherwise(F.col(f"k_{c}")).alias(c) for c in DRIFT_KEYS],
        drift.alias("drift"), "full_qty", "kept_qty", "full_stock", "kept_stock",
    ).filter(F.col("drift").isNotNull())


def run_weekly_fact_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where the weekly fact maintained by the scheduled refreshes differs from a full rebuild, and why."""
    from shelfwise.plans.sales import daily_sales, weekly_sales_inventory

    raw = RawLayer(spark, source_dir)
    replay = DailyReplay(raw.catalog_sales, raw.web_sales)
    kept = weekly_replay(spark, replay, stock_rows(raw.inventory_drops), raw.date_dim)
    full = weekly_sales_inventory(
        daily_sales(raw.catalog_sales, raw.web_sales, raw.date_dim), raw.inventory_drops, raw.date_dim
    )
    return weekly_drift(kept, full)


def late_stock_files(spark: SparkSession, replay: DailyReplay, drops: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Count files that landed after the last weekly refresh of a week they count.

    One row per file and week: the week's stock in the maintained weekly fact
    misses these lines (the Sunday refresh that last recomputed the week ran
    before the file landed). Columns: drop_file, week_start_sk, drop_ts,
    last_refresh_day, late_lines, late_qty (unknown quantities as 0).
    """
    stocks = stock_rows(drops)
    states = week_states(spark, replay, stocks, date_dim)
    days = day_week_starts(date_dim).select(F.col("d_date_sk").alias("inv_date_sk"), "week_start_sk")
    late = (
        stocks.join(days, "inv_date_sk", "inner")
        .join(states, "week_start_sk", "inner")
        .filter(F.col("state_day").isNotNull() & (F.to_date("drop_ts") > F.col("state_day")))
    )
    return late.groupBy("drop_file", "week_start_sk").agg(
        F.max("drop_ts").alias("drop_ts"),
        F.max("state_day").alias("last_refresh_day"),
        F.count(F.lit(1)).alias("late_lines"),
        F.sum(F.coalesce(F.col("inv_quantity_on_hand"), F.lit(0))).alias("late_qty"),
    )


def run_late_stock_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock-count files that landed after their week's last weekly refresh."""
    raw = RawLayer(spark, source_dir)
    return late_stock_files(
        spark, DailyReplay(raw.catalog_sales, raw.web_sales), raw.inventory_drops, raw.date_dim
    )
