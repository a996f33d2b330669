"""Type-2 history steps.

A source copy may carry a key more than once. ``split_conflicting_keys`` keeps
one row for a key whose rows are all identical and sets aside keys whose rows
differ; it needs one aggregation (``min`` and ``max`` of the attribute struct
agree exactly when all rows agree), combined map-side, so a key repeated many
times never gathers its rows in one place.

``apply_source`` is one standard run: only *open* versions are joined with the
source (closed history never moves), a changed customer's open version is
closed on the run date and a new one opened, new customers get a first
version, and customers absent from the source keep theirs. The full outer join
emits one or two output rows per key through a single ``explode``, so the join
is computed once.

``apply_source_compat`` replays the legacy two merges: insert every source
row that matches no stored version under the legacy comparisons, then set
the end date of every stored version (open or closed) whose key has a source
row that differs under the legacy comparisons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.compare import compat_rows_changed, compat_rows_match, rows_equal
from shelfwise.schemas import (
    CUSTOMER_ATTRIBUTES,
    CUSTOMER_COLUMNS,
    CUSTOMER_KEY,
    SNAPSHOT_COLUMNS,
    ZERO_DEFAULTED_ATTRIBUTES,
)

SOURCE_PREFIX = "c_"


def extract_rows(extract: DataFrame, keep=("extract_date",)) -> DataFrame:
    """Customer copy rows with the ``c_`` prefix removed."""
    return extract.select(*keep, *[F.col(SOURCE_PREFIX + c).alias(c) for c in CUSTOMER_COLUMNS])


def attribute_struct(prefix: str | None = None) -> Column:
    cols = [F.col(f"{prefix}.{c}" if prefix else c) for c in CUSTOMER_ATTRIBUTES]
    return F.struct(*cols)


def split_conflicting_keys(rows: DataFrame, by=()) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, conflicting keys) per ``by`` + key.

    Accepted: one row per key whose rows are identical in all attributes.
    Conflicting: keys with differing rows, with their row count.
    """
    grouped = rows.groupBy(*by, CUSTOMER_KEY).agg(
        F.min(attribute_struct()).alias("lo"),
        F.max(attribute_struct()).alias("hi"),
        F.count(F.lit(1)).alias("rows"),
    )
    same = F.col("lo").eqNullSafe(F.col("hi"))
    accepted = grouped.filter(same).select(
        *by, *[F.col(f"lo.{c}").alias(c) if c != CUSTOMER_KEY else F.col(c) for c in CUSTOMER_COLUMNS]
    )
    conflicting = grouped.filter(~same).select(*by, CUSTOMER_KEY, "rows")
    return accepted, conflicting


def _version(prefix: str, start: Column | None = None, end: Column | None = None) -> Column:
    fields = [F.col(f"{prefix}.{c}").alias(c) for c in CUSTOMER_COLUMNS]
    fields.append((start if start is not None else F.col(f"{prefix}.start_date")).alias("start_date"))
    fields.append((end if end is not None else F.col(f"{prefix}.end_date")).alias("end_date"))
    return F.struct(*fields)


def apply_source(open_versions: DataFrame, source: DataFrame, run_ts: Column) -> DataFrame:
    """Open versions after one standard run, plus the versions it closes.

    ``open_versions``: the open versions (end_date NULL); ``source``: accepted
    rows, one per key. Returns snapshot-shaped rows: kept or newly closed old
    versions and newly opened versions.
    """
    o = open_versions.alias("o")
    s = source.alias("s")
    joined = o.join(s, F.col(f"o.{CUSTOMER_KEY}") == F.col(f"s.{CUSTOMER_KEY}"), "full_outer")
    has_o = F.col(f"o.{CUSTOMER_KEY}").isNotNull()
    has_s = F.col(f"s.{CUSTOMER_KEY}").isNotNull()
    changed = has_o & has_s & ~rows_equal("o", "s", CUSTOMER_ATTRIBUTES)
    old = F.when(has_o, _version("o", end=F.when(changed, run_ts).otherwise(F.col("o.end_date"))))
    new = F.when(has_s & (~has_o | changed), _version("s", start=run_ts, end=F.lit(None).cast("timestamp_ntz")))
    return joined.select(F.explode(F.array_compact(F.array(old, new))).alias("v")).select("v.*")


def apply_source_compat(snapshot: DataFrame, source: DataFrame, run_ts: Column) -> DataFrame:
    """The snapshot after one run of the legacy insert merge then update merge."""
    t = snapshot.alias("t")
    s = source.alias("s")
    match = (F.col(f"t.{CUSTOMER_KEY}") == F.col(f"s.{CUSTOMER_KEY}")) & compat_rows_match(
        "t", "s", CUSTOMER_ATTRIBUTES, ZERO_DEFAULTED_ATTRIBUTES
    )
    inserted = s.join(t, match, "left_anti").select(
        *[F.col(f"s.{c}").alias(c) for c in CUSTOMER_COLUMNS],
        run_ts.alias("start_date"),
        F.lit(None).cast("timestamp_ntz").alias("end_date"),
    )
    after_insert = snapshot.select(*SNAPSHOT_COLUMNS).unionByName(inserted).alias("t")
    s2 = source.alias("s")
    changed = (F.col(f"t.{CUSTOMER_KEY}") == F.col(f"s.{CUSTOMER_KEY}")) & compat_rows_changed(
        "t", "s", CUSTOMER_ATTRIBUTES, ZERO_DEFAULTED_ATTRIBUTES
    )
    expired = after_insert.join(s2, changed, "left_semi").withColumn("end_date", run_ts)
    untouched = after_insert.join(s2, changed, "left_anti")
    return expired.select(*SNAPSHOT_COLUMNS).unionByName(untouched.select(*SNAPSHOT_COLUMNS))
