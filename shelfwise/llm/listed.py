"""Finding the rows of a large table that a list names, without moving the others.

A join of texts with a list of ids shuffles every text once the list is too long
to be sent to all tasks. Here all tasks get a bitmap of the listed ids, of fixed size
however long the list is. It tells most rows that are not listed at once; only
the others have to be joined with the list itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the bitmap (4 MB), and of each of its slices. Any number gives the same rows after the join.
PLACES = 1 << 25
SLICE = 1 << 15


def listed_apart(rows: DataFrame, ids: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``key`` may be among those of ``ids``, and rows whose key is not.

    Each row is in one of the two tables. ``ids`` is read more than once, so it should be stored.
    """
    place = F.pmod(F.xxhash64(key), F.lit(PLACES))
    marks = ids.select(place.alias("place")).groupBy(F.floor(F.col("place") / SLICE).alias("__slice")) \
        .agg(F.bitmap_construct_agg(F.col("place") % SLICE).alias("__marks"))
    within = place % SLICE
    byte = F.conv(F.hex(F.substring("__marks", F.floor(within / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, (within % 8).cast("int")) == 1, F.lit(False))
    found = rows.withColumn("__slice", F.floor(place / SLICE)).join(F.broadcast(marks), "__slice", "left")
    return found.where(marked).select(*rows.columns), found.where(~marked).select(*rows.columns)
