"""URL filtering with a blocked Bloom filter before an exact join.

A listed URL is a host and a path prefix (``example.org/es/``); it also covers
the host's subdomains. Every page asks for the keys that could cover it: each
domain above its host with each path prefix of a listed length. A blocked Bloom
filter of the listed keys answers nearly all of them with no; the few possible
hits go to a hash join with the list, which removes the false positives.

The filter has a fixed greatest size. A longer list only lets more keys through
to the join, so results never depend on the filter.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources.tables import read_raw

#: A block is 8 words of 64 bits, so one key touches one cache line.
WORDS, HASHES, BITS_PER_KEY = 8, 7, 16
#: 8 MB of filter, enough for four million listed URLs at full precision.
MOST_BLOCKS = 1 << 17

#: Listed hosts and paths with their verdicts.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _hashes(key: str) -> tuple[Column, Column]:
    return F.xxhash64(key), F.xxhash64(key, F.lit(1))


def bloom_filter(keys: DataFrame, key: str) -> np.ndarray:
    """The filter of all keys: one row of words per block, summed up by Spark."""
    blocks = max(1, min(MOST_BLOCKS, keys.count() * BITS_PER_KEY // (64 * WORDS) + 1))
    first, second = _hashes(key)
    bits = F.array(*[F.shiftright(F.col("second"), 9 * k).bitwiseAND(511) for k in range(HASHES)])
    words = keys.select(first.alias("first"), second.alias("second")).select(
        F.pmod("first", F.lit(blocks)).alias("block"), F.explode(bits).alias("bit"),
    ).groupBy("block", F.shiftright("bit", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits"))
    table = np.zeros((blocks, WORDS), dtype=np.int64)
    for row in words.toLocalIterator():
        table[row.block, row.word] = row.bits
    return table


def judge(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to ``pages``.

    ``rules`` has ``host`` (lower case), ``path`` (starting with ``/``) and ``verdict``. The
    longest fitting rule decides; if the list holds it twice, the smaller verdict. A URL that
    no rule fits, and a null or malformed one, gets ``otherwise``. Rules with nulls fit nothing.
    """
    spark = pages.sparkSession
    listed = rules.select(F.concat("host", "path").alias("rule"), F.length("path").alias("n"), "verdict") \
        .where("rule IS NOT NULL AND verdict IS NOT NULL").groupBy("rule", "n").agg(F.min("verdict").alias("verdict"))
    lengths = sorted(r.n for r in listed.select("n").distinct().collect())
    sent = spark.sparkContext.broadcast(bloom_filter(listed, "rule"))

    @F.pandas_udf("boolean")
    def possible(first: pd.Series, second: pd.Series) -> pd.Series:
        table, found = sent.value, np.ones(len(first), dtype=bool)
        block = first.to_numpy() % len(table)
        for k in range(HASHES):
            bit = (second.to_numpy() >> (9 * k)) & 511
            found &= (table[block, bit >> 6] >> (bit & 63)) & 1 == 1
        return pd.Series(found)

    judged = pages.drop("host", "path", "rule", "verdict") if url not in ("host", "path", "rule", "verdict") else pages
    judged = judged.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    addresses = judged.where("host <> ''").select("host", "path").distinct()
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    prefixes = F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("path"))
    asked = addresses.select("host", "path", F.explode(domains).alias("domain"), prefixes.alias("n")) \
        .select("host", "path", "domain", F.explode("n").alias("n")) \
        .select("host", "path", F.concat("domain", F.expr("substring(path, 1, n)")).alias("rule"))
    first, second = _hashes("rule")
    hits = asked.where(possible(first, second)).join(listed.select("rule", "verdict"), "rule")
    best = hits.groupBy("host", "path").agg(F.max(F.struct(F.length("rule").alias("n"), "rule", "verdict")).alias("__best"))
    return judged.join(best, ["host", "path"], "left").withColumns({
        "rule": F.col("__best.rule"), "verdict": F.coalesce("__best.verdict", F.lit(otherwise))}).drop("__best")


def run_url_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict on every page's URL."""
    rules = spark.createDataFrame(list(RULES), "host string, path string, verdict string")
    pages = read_raw(spark, source_dir, "pages").select("page_id", "url")
    return judge(pages, rules).select("page_id", "host", "path", "rule", "verdict")
