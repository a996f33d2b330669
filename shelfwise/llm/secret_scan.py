"""Finding secrets by patterns and by character Markov models.

Three patterns name the certain cases: values assigned to a password-like name,
cloud access keys and long hexadecimal runs. Beyond them, every long token is
scored by two character Markov models, one of random strings and one of
ordinary identifiers: a token whose characters follow each other as in random
strings (log-likelihood ratio above a threshold) is reported as well. The model
of random strings knows the usual alphabets of keys besides the values that the
patterns find, as those are mostly hexadecimal.

Everything runs as SQL expressions within the row, so nothing is shuffled but
the character-pair counts of the training samples.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources.tables import read_raw

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: What the models judge, and what ordinary identifiers look like in running text. A token ends at an equals
#: sign, so a value is judged without its name; signs that pad a value belong to it.
TOKEN = r"[A-Za-z0-9+/_-]{20,}(?:={1,2}(?![A-Za-z0-9+/_=-]))?"
IDENTIFIER = r"[A-Za-z_][A-Za-z0-9_]{2,}"
KINDS = ("assign", "access", "hex", "markov")
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
_UPPER, _LOWER, _DIGITS = ALPHABET[26:52], ALPHABET[:26], ALPHABET[52:62]
#: Alphabets that random keys are drawn from: hexadecimal, either case with digits, both, and base64 in its two forms.
KEY_ALPHABETS = (_UPPER[:6] + _DIGITS, _UPPER + _DIGITS, _LOWER + _DIGITS, _UPPER + _LOWER + _DIGITS, _UPPER + _LOWER + _DIGITS + "+/", _UPPER + _LOWER + _DIGITS + "-_")
#: Share of an identifier's characters that may follow any other, as names hold words that no sample has.
UNUSUAL = 0.1
#: Log-likelihood ratio from which a token counts as random: 150 times likelier as a random string.
LEAST_RATIO = 5.0
MASK = "<secret>"
#: Spans gathered at a time.
GROUP = 128
_SPAN = "struct<start:int,kind:int,end:int,match:string>"


def _groups(items: Column) -> Column:
    """The items in slices of ``GROUP``."""
    starts = F.when(F.size(items) > 0, F.sequence(F.lit(1), F.size(items), F.lit(GROUP))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda k: F.slice(items, k, GROUP))


def _running(items: Column, kind: str, first: int, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """What ``step`` makes of a running number and each item: the next number, and an array of ``kind`` to put out.

    Results are gathered by group, so that adding one does not copy all earlier ones.
    """
    def add(done: Column, x: Column) -> Column:
        at, out = step(done["at"], x)
        return F.struct(at.alias("at"), F.concat(done["out"], out).alias("out"))

    none = F.array().cast(f"array<{kind}>")
    each = lambda done, group: F.aggregate(
        group, F.struct(done["at"].alias("at"), none.alias("out")), add,
        lambda r: F.struct(r["at"].alias("at"), F.concat(done["out"], F.array(r["out"])).alias("out")))
    start = F.struct(F.lit(first).alias("at"), F.array().cast(f"array<array<{kind}>>").alias("out"))
    # A one-item array holds the items, so that they are found once and not anew for every group.
    return F.flatten(F.flatten(F.transform(F.array(items), lambda held: F.aggregate(_groups(held), start, each)["out"])))


def _places(text: Column, pattern: str, kind: int) -> Column:
    """Matches of a pattern as spans: text between the matches gives their positions."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    both = F.zip_with(matches, F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches)),
                      lambda m, gap: F.struct(F.length(gap).alias("gap"), m.alias("match")))

    def place(at: Column, x: Column) -> tuple[Column, Column]:
        start = at + x["gap"]
        end = start + F.length(x["match"])
        return end, F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), x["match"].alias("match")))

    return F.when(text.rlike(pattern), _running(both, _SPAN, 0, place)).otherwise(F.array().cast(f"array<{_SPAN}>"))


def _apart(tokens: Column, base: Column) -> Column:
    """Tokens that overlap no span of ``base``: one pass for spans that start before a token, one for later ones."""
    only = lambda keep, s: F.when(keep, F.array(s)).otherwise(F.array().cast(f"array<{_SPAN}>"))
    known = lambda s: s["kind"] < 3
    after = _running(F.array_sort(F.concat(base, tokens)), _SPAN, 0, lambda reach, s: (
        F.when(known(s), F.greatest(reach, s["end"])).otherwise(reach), only(known(s) | (s["start"] >= reach), s)))
    before = _running(F.reverse(after), _SPAN, 2 ** 31 - 1, lambda next_start, s: (
        F.when(known(s), s["start"]).otherwise(next_start), only(~known(s) & (s["end"] <= next_start), s)))
    return F.when((F.size(base) > 0) & (F.size(tokens) > 0), before).otherwise(tokens)


def base_spans(text: Column) -> Column:
    """Spans of the three patterns, by start and kind."""
    assigned = F.filter(_places(text, ASSIGN, 0), lambda s: F.length(F.regexp_extract(s["match"], ASSIGN, 1)) >= 6)
    return F.array_sort(F.concat(assigned, _places(text, ACCESS, 1), _places(text, HEX, 2)))


def pattern_samples(documents: DataFrame, text: str = "text") -> DataFrame:
    """Labelled samples from texts with pattern matches: ``token``, ``secret``.

    Values that the patterns find are secrets; the identifiers around them are not, and neither
    are they in upper case or joined to longer names and paths.
    """
    value = lambda s: F.coalesce(F.nullif(F.regexp_extract(s["match"], ASSIGN, 1), F.lit("")), s["match"])
    found = documents.select(F.coalesce(F.col(text), F.lit("")).alias("text")) \
        .where(F.col("text").rlike(f"{ASSIGN}|{ACCESS}|{HEX}")) \
        .select("text", base_spans(F.col("text")).alias("spans")) \
        .select("text", F.transform("spans", value).alias("values"))
    names = F.array_except(F.regexp_extract_all("text", F.lit(IDENTIFIER), F.lit(0)), "values")
    ordinary = F.flatten(F.transform(names, lambda w: F.array(
        F.concat(w, *[F.initcap(w)] * 3), F.concat(F.lit("_"), F.upper(w), F.lit("_")), *[F.concat(F.lit(c), w, F.lit(c)) for c in "_-/"])))
    return found.select(F.explode("values").alias("token"), F.lit(True).alias("secret")).unionByName(
        found.select(F.explode(ordinary).alias("token"), F.lit(False).alias("secret")))


def train(samples: DataFrame) -> list[float]:
    """Log ratio of each character following another, random strings over identifiers.

    ``samples`` has ``token`` and ``secret``; null tokens and labels are left out. Random strings
    are those of the samples and of each of ``KEY_ALPHABETS``, all with equal weight, so many samples
    of one kind do not hide the others. Pairs count as in random strings until identifiers show
    otherwise: without identifiers nothing is told apart. The list is a square table over
    ``ALPHABET`` with a first row and column for other characters.
    """
    pairs = samples.where("secret IS NOT NULL AND length(token) > 1").select(
        "secret", F.explode(F.expr("transform(sequence(1, length(token) - 1), i -> substring(token, i, 2))")).alias("pair"))
    place = lambda k: F.instr(F.lit(ALPHABET), F.substring("pair", k, 1))
    counts = {(r.secret, r.a, r.b): r.n for r in pairs.groupBy("secret", place(1).alias("a"), place(2).alias("b"))
              .agg(F.count("*").alias("n")).collect()}
    size, table = len(ALPHABET) + 1, []
    keys = [{ALPHABET.index(c) + 1 for c in letters} for letters in KEY_ALPHABETS]
    for a in range(size):
        secrets, names = (size + sum(counts.get((s, a, b), 0) for b in range(size)) for s in (True, False))
        fitting = [k for k in keys if a in k]
        for b in range(size):
            drawn = [(b in k) / len(k) for k in fitting] + [(counts.get((True, a, b), 0) + 1) / secrets]
            random = sum(drawn) / len(drawn)
            ordinary = (counts.get((False, a, b), 0) + size * random) / names
            table.append(-math.log((1 - UNUSUAL) * ordinary / random + UNUSUAL))
    return table


def log_ratio(token: Column, model: list[float]) -> Column:
    """How much likelier a token is as a random string than as an identifier."""
    table, size = F.split(F.lit(" ".join(map(repr, model))), " ").cast("array<double>"), len(ALPHABET) + 1
    codes = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    rest = F.greatest(F.size(codes) - 1, F.lit(0))
    steps = F.zip_with(F.slice(codes, F.lit(1), rest), F.slice(codes, F.lit(2), rest), lambda a, b: F.get(table, a * size + b))
    return F.aggregate(steps, F.lit(0.0), lambda total, x: total + x)


def scan(documents: DataFrame, model: list[float], text: str = "text", into: str = "secret_spans") -> DataFrame:
    """Adds the spans of each text, sorted: array of (start, kind, end, match), end exclusive, in characters.

    A null text has none. A token that overlaps a pattern's span is not reported again. Rows
    are judged alone; a column named ``into`` is replaced.
    """
    whole, tokens = F.coalesce(F.col(text), F.lit("")), "__random_tokens"
    random = F.filter(_places(whole, TOKEN, 3), lambda s: log_ratio(F.regexp_replace(s["match"], "=+$", ""), model) >= LEAST_RATIO)
    found = documents.withColumns({into: base_spans(whole), tokens: random})
    return found.withColumn(into, F.array_sort(F.concat(into, _apart(F.col(tokens), F.col(into))))).drop(tokens)


def redact(documents: DataFrame, model: list[float], text: str = "text") -> DataFrame:
    """Replaces every secret in the texts by a mask; other texts stay as they are."""
    spans, cuts, kept = "__secret_spans", "__secret_cuts", F.col(text)
    kind = "struct<after:int,start:int,end:int>"

    def cut(reach: Column, s: Column) -> tuple[Column, Column]:
        new = F.array(F.struct(reach.alias("after"), s["start"].alias("start"), s["end"].alias("end")))
        return F.greatest(reach, s["end"]), F.when(s["start"] >= reach, new).otherwise(F.array().cast(f"array<{kind}>"))

    # Each group of cuts takes its part of the text once, as finding a place in a text means reading up to it.
    parts = F.transform(_groups(F.col(cuts)), lambda g: F.struct(g.alias("cuts"), F.substring(
        kept, g[0]["after"] + 1, F.element_at(g, -1)["start"] - g[0]["after"]).alias("part")))
    masked = F.transform(parts, lambda p: F.array_join(F.transform(p["cuts"], lambda c: F.concat(
        F.substring(p["part"], c["after"] - p["cuts"][0]["after"] + 1, c["start"] - c["after"]), F.lit(MASK))), ""))
    rest = F.substring(kept, F.array_max(F.transform(spans, lambda s: s["end"])) + 1, F.length(kept))
    return scan(documents, model, text, spans).withColumn(cuts, _running(F.col(spans), kind, 0, cut)).withColumn(
        text, F.when(F.size(spans) > 0, F.concat(F.array_join(masked, ""), rest)).otherwise(kept)).drop(spans, cuts)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    kind = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["start"], s["end"])), ",")


def run_secret_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, and all spans."""
    documents = read_raw(spark, source_dir, "documents").select("doc_id", "text")
    found = scan(documents, train(pattern_samples(documents))).select("doc_id", "secret_spans")
    count = lambda kind: F.size(F.filter("secret_spans", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(span_list(F.filter("secret_spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        span_list(F.col("secret_spans")).alias("spans"))
