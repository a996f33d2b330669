"""Language identification by known words, backing off to character n-grams.

A word seen in training is scored by its log frequency in each language. An
unseen word is scored by its character n-grams, the longest known ones first:
four characters, then three, two and one. The model is small enough to send to
every task; texts are read whole and never shuffled.
"""

from __future__ import annotations

import math
import re
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shelfwise.llm.text import chunks
from shelfwise.sources.tables import read_raw

#: Labelled documents the model is fitted on, about; more add nothing to its accuracy.
TRAINING_DOCUMENTS = 20_000
#: Of each language at least so many of its labelled documents, so that rare languages are learned too.
LEAST_DOCUMENTS = 1_000
#: Words, and n-grams, that the model keeps.
VOCABULARY = 50_000
#: Of each language at least so many of its most frequent words, and n-grams.
LEAST_VOCABULARY = 2_000
LONGEST_GRAM = 4
UNDETERMINED = "und"
_WORD = re.compile(r"[^\W\d_]+")
#: Entries a task holds before it passes its counts on, or forgets words it has scored.
_HELD = 500_000


def grams(word: str, n: int) -> list[str]:
    """Character n-grams of a word with its start and end marked."""
    marked = f"^{word}$" if n > 1 else word
    return [marked[k:k + n] for k in range(len(marked) - n + 1)]


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def passed_on():
        both = Counter()
        for (lang, word), n in held.items():
            both[lang, 0, word] += n
            for size in range(1, LONGEST_GRAM + 1):
                for gram in grams(word, size):
                    both[lang, size, gram] += n
        if both:
            lang, size, unit = zip(*both)
            yield pa.RecordBatch.from_pydict({"lang": lang, "size": pa.array(size, pa.int32()), "unit": unit,
                                              "n": pa.array(both.values(), pa.int64())})

    held = Counter()
    for rows, texts in chunks(batches):
        for lang, text in zip(rows.column(0).to_pylist(), texts):
            held.update((lang, word) for word in _WORD.findall(text.decode("utf-8", "replace").lower()))
        if len(held) > _HELD:
            yield from passed_on()
            held.clear()
    yield from passed_on()


class Model:
    """Log frequencies of words and n-grams per language."""

    def __init__(self, units: Iterable[tuple[int, str, dict[str, int]]], totals: dict[tuple[int, str], int]):
        self.langs = sorted({lang for _, lang in totals})
        #: Row of each unit, named by its size (0: a word) and itself.
        self.known: dict[str, int] = {}
        scores = array("d")
        for size, unit, by_lang in units:
            name = f"{size}{unit}"
            if name not in self.known:
                self.known[name] = len(self.known)
                scores.extend(math.log((by_lang.get(lang, 0) + 0.5) / (totals.get((size, lang), 0) + 0.5 * VOCABULARY))
                              for lang in self.langs)
        self.scores = np.array(scores, dtype=np.float64).reshape(len(self.known), len(self.langs))

    def of_word(self, word: str) -> np.ndarray:
        """Evidence of one word for each language; zeros if nothing of it is known."""
        row = self.known.get(f"0{word}")
        if row is not None:
            return self.scores[row]
        for size in range(LONGEST_GRAM, 0, -1):
            rows = [row for gram in grams(word, size) if (row := self.known.get(f"{size}{gram}")) is not None]
            if rows:
                return self.scores[rows].mean(axis=0)
        return np.zeros(len(self.langs))


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
          documents: int = TRAINING_DOCUMENTS) -> Model:
    """Fits the model on about ``documents`` rows with a text and a language, picked by a hash of ``key``.

    Of a language with few rows among them, more are picked: about ``LEAST_DOCUMENTS``, or all it has.
    """
    usable = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    rows = {r.lang: r.n for r in usable.groupBy(F.col(lang).alias("lang")).agg(F.count("*").alias("n")).collect()}
    share = documents / max(documents, sum(rows.values()))
    shares = [F.lit(x) for name, n in rows.items() for x in (name, min(1.0, max(share, LEAST_DOCUMENTS / n)))]
    picked = usable.where(F.pmod(F.xxhash64(key), F.lit(10 ** 12)) < F.try_element_at(F.create_map(*shares), F.col(lang)) * 10 ** 12) if rows else usable
    counts = picked.select(F.col(lang).alias("lang"), F.col(text).alias("text")) \
        .mapInArrow(_counts, "lang string, size int, unit string, n bigint") \
        .groupBy("size", "unit", "lang").agg(F.sum("n").alias("n")).persist()
    try:
        totals = {(r.size_, r.lang): r.n for r in counts.groupBy(F.col("size").alias("size_"), "lang").agg(F.sum("n").alias("n")).collect()}
        ranked = counts.groupBy("size", "unit").agg(
            F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by_lang"))
        place = F.row_number().over(W.partitionBy("lang", F.col("size") > 0).orderBy(F.desc("n"), "size", "unit"))
        frequent = counts.withColumn("place", place).where(F.col("place") <= LEAST_VOCABULARY)
        best = [ranked.where(kind).orderBy(F.desc("total"), "size", "unit").limit(VOCABULARY) for kind in (F.col("size") == 0, F.col("size") > 0)]
        tables = (*best, ranked.join(frequent, ["size", "unit"], "left_semi"))
        # Arrow tables are compact; only a few of their rows at a time become Python objects.
        few = (batch for some in tables for batch in some.select("size", "unit", "by_lang").toArrow().to_batches(max_chunksize=1000))
        return Model(((size, unit, dict(by_lang)) for batch in few for size, unit, by_lang in zip(*(c.to_pylist() for c in batch.columns))), totals)
    finally:
        counts.unpersist()


def identify(documents: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Language of every text: ``doc_id``, ``lang_pred``, ``score`` (share of the evidence, 0 to 1).

    Null texts and texts without letters are ``und`` with score 0, and so is
    every text if the model has learned no language. Each row is judged alone,
    so repeated rows get equal results.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value

        class Seen(dict):
            """Row number of each word met so far; new words are scored once."""

            def __missing__(self, word):
                self[word] = len(scores)
                scores.append(model.of_word(word))
                return self[word]

        scores, seen = [], Seen()
        for rows, texts in chunks(batches):
            langs, shares = [], []
            if len(seen) > _HELD:
                scores, seen = [], Seen()
            words = [_WORD.findall(t.decode("utf-8", "replace").lower()) if t else [] for t in texts]
            places = [np.fromiter(map(seen.__getitem__, w), np.int64, len(w)) for w in words]
            table = np.array(scores)
            for own, at in zip(words, places):
                if not model.langs or not any(c.isalpha() for w in own for c in w):
                    langs.append(UNDETERMINED)
                    shares.append(0.0)
                    continue
                total = table[at].sum(axis=0)
                weight = np.exp(total - total.max())
                langs.append(model.langs[int(total.argmax())])
                shares.append(float(weight.max() / weight.sum()))
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(langs, pa.string()), pa.array(shares, pa.float64())],
                                             [doc_id, "lang_pred", "score"])

    kind = documents.schema[doc_id].dataType.simpleString()
    return documents.select(doc_id, F.col(text).alias("text")).mapInArrow(judge, f"`{doc_id}` {kind}, lang_pred string, score double")


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training, to measure accuracy on."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) == 2


def run_language_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from the three quarters that are not held out."""
    documents = read_raw(spark, source_dir, "documents")
    model = train(documents.where(~held_out()))
    found = identify(documents, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
