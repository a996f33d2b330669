"""Periodic runs of words, found with a grammar built by recompression.

A run is a stretch of words that repeats itself at a distance (its period) at
least once and cannot be made longer: number grids, looping lists, stuck
generators. The texts of a chunk form one sequence with a unique mark around
each text, so that nothing matches across texts.

Recompression alternates two steps until nothing repeats: a block of equal
symbols becomes one symbol, and neighbours from two halves of the alphabet become
one symbol. Equal stretches are thus parsed alike but for their ends, and how far
two places agree is answered by climbing the levels and coming down again.

A run of period q covers a multiple of q, so the words at all multiples of every
possible period (a harmonic series of places) are compared with those one period
further; where they agree, the grammar gives the exact extent to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.text import chunks

#: Words that a run has at least.
SHORTEST = 12
#: Places compared at once.
_PLACES = 1 << 20

RUN = "struct<start: bigint, length: bigint, period: bigint>"


@dataclass
class _Level:
    """Symbols of one level and how the next level groups them."""

    symbols: np.ndarray
    starts: np.ndarray  # first symbol of each group
    first: np.ndarray  # whether a symbol is the first of its group
    group: np.ndarray  # number of its group
    rest: np.ndarray | None  # equal symbols from here to the end of the block; None stands for one


class Grammar:
    """Levels of a sequence, whose last symbol occurs once."""

    def __init__(self, symbols: np.ndarray):
        self.levels: list[_Level] = []
        symbols, quiet, turn = symbols.astype(np.int64), 0, 0
        while quiet < 2 and len(symbols) > 1:
            starts = np.flatnonzero(np.concatenate([[True], symbols[1:] != symbols[:-1]]))
            if len(starts) < len(symbols):
                lengths = np.diff(starts, append=len(symbols))
                symbols = self._group(symbols, starts, lengths > 1, lengths, True)
            turn += 1
            half = ((symbols + turn) * 0x9E3779B97F4A7C1 >> 40) & 1
            pairs = np.flatnonzero(half[:-1] < half[1:])
            if len(pairs):
                second = np.zeros(len(symbols), bool)
                second[pairs + 1] = True
                starts, before = np.flatnonzero(~second), len(pairs)
                joined = np.zeros(len(symbols), bool)
                joined[pairs] = True
                following = np.append(symbols[1:], 0)[starts]
                symbols = self._group(symbols, starts, joined[starts], following, False)
                quiet = quiet + 1 if self._new == before else 0
        self.top = symbols

    def _group(self, symbols: np.ndarray, starts: np.ndarray, made: np.ndarray, detail: np.ndarray, blocks: bool) -> np.ndarray:
        """Adds a level; groups that were ``made`` get a symbol for their first symbol and ``detail``."""
        first = np.zeros(len(symbols), bool)
        first[starts] = True
        group = np.cumsum(first) - 1
        rest = np.append(starts[1:], len(symbols))[group] - np.arange(len(symbols)) if blocks else None
        self.levels.append(_Level(symbols, starts, first, group, rest))
        above = symbols[starts]
        base = symbols.max() + 1
        names, numbers = np.unique(above[made] * (max(detail.max(), base) + 1) + detail[made], return_inverse=True)
        self._new = len(names)
        above[made] = base + numbers
        return above

    def agreement(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For how many symbols the sequence agrees from each place in ``a`` and the one in ``b``."""
        at, to = a.copy(), b.copy()
        height = np.full(len(a), len(self.levels))
        climbing = np.arange(len(a))
        for n, level in enumerate(self.levels):
            ready = []
            while len(climbing):
                x, y = at[climbing], to[climbing]
                same = level.symbols[x] == level.symbols[y]
                height[climbing[~same]] = n
                climbing, x, y = climbing[same], x[same], y[same]
                both = level.first[x] & level.first[y]
                ready.append(climbing[both])
                climbing = self._advance(level, at, to, climbing[~both])
            climbing = np.concatenate(ready) if ready else climbing
            at[climbing], to[climbing] = level.group[at[climbing]], level.group[to[climbing]]
        self._follow(_Level(self.top, *[None] * 4), at, to, climbing)
        for n in range(len(self.levels) - 1, -1, -1):
            level, down = self.levels[n], np.flatnonzero(height > n)
            at[down], to[down] = level.starts[at[down]], level.starts[to[down]]
            self._follow(level, at, to, down)
        return at - a

    @staticmethod
    def _advance(level: _Level, at: np.ndarray, to: np.ndarray, which: np.ndarray) -> np.ndarray:
        step = 1 if level.rest is None else np.minimum(level.rest[at[which]], level.rest[to[which]])
        at[which] += step
        to[which] += step
        return which

    def _follow(self, level: _Level, at: np.ndarray, to: np.ndarray, which: np.ndarray) -> None:
        """Moves on while the symbols of a level agree."""
        while len(which):
            which = self._advance(level, at, to, which[level.symbols[at[which]] == level.symbols[to[which]]])


def word_runs(texts: list[np.ndarray], shortest: int = SHORTEST) -> list[np.ndarray]:
    """Runs of each text (start, length, period), by start and then period. Texts are arrays of word numbers."""
    order = sorted(range(len(texts)), key=lambda k: -len(texts[k]))
    sizes = np.array([len(texts[k]) for k in order])
    marks = iter(range(-1, -len(texts) - 2, -1))
    parts = [np.array([next(marks)])]
    for k in order:
        parts += [texts[k], [next(marks)]]
    line = np.concatenate(parts).astype(np.int64) + len(texts) + 1
    begins = np.cumsum(sizes + 1) - sizes
    forward, backward = Grammar(line), Grammar(line[::-1])
    found, held, count = [np.zeros((0, 3), np.int64)], [], 0

    def settle() -> None:
        place, period = (np.concatenate(x) for x in zip(*held))
        after = forward.agreement(place, place + period)
        before = backward.agreement(len(line) - place, len(line) - place - period)
        runs = np.stack([place - before, before + after + period, period], axis=1)
        runs = runs[(after + before >= period) & (runs[:, 1] >= shortest)]
        found.append(np.unique(runs, axis=0) if len(runs) else runs)
        held.clear()

    for period in range(1, int(sizes[0]) // 2 + 1 if len(sizes) else 0):
        long = np.searchsorted(-sizes, -max(2 * period, shortest), side="right")
        if not long:
            break
        end = begins[long - 1] + sizes[long - 1]
        here = np.flatnonzero(line[:end - period:period] == line[period:end:period]) * period
        if len(here):
            held.append((here, np.full(len(here), period)))
            count += len(here)
        if count >= _PLACES:
            settle()
            count = 0
    if held:
        settle()
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # The same stretch is also found by multiples of its period.
    runs = runs[np.concatenate([[True], (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)])[:len(runs)]]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    whose = np.searchsorted(begins, runs[:, 0], side="right") - 1
    runs[:, 0] -= begins[whose]
    edges, out = np.searchsorted(whose, np.arange(len(texts) + 1)), [None] * len(texts)
    for n, k in enumerate(order):
        out[k] = runs[edges[n]:edges[n + 1]]
    return out


def periodic_runs(documents: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``doc_id``, ``runs`` and ``text`` without the repetitions, one row for each document.

    Words lie between ASCII white space. ``runs`` holds each run's first word, length and smallest
    period, by start and then period. The text keeps every word that no run holds after its first
    period, with single spaces between words. A null text has no words. Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in chunks(batches):
            words = [(t or b"").split() for t in texts]
            edges = np.cumsum([len(w) for w in words])[:-1]
            numbers = pa.array([x for w in words for x in w], pa.large_binary()).dictionary_encode().indices.to_numpy()
            runs, kept = word_runs(np.split(numbers, edges), shortest), []
            for own, found in zip(words, runs):
                if len(found):
                    over = np.zeros(len(own) + 1, np.int64)
                    np.add.at(over, found[:, 0] + found[:, 2], 1)
                    np.add.at(over, found[:, 0] + found[:, 1], -1)
                    own = [own[k] for k in np.flatnonzero(np.cumsum(over[:-1]) == 0)]
                kept.append(b" ".join(own))
            table = np.concatenate(runs)
            values = pa.StructArray.from_arrays([pa.array(table[:, k]) for k in range(3)], ["start", "length", "period"])
            offsets = pa.array(np.concatenate([[0], np.cumsum([len(r) for r in runs])]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.ListArray.from_arrays(offsets, values), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "runs", "text"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, f"doc_id bigint, runs array<{RUN}>, text string")


def run_summary(documents: DataFrame) -> DataFrame:
    """Runs of each document in numbers: how many, the longest one, and digests of all runs and of the text without them."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return periodic_runs(documents).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
