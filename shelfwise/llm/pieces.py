"""Encoding texts into vocabulary pieces and back (unigram model).

A text is cut into the pieces whose log scores add up highest. Spaces are part
of the pieces (a marker at the start of a piece stands for the space before it),
and characters without a piece are spelled in byte pieces, so decoding gives
back exactly the text, whatever it holds.

Pieces never reach across a space, so each space-led word is cut on its own and
remembered within a task. New words are cut together, a bounded number of bytes
at a time: the pieces that start at
each position are found by walking a double-array trie for all positions at
once, and the best path (Viterbi) is followed for all words at once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.text import chunks
from shelfwise.sources.tables import read_raw

MARKER = "▁"
#: Words a task remembers before it starts anew.
_HELD = 1_000_000
#: Bytes of texts encoded at a time, and of new words cut at a time: a cut takes some hundred bytes of memory for each.
_TEXT_BYTES, _CUT_BYTES = 1 << 20, 1 << 18


@dataclass
class Vocabulary:
    """Pieces as bytes (markers as spaces) and their double-array trie."""

    pieces: list[bytes]
    scores: np.ndarray
    byte_ids: np.ndarray
    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @property
    def unknown(self) -> float:
        """Log score of one spelled byte: below that of every piece."""
        return float(self.scores.min()) - 10.0


def double_array(words: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``base``, ``check`` and ``value`` of a trie: state s goes by byte c to t = base[s] + c if check[t] == s."""
    tree: dict = {}
    for word, number in words.items():
        node = tree
        for c in word:
            node = node.setdefault(c, {})
        node[-1] = number
    size = 1 << 16
    base, check, value = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    check[0], free, sparse, todo = 0, 1, 1, [(0, tree)]
    taken = bytearray(size)
    taken[0] = 1
    while todo:
        state, node = todo.pop()
        value[state] = node.pop(-1, -1)
        if not node:
            continue
        codes = sorted(node)
        while taken[free]:
            free += 1
        sparse = max(sparse, free)  # where several free places at given distances are quickly found
        start = first = (free if len(codes) == 1 else sparse) - codes[0]  # may be negative
        while any(taken[start + c] for c in codes):
            start += 1
        if start - first > 100:
            sparse = start + codes[0]
        if start + 512 > size:
            more = size
            size += more
            taken.extend(bytes(more))
            base = np.concatenate([base, np.zeros(more, np.int32)])
            check, value = (np.concatenate([x, np.full(more, -1, np.int32)]) for x in (check, value))
        base[state] = start
        for c in codes:
            taken[start + c], check[start + c] = 1, state
            todo.append((start + c, node[c]))
    return base, check, value


def vocabulary(pieces: list[tuple[str, float]], byte_ids: list[int], unusable: set[int] = frozenset()) -> Vocabulary:
    """Builds the trie. ``byte_ids`` are the numbers of the 256 byte pieces; control pieces are unusable.

    A vocabulary ordered by merges carries ranks for scores (whole numbers that
    fall by one); they become log frequencies by Zipf's law, -log(rank).
    Pieces with a marker inside are never used, as pieces don't cross spaces.
    """
    usable = {}
    texts = [p.replace(MARKER, " ").encode() for p, _ in pieces]
    for number, (text, byte) in enumerate(zip(texts, np.isin(np.arange(len(texts)), byte_ids))):
        if not byte and number not in unusable and text and b" " not in text[1:]:
            usable.setdefault(text, number)
    scores = np.array([s for _, s in pieces], dtype=np.float64)
    own = scores[list(usable.values())]
    if len(own) > 1 and (own == np.round(own)).all():
        scores = -np.log(own.max() - np.minimum(scores, own.max()) + 2)
    for value, number in enumerate(byte_ids):
        texts[number] = bytes([value])
    for number in unusable:
        texts[number] = b""
    return Vocabulary(texts, scores, np.array(byte_ids, np.int32), *double_array(usable))


def read_vocabulary(model_file: str) -> Vocabulary:
    """Pieces and scores of a SentencePiece model file with byte fallback."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    numbers = range(model.get_piece_size())
    return vocabulary(
        [(model.id_to_piece(k), model.get_score(k)) for k in numbers],
        [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)],
        {k for k in numbers if model.is_control(k) or model.is_unknown(k) or model.is_unused(k)},
    )


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenates the ranges start, start + 1, ... of the given lengths."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def cut(words: list[bytes], v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Best pieces of each non-empty word: all piece numbers in a row, and how many each word has."""
    text = np.frombuffer(b"".join(words), np.uint8).astype(np.int32)
    sizes = np.array([len(w) for w in words])
    first = np.cumsum(sizes) - sizes
    start_of, end_of = np.repeat(first, sizes), np.repeat(first + sizes, sizes)

    heads = np.flatnonzero((text & 0xC0) != 0x80)
    char_end = np.append(heads[1:], len(text))
    lone = np.ones(len(text), dtype=bool)  # characters to spell in bytes
    lone_end = np.zeros(len(text), np.int64)
    lone_end[heads] = char_end
    begin, at, state, edges = heads, heads, np.zeros(len(heads), np.int32), []
    while len(begin):
        following = v.base[state] + text[at]
        good = v.check[following] == state
        begin, at, state = begin[good], at[good] + 1, following[good]
        number = v.value[state]
        piece = number >= 0
        edges.append((begin[piece], at[piece], number[piece]))
        lone[begin[piece & (at == lone_end[begin])]] = False
        going = at < end_of[begin]
        begin, at, state = begin[going], at[going], state[going]
    head_of = heads[np.maximum(np.searchsorted(heads, np.arange(len(text)), side="right") - 1, 0)] if len(heads) else np.arange(len(text))
    spelled = np.flatnonzero(lone[head_of])
    edges.append((spelled, spelled + 1, v.byte_ids[text[spelled]]))
    source, target, number = (np.concatenate(x) for x in zip(*edges))
    score = np.concatenate([v.scores[number[:len(number) - len(spelled)]], np.full(len(spelled), v.unknown)])

    # A position is one further than its byte, plus one for each word before: every word has its own start and end.
    word_of = np.repeat(np.arange(len(words)), sizes)
    shift = word_of[source]
    source, target, step = source + shift, target + shift, source - start_of[source]
    best = np.full(len(text) + len(words), -np.inf)
    best[first + np.arange(len(words))] = 0
    back, via = np.zeros(len(best), np.int64), np.zeros(len(best), np.int32)
    order = np.argsort(step, kind="stable")
    bounds = np.searchsorted(step[order], np.arange(sizes.max() + 1))
    for low, high in zip(bounds, bounds[1:]):  # edges that leave the same distance from their words' starts
        e = order[low:high]
        reached = best[source[e]] + score[e]
        better = reached > best[target[e]]
        e = e[better]
        best[target[e]], back[target[e]], via[target[e]] = reached[better], source[e], number[e]

    start = first + np.arange(len(words))
    now, active, taken = start + sizes, np.arange(len(words)), []
    while len(active):
        taken.append((active, via[now]))
        now = back[now]
        on = now > start[active]
        now, active = now[on], active[on]
    whose, number = (np.concatenate(x) for x in zip(*taken[::-1]))
    return number[np.argsort(whose, kind="stable")], np.bincount(whose, minlength=len(words))


class Encoder:
    """Cuts texts, remembering the words it has met."""

    def __init__(self, v: Vocabulary):
        self.v = v
        self.lengths = np.array([len(p) for p in v.pieces])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(v.pieces), np.uint8)
        self.forget()

    def forget(self) -> None:
        self.seen: dict[bytes, int] = {}
        self.pool = np.zeros(0, np.int32)
        self.counts = np.zeros(0, np.int64)

    def encode(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """Piece numbers of all texts in a row, and how many each text has (none if null or empty)."""
        if len(self.seen) > _HELD:
            self.forget()
        words = [[b" " + w for w in t.split(b" ")] if t else [] for t in texts]
        flat = [w for own in words for w in own]
        new = list(dict.fromkeys(w for w in flat if w not in self.seen))
        if new:
            block = np.cumsum([len(w) for w in new]) // _CUT_BYTES
            edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(new)]
            numbers, counts = zip(*(cut(new[a:b], self.v) for a, b in zip(edges, edges[1:])))
            self.seen.update(zip(new, range(len(self.seen), len(self.seen) + len(new))))
            self.pool, self.counts = np.concatenate([self.pool, *numbers]), np.concatenate([self.counts, *counts])
        at = np.fromiter(map(self.seen.__getitem__, flat), np.int64, len(flat))
        lengths = self.counts[at]
        numbers = self.pool[_ranges((np.cumsum(self.counts) - self.counts)[at], lengths)] if len(flat) else self.pool[:0]
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum([0, *map(len, words)])]
        return numbers, np.diff(ends)

    def decode(self, numbers: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """The texts that were encoded; the space before the first word is dropped."""
        lengths = self.lengths[numbers]
        joined = self.bytes[_ranges(self.starts[numbers], lengths)].tobytes() if len(numbers) else b""
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])].tolist()
        return [joined[a + 1:b] for a, b in zip(ends, ends[1:])]


def encode(documents: DataFrame, v: Vocabulary, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``pieces`` (numbers), ``n_pieces`` and ``restored`` (decoding gives back the text).

    A null text has null pieces, an empty text none; both count as restored.
    Each row is encoded alone, so repeated rows get equal results.
    """
    sent = documents.sparkSession.sparkContext.broadcast(v)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(sent.value)
        for rows, texts in chunks(batches, limit=_TEXT_BYTES):
            numbers, counts = encoder.encode(texts)
            restored = [(t or b"") == back for t, back in zip(texts, encoder.decode(numbers, counts))]
            null = np.array([t is None for t in texts] + [False])
            offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32(), mask=null)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.ListArray.from_arrays(offsets, pa.array(numbers, pa.int32())),
                 pa.array(counts, pa.int64()), pa.array(restored)], [doc_id, "pieces", "n_pieces", "restored"])

    kind = documents.schema[doc_id].dataType.simpleString()
    return documents.select(doc_id, F.col(text).alias("text")).mapInArrow(
        run, f"`{doc_id}` {kind}, pieces array<int>, n_pieces bigint, restored boolean")


def decode(encoded: DataFrame, v: Vocabulary, doc_id: str = "doc_id", pieces: str = "pieces") -> DataFrame:
    """``doc_id`` and ``text`` from piece numbers; null pieces give a null text."""
    sent = encoded.sparkSession.sparkContext.broadcast(v)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(sent.value)
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                rows = batch.slice(k, 500)
                lists = rows.column(1)
                counts = np.array([len(x) if x.is_valid else 0 for x in lists])
                texts = encoder.decode(lists.flatten().to_numpy(zero_copy_only=False), counts)
                texts = [t if x.is_valid else None for t, x in zip(texts, lists)]
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(texts, pa.binary()).cast(pa.string())], [doc_id, "text"])

    kind = encoded.schema[doc_id].dataType.simpleString()
    return encoded.select(doc_id, F.col(pieces).cast("array<int>").alias("pieces")).mapInArrow(run, f"`{doc_id}` {kind}, text string")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def run_encode(spark: SparkSession, source_dir: str, model_file: str | None = None) -> DataFrame:
    """Pieces of every document. The model file defaults to the one in the folder TOKENIZER_DIR."""
    return encode(read_raw(spark, source_dir, "documents"), read_vocabulary(model_file or default_model()))

