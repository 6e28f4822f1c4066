"""Language identification by cross-parsing against labelled text.

Each language has a suffix automaton of some of its text, which accepts every string that
occurs there.  A text is parsed from left to right into the longest phrases that an
automaton accepts.  Text of the automaton's own language falls into few long phrases, other
text into many short ones.  A phrase costs the bits that tell its place in the labelled
text, so languages with samples of different size compare fairly; the cheapest one wins.

Only the labelled text is a sample, of at most ``ROWS`` pieces of ``PIECE`` characters for each
language.  Every text is parsed whole, in one scan without a shuffle.
"""

from __future__ import annotations

import functools
import math
import sys
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfprice.llm.byte_bpe import portions
from shelfprice.sources.tables import read_table

#: Bounds of the labelled text that one language's automaton is built from.
ROWS = 250
PIECE = 240
#: What a text without letters, or without any learned language, gets.
UNDETERMINED = "und"
#: Phrases end after this many characters at the latest, so that a long text is parsed in
#: several places at once.
STRIDE = 256
#: Documents whose remainder is HELD_OUT are never learned from.
FOLDS, HELD_OUT = 4, 2
_BREAK, _SPACE, _UNKNOWN, _FIRST = 0, 1, 2, 3


def transitions(symbols: list[int], width: int) -> np.ndarray:
    """Suffix automaton of ``symbols``: the state after each state and symbol, 0 for none.

    State 0 is the start, which no symbol leads to.
    """
    after: list[dict[int, int]] = [{}]
    shorter, longest = [-1], [0]
    last = 0
    for symbol in symbols:
        new = len(after)
        after.append({})
        shorter.append(0)
        longest.append(longest[last] + 1)
        at = last
        while at >= 0 and symbol not in after[at]:
            after[at][symbol] = new
            at = shorter[at]
        if at >= 0:
            known = after[at][symbol]
            if longest[known] > longest[at] + 1:
                split = len(after)
                after.append(dict(after[known]))
                shorter.append(shorter[known])
                longest.append(longest[at] + 1)
                shorter[known] = split
                while at >= 0 and after[at].get(symbol) == known:
                    after[at][symbol] = split
                    at = shorter[at]
                known = split
            shorter[new] = known
        last = new
    table = np.zeros((len(after), width), "i4")
    rows = np.repeat(np.arange(len(after)), list(map(len, after)))
    columns, states = (np.fromiter(chain.from_iterable(x), "i4", len(rows)) for x in (after, map(dict.values, after)))
    table[rows, columns] = states
    return table


class Recognizer:
    """Automata of all languages in one table, and the parse of many texts against them."""

    def __init__(self, samples: tuple[tuple[str, tuple[str, ...]], ...]):
        self.languages = [language for language, _ in samples]
        letters = sorted({c for _, pieces in samples for piece in pieces for c in piece.lower() if c.isalpha()})
        number = {c: _FIRST + i for i, c in enumerate(letters)}
        self.width = _FIRST + len(letters)
        self.symbols = np.array(
            [number.get(c.lower(), _UNKNOWN) if c.isalpha() else _SPACE for c in map(chr, range(sys.maxunicode + 1))],
            "i4",
        )
        tables, self.starts, self.phrase_bits = [], [], []
        size = 0
        for _, pieces in samples:
            text = [s for piece in pieces for s in (*self._read([piece])[0].tolist(), _BREAK)]
            table = transitions(text, self.width)
            table[:, _BREAK] = 0
            tables.append(np.where(table > 0, table + size, 0))
            self.starts.append(size)
            self.phrase_bits.append(math.log2(len(text) + 1))
            size += len(table)
        self.table = np.concatenate(tables).ravel() if tables else np.zeros(0, "i4")

    def _read(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of all texts, each with a space at both ends, and every text's number of them."""
        sizes = np.fromiter((len(t) + 2 for t in texts), "i8", len(texts))
        joined = "".join(f" {t} " for t in texts).encode("utf-32-le", "surrogatepass")
        symbols = self.symbols[np.frombuffer(joined, "<u4")]
        kept = (symbols != _SPACE) | (np.r_[_BREAK, symbols[:-1]] != _SPACE)
        kept[np.cumsum(sizes) - sizes] = True
        return symbols[kept], np.add.reduceat(kept, np.cumsum(sizes) - sizes, dtype="i8")

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Number of phrases of each text (row) against each language (column)."""
        symbols, sizes = self._read(texts)
        first = np.cumsum(sizes) - sizes
        strides = -(-sizes // STRIDE)
        owner = np.repeat(np.arange(len(texts)), strides)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(strides) - strides, strides)
        begin = first[owner] + STRIDE * within
        length = np.minimum(sizes[owner] - STRIDE * within, STRIDE)
        order = np.argsort(-length, kind="stable")
        begin, length, owner = begin[order], length[order], owner[order]
        starts = np.array(self.starts, "i8")[:, None]
        state = np.repeat(starts, len(owner), axis=1)
        count = np.zeros(state.shape, "i8")
        running = np.searchsorted(-length, -np.arange(STRIDE), "left")  # longer than each place
        for place in range(int(length[0])):
            some = running[place]
            symbol = symbols[begin[:some] + place]
            following = self.table[state[:, :some] * self.width + symbol]
            ended = following == 0
            count[:, :some] += ended | (state[:, :some] == starts)
            anew = self.table[starts * self.width + symbol]
            state[:, :some] = np.where(ended, np.where(anew == 0, starts, anew), following)
        return np.stack([np.bincount(owner, row, len(texts)) for row in count], axis=1)

    def recognize(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The language of each text, and its probability if a phrase costs its bits."""
        lettered = np.array([any(map(str.isalpha, t)) for t in texts], bool)
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        bits = self.phrases(texts) * np.array(self.phrase_bits)
        best = bits.argmin(axis=1)
        share = 1 / np.exp2(np.maximum(bits.min(axis=1)[:, None] - bits, -1000)).sum(axis=1)
        names = [self.languages[i] if some else UNDETERMINED for i, some in zip(best, lettered)]
        return names, np.where(lettered, share, 0.0)


@functools.lru_cache(maxsize=2)
def recognizer(samples: tuple[tuple[str, tuple[str, ...]], ...]) -> Recognizer:
    """One recognizer per worker process and sample."""
    return Recognizer(samples)


def sample_texts(
    labelled: DataFrame, rows: int = ROWS, piece: int = PIECE
) -> tuple[tuple[str, tuple[str, ...]], ...]:
    """For each ``lang``, a piece of up to ``rows`` different texts, chosen by hash.

    Rows without ``lang`` or ``text`` are left out.  A piece starts at a place that the text's hash
    names, as openings are often alike.
    """
    order = F.xxhash64("text")
    start = F.pmod(order, F.greatest(F.length("text") - piece + 1, F.lit(1))).cast("int")
    pieces = (
        labelled.filter("lang is not null and text rlike '\\\\p{L}'")
        .select("lang", order.alias("order"), F.substring("text", start + 1, F.lit(piece)).alias("piece"))
        .distinct()
    )
    first = Window.partitionBy("lang").orderBy("order", "piece")
    chosen = pieces.withColumn("number", F.row_number().over(first)).filter(F.col("number") <= rows)
    by_language: dict[str, list[str]] = {}
    for row in chosen.orderBy("lang", "number").select("lang", "piece").toLocalIterator():
        by_language.setdefault(row["lang"], []).append(row["piece"])
    return tuple((language, tuple(texts)) for language, texts in by_language.items())


def identify(text: Column | str, samples: tuple[tuple[str, tuple[str, ...]], ...]) -> Column:
    """Struct of the ``language`` of a text column and its ``score`` from 0 to 1.

    A NULL text or one without letters is ``und`` with score 0, and so is every text if no
    language was learned.  Of equally cheap languages the first by name wins.
    """

    @F.arrow_udf("language string, score double")
    def identified(texts: pa.Array) -> pa.Array:
        own, names, scores = recognizer(samples), [], []
        for some in portions(texts.to_pylist(), chars=500_000):
            found, score = own.recognize(some)
            names += found
            scores += score.tolist()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["language", "score"])

    return identified(text)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the language of every document, learning from three quarters of the labelled ones.

    One row per document: ``doc_id``, ``held_out`` (never learned from), ``lang_pred`` and ``score``.
    """
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % FOLDS
    documents = read_table(spark, source_dir, "documents").select(
        "doc_id", "text", "lang", (fold == HELD_OUT).alias("held_out")
    )
    samples = sample_texts(documents.filter("not held_out"))
    return documents.select("doc_id", "held_out", identify("text", samples).alias("found")).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score"
    )
