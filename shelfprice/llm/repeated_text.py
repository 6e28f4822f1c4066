"""Removal of passages that occur more than once anywhere in a corpus.

A window is a string of ``LENGTH`` bytes; every byte covered by a window that also starts
elsewhere is repeated.  Equal windows choose the same anchor, the string of a quarter of their length in
them with the smallest hash, so windows are handled in runs that share an anchor:

1. Runs that are equal as a whole are counted by hash, which settles most copies without
   moving their text, however many there are.
2. Of the other runs, those whose anchor occurs in different surroundings meet by anchor.  If it
   does in more than ``CROWD``, its windows are first dealt anew by a longer anchor, at last by the
   whole window, so that no task gets more than a bounded number of runs for one anchor.  Each
   task builds a Burrows-Wheeler transform (BWT) per shard of what it got and merges these.  Letters of
   the transform are strings of an eighth of a window, one starting at each byte, and a letter's
   successor starts where it ends; eight letters make a window.  The merge starts from any
   interleave of the shards' suffixes and refines it letter by letter, by a stable pass over
   the letters before them.  It never compares suffixes again.  Where a boundary first appears is the
   common prefix of neighbours, so suffixes without one after eight passes are equal windows.

Windows can also be a number of words, however long these are and whatever space is between them.
Each word is then coded by a hash of ``CODE_BYTES`` bytes, and the codes are searched like text.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from shelfprice.llm.frames import group_bounds, likely_in, stored, whole_groups
from shelfprice.session import job_dir
from shelfprice.sources.tables import read_table

LENGTH = 400
#: Letters of a window; a power of two.
LETTERS = 8
CODE_BYTES = 8
#: Different runs of one anchor that are compared in one task at most.
CROWD = 500
#: Texts whose runs are listed together.
RUN_ROWS = 200
#: A word, or a character of a script that puts no space between words (Thai, Lao, Chinese, Japanese), in UTF-8.
_WORD = re.compile(rb"\xe0[\xb8-\xbb][\x80-\xbf]|[\xe3-\xe9][\x80-\xbf]{2}|(?:[^\s\xe0\xe3-\xe9]|\xe0(?![\xb8-\xbb]))+")
#: Bytes of a text that are looked at together, and suffixes of one shard.
STRETCH = 1 << 20
SHARD_SUFFIXES = 1 << 19
_FACTOR = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype="u8") | np.uint64(1)
_SPANS = "array<struct<first: bigint, last: bigint>>"


@functools.lru_cache(maxsize=4)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's factor and of its inverse modulo 2**64."""
    both = np.ones((2, count), "u8")
    both[0, 1:], both[1, 1:] = _FACTOR, pow(_FACTOR, -1, 1 << 64)
    return tuple(np.multiply.accumulate(both, axis=1))


def rolling_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """64-bit hash of the ``length`` random 64-bit values that start at each position."""
    up, down = _powers(1 << max(16, len(values).bit_length()))
    sums = np.concatenate([np.zeros(1, "u8"), np.cumsum(values * up[: len(values)], dtype="u8")])
    hashes = (sums[length:] - sums[:-length]) * down[: len(values) - length + 1]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)


def byte_hashes(data: bytes, length: int) -> np.ndarray:
    return rolling_hashes(_BYTE_VALUES[np.frombuffer(data, "u1")], length)


def word_codes(text: bytes) -> bytes:
    return b"".join(map(xxhash.xxh3_64_digest, _WORD.findall(text)))


def window_runs(text: bytes, length: int, anchor_length: int) -> Iterator[tuple[int, int, int, int]]:
    """(anchor hash, hash of the run's text, first and last window start) for runs of windows."""
    for offset in range(0, len(text) - length + 1, STRETCH):
        part = text[offset : offset + STRETCH + length - 1]
        hashes = byte_hashes(part, anchor_length)
        least = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashes), dtype="u8")
        size, span = 1, length - anchor_length + 1
        while 2 * size <= span:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        least = np.minimum(least[: len(least) - span + size], least[span - size :])
        firsts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
        anchors = hashes[(least[firsts] & np.uint64(0xFFFFFFFF)).astype("i8")].view("i8").tolist()
        firsts = [*firsts.tolist(), len(least)]
        for anchor, first, end in zip(anchors, firsts, firsts[1:]):
            run = xxhash.xxh3_64_intdigest(part[first : end + length - 1]) - (1 << 63)
            yield anchor, run, offset + first, offset + end - 1


class Transform:
    """BWT of strings of letters: for each suffix in order, the letter before it.

    ``place`` tells where a suffix starts; letter 0 ends a string and precedes its first one.
    ``block`` numbers the groups of suffixes that agree on all letters of a window.
    """

    def __init__(self, before: np.ndarray, place: np.ndarray, block: np.ndarray):
        self.before, self.place, self.block = before, place, block

    @classmethod
    def of(cls, letters: np.ndarray, following: np.ndarray, preceding: np.ndarray, place: np.ndarray) -> Transform:
        """Sort the suffixes of one shard, doubling the letters looked at.

        Suffixes that agree on a whole window may stay in any order: trading places, they leave
        every block of a later merge as it is.
        """
        rank = np.unique(letters, return_inverse=True)[1].astype("i8")
        jump, seen = following, 1
        while seen < LETTERS:
            pair = rank * (len(rank) + 1) + np.where(jump < 0, 0, rank[jump] + 1)
            rank = np.unique(pair, return_inverse=True)[1].astype("i8")
            jump, seen = np.where(jump < 0, -1, jump[jump]), 2 * seen
        order = np.argsort(rank, kind="stable")
        return cls(np.where(preceding < 0, 0, letters[preceding])[order], place[order], rank[order])

    def merge(self, other: Transform) -> Transform:
        """Interleave two transforms by refining their order one letter at a time."""
        sizes = len(self.place), len(other.place)
        source = np.repeat([False, True], sizes)
        block = np.zeros(sum(sizes), "i8")
        before = np.empty(sum(sizes), self.before.dtype)
        for _ in range(LETTERS):
            before[~source], before[source] = self.before, other.before
            order = np.argsort(before, kind="stable")  # each suffix moves to where it is longer by a letter
            source, block, letters = source[order], block[order], before[order]
            block = np.cumsum(np.r_[False, (letters[1:] != letters[:-1]) | (block[1:] != block[:-1])])
        before[~source], before[source] = self.before, other.before
        place = np.empty(sum(sizes), "i8")
        place[~source], place[source] = self.place, other.place
        return Transform(before, place, block)


def shard_transform(texts: list[bytes], first_place: int, letter: int) -> Transform:
    """Transform of all strings of letters in ``texts``, each ended by letter 0."""
    letters, following, preceding, places = [], [], [], []
    at = 0
    for text in texts:
        own = byte_hashes(text, letter) | np.uint64(1)
        here = np.arange(at, at + len(own) + letter)  # the last ones are the ends
        letters += [own, np.zeros(letter, "u8")]
        following.append(np.where(here < at + len(own), here + letter, -1))
        preceding.append(np.where(here >= at + letter, here - letter, -1))
        places.append(np.r_[first_place + np.arange(len(own)), np.full(letter, -1)])
        first_place += len(text)
        at += len(here)
    return Transform.of(*map(np.concatenate, (letters, following, preceding, places)))


def repeated_starts(texts: list[bytes], shard_suffixes: int = SHARD_SUFFIXES, length: int = LENGTH) -> np.ndarray:
    """Where windows start, in the concatenated texts, that occur more than once in them."""
    shards: list[tuple[int, Transform]] = []
    some, size, first, offset = [], 0, 0, 0
    for k, text in enumerate(texts):
        some.append(text)
        size += len(text)
        offset += len(text)
        if size >= shard_suffixes or k == len(texts) - 1:
            level, merged = 0, shard_transform(some, first, length // LETTERS)
            while shards and (shards[-1][0] == level or k == len(texts) - 1):
                merged = shards.pop()[1].merge(merged)
                level += 1
            shards.append((level, merged))
            some, size, first = [], 0, offset
    if not shards:
        return np.zeros(0, "i8")
    merged = shards[0][1]
    ends = np.cumsum([len(t) for t in texts])
    text_end = ends[np.searchsorted(ends, np.maximum(merged.place, 0), side="right")]
    whole = (merged.place >= 0) & (merged.place + length <= text_end)
    place, block = merged.place[whole], merged.block[whole]
    same = block[1:] == block[:-1]
    return np.sort(place[np.r_[same, False] | np.r_[False, same]])


def _meeting_runs(frames: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Repeated windows among the runs of one task, as spans of their documents.

    Rows arrive by anchor; as many anchors as make a shard are searched together.
    """
    for frame in whole_groups(frames, "anchor"):
        ends = group_bounds(frame["anchor"].to_numpy())[1:]
        sizes = np.cumsum(frame["text"].map(len).to_numpy())
        start = 0
        for end in ends[np.r_[np.diff(sizes[ends - 1] // SHARD_SUFFIXES) > 0, True]].tolist():
            yield _repeated_spans(frame.iloc[start:end], length)
            start = end


def _repeated_spans(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    texts = rows["text"].tolist()
    starts = repeated_starts(texts, length=length)
    offsets = np.cumsum([0, *map(len, texts)])
    row = np.searchsorted(offsets, starts, side="right") - 1
    cuts = 1 + np.flatnonzero((starts[1:] != starts[:-1] + 1) | (row[1:] != row[:-1]))
    heads, tails = (np.r_[0, cuts], np.r_[cuts, len(starts)] - 1) if len(starts) else (cuts, cuts)
    shift = rows["first"].to_numpy() - offsets[:-1]
    return pd.DataFrame(
        {
            "doc_id": rows["doc_id"].to_numpy()[row[heads]],
            "first": starts[heads] + shift[row[heads]],
            "last": starts[tails] + shift[row[tails]],
        }
    )


def _matching(frame: DataFrame, wanted: DataFrame, keys: list[str], how: str = "left_semi") -> DataFrame:
    """``frame`` joined with ``wanted``, where only rows move that are likely to match."""
    return likely_in(frame, wanted, keys).join(wanted.hint("merge"), keys, how)


def repeated_windows(documents: DataFrame, words: int = 0) -> DataFrame:
    """(``doc_id``, ``first``, ``last``): starts of windows that also occur elsewhere.

    ``documents`` has a unique ``doc_id`` and ``text``.  With ``words``, windows are so many words, and starts
    count bytes of the text's ``word_codes``.
    """
    folder = job_dir(documents.sparkSession, "repeated_text", fresh=True)
    length = words * CODE_BYTES or LENGTH
    named = documents.filter("doc_id is not null").select("doc_id", "text")

    @F.arrow_udf(BinaryType())
    def codes(texts: pa.Array) -> pa.Array:
        return pa.array([word_codes(t.as_buffer().to_pybytes()) if t.is_valid else None for t in texts], pa.binary())

    data = codes("text") if words else F.encode("text", "UTF-8")

    def searched(text: bytes, spans: list[dict] | None) -> Iterator[tuple[int, bytes]]:
        coded = word_codes(text) if words else text
        for start, end in [(0, len(coded))] if spans is None else [(s["first"], s["last"] + length) for s in spans]:
            yield start, coded[start:end]

    def runs(texts: DataFrame, anchor: int) -> DataFrame:
        """Runs of windows in ``text``: those that start in its spans ``runs``, or all if that is NULL.

        Words are coded here and not by a function before, which would take another Python process for each task.
        """

        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, len(batch), RUN_ROWS):
                    part = batch.slice(at, RUN_ROWS)
                    own = zip(part.column("doc_id").to_pylist(), part.column("text"), part.column("runs").to_pylist())
                    rows = [
                        (i, key, run, start + first, start + last)
                        for i, t, spans in own if t.is_valid
                        for start, some in searched(t.as_buffer().to_pybytes(), spans)
                        for key, run, first, last in window_runs(some, length, anchor)
                    ]
                    columns = np.array(rows, "i8").reshape(-1, 5).T
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "anchor", "run", "first", "last"])

        kind = "doc_id long, anchor long, run long, first long, last long"
        return stored(texts.select("doc_id", "text", "runs").mapInArrow(found, kind), f"{folder}/runs-{anchor}")

    def texts_with(wanted: DataFrame, name: str) -> DataFrame:
        """Documents that have ``wanted`` runs, and these as ``runs``."""
        by_document = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "first", "last")).alias("runs"))
        by_document = stored(by_document, f"{folder}/{name}")
        return _matching(named, by_document, ["doc_id"], "inner")

    def run_texts(texts: DataFrame) -> DataFrame:
        text = F.substring("bytes", F.col("own.first").cast("int") + 1, (F.col("own.last") - F.col("own.first")).cast("int") + length)
        return texts.select("doc_id", data.alias("bytes"), "runs").select("doc_id", "bytes", F.explode("runs").alias("own")).select(
            "doc_id", "own.anchor", "own.first", text.alias("text")
        )

    result = []
    texts = named.select("doc_id", "text", F.lit(None).cast(_SPANS).alias("runs"))
    for anchor in (length // 4, length * 7 // 8, length):
        found = runs(texts, anchor)
        own = F.struct("doc_id", "first", "last")
        kinds = found.groupBy("anchor", "run").agg(F.min(own).alias("sample"), F.count(F.lit(1)).alias("n"))
        kinds = stored(kinds, f"{folder}/kinds-{anchor}")
        copies = _matching(found, kinds.filter("n > 1").select("anchor", "run"), ["anchor", "run"])
        result.append(copies.select("doc_id", "first", "last"))
        if anchor == length:
            break  # windows with an anchor of this length are equal
        anchors = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).filter("kinds > 1")
        anchors = stored(anchors, f"{folder}/anchors-{anchor}")
        few, many = (anchors.filter(F.col("kinds") <= CROWD), anchors.filter(F.col("kinds") > CROWD))
        wanted = _matching(kinds, few.select("anchor"), ["anchor"]).select("sample.*", "anchor")
        meeting = run_texts(texts_with(wanted, f"few-{anchor}"))
        result.append(
            meeting.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "first").mapInPandas(
                functools.partial(_meeting_runs, length=length), "doc_id long, first long, last long"
            )
        )
        if many.isEmpty():
            break
        texts = texts_with(_matching(kinds, many.select("anchor"), ["anchor"]).select("sample.*", "anchor"), f"many-{anchor}")
    return functools.reduce(DataFrame.union, result)


def covered_spans(starts: list[tuple[int, int]], length: int) -> list[tuple[int, int]]:
    """Maximal runs (from, to) covered by windows that start in the given ranges."""
    spans: list[list[int]] = []
    for first, last in sorted(starts):
        if spans and first <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], last + length)
        else:
            spans.append([first, last + length])
    return [(a, b) for a, b in spans]


def covered_words(text: bytes, starts: list[tuple[int, int]], words: int) -> list[tuple[int, int]]:
    """The same as runs of bytes, for windows of ``words`` words that start in ranges of the text's codes."""
    whole = ((-(-first // CODE_BYTES), last // CODE_BYTES) for first, last in starts)
    spans = covered_spans([(first, last) for first, last in whole if first <= last], words)
    places = [m.span() for m in _WORD.finditer(text)] if spans else []
    return [(places[a][0], places[b - 1][1]) for a, b in spans]


def whole_characters(data: bytes) -> bytes:
    """UTF-8 without the parts of characters that a cut has left."""
    return data.decode(errors="ignore").encode()


def without_repeats(documents: DataFrame, words: int = 0) -> DataFrame:
    """``documents`` with ``kept``, the bytes of ``text`` outside all repeats, and ``removed``.

    ``removed`` lists the maximal removed runs as (``first``, ``last``) byte, counted from 0.  All
    occurrences of a repeat go.  A NULL text counts as empty; rows without a ``doc_id`` stay
    as they are.  A repeat has at least ``LENGTH`` bytes or, if given, ``words`` words; what is ``kept`` around
    words consists of whole characters.  Columns that are already called ``kept`` or ``removed`` are replaced.
    """
    documents = documents.drop("kept", "removed")
    windows = repeated_windows(documents, words).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("_starts"))
    windows = stored(windows, f"{job_dir(documents.sparkSession, 'repeated_text', fresh=True)}/windows")

    @F.arrow_udf(f"struct<removed: {_SPANS}, kept: binary>")
    def cut(texts: pa.Array, starts: pa.Array) -> pa.Array:
        removed, kept = [], []
        for text, own in zip(texts, starts.to_pylist()):
            data, at, parts = text.as_buffer().to_pybytes() if text.is_valid else b"", 0, []
            own = [(s["first"], s["last"]) for s in own or ()]
            spans = covered_words(data, own, words) if words else covered_spans(own, LENGTH)
            for first, end in spans:
                parts.append(data[at:first])
                at = end
            removed.append([{"first": first, "last": end - 1} for first, end in spans])
            left = b"".join([*parts, data[at:]])
            kept.append(whole_characters(left) if words and spans else left)
        spans_type = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
        return pa.StructArray.from_arrays([pa.array(removed, spans_type), pa.array(kept, pa.binary())], ["removed", "kept"])

    # only documents with repeats have to move
    changed = likely_in(documents, windows, ["doc_id"]).join(windows.hint("merge"), "doc_id", "left")
    same = likely_in(documents, windows, ["doc_id"], "left_anti")
    joined = changed.unionByName(same.withColumn("_starts", F.lit(None).cast(windows.schema["_starts"].dataType)))
    joined = joined.withColumn("_cut", cut("text", "_starts"))
    return joined.select(*documents.columns, "_cut.removed", "_cut.kept")


def removed_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of what is left."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    lengths: Column = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return without_repeats(documents).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        lengths.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
