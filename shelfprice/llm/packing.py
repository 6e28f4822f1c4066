"""Packing tokenised documents into as few fixed-length training sequences as possible.

Documents are cut only where they exceed a sequence.  The pieces are dealt to tasks by
their key, and each task packs its own: no task needs another's, and a task adds at most
one sequence that is not full.  Within a task, best fit of the pieces by falling length
gives a first solution.  Where it uses more sequences than the total length needs, bin
completion searches for a better one: it fixes the largest unplaced piece, enumerates the
undominated ways to fill the room beside it, and gives up a branch once its waste exceeds
what a better solution could afford.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from shelfprice.llm.byte_bpe import StretchCache, id_lists, portions
from shelfprice.sources.tables import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 1
#: Pieces that are packed together, and branches that the search may try for them.
PIECES_AT_ONCE = 100_000
BRANCHES = 2_000
#: New words that are encoded in one call; each call has a fixed cost.
WORDS_AT_ONCE = 500
#: Memory that a worker process may spend on remembered pieces, and as much on uncommon words.
CACHE_BYTES = 32 << 20
#: Characters of texts that are encoded together; the more there are, the fewer words are new to them.
CHARS_AT_ONCE = 4_000_000
#: Special tokens, and characters other than ASCII, Latin letters and punctuation that no normal form changes.
_UNCOMMON = "<\\||[^ -~\xa1\xab\xbb\xbf-\xd6\xd8-\xf6\xf8-\u017f\u2010-\u2027]"
#: How the vocabulary splits lower-case words of common characters; words are lines.
_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z\xc0-\u017f]+|[0-9]|\n|[^\sa-z0-9\xc0-\u017f]+")


class Vocabulary:
    """Encodes texts word by word, as the vocabulary drops the white space between them.

    Words differ far more than the pieces they consist of, so the ids of pieces are remembered.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.byte_letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.pieces = StretchCache(self._merge_all, CACHE_BYTES)
        self.uncommon = StretchCache(self._encode_all, CACHE_BYTES)

    def _merge_all(self, pieces: list[str]) -> list[bytes]:
        merge, letters = self.tokenizer.model.tokenize, self.byte_letters
        return [
            array("I", [token.id for token in merge(p if p.isascii() else letters(p)[0][0])]).tobytes() for p in pieces
        ]

    def _encode_all(self, words: list[str]) -> list[bytes]:
        packed = []
        for first in range(0, len(words), WORDS_AT_ONCE):
            some = words[first : first + WORDS_AT_ONCE]
            encoding = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            starts = np.cumsum([0, *(len(w) + 1 for w in some)])
            at = np.fromiter((o[0] for o in encoding.offsets), "i8", len(encoding))
            ends = np.searchsorted(at, starts).tolist()
            ids = np.array(encoding.ids, "<u4").tobytes()
            packed += [ids[4 * a : 4 * b] for a, b in zip(ends, ends[1:])]
        return packed

    def _common(self, words: pa.Array) -> pa.Array:
        """Packed ids of words without uncommon characters."""
        lines = "".join(f"{w}\n" for w in _strings(words)).lower()
        pieces = pa.array(_PIECES.findall(lines), pa.string())
        _, ends, packed = _looked_up(self.pieces, pieces).buffers()
        last = np.flatnonzero(pc.equal(pieces, "\n").to_numpy(zero_copy_only=False))  # has no ids
        ends = np.frombuffer(ends, "i8")[np.r_[0, last + 1]]
        return pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(ends), packed])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        split = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        words = split.flatten().dictionary_encode()
        uncommon = pc.match_substring_regex(words.dictionary, _UNCOMMON)
        ids = [
            self._common(words.dictionary.filter(pc.invert(uncommon))),
            _looked_up(self.uncommon, words.dictionary.filter(uncommon)),
        ]
        place = np.argsort(np.argsort(uncommon.to_numpy(zero_copy_only=False), kind="stable"))
        _, ends, packed = pa.concat_arrays(ids).take(pa.array(place[words.indices.to_numpy()])).buffers()
        bounds = np.frombuffer(ends, "i8")[split.offsets.to_numpy()].tolist()
        return [packed[a:b].to_pybytes() for a, b in zip(bounds, bounds[1:])]


def _strings(texts: pa.Array) -> list[str]:
    return texts.to_numpy(zero_copy_only=False).tolist()


def _looked_up(known: StretchCache, texts: pa.Array) -> pa.Array:
    """Packed ids of each of ``texts``, each different one looked up once."""
    texts = texts.dictionary_encode()
    distinct = _strings(texts.dictionary)
    known.learn(distinct)
    return pa.array([known[x] for x in distinct], pa.large_binary()).take(texts.indices)


_vocabulary = functools.lru_cache(maxsize=2)(Vocabulary)


def tokenize(documents: DataFrame, vocabulary_path: str, end_id: int = END_ID) -> DataFrame:
    """``documents`` with ``ids``: the token ids of ``text``, then ``end_id``.

    A NULL or empty text has only the end.
    """

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        parts = portions(texts.to_pylist(), CHARS_AT_ONCE)
        return id_lists([ids for some in parts for ids in _encode(some, vocabulary_path, end_id)])

    return documents.withColumn("ids", ids("text"))


def _encode(texts: list[str], vocabulary_path: str, end_id: int) -> list[bytes]:
    end = np.array([end_id], "<u4").tobytes()
    return [ids + end for ids in _vocabulary(vocabulary_path).encode(texts)]


def cut(tokenized: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of at most ``size`` ids: ``piece``, ``start``, ``length``, ``ids``."""
    count = F.ceil(F.size("ids") / F.lit(size)).cast("int")
    pieces = tokenized.withColumn("piece", F.explode(F.sequence(F.lit(0), count - 1)))
    start = F.col("piece") * size
    return pieces.withColumn("start", start.cast("long")).withColumn("ids", F.slice("ids", start + 1, size)).withColumn(
        "length", F.size("ids").cast("long")
    )


def measured_pieces(
    documents: DataFrame, vocabulary_path: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """The pieces of :func:`cut` with ``doc_id`` and a checksum ``ids_crc32`` in place of their ids.

    Packing needs no more than that, so the ids never leave the worker that makes them.
    """
    kind = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])

    @F.arrow_udf("array<struct<piece: int, start: bigint, length: bigint, ids_crc32: bigint>>")
    def measured(texts: pa.Array) -> pa.Array:
        sizes, starts, lengths, checksums = [], [], [], []
        for some in portions(texts.to_pylist(), CHARS_AT_ONCE):
            for ids in _encode(some, vocabulary_path, end_id):
                own = range(0, len(ids), 4 * size)
                sizes.append(len(own))
                starts += [at // 4 for at in own]
                lengths += [min(len(ids) - at, 4 * size) // 4 for at in own]
                checksums += [zlib.crc32(ids[at : at + 4 * size]) for at in own]
        columns = [[at // size for at in starts], starts, lengths, checksums]
        pieces = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kind)], fields=list(kind))
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pieces)

    return documents.select("doc_id", F.explode(measured("text")).alias("piece")).select("doc_id", "piece.*")


def best_fit(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Bins of indexes: each piece, longest first, goes where it leaves the least room."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r is set if a bin has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        if fitting := rooms >> need:
            room = need + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
            bins[chosen].append(i)
        else:
            room, chosen = size, len(bins)
            bins.append([i])
        by_room[room - need].append(chosen)
        rooms |= 1 << (room - need)
    return bins


class Lengths:
    """How many pieces of each length are left, with a bit for every length that is."""

    def __init__(self, lengths: np.ndarray):
        self.counts = np.bincount(lengths).tolist()
        self.present = sum(1 << x for x, n in enumerate(self.counts) if n)

    def take(self, x: int) -> None:
        self.counts[x] -= 1
        if not self.counts[x]:
            self.present ^= 1 << x

    def put(self, x: int) -> None:
        if not self.counts[x]:
            self.present ^= 1 << x
        self.counts[x] += 1

    def longest(self, most: int) -> int:
        """The greatest length up to ``most``, or 0."""
        return max((self.present & ((2 << most) - 1)).bit_length() - 1, 0)

    def dominates(self, chosen: Counter, waste: int) -> bool:
        """Whether an unchosen piece fits into the waste, alone or in exchange for a shorter chosen one."""
        spare = self.present
        for x, n in chosen.items():
            if n == self.counts[x]:
                spare ^= 1 << x
        room = (1 << waste) - 1
        return any(spare >> (y + 1) & room for y in (0, *chosen))


def fillings(room: int, left: Lengths, most: int = 8, tries: int = 200) -> Iterator[tuple[int, ...]]:
    """Undominated choices of lengths within ``room``: full ones as they are found, then those with the least waste.

    A choice is dominated if the bin can take more at no loss.  Pieces are chosen by falling length, the
    longest first, and ``tries`` bounds how many choices are looked at.
    """
    path, chosen, free, limit = [], Counter(), room, room
    wasteful: list[tuple[int, tuple[int, ...]]] = []
    while True:
        x = left.longest(min(free, limit))
        if x and chosen[x] == left.counts[x]:
            limit = x - 1
        elif x:
            path.append(x)
            chosen[x] += 1
            free, limit = free - x, x
        else:
            if not free:
                yield tuple(path)
            elif not left.dominates(+chosen, free):
                wasteful.append((free, tuple(path)))
            tries -= 1
            if not path or not tries:
                break
            x = path.pop()
            chosen[x] -= 1
            free, limit = free + x, x - 1
    yield from (choice for _, choice in sorted(wasteful)[:most])


def complete_bins(lengths: np.ndarray, size: int, branches: int = BRANCHES) -> list[list[int]]:
    """Bins of indexes into ``lengths``, by bin completion with best fit as the incumbent."""
    best = best_fit(lengths, size)
    total = int(lengths.sum())
    least = -(-total // size)
    if len(best) == least:
        return best
    left = Lengths(lengths)
    solution: list[tuple[int, ...]] | None = None
    most_waste = (len(best) - 1) * size - total  # of any solution with fewer bins
    path: list[tuple[int, Iterator[tuple[int, ...]], tuple[int, ...] | None]] = []
    open_pieces, waste, tried = len(lengths), 0, 0

    def open_bin() -> None:
        x = left.longest(size)
        left.take(x)
        path.append((x, fillings(size - x, left), None))

    open_bin()
    while path and tried < branches + len(best):
        x, choices, taken = path.pop()
        if taken is not None:  # back from a branch
            for y in taken:
                left.put(y)
            open_pieces += 1 + len(taken)
            waste -= size - x - sum(taken)
        chosen = next(choices, None)
        tried += 1
        if chosen is None or waste + size - x - sum(chosen) > most_waste:
            left.put(x)
            continue
        for y in chosen:
            left.take(y)
        open_pieces -= 1 + len(chosen)
        waste += size - x - sum(chosen)
        path.append((x, choices, chosen))
        if open_pieces == 0:
            solution = [(y, *rest) for y, _, rest in path]
            if len(solution) == least:
                break
            most_waste = (len(solution) - 1) * size - total
        else:
            open_bin()
    if solution is None:
        return best
    indexes: dict[int, list[int]] = defaultdict(list)
    for i, x in enumerate(lengths.tolist()):
        indexes[x].append(i)
    return [[indexes[x].pop() for x in chosen] for chosen in solution]


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in a packed sequence.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``size``) and may carry further
    columns.  Offsets within a sequence start at 0 and leave no gap.  Rows are dealt to
    tasks and ordered by a hash of all of these, so a repeated task gives the same packing.
    """
    pieces = pieces.drop("sequence_id", "offset")
    schema = StructType([*pieces.schema]).add("sequence_id", LongType()).add("offset", LongType())

    def packed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() << 33
        for some in _regrouped(frames, PIECES_AT_ONCE):
            lengths = some["length"].to_numpy()
            sequence, offset = np.zeros(len(some), "int64"), np.zeros(len(some), "int64")
            bins = complete_bins(lengths, size)
            for k, chosen in enumerate(bins):
                sequence[chosen] = first + k
                offset[chosen] = np.cumsum(lengths[chosen]) - lengths[chosen]
            first += len(bins)
            yield some.assign(sequence_id=sequence, offset=offset)

    dealt = pieces.repartition("doc_id", "piece")
    return dealt.sortWithinPartitions(F.xxhash64("doc_id", "piece"), "doc_id", "piece", "length").mapInPandas(
        packed, schema
    )


def _regrouped(frames: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    held: list[pd.DataFrame] = []
    for frame in frames:
        held.append(frame)
        if sum(map(len, held)) >= rows:
            yield pd.concat(held, ignore_index=True)
            held = []
    if held and sum(map(len, held)):
        yield pd.concat(held, ignore_index=True)


def pack_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document goes, and a checksum of its packed ids."""
    return packed_pieces(read_table(spark, source_dir, "documents"), tokenizer_dir)


def packed_pieces(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return pack(measured_pieces(documents, path))
