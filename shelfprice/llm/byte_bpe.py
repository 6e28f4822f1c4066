"""Byte-level BPE encoding and decoding with a given table of merge ranks.

Encoding never leaves the text's row, so a corpus of any size is one scan without a
shuffle.  Within a task, a stretch of text between white space is encoded once and
remembered in a cache of bounded size, as most stretches of a corpus repeat; new ones are encoded together.

A piece is merged with a segment tree over its byte positions.  Leaf ``i`` holds the rank
of the pair that starts at byte ``i``; every inner node holds the smallest rank below it
and its leftmost position.  A merge reads the root and updates the merged pair and its
live neighbours, so a piece of ``n`` bytes takes ``O(n log n)`` steps.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from shelfprice.sources.tables import read_table

#: How the rank files' vocabularies split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Memory that a worker process may spend on remembered stretches, and what one takes besides its text.
CACHE_BYTES = 96 << 20
_ENTRY_BYTES = 170
_NO_PAIR = 1 << 62


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank (its id) from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece: the lowest-ranked pair merges first, the leftmost of equals."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    width = 1 << (n - 1).bit_length()
    ends = list(range(1, n + 1))  # of the token that starts at a byte
    before = list(range(-1, n - 1))  # start of the token to the left
    tree = [_NO_PAIR] * (2 * width)
    for i in range(n - 1):
        rank = ranks.get(piece[i : i + 2])
        if rank is not None:
            tree[width + i] = rank << 32 | i
    for node in range(width - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    def put(i: int, value: int) -> None:
        node = width + i
        tree[node] = value
        while node > 1:
            node >>= 1
            left, right = tree[2 * node], tree[2 * node + 1]
            low = left if left < right else right
            if tree[node] == low:
                return
            tree[node] = low

    def rank_from(i: int) -> int:
        middle = ends[i]
        if middle == n:
            return _NO_PAIR
        rank = ranks.get(piece[i : ends[middle]])
        return _NO_PAIR if rank is None else rank << 32 | i

    while tree[1] != _NO_PAIR:
        i = tree[1] & 0xFFFFFFFF
        gone = ends[i]
        ends[i] = ends[gone]
        if ends[i] < n:
            before[ends[i]] = i
        put(gone, _NO_PAIR)
        put(i, rank_from(i))
        if before[i] >= 0:
            put(before[i], rank_from(before[i]))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : ends[i]]])
        i = ends[i]
    return ids


class PairRanks:
    """Ranks of merged tokens by the ids of their two halves, for arrays of pairs."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {
            (ranks[token[:i]] << 32 | ranks[token[i:]]): rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self.keys = np.array(sorted(pairs), "i8")
        self.ranks = np.array([pairs[k] for k in self.keys.tolist()], "i8")

    def find(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """``rank << 32 | place`` of each pair, or _NO_PAIR."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at] << 32 | place, _NO_PAIR)


def merge_pieces(pieces: list[bytes], byte_ids: np.ndarray, pairs: PairRanks) -> list[bytes]:
    """Packed ids of pieces of similar length, merging one pair of every piece at a time.

    Each piece has the segment tree of :func:`merge_piece`, kept level by level for all pieces.
    """
    count, sizes = len(pieces), np.fromiter(map(len, pieces), "i8", len(pieces))
    width = 1 << int(sizes.max() - 1).bit_length() if count else 1
    text = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), "u1").reshape(count, width)
    places = np.arange(width)
    ids = np.where(places < sizes[:, None], byte_ids[text], -1)
    ids = np.concatenate([ids, np.full((count, 1), -1)], axis=1)  # -1 pairs with nothing
    after = np.tile(np.minimum(places + 1, width), (count, 1))
    before = np.tile(np.arange(-1, width), (count, 1))
    tree = [pairs.find(ids[:, :-1], ids[:, 1:], places)]
    while tree[-1].shape[1] > 1:
        tree.append(np.minimum(tree[-1][:, ::2], tree[-1][:, 1::2]))

    def put(rows: np.ndarray, at: np.ndarray, values) -> None:
        tree[0][rows, at] = values
        for below, level in zip(tree, tree[1:]):
            at = at >> 1
            level[rows, at] = np.minimum(below[rows, 2 * at], below[rows, 2 * at + 1])

    rows = np.flatnonzero(tree[-1][:, 0] != _NO_PAIR)
    while len(rows):
        low = tree[-1][rows, 0]
        at, rank = low & 0xFFFFFFFF, low >> 32
        gone = after[rows, at]
        following = after[rows, gone]
        ids[rows, at], ids[rows, gone] = rank, -1
        after[rows, at], before[rows, following] = following, at
        put(rows, gone, _NO_PAIR)
        put(rows, at, pairs.find(rank, ids[rows, following], at))
        left = before[rows, at]
        some = left >= 0
        put(rows[some], left[some], pairs.find(ids[rows[some], left[some]], rank[some], left[some]))
        rows = rows[tree[-1][rows, 0] != _NO_PAIR]
    live = ids >= 0
    packed, ends = ids[live].astype("<u4").tobytes(), 4 * np.cumsum(live.sum(axis=1))
    return [packed[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]


class StretchCache(dict):
    """Packed ids by stretch of text; encodes missing ones together.

    When half full it starts anew, and what it held until then stays at hand until the next time.  So stretches
    that keep occurring are never encoded again, and rare ones are soon forgotten.
    """

    def __init__(self, encode_all, limit: int = CACHE_BYTES):
        super().__init__()
        self.encode_all, self.limit, self.size = encode_all, limit, 0
        self.before: dict[str, bytes] = {}

    def encode(self, texts: list[list[str]]) -> list[bytes]:
        """Packed ids of texts given as stretches."""
        self.learn(set().union(*texts))
        return [b"".join(map(self.__getitem__, stretches)) for stretches in texts]

    def learn(self, wanted: Iterable[str]) -> None:
        """Hold the ids of all ``wanted`` stretches, which differ, until the next call."""
        if 2 * self.size > self.limit:
            self.before = self.copy()
            self.clear()
            self.size = 0
        missing = [s for s in wanted if s not in self]
        new = [s for s in missing if s not in self.before]
        found = dict(zip(new, self.encode_all(new)))
        found.update((s, self.before[s]) for s in missing if s in self.before)
        self.update(found)
        self.size += _ENTRY_BYTES * len(found) + sum(map(len, found)) + sum(map(len, found.values()))


def portions(texts: list[str | None], chars: int = 2_000_000) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``chars`` characters; NULL becomes empty."""
    some, size = [], 0
    for text in texts:
        some.append(text or "")
        size += len(some[-1])
        if size >= chars:
            yield some
            some, size = [], 0
    if some:
        yield some


# No piece spans the change from other characters to a blank or line feed, unless further
# kinds of white space occur.
_STRETCHES = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
_OTHER_SPACE = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"]
#: Longer pieces are merged one by one.
_SHORT = 64


class Codec:
    """Encoder and decoder of one rank file."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.pieces = regex.compile(SPLIT_PATTERN)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], "i8")
        self.pairs = PairRanks(ranks)
        self.cache = StretchCache(self._encode_stretches)

    def _encode_stretches(self, stretches: list[str]) -> list[bytes]:
        split = [[p.encode() for p in self.pieces.findall(s)] for s in stretches]
        found: dict[bytes, bytes] = {}
        by_width: dict[int, list[bytes]] = {}
        for piece in set().union(*split):
            if piece in self.ranks or len(piece) > _SHORT:
                found[piece] = np.array(merge_piece(piece, self.ranks), "<u4").tobytes()
            else:
                by_width.setdefault((len(piece) - 1).bit_length(), []).append(piece)
        for alike in by_width.values():
            found.update(zip(alike, merge_pieces(alike, self.byte_ids, self.pairs)))
        return [b"".join(map(found.__getitem__, own)) for own in split]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        packed = []
        for some in portions(texts):
            packed += self.cache.encode(
                [(self.pieces if any(c in t for c in _OTHER_SPACE) else _STRETCHES).findall(t) for t in some]
            )
        return packed

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@functools.lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """One codec per worker process and file."""
    return Codec(read_ranks(path))


def id_lists(packed: list[bytes]) -> pa.Array:
    """Arrow lists of ids from their packed form."""
    ends = np.cumsum([0, *(len(p) // 4 for p in packed)])
    values = np.frombuffer(b"".join(packed), "<i4")
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()))


def encode(text: Column | str, rank_path: str) -> Column:
    """Token ids of a text column as ``array<int>``; a NULL or empty text has none."""

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        return id_lists(codec(rank_path).encode(texts.to_pylist()))

    return encoded(text)


def decode(ids: Column | str, rank_path: str) -> Column:
    """The bytes that a column of token ids stands for; NULL ids stand for none."""

    @F.arrow_udf("binary")
    def decoded(lists: pa.Array) -> pa.Array:
        own = codec(rank_path)
        return pa.array([own.decode(x.values.to_numpy().tolist()) if x.is_valid else b"" for x in lists], pa.binary())

    return decoded(ids)


@F.arrow_udf(BinaryType())
def packed_ids(lists: pa.Array) -> pa.Array:
    """Ids as little-endian unsigned 32-bit integers, for digests and compact files."""
    rows = (x.values.to_numpy(zero_copy_only=False).astype("<i4").tobytes() if x.is_valid else b"" for x in lists)
    return pa.array(rows, pa.binary())


def round_trip(text: Column | str, rank_path: str) -> Column:
    """Encode a text column, decode its ids again, and return a struct with the digests of both.

    ``n_tokens``, ``ids_sha256`` of the ids as packed by :func:`packed_ids`, and ``decoded_sha256`` of the decoded
    bytes.  Neither ids nor bytes leave the worker, and each text is encoded once.
    """

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pa.Array) -> pa.Array:
        own, counts, ids, decoded = codec(rank_path), [], [], []
        for some in portions(texts.to_pylist()):
            for packed in own.encode(some):
                counts.append(len(packed) // 4)
                ids.append(hashlib.sha256(packed).hexdigest())
                decoded.append(hashlib.sha256(own.decode(np.frombuffer(packed, "<u4").tolist())).hexdigest())
        columns = [pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())]
        return pa.StructArray.from_arrays(columns, ["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)


def encode_round_trip(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document, decode the ids again, and return the digests of both.

    One row per document: ``doc_id``, ``n_tokens``, ``ids_sha256`` of the packed ids and
    ``decoded_sha256`` of the decoded bytes.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    documents = read_table(spark, source_dir, "documents")
    return documents.select("doc_id", round_trip("text", path).alias("digests")).select("doc_id", "digests.*")
