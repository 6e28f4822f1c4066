"""Near-duplicate documents by SimHash and a hierarchical index in Gray order.

Each distinct fingerprint is searched once, however many documents share it.  Two that
differ in at most ``d`` of their bits agree on whole segments when the bits are cut into
more than ``d`` of them, so each fingerprint is sent to the tasks named by its choices of
segments and meets every partner there.  A task sorts what it got by Gray rank, where
neighbours differ in few bits, and builds a tree over it: a node keeps the bits that all
below it share and that no node above holds already.  A search adds up the differences on
its way down and leaves a whole group once they exceed ``d``.

Only links that join two groups leave a task, never all pairs of a dense one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from shelfprice.llm.frames import Forest, group_bounds, whole_groups
from shelfprice.operators.components import connected_components
from shelfprice.session import ensure_checkpoint_dir
from shelfprice.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
#: Segments that two fingerprints must share to meet; more make smaller groups and more copies.
SHARED_SEGMENTS = 2
FAN_OUT = 16
SEARCHES_AT_ONCE = 4096


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint of UTF-8 text: the majority of its shingles' XXH64 bits.

    Letters A-Z are lower-cased and words end at ASCII white space.  A text with fewer words
    than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) > shingle_words else [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, HASH_SEED) for s in shingles], "<u8")
    bits = np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype="int32") > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a signed ``bigint``; NULL counts as empty."""

    @F.arrow_udf(LongType())
    def fingerprints(texts: pa.Array) -> pa.Array:
        values = [simhash(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words) for t in texts]
        return pa.array(np.array(values, "u8").view("i8"))

    return fingerprints(text)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the Gray sequence."""
    ranks = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks


def gray_tree(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(mask, pattern) of the nodes of each level, the top first, over codes in Gray order.

    A node's mask holds the bits that agree below it and not yet at its parent.
    """
    level = (np.full(len(codes), ~np.uint64(0)), codes)
    levels = [level]
    while len(level[0]) > FAN_OUT:
        mask, pattern = level
        starts = np.arange(0, len(mask), FAN_OUT)
        ones, any_ones = np.bitwise_and.reduceat(pattern, starts), np.bitwise_or.reduceat(pattern, starts)
        shared = np.bitwise_and.reduceat(mask, starts) & ~(ones ^ any_ones)
        level = (shared, ones & shared)
        levels.append(level)
    levels.reverse()
    for k in range(len(levels) - 1, 0, -1):
        above = np.repeat(levels[k - 1][0], FAN_OUT)[: len(levels[k][0])]
        levels[k] = (levels[k][0] & ~above, levels[k][1])
    return levels


def near_pairs(codes: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j), i < j, of distinct codes in Gray order that differ in few bits."""
    levels = gray_tree(codes)
    for first in range(0, len(codes), SEARCHES_AT_ONCE):
        own = np.arange(first, min(first + SEARCHES_AT_ONCE, len(codes)))
        top = len(levels[0][0])
        search, node = np.repeat(own, top), np.tile(np.arange(top), len(own))
        differing = np.zeros(len(search), "u1")
        for k, (mask, pattern) in enumerate(levels):
            if k:
                children = node[:, None] * FAN_OUT + np.arange(FAN_OUT)
                there = children < len(mask)
                search, differing = (np.repeat(x, FAN_OUT)[there.ravel()] for x in (search, differing))
                node = children[there]
            differing = differing + np.bitwise_count((codes[search] ^ pattern[node]) & mask[node])
            # only what still reaches a later position is needed
            reach = (node + 1) * FAN_OUT ** (len(levels) - 1 - k) > search + 1
            near = (differing <= distance) & reach
            search, node, differing = search[near], node[near], differing[near]
        yield search, node


def near_links(fingerprints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (``doc_a``, ``doc_b``) that connect all near fingerprints.

    ``fingerprints`` has distinct ``code`` and one ``doc_id`` for each.
    """
    segments = distance + SHARED_SEGMENTS
    edges = [64 * i // segments for i in range(segments + 1)]
    masks = []
    for chosen in combinations(range(segments), SHARED_SEGMENTS):
        mask = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    meets = F.explode(F.array(*(F.xxhash64(F.lit(k), F.col("code").bitwiseAND(F.lit(m))) for k, m in enumerate(masks))))

    def linked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, "meeting"):
            bounds = group_bounds(frame["meeting"].to_numpy())
            codes, ids = frame["code"].to_numpy().view("u8"), frame["doc_id"].to_numpy()
            links = []
            for start, end in zip(bounds[:-1], bounds[1:]):
                if end - start < 2:
                    continue
                order = start + np.argsort(gray_rank(codes[start:end]))
                forest = Forest(len(order))
                for a, b in near_pairs(codes[order], distance):
                    links += [(ids[order[i]], ids[order[j]]) for i, j in zip(a.tolist(), b.tolist()) if forest.join(i, j)]
            yield pd.DataFrame(links, columns=["doc_a", "doc_b"], dtype="int64")

    dealt = fingerprints.select("code", "doc_id", meets.alias("meeting")).repartition("meeting")
    return dealt.sortWithinPartitions("meeting", "code").mapInPandas(linked, "doc_a long, doc_b long")


def near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """(``doc_id``, ``fingerprint``, ``component_id``) for every document.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable.  Rows without a ``doc_id`` get
    a fingerprint and the component of equal and near documents, if any has an id.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    coded = documents.select("doc_id", fingerprint("text", shingle_words).alias("code")).checkpoint()
    first = coded.groupBy("code").agg(F.min("doc_id").alias("doc_id"))
    components = connected_components(near_links(first.filter("doc_id is not null"), distance))
    labelled = first.join(components, first["doc_id"] == components["node"], "left").select(
        "code", F.coalesce("component", "doc_id").alias("component_id")
    )
    return coded.join(labelled, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, source_dir, "documents"))
