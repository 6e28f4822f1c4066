"""Fuzzy removal of lines that other documents, or the same one, also contain.

Equal lines are first reduced to their first occurrence by hash.  The remaining ones get a
MinHash signature of their character shingles, and lines that agree on a band of it meet.
There the exact Jaccard similarity of their shingles decides; lines that have joined a group are
not compared with it again, so a dense group costs little.  The groups of all tasks are joined by
distributed connected components, and the first line of each stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelfprice.llm.byte_bpe import portions
from shelfprice.llm.frames import group_bounds, likely_in, stored, whole_groups
from shelfprice.llm.repeated_text import rolling_hashes
from shelfprice.operators.components import connected_components
from shelfprice.session import ensure_checkpoint_dir, job_dir
from shelfprice.sources.tables import read_table

SHINGLE_CHARS = 9
SIMILARITY = 0.8
#: Two lines of similarity 0.8 share one of the bands with a probability of 0.991.
BANDS, BAND_ROWS = 9, 4
#: A character other than white space.
_INK = r"[^\x09-\x0D\x1C-\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
_FACTORS = np.random.default_rng(5).integers(0, 1 << 31, BANDS * BAND_ROWS, dtype="u4") * np.uint32(2) + np.uint32(1)


def shingles(line: str) -> set[str]:
    """All runs of ``SHINGLE_CHARS`` characters; a shorter line is its own only one."""
    return {line[i : i + SHINGLE_CHARS] for i in range(max(1, len(line) - SHINGLE_CHARS + 1))}


def shingle_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of all lines, and from where to where each line has its own."""
    codes = np.frombuffer("".join(x.ljust(SHINGLE_CHARS, "\0") for x in lines).encode("utf-32-le"), "<u4").astype("u8")
    values = (codes + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F)
    values ^= values >> np.uint64(29)
    ends = np.cumsum([max(len(x), SHINGLE_CHARS) for x in lines])
    return rolling_hashes(values, SHINGLE_CHARS), np.stack([np.r_[0, ends[:-1]], ends - SHINGLE_CHARS + 1], axis=1)


def band_keys(lines: list[str]) -> np.ndarray:
    """For each line, a hash of every band of its MinHash signature."""
    hashes, bounds = shingle_hashes(lines)
    hashes, bounds = (hashes >> np.uint64(32)).astype("u4"), bounds.ravel()[:-1]
    keys = np.zeros((len(lines), BANDS), "u8")
    for i, factor in enumerate(_FACTORS):
        least = np.minimum.reduceat(hashes * factor, bounds)[::2].astype("u8")
        keys[:, i // BAND_ROWS] = (keys[:, i // BAND_ROWS] ^ least) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(i)
    return keys.view("i8")


def signed_lines(documents: DataFrame) -> DataFrame:
    """(``doc_id``, ``line``, ``text_hash``, ``bands``) of every line that is not blank."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = iter(batch.column("doc_id").to_pylist())
            for texts in portions(batch.column("text").to_pylist(), 300_000):
                found = [(i, n, x) for t, i in zip(texts, ids) for n, x in enumerate(t.split("\n")) if x and not x.isspace()]
                if found:
                    own, numbers, lines = zip(*found)
                    hashes = np.array([xxhash.xxh3_64_intdigest(x.encode()) for x in lines], "u8").view("i8")
                    bands = pa.ListArray.from_arrays(
                        pa.array(np.arange(0, len(lines) * BANDS + 1, BANDS), pa.int32()), pa.array(band_keys(lines).ravel())
                    )
                    columns = [pa.array(own, pa.int64()), pa.array(numbers, pa.int32()), pa.array(hashes), bands]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "line", "text_hash", "bands"])

    return documents.filter("doc_id is not null").select("doc_id", "text").mapInArrow(
        signed, "doc_id long, line int, text_hash long, bands array<long>"
    )


def similar_links(lines: list[str]) -> list[tuple[int, int]]:
    """Pairs of similar lines that join all lines which are similar directly or through others.

    A line is compared at once with all that have no group yet, so a dense group is found in
    few steps, and memory grows with the text alone.
    """
    hashes, bounds = shingle_hashes(lines)
    own = [np.sort(hashes[a:b]) for a, b in bounds.tolist()]
    own = [x[np.r_[True, x[1:] != x[:-1]]] for x in own]
    sizes = np.array([len(x) for x in own])
    codes = np.unique(np.concatenate(own), return_inverse=True)[1]
    own = np.split(codes, np.cumsum(sizes)[:-1])
    held = np.zeros(len(codes), "i4")
    links, open_lines, rest = [], [], np.arange(len(lines))
    while len(rest) > bool(not open_lines):
        if open_lines:
            line = open_lines.pop()
        else:
            line, rest = int(rest[0]), rest[1:]
            others = np.concatenate([own[x] for x in rest])
        held[own[line]] = 1
        both = np.add.reduceat(held[others], np.r_[0, np.cumsum(sizes[rest])[:-1]])
        held[own[line]] = 0
        near = both >= SIMILARITY * (sizes[line] + sizes[rest] - both)
        if near.any():
            found, rest = rest[near].tolist(), rest[~near]
            links += [(line, x) for x in found]
            open_lines += found
            others = np.concatenate([own[x] for x in rest]) if len(rest) else others[:0]
    return links


def _linked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links that join the similar lines of each band."""
    for frame in whole_groups(frames, "band"):
        bounds = group_bounds(frame["band"].to_numpy())
        places, texts = list(zip(frame["doc_id"], frame["line"])), frame["line_text"].tolist()
        links = []
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            links += [(*places[start + a], *places[start + b]) for a, b in similar_links(texts[start:end])]
        yield pd.DataFrame(links, columns=["doc_a", "line_a", "doc_b", "line_b"]).astype("int64")


def _lines(documents: DataFrame) -> DataFrame:
    """(``doc_id``, ``line``, ``text_hash``) of the same lines as :func:`signed_lines`, without leaving the JVM."""
    split = documents.filter("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "own"))
    return split.filter(F.col("own").rlike(_INK)).select("doc_id", "line", F.xxhash64("own").alias("text_hash"))


def repeated_lines(documents: DataFrame) -> DataFrame:
    """(``doc_id``, ``line``) of all lines but the first of each group of similar ones.

    Lines are numbered from 0 and ordered by ``doc_id``, which must be unique.  Signatures only travel with
    the first of equal lines, and texts only for lines that share a band.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    folder = job_dir(spark, "line_dedup", fresh=True)
    signed = signed_lines(documents).groupBy("text_hash").agg(F.min(F.struct("doc_id", "line", "bands")).alias("first"))
    banded = signed.select("first.doc_id", "first.line", F.posexplode("first.bands").alias("number", "key"))
    banded = banded.select("doc_id", "line", F.xxhash64("number", "key").alias("band"))
    same = Window.partitionBy("band")
    members = F.sum(F.xxhash64("doc_id", "line").cast("decimal(38,0)")).over(same)
    banded = banded.withColumn("n", F.count(F.lit(1)).over(same)).filter("n > 1").withColumn("members", members)
    banded = stored(banded, f"{folder}/shared_bands")
    # bands with the same members would repeat the same comparisons
    bands = banded.groupBy("n", "members").agg(F.min("band").alias("band")).select("band")
    wanted = stored(banded.join(bands, "band", "left_semi").select("doc_id", "line", "band"), f"{folder}/wanted_lines")
    split = documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "line_text"))
    meeting = likely_in(split, wanted, ["doc_id", "line"]).join(wanted.hint("merge"), ["doc_id", "line"])
    links = meeting.repartition("band").sortWithinPartitions("band", "doc_id", "line").mapInPandas(
        _linked, "doc_a long, line_a int, doc_b long, line_b int"
    )
    ends = (F.struct(F.col(f"doc_{x}").alias("doc_id"), F.col(f"line_{x}").alias("line")).alias(x) for x in "ab")
    groups = connected_components(links.select(*ends))
    later = stored(groups.filter("node != component").select("node.*"), f"{folder}/later_lines")
    lines = _lines(documents)
    firsts = lines.groupBy("text_hash").agg(F.min(F.struct("doc_id", "line")).alias("first")).select("first.*")
    kept = firsts.join(later, ["doc_id", "line"], "left_anti")
    return lines.select("doc_id", "line").join(kept, ["doc_id", "line"], "left_anti")


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated lines taken out of ``text``, and ``removed_lines`` with their numbers.

    Blank lines stay, as do rows without a ``doc_id``; a NULL text stays NULL.  A column that is already
    called ``removed_lines`` is replaced.
    """
    documents = documents.drop("removed_lines")
    removed = repeated_lines(documents).groupBy("doc_id").agg(F.collect_list("line").alias("removed_lines"))
    removed = stored(removed, f"{job_dir(documents.sparkSession, 'line_dedup', fresh=True)}/removed_lines")

    @F.arrow_udf(StringType())
    def kept(texts: pa.Array, removed: pa.Array) -> pa.Array:
        rows = []
        for text, numbers in zip(texts.to_pylist(), removed.to_pylist()):
            if text and numbers:
                gone = set(numbers)
                text = "\n".join(x for n, x in enumerate(text.split("\n")) if n not in gone)
            rows.append(text)
        return pa.array(rows, pa.string())

    # only documents that lose lines have to move
    changed = likely_in(documents, removed, ["doc_id"]).join(removed.hint("merge"), "doc_id", "left")
    same = likely_in(documents, removed, ["doc_id"], "left_anti")
    joined = changed.unionByName(same.withColumn("removed_lines", F.lit(None).cast("array<int>")))
    return joined.withColumn("text", kept("text", "removed_lines")).withColumn(
        "removed_lines", F.coalesce(F.array_sort("removed_lines"), F.array().cast("array<int>"))
    )


def deduplicated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one has, and which lines these were."""
    return without_repeated_lines(read_table(spark, source_dir, "documents").select("doc_id", "text"))
