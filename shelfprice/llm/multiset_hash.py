"""Document fingerprints that add up: a homomorphic hash of a text's paragraphs.

Each paragraph hashes to a wide vector of bits, and a text's fingerprint is the sum of
its paragraphs' vectors, each lane modulo a power of two.  Order does not matter, and a
paragraph is inserted or deleted by adding or subtracting its vector.  Lanes are counted
four to a ``bigint``.  As the lanes of two texts differ only by the paragraphs that they do
not share, the sum of squared differences estimates how many these are.

Everything is built-in SQL functions, and nothing is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Where a paragraph ends: at a line feed, or at the end of a sentence within a long line.
PARAGRAPH_END = r"[.!?\n]+\s*"
HASHES = 2  # of 64 lanes each
LANES = 64 * HASHES
LANE_BITS = 14
#: Hashes whose bits can be added in four-bit lanes without reaching the sign.
NARROW_SUM = 7
_NARROW_LANES = 0x0007_0007_0007_0007
_LANES_ONLY = 0x3FFF_3FFF_3FFF_3FFF


def paragraphs(text: Column | str) -> Column:
    """The paragraphs of a text, without empty ones."""
    return F.filter(F.split(text, PARAGRAPH_END), lambda p: p != "")


def _lanes(vector: Column) -> Column:
    return F.slice(vector, 2, 16 * HASHES)


def add_vectors(one: Column, other: Column) -> Column:
    """Fingerprint of two texts' paragraphs together."""
    sums = F.zip_with(_lanes(one), _lanes(other), lambda a, b: (a + b).bitwiseAND(F.lit(_LANES_ONLY)))
    return F.concat(F.array(F.element_at(one, 1) + F.element_at(other, 1)), sums)


def subtract_vectors(one: Column, other: Column) -> Column:
    """Fingerprint of the first text without the second one's paragraphs."""
    guard = F.lit(0x4000_4000_4000_4000)  # lends to each lane
    rests = F.zip_with(
        _lanes(one), _lanes(other), lambda a, b: (a.bitwiseOR(guard) - b).bitwiseAND(F.lit(_LANES_ONLY))
    )
    return F.concat(F.array(F.element_at(one, 1) - F.element_at(other, 1)), rests)


def paragraph_hashes(text: Column | str) -> Column:
    """``HASHES`` arrays with a 64-bit hash of every paragraph."""
    own = paragraphs(text)

    def hashed(seed: int) -> Column:
        return F.transform(own, lambda p: F.xxhash64(p, F.lit(seed)))

    return F.array(*map(hashed, range(HASHES)))


def with_vector(frame: DataFrame, text: str, name: str) -> DataFrame:
    """``frame`` with the vector of column ``text`` as ``array<bigint>``; NULL counts as empty.

    Its first element counts the paragraphs.  The bits of up to ``NARROW_SUM`` hashes are added in
    lanes of four bits, and only these sums are spread over the final lanes.
    """
    narrow = F.lit(0x1111_1111_1111_1111)
    zero = F.lit(0).cast("long")

    def sums(groups: Column, shift: int) -> Column:
        return F.transform(
            groups, lambda g: F.aggregate(g, zero, lambda total, h: total + F.shiftright(h, shift).bitwiseAND(narrow))
        )

    def lanes(parts: Column, shift: int) -> Column:
        return F.aggregate(
            parts, zero, lambda total, s: (total + F.shiftright(s, shift).bitwiseAND(F.lit(_NARROW_LANES))).bitwiseAND(F.lit(_LANES_ONLY))
        )

    work = f"_{name}"
    frame = frame.withColumn(work, paragraph_hashes(F.coalesce(F.col(text), F.lit(""))))
    count = F.size(F.element_at(work, 1))
    frame = frame.withColumn(f"{work}_count", count.cast("long"))
    starts = F.sequence(F.lit(1), F.greatest(count, F.lit(1)), F.lit(NARROW_SUM))
    frame = frame.withColumn(work, F.transform(work, lambda h: F.transform(starts, lambda i: F.slice(h, i, NARROW_SUM))))
    frame = frame.withColumn(
        work, F.array(*(sums(F.element_at(work, k + 1), j) for k in range(HASHES) for j in range(4)))
    )
    wide = (lanes(F.element_at(work, 4 * k + i % 4 + 1), i - i % 4) for k in range(HASHES) for i in range(16))
    return frame.withColumn(name, F.array(F.col(f"{work}_count"), *wide)).drop(work, f"{work}_count")


def as_text(vector: Column | str) -> Column:
    """A vector as lowercase hex digits; equal for equal multisets of paragraphs."""
    return F.lower(F.array_join(F.transform(vector, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def likeness(one: Column | str, other: Column | str) -> Column:
    """Estimated share of paragraphs in common, 0 to 1: twice those shared by those in both."""
    one, other = (F.col(c) if isinstance(c, str) else c for c in (one, other))
    half = 1 << LANE_BITS
    apart = subtract_vectors(one, other)
    more = F.element_at(apart, 1)

    def squares(x: Column) -> Column:
        # twice a lane's difference is ``more`` plus a random sign for each paragraph not shared;
        # the signs add up to little, so they are told from their sum modulo twice a lane's range
        lanes = (F.shiftright(x, 16 * i).bitwiseAND(F.lit((1 << LANE_BITS) - 1)) for i in range(4))
        signs = ((2 * v - more + half).bitwiseAND(F.lit(2 * half - 1)) - half for v in lanes)
        return reduce(Column.__add__, (v * v for v in signs))

    unshared = F.aggregate(_lanes(apart), F.lit(0).cast("long"), lambda s, x: s + squares(x)) / F.lit(LANES)
    both = F.element_at(one, 1) + F.element_at(other, 1)
    return F.when(both == 0, F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), 1 - unshared / both))
