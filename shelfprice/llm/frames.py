"""Helpers for stored frames and for functions that stream pandas frames through a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits by which :func:`likely_in` tells rows apart; 8 MB, whatever the number of rows.
FILTER_BITS = 1 << 26


def stored(frame: DataFrame, path: str) -> DataFrame:
    """``frame``, written once and read back: later stages neither repeat its work nor lose it.

    Unlike a checkpoint, a table has a known size, by which Spark decides how to join it.
    """
    frame.write.mode("overwrite").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def likely_in(frame: DataFrame, wanted: DataFrame, keys: list[str], how: str = "left_semi") -> DataFrame:
    """Rows of ``frame`` whose ``keys`` may be among those of ``wanted``, found without moving ``frame``.

    No row that is among them is missed, and few others pass while ``wanted`` has fewer rows than there are
    ``FILTER_BITS``.  With ``how="left_anti"``, all other rows of ``frame``.
    """

    def bit() -> Column:
        return F.pmod(F.xxhash64(*keys), F.lit(FILTER_BITS))

    bits = wanted.select(F.bitmap_bucket_number(bit()).alias("_bucket"), F.bitmap_bit_position(bit()).alias("_bit"))
    maps = bits.repartition("_bucket").groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    place = F.bitmap_bit_position(bit())
    byte = F.conv(F.hex(F.substring("_bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.call_function("getbit", byte, (place % 8).cast("int")) == 1
    return frame.join(F.broadcast(maps), (F.bitmap_bucket_number(bit()) == F.col("_bucket")) & is_set, how)


def whole_groups(frames: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """The same rows, regrouped so that no value of ``key`` spans two frames.

    Rows must arrive with equal keys together.  A frame holds what one batch brings, plus
    the group that the batch before left open.
    """
    held: list[pd.DataFrame] = []
    for frame in frames:
        if frame.empty:
            continue
        keys = frame[key].to_numpy()
        if held and held[-1][key].iloc[-1] != keys[0]:
            yield pd.concat(held, ignore_index=True)
            held = []
        last = int(np.argmax(keys == keys[-1]))
        if last:
            yield pd.concat([*held, frame.iloc[:last]], ignore_index=True)
            held = []
        held.append(frame.iloc[last:])
    if held:
        yield pd.concat(held, ignore_index=True)


def group_bounds(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts, and the end of the last one."""
    return np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])


class Forest:
    """Union-find over positions that reports which links join two trees."""

    def __init__(self, size: int):
        self.parent = list(range(size))

    def root(self, i: int) -> int:
        parent = self.parent
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def join(self, i: int, j: int) -> bool:
        i, j = self.root(i), self.root(j)
        if i == j:
            return False
        self.parent[max(i, j)] = min(i, j)
        return True
