"""Whitening of embeddings with an exact covariance from bit planes.

Vectors hold integers.  A task shifts each dimension of its rows to start at 0 and packs every
bit plane across the rows into 64-bit words.  The bits that two planes have in common, weighted
by the planes' values, add up to the dimensions' cross-products without any rounding.  Tasks
add their cross-products as whole numbers, and these are centred before anything is divided,
so vectors far from the origin lose no digits.  Only the eigenvectors are computed in floating
point, on the driver, from a matrix as large as the square of the vectors' length.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.sources.tables import read_table

SCALE = 64
SHIFT = 1_000_000
COMPONENTS = 32
#: Rows whose bit planes are packed together, a multiple of 64.
ROWS_AT_ONCE = 65_536
#: Eigenvalues below this share of the largest count as zero: rounding leaves no more of them.
LEAST_SHARE = 1e-12


def whole_numbers(vector: Column | str, scale: int = SCALE, shift: int = SHIFT) -> Column:
    """floor(scale * x) + shift of every component; NULL if one is NULL or not finite."""
    numbers = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(numbers, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(numbers, lambda x: F.floor(x * scale).cast("long") + shift))


def bit_planes(columns: np.ndarray) -> np.ndarray:
    """Planes (dimension, bit, word) of non-negative ``columns`` (dimension, row)."""
    bits = max(int(columns.max(initial=0)).bit_length(), 1)
    padded = np.zeros((len(columns), -(-columns.shape[1] // 64) * 64), "i8")
    padded[:, : columns.shape[1]] = columns
    planes = [np.packbits((padded >> b & 1).astype(bool), axis=1).view("u8") for b in range(bits)]
    return np.stack(planes, axis=1)


def cross_products(rows: np.ndarray) -> tuple[list[int], list[list[int]]]:
    """Exact sums of ``rows`` (row, dimension) and of the products of any two dimensions."""
    columns = np.ascontiguousarray(rows.T)
    low = columns.min(axis=1)
    shifted = columns - low[:, None]
    planes = bit_planes(shifted)
    width, bits = planes.shape[:2]
    weights = [1 << b for b in range(bits)]
    low, count = low.tolist(), len(rows)
    rest = [sum(w * int(n) for w, n in zip(weights, own)) for own in np.bitwise_count(planes).sum(axis=2, dtype="i8")]
    products = [[0] * width for _ in range(width)]
    for i in range(width):
        shared = np.zeros((width - i, 2 * bits - 1), "i8")  # common bits by the power of their weight
        for b in range(bits):
            shared[:, b : b + bits] += np.bitwise_count(planes[i:] & planes[i, b]).sum(axis=2, dtype="i8")
        for j, own in enumerate(shared.tolist(), i):
            product = sum(n << power for power, n in enumerate(own))
            product += low[i] * rest[j] + low[j] * rest[i] + count * low[i] * low[j]
            products[i][j] = products[j][i] = product
    return [r + count * x for r, x in zip(rest, low)], products


def _matrices(frames: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
    """The vectors of a task in matrices of about ``ROWS_AT_ONCE`` rows."""
    held, size = [], 0
    for frame in frames:
        for first in range(0, len(frame), ROWS_AT_ONCE):
            held.append(np.vstack(frame["vector"].iloc[first : first + ROWS_AT_ONCE].to_numpy()))
            size += len(held[-1])
            if size >= ROWS_AT_ONCE:
                yield np.concatenate(held)
                held, size = [], 0
    if held:
        yield np.concatenate(held)


class Whitener:
    """What :func:`fit` learns: sums, and unit components by falling eigenvalue."""

    def __init__(self, count: int, sums: list[int], products: list[list[int]], components: int = COMPONENTS):
        self.count, self.sums = count, sums
        width = range(len(sums))
        square = count * count
        covariance = np.array([[(count * products[i][j] - sums[i] * sums[j]) / square for j in width] for i in width])
        values, vectors = np.linalg.eigh(covariance)
        values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
        some = values > values[0] * LEAST_SHARE
        self.eigenvalues = values[some]
        self.explained = self.eigenvalues / np.trace(covariance)
        self.projection = vectors[:, some] / np.sqrt(self.eigenvalues)

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """``count`` times the vectors' distance from the mean, as whole numbers."""
        sums = np.array(self.sums, object)
        base = [s // self.count for s in self.sums]
        rest = (sums - self.count * np.array(base, object)).astype("i8")
        apart = vectors - np.array(base, "i8")
        if int(np.abs(apart).max(initial=0)) + 1 >= (1 << 62) // self.count:
            return apart.astype(object) * self.count - rest
        return apart * self.count - rest

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        return (self.centred(vectors) / self.count).astype("f8") @ self.projection

    def deviations(self, vectors: np.ndarray) -> list[int]:
        """Exact squared length of :meth:`centred`."""
        centred = self.centred(vectors)
        most = int(np.abs(centred).max(initial=0))
        if most * most * centred.shape[1] >= 1 << 63:
            centred = centred.astype(object)
        return (centred * centred).sum(axis=1).tolist()


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitener | None:
    """Learn from all rows of ``vectors``, whose ``vector`` is an ``array<bigint>`` of one length.

    None if there are no rows, or all are equal.  Vectors of different lengths fail the job.
    """

    def summed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for matrix in _matrices(frames):
            sums, products = cross_products(matrix)
            yield pd.DataFrame(
                {"row": -1, "column": range(len(sums)), "amount": [Decimal(s) for s in sums], "vectors": len(matrix)}
            )
            for i, own in enumerate(products):
                yield pd.DataFrame(
                    {"row": i, "column": range(i, len(sums)), "amount": [Decimal(p) for p in own[i:]], "vectors": len(matrix)}
                )

    kind = "row int, column int, amount decimal(38,0), vectors long"
    parts = vectors.select("vector").mapInPandas(summed, kind)
    totals = parts.groupBy("row", "column").agg(F.sum("amount").alias("amount"), F.sum("vectors").alias("vectors")).collect()
    if not totals:
        return None
    amounts = {(t["row"], t["column"]): int(t["amount"]) for t in totals}
    if len({t["vectors"] for t in totals}) > 1:
        raise ValueError("vectors of different lengths cannot be whitened together")
    width = range(1 + max(t["column"] for t in totals))
    sums = [amounts[-1, i] for i in width]
    products = [[amounts[min(i, j), max(i, j)] for j in width] for i in width]
    count = totals[0]["vectors"]
    if all(count * products[i][i] == sums[i] ** 2 for i in width):
        return None
    return Whitener(count, sums, products, components)


def identity_error(vectors: DataFrame, whitener: Whitener) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity."""

    def summed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for matrix in _matrices(frames):
            white = whitener.whiten(matrix)
            joint = np.column_stack([white, np.ones(len(white))])
            i, j = np.indices((joint.shape[1],) * 2)
            yield pd.DataFrame({"row": i.ravel(), "column": j.ravel(), "amount": (joint.T @ joint).ravel()})

    parts = vectors.select("vector").mapInPandas(summed, "row int, column int, amount double")
    totals = parts.groupBy("row", "column").agg(F.sum("amount").alias("amount")).toPandas()
    joint = totals.pivot(index="row", columns="column", values="amount").to_numpy()
    mean = joint[-1, :-1] / joint[-1, -1]
    covariance = joint[:-1, :-1] / joint[-1, -1] - np.outer(mean, mean)
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def whitened(vectors: DataFrame, whitener: Whitener) -> DataFrame:
    """``vec_id``, its exact ``deviation`` and its ``whitened`` components as an array.

    ``deviation`` is the squared distance from the mean, times the square of the number of
    fitted vectors; it is NULL where it exceeds a ``bigint``.
    """

    def each(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                matrix = np.vstack(frame["vector"].to_numpy())
                exact = [d if d < 1 << 63 else None for d in whitener.deviations(matrix)]
                yield pd.DataFrame(
                    {
                        "vec_id": frame["vec_id"],
                        "deviation": pd.Series(exact, dtype="Int64"),
                        "whitened": list(whitener.whiten(matrix)),
                    }
                )

    return vectors.select("vec_id", "vector").mapInPandas(each, "vec_id long, deviation long, whitened array<double>")


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whiten all embeddings, and report how exactly that worked.

    One row per vector and component, numbered from 1 by falling eigenvalue.  Vectors that are
    NULL or hold a NULL or non-finite number are left out, and so are components along
    which the vectors don't differ; a table whose vectors are all equal gives no rows.
    """
    rows = read_table(spark, source_dir, "embeddings").select("vec_id", whole_numbers("embedding").alias("vector"))
    rows = rows.filter("size(vector) > 0")
    whitener = fit(rows)
    if whitener is None:
        return spark.createDataFrame(
            [], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        )
    explained = F.array(*map(F.lit, whitener.explained.tolist()))
    error = identity_error(rows, whitener)
    return whitened(rows, whitener).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(whitener.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
