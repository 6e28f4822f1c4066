"""Exact top-k search by inner product with a pivot-distance index.

One further component gives all vectors the same length, so that the highest inner product
is the least distance.  Vectors are keyed by their nearest pivot and their distance to it and
cut, in that order, into cells of bounded size.  A cell holds annuli: runs of vectors whose
distances to one pivot lie close together.

A query first searches its own cell.  Its k-th best score there bounds how far a better vector
can be; by the triangle inequality that rules out whole cells before anything is sent to
them, and whole annuli within a cell, which are visited from the nearest outwards.  Only the
pivots are a sample; every vector is in the index and results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfprice.session import ensure_checkpoint_dir
from shelfprice.sources.tables import read_table

PIVOTS = 64
CELL_ROWS = 16_384
ANNULUS_ROWS = 512
QUERIES_AT_ONCE = 1024
SCALE = 64
NEIGHBOURS = 20
QUERY_STEP = 20
_LOWEST = np.iinfo("int64").min


def quantized(vector: Column | str, scale: int = SCALE) -> Column:
    """floor(scale * x) of every component; NULL if one is NULL or not finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    numbers = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(numbers, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(numbers, lambda x: F.floor(x * scale).cast("long")))


class Space:
    """Distances to the pivots, and what they say about inner products."""

    def __init__(self, pivots: np.ndarray, longest: int):
        self.pivots, self.longest = pivots.astype("float64"), float(longest)
        self.extra = np.sqrt(np.maximum(self.longest - (self.pivots**2).sum(axis=1), 0))

    def distances(self, vectors: np.ndarray, stored: bool) -> np.ndarray:
        """To each pivot; ``stored`` vectors have the component that evens out lengths."""
        vectors = vectors.astype("float64")
        squares = (vectors**2).sum(axis=1)
        products = vectors @ self.pivots.T
        if stored:
            products += np.outer(np.sqrt(np.maximum(self.longest - squares, 0)), self.extra)
            squares = np.full(len(vectors), self.longest)
        return np.sqrt(np.maximum(squares[:, None] + self.longest - 2 * products, 0))

    def most(self, queries: np.ndarray, near: np.ndarray, pivot, low, high) -> np.ndarray:
        """Upper bound of each query's product with vectors at ``low`` to ``high`` from ``pivot``.

        ``near`` holds the queries' distances to the pivots.  Rounding is allowed for.
        """
        own = near[:, pivot]
        gap = np.maximum(np.maximum(own - high, low - own), 0)
        squares = (queries.astype("float64") ** 2).sum(axis=1)[:, None]
        return (squares + self.longest - gap**2) / 2 + 1e-6 * (1 + squares + self.longest)


class Best:
    """The k best (score, id) of each query: higher scores first, then smaller ids."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores = np.full((queries, k), _LOWEST)
        self.ids = np.full((queries, k), np.iinfo("int64").max)

    def offer(self, rows: np.ndarray, own: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        last, last_id = self.scores[rows, -1][:, None], self.ids[rows, -1][:, None]
        better = ((scores > last) | (scores == last) & (ids < last_id)) & (ids != own[rows][:, None])
        row, column = np.nonzero(better)
        if not len(row):
            return
        changed = np.unique(row)
        old = rows[changed]
        at = np.concatenate([np.repeat(changed, self.k), row])
        score = np.concatenate([self.scores[old].ravel(), scores[row, column]])
        id_ = np.concatenate([self.ids[old].ravel(), ids[column]])
        order = np.lexsort((id_, -score.astype("float64") if abs(score[score > _LOWEST]).max() < 2**52 else ~score, at))
        at = at[order]
        first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        take = order[first[:, None] + np.arange(self.k)]
        self.scores[old], self.ids[old] = score[take], id_[take]


class Cell:
    """Vectors of one cell in order of pivot and distance, cut into annuli."""

    def __init__(self, frame: pd.DataFrame, space: Space):
        self.space = space
        self.ids = frame["vec_id"].to_numpy()
        vectors = np.vstack(frame["vector"].to_numpy())
        self.vectors = vectors.astype("float64") if space.longest < 2**52 else vectors
        pivot, distance = frame["pivot"].to_numpy(), frame["distance"].to_numpy()
        runs = np.flatnonzero(np.r_[True, pivot[1:] != pivot[:-1], True])
        starts = np.concatenate([np.arange(a, b, ANNULUS_ROWS) for a, b in zip(runs[:-1], runs[1:])])
        self.starts, self.ends = starts, np.r_[starts[1:], len(pivot)]
        self.pivot, self.low, self.high = pivot[starts], distance[starts], distance[self.ends - 1]

    def search(self, own: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int) -> Best:
        """Best vectors of the cell; those below a query's ``floor`` need not be found."""
        best = Best(len(own), k)
        near = self.space.distances(queries, stored=False)
        most = self.space.most(queries, near, self.pivot, self.low, self.high)
        queries = queries.astype(self.vectors.dtype)
        for annulus in np.argsort(-most.max(axis=0), kind="stable"):
            rows = np.flatnonzero(most[:, annulus] >= np.maximum(best.scores[:, -1], floor))
            if len(rows):
                there = slice(self.starts[annulus], self.ends[annulus])
                scores = (queries[rows] @ self.vectors[there].T).astype("int64")
                best.offer(rows, own, self.ids[there], scores)
        return best


def build_index(vectors: DataFrame, space: Space, rows: int) -> DataFrame:
    """(``cell``, ``pivot``, ``distance``, ``vec_id``, ``vector``), sorted within each cell."""

    def keyed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                distances = space.distances(np.vstack(frame["vector"].to_numpy()), stored=True)
                nearest = distances.argmin(axis=1)
                yield frame.assign(pivot=nearest, distance=distances[np.arange(len(frame)), nearest])

    order = ["pivot", "distance", "vec_id"]
    keys = vectors.select("vec_id", "vector").mapInPandas(keyed, "vec_id long, vector array<long>, pivot int, distance double")
    dealt = keys.repartitionByRange(-(-rows // CELL_ROWS), *order).sortWithinPartitions(*order)
    return dealt.withColumn("cell", F.spark_partition_id()).checkpoint()


def _search_cells(index: DataFrame, queries: DataFrame, space: Space, k: int) -> DataFrame:
    """Best ``k`` of each cell for the queries sent to it (``cell``, ``vec_id``, ``vector``, ``floor``)."""

    def found(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts: list[pd.DataFrame] = []
        cell, number = None, None
        for frame in frames:
            for (own, asks), rows in frame.groupby(["cell", "asks"], sort=True):
                if own != number:
                    parts, cell, number = [], None, own
                if not asks:
                    parts.append(rows)
                    continue
                if cell is None and parts:
                    cell, parts = Cell(pd.concat(parts), space), []
                for first in range(0, len(rows) if cell else 0, QUERIES_AT_ONCE):
                    some = rows.iloc[first : first + QUERIES_AT_ONCE]
                    ids = some["vec_id"].to_numpy()
                    floor = some["floor"].to_numpy()
                    best = cell.search(ids, np.vstack(some["vector"].to_numpy()), floor, k)
                    there = (best.scores > _LOWEST) & (best.scores >= floor[:, None])
                    yield pd.DataFrame(
                        {
                            "query_id": np.repeat(ids, k)[there.ravel()],
                            "vec_id": best.ids[there],
                            "score": best.scores[there],
                        }
                    )

    columns = ["cell", "asks", "pivot", "distance", "vec_id", "vector", "floor"]
    stored = index.withColumns({"asks": F.lit(False), "floor": F.lit(0).cast("long")}).select(columns)
    asked = queries.withColumns({"asks": F.lit(True), "pivot": F.lit(0), "distance": F.lit(0.0)}).select(columns)
    return (
        stored.union(asked).repartition("cell").sortWithinPartitions("cell", "asks", "pivot", "distance", "vec_id")
        .mapInPandas(found, "query_id long, vec_id long, score long")
    )


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def top_k(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """(``query_id``, ``rank``, ``vec_id``, ``score``): the ``k`` highest inner products.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers; rows with a NULL in
    either take no part, and missing components count as 0.  Queries are those of its rows that
    ``is_query`` selects, each against all others.  Ties go to the smaller id.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    vectors = vectors.filter("vec_id is not null and vector is not null")
    length = F.aggregate("vector", F.lit(0).cast("long"), lambda s, x: s + x * x)
    rows, width, longest = vectors.agg(F.count(F.lit(1)), F.max(F.size("vector")), F.max(length)).first()
    if not rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = max(width, 1)
    missing = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))
    vectors = vectors.select("vec_id", F.concat("vector", missing).alias("vector"))
    pivots = vectors.select("vector").distinct().orderBy(F.xxhash64("vector")).limit(PIVOTS).toPandas()
    space = Space(np.vstack(pivots["vector"].to_numpy()), longest)
    index = build_index(vectors, space, rows)
    queries = index.filter(is_query).select("cell", "vec_id", "vector")
    near = _search_cells(index, queries.withColumn("floor", F.lit(_LOWEST)), space, k).checkpoint()
    floors = near.groupBy("query_id").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("least"))
    floors = floors.select("query_id", F.when(F.col("n") == k, F.col("least")).alias("floor"))

    # about forty bytes for each cell
    bounds = index.groupBy("cell", "pivot").agg(F.min("distance").alias("low"), F.max("distance").alias("high")).toPandas()
    cells, pivot, low, high = (bounds[c].to_numpy() for c in ("cell", "pivot", "low", "high"))

    def sent(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                asked = np.vstack(frame["vector"].to_numpy())
                most = space.most(asked, space.distances(asked, stored=False), pivot, low, high)
                row, column = np.nonzero(most >= frame["floor"].to_numpy()[:, None])
                pairs = pd.DataFrame({"row": row, "cell": cells[column]}).drop_duplicates()
                pairs = pairs[pairs["cell"].to_numpy() != frame["cell"].to_numpy()[pairs["row"]]]
                some = frame.iloc[pairs["row"]].drop(columns="cell")
                yield some.assign(cell=pairs["cell"].to_numpy())

    asked = queries.join(floors, queries["vec_id"] == floors["query_id"], "left").select(
        "cell", "vec_id", "vector", F.coalesce("floor", F.lit(_LOWEST)).alias("floor")
    )
    others = asked.mapInPandas(sent, "cell int, vec_id long, vector array<long>, floor long")
    far = _search_cells(index, others, space, k)
    return _ranked(near.union(far), k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 embeddings with the highest product with every twentieth one."""
    rows = read_table(spark, source_dir, "embeddings").select("vec_id", quantized("embedding").alias("vector"))
    return top_k(rows, F.col("vec_id") % QUERY_STEP == 0)
