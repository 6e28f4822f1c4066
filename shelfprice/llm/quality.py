"""Quality classifier: perplexity under a language model of trusted text.

The model is an interpolated, modified Kneser-Ney model of character n-grams, learned from
all documents that carry a good quality label.  Counts are gathered on each task, summed by
n-gram, and turned into probabilities by joining each n-gram with its context and with
its shorter suffix.  As n-grams are made of characters, the finished table grows far slower than
the text.  Up to ``SHARED_GRAMS`` n-grams, each task looks its documents' n-grams up in a copy of it.
A larger table stays distributed, and the documents' n-grams are joined with it, to the same figures.

Short texts say little about themselves, so a document's figure is drawn towards its
language's mean as if by ``PRIOR_CHARS`` further characters.  What counts as too perplexing is
set per language by quantiles of the trusted documents.

One word said over and over is no more likely under the model than other text, but it is to a
reader who remembers the last line.  A second figure takes n-grams that the text has just
used as expected; documents are also rejected if it is too low.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from shelfprice.llm.byte_bpe import portions
from shelfprice.session import ensure_checkpoint_dir
from shelfprice.sources.tables import read_table

ORDER = 4
#: Characters are 16-bit codes in an n-gram; those beyond share the last one.
CODE_BITS = 16
#: N-grams of the largest model that every task gets a copy of, at 24 bytes each.
SHARED_GRAMS = 4_000_000
#: Characters whose n-grams are counted together.
COUNTED_CHARS = 1_000_000
PRIOR_CHARS = 200
#: How many characters back an n-gram is remembered.
MEMORY_CHARS = 50
#: A document is rejected beyond an outer quantile plus this many times its distance from the median.
QUANTILES = (0.05, 0.5, 0.95)
MARGIN = 8.0
#: Trusted documents that a language needs for a limit of its own.
LANGUAGE_DOCUMENTS = 20


def character_codes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    return np.minimum(codes, 0xFFFF).astype("u8")


def grams(text: str, order: int = ORDER) -> np.ndarray:
    """The n-gram that ends at each character and at the end of the text.

    Code 0 stands for what lies before the text, and for its end.
    """
    codes = np.concatenate([np.zeros(order - 1, "u8"), character_codes(text), np.zeros(1, "u8")])
    packed = np.zeros(len(codes) - order + 1, "u8")
    for i in range(order):
        packed = packed << np.uint64(CODE_BITS) | codes[i : i + len(packed)]
    return packed


def just_used(packed: np.ndarray) -> np.ndarray:
    """Whether each n-gram also ends within the ``MEMORY_CHARS`` characters before."""
    order = np.argsort(packed, kind="stable")
    result = np.zeros(len(packed), bool)
    result[order[1:]] = (packed[order[1:]] == packed[order[:-1]]) & (np.diff(order) <= MEMORY_CHARS)
    return result


def count_grams(texts: DataFrame, order: int = ORDER) -> DataFrame:
    """(``gram``, ``n``): how often each n-gram occurs in column ``text``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in portions(batch.column("text").to_pylist(), COUNTED_CHARS):
                parts = [grams(t, order) for t in texts if t]
                if parts:
                    found, n = np.unique(np.concatenate(parts), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(found.view("i8")), pa.array(n)], ["gram", "n"])

    return texts.select("text").mapInArrow(counted, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _discounts(counts: DataFrame) -> list[float]:
    """Modified Kneser-Ney discounts for n-grams seen once, twice, and more often."""
    few = dict(counts.filter("n <= 4").groupBy("n").count().collect())
    n1, n2, n3, n4 = (few.get(k, 0) for k in (1, 2, 3, 4))
    if not (n1 and n2 and n3 and n4):
        return [0.5, 1.0, 1.5]  # too little text for estimates
    share = n1 / (n1 + 2 * n2)
    found = [1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3]
    return [min(max(d, 0.05), k + 0.95) for k, d in enumerate(found)]


def kneser_ney(counts: DataFrame, order: int = ORDER, bits: int = CODE_BITS) -> list[DataFrame]:
    """Tables (``gram``, ``p``, ``rest``) for n-grams of 0 to ``order`` characters.

    ``p`` is the probability of an n-gram's last character after the others; ``rest`` is what
    the n-gram as a context leaves to the next shorter one.  The empty n-gram stands for an
    even share of all codes.
    """
    levels = [counts]
    for length in range(order - 1, 0, -1):  # shorter n-grams count the distinct characters before them
        levels.append(levels[-1].groupBy(_last("gram", length, bits).alias("gram")).agg(F.count(F.lit(1)).alias("n")))
    even = counts.sparkSession.createDataFrame([(0, 2.0**-bits)], "gram long, p double")
    tables, lower = [], even
    for length, level in enumerate(reversed(levels), 1):
        level = level.checkpoint()
        d1, d2, d3 = _discounts(level)
        discount = F.when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3)
        context = F.shiftrightunsigned("gram", bits).alias("context")
        contexts = level.groupBy(context).agg(F.sum("n").alias("total"), (F.sum(discount) / F.sum("n")).alias("rest"))
        tables.append(
            lower.join(contexts.select(F.col("context").alias("gram"), "rest"), "gram", "left").fillna(1.0, ["rest"])
        )
        lower = (
            level.select("gram", context, _last("gram", length - 1, bits).alias("suffix"), (F.col("n") - discount).alias("kept"))
            .join(contexts, "context")
            .join(lower.select(F.col("gram").alias("suffix"), F.col("p").alias("lower")), "suffix")
            .select("gram", (F.col("kept") / F.col("total") + F.col("rest") * F.col("lower")).alias("p"))
            .checkpoint()
        )
    return [*tables, lower.withColumn("rest", F.lit(1.0))]


def _last(gram: str, length: int, bits: int) -> Column:
    """The last ``length`` characters of an n-gram."""
    return F.col(gram).bitwiseAND(F.lit((1 << bits * length) - 1))


class CharacterModel:
    """The finished tables as sorted arrays, shortest n-grams first."""

    def __init__(self, tables: list[pd.DataFrame], bits: int = CODE_BITS):
        self.bits, self.levels = bits, []
        for table in tables:
            keys = table["gram"].to_numpy("int64").view("u8")
            order = np.argsort(keys)
            self.levels.append((keys[order], *(np.log(table[c].to_numpy("float64")[order]) for c in ("p", "rest"))))

    def surprise(self, packed: np.ndarray) -> np.ndarray:
        """Negative natural log-probability of each n-gram's last character."""
        result, open_ = np.zeros(len(packed)), np.arange(len(packed))
        for length in range(len(self.levels) - 1, -1, -1):
            keys, p, _ = self.levels[length]
            grams_ = packed[open_] & np.uint64((1 << self.bits * length) - 1)
            at, there = self._find(keys, grams_)
            result[open_[there]] -= p[at[there]]
            open_, grams_ = open_[~there], grams_[~there]
            if not len(open_):
                break
            keys, _, rest = self.levels[length - 1]
            at, there = self._find(keys, grams_ >> np.uint64(self.bits))
            result[open_[there]] -= rest[at[there]]
        return result

    @staticmethod
    def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return at, keys[at] == wanted


def surprises(found: DataFrame, tables: list[DataFrame], bits: int = CODE_BITS) -> DataFrame:
    """``found`` with the ``surprise`` of each ``gram``, as :class:`CharacterModel` gives it, by joins."""
    rows = found.withColumn("surprise", F.lit(bits * float(np.log(2))))
    for length, (shorter, table) in enumerate(pairwise(tables), 1):
        seen = table.select(F.col("gram").alias("own"), F.log("p").alias("p"))
        left = shorter.select(F.col("gram").alias("context"), F.log("rest").alias("rest"))
        own = F.col("gram") if length == len(tables) - 1 else _last("gram", length, bits)
        rows = rows.withColumn("own", own).withColumn("context", F.shiftrightunsigned("own", bits))
        # tables of single characters are small, and their keys too frequent to meet by
        rows = rows.join(F.broadcast(seen) if length < 2 else seen, "own", "left")
        rows = rows.join(F.broadcast(left) if length < 3 else left, "context", "left")
        longer = F.col("surprise") - F.coalesce("rest", F.lit(0.0))
        rows = rows.select(*found.columns, F.coalesce(-F.col("p"), longer).alias("surprise"))
    return rows


def log_perplexities(text: Column | str, model: CharacterModel, prior: float, order: int = ORDER) -> Column:
    """Mean surprise per character of a text column, with ``PRIOR_CHARS`` more at ``prior``.

    The array's second figure is the same for a reader whom n-grams just used do not surprise.
    A NULL text counts as empty.
    """
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.arrow_udf(ArrayType(DoubleType()))
    def mean_surprise(texts: pa.Array) -> pa.Array:
        values = []
        for own in texts.to_pylist():
            packed = grams(own or "", order)
            found = shared.value.surprise(packed)
            sums = found.sum(), found[~just_used(packed)].sum()
            values.append([(s + PRIOR_CHARS * prior) / (len(found) + PRIOR_CHARS) for s in sums])
        return pa.array(values, pa.list_(pa.float64()))

    return mean_surprise(text)


def joined_perplexities(documents: DataFrame, tables: list[DataFrame], prior: float, order: int = ORDER) -> DataFrame:
    """``documents`` with ``both``, the figures of :func:`log_perplexities`, without a copy of the model in any task."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column("digest").to_pylist(), batch.column("text").to_pylist()):
                packed = grams(text or "", order)
                found, own, n = np.unique(packed, return_inverse=True, return_counts=True)
                fresh = np.bincount(own, ~just_used(packed), len(found)).astype("i8")
                columns = [pa.array([key] * len(found)), pa.array(found.view("i8")), pa.array(n), pa.array(fresh)]
                yield pa.RecordBatch.from_arrays(columns, ["digest", "gram", "n", "fresh"])

    keyed = documents.withColumn("digest", F.sha2(F.coalesce("text", F.lit("")), 256))
    texts = keyed.select("digest", "text").dropDuplicates(["digest"])
    found = texts.mapInArrow(listed, "digest string, gram long, n long, fresh long")
    figures = (
        (F.sum(F.col(times) * F.col("surprise")) + PRIOR_CHARS * prior) / (F.sum("n") + PRIOR_CHARS) for times in ("n", "fresh")
    )
    known = found.join(surprises(found.select("gram").distinct(), tables), "gram")
    return keyed.join(known.groupBy("digest").agg(F.array(*figures).alias("both")), "digest").drop("digest")


def with_perplexities(documents: DataFrame, trusted: DataFrame) -> DataFrame | None:
    """``documents`` with ``both`` figures under a model of the ``text`` of ``trusted``; None if there is none."""
    counts = count_grams(trusted).checkpoint()
    size = counts.count()
    if not size:
        return None
    tables = kneser_ney(counts)
    if size > SHARED_GRAMS:
        mean = F.sum(F.col("n") * F.col("surprise")) / F.sum("n")
        return joined_perplexities(documents, tables, surprises(counts, tables).agg(mean).first()[0])
    model, seen = CharacterModel([t.toPandas() for t in tables]), counts.toPandas()
    prior = float(np.average(model.surprise(seen["gram"].to_numpy("int64").view("u8")), weights=seen["n"]))
    return documents.withColumn("both", log_perplexities("text", model, prior))


def classify(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Perplexities, their limits and the verdict ``keep`` for every document.

    ``log_perplexity`` has an ``upper_limit``; ``remembering``, the one of a reader who remembers what
    the text has just said, has a ``lower_limit``.
    ``labels`` has ``doc_id`` and ``quality`` (1: trusted).  All trusted documents teach the model and set the
    limits; a language with few of them, or none named, takes the limit of all languages.
    Without any trusted text everything is kept.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    trusted = labels.filter("quality = 1").select("doc_id").distinct()
    texts = documents.select("doc_id", "lang", "text")
    # merged, as the trusted ids grow with the documents: no task gets a copy of all
    scored = with_perplexities(texts, texts.select("doc_id", "text").join(trusted.hint("merge"), "doc_id", "left_semi"))
    if scored is None:
        none = F.lit(None).cast("double")
        figures = (none.alias(c) for c in ("log_perplexity", "upper_limit", "remembering", "lower_limit"))
        return documents.select("doc_id", "lang", *figures, F.lit(True).alias("keep"))
    scored = scored.select("doc_id", "lang", *(F.col("both")[i].alias(c) for i, c in enumerate(("log_perplexity", "remembering"))))
    scored = scored.checkpoint()
    low, middle, high = QUANTILES

    def limit(figure: str, outer: float) -> Column:
        edge = F.percentile(figure, outer)
        return edge + MARGIN * (edge - F.percentile(figure, middle))

    limits = limit("log_perplexity", high).alias("upper_limit"), limit("remembering", low).alias("lower_limit")
    known = scored.join(trusted, "doc_id", "left_semi")
    own = known.groupBy("lang").agg(*limits, F.count(F.lit(1)).alias("n")).filter(F.col("n") >= LANGUAGE_DOCUMENTS).drop("n")
    overall = known.agg(*limits).first().asDict()
    keep = (F.col("log_perplexity") <= F.col("upper_limit")) & (F.col("remembering") >= F.col("lower_limit"))
    return scored.join(F.broadcast(own), "lang", "left").fillna(overall).select(
        "doc_id", "lang", "log_perplexity", "upper_limit", "remembering", "lower_limit", keep.alias("keep")
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Perplexity and verdict of every document under a model of the labelled good ones."""
    return classify(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))
