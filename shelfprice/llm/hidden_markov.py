"""Hidden Markov language model: learned from a corpus, scoring whole texts.

A text is a chain of spans of ``SPAN`` words.  Each span has a latent state, which follows
from the state before, and its words are drawn from that state.  Baum-Welch trains the model:
each pass computes the expected counts of every training text where it lies and sums
them across partitions.  The scaled forward recursion then gives a text's exact likelihood.

A vocabulary grows with its corpus, so no task holds all of it.  Texts are dealt to blocks
of bounded size; each block counts its own words, the counts are summed by word, and each
block gets back those of its own words.  The states draw one of a fixed number of word
classes: frequent words are spread over most of them, rare ones share a class by their
ending.  Within a class a word's share is that of its count.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfprice.session import ensure_checkpoint_dir
from shelfprice.sources.tables import read_table

SPAN = 16
STATES = 8
#: Passes of Baum-Welch, each over all training texts.
PASSES = 12
BLOCK_BYTES = 8_000_000
#: Words of the texts that a task looks at together.
WORDS_AT_ONCE = 500_000
#: Parts in which tasks send their sums.
SLICES = 16
#: Partitions of encoded texts that a task of a pass takes, if that leaves a task for every core.
PARTS_AT_ONCE = 8
FREQUENT = 50
FREQUENT_CLASSES = 1 << 15
ENDING_CLASSES = 1 << 12
UNSEEN = FREQUENT_CLASSES + ENDING_CLASSES
CLASSES = UNSEEN + 1
END = b"\n"  # no word holds white space


def words(text: str | None) -> list[bytes]:
    """The text's words, with A-Z in lower case, and one end."""
    return [*(text or "").encode().lower().split(), END]


def _hash(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word) - (1 << 63)


def _ending_class(word: bytes) -> int:
    return FREQUENT_CLASSES + zlib.crc32(word[-3:]) % ENDING_CLASSES


def count_words(blocks: DataFrame) -> DataFrame:
    """(``word``, ``block``, ``total``, ``first``, ``ending``) for each block's distinct words.

    ``total`` counts the word in all training texts; ``first`` is true in one block per word.
    """

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for block, rows in frame.groupby("block"):
                seen: dict[bytes, int] = {}
                for text, held_out in zip(rows["text"], rows["held_out"]):
                    if held_out:
                        for word in words(text):
                            seen.setdefault(word, 0)
                    else:
                        for word in words(text):
                            seen[word] = seen.get(word, 0) + 1
                yield pd.DataFrame(
                    {
                        "word": np.fromiter(map(_hash, seen), "i8", len(seen)),
                        "block": np.int64(block),
                        "n": np.fromiter(seen.values(), "i8", len(seen)),
                        "ending": np.fromiter(map(_ending_class, seen), "i4", len(seen)),
                    }
                )

    parts = blocks.mapInPandas(counted, "word long, block long, n long, ending int")
    same = Window.partitionBy("word")
    return parts.select(
        "word", "block", "ending",
        F.sum("n").over(same).alias("total"),
        (F.row_number().over(same.orderBy("block", "n")) == 1).alias("first"),
    )


def encode_texts(blocks: DataFrame, counts: DataFrame) -> DataFrame:
    """Each text as word classes, with sums over its words.

    ``log_counts`` sums log10(count + 0.5).  One row of each block also carries ``known``: the
    statistics of those words that are counted there first, as packed numbers by class.
    """

    def encoded(texts: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        own = own.groupby("word", as_index=False).agg({"total": "max", "ending": "first", "first": "max"})
        total = own["total"].to_numpy()
        classes = np.where(total >= FREQUENT, own["word"].to_numpy() % FREQUENT_CLASSES, own["ending"].to_numpy())
        classes = np.where(total == 0, UNSEEN, classes)
        place = dict(zip(own["word"].tolist(), range(len(own))))
        log_counts = np.log10(total + 0.5)
        known_here: dict[bytes, int] = {}
        rows = []
        for doc_id, text, held_out in zip(texts["doc_id"], texts["text"], texts["held_out"]):
            found = words(text)
            for word in found:
                if word not in known_here:
                    known_here[word] = place[_hash(word)]
            at = np.fromiter(map(known_here.__getitem__, found), "i8", len(found))
            rows.append(
                (doc_id, held_out, len(at), int((total[at] > 0).sum()), float(log_counts[at].sum()),
                 classes[at].astype("<u2").tobytes())
            )
        counted = own["first"].to_numpy() & (total > 0)
        mass = np.bincount(classes[counted], total[counted] + 0.5, CLASSES)
        extra = [total[counted].sum(), counted.sum(), (total[counted] == 1).sum()]
        frame = pd.DataFrame(rows, columns=["doc_id", "held_out", "n_tokens", "n_known", "log_counts", "classes"])
        known = np.concatenate([mass, extra]).astype("<f8").tobytes()
        return frame.assign(known=[known, *[None] * (len(frame) - 1)])

    schema = (
        "doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, classes binary, known binary"
    )
    return blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInPandas(encoded, schema)


def _summed(frame: DataFrame, function, size: int) -> np.ndarray:
    """Element-wise sum of ``function(batch)``, an array of fixed size, over all batches.

    Each task sends its own sum in slices, which are added up as they arrive.
    """

    def parts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size)
        for batch in frames:
            total += function(batch)
        yield pd.DataFrame({"slice": range(SLICES), "amounts": [x.tobytes() for x in np.array_split(total, SLICES)]})

    def added(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in frames:
            for number, amounts in zip(batch["slice"], batch["amounts"]):
                totals[number] = totals.get(number, 0) + np.frombuffer(amounts)
        yield pd.DataFrame({"slice": totals.keys(), "amounts": [x.tobytes() for x in totals.values()]})

    kind = "slice int, amounts binary"
    rows = frame.mapInPandas(parts, kind).repartition("slice").mapInPandas(added, kind).orderBy("slice").collect()
    return np.concatenate([np.frombuffer(r["amounts"]) for r in rows]) if rows else np.zeros(size)


def portions(classes: Iterable[bytes]) -> Iterator[list[bytes]]:
    """The texts in order, in lists of about ``WORDS_AT_ONCE`` words."""
    some, size = [], 0
    for text in classes:
        some.append(text)
        size += len(text) // 2
        if size >= WORDS_AT_ONCE:
            yield some
            some, size = [], 0
    if some:
        yield some


@dataclass
class Model:
    start: np.ndarray  # by state
    follow: np.ndarray  # from state, to state
    draw: np.ndarray  # class, state

    @classmethod
    def from_counts(cls, counts: np.ndarray, share: np.ndarray) -> Model:
        """Maximum-likelihood model of expected counts; ``share`` of each class smooths the draws."""
        start, follow, draw = np.split(counts, [STATES, STATES + STATES**2])
        draw = draw.reshape(CLASSES, STATES) + 200.0 * share[:, None]
        draw[UNSEEN] = 0
        draw *= (1 - share[UNSEEN]) / draw.sum(axis=0)
        draw[UNSEEN] = share[UNSEEN]
        follow = follow.reshape(STATES, STATES) + 0.1
        return cls((start + 0.1) / (start + 0.1).sum(), follow / follow.sum(axis=1, keepdims=True), draw)

    def _spans(self, classes: list[bytes]):
        """Texts by falling length; the log-likelihood of every span in each state."""
        codes = [np.frombuffer(c, "<u2") for c in classes]
        spans = np.array([-(-len(c) // SPAN) for c in codes])
        order = np.argsort(-spans, kind="stable")
        codes = [codes[i] for i in order]
        spans = spans[order]
        first = np.cumsum(spans) - spans
        # short spans are filled up with a class that every state draws for certain
        drawn = np.full((spans.sum(), SPAN), CLASSES, "i8")
        flat = drawn.reshape(-1)
        for start, own in zip((first * SPAN).tolist(), codes):
            flat[start : start + len(own)] = own
        with np.errstate(divide="ignore"):
            logs = np.log(np.concatenate([self.draw, np.ones((1, STATES))]))
        seen = logs.take(drawn[:, 0], axis=0)
        for place in range(1, SPAN):
            seen += logs.take(drawn[:, place], axis=0)
        return order, spans, first, drawn, seen

    def _forward(self, spans, first, seen):
        """Scaled forward probabilities of every span, and the log-likelihood of every text."""
        highest = seen.max(axis=1, keepdims=True)
        seen = np.exp(seen - highest)
        forward, scale = np.empty_like(seen), np.empty(len(seen))
        for t in range(spans[0]):
            at = first[: np.searchsorted(-spans, -t)] + t
            now = (self.start if t == 0 else forward[at - 1] @ self.follow) * seen[at]
            scale[at] = total = now.sum(axis=1)
            forward[at] = now / total[:, None]
        return seen, forward, scale, np.add.reduceat(np.log(scale) + highest[:, 0], first)

    def log_likelihood(self, classes: list[bytes]) -> np.ndarray:
        """Natural log-probability of each text's word classes."""
        order, spans, first, _, seen = self._spans(classes)
        result = np.empty(len(order))
        result[order] = self._forward(spans, first, seen)[3]
        return result

    def expected_counts(self, classes: list[bytes]) -> np.ndarray:
        """Expected starts, steps and draws of the texts, given this model."""
        _, spans, first, drawn, seen = self._spans(classes)
        seen, forward, scale, _ = self._forward(spans, first, seen)
        backward = np.ones_like(forward)
        follow = np.zeros((STATES, STATES))
        for t in range(spans[0] - 1, 0, -1):
            at = first[: np.searchsorted(-spans, -t)] + t
            ahead = seen[at] * backward[at] / scale[at, None]
            follow += forward[at - 1].T @ ahead
            backward[at - 1] = ahead @ self.follow.T
        posterior = forward * backward
        by_word = np.repeat(posterior.T, SPAN, axis=1)
        draws = np.stack([np.bincount(drawn.reshape(-1), own, CLASSES + 1)[:CLASSES] for own in by_word], axis=1)
        return np.concatenate([posterior[first].sum(axis=0), (follow * self.follow).ravel(), draws.ravel()])


COUNTS = STATES + STATES**2 + CLASSES * STATES


def train(texts: DataFrame, share: np.ndarray) -> Model:
    """Baum-Welch over encoded ``texts``; ``share`` is each class's share of their words.

    Every pass goes over all texts, whatever their number; the states start at random.
    """
    draw = np.random.default_rng(1)
    tilt = draw.gamma(5.0, 0.2, (CLASSES, STATES)) * share[:, None]
    tilt[UNSEEN] = share[UNSEEN]
    model = Model(np.full(STATES, 1 / STATES), np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES), tilt / tilt.sum(axis=0))
    for _ in range(PASSES):
        counts = _summed(
            texts.select("classes"), lambda b, m=model: sum(map(m.expected_counts, portions(b["classes"]))), COUNTS
        )
        if not counts.any():
            break  # no training texts
        model = Model.from_counts(counts, share)
    return model


def score_texts(documents: DataFrame) -> DataFrame:
    """Score column ``text`` of all rows by a model learned from those not ``held_out``.

    ``base_score`` is the log10-probability under smoothed word counts alone, ``score`` that under
    the hidden Markov model.  A NULL text counts as empty.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    size = documents.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    block = F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(int(size) // BLOCK_BYTES + 1))
    blocks = documents.select("doc_id", "text", "held_out", block.alias("block")).repartition("block")
    encoded = encode_texts(blocks, count_words(blocks)).checkpoint()
    # a task's sums are as large for few texts as for many, so few tasks add up much
    tasks = max(spark.sparkContext.defaultParallelism, encoded.rdd.getNumPartitions() // PARTS_AT_ONCE)
    together = encoded.coalesce(tasks)
    known = _summed(
        together.filter("known is not null").select("known"),
        lambda b: sum(np.frombuffer(k, "<f8") for k in b["known"]) if len(b) else 0.0,
        CLASSES + 3,
    )
    mass, (tokens, distinct, once) = known[:CLASSES], known[CLASSES:]
    # the chance of a new word is the share of those seen once
    unseen = (once + 0.5) / (tokens + 1)
    share = mass / max(mass.sum(), 1) * (1 - unseen)
    share[UNSEEN] = unseen
    model = train(together.filter("not held_out"), share)
    with np.errstate(divide="ignore"):
        log_mass = np.where(mass > 0, np.log10(mass), 0.0)
    log_mass[UNSEEN] = np.log10(0.5)
    shared = spark.sparkContext.broadcast((model, log_mass))

    def scored(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, log_mass = shared.value
        for frame in frames:
            if len(frame):
                within = frame["log_counts"] - [log_mass[np.frombuffer(c, "<u2")].sum() for c in frame["classes"]]
                likely = np.concatenate([own.log_likelihood(some) for some in portions(frame["classes"])])
                yield frame.drop(columns="classes").assign(score=likely / np.log(10) + within)

    columns = ["doc_id", "held_out", "n_tokens", "n_known", "log_counts"]
    result = encoded.select(*columns, "classes").mapInPandas(
        scored, "doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, score double"
    )
    total = float(np.log10(tokens + 0.5 * (distinct + 1)))
    return result.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(int(tokens)).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * total).alias("base_score"), "score",
    )


def score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document; a fifth of them, by a checksum of the id, is kept out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    documents = read_table(spark, source_dir, "documents")
    return score_texts(documents.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out")))
