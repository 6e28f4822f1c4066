"""Periodic runs against a comparison of every text with itself at every distance."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from shelfprice.llm import periodic_runs


def all_runs(words, shortest=12):
    """(start, period, length) of every run, by comparing at each distance; the smallest period first."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i > start and i + period - start >= max(2 * period, shortest):
                found.setdefault((start, i + period - start), period)
            i += i == start
    return sorted((start, period, length) for (start, length), period in found.items())


def test_runs_equal_pairwise_comparison():
    draw = random.Random(8)
    for _ in range(1200):
        words = [draw.randrange(draw.choice([1, 2, 2, 3])) for _ in range(draw.randrange(70))]
        if words and draw.random() < 0.5:
            words = (words[: draw.randrange(5)] + words[: draw.randrange(1, len(words) + 1)] * 5)[:90]
        shortest = draw.choice([2, 12])
        runs = periodic_runs.find_runs(np.array(words, "i8"), shortest)[["start", "period", "length"]]
        assert list(map(tuple, runs.to_numpy().tolist())) == all_runs(words, shortest), words


def test_summaries_of_odd_texts(spark):
    texts = [None, "", " \n", "one", "a b " * 6, "a b\t" * 5, "x " + "a b c\x1c " * 9 + "a z", "no no " * 30_000, "é É " * 7 + "same " * 12]
    texts += [texts[-1]]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("runs", F.lit(1))
    rows = periodic_runs.summarize(frame.repartition(2)).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        words = periodic_runs.WORDS.findall(text or "")
        runs = all_runs(words) if len(words) < 1000 else [(0, 1, len(words))]
        lines = "".join(f"{start},{length},{period}\n" for start, period, length in runs)
        repeated = {i for start, period, length in runs for i in range(start + period, start + length)}
        kept = " ".join(w for i, w in enumerate(words) if i not in repeated)
        assert row["n_runs"] == len(runs)
        assert row["runs_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
        assert row["collapsed_sha256"] == hashlib.sha256(kept.encode()).hexdigest()
        best = min(((-length, start, period) for start, period, length in runs), default=None)
        expected = (best[1], -best[0], best[2], -1000 * best[0] // best[2]) if best else (None,) * 4
        assert (row["start"], row["length"], row["period"], row["exponent_milli"]) == expected
    assert periodic_runs.summarize(frame.limit(0)).count() == 0
