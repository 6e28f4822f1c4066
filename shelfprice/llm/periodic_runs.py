"""Periodic runs: stretches of words that repeat with a smallest period and cannot be extended.

A dictionary of basic factors names every stretch of 1, 2, 4, ... words, equal stretches
alike.  For a length ``L``, a run of period ``L`` to ``2 L - 1`` has two equal stretches that far apart.
Occurrences that follow each other within ``L / 2`` words form an arithmetic progression with
one difference, as the stretch overlaps itself.  So only progressions are compared, not
single occurrences: two of them propose one period for each possible distance.  A proposed
period is extended to both sides with the names, longest stretches first, and runs found more
than once keep their smallest period.

Names tell documents apart and are given up where a stretch occurs once, so that text
without repeats costs little more than naming its words.  Runs never leave a text's row: a
corpus is one scan without a shuffle.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.llm.byte_bpe import portions

SHORTEST_RUN = 12
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def basic_factors(words: np.ndarray) -> list[np.ndarray]:
    """Names of the stretches of 1, 2, 4, ... words that start at each place, while any recur.

    Equal stretches have equal names; one that occurs once has the name -1.
    """
    names, levels, length = words, [], 1
    while True:
        order = np.argsort(names, kind="stable")
        ordered = names[order]
        fresh = np.r_[True, ordered[1:] != ordered[:-1]]
        number = np.cumsum(fresh) - 1
        number[(np.bincount(number)[number] == 1) | (ordered < 0)] = -1
        level = np.empty(len(names), "i8")
        level[order] = number
        if not (level >= 0).any():
            return levels
        levels.append(level)
        second = np.full(len(level), -1)
        second[:-length] = level[length:]
        names = np.where((level >= 0) & (second >= 0), level * len(level) + second, -1)
        length *= 2


def _proposed(level: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods, ``length`` to ``2 * length - 1``, at which a stretch of ``length`` recurs."""
    places = np.flatnonzero(level >= 0)
    places = places[np.argsort(level[places], kind="stable")]
    names, gaps = level[places], np.diff(places)
    same = names[1:] == names[:-1]
    linked = same & (2 * gaps <= length)
    first = np.flatnonzero(np.r_[True, ~linked])  # of each progression
    last = np.r_[first[1:] - 1, len(places) - 1]
    step = np.where(last > first, places[np.minimum(first + 1, len(places) - 1)] - places[first], 1)
    found = []
    for ahead in (1, 2, 3):  # more progressions do not fit within twice the length
        one = np.arange(len(first) - ahead)
        other = one + ahead
        one, other = (x[names[first[one]] == names[first[other]]] for x in (one, other))
        own, extra = last[one] - first[one], last[other] - first[other]
        difference = np.where(own > 0, step[one], step[other])
        nearest = places[first[other]] - places[last[one]]
        low = np.maximum(-((nearest - length) // difference), 0)
        high = np.minimum((2 * length - 1 - nearest) // difference, own + extra)
        many = np.maximum(high - low + 1, 0)
        pair = np.repeat(np.arange(len(one)), many)
        steps = low[pair] + np.arange(len(pair)) - np.repeat(np.cumsum(many) - many, many)
        back = np.minimum(steps, own[pair])  # the rest of the steps is taken ahead
        found.append((places[last[one[pair]]] - back * difference[pair], nearest[pair] + steps * difference[pair]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _alike(levels: list[np.ndarray], one: np.ndarray, other: np.ndarray, forward: bool) -> np.ndarray:
    """For how many words the text reads the same from two places on, or back from before them."""
    size, total = len(levels[0]), np.zeros(len(one), "i8")
    for k in range(len(levels) - 1, -1, -1):
        length = 1 << k
        a, b = (x + total if forward else x - total - length for x in (one, other))
        inside = (a >= 0) & (b < size)
        names = levels[k][np.where(inside, a, 0)]
        total += length * (inside & (names >= 0) & (names == levels[k][np.where(inside, b, 0)]))
    return total


def find_runs(words: np.ndarray, shortest: int = SHORTEST_RUN) -> pd.DataFrame:
    """All runs (``start``, ``length``, ``period``) of at least ``shortest`` words and two periods.

    ``words`` are numbers from 0; negative ones equal nothing.
    """
    levels = basic_factors(words) if len(words) else []
    found = []
    for k, level in enumerate(levels):
        place, period = _proposed(level, 1 << k)
        start = place - _alike(levels, place, place + period, forward=False)
        end = place + period + _alike(levels, place, place + period, forward=True)
        whole = end - start >= np.maximum(2 * period, shortest)
        found.append(pd.DataFrame({"start": start, "length": end - start, "period": period})[whole])
    if not found:
        return pd.DataFrame({"start": [], "length": [], "period": []}, dtype="int64")
    runs = pd.concat(found).sort_values(["start", "length", "period"])
    return runs.drop_duplicates(["start", "length"]).sort_values(["start", "period"], ignore_index=True)


def _numbered(texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
    """One number per word, equal only for equal words of one text, and each text's first place.

    A number that equals nothing follows each text.
    """
    known: dict[str, int] = {}
    numbers = np.fromiter((known.setdefault(w, len(known)) if w else -1 for t in texts for w in (*t, "")), "i8")
    sizes = np.fromiter((len(t) + 1 for t in texts), "i8", len(texts))
    owner = np.repeat(np.arange(len(texts)), sizes)
    return np.where(numbers < 0, -1, owner * len(known) + numbers), np.cumsum(sizes) - sizes


def _described(texts: list[str], shortest: int) -> pd.DataFrame:
    words = [WORDS.findall(t) for t in texts]
    numbers, first = _numbered(words)
    runs = find_runs(numbers, shortest)
    owner = np.searchsorted(first, runs["start"], "right") - 1
    repeated = np.zeros(len(numbers) + 1, "i8")
    np.add.at(repeated, runs["start"] + runs["period"], 1)
    np.add.at(repeated, runs["start"] + runs["length"], -1)
    repeated = np.cumsum(repeated) > 0
    runs["start"] -= first[owner]
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    rows = []
    for own, at, a, b in zip(words, first.tolist(), bounds, bounds[1:]):
        found = runs.iloc[a:b].to_dict("records") if b > a else []
        kept = own
        if found:
            gone = repeated[at : at + len(own)].tolist()
            kept = [w for w, g in zip(own, gone) if not g]
        rows.append((found, " ".join(kept)))
    return pd.DataFrame(rows, columns=["runs", "collapsed"])


def periodic_runs(text: Column | str, shortest: int = SHORTEST_RUN) -> Column:
    """Struct of all ``runs`` of a text column and its ``collapsed`` text.

    A run has ``start`` (the number of its first word, from 0), ``length`` and ``period`` in words; it
    has at least ``shortest`` words and two periods.  Runs are ordered by start, then period.
    ``collapsed`` joins the words by single spaces, without those that a run repeats: each run
    keeps its first period.  A NULL text or one without words has no runs and collapses to nothing.
    """
    kind = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    @F.arrow_udf(kind)
    def described(texts: pa.Array) -> pa.Array:
        frames = [_described(some, shortest) for some in portions(texts.to_pylist())]
        runs, collapsed = ([x for f in frames for x in f[name]] for name in ("runs", "collapsed"))
        return pa.StructArray.from_arrays(
            [pa.array(runs, pa.list_(run)), pa.array(collapsed, pa.string())], ["runs", "collapsed"]
        )

    return described(text)


def longest_run(runs: Column | str) -> Column:
    """The run of greatest length, of equals the first and then the shortest period; NULL without runs."""
    ranked = F.transform(
        runs, lambda r: F.struct(-r["length"], r["start"], r["period"], r["length"].alias("words"))
    )
    best = F.array_min(ranked)
    return F.when(F.size(runs) > 0, F.struct(best["start"].alias("start"), best["words"].alias("length"), best["period"].alias("period")))


def summarize(documents: DataFrame) -> DataFrame:
    """The runs of every document's whole ``text``, and digests of these and of the collapsed text.

    One row per document: ``doc_id``, ``n_runs``; ``start``, ``length``, ``period`` and ``exponent_milli`` (length
    by period, in thousandths) of the longest run, NULL without one; ``runs_sha256`` over a line
    ``start,length,period`` for every run; ``collapsed_sha256``.
    """
    found = documents.select("doc_id", periodic_runs("text").alias("found"))
    found = found.select("doc_id", "found.runs", "found.collapsed", longest_run(F.col("found.runs")).alias("best"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
