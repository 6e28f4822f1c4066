"""Language identification: the parse against a plain search, held-out texts, and odd ones."""

import os
import random

import pytest
from pyspark.sql import functions as F

from shelfprice.llm import language

SAMPLES = (("aa", ("The cat sat on the mat.", "A cat, a hat")), ("bb", ("Der Hut, der Hut!", "das Gras")))


def plain(text: str) -> str:
    return " " + "".join(c.lower() if c.isalpha() else " " for c in text) + " "


def phrases(text: str, pieces: tuple[str, ...]) -> int:
    """Greedy longest phrases of ``text`` that occur in a piece."""
    squeezed = [" " + " ".join(plain(p).split()) + " " for p in pieces]
    text, count, at = " " + " ".join(plain(text).split()) + " ", 0, 0
    while at < len(text):
        end = at + 1
        while end < len(text) and any(text[at : end + 1] in p for p in squeezed):
            end += 1
        count, at = count + 1, end
    return count


def test_phrases_are_the_longest_ones():
    draw = random.Random(5)
    own = language.Recognizer(SAMPLES)
    texts = ["", "the cat", "hat", "q", "ß q", *("".join(draw.choices("thecarsdugm ,", k=draw.randrange(60))) for _ in range(200))]
    texts = [t for t in texts if plain(t).strip()]
    assert own.phrases(texts).tolist() == [[phrases(t, pieces) for _, pieces in SAMPLES] for t in texts]


def test_odd_texts_have_a_defined_language(spark):
    texts = [None, "", " \n", "12 - 34!", "日本語", "the cat sat", "Das Gras", "the cat " * 40_000]
    frame = spark.createDataFrame(list(enumerate(texts)), "id int, text string").withColumn("language", F.lit("own"))
    rows = frame.select("id", language.identify("text", SAMPLES).alias("found")).orderBy("id").collect()
    assert [r["found"]["language"] for r in rows] == ["und"] * 4 + ["bb", "aa", "bb", "aa"]  # unknown letters: the smallest sample
    assert all(0 <= r["found"]["score"] <= 1 for r in rows) and rows[4]["found"]["score"] == pytest.approx(0.5, abs=0.5)
    assert {r["found"]["language"] for r in frame.select(language.identify("text", ()).alias("found")).collect()} == {"und"}


def test_samples_are_bounded_and_leave_out_odd_rows(spark):
    rows = [("aa", f"word number {i} " * 50) for i in range(30)] * 2 + [(None, "text"), ("aa", None), ("aa", "12"), ("bb", "x")]
    labelled = spark.createDataFrame(rows, "lang string, text string")
    (one, pieces), other = language.sample_texts(labelled, rows=10, piece=40)
    assert one == "aa" and len(set(pieces)) == 10 and {len(p) for p in pieces} == {40} and other == ("bb", ("x",))
    assert language.sample_texts(labelled.limit(0)) == ()


def test_held_out_documents_get_their_language(spark, sf01):
    found = language.document_languages(spark, sf01)
    assert found.columns == ["doc_id", "held_out", "lang_pred", "score"]
    documents = spark.read.parquet(os.path.join(sf01, "documents.parquet")).select("doc_id", "lang")
    rows = found.join(documents, "doc_id").toPandas()
    assert len(rows) == documents.count()
    held = rows[rows["held_out"] & rows["lang"].notna()]
    assert len(held) > 200 and (held["lang"] == held["lang_pred"]).mean() > 0.99
