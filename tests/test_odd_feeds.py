"""Made-up feeds, prices and dictionaries of kinds that the sample tables do not hold."""

import datetime
import json
import re

import pytest
from pyspark.sql import functions as F

from shelfprice.functions.prices import exact_mean, parses_as_number
from shelfprice.operators.dictionaries import DICTIONARY_DDL
from shelfprice.plans.inputs import load_inputs
from shelfprice.settings import PORTAL_A
from shelfprice.sources.feed import json_kind, map_by_paths, parse_feed
from shelfprice.sources.files import read_dictionary_csv, write_dictionary_csv
from shelfprice.sources.tables import read_feed_lines
from shelfprice.streaming import feed_jobs
from shelfprice.streaming.common import FEED_DDL


def feed(spark, *bodies, portal="portal_a"):
    at = datetime.datetime(2026, 3, 3)
    rows = [(i, portal, "crawl/file.jl", i, at, body) for i, body in enumerate(bodies, 1)]
    return spark.createDataFrame(rows, FEED_DDL)


GOOD = json.dumps({"site": "portal_a", "crawl_date": "2026-03-02", "price": 12})


@pytest.mark.parametrize("folder", [True, False])
def test_stream_reads_a_table_in_one_file_or_many(spark, scratch, sf001, folder):
    lines = read_feed_lines(spark, sf001).limit(60)
    source = f"{scratch}/in"
    if folder:
        lines.repartition(3).write.parquet(f"{source}/feed_lines.parquet")
    else:
        import os

        os.makedirs(source)
        lines.toPandas().to_parquet(f"{source}/feed_lines.parquet", coerce_timestamps="us")
    assert feed_jobs.stream_dedup_lines(spark, source, f"{scratch}/out").agg(F.sum("copies")).first()[0] == 60


def test_mean_of_equal_prices_is_the_price(spark):
    for cents in (10, 35, 1999):
        rows = spark.range(1, 60).select(
            (F.lit(cents).cast("decimal(24,2)") / 100 * F.col("id")).cast("decimal(30,2)").alias("total"), "id"
        )
        assert rows.filter(exact_mean(F.col("total"), F.col("id")) != cents / 100).count() == 0


def test_only_whole_texts_parse_as_prices(spark):
    frame = spark.createDataFrame([("12",), ("12\n",), ("1.",), ("x1",)], "p string")
    assert [r[0] for r in frame.select(parses_as_number(F.col("p"))).collect()] == [True, False, True, False]


def test_kind_of_numbers_and_text_of_the_right_field(spark):
    values = spark.createDataFrame([("7",), ("7.0",), ("1e3",), ('"x"',), ("null",), ("[1]",), ('{"a":1}',)], "v string")
    kinds = [r[0] for r in values.select(json_kind(F.try_parse_json("v"))).collect()]
    assert kinds == ["INTEGER", "NUMBER", "NUMBER", "STRING", "VOID", "ARRAY", "OBJECT"]


def test_numbers_keep_their_written_text(spark):
    texts = ["1250", "1250.0", "1250.50", "1e3", "-0.0", "12345678901234567890123.10"]
    bodies = [f'{{"offer":{{"price":1250.5, "l":[7.10]}},"x":"say \\"price\\": 1","price": {text} ,"size":"a 40 b"}}' for text in texts]
    lines = feed(spark, *bodies, '{"price":"1.50"}', '{"price":null}')
    assert [r["price"] for r in parse_feed(lines, PORTAL_A).orderBy("line_id").collect()] == [*texts, "1.50", None]
    mapped = map_by_paths(lines, ["$.price", "$.offer.price", "$.offer.l[0]", "$.none"], ["a", "b", "c", "d"]).orderBy("line_id")
    assert [(r["a"], r["b"], r["c"], r["d"]) for r in mapped.limit(6).collect()] == [(t, "1250.5", "7.10", None) for t in texts]
    long = feed(spark, '{"text":"' + 'a\\" 1 ' * 200_000 + '","price":1.50}')
    assert parse_feed(long, PORTAL_A).first()["price"] == "1.50"


def test_dictionary_files_keep_values_as_they_are(spark, scratch):
    rows = [("Tessaline", "Tessaline ", " x"), ("", None, 'a"b,c')]
    write_dictionary_csv(spark.createDataFrame(rows, DICTIONARY_DDL), f"{scratch}/csv")
    assert sorted(map(tuple, read_dictionary_csv(spark, f"{scratch}/csv").collect()), key=str) == sorted(rows, key=str)


def test_ids_are_given_after_the_last_shuffle(spark, sf001):
    plan = load_inputs(spark, sf001).fact(PORTAL_A)._jdf.queryExecution().optimizedPlan().toString()
    steps = re.findall(r"monotonically_increasing_id|RebalancePartitions|Repartition|Aggregate|Join", plan)
    assert steps[0] == "monotonically_increasing_id" and "RebalancePartitions" in steps
