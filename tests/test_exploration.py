"""Exploration jobs against DuckDB statements of the same profiles."""

import pytest

from shelfprice.plans import exploration
from shelfprice.plans import exploration_sql as sql
from shelfprice.sources.feed import inferred_fields
from shelfprice.sources.tables import read_feed_lines
from tests.helpers import assert_same_rows, duck_rows

CASES = [
    (exploration.dedupe_portal_b_listings, sql.DEDUPED_PORTAL_B_SQL),
    (exploration.listing_null_profile, sql.LISTING_NULL_PROFILE_SQL),
    (exploration.listing_duplicate_profile, sql.LISTING_DUPLICATE_PROFILE_SQL),
    (exploration.url_repeat_profile, sql.URL_REPEAT_PROFILE_SQL),
    (exploration.listing_value_counts, sql.LISTING_VALUE_COUNTS_SQL),
    (exploration.per_country_value_counts, sql.PER_COUNTRY_VALUE_COUNTS_SQL),
    (exploration.top_brands, sql.TOP_BRANDS_SQL),
    (exploration.column_vocabulary, sql.COLUMN_VOCABULARY_SQL),
    (exploration.shared_top_brands, sql.SHARED_TOP_BRANDS_SQL),
    (exploration.missing_top_brands, sql.MISSING_TOP_BRANDS_SQL),
    (exploration.listing_preview, sql.LISTING_PREVIEW_SQL),
    (exploration.prototype_subset_export, sql.PROTOTYPE_SUBSET_SQL),
]


def _rows(frame):
    out = []
    for row in frame.collect():
        out.append(tuple(tuple(v) if isinstance(v, list) else v for v in row))
    return out


def _duck(source, text):
    return [tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in duck_rows(source, text)]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, job, statement):
    assert_same_rows(_rows(job(spark, sf01)), _duck(sf01, statement))


@pytest.mark.parametrize("job,statement", CASES[:6], ids=[c[0].__name__ for c in CASES[:6]])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, statement):
    assert_same_rows(_rows(job(spark, odd_dir)), _duck(odd_dir, statement))


def test_shared_and_missing_partition_top_brands(spark, sf01):
    shared = {r.brand for r in exploration.shared_top_brands(spark, sf01).collect()}
    missing = {r.brand for r in exploration.missing_top_brands(spark, sf01).collect()}
    assert not shared & missing
    assert len(shared | missing) == 11


def test_raw_feed_shows_undeclared_fields(spark, sf01):
    found = exploration.explore_raw_feed(spark, sf01)
    kinds = dict(found.dtypes)
    assert {"_crawler_rev", "portal_itemid", "sold_out"} <= set(kinds) and kinds["product_name"] == "string"
    lines = found.select("feed", "file_name", "line_no")
    assert lines.distinct().count() == read_feed_lines(spark, sf01).count()


def test_fields_are_inferred_from_all_lines(spark):
    # made-up lines, one of them with a line feed inside
    bodies = ['{"a": 1,\n"b": [1, "x"]}', '{"a": 2.5, "line_no": true}', " ", '{"a": 1}{"a": 2}', '{"c": {"VARIANT": null}}']
    lines = spark.createDataFrame(list(enumerate(bodies)), "line_no int, body string")
    rows = [r.asDict(recursive=True) for r in inferred_fields(lines).orderBy("line_no").collect()]
    assert [r["_corrupt_record"] for r in rows] == [None, None, " ", bodies[3], None]
    assert [None if r["a"] is None else float(r["a"]) for r in rows] == [1, 2.5, None, None, None]
    assert rows[0]["b"] == ["1", "x"] and rows[1]["field_line_no"] is True and rows[4]["c"] == {"VARIANT": None}
    assert inferred_fields(lines.limit(0)).columns == ["line_no", "_corrupt_record"]
