"""Sources and sinks: path mapping, CSV dictionaries, JSON-lines round trips, appends."""

import datetime
import os


from shelfprice.operators.facts import FACT_DDL
from shelfprice.plans import exploration
from shelfprice.sources.feed import map_by_paths
from shelfprice.sources.files import append_table, read_dictionary_csv, read_json_lines, read_stored
from shelfprice.sources.tables import read_listings


def test_paths_map_nested_fields_and_missing_ones(spark):
    # Made-up feed lines with a nested layout.
    lines = spark.createDataFrame(
        [(1, '{"item": {"id": "x1", "offer": {"price": 1250}}, "brand": "B"}'), (2, '{"item": {"id": "x2"}}')],
        "line_id bigint, body string",
    )
    out = map_by_paths(lines, ["$.item.id", "$.item.offer.price", "$.brand"], ["portal_itemid", "price", "brand"])
    rows = {r.line_id: r for r in out.collect()}
    assert (rows[1].portal_itemid, rows[1].price, rows[1].brand) == ("x1", "1250", "B")
    assert (rows[2].portal_itemid, rows[2].price, rows[2].brand) == ("x2", None, None)


def test_paths_keep_values_as_written(spark):
    # Made-up bodies: number forms, another price further in, list elements, and lines that do not fit.
    bodies = [
        '{"in": {"price": 7}, "price": 1250.0, "text": ["one", "two"]}', ' {"price": 1.50e3, "text": "plain"}\r',
        '{"price": " 12 ", "text": [true]}', '{"price": 12345678901234567890.10, "text": []}', '{"price": null}',
        '{"price": [1]}', '{"price": 1} {"price": 2}', "", None, "[1]",
    ]
    lines = spark.createDataFrame(list(enumerate(bodies)), "line_id long, body string")
    rows = sorted(map_by_paths(lines, ["$.price", "$.text[0]"], ["price", "first"]).collect())
    assert [tuple(r[1:3]) for r in rows[:5]] == [
        ("1250.0", "one"), ("1.50e3", None), (" 12 ", "true"), ("12345678901234567890.10", None), (None, None)
    ]
    assert [r.accepted for r in rows] == [True] * 5 + [False] * 5


def test_csv_dictionary_binds_by_position(spark, scratch):
    path = os.path.join(scratch, "gender_key.csv")
    with open(path, "w") as handle:
        # Made-up dictionary whose header names the wrong dictionary.
        handle.write("category,a_category,b_category\nmen,Men,men\nwomen,Women,women\n")
    rows = sorted(tuple(r) for r in read_dictionary_csv(spark, path).collect())
    assert rows == [("men", "Men", "men"), ("women", "Women", "women")]


def test_prototype_subset_round_trips_through_json_lines(spark, sf01, scratch):
    returned = exploration.prototype_subset_export(spark, sf01, scratch)
    schema = read_listings(spark, sf01, "portal_b").schema
    back = read_json_lines(spark, os.path.join(scratch, "portal_b"), schema.simpleString()[7:-1].replace(":", " "))
    def rows(frame):
        return sorted(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in frame.collect())
    assert rows(back) == rows(returned)
    assert returned.count() > 0


def test_append_coerces_types(spark, scratch):
    path = os.path.join(scratch, "facts")
    row = ("7", datetime.date(2026, 3, 5), "ae", "p1", "women", "B", "bags", "12", "AED")
    frame = spark.createDataFrame([row], ", ".join(f"{n} string" if n != "crawl_date" else "crawl_date date" for n in
                                                    [p.split(" ")[0] for p in FACT_DDL.split(", ")]))
    append_table(frame, path, FACT_DDL)
    append_table(frame, path, FACT_DDL)
    stored = read_stored(spark, path, FACT_DDL).collect()
    assert len(stored) == 2 and stored[0].price == 12 and stored[0].scrape_id == 7
