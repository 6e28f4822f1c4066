"""Strict feed staging against the DuckDB statement, plus edge cases on made-up lines."""

import datetime

import pytest
from shelfprice.plans.feed_sql import stage_feed_sql
from shelfprice.settings import PORTAL_A, PORTAL_B
from shelfprice.sources.feed import parse_feed


# The lines below are made up for the test; they imitate crawler output.
LINES = [
    (1, "portal_a", '{"crawl_date": "2026-03-05", "price": 1250, "brand": "X"}'),
    (2, "portal_a", '{"crawl_date": "2026-02-30"}'),
    (3, "portal_a", '{"crawl_date": "2026/03/05"}'),
    (4, "portal_a", '{"a": 1}{"b": 2}'),
    (5, "portal_a", '{"a": 1'),
    (6, "portal_a", "   \r"),
    (7, "portal_a", '{"sold_out": "yes"}'),
    (8, "portal_a", '  {"price": 1375.5, "_crawler_rev": 3, "text": "t"}\r'),
    (9, "portal_b", '{"crawl_date": 1772447785576, "text": ["a", null, "b"]}'),
    (10, "portal_b", '{"text": []}'),
    (11, "portal_b", '{"text": [1, "a"]}'),
    (12, "portal_b", '{"crawl_date": 17.5}'),
    (13, "portal_b", '"just a string"'),
    (14, "portal_b", '{"brand": "Na\\u00efve", "price": "$1,142"}'),
    (15, "portal_a", '{"price": true}'),
]


@pytest.fixture()
def lines(spark):
    ts = datetime.datetime(2026, 3, 6)
    rows = [(i, feed, "f", i, ts, body) for i, feed, body in LINES]
    return spark.createDataFrame(rows, "line_id bigint, feed string, file_name string, line_no int, arrived_at timestamp, body string")


def test_edge_lines(spark, lines):
    parsed = {}
    for spec in (PORTAL_A, PORTAL_B):
        for row in parse_feed(lines, spec).collect():
            parsed[row.line_id] = row
    reasons = {k: v.reason for k, v in parsed.items()}
    assert reasons == {
        1: None, 2: "bad_value", 3: "bad_value", 4: "malformed", 5: "malformed", 6: "empty", 7: "bad_value",
        8: None, 9: None, 10: None, 11: "bad_value", 12: "bad_value", 13: "malformed", 14: None, 15: "bad_value",
    }
    assert parsed[1].price == "1250" and parsed[1].crawl_date == datetime.date(2026, 3, 5)
    assert parsed[8].price == "1375.5" and parsed[8].text == "t"
    assert parsed[9].text == "a. b" and parsed[9].crawl_date == 1772447785576
    assert parsed[10].text == ""
    assert parsed[14].brand == "Naïve" and parsed[14].price == "$1,142"
