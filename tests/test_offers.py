"""Product and size comparisons on made-up listings."""

import datetime
import re

import pytest

from shelfprice.operators import offers, sizes
from shelfprice.plans import offers as jobs
from shelfprice.plans.inputs import load_inputs

DAY, MILLIS = datetime.date(2026, 3, 2), 1772409600000
COLUMNS = "country string, portal_itemid string, product_name string, gender string, brand string, category string, price string, currency string, sizes array<struct<size: string, price: string, in_stock: boolean>>"


def listings(spark, brand):
    a = [
        (DAY, "sa", "a1", "Silk  Scarf", "Women", brand[0], "shoes", "376", "SAR", [("m", "376", True), ("M ", "752", None)]),
        (DAY, "sa", "a2", "SILK scarf", "Women", brand[0], "shoes", "752", "SAR", [("M", "n/a", False), (" ", "1", True)]),
        (DAY, "sa", "a3", "Only here", "Women", brand[0], "shoes", "10", "SAR", None),
        (DAY, "sa", None, "Silk Scarf", "Women", brand[0], "shoes", "1", "SAR", []),
    ]
    b = [(MILLIS, "sa", "b1", " silk scarf", "women", brand[1], "Shoes", "188", "SAR", [("M", None, True)])] * 2
    return {
        "portal_a": spark.createDataFrame(a, f"crawl_date date, {COLUMNS}"),
        "portal_b": spark.createDataFrame(b, f"crawl_date bigint, {COLUMNS}"),
    }


def prepared(spark, folder):
    inputs = load_inputs(spark, folder)
    row = inputs.dictionaries.brand.first()
    return listings(spark, (row["portal_a_value"], row["portal_b_value"])), inputs, row["canonical"]


def test_products_match_by_normalised_name(spark, sf001):
    rows, inputs, brand = prepared(spark, sf001)
    found = offers.product_overlap(offers.priced_products(rows, inputs.dictionaries, inputs.rates())).collect()
    assert [tuple(r) for r in found] == [(DAY, "sa", brand, "shoes", "silk scarf", 2, 1, 100.0, 50.0, 100.0, "portal_b")]


def test_sizes_count_products_once(spark, sf001):
    rows, inputs, brand = prepared(spark, sf001)
    found = offers.size_availability(rows, inputs.dictionaries, inputs.rates()).orderBy("portal").collect()
    assert [tuple(r) for r in found] == [
        (DAY, "sa", "women", "shoes", brand, "portal_a", "M", 2, 1, 0.5, 100.0, 100.0),
        (DAY, "sa", "women", "shoes", brand, "portal_b", "M", 1, 1, 1.0, None, None),
    ]


def test_names_are_normalised_once(spark, sf001):
    plan = jobs.portal_overlap(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    python = re.findall(r"ArrowEvalPython.*\n(.*)", plan)
    assert len(python) == 1 and "Aggregate [listed_name" in python[0]  # right above the distinct names


def test_larger_sizes_that_cost_more(spark, sf001):
    rows, inputs, brand = prepared(spark, sf001)
    made = {  # made-up sizes and prices
        "letters": [("s ", "100"), ("XL", "110"), ("M", "120"), ("m", "90"), ("XXS", None)],
        "numbers": [("IT 40", "$1,000"), ("it42", "1,500"), ("37.5", "10"), ("38", "10")],
        "cheaper": [("37.5", "10"), ("38", "9")],
        "other scales": [("S", "10"), ("40", "20"), ("IT 41", "30"), ("One Size", "40"), ("M", "0")],
    }
    template = rows["portal_a"].limit(1).drop("portal_itemid", "sizes")
    kind = "portal_itemid string, sizes array<struct<size: string, price: string, in_stock: boolean>>"
    own = spark.createDataFrame([(name, [(*o, True) for o in offered]) for name, offered in made.items()] * 2, kind)
    listings = {"portal_a": template.crossJoin(own), "portal_b": rows["portal_b"]}
    compared = sizes.compared_products(listings, inputs.dictionaries)
    found = {r["product_id"]: (r["compared_listings"], r["gap_listings"], r["max_gap_pct"]) for r in compared.collect()}
    assert found == {"letters": (1, 1, pytest.approx(100 * 20 / 90)), "numbers": (1, 1, 50.0), "cheaper": (1, 0, -10.0)}
    assert [tuple(r) for r in sizes.surcharging_brands(compared).collect()] == [("portal_a", brand, 3, 2)]
    assert jobs.product_size_gaps(spark, sf001).filter("max_gap_pct <= 0").count() == 0


def test_jobs_find_products_and_sizes_on_both_portals(spark, sf001):
    overlap = jobs.portal_overlap(spark, sf001).toPandas()
    assert len(overlap) and not overlap.duplicated(offers.PRODUCT_KEYS).any()
    sizes = jobs.size_availability(spark, sf001).toPandas()
    assert set(sizes["portal"]) == {"portal_a", "portal_b"} and (sizes["available_products"] <= sizes["products"]).all()
