"""A hand-worked fixture: 25 listing rows and the summary they must give.

All rows, brands and prices below are made up for the test.
"""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from shelfprice.operators.dictionaries import literal_dictionary
from shelfprice.operators.facts import build_fact
from shelfprice.operators.pricing import SUMMARY_COLUMNS, ordered_summary, pricing_summary, usd_facts_exact
from shelfprice.settings import CATEGORY_ENTRIES, GENDER_ENTRIES, PORTAL_A, PORTAL_B
from shelfprice.sources.feed import STAGING_DDL
from shelfprice.sources.tables import Dictionaries

BRANDS = [
    ("Saint Laurent", "SAINT LAURENT", "Saint Laurent"),
    ("Gucci", "Gucci", "Gucci"),
    ("Coach", "Coach", "Coach"),
]
RATES = [("sa", Decimal("3.76")), ("ae", Decimal("3.67")), ("kw", Decimal("0.31")), ("qa", Decimal("3.64"))]

D22, D23 = datetime.date(2022, 10, 22), datetime.date(2022, 10, 23)
A_ROWS = [
    # crawl_date, country, id, gender, brand, category, price, currency
    (D22, "ae", "101", "Women", "SAINT LAURENT", "bags", "3,670", "AED"),
    (D22, "ae", "101", "Women", "SAINT LAURENT", "bags", "3670", "AED"),
    (D22, "ae", "102", "Women", "SAINT LAURENT", "bags", "7,340", "AED"),
    (D22, "ae", "103", "Women", "SAINT LAURENT", "bags", None, "AED"),
    (D22, "sa", "104", "Men", "Gucci", "shoes", "375.6", "SAR"),
    (D22, "sa", "104", "Men", "Gucci", "shoes", "376.4", "SAR"),
    (D22, "qa", None, "Men", "Coach", "clothing", "364", "QAR"),
    (D22, "bh", "105", "Men", "Coach", "clothing", "40", "BHD"),
    (D22, "ae", "106", "Kids", "Gucci", "shoes", "500", "AED"),
    (D22, "ae", "107", "Women", "Bottega Veneta", "bags", "9,000", "AED"),
    (D22, "ae", "108", "Women", "Gucci", "beauty", "200", "AED"),
    (D22, "ae", "109", "Women", None, "bags", "200", "AED"),
    (D23, "ae", "101", "Women", "SAINT LAURENT", "bags", "3,303", "AED"),
]
B_ROWS = [
    (1666396800000, "ae", "201", "women", "Saint Laurent", "Bags", "4,404", "AED"),
    (1666483199999, "ae", "201", "women", "Saint Laurent", "Bags", "4,404", "AED"),
    (1666483200000, "ae", "201", "women", "Saint Laurent", "Bags", "4,404", "AED"),
    (1666396800000, "kw", "202", "men", "Gucci", "Shoes", "$1,000", "$"),
    (1666396800000, "kw", "203", "men", "Gucci", "Shoes", "$66", "$66"),
    (1666396800000, "sa", "204", "women", "Prada", "Clothing", "752", "SAR"),
    (1666396800000, "sa", "205", "women", "Fendi", "Clothing", "1,504", None),
    (1666396800000, "ae", "item", "women", "Gucci", "Bags", "n/a", "AED"),
    (1666396800000, "ae", None, "women", "Gucci", "Bags", "100", "AED"),
    (1666396800000, "ae", "206", "women", "Gucci", "Bags", None, "AED"),
    (1666396800000, "ae", "207", "Women", "Gucci", "Bags", "100", "AED"),
    (1666396800000, "qa", "208", "men", "Coach", "Bags", "$322", "$"),
]

EXPECTED = [
    (D22, "ae", "women", "bags", "Saint Laurent", "portal_a", 1500.0, 2000.0, 1000.0, 707.11, 2),
    (D22, "ae", "women", "bags", "Saint Laurent", "portal_b", 1200.0, 1200.0, 1200.0, None, 1),
    (D22, "bh", "men", "clothing", "Coach", "portal_a", None, None, None, None, 0),
    (D22, "kw", "men", "shoes", "Gucci", "portal_b", 533.875, 1003.23, 64.52, 663.77, 2),
    (D22, "qa", "men", "bags", "Coach", "portal_b", 27.47, 27.47, 27.47, None, 1),
    (D22, "qa", "men", "clothing", "Coach", "portal_a", 100.0, 100.0, 100.0, None, 1),
    (D22, "sa", "men", "shoes", "Gucci", "portal_a", 100.0, 100.0, 100.0, 0.0, 2),
    (D22, "sa", "women", "clothing", None, "portal_b", 300.0, 400.0, 200.0, 141.42, 2),
    (D23, "ae", "women", "bags", "Saint Laurent", "portal_a", 900.0, 900.0, 900.0, None, 1),
    (D23, "ae", "women", "bags", "Saint Laurent", "portal_b", 1200.0, 1200.0, 1200.0, None, 1),
]


def _listings(spark, rows, portal):
    """Staged listings with the given columns set and every other column NULL."""
    kinds = dict(part.split(" ") for part in STAGING_DDL[portal].split(", "))
    names = ["crawl_date", "country", "portal_itemid", "gender", "brand", "category", "price", "currency"]
    given = spark.createDataFrame(rows, ", ".join(f"{n} {kinds[n]}" for n in names))
    return given.select(*[F.col(n) if n in names else F.lit(None).cast(k).alias(n) for n, k in kinds.items()])


@pytest.fixture()
def fixture(spark):
    dictionaries = Dictionaries(
        literal_dictionary(spark, BRANDS), literal_dictionary(spark, GENDER_ENTRIES), literal_dictionary(spark, CATEGORY_ENTRIES)
    )
    rates = spark.createDataFrame(RATES, "country string, units_per_usd decimal(6,2)").select(
        "country", F.col("units_per_usd").cast("decimal(12,6)").alias("units_per_usd")
    )
    a = _listings(spark, A_ROWS, "portal_a")
    b = _listings(spark, B_ROWS, "portal_b")
    return dictionaries, rates, a, b


def test_fact_counts(fixture):
    dictionaries, _, a, b = fixture
    assert build_fact(a, dictionaries, PORTAL_A).count() == 8
    assert build_fact(b, dictionaries, PORTAL_B).count() == 7


def test_golden_summary(spark, fixture):
    dictionaries, rates, a, b = fixture
    facts = {"portal_a": build_fact(a, dictionaries, PORTAL_A), "portal_b": build_fact(b, dictionaries, PORTAL_B)}
    rows = ordered_summary(pricing_summary(usd_facts_exact(facts, rates))).select(*SUMMARY_COLUMNS).collect()
    assert [tuple(r) for r in rows] == EXPECTED


def test_golden_summary_in_another_session_time_zone(spark, fixture):
    dictionaries, rates, a, b = fixture
    spark.conf.set("spark.sql.session.timeZone", "Asia/Dubai")
    try:
        facts = {"portal_a": build_fact(a, dictionaries, PORTAL_A), "portal_b": build_fact(b, dictionaries, PORTAL_B)}
        rows = ordered_summary(pricing_summary(usd_facts_exact(facts, rates))).select(*SUMMARY_COLUMNS).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [tuple(r) for r in rows] == EXPECTED


def test_repeated_dictionary_spelling_fails(spark, fixture):
    _, _, a, _ = fixture
    doubled = Dictionaries(
        literal_dictionary(spark, BRANDS + [("Gucci Two", "Gucci", "Gucci")]),
        literal_dictionary(spark, GENDER_ENTRIES),
        literal_dictionary(spark, CATEGORY_ENTRIES),
    )
    with pytest.raises(Exception, match="repeated key"):
        build_fact(a, doubled, PORTAL_A).collect()


def test_unparseable_kept_price_fails(spark, fixture):
    dictionaries, _, a, _ = fixture
    bad = a.withColumn("price", F.when(F.col("portal_itemid") == "102", F.lit("NaN")).otherwise(F.col("price")))
    with pytest.raises(Exception, match="unparseable price"):
        build_fact(bad, dictionaries, PORTAL_A).collect()


def test_duplicated_and_reordered_input_gives_same_summary(spark, fixture):
    dictionaries, rates, a, b = fixture
    def summary(x, y):
        facts = {"portal_a": build_fact(x, dictionaries, PORTAL_A), "portal_b": build_fact(y, dictionaries, PORTAL_B)}
        return [tuple(r) for r in ordered_summary(pricing_summary(usd_facts_exact(facts, rates))).select(*SUMMARY_COLUMNS).collect()]
    shuffled_a = a.unionByName(a).repartition(5).orderBy(F.rand(3))
    shuffled_b = b.unionByName(b).unionByName(b).repartition(3)
    assert summary(shuffled_a, shuffled_b) == summary(a, b) == EXPECTED
