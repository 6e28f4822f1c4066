"""Surcharges for larger sizes of one product, as printed on its page."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.functions.prices import parse_price, strip_chars
from shelfprice.operators.offers import mapped_listings, size_text
from shelfprice.settings import PORTALS
from shelfprice.sources.tables import Dictionaries

LETTER_SIZES = ("XXS", "XS", "S", "M", "L", "XL", "XXL", "XXXL")
#: A number after text without digits, such as IT 40; the text names the scale.
NUMBER_SIZE = r"^([^0-9]*)([0-9]+(?:\.[0-9]+)?)$"


def size_scale(size: Column) -> Column:
    """Struct of the ``scale`` that a size belongs to and its ``place`` there; NULL for other sizes."""
    plain = F.regexp_replace(size, r"(?U)\s+", "")
    letter = F.array_position(F.array(*map(F.lit, LETTER_SIZES)), plain)
    number = F.regexp_extract(plain, NUMBER_SIZE, 2)
    kind = "decimal(20,4)"
    return F.when(letter > 0, F.struct(F.lit("letters").alias("scale"), letter.cast(kind).alias("place"))).when(
        number != "",
        F.struct(F.concat(F.lit("numbers "), F.regexp_extract(plain, NUMBER_SIZE, 1)).alias("scale"), number.try_cast(kind).alias("place")),
    )


def _priced_sizes(offers: Column) -> Column:
    """The sizes of one page that have a scale and a price above 0, each with its lowest price."""

    def offer(x: Column) -> Column:
        size = size_text(x["size"])
        price = parse_price(strip_chars(x["price"], ",$"), fail=False)
        return F.struct(size.alias("size"), size_scale(size).alias("at"), price.alias("price"))

    some = F.filter(F.transform(offers, offer), lambda x: (x["price"] > 0) & x["at"]["place"].isNotNull())
    return F.filter(some, lambda x: ~F.exists(some, lambda y: (y["size"] == x["size"]) & (y["price"] < x["price"])))


def _pairs(sizes: Column, value) -> Column:
    """Largest ``value(larger, smaller)`` over all pairs of sizes on one scale; NULL without a pair."""

    def below(x: Column) -> Column:
        smaller = F.filter(sizes, lambda y: (y["at"]["scale"] == x["at"]["scale"]) & (y["at"]["place"] < x["at"]["place"]))
        return F.array_max(F.transform(smaller, lambda y: value(x, y)))

    return F.array_max(F.transform(sizes, below))


def compared_products(listings: Mapping[str, DataFrame], dictionaries: Dictionaries) -> DataFrame:
    """Products with a page that prices two sizes of one scale: portal, brand, product id, and their gaps.

    ``compared_listings`` counts the days and countries of such pages, ``gap_listings`` those on which a
    larger size costs more than a smaller one, and ``max_gap_pct`` is the largest such surcharge.
    """
    both = None
    for spec in PORTALS:
        rows = mapped_listings(listings[spec.name], dictionaries, spec).select(
            F.lit(spec.name).alias("portal"), "brand", F.col("portal_itemid").alias("product_id"), "crawl_date", "country",
            _priced_sizes(F.col("sizes")).alias("priced"),
        )
        both = rows if both is None else both.unionByName(rows)
    gap = _pairs(F.col("priced"), lambda x, y: 100 * (x["price"] - y["price"]).cast("double") / y["price"].cast("double"))
    pages = both.withColumn("gap_pct", gap).filter("gap_pct is not null")
    listing = F.struct("crawl_date", "country")
    return pages.groupBy("portal", "brand", "product_id").agg(
        F.count_distinct(listing).alias("compared_listings"),
        F.count_distinct(F.when(F.col("gap_pct") > 0, listing)).alias("gap_listings"),
        F.max("gap_pct").alias("max_gap_pct"),
    )


def surcharging_brands(compared: DataFrame) -> DataFrame:
    """Per brand and portal: compared products, and those whose larger sizes cost more."""
    return compared.groupBy("portal", "brand").agg(
        F.count(F.lit(1)).alias("compared_products"), F.count_if(F.col("gap_listings") > 0).alias("products_with_gap")
    )
