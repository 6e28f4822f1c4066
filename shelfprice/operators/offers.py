"""Like-for-like comparisons below the level of brands: single products and sizes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.functions.prices import exact_mean, to_usd, whole_units
from shelfprice.functions.text import brand_normal_form
from shelfprice.operators.facts import cleaned_price, conform, eligible
from shelfprice.settings import PORTAL_A, PORTAL_B, PortalSpec
from shelfprice.sources.feed import snapshot_day
from shelfprice.sources.tables import Dictionaries

PRODUCT_KEYS = ["crawl_date", "country", "brand", "category", "product_name"]
SIZE_KEYS = ["crawl_date", "country", "gender", "category", "brand", "portal", "size"]


def mapped_listings(listings: DataFrame, dictionaries: Dictionaries, spec: PortalSpec) -> DataFrame:
    """Listings that reach the facts with a product id and a brand of the dictionary."""
    rows = conform(eligible(listings, spec), dictionaries, spec)
    return rows.filter(F.col("brand").isNotNull() & F.col("portal_itemid").isNotNull()).withColumn(
        "crawl_date", snapshot_day(spec, F.col("crawl_date"))
    )


def with_usd(rows: DataFrame, rates: DataFrame, spec: PortalSpec, fail: bool = True) -> DataFrame:
    """``rows`` with ``usd``, the dollar price that a fact of the row has."""
    price, _ = cleaned_price(spec, fail)
    return rows.join(rates, "country", "left").withColumn("usd", to_usd(whole_units(price), F.col("units_per_usd")))


def normal_names(listings: Mapping[str, DataFrame]) -> DataFrame:
    """(``listed_name``, ``product_name``): every distinct name on the portals and its normal form, without empty ones.

    Only distinct names pass through Python, however often they are listed.
    """
    names = None
    for frame in listings.values():
        own = frame.select(F.col("product_name").alias("listed_name"))
        names = own if names is None else names.union(own)
    names = names.filter(F.col("listed_name").isNotNull()).distinct()
    return names.withColumn("product_name", brand_normal_form(F.col("listed_name"), once=True)).filter("product_name != ''")


def priced_products(listings: Mapping[str, DataFrame], dictionaries: Dictionaries, rates: DataFrame) -> DataFrame:
    """Each product id's lowest dollar price by portal, day, country, brand, category and normalised name."""
    priced = None
    for spec in (PORTAL_A, PORTAL_B):
        rows = with_usd(mapped_listings(listings[spec.name], dictionaries, spec), rates, spec).filter("usd is not null")
        own = rows.groupBy(*PRODUCT_KEYS, "portal_itemid").agg(F.min("usd").alias("usd")).withColumn("portal", F.lit(spec.name))
        priced = own if priced is None else priced.unionByName(own)
    priced = priced.withColumnRenamed("product_name", "listed_name")
    return priced.join(normal_names(listings), "listed_name").drop("listed_name")


def by_portal() -> list[Column]:
    """Each portal's distinct ids and lowest price, for an aggregation of ``priced_products``."""

    def of(spec: PortalSpec, column: str) -> Column:
        return F.when(F.col("portal") == spec.name, F.col(column))

    ids = [F.count_distinct(of(s, "portal_itemid")).alias(f"{s.name}_ids") for s in (PORTAL_A, PORTAL_B)]
    return ids + [F.min(of(s, "usd")).cast("double").alias(f"{s.name}_usd") for s in (PORTAL_A, PORTAL_B)]


def product_overlap(priced: DataFrame) -> DataFrame:
    """Products that both portals price, by day, country, brand, category and normalised name.

    Each portal counts with its distinct ids and lowest price.
    """
    a, b = F.col("portal_a_usd"), F.col("portal_b_usd")
    both = priced.groupBy(*PRODUCT_KEYS).agg(*by_portal())
    return both.filter(a.isNotNull() & b.isNotNull()).select(
        "*", F.try_divide(100 * (a - b), b).alias("gap_pct"),
        F.when(a < b, PORTAL_A.name).when(b < a, PORTAL_B.name).otherwise("tie").alias("cheaper_portal"),
    )


def size_text(size: Column) -> Column:
    """A size in upper case without white space around it."""
    return F.regexp_replace(F.upper(size), r"(?U)^\s+|\s+$", "")


def size_availability(listings: Mapping[str, DataFrame], dictionaries: Dictionaries, rates: DataFrame) -> DataFrame:
    """Products listed, available and priced by size, for each group of the pricing summary.

    A product is available in a size if any of its offers is in stock, and counts with its
    lowest price that can be read.
    """
    offers = None
    for spec in (PORTAL_A, PORTAL_B):
        rows = mapped_listings(listings[spec.name], dictionaries, spec).withColumn("offer", F.explode("sizes"))
        size = size_text(F.col("offer.size"))
        rows = with_usd(rows.withColumns({"size": size, "price": F.col("offer.price")}), rates, spec, fail=False)
        rows = rows.filter("size != ''").withColumn("portal", F.lit(spec.name)).groupBy(*SIZE_KEYS, "portal_itemid").agg(
            F.bool_or(F.coalesce("offer.in_stock", F.lit(False))).alias("available"), F.min("usd").alias("usd")
        )
        offers = rows if offers is None else offers.unionByName(rows)
    return offers.groupBy(*SIZE_KEYS).agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if("available").alias("available_products"),
        (F.count_if("available") / F.count(F.lit(1))).alias("available_share"),
        F.min("usd").cast("double").alias("min_price_usd"),
        exact_mean(F.sum("usd"), F.count("usd")).alias("avg_price_usd"),
    )
