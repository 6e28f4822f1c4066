"""Jobs that compare single products and sizes across the portals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfprice.operators import matching, offers, responses, sizes
from shelfprice.plans.inputs import load_inputs
from shelfprice.session import job_dir
from shelfprice.settings import PORTALS
from shelfprice.sources.tables import read_table

LISTING_COLUMNS = [
    "crawl_date", "country", "portal_itemid", "product_name", "gender", "brand", "category", "price", "currency"
]


def _sized(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {spec.name: read_table(spark, source_dir, f"{spec.name}_sized_listings") for spec in PORTALS}


def _priced(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dollar prices of all named products, from the daily crawls and those that read sizes."""
    inputs, sized = load_inputs(spark, source_dir), _sized(spark, source_dir)
    listings = {
        spec.name: inputs.listings(spec).select(LISTING_COLUMNS).union(sized[spec.name].select(LISTING_COLUMNS))
        for spec in PORTALS
    }
    return offers.priced_products(listings, inputs.dictionaries, inputs.rates())


def portal_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price gap of every product that both portals list, per crawl day and country."""
    return offers.product_overlap(_priced(spark, source_dir))


def match_similar_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products that the portals probably both list, under names that differ."""
    return matching.similar_names(_priced(spark, source_dir))


def price_cut_responses(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Price cuts on products that both portals list, and how the other portal followed.

    The share of cuts that each portal followed is stored beside them, as ``followed_cuts``.
    """
    target = target or job_dir(spark, "price_cut_responses", fresh=True)
    responses.cut_responses(_priced(spark, source_dir)).write.mode("overwrite").parquet(f"{target}/cuts")
    cuts = spark.read.parquet(f"{target}/cuts")
    responses.followed_cuts(cuts).write.mode("overwrite").parquet(f"{target}/followed_cuts")
    return cuts


def size_availability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Availability and dollar prices by size, from the crawls that read sizes."""
    inputs = load_inputs(spark, source_dir)
    return offers.size_availability(_sized(spark, source_dir), inputs.dictionaries, inputs.rates())


def product_size_gaps(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Products whose larger sizes cost more, with the largest surcharge.

    How many of each brand's compared products have one is stored beside them, as ``brands``.
    """
    target = target or job_dir(spark, "product_size_gaps", fresh=True)
    compared = sizes.compared_products(_sized(spark, source_dir), load_inputs(spark, source_dir).dictionaries)
    compared.write.mode("overwrite").parquet(f"{target}/products")
    stored = spark.read.parquet(f"{target}/products")
    sizes.surcharging_brands(stored).write.mode("overwrite").parquet(f"{target}/brands")
    return stored.filter("gap_listings > 0")
