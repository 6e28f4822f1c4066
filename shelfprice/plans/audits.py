"""Audit jobs: listing quality, dictionary keys, raw feed structure and volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.operators import audits
from shelfprice.operators.dictionaries import key_violations
from shelfprice.operators.distribution import heavy_hitters
from shelfprice.sources.tables import Dictionaries
from shelfprice.settings import PORTAL_A, PORTAL_B
from shelfprice.sources.feed import snapshot_day
from shelfprice.sources.tables import read_dictionaries, read_feed_lines, read_listings

SPECS = (PORTAL_A, PORTAL_B)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def _lookups(spark: SparkSession, source_dir: str) -> Dictionaries:
    return read_dictionaries(spark, source_dir)


def currency_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Currencies quoted per portal and country, and whether each is the local one."""
    return _union([audits.currency_forms(read_listings(spark, source_dir, s), s.name) for s in SPECS])


def unparsed_price_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw price texts that do not parse, and how many such rows would reach a fact build."""
    dictionaries = _lookups(spark, source_dir)
    return _union([audits.unparsed_prices(read_listings(spark, source_dir, s), dictionaries, s) for s in SPECS])


def unmapped_brand_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Brand spellings missing from the dictionary on otherwise qualifying rows."""
    dictionaries = _lookups(spark, source_dir)
    return _union([audits.unmapped_brands(read_listings(spark, source_dir, s), dictionaries, s) for s in SPECS])


def brand_alias_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Brand spellings that differ only by case, white space or Unicode form."""
    rows = _union([
        read_listings(spark, source_dir, s).filter(F.col("brand").isNotNull()).groupBy("brand")
        .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(s.name).alias("portal"), "brand", "rows")
        for s in SPECS
    ])
    return audits.alias_candidates(rows)


def daily_volume_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw crawl volume per portal, country and day, flagging drops below half."""
    volumes = _union([
        audits.volume_by_day(read_listings(spark, source_dir, s), s.name, snapshot_day(s, F.col("crawl_date")))
        for s in SPECS
    ])
    return audits.volume_monitor(volumes)


def dictionary_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL or repeated values in every column of the three dictionaries."""
    return key_violations(read_dictionaries(spark, source_dir))


def feed_schema_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inferred JSON field types and presence counts of each raw feed."""
    return audits.feed_field_profile(read_feed_lines(spark, source_dir))


def approx_top_brands(spark: SparkSession, source_dir: str, min_share: float = 0.01) -> DataFrame:
    """Brands holding at least one percent of a portal's listing rows."""
    rows = _union([read_listings(spark, source_dir, s).select(F.lit(s.name).alias("portal"), "brand") for s in SPECS])
    return heavy_hitters(rows, "portal", "brand", min_share)
