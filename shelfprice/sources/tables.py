"""Readers for the stored source tables of one source folder.

Every table is a Parquet dataset ``<source_dir>/<name>.parquet``.  Readers only
declare the scan; Catalyst prunes columns and pushes filters into it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.settings import PortalSpec

LISTING_TABLES = {"portal_a": "portal_a_listings", "portal_b": "portal_b_listings"}
DICTIONARY_NAMES = ("brand", "gender", "category")


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def read_listings(spark: SparkSession, source_dir: str, portal: str | PortalSpec) -> DataFrame:
    """Staged listings of one portal."""
    name = portal.name if isinstance(portal, PortalSpec) else portal
    return read_table(spark, source_dir, LISTING_TABLES[name])


def read_feed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "feed_lines")


def read_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Local currency units per US dollar by country."""
    return read_table(spark, source_dir, "fx_rates").select(
        "country", F.col("units_per_usd").cast("decimal(12,6)").alias("units_per_usd")
    )


@dataclass(frozen=True)
class Dictionaries:
    """The three name dictionaries, each (canonical, portal_a_value, portal_b_value)."""

    brand: DataFrame
    gender: DataFrame
    category: DataFrame

    def items(self):
        return (("brand", self.brand), ("gender", self.gender), ("category", self.category))


def read_dictionaries(spark: SparkSession, source_dir: str) -> Dictionaries:
    cols = ["canonical", "portal_a_value", "portal_b_value"]
    return Dictionaries(
        *(read_table(spark, source_dir, f"{name}_map").select(*cols) for name in DICTIONARY_NAMES)
    )
