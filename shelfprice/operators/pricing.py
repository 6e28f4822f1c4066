"""US-dollar facts and the brand pricing summary.

``facts_in_usd`` stacks the portals' facts with a portal label and converts each
price by its country's rate (currency is ignored; an unknown country gives NULL).
``pricing_summary`` groups them by day, country, gender, category, brand and portal.
Prices stay in decimals through the aggregation; only the outputs are doubles.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.functions.prices import exact_mean, to_usd

SUMMARY_KEYS = ["crawl_date", "country", "gender", "category", "brand", "portal"]
SUMMARY_COLUMNS = SUMMARY_KEYS + [
    "avg_price_usd", "max_price_usd", "min_price_usd", "stddev_price_usd", "count_products",
]
SUMMARY_DDL = (
    "crawl_date date, country string, gender string, category string, brand string, "
    "portal string, avg_price_usd double, max_price_usd double, min_price_usd double, "
    "stddev_price_usd double, count_products int"
)
USD_FACT_COLUMNS = [
    "portal", "crawl_date", "country", "product_id", "gender", "brand", "category", "price",
    "currency", "price_usd",
]


def stack_facts(facts: Mapping[str, DataFrame]) -> DataFrame:
    """Union the portals' facts by name, labelled with ``portal``, keeping all rows."""
    out = None
    for portal, frame in facts.items():
        labelled = frame.withColumn("portal", F.lit(portal))
        out = labelled if out is None else out.unionByName(labelled)
    return out


def usd_facts_exact(facts: Mapping[str, DataFrame], rates: DataFrame) -> DataFrame:
    """Stacked facts with ``usd``: the exact two-place decimal dollar price.

    ``rates`` is (country, units_per_usd), validated unique on country and small; the
    caller decides whether it is broadcast.
    """
    stacked = stack_facts(facts)
    joined = stacked.join(rates, "country", "left")
    return joined.withColumn("usd", to_usd(F.col("price"), F.col("units_per_usd"))).drop("units_per_usd")


def facts_in_usd(facts: Mapping[str, DataFrame], rates: DataFrame) -> DataFrame:
    """Analysis view: every fact row with portal label and ``price_usd`` (double)."""
    exact = usd_facts_exact(facts, rates)
    return exact.select(
        *[c for c in USD_FACT_COLUMNS if c != "price_usd"], F.col("usd").cast("double").alias("price_usd")
    )


def pricing_summary(usd_facts: DataFrame) -> DataFrame:
    """Summary rows from ``usd_facts_exact`` output; NULL keys form their own groups."""
    usd = F.col("usd")
    grouped = usd_facts.groupBy(*SUMMARY_KEYS).agg(
        F.sum(usd).alias("_sum"),
        F.count(usd).alias("_n"),
        F.max(usd).alias("_max"),
        F.min(usd).alias("_min"),
        F.stddev_samp(usd.cast("double")).alias("_sd"),
    )
    return grouped.select(
        *SUMMARY_KEYS,
        exact_mean(F.col("_sum"), F.col("_n")).alias("avg_price_usd"),
        F.col("_max").cast("double").alias("max_price_usd"),
        F.col("_min").cast("double").alias("min_price_usd"),
        F.round(F.col("_sd"), 2).alias("stddev_price_usd"),
        F.col("_n").cast("int").alias("count_products"),
    )


def ordered_summary(summary: DataFrame) -> DataFrame:
    """Present the summary ordered by its six keys, NULLs last."""
    return summary.orderBy(*[F.asc_nulls_last(k) for k in SUMMARY_KEYS])
