"""How long products stay listed, allowing for those that are still on sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.functions.joins import null_safe_join

STOREFRONT = ["portal", "country"]
#: Days without a sighting after which a product counts as delisted.
GONE_DAYS = 7


def listing_lifetimes(facts: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the days that a storefront keeps a product listed.

    Products seen on a storefront's first crawl day are left out, as they may be older.  One last seen
    within ``GONE_DAYS`` before its latest crawl day counts as still listed for as long as it was
    seen.  One row per number of days at which some product was delisted.
    """
    dated = facts.filter("product_id is not null and crawl_date is not null")
    products = dated.groupBy(*STOREFRONT, "product_id").agg(F.min("crawl_date").alias("first"), F.max("crawl_date").alias("last"))
    crawls = dated.groupBy(*STOREFRONT).agg(F.min("crawl_date").alias("opened"), F.max("crawl_date").alias("latest"))
    spans = null_safe_join(products, crawls, STOREFRONT).filter("first > opened").select(
        *STOREFRONT,
        (F.date_diff("last", "first") + 1).alias("days_listed"),
        (F.date_diff("latest", "last") >= GONE_DAYS).alias("gone"),
    )
    by_days = spans.groupBy(*STOREFRONT, "days_listed").agg(
        F.count(F.lit(1)).alias("products"), F.count_if("gone").alias("delisted")
    )
    longer = Window.partitionBy(*STOREFRONT).orderBy(F.desc("days_listed"))
    ends = by_days.withColumn("at_risk", F.sum("products").over(longer)).filter("delisted > 0")
    shorter = Window.partitionBy(*STOREFRONT).orderBy("days_listed")
    return ends.select(
        *STOREFRONT, "days_listed", "at_risk", "delisted",
        F.product(1 - F.col("delisted") / F.col("at_risk")).over(shorter).alias("survival"),
    )
