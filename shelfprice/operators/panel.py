"""Prices day by day over a steady set of products, although every crawl misses some pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.functions.prices import exact_mean

STOREFRONT = ["portal", "country"]
PRODUCT = [*STOREFRONT, "brand", "product_id"]


def daily_panel(usd_facts: DataFrame) -> DataFrame:
    """Every product's dollar price on every crawl day of its storefront from its first to its last price.

    A day without a price takes the latest earlier one; ``observed`` tells them apart.  Each observed price is
    repeated for the crawl days up to the next one, so no product's history is gathered anywhere.
    """
    priced = usd_facts.filter(F.col("usd").isNotNull()).dropna(subset=["brand", "product_id", "crawl_date"])
    days = priced.groupBy(*STOREFRONT).agg(F.collect_set("crawl_date").alias("days"))
    seen = priced.groupBy(*PRODUCT, "crawl_date").agg(F.min("usd").alias("usd"))
    following = F.lead("crawl_date").over(Window.partitionBy(*PRODUCT).orderBy("crawl_date"))
    held = seen.withColumn("until", F.coalesce(following, F.date_add("crawl_date", 1))).join(days, STOREFRONT)
    covered = F.filter("days", lambda day: (day >= F.col("crawl_date")) & (day < F.col("until")))
    return held.withColumn("day", F.explode(covered)).select(
        F.col("day").alias("crawl_date"), *PRODUCT, "usd", (F.col("day") == F.col("crawl_date")).alias("observed")
    )


def panel_means(panel: DataFrame) -> DataFrame:
    """Mean price per day, country, brand and portal over all products, and over those observed that day."""
    seen = F.when(F.col("observed"), F.col("usd"))
    return panel.groupBy("crawl_date", "country", "brand", "portal").agg(
        F.count(F.lit(1)).alias("products"),
        F.count(seen).alias("observed_products"),
        exact_mean(F.sum("usd"), F.count("usd")).alias("mean_price_usd"),
        exact_mean(F.sum(seen), F.count(seen)).alias("observed_mean_usd"),
    )
