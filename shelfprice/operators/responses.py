"""Which portal follows the other's price cuts, on products that both list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.settings import PORTAL_A, PORTAL_B

PRODUCT = ["country", "brand", "category", "product_name"]
#: A cut leaves at most this percentage of the previous price.
CUT_TO_PCT = 95
RESPONSE_DAYS = 14


def cut_responses(priced: DataFrame) -> DataFrame:
    """One row per price cut, with the other portal's first cut within ``RESPONSE_DAYS`` days after it.

    ``priced`` has a row per product id, portal and day; a portal's price is the lowest of a day.  Both
    portals' prices of a product form one series, in which a window looks ahead for the response.
    """
    daily = priced.groupBy(*PRODUCT, "portal", "crawl_date").agg(F.min("usd").alias("usd"))
    own = Window.partitionBy(*PRODUCT, "portal").orderBy("crawl_date")
    whole = Window.partitionBy(*PRODUCT)
    on = {spec.name: F.col("portal") == spec.name for spec in (PORTAL_A, PORTAL_B)}
    on_both = F.bool_or(on[PORTAL_A.name]).over(whole) & F.bool_or(on[PORTAL_B.name]).over(whole)
    before, usd = F.col("before"), F.col("usd")
    cut_pct = F.lit(100.0) * (before - usd).cast("double") / before.cast("double")
    prices = daily.select("*", F.lag("usd").over(own).alias("before"), on_both.alias("on_both")).filter("on_both")
    cuts = prices.filter((before > 0) & (usd * 100 <= before * CUT_TO_PCT)).withColumn("cut_pct", cut_pct)

    ahead = Window.partitionBy(*PRODUCT).orderBy(F.unix_date("crawl_date")).rangeBetween(1, RESPONSE_DAYS)

    def first_of(portal: str) -> Column:
        return F.min(F.when(on[portal], F.struct("crawl_date", "cut_pct"))).over(ahead)

    response = F.when(on[PORTAL_A.name], first_of(PORTAL_B.name)).otherwise(first_of(PORTAL_A.name))
    return cuts.withColumn("response", response).select(
        *PRODUCT, "portal", "crawl_date", "cut_pct",
        F.col("response.crawl_date").alias("response_date"),
        F.col("response.cut_pct").alias("response_pct"),
        F.date_diff(F.col("response.crawl_date"), F.col("crawl_date")).alias("response_days"),
    )


def followed_cuts(cuts: DataFrame) -> DataFrame:
    """Per portal: the other portal's cuts, how many of them it followed, their share and the mean delay."""
    follower = F.when(F.col("portal") == PORTAL_A.name, PORTAL_B.name).otherwise(PORTAL_A.name)
    return cuts.groupBy(follower.alias("portal")).agg(
        F.count(F.lit(1)).alias("others_cuts"),
        F.count("response_date").alias("followed"),
        (F.count("response_date") / F.count(F.lit(1))).alias("followed_share"),
        F.avg("response_days").alias("mean_response_days"),
    )
