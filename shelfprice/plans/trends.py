"""Jobs that follow products and price levels over the whole crawl period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfprice.operators import history, lifetimes, panel, premium, shifts
from shelfprice.operators.pricing import stack_facts
from shelfprice.plans.inputs import load_inputs
from shelfprice.session import job_dir


def listing_lifetimes(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long products stay listed on each storefront, allowing for those still on sale."""
    return lifetimes.listing_lifetimes(stack_facts(load_inputs(spark, source_dir).facts()))


def brand_price_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The days on which a brand's price level shifted lastingly, per portal and country."""
    return shifts.price_shifts(history.brand_price_index(stack_facts(load_inputs(spark, source_dir).facts())))


def like_for_like_premium(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much dearer portal A is per country and brand, net of assortment and crawl days."""
    return premium.like_for_like_premium(load_inputs(spark, source_dir).usd_exact())


def fill_crawl_gaps(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Daily mean prices over a steady set of products; their daily prices are stored by crawl day."""
    path = f"{target or job_dir(spark, 'fill_crawl_gaps', fresh=True)}/daily_prices"
    prices = panel.daily_panel(load_inputs(spark, source_dir).usd_exact())
    prices.hint("rebalance", "crawl_date").write.mode("overwrite").partitionBy("crawl_date").parquet(path)
    return panel.panel_means(spark.read.parquet(path))
