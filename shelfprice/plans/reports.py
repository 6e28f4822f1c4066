"""Report jobs over facts, US-dollar facts and the pricing summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.operators import distribution, history, reports
from shelfprice.operators.facts import conform, eligible
from shelfprice.operators.pricing import pricing_summary, stack_facts
from shelfprice.plans import history_store
from shelfprice.plans.inputs import Inputs, load_inputs
from shelfprice.session import job_dir
from shelfprice.settings import PORTAL_A, PORTAL_B
from shelfprice.sources.feed import snapshot_day


def reaching_listings(inputs: Inputs) -> DataFrame:
    """Listing rows that reach either portal's facts, with discount and availability.

    Same filters and exact dictionary matches as the fact builds; columns crawl_date
    (snapshot day), country, brand (canonical), portal, product_id, price_discount,
    sold_out.
    """
    out = None
    for spec in (PORTAL_A, PORTAL_B):
        mapped = conform(eligible(inputs.listings(spec), spec), inputs.dictionaries, spec)
        part = mapped.select(
            snapshot_day(spec, F.col("crawl_date")).alias("crawl_date"),
            "country", "brand", F.lit(spec.name).alias("portal"),
            F.col("portal_itemid").alias("product_id"), "price_discount", "sold_out",
        )
        out = part if out is None else out.unionByName(part)
    return out


def _usd(spark: SparkSession, source_dir: str) -> tuple[Inputs, DataFrame]:
    inputs = load_inputs(spark, source_dir)
    return inputs, inputs.usd_exact()


def _usd_double(usd_exact: DataFrame) -> DataFrame:
    return usd_exact.withColumn("price_usd", F.col("usd").cast("double"))


def _summary(inputs: Inputs) -> DataFrame:
    return pricing_summary(inputs.usd_exact())


def cheapest_portal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which portal is cheaper per brand, country and day, where both price it."""
    _, usd = _usd(spark, source_dir)
    return reports.cheapest_portal(usd)


def catalogue_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each portal's priced product count per brand, country and day (0 when absent)."""
    return reports.catalogue_size(_summary(load_inputs(spark, source_dir)))


def daily_summary_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summary rows beside their group's previous crawl day and the changes."""
    return reports.daily_summary_change(_summary(load_inputs(spark, source_dir)))


def discount_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products on sale and discount depth per brand, portal, country and day."""
    return reports.discount_profile(reports.product_discounts(reaching_listings(load_inputs(spark, source_dir))))


def sold_out_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of listed products that are sold out per brand, portal, country and day."""
    return reports.sold_out_share(reports.product_discounts(reaching_listings(load_inputs(spark, source_dir))))


def discount_depth_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-sale product-days per portal and country in ten-point discount bands."""
    per_product = reports.product_discounts(reaching_listings(load_inputs(spark, source_dir)))
    return reports.discount_depth_histogram(per_product)


def sale_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product's runs of discounted crawl days with the depth reached."""
    per_product = reports.product_discounts(reaching_listings(load_inputs(spark, source_dir)))
    return history.sale_periods(per_product)


def distinct_product_catalogue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows and true distinct products per summary group."""
    return reports.distinct_product_catalogue(stack_facts(load_inputs(spark, source_dir).facts()))


def summary_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-country, per-brand and whole-portal totals per day from the summary."""
    return reports.summary_rollup(_summary(load_inputs(spark, source_dir)))


def brand_price_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much dearer portal A is than portal B per brand and country, all days."""
    _, usd = _usd(spark, source_dir)
    return reports.brand_price_gap(usd)


def price_band_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Priced facts per portal and category in fixed US-dollar bands."""
    _, usd = _usd(spark, source_dir)
    return reports.price_band_histogram(usd)


def country_price_spread(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cheapest and dearest country per brand, category, portal and day."""
    _, usd = _usd(spark, source_dir)
    return reports.country_price_spread(usd)


def weekly_brand_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Priced facts rolled up to calendar weeks per country, brand and portal."""
    _, usd = _usd(spark, source_dir)
    return reports.weekly_brand_prices(usd)


def summary_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per portal: summary counts balance against facts and min <= avg <= max."""
    inputs, usd = _usd(spark, source_dir)
    return reports.summary_reconciliation(usd, pricing_summary(usd))


def exact_price_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nearest-rank median and 90th percentile per day, country, category, brand, portal."""
    _, usd = _usd(spark, source_dir)
    keys = ["crawl_date", "country", "category", "brand", "portal"]
    return distribution.exact_quantiles(_usd_double(usd), keys)


def price_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Priced facts more than six MADs from their peer group's median."""
    _, usd = _usd(spark, source_dir)
    group = ["portal", "country", "category", "brand"]
    flagged = distribution.robust_outliers(_usd_double(usd), group)
    return flagged.select(*group, "crawl_date", "product_id", "price_usd", "group_median", "robust_score")


def approx_price_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-pass approximate median and 90th percentile per country, category, brand, portal."""
    _, usd = _usd(spark, source_dir)
    return distribution.approx_quantiles(_usd_double(usd), ["country", "category", "brand", "portal"])


def approx_distinct_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-estimated distinct products per day, country, brand and portal."""
    facts = stack_facts(load_inputs(spark, source_dir).facts())
    out = distribution.approx_distinct(facts, ["crawl_date", "country", "brand", "portal"], "product_id")
    return out.withColumnRenamed("approx_count", "approx_products")


def _merged_history(spark: SparkSession, source_dir: str, job: str, target: str | None) -> str:
    """Merge the source's crawl days into the stored product history; returns its folder."""
    store = target or job_dir(spark, job, fresh=True)
    history_store.merge_days(load_inputs(spark, source_dir).facts(), store)
    return store


def product_price_history(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Merge the source's days into the stored history; return price periods per product and storefront."""
    return history_store.price_history(spark, _merged_history(spark, source_dir, "product_price_history", target))


def product_price_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every observed daily price change of a product with the relative change."""
    facts = stack_facts(load_inputs(spark, source_dir).facts())
    return history.price_changes(history.daily_prices(facts))


def latest_product_state(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Merge the source's days into the stored history; return every product's current state per storefront."""
    return history_store.product_state(spark, _merged_history(spark, source_dir, "latest_product_state", target))


def new_and_delisted_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products appearing and disappearing between a storefront's consecutive days."""
    return history.arrivals_and_departures(stack_facts(load_inputs(spark, source_dir).facts()))


def brand_price_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chained matched-product daily price index per brand, portal and country."""
    return history.brand_price_index(stack_facts(load_inputs(spark, source_dir).facts()))


def daily_price_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily markdown monitor: products raised, cut or unchanged per portal and country."""
    facts = stack_facts(load_inputs(spark, source_dir).facts())
    return history.daily_price_moves(history.daily_prices(facts))
