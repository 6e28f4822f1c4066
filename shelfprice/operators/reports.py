"""Reports over the US-dollar facts and the pricing summary.

Portal comparisons use conditional aggregation (one pass, one shuffle per key
set) instead of pivots or self-joins.  Means are exact decimal sums over counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.functions.prices import exact_mean, rounded_mean
from shelfprice.functions.text import discount_percent
from shelfprice.operators.pricing import SUMMARY_KEYS

PORTAL_A_NAME, PORTAL_B_NAME = "portal_a", "portal_b"


def _for(portal: str, value: Column) -> Column:
    return F.when(F.col("portal") == F.lit(portal), value)


def portal_means(usd_exact: DataFrame) -> DataFrame:
    """Each portal's rounded mean price per day, country and brand; NULL for a portal without prices."""
    priced = usd_exact.filter(F.col("brand").isNotNull() & F.col("usd").isNotNull())
    means = (
        rounded_mean(F.sum(_for(portal, F.col("usd"))), F.count(_for(portal, F.col("usd")))).alias(f"{portal}_mean_usd")
        for portal in (PORTAL_A_NAME, PORTAL_B_NAME)
    )
    return priced.groupBy("crawl_date", "country", "brand").agg(*means)


def cheaper_portal(a: Column, b: Column) -> Column:
    return F.when(a < b, F.lit(PORTAL_A_NAME)).when(b < a, F.lit(PORTAL_B_NAME)).otherwise(F.lit("tie"))


def cheapest_portal(usd_exact: DataFrame) -> DataFrame:
    """Per day, country and brand priced by both portals: rounded means and the cheaper one."""
    a, b = F.col("portal_a_mean_usd"), F.col("portal_b_mean_usd")
    both = portal_means(usd_exact).filter(a.isNotNull() & b.isNotNull())
    return both.withColumn("cheapest_portal", cheaper_portal(a, b))


def catalogue_size(summary: DataFrame) -> DataFrame:
    """Per day, country and brand: each portal's priced product count, 0 when absent."""
    named = summary.filter(F.col("brand").isNotNull())
    sizes = named.groupBy("crawl_date", "country", "brand").agg(
        F.coalesce(F.sum(_for(PORTAL_A_NAME, F.col("count_products"))), F.lit(0)).cast("long").alias("portal_a_products"),
        F.coalesce(F.sum(_for(PORTAL_B_NAME, F.col("count_products"))), F.lit(0)).cast("long").alias("portal_b_products"),
    )
    return sizes.withColumn("b_minus_a", F.col("portal_b_products") - F.col("portal_a_products"))


def daily_summary_change(summary: DataFrame) -> DataFrame:
    """Each summary row beside its group's previous crawl day."""
    group = [k for k in SUMMARY_KEYS if k != "crawl_date"]
    w = Window.partitionBy(*group).orderBy("crawl_date")
    prev = summary.select(
        "*",
        F.lag("crawl_date").over(w).alias("prev_crawl_date"),
        F.lag("avg_price_usd").over(w).alias("prev_avg_price_usd"),
        F.lag("count_products").over(w).alias("prev_count_products"),
    )
    return prev.select(
        *SUMMARY_KEYS,
        "prev_crawl_date",
        "avg_price_usd",
        "prev_avg_price_usd",
        (F.col("avg_price_usd") - F.col("prev_avg_price_usd")).alias("avg_change"),
        "count_products",
        "prev_count_products",
        (F.col("count_products") - F.col("prev_count_products")).cast("int").alias("count_change"),
    )


def product_discounts(reaching: DataFrame) -> DataFrame:
    """Largest discount percent per (crawl_date, country, brand, portal, product_id).

    ``reaching`` holds listing rows that reach the facts with a mapped brand, with
    ``price_discount`` and ``sold_out`` carried along.
    """
    keyed = reaching.filter(F.col("brand").isNotNull() & F.col("product_id").isNotNull())
    return keyed.groupBy("crawl_date", "country", "brand", "portal", "product_id").agg(
        F.max(discount_percent(F.col("price_discount"))).alias("discount_pct"),
        F.max(F.coalesce(F.col("sold_out"), F.lit(False))).alias("sold_out"),
    )


def discount_profile(per_product: DataFrame) -> DataFrame:
    """Products, products on sale, mean and deepest discount per day, country, brand, portal."""
    on_sale = F.col("discount_pct") > 0
    return per_product.groupBy("crawl_date", "country", "brand", "portal").agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(on_sale).alias("on_sale_products"),
        F.avg(F.when(on_sale, F.col("discount_pct"))).alias("avg_discount_pct"),
        F.max(F.when(on_sale, F.col("discount_pct"))).cast("int").alias("max_discount_pct"),
    )


def sold_out_share(per_product: DataFrame) -> DataFrame:
    """Share of listed products that are sold out per day, country, brand and portal."""
    grouped = per_product.groupBy("crawl_date", "country", "brand", "portal").agg(
        F.count(F.lit(1)).alias("listed_products"),
        F.count_if(F.col("sold_out")).alias("sold_out_products"),
    )
    return grouped.withColumn("sold_out_share", F.col("sold_out_products") / F.col("listed_products"))


def discount_depth_histogram(per_product: DataFrame) -> DataFrame:
    """On-sale product-days per portal and country in ten-point discount bands."""
    on_sale = per_product.filter(F.col("discount_pct") > 0)
    band = (F.floor(F.col("discount_pct") / 10) * 10).cast("int")
    return on_sale.groupBy("portal", "country", band.alias("bucket_start")).agg(F.count(F.lit(1)).alias("product_days"))


def distinct_product_catalogue(facts: DataFrame) -> DataFrame:
    """Fact rows and true distinct products per summary group."""
    return facts.groupBy(*SUMMARY_KEYS).agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_distinct("product_id").alias("distinct_products"),
    )


def summary_rollup(summary: DataFrame) -> DataFrame:
    """Per day and portal: totals by country, by brand and for the whole portal.

    One grouping-sets aggregation over the summary; ``grouping_id`` tells the
    levels apart, so a NULL country in the data stays a group of its own.
    """
    weighted = F.when(F.col("count_products") > 0, F.col("avg_price_usd") * F.col("count_products"))
    rolled = summary.groupingSets(
        [["crawl_date", "portal", "country"], ["crawl_date", "portal", "brand"], ["crawl_date", "portal"]],
        "crawl_date", "portal", "country", "brand",
    ).agg(
        F.grouping_id().alias("_gid"),
        F.coalesce(F.sum("count_products"), F.lit(0)).cast("long").alias("products"),
        F.sum(weighted).alias("_weighted"),
    )
    level = F.when(F.col("_gid") == 1, F.lit("country")).when(F.col("_gid") == 2, F.lit("brand")).otherwise(F.lit("portal"))
    return rolled.select(
        "crawl_date", "portal", level.alias("level"), "country", "brand", "products",
        F.when(F.col("products") > 0, F.col("_weighted") / F.col("products")).alias("mean_price_usd"),
    )


def brand_price_gap(usd_exact: DataFrame) -> DataFrame:
    """Over all days: each portal's mean dollar price per country and brand and the gap."""
    priced = usd_exact.filter(F.col("brand").isNotNull() & F.col("usd").isNotNull())
    sums = priced.groupBy("country", "brand").agg(
        F.sum(_for(PORTAL_A_NAME, F.col("usd"))).alias("a_sum"),
        F.count(_for(PORTAL_A_NAME, F.col("usd"))).alias("a_rows"),
        F.sum(_for(PORTAL_B_NAME, F.col("usd"))).alias("b_sum"),
        F.count(_for(PORTAL_B_NAME, F.col("usd"))).alias("b_rows"),
    ).filter((F.col("a_rows") > 0) & (F.col("b_rows") > 0))
    a = exact_mean(F.col("a_sum"), F.col("a_rows"))
    b = exact_mean(F.col("b_sum"), F.col("b_rows"))
    return sums.select(
        "country", "brand",
        a.alias("portal_a_mean_usd"),
        b.alias("portal_b_mean_usd"),
        F.try_divide(F.lit(100.0) * (a - b), b).alias("gap_pct"),
        "a_rows", "b_rows",
    )


PRICE_BANDS = (0, 100, 250, 500, 1000, 2500)


def price_band_histogram(usd_exact: DataFrame, bands=PRICE_BANDS) -> DataFrame:
    """Priced facts per portal and category in fixed dollar bands (lower bound)."""
    priced = usd_exact.filter(F.col("usd").isNotNull())
    band = F.lit(bands[0])
    for low in bands[1:]:
        band = F.when(F.col("usd") >= F.lit(low), F.lit(low)).otherwise(band)
    return priced.groupBy("portal", "category", band.cast("int").alias("band_low")).agg(F.count(F.lit(1)).alias("facts"))


def country_price_spread(usd_exact: DataFrame) -> DataFrame:
    """Per day, portal, category and brand: cheapest and dearest country by mean price."""
    priced = usd_exact.filter(F.col("brand").isNotNull() & F.col("category").isNotNull() & F.col("usd").isNotNull())
    keys = ["crawl_date", "portal", "category", "brand"]
    means = priced.groupBy(*keys, "country").agg(
        exact_mean(F.sum("usd"), F.count("usd")).alias("mean")
    )
    spread = means.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("countries"),
        F.min(F.struct(F.col("mean"), F.col("country"))).alias("low"),
        F.min(F.struct((-F.col("mean")).alias("neg"), F.col("country"))).alias("high"),
    ).filter(F.col("countries") >= 2)
    return spread.select(
        *keys, "countries",
        F.col("low.country").alias("cheapest_country"),
        F.col("high.country").alias("dearest_country"),
        F.col("low.mean").alias("min_mean_usd"),
        (-F.col("high.neg")).alias("max_mean_usd"),
        F.try_divide(F.lit(100.0) * (-F.col("high.neg") - F.col("low.mean")), F.col("low.mean")).alias("spread_pct"),
    )


def week_start(day: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(day, ((F.dayofweek(day) + 5) % 7).cast("int"))


def weekly_brand_prices(usd_exact: DataFrame) -> DataFrame:
    """Priced facts rolled up to calendar weeks per country, brand and portal."""
    priced = usd_exact.filter(F.col("usd").isNotNull())
    return priced.groupBy(week_start(F.col("crawl_date")).alias("week_start"), "country", "brand", "portal").agg(
        F.count_distinct("crawl_date").alias("crawl_days"),
        F.count(F.lit(1)).alias("priced_facts"),
        exact_mean(F.sum("usd"), F.count("usd")).alias("mean_price_usd"),
        F.count_distinct("product_id").alias("distinct_products"),
    )


def summary_reconciliation(usd_exact: DataFrame, summary: DataFrame) -> DataFrame:
    """Per portal: fact and summary counts must balance and min <= avg <= max hold."""
    facts = usd_exact.groupBy("portal").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count("usd").alias("priced_facts"),
    )
    ordered = (F.col("min_price_usd") <= F.col("avg_price_usd")) & (F.col("avg_price_usd") <= F.col("max_price_usd"))
    groups = summary.groupBy("portal").agg(
        F.count(F.lit(1)).alias("summary_groups"),
        F.coalesce(F.sum("count_products"), F.lit(0)).cast("long").alias("summary_count_sum"),
        F.count_if((F.col("count_products") > 0) & ~F.coalesce(ordered, F.lit(False))).alias("order_violations"),
    )
    joined = facts.join(groups, "portal", "full")
    return joined.select(
        "portal",
        F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows"),
        F.coalesce("priced_facts", F.lit(0)).cast("long").alias("priced_facts"),
        F.coalesce("summary_groups", F.lit(0)).cast("long").alias("summary_groups"),
        F.coalesce("summary_count_sum", F.lit(0)).cast("long").alias("summary_count_sum"),
        F.coalesce("order_violations", F.lit(0)).cast("long").alias("order_violations"),
    ).withColumn(
        "balanced", (F.col("priced_facts") == F.col("summary_count_sum")) & (F.col("order_violations") == 0)
    )
