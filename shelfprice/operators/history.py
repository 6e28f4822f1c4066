"""Product histories across crawl days: prices, periods, arrivals and indexes.

A product is (portal, country, product_id).  Every history starts from one row per
product and crawl day, so per-product windows cover at most one row per day; the
day-level joins are equi-joins on the product key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.functions.joins import null_safe_join

PRODUCT = ["portal", "country", "product_id"]


def daily_prices(facts: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Smallest fact price per product (and extra keys) and crawl day."""
    keys = PRODUCT + (extra_keys or []) + ["crawl_date"]
    priced = facts.filter(F.col("product_id").isNotNull() & F.col("price").isNotNull())
    return priced.groupBy(*keys).agg(F.min("price").alias("price"))


def price_periods(daily: DataFrame) -> DataFrame:
    """Runs of consecutive observed days at an unchanged price, per product.

    Days without an observation do not break a run; a price change does.
    """
    w = Window.partitionBy(*PRODUCT).orderBy("crawl_date")
    marked = daily.withColumn(
        "_new", F.coalesce(F.col("price") != F.lag("price").over(w), F.lit(True)).cast("int")
    ).withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    runs = marked.groupBy(*PRODUCT, "_run").agg(
        F.first("price").alias("price"),
        F.min("crawl_date").alias("valid_from"),
        F.max("crawl_date").alias("valid_to"),
        F.count(F.lit(1)).alias("observed_days"),
    )
    latest = Window.partitionBy(*PRODUCT)
    return runs.select(
        *PRODUCT, "valid_from", "valid_to", F.col("price").cast("int").alias("price"), "observed_days",
        (F.col("valid_to") == F.max("valid_to").over(latest)).alias("is_current"),
    )


def price_changes(daily: DataFrame) -> DataFrame:
    """Each observed day whose daily price differs from the product's previous day."""
    w = Window.partitionBy(*PRODUCT).orderBy("crawl_date")
    paired = daily.select(
        *PRODUCT, "crawl_date", "price",
        F.lag("crawl_date").over(w).alias("prev_crawl_date"),
        F.lag("price").over(w).alias("prev_price"),
    )
    changed = paired.filter(F.col("prev_price").isNotNull() & (F.col("price") != F.col("prev_price")))
    return changed.select(
        *PRODUCT, "crawl_date", "prev_crawl_date", F.col("prev_price").cast("int").alias("prev_price"),
        F.col("price").cast("int").alias("price"),
        F.try_divide(F.lit(100.0) * (F.col("price") - F.col("prev_price")), F.col("prev_price")).alias("change_pct"),
    )


def product_state(facts: DataFrame) -> DataFrame:
    """Current state per product: first and last day seen, price on the last day, days seen."""
    keyed = facts.filter(F.col("product_id").isNotNull())
    per_day = keyed.groupBy(*PRODUCT, "crawl_date").agg(F.min("price").alias("day_price"))
    return per_day.groupBy(*PRODUCT).agg(
        F.min("crawl_date").alias("first_crawl_date"),
        F.max("crawl_date").alias("last_crawl_date"),
        F.max_by("day_price", "crawl_date").cast("int").alias("last_price"),
        F.count(F.lit(1)).alias("days_seen"),
    )


def _with_previous_day(days: DataFrame, group: list[str]) -> DataFrame:
    """Attach the group's previous crawl day to each (group, crawl_date)."""
    w = Window.partitionBy(*group).orderBy("crawl_date")
    return days.withColumn("prev_crawl_date", F.lag("crawl_date").over(w))


def arrivals_and_departures(facts: DataFrame) -> DataFrame:
    """Per portal, country and crawl day after the first: products, new and delisted."""
    pair = ["portal", "country"]
    present = facts.filter(F.col("product_id").isNotNull()).select(*pair, "crawl_date", "product_id").distinct()
    days = _with_previous_day(present.select(*pair, "crawl_date").distinct(), pair)
    following = days.filter(F.col("prev_crawl_date").isNotNull()).select(
        *pair, F.col("prev_crawl_date").alias("crawl_date"), F.col("crawl_date").alias("next_crawl_date")
    )
    shifted = null_safe_join(present, following, pair + ["crawl_date"]).select(
        *pair, F.col("next_crawl_date").alias("crawl_date"), "product_id", F.lit(True).alias("_before")
    )
    now = present.withColumn("_now", F.lit(True))
    both = null_safe_join(now, shifted, pair + ["crawl_date", "product_id"], "full")
    counted = both.groupBy(*pair, "crawl_date").agg(
        F.count_if(F.col("_now").isNotNull()).alias("products"),
        F.count_if(F.col("_now").isNotNull() & F.col("_before").isNull()).alias("new_products"),
        F.count_if(F.col("_now").isNull() & F.col("_before").isNotNull()).alias("delisted_products"),
    )
    return null_safe_join(counted, days.filter(F.col("prev_crawl_date").isNotNull()), pair + ["crawl_date"]).select(
        *pair, "crawl_date", "prev_crawl_date", "products", "new_products", "delisted_products"
    )


def brand_price_index(facts: DataFrame) -> DataFrame:
    """Chained matched-product price index per portal, country and brand (100 at start).

    Between a brand's consecutive crawl days the ratio is the geometric mean of the
    price ratios of products priced on both days (1 when none); the index is the
    running product of ratios, computed as the exponential of a running sum of logs.
    """
    group = ["portal", "country", "brand"]
    named = facts.filter(F.col("brand").isNotNull())
    daily = daily_prices(named, ["brand"])
    days = _with_previous_day(daily.select(*group, "crawl_date").distinct(), group)
    current = null_safe_join(daily, days.filter(F.col("prev_crawl_date").isNotNull()), group + ["crawl_date"])
    previous = daily.select(
        *group, "product_id", F.col("crawl_date").alias("prev_crawl_date"), F.col("price").alias("prev_price")
    )
    matched = null_safe_join(current, previous, group + ["product_id", "prev_crawl_date"])
    ratios = matched.groupBy(*group, "crawl_date").agg(
        F.count(F.lit(1)).alias("matched_products"),
        F.avg(F.ln(F.try_divide(F.col("price"), F.col("prev_price")))).alias("log_ratio"),
    )
    chained = null_safe_join(days, ratios, group + ["crawl_date"], "left").select(
        *group, "crawl_date",
        F.coalesce("matched_products", F.lit(0)).cast("long").alias("matched_products"),
        F.coalesce("log_ratio", F.lit(0.0)).alias("log_ratio"),
    )
    running = Window.partitionBy(*group).orderBy("crawl_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return chained.select(
        *group, "crawl_date", "matched_products",
        (F.lit(100.0) * F.exp(F.sum("log_ratio").over(running))).alias("index_value"),
    )


def sale_periods(per_product: DataFrame) -> DataFrame:
    """Runs of consecutive observed days on which a product carried a discount.

    ``per_product`` is keyed by (crawl_date, country, brand, portal, product_id); a
    product observed under two brands on one day counts once, with its deepest
    discount.
    """
    per_product = per_product.groupBy(*PRODUCT, "crawl_date").agg(
        F.max("discount_pct").alias("discount_pct"), F.min("brand").alias("brand")
    )
    w = Window.partitionBy(*PRODUCT).orderBy("crawl_date")
    on_sale = F.coalesce(F.col("discount_pct") > 0, F.lit(False))
    marked = per_product.withColumn("_on", on_sale).withColumn(
        "_breaks", F.sum((~F.col("_on")).cast("int")).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    runs = marked.filter(F.col("_on")).groupBy(*PRODUCT, "_breaks").agg(
        F.min("brand").alias("brand"),
        F.min("crawl_date").alias("start_date"),
        F.max("crawl_date").alias("end_date"),
        F.count(F.lit(1)).alias("sale_days"),
        F.max("discount_pct").cast("int").alias("max_discount_pct"),
        F.min("discount_pct").cast("int").alias("min_discount_pct"),
    )
    return runs.select(*PRODUCT, "brand", "start_date", "end_date", "sale_days", "max_discount_pct", "min_discount_pct")


def daily_price_moves(daily: DataFrame) -> DataFrame:
    """Per portal, country and crawl day: products priced again, raised, cut, unchanged.

    A product counts on a day when it has a daily price there and on an earlier day;
    it is compared with its latest earlier observation.  ``mean_change_pct`` averages
    the relative change over raised and cut products (NULL when none moved).
    """
    w = Window.partitionBy(*PRODUCT).orderBy("crawl_date")
    paired = daily.select(*PRODUCT, "crawl_date", "price", F.lag("price").over(w).alias("prev_price"))
    seen = paired.filter(F.col("prev_price").isNotNull())
    change = F.try_divide(F.lit(100.0) * (F.col("price") - F.col("prev_price")), F.col("prev_price"))
    return seen.groupBy("portal", "country", "crawl_date").agg(
        F.count(F.lit(1)).alias("repriced_products"),
        F.count_if(F.col("price") > F.col("prev_price")).alias("raised"),
        F.count_if(F.col("price") < F.col("prev_price")).alias("cut"),
        F.count_if(F.col("price") == F.col("prev_price")).alias("unchanged"),
        F.avg(F.when(F.col("price") != F.col("prev_price"), change)).alias("mean_change_pct"),
    )


def daily_observations(facts: DataFrame) -> DataFrame:
    """One row per product and crawl day it was seen: the smallest price that day
    (NULL when every price was NULL).  The keyed store the histories derive from."""
    keyed = facts.filter(F.col("product_id").isNotNull())
    return keyed.groupBy(*PRODUCT, "crawl_date").agg(F.min("price").alias("price"))


def state_from_observations(observations: DataFrame) -> DataFrame:
    """Current product state from daily observations (as ``product_state``)."""
    return observations.groupBy(*PRODUCT).agg(
        F.min("crawl_date").alias("first_crawl_date"),
        F.max("crawl_date").alias("last_crawl_date"),
        F.max_by("price", "crawl_date").cast("int").alias("last_price"),
        F.count(F.lit(1)).alias("days_seen"),
    )


def periods_from_observations(observations: DataFrame) -> DataFrame:
    """Price periods from daily observations (as ``price_periods``)."""
    return price_periods(observations.filter(F.col("price").isNotNull()))
