"""Price distributions: exact and approximate quantiles, robust outliers, sketches.

Exact quantiles use ``percentile_disc``, which keeps a count per distinct value and
merges partial counts; a hot group costs its number of distinct prices, not rows.
Approximate versions are single-pass mergeable aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.functions.joins import null_safe_join


def nearest_rank_value(value: str, q: float) -> Column:
    """Smallest value whose running count reaches q * n (``percentile_disc``).

    The aggregate keeps a count per distinct value and merges partial counts, so a
    hot group costs its number of distinct values, not its rows.
    """
    return F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY `{value}`)")


def exact_quantiles(frame: DataFrame, keys: list[str], value: str = "price_usd") -> DataFrame:
    """n, p50 and p90 (nearest rank) of ``value`` per group; NULL keys form groups."""
    priced = frame.filter(F.col(value).isNotNull())
    return priced.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        nearest_rank_value(value, 0.5).alias("p50_usd"),
        nearest_rank_value(value, 0.9).alias("p90_usd"),
    )


def robust_outliers(frame: DataFrame, group: list[str], value: str = "price_usd", threshold: float = 6.0, min_rows: int = 5) -> DataFrame:
    """Rows whose distance to the group's lower median exceeds ``threshold`` MADs.

    Median and MAD are lower medians (nearest rank ceil(n/2)).  Groups with fewer
    than ``min_rows`` rows or a zero MAD flag nothing.
    """
    priced = frame.filter(F.col(value).isNotNull())
    medians = priced.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"), nearest_rank_value(value, 0.5).alias("group_median")
    )
    deviations = null_safe_join(priced.select(*group, value), medians, group).select(
        *group, F.abs(F.col(value) - F.col("group_median")).alias("dev")
    )
    mads = deviations.groupBy(*group).agg(nearest_rank_value("dev", 0.5).alias("mad"))
    stats = null_safe_join(medians, mads, group).filter((F.col("n") >= min_rows) & (F.col("mad") > 0))
    scored = null_safe_join(priced, stats, group).withColumn(
        "robust_score", F.abs(F.col(value) - F.col("group_median")) / F.col("mad")
    )
    return scored.filter(F.col("robust_score") > F.lit(threshold))


def approx_quantiles(frame: DataFrame, keys: list[str], value: str = "price_usd", accuracy: int = 10_000) -> DataFrame:
    """n, p50 and p90 per group in one pass; each estimate is an input value.

    With ``accuracy`` a, the rank error is at most n / a.
    """
    priced = frame.filter(F.col(value).isNotNull())
    out = priced.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, [0.5, 0.9], accuracy).alias("q"),
    )
    return out.select(*keys, "n", F.col("q")[0].alias("p50_usd"), F.col("q")[1].alias("p90_usd"))


def approx_distinct(frame: DataFrame, keys: list[str], value: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct ``value`` per group with a mergeable HLL sketch.

    Small groups stay in the sketch's exact list mode; larger ones have a relative
    standard error of about 1.04 / sqrt(2 ** lg_config_k).
    """
    keyed = frame.filter(F.col(value).isNotNull())
    return keyed.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_config_k)).cast("double").alias("approx_count")
    )


def heavy_hitters(frame: DataFrame, partition: str, value: str, min_share: float) -> DataFrame:
    """Values holding at least ``min_share`` of their partition's rows, with counts.

    Counts are partial-then-final aggregates, so the shuffle carries one row per
    (partition, value, task) regardless of how hot a value is.
    """
    counts = frame.groupBy(partition, value).agg(F.count(F.lit(1)).alias("rows"))
    totals = frame.groupBy(partition).agg(F.count(F.lit(1)).alias("total"))
    named = counts.filter(F.col(value).isNotNull()).join(totals, partition)
    return named.filter(F.col("rows") >= F.col("total") * F.lit(min_share)).select(
        partition, value, F.col("rows").cast("double").alias("approx_rows")
    )
