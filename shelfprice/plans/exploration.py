"""Exploration jobs over the raw listings of both portals.

Portal B is profiled the way exploration cleans it: exact duplicate rows removed
first, and for frequency tables also rows without a currency.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.operators import profiling
from shelfprice.operators.dictionaries import top_values
from shelfprice.session import job_dir
from shelfprice.settings import BRAND_TOP_K, PORTAL_A, PORTAL_B, PROTOTYPE_BRANDS, PROTOTYPE_COUNTRIES
from shelfprice.sources.feed import inferred_fields
from shelfprice.sources.files import write_json_lines
from shelfprice.sources.tables import read_feed_lines, read_listings

PROFILED_COLUMNS = ["country", "gender", "category", "brand"]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def deduplicated_b(spark: SparkSession, source_dir: str) -> DataFrame:
    """Portal B's raw listings without exact duplicate rows (NULLs equal, lists by element)."""
    return read_listings(spark, source_dir, PORTAL_B).distinct()


def profiled_listings(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Rows that frequency tables count: all of A; B de-duplicated with a currency."""
    b = deduplicated_b(spark, source_dir).filter(F.col("currency").isNotNull())
    return {PORTAL_A.name: read_listings(spark, source_dir, PORTAL_A), PORTAL_B.name: b}


def dedupe_portal_b_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Portal B's raw listings with exact duplicate rows removed."""
    return deduplicated_b(spark, source_dir)


def listing_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of every column: all portal A rows, de-duplicated portal B rows."""
    return _union([
        profiling.null_profile(read_listings(spark, source_dir, PORTAL_A), PORTAL_A.name),
        profiling.null_profile(deduplicated_b(spark, source_dir), PORTAL_B.name),
    ])


def listing_duplicate_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct whole rows and repeats of each portal's raw listings."""
    return _union([profiling.duplicate_profile(read_listings(spark, source_dir, s), s.name) for s in (PORTAL_A, PORTAL_B)])


def url_repeat_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct URLs and repeated URLs of each portal's raw listings."""
    return _union([profiling.key_repeat_profile(read_listings(spark, source_dir, s), s.name, "url") for s in (PORTAL_A, PORTAL_B)])


def listing_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequencies of country, gender, category and brand per portal (NULLs left out)."""
    rows = profiled_listings(spark, source_dir)
    return _union([profiling.value_counts(frame, portal, PROFILED_COLUMNS) for portal, frame in rows.items()])


def per_country_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gender, category and brand frequencies as a mean over the storefront countries."""
    rows = profiled_listings(spark, source_dir)
    counts = _union([profiling.value_counts(f, p, ["gender", "category", "brand"]) for p, f in rows.items()])
    return profiling.per_country(counts)


def top_brands(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """Each portal's k most listed brands, ranked from 1."""
    rows = profiled_listings(spark, source_dir)
    ranked = []
    for portal, frame in rows.items():
        brands = profiling.value_counts(frame, portal, ["brand"]).select("portal", F.col("value").alias("brand"), "rows")
        ranked.append(profiling.top_k_by_rows(brands, "brand", k))
    return _union(ranked).select("portal", "rank", "brand", "rows")


def column_vocabulary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct gender and category spelling per portal, NULL included.

    Repeated rows cannot change a set of values, so portal B's are not removed first.
    """
    rows = {spec.name: read_listings(spark, source_dir, spec) for spec in (PORTAL_A, PORTAL_B)}
    rows[PORTAL_B.name] = rows[PORTAL_B.name].filter(F.col("currency").isNotNull())
    return _union([profiling.vocabulary(f, p, ["gender", "category"]) for p, f in rows.items()])


def _top_a_against_b(spark: SparkSession, source_dir: str, how: str, k: int = BRAND_TOP_K) -> DataFrame:
    top = top_values(read_listings(spark, source_dir, PORTAL_A), "brand", k)
    b_brands = profiled_listings(spark, source_dir)[PORTAL_B.name].filter(F.col("brand").isNotNull()).select("brand").distinct()
    return top.join(b_brands, "brand", how).select("brand", F.col("rank").alias("a_rank"))


def shared_top_brands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Portal A's top brands that portal B lists under the identical spelling."""
    return _top_a_against_b(spark, source_dir, "left_semi")


def missing_top_brands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Portal A's top brands that portal B does not list under the identical spelling."""
    return _top_a_against_b(spark, source_dir, "left_anti")


def listing_preview(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Each portal's k smallest distinct URLs in code-point order."""
    return _union([
        profiling.first_values(read_listings(spark, source_dir, s), "url", k).select(
            F.lit(s.name).alias("portal"), "rank", "url"
        )
        for s in (PORTAL_A, PORTAL_B)
    ])


def prototype_subset(frame: DataFrame, brands=PROTOTYPE_BRANDS, countries=PROTOTYPE_COUNTRIES) -> DataFrame:
    return frame.filter(F.col("brand").isin(*brands) & F.col("country").isin(*countries))


def prototype_subset_export(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Cut the prototyping subset of both portals, write it as JSON Lines, return B's."""
    target = target or job_dir(spark, "prototype_subset_export", fresh=True)
    subsets = {s.name: prototype_subset(read_listings(spark, source_dir, s)) for s in (PORTAL_A, PORTAL_B)}
    for portal, frame in subsets.items():
        write_json_lines(frame, f"{target}/{portal}")
    return subsets[PORTAL_B.name]


def explore_raw_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw feed lines with columns and types inferred from all of them, so new crawler fields show up.

    Each row names its feed, file and line.  Lines that are no JSON object stay, in ``_corrupt_record``.
    """
    return inferred_fields(read_feed_lines(spark, source_dir).select("feed", "file_name", "line_no", "body"))
