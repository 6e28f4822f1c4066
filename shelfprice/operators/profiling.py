"""Exploration profiles of raw listings: NULLs, duplicates, frequencies, vocabularies.

Every profile is one or two aggregations with partial (map-side) aggregation, so a
hot value or a large group of identical rows is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.settings import STOREFRONT_COUNTRIES


def null_profile(frame: DataFrame, portal: str) -> DataFrame:
    """(portal, column_name, null_count, row_count) for every column, in one pass.

    An empty string or an empty list is a value, not a NULL.
    """
    columns = frame.columns
    totals = frame.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)],
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count")) for i, c in enumerate(columns)])
    )
    return totals.select(F.col("_rows").alias("row_count"), stacked.alias("p")).select(
        F.lit(portal).alias("portal"), "p.column_name", "p.null_count", "row_count"
    )


def duplicate_profile(frame: DataFrame, portal: str) -> DataFrame:
    """(portal, rows, distinct_rows, repeated_rows) over whole rows; NULLs equal."""
    groups = frame.groupBy(*frame.columns).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).select(
        F.lit(portal).alias("portal"), "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows")
    )


def key_repeat_profile(frame: DataFrame, portal: str, key: str = "url") -> DataFrame:
    """(portal, rows, distinct_<key>s, repeated_<key>s); NULL counts as one value."""
    groups = frame.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias(f"distinct_{key}s"),
    ).select(
        F.lit(portal).alias("portal"), "rows", f"distinct_{key}s",
        (F.col("rows") - F.col(f"distinct_{key}s")).alias(f"repeated_{key}s"),
    )


def _cells(frame: DataFrame, columns: list[str]) -> DataFrame:
    """One row per (column_name, value) cell of the given columns."""
    return frame.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])).alias("cell")
    ).select("cell.column_name", "cell.value")


def value_counts(frame: DataFrame, portal: str, columns: list[str]) -> DataFrame:
    """(portal, column_name, value, rows) for each non-NULL value; exact comparison."""
    return (
        _cells(frame, columns)
        .filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(portal).alias("portal"), "column_name", "value", "rows")
    )


def per_country(counts: DataFrame, countries: int = STOREFRONT_COUNTRIES) -> DataFrame:
    """Frequencies as a mean over the storefront countries."""
    return counts.select("portal", "column_name", "value", (F.col("rows") / F.lit(float(countries))).alias("per_country"))


def vocabulary(frame: DataFrame, portal: str, columns: list[str]) -> DataFrame:
    """(portal, column_name, value) for each distinct value, NULL included."""
    return _cells(frame, columns).distinct().select(F.lit(portal).alias("portal"), "column_name", "value")


def top_k_by_rows(counts: DataFrame, value: str, k: int) -> DataFrame:
    """The k values with most ``rows`` (ties by value ascending), ranked from 1.

    A distributed top-k (each task keeps its best k) followed by a rank over k rows.
    """
    best = counts.orderBy(F.desc("rows"), F.asc(value)).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("rows"), F.asc(value))).cast("int"))


def first_values(frame: DataFrame, column: str, k: int) -> DataFrame:
    """The k smallest distinct non-NULL values in code-point order with their rank."""
    smallest = frame.select(column).filter(F.col(column).isNotNull()).distinct().orderBy(column).limit(k)
    return smallest.withColumn("rank", F.row_number().over(Window.orderBy(column)).cast("int"))


def schema_profile(frame: DataFrame) -> DataFrame:
    """(column_name, data_type) of a DataFrame, for inferred reads."""
    spark = frame.sparkSession
    return spark.createDataFrame([(f.name, f.dataType.simpleString()) for f in frame.schema.fields], "column_name string, data_type string")
