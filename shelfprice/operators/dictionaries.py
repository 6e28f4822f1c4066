"""Name dictionaries: validation, lookups and derivation.

A dictionary maps each portal's spelling of a brand, gender or category to one
canonical name.  Joins use the portal columns, so a spelling listed twice would
count a listing twice; dictionaries are therefore validated before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfprice.settings import BRAND_ALIASES, BRAND_TOP_K, CATEGORY_ENTRIES, GENDER_ENTRIES
from shelfprice.sources.tables import Dictionaries

DICTIONARY_COLUMNS = ("canonical", "portal_a_value", "portal_b_value")
DICTIONARY_DDL = "canonical string, portal_a_value string, portal_b_value string"

#: Violations that an error message names.
LISTED_PROBLEMS = 20


class DictionaryError(ValueError):
    """A dictionary has NULL or repeated keys."""


def literal_dictionary(spark: SparkSession, entries) -> DataFrame:
    return spark.createDataFrame(list(entries), DICTIONARY_DDL)


def default_gender_dictionary(spark: SparkSession) -> DataFrame:
    return literal_dictionary(spark, GENDER_ENTRIES)


def default_category_dictionary(spark: SparkSession) -> DataFrame:
    return literal_dictionary(spark, CATEGORY_ENTRIES)


def key_violations(dictionaries: Dictionaries) -> DataFrame:
    """One row per (dictionary, column_name, value, problem) that breaks a key.

    ``problem`` is 'null' (value NULL, occurrences = number of NULLs) or 'duplicate'
    (a non-NULL value held more than once).  Clean dictionaries give no rows.
    """
    parts = []
    for name, frame in dictionaries.items():
        stacked = frame.select(
            F.explode(
                F.array(*[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                    for c in DICTIONARY_COLUMNS
                ])
            ).alias("cell")
        ).select(F.lit(name).alias("dictionary"), "cell.column_name", "cell.value")
        parts.append(stacked)
    cells = parts[0]
    for part in parts[1:]:
        cells = cells.unionByName(part)
    counted = cells.groupBy("dictionary", "column_name", "value").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    return counted.filter(F.col("value").isNull() | (F.col("occurrences") > 1)).select(
        "dictionary",
        "column_name",
        "value",
        F.when(F.col("value").isNull(), F.lit("null")).otherwise(F.lit("duplicate")).alias("problem"),
        "occurrences",
    )


def validate(dictionaries: Dictionaries) -> None:
    """Raise ``DictionaryError`` if any dictionary column holds a NULL or a repeat."""
    problems = key_violations(dictionaries).limit(LISTED_PROBLEMS + 1).collect()
    if problems:
        listed = "; ".join(
            f"{r.dictionary}.{r.column_name}={r.value!r} {r.problem} x{r.occurrences}" for r in problems[:LISTED_PROBLEMS]
        )
        listed += "; and more" if len(problems) > LISTED_PROBLEMS else ""
        raise DictionaryError(f"dictionary keys violated: {listed}")


def checked_lookup(dictionary: DataFrame, key: str, value: str = "canonical", label: str = "dictionary") -> DataFrame:
    """(key, value) pairs that fail the job if a key is repeated or a value missing.

    The check is part of the lookup's own plan, so it costs no separate job and runs
    before any row is joined.  The lookup carries no broadcast hint: the planner
    broadcasts it only when its estimated size is under the broadcast threshold and
    shuffles it otherwise.
    """
    per_key = F.count(F.lit(1)).over(Window.partitionBy(key))
    ok = F.col(value).isNotNull() & (per_key == 1)
    message = F.concat(F.lit(f"{label}: repeated key or missing value for "), F.coalesce(F.col(key), F.lit("NULL")))
    return dictionary.select(
        F.when(ok, F.col(key)).otherwise(F.raise_error(message)).alias(key), F.col(value)
    )


def stacked(dictionaries: Dictionaries) -> DataFrame:
    """All entries with a ``dictionary`` column: brand, gender, category."""
    out = None
    for name, frame in dictionaries.items():
        part = frame.select(F.lit(name).alias("dictionary"), *DICTIONARY_COLUMNS)
        out = part if out is None else out.unionByName(part)
    return out


def top_values(frame: DataFrame, column: str, k: int) -> DataFrame:
    """The k most frequent non-NULL values with ``rows`` and ``rank``.

    Ties are broken by the value in ascending code-point order.  The counts are a
    partial-then-final aggregate and the cut is a bounded top-k sort.
    """
    counts = frame.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    ordered = Window.orderBy(F.desc("rows"), F.col(column))
    top = counts.orderBy(F.desc("rows"), F.col(column)).limit(k)
    return top.withColumn("rank", F.row_number().over(ordered).cast("int"))


def brand_dictionary(
    listings_a: DataFrame,
    brand_set_b: DataFrame,
    k: int = BRAND_TOP_K,
    aliases: dict[str, str] | None = None,
) -> DataFrame:
    """Derive the brand dictionary from portal A's k most listed brands.

    Each taken brand is mapped through ``aliases`` (a brand without an alias maps to
    itself) and kept only if portal B lists the aliased spelling exactly.
    ``brand_set_b`` has one column ``brand``.
    """
    aliases = BRAND_ALIASES if aliases is None else aliases
    top = top_values(listings_a, "brand", k)
    alias_expr = F.col("brand")
    for old, new in aliases.items():
        alias_expr = F.when(F.col("brand") == F.lit(old), F.lit(new)).otherwise(alias_expr)
    aliased = top.select(F.col("brand").alias("portal_a_value"), alias_expr.alias("canonical"))
    known = brand_set_b.select(F.col("brand").alias("canonical")).distinct()
    kept = aliased.join(known, "canonical", "left_semi")
    return kept.select("canonical", "portal_a_value", F.col("canonical").alias("portal_b_value"))
