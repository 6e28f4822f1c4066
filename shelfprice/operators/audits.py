"""Audits of raw listings, dictionaries and feeds: what would break or skew the facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.functions.prices import NUMBER_PATTERN, is_dollar_quote, strip_chars
from shelfprice.functions.text import brand_normal_form
from shelfprice.operators.dictionaries import checked_lookup
from shelfprice.settings import LOCAL_CURRENCY, PortalSpec
from shelfprice.sources.feed import is_one_object, json_kind, strings_or_nulls, trimmed_body
from shelfprice.sources.tables import Dictionaries


def _matches(frame: DataFrame, dictionary: DataFrame, spec: PortalSpec, column: str) -> DataFrame:
    """Add ``_in_<column>``: whether the raw value is a portal spelling of the dictionary."""
    keys = checked_lookup(dictionary, spec.dictionary_column, label=f"{column} dictionary").select(
        F.col(spec.dictionary_column).alias(f"_key_{column}")
    )
    joined = frame.join(keys, frame[column] == keys[f"_key_{column}"], "left")
    return joined.withColumn(f"_in_{column}", F.col(f"_key_{column}").isNotNull()).drop(f"_key_{column}")


def with_match_flags(frame: DataFrame, dictionaries: Dictionaries, spec: PortalSpec) -> DataFrame:
    """Flags ``_in_gender``, ``_in_category``, ``_in_brand`` for exact dictionary matches."""
    out = frame
    for name in ("gender", "category", "brand"):
        out = _matches(out, getattr(dictionaries, name), spec, name)
    return out


def passes_filters(spec: PortalSpec) -> Column:
    cond = F.lit(True)
    for column in spec.required:
        cond = cond & F.col(column).isNotNull()
    cond = cond & F.col("gender").isin(*spec.genders) & F.col("category").isin(*spec.categories)
    for excluded in spec.excluded_ids:
        cond = cond & F.coalesce(F.col("portal_itemid") != F.lit(excluded), F.lit(False))
    return cond


def reaches_fact(spec: PortalSpec) -> Column:
    """Whether a flagged row reaches the portal's facts (inner joins need every match)."""
    cond = passes_filters(spec)
    if spec.dictionary_join == "inner":
        cond = cond & F.col("_in_gender") & F.col("_in_category") & F.col("_in_brand")
    return cond


def unparsed_prices(listings: DataFrame, dictionaries: Dictionaries, spec: PortalSpec) -> DataFrame:
    """(portal, price, rows, reaching_fact_rows) for price texts that do not parse."""
    cleaned = strip_chars(F.col("price"), spec.price_strip)
    bad = listings.filter(F.col("price").isNotNull() & ~F.coalesce(cleaned.rlike(NUMBER_PATTERN), F.lit(False)))
    flagged = with_match_flags(bad, dictionaries, spec)
    return flagged.groupBy("price").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(reaches_fact(spec)).alias("reaching_fact_rows"),
    ).select(F.lit(spec.name).alias("portal"), "price", "rows", "reaching_fact_rows")


def unmapped_brands(listings: DataFrame, dictionaries: Dictionaries, spec: PortalSpec) -> DataFrame:
    """Brand spellings missing from the dictionary on rows that otherwise reach the facts."""
    candidates = listings.filter(passes_filters(spec))
    flagged = with_match_flags(candidates, dictionaries, spec)
    missed = flagged.filter(F.col("_in_gender") & F.col("_in_category") & ~F.col("_in_brand"))
    effect = "dropped" if spec.dictionary_join == "inner" else "pooled_as_null"
    return missed.groupBy("brand").agg(F.count(F.lit(1)).alias("listing_rows")).select(
        F.lit(spec.name).alias("portal"), "brand", "listing_rows", F.lit(effect).alias("effect")
    )


def currency_forms(listings: DataFrame, portal: str) -> DataFrame:
    """Raw rows per (portal, country, currency form), with whether the form is local."""
    form = F.when(is_dollar_quote(F.col("currency")), F.lit("$")).otherwise(F.col("currency"))
    counted = listings.groupBy("country", form.alias("currency_form")).agg(F.count(F.lit(1)).alias("rows"))
    local = F.create_map(*[F.lit(x) for pair in LOCAL_CURRENCY.items() for x in pair])[F.col("country")]
    is_local = F.when(F.col("currency_form").isNull() | local.isNull(), F.lit(None).cast("boolean")).otherwise(
        F.col("currency_form") == local
    )
    return counted.select(F.lit(portal).alias("portal"), "country", "currency_form", "rows", is_local.alias("is_local"))


def alias_candidates(brand_rows: DataFrame) -> DataFrame:
    """Spellings sharing a normal form (NFKC, case folded, spaces collapsed).

    ``brand_rows`` is (portal, brand, rows) over distinct spellings, so the
    normalising UDF sees each spelling once, not each listing row.
    """
    spellings = brand_rows.select("brand").distinct().withColumn("normal_form", brand_normal_form(F.col("brand")))
    shared = spellings.groupBy("normal_form").agg(F.count(F.lit(1)).alias("_spellings")).filter(F.col("_spellings") >= 2)
    forms = spellings.join(shared, "normal_form", "left_semi")
    return brand_rows.join(forms, "brand").select("normal_form", "portal", F.col("brand").alias("spelling"), "rows")


def volume_by_day(listings: DataFrame, portal: str, day: Column) -> DataFrame:
    """Raw rows and distinct URLs per (portal, country, crawl day)."""
    return listings.filter(F.col("country").isNotNull()).groupBy("country", day.alias("crawl_date")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("url").alias("distinct_urls")
    ).select(F.lit(portal).alias("portal"), "*")


def volume_monitor(volumes: DataFrame) -> DataFrame:
    """Each day's volume beside the previous crawl day's, flagging drops below half."""
    w = Window.partitionBy("portal", "country").orderBy("crawl_date")
    prev = volumes.select(
        "*", F.lag("crawl_date").over(w).alias("prev_crawl_date"), F.lag("rows").over(w).alias("prev_rows")
    )
    return prev.select(
        "portal", "country", "crawl_date", "rows", "distinct_urls", "prev_crawl_date", "prev_rows",
        (F.lit(100.0) * (F.col("rows") - F.col("prev_rows")) / F.col("prev_rows")).alias("change_pct"),
        F.coalesce(F.col("rows") < F.col("prev_rows") * F.lit(0.5), F.lit(False)).alias("flagged"),
    )


def feed_field_profile(lines: DataFrame) -> DataFrame:
    """Per feed and top-level field: inferred type, lines holding it, null values.

    Only lines whose trimmed body is exactly one JSON object are profiled.
    """
    body = trimmed_body(F.col("body"))
    parsed = lines.select("feed", body.alias("_body")).select(
        "feed", "_body", F.try_parse_json("_body").alias("_v")
    )
    objects = parsed.filter(is_one_object(F.col("_body"), F.col("_v")))
    fields = objects.select("feed", F.explode(F.from_json("_body", "map<string,variant>")).alias("field", "value"))
    kinds = fields.select(
        "feed", "field", json_kind(F.col("value")).alias("kind"),
        F.when(F.to_json("value").startswith("["), strings_or_nulls(F.col("value"))).alias("_text_list"),
    )
    stats = kinds.groupBy("feed", "field").agg(
        F.count(F.lit(1)).alias("lines_present"),
        F.count_if(F.col("kind") == "VOID").alias("null_values"),
        F.count_if(F.col("kind") == "BOOLEAN").alias("_bool"),
        F.count_if(F.col("kind") == "INTEGER").alias("_int"),
        F.count_if(F.col("kind") == "NUMBER").alias("_frac"),
        F.count_if(F.col("kind") == "STRING").alias("_str"),
        F.count_if((F.col("kind") == "ARRAY") & F.col("_text_list")).alias("_list"),
    )
    non_null = F.col("lines_present") - F.col("null_values")
    inferred = (
        F.when(non_null == 0, F.lit("string"))
        .when(F.col("_bool") == non_null, F.lit("boolean"))
        .when(F.col("_int") == non_null, F.lit("bigint"))
        .when(F.col("_int") + F.col("_frac") == non_null, F.lit("double"))
        .when(F.col("_list") == non_null, F.lit("array<string>"))
        .otherwise(F.lit("string"))
    )
    return stats.select("feed", "field", inferred.alias("inferred_type"), "lines_present", "null_values")
