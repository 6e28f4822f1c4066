"""Fact builds: staged listings to one row per distinct cleaned listing.

One ``build_fact`` serves every portal, driven by its ``PortalSpec``:

1. require fields, keep allowed genders and categories, drop excluded ids;
2. map gender, category and brand to canonical names through the dictionaries
   (inner join drops unmapped rows, left join keeps them as NULL);
3. parse the price after stripping characters; repair dollar quotes;
4. de-duplicate over date, country, id, names, exact price and currency;
5. round the price to whole units (halves to even) and attach a unique id.

The de-duplication comes before the rounding, so 375.6 and 376.4 remain two facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.functions.prices import (
    parse_price,
    repair_dollar_currency,
    repair_dollar_price,
    strip_chars,
    whole_units,
)
from shelfprice.operators.dictionaries import checked_lookup
from shelfprice.settings import PortalSpec
from shelfprice.sources.feed import snapshot_day
from shelfprice.sources.tables import Dictionaries

FACT_COLUMNS = [
    "scrape_id", "crawl_date", "country", "product_id", "gender", "brand", "category",
    "price", "currency",
]
FACT_DDL = (
    "scrape_id bigint, crawl_date date, country string, product_id string, gender string, "
    "brand string, category string, price int, currency string"
)
DISTINCT_KEYS = ["crawl_date", "country", "product_id", "gender", "brand", "category", "price", "currency"]

# Bit layout of a scrape id: snapshot day (16 bits, day 1 = 1970-01-01, 0 for NULL),
# write partition (19 bits) and row within the partition (28 bits).
_DAY_BITS, _PARTITION_BITS, _ROW_BITS = 16, 19, 28


def eligible(listings: DataFrame, spec: PortalSpec) -> DataFrame:
    """Rows passing the portal's required-field, gender, category and id filters."""
    cond = F.lit(True)
    for column in spec.required:
        cond = cond & F.col(column).isNotNull()
    cond = cond & F.col("gender").isin(*spec.genders) & F.col("category").isin(*spec.categories)
    for excluded in spec.excluded_ids:
        cond = cond & (F.col("portal_itemid") != F.lit(excluded))
    return listings.filter(cond)


def _lookup(dictionary: DataFrame, spec: PortalSpec, name: str) -> DataFrame:
    checked = checked_lookup(dictionary, spec.dictionary_column, label=f"{name} dictionary")
    return checked.select(
        F.col(spec.dictionary_column).alias(f"_{name}_key"),
        F.col("canonical").alias(f"_{name}_canonical"),
    )


def conform(frame: DataFrame, dictionaries: Dictionaries, spec: PortalSpec, how: str | None = None) -> DataFrame:
    """Replace raw gender, category and brand by canonical names.

    Each lookup fails the job if a portal spelling is listed twice, which would
    otherwise count a listing twice.
    """
    how = how or spec.dictionary_join
    out = frame
    for name in ("gender", "category", "brand"):
        lookup = _lookup(getattr(dictionaries, name), spec, name)
        out = out.join(lookup, out[name] == lookup[f"_{name}_key"], how)
        out = out.withColumn(name, F.col(f"_{name}_canonical")).drop(f"_{name}_key", f"_{name}_canonical")
    return out


def cleaned_price(spec: PortalSpec, fail: bool = True) -> tuple[Column, Column]:
    """Parsed (and, where the portal needs it, dollar-repaired) price and currency."""
    parsed = parse_price(strip_chars(F.col("price"), spec.price_strip), fail=fail)
    if spec.dollar_repair:
        return repair_dollar_price(parsed, F.col("currency")), repair_dollar_currency(F.col("currency"))
    return parsed, F.col("currency")


def cleaned_rows(listings: DataFrame, dictionaries: Dictionaries, spec: PortalSpec, *more: str) -> DataFrame:
    """Listings that reach the facts, repeats included, with their exact decimal price and the columns ``more``."""
    mapped = conform(eligible(listings, spec), dictionaries, spec)
    price, currency = cleaned_price(spec)
    return mapped.select(
        snapshot_day(spec, F.col("crawl_date")).alias("crawl_date"),
        "country",
        F.col("portal_itemid").alias("product_id"),
        "gender",
        "brand",
        "category",
        price.alias("price"),
        currency.alias("currency"),
        *more,
    )


def fact_rows(listings: DataFrame, dictionaries: Dictionaries, spec: PortalSpec) -> DataFrame:
    """Distinct cleaned rows with the exact decimal price, before rounding and ids."""
    return cleaned_rows(listings, dictionaries, spec).distinct()


def with_scrape_id(frame: DataFrame, load_day: str = "crawl_date") -> DataFrame:
    """Attach a non-NULL bigint id that is unique within and across daily loads.

    The id packs the day that a load stands for (``load_day``), the write partition and the row's position in it.
    Rows of one day loaded in one write never share a partition position, and loads of
    different days never share a day, so replacing one day keeps every id unique.  A write may
    have up to 2**19 tasks of 2**28 rows, on days from 1970 to 2149; beyond that it fails.
    """
    row_in_partition = F.expr(f"monotonically_increasing_id() & {(1 << 33) - 1}")
    partition = F.spark_partition_id().cast("long")
    dated = F.unix_date(F.col(load_day)).cast("long") + 1
    day = F.coalesce(dated, F.lit(0).cast("long"))
    packed = (
        F.shiftleft(day, _PARTITION_BITS + _ROW_BITS)
        .bitwiseOR(F.shiftleft(partition, _ROW_BITS))
        .bitwiseOR(row_in_partition)
    )
    in_range = (
        (day < (1 << _DAY_BITS))
        & F.coalesce(dated >= 1, F.lit(True))
        & (partition < (1 << _PARTITION_BITS))
        & (row_in_partition < (1 << _ROW_BITS))
    )
    return frame.withColumn(
        "scrape_id", F.when(in_range, packed).otherwise(F.raise_error(F.lit("scrape id out of range")))
    )


def build_fact(listings: DataFrame, dictionaries: Dictionaries, spec: PortalSpec) -> DataFrame:
    """The portal's fact table: FACT_COLUMNS, one row per distinct cleaned listing.

    Rows are dealt to the writing tasks before they get their ids.  A repeated task then
    numbers and writes its own rows only, whatever order they arrive in.
    """
    rows = fact_rows(listings, dictionaries, spec).withColumn("price", whole_units(F.col("price")))
    return with_scrape_id(rows.hint("rebalance", "crawl_date")).select(*FACT_COLUMNS)
