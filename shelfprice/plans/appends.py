"""Daily appends: each day's newly arrived facts are added to stored tables that never change otherwise."""

from __future__ import annotations

import datetime
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.functions.joins import null_safe_join
from shelfprice.functions.prices import epoch_millis_day, whole_units
from shelfprice.operators.facts import DISTINCT_KEYS, FACT_DDL, cleaned_rows, with_scrape_id
from shelfprice.operators.pricing import stack_facts
from shelfprice.plans.inputs import load_inputs
from shelfprice.plans.refresh import FACT_TABLES
from shelfprice.plans.staging import accepted_listings
from shelfprice.session import job_dir
from shelfprice.settings import PORTALS
from shelfprice.sources.files import append_table, empty_table, read_stored, write_table
from shelfprice.sources.tables import read_feed_lines

#: ``exact_price`` keeps the price before rounding, which tells facts apart.
APPENDED_DDL = f"{FACT_DDL}, loaded_on date, exact_price decimal(24,6)"


def facts_to_add(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Facts of ``rows`` that are not among the ``stored`` ones, NULLs equal.

    They are merged, as each load would otherwise send its days' stored facts through the driver.
    """
    return null_safe_join(rows.select(DISTINCT_KEYS), stored.select(DISTINCT_KEYS).hint("merge"), DISTINCT_KEYS, "left_anti")


def append_facts(facts: Mapping[str, DataFrame], target: str, loaded_on: datetime.date, days: set) -> None:
    """Append the facts that the stored tables lack; repeating a load adds nothing.

    ``facts`` (portal name -> rows with exact prices) lie on the crawl days ``days``; only these
    partitions are searched.  A day's lines must be complete when it is first loaded, as ids are
    unique per load day.
    """
    dated = F.col("crawl_date").isin([d for d in days if d is not None])
    searched = dated | F.col("crawl_date").isNull() if None in days else dated
    for portal, rows in facts.items():
        path = f"{target}/{FACT_TABLES[portal]}"
        stored = read_stored(rows.sparkSession, path, APPENDED_DDL).filter(searched)
        fresh = facts_to_add(rows, stored.withColumn("price", F.col("exact_price"))).withColumns(
            {"exact_price": F.col("price"), "price": whole_units(F.col("price")), "loaded_on": F.lit(loaded_on)}
        )
        append_table(with_scrape_id(fresh.hint("rebalance", "crawl_date"), "loaded_on"), path, APPENDED_DDL)


def arrived_facts(spark: SparkSession, source_dir: str, target: str) -> dict[str, DataFrame]:
    """Distinct facts of the feed with the UTC day they arrived, stored by that day."""
    inputs = load_inputs(spark, source_dir)
    listings = accepted_listings(spark, read_feed_lines(spark, source_dir), f"{target}/staging")
    facts = {}
    for spec in PORTALS:
        rows = listings[spec.name].withColumn("arrived_on", epoch_millis_day(F.unix_millis("arrived_at")))
        rows = cleaned_rows(rows, inputs.dictionaries, spec, "arrived_on").distinct()
        write_table(rows, f"{target}/arrived/{spec.name}", "arrived_on")
        facts[spec.name] = spark.read.schema(rows.schema).parquet(f"{target}/arrived/{spec.name}")
    return facts


def append_daily_facts(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Load the feed by the UTC day its lines arrived, oldest first, appending each day's new facts."""
    target = target or job_dir(spark, "append_daily_facts", fresh=True)
    for table in FACT_TABLES.values():
        empty_table(spark, f"{target}/{table}", APPENDED_DDL)
    arrived = arrived_facts(spark, source_dir, target)
    loads = defaultdict(lambda: defaultdict(set))
    for portal, rows in arrived.items():
        for load_day, crawl_day in rows.select("arrived_on", "crawl_date").distinct().collect():
            loads[load_day][portal].add(crawl_day)
    for day in sorted(loads):
        facts = {portal: arrived[portal].filter(F.col("arrived_on") == F.lit(day)) for portal in loads[day]}
        append_facts(facts, target, day, set().union(*loads[day].values()))
    stored = {portal: read_stored(spark, f"{target}/{table}", APPENDED_DDL) for portal, table in FACT_TABLES.items()}
    return stack_facts(stored).select(
        "portal", "scrape_id", "loaded_on", "crawl_date", "country", "product_id", "gender", "brand", "category", "price", "currency"
    )
