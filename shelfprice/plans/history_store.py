"""Incrementally maintained product histories.

Each load of a portal's crawl days replaces those partitions of a stored table of product
observations (one row per product and day).  Price periods and the
current product state are derived from that table, so merging a day extends, closes
or opens periods and moves a product's last day forward only when a later day is
loaded; loading days out of order, or twice, leaves the same store.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from shelfprice.operators import history
from shelfprice.operators.pricing import stack_facts
from shelfprice.sources.files import day_folder, read_stored, replace_partitions

OBSERVATIONS_DDL = "portal string, country string, product_id string, crawl_date date, price int"


def merge_days(facts: dict[str, DataFrame], store: str, days: Iterable[datetime.date] = ()) -> None:
    """Merge the days present in ``facts`` (portal name -> fact rows) into the store.

    Only the portals in ``facts`` change.  ``days`` names the days of the load, so that one for
    which a portal has no facts any more is emptied.
    """
    path = f"{store}/observations"
    loaded = history.daily_observations(stack_facts(facts))
    replace_partitions(loaded, path, "portal", "crawl_date")
    missing = {(portal, day) for portal in facts for day in days}
    if missing:
        missing -= {tuple(row) for row in loaded.select("portal", "crawl_date").distinct().collect()}
    for portal, day in missing:
        nothing = loaded.sparkSession.createDataFrame([], "country string, product_id string, price int")
        nothing.write.mode("overwrite").parquet(f"{path}/portal={portal}/{day_folder(day)}")


def observations(spark: SparkSession, store: str) -> DataFrame:
    return read_stored(spark, f"{store}/observations", OBSERVATIONS_DDL)


def price_history(spark: SparkSession, store: str) -> DataFrame:
    """Price periods per product from the store."""
    return history.periods_from_observations(observations(spark, store))


def product_state(spark: SparkSession, store: str) -> DataFrame:
    """Current state per product from the store."""
    return history.state_from_observations(observations(spark, store))
