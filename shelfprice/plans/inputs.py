"""Validated inputs of the fact builds and the summary, shared by the jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.functions.prices import whole_units
from shelfprice.operators.dictionaries import checked_lookup
from shelfprice.operators.facts import build_fact, fact_rows
from shelfprice.operators.pricing import facts_in_usd, usd_facts_exact
from shelfprice.settings import PORTAL_A, PORTAL_B, PortalSpec
from shelfprice.sources.tables import Dictionaries, read_dictionaries, read_listings, read_rates


def rate_lookup(rates: DataFrame) -> DataFrame:
    """Rates that fail the job if a country is repeated or a rate missing."""
    return checked_lookup(rates, "country", "units_per_usd", label="rates")


@dataclass
class Inputs:
    spark: SparkSession
    source_dir: str
    dictionaries: Dictionaries
    _rates: DataFrame | None = None

    def listings(self, spec: PortalSpec) -> DataFrame:
        return read_listings(self.spark, self.source_dir, spec)

    def rates(self) -> DataFrame:
        if self._rates is None:
            self._rates = rate_lookup(read_rates(self.spark, self.source_dir))
        return self._rates

    def fact(self, spec: PortalSpec, with_ids: bool = True) -> DataFrame:
        """The portal's facts; analysis reads skip the id so the plan stays deterministic."""
        if with_ids:
            return build_fact(self.listings(spec), self.dictionaries, spec)
        rows = fact_rows(self.listings(spec), self.dictionaries, spec)
        return rows.withColumn("price", whole_units(F.col("price")))

    def facts(self, with_ids: bool = False) -> dict[str, DataFrame]:
        return {spec.name: self.fact(spec, with_ids) for spec in (PORTAL_A, PORTAL_B)}

    def fact_rows(self, spec: PortalSpec) -> DataFrame:
        """Distinct fact rows with exact prices and no ids (for analysis only)."""
        return fact_rows(self.listings(spec), self.dictionaries, spec)

    def usd_exact(self, facts: dict[str, DataFrame] | None = None) -> DataFrame:
        return usd_facts_exact(facts or self.facts(), self.rates())

    def usd_facts(self, facts: dict[str, DataFrame] | None = None) -> DataFrame:
        return facts_in_usd(facts or self.facts(), self.rates())


def load_inputs(spark: SparkSession, source_dir: str) -> Inputs:
    return Inputs(spark, source_dir, read_dictionaries(spark, source_dir))
