"""Taking the files of a faulty crawl worker back out of everything that a feed ingest has stored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.operators.comparisons import changed_groups
from shelfprice.operators.pricing import SUMMARY_DDL
from shelfprice.plans.inputs import Inputs, load_inputs
from shelfprice.plans.refresh import load_days, stored_summary
from shelfprice.session import job_dir
from shelfprice.settings import FAULTY_FILES, PORTALS, PortalSpec
from shelfprice.sources.files import day_folder, read_stored, write_table
from shelfprice.streaming.feed_jobs import incremental_feed_ingest, on_days, staged_lines

PARTITION = ["outcome", "crawl_day", "batch_id"]


def _unstage(spark: SparkSession, store: str, spec: PortalSpec, faulty: Column, pending: str) -> set:
    """Take faulty lines out of a portal's staging table; returns their crawl days.

    Only partitions that hold such lines are written again, from a copy of their other lines.
    """
    path = f"{store}/staging/{spec.name}"
    lines = staged_lines(spark, store, spec)
    touched = {tuple(r) for r in lines.filter(faulty).select(PARTITION).distinct().collect()}
    if not touched:
        return set()
    kept = lines.filter(~faulty)
    parts = spark.createDataFrame(sorted(touched, key=str), "outcome string, crawl_day date, batch_id bigint")
    same = F.lit(True)
    for name in PARTITION:
        same = same & kept[name].eqNullSafe(parts[name])
    kept.join(F.broadcast(parts), same, "left_semi").write.mode("overwrite").parquet(pending)
    rest = spark.read.schema(lines.schema).parquet(pending)
    rest.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITION).parquet(path)
    nothing = spark.createDataFrame([], rest.drop(*PARTITION).schema)
    for outcome, day, batch in touched - {tuple(r) for r in rest.select(PARTITION).distinct().collect()}:
        folder = day_folder(day).replace("crawl_date", "crawl_day")
        nothing.write.mode("overwrite").parquet(f"{path}/outcome={outcome}/{folder}/batch_id={batch}")
    return {day for _, day, _ in touched}


def withdraw_files(inputs: Inputs, store: str, feed: str, pattern: str) -> DataFrame:
    """Withdraw a feed's files whose name is like ``pattern`` from the store of a feed ingest.

    Their lines leave the staging table, and the facts and summary of their crawl days are rebuilt
    from the lines of all other files, so a fact that another file also gives stays.  Returns the summary
    groups that disappear or change.
    """
    spark = inputs.spark
    faulty = (F.col("feed") == feed) & F.col("file_name").like(pattern)
    work = job_dir(spark, "withdrawals", fresh=True)
    days = set()
    for spec in PORTALS:
        days |= _unstage(spark, store, spec, faulty, f"{work}/{spec.name}")
    write_table(stored_summary(spark, store).filter(on_days("crawl_date", days)), f"{work}/summary_before")
    before = read_stored(spark, f"{work}/summary_before", SUMMARY_DDL)
    if days:
        listings = {spec.name: staged_lines(spark, store, spec).filter("outcome = 'accepted'").filter(on_days("crawl_day", days)) for spec in PORTALS}
        load_days(inputs, listings, store, days=days)
    return changed_groups(before, stored_summary(spark, store).filter(on_days("crawl_date", days)))


def withdraw_crawl_files(
    spark: SparkSession, source_dir: str, target: str | None = None, files: tuple[str, str] = FAULTY_FILES
) -> DataFrame:
    """Ingest the feed, withdraw the ``files`` (feed, name pattern), and report every summary group that changes."""
    store = target or job_dir(spark, "withdraw_crawl_files", fresh=True)
    incremental_feed_ingest(spark, source_dir, store)
    return withdraw_files(load_inputs(spark, source_dir), store, *files)
