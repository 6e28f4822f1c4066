"""Streaming jobs over the raw feed: ingest, day counts, late lines, prices, copies.

Lateness: a line is on time when it arrives before its crawl day's start plus
three days, i.e. within 48 hours after the end of the crawl day (UTC).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.functions.prices import day_start_timestamp
from shelfprice.operators.facts import FACT_DDL
from shelfprice.operators.pricing import SUMMARY_DDL, ordered_summary
from shelfprice.plans.inputs import load_inputs
from shelfprice.plans.refresh import FACT_TABLES, SUMMARY_TABLE, load_days, stored_summary
from shelfprice.session import job_dir
from shelfprice.settings import PORTAL_A, PORTAL_B, PortalSpec
from shelfprice.sources.feed import STAGING_DDL, land_feed, trimmed_body
from shelfprice.streaming.common import (
    accepted_lines,
    parsed_lines,
    read_batches,
    read_feed_stream,
    release,
    run_available,
    write_batch,
)

FEED_FILES = "feed_lines.parquet*"
ALLOWED_LATENESS_DAYS = 3  # from the start of the crawl day: its own 24 hours plus 48


def _target(spark: SparkSession, job: str, target: str | None) -> str:
    return target or job_dir(spark, job, fresh=True)


def _deadline(day_col) -> F.Column:
    return day_start_timestamp(F.date_add(day_col, ALLOWED_LATENESS_DAYS))


def _stream(spark: SparkSession, source_dir: str, max_files: int | None) -> DataFrame:
    return read_feed_stream(spark, source_dir, FEED_FILES, max_files)


# ---------------------------------------------------------------------------
# Incremental ingest


LANDED_META = "line_id bigint, feed string, file_name string, line_no int, arrived_at timestamp, reason string"


def _landed_ddl(name: str) -> str:
    return f"{LANDED_META}, {STAGING_DDL[name]}, outcome string, crawl_day date, batch_id bigint"


def staged_lines(spark: SparkSession, store: str, spec: PortalSpec) -> DataFrame:
    """All lines that an ingest has landed for a portal, with ``outcome``, ``crawl_day`` and ``batch_id``."""
    return spark.read.schema(_landed_ddl(spec.name)).parquet(f"{store}/staging/{spec.name}")


def on_days(column: str, days: set) -> Column:
    """Whether a column is one of ``days``, which may hold None; reaches the partitions of a table."""
    return F.col(column).isin([F.lit(day) for day in days if day is not None]) | (F.col(column).isNull() & F.lit(None in days))


def incremental_feed_ingest(spark: SparkSession, source_dir: str, target: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stage the raw feed as it streams in and keep facts and summary current.

    Per micro-batch: every line is parsed once and landed in its portal's staging
    area (accepted) or quarantine (rejected), by crawl day and batch; then every crawl
    day touched by the batch is rebuilt from the staged lines of that day alone, replacing
    only that day's partitions of both fact tables and the summary.  Late lines
    simply touch an old day again.  Re-sent lines change nothing, since facts keep
    distinct rows.  Returns the stored summary in key order.
    """
    target = _target(spark, "incremental_feed_ingest", target)
    inputs = load_inputs(spark, source_dir)
    for table in FACT_TABLES.values():
        spark.createDataFrame([], FACT_DDL).write.mode("ignore").partitionBy("crawl_date").parquet(f"{target}/{table}")
    spark.createDataFrame([], SUMMARY_DDL).write.mode("ignore").partitionBy("crawl_date").parquet(f"{target}/{SUMMARY_TABLE}")
    specs = (PORTAL_A, PORTAL_B)

    def staged(spec: PortalSpec) -> DataFrame:
        return staged_lines(spark, target, spec).filter(F.col("outcome") == "accepted")

    def process(batch: DataFrame, batch_id: int) -> None:
        for spec in specs:
            land_feed(batch, spec, f"{target}/staging/{spec.name}", batch_id)
        touched = set()
        for spec in specs:
            days = staged(spec).filter(F.col("batch_id") == batch_id).select("crawl_day").distinct().collect()
            touched |= {r.crawl_day for r in days}
        if touched:
            load_days(inputs, {spec.name: staged(spec).filter(on_days("crawl_day", touched)) for spec in specs}, target, days=touched)

    run_available(_stream(spark, source_dir, max_files), process, f"{target}/_checkpoint")
    return ordered_summary(stored_summary(spark, target))


# ---------------------------------------------------------------------------
# Day counts and late lines

COUNTS_DDL = "feed string, crawl_date date, on_time_lines bigint, late_lines bigint"
CLOCK_DDL = "clock timestamp"
LATE_DDL = "line_id bigint, feed string, crawl_date date, arrived_at timestamp, hours_late double"


def stream_feed_day_counts(spark: SparkSession, source_dir: str, target: str | None = None, max_files: int | None = None) -> DataFrame:
    """Accepted lines per feed and crawl day, split into on-time and late.

    Each batch stores its partial counts and its arrival clock; a day's final
    on-time count is emitted once the stream's arrival clock passes the day's
    lateness limit.  The result sums the partial counts of all batches.
    """
    target = _target(spark, "stream_feed_day_counts", target)
    counts_path, clock_path, emitted_path = f"{target}/counts", f"{target}/clock", f"{target}/emitted"

    def process(batch: DataFrame, batch_id: int) -> None:
        lines, persisted = accepted_lines(batch)
        try:
            dated = lines.filter(F.col("crawl_date").isNotNull())
            on_time = F.col("arrived_at") < _deadline(F.col("crawl_date"))
            counts = dated.groupBy("feed", "crawl_date").agg(
                F.count_if(on_time).alias("on_time_lines"), F.count_if(~on_time).alias("late_lines")
            )
            write_batch(counts, counts_path, batch_id)
            write_batch(batch.agg(F.max("arrived_at").alias("clock")), clock_path, batch_id)
            clock = read_batches(spark, clock_path, CLOCK_DDL).agg(F.max("clock")).first()[0]
            if clock is not None:
                totals = read_batches(spark, counts_path, COUNTS_DDL).groupBy("feed", "crawl_date").agg(
                    F.sum("on_time_lines").alias("on_time_lines")
                )
                earlier = read_batches(spark, emitted_path, "feed string, crawl_date date, on_time_lines bigint")
                earlier = earlier.filter(F.col("batch_id") < batch_id).select("feed", "crawl_date")
                due = totals.filter(_deadline(F.col("crawl_date")) <= F.lit(clock)).join(
                    earlier, ["feed", "crawl_date"], "left_anti"
                )
                write_batch(due, emitted_path, batch_id)
        finally:
            release(persisted)

    run_available(_stream(spark, source_dir, max_files), process, f"{target}/_checkpoint")
    counts = read_batches(spark, counts_path, COUNTS_DDL)
    return counts.groupBy("feed", "crawl_date").agg(
        F.sum("on_time_lines").cast("long").alias("on_time_lines"), F.sum("late_lines").cast("long").alias("late_lines")
    )


def stream_late_lines(spark: SparkSession, source_dir: str, target: str | None = None, max_files: int | None = None) -> DataFrame:
    """Accepted lines arriving after their crawl day's lateness limit, with hours late."""
    target = _target(spark, "stream_late_lines", target)
    late_path = f"{target}/late_lines"

    def process(batch: DataFrame, batch_id: int) -> None:
        lines, persisted = accepted_lines(batch)
        try:
            dated = lines.filter(F.col("crawl_date").isNotNull())
            late = dated.filter(F.col("arrived_at") >= _deadline(F.col("crawl_date")))
            day_end = day_start_timestamp(F.date_add(F.col("crawl_date"), 1))
            hours = (F.unix_micros(F.col("arrived_at")) - F.unix_micros(day_end)) / F.lit(3_600_000_000.0)
            write_batch(late.select("line_id", "feed", "crawl_date", "arrived_at", hours.alias("hours_late")), late_path, batch_id)
        finally:
            release(persisted)

    run_available(_stream(spark, source_dir, max_files), process, f"{target}/_checkpoint")
    return read_batches(spark, late_path, LATE_DDL).drop("batch_id")


# ---------------------------------------------------------------------------
# Latest prices and copies

PRICE_STATE_DDL = (
    "feed string, country string, portal_itemid string, crawl_instant timestamp, arrived_at timestamp, "
    "line_id bigint, crawl_date date, price string, currency string"
)


def _newest(frame: DataFrame) -> DataFrame:
    """Per (feed, country, portal_itemid): the row with the latest crawl instant, then
    the later arrival, then the larger line id."""
    best = frame.groupBy("feed", "country", "portal_itemid").agg(
        F.max(F.struct("crawl_instant", "arrived_at", "line_id", "crawl_date", "price", "currency")).alias("w")
    )
    return best.select("feed", "country", "portal_itemid", "w.*")


def stream_latest_prices(spark: SparkSession, source_dir: str, target: str | None = None, max_files: int | None = None) -> DataFrame:
    """The most recent crawled price of every product per feed and country, by upsert.

    Spark's state store keeps every product's newest price from batch to batch, and a batch writes only
    the products it has changed.  A late line with an older crawl instant never replaces a newer
    one, so neither arrival order nor a repeated batch matters.
    """
    target = _target(spark, "stream_latest_prices", target)
    changes = f"{target}/changed_prices"

    def process(batch: DataFrame, batch_id: int) -> None:
        # rejected lines have no product; a filter before the aggregation would parse every line again
        listed = batch.filter("country is not null and crawl_date is not null and portal_itemid != 'item'")
        write_batch(listed, changes, batch_id)

    newest = _newest(parsed_lines(_stream(spark, source_dir, max_files)))
    run_available(newest, process, f"{target}/_checkpoint", mode="update")
    return _newest(read_batches(spark, changes, PRICE_STATE_DDL)).select(
        "feed", "country", "portal_itemid", "crawl_date", "price", "currency", "line_id", "arrived_at"
    )


COPIES_DDL = "feed string, body_key string, first_arrived_at timestamp, first_line_id bigint, copies bigint"


def stream_dedup_lines(spark: SparkSession, source_dir: str, target: str | None = None, max_files: int | None = None) -> DataFrame:
    """Pass each distinct (feed, trimmed body) downstream once and count its copies.

    Bodies are keyed by their SHA-256, and Spark's state store holds one key per distinct body.  One
    stream counts the copies and writes the keys that a batch has changed; the other writes each
    new body to the table ``passed_lines``.
    """
    target = _target(spark, "stream_dedup_lines", target)
    changes, passed = f"{target}/changed_copies", f"{target}/passed_lines"
    body = trimmed_body(F.col("body"))
    lines = _stream(spark, source_dir, max_files).filter(body != "").select(
        "feed", F.sha2(body, 256).alias("body_key"), "arrived_at", "line_id", body.alias("body")
    )
    copies = lines.groupBy("feed", "body_key").agg(
        F.min(F.struct("arrived_at", "line_id")).alias("first"), F.count(F.lit(1)).alias("copies")
    ).select("feed", "body_key", F.col("first.arrived_at").alias("first_arrived_at"), F.col("first.line_id").alias("first_line_id"), "copies")
    run_available(copies, lambda batch, batch_id: write_batch(batch, changes, batch_id), f"{target}/_copies", mode="update")
    fresh = lines.dropDuplicates(["feed", "body_key"]).select("feed", "line_id", "body")
    run_available(fresh, lambda batch, batch_id: write_batch(batch, passed, batch_id), f"{target}/_passed")
    stored = read_batches(spark, changes, COPIES_DDL)
    last = F.max_by(F.struct("first_line_id", "first_arrived_at", "copies"), "batch_id")
    return stored.groupBy("feed", "body_key").agg(last.alias("last")).select("feed", "last.*")
