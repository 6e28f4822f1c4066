"""Streaming jobs against DuckDB statements, and restarts over a growing landing folder."""

import os

import pandas as pd
import pytest

from shelfprice.plans import feed_sql
from shelfprice.operators.pricing import SUMMARY_COLUMNS
from shelfprice.streaming import feed_jobs
from tests.helpers import assert_same_rows, duck_rows

CASES = [
    ("stream_feed_day_counts", feed_sql.stream_feed_day_counts_sql),
    ("stream_late_lines", feed_sql.stream_late_lines_sql),
    ("stream_latest_prices", feed_sql.stream_latest_prices_sql),
    ("stream_dedup_lines", feed_sql.stream_dedup_lines_sql),
    ("incremental_feed_ingest", feed_sql.ingested_summary_sql),
]


@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf01, name, statement):
    actual = getattr(feed_jobs, name)(spark, sf01).collect()
    assert_same_rows(actual, duck_rows(sf01, statement()))


def _landing(spark, source, folder, parts):
    """Split the feed into arrival-ordered files feed_lines.parquet/part-<n> style folders."""
    lines = spark.read.parquet(f"{source}/feed_lines.parquet").orderBy("arrived_at")
    rows = lines.collect()
    step = (len(rows) + parts - 1) // parts
    chunks = [rows[i:i + step] for i in range(0, len(rows), step)]
    return lines.schema, chunks


def test_ingest_survives_restart_and_batch_sizes(spark, sf01, tmp_path):
    schema, chunks = _landing(spark, sf01, tmp_path, 4)
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    for name in ("brand_map", "gender_map", "category_map", "fx_rates"):
        os.symlink(f"{sf01}/{name}.parquet", f"{landing}/{name}.parquet")
    target = str(tmp_path / "out")
    # first run sees two files, in two micro-batches
    for i, chunk in enumerate(chunks[:2]):
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(f"{tmp_path}/c{i}")
        part = [f for f in os.listdir(f"{tmp_path}/c{i}") if f.endswith(".parquet")][0]
        os.rename(f"{tmp_path}/c{i}/{part}", f"{landing}/feed_lines.parquet.{i:03d}.feed_lines.parquet")
    feed_jobs.incremental_feed_ingest(spark, landing, target, max_files=1).collect()
    # the rest arrives; the restarted query picks up only the new files
    for i, chunk in enumerate(chunks[2:], start=2):
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(f"{tmp_path}/c{i}")
        part = [f for f in os.listdir(f"{tmp_path}/c{i}") if f.endswith(".parquet")][0]
        os.rename(f"{tmp_path}/c{i}/{part}", f"{landing}/feed_lines.parquet.{i:03d}.feed_lines.parquet")
    final = feed_jobs.incremental_feed_ingest(spark, landing, target).select(*SUMMARY_COLUMNS).collect()
    assert_same_rows(final, duck_rows(sf01, feed_sql.ingested_summary_sql()))


@pytest.mark.parametrize("name,statement,changes", [
    ("stream_latest_prices", feed_sql.stream_latest_prices_sql, "changed_prices"),
    ("stream_dedup_lines", feed_sql.stream_dedup_lines_sql, "changed_copies"),
])
def test_state_survives_restarts_and_batches_write_changes_only(spark, sf001, tmp_path, name, statement, changes):
    _, chunks = _landing(spark, sf001, tmp_path, 3)
    landing, target = tmp_path / "landing", str(tmp_path / "out")
    landing.mkdir()
    job = getattr(feed_jobs, name)
    for i, chunk in enumerate(chunks):
        pd.DataFrame([r.asDict() for r in chunk]).astype({"line_no": "int32"}).to_parquet(
            landing / f"feed_lines.parquet.{i}", coerce_timestamps="us"
        )
        found = job(spark, str(landing), target).collect()
    assert_same_rows(found, duck_rows(sf001, statement()))
    written = [r["count"] for r in spark.read.parquet(f"{target}/{changes}").groupBy("batch_id").count().collect()]
    assert len(written) >= 3 and max(written) < len(found)


def test_day_count_emitted_once_after_lateness_limit(spark, tmp_path):
    import datetime

    from shelfprice.streaming.common import read_batches

    # Made-up feed lines for one crawl day, arriving in two files.
    ddl = "line_id bigint, feed string, file_name string, line_no int, arrived_at timestamp, body string"
    body = '{"crawl_date": "2026-03-05", "country": "ae"}'
    first = [(1, "portal_a", "f", 1, datetime.datetime(2026, 3, 6, 1), body),
             (2, "portal_a", "f", 2, datetime.datetime(2026, 3, 7, 23), body)]
    second = [(3, "portal_a", "f", 3, datetime.datetime(2026, 3, 9, 2), body)]
    landing = tmp_path / "landing"
    for i, rows in enumerate((first, second)):
        spark.createDataFrame(rows, ddl).coalesce(1).write.parquet(str(tmp_path / f"c{i}"))
        part = [p for p in (tmp_path / f"c{i}").iterdir() if p.suffix == ".parquet"][0]
        landing.mkdir(exist_ok=True)
        part.rename(landing / f"feed_lines.parquet.{i:03d}")
    target = str(tmp_path / "out")
    counts = feed_jobs.stream_feed_day_counts(spark, str(landing), target, max_files=1).collect()
    assert [(r.crawl_date, r.on_time_lines, r.late_lines) for r in counts] == [(datetime.date(2026, 3, 5), 2, 1)]
    emitted = read_batches(spark, f"{target}/emitted", "feed string, crawl_date date, on_time_lines bigint").collect()
    assert [(r.batch_id, r.on_time_lines) for r in emitted] == [(1, 2)]
