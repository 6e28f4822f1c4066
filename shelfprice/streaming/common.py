"""Stream sources, per-batch parsing and output by batch."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shelfprice.functions.prices import day_start_timestamp
from shelfprice.settings import PORTAL_A, PORTAL_B
from shelfprice.sources.feed import parse_feed, snapshot_day

FEED_DDL = "line_id bigint, feed string, file_name string, line_no int, arrived_at timestamp, body string"


def read_feed_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """Raw feed lines as a stream of the Parquet files, or folders of them, in ``folder`` that match ``pattern``.

    Files are taken oldest first; ``max_files`` caps the files per micro-batch.
    """
    reader = spark.readStream.schema(FEED_DDL)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def run_available(stream: DataFrame, process, checkpoint: str, mode: str = "append") -> None:
    """Process everything available now in micro-batches, then stop."""
    query = (
        stream.writeStream.foreachBatch(process)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


LINE_COLUMNS = ["line_id", "feed", "arrived_at", "crawl_date", "crawl_instant", "country", "portal_itemid", "price", "currency"]


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Lines of both feeds with ``reason`` and the staging values that streams use.

    ``crawl_date`` is the snapshot day and ``crawl_instant`` a timestamp: A's date at midnight UTC, B's
    milliseconds.  Lines with a ``reason`` are rejected and have no values.
    """
    both = None
    for spec in (PORTAL_A, PORTAL_B):
        day = snapshot_day(spec, F.col("crawl_date"))
        if spec.date_encoding == "epoch_millis":
            instant = F.timestamp_millis(F.col("crawl_date"))
        else:
            instant = day_start_timestamp(F.col("crawl_date"))
        own = parse_feed(lines, spec).withColumns({"crawl_instant": instant, "crawl_date": day}).select("reason", *LINE_COLUMNS)
        both = own if both is None else both.unionByName(own)
    return both


def accepted_lines(batch: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Accepted lines of both feeds, as in :func:`parsed_lines`.

    The parsed columns are persisted, which also keeps the accept filter from being pushed into
    the parse; callers unpersist the returned frames.
    """
    parsed = parsed_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
    return parsed.filter(F.col("reason").isNull()).select(*LINE_COLUMNS), [parsed]


def release(frames: list[DataFrame]) -> None:
    for frame in frames:
        frame.unpersist()


def write_batch(frame: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's output as partition ``batch_id`` (a replay rewrites it)."""
    frame.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """All batches written with ``write_batch``; empty when none was written yet."""
    try:
        return spark.read.schema(ddl + ", batch_id bigint").parquet(path)
    except AnalysisException as error:
        _only_missing(error)
        return spark.createDataFrame([], ddl + ", batch_id bigint")


def _only_missing(error: AnalysisException) -> None:
    """Let a table that does not exist yet pass as empty, but no other fault."""
    if error.getCondition() != "PATH_NOT_FOUND":
        raise error
