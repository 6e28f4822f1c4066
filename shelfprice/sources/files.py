"""File sinks and sources: partitioned Parquet tables, CSV dictionaries, JSON Lines.

Paths may be any Hadoop-compatible URI.  Table writes are whole-partition
operations, so a task retried after an executor loss rewrites its own files only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.operators.dictionaries import DICTIONARY_DDL



def balanced(frame: DataFrame, *partition_by: str) -> DataFrame:
    """Cluster rows by table partition before a write, in tasks of a size that adaptive execution picks.

    Small partitions share a task and a hot one is split over many.
    """
    return frame.hint("rebalance", *partition_by)


def write_table(frame: DataFrame, path: str, partition_by: str | None = "crawl_date", spread: bool = True) -> None:
    """Replace a whole table (full refresh); ``spread`` balances the write tasks first."""
    if partition_by and spread:
        frame = balanced(frame, partition_by)
    writer = frame.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def day_folder(day) -> str:
    """Name of a crawl day's partition folder."""
    return "crawl_date=" + ("__HIVE_DEFAULT_PARTITION__" if day is None else day.isoformat())


def replace_partitions(frame: DataFrame, path: str, *partition_by: str) -> None:
    """Replace only the partitions present in ``frame`` and keep all others.

    Partitions are by crawl day unless named; an empty frame replaces nothing.
    """
    partition_by = partition_by or ("crawl_date",)
    (
        balanced(frame, *partition_by).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def empty_table(spark: SparkSession, path: str, ddl: str, partition_by: str | None = "crawl_date") -> None:
    """Create or truncate a table so that it exists with no rows."""
    write_table(spark.createDataFrame([], ddl), path, partition_by, spread=False)


def read_stored(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read a stored table with its declared schema and column order."""
    frame = spark.read.schema(ddl).parquet(path)
    names = [part.strip().split(" ")[0] for part in ddl.split(", ")]
    return frame.select(*names)


def append_table(frame: DataFrame, path: str, ddl: str, partition_by: str | None = "crawl_date") -> None:
    """Append rows to a table, binding columns by name and coercing them to its types."""
    typed = frame.select(*[F.col(name).cast(kind).alias(name) for name, kind in (p.strip().split(" ", 1) for p in ddl.split(", "))])
    writer = typed.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


# Values are written and read unchanged: spaces count, and NULL differs from empty text.
CSV_VALUES = {
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "nullValue": "\\N",
}


def write_dictionary_csv(frame: DataFrame, path: str) -> None:
    """One CSV file with a header line and no index column."""
    frame.repartition(1).write.mode("overwrite").options(header=True, **CSV_VALUES).csv(path)


def read_dictionary_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a dictionary CSV, skipping its header and binding columns by position.

    The header's names are ignored, so a file whose header says ``category`` for a
    gender dictionary still loads as (canonical, portal_a_value, portal_b_value).
    """
    return (
        spark.read.schema(DICTIONARY_DDL)
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", "FAILFAST")
        .options(**CSV_VALUES)
        .csv(path)
    )


def write_json_lines(frame: DataFrame, path: str) -> None:
    """JSON Lines with NULL fields written out, not omitted."""
    frame.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def read_json_lines(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read JSON Lines strictly with a declared schema, or with inferred types."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema).option("mode", "FAILFAST")
    return reader.json(path)


def day_partition_values(frame: DataFrame) -> DataFrame:
    return frame.select("crawl_date").distinct()


__all__ = [
    "write_table", "replace_partitions", "empty_table", "read_stored", "append_table", "write_dictionary_csv",
    "read_dictionary_csv", "write_json_lines", "read_json_lines", "day_partition_values", "F",
]
