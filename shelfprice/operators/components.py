"""Connected components of a graph given as a table of links.

Alternates two star operations until the links no longer change: every node first hands
its larger neighbours to its smallest one, then its smaller neighbours.  Each pass works
on minima and equi-joins only, so a hub with very many links is combined on each task
and its join partition can be split; no list of neighbours is ever built.  The distance
to the smallest node shrinks geometrically, so long chains take few passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.session import ensure_checkpoint_dir


def _hand_over(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of every node to its smallest neighbour or itself."""
    if both_ways:
        near = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        near = near.toDF("node", "peer")
    else:
        near = links.toDF("node", "peer")
    lowest = near.groupBy("node").agg(F.min("peer").alias("peer_low"))
    lowest = lowest.select("node", F.least("node", "peer_low").alias("low"))
    joined = near.join(lowest, "node")
    if both_ways:
        return joined.filter(F.col("peer") > F.col("node")).select(F.col("peer").alias("high"), "low").distinct()
    moved = joined.select(F.col("peer").alias("high"), "low").filter(F.col("high") != F.col("low"))
    return moved.union(lowest.select(F.col("node").alias("high"), "low")).distinct()


def _digest(links: DataFrame) -> tuple:
    row = links.agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")).alias("mixed")
    ).first()
    return row["n"], row["mixed"]


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that has a link to another one.

    ``links`` has two columns of one orderable type; direction, repeats and links of a
    node to itself do not matter, and rows with a NULL end are ignored.  ``component``
    is the smallest node reachable.
    """
    ensure_checkpoint_dir(links.sparkSession)
    one, other = (F.col(f"`{c}`") for c in links.columns)
    links = links.filter(one.isNotNull() & other.isNotNull() & (one != other))
    links = links.select(F.greatest(one, other).alias("high"), F.least(one, other).alias("low")).distinct().checkpoint()
    before = _digest(links)
    while True:
        links = _hand_over(_hand_over(links, both_ways=True), both_ways=False).checkpoint()
        after = _digest(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("low").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
