"""Products that the portals list under different names: a join by similarity of the names.

Names are compared by their parts, the sequences of three consecutive characters.  Comparing
all names of a brand would grow with the square of their number.  Two names that share half
of all their parts must share one of the rarest parts of each, so names are only joined on
these, and only if their numbers of parts allow it.  The candidates are then compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.operators.offers import by_portal

PART_LENGTH = 3
GROUP = ["brand", "category"]


def name_parts(name: Column) -> Column:
    """The distinct parts of a name; a name shorter than a part is its own only one."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(name) - PART_LENGTH + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(name, i, F.lit(PART_LENGTH))))


def rare_parts(names: DataFrame) -> DataFrame:
    """One row for each of the rarest parts of every name, with the name's number of ``parts``.

    A name with ``n`` parts gives ``n / 2 + 1`` of them: of two names that share half of their parts,
    each has a shared one among these.
    """
    exploded = names.select("*", F.explode(name_parts(F.col("product_name"))).alias("part"))
    common = exploded.groupBy("part").agg(F.count(F.lit(1)).alias("uses"))
    ordered = exploded.join(common, "part").groupBy(*names.columns).agg(
        F.array_sort(F.collect_list(F.struct("uses", "part"))).alias("ordered")
    )
    parts = F.size("ordered")
    return ordered.select(
        *names.columns, parts.alias("parts"),
        F.explode(F.slice("ordered", F.lit(1), F.floor(parts / 2).cast("int") + 1)["part"]).alias("part"),
    )


def similar_names(priced: DataFrame) -> DataFrame:
    """Pairs of names of one brand and category, each on one portal only, that share half of their parts.

    ``similarity`` is the share of parts in common.  ``is_best`` marks pairs neither of whose names
    has a more similar partner.  Each name comes with its distinct product ids and lowest price.
    """
    names = priced.groupBy(*GROUP, "product_name").agg(*by_portal())
    own, other = (
        names.filter(F.col(f"{portal}_usd").isNotNull() & F.col(f"{rest}_usd").isNull()).select(
            *GROUP, F.col("product_name").alias(f"{portal}_name"), f"{portal}_ids", f"{portal}_usd"
        )
        for portal, rest in (("portal_a", "portal_b"), ("portal_b", "portal_a"))
    )
    single = own.select(*GROUP, F.col("portal_a_name").alias("product_name"), F.lit("a").alias("side")).union(
        other.select(*GROUP, "portal_b_name", F.lit("b"))
    )
    rare = rare_parts(single)
    left, right = (
        rare.filter(F.col("side") == side).select(
            *GROUP, "part", F.col("product_name").alias(f"portal_{side}_name"), F.col("parts").alias(f"{side}_parts")
        )
        for side in ("a", "b")
    )
    sizes_fit = "2 * a_parts >= b_parts and 2 * b_parts >= a_parts"
    pairs = left.join(right, [*GROUP, "part"]).filter(sizes_fit).select(*GROUP, "portal_a_name", "portal_b_name").distinct()
    one, two = name_parts(F.col("portal_a_name")), name_parts(F.col("portal_b_name"))
    shared = F.size(F.array_intersect(one, two))
    alike = pairs.withColumn("similarity", shared / (F.size(one) + F.size(two) - shared)).filter("similarity >= 0.5")
    best = [F.max("similarity").over(Window.partitionBy(*GROUP, name)) for name in ("portal_a_name", "portal_b_name")]
    marked = alike.withColumn("is_best", F.col("similarity") == F.greatest(*best))
    return marked.join(own, [*GROUP, "portal_a_name"]).join(other, [*GROUP, "portal_b_name"]).select(
        *GROUP, "portal_a_name", "portal_b_name", "similarity", "is_best", "portal_a_ids", "portal_b_ids", "portal_a_usd", "portal_b_usd"
    )
