"""Re-listed products: ids linked transitively through shared image URLs.

Per image, every id is linked to the image's smallest id, so no pairs within an image
group are formed; the linked ids are then grouped into connected components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.operators import components


def id_image_pairs(listings: DataFrame, portal: str) -> DataFrame:
    """Distinct (portal, portal_itemid, image_url) of product pages."""
    ids = listings.filter(F.col("portal_itemid").isNotNull() & (F.col("portal_itemid") != "item"))
    return ids.select(F.lit(portal).alias("portal"), "portal_itemid", "image_url").distinct()


def connected_components(pairs: DataFrame) -> DataFrame:
    """(portal, portal_itemid, component_id, component_size) for every id in ``pairs``.

    ``component_id`` is the smallest id of the component in code-point order.
    """
    node = F.struct("portal", "portal_itemid")
    shown = pairs.filter(F.col("image_url").isNotNull())
    first = shown.groupBy("portal", "image_url").agg(F.min(node).alias("first"))
    links = shown.join(first, ["portal", "image_url"]).select(node.alias("node"), "first")
    grouped = components.connected_components(links).select(
        "node.portal", "node.portal_itemid", F.col("component.portal_itemid").alias("component_id")
    )
    labels = pairs.select("portal", "portal_itemid").distinct().join(grouped, ["portal", "portal_itemid"], "left")
    labels = labels.withColumn("component_id", F.coalesce("component_id", "portal_itemid"))
    sizes = labels.groupBy("portal", "component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, ["portal", "component_id"]).select(
        "portal", "portal_itemid", "component_id", "component_size"
    )
