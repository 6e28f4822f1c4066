"""Identity components against union-find, the category model against its bar."""

import duckdb
import numpy as np

from shelfprice.operators import identity


def _union_find(pairs):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for portal, item, _ in pairs:
        parent.setdefault((portal, item), (portal, item))
    by_image = {}
    for portal, item, image in pairs:
        if image is not None:
            by_image.setdefault((portal, image), []).append((portal, item))
    for members in by_image.values():
        root = find(members[0])
        for m in members[1:]:
            other = find(m)
            if other != root:
                parent[other] = root
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    out = []
    for members in groups.values():
        smallest = min(m[1].encode("utf-8") for m in members).decode("utf-8")
        for portal, item in members:
            out.append((portal, item, smallest, len(members)))
    return out


def _pairs(folder):
    con = duckdb.connect()
    rows = []
    for portal in ("portal_a", "portal_b"):
        rows += con.execute(
            f"SELECT DISTINCT '{portal}', portal_itemid, image_url FROM '{folder}/{portal}_listings.parquet' "
            "WHERE portal_itemid IS NOT NULL AND portal_itemid <> 'item'"
        ).fetchall()
    return rows


def test_long_chain_converges(spark):
    # Made-up ids: a chain a0-a1-...-a9 linked through consecutive shared images.
    rows = []
    for i in range(10):
        rows.append(("p", f"a{i}", f"img{i}"))
        rows.append(("p", f"a{i}", f"img{i + 1}"))
    rows.append(("p", "lonely", None))
    frame = spark.createDataFrame(rows, "portal string, portal_itemid string, image_url string")
    out = {r.portal_itemid: (r.component_id, r.component_size) for r in identity.connected_components(frame).collect()}
    assert out["a9"] == ("a0", 10)
    assert out["lonely"] == ("lonely", 1)
