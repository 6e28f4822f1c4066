"""DuckDB SQL stating what the exploration jobs return, over the source tables."""

from __future__ import annotations

from shelfprice.sources.feed import STAGING_COLUMNS

# Portal B as exploration profiles it: exact duplicates removed.
_B_DEDUP = "(SELECT DISTINCT * FROM portal_b_listings)"
# Rows that frequency tables count.
_PROFILED = (
    "(SELECT 'portal_a' AS portal, country, gender, category, brand FROM portal_a_listings "
    "UNION ALL SELECT 'portal_b', country, gender, category, brand FROM " + _B_DEDUP + " b WHERE currency IS NOT NULL)"
)

DEDUPED_PORTAL_B_SQL = "SELECT DISTINCT * FROM portal_b_listings"


def _null_profile(portal: str, source: str, columns: list[str]) -> str:
    parts = [
        f"SELECT '{portal}' AS portal, '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count, "
        f"count(*) AS row_count FROM {source}"
        for c in columns
    ]
    return " UNION ALL ".join(parts)


LISTING_NULL_PROFILE_SQL = (
    _null_profile("portal_a", "portal_a_listings", [n for n, _ in STAGING_COLUMNS["portal_a"]])
    + " UNION ALL "
    + _null_profile("portal_b", _B_DEDUP, [n for n, _ in STAGING_COLUMNS["portal_b"]])
)

LISTING_DUPLICATE_PROFILE_SQL = """
SELECT portal, rows, distinct_rows, rows - distinct_rows AS repeated_rows FROM (
  SELECT 'portal_a' AS portal, (SELECT count(*) FROM portal_a_listings) AS rows,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM portal_a_listings)) AS distinct_rows
  UNION ALL
  SELECT 'portal_b', (SELECT count(*) FROM portal_b_listings),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM portal_b_listings))
)
"""

URL_REPEAT_PROFILE_SQL = """
SELECT portal, rows, distinct_urls, rows - distinct_urls AS repeated_urls FROM (
  SELECT 'portal_a' AS portal, count(*) AS rows,
         count(DISTINCT url) + max(CASE WHEN url IS NULL THEN 1 ELSE 0 END) AS distinct_urls
  FROM portal_a_listings
  UNION ALL
  SELECT 'portal_b', count(*), count(DISTINCT url) + max(CASE WHEN url IS NULL THEN 1 ELSE 0 END)
  FROM portal_b_listings
)
"""

LISTING_VALUE_COUNTS_SQL = f"""
SELECT portal, column_name, value, count(*) AS rows FROM (
  SELECT portal, 'country' AS column_name, country AS value FROM {_PROFILED} p
  UNION ALL SELECT portal, 'gender', gender FROM {_PROFILED} p
  UNION ALL SELECT portal, 'category', category FROM {_PROFILED} p
  UNION ALL SELECT portal, 'brand', brand FROM {_PROFILED} p
) WHERE value IS NOT NULL GROUP BY ALL
"""

PER_COUNTRY_VALUE_COUNTS_SQL = f"""
SELECT portal, column_name, value, rows / 4.0 AS per_country FROM ({LISTING_VALUE_COUNTS_SQL})
WHERE column_name <> 'country'
"""

TOP_BRANDS_SQL = f"""
SELECT portal, CAST(rank AS INTEGER) AS rank, brand, rows FROM (
  SELECT portal, value AS brand, rows,
         row_number() OVER (PARTITION BY portal ORDER BY rows DESC, value) AS rank
  FROM ({LISTING_VALUE_COUNTS_SQL}) WHERE column_name = 'brand'
) WHERE rank <= 20
"""

COLUMN_VOCABULARY_SQL = f"""
SELECT DISTINCT portal, 'gender' AS column_name, gender AS value FROM {_PROFILED} p
UNION
SELECT DISTINCT portal, 'category', category FROM {_PROFILED} p
"""

_TOP_A = """
(SELECT brand, CAST(row_number() OVER (ORDER BY n DESC, brand) AS INTEGER) AS a_rank
 FROM (SELECT brand, count(*) AS n FROM portal_a_listings WHERE brand IS NOT NULL GROUP BY brand)
 ORDER BY n DESC, brand LIMIT 11)
"""
_B_BRANDS = "(SELECT DISTINCT brand FROM portal_b_listings WHERE currency IS NOT NULL AND brand IS NOT NULL)"

SHARED_TOP_BRANDS_SQL = f"SELECT brand, a_rank FROM {_TOP_A} t WHERE brand IN {_B_BRANDS}"
MISSING_TOP_BRANDS_SQL = f"SELECT brand, a_rank FROM {_TOP_A} t WHERE brand NOT IN {_B_BRANDS}"

LISTING_PREVIEW_SQL = """
SELECT portal, CAST(rank AS INTEGER) AS rank, url FROM (
  SELECT portal, url, row_number() OVER (PARTITION BY portal ORDER BY url) AS rank FROM (
    SELECT DISTINCT 'portal_a' AS portal, url FROM portal_a_listings WHERE url IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'portal_b', url FROM portal_b_listings WHERE url IS NOT NULL
  )
) WHERE rank <= 10
"""

PROTOTYPE_SUBSET_SQL = """
SELECT * FROM portal_b_listings
WHERE brand IN ('Maison Aurelle', 'MAISON AURELLE', 'Tessaline') AND country IN ('kw', 'ae')
"""
