"""DuckDB SQL stating what the dictionary and staging-entry jobs return."""

from __future__ import annotations

from shelfprice.plans.feed_sql import stage_feed_sql

STAGED_DICTIONARIES_SQL = """
SELECT 'brand' AS dictionary, canonical, portal_a_value, portal_b_value FROM brand_map
UNION ALL SELECT 'gender', canonical, portal_a_value, portal_b_value FROM gender_map
UNION ALL SELECT 'category', canonical, portal_a_value, portal_b_value FROM category_map
"""

# Portal A's eleven most listed brands, aliased, kept when portal B lists them.
BRAND_DICTIONARY_SQL = """
WITH top AS (
  SELECT brand, count(*) AS n FROM portal_a_listings WHERE brand IS NOT NULL
  GROUP BY brand ORDER BY n DESC, brand LIMIT 11
),
aliased AS (
  SELECT brand AS portal_a_value,
         CASE WHEN brand = 'MAISON AURELLE' THEN 'Maison Aurelle' ELSE brand END AS canonical
  FROM top
)
SELECT canonical, portal_a_value, canonical AS portal_b_value FROM aliased
WHERE canonical IN (SELECT brand FROM portal_b_listings WHERE currency IS NOT NULL AND brand IS NOT NULL)
"""

EXPORTED_DICTIONARIES_SQL = f"""
SELECT 'brand' AS dictionary, * FROM ({BRAND_DICTIONARY_SQL})
UNION ALL SELECT 'gender', * FROM (VALUES ('men', 'Men', 'men'), ('women', 'Women', 'women'))
UNION ALL SELECT 'category', * FROM (VALUES ('clothing', 'clothing', 'Clothing'), ('shoes', 'shoes', 'Shoes'),
                                            ('bags', 'bags', 'Bags'))
"""


def stage_all_sources_sql() -> str:
    return f"""
SELECT 'portal_a_staging' AS table_name, count(*) AS rows FROM ({stage_feed_sql('portal_a')})
UNION ALL SELECT 'portal_b_staging', count(*) FROM ({stage_feed_sql('portal_b')})
UNION ALL SELECT 'brand_dictionary', count(*) FROM brand_map
UNION ALL SELECT 'gender_dictionary', count(*) FROM gender_map
UNION ALL SELECT 'category_dictionary', count(*) FROM category_map
"""
