"""DuckDB SQL stating what the audit jobs return, over the source tables."""

from __future__ import annotations

CURRENCY_PROFILE_SQL = """
WITH forms AS (
  SELECT 'portal_a' AS portal, country, CASE WHEN starts_with(currency, '$') THEN '$' ELSE currency END AS currency_form
  FROM portal_a_listings
  UNION ALL
  SELECT 'portal_b', country, CASE WHEN starts_with(currency, '$') THEN '$' ELSE currency END FROM portal_b_listings
),
local AS (SELECT * FROM (VALUES ('sa', 'SAR'), ('ae', 'AED'), ('kw', 'KWD'), ('qa', 'QAR'), ('bh', 'BHD')) t(country, code))
SELECT f.portal, f.country, f.currency_form, count(*) AS rows,
       CASE WHEN f.currency_form IS NULL OR any_value(l.code) IS NULL THEN NULL
            ELSE f.currency_form = any_value(l.code) END AS is_local
FROM forms f LEFT JOIN local l ON l.country = f.country
GROUP BY f.portal, f.country, f.currency_form
"""

_A_FLAGS = """
  SELECT l.*, g.portal_a_value IS NOT NULL AS in_gender, c.portal_a_value IS NOT NULL AS in_category,
         b.portal_a_value IS NOT NULL AS in_brand,
         l.gender IS NOT NULL AND l.category IS NOT NULL AND l.brand IS NOT NULL
           AND l.gender IN ('Women', 'Men') AND l.category IN ('clothing', 'shoes', 'bags') AS passes
  FROM portal_a_listings l
  LEFT JOIN gender_map g ON g.portal_a_value = l.gender
  LEFT JOIN category_map c ON c.portal_a_value = l.category
  LEFT JOIN brand_map b ON b.portal_a_value = l.brand
"""
_B_FLAGS = """
  SELECT l.*, g.portal_b_value IS NOT NULL AS in_gender, c.portal_b_value IS NOT NULL AS in_category,
         b.portal_b_value IS NOT NULL AS in_brand,
         l.gender IS NOT NULL AND l.category IS NOT NULL AND l.brand IS NOT NULL AND l.price IS NOT NULL
           AND l.portal_itemid IS NOT NULL AND l.gender IN ('women', 'men')
           AND l.category IN ('Clothing', 'Shoes', 'Bags') AND coalesce(l.portal_itemid <> 'item', false) AS passes
  FROM portal_b_listings l
  LEFT JOIN gender_map g ON g.portal_b_value = l.gender
  LEFT JOIN category_map c ON c.portal_b_value = l.category
  LEFT JOIN brand_map b ON b.portal_b_value = l.brand
"""

UNPARSED_PRICE_AUDIT_SQL = f"""
SELECT 'portal_a' AS portal, price, count(*) AS rows,
       count(*) FILTER (WHERE passes AND in_gender AND in_category AND in_brand) AS reaching_fact_rows
FROM ({_A_FLAGS}) a
WHERE price IS NOT NULL AND NOT regexp_full_match(replace(price, ',', ''), '-?[0-9]+(\\.[0-9]*)?')
GROUP BY price
UNION ALL
SELECT 'portal_b', price, count(*), count(*) FILTER (WHERE passes)
FROM ({_B_FLAGS}) b
WHERE price IS NOT NULL AND NOT regexp_full_match(replace(replace(price, ',', ''), '$', ''), '-?[0-9]+(\\.[0-9]*)?')
GROUP BY price
"""

UNMAPPED_BRAND_REPORT_SQL = f"""
SELECT 'portal_a' AS portal, brand, count(*) AS listing_rows, 'dropped' AS effect
FROM ({_A_FLAGS}) a WHERE passes AND in_gender AND in_category AND NOT in_brand GROUP BY brand
UNION ALL
SELECT 'portal_b', brand, count(*), 'pooled_as_null'
FROM ({_B_FLAGS}) b WHERE passes AND in_gender AND in_category AND NOT in_brand GROUP BY brand
"""

DAILY_VOLUME_MONITOR_SQL = """
WITH v AS (
  SELECT 'portal_a' AS portal, country, crawl_date, count(*) AS rows, count(DISTINCT url) AS distinct_urls
  FROM portal_a_listings WHERE country IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'portal_b', country, DATE '1970-01-01' + CAST(floor(crawl_date / 86400000) AS INTEGER), count(*),
         count(DISTINCT url)
  FROM portal_b_listings WHERE country IS NOT NULL GROUP BY ALL
),
w AS (
  SELECT *, lag(crawl_date) OVER g AS prev_crawl_date, lag(rows) OVER g AS prev_rows FROM v
  WINDOW g AS (PARTITION BY portal, country ORDER BY crawl_date)
)
SELECT portal, country, crawl_date, rows, distinct_urls, prev_crawl_date, prev_rows,
       100.0 * (rows - prev_rows) / prev_rows AS change_pct, coalesce(rows < 0.5 * prev_rows, false) AS flagged
FROM w
"""


def _dictionary_cells() -> str:
    parts = []
    for name in ("brand", "gender", "category"):
        for column in ("canonical", "portal_a_value", "portal_b_value"):
            parts.append(f"SELECT '{name}' AS dictionary, '{column}' AS column_name, {column} AS value FROM {name}_map")
    return " UNION ALL ".join(parts)


DICTIONARY_KEY_CHECK_SQL = f"""
SELECT dictionary, column_name, value, CASE WHEN value IS NULL THEN 'null' ELSE 'duplicate' END AS problem,
       count(*) AS occurrences
FROM ({_dictionary_cells()}) GROUP BY dictionary, column_name, value
HAVING value IS NULL OR count(*) > 1
"""

APPROX_TOP_BRANDS_SQL = """
WITH r AS (
  SELECT 'portal_a' AS portal, brand FROM portal_a_listings UNION ALL SELECT 'portal_b', brand FROM portal_b_listings
),
c AS (SELECT portal, brand, count(*) AS n FROM r GROUP BY ALL),
t AS (SELECT portal, count(*) AS total FROM r GROUP BY portal)
SELECT c.portal, c.brand, CAST(c.n AS DOUBLE) AS approx_rows FROM c JOIN t USING (portal)
WHERE c.brand IS NOT NULL AND c.n >= 0.01 * t.total
"""

FEED_SCHEMA_PROFILE_SQL = """
WITH objects AS (
  SELECT feed, trim(body, ' \t\n\r') AS b FROM feed_lines
  WHERE json_valid(trim(body, ' \t\n\r')) AND json_type(trim(body, ' \t\n\r')) = 'OBJECT'
),
fields AS (SELECT feed, b, unnest(json_keys(b)) AS field FROM objects),
typed AS (
  SELECT feed, field, json_type(b, '$."' || field || '"') AS t,
         CASE WHEN json_type(b, '$."' || field || '"') = 'ARRAY'
              THEN len(list_filter(json_type(json_extract(b, '$."' || field || '"'), '$[*]'),
                                   lambda x: x NOT IN ('VARCHAR', 'NULL'))) = 0
         END AS text_list
  FROM fields
),
stats AS (
  SELECT feed, field, count(*) AS lines_present, count(*) FILTER (WHERE t = 'NULL') AS null_values,
         count(*) FILTER (WHERE t = 'BOOLEAN') AS bools, count(*) FILTER (WHERE t IN ('BIGINT', 'UBIGINT')) AS ints,
         count(*) FILTER (WHERE t = 'DOUBLE') AS fracs, count(*) FILTER (WHERE t = 'ARRAY' AND text_list) AS lists
  FROM typed GROUP BY ALL
)
SELECT feed, field,
       CASE WHEN lines_present = null_values THEN 'string'
            WHEN bools = lines_present - null_values THEN 'boolean'
            WHEN ints = lines_present - null_values THEN 'bigint'
            WHEN ints + fracs = lines_present - null_values THEN 'double'
            WHEN lists = lines_present - null_values THEN 'array<string>'
            ELSE 'string' END AS inferred_type,
       lines_present, null_values
FROM stats
"""
