"""DuckDB SQL stating what the report jobs return, over the source tables."""

from __future__ import annotations

from shelfprice.plans.summary_sql import pricing_summary_sql, usd_facts_sql


def _with(**ctes: str) -> str:
    return "WITH " + ",\n".join(f"{name} AS ({body})" for name, body in ctes.items()) + "\n"


def _usd() -> str:
    return _with(usd=usd_facts_sql())


def _summary() -> str:
    return _with(summary=pricing_summary_sql())


def cheapest_portal_sql() -> str:
    return _usd() + """
, means AS (
  SELECT crawl_date, country, brand,
         -- exact mean of whole cents, rounded half away from zero with integer arithmetic
         ((2 * sum(cents) FILTER (WHERE portal = 'portal_a') + count(*) FILTER (WHERE portal = 'portal_a'))
           // (2 * count(*) FILTER (WHERE portal = 'portal_a'))) / 100.0 AS a,
         ((2 * sum(cents) FILTER (WHERE portal = 'portal_b') + count(*) FILTER (WHERE portal = 'portal_b'))
           // (2 * count(*) FILTER (WHERE portal = 'portal_b'))) / 100.0 AS b
  FROM (SELECT *, CAST(round(price_usd * 100) AS BIGINT) AS cents FROM usd)
  WHERE brand IS NOT NULL AND price_usd IS NOT NULL GROUP BY ALL
)
SELECT crawl_date, country, brand, a AS portal_a_mean_usd, b AS portal_b_mean_usd,
       CASE WHEN a < b THEN 'portal_a' WHEN b < a THEN 'portal_b' ELSE 'tie' END AS cheapest_portal
FROM means WHERE a IS NOT NULL AND b IS NOT NULL
"""


def catalogue_size_sql() -> str:
    return _summary() + """
SELECT crawl_date, country, brand,
       coalesce(sum(count_products) FILTER (WHERE portal = 'portal_a'), 0) AS portal_a_products,
       coalesce(sum(count_products) FILTER (WHERE portal = 'portal_b'), 0) AS portal_b_products,
       coalesce(sum(count_products) FILTER (WHERE portal = 'portal_b'), 0)
         - coalesce(sum(count_products) FILTER (WHERE portal = 'portal_a'), 0) AS b_minus_a
FROM summary WHERE brand IS NOT NULL GROUP BY ALL
"""


def daily_summary_change_sql() -> str:
    return _summary() + """
, w AS (
  SELECT *, lag(crawl_date) OVER g AS prev_crawl_date, lag(avg_price_usd) OVER g AS prev_avg_price_usd,
         lag(count_products) OVER g AS prev_count_products
  FROM summary
  WINDOW g AS (PARTITION BY country, gender, category, brand, portal ORDER BY crawl_date)
)
SELECT crawl_date, country, gender, category, brand, portal, prev_crawl_date, avg_price_usd,
       prev_avg_price_usd, avg_price_usd - prev_avg_price_usd AS avg_change, count_products,
       prev_count_products, count_products - prev_count_products AS count_change
FROM w
"""


_REACHING = """
reaching AS (
  SELECT l.crawl_date, l.country, b.canonical AS brand, 'portal_a' AS portal, l.portal_itemid AS product_id,
         l.price_discount, l.sold_out
  FROM portal_a_listings l
  JOIN gender_map g ON g.portal_a_value = l.gender
  JOIN category_map c ON c.portal_a_value = l.category
  JOIN brand_map b ON b.portal_a_value = l.brand
  WHERE l.gender IN ('Women', 'Men') AND l.category IN ('clothing', 'shoes', 'bags') AND l.brand IS NOT NULL
  UNION ALL
  SELECT DATE '1970-01-01' + CAST(floor(l.crawl_date / 86400000) AS INTEGER), l.country, b.canonical,
         'portal_b', l.portal_itemid, l.price_discount, l.sold_out
  FROM portal_b_listings l
  LEFT JOIN brand_map b ON b.portal_b_value = l.brand
  WHERE l.gender IS NOT NULL AND l.category IS NOT NULL AND l.brand IS NOT NULL AND l.price IS NOT NULL
    AND l.portal_itemid IS NOT NULL AND l.gender IN ('women', 'men')
    AND l.category IN ('Clothing', 'Shoes', 'Bags') AND l.portal_itemid <> 'item'
),
per_product AS (
  SELECT crawl_date, country, brand, portal, product_id,
         max(CAST(nullif(regexp_extract(price_discount, '([0-9]+)%', 1), '') AS INTEGER)) AS pct,
         bool_or(coalesce(sold_out, false)) AS sold_out
  FROM reaching WHERE brand IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
)
"""


def discount_profile_sql() -> str:
    return "WITH " + _REACHING + """
SELECT crawl_date, country, brand, portal, count(*) AS products, count(*) FILTER (WHERE pct > 0) AS on_sale_products,
       avg(pct) FILTER (WHERE pct > 0) AS avg_discount_pct, max(pct) FILTER (WHERE pct > 0) AS max_discount_pct
FROM per_product GROUP BY ALL
"""


def sold_out_share_sql() -> str:
    return "WITH " + _REACHING + """
SELECT crawl_date, country, brand, portal, count(*) AS listed_products,
       count(*) FILTER (WHERE sold_out) AS sold_out_products,
       count(*) FILTER (WHERE sold_out) / count(*) AS sold_out_share
FROM per_product GROUP BY ALL
"""


def discount_depth_histogram_sql() -> str:
    return "WITH " + _REACHING + """
SELECT portal, country, CAST(floor(pct / 10) * 10 AS INTEGER) AS bucket_start, count(*) AS product_days
FROM per_product WHERE pct > 0 GROUP BY ALL
"""


def sale_periods_sql() -> str:
    return "WITH " + _REACHING + """
, daily AS (
  SELECT portal, country, product_id, crawl_date, max(pct) AS pct, min(brand) AS brand
  FROM per_product GROUP BY ALL
),
marked AS (
  SELECT *, coalesce(pct > 0, false) AS on_sale,
         sum(CASE WHEN coalesce(pct > 0, false) THEN 0 ELSE 1 END)
           OVER (PARTITION BY portal, country, product_id ORDER BY crawl_date) AS breaks
  FROM daily
)
SELECT portal, country, product_id, min(brand) AS brand, min(crawl_date) AS start_date, max(crawl_date) AS end_date,
       count(*) AS sale_days, max(pct) AS max_discount_pct, min(pct) AS min_discount_pct
FROM marked WHERE on_sale GROUP BY portal, country, product_id, breaks
"""


def distinct_product_catalogue_sql() -> str:
    return _usd() + """
SELECT crawl_date, country, gender, category, brand, portal, count(*) AS fact_rows,
       count(DISTINCT product_id) AS distinct_products
FROM usd GROUP BY ALL
"""


def summary_rollup_sql() -> str:
    return _summary() + """
, rolled AS (
  SELECT crawl_date, portal, country, brand, GROUPING(country, brand) AS gid,
         coalesce(sum(count_products), 0) AS products,
         sum(CASE WHEN count_products > 0 THEN avg_price_usd * count_products END) AS weighted
  FROM summary
  GROUP BY GROUPING SETS ((crawl_date, portal, country), (crawl_date, portal, brand), (crawl_date, portal))
)
SELECT crawl_date, portal, CASE gid WHEN 1 THEN 'country' WHEN 2 THEN 'brand' ELSE 'portal' END AS level,
       country, brand, products, CASE WHEN products > 0 THEN weighted / products END AS mean_price_usd
FROM rolled
"""


def brand_price_gap_sql() -> str:
    return _usd() + """
, m AS (
  SELECT country, brand,
         avg(price_usd) FILTER (WHERE portal = 'portal_a') AS a, count(*) FILTER (WHERE portal = 'portal_a') AS a_rows,
         avg(price_usd) FILTER (WHERE portal = 'portal_b') AS b, count(*) FILTER (WHERE portal = 'portal_b') AS b_rows
  FROM usd WHERE brand IS NOT NULL AND price_usd IS NOT NULL GROUP BY ALL
)
SELECT country, brand, a AS portal_a_mean_usd, b AS portal_b_mean_usd, 100 * (a - b) / b AS gap_pct, a_rows, b_rows
FROM m WHERE a_rows > 0 AND b_rows > 0
"""


def price_band_histogram_sql() -> str:
    return _usd() + """
SELECT portal, category,
       CASE WHEN price_usd >= 2500 THEN 2500 WHEN price_usd >= 1000 THEN 1000 WHEN price_usd >= 500 THEN 500
            WHEN price_usd >= 250 THEN 250 WHEN price_usd >= 100 THEN 100 ELSE 0 END AS band_low,
       count(*) AS facts
FROM usd WHERE price_usd IS NOT NULL GROUP BY ALL
"""


def country_price_spread_sql() -> str:
    return _usd() + """
, m AS (
  SELECT crawl_date, portal, category, brand, country, avg(price_usd) AS mean
  FROM usd WHERE brand IS NOT NULL AND category IS NOT NULL AND price_usd IS NOT NULL GROUP BY ALL
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY crawl_date, portal, category, brand ORDER BY mean, country) AS lo,
         row_number() OVER (PARTITION BY crawl_date, portal, category, brand ORDER BY mean DESC, country) AS hi,
         count(*) OVER (PARTITION BY crawl_date, portal, category, brand) AS countries
  FROM m
)
SELECT l.crawl_date, l.portal, l.category, l.brand, l.countries, l.country AS cheapest_country,
       h.country AS dearest_country, l.mean AS min_mean_usd, h.mean AS max_mean_usd,
       100 * (h.mean - l.mean) / l.mean AS spread_pct
FROM r l JOIN r h USING (crawl_date, portal, category, brand)
WHERE l.lo = 1 AND h.hi = 1 AND l.countries >= 2
"""


def weekly_brand_prices_sql() -> str:
    return _usd() + """
SELECT CAST(date_trunc('week', crawl_date) AS DATE) AS week_start, country, brand, portal,
       count(DISTINCT crawl_date) AS crawl_days, count(*) AS priced_facts, avg(price_usd) AS mean_price_usd,
       count(DISTINCT product_id) AS distinct_products
FROM usd WHERE price_usd IS NOT NULL GROUP BY ALL
"""


def summary_reconciliation_sql() -> str:
    return _with(usd=usd_facts_sql(), summary=pricing_summary_sql()) + """
, f AS (SELECT portal, count(*) AS fact_rows, count(price_usd) AS priced_facts FROM usd GROUP BY portal),
s AS (
  SELECT portal, count(*) AS summary_groups, sum(count_products) AS summary_count_sum,
         count(*) FILTER (WHERE count_products > 0
                          AND NOT coalesce(min_price_usd <= avg_price_usd AND avg_price_usd <= max_price_usd, false))
           AS order_violations
  FROM summary GROUP BY portal
)
SELECT portal, fact_rows, priced_facts, summary_groups, summary_count_sum, order_violations,
       priced_facts = summary_count_sum AND order_violations = 0 AS balanced
FROM f JOIN s USING (portal)
"""


def exact_price_quantiles_sql() -> str:
    return _usd() + """
, c AS (
  SELECT crawl_date, country, category, brand, portal, price_usd, count(*) AS cnt
  FROM usd WHERE price_usd IS NOT NULL GROUP BY ALL
),
r AS (
  SELECT *, sum(cnt) OVER (PARTITION BY crawl_date, country, category, brand, portal ORDER BY price_usd) AS cum,
         sum(cnt) OVER (PARTITION BY crawl_date, country, category, brand, portal) AS n
  FROM c
)
SELECT crawl_date, country, category, brand, portal, any_value(n) AS n,
       min(price_usd) FILTER (WHERE cum * 2 >= n) AS p50_usd,
       min(price_usd) FILTER (WHERE cum * 10 >= n * 9) AS p90_usd
FROM r GROUP BY ALL
"""


def price_outliers_sql() -> str:
    return _usd() + """
, p AS (SELECT * FROM usd WHERE price_usd IS NOT NULL),
med AS (
  SELECT portal, country, category, brand, n,
         min(price_usd) FILTER (WHERE cum * 2 >= n) AS m
  FROM (SELECT *, count(*) OVER (PARTITION BY portal, country, category, brand ORDER BY price_usd
                                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
               count(*) OVER (PARTITION BY portal, country, category, brand) AS n FROM p)
  GROUP BY portal, country, category, brand, n
),
dev AS (
  SELECT p.*, abs(p.price_usd - med.m) AS d, med.m, med.n
  FROM p JOIN med ON p.portal IS NOT DISTINCT FROM med.portal AND p.country IS NOT DISTINCT FROM med.country
    AND p.category IS NOT DISTINCT FROM med.category AND p.brand IS NOT DISTINCT FROM med.brand
),
mad AS (
  SELECT portal, country, category, brand, min(d) FILTER (WHERE cum * 2 >= n) AS mad
  FROM (SELECT *, count(*) OVER (PARTITION BY portal, country, category, brand ORDER BY d
                                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum FROM dev)
  GROUP BY ALL
)
SELECT dev.portal, dev.country, dev.category, dev.brand, dev.crawl_date, dev.product_id, dev.price_usd,
       dev.m AS group_median, dev.d / mad.mad AS robust_score
FROM dev JOIN mad ON dev.portal IS NOT DISTINCT FROM mad.portal AND dev.country IS NOT DISTINCT FROM mad.country
  AND dev.category IS NOT DISTINCT FROM mad.category AND dev.brand IS NOT DISTINCT FROM mad.brand
WHERE dev.n >= 5 AND mad.mad > 0 AND dev.d / mad.mad > 6
"""




def _daily() -> str:
    return _usd() + """
, daily AS (
  SELECT portal, country, product_id, crawl_date, min(price) AS price
  FROM usd WHERE product_id IS NOT NULL AND price IS NOT NULL GROUP BY ALL
)
"""


def product_price_history_sql() -> str:
    return _daily() + """
, marked AS (
  SELECT *, CASE WHEN price = lag(price) OVER g THEN 0 ELSE 1 END AS new_run FROM daily
  WINDOW g AS (PARTITION BY portal, country, product_id ORDER BY crawl_date)
),
runs AS (
  SELECT *, sum(new_run) OVER (PARTITION BY portal, country, product_id ORDER BY crawl_date) AS run FROM marked
),
periods AS (
  SELECT portal, country, product_id, min(crawl_date) AS valid_from, max(crawl_date) AS valid_to,
         any_value(price) AS price, count(*) AS observed_days
  FROM runs GROUP BY portal, country, product_id, run
)
SELECT *, valid_to = max(valid_to) OVER (PARTITION BY portal, country, product_id) AS is_current FROM periods
"""


def product_price_changes_sql() -> str:
    return _daily() + """
, paired AS (
  SELECT *, lag(crawl_date) OVER g AS prev_crawl_date, lag(price) OVER g AS prev_price FROM daily
  WINDOW g AS (PARTITION BY portal, country, product_id ORDER BY crawl_date)
)
SELECT portal, country, product_id, crawl_date, prev_crawl_date, prev_price, price,
       100.0 * (price - prev_price) / prev_price AS change_pct
FROM paired WHERE prev_price IS NOT NULL AND price <> prev_price
"""


def latest_product_state_sql() -> str:
    return _usd() + """
, per_day AS (
  SELECT portal, country, product_id, crawl_date, min(price) AS price
  FROM usd WHERE product_id IS NOT NULL GROUP BY ALL
)
SELECT portal, country, product_id, min(crawl_date) AS first_crawl_date, max(crawl_date) AS last_crawl_date,
       arg_max(price, crawl_date) AS last_price, count(*) AS days_seen
FROM per_day GROUP BY ALL
"""


def new_and_delisted_products_sql() -> str:
    return _usd() + """
, present AS (SELECT DISTINCT portal, country, crawl_date, product_id FROM usd WHERE product_id IS NOT NULL),
days AS (
  SELECT portal, country, crawl_date, lag(crawl_date) OVER (PARTITION BY portal, country ORDER BY crawl_date) AS prev
  FROM (SELECT DISTINCT portal, country, crawl_date FROM present)
)
SELECT d.portal, d.country, d.crawl_date, d.prev AS prev_crawl_date,
  (SELECT count(*) FROM present p WHERE p.portal = d.portal AND p.country IS NOT DISTINCT FROM d.country AND p.crawl_date = d.crawl_date) AS products,
  (SELECT count(*) FROM present p WHERE p.portal = d.portal AND p.country IS NOT DISTINCT FROM d.country AND p.crawl_date = d.crawl_date
     AND NOT EXISTS (SELECT 1 FROM present q WHERE q.portal = p.portal AND q.country IS NOT DISTINCT FROM p.country
                     AND q.crawl_date = d.prev AND q.product_id = p.product_id)) AS new_products,
  (SELECT count(*) FROM present p WHERE p.portal = d.portal AND p.country IS NOT DISTINCT FROM d.country AND p.crawl_date = d.prev
     AND NOT EXISTS (SELECT 1 FROM present q WHERE q.portal = p.portal AND q.country IS NOT DISTINCT FROM p.country
                     AND q.crawl_date = d.crawl_date AND q.product_id = p.product_id)) AS delisted_products
FROM days d WHERE d.prev IS NOT NULL
"""


def brand_price_index_sql() -> str:
    return _usd() + """
, daily AS (
  SELECT portal, country, brand, product_id, crawl_date, min(price) AS price
  FROM usd WHERE brand IS NOT NULL AND product_id IS NOT NULL AND price IS NOT NULL GROUP BY ALL
),
days AS (
  SELECT portal, country, brand, crawl_date,
         lag(crawl_date) OVER (PARTITION BY portal, country, brand ORDER BY crawl_date) AS prev
  FROM (SELECT DISTINCT portal, country, brand, crawl_date FROM daily)
),
ratios AS (
  SELECT d.portal, d.country, d.brand, d.crawl_date, count(*) AS matched, avg(ln(c.price / p.price)) AS lr
  FROM days d
  JOIN daily c ON c.portal = d.portal AND c.country IS NOT DISTINCT FROM d.country AND c.brand = d.brand AND c.crawl_date = d.crawl_date
  JOIN daily p ON p.portal = d.portal AND p.country IS NOT DISTINCT FROM d.country AND p.brand = d.brand AND p.crawl_date = d.prev
              AND p.product_id = c.product_id
  GROUP BY ALL
)
SELECT d.portal, d.country, d.brand, d.crawl_date, coalesce(r.matched, 0) AS matched_products,
       100 * exp(sum(coalesce(r.lr, 0)) OVER (PARTITION BY d.portal, d.country, d.brand ORDER BY d.crawl_date)) AS index_value
FROM days d LEFT JOIN ratios r ON r.portal = d.portal AND r.country IS NOT DISTINCT FROM d.country
  AND r.brand = d.brand AND r.crawl_date = d.crawl_date
"""


def daily_price_moves_sql() -> str:
    return _daily() + """
, paired AS (
  SELECT *, lag(price) OVER (PARTITION BY portal, country, product_id ORDER BY crawl_date) AS prev_price FROM daily
)
SELECT portal, country, crawl_date, count(*) AS repriced_products,
       count(*) FILTER (WHERE price > prev_price) AS raised, count(*) FILTER (WHERE price < prev_price) AS cut,
       count(*) FILTER (WHERE price = prev_price) AS unchanged,
       avg(100.0 * (price - prev_price) / prev_price) FILTER (WHERE price <> prev_price) AS mean_change_pct
FROM paired WHERE prev_price IS NOT NULL GROUP BY ALL
"""
