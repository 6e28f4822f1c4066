"""SQL statements of the trend reports over the US-dollar facts."""

from __future__ import annotations

from shelfprice.plans.summary_sql import usd_facts_sql

LISTING_LIFETIMES_SQL = f"""
WITH facts AS ({usd_facts_sql()}),
seen AS (
    SELECT portal, country, product_id, min(crawl_date) AS first, max(crawl_date) AS last
    FROM facts WHERE product_id IS NOT NULL GROUP BY ALL
),
crawls AS (
    SELECT portal, country, min(crawl_date) AS opened, max(crawl_date) AS latest
    FROM facts WHERE product_id IS NOT NULL GROUP BY ALL
),
spans AS (
    SELECT s.portal, s.country, s.last - s.first + 1 AS days_listed, c.latest - s.last >= 7 AS gone
    FROM seen s JOIN crawls c ON s.portal = c.portal AND s.country IS NOT DISTINCT FROM c.country
    WHERE s.first > c.opened
),
ends AS (
    SELECT portal, country, days_listed, count(*) FILTER (gone) AS delisted
    FROM spans GROUP BY ALL HAVING count(*) FILTER (gone) > 0
),
risks AS (
    SELECT e.*, (
        SELECT count(*) FROM spans s
        WHERE s.portal = e.portal AND s.country IS NOT DISTINCT FROM e.country AND s.days_listed >= e.days_listed
    ) AS at_risk
    FROM ends e
)
SELECT r.portal, r.country, r.days_listed, r.at_risk, r.delisted, (
    SELECT product(1 - s.delisted / s.at_risk) FROM risks s
    WHERE s.portal = r.portal AND s.country IS NOT DISTINCT FROM r.country AND s.days_listed <= r.days_listed
) AS survival
FROM risks r
"""

FILLED_CRAWL_GAPS_SQL = f"""
WITH priced AS (
    SELECT portal, country, brand, product_id, crawl_date, min(price_usd) AS usd
    FROM ({usd_facts_sql()})
    WHERE brand IS NOT NULL AND product_id IS NOT NULL AND price_usd IS NOT NULL
    GROUP BY ALL
),
days AS (SELECT DISTINCT portal, country, crawl_date AS day FROM priced),
spans AS (
    SELECT portal, country, brand, product_id, min(crawl_date) AS first, max(crawl_date) AS last FROM priced GROUP BY ALL
),
panel AS (
    SELECT d.day AS crawl_date, s.*
    FROM spans s JOIN days d ON s.portal = d.portal AND s.country = d.country AND d.day BETWEEN s.first AND s.last
),
filled AS (
    SELECT p.crawl_date, p.country, p.brand, p.portal, q.usd, q.crawl_date = p.crawl_date AS observed
    FROM panel p ASOF JOIN priced q
    ON p.portal = q.portal AND p.country = q.country AND p.brand = q.brand AND p.product_id = q.product_id
    AND p.crawl_date >= q.crawl_date
)
SELECT crawl_date, country, brand, portal, count(*) AS products, count(*) FILTER (observed) AS observed_products,
    avg(usd) AS mean_price_usd, avg(usd) FILTER (observed) AS observed_mean_usd
FROM filled GROUP BY ALL
"""
