-- The brand pricing summary in DuckDB SQL over the US-dollar facts query.
WITH usd AS ({usd_facts})
SELECT crawl_date, country, gender, category, brand, portal,
       avg(price_usd) AS avg_price_usd,
       max(price_usd) AS max_price_usd,
       min(price_usd) AS min_price_usd,
       round(stddev_samp(price_usd), 2) AS stddev_price_usd,
       CAST(count(price_usd) AS INTEGER) AS count_products
FROM usd
GROUP BY ALL
ORDER BY crawl_date, country NULLS LAST, gender NULLS LAST, category NULLS LAST,
         brand NULLS LAST, portal
