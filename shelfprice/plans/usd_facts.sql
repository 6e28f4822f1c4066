-- Both portals' facts with a portal label and the US-dollar price, in DuckDB SQL
-- over the source tables registered as views under their names.
WITH fact_a AS (
    SELECT DISTINCT
        l.crawl_date,
        l.country,
        l.portal_itemid AS product_id,
        g.canonical AS gender,
        b.canonical AS brand,
        c.canonical AS category,
        CAST(replace(l.price, ',', '') AS DECIMAL(24, 6)) AS price,
        l.currency
    FROM portal_a_listings l
    JOIN gender_map g ON g.portal_a_value = l.gender
    JOIN category_map c ON c.portal_a_value = l.category
    JOIN brand_map b ON b.portal_a_value = l.brand
    WHERE l.gender IN ('Women', 'Men')
      AND l.category IN ('clothing', 'shoes', 'bags')
      AND l.brand IS NOT NULL
),
b_rows AS (
    SELECT
        DATE '1970-01-01' + CAST(floor(l.crawl_date / 86400000) AS INTEGER) AS crawl_date,
        l.country,
        l.portal_itemid AS product_id,
        g.canonical AS gender,
        b.canonical AS brand,
        c.canonical AS category,
        CAST(replace(replace(l.price, ',', ''), '$', '') AS DECIMAL(24, 6)) AS parsed,
        l.currency
    FROM portal_b_listings l
    LEFT JOIN gender_map g ON g.portal_b_value = l.gender
    LEFT JOIN category_map c ON c.portal_b_value = l.category
    LEFT JOIN brand_map b ON b.portal_b_value = l.brand
    WHERE l.gender IS NOT NULL AND l.category IS NOT NULL AND l.brand IS NOT NULL
      AND l.price IS NOT NULL AND l.portal_itemid IS NOT NULL
      AND l.gender IN ('women', 'men')
      AND l.category IN ('Clothing', 'Shoes', 'Bags')
      AND l.portal_itemid <> 'item'
),
fact_b AS (
    SELECT DISTINCT
        crawl_date, country, product_id, gender, brand, category,
        CASE WHEN starts_with(currency, '$')
             THEN CAST(round(CAST(parsed AS DECIMAL(30, 10)) / 3.22, 2) AS DECIMAL(24, 6))
             ELSE parsed END AS price,
        CASE WHEN starts_with(currency, '$') THEN 'KWD' ELSE currency END AS currency
    FROM b_rows
),
facts AS (
    SELECT 'portal_a' AS portal, crawl_date, country, product_id, gender, brand, category,
           CAST(round_even(price, 0) AS INTEGER) AS price, currency
    FROM fact_a
    UNION ALL
    SELECT 'portal_b' AS portal, crawl_date, country, product_id, gender, brand, category,
           CAST(round_even(price, 0) AS INTEGER) AS price, currency
    FROM fact_b
)
SELECT f.portal, f.crawl_date, f.country, f.product_id, f.gender, f.brand, f.category, f.price,
       f.currency, round(f.price / CAST(r.units_per_usd AS DOUBLE), 2) AS price_usd
FROM facts f
LEFT JOIN fx_rates r ON r.country = f.country
