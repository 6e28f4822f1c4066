"""DuckDB SQL stating what the comparison jobs return."""

from __future__ import annotations

from shelfprice.plans.feed_sql import ingested_summary_sql, stage_feed_sql
from shelfprice.plans.reports_sql import cheapest_portal_sql
from shelfprice.plans.summary_sql import pricing_summary_sql, usd_facts_sql

_SAME_GROUP = " AND ".join(
    f"o.{key} IS NOT DISTINCT FROM n.{key}" for key in ("crawl_date", "country", "gender", "category", "brand", "portal")
)
_KEYS = ", ".join(f"n.{key}" for key in ("crawl_date", "country", "gender", "category", "brand", "portal"))


def _feed_summary(only_by_morning: bool) -> str:
    days = {"portal_a": "s.crawl_date", "portal_b": "DATE '1970-01-01' + CAST(floor(s.crawl_date / 86400000) AS INTEGER)"}
    sql = pricing_summary_sql()
    for portal, day in days.items():
        rows = stage_feed_sql(portal)
        if only_by_morning:
            rows = (
                f"SELECT s.* FROM ({rows}) s JOIN feed_lines f USING (line_id) "
                f"WHERE f.arrived_at <= CAST({day} + 1 AS TIMESTAMP) + INTERVAL 6 HOUR"
            )
        sql = sql.replace(f"FROM {portal}_listings l", f"FROM ({rows}) l")
    return sql


def morning_summary_drift_sql() -> str:
    return f"""
SELECT {_KEYS}, coalesce(o.count_products, 0), n.count_products, o.avg_price_usd, n.avg_price_usd,
       100 * (n.avg_price_usd - o.avg_price_usd) / nullif(o.avg_price_usd, 0)
FROM ({_feed_summary(False)}) n LEFT JOIN ({_feed_summary(True)}) o ON {_SAME_GROUP}
"""


def _changed_groups(before: str, after: str) -> str:
    """Groups that only one of two summaries has, or whose count differs."""
    keys = _KEYS.replace("n.", "")
    return f"""
SELECT {keys}, CASE WHEN old IS NULL THEN 'new' WHEN new IS NULL THEN 'gone' ELSE 'changed' END,
       coalesce(old, 0), coalesce(new, 0), avg_old, avg_new
FROM (
  SELECT {keys}, max(count_products) FILTER (NOT later) AS old, max(count_products) FILTER (later) AS new,
         max(avg_price_usd) FILTER (NOT later) AS avg_old, max(avg_price_usd) FILTER (later) AS avg_new
  FROM (SELECT *, false AS later FROM ({before}) UNION ALL SELECT *, true FROM ({after}))
  GROUP BY ALL
) WHERE old IS DISTINCT FROM new
"""


def withdraw_crawl_files_sql(feed: str, pattern: str) -> str:
    after = ingested_summary_sql().replace(
        "FROM feed_lines", f"FROM (SELECT * FROM feed_lines WHERE NOT (feed = '{feed}' AND file_name LIKE '{pattern}'))"
    )
    return _changed_groups(ingested_summary_sql(), after)


def extend_brand_dictionary_sql(entry: tuple[str, str, str]) -> str:
    values = ", ".join("'" + value.replace("'", "''") + "'" for value in entry)
    after = pricing_summary_sql().replace("brand_map b", f"(SELECT * FROM brand_map UNION ALL SELECT {values}) b")
    return _changed_groups(pricing_summary_sql(), after)


def rate_sensitivity_sql() -> str:
    rates = "(SELECT country, valid_from, min(units_per_usd) AS units_per_usd FROM fx_rate_history WHERE units_per_usd > 0 GROUP BY ALL)"
    dollar_rate = f"(SELECT arg_max(h.units_per_usd, h.valid_from) FROM {rates} h WHERE h.country = 'kw' AND h.valid_from <= b_rows.crawl_date)"
    daily = usd_facts_sql().replace("/ 3.22", f"* {dollar_rate}").replace(
        "LEFT JOIN fx_rates r ON r.country = f.country",
        f"ASOF LEFT JOIN {rates} r ON r.country = f.country AND f.crawl_date >= r.valid_from",
    )
    return f"""
WITH daily AS (
  SELECT crawl_date, country, brand,
         round(CAST(sum(CAST(price_usd AS DECIMAL(24, 2))) FILTER (portal = 'portal_a') AS DOUBLE) / count(price_usd) FILTER (portal = 'portal_a'), 2) AS a,
         round(CAST(sum(CAST(price_usd AS DECIMAL(24, 2))) FILTER (portal = 'portal_b') AS DOUBLE) / count(price_usd) FILTER (portal = 'portal_b'), 2) AS b
  FROM ({daily}) GROUP BY ALL
), answers AS (
  SELECT c.crawl_date, c.country, c.brand, c.cheapest_portal AS fixed, a, b,
         CASE WHEN a < b THEN 'portal_a' WHEN b < a THEN 'portal_b' WHEN a = b THEN 'tie' END AS own
  FROM ({cheapest_portal_sql()}) c LEFT JOIN daily d
    ON c.crawl_date IS NOT DISTINCT FROM d.crawl_date AND c.country IS NOT DISTINCT FROM d.country AND c.brand = d.brand
)
SELECT crawl_date, country, brand, fixed, a, b, own, own <> fixed FROM answers
"""
