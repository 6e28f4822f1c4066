"""DuckDB SQL stating what the jobs return, used to test them.

Each query runs over the source tables registered as views under their names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _read(name: str) -> str:
    """SQL text of ``<name>.sql`` without its comment lines, ready to embed."""
    lines = (_HERE / f"{name}.sql").read_text().splitlines()
    return "\n".join(line for line in lines if not line.lstrip().startswith("--"))


def usd_facts_sql() -> str:
    return _read("usd_facts")


def pricing_summary_sql() -> str:
    return _read("pricing_summary").replace("{usd_facts}", usd_facts_sql())


def quality_checks_sql() -> str:
    """The five check observations and verdicts over facts and summary."""
    return f"""
WITH usd AS ({usd_facts_sql()}),
summary AS ({pricing_summary_sql()}),
observed AS (
  SELECT 'fact_a_not_empty' AS check_name, (SELECT count(*) FROM usd WHERE portal = 'portal_a') AS observed,
         '>' AS comparison, 0 AS expected
  UNION ALL SELECT 'fact_b_not_empty', (SELECT count(*) FROM usd WHERE portal = 'portal_b'), '>', 0
  UNION ALL SELECT 'summary_not_empty', (SELECT count(*) FROM summary), '>', 0
  UNION ALL SELECT 'fact_a_null_ids', (SELECT count(*) FROM usd WHERE portal = 'portal_a' AND product_id IS NULL), '=', 0
  UNION ALL SELECT 'fact_b_null_ids', (SELECT count(*) FROM usd WHERE portal = 'portal_b' AND product_id IS NULL), '=', 0
)
SELECT check_name, observed, comparison, expected,
       CASE comparison WHEN '>' THEN observed > expected ELSE observed = expected END AS passed
FROM observed
"""


def fact_key_check_sql() -> str:
    """Row and NULL-id counts per portal; correct ids are never NULL or repeated."""
    return f"""
WITH usd AS ({usd_facts_sql()})
SELECT portal, count(*) AS fact_rows, count(*) FILTER (WHERE product_id IS NULL) AS null_product_ids,
       0 AS null_scrape_ids, 0 AS repeated_scrape_ids
FROM usd GROUP BY portal
"""
