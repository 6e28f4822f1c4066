"""DuckDB SQL stating which raw feed lines staging accepts and what it stores."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from shelfprice.sources.feed import STAGING_COLUMNS


def _t(field: str) -> str:
    return f"json_type(j, '$.{field}')"


def _scalar_ok(field: str) -> str:
    return f"coalesce({_t(field)} IN ('NULL', 'VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'), true)"


def _checks(portal: str) -> str:
    parts = []
    for name, _ in STAGING_COLUMNS[portal]:
        if name == "crawl_date" and portal == "portal_a":
            parts.append(
                f"coalesce({_t(name)} = 'NULL' OR ({_t(name)} = 'VARCHAR' "
                f"AND regexp_full_match(json_extract_string(j, '$.crawl_date'), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                f"AND try_strptime(json_extract_string(j, '$.crawl_date'), '%Y-%m-%d') IS NOT NULL), true)"
            )
        elif name == "crawl_date":
            parts.append(f"coalesce({_t(name)} IN ('NULL', 'BIGINT', 'UBIGINT'), true)")
        elif name == "sold_out":
            parts.append(f"coalesce({_t(name)} IN ('NULL', 'BOOLEAN'), true)")
        elif name == "text" and portal == "portal_b":
            parts.append(
                f"coalesce({_t(name)} IN ('NULL', 'VARCHAR') OR ({_t(name)} = 'ARRAY' AND "
                "len(list_filter(json_type(j, '$.text[*]'), lambda x: x NOT IN ('VARCHAR', 'NULL'))) = 0), true)"
            )
        else:
            parts.append(_scalar_ok(name))
    return " AND ".join(parts)


def _classified(portal: str) -> str:
    return f"""
SELECT line_id, feed, file_name, line_no, arrived_at, b, j,
       CASE WHEN b = '' THEN 'empty'
            WHEN NOT coalesce(json_type(j) = 'OBJECT', false) THEN 'malformed'
            WHEN NOT ({_checks(portal)}) THEN 'bad_value' END AS reason
FROM (
  SELECT *, CASE WHEN json_valid(b) THEN b END AS j
  FROM (SELECT *, trim(body, ' ' || chr(9) || chr(10) || chr(13)) AS b FROM feed_lines WHERE feed = '{portal}')
)
"""


def feed_line_rejects_sql() -> str:
    return (
        "SELECT line_id, feed, file_name, line_no, arrived_at, reason FROM ("
        + _classified("portal_a") + " UNION ALL " + _classified("portal_b") + ") WHERE reason IS NOT NULL"
    )


def _value(portal: str, name: str, kind: str) -> str:
    if name == "crawl_date" and portal == "portal_a":
        return "CAST(json_extract_string(j, '$.crawl_date') AS DATE)"
    if name == "crawl_date":
        return "CAST(json_extract(j, '$.crawl_date') AS BIGINT)"
    if name == "sold_out":
        return "CAST(json_extract(j, '$.sold_out') AS BOOLEAN)"
    if name == "text" and portal == "portal_b":
        return (
            "CASE WHEN json_type(j, '$.text') = 'ARRAY' THEN coalesce(array_to_string(list_filter("
            "json_extract_string(j, '$.text[*]'), lambda x: x IS NOT NULL), '. '), '') "
            "ELSE json_extract_string(j, '$.text') END"
        )
    return f"json_extract_string(j, '$.{name}')"


def stage_feed_sql(portal: str) -> str:
    values = ", ".join(f"{_value(portal, n, k)} AS {n}" for n, k in STAGING_COLUMNS[portal])
    return f"SELECT line_id, {values} FROM ({_classified(portal)}) WHERE reason IS NULL"


def _accepted_lines() -> str:
    a = stage_feed_sql("portal_a").replace("SELECT line_id, ", "SELECT line_id, feed, arrived_at, ", 1)
    b = stage_feed_sql("portal_b").replace("SELECT line_id, ", "SELECT line_id, feed, arrived_at, ", 1)
    return f"""
SELECT line_id, feed, arrived_at, crawl_date AS day, CAST(crawl_date AS TIMESTAMP) AS instant,
       country, portal_itemid, price, currency FROM ({a})
UNION ALL
SELECT line_id, feed, arrived_at, DATE '1970-01-01' + CAST(floor(crawl_date / 86400000) AS INTEGER),
       make_timestamp(crawl_date * 1000), country, portal_itemid, price, currency FROM ({b})
"""


def stream_feed_day_counts_sql() -> str:
    return f"""
SELECT feed, day AS crawl_date,
       count(*) FILTER (WHERE arrived_at < CAST(day + 3 AS TIMESTAMP)) AS on_time_lines,
       count(*) FILTER (WHERE arrived_at >= CAST(day + 3 AS TIMESTAMP)) AS late_lines
FROM ({_accepted_lines()}) WHERE day IS NOT NULL GROUP BY ALL
"""


def stream_late_lines_sql() -> str:
    return f"""
SELECT line_id, feed, day AS crawl_date, arrived_at,
       (epoch_us(arrived_at) - epoch_us(CAST(day + 1 AS TIMESTAMP))) / 3600000000.0 AS hours_late
FROM ({_accepted_lines()}) WHERE day IS NOT NULL AND arrived_at >= CAST(day + 3 AS TIMESTAMP)
"""


def stream_latest_prices_sql() -> str:
    return f"""
SELECT feed, country, portal_itemid, day AS crawl_date, price, currency, line_id, arrived_at FROM (
  SELECT *, row_number() OVER (PARTITION BY feed, country, portal_itemid
                               ORDER BY instant DESC, arrived_at DESC, line_id DESC) AS r
  FROM ({_accepted_lines()})
  WHERE day IS NOT NULL AND country IS NOT NULL AND portal_itemid IS NOT NULL AND portal_itemid <> 'item'
) WHERE r = 1
"""


def stream_dedup_lines_sql() -> str:
    return """
SELECT feed, arg_min(line_id, (arrived_at, line_id)) AS first_line_id, min(arrived_at) AS first_arrived_at,
       count(*) AS copies
FROM (SELECT *, trim(body, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS b FROM feed_lines)
WHERE b <> '' GROUP BY feed, b
"""


def ingested_summary_sql() -> str:
    """The pricing summary over the lines staging accepts."""
    from shelfprice.plans.summary_sql import pricing_summary_sql

    a = stage_feed_sql("portal_a")
    b = stage_feed_sql("portal_b")
    return pricing_summary_sql().replace("FROM portal_a_listings l", f"FROM ({a}) l").replace(
        "FROM portal_b_listings l", f"FROM ({b}) l"
    )


def stage_feeds_by_paths_sql(paths: Mapping[str, Sequence[str]]) -> str:
    """Values at each feed's paths, of lines that are one object with single values there."""
    feeds = []
    for feed, own in paths.items():
        values = ", ".join(f"json_extract_string(j, '{path}') AS c{n}" for n, path in enumerate(own))
        single = " AND ".join(f"coalesce(json_type(j, '{path}') NOT IN ('ARRAY', 'OBJECT'), true)" for path in own)
        feeds.append(f"SELECT line_id, feed, {values} FROM ({_classified(feed)}) WHERE json_type(j) = 'OBJECT' AND {single}")
    return " UNION ALL ".join(feeds)
