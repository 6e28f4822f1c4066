"""Audit jobs against DuckDB statements, and alias candidates against a brute force."""

import unicodedata

import duckdb
import pytest

from shelfprice.plans import audits
from shelfprice.plans import audits_sql as sql
from tests.helpers import assert_same_rows, duck_rows

CASES = [
    ("currency_profile", sql.CURRENCY_PROFILE_SQL),
    ("unparsed_price_audit", sql.UNPARSED_PRICE_AUDIT_SQL),
    ("unmapped_brand_report", sql.UNMAPPED_BRAND_REPORT_SQL),
    ("daily_volume_monitor", sql.DAILY_VOLUME_MONITOR_SQL),
    ("dictionary_key_check", sql.DICTIONARY_KEY_CHECK_SQL),
    ("approx_top_brands", sql.APPROX_TOP_BRANDS_SQL),
    ("feed_schema_profile", sql.FEED_SCHEMA_PROFILE_SQL),
]


@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf01, name, statement):
    assert_same_rows(getattr(audits, name)(spark, sf01).collect(), duck_rows(sf01, statement))


@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, statement):
    assert_same_rows(getattr(audits, name)(spark, odd_dir).collect(), duck_rows(odd_dir, statement))


def _normal(value):
    return " ".join(unicodedata.normalize("NFKC", value).casefold().split())


def test_alias_candidates_match_brute_force(spark, sf01):
    con = duckdb.connect()
    rows = []
    for portal in ("portal_a", "portal_b"):
        path = f"{sf01}/{portal}_listings.parquet"
        for brand, n in con.execute(f"SELECT brand, count(*) FROM '{path}' WHERE brand IS NOT NULL GROUP BY brand").fetchall():
            rows.append((portal, brand, n))
    forms = {}
    for _, brand, _ in rows:
        forms.setdefault(_normal(brand), set()).add(brand)
    expected = [(_normal(b), p, b, n) for p, b, n in rows if len(forms[_normal(b)]) >= 2]
    actual = audits.brand_alias_candidates(spark, sf01).collect()
    assert_same_rows(actual, expected)
    assert expected, "the tables hold spelling variants to find"
