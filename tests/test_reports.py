"""Report jobs against DuckDB statements of the same reports."""

import pytest

from shelfprice.plans import reports
from shelfprice.plans import reports_sql as sql
from shelfprice.plans.summary_sql import usd_facts_sql
from tests.helpers import assert_same_rows, duck_rows

NAMES = [
    "cheapest_portal", "catalogue_size", "daily_summary_change", "discount_profile", "sold_out_share",
    "discount_depth_histogram", "sale_periods", "distinct_product_catalogue", "summary_rollup",
    "brand_price_gap", "price_band_histogram", "country_price_spread", "weekly_brand_prices",
    "summary_reconciliation", "exact_price_quantiles", "price_outliers", "product_price_history",
    "product_price_changes", "latest_product_state", "new_and_delisted_products", "brand_price_index",
    "daily_price_moves",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf01, name):
    actual = getattr(reports, name)(spark, sf01).collect()
    assert_same_rows(actual, duck_rows(sf01, getattr(sql, f"{name}_sql")()), tolerance=1e-9)


@pytest.mark.parametrize("name", ["cheapest_portal", "summary_rollup", "exact_price_quantiles", "sale_periods", "new_and_delisted_products"])
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    actual = getattr(reports, name)(spark, odd_dir).collect()
    assert_same_rows(actual, duck_rows(odd_dir, getattr(sql, f"{name}_sql")()), tolerance=1e-9)


def test_approx_distinct_within_bounds(spark, sf01):
    approx = reports.approx_distinct_products(spark, sf01)
    rows = duck_rows(sf01, "WITH usd AS (" + usd_facts_sql() + ") SELECT crawl_date, country, brand, portal, "
                     "count(DISTINCT product_id) FROM usd WHERE product_id IS NOT NULL GROUP BY ALL")
    truth = {tuple(r[:4]): r[4] for r in rows}
    got = {tuple(r[:4]): r[4] for r in approx.collect()}
    assert set(got) == set(truth)
    for key, n in truth.items():
        if n <= 100:
            assert got[key] == n
        assert abs(got[key] - n) <= 0.15 * n


def test_approx_quantiles_rank_error(spark, sf01):
    approx = {tuple(r[:4]): r for r in reports.approx_price_quantiles(spark, sf01).collect()}
    rows = duck_rows(sf01, "WITH usd AS (" + usd_facts_sql() + ") SELECT country, category, brand, portal, "
                     "list(price_usd) FROM usd WHERE price_usd IS NOT NULL GROUP BY ALL")
    assert len(rows) == len(approx)
    for *key, values in rows:
        got = approx[tuple(key)]
        n = len(values)
        assert got.n == n
        for q, v in ((0.5, got.p50_usd), (0.9, got.p90_usd)):
            assert v in values
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            assert below < (q + 0.01) * n and at_or_below >= (q - 0.01) * n
