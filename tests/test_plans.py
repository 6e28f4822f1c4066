"""Physical plans: lookups broadcast, filters reach the scan, no Python in the hot path."""

import contextlib
import datetime
import io

from shelfprice.operators.pricing import pricing_summary
from shelfprice.plans.inputs import load_inputs
from shelfprice.settings import PORTAL_A, PORTAL_B
from shelfprice.sources.feed import day_filter
from shelfprice.sources.tables import read_listings


def _plan(frame) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        frame.explain("formatted")
    return out.getvalue()


def test_fact_build_broadcasts_lookups_and_prunes_scan(spark, sf01):
    plan = _plan(load_inputs(spark, sf01).fact(PORTAL_B))
    assert plan.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in plan
    listing_scan = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "portal_itemid" in line][0]
    for unused in ("text", "image_url", "product_name", "subfolder"):
        assert unused not in listing_scan
    assert "PushedFilters: [IsNotNull(gender)" in plan


def test_summary_has_no_python_and_partial_aggregation(spark, sf01):
    inputs = load_inputs(spark, sf01)
    plan = _plan(pricing_summary(inputs.usd_exact()))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "HashAggregate" in plan and "partial_" in plan


def test_day_filter_reaches_the_scan(spark, sf01):
    day = datetime.date(2026, 3, 5)
    plan_b = _plan(read_listings(spark, sf01, PORTAL_B).filter(day_filter(PORTAL_B, day)))
    assert "GreaterThanOrEqual(crawl_date,1772668800000)" in plan_b
    plan_a = _plan(read_listings(spark, sf01, PORTAL_A).filter(day_filter(PORTAL_A, day)))
    assert "EqualTo(crawl_date,2026-03-05)" in plan_a
