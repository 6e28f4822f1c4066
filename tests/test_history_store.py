"""Incremental histories equal the batch ones whatever the load order and repeats."""

import datetime

from shelfprice.operators.facts import build_fact
from shelfprice.plans import history_store, reports
from shelfprice.plans.inputs import load_inputs
from shelfprice.settings import PORTAL_A, PORTAL_B
from shelfprice.sources.feed import day_filter
from tests.helpers import assert_same_rows


def test_out_of_order_and_repeated_loads(spark, sf001, scratch):
    inputs = load_inputs(spark, sf001)
    days = [datetime.date(2026, 3, d) for d in range(2, 30)]
    schedule = list(reversed(days)) + days[:3]
    for day in schedule:
        facts = {
            spec.name: build_fact(inputs.listings(spec).filter(day_filter(spec, day)), inputs.dictionaries, spec)
            for spec in (PORTAL_A, PORTAL_B)
        }
        history_store.merge_days(facts, scratch)
    assert_same_rows(history_store.price_history(spark, scratch).collect(), reports.product_price_history(spark, sf001).collect())
    assert_same_rows(history_store.product_state(spark, scratch).collect(), reports.latest_product_state(spark, sf001).collect())


def test_a_load_touches_its_own_portal_and_empties_days_without_facts(spark, scratch):
    days = [datetime.date(2026, 3, 2), datetime.date(2026, 3, 3)]
    columns = "crawl_date date, country string, product_id string, price int"
    facts = spark.createDataFrame([(day, "sa", "p", 5) for day in days], columns)
    history_store.merge_days({"portal_a": facts, "portal_b": facts}, scratch)
    history_store.merge_days({"portal_a": facts.filter("crawl_date = '2026-03-02'")}, scratch, days)
    seen = {(r["portal"], r["last_crawl_date"], r["days_seen"]) for r in history_store.product_state(spark, scratch).collect()}
    assert seen == {("portal_a", days[0], 1), ("portal_b", days[1], 2)}
