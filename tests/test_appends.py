"""Appended facts equal one build over all accepted lines, and a repeated load adds nothing."""

from shelfprice.operators.facts import DISTINCT_KEYS
from shelfprice.plans import appends, feed_sql
from shelfprice.plans.summary_sql import usd_facts_sql
from tests.helpers import assert_same_rows, duck_rows


def test_daily_appends(spark, sf001, scratch):
    rows = appends.append_daily_facts(spark, sf001, scratch)
    found = rows.collect()
    columns = ["portal", "crawl_date", "country", "product_id", "gender", "brand", "category", "price", "currency"]
    facts = usd_facts_sql()
    for portal in ("portal_a", "portal_b"):
        facts = facts.replace(f"FROM {portal}_listings l", f"FROM ({feed_sql.stage_feed_sql(portal)}) l")
    assert_same_rows([tuple(r[c] for c in columns) for r in found], duck_rows(sf001, f"SELECT {', '.join(columns)} FROM ({facts})"))
    assert len({(r["portal"], r["scrape_id"]) for r in found}) == len(found)

    arrived = appends.arrived_facts(spark, sf001, f"{scratch}/again")
    appends.append_facts(arrived, scratch, found[0]["loaded_on"], {r["crawl_date"] for r in found})
    spark.catalog.refreshByPath(scratch)
    assert sum(spark.read.parquet(f"{scratch}/{t}").count() for t in appends.FACT_TABLES.values()) == len(found)


def test_stored_facts_do_not_pass_through_the_driver(spark):
    kind = ", ".join(f"{name} string" for name in DISTINCT_KEYS)
    old, new = (None, *"abcdefghi"[: len(DISTINCT_KEYS) - 1]), (None, *"bbcdefghi"[: len(DISTINCT_KEYS) - 1])
    added = appends.facts_to_add(spark.createDataFrame([old, new], kind), spark.createDataFrame([old], kind))
    assert [tuple(r) for r in added.collect()] == [new]
    assert "Broadcast" not in added._jdf.queryExecution().executedPlan().toString()
