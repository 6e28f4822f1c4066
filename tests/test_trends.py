"""Reports over the whole crawl period, against SQL, plain search and least squares."""

import datetime
import math
import random
from itertools import combinations

import numpy as np
import pytest

from shelfprice.operators import matching, premium, responses, shifts
from shelfprice.plans import offers as offer_jobs
from shelfprice.plans import trends, trends_sql
from tests.helpers import assert_same_rows, duck_rows

DAY = datetime.date(2026, 3, 2)
PRICED = "portal string, crawl_date date, country string, brand string, category string, product_name string, portal_itemid string, usd int"


@pytest.mark.parametrize("job,statement", [
    (trends.listing_lifetimes, trends_sql.LISTING_LIFETIMES_SQL),
    (trends.fill_crawl_gaps, trends_sql.FILLED_CRAWL_GAPS_SQL),
])
def test_matches_sql(spark, sf01, job, statement):
    found = job(spark, sf01).collect()
    assert found
    assert_same_rows(found, duck_rows(sf01, statement))


def on_day(number):
    return DAY + datetime.timedelta(number)


def test_similar_names_equal_pairwise_comparison(spark):
    draw = random.Random(6)
    names = {p: {" ".join(draw.choices(["silk", "scarf", "red", "long", "coat", "ab", "x"], k=draw.randrange(1, 5))) for _ in range(60)} | {p, "ab"} for p in ("portal_a", "portal_b")}
    rows = [(p, DAY, "sa", "Brand", "bags", n, f"{n}{i}", 10 + i) for p, own in names.items() for n in own for i in range(2)]
    rows += [("portal_a", DAY, "sa", "Other", "bags", "silk scarf blue", "1", 5)]
    found = matching.similar_names(spark.createDataFrame(rows, PRICED)).collect()

    def parts(name):
        return {name[i : i + 3] for i in range(max(len(name) - 2, 1))}

    pairs = {
        (a, b): len(parts(a) & parts(b)) / len(parts(a) | parts(b))
        for a in names["portal_a"] - names["portal_b"] for b in names["portal_b"] - names["portal_a"]
    }
    pairs = {pair: s for pair, s in pairs.items() if s >= 0.5}
    best = {pair: all(s >= t for other, t in pairs.items() if set(pair) & set(other)) for pair, s in pairs.items()}
    assert len(pairs) > 20 and {(r["portal_a_name"], r["portal_b_name"]): (r["similarity"], r["is_best"]) for r in found} == {
        pair: (pytest.approx(s), best[pair]) for pair, s in pairs.items()
    }
    assert {(r["brand"], r["portal_a_ids"], r["portal_b_ids"], r["portal_a_usd"]) for r in found} == {("Brand", 2, 2, 10.0)}


def test_cuts_are_answered_by_the_other_portal(spark):
    prices = {
        "portal_a": {0: 100, 2: 95, 5: 94, 20: 50},  # cuts on days 2 and 20; 94 is too little of one
        "portal_b": {1: 100, 2: 90, 9: 80, 16: 70},
    }
    rows = [(p, on_day(d), "sa", "Brand", "bags", "coat", "1", usd) for p, own in prices.items() for d, usd in own.items()]
    rows += rows[:2] + [("portal_a", on_day(2), "sa", "Brand", "bags", "coat", "2", 99)]
    rows += [("portal_a", on_day(d), "sa", "Brand", "bags", "only here", "3", 9 - d) for d in range(3)]
    cuts = responses.cut_responses(spark.createDataFrame(rows, PRICED))
    found = {(r["portal"][-1], (r["crawl_date"] - DAY).days): (round(r["cut_pct"], 6), r["response_days"], r["response_pct"]) for r in cuts.collect()}
    assert found == {
        ("a", 2): (5.0, 7, pytest.approx(100 / 9)), ("a", 20): (pytest.approx(4400 / 94, abs=1e-5), None, None),
        ("b", 2): (10.0, None, None), ("b", 9): (pytest.approx(100 / 9, abs=1e-5), 11, pytest.approx(4400 / 94)),
        ("b", 16): (12.5, 4, pytest.approx(4400 / 94)),
    }
    shares = {r["portal"]: (r["others_cuts"], r["followed"]) for r in responses.followed_cuts(cuts).collect()}
    assert shares == {"portal_a": (3, 2), "portal_b": (2, 1)}


def test_runs_are_the_cheapest_of_all_cuts():
    draw = random.Random(9)

    def cost(values, starts):
        runs = [values[a:b] for a, b in zip(starts, [*starts[1:], len(values)])]
        return sum(((run - run.mean()) ** 2).sum() + 0.02 for run in runs)

    for _ in range(60):
        values = np.array([draw.choice([0, 0.3]) + draw.gauss(0, 0.05) for _ in range(draw.randrange(1, 10))])
        every = [(0, *cut) for n in range(len(values)) for cut in combinations(range(1, len(values)), n)]
        least = min(cost(values, starts) for starts in every)
        assert math.isclose(cost(values, shifts.level_runs(values)), least, abs_tol=1e-12)


def test_shifts_cover_every_crawl_day_once(spark, sf01):
    rows = [("p", c, "Brand", on_day(d), v) for c in ("sa", None) for d, v in enumerate([100.0, 101.0, 100.0, 150.0, 151.0])]
    rows += [("p", "ae", "Brand", on_day(d), v) for d, v in enumerate([100.0, float("nan"), 0.0])]
    made = spark.createDataFrame(rows, "portal string, country string, brand string, crawl_date date, index_value double")
    found = sorted(shifts.price_shifts(made).collect(), key=lambda r: (r["country"] or "", r["start_date"]))
    assert [(r["country"], r["start_date"], r["end_date"], r["crawl_days"]) for r in found] == [
        (c, on_day(a), on_day(b), b - a + 1) for c in (None, "sa") for a, b in ((0, 2), (3, 4))
    ]
    assert found[0]["change_pct"] is None and found[1]["change_pct"] == pytest.approx(50, abs=1)
    stored = trends.brand_price_shifts(spark, sf01).toPandas()
    assert len(stored) and (stored.groupby(["portal", "country", "brand"], dropna=False)["change_pct"].count() < 28).all()


def test_premium_equals_least_squares(spark):
    draw = random.Random(11)
    rows, brands = [], {"one": 0.2, "two": -0.1, "apart": 0.0}
    for _ in range(400):
        brand, category, gender, day = draw.choice(["one", "two"]), draw.choice("xyz"), draw.choice("mw"), draw.randrange(4)
        portal = "portal_a" if draw.random() < (0.8 if category == "x" else 0.3) else "portal_b"
        usd = 40 * math.exp(brands[brand] * (portal == "portal_a") + "xyz".index(category) * 0.5 + day * 0.1 + draw.gauss(0, 0.1))
        rows.append((portal, "sa", brand, category, gender, on_day(day), round(usd, 2)))
    # portal A lists this brand on one day of its own only, so the day explains its price as well
    rows += [("portal_a", "sa", "apart", "x", "m", on_day(9), 10.0), ("portal_b", "sa", "apart", "x", "m", on_day(0), 10.0)]
    rows += [("portal_a", None, "one", "x", "m", on_day(0), 10.0), ("portal_a", "ae", "one", "x", "m", on_day(0), 10.0)]
    names = "portal string, country string, brand string, category string, gender string, crawl_date date, usd double"
    found = {r["brand"]: r for r in premium.like_for_like_premium(spark.createDataFrame(rows, names)).collect()}
    sa = [r for r in rows if r[1] == "sa"]
    columns = sorted({(i, r[i]) for r in sa for i in (2, 3, 4, 5)}, key=str) + [("premium", b) for b in ("one", "two", "apart")]
    design = np.array([[r[i] == v if i != "premium" else r[2] == v and r[0] == "portal_a" for i, v in columns] for r in sa], float)
    fitted = np.linalg.lstsq(design, np.log([r[6] for r in sa]), rcond=None)[0]
    assert set(found) == {"one", "two", "apart"} and found["apart"]["premium_pct"] is None
    for brand, effect in zip(("one", "two"), fitted[-3:]):
        assert found[brand]["premium_pct"] == pytest.approx(100 * math.expm1(effect), rel=1e-6)
    assert found["apart"]["raw_gap_pct"] == pytest.approx(0) and found["one"]["portal_a_facts"] > 0


def test_jobs_on_stored_listings(spark, sf01):
    similar = offer_jobs.match_similar_names(spark, sf01).toPandas()
    assert not similar.duplicated(["brand", "category", "portal_a_name", "portal_b_name"]).any() and (similar["similarity"] >= 0.5).all()
    cuts = offer_jobs.price_cut_responses(spark, sf01).toPandas()
    assert (cuts["cut_pct"] >= 5).all() and cuts["response_days"].dropna().between(1, 14).all()
    assert trends.like_for_like_premium(spark, sf01).filter("premium_pct is not null").count() > 0
