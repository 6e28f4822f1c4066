"""How much dearer a portal is like for like: a linear model per country.

The model needs only counts and sums over all listings that share brand, category, gender,
crawl day and portal.  Spark adds these up to the normal equations of each country, whose size
depends on the numbers of brands and crawl days, not on the listings.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.settings import PORTAL_A

EFFECTS = ["brand", "category", "gender", "crawl_date"]
#: Share of the largest eigenvalue below which the data say nothing about a direction.
UNDETERMINED = 1e-10


def _solve(rows: pd.DataFrame) -> pd.DataFrame:
    """Each brand's premium from one country's normal equations; NULL where they leave it open."""
    names = sorted(set(rows["effect"]))
    place = {name: i for i, name in enumerate(names)}
    weights, target = np.zeros((len(names),) * 2), np.zeros(len(names))
    at = rows["effect"].map(place).to_numpy()
    own = rows["other"].isna().to_numpy()
    target[at[own]] = rows["amount"].to_numpy()[own]
    weights[at[~own], rows["other"][~own].map(place).to_numpy()] = rows["amount"].to_numpy()[~own]
    values, vectors = np.linalg.eigh(weights)
    known = values > values[-1] * UNDETERMINED
    effects = vectors[:, known] @ ((vectors[:, known].T @ target) / values[known])
    open_share = (vectors[:, ~known] ** 2).sum(axis=1)
    brands = [name for name in names if name.startswith("premium ")]
    premium = [effects[place[b]] if open_share[place[b]] < 1e-6 else None for b in brands]
    return pd.DataFrame({
        "country": rows["country"].iloc[0],
        "brand": [b.removeprefix("premium ") for b in brands],
        "premium": pd.Series(premium, dtype="Float64"),
    })


def like_for_like_premium(usd_facts: DataFrame) -> DataFrame:
    """Portal A's premium per country and brand, once assortment and crawl days are taken out.

    In each country the logarithm of the dollar price is the sum of effects of brand, category, gender and
    crawl day and, on portal A, a premium of the brand, fitted by least squares to all facts.
    ``raw_gap_pct`` compares the plain means of the logarithms.
    """
    some = usd_facts.filter(F.col("usd") > 0).dropna(subset=["country", *EFFECTS])
    on_a = F.col("portal") == PORTAL_A.name
    log = F.ln(F.col("usd").cast("double"))
    cells = some.groupBy("country", *EFFECTS, on_a.alias("on_a")).agg(F.count(F.lit(1)).alias("facts"), F.sum(log).alias("logs"))
    effects = [F.concat(F.lit(f"{name} "), F.col(name).cast("string")) for name in EFFECTS]
    present = F.array_compact(F.array(*effects, F.when(F.col("on_a"), F.concat(F.lit("premium "), F.col("brand")))))
    each = cells.withColumn("effects", present).withColumn("effect", F.explode("effects"))
    products = each.select("country", "effect", F.explode("effects").alias("other"), F.col("facts").cast("double").alias("amount"))
    sums = each.select("country", "effect", F.lit(None).cast("string").alias("other"), F.col("logs").alias("amount"))
    equations = products.union(sums).groupBy("country", "effect", "other").agg(F.sum("amount").alias("amount"))
    premiums = equations.groupBy("country").applyInPandas(_solve, "country string, brand string, premium double")

    def on(portal_a: bool, column: str):
        return F.sum(F.when(F.col("on_a") == portal_a, F.col(column)))

    both = cells.groupBy("country", "brand").agg(
        on(True, "facts").alias("portal_a_facts"), on(False, "facts").alias("portal_b_facts"),
        (on(True, "logs") / on(True, "facts") - on(False, "logs") / on(False, "facts")).alias("raw"),
    )
    return both.filter("portal_a_facts > 0 and portal_b_facts > 0").join(premiums, ["country", "brand"], "left").select(
        "country", "brand", "portal_a_facts", "portal_b_facts",
        (100 * F.expm1("premium")).alias("premium_pct"), (100 * F.expm1("raw")).alias("raw_gap_pct"),
    )
