"""Lasting shifts of a price level: the cheapest way to cut a series into level runs."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.functions.joins import null_safe_join

SERIES = ["portal", "country", "brand"]
#: What a further run costs, in squared deviations of the logarithm.
RUN_COST = 0.02


def level_runs(values: np.ndarray, run_cost: float = RUN_COST) -> list[int]:
    """Starts of the runs that minimise squared deviations from the runs' means plus ``run_cost`` for each run."""
    values = values - values.mean()
    sums, squares = (np.r_[0.0, np.cumsum(v)] for v in (values, values**2))
    cost, start = np.zeros(len(values) + 1), np.zeros(len(values) + 1, int)
    for end in range(1, len(values) + 1):
        before = np.arange(end)
        deviation = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - before)
        whole = cost[:end] + np.maximum(deviation, 0) + run_cost
        start[end] = whole.argmin()
        cost[end] = whole[start[end]]
    starts, end = [], len(values)
    while end:
        end = int(start[end])
        starts.append(end)
    return starts[::-1]


def price_shifts(index: DataFrame, run_cost: float = RUN_COST) -> DataFrame:
    """Runs of crawl days on which a brand's price index kept its level, and the change between them.

    ``index`` has one ``index_value`` per series and ``crawl_date``.  A series holding a value that is not a
    finite number above 0 is left out.  A task takes single series, as long as the days crawled.
    """
    usable = F.coalesce((F.col("index_value") > 0) & (F.col("index_value") < float("inf")), F.lit(False))
    whole = index.groupBy(*SERIES).agg(F.bool_and(usable).alias("usable")).filter("usable").drop("usable")
    series = null_safe_join(index.select(*SERIES, "crawl_date", "index_value"), whole, SERIES)

    def runs(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("crawl_date", ignore_index=True)
        logs, days = np.log(rows["index_value"].to_numpy()), rows["crawl_date"]
        starts = np.array(level_runs(logs, run_cost))
        ends = np.r_[starts[1:], len(rows)]
        levels = np.exp(np.add.reduceat(logs, starts) / (ends - starts))
        change = pd.Series([None, *(100 * (levels[1:] - levels[:-1]) / levels[:-1])], dtype="Float64")
        found = {name: rows[name].iloc[0] for name in SERIES}
        return pd.DataFrame({
            **{name: [value] * len(starts) for name, value in found.items()},
            "start_date": days[starts].to_numpy(), "end_date": days[ends - 1].to_numpy(),
            "crawl_days": ends - starts, "level": levels, "change_pct": change,
        })

    return series.groupBy(*SERIES).applyInPandas(
        runs,
        "portal string, country string, brand string, start_date date, end_date date, crawl_days bigint, level double, "
        "change_pct double",
    )
