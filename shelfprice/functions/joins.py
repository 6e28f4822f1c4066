"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL, keeping one copy of each key.

    For inner and left joins the left side's key columns are kept; for full joins
    the keys are coalesced from both sides.
    """
    from pyspark.sql import functions as F

    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    if how in ("full", "outer", "full_outer", "right", "right_outer"):
        others = [c for c in joined.columns if c not in keys and not c.startswith("_r_")]
        return joined.select(
            *[F.coalesce(left[k], F.col(f"_r_{k}")).alias(k) for k in keys], *others
        )
    return joined.drop(*[f"_r_{k}" for k in keys])
