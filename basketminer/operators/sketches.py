"""Approximate profiles of the basket data with bounded error."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketminer.operators.mining import ITEM, basket_pairs


def approx_reach(pairs: DataFrame, basket_col: str = "user_id", item_col: str = "business_id", lg_k: int = 14) -> DataFrame:
    """Per item, an estimate of its distinct baskets from a HyperLogLog sketch.

    Sketches are merged map-side and have at most 2 ** ``lg_k`` slots, so a hot
    item's memory is bounded; a rare item's sketch is small and nearly exact.
    """
    staged = pairs.select(basket_col, item_col).dropna()
    return staged.groupBy(item_col).agg(F.hll_sketch_estimate(F.hll_sketch_agg(basket_col, lg_k)).cast("double").alias("approx_users"))


def basket_size_quantiles(
    pairs: DataFrame,
    quantiles: Sequence[float] = (0.5, 0.9, 0.99, 1.0),
    basket_col: str = "user_id",
    item_col: str = "business_id",
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles of basket sizes (rank error about ``1/accuracy``); q = 1.0 is the exact maximum."""
    sizes = basket_pairs(pairs, [basket_col], item_col).groupBy(basket_col).agg(F.count(F.lit(1)).alias("n"))
    inner = [float(q) for q in quantiles if float(q) < 1.0]
    aggs = [F.max("n").alias("q_max")]
    if inner:
        aggs.append(F.percentile_approx("n", inner, accuracy).alias("q_inner"))
    row = sizes.agg(*aggs)
    parts = []
    for i, q in enumerate(inner):
        parts.append(row.select(F.lit(q).cast("double").alias("q"), F.col("q_inner")[i].cast("int").alias("size")))
    if any(float(q) >= 1.0 for q in quantiles):
        parts.append(row.select(F.lit(1.0).cast("double").alias("q"), F.col("q_max").cast("int").alias("size")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def heavy_items(
    pairs: DataFrame,
    phi: float = 0.01,
    epsilon: float = 0.001,
    basket_col: str = "user_id",
    item_col: str = "business_id",
) -> DataFrame:
    """Items whose share of all distinct pairs is at least ``phi``, with their share.

    Shares are exact (distinct baskets per item over distinct pairs), which
    meets any error allowance ``epsilon``; the per-item counts are merged
    map-side and the total comes from the same grouped result.
    """
    if not (0 < phi <= 1) or epsilon < 0:
        raise ValueError("phi must be in (0, 1] and epsilon non-negative")
    per_item = basket_pairs(pairs, [basket_col], item_col).groupBy(ITEM).agg(F.count(F.lit(1)).alias("n"))
    totals = per_item.agg(F.sum("n").alias("total"))
    # ``totals`` is a single row, so pairing it with every item is a broadcast of one row.
    shares = per_item.crossJoin(F.broadcast(totals)).select(
        F.col(ITEM).alias(item_col), (F.col("n") / F.col("total")).cast("double").alias("approx_share")
    )
    return shares.where(F.col("approx_share") >= phi)
