"""Counting of business pairs: supports, top pairs, yearly tracks and similarity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketminer.operators.mining import ITEM, ITEMSET, SUPPORT, TAIL, _extend, basket_pairs, check_support
from basketminer.session import materialize


def _pair_rows(distinct_pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each basket's pairs of distinct items: ``(*keys, a, b)`` with ``a < b``, by a self join on the key."""
    occ = distinct_pairs.select(*keys, F.array(ITEM).alias(ITEMSET), F.col(ITEM).alias(TAIL))
    ext = _extend(occ, distinct_pairs, keys)
    return ext.select(*keys, F.col(ITEMSET)[0].alias("business_a"), F.col(ITEMSET)[1].alias("business_b"))


def pair_support(
    pairs: DataFrame,
    min_support: int = 1,
    basket_cols: Sequence[str] = ("user_id",),
    item_col: str = "business_id",
) -> DataFrame:
    """Pairs of distinct items held together by at least ``min_support`` baskets.

    Items below the support cannot be in such a pair and are dropped first
    (one grouped count); the remaining pairs are counted with map-side
    partial aggregation.
    """
    check_support(min_support)
    keys = list(basket_cols)
    base = basket_pairs(pairs, keys, item_col)
    if min_support > 1:
        frequent_items = base.groupBy(ITEM).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_support)
        base = base.join(frequent_items.select(ITEM), ITEM, "left_semi")
    base = materialize(base)
    counted = _pair_rows(base, keys).groupBy("business_a", "business_b").agg(F.count(F.lit(1)).alias(SUPPORT))
    return counted.where(F.col(SUPPORT) >= min_support)


def top_pairs(pairs: DataFrame, k: int = 100, basket_col: str = "user_id", item_col: str = "business_id") -> DataFrame:
    """The ``k`` pairs held by most baskets, ties broken by the two ids; ``rank`` 1 to k.

    Pairs are counted only among items whose own support reaches a threshold
    ``T``, starting at half the largest item support and halving until at
    least ``k`` pairs reach ``T``. Every pair at or above the k-th best
    support then has both items above ``T`` and was counted, ties included,
    so the ranking is exact without counting every co-occurring pair.
    ``orderBy().limit(k)`` keeps at most k rows per task before the merge,
    so the ranking window only sees k rows.
    """
    k = int(k)
    base = materialize(basket_pairs(pairs, [basket_col], item_col))
    top_single = base.groupBy(ITEM).agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0]
    if top_single is None or k <= 0:
        counted = pair_support(base, 1, [basket_col], ITEM).limit(0)
    else:
        threshold = max(1, top_single // 2)
        while True:
            counted = materialize(pair_support(base, threshold, [basket_col], ITEM))
            if threshold == 1 or counted.count() >= k:
                break
            threshold = max(1, threshold // 2)
    best = counted.orderBy(F.col(SUPPORT).desc(), "business_a", "business_b").limit(k)
    w = Window.orderBy(F.col(SUPPORT).desc(), "business_a", "business_b")
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "business_a", "business_b", SUPPORT)


def pair_support_by_period(
    pairs: DataFrame,
    period_col: str,
    frequent_pairs: DataFrame,
    basket_col: str = "user_id",
    item_col: str = "business_id",
) -> DataFrame:
    """For the given pairs, the number of ``(basket, period)`` baskets holding both, per period."""
    keys = [period_col, basket_col]
    wanted_items = frequent_pairs.select(F.explode(F.array("business_a", "business_b")).alias(ITEM)).distinct()
    base = materialize(basket_pairs(pairs, keys, item_col).join(wanted_items, ITEM, "left_semi"))
    rows = _pair_rows(base, keys).join(frequent_pairs.select("business_a", "business_b"), ["business_a", "business_b"], "left_semi")
    return rows.groupBy("business_a", "business_b", period_col).agg(F.count(F.lit(1)).alias(SUPPORT))


def pair_lift(
    pairs: DataFrame,
    min_support: int = 5,
    basket_col: str = "user_id",
    item_col: str = "business_id",
) -> DataFrame:
    """For pairs held by at least ``min_support`` baskets: lift and Jaccard similarity of their baskets.

    ``lift = N * s_ab / (s_a * s_b)`` compares co-occurrence with what
    independent items would give; ``jaccard = s_ab / (s_a + s_b - s_ab)`` is
    the overlap of the two items' basket sets. Item supports and ``N`` come
    from grouped counts joined back on the item ids.
    """
    base = materialize(basket_pairs(pairs, [basket_col], item_col))
    singles = base.groupBy(ITEM).agg(F.count(F.lit(1)).alias("n"))
    n_baskets = F.lit(float(base.select(basket_col).distinct().count()))
    counted = pair_support(base, min_support, [basket_col], ITEM)
    a = singles.select(F.col(ITEM).alias("business_a"), F.col("n").alias("support_a"))
    b = singles.select(F.col(ITEM).alias("business_b"), F.col("n").alias("support_b"))
    joined = counted.join(a, "business_a").join(b, "business_b")
    return joined.select(
        "business_a",
        "business_b",
        SUPPORT,
        (n_baskets * F.col(SUPPORT) / (F.col("support_a") * F.col("support_b"))).cast("double").alias("lift"),
        (F.col(SUPPORT) / (F.col("support_a") + F.col("support_b") - F.col(SUPPORT))).cast("double").alias("jaccard"),
    )
