"""Summaries of a mining result: maximal and closed itemsets, rules, counts and threshold choice."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketminer.operators.mining import ITEMSET, SIZE, SUPPORT
from basketminer.session import materialize


def _immediate_subsets(frequent: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Each frequent set of two or more items, exploded into its subsets missing one item.

    Columns: groups, ``subset``, ``dropped`` (the missing item) and ``super_support``.
    """
    g = list(group_cols)
    multi = frequent.where(F.col(SIZE) >= 2)
    return multi.select(
        *g,
        F.col(SUPPORT).alias("super_support"),
        F.explode(ITEMSET).alias("dropped"),
        ITEMSET,
    ).select(
        *g,
        F.array_remove(ITEMSET, F.col("dropped")).alias("subset"),
        "dropped",
        "super_support",
    )


def maximal_itemsets(frequent: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Frequent itemsets with no frequent proper superset.

    By downward closure it is enough to rule out sets that lose one item from
    another frequent set: an anti join on the itemset.
    """
    g = list(group_cols)
    covered = _immediate_subsets(frequent, g).select(*g, F.col("subset").alias(ITEMSET)).distinct()
    return frequent.join(covered, [*g, ITEMSET], "left_anti")


def closed_itemsets(frequent: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Frequent itemsets whose every proper superset has a smaller support.

    If any superset had equal support, so would a superset with one more item,
    and that superset is frequent: an anti join on (itemset, support).
    """
    g = list(group_cols)
    absorbed = _immediate_subsets(frequent, g).select(
        *g, F.col("subset").alias(ITEMSET), F.col("super_support").alias(SUPPORT)
    ).distinct()
    return frequent.join(absorbed, [*g, ITEMSET, SUPPORT], "left_anti")


def confident_rules(frequent: DataFrame, min_confidence: float, group_cols: Sequence[str] = ()) -> DataFrame:
    """Rules ``antecedent -> consequent`` with one-item consequents: ``(*group_cols, antecedent, consequent, support, confidence)``.

    Both supports it divides are supports of frequent sets (subsets of a
    frequent set), so they come from an equi join of the result with itself.
    """
    g = list(group_cols)
    by_set = frequent.select(*g, F.col(ITEMSET).alias("subset"), F.col(SUPPORT).alias("antecedent_support"))
    rules = _immediate_subsets(frequent, g).join(by_set, [*g, "subset"])
    return rules.select(
        *g,
        F.col("subset").alias("antecedent"),
        F.col("dropped").alias("consequent"),
        F.col("super_support").cast("long").alias(SUPPORT),
        (F.col("super_support") / F.col("antecedent_support")).cast("double").alias("confidence"),
    ).where(F.col("confidence") >= float(min_confidence))


def association_rules(
    frequent: DataFrame, n_baskets: int | DataFrame, min_confidence: float = 0.3, group_cols: Sequence[str] = ()
) -> DataFrame:
    """``confident_rules`` with their lift against the consequent's own support.

    ``n_baskets`` is the number of baskets, or with ``group_cols`` a frame
    ``(*group_cols, n_baskets)`` with one row per group.
    """
    g = list(group_cols)
    singles = frequent.where(F.col(SIZE) == 1).select(
        *g, F.col(ITEMSET)[0].alias("consequent"), F.col(SUPPORT).alias("consequent_support")
    )
    rules = confident_rules(frequent, min_confidence, g).join(singles, [*g, "consequent"])
    rules = rules.join(n_baskets, g) if g else rules.withColumn("n_baskets", F.lit(n_baskets))
    lift = F.col("confidence") / (F.col("consequent_support") / F.col("n_baskets"))
    return rules.select(*g, "antecedent", "consequent", SUPPORT, "confidence", lift.cast("double").alias("lift"))


def counts_by_size(frequent: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Per itemset size: how many frequent itemsets and the sum of their supports."""
    return frequent.groupBy(*group_cols, SIZE).agg(
        F.count(F.lit(1)).alias("n_itemsets"), F.sum(SUPPORT).cast("long").alias("sum_support")
    )


def sweep_counts(frequent_at_lowest: DataFrame, supports: Sequence[int]) -> DataFrame:
    """Itemset counts by size for several supports from one result mined at the lowest of them.

    Every itemset frequent at a higher support is in the lowest result with
    its exact support, so one grouped pass with a conditional count per
    support answers them all.
    """
    levels = sorted({int(s) for s in supports})
    aggs = [F.count(F.when(F.col(SUPPORT) >= s, 1)).alias(f"s_{s}") for s in levels]
    wide = frequent_at_lowest.groupBy(SIZE).agg(*aggs)
    long = wide.unpivot(SIZE, [f"s_{s}" for s in levels], "label", "n_itemsets")
    return long.select(
        F.regexp_extract("label", "s_(\\d+)", 1).cast("long").alias("min_support"),
        SIZE,
        F.col("n_itemsets").cast("long"),
    ).where(F.col("n_itemsets") > 0)


def smallest_support_within_budget(
    mine: Callable[[int, int | None], DataFrame | None],
    item_supports: DataFrame,
    n_baskets: int,
    budget: int,
) -> tuple[int, int]:
    """Smallest support ``s >= 1`` whose number of frequent itemsets is at most ``budget``.

    ``mine(s, limit)`` returns the frequent itemsets at ``s`` or ``None``
    once their number is known to exceed ``limit``. F(s) never grows with
    s. The search starts just above the support of the ``budget+1``-th most
    supported item (below it there are already too many one-item sets), and
    every successful probe at ``s`` fixes F exactly for all larger supports,
    so the final answer is read off the supports of that probe.
    """
    if budget < 0:
        raise ValueError("budget must be non-negative")
    ranked = item_supports.orderBy(F.col(SUPPORT).desc()).select(SUPPORT).limit(budget + 1).collect()
    floor = ranked[budget][0] + 1 if len(ranked) > budget else 1
    hi = max(n_baskets + 1, floor)
    lo = floor
    best_result = None
    probe = lo
    while True:
        res = mine(probe, budget)
        if res is not None:
            best_result = (probe, res)
            break
        lo = probe + 1
        probe = min(hi, max(lo, probe * 2))
        if probe >= hi:
            best_result = (hi, None)
            break
    ok_at, res = best_result
    bad_below = lo
    while bad_below < ok_at:
        mid = (bad_below + ok_at) // 2
        got = mine(mid, budget)
        if got is None:
            bad_below = mid + 1
        else:
            ok_at, res = mid, got
    if res is None:
        return ok_at, 0
    supports = materialize(res.select(SUPPORT))
    n_at = supports.where(F.col(SUPPORT) >= ok_at).count()
    return ok_at, n_at
