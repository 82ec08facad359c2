"""Itemsets that tell a marked part of the baskets from the rest, with a bound on chance finds."""

from __future__ import annotations

from math import lgamma, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketminer.operators.mining import ITEM, ITEMSET, SUPPORT, basket_pairs, count_support, mine_itemsets
from basketminer.session import materialize


def upper_tail(baskets: int, marked: int, drawn: int, hits: int) -> float:
    """Probability of at least ``hits`` marked baskets among ``drawn`` of ``baskets`` without replacement."""
    lowest, highest = max(0, drawn - (baskets - marked)), min(drawn, marked)
    if hits <= lowest:
        return 1.0

    def log_choose(n: int, k: int) -> float:
        return lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1)

    first = log_choose(marked, hits) + log_choose(baskets - marked, drawn - hits) - log_choose(baskets, drawn)
    i = np.arange(hits, highest, dtype=np.float64)
    steps = np.log(marked - i) + np.log(drawn - i) - np.log(i + 1) - np.log(baskets - marked - drawn + i + 1)
    return float(min(1.0, np.exp(first + np.concatenate(([0.0], np.cumsum(steps)))).sum()))


def _most_sets(baskets: int, marked: int, alpha: float, support: int) -> int:
    """How many sets of that support a test may look at: ``alpha`` over the least p-value that one can have."""
    drawn = np.arange(min(support, marked), dtype=np.float64)
    least = float(np.log(marked - drawn).sum() - np.log(baskets - drawn).sum())
    return int(min(2.0**62, np.exp(min(43.0, log(alpha) - least)) * (1 + 1e-12)))


def telling_itemsets(pairs: DataFrame, marked: DataFrame, alpha: float = 0.05, basket_col: str = "user_id", item_col: str = "business_id") -> DataFrame:
    """Itemsets that marked baskets hold more often than chance allows.

    ``marked`` has the keys of some baskets. Returns ``(itemset, support, marked_support, p_value,
    significant)``. The p-value is exact: the chance that as many baskets, drawn from all, have so many marked ones.

    With thousands of sets some look telling by chance. A set of small support can't have a small
    p-value, so only those that could be significant are tested: the least support is sought whose
    number of sets is within what ``alpha`` allows there, and ``alpha`` is divided by that number. The
    chance of any false find among all sets is then at most ``alpha``. Supports that are too low fail
    as soon as more sets turn up than allowed, so they cost little.
    """
    if not 0 < alpha < 1:
        raise ValueError(f"alpha must lie between 0 and 1, got {alpha}")
    held = materialize(basket_pairs(pairs, [basket_col], item_col))
    of_marked = materialize(held.join(marked.select(basket_col).distinct(), basket_col, "left_semi"))
    baskets, n_marked = (df.select(basket_col).distinct().count() for df in (held, of_marked))

    def mined(support: int) -> DataFrame | None:
        most = _most_sets(baskets, n_marked, alpha, support)
        return mine_itemsets(held, support, basket_cols=[basket_col], item_col=ITEM, stored=True, max_total=most)

    top = held.groupBy(ITEM).count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]
    failed, step, support = 0, 1, 1
    while support <= top and not _most_sets(baskets, n_marked, alpha, support):
        failed, support = support, support + 1
        if support > n_marked:
            support = top + 1
    while support <= top and (found := mined(support)) is None:
        failed, support, step = support, support + step, 2 * step
    if support > top:
        support, found = top + 1, mine_itemsets(held, top + 1, basket_cols=[basket_col], item_col=ITEM, stored=True)
    while support - failed > 1:
        middle = (support + failed) // 2
        if (tried := mined(middle)) is None:
            failed = middle
        else:
            support, found = middle, tried
    tested = max(1, found.count())

    among = count_support(of_marked, found, basket_cols=[basket_col], item_col=ITEM, stored=True)
    both = found.join(among.select(ITEMSET, F.col(SUPPORT).alias("marked_support")), ITEMSET, "left").fillna(0, ["marked_support"])

    @F.pandas_udf("double")
    def chance(drawn: pd.Series, hits: pd.Series) -> pd.Series:
        return pd.Series([upper_tail(baskets, n_marked, int(d), int(h)) for d, h in zip(drawn, hits, strict=True)], dtype="float64")

    scored = both.select(ITEMSET, SUPPORT, "marked_support", chance(SUPPORT, "marked_support").alias("p_value"))
    return scored.withColumn("significant", F.col("p_value") <= alpha / tested)
