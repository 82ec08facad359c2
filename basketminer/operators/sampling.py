"""Sampled mining with exact verification (Toivonen's method).

A sample of baskets, chosen by a seeded hash of the basket key, is mined at a
lowered threshold. Single items and pairs are counted on all baskets. Larger sets that
are frequent in the sample, and their *negative border* (sets not frequent in the
sample whose every one-smaller subset is), are then counted exactly on all baskets
in one containment pass. If everything frequent was found in the sample, the sample
found every frequent set; otherwise the run mines all baskets on from the pairs,
level by level. Either way the returned supports are exact and no frequent set is missed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketminer.operators.levels import apriori_gen
from basketminer.operators.mining import (
    ITEM,
    ITEMSET,
    SIZE,
    SUPPORT,
    LevelStore,
    basket_pairs,
    check_support,
    count_support,
    mine_itemsets,
)
from basketminer.session import materialize, work_path

# Resolution of the hash used to draw the sample.
SAMPLE_RESOLUTION = 1_000_000


def sample_baskets(pairs: DataFrame, fraction: float, basket_cols: Sequence[str], seed: int) -> DataFrame:
    """Pairs of a deterministic sample of baskets: about ``fraction`` of them, chosen by key hash."""
    h = F.pmod(F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in basket_cols]), F.lit(SAMPLE_RESOLUTION))
    return pairs.where(h < F.lit(int(round(fraction * SAMPLE_RESOLUTION))))


def lowered_threshold(min_support: int, fraction: float, slack: float = 0.8) -> int:
    """Sample threshold: the expected sample support of a set at ``min_support``, lowered by ``slack``."""
    return max(2, math.floor(slack * fraction * min_support))


def negative_border(sample_frequent: DataFrame) -> DataFrame:
    """Itemsets of three or more items, not frequent in the sample, whose every one-smaller subset is."""
    freq = materialize(sample_frequent.select(ITEMSET, SIZE))
    top = freq.agg(F.max(SIZE)).first()[0] or 0
    border = freq.select(ITEMSET).limit(0)
    for n in range(2, top + 1):
        gen = apriori_gen(freq.where(F.col(SIZE) == n), n)
        border = border.unionByName(gen.join(freq.select(ITEMSET), ITEMSET, "left_anti"))
    return border


def sample_then_verify(
    pairs: DataFrame,
    min_support: int,
    fraction: float = 0.1,
    *,
    basket_cols: Sequence[str] = ("user_id",),
    item_col: str = "business_id",
    seed: int = 7,
) -> DataFrame:
    """Frequent itemsets found on a sample and verified exactly on all baskets."""
    check_support(min_support)
    if not (0 < fraction <= 1):
        raise ValueError("fraction must be above 0 and at most 1")
    spark = pairs.sparkSession
    base = materialize(basket_pairs(pairs, basket_cols, item_col))
    sample = sample_baskets(base, fraction, basket_cols, seed)
    t = lowered_threshold(min_support, fraction)
    found = materialize(mine_itemsets(sample, t, basket_cols=basket_cols, item_col=ITEM))
    # Pairs are counted where baskets hold them: a border of all pairs of items would grow with their square.
    levels = LevelStore(spark, work_path(spark, "sampled"))
    whole = {"basket_cols": basket_cols, "item_col": ITEM, "store": levels, "stored": True}
    small = mine_itemsets(base, min_support, stop_after=2, **whole)
    if not small.join(found, ITEMSET, "left_anti").isEmpty():
        return mine_itemsets(base, min_support, **whole)
    border = materialize(negative_border(found))
    to_count = found.where(F.col(SIZE) > 2).select(ITEMSET).unionByName(border)
    counted = materialize(
        count_support(base, to_count, basket_cols=basket_cols, item_col=ITEM, min_support=min_support, stored=True)
    )
    if not counted.join(border, ITEMSET, "left_semi").isEmpty():
        return mine_itemsets(base, min_support, **whole)
    return small.unionByName(counted.select(ITEMSET, SIZE, SUPPORT))
