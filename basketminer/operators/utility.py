"""Itemsets by the worth of their items in the baskets that hold them, such as votes or sales."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction
from math import ceil

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketminer.operators.mining import ITEMSET, SIZE, SUPPORT, check_support
from basketminer.session import materialize


def high_utility_itemsets(worth: DataFrame, min_share: float, min_support: int = 1) -> DataFrame:
    """Itemsets held by ``min_support`` baskets whose items are worth ``min_share`` of everything there.

    ``worth`` has three columns: basket, item and a whole number, what the item is worth in the basket; rows
    with a null basket or item are ignored, repeated pairs add up, and null or negative worth
    counts 0. Returns ``(itemset, size, support, worth)`` with worth summed over the baskets that hold all items.

    A larger set can be worth more than its parts, so worth alone can't end the search. But all that a set and
    its supersets are worth lies in the baskets that hold it: their whole worth bounds them all and
    never grows with the set. Sets below that bound or the support go, level by level. The
    bound gets tighter once the items that went first no longer count.
    """
    check_support(min_support)
    amount = F.greatest(F.coalesce(F.col("worth").cast("long"), F.lit(0)), F.lit(0))
    rows = worth.toDF("basket", "item", "worth").where("basket IS NOT NULL AND item IS NOT NULL")
    rows = materialize(rows.groupBy("basket", "item").agg(F.sum(amount).alias("worth")))
    everything = rows.agg(F.coalesce(F.sum("worth"), F.lit(0))).first()[0]
    enough = ceil(Fraction(Decimal(str(min_share))) * everything)

    whole = rows.groupBy("basket").agg(F.sum("worth").alias("whole"))
    held = rows.join(whole, "basket").select("basket", F.array("item").alias(ITEMSET), "worth", F.col("worth").alias("last"), "whole")
    levels: list[DataFrame] = []
    while True:
        counts = held.groupBy(ITEMSET).agg(F.count("*").alias(SUPPORT), F.sum("worth").alias("worth"), F.sum("whole").alias("reach"))
        counts = counts.where((F.col(SUPPORT) >= min_support) & (F.col("reach") >= enough)).persist(StorageLevel.MEMORY_AND_DISK)
        levels.append(counts)
        if not counts.count():
            break
        held = materialize(held.join(counts.select(ITEMSET), ITEMSET, "left_semi"))
        if len(levels) == 1:
            whole = held.groupBy("basket").agg(F.sum("worth").alias("whole"))
            held = held.drop("whole").join(whole, "basket")
        held = _with_next_item(held)
    found = levels[0]
    for counts in levels[1:]:
        found = found.unionByName(counts)
    found = found.where(F.col("worth") >= enough).select(ITEMSET, F.size(ITEMSET).alias(SIZE), SUPPORT, "worth")
    found = materialize(found)
    for counts in levels:
        counts.unpersist()
    return found


def _with_next_item(held: DataFrame) -> DataFrame:
    """Join a basket's sets that differ in the last item only, and add up what they are worth there."""
    beginning = F.slice(ITEMSET, 1, F.size(ITEMSET) - 1)
    left = held.drop("last").withColumn("beginning", beginning)
    right = held.select("basket", beginning.alias("beginning"), F.element_at(ITEMSET, -1).alias("next"), "last")
    return (
        left.join(right, ["basket", "beginning"])
        .where(F.col("next") > F.element_at(ITEMSET, -1))
        .select("basket", F.array_append(ITEMSET, F.col("next")).alias(ITEMSET), (F.col("worth") + F.col("last")).alias("worth"), "last", "whole")
    )
