"""The single steps of level-wise mining, exposed as operators of their own.

All of them take pairs and, where chunks matter, a chunk expression of the
basket key; each returns a DataFrame and collects nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketminer.operators.mining import (
    CHUNK,
    ITEM,
    ITEMSET,
    SIZE,
    SUPPORT,
    TAIL,
    _extend,
    basket_pairs,
    mine_itemsets,
)
from basketminer.session import materialize


#: Parts to which the single items of one group are dealt when they are paired.
SINGLE_PARTS = 32


def expand_subsets(
    pairs: DataFrame, n: int = 2, basket_cols: Sequence[str] = ("user_id",), item_col: str = "business_id"
) -> DataFrame:
    """Every sorted n-item subset of every basket: ``(*basket_cols, itemset)``.

    Built by ``n - 1`` self-joins on the basket key, each adding a greater
    item; a basket of ``m`` items yields ``m choose n`` rows and none is skipped.
    """
    if isinstance(n, bool) or not isinstance(n, int) or n < 1:
        raise ValueError(f"n must be an integer of at least 1, got {n!r}")
    keys = list(basket_cols)
    base = materialize(basket_pairs(pairs, keys, item_col))
    occ = base.select(*keys, F.array(ITEM).alias(ITEMSET), F.col(ITEM).alias(TAIL))
    for size in range(2, n + 1):
        occ = _extend(occ, base, keys)
        if size < n:
            occ = materialize(occ)
    return occ.select(*keys, ITEMSET)


def chunked_pairs(pairs: DataFrame, chunk: Column) -> DataFrame:
    return pairs.withColumn(CHUNK, chunk)


def apriori_chunks(
    pairs: DataFrame,
    local_support: int,
    chunk: Column,
    basket_cols: Sequence[str] = ("user_id",),
    item_col: str = "business_id",
    max_size: int | None = None,
) -> DataFrame:
    """Every itemset locally frequent in its chunk: ``(chunk_id, itemset, size, local_count)``."""
    t = max(1, int(local_support))
    mined = mine_itemsets(
        chunked_pairs(pairs, chunk), t, basket_cols=basket_cols, item_col=item_col, group_cols=[CHUNK], max_size=max_size
    )
    return mined.select(F.col(CHUNK).cast("int"), ITEMSET, SIZE, F.col(SUPPORT).alias("local_count"))


def local_frequent(
    pairs: DataFrame,
    n: int,
    local_support: int,
    chunk: Column,
    basket_cols: Sequence[str] = ("user_id",),
    item_col: str = "business_id",
) -> DataFrame:
    """The n-itemsets held by at least ``t`` baskets of their chunk: ``(chunk_id, itemset, local_count)``.

    Smaller levels are mined first; by downward closure only their extensions
    can reach the threshold, so no other n-subset is ever generated.
    """
    levels = apriori_chunks(pairs, local_support, chunk, basket_cols, item_col, max_size=n)
    return levels.where(F.col(SIZE) == n).select(CHUNK, ITEMSET, "local_count")


def trim_baskets(
    pairs: DataFrame,
    n: int,
    local_support: int,
    chunk: Column,
    basket_col: str = "user_id",
    item_col: str = "business_id",
) -> DataFrame:
    """Baskets keeping only items that belong to a locally frequent n-itemset of their chunk."""
    frequent = local_frequent(pairs, n, local_support, chunk, [basket_col], item_col)
    alive = frequent.select(CHUNK, F.explode(ITEMSET).alias(ITEM)).distinct()
    staged = basket_pairs(pairs, [basket_col], item_col).withColumn(CHUNK, chunk)
    kept = staged.join(alive, [CHUNK, ITEM], "left_semi")
    return kept.groupBy(CHUNK, basket_col).agg(F.array_sort(F.collect_list(ITEM)).alias("items"))


def apriori_gen(frequent: DataFrame, n: int, group_cols: Sequence[str] = ()) -> DataFrame:
    """Candidate (n+1)-itemsets all of whose n-subsets are in ``frequent`` (its n-itemsets).

    The items of each set are put in order from the one in the fewest sets to the one
    in the most. Two sets that share their first ``n - 1`` items are joined on those, so an
    item that is frequent with very many others isn't paired with all of them at once.
    A union is kept when its other ``n - 1`` subsets are frequent too, tested by a semi join and
    a count. Single items have no such prefix, so they are dealt to parts, each of which meets all items.
    """
    g = list(group_cols)
    level = materialize(frequent.where(F.size(ITEMSET) == n).select(*g, ITEMSET))
    if n == 1:
        a = level.select(*g, ITEMSET, F.pmod(F.xxhash64(ITEMSET), F.lit(SINGLE_PARTS)).cast("int").alias("part"))
        b = level.select(*g, F.col(ITEMSET)[0].alias("other"), F.explode(F.sequence(F.lit(0), F.lit(SINGLE_PARTS - 1))).alias("part"))
        both = a.join(b, [*g, "part"]).where(F.col(ITEMSET)[0] < F.col("other"))
        return both.select(*g, F.array_append(ITEMSET, F.col("other")).alias(ITEMSET))
    items = level.select(*g, ITEMSET, F.explode(ITEMSET).alias(ITEM))
    common = items.groupBy(*g, ITEM).agg(F.count(F.lit(1)).alias("n_sets"))
    order = F.array_sort(F.collect_list(F.struct("n_sets", ITEM)))
    ordered = materialize(items.join(common, [*g, ITEM]).groupBy(*g, ITEMSET).agg(order.alias("order")))
    prefix = F.slice(f"order.{ITEM}", 1, n - 1).alias("prefix")
    a = ordered.select(*g, prefix, F.element_at("order", n).alias("a_last"))
    b = ordered.select(*g, prefix, F.element_at("order", n).alias("b_last"))
    joined = a.join(b, [*g, "prefix"]).where(F.col("a_last") < F.col("b_last"))
    lasts = F.array(F.col(f"a_last.{ITEM}"), F.col(f"b_last.{ITEM}"))
    others = F.transform("prefix", lambda x: F.array_sort(F.concat(F.array_remove("prefix", x), lasts)))
    subsets = joined.select(*g, F.array_sort(F.concat("prefix", lasts)).alias(ITEMSET), F.explode(others).alias("subset"))
    present = subsets.join(level.withColumnRenamed(ITEMSET, "subset"), [*g, "subset"], "left_semi")
    if n == 2:
        return present.select(*g, ITEMSET)
    found = present.groupBy(*g, ITEMSET).agg(F.count(F.lit(1)).alias("n_found"))
    return found.where(F.col("n_found") == n - 1).select(*g, ITEMSET)


def prune_candidates(
    pairs: DataFrame,
    n: int,
    local_support: int,
    chunk: Column,
    basket_cols: Sequence[str] = ("user_id",),
    item_col: str = "business_id",
) -> DataFrame:
    """Per chunk, the (n+1)-itemsets whose every n-subset is locally frequent there."""
    frequent = local_frequent(pairs, n, local_support, chunk, basket_cols, item_col)
    return apriori_gen(frequent, n, [CHUNK]).select(F.col(CHUNK).cast("int"), ITEMSET)


def union_candidates(local: DataFrame) -> DataFrame:
    """Distinct itemsets over all chunks and levels: ``(itemset, size)``."""
    return local.select(ITEMSET, F.size(ITEMSET).cast("int").alias(SIZE)).distinct()
