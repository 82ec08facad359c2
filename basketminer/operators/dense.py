"""Groups of baskets and items that hold one another unusually densely."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketminer.session import materialize

#: Members are removed up to this much above the mean weight; greater values take fewer rounds and bound less.
SLACK = 0.2


def densest_block(links: DataFrame, slack: float = SLACK) -> tuple[DataFrame | None, float]:
    """The links inside a dense block of ``(left, right, weight)``, and the block's density.

    A block's density is the summed weight of the links with both ends in it, divided by
    its number of members. Each round removes every member whose own links weigh at most
    ``2 * (1 + slack)`` times the present density, and the densest round wins. When the
    first member of the best block goes, its links weigh at least the best density, so the
    result has at least ``1 / (2 * (1 + slack))`` of it. A round removes at least the share
    ``slack / (1 + slack)`` of all members, so rounds grow with the logarithm of their number.
    Weights must be above 0, and links distinct. Returns ``(None, 0)`` without links.
    """
    best, most = None, 0.0
    while True:
        ends = F.explode(F.array(F.struct(F.lit(0).alias("side"), F.col("left").alias("id")), F.struct(F.lit(1).alias("side"), F.col("right").alias("id"))))
        members = materialize(links.select(ends.alias("end"), "weight").groupBy("end").agg(F.sum("weight").alias("weight")))
        n, twice = members.agg(F.count("*"), F.sum("weight")).first()
        if not n:
            return best, most
        density = twice / 2 / n
        if density > most:
            best, most = links, density
        kept = members.where(F.col("weight") > 2 * (1 + slack) * density)
        lefts = kept.where("end.side = 0").select(F.col("end.id").alias("left"))
        rights = kept.where("end.side = 1").select(F.col("end.id").alias("right"))
        links = materialize(links.join(lefts, "left", "left_semi").join(rights, "right", "left_semi").select("left", "right", "weight"))


def dense_blocks(pairs: DataFrame, blocks: int = 3, slack: float = SLACK) -> DataFrame:
    """Up to ``blocks`` dense blocks of a table of two id columns, ``(block, is_item, id, density)``.

    The first column holds baskets, the second items. Pairs with a null are ignored, and repeats
    add nothing. A pair weighs ``1 / ln(5 + baskets of the item)``, so popular items count less.
    Each block is sought among the pairs that lie in no earlier one.
    """
    if blocks < 1:
        raise ValueError(f"blocks must be at least 1, got {blocks}")
    distinct = materialize(pairs.toDF("left", "right").dropna().distinct())
    weights = distinct.groupBy("right").agg((1 / F.ln(F.count("*") + 5)).alias("weight"))
    left = materialize(distinct.join(weights, "right").select("left", "right", "weight"))
    found = left.sparkSession.createDataFrame([], "block int, is_item boolean, id string, density double")
    for block in range(1, blocks + 1):
        inside, density = densest_block(left, slack)
        if inside is None:
            break
        ends = F.array(F.struct(F.lit(False).alias("is_item"), F.col("left").alias("id")), F.struct(F.lit(True).alias("is_item"), F.col("right").alias("id")))
        members = inside.select(F.explode(ends).alias("end")).distinct()
        found = found.unionByName(members.select(F.lit(block).alias("block"), "end.*", F.lit(density).alias("density")))
        if block < blocks:
            left = materialize(left.join(inside, ["left", "right"], "left_anti"))
    return found
