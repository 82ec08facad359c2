"""Baskets that hold largely the same items, without comparing every pair of them."""

from __future__ import annotations

import math
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketminer.operators.mining import ITEM, basket_pairs
from basketminer.session import materialize


def basket_classes(pairs: DataFrame) -> DataFrame:
    """(basket, size, like) of (basket, item) rows: ``like`` is the least basket with exactly the same items.

    Baskets are told apart by their size and two sums of 64-bit hashes, so none is gathered into a row.
    """
    sums = [F.sum(F.xxhash64(F.lit(seed), ITEM).cast("decimal(38,0)")).alias(f"sum{seed}") for seed in (1, 2)]
    marked = pairs.groupBy("basket").agg(F.count("*").alias("size"), *sums)
    marked = materialize(marked)
    same = ["size", "sum1", "sum2"]
    return marked.join(marked.groupBy(*same).agg(F.min("basket").alias("like")), same).select("basket", "size", "like")


def _with_fitting_sizes(baskets: DataFrame, share: Fraction) -> DataFrame:
    """Baskets of which another has a size within ``share``; a basket larger than all others by more has no partner."""
    by_size = Window.orderBy("size")
    sizes = baskets.groupBy("size").count()

    def fits(smaller: Column, larger: Column) -> Column:
        return F.coalesce(smaller * share.denominator >= larger * share.numerator, F.lit(False))

    size = F.col("size")
    near = fits(F.lag("size").over(by_size), size) | fits(size, F.lead("size").over(by_size)) | (F.col("count") > 1)
    return baskets.join(sizes.withColumn("near", near).where("near").select("size"), "size", "left_semi")


def similar_baskets(
    pairs: DataFrame, least: float, min_common: int = 2, basket_col: str = "user_id", item_col: str = "business_id"
) -> DataFrame:
    """Pairs of baskets whose common items are at least ``least`` of all items in either, and ``min_common`` in number.

    Returns ``(basket_a, basket_b, n_common, similarity)`` with ``basket_a < basket_b``. Rows with
    a null are ignored, and repeated ones count once. The similarity is compared exactly.

    Every basket's items are put in order from the rarest on. Two baskets that are similar
    enough share one of their first items, as many as may be missing plus one, so only
    those are joined. A pair goes no further if the sizes differ too much, or
    if too few items follow the shared one. Equal baskets are
    compared once for all, and very common items are hardly ever among the first.
    """
    share = Fraction(Decimal(str(least)))
    if not 0 < share <= 1 or min_common < 1:
        raise ValueError(f"least must be above 0 and at most 1, and min_common at least 1, got {least} and {min_common}")
    p, q = share.numerator, share.denominator
    held = materialize(basket_pairs(pairs, [basket_col], item_col).select(F.col(basket_col).alias("basket"), ITEM))
    classes = materialize(basket_classes(held).where(F.col("size") >= min_common))
    single = _with_fitting_sizes(classes.where("basket = like").select("basket", "size"), share)
    held = materialize(held.join(single, "basket"))

    rarity = held.groupBy(ITEM).agg(F.count("*").alias("n"))
    place = F.row_number().over(Window.partitionBy("basket").orderBy("n", ITEM))
    needed = F.greatest(F.lit(min_common), F.expr(f"(size * {p}L + {q - 1}L) div {q}L"))
    first = held.join(rarity, ITEM).withColumn("place", place).where(F.col("place") <= F.col("size") - needed + 1)
    # Sizes within the share lie in one span or in neighbouring ones.
    width = -math.log(least) * (1 + 1e-9)
    span = F.floor(F.log("size") / width) if width else F.col("size")
    first = materialize(first.select(ITEM, "basket", "size", "place", span.alias("span")))

    a, b = first.alias("a"), first.withColumn("span", F.explode(F.array(F.col("span") - 1, "span"))).alias("b")
    ordered = (F.col("a.size") < F.col("b.size")) | ((F.col("a.size") == F.col("b.size")) & (F.col("a.basket") < F.col("b.basket")))
    left = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place")) + 1
    both = F.col("a.size") + F.col("b.size")
    met = a.join(b, [ITEM, "span"]).where(ordered & (left >= min_common) & (left * (p + q) >= both * p))
    met = met.select(F.col("a.basket").alias("x"), F.col("b.basket").alias("y"), both.alias("both")).distinct()

    of_x = met.join(held.select(F.col("basket").alias("x"), ITEM), "x")
    common = of_x.join(held.select(F.col("basket").alias("y"), ITEM), ["y", ITEM]).groupBy("x", "y", "both").agg(F.count("*").alias("n_common"))
    alike = common.where((F.col("n_common") >= min_common) & (F.col("n_common") * (p + q) >= F.col("both") * p))
    itself = classes.where("basket = like").select(F.col("basket").alias("x"), F.col("basket").alias("y"), F.col("size") * 2, "size")
    members = classes.select("like", "basket")
    found = (
        alike.select("x", "y", "both", "n_common")
        .union(itself)
        .join(members.toDF("x", "one"), "x")
        .join(members.toDF("y", "other"), "y")
        .where("x <> y OR one < other")
    )
    return found.select(
        F.least("one", "other").alias("basket_a"),
        F.greatest("one", "other").alias("basket_b"),
        F.col("n_common").cast("int").alias("n_common"),
        (F.col("n_common") / (F.col("both") - F.col("n_common"))).alias("similarity"),
    )
