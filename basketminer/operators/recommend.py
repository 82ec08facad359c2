"""Recommendations from association rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketminer.operators.mining import ITEM, ITEMSET, match_itemsets
from basketminer.session import materialize


def strongest_rules(rules: DataFrame) -> DataFrame:
    """Rules without those that a rule with one antecedent item less matches or beats.

    Whoever holds the longer antecedent holds the shorter one too, so the
    greatest confidence that leads a basket to an item stays the same.
    """
    shorter = rules.where(F.size("antecedent") > 1).select(
        F.col("antecedent").alias("whole"), "consequent", F.col("confidence").alias("own"), F.explode("antecedent").alias("left_out")
    ).withColumn("antecedent", F.array_remove("whole", F.col("left_out")))
    beaten = shorter.join(rules, ["antecedent", "consequent"]).where(F.col("confidence") >= F.col("own"))
    beaten = beaten.select(F.col("whole").alias("antecedent"), "consequent").distinct()
    return rules.join(beaten, ["antecedent", "consequent"], "left_anti")


def recommend_items(pairs: DataFrame, rules: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` items that rules lead each user to and that the user lacks.

    ``pairs`` holds distinct ``(user_id, item)`` rows, cut from their lineage.
    An item's score is the greatest confidence of a rule whose antecedent the
    user holds in full; ties go by item. Returns ``(user_id, rank, item,
    score)``. Ranking keeps ``n`` rows per user and task before the shuffle.
    """
    rules = materialize(strongest_rules(rules))
    holders = match_itemsets(pairs, rules.select(F.col("antecedent").alias(ITEMSET)), item_col=ITEM, stored=True)
    led = holders.withColumnRenamed(ITEMSET, "antecedent").join(rules, "antecedent")
    scored = led.groupBy("user_id", F.col("consequent").alias(ITEM)).agg(F.max("confidence").alias("score"))
    missing = scored.join(pairs, ["user_id", ITEM], "left_anti")
    best_first = Window.partitionBy("user_id").orderBy(F.desc("score"), ITEM)
    ranked = missing.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= n)
    return ranked.select("user_id", "rank", ITEM, "score")
