"""Scores of items that lead users on to other items, directly and over several steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketminer.session import materialize

#: Steps of the iteration between two looks at how much the scores still change.
STEPS = 6


def next_items(events: DataFrame) -> DataFrame:
    """(item, next_item, n): for how many users the first event with an item is followed by that with the next.

    ``events`` has three columns: user, item and time; rows with a null user or item are ignored.
    Of several items first met at the next instant, all count; those of one instant don't follow one another.
    """
    firsts = events.toDF("user", "item", "time").where("user IS NOT NULL AND item IS NOT NULL")
    firsts = materialize(firsts.groupBy("user", "item").agg(F.min("time").alias("time")))
    times = firsts.where("time IS NOT NULL").select("user", "time").distinct()
    times = times.withColumn("later", F.lead("time").over(Window.partitionBy("user").orderBy("time")))
    after = firsts.select("user", F.col("time").alias("later"), F.col("item").alias("next_item"))
    met = firsts.join(times.where("later IS NOT NULL"), ["user", "time"]).join(after, ["user", "later"])
    return met.groupBy("item", "next_item").agg(F.count("*").alias("n"))


def influence(items: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """Score every item by the links that lead from it, ``(item, score)``; scores add up to 1.

    Every item passes its score on to the items that lead to it, in proportion to ``n`` of
    ``links``; one that nothing leads to passes it to all. The share ``1 - damping`` is dealt evenly. Since
    both of these go to all items alike, they only scale the result: scores are passed along the
    links until none grows by more than ``tolerance`` of itself, and scaled to 1 at the end.
    A popular item's incoming scores are added up before they move.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, got {damping}")
    items = materialize(items.toDF("item").distinct())
    led = links.groupBy("next_item").agg(F.sum("n").alias("all"))
    shares = materialize(links.join(led, "next_item").select("item", "next_item", (F.col("n") / F.col("all")).alias("share")))
    scores, change = items.withColumn("score", F.lit(1.0)), 1.0
    while change > tolerance:
        before = scores
        for _ in range(STEPS):
            passed = shares.join(scores.withColumnRenamed("item", "next_item"), "next_item")
            received = passed.groupBy("item").agg(F.sum(F.col("score") * F.col("share")).alias("received"))
            scores = items.join(received, "item", "left").select("item", (1 + damping * F.coalesce("received", F.lit(0.0))).alias("score"))
        scores = materialize(scores)
        grown = scores.join(before.select("item", F.col("score").alias("old")), "item")
        change = grown.agg(F.coalesce(F.max(F.abs(F.col("score") - F.col("old")) / F.col("score")), F.lit(0.0))).first()[0]
    total = scores.agg(F.sum("score")).first()[0]
    return scores.select("item", (F.col("score") / F.lit(total)).alias("score"))
