"""Which item a basket turns to next, learned from the order in which baskets took their items up.

Two items are linked if a basket took them up one right after the other. A link's
weight is the share of the first item's baskets that have it, and an item's score for
a basket is the sum of the links that lead there from the basket's items. Only
neighbours count, so a basket gives as many links as it has items, however large it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketminer.functions.itemsets import with_position
from basketminer.session import materialize

#: The strongest links that a model keeps of each item.
LINKS = 50
#: Weights are whole numbers in this unit, so that sums never depend on the order of rows.
UNIT = 1_000_000_000
#: Links that one task sums up, at most about, so that they fit its memory.
LINKS_PER_TASK = 2_000_000


def order_of_items(events: DataFrame) -> DataFrame:
    """(basket, item, place): every basket's distinct items in the order of their first event.

    ``events`` has three columns: basket, item and time. Rows with a null basket or item are ignored. Places
    run over all baskets, so that no task sorts one basket alone. At equal times the greatest item comes first.
    """
    firsts = events.toDF("basket", "item", "time").where("basket IS NOT NULL AND item IS NOT NULL")
    firsts = firsts.groupBy("basket", "item").agg(F.min("time").alias("time"))
    return with_position(firsts, ["basket", "time", F.desc("item")], "place").drop("time")


def learn_links(ordered: DataFrame, links: int = LINKS) -> DataFrame:
    """The model, ``(item, next_item, weight)``, from baskets with their items' places."""
    after = ordered.select("basket", (F.col("place") - 1).alias("place"), F.col("item").alias("next_item"))
    steps = ordered.join(after, ["basket", "place"]).select("item", "next_item")
    met = steps.union(steps.select("next_item", "item")).groupBy("item", "next_item").agg(F.count("*").alias("n"))
    strongest = Window.partitionBy("item").orderBy(F.desc("n"), "next_item")
    kept = met.withColumn("rank", F.row_number().over(strongest)).where(F.col("rank") <= links)
    baskets = ordered.groupBy("item").agg(F.count("*").alias("baskets"))
    weight = F.greatest(F.lit(1), F.expr(f"n * {UNIT} div baskets")).alias("weight")
    return kept.join(baskets, "item").select("item", "next_item", weight)


def score_next(held: DataFrame, model: DataFrame, tasks: int | None = None) -> DataFrame:
    """(basket, item, score) of the items that links lead to and that the basket lacks.

    ``held`` has distinct ``(basket, item)`` rows. With ``tasks``, the baskets are dealt to that many.
    """
    led = held.select("basket", "item").join(model, "item").select("basket", F.col("next_item").alias("item"), "weight")
    # A row without a weight says that the basket holds the item.
    rows = led.unionByName(held.select("basket", "item", F.lit(None).cast("long").alias("weight")))
    rows = rows.repartition(tasks, "basket") if tasks else rows
    scored = rows.groupBy("basket", "item").agg(F.sum("weight").alias("score"), F.count_if(F.col("weight").isNull()).alias("held"))
    return scored.where("held = 0").drop("held")


def rank_latest(events: DataFrame, model_path: str, links: int = LINKS) -> DataFrame:
    """Hold out every basket's latest item, learn from the rest, and rank the held-out item among all that the rest lacks.

    Returns ``(basket, item, popularity_rank, learned_rank)`` for baskets of two or more items. Popularity
    orders items by training baskets, then by item. The learned order goes by score, and by popularity
    where scores are equal or no link leads. The model is stored in ``model_path``, which must be new.
    """
    ordered = order_of_items(events)
    latest = ordered.groupBy("basket").agg(F.max("place").alias("place"), F.count("*").alias("n")).where("n > 1")
    marked = materialize(ordered.join(latest.select("basket", "place", F.lit(True).alias("is_latest")), ["basket", "place"], "left"))
    training = marked.where("is_latest IS NULL").drop("is_latest")
    learn_links(training, links).write.parquet(model_path)
    model = marked.sparkSession.read.parquet(model_path)

    counts = marked.groupBy("item").agg(F.count_if(F.col("is_latest").isNull()).alias("baskets"))
    popular = materialize(with_position(counts, [F.desc("baskets"), "item"], "popularity").select("item", "popularity"))
    # From here on, places stand for baskets and popularities for items: each basket meets many items, and numbers are short.
    held_out = marked.where("is_latest").join(popular, "item").select(
        F.col("basket").alias("name"), F.col("item").alias("latest"), F.col("place").alias("basket"), F.col("popularity").alias("own")
    )
    owners = held_out.select(F.col("name").alias("basket"), "own", F.col("basket").alias("number"))
    known = training.join(popular, "item").join(owners, "basket")
    known = materialize(known.select(F.col("number").alias("basket"), F.col("popularity").alias("item"), "own"))
    nexts = popular.toDF("next_item", "next_popularity")
    numbered = model.join(popular, "item").join(nexts, "next_item")
    numbered = materialize(numbered.select(F.col("popularity").alias("item"), F.col("next_popularity").alias("next_item"), "weight"))

    known_ahead = known.groupBy("basket").agg(F.count_if(F.col("item") < F.col("own")).alias("known_ahead"))
    to_own = known.join(numbered.withColumnRenamed("next_item", "own"), ["item", "own"])
    own_score = to_own.groupBy("basket").agg(F.sum("weight").alias("own_score"))
    asked = materialize(held_out.join(known_ahead, "basket").join(own_score, "basket", "left").fillna(0, ["own_score"]))
    ahead = F.col("item") < F.col("own")
    better = (F.col("score") > F.col("own_score")) | ((F.col("score") == F.col("own_score")) & ahead)
    tasks = known.count() * links // LINKS_PER_TASK + 1
    compared = score_next(known, numbered, tasks).join(asked.select("basket", "own", "own_score"), "basket")
    led = compared.groupBy("basket").agg(F.count_if(better).alias("better"), F.count_if(ahead).alias("led_ahead"))

    by_popularity = F.col("own") - F.col("known_ahead")
    ranked = asked.join(led, "basket", "left").fillna(0, ["better", "led_ahead"])
    # An item that no link leads to comes after all that have one, by popularity.
    unlinked = F.when(F.col("own_score") == 0, by_popularity - 1 - F.col("led_ahead")).otherwise(0)
    return ranked.select(
        F.col("name").alias("basket"), F.col("latest").alias("item"), by_popularity.alias("popularity_rank"), (1 + F.col("better") + unlinked).alias("learned_rank")
    )
