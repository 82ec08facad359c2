"""Users who turn up at the same items at nearly the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketminer.functions.dates import DAY_MICROS
from basketminer.session import materialize


def users_meeting(events: DataFrame, days: int = 7, min_items: int = 3, apart: int = 1) -> DataFrame:
    """Pairs of users who meet at ``min_items`` or more items.

    ``events`` has three columns: user, item and time; rows with a null are
    ignored. Two users meet at an item when some event of each there lie at
    most ``days`` times 24 hours apart; an item counts once for a pair.
    Returns ``(user_a, user_b, n_items, items)`` with ``user_a < user_b``.

    Times are cut into spans of that width, so an event is compared with those
    of its own and the two neighbouring spans only. The ``apart`` items with
    the most events (fewer than ``min_items``) are looked at last, for the
    pairs that meet often enough elsewhere to still qualify: nothing is lost,
    and the pairs of a very popular item are never listed.
    """
    if days < 0 or min_items < 1:
        raise ValueError(f"days must not be negative and min_items at least 1, got {days} and {min_items}")
    width = int(days) * DAY_MICROS
    at = events.toDF("user", "item", "time").dropna().select("user", "item", F.unix_micros("time").alias("at")).distinct()
    busy = at.groupBy("user").agg(F.count_distinct("item").alias("n")).where(F.col("n") >= min_items)
    at = materialize(at.join(busy, "user", "left_semi"))

    apart = min(apart, min_items - 1)
    ranked = at.groupBy("item").count().orderBy(F.desc("count"), "item").limit(apart).collect()
    popular = F.col("item").isin([row["item"] for row in ranked])

    span = F.floor(F.col("at") / F.lit(max(width, 1)))
    near = F.abs(F.col("at_a") - F.col("at_b")) <= width
    left = at.where(~popular).select("item", span.alias("span"), F.col("user").alias("user_a"), F.col("at").alias("at_a"))
    right = at.where(~popular).select(
        "item", F.explode(F.array(span - 1, span, span + 1)).alias("span"), F.col("user").alias("user_b"), F.col("at").alias("at_b")
    )
    met = left.join(right, ["item", "span"]).where(near & (F.col("user_a") < F.col("user_b")))
    met = met.select("user_a", "user_b", "item").distinct()
    often = met.groupBy("user_a", "user_b").agg(F.collect_list("item").alias("items"))
    often = materialize(often.where(F.size("items") >= min_items - len(ranked)))

    rest = at.where(popular)
    pairs = often.select("user_a", "user_b")
    pairs = pairs.join(rest.select(F.col("user").alias("user_a"), "item", F.col("at").alias("at_a")), "user_a")
    pairs = pairs.join(rest.select(F.col("user").alias("user_b"), "item", F.col("at").alias("at_b")), ["user_b", "item"])
    late = pairs.where(near).groupBy("user_a", "user_b").agg(F.collect_set("item").alias("more"))
    items = F.array_sort(F.concat("items", F.coalesce("more", F.array().cast("array<string>"))))
    return (
        often.join(late, ["user_a", "user_b"], "left")
        .select("user_a", "user_b", F.size(items).alias("n_items"), items.alias("items"))
        .where(F.col("n_items") >= min_items)
    )
