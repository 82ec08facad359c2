"""Frequent orders of first events: which items users take up one after another."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketminer.operators.mining import SUPPORT, check_support
from basketminer.session import materialize


def frequent_sequences(events: DataFrame, min_support: int) -> DataFrame:
    """Every sequence of distinct items that at least ``min_support`` users follow.

    ``events`` has three columns: user, item and time; rows with a null are
    ignored. A user follows a sequence when its first events with the items
    lie in strictly ascending time; others may lie between, and two items
    first met at the same instant have no order. Returns ``(sequence, length,
    support)``.

    Level ``k`` is held as one row per user and frequent k-sequence it
    follows. Two of them that differ in the last item only make a sequence of
    ``k+1``, so both parts of it are frequent and a user with many items is
    spread over many join keys. Only the number of sequences of a level
    reaches the driver, and each level is cut from its lineage.
    """
    check_support(min_support)
    firsts = events.toDF("user", "item", "time").dropna().groupBy("user", "item").agg(F.min("time").alias("at"))
    held = materialize(firsts.select("user", F.array("item").alias("sequence"), "at"))
    levels = []
    while True:
        counts = held.groupBy("sequence").agg(F.count(F.lit(1)).alias(SUPPORT)).where(F.col(SUPPORT) >= min_support)
        counts = counts.persist(StorageLevel.MEMORY_AND_DISK)
        levels.append(counts)
        if not counts.count():
            break
        held = _followed_by(materialize(held.join(counts.select("sequence"), "sequence", "left_semi")))
    found = levels[0]
    for level in levels[1:]:
        found = found.unionByName(level)
    found = materialize(found.select("sequence", F.size("sequence").alias("length"), SUPPORT))
    for counts in levels:
        counts.unpersist()
    return found


def _followed_by(held: DataFrame) -> DataFrame:
    """Join a user's sequences with equal beginnings: the earlier last item, then the later one."""
    beginning = F.slice("sequence", 1, F.size("sequence") - 1)
    earlier = held.withColumn("beginning", beginning)
    later = held.select("user", beginning.alias("beginning"), F.element_at("sequence", -1).alias("next"), F.col("at").alias("next_at"))
    return (
        earlier.join(later, ["user", "beginning"])
        .where(F.col("next_at") > F.col("at"))
        .select("user", F.array_append("sequence", F.col("next")).alias("sequence"), F.col("next_at").alias("at"))
    )
