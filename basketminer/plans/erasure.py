"""Erases closed accounts from the stored mining tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketminer.operators.baskets import BASKETS_SCHEMA
from basketminer.operators.mining import ITEM, ITEMSET, SIZE, SUPPORT, basket_pairs, check_support, count_support, mine_itemsets
from basketminer.session import materialize
from basketminer.sources import bucket_store
from basketminer.sources.review_store import read_reviews
from basketminer.sources.tables import REVIEWS_SCHEMA


def closed_accounts(rows: DataFrame, users: DataFrame) -> DataFrame:
    """The distinct user ids of a table that ``users`` doesn't list; a null id is no account."""
    return rows.select("user_id").dropna().distinct().join(users.select("user_id"), "user_id", "left_anti")


def support_without(pairs: DataFrame, closed: DataFrame, s: int) -> DataFrame:
    """The sets that ``s`` baskets share, with the support that is left without the closed accounts.

    ``pairs`` has distinct ``(user_id, item)`` rows, cut from their lineage. Only the closed accounts'
    baskets are searched for what each set loses.
    """
    frequent = materialize(mine_itemsets(pairs, s, item_col=ITEM, stored=True))
    theirs = materialize(pairs.join(closed, "user_id", "left_semi"))
    lost = count_support(theirs, frequent.select(ITEMSET), item_col=ITEM, stored=True).select(ITEMSET, F.col(SUPPORT).alias("lost"))
    after = F.col(SUPPORT) - F.coalesce("lost", F.lit(0))
    found = frequent.join(lost, ITEMSET, "left").select(ITEMSET, SIZE, F.col(SUPPORT).alias("support_before"), after.alias("support_after"))
    return found.withColumn("still_frequent", F.col("support_after") >= s)


def erase_closed_accounts(spark: SparkSession, reviews_path: str, baskets_path: str, users: DataFrame, s: int = 20) -> DataFrame:
    """Erase accounts that ``users`` doesn't list from the stored reviews and baskets.

    Returns every business set that ``s`` users shared, with its support before and after. Each table is searched
    for closed accounts of its own, so an erasure that was stopped after the first table goes on
    with the second when it is run again, and one more run changes nothing.
    """
    check_support(s, "s")
    stored = read_reviews(spark, reviews_path)
    report = materialize(support_without(materialize(basket_pairs(stored)), materialize(closed_accounts(stored, users)), s))
    for path, key, schema in ((reviews_path, "review_id", REVIEWS_SCHEMA), (baskets_path, "user_id", BASKETS_SCHEMA)):
        closed = materialize(closed_accounts(bucket_store.read_table(spark, path, schema), users))
        bucket_store.erase_rows(spark, path, key, schema, closed)
        if not closed_accounts(bucket_store.read_table(spark, path, schema), users).isEmpty():
            raise RuntimeError(f"{path} still holds rows of closed accounts; another writer may have added them")
    return report
