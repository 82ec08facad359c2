"""Cleaning of the review and business tables before basket building.

Latest-version selection uses ``max_by`` inside a grouped aggregate rather
than a window, so each key is reduced map-side first and no task ever holds a
whole partition of versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def review_pairs(reviews: DataFrame, basket_col: str = "user_id", item_col: str = "business_id") -> DataFrame:
    """(basket, item) rows of every review whose two ids are non-null; repeats stay repeated."""
    return reviews.select(basket_col, item_col).where(F.col(basket_col).isNotNull() & F.col(item_col).isNotNull())


def latest_by(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_col``, all columns unchanged."""
    cols = df.columns
    packed = F.struct(*[F.col(c) for c in cols])
    return df.groupBy(key).agg(F.max_by(packed, F.col(order_col)).alias("_row")).select("_row.*").select(*cols)


def dedupe_reviews(reviews: DataFrame) -> DataFrame:
    """Each review once, in its latest version (greatest ``ingested_ts``)."""
    return latest_by(reviews, "review_id", "ingested_ts")


def latest_businesses(businesses: DataFrame) -> DataFrame:
    """The current profile of each business (greatest ``updated_ts``)."""
    return latest_by(businesses, "business_id", "updated_ts")


def clean_state(state: Column) -> Column:
    """State code trimmed and upper-cased."""
    return F.upper(F.trim(state))


def normalize_category(name: Column) -> Column:
    """Category name trimmed of white space, inner runs collapsed to one space, lower-cased."""
    collapsed = F.regexp_replace(name, "\\s+", " ")
    return F.lower(F.regexp_replace(collapsed, "^ | $", ""))


def business_categories(businesses: DataFrame, latest: bool = True) -> DataFrame:
    """Distinct (business_id, category) pairs from the comma-separated category text."""
    current = latest_businesses(businesses) if latest else businesses
    exploded = current.select("business_id", F.explode(F.split(F.col("categories"), ",", -1)).alias("raw"))
    return (
        exploded.select("business_id", normalize_category(F.col("raw")).alias("category"))
        .where(F.col("category") != "")
        .dropDuplicates(["business_id", "category"])
    )


def reviews_in_state(reviews: DataFrame, businesses: DataFrame, state: str) -> DataFrame:
    """Reviews (non-null ids) of businesses whose current row is in ``state`` after trimming and upper-casing.

    The business side is one row per business, far smaller than reviews; the
    planner broadcasts it when its measured size is under the broadcast limit
    and shuffles both sides otherwise.
    """
    in_state = (
        latest_businesses(businesses.select("business_id", "state", "updated_ts"))
        .where(clean_state(F.col("state")) == state.strip().upper())
        .select("business_id")
    )
    return review_pairs(reviews).join(in_state, "business_id", "left_semi")
