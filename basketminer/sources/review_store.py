"""A stored review table kept current by merging later batches into it.

A merge keeps the latest version of each review (greatest ingested_ts), so
applying a batch twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketminer.sources import bucket_store
from basketminer.sources.reviews import dedupe_reviews
from basketminer.sources.tables import REVIEWS_SCHEMA

COLUMNS = [f.name for f in REVIEWS_SCHEMA.fields]


def write_reviews(reviews: DataFrame, path: str, buckets: int = bucket_store.DEFAULT_BUCKETS) -> None:
    """Store reviews, replacing earlier content."""
    bucket_store.write_table(reviews.select(*COLUMNS), path, "review_id", buckets)


def read_reviews(spark: SparkSession, path: str) -> DataFrame:
    return bucket_store.read_table(spark, path, REVIEWS_SCHEMA)


def merge_reviews(spark: SparkSession, path: str, batch: DataFrame) -> DataFrame:
    """Merge ``batch`` into the stored table by review_id, newer ingested_ts replacing older; return the table."""
    return bucket_store.merge_table(batch.select(*COLUMNS), path, "review_id", dedupe_reviews)
