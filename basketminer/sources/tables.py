"""Declared schemas and readers for the review site's Parquet tables.

Schemas are declared, never inferred, so a file with a drifted type fails at
the scan instead of silently changing a column downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REVIEWS_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("stars", T.IntegerType()),
        T.StructField("useful", T.IntegerType()),
        T.StructField("review_ts", T.TimestampType()),
        T.StructField("ingested_ts", T.TimestampType()),
        T.StructField("text", T.StringType()),
    ]
)

ATTRIBUTES_TYPE = T.StructType(
    [
        T.StructField("price_range", T.IntegerType()),
        T.StructField("takes_reservations", T.BooleanType()),
        T.StructField("wifi", T.StringType()),
    ]
)

BUSINESSES_SCHEMA = T.StructType(
    [
        T.StructField("business_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("is_open", T.IntegerType()),
        T.StructField("categories", T.StringType()),
        T.StructField("attributes", ATTRIBUTES_TYPE),
        T.StructField("updated_ts", T.TimestampType()),
    ]
)

REVIEW_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]
)

USERS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("home_city", T.StringType()),
        T.StructField("home_state", T.StringType()),
        T.StructField("signup_ts", T.TimestampType()),
    ]
)

SCHEMAS = {
    "reviews": REVIEWS_SCHEMA,
    "businesses": BUSINESSES_SCHEMA,
    "review_lines": REVIEW_LINES_SCHEMA,
    "users": USERS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table of ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "reviews")


def businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "businesses")


def users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "users")


def review_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "review_lines")
