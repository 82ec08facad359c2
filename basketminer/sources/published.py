"""Result tables that are replaced as a whole while others read them.

The rows are written to one of two folders, whichever isn't current, and a small
marker written last makes them current. So readers always find a whole table, and
an update that stops midway leaves the one before it. A reader may use what it
opened until the next update but one begins. One writer at a time.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F


def _current(spark: SparkSession, path: str) -> Row | None:
    """The newest version and its folder; None before the first update has ended."""
    try:
        # The older marker may be replaced while it is read.
        marks = spark.read.schema("version bigint, side int").option("ignoreMissingFiles", True).parquet(f"{path}/marks")
    except AnalysisException:
        return None
    return marks.orderBy(F.desc("version")).first()


def _mark(spark: SparkSession, path: str, version: int, side: int) -> None:
    row = spark.createDataFrame([(version,)], "version bigint")
    row.coalesce(1).write.mode("overwrite").parquet(f"{path}/marks/side={side}")


def publish(rows: DataFrame, path: str) -> None:
    """Make ``rows`` the table's whole content."""
    spark = rows.sparkSession
    now = _current(spark, path) or Row(version=0, side=1)
    rows.write.mode("overwrite").parquet(f"{path}/rows/side={1 - now.side}")
    _mark(spark, path, now.version + 1, 1 - now.side)


def read_published(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table's content; empty before the first update has ended."""
    now = _current(spark, path)
    if now is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/rows/side={now.side}")
