"""Column expressions for itemsets: tuple notation and distributed ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketminer.session import materialize


def tuple_text(itemset: Column) -> Column:
    """An itemset written ``('a', 'b')`` or ``('a')``: items as they are between single quotes."""
    return F.concat(F.lit("('"), F.array_join(itemset, "', '"), F.lit("')"))


def level_line(itemsets: Column) -> Column:
    """A level's ordered itemsets in tuple notation, joined by commas without blanks."""
    return F.array_join(F.transform(itemsets, tuple_text), ",")


def with_position(df: DataFrame, order_cols: Sequence[Column | str], name: str = "position") -> DataFrame:
    """Add the 1-based place of each row in the global order, without a single-task window.

    The frame is range-partitioned and sorted, each row gets its index inside
    its partition, and a small table of per-partition offsets (one row per
    partition) turns that into a global position.
    """
    ordered = df.orderBy(*order_cols)
    tagged = materialize(
        ordered.withColumn("_part", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    )
    per_part = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = per_part.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_part", "_offset", "_first")
    joined = tagged.join(F.broadcast(offsets), "_part")
    return joined.withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("long")).drop(
        "_part", "_mid", "_offset", "_first"
    )
