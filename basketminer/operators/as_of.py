"""Joins of events to the version of a record that was valid at their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketminer.functions.dates import DAY_MICROS

#: Length of the spans into which a key's events are cut, in microseconds.
SPAN = 30 * DAY_MICROS


def join_as_of(events: DataFrame, versions: DataFrame, key: str, event_time: str, version_time: str, span: int = SPAN) -> DataFrame:
    """Add ``version`` to every event: the row of ``versions`` with its key and the latest time not after the event's.

    ``version`` is a struct of the columns of ``versions``, taken as a whole, so that a null in it
    never comes from an older version. It is null if the event's key or time is null or
    all versions are later. A version of the very instant of the event counts. Of
    several versions with one key and time, one is taken. Events are kept as they are, repeats included.

    Events and versions are put in one order of time, and each event takes the last version before it. A
    key's events are cut into spans for that, so that one with very many is spread over many
    tasks. What is valid when a span begins is found first, from one row for each span.
    """
    def at(time: str):
        return F.unix_micros(F.col(time).cast("timestamp"))

    def spans(df: DataFrame) -> DataFrame:
        return df.withColumn("span", F.floor(F.col("at") / F.lit(span)))

    rows = events.select(F.col(key).alias("key"), at(event_time).alias("at"), F.struct(*(F.col(f"`{c}`") for c in events.columns)).alias("event"))
    dated = spans(rows.where("key IS NOT NULL AND at IS NOT NULL"))
    known = versions.select(F.col(key).alias("key"), at(version_time).alias("at"), F.struct(*(F.col(f"`{c}`") for c in versions.columns)).alias("version"))
    known = spans(known.where("key IS NOT NULL AND at IS NOT NULL").dropDuplicates(["key", "at"]))

    last = F.last("version", ignorenulls=True)
    earlier = last.over(Window.partitionBy("key").orderBy("span").rowsBetween(Window.unboundedPreceding, -1))
    latest = known.groupBy("key", "span").agg(F.max_by("version", "at").alias("version"))
    needed = dated.select("key", "span").distinct()
    opening = needed.join(latest, ["key", "span"], "full").withColumn("version", earlier).where("version IS NOT NULL")
    opening = opening.withColumn("at", F.col("span") * F.lit(span) - 1)

    # At one instant, versions come before events.
    in_time = Window.partitionBy("key", "span").orderBy("at", F.col("event").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    union = dated.unionByName(known, allowMissingColumns=True).unionByName(opening, allowMissingColumns=True)
    found = union.withColumn("version", last.over(in_time)).where("event IS NOT NULL").select("event", "version")
    undated = rows.where("key IS NULL OR at IS NULL").select("event", F.lit(None).cast(known.schema["version"].dataType).alias("version"))
    return found.unionByName(undated).select("event.*", "version")
