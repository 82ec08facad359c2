"""Trips: reviews that a user wrote shortly after one another, joined as they stream in."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketminer.streaming import streams as S

ROWS = "user_id string, business_id string, review_id string, review_ts timestamp"
TRIPS = "user_id string, trip_start timestamp, trip_end timestamp, n_reviews bigint, businesses array<string>"


def _micros(span: dt.timedelta) -> int:
    return span // dt.timedelta(microseconds=1)


def mark_trips(rows: DataFrame, gap: dt.timedelta) -> DataFrame:
    """The rows with the number of their ``trip`` among the user's: reviews that follow one another by at most ``gap`` share one."""
    in_time = Window.partitionBy("user_id").orderBy("review_ts")
    at = F.unix_micros("review_ts")
    begins = F.coalesce(at - F.lag(at).over(in_time) > _micros(gap), F.lit(True)).cast("int")
    so_far = in_time.rangeBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("begins", begins).withColumn("trip", F.sum("begins").over(so_far)).drop("begins")


def join_trips(marked: DataFrame) -> DataFrame:
    """One row for each marked trip; repeated rows change nothing."""
    trips = marked.groupBy("user_id", "trip").agg(
        F.min("review_ts").alias("trip_start"),
        F.max("review_ts").alias("trip_end"),
        F.count_distinct("review_id").alias("n_reviews"),
        F.array_sort(F.collect_set("business_id")).alias("businesses"),
    )
    return trips.drop("trip")


class ReviewTrips:
    """Trips of a review stream that arrives in the order of ``ingested_ts``.

    A review that arrives more than ``lateness`` after it was written goes to the side table
    ``late`` and is not counted. So once the newest arrival is later than a trip's end by ``gap`` and ``lateness``,
    no review can extend the trip: it is written to ``trips``, once, and its reviews are let go. The
    reviews of open trips are kept in ``open``, one folder for each batch. A batch reads what the one before it
    left and replaces its own folders, so one that is stopped midway and run again changes nothing.
    """

    def __init__(
        self, spark: SparkSession, root: str, gap: dt.timedelta = dt.timedelta(hours=6), lateness: dt.timedelta = dt.timedelta(days=2)
    ):
        self.spark, self.root, self.gap, self.lateness = spark, root.rstrip("/"), gap, lateness

    def _last(self, before: int | None = None) -> tuple[int, int] | None:
        """The newest finished batch (before the given one), and the newest arrival by then, in microseconds."""
        try:
            done = self.spark.read.parquet(f"{self.root}/clock")
        except AnalysisException:
            return None
        last = done.where(F.lit(before is None) | (F.col("batch_id") < (before or 0))).agg(F.max(F.struct("batch_id", "clock"))).first()[0]
        return last and (last["batch_id"], last["clock"])

    def _open_rows(self, batch_id: int | None) -> DataFrame:
        if batch_id is None:
            return self.spark.createDataFrame([], ROWS)
        return self.spark.read.schema(ROWS).parquet(f"{self.root}/open/batch_id={batch_id}")

    def _is_late(self) -> Column:
        return F.unix_micros("ingested_ts") - F.unix_micros("review_ts") > _micros(self.lateness)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Take in one batch; its clock is written last and marks it as finished."""
        last, clock = self._last(before=batch_id) or (None, None)
        # Each use of a batch reads it again with all its columns, so the newest arrival is found while late rows are written.
        arrived = Observation()
        seen = batch.observe(arrived, F.max(F.unix_micros("ingested_ts")).alias("newest"))
        usable = "user_id IS NOT NULL AND business_id IS NOT NULL AND review_ts IS NOT NULL"
        S._write_batch(seen.where(usable).where(self._is_late()), f"{self.root}/late", batch_id)
        clock = max((c for c in (clock, arrived.get["newest"]) if c is not None), default=None)
        counted = batch.where(usable).where(~self._is_late()).select("user_id", "business_id", "review_id", "review_ts")
        # Dealt by user once, for the removal of repeated rows as well as for the trips.
        rows = self._open_rows(last).unionByName(counted).repartition("user_id").distinct()
        trip_end = F.max("review_ts").over(Window.partitionBy("user_id", "trip"))
        closed = F.coalesce(F.unix_micros(trip_end) + _micros(self.gap + self.lateness) < F.lit(clock), F.lit(False))
        marked = mark_trips(rows, self.gap).withColumn("closed", closed).persist()
        S._write_batch(join_trips(marked.where("closed")), f"{self.root}/trips", batch_id)
        S._write_batch(marked.where("NOT closed").drop("trip", "closed"), f"{self.root}/open", batch_id)
        S._write_batch(self.spark.createDataFrame([(clock,)], "clock bigint"), f"{self.root}/clock", batch_id)
        marked.unpersist()

    def run(self, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        return S._start(stream.writeStream.foreachBatch(self.handle), checkpoint, available_now)

    def result(self) -> DataFrame:
        """All trips of the finished batches, open ones included as they are now."""
        last = self._last()
        if last is None:
            return self.spark.createDataFrame([], TRIPS)
        closed = self.spark.read.parquet(f"{self.root}/trips").where(F.col("batch_id") <= last[0]).drop("batch_id")
        return closed.unionByName(join_trips(mark_trips(self._open_rows(last[0]), self.gap)))

    def late(self) -> DataFrame:
        """The reviews that arrived too late to be counted."""
        return S.read_table(self.spark, f"{self.root}/late", f"{ROWS}, ingested_ts timestamp")
