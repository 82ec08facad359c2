"""Streaming ingestion of reviews and exported pair files.

Every job reads a file stream with a declared schema, keeps its progress and
state in a checkpoint folder, and writes through ``foreachBatch`` into
``<table>/batch_id=<n>`` with overwrite, so a micro-batch replayed after a
restart replaces its own output instead of adding to it: nothing is lost or
repeated. Results that every batch replaces are published as a whole, so
readers never meet a missing or partial table. Each ``run_*`` function starts the query and returns it; callers
wait on it (``trigger(availableNow=True)`` processes what has arrived and
stops).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from basketminer.functions.dates import utc_day, utc_day_end
from basketminer.operators.mining import mine_itemsets
from basketminer.sources import lines as L
from basketminer.sources.published import publish
from basketminer.sources.tables import REVIEW_LINES_SCHEMA, REVIEWS_SCHEMA


#: Exported files that one micro-batch takes at most: many are small, and each batch has a fixed cost.
LINE_FILES_AT_ONCE = 1000


def _file_stream(spark: SparkSession, schema: StructType, source_dir: str, files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def review_stream(spark: SparkSession, source_dir: str, files_per_trigger: int | None = 1) -> DataFrame:
    """Review records arriving as Parquet files in ``source_dir``; ``None`` takes all that have arrived at once."""
    return _file_stream(spark, REVIEWS_SCHEMA, source_dir, files_per_trigger)


def line_stream(spark: SparkSession, source_dir: str, files_per_trigger: int | None = LINE_FILES_AT_ONCE) -> DataFrame:
    """Raw pair lines arriving as one Parquet file per exported file."""
    return _file_stream(spark, REVIEW_LINES_SCHEMA, source_dir, files_per_trigger)


def _write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


def read_table(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """Everything a job wrote to ``table`` so far (empty with ``schema`` before the first batch)."""
    try:
        return spark.read.parquet(table).drop("batch_id")
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# ------------------------------------------------------------------------------------------
# First delivery of each review
# ------------------------------------------------------------------------------------------

REVIEW_PAIR_SCHEMA = "review_id string, user_id string, business_id string, first_ingested_ts timestamp"


def run_review_pairs(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append one (review_id, user_id, business_id, first_ingested_ts) row per review to ``table``.

    The state per review_id holds its first row and the times of the first and
    the latest micro-batch that had it. Where these differ, the review was written
    before, so redeliveries and edits in later micro-batches add nothing; within a
    micro-batch the row with the smallest ingested_ts wins.
    """
    # The current time is that of the micro-batch, also when the batch is run again after a stop.
    rows = stream.select("review_id", "user_id", "business_id", "ingested_ts", F.current_timestamp().alias("batch_ts"))
    seen = rows.groupBy("review_id").agg(
        F.min(F.struct("ingested_ts", "user_id", "business_id")).alias("row"),
        F.min("batch_ts").alias("first_batch"),
        F.max("batch_ts").alias("last_batch"),
    )
    new = seen.where(F.col("first_batch") == F.col("last_batch")).select(
        "review_id", "row.user_id", "row.business_id", F.col("row.ingested_ts").alias("first_ingested_ts")
    )
    firsts = new.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
    writer = firsts.writeStream.outputMode("update").foreachBatch(lambda df, bid: _write_batch(df, table, bid))
    return _start(writer, checkpoint, available_now)


# ------------------------------------------------------------------------------------------
# Exported pair files
# ------------------------------------------------------------------------------------------


def run_line_ingest(
    stream: DataFrame, table: str, skipped_table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Parse each arriving file's lines into pairs; count per file the lines skipped as too short.

    The file source records every file it has handed out in the checkpoint,
    so each file is parsed exactly once.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        staged = batch.select(
            "line_id", "file_name", L.strip_one_cr(F.col("value")).alias("_t")
        ).withColumn("_f", F.split("_t", ",", -1))
        body = staged.where(F.col("_t") != F.lit(L.HEADER))
        pairs = body.where(F.size("_f") >= 2).select(
            "line_id", "file_name", F.col("_f")[0].alias("user_id"), F.col("_f")[1].alias("business_id")
        )
        skipped = body.groupBy("file_name").agg(F.count(F.when(F.size("_f") < 2, 1)).alias("n_skipped"))
        _write_batch(pairs, table, batch_id)
        _write_batch(skipped, skipped_table, batch_id)

    writer = stream.writeStream.foreachBatch(handle)
    return _start(writer, checkpoint, available_now)


# ------------------------------------------------------------------------------------------
# Baskets and item supports kept in state
# ------------------------------------------------------------------------------------------


BASKET_SCHEMA = "user_id string, items array<string>, n_items int, last_ingested_ts timestamp"
ITEM_SUPPORT_SCHEMA = "business_id string, support bigint"


def run_user_baskets(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Each user's set of reviewed businesses and latest counted arrival, kept in streaming state and published in ``table``."""
    kept = stream.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
    baskets = kept.groupBy("user_id").agg(
        F.collect_set("business_id").alias("_items"), F.max("ingested_ts").alias("last_ingested_ts")
    )
    shaped = baskets.select(
        "user_id",
        F.array_sort("_items").alias("items"),
        F.size("_items").alias("n_items"),
        "last_ingested_ts",
    )
    writer = shaped.writeStream.outputMode("complete").foreachBatch(lambda df, _: publish(df, table))
    return _start(writer, checkpoint, available_now)


def run_item_support(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running number of distinct reviewers per business: pairs de-duplicated in state, then counted and published."""
    kept = stream.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
    distinct_pairs = kept.select("business_id", "user_id").dropDuplicates(["business_id", "user_id"])
    counts = distinct_pairs.groupBy("business_id").agg(F.count(F.lit(1)).alias("support"))
    writer = counts.writeStream.outputMode("complete").foreachBatch(lambda df, _: publish(df, table))
    return _start(writer, checkpoint, available_now)


# ------------------------------------------------------------------------------------------
# Daily pair supports with a lateness limit
# ------------------------------------------------------------------------------------------

# A day closes this long after its end (the next UTC midnight).
LATENESS = "INTERVAL 2 DAYS"

LATE_SCHEMA = "review_id string, review_ts timestamp, ingested_ts timestamp, lateness_hours double"
DAY_PAIR_SCHEMA = "day date, business_a string, business_b string, support bigint"


def day_end(review_ts) -> F.Column:
    """The next UTC midnight after ``review_ts``."""
    return utc_day_end(utc_day(review_ts))


def is_late(review_ts, ingested_ts) -> F.Column:
    return ingested_ts > day_end(review_ts) + F.expr(LATENESS)


def late_rows(rows: DataFrame) -> DataFrame:
    """Rows arriving more than the lateness limit after their day ended, with the hours past its end."""
    end = day_end(F.col("review_ts"))
    hours = (F.unix_micros(F.col("ingested_ts")) - F.unix_micros(end)) / F.lit(3_600_000_000.0)
    return rows.where(is_late(F.col("review_ts"), F.col("ingested_ts"))).select(
        "review_id", "review_ts", "ingested_ts", hours.alias("lateness_hours")
    )


def _day_pair_counts(day_pairs: DataFrame, min_support: int) -> DataFrame:
    a = day_pairs.alias("a")
    b = day_pairs.alias("b")
    joined = a.join(
        b,
        (F.col("a.day") == F.col("b.day"))
        & (F.col("a.user_id") == F.col("b.user_id"))
        & (F.col("a.business_id") < F.col("b.business_id")),
    )
    counted = joined.groupBy(
        F.col("a.day").alias("day"),
        F.col("a.business_id").alias("business_a"),
        F.col("b.business_id").alias("business_b"),
    ).agg(F.count(F.lit(1)).alias("support"))
    return counted.where(F.col("support") >= min_support)


class DailyPairSupport:
    """Per UTC day of review, pairs of businesses reviewed by at least ``min_support`` users that day.

    Tables under ``root``: ``late`` (rows too late to count), ``day_pairs``
    (on-time distinct pairs by day), ``clock`` (latest arrival seen per
    batch) and ``result`` (each day's pair supports, written once the day
    closes). Arrivals come in ingested order, so once the latest arrival is
    past a day's end plus the lateness limit, every later row of that day is
    late and the day can be emitted.
    """

    def __init__(self, spark: SparkSession, root: str, min_support: int = 2):
        self.spark = spark
        self.root = root.rstrip("/")
        self.min_support = min_support

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _clock_before(self, batch_id: int):
        try:
            clocks = self.spark.read.parquet(self.table("clock")).where(F.col("batch_id") < batch_id)
        except AnalysisException:
            return None
        return clocks.agg(F.max("latest")).first()[0]

    def _emit(self, batch_id: int, upper, lower) -> None:
        """Write supports of days whose deadline passed in (lower, upper]; ``upper=None`` closes all."""
        pairs = read_table(self.spark, self.table("day_pairs"), "day date, user_id string, business_id string")
        deadline = utc_day_end(F.col("day")) + F.expr(LATENESS)
        chosen = pairs
        if upper is not None:
            chosen = chosen.where(deadline < F.lit(upper))
        if lower is not None:
            chosen = chosen.where(deadline >= F.lit(lower))
        _write_batch(_day_pair_counts(chosen, self.min_support), self.table("result"), batch_id)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("review_id", "user_id", "business_id", "review_ts", "ingested_ts")
        _write_batch(late_rows(rows), self.table("late"), batch_id)
        on_time = rows.where(
            F.col("user_id").isNotNull() & F.col("business_id").isNotNull() & ~is_late(F.col("review_ts"), F.col("ingested_ts"))
        )
        day_pairs = on_time.select(utc_day(F.col("review_ts")).alias("day"), "user_id", "business_id").distinct()
        _write_batch(day_pairs, self.table("day_pairs"), batch_id)
        previous = self._clock_before(batch_id)
        latest = batch.agg(F.max("ingested_ts")).first()[0]
        if latest is None or (previous is not None and previous > latest):
            latest = previous
        _write_batch(self.spark.createDataFrame([(latest,)], "latest timestamp"), self.table("clock"), batch_id)
        if latest is not None:
            self._emit(batch_id, latest, previous)

    def run(self, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        writer = stream.writeStream.foreachBatch(self.handle)
        return _start(writer, checkpoint, available_now)

    def close_remaining(self) -> None:
        """At the end of input, emit every day not emitted yet."""
        try:
            last = self.spark.read.parquet(self.table("clock")).agg(F.max("batch_id"), F.max("latest")).first()
        except AnalysisException:
            return
        self._emit(int(last[0]) + 1, None, last[1])

    def result(self) -> DataFrame:
        return read_table(self.spark, self.table("result"), DAY_PAIR_SCHEMA)

    def late(self) -> DataFrame:
        return read_table(self.spark, self.table("late"), LATE_SCHEMA)


# ------------------------------------------------------------------------------------------
# Frequent itemsets re-mined on each trigger
# ------------------------------------------------------------------------------------------


ITEMSET_SCHEMA = "itemset array<string>, size int, support bigint"


def run_frequent_itemsets(
    stream: DataFrame, root: str, checkpoint: str, min_support: int = 20, available_now: bool = True
) -> StreamingQuery:
    """Accumulate distinct pairs and publish a fresh mining in ``root/result`` after each trigger."""
    spark = stream.sparkSession
    pairs_table = f"{root}/pairs"
    # Selected on the stream, as a batch is read with all the columns that the stream has.
    pairs = stream.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull()).select("user_id", "business_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.distinct(), pairs_table, batch_id)
        accumulated = spark.read.parquet(pairs_table).drop("batch_id")
        publish(mine_itemsets(accumulated, min_support), f"{root}/result")

    writer = pairs.writeStream.foreachBatch(handle)
    return _start(writer, checkpoint, available_now)
