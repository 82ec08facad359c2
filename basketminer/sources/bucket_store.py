"""Stored tables in hash buckets of their key, kept current by merging batches.

A merge reads the buckets that its batch touches and writes them anew to a
folder of its own. They become part of the table when one file is added to the
table's manifest, as the last step. A merge that stops before that leaves the
table as it was and can run again. Folders that a later merge replaced stay;
readers that began earlier may still need them. One writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketminer.session import materialize

BUCKET = "bucket"
DEFAULT_BUCKETS = 64
_MANIFEST = "version long, buckets int, parts array<struct<bucket: int, folder: string>>"


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def _current(spark: SparkSession, path: str) -> Row:
    """The manifest's latest row; version 0 without parts before the first write."""
    try:
        latest = spark.read.schema(_MANIFEST).parquet(f"{path}/manifest").orderBy(F.desc("version")).first()
    except AnalysisException:
        latest = None
    return latest or Row(version=0, buckets=None, parts=[])


def _read_parts(spark: SparkSession, path: str, parts: list[Row], schema: T.StructType) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{path}/{p.folder}/{BUCKET}={p.bucket}" for p in parts))


def _write_parts(rows: DataFrame, path: str, key: str, buckets: int) -> list[Row]:
    """Write rows to a new folder, by bucket; return its parts."""
    folder = f"data/{uuid.uuid4().hex}"
    placed = rows.withColumn(BUCKET, _bucket(key, buckets))
    placed.write.partitionBy(BUCKET).parquet(f"{path}/{folder}")
    written = rows.sparkSession.read.schema(placed.schema).parquet(f"{path}/{folder}").select(BUCKET).distinct().collect()
    return [Row(bucket=r[0], folder=folder) for r in written]


def _publish(spark: SparkSession, path: str, version: int, buckets: int, parts: list[Row]) -> None:
    """Make the parts the table's content, by adding one file."""
    row = [(version, buckets, [(p.bucket, p.folder) for p in parts])]
    spark.createDataFrame(row, _MANIFEST).coalesce(1).write.mode("append").parquet(f"{path}/manifest")


def write_table(rows: DataFrame, path: str, key: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Store rows as the table's whole content. The number of buckets stays until the next such write."""
    version = _current(rows.sparkSession, path).version
    _publish(rows.sparkSession, path, version + 1, buckets, _write_parts(rows, path, key, buckets))


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table's content; empty before the first write."""
    return _read_parts(spark, path, _current(spark, path).parts, schema)


def merge_table(
    batch: DataFrame, path: str, key: str, combine: Callable[[DataFrame], DataFrame], buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Merge a batch into the table and return the table.

    ``combine`` gets the batch with the stored rows of the touched buckets and
    returns the rows to keep. ``buckets`` counts only if there is no table yet.
    """
    spark = batch.sparkSession
    now = _current(spark, path)
    buckets = now.buckets or buckets
    batch = materialize(batch)
    touched = {r[0] for r in batch.select(_bucket(key, buckets)).distinct().collect()}
    stored = _read_parts(spark, path, [p for p in now.parts if p.bucket in touched], batch.schema)
    written = _write_parts(combine(batch.unionByName(stored)), path, key, buckets)
    _publish(spark, path, now.version + 1, buckets, [p for p in now.parts if p.bucket not in touched] + written)
    return read_table(spark, path, batch.schema)


def erase_rows(spark: SparkSession, path: str, key: str, schema: T.StructType, gone: DataFrame) -> None:
    """Take the rows that match a row of ``gone`` out of the table; nulls match nothing.

    Only the buckets that hold such rows are written anew. The erased rows are still in
    the folders that ``replaced_parts`` lists.
    """
    now, on = _current(spark, path), gone.columns
    matching = _read_parts(spark, path, now.parts, schema).join(gone, on, "left_semi")
    touched = {r[0] for r in matching.select(_bucket(key, now.buckets or 1)).distinct().collect()}
    if touched:
        kept = _read_parts(spark, path, [p for p in now.parts if p.bucket in touched], schema).join(gone, on, "left_anti")
        written = _write_parts(kept, path, key, now.buckets)
        _publish(spark, path, now.version + 1, now.buckets, [p for p in now.parts if p.bucket not in touched] + written)


def replaced_parts(spark: SparkSession, path: str) -> DataFrame:
    """(path): the folders whose rows a later write replaced. Their owner may remove them once no reader needs them."""
    now = _current(spark, path)
    place = F.concat(F.lit(f"{path}/"), "part.folder", F.lit(f"/{BUCKET}="), "part.bucket").alias("path")
    current = spark.createDataFrame([(f"{path}/{p.folder}/{BUCKET}={p.bucket}",) for p in now.parts], "path string")
    if not now.version:
        return current
    written = spark.read.schema(_MANIFEST).parquet(f"{path}/manifest").select(F.explode("parts").alias("part"))
    return written.select(place).distinct().join(current, "path", "left_anti")
