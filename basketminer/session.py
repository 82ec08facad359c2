"""Session helpers: the shared work folder and lineage cuts.

Level-wise mining runs one job per level, so every level's tables are cut
from their lineage with ``DataFrame.checkpoint`` into the folder named by
``spark.checkpoint.dir``. On a cluster that setting must name a shared,
reliable folder. Only a local session with no setting gets a fresh folder
of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, choosing one only for local runs."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="basketminer-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; set it to a shared folder that every executor can reach"
    )


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for tables a job writes for itself."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/basketminer-work/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to reliable storage and return it with its lineage cut."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)

