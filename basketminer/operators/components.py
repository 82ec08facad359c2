"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketminer.session import materialize


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Point neighbours of every node at the smallest of them.

    With ``large``, a node's greater neighbours move; otherwise the node and its smaller ones do.
    """
    if large:
        around = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    else:
        around = links
    around = around.toDF("node", "near")
    least = around.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("least"))
    met = around.join(least, "node")
    if large:
        moved = met.where("near > node").select(F.col("near").alias("high"), F.col("least").alias("low"))
    else:
        moved = met.select(F.col("near").alias("high"), F.col("least").alias("low")).union(
            least.select(F.col("node").alias("high"), F.col("least").alias("low"))
        )
    return moved.where("high <> low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two columns of one ordered type, such as numbers or strings,
    and one row per undirected link; nulls and self-links are ignored. Returns (node, component) for every node with a
    link. Large-star and small-star steps alternate until every component is
    a star around its smallest node. Each round's links are written to the
    checkpoint folder, so a lost executor repeats one round at most, and no
    row ever holds more than one link.
    """
    a, b = links.columns
    now = materialize(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .distinct()
    )

    def mark(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()

    before = mark(now)
    while before[0]:
        now = materialize(_star(_star(now, large=True), large=False))
        after = mark(now)
        if after == before:
            break
        before = after
    return now.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        now.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )
