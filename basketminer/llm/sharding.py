"""Shards of equal size that keep linked documents together, by balanced label propagation.

Every linked document starts in a shard of its own draw. In each round a group of
linked documents asks where most of its members are, the members wish to move
there, and every shard takes in as many as its quota allows. Those that find
no room go on to the shards that have some, next to one another. The rounds end
when no fewer groups are cut. Documents without a link fill the shards up.

A shard's line of wishes is never sorted by one task: all wishes are sorted together by
range, and a document's place in the whole order gives its place in the line.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketminer.functions.itemsets import with_position
from basketminer.session import materialize

#: Rounds at most; most groups are whole after the first.
ROUNDS = 6


def _listed(values: list[int], at: Column) -> Column:
    """The value at a place, from 0, of a short list."""
    return F.get(F.array(*(F.lit(int(v)).cast("long") for v in values)), at)


def _fill(wishes: DataFrame, quotas: list[int], order: list[str]) -> DataFrame:
    """Grant the wishes for a ``shard`` as far as its quota goes, in ``order``, and give the others what is free.

    A null shard is no wish. Only one count for each shard reaches the driver. Replaces
    ``shard`` by the one granted and adds ``slot``, the place in it from 0 on.
    """
    lined = with_position(wishes, [F.col("shard").asc_nulls_last(), *order], "position")
    asked = {r["shard"]: r["count"] for r in lined.groupBy("shard").count().collect()}
    wanted = [asked.get(s, 0) for s in range(len(quotas))]
    granted = list(map(min, wanted, quotas))
    starts = [0, *accumulate(wanted)]
    refused = [0, *accumulate(w - g for w, g in zip(wanted, granted, strict=True))]
    free = [0, *accumulate(q - g for q, g in zip(quotas, granted, strict=True))]
    shard = F.col("shard")
    place = F.col("position") - 1 - _listed(starts, F.coalesce(shard, F.lit(len(quotas))))
    fits = shard.isNotNull() & (place < _listed(quotas, shard))
    left_over = F.when(shard.isNull(), F.lit(refused[-1]) + place).otherwise(_listed(refused, shard) + place - _listed(quotas, shard))
    ends = F.array(*(F.lit(int(e)).cast("long") for e in free[1:]))
    found = lined.withColumn("fits", fits).withColumn("place", F.when(fits, place).otherwise(left_over))
    found = found.withColumn("shard", F.when(F.col("fits"), shard).otherwise(F.size(F.filter(ends, lambda e: e <= F.col("place")))))
    moved = _listed(granted, F.col("shard")) + F.col("place") - _listed(free, F.col("shard"))
    return found.withColumn("slot", F.when(F.col("fits"), F.col("place")).otherwise(moved)).drop("fits", "place", "position")


def _propagate(links: DataFrame, quotas: list[int], rounds: int) -> DataFrame:
    """(row, shard) of the linked rows; ``links`` has row, mix and hub, one row for each link."""
    start = F.pmod(F.col("mix"), F.lit(len(quotas))).cast("int")
    labels, best, least = links.select("row", start.alias("shard")).distinct(), None, None
    for n in range(rounds + 1):
        held = links.join(labels, "row").groupBy("hub", "shard").count()
        # Among shards with equally many members a hash decides, so that groups spread over all shards.
        strength = F.struct("count", F.xxhash64("hub", "shard"))
        leads = materialize(
            held.groupBy("hub").agg(
                F.max_by("shard", strength).alias("shard"),
                F.max("count").alias("n"),
                F.sum("count").alias("size"),
                F.count("*").alias("parts"),
            )
        )
        cuts = leads.agg(F.coalesce(F.sum(F.col("parts") - 1), F.lit(0))).first()[0]
        if least is not None and cuts >= least:
            break
        best, least = labels, cuts
        if not cuts or n == rounds:
            break
        wish = F.max_by(F.struct("shard", "size", "hub"), F.struct("n", "hub"))
        wishes = links.join(leads, "hub").groupBy("row", "mix").agg(wish.alias("wish")).select("row", "mix", "wish.*")
        # The largest groups come last, so that they are the ones to be cut.
        labels = materialize(_fill(wishes, quotas, ["size", "hub", "mix", "row"]).select("row", "shard"))
    return best


def balanced_shards(
    docs: DataFrame, link_cols: list[str], shards: int = 40, id_col: str = "doc_id", rounds: int = ROUNDS
) -> DataFrame:
    """Deal documents to ``shards`` whose numbers of rows differ by one at most, cutting few links.

    Documents are linked if they have an equal value in one of ``link_cols``; nulls
    link nothing. Returns the columns of ``docs`` with ``shard``, from 0, and ``slot``, the
    document's place in the shard, from 0 without gaps; columns of these names are replaced. A group
    with more documents than a shard holds is spread over few. Null ids and
    repeated rows are separate documents. With fewer documents than shards, the last shards stay empty.
    """
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    hubs = [F.when(F.col(f"`{c}`").isNotNull(), F.xxhash64(F.lit(i), F.col(f"`{c}`"))) for i, c in enumerate(link_cols)]
    rows = materialize(
        docs.select(
            F.struct(*(F.col(f"`{c}`") for c in kept)).alias("doc"),
            F.monotonically_increasing_id().alias("row"),
            F.xxhash64(F.col(f"`{id_col}`")).alias("mix"),
            F.array_compact(F.array(*hubs)).alias("hubs"),
        )
    )
    total = rows.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    links = rows.select("row", "mix", F.explode("hubs").alias("hub"))
    shared = links.groupBy("hub").count().where("count > 1").select("hub")
    labels = _propagate(materialize(links.join(shared, "hub", "left_semi")), quotas, rounds)
    placed = _fill(rows.drop("hubs").join(labels, "row", "left"), quotas, ["mix", "row"])
    return placed.select("doc.*", F.col("shard").cast("int").alias("shard"), "slot")
