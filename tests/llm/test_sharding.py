"""Shards of linked documents, on rows made here."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from basketminer.llm.sharding import balanced_shards

SCHEMA = "doc_id long, text string, slot string"


def check(placed, n: int, shards: int) -> dict:
    """Sizes differ by one at most and slots have no gaps; returns the shards of each text."""
    slots, groups = defaultdict(list), defaultdict(Counter)
    for r in placed.collect():
        slots[r.shard].append(r.slot)
        groups[r.text][r.shard] += 1
    assert sorted(len(slots[s]) for s in range(shards)) == sorted(n // shards + (s < n % shards) for s in range(shards))
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    return groups


def test_copies_stay_together_and_large_groups_fill_few_shards(spark):
    sizes = [400, 90, 30, 30, 30] + [2] * 60 + [3] * 20
    texts = [f"t{i}" for i, n in enumerate(sizes) for _ in range(n)] + [f"single {i}" for i in range(300)] + [None]
    docs = spark.createDataFrame([(i * 3, t, "x") for i, t in enumerate(texts)], SCHEMA).repartition(5)
    groups = check(balanced_shards(docs, ["text"], 20), len(texts), 20)
    room = len(texts) // 20
    cut = 0
    for i, n in enumerate(sizes):
        least = -(-n // (room + 1))
        assert len(groups[f"t{i}"]) <= (2 * least if n > room else 2)
        cut += len(groups[f"t{i}"]) > least
    assert cut <= 4


def test_documents_with_several_links(spark):
    """Chains of pairs that share one column and then the other."""
    rows = [(10 * c + i, f"a{c}-{i // 2}", f"b{c}-{(i + 1) // 2}") for c in range(12) for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, a string, b string")
    placed = balanced_shards(docs, ["a", "b"], 6).collect()
    assert sorted(Counter(r.shard for r in placed).values()) == [16] * 6
    together = sum(len({r.shard for r in placed if r[c] == v}) == 1 for c in ("a", "b") for v in {r[c] for r in placed})
    # By chance, a sixth of the pairs would be together.
    assert together > 0.6 * len({r.a for r in placed} | {r.b for r in placed})


@pytest.mark.parametrize("n", [0, 3, 41])
def test_few_rows_nulls_and_repeats(spark, n):
    rows = [(None if i % 3 else 7, None if i % 5 == 0 else "same", "x") for i in range(n)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit(1) for c in ("row", "mix", "hub", "size", "position")})
    placed = balanced_shards(docs, ["text"], 40)
    assert placed.columns == ["doc_id", "text", "row", "mix", "hub", "size", "position", "shard", "slot"]
    check(placed, n, 40)


def test_reruns_agree(spark):
    docs = spark.createDataFrame([(i, f"t{i % 70}", "x") for i in range(200)], SCHEMA)
    once, again = (sorted(balanced_shards(d, ["text"], 7).collect()) for d in (docs, docs.repartition(3)))
    assert [(r.doc_id, r.text, r.shard) for r in once] == [(r.doc_id, r.text, r.shard) for r in again]
