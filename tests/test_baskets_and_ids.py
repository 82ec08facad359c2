"""Ids kept as stored, stores that refuse other runs, UTC days, small sketches, two chunks, very large baskets."""

from __future__ import annotations

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from basketminer.functions.dates import utc_day
from basketminer.operators import levels as LV
from basketminer.operators import mining as M
from basketminer.operators.sketches import approx_reach
from basketminer.plans import basket_jobs, mining_jobs
from tests.conftest import tables_dir


def brute(baskets: dict[str, str], s: int) -> dict[tuple, int]:
    found: dict[tuple, int] = {}
    for items in baskets.values():
        for k in range(1, len(set(items)) + 1):
            for c in combinations(sorted(set(items)), k):
                found[c] = found.get(c, 0) + 1
    return {c: n for c, n in found.items() if n >= s}


def test_one_very_large_basket(spark):
    baskets = {"big": "abcdefghijkl", "u1": "abcx", "u2": "abcd", "u3": "bcd", "u4": "zx"}
    rows = [(u, i) for u, items in baskets.items() for i in items]
    mined = M.mine_itemsets(spark.createDataFrame(rows, "user_id string, business_id string"), 2)
    assert {tuple(r.itemset): r.support for r in mined.collect()} == brute(baskets, 2)


def test_store_refuses_another_support(spark, tmp_path):
    pairs = spark.createDataFrame([("u", "a"), ("v", "a")], "user_id string, business_id string")
    M.mine_itemsets(pairs, 2, store=M.LevelStore(spark, str(tmp_path / "s")))
    with pytest.raises(ValueError, match="another run"):
        M.mine_itemsets(pairs, 1, store=M.LevelStore(spark, str(tmp_path / "s")))


def test_ids_are_written_as_stored(spark, tmp_path, monkeypatch):
    ids = [" u1", "u1 ", "u1", '"q"', ""]
    pairs = spark.createDataFrame([(u, "b") for u in ids], "user_id string, business_id string")
    monkeypatch.setattr(basket_jobs.R, "reviews_in_state", lambda *a: pairs)
    got = basket_jobs.state_pairs_extract(spark, tables_dir("sf0.001"), "NV", str(tmp_path / "pairs"))
    assert sorted(r.user_id for r in got.collect()) == sorted(ids)
    lines = [r.value for r in spark.read.text(str(tmp_path / "pairs")).collect() if r.value != "user_id,business_id"]
    assert sorted(lines) == sorted(f"{u},b" for u in ids)


def test_days_are_utc_in_any_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    df = spark.range(1).select(F.timestamp_micros(F.lit(1_577_840_400_000_000)).alias("ts"))
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert str(df.select(utc_day(F.col("ts"))).first()[0]) == "2020-01-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_small_reach_stays_within_five_percent(spark):
    pairs = spark.range(60_000).select(
        F.concat(F.lit("u"), "id").alias("user_id"), (F.col("id") % 5000).cast("string").alias("business_id")
    )
    assert approx_reach(pairs).where(F.abs(F.col("approx_users") / 12 - 1) > 0.05).count() == 0


def test_chunks_are_mined_apart(spark):
    """Capital ids fill one chunk, lower-case ids the other; each has sets that the other lacks."""
    baskets = {"A1": "abc", "A2": "abc", "A3": "ax", "b1": "xyz", "b2": "xyz", "b3": "ay"}
    rows = [(u, i) for u, items in baskets.items() for i in items]
    pairs = spark.createDataFrame(rows, "user_id string, business_id string")
    got = LV.apriori_chunks(pairs, 2, M.initial_capital_chunk("user_id"))
    want = {
        (chunk, c, n)
        for chunk, first in ((0, "A"), (1, "b"))
        for c, n in brute({u: i for u, i in baskets.items() if u[0] == first}, 2).items()
    }
    assert {(r.chunk_id, tuple(r.itemset), r.support) for r in got.withColumnRenamed("local_count", "support").collect()} == want


def test_closed_sets_of_each_month(spark):
    path = tables_dir("sf0.001")
    frequent = {(r.month, frozenset(r.itemset)): r.support for r in mining_jobs.itemsets_by_month(spark, path, 3).collect()}
    closed = {
        (m, c): n
        for (m, c), n in frequent.items()
        if not any(m == other and c < d and n == k for (other, d), k in frequent.items())
    }
    got = mining_jobs.closed_itemsets_by_month(spark, path).collect()
    assert {(r.month, frozenset(r.itemset)): r.support for r in got} == closed
