"""Jobs whose result is bounded rather than fixed: checked against exact answers from DuckDB or brute force."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from basketminer.operators import mining as M
from basketminer.plans import basket_jobs as bj
from basketminer.plans import mining_jobs as mj
from basketminer.plans.oracle import DISTINCT_PAIRS, FREQUENT_ITEMSETS_SQL
from basketminer.sources import tables

from tests.conftest import duck, tables_dir

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_item_reach_within_five_percent(spark, folder):
    path = tables_dir(folder)
    exact = dict(duck(path).execute(f"SELECT business_id, count(*) FROM ({DISTINCT_PAIRS}) GROUP BY 1").fetchall())
    got = {r["business_id"]: r["approx_users"] for r in bj.approx_item_reach(spark, path).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


@pytest.mark.parametrize("folder", FOLDERS)
def test_basket_size_quantiles_rank_error(spark, folder):
    path = tables_dir(folder)
    sizes = sorted(
        n for (n,) in duck(path).execute(f"SELECT count(*) FROM ({DISTINCT_PAIRS}) GROUP BY user_id").fetchall()
    )
    n = len(sizes)
    got = {r["q"]: r["size"] for r in bj.basket_size_quantiles(spark, path).collect()}
    assert set(got) == {0.5, 0.9, 0.99, 1.0}
    assert got[1.0] == sizes[-1]
    for q in (0.5, 0.9, 0.99):
        ranks = [i + 1 for i, s in enumerate(sizes) if s == got[q]]
        assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_sampled_itemsets_are_exact_and_complete_enough(spark, folder):
    path = tables_dir(folder)
    con = duck(path)
    truth = {tuple(r[0]): r[2] for r in con.execute(FREQUENT_ITEMSETS_SQL).fetchall()}
    got = {tuple(r["itemset"]): r["support"] for r in mj.sampled_frequent_itemsets(spark, path).collect()}
    assert all(truth.get(k) == v for k, v in got.items())
    assert all(k in got for k, v in truth.items() if v >= 40)
    assert len(got) >= 0.9 * len(truth)


@pytest.mark.parametrize("fraction", [0.3, 1.0])
def test_sampled_itemsets_are_whole_with_and_without_misses(spark, monkeypatch, fraction):
    from basketminer.operators import sampling

    # Made up for the test: 3,000 items that three users each hold; their pairs would be 4.5 million.
    rows = [(f"{u}{n // 3}", f"i{n:04d}") for n in range(3000) for u in "abc"]
    pairs = spark.createDataFrame(rows, "user_id string, business_id string")
    counted, count = [], sampling.count_support
    monkeypatch.setattr(sampling, "count_support", lambda p, c, **k: counted.append(c.count()) or count(p, c, **k))
    got = {tuple(r.itemset): r.support for r in sampling.sample_then_verify(pairs, 3, fraction).collect()}
    sets = [s for n in range(0, 3000, 3) for s in powerset([f"i{m:04d}" for m in range(n, n + 3)])]
    assert got == dict.fromkeys(sets, 3)
    assert sum(counted) <= len(sets)


def powerset(items):
    return [s for k in range(1, len(items) + 1) for s in itertools.combinations(items, k)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_assign_chunks_stable_and_complete(spark, folder):
    path = tables_dir(folder)
    a = {r["user_id"]: r["chunk_id"] for r in bj.assign_chunks(spark, path, 4).collect()}
    b = {r["user_id"]: r["chunk_id"] for r in bj.assign_chunks(spark, path, 4).repartition(3).collect()}
    assert a == b
    assert set(a.values()) <= {0, 1, 2, 3}
    users = {u for (u,) in duck(path).execute(f"SELECT DISTINCT user_id FROM ({DISTINCT_PAIRS})").fetchall()}
    assert set(a) == users


def test_threshold_search_is_smallest_within_budget(spark):
    path = tables_dir("sf0.001")
    budget = 50
    row = mj.support_threshold_search(spark, path, budget).collect()[0]
    s = row["min_support"]
    pairs = mj._pairs(spark, path)
    assert M.mine_itemsets(pairs, s).count() == row["n_itemsets"] <= budget
    if s > 1:
        assert M.mine_itemsets(pairs, s - 1).count() > budget


def test_chunk_tradeoff_candidates_cover_frequent(spark):
    rows = mj.chunk_count_tradeoff(spark, tables_dir("sf0.001"), 10, (1, 2, 4)).collect()
    by_p = {r["num_chunks"]: r for r in rows}
    assert by_p[1]["n_candidates"] == by_p[1]["n_frequent"]
    assert all(r["n_candidates"] >= r["n_frequent"] for r in rows)


def test_son_candidates_laws(spark):
    path = tables_dir("odd")
    pairs = mj._pairs(spark, path)
    cands = {tuple(r["itemset"]) for r in mj.son_candidates(spark, path, 20, 2).collect()}
    frequent = {tuple(r["itemset"]) for r in M.mine_itemsets(pairs, 20).collect()}
    assert frequent <= cands
    for c in cands:
        if len(c) > 1:
            for i in range(len(c)):
                assert c[:i] + c[i + 1:] in cands
    counted = {tuple(r["itemset"]): r["support"] for r in M.count_support(pairs, spark.createDataFrame([(list(c),) for c in cands], "itemset array<string>")).collect()}
    assert all(v >= 10 for v in counted.values())
