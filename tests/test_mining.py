"""Mining on small hand-built baskets: exact results, edge cases and agreement of methods."""

from __future__ import annotations

import itertools
import warnings

import pytest
from hypothesis import given, settings, HealthCheck
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketminer.operators import mining as M
from basketminer.operators import summaries as SM
from basketminer.operators.levels import apriori_gen, expand_subsets

# Made up for the test: six baskets covering string order ('10' before '9'),
# a repeated pair, a count equal to the support and a basket of size k = 2.
FIXTURE = {
    "a": ["9", "10", "11"],
    "b": ["9", "10", "11", "200"],
    "c": ["9", "10", "10"],
    "d": ["10", "11", "200"],
    "e": ["9"],
    "f": ["9", "10", "11"],
}

# Chunk of each fixture basket used by the report example.
FIXTURE_CHUNKS = {"a": 1, "b": 0, "c": 0, "d": 1, "e": 1, "f": 1}


def pairs_of(spark, baskets: dict[str, list[str]]):
    rows = [(b, i) for b, items in baskets.items() for i in items]
    return spark.createDataFrame(rows, "user_id string, business_id string")


def as_dict(df) -> dict[tuple[str, ...], int]:
    return {tuple(r["itemset"]): r["support"] for r in df.collect()}


def brute_force(baskets: dict[str, list[str]], s: int) -> dict[tuple[str, ...], int]:
    sets = [frozenset(v) for v in baskets.values()]
    items = sorted(set().union(*sets)) if sets else []
    out = {}
    for n in range(1, len(items) + 1):
        found = False
        for combo in itertools.combinations(items, n):
            c = sum(1 for b in sets if b.issuperset(combo))
            if c >= s:
                out[combo] = c
                found = True
        if not found:
            break
    return out


def test_fixture_support_3(spark):
    got = as_dict(M.mine_itemsets(pairs_of(spark, FIXTURE), 3))
    assert got == {
        ("10",): 5,
        ("11",): 4,
        ("9",): 5,
        ("10", "11"): 4,
        ("10", "9"): 4,
        ("11", "9"): 3,
        ("10", "11", "9"): 3,
    }


def test_fixture_transposed(spark):
    got = as_dict(
        M.mine_itemsets(pairs_of(spark, FIXTURE), 3, basket_cols=["business_id"], item_col="user_id")
    )
    assert got == {
        ("a",): 3,
        ("b",): 4,
        ("d",): 3,
        ("f",): 3,
        ("a", "b"): 3,
        ("a", "f"): 3,
        ("b", "d"): 3,
        ("b", "f"): 3,
        ("a", "b", "f"): 3,
    }


def test_support_above_every_basket_gives_nothing(spark):
    assert M.mine_itemsets(pairs_of(spark, FIXTURE), 6).count() == 0


def test_rounding_boundary(spark):
    baskets = {f"u{i}": ["a", "b"] for i in range(7)}
    baskets.update({f"v{i}": ["b"] for i in range(18)})
    pairs = pairs_of(spark, baskets)
    want = {("a",): 7, ("b",): 25, ("a", "b"): 7}
    assert as_dict(M.mine_itemsets(pairs, 7)) == want
    assert as_dict(M.fpgrowth_itemsets(pairs, 7)) == want


@pytest.mark.parametrize("bad", [0, -3])
def test_support_below_one_is_an_error(spark, bad):
    with pytest.raises(ValueError):
        M.mine_itemsets(pairs_of(spark, FIXTURE), bad)


def test_support_must_be_an_integer(spark):
    with pytest.raises(TypeError):
        M.mine_itemsets(pairs_of(spark, FIXTURE), 2.5)


def test_code_point_order(spark):
    baskets = {"x": ["a", "a b", "97", "100"], "y": ["a", "a b", "97", "100"]}
    got = M.mine_itemsets(pairs_of(spark, baskets), 2).where(F.col("size") == 4).collect()
    assert [list(r["itemset"]) for r in got] == [["100", "97", "a", "a b"]]


def test_explicit_local_threshold_that_could_miss_results():
    with pytest.raises(ValueError):
        M.local_threshold(4, 2, 4)


def test_more_chunks_than_support_warns_and_finds_the_same(spark):
    with pytest.warns(RuntimeWarning):
        assert M.local_threshold(3, 4) == 1
    pairs = pairs_of(spark, FIXTURE)
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        frequent, candidates = M.son_frequent_itemsets(pairs, 3, 4)
    assert as_dict(frequent) == brute_force(FIXTURE, 3)


def test_null_keys_and_items_are_dropped(spark):
    rows = [("a", "x"), ("a", None), (None, "x"), ("b", "x")]
    pairs = spark.createDataFrame(rows, "user_id string, business_id string")
    assert as_dict(M.mine_itemsets(pairs, 2)) == {("x",): 2}


def test_count_support_skips_unheld_candidates(spark):
    pairs = pairs_of(spark, FIXTURE)
    cands = spark.createDataFrame(
        [(["9", "10"],), (["10", "9"],), (["200", "9"],), (["11", "200", "9"],), (["404"],)], "itemset array<string>"
    )
    got = as_dict(M.count_support(pairs, cands))
    assert got == {("10", "9"): 4, ("200", "9"): 1, ("11", "200", "9"): 1}


def test_expand_subsets_counts(spark):
    got = expand_subsets(pairs_of(spark, FIXTURE), 2).collect()
    # a:3 items, b:4, c:2, d:3, e:1, f:3 -> 3 + 6 + 1 + 3 + 0 + 3 pairs.
    assert len(got) == 16


def test_apriori_gen_prunes(spark):
    frequent = spark.createDataFrame([(["a", "b"],), (["a", "c"],), (["b", "c"],), (["a", "d"],)], "itemset array<string>")
    got = sorted(tuple(r["itemset"]) for r in apriori_gen(frequent, 2).collect())
    assert got == [("a", "b", "c")]


def test_summaries_match_definitions(spark):
    pairs = pairs_of(spark, FIXTURE)
    frequent = M.mine_itemsets(pairs, 2)
    freq = as_dict(frequent)
    maximal = as_dict(SM.maximal_itemsets(frequent))
    closed = as_dict(SM.closed_itemsets(frequent))
    want_max = {k: v for k, v in freq.items() if not any(set(k) < set(o) for o in freq)}
    want_closed = {k: v for k, v in freq.items() if not any(set(k) < set(o) and freq[o] == v for o in freq)}
    assert maximal == want_max
    assert closed == want_closed
    rules = SM.association_rules(frequent, len(FIXTURE), 0.0).collect()
    for r in rules:
        z = tuple(sorted(list(r["antecedent"]) + [r["consequent"]]))
        assert r["support"] == freq[z]
        assert r["confidence"] == pytest.approx(freq[z] / freq[tuple(r["antecedent"])])


def test_resume_after_stop_equals_one_run(spark, tmp_path):
    pairs = pairs_of(spark, FIXTURE)
    store = M.LevelStore(spark, str(tmp_path / "levels"))
    partial = M.mine_itemsets(pairs, 2, store=store, stop_after=1)
    assert partial.where(F.col("size") > 1).count() == 0
    resumed = M.mine_itemsets(pairs, 2, store=store)
    assert as_dict(resumed) == brute_force(FIXTURE, 2)
    levels = [lvl for lvl, _, _ in store.manifest()]
    assert levels == sorted(set(levels))


def test_candidates_from_an_item_that_is_frequent_with_very_many(spark):
    # Made up for the test: "a" is in 20,000 pairs, whose unions would be 200 million.
    star = spark.range(20_000).select(F.array(F.lit("a"), F.format_string("b%05d", "id")).alias("itemset"))
    corner = spark.createDataFrame([(["b00007", "b00009"],)], "itemset array<string>")
    assert [r.itemset for r in apriori_gen(star.union(corner), 2).collect()] == [["a", "b00007", "b00009"]]


def test_candidates_need_every_subset(spark):
    sets = [s for s in itertools.combinations("abcdef", 3) if s not in {("a", "b", "c"), ("c", "e", "f")}]
    frequent = spark.createDataFrame([(list(s),) for s in sets], "itemset array<string>")
    got = sorted(tuple(r.itemset) for r in apriori_gen(frequent, 3).collect())
    assert got == [s for s in itertools.combinations("abcdef", 4) if all(p in sets for p in itertools.combinations(s, 3))]


baskets_strategy = st.dictionaries(
    st.sampled_from([f"u{i}" for i in range(12)]),
    st.lists(st.sampled_from(["a", "b", "c", "d", "e", "10", "9"]), min_size=1, max_size=6),
    min_size=1,
    max_size=12,
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(baskets=baskets_strategy, s=st.integers(min_value=1, max_value=4))
def test_methods_agree_with_brute_force(spark, baskets, s):
    pairs = pairs_of(spark, baskets)
    want = brute_force(baskets, s)
    assert as_dict(M.mine_itemsets(pairs, s)) == want
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        frequent, candidates = M.son_frequent_itemsets(pairs, s, 2)
    assert as_dict(frequent) == want
    cand = {tuple(r["itemset"]) for r in candidates.collect()}
    assert set(want) <= cand
    assert as_dict(M.fpgrowth_itemsets(pairs, s)) == want


@pytest.mark.parametrize("k", [1, 2, 3, 5, 50])
def test_top_pairs_match_brute_force_with_ties(spark, k):
    from basketminer.operators.pairs import top_pairs

    counts = {}
    for items in FIXTURE.values():
        for a, b in itertools.combinations(sorted(set(items)), 2):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1]))[:k]
    want = [(i + 1, a, b, n) for i, ((a, b), n) in enumerate(ranked)]
    got = [(r["rank"], r["business_a"], r["business_b"], r["support"]) for r in top_pairs(pairs_of(spark, FIXTURE), k).orderBy("rank").collect()]
    assert got == want


# Made up for the test: capital initials form chunk 0, the others chunk 1, and each has frequent sets of its own.
CHUNKED = {
    "Ann": ["a", "b", "c"],
    "Bob": ["a", "b"],
    "Cy": ["a", "b", "c", "e"],
    "dan": ["c", "d"],
    "eve": ["b", "c", "d"],
    "fay": ["a", "c", "d"],
    "gil": ["b"],
}


@pytest.mark.parametrize("apart", [0, 1, 2, 9])
def test_one_very_large_basket(spark, apart):
    items = [f"i{n:03d}" for n in range(300)]
    baskets = {"all": items} | {f"u{n}": items[n % 7 : n % 7 + 4] for n in range(20)}
    got = as_dict(M.mine_around_largest(pairs_of(spark, baskets), 4, apart))
    assert got == brute_force({b: [i for i in held if i < "i012"] for b, held in baskets.items()}, 4)


@pytest.mark.parametrize("apart", [1, 2])
def test_one_very_large_basket_in_a_chunk(spark, apart):
    # Made up for the test: the largest basket alone has 4.5 million pairs of items.
    items = [f"i{n:04d}" for n in range(3000)]
    baskets = {"all": items} | {f"u{n}": items[n % 7 : n % 7 + 4] for n in range(20)}
    pairs = pairs_of(spark, baskets)
    few = {b: [i for i in held if i < "i0012"] for b, held in baskets.items()}
    frequent, candidates = M.son_frequent_itemsets(pairs, 6, 2, apart=apart)
    assert as_dict(frequent) == brute_force(few, 6)
    plain = M.son_candidates(pairs_of(spark, few), 6, 2)
    assert sorted(r.itemset for r in candidates.collect()) == sorted(r.itemset for r in plain.collect())


def test_occurrences_hold_numbers_instead_of_items(spark, tmp_path):
    """Rows that are sent between tasks at each level don't grow with the sets or with the items' names."""
    rows = [(f"u{u}", f"a business with a long name {i}") for u in range(4) for i in range(4)]
    store = M.LevelStore(spark, str(tmp_path / "levels"))
    found = M.mine_itemsets(spark.createDataFrame(rows, "user_id string, business_id string"), 3, store=store)
    assert found.count() == 15
    for level in (1, 2, 3):
        assert dict(store.occurrences(level).dtypes) == {"user_id": "string", M.PREFIX: "bigint", M.SET: "bigint", M.TAIL: "bigint"}


def test_levels_grow_from_numbers_that_are_shuffled_once(spark, monkeypatch):
    # Made up for the test: four users who share four businesses, so mining takes five levels.
    rows = [(f"user-{u}", f"b{n}") for u in range(4) for n in range(4)]
    grown, grow = [], M._grow
    monkeypatch.setattr(M, "_grow", lambda occ, keys: grown.append((occ, grow(occ, keys))) or grown[-1][1])
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        assert M.mine_itemsets(spark.createDataFrame(rows, "user_id string, business_id string"), 3).count() == 15
        assert {kind for occ, _ in grown for _, kind in occ.dtypes} == {"bigint"}
        assert grown[0][1].count() == 4 * 6
        sets = grown[0][1]
        sets.collect()
        assert "ReusedExchange" in sets._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)


def test_fpgrowth_has_as_many_tasks_as_its_pairs_need(spark, monkeypatch):
    monkeypatch.setattr(M, "PAIRS_PER_TREE", 10)
    rows = [(f"u{u}", f"b{(u + k) % 9}") for u in range(20) for k in range(4)]
    found = M.fpgrowth_itemsets(spark.createDataFrame(rows, "user_id string, business_id string"), 2)
    assert found.rdd.getNumPartitions() == 8
