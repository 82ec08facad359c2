"""Similar baskets, versions valid at a time and itemsets by worth, on small tables made up for these tests."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction
from itertools import combinations

import pytest

from basketminer.operators.as_of import join_as_of
from basketminer.operators.similarity import similar_baskets
from basketminer.operators.utility import high_utility_itemsets

PAIRS = "user_id string, business_id string"


def made_up_baskets(seed: int, n: int = 120) -> dict[str, set[str]]:
    """Baskets around a few favourites, with copies, single items, one common item and one very large basket."""
    r = random.Random(seed)
    items = [f"i{k:03}" for k in range(60)]
    baskets = {}
    for u in range(n):
        start = r.randrange(0, 50, 10)
        baskets[f"u{u}"] = set(r.sample(items[start : start + 10], r.randrange(1, 9))) | ({"common"} if r.random() < 0.5 else set())
    baskets |= {f"copy{u}": baskets[f"u{u % 5}"] for u in range(15)}
    return baskets | {"large": {f"x{k}" for k in range(300)} | set(items)}


@pytest.mark.parametrize("least,m", [(0.5, 2), (0.5, 1), (1, 1), (1, 3), (0.3, 2), (0.8, 4), (1 / 3, 2)])
def test_similar_baskets_equal_a_full_comparison(spark, least, m):
    baskets = made_up_baskets(int(100 * least) + m)
    rows = [(u, i) for u, held in baskets.items() for i in held] * 2 + [(None, "i001"), ("u1", None)]
    got = {(r.basket_a, r.basket_b): (r.n_common, r.similarity) for r in similar_baskets(spark.createDataFrame(rows, PAIRS), least, m).collect()}
    want = {}
    for a, b in combinations(sorted(baskets), 2):
        both, either = len(baskets[a] & baskets[b]), len(baskets[a] | baskets[b])
        if both >= m and Fraction(both, either) >= Fraction(str(least)):
            want[a, b] = (both, both / either)
    assert got == want and want


def test_similar_baskets_of_nothing(spark):
    assert similar_baskets(spark.createDataFrame([], PAIRS), 0.5).count() == 0
    for least, m in ((0, 2), (1.5, 2), (0.5, 0)):
        with pytest.raises(ValueError):
            similar_baskets(spark.createDataFrame([], PAIRS), least, m)


def test_versions_valid_at_an_event(spark):
    start = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    day = lambda n, micros=0: start + dt.timedelta(days=n, microseconds=micros)
    versions = [("a", day(0), "first"), ("a", day(100), None), ("a", day(100), None), ("a", day(400), "last"), ("b", day(5), "b"), (None, day(0), "x"), ("c", None, "x")]
    events = [
        ("before all", "a", day(0, -1), None), ("same instant", "a", day(0), "first"), ("same span", "a", day(3), "first"),
        ("later span", "a", day(99), "first"), ("null value", "a", day(100), None), ("long after", "a", day(399), None),
        ("newest", "a", day(9000), "last"), ("other key", "b", day(6), "b"), ("no version", "z", day(6), None),
        ("no key", None, day(6), None), ("no time", "a", None, None), ("undated version", "c", day(6), None),
    ]
    left = spark.createDataFrame([e[:3] for e in events * 2], "what string, key string, at timestamp")
    right = spark.createDataFrame(versions, "key string, since timestamp, span string")
    found = join_as_of(left, right, "key", "at", "since").collect()
    assert len(found) == 2 * len(events)
    values = {r.what: r.version and r.version.span for r in found}
    assert values == {e[0]: e[3] for e in events}
    times = {r.what: r.version and r.version.since.day for r in found}
    assert times["null value"] == times["long after"] == 10 and times["before all"] is None


@pytest.mark.parametrize("share,support", [(0.02, 1), (0.05, 3), (0, 12), (0.12, 1)])
def test_itemsets_by_worth_equal_a_full_search(spark, share, support):
    r = random.Random(4)
    worth = {f"u{u}": {f"i{k}": r.choice([0, 0, 1, 2, 50]) for k in r.sample(range(9), r.randrange(1, 7))} for u in range(40)}
    rows = [(u, i, v) for u, held in worth.items() for i, v in held.items()] + [("u1", None, 99), (None, "i1", 99)]
    rows += [(u, i, r.choice([None, -5])) for u, i, _ in rows[:20]]
    found = high_utility_itemsets(spark.createDataFrame(rows, "a string, b string, c int"), share, support).collect()
    total, want = sum(sum(held.values()) for held in worth.values()), {}
    for size in range(1, 7):
        for items in combinations(sorted({i for held in worth.values() for i in held}), size):
            baskets = [held for held in worth.values() if held.keys() >= set(items)]
            value = sum(held[i] for held in baskets for i in items)
            if baskets and len(baskets) >= support and value >= Fraction(str(share)) * total:
                want[items] = (size, len(baskets), value)
    assert {tuple(f["itemset"]): (f["size"], f["support"], f["worth"]) for f in found} == want and want
