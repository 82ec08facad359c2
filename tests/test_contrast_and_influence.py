"""Telling itemsets, influence and estimated reach against exact versions, mostly on tables made up for these tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations
from math import comb

import numpy as np
import pytest

from basketminer.operators.contrast import telling_itemsets, upper_tail
from basketminer.operators.influence import influence, next_items
from basketminer.plans import insight_jobs as ij
from basketminer.plans.oracle import EXACT_REACH_CUBE_SQL
from tests.conftest import duck, tables_dir


def exact_tail(baskets: int, marked: int, drawn: int, hits: int) -> Fraction:
    ways = sum(comb(marked, i) * comb(baskets - marked, drawn - i) for i in range(hits, min(drawn, marked) + 1))
    return Fraction(ways, comb(baskets, drawn))


def test_chances_are_exact():
    for case in [(10, 4, 3, 2), (10, 4, 8, 2), (50, 0, 5, 0), (50, 50, 5, 5), (400, 90, 60, 30), (400, 90, 60, 1), (2000, 700, 500, 250)]:
        assert upper_tail(*case) == pytest.approx(float(exact_tail(*case)), rel=1e-9)


@pytest.mark.parametrize("alpha,marked_share", [(0.05, 0.3), (0.5, 0.6), (0.01, 0.1), (0.05, 0)])
def test_telling_itemsets_equal_a_full_search(spark, alpha, marked_share):
    r = random.Random(8)
    low = {f"u{u}" for u in range(90) if r.random() < marked_share}
    # Marked baskets often hold a and b together.
    baskets = {f"u{u}": {i for i in "abcdefg" if r.random() < (0.8 if f"u{u}" in low and i in "ab" else 0.35)} | {"z"} for u in range(90)}
    support, of_low = Counter(), Counter()
    for u, held in baskets.items():
        for n in range(1, len(held) + 1):
            for items in combinations(sorted(held), n):
                support[items] += 1
                of_low[items] += u in low

    def tested(x: int) -> int:
        return sum(n >= x for n in support.values())

    def least_chance(x: int) -> Fraction:
        return Fraction(comb(len(low), min(x, len(low))), comb(len(baskets), min(x, len(low))))

    t = next(x for x in range(1, 200) if tested(x) * least_chance(x) <= Fraction(str(alpha)))
    want = {i: (n, of_low[i], float(exact_tail(len(baskets), len(low), n, of_low[i]))) for i, n in support.items() if n >= t}
    rows = [(u, i) for u, held in baskets.items() for i in held]
    pairs = spark.createDataFrame(rows, "user_id string, business_id string")
    marked = spark.createDataFrame([(u,) for u in low] or [], "user_id string")
    found = telling_itemsets(pairs, marked, alpha).collect()
    assert {tuple(f.itemset): (f.support, f.marked_support) for f in found} == {i: w[:2] for i, w in want.items()}
    for f in found:
        assert f.p_value == pytest.approx(want[tuple(f.itemset)][2], rel=1e-9)
        assert f.significant == (f.p_value <= alpha / tested(t))


def test_influence_equals_a_dense_solution(spark):
    r = random.Random(6)
    start = dt.datetime(2021, 5, 1, tzinfo=dt.timezone.utc)
    items = [f"i{k}" for k in range(12)]
    events = [(f"u{r.randrange(25)}", r.choice(items[: 1 + r.randrange(12)]), start + dt.timedelta(hours=r.randrange(40))) for _ in range(220)]
    events += [("once", "alone", start), (None, "i1", start), ("u1", None, start)]
    df = spark.createDataFrame(events * 2, "user string, item string, time timestamp")

    firsts: dict = {}
    for u, i, t in events:
        if u and i:
            firsts.setdefault(u, {})[i] = min(t, firsts.get(u, {}).get(i, t))
    links: Counter = Counter()
    for held in firsts.values():
        times = sorted(set(held.values()))
        for now, later in zip(times, times[1:], strict=False):
            links.update((a, b) for a in held for b in held if held[a] == now and held[b] == later)
    assert {(x["item"], x["next_item"]): x["n"] for x in next_items(df).collect()} == links

    names = sorted({i for held in firsts.values() for i in held})
    n = len(names)
    passed = np.array([[links[a, b] for b in names] for a in names], float)
    led = passed.sum(0)
    passed = np.where(led > 0, passed / np.maximum(led, 1), 1 / n)
    want = np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))
    got = {x["item"]: x["score"] for x in influence(df.select("item").dropna(), next_items(df)).collect()}
    assert [got[i] for i in names] == pytest.approx(want.tolist(), rel=1e-3)
    assert sum(got.values()) == pytest.approx(1)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_estimated_reach_is_close_in_every_group(spark, folder):
    path = tables_dir(folder)
    want = {r[:3]: r[3] for r in duck(path).execute(EXACT_REACH_CUBE_SQL).fetchall()}
    got = {tuple(r)[:3]: r.approx_users for r in ij.reach_cube(spark, path).collect()}
    assert got == pytest.approx(want, rel=0.05)
