"""Dense blocks against a search over all blocks of small tables made up for these tests."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import pytest

from basketminer.operators.dense import dense_blocks
from basketminer.plans import insight_jobs as ij
from basketminer.sources import tables
from tests.conftest import tables_dir


def weights(pairs: set) -> dict:
    users = Counter(b for _, b in pairs)
    return {p: 1 / math.log(5 + users[p[1]]) for p in pairs}


def density(links: dict, lefts: set, rights: set) -> float:
    return sum(w for (a, b), w in links.items() if a in lefts and b in rights) / (len(lefts) + len(rights))


def greatest(links: dict) -> float:
    """Greatest density of any block: for each set of items, users are added while that helps."""
    items, best = sorted({b for _, b in links}), 0.0
    for n in range(1, len(items) + 1):
        for chosen in combinations(items, n):
            own = Counter()
            for (a, b), w in links.items():
                if b in chosen:
                    own[a] += w
            total = 0.0
            for k, w in enumerate(sorted(own.values(), reverse=True), 1):
                total += w
                best = max(best, total / (n + k))
    return best


def check(rows: list, pairs: set, blocks: int) -> None:
    """Every block has its exact density, and at least 0.4 of the best one among the pairs it was sought in."""
    links = weights(pairs)
    for block in range(1, blocks + 1):
        members = [r for r in rows if r[0] == block]
        if not links:
            assert not members
            continue
        lefts, rights = ({r[2] for r in members if r[1] == side} for side in (False, True))
        assert list({r[3] for r in members}) == [pytest.approx(density(links, lefts, rights))]
        assert len(members) == len(lefts) + len(rights)
        if len({b for _, b in links}) < 12:
            assert members[0][3] >= 0.4 * greatest(links)
        links = {p: w for p, w in links.items() if not (p[0] in lefts and p[1] in rights)}


@pytest.mark.parametrize("seed", range(3))
def test_blocks_of_small_tables(spark, seed):
    r = random.Random(seed)
    pairs = {(f"u{r.randrange(25)}", f"b{int(9 * r.random() ** 2)}") for _ in range(60)}
    pairs |= {(f"u{u}", f"b{b}") for u in range(4) for b in range(5, 9)}
    rows = [*pairs, *list(pairs)[:5], (None, "b1"), ("u1", None)]
    check([tuple(x) for x in dense_blocks(spark.createDataFrame(rows, "u string, b string")).collect()], pairs, 3)


def test_fewer_blocks_and_none(spark):
    lone = spark.createDataFrame([("u", "u")], "u string, b string")
    assert [tuple(x)[:3] for x in dense_blocks(lone).orderBy("is_item").collect()] == [(1, False, "u"), (1, True, "u")]
    assert dense_blocks(lone.limit(0)).count() == 0
    with pytest.raises(ValueError):
        dense_blocks(lone, 0)


def test_blocks_of_the_reviews(spark):
    folder = tables_dir("sf0.001")
    pairs = {tuple(r) for r in tables.reviews(spark, folder).select("user_id", "business_id").dropna().collect()}
    found = [(r.block, r.kind == "business", r.member_id, r.density) for r in ij.dense_review_blocks(spark, folder).collect()]
    check(found, pairs, 3)
