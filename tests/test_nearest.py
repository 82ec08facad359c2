"""Nearest points that share a tag, against a comparison of all pairs; positions and tags are made up for the test."""

from __future__ import annotations

import math
import random

import pytest

from basketminer.operators.nearest import EARTH_KM, nearest_alike


def distance(a: tuple, b: tuple) -> float:
    (lat, lon), (lat2, lon2) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((lat - lat2) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon - lon2) / 2) ** 2
    return 2 * EARTH_KM * math.asin(math.sqrt(min(1.0, h)))


@pytest.mark.parametrize("n", [1, 4])
def test_nearest_equal_a_full_comparison(spark, n):
    r = random.Random(n)
    towns = [(40.0, -75.0), (40.001, -75.0), (89.9999, 10.0), (-17.0, 179.9999), (0.0, 0.0)]
    at = {f"p{i:03}": (a + r.gauss(0, 0.001), min(180.0, b + r.gauss(0, 0.001))) for i in range(90) for a, b in [r.choice(towns)]}
    at = {i: (min(90.0, a), b) for i, (a, b) in at.items()}
    # Across the 180th meridian and the pole, far from all others, and many at one place.
    at |= {"m1": (-17.0, -179.9999), "pole": (89.9999, -170.0), "far": (-60.0, 90.0)} | {f"same{i}": (10.0, 10.0) for i in range(12)}
    tags = {i: set(r.sample("abcd", r.randrange(1, 3))) for i in at} | {"far": {"a", "rare"}, "p001": {"rare"}, "p002": {"only"}}
    rows = [(i, *p) for i, p in at.items()] + [("no tag", 40.0, -75.0), ("bad", 91.0, 0.0), ("nan", math.nan, 0.0), ("null", None, 0.0)]
    of = [(i, t) for i, held in tags.items() for t in held] * 2 + [("bad", "a"), ("nan", "a"), ("null", "a"), ("p003", None)]
    found = nearest_alike(spark.createDataFrame(rows, "i string, a double, b double"), spark.createDataFrame(of, "i string, t string"), n)
    got: dict = {}
    for f in sorted(found.collect(), key=lambda f: (f.id, f["rank"])):
        got.setdefault(f.id, []).append((f["rank"], f.other, f.distance_km))
    for i, p in at.items():
        near = sorted((distance(p, q), j) for j, q in at.items() if j != i and tags[i] & tags[j])[:n]
        assert [g[:2] for g in got.get(i, [])] == [(k + 1, j) for k, (_, j) in enumerate(near)]
        assert [g[2] for g in got.get(i, [])] == pytest.approx([d for d, _ in near], abs=1e-6)
    assert set(got) <= set(at) and "p002" not in got
