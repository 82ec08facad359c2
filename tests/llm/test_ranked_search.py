"""Ranked search against a plain version that scores every document; all texts are invented."""

from __future__ import annotations

import random
from itertools import groupby

import pytest

from basketminer.llm import ranked_search
from tests.llm import plain

DOCS, QUERIES = "doc_id long, text string", "item_id long, text string"
ODD = [None, "", " .,; ", "word", "É中 ÉÉ-中 naïve Naïve", "the THE The", "a\x00b\x7fc\x1cd", "x" * 3000, "42 1e9 the_end"]


def texts(seed: int, n: int, longest: int = 60) -> list[str | None]:
    r = random.Random(seed)
    topics = [[f"w{r.randrange(400)}" for _ in range(12)] for _ in range(9)]
    common = "the of and to in É中 42".split()
    found = [" ".join(r.choice(common if r.random() < 0.5 else r.choice(topics[i % 9 :][:2])) for _ in range(r.randrange(1, longest))) for i in range(n)]
    return ODD + found + found[:20] * 3


def search(spark, docs, queries, k):
    found = ranked_search.search_documents(
        spark.createDataFrame(list(docs.items()), DOCS).repartition(3), spark.createDataFrame(list(queries.items()), QUERIES), k
    )
    rows = sorted(tuple(r) for r in found.collect())
    assert all([r[1] for r in same] == list(range(1, len(same) + 1)) for same in (list(g) for _, g in groupby(rows, lambda r: r[0])))
    return {q: [r[2:] for r in rows if r[0] == q] for q in queries}


@pytest.mark.parametrize("cells,block,at_once", [(1 << 23, 32, 1 << 10), (1 << 13, 4, 1 << 10), (1 << 23, 8, 7)])
def test_results_equal_a_full_search(spark, monkeypatch, cells, block, at_once):
    monkeypatch.setattr(ranked_search, "CELLS", cells)
    monkeypatch.setattr(ranked_search, "BLOCK", block)
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", at_once)
    docs = {7 * i - 50: t for i, t in enumerate(texts(1, 400))}
    queries = dict(enumerate(texts(2, 12, 25)))
    assert search(spark, docs, queries, 10) == plain.ranked(docs, queries, 10)


def test_blocks_are_skipped():
    """With the best documents known, no block of the common term is opened."""
    import numpy as np

    queries = ranked_search.Queries.of({1: {b"rare", b"the"}}, {b"rare": 0, b"the": 1}, np.array([900, 1]))
    owners, at = np.array([0, *range(200)]), np.array([0, *[1] * 200])
    index = ranked_search.BlockIndex(queries, np.arange(200), owners, at, np.array([900, *[1] * 200]))
    scores, ids = index.search(0, (np.empty(0, np.int64), np.empty(0, np.int64)), 1)
    assert (scores.tolist(), ids.tolist()) == ([901], [0])
    index.table = None
    assert index.search(0, (np.array([902]), np.array([999])), 1)[1].tolist() == [999]


def test_empty_tables_nulls_and_clashing_columns(spark):
    docs = spark.createDataFrame([(None, "one two"), (1, "one"), (1, "one"), (2, "three")], DOCS)
    queries = spark.createDataFrame([(1, "One!"), (None, "two"), (3, None)], QUERIES)
    clash = {c: ranked_search.F.lit("x") for c in ("id", "item", "rank", "score", "n", "terms", "part")}
    found = ranked_search.search_documents(docs.withColumns(clash), queries.withColumns(clash)).collect()
    assert sorted((r[0] or 0, r[1], r[2]) for r in found if r[0]) == [(1, 1, 1), (1, 2, 1), (1, 3, None)]
    assert [(r[1], r[2]) for r in found if r[0] is None] == [(1, None)]
    assert ranked_search.search_documents(docs.limit(0), queries).count() == 0
    assert ranked_search.search_documents(docs, queries.limit(0)).count() == 0
