"""Ranks of the latest discoveries, against a plain version and against popularity."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from basketminer.operators import next_item
from basketminer.operators.next_item import UNIT, rank_latest
from basketminer.plans.insight_jobs import next_business_backtest

from tests.conftest import tables_dir

EVENTS = "user string, item string, time timestamp"


def plain_ranks(rows, links):
    """{user: (latest item, popularity rank, learned rank)}, by sorting all items for every user."""
    firsts = {}
    for user, item, time in rows:
        if user is not None and item is not None:
            firsts[user, item] = min(time, firsts.get((user, item), time))
    baskets = {}
    # Sorted from the greatest item on, so that it comes first at equal times.
    for user, item in sorted(sorted(firsts, key=lambda k: k[1], reverse=True), key=firsts.get):
        baskets.setdefault(user, []).append(item)
    latest = {u: held.pop() for u, held in baskets.items() if len(held) > 1}
    holders = Counter(i for held in baskets.values() for i in held)
    steps = {}
    for held in baskets.values():
        for a, b in zip(held, held[1:]):
            steps.setdefault(a, Counter())[b] += 1
            steps.setdefault(b, Counter())[a] += 1
    kept = {a: sorted(c.items(), key=lambda s: (-s[1], s[0]))[:links] for a, c in steps.items()}
    popular = sorted({i for _, i in firsts}, key=lambda i: (-holders[i], i))
    found = {}
    for user, item in latest.items():
        score = Counter()
        for a in baskets[user]:
            for b, n in kept.get(a, []):
                score[b] += n * UNIT // holders[a]
        unknown = [i for i in popular if i not in baskets[user]]
        learned = sorted(unknown, key=lambda i: -score[i])
        found[user] = (item, unknown.index(item) + 1, learned.index(item) + 1)
    return found


def test_ranks_equal_a_full_sort(spark, tmp_path):
    r = random.Random(4)
    start = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(f"u{r.randrange(80)}", f"i{int(r.random() ** 2 * 40):02}", start + dt.timedelta(days=r.randrange(30))) for _ in range(500)]
    rows += [("large", f"i{k:02}", start) for k in range(60)] + [("single", "alone", start), (None, "i01", start), ("u1", None, start)]
    for links in (50, 3):
        found = rank_latest(spark.createDataFrame(rows, EVENTS), str(tmp_path / f"model{links}"), links).collect()
        assert {f[0]: tuple(f[1:]) for f in found} == plain_ranks(rows, links)
        assert len(found) == len({f[0] for f in found})


def test_no_events(spark, tmp_path):
    assert rank_latest(spark.createDataFrame([], EVENTS), str(tmp_path / "model")).collect() == []


def test_learned_ranks_beat_popularity(spark):
    found = next_business_backtest(spark, tables_dir("sf0.1"))
    users, popular, learned = found.agg(F.count("*"), F.count("popularity_rank"), F.count("learned_rank")).first()
    assert users >= 5000 and learned >= 1.2 * popular


def test_scoring_carries_numbers_not_names(spark, tmp_path, monkeypatch):
    """Each basket meets many items, so names would make up most of what is sent between tasks."""
    start, seen, score = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc), [], next_item.score_next

    def watched(held, model, tasks):
        seen.extend([dict(held.dtypes), dict(model.dtypes), tasks])
        return score(held, model, tasks)

    monkeypatch.setattr(next_item, "score_next", watched)
    monkeypatch.setattr(next_item, "LINKS_PER_TASK", 100)
    rows = [(f"u{u}", f"i{(u + k) % 7}", start + dt.timedelta(days=k)) for u in range(9) for k in range(4)]
    rank_latest(spark.createDataFrame(rows, EVENTS), str(tmp_path / "model")).collect()
    assert {seen[0]["basket"], seen[0]["item"], *seen[1].values()} == {"bigint"} and seen[2] == 27 * 50 // 100 + 1
