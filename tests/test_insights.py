"""Sequences, meetings, recommendations and components on small tables made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest

from basketminer.operators.components import connected_components
from basketminer.operators.meetings import users_meeting
from basketminer.operators.recommend import strongest_rules
from basketminer.operators.sequences import frequent_sequences

START = dt.datetime(2020, 3, 1, tzinfo=dt.timezone.utc)
EVENTS = "user string, item string, time timestamp"


def at(**delta) -> dt.datetime:
    return START + dt.timedelta(**delta)


def test_sequences_need_strictly_later_first_events(spark):
    rows = [
        ("u", "a", at(days=1)), ("u", "b", at(days=2)), ("u", "a", at(days=9)), ("u", "c", at(days=2)),
        ("v", "b", at(days=4)), ("v", "a", at(days=3)), ("v", "c", at(days=5)), (None, "a", at(days=0)),
    ]
    found = frequent_sequences(spark.createDataFrame(rows, EVENTS), 2).collect()
    assert {tuple(r["sequence"]): r["support"] for r in found} == {
        ("a",): 2, ("b",): 2, ("c",): 2, ("a", "b"): 2, ("a", "c"): 2,
    }


@pytest.mark.parametrize("apart", [0, 1, 2])
def test_meetings_include_the_last_instant_and_popular_items(spark, apart):
    week = {"days": 7}
    rows = [("u", i, START) for i in "abc"] + [("v", i, at(**week)) for i in "abc"]
    rows += [("w", i, at(days=7, microseconds=1)) for i in "ab"] + [("w", "c", START)]
    rows += [(f"x{n}", "a", at(days=n)) for n in range(9)]
    met = users_meeting(spark.createDataFrame(rows, EVENTS), 7, 3, apart).collect()
    assert [tuple(r) for r in met] == [("u", "v", 3, ["a", "b", "c"]), ("v", "w", 3, ["a", "b", "c"])]


def test_a_rule_beaten_by_a_shorter_one_goes(spark):
    rules = [(["a"], "c", 0.5), (["a", "b"], "c", 0.5), (["a", "d"], "c", 0.6)]
    kept = strongest_rules(spark.createDataFrame(rules, "antecedent array<string>, consequent string, confidence double"))
    assert {tuple(r["antecedent"]) for r in kept.collect()} == {("a",), ("a", "d")}


def test_components_of_strings(spark):
    links = spark.createDataFrame([("d", "c"), ("b", "c"), ("x", "y"), ("z", "z")], "a string, b string")
    assert {tuple(r) for r in connected_components(links).collect()} == {
        ("b", "b"), ("c", "b"), ("d", "b"), ("x", "x"), ("y", "x"),
    }
