"""Repair of conversations against a plain version; all turns are made up for the tests."""

from __future__ import annotations

import random

from basketminer.llm.conversations import apply_repairs, cheapest_edits, plan_repairs, repair_report
from tests.llm import plain

SCHEMA = "conv_id long, turn long, role string, text string"
TEXTS = ["One.", "Two!", "Is it?  \n", "It breaks off", "", " \t\n\x0b", None, "Ça va. »", "x" * 40 + ".", "x" * 40 + "!"]


def made_up(seed: int, conversations: int, longest: int = 9) -> list[tuple]:
    r = random.Random(seed)
    rows = []
    for c in range(conversations):
        for turn in range(r.randrange(1, longest)):
            role = r.choice(["user", "assistant", "system", "assistant" if turn % 2 else "user", "user", "tool", None])
            turn = r.choice([turn, turn, turn, turn + 3, None, 0])
            rows += [(c, turn, role, r.choice(TEXTS) or r.choice(TEXTS))] * r.choice([1, 1, 1, 2])
    return rows


def by_conversation(rows: list[tuple]) -> dict:
    found: dict = {}
    for conv_id, *row in rows:
        found.setdefault(conv_id, []).append(tuple(row))
    return found


def test_reports_equal_the_plain_version(spark):
    rows = [*made_up(1, 300), (None, 1, "user", "Hi."), (None, 2, "assistant", "Ho.")]
    got = {r[0]: tuple(r)[1:] for r in repair_report(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()}
    assert got == {c: plain.repaired_conversation(turns) for c, turns in by_conversation(rows).items()}


def test_long_conversations_cross_checkpoints(spark):
    rows = made_up(2, 12, longest=120)
    got = {r[0]: tuple(r)[1:] for r in repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {c: plain.repaired_conversation(turns) for c, turns in by_conversation(rows).items()}


def test_repaired_turns_alternate_and_keep_other_columns_out(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "assistant", "Hello."), (1, 2, "user", "Thanks."), (2, 0, "user", "")]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS is_turn", "'x' AS head", "'y' AS place")
    repaired = apply_repairs(turns, plan_repairs(turns)).collect()
    assert [tuple(r) for r in repaired] == [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Thanks.")]


def test_no_rows_and_no_turns(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
    assert cheapest_edits(b"") == (0, "")


def test_a_very_long_conversation_needs_little_memory():
    # User and assistant by turns, without faults.
    assert cheapest_edits(bytes([4, 8]) * 50_000) == (0, "KK" * 50_000)
