"""Repair of conversations to turns that alternate, by the cheapest edits.

A sound conversation has an optional system turn, then user and assistant turns
by turns, the last one the assistant's. Turns that are blank or said already go;
the others may be kept, given another role or left out, and missing turns may be
put in. What each of these costs makes it a shortest path over the turns.

The search stores the costs of finishing from a turn at square-root checkpoints
only. The walk forward computes them again, one block between checkpoints at a
time, and takes the first edit by ASCII that keeps the least cost. It sees one
byte for each turn; texts stream past afterwards, so no task holds a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketminer.session import materialize

DELETE, INSERT, KEEP, REROLE = "DIKR"
#: What the edits cost, and what a text that breaks off adds unless it is deleted.
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
#: The state that a new or renamed turn leads to from each state.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
#: The role initials that may follow one another.
_LEGAL = {"su", "ua", "au"}
_SPACE = " \t\n\x0b\x0c\r"
_ORDER = ("turn", "role", "head", "digest")


def _kept_state(state: int, initial: str) -> int | None:
    """Where a turn of that role leads, or None if it can't stand there."""
    if initial == "s" and state == _START:
        return _SYSTEM
    following = _NEXT[state]
    return following if initial == _ROLES[following][0] else None


#: A turn's byte: its fault, and 4 times the place of its role initial here.
_INITIALS = ("s", "u", "a", "")
_KEPT = [[_kept_state(state, initial) for state in range(4)] for initial in _INITIALS]


def _costs(code: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least cost of finishing from each state before a turn, from the costs after it."""
    found = [DELETE_COST + a for a in after]
    if code % 4 in (SOUND, TRUNCATED):
        extra = TRUNCATED_COST if code % 4 == TRUNCATED else 0
        for state, kept in enumerate(_KEPT[code // 4]):
            found[state] = min(found[state], extra + REROLE_COST + after[_NEXT[state]])
            if kept is not None:
                found[state] = min(found[state], extra + after[kept])
    return _with_inserts(found)


def _with_inserts(found: list[int]) -> tuple[int, ...]:
    """Let turns be put in first: one leads from each state to the next, and two lead back."""
    user = min(found[_USER], INSERT_COST + found[_ASSISTANT])
    assistant = min(found[_ASSISTANT], INSERT_COST + found[_USER])
    return min(found[_START], INSERT_COST + user), min(found[_SYSTEM], INSERT_COST + user), user, assistant


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """The least cost for a conversation's turns, and of its cheapest edit sequences the first by ASCII."""
    never = 1 << 60
    end = _with_inserts([0, never, never, 0])
    width = isqrt(len(codes)) + 1
    starts = range(0, len(codes), width)
    after, checkpoints = end, []
    for start in reversed(starts):
        checkpoints.append(after)
        for code in reversed(codes[start : start + width]):
            after = _costs(code, after)
    cost, state, edits = after[_START], _START, []
    for start in starts:
        block, costs = codes[start : start + width], [checkpoints.pop()]
        for code in reversed(block):
            costs.append(_costs(code, costs[-1]))
        now = costs.pop()
        for code in block:
            later = costs.pop()
            while now[state] != DELETE_COST + later[state] and now[state] == INSERT_COST + now[_NEXT[state]]:
                edits.append(INSERT)
                state = _NEXT[state]
            kept = _KEPT[code // 4][state]
            extra = TRUNCATED_COST if code % 4 == TRUNCATED else 0
            if now[state] == DELETE_COST + later[state]:
                edits.append(DELETE)
            elif kept is not None and now[state] == extra + later[kept]:
                edits.append(KEEP)
                state = kept
            else:
                edits.append(REROLE)
                state = _NEXT[state]
            now = later
    while state not in (_START, _ASSISTANT):
        edits.append(INSERT)
        state = _NEXT[state]
    return cost, "".join(edits)


def _ordered(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text) without nulls in role and text, and what puts equal turn numbers in order."""
    text = F.coalesce("text", F.lit(""))
    return turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.left(text, F.lit(32)).alias("head"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        text.alias("text"),
    )


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation: what is wrong with it, and the cheapest edits.

    ``turns`` has conv_id, turn, role and text. A conversation's rows are taken
    by turn, nulls first, and rows of one turn by role, then by the first 32 signs
    of the text, then by its SHA-256. Returns conv_id;
    ``gaps``, the turn numbers missing between the least and the greatest;
    ``blank``, ``duplicate`` and ``truncated``, the rows by their first fault: no
    text, role and text as in an earlier row, no closing sign; ``illegal``, the
    neighbours whose roles may not follow one another; ``cost``; and ``audit``,
    the edits by their initials: Delete, Insert, Keep, Rerole. A null role or text counts as
    empty. Null ids make one conversation; other columns are ignored.
    """
    ending = F.rtrim(F.col("text"), F.lit(_SPACE))
    rows = _ordered(turns).select(
        "conv_id", *_ORDER, F.when(ending == "", BLANK).when(~F.right(ending, F.lit(1)).isin(*".!?"), TRUNCATED).otherwise(SOUND).alias("fault")
    )
    rows = materialize(rows)
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"f.{c}")) for c in ("conv_id", "role", "digest")]
    firsts = rows.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("turn")).alias("first"))
    # A row that repeats one of its own turn comes right after it and is found there.
    marked = rows.alias("r").join(firsts.alias("f"), same).select(
        "r.conv_id", *(f"r.{c}" for c in _ORDER), "fault", (~F.col("r.turn").eqNullSafe(F.col("f.first.turn"))).alias("again")
    )
    id_type = turns.schema["conv_id"].dataType.simpleString()
    names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return (
        marked.repartition("conv_id")
        .sortWithinPartitions("conv_id", *_ORDER)
        .mapInArrow(_plans, f"conv_id {id_type}, " + "".join(f"{n} long, " for n in names) + "audit string")
    )


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One plan for each run of rows with one conversation's id."""
    names = ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    place = {initial: i for i, initial in enumerate(_INITIALS)}
    codes, conversation, last, seen, least, distinct, illegal = bytearray(), None, None, None, None, 0, 0

    def plan() -> tuple:
        faults = [sum(code % 4 == fault for code in codes) for fault in (BLANK, DUPLICATE, TRUNCATED)]
        gaps = last - least + 1 - distinct if distinct else 0
        return conversation, gaps, *faults, illegal, *cheapest_edits(bytes(codes))

    for batch in batches:
        ready, kind = [], batch.schema.field("conv_id").type
        for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", *_ORDER, "fault", "again")), strict=True):
            conv_id, turn, role, _, digest, fault, again = row
            if codes and conv_id != conversation:
                ready.append(plan())
                codes, last, seen, least, distinct, illegal = bytearray(), None, None, None, 0, 0
            if codes:
                illegal += seen[1][:1] + role[:1] not in _LEGAL
            if fault != BLANK and (again or seen == (turn, role, digest)):
                fault = DUPLICATE
            if turn is not None and turn != last:
                least, last, distinct = turn if least is None else least, turn, distinct + 1
            conversation, seen = conv_id, (turn, role, digest)
            codes.append(fault + 4 * place.get(role[:1], len(_INITIALS) - 1))
        yield _records(ready, names, kind)
    if codes:
        yield _records([plan()], names, kind)


def _records(rows: list[tuple], names: tuple[str, ...], id_type: pa.DataType) -> pa.RecordBatch:
    kinds = [id_type, *(pa.string() if n in ("audit", "role", "text", "repaired_sha256") else pa.int64() for n in names[1:])]
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], list(names))


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: (conv_id, place, role, text), places counting from 0.

    ``plans`` comes from ``plan_repairs`` over the same rows. Turns put in have an
    empty text. A conversation's rows lie in one partition, in order; those of
    which nothing is left have none.
    """
    rows = _ordered(turns).withColumn("is_turn", F.lit(True))
    audits = plans.select("conv_id", F.col("audit").alias("text"), F.lit(False).alias("is_turn"))
    id_type = turns.schema["conv_id"].dataType.simpleString()
    return (
        rows.unionByName(audits, allowMissingColumns=True)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "is_turn", *_ORDER)
        .select("conv_id", "is_turn", "role", "text")
        .mapInArrow(_repaired, f"conv_id {id_type}, place long, role string, text string")
    )


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow each conversation's audit, which comes before its turns."""
    conversation, audit, at, state, place = None, "", 0, _START, 0

    def new_turns() -> Iterator[tuple]:
        nonlocal at, state, place
        while at < len(audit) and audit[at] == INSERT:
            at, state, place = at + 1, _NEXT[state], place + 1
            yield conversation, place - 1, _ROLES[state], ""

    for batch in batches:
        ready = []
        for conv_id, is_turn, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if not is_turn:
                ready += new_turns()
                conversation, audit, at, state, place = conv_id, text, 0, _START, 0
                continue
            ready += new_turns()
            edit, at = audit[at], at + 1
            if edit == DELETE:
                continue
            state = _kept_state(state, role[:1]) if edit == KEEP else _NEXT[state]
            ready.append((conversation, place, role if edit == KEEP else _ROLES[state], text))
            place += 1
        yield _records(ready, ("conv_id", "place", "role", "text"), batch.schema.field(0).type)
    if ready := list(new_turns()):
        yield _records(ready, ("conv_id", "place", "role", "text"), batch.schema.field(0).type)


def repair_report(turns: DataFrame) -> DataFrame:
    """The plan of every conversation, with the SHA-256 of its repaired ``role:text`` lines.

    A digest runs over a conversation from its first turn to its last, so one task
    reads it, turn by turn; conversations of which nothing is left have the digest of an empty text.
    """
    plans = materialize(plan_repairs(turns))
    names = ("conv_id", "repaired_sha256")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, digest = None, None
        for batch in batches:
            ready, kind = [], batch.schema.field(0).type
            for conv_id, place, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if place == 0:
                    if digest:
                        ready.append((conversation, digest.hexdigest()))
                    conversation, digest = conv_id, hashlib.sha256()
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield _records(ready, names, kind)
        if digest:
            yield _records([(conversation, digest.hexdigest())], names, kind)

    id_type = turns.schema["conv_id"].dataType.simpleString()
    found = apply_repairs(turns, plans).mapInArrow(digests, f"conv_id {id_type}, repaired_sha256 string")
    met = plans.alias("p").join(found.alias("d"), F.col("p.conv_id").eqNullSafe(F.col("d.conv_id")), "left")
    empty = hashlib.sha256().hexdigest()
    return met.select("p.*", F.coalesce("repaired_sha256", F.lit(empty)).alias("repaired_sha256"))
