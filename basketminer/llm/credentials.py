"""Secrets in texts: strong patterns alone, weak parts only where they complete one another.

A credential often has several parts: an access identifier, a secret and an
endpoint. An assignment to a password-like name, a cloud access key or a long
hexadecimal string is reported wherever it stands. An identifier, an opaque
string or an endpoint alone is ordinary text; it is reported only if parts of
another role lie near it in the same scope, with a secret among them. Scopes are
paragraphs, as blank lines divide them.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketminer.session import materialize

#: Kinds of span in the order in which spans of one start are listed.
KINDS = ["assign", "access", "hex", "identifier", "opaque", "endpoint"]
_STRONG = 3
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_IDENTIFIER = re.compile(
    r"""\b(?:user(?:name)?|login|client_?id|account|access_?key(?:_?id)?)["']?\x20*[:=]\x20*["']?([\w.@-]{3,}+)""",
    re.IGNORECASE | re.ASCII,
)
_OPAQUE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+", re.ASCII)
_ENDPOINT = re.compile(r"\b(?:https?|wss?|ftp|jdbc:\w+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s\"'<>]{4,}+", re.ASCII)
_SCOPE_END = re.compile(r"\n[ \t\r]*\n")
#: The part that each kind plays in a credential.
ROLES = {"assign": "secret", "hex": "secret", "opaque": "secret", "access": "identifier", "identifier": "identifier", "endpoint": "endpoint"}
#: Between two parts of one credential lie at most this many characters.
REACH = 400


def _random_looking(text: str) -> bool:
    """Letters of both cases and digits, with at least 3.5 bits of entropy per character."""
    mixed = any(c.islower() for c in text) and any(c.isupper() for c in text) and any(c.isdigit() for c in text)
    return mixed and -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()) >= 3.5


def find_parts(text: str | None) -> list[tuple[int, int, int, int]]:
    """All candidate spans of a text as (start, kind, end, scope), in order, in code points."""
    if not text:
        return []
    found, lower = [], text.lower()
    if "passw" in lower or "secret" in lower or "token" in lower or "api" in lower:
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    strong = sorted((s, e) for s, _, e in found)
    weak = []
    if ":" in text or "=" in text:
        weak += [(m.start(), 3, m.end()) for m in _IDENTIFIER.finditer(text)]
    if "://" in text:
        weak += [(m.start(), 5, m.end()) for m in _ENDPOINT.finditer(text)]
    if found or weak:  # an opaque string counts only beside other parts
        weak += [(m.start(), 4, m.end()) for m in _OPAQUE.finditer(text) if _random_looking(m[0])]
    # A weak part inside or across a strong one is the same secret again.
    at, last = 0, -1
    for s, k, e in sorted(weak):
        while at < len(strong) and strong[at][0] < e:
            last = max(last, strong[at][1])
            at += 1
        if last <= s:
            found.append((s, k, e))
    scopes = [m.start() for m in _SCOPE_END.finditer(text)] if found else []
    out, scope = [], 0
    for s, k, e in sorted(found):
        while scope < len(scopes) and scopes[scope] < s:
            scope += 1
        out.append((s, k, e, scope))
    return out


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = REACH) -> DataFrame:
    """Find secrets in every whole text.

    Returns one row per input row: the id and ``spans``, an array of structs
    (start, kind, end) ordered by start, then kind; ``kind`` is a position in
    ``KINDS``. Positions are code points, ends exclusive. Null, empty and clean
    texts have an empty array. Repeated rows and null ids are kept.
    """
    part = "struct<start: int, kind: int, end: int, scope: int>"

    @F.arrow_udf(f"array<{part}>")
    def parts_of(texts: pa.Array) -> pa.Array:
        names = ("start", "kind", "end", "scope")
        kind = pa.list_(pa.struct([(n, pa.int32()) for n in names]))
        return pa.array([[dict(zip(names, p, strict=True)) for p in find_parts(t.as_py())] for t in texts], kind)

    rows = materialize(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), parts_of(F.col(text_col)).alias("parts"))
    )
    role = F.create_map(*(F.lit(x) for i, k in enumerate(KINDS) for x in (i, ROLES[k])))
    parts = rows.where(F.exists("parts", lambda p: p["kind"] >= _STRONG)).select("row", F.inline("parts"))
    parts = parts.withColumn("role", role[F.col("kind")])
    # The interval join: what lies within reach of each part, in its scope. Of each role, the furthest
    # end so far and the nearest start to come are enough, so the frames hold no pairs.
    scope = Window.partitionBy("row", "scope")
    so_far, to_come = (scope.orderBy(o).rangeBetween(Window.unboundedPreceding, Window.currentRow) for o in (F.asc("start"), F.desc("start")))

    def has(r: str):
        end = F.max(F.when(F.col("role") == r, F.col("end"))).over(so_far)
        start = F.min(F.when(F.col("role") == r, F.col("start"))).over(to_come)
        return F.coalesce(end >= F.col("start") - reach, F.lit(False)) | F.coalesce(start <= F.col("end") + reach, F.lit(False))

    other = F.when(F.col("role") == "secret", F.col("identifier") | F.col("endpoint")).otherwise(F.col("secret"))
    linked = (
        parts.where("scope is not null")
        .withColumns({r: has(r) for r in ("secret", "identifier", "endpoint")})
        .where((F.col("kind") >= _STRONG) & other)
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", "kind", "end")).alias("linked"))
    )
    strong = F.transform(
        F.filter("parts", lambda p: p["kind"] < _STRONG),
        lambda p: F.struct(p["start"].alias("start"), p["kind"].alias("kind"), p["end"].alias("end")),
    )
    none = F.array().cast("array<struct<start: int, kind: int, end: int>>")
    return rows.join(linked, "row", "left").select(
        F.col("id").alias(id_col), F.sort_array(F.concat(strong, F.coalesce("linked", none))).alias("spans")
    )
