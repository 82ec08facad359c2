"""Plain Python versions of what the text operators return, one text at a time."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from functools import cache

from xxhash import xxh64_intdigest

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def simhash(text: str | None) -> str:
    words = WORD.findall(lower(text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return f"{sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)):016x}"


def near_groups(prints: dict[int, str], distance: int = 2) -> dict[int, int]:
    """Smallest reachable id of each id, by comparing all pairs of fingerprints."""
    least: dict[int, int] = {}
    for i, f in prints.items():
        least[int(f, 16)] = min(i, least.get(int(f, 16), i))
    values = list(least)
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for i, a in enumerate(values):
        for b in values[:i]:
            if (a ^ b).bit_count() <= distance:
                root[find(a)] = find(b)
    best: dict[int, int] = {}
    for v in values:
        best[find(v)] = min(least[v], best.get(find(v), least[v]))
    return {i: best[find(int(f, 16))] for i, f in prints.items()}


def spans_text(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{k}:{s}:{e}" for k, s, e in spans)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def personal_spans(text: str | None) -> list[tuple[str, int, int]]:
    text = text or ""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return [(k, m.start(), m.end()) for k, (p, ok) in kinds.items() for m in re.finditer(p, text) if ok(m)]


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    text = text or ""
    kinds = {
        "assign": r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        "access": r"AKIA[A-Z0-9]+",
        "hex": r"[0-9a-f]+",
    }
    enough = {"assign": lambda m: len(m[2]) >= 6, "access": lambda m: len(m[0]) >= 20, "hex": lambda m: len(m[0]) >= 24}
    found = [(m.start(), i, m.end(), k) for i, (k, p) in enumerate(kinds.items()) for m in re.finditer(p, text, re.A) if enough[k](m)]
    return [(k, s, e) for s, _, e, k in sorted(found)]


def quality_counts(text: str | None) -> tuple[int, int, int, int, int]:
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    return (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text or ""),
        len(lines) - len(set(lines)),
        len(covered),
    )


def source_targets(sizes: dict, total_share: float = 1.5, passes: int = 2) -> dict:
    """Share out the total by weight, cap, and share the excess again until no source is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, open_, target = total_share * sum(sizes.values()), set(names), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        above = {s for s in open_ if level * weight[s] >= passes * sizes[s]}
        if not above:
            return target | {s: level * weight[s] for s in open_}
        for s in above:
            target[s] = float(passes * sizes[s])
            left -= target[s]
        open_ -= above
    return target


def base_scores(texts: dict[int, str | None], learns: set[int]) -> dict[int, tuple[int, int, int, float]]:
    """(n_tokens, n_known, train_tokens, base_score) of each text."""
    tokens = {i: [*WORD.findall(lower(t or "")), ""] for i, t in texts.items()}
    count = Counter(t for i in learns for t in tokens[i])
    total = sum(count.values())
    log = lambda t: math.log10((count[t] + 0.5) / (total + 0.5 * (len(count) + 1)))
    return {i: (len(ts), sum(t in count for t in ts), total, sum(map(log, ts))) for i, ts in tokens.items()}


def repaired_conversation(rows: list[tuple[int | None, str | None, str | None]]) -> tuple:
    """(gaps, blank, duplicate, truncated, illegal, cost, audit, digest) of (turn, role, text) rows."""
    order = lambda r: (r[0] is not None, r[0] or 0, r[1], r[2][:32], sha256(r[2]))
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=order)
    faults = []
    for i, (_, role, text) in enumerate(rows):
        signs = re.sub(r"[\x20\x09-\x0D]", "", text)
        seen = (role, text) in [r[1:] for r in rows[:i]]
        faults.append("blank" if not signs else "duplicate" if seen else "truncated" if signs[-1] not in ".!?" else "")
    begun = {"": "su", "s": "u", "u": "a", "a": "u"}

    @cache
    def best(i: int, last: str, put_in: int) -> tuple[float, str, tuple[str, ...]]:
        """Cheapest, then ASCII-least, way to finish after a turn with the initial ``last``."""
        ways = [(0, "", ())] if i == len(rows) and last in ("", "a") else []

        def then(cost, edit, line, following):
            ways.append((cost + following[0], edit + following[1], line + following[2]))

        if i < len(rows):
            then(2, "D", (), best(i + 1, last, 0))
        for role in ("user", "assistant"):
            if role[0] in begun[last] and put_in < 3:
                then(5, "I", (f"{role}:",), best(i, role[0], put_in + 1))
        if i < len(rows) and faults[i] in ("", "truncated"):
            _, role, text = rows[i]
            extra = 5 if faults[i] else 0
            if role and role[0] in begun[last]:
                then(extra, "K", (f"{role}:{text}",), best(i + 1, role[0], 0))
            for other in ("user", "assistant"):
                if other[0] in begun[last]:
                    then(extra + 1, "R", (f"{other}:{text}",), best(i + 1, other[0], 0))
        return min(ways, default=(math.inf, "", ()))

    cost, audit, lines = best(0, "", 0)
    turns = {t for t, _, _ in rows if t is not None}
    initials = [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, sha256("\n".join(lines))


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def ranked(texts: dict[int, str | None], queries: dict[int, str | None], k: int) -> dict[int, list[tuple[int, int]]]:
    """The (id, score) of the k best documents for each query."""
    held = {i: Counter(TERM.findall(lower(t or ""))) for i, t in texts.items()}
    total, length = sum(map(bool, held.values())), sum(sum(c.values()) for c in held.values())
    holding = Counter(t for c in held.values() for t in c)
    weight = {t: math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for t, n in holding.items()}
    found = {}
    for q, text in queries.items():
        scores = []
        for i, c in held.items():
            damping = 50 + 50 * sum(c.values()) * total // max(1, length)
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 20 * damping)) for t in set(TERM.findall(lower(text or ""))) if c[t])
            scores += [(-score, i)] if score > 0 else []
        found[q] = [(i, -s) for s, i in sorted(scores)[:k]]
    return found
