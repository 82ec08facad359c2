"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words weigh in.

Each kind has a pattern, a check and a starting score. Context words close before
or after a span raise its score, and so that of every number in the same list; a
span counts if its score reaches ``THRESHOLD``. E-mail
addresses, IP addresses, payment cards and international phone numbers pass on
their own form and checks; weaker kinds need a checksum or a context word.

Everything is built from SQL functions. The patterns never step back over what
they have read, so a long run of one character costs linear time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketminer.llm.documents import free_name

THRESHOLD = 0.5
CONTEXT_CHARS = 40
CONTEXT_SCORE = 0.3
#: What stands between the entries of a list: signs, and at most one short word.
_BETWEEN = r"[^\p{L}\p{N}]{1,8}(?:\p{L}{1,4}[^\p{L}\p{N}]{1,8})?"
#: Matches that a context window can reach across; those of kinds with context have 11 characters or more.
_BESIDE = 4


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    back = F.reverse(digits)
    doubled = F.translate(back, "0123456789", "0246813579")
    places = F.sequence(F.lit(1), F.length(digits))

    def add(total: Column, i: Column) -> Column:
        return total + F.substring(F.when(i % 2 == 0, doubled).otherwise(back), i, F.lit(1)).cast("int")

    return F.aggregate(places, F.lit(0), add) % 10 == 0


def mod_97(value: Column) -> Column:
    """Whether an account number passes the mod-97 check: letters count 10 to 35, the first four signs go last."""
    plain = F.regexp_replace(value, " ", "")
    moved = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.left(plain, F.lit(4)))

    def step(rest: Column, sign: Column) -> Column:
        digit = rest * 10 + F.ascii(sign) - 48
        letter = rest * 100 + F.ascii(sign) - 55
        return F.when(sign == "", rest).when(sign <= "9", digit % 97).otherwise(letter % 97)

    return F.aggregate(F.split(moved, ""), F.lit(0), step) == 1


_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data. ``hint``: characters of which a text must have one to be searched."""

    name: str
    pattern: str
    hint: str
    check: Callable[[Column], Column]
    score: float = 1.0
    context: str = ""

    @property
    def searched(self) -> str:
        """The pattern that texts are cut at: whole lists of matches, if context counts."""
        return f"{self.pattern}(?:{_BETWEEN}{self.pattern})*+" if self.context else self.pattern


#: The kinds in the order in which spans are listed and texts are redacted.
KINDS = [
    Kind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda v: F.lit(True),
    ),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+", "0-9", lambda v: v.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
    Kind(
        "card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        "0-9",
        lambda v: F.when(F.length(_digits(v)) <= 19, luhn(_digits(v))).otherwise(False),
    ),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+", lambda v: F.length(_digits(v)).between(9, 15)),
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
        "0-9",
        mod_97,
    ),
    Kind(
        "local_phone",
        r"(?<![0-9+(.-])\(?[0-9]{3,5}\)?[ .-][0-9]{3}[ .-][0-9]{3,4}(?![0-9.-])",
        "0-9",
        lambda v: F.lit(True),
        0.3,
        r"(?i)\b(?:tel|phone|call|mobile|cell|fax|telefon|handy|t[ée]l[ée]phone|tel[ée]fono|m[óo]vil)\b",
    ),
    Kind(
        "national_id",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        "-",
        lambda v: F.lit(True),
        0.3,
        r"(?i)\b(?:ssn|social security|taxpayer)\b",
    ),
]
#: Kinds that need no context.
PLAIN_KINDS = ("email", "ip", "card", "phone")


def _matches(text: Column, kind: Kind) -> Column:
    """All matches of a kind, lists as one; texts that can't have one aren't searched."""
    return F.when(text.rlike(f"[{kind.hint}]"), F.regexp_extract_all(text, F.lit(kind.searched), 0))


def _cut(text: Column, pattern: str, matches: Column) -> Column:
    """Array of (before, value): each match and the text since the one before it; the last piece has no value."""
    return F.arrays_zip(F.split(text, pattern).alias("before"), matches.alias("value"))


def _near_context(pieces: Column, piece: Column, i: Column, context: str) -> Column:
    """Whether a context word lies within reach of the i-th piece's value, on either side, across other matches too."""
    # One character more than the reach shows whether a word at the edge is whole.
    size = F.lit(CONTEXT_CHARS + 1)

    def whole(p: Column) -> Column:
        return F.concat(p["before"], F.coalesce(p["value"], F.lit("")))

    earlier = F.slice(pieces, F.greatest(i + 1 - _BESIDE, F.lit(1)), F.least(i, F.lit(_BESIDE)))
    earlier = F.array_join(F.transform(earlier, lambda p: F.right(whole(p), size)), "")
    later = F.array_join(F.transform(F.slice(pieces, i + 2, F.lit(_BESIDE)), lambda p: F.left(whole(p), size)), "")
    before = F.right(F.concat(F.lit(" "), earlier, F.right(piece["before"], size)), size)
    after = F.left(F.concat(later, F.lit(" ")), size)
    return before.rlike(rf"(?!\A){context}") | after.rlike(rf"{context}(?!\z)")


def _pieces(text: Column, kind: Kind, matches: Column) -> Column:
    """The whole text as an array of (before, value, near), in order; ``near``: a context word is close to the value."""
    pieces = _cut(text, kind.searched, matches)

    def piece(before: Column, value: Column, near: Column) -> Column:
        return F.struct(before.alias("before"), value.alias("value"), near.alias("near"))

    if not kind.context:
        return F.transform(pieces, lambda p: piece(p["before"], p["value"], F.lit(False)))

    def entries(p: Column) -> Column:
        """The text before a list, then each of its entries."""
        listed = _cut(p["value"], kind.pattern, F.regexp_extract_all(p["value"], F.lit(kind.pattern), 0))
        each = F.transform(listed, lambda e: piece(e["before"], e["value"], p["near"]))
        first = F.array(piece(p["before"], F.lit(None).cast("string"), F.lit(False)))
        return F.when(p["value"].isNull(), first).otherwise(F.concat(first, each))

    # A one-element array names the pieces, so that the text is cut once.
    marked = F.transform(
        F.array(pieces),
        lambda all_: F.transform(all_, lambda p, i: piece(p["before"], p["value"], _near_context(all_, p, i, kind.context))),
    )
    return F.flatten(F.transform(F.element_at(marked, 1), entries))


def _confirmed(kind: Kind, piece: Column) -> Column:
    """Whether a piece's value passes its check and its score reaches the threshold."""
    score = F.lit(kind.score) + F.when(piece["near"], CONTEXT_SCORE).otherwise(0.0)
    return piece["value"].isNotNull() & kind.check(piece["value"]) & (score >= THRESHOLD)


def _spans(text: Column, kind: Kind, matches: Column) -> Column:
    """Array of (start, end) in code points of the confirmed matches."""
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("found"))

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.char_length(piece["before"])
        end = start + F.coalesce(F.char_length(piece["value"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        found = F.when(_confirmed(kind, piece), F.concat(state["found"], span)).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    found = F.aggregate(_pieces(text, kind, matches), empty, step, lambda s: s["found"])
    return F.when(F.size(matches) > 0, found).otherwise(empty["found"])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find personal data in every whole text.

    Returns one row per input row: the id, and for each kind a column of that
    name, an array of (start, end) in code points, ends exclusive, in order.
    Null, empty and clean texts have empty arrays.
    """
    own = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    found = own.select("*", *(_matches(F.col("text"), k).alias(k.name) for k in KINDS))
    return found.select(F.col("id").alias(id_col), *(_spans(F.col("text"), k, F.col(k.name)).alias(k.name) for k in KINDS))


def _without(text: Column, kind: Kind, matches: Column) -> Column:
    """The text with its confirmed matches replaced by the kind's name."""

    def put(piece: Column) -> Column:
        shown = F.when(_confirmed(kind, piece), f"<{kind.name.upper()}>").otherwise(piece["value"])
        return F.concat(piece["before"], F.coalesce(shown, F.lit("")))

    return F.array_join(F.transform(_pieces(text, kind, matches), put), "")


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace each confirmed span by its kind in angle brackets, such as ``<EMAIL>``.

    All other columns, clean texts and nulls stay as they are. Kinds are
    replaced one after another, so spans of two kinds that overlap both go.
    """
    columns = docs.columns
    scratch = free_name(columns, "_matches")
    for kind in KINDS:
        docs = docs.withColumn(scratch, _matches(F.col(text_col), kind))
        text = _without(F.col(text_col), kind, F.col(scratch))
        docs = docs.withColumn(text_col, F.when(F.size(scratch) > 0, text).otherwise(F.col(text_col)))
    return docs.select(*(F.col(f"`{c}`") for c in columns))
