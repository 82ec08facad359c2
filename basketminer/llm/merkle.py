"""Document fingerprints as Merkle trees: passages, paragraphs, sections, and a root.

A paragraph is a line, a section the paragraphs between blank lines, and a
passage a few words of a paragraph: it ends after a word that ends in a, e or o,
after a full-width stop or comma, or after ``MOST_PASSAGE`` characters. The text
itself thus decides where passages end, and those behind an inserted word stay as
they were. Each node is the hash of its children's hashes, so equal roots mean
equal texts, and an edit changes only the branch above it. A fingerprint is one string,
``root:sections:passages``: 16 hex digits for the root and each section
(comma-separated), 8 for each passage, with a full stop between paragraphs.

Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketminer.llm.documents import free_name

MOST_PASSAGE = 64
#: The vowels are Latin and Cyrillic.
PASSAGE = rf"(?s).{{0,{MOST_PASSAGE - 2}}}?(?:[aeoаео]\s|[。，、])|.{{1,{MOST_PASSAGE}}}"
#: Id ranges that neighbours are searched in; the first ids of all ranges are broadcast.
MAX_RANGES = 1 << 16
ROWS_PER_RANGE = 2000


def fingerprint(text: Column) -> Column:
    """The fingerprint string of a text; a null counts as an empty text."""
    paragraphs = F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n"),
        lambda p: F.transform(
            F.regexp_extract_all(p, F.lit(PASSAGE), 0), lambda x: F.lpad(F.hex(F.xxhash64(x)), 16, "0")
        ),
    )
    nodes = F.array_join(F.transform(paragraphs, lambda p: F.array_join(p, "")), ".")

    def tree(full: Column) -> Column:
        sections = F.transform(F.split(full, r"\.\."), lambda s: F.left(F.sha2(s, 256), F.lit(16)))
        branches = F.array_join(sections, ",")
        # Half of each passage's hash is enough to tell passages apart within a text.
        return F.concat_ws(":", F.left(F.sha2(branches, 256), F.lit(16)), branches, F.lower(F.regexp_replace(full, "([0-9A-F]{8})[0-9A-F]{8}", "$1")))

    # A one-element array names the long string, so that it is built once.
    return F.element_at(F.transform(F.array(nodes), tree), 1)


def root(fingerprint: Column) -> Column:
    """The root of a fingerprint: equal for equal texts only."""
    return F.substring_index(fingerprint, ":", 1)


def _passages(fingerprint: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.substring_index(fingerprint, ":", -1), F.lit("[0-9a-f]{8}"), 0))


def likeness(a: Column, b: Column) -> Column:
    """Share of the passages of two fingerprints that both have, 0 to 1; equal roots give 1."""

    def shared(sets: Column) -> Column:
        both = F.size(F.array_intersect(sets[0], sets[1]))
        return both / F.greatest(F.size(sets[0]) + F.size(sets[1]) - both, F.lit(1))

    part = F.element_at(F.transform(F.array(F.array(_passages(a), _passages(b))), shared), 1)
    return F.when(root(a) == root(b), 1.0).otherwise(part)


def changed_paragraphs(a: Column, b: Column) -> Column:
    """Positions (from 0) of the paragraphs of ``a`` that differ from the one at the same place in ``b``.

    Null if the roots are equal, since then nothing below them needs a look.
    """
    ours, theirs = (F.split(F.substring_index(x, ":", -1), r"\.") for x in (a, b))
    marked = F.zip_with(ours, theirs, lambda x, y: x.isNotNull() & ~x.eqNullSafe(y))
    places = F.transform(marked, lambda changed, i: F.when(changed, i))
    return F.when(root(a) != root(b), F.filter(places, lambda i: i.isNotNull()))


def id_ranges(docs: DataFrame, id_col: str) -> Column:
    """Number of the id range of a row, ascending with the id; -1 for a null id.

    Ranges are cut at quantiles of the ids, so each holds about as many rows,
    however the ids are spread.
    """
    ident = F.col(id_col).cast("double")
    ranges = max(1, min(MAX_RANGES, docs.count() // ROWS_PER_RANGE))
    shares = [i / ranges for i in range(1, ranges)]
    cuts = docs.agg(F.percentile_approx(ident, shares, max(10_000, 4 * ranges))).first()[0] if shares else None
    if not cuts:
        return F.when(ident.isNull(), -1).otherwise(0)
    bounds = F.split(F.lit(",".join(map(repr, sorted(set(cuts))))), ",").cast("array<double>")
    # Binary search for the number of bounds up to the id.
    steps = F.array(*(F.lit(1 << b) for b in reversed(range(len(cuts).bit_length()))))
    place = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(bounds, at + step - 1) <= ident, at + step).otherwise(at))
    return F.when(ident.isNull(), -1).otherwise(place)


def with_next_text(docs: DataFrame, id_col: str, carried: list[str]) -> DataFrame:
    """Add ``next_<column>`` for each carried column: its value in the next row by descending id.

    The last row is followed by the first. Rows of one id follow each other in
    the order of the carried columns; rows without an id come last. Rows are
    dealt to id ranges, and the greatest row of each range is also sent to the
    range above it, so each text is shuffled about once and nothing is sorted as
    a whole.
    """
    ident = F.col(id_col)
    place = id_ranges(docs, id_col)
    at, guest, to, top = (free_name(docs.columns, c) for c in ("_range", "_guest", "_to", "_top"))
    # The head of each range follows the tail of the range above it; the first head follows the last tail.
    tops = docs.groupBy(place.alias(at)).agg(F.max(ident).alias(top))
    above = F.lead(at).over(Window.orderBy(at))
    lowest = F.first(at).over(Window.orderBy(at))
    heads = tops.select(F.col(at).alias(top + "_at"), top, F.coalesce(above, lowest).alias(to))
    own = docs.withColumn(at, place)
    match = (own[at] == heads[top + "_at"]) & own[id_col].eqNullSafe(heads[top])
    sent = own.join(F.broadcast(heads), match, "left").drop(top + "_at", top)
    targets = F.array_compact(F.array(F.struct(F.col(at).alias(at), F.lit(False).alias(guest)), F.when(F.col(to).isNotNull(), F.struct(F.col(to).alias(at), F.lit(True).alias(guest)))))
    spread = sent.withColumn(to, F.explode(targets)).withColumn(guest, F.col(to)[guest]).withColumn(at, F.col(to)[at]).drop(to)
    order = Window.partitionBy(at).orderBy(F.col(guest), ident.desc_nulls_last(), *carried)
    return (
        spread.withColumns({f"next_{c}": F.lead(c).over(order) for c in carried}).where(~F.col(guest)).drop(at, guest)
    )


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, and the same text with its last third replaced by the next document's start.

    The last floor(n_chars / 3) code points give way to the first as many (or
    all) of the next document by descending id. Returns the id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next.
    Null texts count as empty; repeated rows and null ids are kept; a lone
    document is its own next one.
    """
    own = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    met = with_next_text(own.withColumn("fingerprint", fingerprint(F.col("text"))), "id", ["text", "fingerprint"])
    n = F.char_length("text")
    taken = F.floor(n / 3).cast("int")
    edited = met.select(
        "id",
        n.cast("long").alias("n_chars"),
        F.concat(F.substring("text", F.lit(1), n - taken), F.substring("next_text", F.lit(1), taken)).alias("edited"),
        "fingerprint",
        "next_fingerprint",
    ).withColumn("edited_fingerprint", fingerprint(F.col("edited")))
    return edited.select(
        F.col("id").alias(id_col),
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
