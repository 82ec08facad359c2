"""Quality rules: counts that reveal junk, and likeness to trusted texts.

A text is compared with two multinomials over hashed one- and two-word n-grams:
one of trusted texts, one of the whole corpus. Its score is the mean log ratio
of the two per n-gram, and one threshold decides for every document. The threshold
follows from the trusted texts' own scores. Both depend on shares only, not on
the corpus's size, so ten copies of a corpus get the same verdicts as one.

Everything is built from SQL functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketminer.llm.documents import words

BUCKETS = 1 << 13
#: N-grams of no weight added to every text, so that short texts stay near zero.
PRIOR_GRAMS = 50
#: Weight of the corpus in the trusted multinomial, and of equal shares in the corpus's, as parts of their counts.
CORPUS_SHARE, EQUAL_SHARE = 0.1, 0.01
#: Share of the trusted texts that lie below the low score which the threshold is measured from.
LOW_SHARE = 0.01
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more in the text, the first time included.

    Windows are compared by 64-bit hashes, sorted with their places.
    """
    n = F.size(words)
    hashes = F.when(n > 3, F.transform(F.slice(words, 1, n - 2), lambda w, i: F.xxhash64(w, words[i + 1], words[i + 2])))

    def covered(h: Column) -> Column:
        placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        starts = F.element_at(F.transform(F.array(placed), _repeated_starts), 1)
        return F.element_at(F.transform(F.array(F.sort_array(starts)), _covered_by), 1)

    found = F.transform(F.array(hashes), lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(n > 3, F.element_at(found, 1)).otherwise(0).cast("long")


def _repeated_starts(placed: Column) -> Column:
    def mark(p: Column, j: Column) -> Column:
        beside = F.get(placed, j - 1)["h"].eqNullSafe(p["h"]) | F.get(placed, j + 1)["h"].eqNullSafe(p["h"])
        return F.when(beside, p["i"])

    marked = F.transform(placed, mark)
    return F.filter(marked, lambda i: i.isNotNull())


def _covered_by(starts: Column) -> Column:
    """Places covered by three-word windows that start at the given places, in order."""
    steps = F.transform(starts, lambda s, j: F.least(F.lit(3), F.coalesce(F.get(starts, j + 1) - s, F.lit(3))))
    return F.aggregate(steps, F.lit(0), lambda total, x: total + x)


def _buckets(words: Column) -> Column:
    """Buckets of all one- and two-word n-grams; the last word pairs with nothing."""
    one = F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int"))
    two = F.transform(words, lambda w, i: F.pmod(F.xxhash64(w, F.get(words, i + 1)), F.lit(BUCKETS)).cast("int") + BUCKETS)
    return F.concat(one, two)


def _trusted_ids(trusted: DataFrame) -> DataFrame:
    """The distinct ids of all trusted documents, sent to the tasks that read the texts, so that no text is shuffled."""
    name = trusted.columns[0]
    return F.broadcast(trusted.select(F.col(name).alias("trusted_id")).where(F.col("trusted_id").isNotNull()).distinct())


def gram_weights(own: DataFrame, trusted: DataFrame) -> list[float]:
    """Log ratio of trusted to corpus probability for each bucket, with every text of the corpus counted.

    ``own`` has columns id and words, ``trusted`` the ids of trusted documents in ``trusted_id``.
    """
    marked = own.join(trusted, F.col("id") == F.col("trusted_id"), "left")
    grams = marked.select(F.col("trusted_id").isNotNull().cast("long").alias("good"), F.explode(_buckets(F.col("words"))).alias("gram"))
    counts = grams.groupBy("gram").agg(F.sum("good").alias("good"), F.count("*").alias("every")).collect()
    good, every = [0] * (2 * BUCKETS), [0] * (2 * BUCKETS)
    for r in counts:
        good[r.gram], every[r.gram] = r.good, r.every
    return _log_ratios(good[:BUCKETS], every[:BUCKETS]) + _log_ratios(good[BUCKETS:], every[BUCKETS:])


def _log_ratios(good: list[int], every: list[int]) -> list[float]:
    """Smoothed towards the corpus: a bucket that trusted texts rarely use says little."""
    total_good, total = sum(good), sum(every)
    if not total_good:
        return [0.0] * len(good)
    share = [(e / total + EQUAL_SHARE / len(every)) / (1 + EQUAL_SHARE) for e in every]
    return [math.log((g / total_good / s + CORPUS_SHARE) / (1 + CORPUS_SHARE)) for g, s in zip(good, share, strict=True)]


def least_score(texts: DataFrame, trusted: DataFrame, likeness: Column) -> float:
    """The threshold: as far below a low score of the trusted texts as that lies below their median.

    ``texts`` has columns id and text, and ``likeness`` scores a column words. Only trusted
    texts of ``MIN_WORDS`` words or more count. Without any, it is 0.
    """
    good = texts.join(trusted, F.col("id") == F.col("trusted_id")).select(words(F.col("text")).alias("words"))
    # Short texts become nulls: a filter would move below the join and cut every text into words.
    scores = good.select(F.when(F.size("words") >= MIN_WORDS, likeness).alias("x"))
    low, middle = (F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY x)") for p in (LOW_SHARE, 0.5))
    return scores.agg(F.coalesce(2 * low - middle, F.lit(0.0))).first()[0]


def score_quality(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Apply the quality rules to every whole text.

    ``trusted`` holds the ids of trusted documents in its first column; all of them are used.

    Returns one row per input row: the id, n_words, word_chars (code points in
    words), n_symbols, n_dup_lines (lines equal to an earlier one),
    n_repeat_words, base_failed (too few words, or too many repeated),
    ``likeness`` (the score) and kept. Null and empty texts have no words and
    fail. Without trusted documents every score is zero. Repeated rows and null
    ids are kept.
    """
    chosen = _trusted_ids(trusted)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    weights = gram_weights(texts.select("id", words(F.col("text")).alias("words")), chosen)
    ratios = F.split(F.lit(",".join(f"{w:.5f}" for w in weights)), ",").cast("array<double>")
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    own = docs.select(
        F.col(id_col).alias("id"),
        words(F.col(text_col)).alias("words"),
        F.char_length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        lines.alias("lines"),
    )
    n = F.size("words").cast("long")
    total = F.aggregate(_buckets(F.col("words")), F.lit(0.0), lambda t, g: t + F.get(ratios, g))
    likeness = total / (2 * n + PRIOR_GRAMS)
    least = least_score(texts, chosen, likeness)
    counted = own.select(
        "id",
        n.alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        likeness.alias("likeness"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return counted.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), "likeness", (~failed & (F.col("likeness") >= least)).alias("kept"),
    )
