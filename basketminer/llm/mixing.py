"""Mix sources to target weights by weighted sampling without replacement.

Each source gets a target number of words. Complete passes over the source come
first; the rest is filled from one more pass in the order of Efraimidis and
Spirakis: each document draws a uniform u from its id and has the exponential
key -ln(u) / quality, and the smallest keys are taken first.

No source is sorted as a whole. Keys are dealt to bins by their logarithm, the
bins' sizes are summed, and only the documents of the bin where the target falls
are sorted.
Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketminer.session import materialize

#: Weights of the sources by their place in the order of names, repeating.
WEIGHTS = (5, 2, 1)
#: The mix's size as a share of all words, and the most that a source may repeat.
TOTAL_SHARE = 1.5
MOST_PASSES = 2
#: Bins per unit of a key's logarithm. Each holds at most 1 / (e * BINS) of the documents of any one quality.
BINS = 1 << 10


def quality(text: Column) -> Column:
    """Weight of a text in sampling, 0.05 to 1: low if many of its signs are markup or noise symbols."""
    symbols = F.char_length(F.regexp_replace(text, r"[^#*$%&|<>{}\[\]\\^~=]+", ""))
    return F.coalesce(F.greatest(F.lit(0.05), 1 - 5 * symbols / F.greatest(F.char_length(text), F.lit(1))), F.lit(1.0))


def sampling_key(draw: Column, weight: Column) -> Column:
    """Exponential key of a document for a uniform draw between 0 and 1: good texts tend to have small ones."""
    return -F.ln(draw) / weight


def key_bin(key: Column) -> Column:
    """Bin of a key, in the order of keys.

    A quality only shifts the logarithm of a key, so sources of poor texts
    spread over as many bins as others.
    """
    return F.floor(F.ln(key) * BINS)


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = TOTAL_SHARE, passes: int = MOST_PASSES
) -> DataFrame:
    """Add each source's ``target`` to a table (source, source_size) with one row per source.

    Sources are weighed in the order of their names by code point, null last.
    A target stops at ``passes`` times its source's size, and what is left over
    goes to the others by weight. That is one common level of target per weight:
    a source is capped if all targets at its own cap's level stay within the total.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    by_level = Window.orderBy("level")
    below, above = by_level.rangeBetween(Window.unboundedPreceding, 0), every
    level = (
        sizes.withColumn("weight", weight.cast("double"))
        .withColumn("cap", F.lit(float(passes)) * F.col("source_size"))
        .withColumn("level", F.col("cap") / F.col("weight"))
        .withColumn("total", F.lit(share) * F.sum("source_size").over(every))
        .withColumn("caps", F.sum("cap").over(below))
        .withColumn("others", F.sum("weight").over(above) - F.sum("weight").over(below))
        .withColumn("capped", F.col("caps") + F.col("level") * F.col("others") <= F.col("total"))
        .withColumn("left", F.col("total") - F.coalesce(F.sum(F.when(F.col("capped"), F.col("cap"))).over(every), F.lit(0.0)))
        .withColumn("open", F.sum(F.when(~F.col("capped"), F.col("weight"))).over(every))
    )
    target = F.when(F.col("capped"), F.col("cap")).otherwise(F.least("cap", F.col("weight") * F.col("left") / F.col("open")))
    return level.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Choose how many words of every document the mix takes.

    Returns one row per input row: the id, ``size`` (words), ``source_size``,
    ``target`` (of its source) and ``taken`` (words taken, repeats counted). The
    document at which a target is reached is taken in part, so a source's taken
    words equal its target, rounded down. Null texts have size 0. A null source is a
    source. Repeated rows are separate documents with equal keys, taken in turn.
    The result depends on the rows only, not on their order.
    """
    text = F.col(text_col)
    draw = (F.pmod(F.xxhash64(F.coalesce(F.col(id_col).cast("string"), text)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    own = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
            sampling_key(draw, quality(text)).alias("key"),
        ).withColumn("bin", key_bin(F.col("key")))
    )
    bins = own.groupBy("source", "bin").agg(F.sum("size").alias("bin_size"))
    sizes = bins.groupBy("source").agg(F.sum("bin_size").alias("source_size"))
    plan = source_targets(sizes).select(
        "source",
        "source_size",
        "target",
        F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0)).alias("passes"),
    ).withColumn("rest", F.floor("target") - F.col("passes") * F.col("source_size"))
    before = F.sum("bin_size").over(Window.partitionBy("source").orderBy("bin")) - F.col("bin_size")
    placed = bins.withColumn("before", before).alias("b").join(
        plan.alias("p"), F.col("b.source").eqNullSafe(F.col("p.source"))
    ).select("b.source", "bin", "bin_size", "before", "source_size", "target", "passes", "rest")
    met = own.alias("d").join(
        placed.alias("b"), F.col("d.source").eqNullSafe(F.col("b.source")) & (F.col("d.bin") == F.col("b.bin"))
    ).select("row", "id", "size", "key", "d.source", "d.bin", "bin_size", "before", "source_size", "target", "passes", "rest")
    split = (F.col("before") < F.col("rest")) & (F.col("before") + F.col("bin_size") > F.col("rest"))
    whole = met.where(~split).withColumn("extra", F.when(F.col("before") < F.col("rest"), F.col("size")).otherwise(0))
    inside = Window.partitionBy("source", "bin").orderBy("key", "id", "size", "row")
    reached = F.col("before") + F.sum("size").over(inside) - F.col("size")
    part = met.where(split).withColumn("extra", F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - reached)))
    return whole.unionByName(part).select(
        F.col("id").alias(id_col),
        "size",
        "source_size",
        "target",
        (F.col("passes") * F.col("size") + F.col("extra")).cast("long").alias("taken"),
    )


def repeat_by_taken(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Apply the mix: each document appears as often as the mix takes it, 0 to 2 times, with all its columns.

    The one document of a source that is taken in part counts as taken if at
    least half of it is. Documents without a word or an id stay once, as they
    take no words.
    """
    mixed = mix_sources(docs, id_col, text_col, source_col)
    times = F.when(F.col("size") == 0, 1).otherwise(F.round(F.col("taken") / F.col("size"))).cast("int")
    wanted = mixed.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.max(times).alias("times"))
    rows = docs.select(F.col(id_col).alias("id"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    met = rows.join(wanted, "id", "left")
    return met.select("doc", F.explode(F.array_repeat(F.lit(0), F.coalesce("times", F.lit(1))))).select("doc.*")
