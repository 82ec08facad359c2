"""Exact frequent-itemset mining as Spark jobs.

The miner is level-wise (Apriori). Level ``k`` is held as an *occurrence*
table: one row per basket and frequent k-itemset it holds. Frequent sets are
numbered, and a row has three numbers: that of the set, of the set's first
``k-1`` items (``prefix_id``) and of its last one (``tail``). So rows stay small
however long the items' names and the sets are. Level ``k+1`` is found by joining
occurrences to each other on the basket and the prefix, keeping greater tails, and
counting the joined sets with a grouped aggregate. So both parts of a set are
frequent, and a large basket is spread over many keys. Baskets are numbered as well,
unless a store keeps the levels under the baskets' own keys. Every step
is an equi-join or a hash aggregate with map-side partial counts, so a hot
itemset is pre-aggregated before the shuffle and a hot basket is split by
adaptive skew-join handling; nothing is collected to the driver except one
emptiness test per level.

Each level is cut from its lineage: with ``checkpoint()`` into the session's
``spark.checkpoint.dir``, or, when a ``LevelStore`` is given, as Parquet
tables that a stopped run resumes from.

Frames used throughout:

* pairs: ``(*group_cols, *basket_cols, item_col)``, one row per pair; repeats allowed.
* itemsets: ``(*group_cols, itemset ARRAY<STRING>, size INT, support BIGINT)``,
  items sorted ascending by code point.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction
import math

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketminer.session import materialize

ITEM = "item"
ITEMSET = "itemset"
SIZE = "size"
SUPPORT = "support"
TAIL = "tail"
SET = "set_id"
PREFIX = "prefix_id"
BASKET = "basket_id"
CHUNK = "chunk_id"


def check_support(min_support: int, name: str = "min_support") -> int:
    """Validate an absolute support: an integer of at least 1."""
    if isinstance(min_support, bool) or not isinstance(min_support, int):
        raise TypeError(f"{name} must be an integer basket count, got {min_support!r}")
    if min_support < 1:
        raise ValueError(f"{name} must be at least 1, got {min_support}")
    return min_support


def support_for_fraction(fraction: float, n_baskets: int) -> int:
    """Smallest integer support ``s`` with ``s >= fraction * n_baskets``, computed exactly.

    The fraction is read through its decimal text, so 0.002 means 2/1000 and a
    support equal to ``fraction * n_baskets`` counts.
    """
    if not (0 < fraction <= 1):
        raise ValueError(f"fraction must be above 0 and at most 1, got {fraction}")
    exact = Fraction(Decimal(str(fraction))) * n_baskets
    return max(1, math.ceil(exact))


def basket_pairs(
    pairs: DataFrame,
    basket_cols: Sequence[str] = ("user_id",),
    item_col: str = "business_id",
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Distinct non-null ``(*group_cols, *basket_cols, item)`` rows: each basket as a set."""
    keys = [*group_cols, *basket_cols]
    cols = [F.col(c) for c in keys] + [F.col(item_col).cast("string").alias(ITEM)]
    return pairs.select(*cols).dropna().dropDuplicates()


def _empty_itemsets(spark: SparkSession, group_fields: Sequence[T.StructField] = ()) -> DataFrame:
    schema = T.StructType(
        [
            *group_fields,
            T.StructField(ITEMSET, T.ArrayType(T.StringType())),
            T.StructField(SIZE, T.IntegerType()),
            T.StructField(SUPPORT, T.LongType()),
        ]
    )
    return spark.createDataFrame([], schema)


def _extend(occ: DataFrame, items_at: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Occurrences of k-sets joined to their basket's items greater than the tail: (k+1)-set occurrences."""
    o = occ.alias("o")
    p = items_at.alias("p")
    cond = [F.col(f"o.{k}") == F.col(f"p.{k}") for k in keys] + [F.col(f"p.{ITEM}") > F.col(f"o.{TAIL}")]
    return o.join(p, cond, "inner").select(
        *[F.col(f"o.{k}").alias(k) for k in keys],
        F.array_append(F.col(f"o.{ITEMSET}"), F.col(f"p.{ITEM}")).alias(ITEMSET),
        F.col(f"p.{ITEM}").alias(TAIL),
    )


def _grow(occ: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join a basket's k-sets that differ in the last item only: its (k+1)-sets, each as the k-set before its tail, that one's tail, and its own."""
    o = occ.alias("o")
    p = occ.alias("p")
    # Tails decide, as a prefix and a tail make one set. Both sides need the same columns so that Spark shuffles them once.
    later = F.struct(f"p.{TAIL}", f"p.{SET}") > F.struct(f"o.{TAIL}", f"o.{SET}")
    cond = [F.col(f"o.{k}") == F.col(f"p.{k}") for k in [*keys, PREFIX]] + [later]
    return o.join(p, cond, "inner").select(
        *[F.col(f"o.{k}").alias(k) for k in keys],
        F.col(f"o.{SET}").alias(PREFIX),
        F.col(f"o.{TAIL}").alias("before_tail"),
        F.col(f"p.{TAIL}").alias(TAIL),
    )


def _number_baskets(occ: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Single-item occurrences with a number in place of their basket's keys; baskets with one of them hold no larger set."""
    shared = occ.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    # Stored before they are used, the numbers stay the same when a lost task is run again.
    numbers = materialize(shared.select(*keys, F.monotonically_increasing_id().alias(BASKET)))
    return materialize(occ.join(numbers, list(keys)).select(BASKET, PREFIX, SET, TAIL))


def _count_level(grown: DataFrame, shorter: DataFrame, singles: DataFrame, g: Sequence[str], level: int, min_support: int) -> DataFrame:
    """The grown sets held by at least ``min_support`` baskets, with their items from the frequent sets one shorter."""
    counted = grown.groupBy(PREFIX, TAIL).agg(F.count(F.lit(1)).alias(SUPPORT)).where(F.col(SUPPORT) >= min_support)
    firsts = shorter.select(*g, F.col(SET).alias(PREFIX), F.col(ITEMSET).alias("firsts"))
    lasts = singles.select(F.col(SET).alias(TAIL), F.col(ITEMSET).alias("lasts"))
    itemset = F.array_sort(F.concat("firsts", "lasts")).alias(ITEMSET)
    return counted.join(firsts, PREFIX).join(lasts, TAIL).select(*g, itemset, F.lit(level).cast("int").alias(SIZE), SUPPORT, PREFIX, TAIL)


def _numbered_pairs(never: DataFrame, singles: DataFrame, g: Sequence[str]) -> DataFrame:
    """Pairs of items as the numbers of their single-item sets, the lesser first."""
    low = singles.select(*g, F.col(ITEMSET)[0].alias("low"), F.col(SET).alias("a"))
    high = singles.select(*g, F.col(ITEMSET)[0].alias("high"), F.col(SET).alias("b"))
    both = never.toDF("low", "high").join(low, "low").join(high, ["high", *g])
    return both.select(F.least("a", "b").alias("before_tail"), F.greatest("a", "b").alias(TAIL))


def _add_baskets(found: DataFrame, more: DataFrame, group_cols: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Itemsets whose support also counts the baskets of ``more`` that hold them."""
    g = list(group_cols)
    items = found.select(*g, ITEMSET, SIZE, F.explode(ITEMSET).alias(ITEM))
    held = items.join(more, [*g, ITEM]).groupBy(ITEMSET, SIZE, *keys).count().where(F.col("count") == F.col(SIZE))
    added = held.groupBy(*g, ITEMSET).agg(F.count(F.lit(1)).alias("more"))
    total = F.col(SUPPORT) + F.coalesce("more", F.lit(0))
    return found.join(added, [*g, ITEMSET], "left").withColumn(SUPPORT, total).drop("more")


class LevelStore:
    """Parquet store of finished levels, so a stopped mining run resumes where it stopped.

    Layout under ``path``: ``level=<k>/frequent`` and ``level=<k>/occ`` hold
    level ``k``; ``manifest`` gets one row per finished level once both are
    written. A level without a manifest row is rewritten whole on resume; a
    finished level is read back, never recounted. The manifest also names the
    run's input (``label``), support and columns, and a run with others is refused.
    """

    def __init__(self, spark: SparkSession, path: str, label: str = ""):
        self.spark = spark
        self.path = path.rstrip("/")
        self.label = label
        self.run = label

    def claim(self, **parameters) -> None:
        """Name the run that uses the store; raise if its levels belong to another."""
        self.run = f"input={self.label!r} " + " ".join(f"{k}={v!r}" for k, v in sorted(parameters.items()))
        if not self.manifest():
            return
        stored = self.spark.read.parquet(f"{self.path}/manifest")
        other = stored.where(F.col("run") != self.run).first() if "run" in stored.columns else ("run", "unknown")
        if other:
            raise ValueError(f"{self.path} holds levels of another run ({other[-1]}), not of {self.run}")

    def _part(self, level: int, name: str) -> str:
        return f"{self.path}/level={level}/{name}"

    def manifest(self) -> list[tuple[int, int, bool]]:
        try:
            rows = self.spark.read.parquet(f"{self.path}/manifest").collect()
        except AnalysisException:
            return []
        return sorted((r["level"], r["n_itemsets"], r["last"]) for r in rows)

    def finished_levels(self) -> int:
        done = self.manifest()
        return max((lvl for lvl, _, _ in done), default=0)

    def is_complete(self) -> bool:
        return any(last for _, _, last in self.manifest())

    def save(self, level: int, frequent: DataFrame, occ: DataFrame, last: bool) -> None:
        frequent.write.mode("overwrite").parquet(self._part(level, "frequent"))
        if not last:
            occ.write.mode("overwrite").parquet(self._part(level, "occ"))
        n = self.spark.read.parquet(self._part(level, "frequent")).count()
        row = self.spark.createDataFrame(
            [(level, n, last, self.run)], "level int, n_itemsets bigint, last boolean, run string"
        )
        row.write.mode("append").parquet(f"{self.path}/manifest")

    def frequent(self, level: int) -> DataFrame:
        return self.spark.read.parquet(self._part(level, "frequent"))

    def occurrences(self, level: int) -> DataFrame:
        return self.spark.read.parquet(self._part(level, "occ"))


def _stored_pairs(pairs: DataFrame, basket_cols, item_col: str, group_cols, stored: bool) -> DataFrame:
    """Distinct pairs, written once; ``stored`` pairs are distinct and written already."""
    if stored:
        return pairs.select(*group_cols, *basket_cols, F.col(item_col).alias(ITEM))
    return materialize(basket_pairs(pairs, basket_cols, item_col, group_cols))


def mine_itemsets(
    pairs: DataFrame,
    min_support: int,
    *,
    basket_cols: Sequence[str] = ("user_id",),
    item_col: str = "business_id",
    group_cols: Sequence[str] = (),
    max_size: int | None = None,
    store: LevelStore | None = None,
    stop_after: int | None = None,
    max_total: int | None = None,
    stored: bool = False,
    never: DataFrame | None = None,
    aside: DataFrame | None = None,
    apart: int = 0,
) -> DataFrame | None:
    """Every non-empty itemset held by at least ``min_support`` baskets, per group.

    ``group_cols`` mine independent partitions of the baskets at once (chunks,
    states, months): support is counted within each group. ``max_size`` stops
    after that itemset size. ``store`` keeps each finished level; with
    ``stop_after`` the run stops after that many levels, as an interrupted run
    would, and a later call with the same store resumes it. With
    ``max_total`` the run gives up and returns ``None`` as soon as more than
    that many itemsets have been found. ``stored`` says that the pairs are
    distinct, without nulls, and cut from their lineage already. ``never`` has two
    columns with items, the lesser first, that no returned set may hold together.
    ``aside`` has the pairs of up to ``apart`` more baskets of each group, fewer than ``min_support``:
    they count towards supports, but no sets are built from them.

    Per level there are two jobs: the level's counts (kept, small) and the
    next occurrence table, written to reliable storage.
    """
    check_support(min_support)
    spark = pairs.sparkSession
    g = list(group_cols)
    keys = g + list(basket_cols)
    group_fields = [f for f in pairs.schema.fields if f.name in g]

    held_by = [BASKET] if store is None else keys

    levels: list[DataFrame] = []
    cached: list[DataFrame] = []
    total = 0
    level = 1
    occ = None
    if store is not None:
        store.claim(min_support=min_support, baskets=keys, item=item_col, max_size=max_size, numbered=True)
    if store is not None and store.finished_levels() > 0:
        done = store.finished_levels()
        levels = [store.frequent(k) for k in range(1, done + 1)]
        if store.is_complete():
            return _union_levels(spark, levels, group_fields)
        occ = store.occurrences(done)
        level = done + 1
        total = sum(n for _, n, _ in store.manifest())

    while max_size is None or level <= max_size:
        if level == 1:
            base = _stored_pairs(pairs, basket_cols, item_col, g, stored)
            counted = base.groupBy(*g, ITEM).agg(F.count(F.lit(1)).alias(SUPPORT))
            found = counted.where(F.col(SUPPORT) >= min_support - apart).select(
                *g, F.array(ITEM).alias(ITEMSET), F.lit(1).alias(SIZE), SUPPORT
            )
            grown = None
        else:
            grown = _grow(occ, held_by)
            if never is not None:
                # Sets with such a pair further in front have gone with earlier levels.
                grown = grown.join(_numbered_pairs(never, levels[0], g), ["before_tail", TAIL], "left_anti")
            found = _count_level(grown, levels[-1], levels[0], g, level, min_support - apart)
        if aside is not None:
            found = _add_baskets(found, aside, g, keys).where(F.col(SUPPORT) >= min_support)
        # Stored before they are used, the numbers stay the same when a lost task is run again.
        found = materialize(found.withColumn(SET, F.monotonically_increasing_id())).persist(StorageLevel.MEMORY_AND_DISK)
        cached.append(found)
        n_found = found.count()
        last = n_found == 0
        total += n_found
        if max_total is not None and total > max_total:
            _release(cached)
            return None
        if not last:
            if level == 1:
                items_at = base.join(found.select(*g, F.col(ITEMSET)[0].alias(ITEM), SET), [*g, ITEM])
                occ = items_at.select(*keys, F.lit(0).cast("long").alias(PREFIX), SET, F.col(SET).alias(TAIL))
                if store is None and max_size != 1:
                    occ = _number_baskets(occ, keys)
            else:
                occ = materialize(grown.join(found.select(PREFIX, TAIL, SET), [PREFIX, TAIL]).select(*held_by, PREFIX, SET, TAIL))
        if store is not None:
            store.save(level, found, occ, last=last)
            found.unpersist()
            found = store.frequent(level)
            if not last:
                occ = store.occurrences(level)
        if last:
            break
        levels.append(found)
        if stop_after is not None and level >= stop_after:
            break
        level += 1
    result = _union_levels(spark, levels, group_fields)
    if store is None:
        result = materialize(result)
    _release(cached)
    return result


def _release(frames: list[DataFrame]) -> None:
    """Drop the level caches once the result no longer needs them."""
    for df in frames:
        df.unpersist()


def _union_levels(spark: SparkSession, levels: list[DataFrame], group_fields) -> DataFrame:
    out = _empty_itemsets(spark, group_fields)
    cols = [f.name for f in group_fields] + [ITEMSET, SIZE, SUPPORT]
    for lvl in levels:
        out = out.unionByName(
            lvl.select(*[f.name for f in group_fields], ITEMSET, F.col(SIZE).cast("int"), F.col(SUPPORT).cast("long"))
        )
    return out.select(*cols)


# --------------------------------------------------------------------------------------------
# Second pass: exact support of given candidate itemsets.
# --------------------------------------------------------------------------------------------


def match_itemsets(
    pairs: DataFrame,
    candidates: DataFrame,
    *,
    basket_cols: Sequence[str] = ("user_id",),
    item_col: str = "business_id",
    group_cols: Sequence[str] = (),
    stored: bool = False,
) -> DataFrame:
    """Containment join: one ``(*group_cols, *basket_cols, itemset)`` row per basket and candidate it holds.

    Candidates are de-duplicated and their items sorted. Each candidate is
    walked from its rarest item to its commonest: the baskets that hold the
    items so far are joined to the candidates' next items, and those to the
    pairs. So the work follows the support of the rarest items, and neither a
    very large basket nor a very common item is paired with everything.
    """
    g = list(group_cols)
    keys = g + list(basket_cols)
    cands = candidates.select(*g, F.array_sort(F.array_distinct(F.col(ITEMSET))).alias(ITEMSET))
    cands = materialize(cands.where(F.size(ITEMSET) > 0).dropDuplicates())
    base = _stored_pairs(pairs, basket_cols, item_col, g, stored)
    common = base.groupBy(*g, ITEM).agg(F.count(F.lit(1)).alias("n"))
    ranked = cands.select(*g, ITEMSET, F.explode(ITEMSET).alias(ITEM)).join(common, [*g, ITEM])
    walks = ranked.groupBy(*g, ITEMSET).agg(F.array_sort(F.collect_list(F.struct("n", ITEM))).alias("walk"))
    # A candidate with an item that no basket holds has a shorter walk.
    walks = walks.where(F.size("walk") == F.size(ITEMSET)).select(*g, F.col(f"walk.{ITEM}").alias("walk"))
    walks = materialize(walks)
    top = walks.agg(F.max(F.size("walk"))).first()[0] or 0
    out = base.select(*keys, F.array(ITEM).alias("walk"))
    if not top:
        return out.limit(0).withColumnRenamed("walk", ITEMSET)
    firsts = walks.select(*g, F.slice("walk", 1, 1).alias("walk")).distinct()
    held = out.join(firsts, [*g, "walk"], "left_semi")
    matched = None
    for k in range(1, top + 1):
        hit = held.join(walks.where(F.size("walk") == k), [*g, "walk"], "left_semi").select(*keys, "walk")
        matched = hit if matched is None else matched.unionByName(hit)
        if k < top:
            longer = walks.where(F.size("walk") > k)
            nexts = longer.select(*g, F.slice("walk", 1, k).alias("walk"), F.element_at("walk", k + 1).alias(ITEM)).distinct()
            wanted = held.join(nexts, [*g, "walk"]).join(base, [*keys, ITEM], "left_semi")
            held = materialize(wanted.select(*keys, F.array_append("walk", F.col(ITEM)).alias("walk")))
    return matched.select(*keys, F.array_sort("walk").alias(ITEMSET))


def count_support(
    pairs: DataFrame,
    candidates: DataFrame,
    *,
    basket_cols: Sequence[str] = ("user_id",),
    item_col: str = "business_id",
    group_cols: Sequence[str] = (),
    min_support: int = 1,
    stored: bool = False,
) -> DataFrame:
    """Second pass: exact number of baskets holding each candidate, for candidates held by at least one.

    The containment rows of ``match_itemsets`` are counted with a grouped
    aggregate whose map-side partial counts absorb a hot itemset.
    """
    g = list(group_cols)
    hits = match_itemsets(pairs, candidates, basket_cols=basket_cols, item_col=item_col, group_cols=g, stored=stored)
    counted = hits.groupBy(*g, ITEMSET).agg(F.count(F.lit(1)).alias(SUPPORT))
    return counted.where(F.col(SUPPORT) >= min_support).select(
        *g, ITEMSET, F.size(ITEMSET).cast("int").alias(SIZE), F.col(SUPPORT).cast("long")
    )


def mine_around_largest(
    pairs: DataFrame,
    min_support: int,
    apart: int = 1,
    *,
    basket_cols: Sequence[str] = ("user_id",),
    item_col: str = "business_id",
    group_cols: Sequence[str] = (),
    stored: bool = False,
) -> DataFrame:
    """The result of ``mine_itemsets``, without listing the item pairs of each group's ``apart`` largest baskets.

    An itemset of support ``s`` is held by at least ``s - apart`` of the group's other
    baskets, so its sets are built from those. At each level, every basket set aside that holds
    a set adds one to its support, and only sets that reach ``s`` grow further. ``apart`` is
    lowered to ``s - 1`` where it is above.
    """
    apart = min(apart, check_support(min_support) - 1)
    g = list(group_cols)
    keys = g + list(basket_cols)
    base = _stored_pairs(pairs, basket_cols, item_col, g, stored)
    by_size = Window.partitionBy(*(g or [F.lit(0)])).orderBy(F.desc("count"), *keys)
    largest = base.groupBy(*keys).count().withColumn("place", F.row_number().over(by_size)).where(F.col("place") <= apart)
    aside = materialize(base.join(largest, keys, "left_semi"))
    rest = base.join(aside.select(*keys).distinct(), keys, "left_anti")
    return mine_itemsets(
        rest, min_support, basket_cols=basket_cols, item_col=ITEM, group_cols=g, stored=True, aside=aside, apart=apart
    )


# --------------------------------------------------------------------------------------------
# SON: local candidates per chunk, then exact global counts.
# --------------------------------------------------------------------------------------------


def hash_chunk(basket_cols: Sequence[str], num_chunks: int) -> Column:
    """Chunk of a basket from a seeded hash of its key: stable across runs and cluster sizes."""
    if isinstance(num_chunks, bool) or not isinstance(num_chunks, int) or num_chunks < 1:
        raise ValueError(f"num_chunks must be an integer of at least 1, got {num_chunks!r}")
    h = F.xxhash64(*[F.col(c) for c in basket_cols])
    return F.pmod(h, F.lit(num_chunks)).cast("int")


def initial_capital_chunk(basket_col: str) -> Column:
    """Chunk 0 when the key starts with an ASCII capital A to Z, else chunk 1."""
    return F.when(F.col(basket_col).substr(1, 1).rlike("^[A-Z]$"), F.lit(0)).otherwise(F.lit(1)).cast("int")


def local_threshold(min_support: int, num_chunks: int, local_support: int | None = None) -> int:
    """Per-chunk threshold: ``max(1, s // P)``, or an explicit one that cannot miss results."""
    check_support(min_support)
    if local_support is None:
        t = max(1, min_support // num_chunks)
    else:
        t = max(1, int(local_support))
        if not min_support > num_chunks * (t - 1):
            raise ValueError(
                f"local support {t} with {num_chunks} chunks could miss itemsets of support {min_support}; "
                f"it must satisfy support > chunks * (local support - 1)"
            )
    if t == 1:
        warnings.warn(
            "local threshold is 1: every subset of every basket becomes a candidate; use fewer chunks",
            RuntimeWarning,
            stacklevel=2,
        )
    return t


def son_candidates(
    pairs: DataFrame,
    min_support: int,
    num_chunks: int = 2,
    local_support: int | None = None,
    *,
    basket_cols: Sequence[str] = ("user_id",),
    item_col: str = "business_id",
    chunk: Column | None = None,
    stored: bool = False,
    apart: int = 0,
) -> DataFrame:
    """First pass: the distinct itemsets locally frequent in at least one of ``P`` chunks.

    With ``apart`` above 0, each chunk is mined around that many largest baskets, with the same result.
    """
    t = local_threshold(min_support, num_chunks, local_support)
    chunk_expr = chunk if chunk is not None else hash_chunk(basket_cols, num_chunks)
    chunked = pairs.withColumn(CHUNK, chunk_expr)
    columns = {"basket_cols": basket_cols, "item_col": item_col, "group_cols": [CHUNK], "stored": stored}
    local = mine_around_largest(chunked, t, apart, **columns) if apart else mine_itemsets(chunked, t, **columns)
    return local.select(ITEMSET, SIZE).distinct()


def son_frequent_itemsets(
    pairs: DataFrame,
    min_support: int,
    num_chunks: int = 2,
    local_support: int | None = None,
    *,
    basket_cols: Sequence[str] = ("user_id",),
    item_col: str = "business_id",
    chunk: Column | None = None,
    candidates_path: str | None = None,
    frequent_path: str | None = None,
    stored: bool = False,
    apart: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Both SON passes; returns ``(frequent, candidates)``.

    With paths given, the candidate table ``(itemset, size)`` and the
    frequent table ``(itemset, size, support)`` are written there (replacing
    earlier output) and the returned frames read them back.
    """
    spark = pairs.sparkSession
    base = _stored_pairs(pairs, basket_cols, item_col, (), stored)
    base_cols = list(basket_cols)
    cands = son_candidates(
        base, min_support, num_chunks, local_support, basket_cols=base_cols, item_col=ITEM, chunk=chunk, stored=True, apart=apart
    )
    if candidates_path:
        cands.write.mode("overwrite").parquet(candidates_path)
        cands = spark.read.parquet(candidates_path).select(ITEMSET, SIZE)
    else:
        cands = materialize(cands)
    frequent = count_support(base, cands, basket_cols=base_cols, item_col=ITEM, min_support=min_support, stored=True)
    if frequent_path:
        frequent.write.mode("overwrite").parquet(frequent_path)
        frequent = spark.read.parquet(frequent_path).select(ITEMSET, SIZE, SUPPORT)
    else:
        frequent = materialize(frequent)
    return frequent, cands


# --------------------------------------------------------------------------------------------
# MLlib FP-growth, as a second exact method for cross-checking.
# --------------------------------------------------------------------------------------------


#: Pairs of basket and item whose trees one task of FP-growth builds, about.
PAIRS_PER_TREE = 50_000


def fpgrowth_itemsets(
    pairs: DataFrame,
    min_support: int,
    *,
    basket_cols: Sequence[str] = ("user_id",),
    item_col: str = "business_id",
) -> DataFrame:
    """Frequent itemsets with Spark MLlib's parallel FP-growth.

    FP-growth takes a fraction; ``(s - 0.5) / N`` turns the absolute support
    into one that neither rounds up past ``s`` nor admits ``s - 1``. A task
    builds its trees in memory, so there are as many tasks as the pairs need.
    """
    from pyspark.ml.fpm import FPGrowth

    check_support(min_support)
    spark = pairs.sparkSession
    base = basket_pairs(pairs, basket_cols, item_col)
    baskets = base.groupBy(*basket_cols).agg(F.collect_list(ITEM).alias("items"))
    baskets = materialize(baskets)
    n, n_pairs = baskets.agg(F.count(F.lit(1)), F.sum(F.size("items"))).first()
    if n == 0 or min_support > n:
        return _empty_itemsets(spark)
    tasks = math.ceil(n_pairs / PAIRS_PER_TREE)
    growth = FPGrowth(itemsCol="items", minSupport=(min_support - 0.5) / n, minConfidence=1.0, numPartitions=tasks)
    model = growth.fit(baskets.repartition(tasks))
    out = model.freqItemsets.select(
        F.array_sort("items").alias(ITEMSET),
        F.size("items").cast("int").alias(SIZE),
        F.col("freq").cast("long").alias(SUPPORT),
    )
    return out.where(F.col(SUPPORT) >= min_support)
