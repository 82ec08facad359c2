"""Mining jobs over the review tables, as functions of ``(spark, tables_dir)``.

Unless a job says otherwise a basket is a user's set of distinct reviewed
businesses (rows with a null id dropped) and an itemset is frequent when at
least ``s`` baskets hold all of it. Results are
``(itemset ARRAY<STRING>, size INT, support BIGINT)`` with items ascending by
code point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketminer.operators import levels as LV
from basketminer.operators import pairs as PR
from basketminer.operators import summaries as SM
from basketminer.operators.baskets import keep_large_baskets
from basketminer.operators.mining import (
    ITEM,
    ITEMSET,
    SIZE,
    SUPPORT,
    LevelStore,
    basket_pairs,
    check_support,
    count_support,
    initial_capital_chunk,
    local_threshold,
    match_itemsets,
    mine_around_largest,
    mine_itemsets,
    son_candidates as _son_candidates,
    son_frequent_itemsets as _son_frequent,
    support_for_fraction,
)
from basketminer.functions.dates import utc_day
from basketminer.plans import reporting
from basketminer.session import materialize, work_path
from basketminer.sources import lines as L
from basketminer.sources import reviews as R
from basketminer.sources import tables


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.review_pairs(tables.reviews(spark, tables_dir))


def _line_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.parse_pairs(tables.review_lines(spark, tables_dir), on_malformed="drop", keep=())


# ------------------------------------------------------------------------------------------
# The three reference queries
# ------------------------------------------------------------------------------------------


def frequent_itemsets(spark: SparkSession, tables_dir: str, s: int = 20) -> DataFrame:
    """Sets of businesses that at least ``s`` users reviewed."""
    return mine_itemsets(_pairs(spark, tables_dir), check_support(s, "s"))


def frequent_itemsets_fpgrowth(spark: SparkSession, tables_dir: str, s: int = 20) -> DataFrame:
    """The same sets as ``frequent_itemsets``, mined with Spark MLlib's parallel FP-growth."""
    from basketminer.operators.mining import fpgrowth_itemsets

    return fpgrowth_itemsets(_pairs(spark, tables_dir), check_support(s, "s"))


def frequent_itemsets_transposed(spark: SparkSession, tables_dir: str, s: int = 10) -> DataFrame:
    """Sets of users that at least ``s`` businesses share as reviewers."""
    return mine_around_largest(
        _pairs(spark, tables_dir), check_support(s, "s"), basket_cols=["business_id"], item_col="user_id"
    )


def frequent_itemsets_large_baskets(spark: SparkSession, tables_dir: str, k: int = 5, s: int = 10) -> DataFrame:
    """Sets of businesses that at least ``s`` users with more than ``k`` businesses share."""
    pairs = materialize(basket_pairs(_pairs(spark, tables_dir)))
    large = pairs.groupBy("user_id").count().where(F.col("count") > k)
    return mine_itemsets(pairs.join(large, "user_id", "left_semi"), check_support(s, "s"), item_col=ITEM, stored=True)


def line_frequent_itemsets(spark: SparkSession, tables_dir: str, s: int = 10) -> DataFrame:
    """Frequent business sets read straight from the raw pair lines."""
    return mine_itemsets(_line_pairs(spark, tables_dir), check_support(s, "s"))


def frequent_itemsets_by_fraction(spark: SparkSession, tables_dir: str, f: float = 0.002) -> DataFrame:
    """Frequent business sets with the support given as a fraction of all user baskets."""
    pairs = materialize(basket_pairs(_pairs(spark, tables_dir), ["user_id"], "business_id"))
    n = pairs.select("user_id").distinct().count()
    if n == 0:
        return mine_itemsets(pairs, 1, item_col=ITEM)
    return mine_itemsets(pairs, support_for_fraction(f, n), item_col=ITEM, stored=True)


def resumable_level_mining(
    spark: SparkSession, tables_dir: str, s: int = 20, store_path: str | None = None, stop_after: int | None = None
) -> DataFrame:
    """Level-wise mining that stores each finished level under ``store_path`` and resumes from it."""
    store = LevelStore(spark, store_path or work_path(spark, "levels"), tables_dir)
    return mine_itemsets(_pairs(spark, tables_dir), check_support(s, "s"), store=store, stop_after=stop_after)


def frequent_itemsets_sink(spark: SparkSession, tables_dir: str, s: int = 20, out_path: str | None = None) -> DataFrame:
    """Mine and store the result as Parquet partitioned by itemset size, replacing the table whole."""
    path = out_path or work_path(spark, "frequent")
    frequent_itemsets(spark, tables_dir, s).write.mode("overwrite").partitionBy(SIZE).parquet(path)
    stored = spark.read.parquet(path)
    return stored.select(ITEMSET, F.col(SIZE).cast("int"), F.col(SUPPORT).cast("long"))


# ------------------------------------------------------------------------------------------
# SON passes and their steps
# ------------------------------------------------------------------------------------------


def son_frequent_itemsets(
    spark: SparkSession, tables_dir: str, s: int = 20, num_chunks: int = 2, out_dir: str | None = None
) -> DataFrame:
    """Both SON passes; writes the candidate and frequent tables under ``out_dir``."""
    base = out_dir or work_path(spark, "son")
    frequent, _ = _son_frequent(
        _pairs(spark, tables_dir),
        check_support(s, "s"),
        num_chunks,
        candidates_path=f"{base}/candidates",
        frequent_path=f"{base}/frequent",
    )
    return frequent


def son_candidates(spark: SparkSession, tables_dir: str, s: int = 20, num_chunks: int = 2) -> DataFrame:
    """First SON pass: itemsets locally frequent in one of ``num_chunks`` hash chunks."""
    return _son_candidates(_pairs(spark, tables_dir), check_support(s, "s"), num_chunks)


def chunk_count_tradeoff(
    spark: SparkSession, tables_dir: str, s: int = 20, chunk_counts=(1, 2, 4, 8)
) -> DataFrame:
    """First-pass candidate counts for several chunk counts at one support, next to the frequent count."""
    pairs = materialize(basket_pairs(_pairs(spark, tables_dir), ["user_id"], "business_id"))
    n_frequent = mine_itemsets(pairs, s, item_col=ITEM, stored=True).count()
    rows = []
    for p in chunk_counts:
        t = local_threshold(s, p)
        n_cands = _son_candidates(pairs, s, p, item_col=ITEM, stored=True).count()
        rows.append((int(p), int(t), int(n_cands), int(n_frequent)))
    return spark.createDataFrame(
        rows, "num_chunks int, local_support int, n_candidates bigint, n_frequent bigint"
    )


def _capital_chunk():
    return initial_capital_chunk("user_id")


def apriori_chunks(spark: SparkSession, tables_dir: str, t: int = 10) -> DataFrame:
    """Every itemset locally frequent in its chunk (capital-initial users form chunk 0)."""
    return LV.apriori_chunks(_pairs(spark, tables_dir), t, _capital_chunk())


def local_frequent(spark: SparkSession, tables_dir: str, n: int = 2, t: int = 10) -> DataFrame:
    """The n-itemsets reaching ``t`` baskets within their chunk."""
    return LV.local_frequent(_pairs(spark, tables_dir), n, t, _capital_chunk())


def trim_baskets(spark: SparkSession, tables_dir: str, n: int = 1, t: int = 10) -> DataFrame:
    """Baskets without the items that are in no locally frequent n-itemset of their chunk."""
    return LV.trim_baskets(_pairs(spark, tables_dir), n, t, _capital_chunk())


def prune_candidates(spark: SparkSession, tables_dir: str, n: int = 2, t: int = 10) -> DataFrame:
    """Per chunk, the (n+1)-itemsets whose n-subsets are all locally frequent."""
    return LV.prune_candidates(_pairs(spark, tables_dir), n, t, _capital_chunk())


def union_candidates(spark: SparkSession, tables_dir: str, t: int = 10) -> DataFrame:
    """Distinct locally frequent itemsets over both chunks."""
    return LV.union_candidates(LV.apriori_chunks(_pairs(spark, tables_dir), t, _capital_chunk()))


def expand_subsets(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """Every n-item subset of every user basket."""
    return LV.expand_subsets(_pairs(spark, tables_dir), n)


def _line_candidates(spark: SparkSession, tables_dir: str, c: int) -> DataFrame:
    return mine_itemsets(_line_pairs(spark, tables_dir), check_support(c, "c")).select(ITEMSET)


def match_itemsets_job(spark: SparkSession, tables_dir: str, c: int = 10) -> DataFrame:
    """Each user basket of reviews with every itemset (frequent in the raw lines) it holds."""
    return match_itemsets(_pairs(spark, tables_dir), _line_candidates(spark, tables_dir, c))


def count_support_job(spark: SparkSession, tables_dir: str, c: int = 10) -> DataFrame:
    """Exact reviews support of the itemsets found frequent in the raw lines."""
    return count_support(_pairs(spark, tables_dir), _line_candidates(spark, tables_dir, c))


def verify_candidates(spark: SparkSession, tables_dir: str, s: int = 20, c: int = 10) -> DataFrame:
    """Itemsets frequent in the raw lines that also reach support ``s`` in reviews."""
    check_support(s, "s")
    return count_support(_pairs(spark, tables_dir), _line_candidates(spark, tables_dir, c), min_support=s)


# ------------------------------------------------------------------------------------------
# Summaries of the result
# ------------------------------------------------------------------------------------------


def maximal_itemsets(spark: SparkSession, tables_dir: str, s: int = 20) -> DataFrame:
    """Frequent business sets with no frequent proper superset."""
    return SM.maximal_itemsets(frequent_itemsets(spark, tables_dir, s)).select(ITEMSET, SIZE, SUPPORT)


def closed_itemsets(spark: SparkSession, tables_dir: str, s: int = 20) -> DataFrame:
    """Frequent business sets whose every proper superset has a smaller support."""
    return SM.closed_itemsets(frequent_itemsets(spark, tables_dir, s)).select(ITEMSET, SIZE, SUPPORT)


def association_rules(spark: SparkSession, tables_dir: str, s: int = 20, min_confidence: float = 0.3) -> DataFrame:
    """Rules 'users who reviewed these also reviewed that' with confidence and lift."""
    pairs = materialize(basket_pairs(_pairs(spark, tables_dir), ["user_id"], "business_id"))
    n = pairs.select("user_id").distinct().count()
    frequent = mine_itemsets(pairs, check_support(s, "s"), item_col=ITEM, stored=True)
    return SM.association_rules(frequent, n, min_confidence)


def itemset_counts_by_size(spark: SparkSession, tables_dir: str, s: int = 20, k: int = 0) -> DataFrame:
    """Number of frequent itemsets and sum of supports per size."""
    return SM.counts_by_size(frequent_itemsets_large_baskets(spark, tables_dir, k, s))


def support_sweep(spark: SparkSession, tables_dir: str, supports=(5, 10, 20, 40, 80)) -> DataFrame:
    """Itemset counts by size at several supports, from one run at the lowest."""
    lowest = min(int(x) for x in supports)
    mined = materialize(frequent_itemsets(spark, tables_dir, lowest))
    return SM.sweep_counts(mined, supports)


def support_threshold_search(spark: SparkSession, tables_dir: str, budget: int = 1000) -> DataFrame:
    """Smallest support whose number of frequent business sets is at most ``budget``."""
    pairs = materialize(basket_pairs(_pairs(spark, tables_dir), ["user_id"], "business_id"))
    n = pairs.select("user_id").distinct().count()
    singles = pairs.groupBy(ITEM).agg(F.count(F.lit(1)).alias(SUPPORT))

    def probe(s: int, limit: int):
        if s > n:
            return mine_itemsets(pairs.limit(0), 1, item_col=ITEM)
        res = mine_itemsets(pairs, s, item_col=ITEM, max_total=limit, stored=True)
        return res

    s_best, n_best = SM.smallest_support_within_budget(probe, singles, n, budget)
    return spark.createDataFrame([(int(s_best), int(n_best))], "min_support bigint, n_itemsets bigint")


# ------------------------------------------------------------------------------------------
# Pairs
# ------------------------------------------------------------------------------------------


def business_pair_support(spark: SparkSession, tables_dir: str, s: int = 5) -> DataFrame:
    """Pairs of businesses that at least ``s`` users both reviewed."""
    return PR.pair_support(_pairs(spark, tables_dir), check_support(s, "s"))


def business_pair_lift(spark: SparkSession, tables_dir: str, s: int = 5) -> DataFrame:
    """Co-reviewed business pairs with lift and Jaccard similarity of their reviewer sets."""
    return PR.pair_lift(_pairs(spark, tables_dir), check_support(s, "s"))


def top_business_pairs(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` business pairs reviewed together by the most users."""
    return PR.top_pairs(_pairs(spark, tables_dir), k)


def pair_support_by_year(spark: SparkSession, tables_dir: str, s: int = 20) -> DataFrame:
    """Yearly co-review counts of the pairs frequent over all years."""
    reviews = tables.reviews(spark, tables_dir)
    pairs = reviews.select("user_id", "business_id", F.year(utc_day(F.col("review_ts"))).alias("year")).where(
        F.col("user_id").isNotNull() & F.col("business_id").isNotNull()
    )
    frequent = materialize(PR.pair_support(pairs.select("user_id", "business_id"), check_support(s, "s")))
    out = PR.pair_support_by_period(pairs, "year", frequent)
    return out.select("business_a", "business_b", F.col("year").cast("int"), SUPPORT)


def approx_pair_support(spark: SparkSession, tables_dir: str, s: int = 50) -> DataFrame:
    """Pairs reaching support ``s``; the counts are exact, as partial sums keep memory small."""
    out = PR.pair_support(_pairs(spark, tables_dir), check_support(s, "s"))
    return out.select("business_a", "business_b", F.col(SUPPORT).cast("double").alias("approx_support"))


# ------------------------------------------------------------------------------------------
# Other basket definitions
# ------------------------------------------------------------------------------------------


def high_rating_itemsets(spark: SparkSession, tables_dir: str, s: int = 10) -> DataFrame:
    """Sets of businesses that at least ``s`` users all rated four stars or more (latest versions)."""
    latest = R.dedupe_reviews(tables.reviews(spark, tables_dir).select("review_id", "user_id", "business_id", "stars", "ingested_ts"))
    liked = latest.where(F.col("stars") >= 4)
    return mine_itemsets(R.review_pairs(liked), check_support(s, "s"))


def user_day_itemsets(spark: SparkSession, tables_dir: str, s: int = 5) -> DataFrame:
    """Sets of businesses reviewed by one user on one UTC day, held by at least ``s`` such baskets."""
    reviews = tables.reviews(spark, tables_dir)
    pairs = reviews.select("user_id", utc_day(F.col("review_ts")).alias("day"), "business_id")
    return mine_itemsets(pairs, check_support(s, "s"), basket_cols=["user_id", "day"])


def itemsets_by_month(spark: SparkSession, tables_dir: str, s: int = 5) -> DataFrame:
    """Per month, the business sets held by at least ``s`` of that month's user baskets."""
    reviews = tables.reviews(spark, tables_dir)
    pairs = reviews.select(F.date_format(utc_day(F.col("review_ts")), "yyyy-MM").alias("month"), "user_id", "business_id")
    return mine_itemsets(pairs, check_support(s, "s"), group_cols=["month"])


def closed_itemsets_by_month(spark: SparkSession, tables_dir: str, s: int = 3) -> DataFrame:
    """Per month, the frequent business sets whose every proper superset has a smaller support in that month."""
    frequent = itemsets_by_month(spark, tables_dir, s)
    return SM.closed_itemsets(frequent, ["month"]).select("month", ITEMSET, SIZE, SUPPORT)


def itemsets_by_state(spark: SparkSession, tables_dir: str, s: int = 10) -> DataFrame:
    """Per state, the business sets held by at least ``s`` of that state's user baskets."""
    current = R.latest_businesses(tables.businesses(spark, tables_dir).select("business_id", "state", "updated_ts"))
    states = current.select("business_id", R.clean_state(F.col("state")).alias("state"))
    pairs = R.review_pairs(tables.reviews(spark, tables_dir)).join(states, "business_id")
    return mine_itemsets(pairs.select("state", "user_id", "business_id"), check_support(s, "s"), group_cols=["state"])


def category_itemsets(spark: SparkSession, tables_dir: str, f: float = 0.02) -> DataFrame:
    """Sets of categories carried together by at least a fraction ``f`` of businesses."""
    cats = materialize(R.business_categories(tables.businesses(spark, tables_dir)))
    n = cats.select("business_id").distinct().count()
    if n == 0:
        return mine_itemsets(cats, 1, basket_cols=["business_id"], item_col="category")
    return mine_itemsets(cats, support_for_fraction(f, n), basket_cols=["business_id"], item_col="category")


def user_category_itemsets(spark: SparkSession, tables_dir: str, f: float = 0.2) -> DataFrame:
    """Sets of categories that at least a fraction ``f`` of users all reviewed through some business."""
    cats = R.business_categories(tables.businesses(spark, tables_dir))
    pairs = R.review_pairs(tables.reviews(spark, tables_dir)).join(cats, "business_id")
    user_cats = materialize(basket_pairs(pairs, ["user_id"], "category"))
    n = user_cats.select("user_id").distinct().count()
    if n == 0:
        return mine_itemsets(user_cats, 1, item_col=ITEM)
    return mine_itemsets(user_cats, support_for_fraction(f, n), item_col=ITEM, stored=True)


def named_frequent_itemsets(spark: SparkSession, tables_dir: str, s: int = 20) -> DataFrame:
    """Frequent business sets with the current names and cities, aligned with the items."""
    frequent = materialize(frequent_itemsets(spark, tables_dir, s))
    current = R.latest_businesses(
        tables.businesses(spark, tables_dir).select("business_id", "name", "city", "updated_ts")
    ).select(F.col("business_id").alias(ITEM), "name", "city")
    exploded = frequent.select(ITEMSET, F.posexplode(ITEMSET).alias("pos", ITEM))
    named = exploded.join(current, ITEM, "left")
    regrouped = named.groupBy(ITEMSET).agg(
        F.array_sort(F.collect_list(F.struct("pos", "name", "city"))).alias("_parts")
    )
    return frequent.join(regrouped, ITEMSET).select(
        ITEMSET,
        SIZE,
        SUPPORT,
        F.transform("_parts", lambda p: p["name"]).alias("names"),
        F.transform("_parts", lambda p: p["city"]).alias("cities"),
    )


def state_large_basket_itemsets(
    spark: SparkSession, tables_dir: str, state: str = "NV", k: int = 5, s: int = 10, out_dir: str | None = None
) -> DataFrame:
    """One state's users with more than ``k`` businesses: their frequent business sets.

    Writes the state's pair file and the text report under ``out_dir`` and
    mines the written pair file, as a run on the exported file would.
    """
    from basketminer.plans.basket_jobs import state_pairs_extract

    check_support(s, "s")
    base = out_dir or work_path(spark, f"state-{state}")
    pairs = state_pairs_extract(spark, tables_dir, state, f"{base}/pairs")
    kept = materialize(basket_pairs(keep_large_baskets(pairs, k), ["user_id"], "business_id"))
    frequent, candidates = _son_frequent(kept, s, 2, item_col=ITEM, stored=True)
    reporting.write_report(candidates, frequent, f"{base}/report")
    return frequent


def sampled_frequent_itemsets(spark: SparkSession, tables_dir: str, s: int = 20, f: float = 0.1, seed: int = 7) -> DataFrame:
    """Frequent business sets found by mining a sample of baskets, then verified on all of them."""
    from basketminer.operators.sampling import sample_then_verify

    return sample_then_verify(_pairs(spark, tables_dir), check_support(s, "s"), f, seed=seed)


# ------------------------------------------------------------------------------------------
# Reports
# ------------------------------------------------------------------------------------------


def order_itemsets(spark: SparkSession, tables_dir: str, s: int = 20) -> DataFrame:
    """Frequent itemsets with their place in the report's order."""
    return reporting.order_itemsets(materialize(frequent_itemsets(spark, tables_dir, s)))


def group_by_size(spark: SparkSession, tables_dir: str, s: int = 20) -> DataFrame:
    """One ordered list of frequent itemsets per size."""
    return reporting.group_by_size(frequent_itemsets(spark, tables_dir, s))


def format_itemsets(spark: SparkSession, tables_dir: str, s: int = 20) -> DataFrame:
    """One tuple-notation report line per size."""
    return reporting.format_itemsets(frequent_itemsets(spark, tables_dir, s)).select(SIZE, "line")


def write_report(spark: SparkSession, tables_dir: str, s: int = 20, out_dir: str | None = None) -> DataFrame:
    """Write the two-section report (capital-initial users form chunk 0); return its size lines."""
    check_support(s, "s")
    base = out_dir or work_path(spark, "report")
    frequent, candidates = _son_frequent(_pairs(spark, tables_dir), s, 2, chunk=_capital_chunk())
    reporting.write_report(candidates, frequent, f"{base}/report.txt", parquet_path=f"{base}/frequent")
    return reporting.report_rows(candidates, frequent)


def _line_report(spark, tables_dir, s, out_dir, name, basket, item, k=0, apart=0):
    check_support(s, "s")
    pairs = L.parse_pairs(tables.review_lines(spark, tables_dir), on_malformed="drop", keep=())
    pairs = materialize(basket_pairs(keep_large_baskets(pairs, k, [basket], item), [basket], item))
    frequent, candidates = _son_frequent(pairs, s, 2, basket_cols=[basket], item_col=ITEM, stored=True, apart=apart)
    base = out_dir or work_path(spark, name)
    reporting.write_report(candidates, frequent, base)
    return reporting.format_itemsets(frequent)


def user_business_report(spark: SparkSession, tables_dir: str, s: int = 10, out_dir: str | None = None) -> DataFrame:
    """From the raw lines: business sets shared by at least ``s`` users, with the text report."""
    return _line_report(spark, tables_dir, s, out_dir, "user-business-report", "user_id", "business_id")


def business_user_report(spark: SparkSession, tables_dir: str, s: int = 10, out_dir: str | None = None) -> DataFrame:
    """From the raw lines, transposed: user sets shared by at least ``s`` businesses, with the report."""
    return _line_report(spark, tables_dir, s, out_dir, "business-user-report", "business_id", "user_id", apart=1)


def large_basket_report(
    spark: SparkSession, tables_dir: str, k: int = 5, s: int = 10, out_dir: str | None = None
) -> DataFrame:
    """From the raw lines: users with more than ``k`` businesses, their frequent sets, with the report."""
    return _line_report(spark, tables_dir, s, out_dir, "large-basket-report", "user_id", "business_id", k)
