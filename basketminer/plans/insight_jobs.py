"""Jobs that put mined sets to use: recommendations, checks of rules, orders, communities.

Functions of ``(spark, tables_dir)``. A basket is a user's set of distinct
reviewed businesses (rows with a null id dropped).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketminer.functions.dates import utc_day
from basketminer.operators import pairs as PR
from basketminer.operators import summaries as SM
from basketminer.operators.as_of import join_as_of
from basketminer.operators.components import connected_components
from basketminer.operators.contrast import telling_itemsets as _telling
from basketminer.operators.dense import dense_blocks
from basketminer.operators.influence import influence, next_items
from basketminer.operators.meetings import users_meeting
from basketminer.operators.mining import ITEM, ITEMSET, SIZE, SUPPORT, basket_pairs, check_support, count_support, mine_itemsets, support_for_fraction
from basketminer.operators.nearest import nearest_alike
from basketminer.operators.next_item import rank_latest
from basketminer.operators.recommend import recommend_items
from basketminer.operators.sequences import frequent_sequences
from basketminer.operators.similarity import similar_baskets
from basketminer.operators.utility import high_utility_itemsets as _high_utility
from basketminer.session import materialize, work_path
from basketminer.sources import reviews as R
from basketminer.sources import tables


def business_recommendations(
    spark: SparkSession, tables_dir: str, s: int = 20, min_confidence: float = 0.1, n: int = 5
) -> DataFrame:
    """For each user, the ``n`` businesses it hasn't reviewed that the mined rules point to most strongly."""
    pairs = materialize(basket_pairs(tables.reviews(spark, tables_dir)))
    frequent = mine_itemsets(pairs, check_support(s, "s"), item_col=ITEM, stored=True)
    best = recommend_items(pairs, SM.confident_rules(frequent, min_confidence), n)
    return best.select("user_id", "rank", F.col(ITEM).alias("business_id"), "score")


def rule_holdout_check(
    spark: SparkSession,
    tables_dir: str,
    cutoff: dt.datetime = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc),
    s: int = 10,
    min_confidence: float = 0.3,
) -> DataFrame:
    """Rules mined on the reviews before ``cutoff``, with their support and confidence in the later ones."""
    reviews = tables.reviews(spark, tables_dir)
    earlier = F.col("review_ts") < F.lit(cutoff)
    frequent = mine_itemsets(reviews.where(earlier), check_support(s, "s"))
    rules = materialize(SM.confident_rules(frequent, min_confidence))
    both = F.array_sort(F.array_append("antecedent", F.col("consequent")))
    wanted = rules.select(F.explode(F.array("antecedent", both)).alias(ITEMSET))
    later = materialize(count_support(reviews.where(~earlier), wanted).select(ITEMSET, SUPPORT))
    checked = (
        rules.withColumn("both", both)
        .join(later.toDF("antecedent", "test_antecedents"), "antecedent", "left")
        .join(later.toDF("both", "test_support"), "both", "left")
        .fillna(0, ["test_antecedents", "test_support"])
    )
    return checked.select(
        "antecedent",
        "consequent",
        F.col(SUPPORT).alias("train_support"),
        F.col("confidence").alias("train_confidence"),
        "test_antecedents",
        "test_support",
        F.try_divide("test_support", "test_antecedents").alias("test_confidence"),
    )


def rule_lift_by_state(spark: SparkSession, tables_dir: str, s: int = 10, min_confidence: float = 0.3) -> DataFrame:
    """Association rules of each state's own baskets, with lift against that state's supports."""
    current = R.latest_businesses(tables.businesses(spark, tables_dir).select("business_id", "state", "updated_ts"))
    states = current.select("business_id", R.clean_state(F.col("state")).alias("state"))
    reviewed = R.review_pairs(tables.reviews(spark, tables_dir)).join(states, "business_id")
    pairs = materialize(basket_pairs(reviewed, group_cols=["state"]))
    frequent = mine_itemsets(pairs, check_support(s, "s"), item_col=ITEM, group_cols=["state"], stored=True)
    baskets = pairs.select("state", "user_id").distinct().groupBy("state").agg(F.count(F.lit(1)).alias("n_baskets"))
    return SM.association_rules(frequent, baskets, min_confidence, ["state"])


def frequent_business_sequences(spark: SparkSession, tables_dir: str, s: int = 10) -> DataFrame:
    """The orders of first reviews that at least ``s`` users share."""
    events = tables.reviews(spark, tables_dir).select("user_id", "business_id", "review_ts")
    return frequent_sequences(events, check_support(s, "s"))


def coordinated_reviewers(spark: SparkSession, tables_dir: str, days: int = 7, m: int = 3) -> DataFrame:
    """Pairs of users who reviewed ``m`` or more of the same businesses within ``days`` of each other."""
    events = tables.reviews(spark, tables_dir).select("user_id", "business_id", "review_ts")
    met = users_meeting(events, days, m)
    return met.select("user_a", "user_b", F.col("n_items").alias("n_businesses"), F.col("items").alias("businesses"))


def business_communities(spark: SparkSession, tables_dir: str, s: int = 5, j: float = 0.12) -> DataFrame:
    """Every business with its community: those it reaches over links of shared reviewers.

    Two businesses are linked when at least ``s`` users reviewed both and these
    are at least a share ``j`` of the users who reviewed either.
    """
    pairs = materialize(basket_pairs(tables.reviews(spark, tables_dir)))
    links = PR.pair_lift(pairs, check_support(s, "s"), item_col=ITEM).where(F.col("jaccard") >= j)
    members = connected_components(links.select("business_a", "business_b")).toDF("business_id", "community_id")
    labelled = (
        pairs.select(F.col(ITEM).alias("business_id"))
        .distinct()
        .join(members, "business_id", "left")
        .select("business_id", F.coalesce("community_id", "business_id").alias("community_id"))
    )
    sizes = labelled.groupBy("community_id").agg(F.count(F.lit(1)).alias("n_businesses"))
    return labelled.join(sizes, "community_id").select("business_id", "community_id", "n_businesses")


def similar_users(spark: SparkSession, tables_dir: str, j: float = 0.5, m: int = 2) -> DataFrame:
    """Pairs of users with a Jaccard similarity of at least ``j`` and ``m`` or more businesses in common."""
    alike = similar_baskets(R.review_pairs(tables.reviews(spark, tables_dir)), j, m)
    return alike.withColumnsRenamed({"basket_a": "user_a", "basket_b": "user_b"})


def profile_at_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each review with the business profile that was valid when it was written."""
    reviews = tables.reviews(spark, tables_dir).select("review_id", "business_id", "review_ts", "stars", "ingested_ts")
    profiles = tables.businesses(spark, tables_dir).select("business_id", "updated_ts", "name", "stars", "is_open", "categories")
    found = join_as_of(R.dedupe_reviews(reviews), profiles, "business_id", "review_ts", "updated_ts")
    return found.select(
        "review_id",
        "business_id",
        "review_ts",
        F.col("stars").alias("review_stars"),
        F.col("version.updated_ts").alias("profile_ts"),
        "version.name",
        F.col("version.stars").alias("profile_stars"),
        "version.is_open",
        "version.categories",
    )


def high_utility_itemsets(spark: SparkSession, tables_dir: str, s: int = 10, f: float = 0.002) -> DataFrame:
    """Business sets that ``s`` users share and whose reviews by them got a share ``f`` of all ``useful`` votes."""
    reviews = tables.reviews(spark, tables_dir).select("review_id", "user_id", "business_id", "useful", "ingested_ts")
    votes = R.dedupe_reviews(reviews).select("user_id", "business_id", "useful")
    return _high_utility(votes, f, check_support(s, "s")).withColumnRenamed("worth", "votes")


def telling_itemsets(spark: SparkSession, tables_dir: str, cut: float = 3.5, alpha: float = 0.05) -> DataFrame:
    """Business sets that users with a mean rating below ``cut`` share more often than chance allows."""
    reviews = tables.reviews(spark, tables_dir).select("review_id", "user_id", "business_id", "stars", "ingested_ts")
    rated = materialize(R.dedupe_reviews(reviews).dropna(subset=["user_id", "business_id", "stars"]))
    low = rated.groupBy("user_id").agg(F.avg("stars").alias("mean")).where(F.col("mean") < cut)
    return _telling(rated, low, alpha).withColumnRenamed("marked_support", "low_support")


def mixed_level_itemsets(spark: SparkSession, tables_dir: str, f: float = 0.1) -> DataFrame:
    """Sets that mix businesses, categories and cities, held by a share ``f`` of all users.

    A user's basket also holds what each reviewed business belongs to. A business and
    its own category or city say nothing together, so no set holds both.
    """
    current = R.latest_businesses(tables.businesses(spark, tables_dir).select("business_id", "categories", "city", "updated_ts"))
    name = R.normalize_category
    categories = F.transform(F.split(F.coalesce("categories", F.lit("")), ","), lambda c: F.concat(F.lit("category:"), name(c)))
    parents = F.array_append(categories, F.concat(F.lit("city:"), name(F.coalesce("city", F.lit("")))))
    above = current.select("business_id", F.explode(parents).alias("parent")).where(~F.col("parent").isin("category:", "city:"))
    above = materialize(above.distinct())
    own = materialize(basket_pairs(tables.reviews(spark, tables_dir)).withColumnRenamed(ITEM, "business_id"))
    business = F.concat(F.lit("business:"), F.col("business_id"))
    held = own.select("user_id", business.alias(ITEM)).union(own.join(above, "business_id").select("user_id", F.col("parent").alias(ITEM)))
    least = support_for_fraction(f, own.select("user_id").distinct().count())
    common = own.groupBy("business_id").count().where(F.col("count") >= least)
    never = materialize(above.join(common, "business_id", "left_semi").select(business.alias("low"), F.col("parent").alias("high")))
    found = mine_itemsets(held, least, item_col=ITEM, never=never)
    kinds = F.array_distinct(F.transform(ITEMSET, lambda i: F.substring_index(i, ":", 1)))
    return found.where(F.size(kinds) > 1)


def reach_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated users reached by state, category and year, with every subtotal; null stands for all.

    Users are counted by sketches, one for each finest group, and those are merged for the
    subtotals, since a user may be in many groups. A sketch of 2^14 slots errs by 0.8% as a standard deviation.
    """
    current = R.latest_businesses(tables.businesses(spark, tables_dir).select("business_id", "state", "categories", "updated_ts"))
    names = F.filter(F.transform(F.split(F.coalesce("categories", F.lit("")), ","), R.normalize_category), lambda c: c != "")
    names = F.array_distinct(F.when(F.size(names) > 0, names).otherwise(F.array(F.lit(""))))
    placed = current.select("business_id", R.clean_state(F.col("state")).alias("state"), names.alias("names"))
    year = F.year(utc_day(F.col("review_ts"))).alias("year")
    reviews = tables.reviews(spark, tables_dir).select("user_id", "business_id", year).dropna(subset=["user_id", "business_id"])
    met = reviews.distinct().join(placed, "business_id")
    finest = met.select("state", F.explode("names").alias("category"), "year", "user_id")
    sketches = materialize(finest.groupBy("state", "category", "year").agg(F.hll_sketch_agg("user_id", 14).alias("users")))
    merged = sketches.cube("state", "category", "year").agg(F.hll_union_agg("users").alias("users"))
    users = F.hll_sketch_estimate("users").cast("double")
    return merged.where("users IS NOT NULL").select("state", "category", "year", users.alias("approx_users"))


def business_influence(spark: SparkSession, tables_dir: str, d: float = 0.85) -> DataFrame:
    """Every business by how strongly it leads users on to others, directly and over several steps."""
    reviews = tables.reviews(spark, tables_dir).select("user_id", "business_id", "review_ts").dropna(subset=["user_id", "business_id"])
    return influence(reviews.select("business_id"), next_items(reviews), d).withColumnRenamed("item", "business_id")


def nearby_rivals(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """For every business, the ``n`` nearest others that share a category with it."""
    profiles = tables.businesses(spark, tables_dir).select("business_id", "latitude", "longitude", "categories", "updated_ts")
    current = materialize(R.latest_businesses(profiles))
    tags = R.business_categories(current, latest=False)
    found = nearest_alike(current.select("business_id", "latitude", "longitude"), tags, n)
    return found.select(F.col("id").alias("business_id"), "rank", F.col("other").alias("rival_id"), "distance_km")


def dense_review_blocks(spark: SparkSession, tables_dir: str, b: int = 3) -> DataFrame:
    """Up to ``b`` groups of users and businesses with unusually many reviews among themselves, a sign of bought ones."""
    found = dense_blocks(tables.reviews(spark, tables_dir).select("user_id", "business_id"), b)
    kind = F.when(F.col("is_item"), "business").otherwise("user")
    return found.select("block", kind.alias("kind"), F.col("id").alias("member_id"), "density")


def segment_itemsets(spark: SparkSession, tables_dir: str, s: int = 5, g: float = 2) -> DataFrame:
    """Business sets that a user segment shares at least ``g`` times as often as all other users do.

    A segment is a home city and a signup year (UTC). Users without either are in no segment, but count
    among the others. A set must be held by at least ``s`` users of the segment.
    """
    check_support(s, "s")
    segment = ["home_city", "signup_year"]
    users = tables.users(spark, tables_dir).select(
        "user_id",
        F.upper(F.regexp_replace("home_city", r"^\s+|\s+$", "")).alias("home_city"),
        F.year(utc_day(F.col("signup_ts"))).alias("signup_year"),
    )
    pairs = materialize(basket_pairs(tables.reviews(spark, tables_dir)))
    placed = users.where("home_city <> '' AND signup_year IS NOT NULL")
    in_segments = materialize(pairs.join(placed, "user_id").select(*segment, "user_id", ITEM))
    sets = materialize(mine_itemsets(in_segments, s, item_col=ITEM, group_cols=segment, stored=True))
    everywhere = count_support(pairs, sets.select(ITEMSET).distinct(), item_col=ITEM, stored=True)
    baskets = in_segments.groupBy(*segment).agg(F.count_distinct("user_id").alias("baskets"))
    others = F.lit(pairs.select("user_id").distinct().count()) - F.col("baskets")
    other_share = F.when(others > 0, (F.col("all_support") - F.col(SUPPORT)) / others).otherwise(0.0)
    met = sets.join(everywhere.select(ITEMSET, F.col(SUPPORT).alias("all_support")), ITEMSET).join(baskets, segment)
    shares = met.withColumns({"share": F.col(SUPPORT) / F.col("baskets"), "other_share": other_share})
    return shares.where(F.col("share") >= g * F.col("other_share")).select(*segment, ITEMSET, SIZE, SUPPORT, "share", "other_share")


def next_business_backtest(spark: SparkSession, tables_dir: str, n: int = 10, model_path: str | None = None) -> DataFrame:
    """Every user's latest discovery with its ranks among what the user didn't know: by popularity, and as learned.

    Ranks beyond ``n`` are null, so the share of ranks that aren't says how often a list of ``n`` businesses is right.
    The learned links are kept in ``model_path`` for ``next_item.score_next``.
    """
    events = tables.reviews(spark, tables_dir).select("user_id", "business_id", "review_ts")
    found = rank_latest(events, model_path or work_path(spark, "next-business"))
    ranks = [F.when(F.col(c) <= n, F.col(c)).cast("int").alias(c) for c in ("popularity_rank", "learned_rank")]
    return found.select(F.col("basket").alias("user_id"), F.col("item").alias("held_out"), *ranks)
