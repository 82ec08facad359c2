"""Every job over the review tables equals the reference SQL of what it returns.

Runs on the smallest scale and on the dirty copy of the tables (nulls,
repeated rows, repeated keys).
"""

from __future__ import annotations

import pytest

from basketminer.plans import basket_jobs as bj
from basketminer.plans import insight_jobs as ij
from basketminer.plans import mining_jobs as mj
from basketminer.plans.oracle import oracle_queries

from tests.conftest import assert_same, duck, tables_dir

JOBS = {
    "build_baskets": bj.build_baskets,
    "build_baskets_transposed": bj.build_baskets_transposed,
    "filter_baskets": bj.filter_baskets,
    "review_pairs": bj.review_pairs,
    "dedupe_reviews": bj.dedupe_reviews,
    "latest_businesses": bj.latest_businesses,
    "business_categories": bj.business_categories,
    "basket_size_histogram": bj.basket_size_histogram,
    "basket_summary": bj.basket_summary,
    "profile_chunks": bj.profile_chunks,
    "item_support": bj.item_support,
    "duplicate_baskets": bj.duplicate_baskets,
    "read_pairs": bj.read_pairs,
    "pair_line_status": bj.pair_line_status,
    "quarantine_pair_lines": bj.quarantine_pair_lines,
    "line_file_summary": bj.line_file_summary,
    "drop_header_rows": bj.drop_header_rows,
    "heavy_hitter_businesses": bj.heavy_hitter_businesses,
    "state_pairs_extract": bj.state_pairs_extract,
    "frequent_itemsets": mj.frequent_itemsets,
    "frequent_itemsets_transposed": mj.frequent_itemsets_transposed,
    "frequent_itemsets_fpgrowth": mj.frequent_itemsets_fpgrowth,
    "frequent_itemsets_large_baskets": mj.frequent_itemsets_large_baskets,
    "line_frequent_itemsets": mj.line_frequent_itemsets,
    "frequent_itemsets_by_fraction": mj.frequent_itemsets_by_fraction,
    "resumable_level_mining": mj.resumable_level_mining,
    "son_frequent_itemsets": mj.son_frequent_itemsets,
    "frequent_itemsets_sink": mj.frequent_itemsets_sink,
    "maximal_itemsets": mj.maximal_itemsets,
    "closed_itemsets": mj.closed_itemsets,
    "association_rules": mj.association_rules,
    "business_pair_support": mj.business_pair_support,
    "top_business_pairs": mj.top_business_pairs,
    "business_pair_lift": mj.business_pair_lift,
    "approx_pair_support": mj.approx_pair_support,
    "named_frequent_itemsets": mj.named_frequent_itemsets,
    "expand_subsets": mj.expand_subsets,
    "local_frequent": mj.local_frequent,
    "apriori_chunks": mj.apriori_chunks,
    "trim_baskets": mj.trim_baskets,
    "prune_candidates": mj.prune_candidates,
    "union_candidates": mj.union_candidates,
    "match_itemsets": mj.match_itemsets_job,
    "count_support": mj.count_support_job,
    "verify_candidates": mj.verify_candidates,
    "user_business_report": mj.user_business_report,
    "business_user_report": mj.business_user_report,
    "large_basket_report": mj.large_basket_report,
    "state_large_basket_itemsets": mj.state_large_basket_itemsets,
    "order_itemsets": mj.order_itemsets,
    "group_by_size": mj.group_by_size,
    "format_itemsets": mj.format_itemsets,
    "write_report": mj.write_report,
    "itemset_counts_by_size": mj.itemset_counts_by_size,
    "category_itemsets": mj.category_itemsets,
    "user_category_itemsets": mj.user_category_itemsets,
    "user_day_itemsets": mj.user_day_itemsets,
    "itemsets_by_state": mj.itemsets_by_state,
    "itemsets_by_month": mj.itemsets_by_month,
    "high_rating_itemsets": mj.high_rating_itemsets,
    "pair_support_by_year": mj.pair_support_by_year,
    "support_sweep": mj.support_sweep,
    "business_recommendations": ij.business_recommendations,
    "rule_holdout_check": ij.rule_holdout_check,
    "rule_lift_by_state": ij.rule_lift_by_state,
    "frequent_business_sequences": ij.frequent_business_sequences,
    "coordinated_reviewers": ij.coordinated_reviewers,
    "business_communities": ij.business_communities,
    "similar_users": ij.similar_users,
    "profile_at_review": ij.profile_at_review,
    "high_utility_itemsets": ij.high_utility_itemsets,
    "mixed_level_itemsets": ij.mixed_level_itemsets,
    "segment_itemsets": ij.segment_itemsets,
}

SQL = oracle_queries()


def test_every_job_has_reference_sql():
    assert set(JOBS) <= set(SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_equals_reference_sql(spark, name, folder):
    path = tables_dir(folder)
    assert_same(JOBS[name](spark, path), duck(path), SQL[name])
