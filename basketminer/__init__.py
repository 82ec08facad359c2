"""Exact frequent-itemset (market-basket) mining on Spark DataFrames.

Baskets are built from (basket, item) pairs, such as users and the businesses
they reviewed. The package finds every set of items held together by at least
a given number of baskets, with the two-pass SON method, a level-wise miner,
set-containment counting, summaries (maximal, closed, rules), approximate
sketches, text reports and streaming ingestion.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "session"]
