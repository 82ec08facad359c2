"""Command line: mine a comma-separated pair file and write the two-section text report.

    python -m basketminer.plans.report_cli case SUPPORT INPUT OUTPUT
    python -m basketminer.plans.report_cli --large-than K SUPPORT INPUT OUTPUT

``case`` is 1 (baskets are users, items businesses) or 2 (transposed).
With ``--large-than K`` baskets are users and only those with more than K
distinct businesses are mined. The input's first line is its header and
every line equal to it is dropped. The report is written as one text file
in the folder OUTPUT, replacing earlier output. Options: ``--chunks`` (first
pass chunk count, default 2) and ``--parquet PATH`` to also write the
frequent itemsets as Parquet partitioned by size.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from basketminer.operators.baskets import keep_large_baskets
from basketminer.operators.mining import ITEM, basket_pairs, check_support, son_frequent_itemsets
from basketminer.plans import reporting
from basketminer.session import materialize
from basketminer.sources.lines import read_pairs


def run(spark: SparkSession, mode: str, support: int, input_path: str, output_path: str, chunks: int = 2, parquet: str | None = None):
    check_support(support, "support")
    pairs = read_pairs(spark, input_path, header=True, on_malformed="drop")
    if mode == "2":
        basket, item = "business_id", "user_id"
    else:
        basket, item = "user_id", "business_id"
    if mode.startswith("large:"):
        pairs = keep_large_baskets(pairs, int(mode.split(":", 1)[1]))
    base = materialize(basket_pairs(pairs, [basket], item))
    frequent, candidates = son_frequent_itemsets(base, support, chunks, basket_cols=[basket], item_col=ITEM)
    reporting.write_report(candidates, frequent, output_path, parquet_path=parquet)
    return frequent


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("case", nargs="?", choices=["1", "2"], help="1: user baskets, 2: business baskets")
    parser.add_argument("support", type=int)
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--large-than", type=int, default=None, help="keep user baskets with more than K items")
    parser.add_argument("--chunks", type=int, default=2)
    parser.add_argument("--parquet", default=None)
    args = parser.parse_args(argv)
    if args.large_than is None and args.case is None:
        parser.error("give a case (1 or 2) or --large-than K")
    mode = f"large:{args.large_than}" if args.large_than is not None else args.case
    spark = SparkSession.builder.appName("basketminer-report").getOrCreate()
    run(spark, mode, args.support, args.input, args.output, args.chunks, args.parquet)
    return 0


if __name__ == "__main__":
    sys.exit(main())
