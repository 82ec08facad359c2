"""Jobs that clean the tables and build or profile baskets, as functions of ``(spark, tables_dir)``.

Baskets are users holding the businesses they reviewed, unless a job says
otherwise. Rows with a null id are dropped; a basket is a set, so repeated
deliveries, edits and repeat reviews add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketminer.operators import baskets as B
from basketminer.operators import sketches
from basketminer.operators.mining import initial_capital_chunk
from basketminer.session import materialize, work_path
from basketminer.sources import lines as L
from basketminer.sources import reviews as R
from basketminer.sources import tables


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.review_pairs(tables.reviews(spark, tables_dir))


def review_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(user_id, business_id) of every review with both ids, repeats kept."""
    return _pairs(spark, tables_dir)


def dedupe_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each review once, in its latest delivered version."""
    return R.dedupe_reviews(tables.reviews(spark, tables_dir))


def latest_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current profile of each business."""
    return R.latest_businesses(tables.businesses(spark, tables_dir))


def business_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean (business_id, category) pairs from the current profiles."""
    return R.business_categories(tables.businesses(spark, tables_dir))


def build_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One basket per user: its distinct businesses, sorted."""
    return B.build_baskets(_pairs(spark, tables_dir))


def build_baskets_transposed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One basket per business: the distinct users who reviewed it."""
    return B.build_baskets(_pairs(spark, tables_dir), "business_id", "user_id")


def filter_baskets(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """User baskets with more than ``k`` distinct businesses."""
    return B.filter_baskets(B.build_baskets(_pairs(spark, tables_dir)), k)


def basket_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of user baskets of each size."""
    return B.basket_size_histogram(_pairs(spark, tables_dir))


def basket_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baskets, items, pairs, largest and mean basket size in one row."""
    return B.basket_summary(_pairs(spark, tables_dir))


def item_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct reviewers of every business."""
    return B.item_support(_pairs(spark, tables_dir))


def duplicate_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole baskets of two or more businesses that at least two users hold."""
    return B.duplicate_baskets(B.build_baskets(_pairs(spark, tables_dir)))


def assign_chunks(spark: SparkSession, tables_dir: str, num_chunks: int = 2) -> DataFrame:
    """Each user's chunk among ``num_chunks``, from a seeded hash of the user id."""
    return B.assign_chunks(_pairs(spark, tables_dir), num_chunks)


def profile_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per chunk (capital-initial users in chunk 0): baskets, items and longest basket."""
    return B.profile_chunks(_pairs(spark, tables_dir), initial_capital_chunk("user_id"))


def approx_item_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct reviewers per business from fixed-size sketches."""
    return sketches.approx_reach(_pairs(spark, tables_dir))


def basket_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile and the largest user basket size."""
    return sketches.basket_size_quantiles(_pairs(spark, tables_dir))


def heavy_hitter_businesses(spark: SparkSession, tables_dir: str, phi: float = 0.01, epsilon: float = 0.001) -> DataFrame:
    """Businesses holding at least a share ``phi`` of all distinct review pairs."""
    return sketches.heavy_items(_pairs(spark, tables_dir), phi, epsilon)


# ------------------------------------------------------------------------------------------
# Raw pair lines
# ------------------------------------------------------------------------------------------


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.review_lines(spark, tables_dir)


def read_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positional (user_id, business_id) pairs of the raw lines, header and short lines skipped."""
    return L.parse_pairs(_lines(spark, tables_dir), on_malformed="drop")


def drop_header_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines without any header line."""
    return L.drop_header_rows(_lines(spark, tables_dir))


def pair_line_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line with its validation status."""
    return L.classify_lines(_lines(spark, tables_dir))


def quarantine_pair_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write clean pairs and quarantined lines under ``out_dir``; return the quarantine."""
    base = out_dir or work_path(spark, "quarantine")
    return L.write_quarantine(_lines(spark, tables_dir), f"{base}/clean_pairs", f"{base}/quarantine")


def line_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exported file: line counts by status and whether it uses CRLF line ends."""
    return L.file_summary(_lines(spark, tables_dir))


def state_pairs_extract(
    spark: SparkSession, tables_dir: str, state: str = "NV", out_path: str | None = None
) -> DataFrame:
    """Distinct (user, business) pairs of one state's businesses, written as CSV text with a header.

    Every part file starts with the header line; readers drop every header
    line, so the parts read back as one file would. Ids are written and
    returned exactly as stored, blanks and quotes included.
    """
    pairs = R.reviews_in_state(tables.reviews(spark, tables_dir), tables.businesses(spark, tables_dir), state)
    pairs = materialize(pairs.select("user_id", "business_id").distinct())
    path = out_path or work_path(spark, f"pairs-{state}")
    pairs.write.mode("overwrite").csv(
        path, header=True, quote="", emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    return pairs
