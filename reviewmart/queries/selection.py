"""Sampling, train/validation/test splits and k-core filtering of the unfiltered reviews."""

from pyspark.sql import DataFrame, SparkSession

from reviewmart.functions.values import HAS_IDS, VALID_RATING
from reviewmart.operators.features import with_datetime
from reviewmart.operators.kcore import filter_interactions, pruning_trace
from reviewmart.operators.sampling import sample_per_category
from reviewmart.operators.splits import (
    cold_start_report,
    stratified_split,
    temporal_split,
)
from reviewmart.operators.sweep import threshold_sweep
from reviewmart.schemas import USER_ITEM_KEY
from reviewmart.sources.tables import read_table


def sample_reviews_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 1,000 reviews per category for development."""
    return sample_per_category(
        read_table(spark, data_dir, "reviews"), 1_000, ["review_id"]
    )


def split_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split reviews chronologically into 'train' (first 80%), 'val' (next 10%) and 'test' (the rest)."""
    return _split_by_time(spark, data_dir).select("review_id", "datetime", "split")


def split_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split reviews with valid ratings 80/10/10, stratified by rating."""
    valid_df = read_table(spark, data_dir, "reviews").filter(VALID_RATING)
    return stratified_split(valid_df.select("review_id", "rating")).frame


def split_cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each temporal split involves users or items absent from the training set."""
    return cold_start_report(_split_by_time(spark, data_dir))


def kcore_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep reviews with valid ratings, iteratively pruning users and items with fewer than five of them."""
    return filter_interactions(read_table(spark, data_dir, "reviews")).select(
        "review_id", *USER_ITEM_KEY, "rating"
    )


def kcore_round_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report removal counts for up to ten pruning iterations and whether pruning converges."""
    return pruning_trace(read_table(spark, data_dir, "reviews"))


def kcore_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a separate 5-core for each category."""
    kcore_df = filter_interactions(
        read_table(spark, data_dir, "reviews"), scope=["category"]
    )
    return kcore_df.select("review_id", "category", *USER_ITEM_KEY)


def kcore_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and sparsity of the converged k-core at five thresholds to help choose k."""
    valid_df = read_table(spark, data_dir, "reviews").filter(
        f"{HAS_IDS} AND {VALID_RATING}"
    )
    return threshold_sweep(valid_df, (2, 3, 5, 10, 20))


def _split_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return temporal_split(with_datetime(read_table(spark, data_dir, "reviews"))).frame
