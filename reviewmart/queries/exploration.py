"""Exploratory review statistics, either exact or approximated with sketches."""

from pyspark.sql import DataFrame, SparkSession

from reviewmart.operators import sketches, statistics
from reviewmart.operators.features import with_calendar, with_datetime
from reviewmart.plans.profiling import sample_statistics, write_profile
from reviewmart.sources.files import new_temp_location
from reviewmart.sources.tables import configured_categories, read_table


def category_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each category's size, users, items, ratings and text lengths, and also write the result as CSV."""
    return write_profile(
        read_table(spark, data_dir, "reviews"), new_temp_location(spark, "profile")
    )


def category_sample_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise up to 10,000 sampled reviews per configured category. Empty categories get an error row."""
    return sample_statistics(
        read_table(spark, data_dir, "reviews"), configured_categories(spark, data_dir)
    )


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of reviews for each rating value."""
    return statistics.rating_shares(read_table(spark, data_dir, "reviews"))


def category_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's review count and rating distribution, for plotting."""
    return statistics.category_ratings(read_table(spark, data_dir, "reviews"))


def interaction_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of user and item interaction counts, with single-pass retention per minimum count."""
    return statistics.activity_histogram(read_table(spark, data_dir, "reviews"))


def monthly_category_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review volume, active users, ratings and weekend share per category and month."""
    return statistics.monthly_activity(
        with_calendar(with_datetime(read_table(spark, data_dir, "reviews")))
    )


def category_user_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user overlap for each pair of categories, to help choose which to train on together."""
    return statistics.user_overlap(read_table(spark, data_dir, "reviews"))


def approx_category_uniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and item counts, per category and overall."""
    return sketches.estimate_distinct_counts(read_table(spark, data_dir, "reviews"))


def approx_text_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of review length per category, to help choose length limits."""
    return sketches.estimate_text_length_quantiles(
        read_table(spark, data_dir, "reviews")
    )


def approx_temporal_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the two cutoffs that split the timestamped reviews roughly 80/10/10."""
    return sketches.estimate_temporal_cutoffs(
        read_table(spark, data_dir, "reviews"), {"train_end": 0.8, "val_end": 0.9}
    )


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users and items that each account for at least 0.2% of all reviews."""
    return sketches.find_frequent_ids(read_table(spark, data_dir, "reviews"))
