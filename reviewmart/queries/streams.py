"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from reviewmart.operators.ids import id_mappings
from reviewmart.sources.files import new_temp_location
from reviewmart.sources.tables import read_table, repartition_if_small, table_location
from reviewmart.streaming import intake, monitoring
from reviewmart.streaming.runner import read_stream


def stream_ingest_source_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw review lines into typed fields and mark each line as 'landed' or 'quarantined'."""
    return intake.land_review_lines(
        _read_table_stream(spark, data_dir, "source_lines"),
        new_temp_location(spark, "landing"),
    ).catch_up()


def stream_clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply row-level filters, cleaning and feature extraction to the review stream."""
    reviews_df = repartition_if_small(
        _read_table_stream(spark, data_dir, "reviews"),
        table_location(spark, data_dir, "reviews"),
    )
    return intake.clean_reviews(
        reviews_df, new_temp_location(spark, "cleaning")
    ).catch_up()


def stream_encode_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each message's IDs using index mappings built from the reviews, and flag unseen IDs."""
    mappings = id_mappings(read_table(spark, data_dir, "reviews"))
    feed_df = _read_table_stream(spark, data_dir, "review_feed")
    return intake.encode_feed(
        feed_df, mappings, new_temp_location(spark, "encoding")
    ).catch_up()


def stream_first_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first message for each user-item pair, regardless of arrival order."""
    feed_df = _read_table_stream(spark, data_dir, "review_feed")
    return monitoring.first_interactions(
        feed_df, new_temp_location(spark, "firsts")
    ).catch_up()


def stream_validation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics for the feed by category and received date."""
    feed_df = _read_table_stream(spark, data_dir, "review_feed")
    return monitoring.validation_counts(
        feed_df, new_temp_location(spark, "quality")
    ).catch_up()


def stream_item_rating_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update per-item rating statistics as reviews arrive."""
    return monitoring.item_rating_statistics(
        _read_table_stream(spark, data_dir, "reviews"),
        new_temp_location(spark, "items"),
    ).catch_up()


def stream_daily_category_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by category and event date. Late arrivals update the count for their event date."""
    feed_df = _read_table_stream(spark, data_dir, "review_feed")
    return monitoring.daily_activity(
        feed_df, new_temp_location(spark, "days")
    ).catch_up()


def stream_users_reaching_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose feed messages bring them to five distinct items, and when they reached that threshold."""
    feed_df = _read_table_stream(spark, data_dir, "review_feed")
    reviews_df = read_table(spark, data_dir, "reviews")
    return monitoring.users_reaching_threshold(
        feed_df, reviews_df, new_temp_location(spark, "thresholds")
    ).catch_up()


def _read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    return read_stream(table_location(spark, data_dir, table_name), table_name)
