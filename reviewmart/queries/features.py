"""Feature and encoding queries, each computed independently on the unfiltered reviews."""

from pyspark.sql import DataFrame, SparkSession

from reviewmart.operators import ids
from reviewmart.operators.features import (
    compute_id_statistics,
    with_datetime,
    with_id_statistics,
    with_temporal_features,
    with_text_features,
    with_train_only_statistics,
)
from reviewmart.operators.metadata import LISTING_COLUMNS, with_metadata
from reviewmart.operators.splits import temporal_split
from reviewmart.operators.text import clean_text
from reviewmart.plans.mappings import MappingStore
from reviewmart.schemas import USER_ITEM_KEY
from reviewmart.sources.files import new_temp_location
from reviewmart.sources.tables import read_for_text_processing, read_table


def temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each review's UTC calendar features and the days since the earliest review."""
    reviews = read_table(spark, data_dir, "reviews").select("review_id", "timestamp")
    return with_temporal_features(reviews).drop("timestamp")


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating and review text statistics per user."""
    return compute_id_statistics(
        with_text_features(
            clean_text(read_for_text_processing(spark, data_dir), "text")
        ),
        "user",
    )


def item_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating and review length statistics per item."""
    return compute_id_statistics(
        with_text_features(
            clean_text(read_for_text_processing(spark, data_dir), "text")
        ),
        "item",
    )


def reviews_with_rating_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each review with the rating count, mean and standard deviation of its user and its item."""
    reviews = read_table(spark, data_dir, "reviews").select(
        "review_id", *USER_ITEM_KEY, "rating"
    )
    return with_id_statistics(
        reviews, ["rating_count", "rating_mean", "rating_std"]
    ).drop(*USER_ITEM_KEY, "rating")


def reviews_with_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each review to the store category and rating statistics from every listing of its item."""
    enriched_df = with_metadata(
        read_table(spark, data_dir, "reviews"), read_table(spark, data_dir, "item_meta")
    )
    return enriched_df.select(
        "review_id", "parent_asin", *LISTING_COLUMNS, "category_encoded"
    )


def id_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the mappings from user and item ids to dense indexes."""
    store = MappingStore(new_temp_location(spark, "mappings"))
    store.create(ids.id_mappings(read_table(spark, data_dir, "reviews")))
    return store.read().drop("is_new")


def encode_review_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each review's user and item ids with dense integer indexes."""
    reviews = read_table(spark, data_dir, "reviews").select("review_id", *USER_ITEM_KEY)
    return ids.join_id_values(
        reviews, ids.id_mappings(reviews), {"idx": "{side}_id_encoded"}
    ).drop(*USER_ITEM_KEY)


def train_only_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's temporal split and rating statistics computed from the training period only."""
    split_result = temporal_split(with_datetime(read_table(spark, data_dir, "reviews")))
    return with_train_only_statistics(
        split_result.frame.select("review_id", "split", *USER_ITEM_KEY, "rating")
    ).drop(*USER_ITEM_KEY, "rating")
