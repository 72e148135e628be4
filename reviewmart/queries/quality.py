"""Data quality checks and basic cleaning."""

from pyspark.sql import DataFrame, SparkSession

from reviewmart.operators import cleaning, metadata
from reviewmart.operators.statistics import core_audit
from reviewmart.operators.validation import quality_report, timestamp_report
from reviewmart.schemas import FIELDS
from reviewmart.sources.export import PREFIXES, with_category
from reviewmart.sources.json_lines import check_required_columns, parse_lines
from reviewmart.sources.tables import read_table


def required_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report present and missing columns for each review or metadata file in the export."""
    is_data_file = " OR ".join(
        f"startswith(file_name, '{prefix}')" for prefix in PREFIXES.values()
    )
    return check_required_columns(
        read_table(spark, data_dir, "source_lines").filter(is_data_file)
    )


def broken_source_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed export lines that fail their category's ingestion, with the failure reason."""
    lines_df = read_table(spark, data_dir, "source_lines")
    reviews_df, metadata_df = (
        parse_lines(with_category(lines_df, data_type), fields).select(
            "line_id", "file_name", "problem", "line"
        )
        for data_type, fields in FIELDS.items()
    )
    return reviews_df.union(metadata_df).filter("problem IS NOT NULL")


def timestamp_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report timestamps that are missing, in milliseconds or otherwise invalid for a temporal split, by category."""
    return timestamp_report(read_table(spark, data_dir, "reviews"))


def validate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report out-of-range ratings, empty text and duplicate interactions per category."""
    return quality_report(read_table(spark, data_dir, "reviews"), ["category"])


def duplicate_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate user-item pairs with their distinct rating counts."""
    return cleaning.find_duplicate_pairs(read_table(spark, data_dir, "reviews"))


def basic_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first review per user-item pair, then drop rows missing an ID or rating and fill null text."""
    return cleaning.basic_cleaning(read_table(spark, data_dir, "reviews"))


def metadata_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report reviews with missing or duplicate item metadata per category."""
    return metadata.metadata_coverage(
        read_table(spark, data_dir, "reviews"), read_table(spark, data_dir, "item_meta")
    )


def core_threshold_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each category's core files still form a 5-core after dropping invalid and duplicate rows."""
    interactions_df = cleaning.coerce_numbers(
        read_table(spark, data_dir, "core_interactions"), "rating"
    )
    return core_audit(interactions_df, minimum=5).withColumnRenamed(
        "is_core", "is_five_core"
    )
