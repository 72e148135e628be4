"""Data profiling reports for each category's reviews."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reviewmart.operators.checkpoints import checkpoint_with_stats
from reviewmart.operators.frames import with_expressions, create_report_df
from reviewmart.operators.sampling import sample_per_category
from reviewmart.operators.statistics import category_profile
from reviewmart.sources.files import Location
from reviewmart.sources.loader import CategoryLoader

SUMMARY_NAME = "category_summary.csv"
STATISTICS_SAMPLE_SIZE = 10_000


def write_profile(reviews: DataFrame, output: Location) -> DataFrame:
    """Profile every category, write the result as CSV with a header, and return it.

    CSV does not support arrays, so the rating distribution is serialised as JSON.
    """
    profile = checkpoint_with_stats(category_profile(reviews)).frame
    single_partition_df = profile.coalesce(1).sortWithinPartitions("category")
    csv_df = with_expressions(
        single_partition_df, rating_distribution="to_json(rating_distribution)"
    )
    with output.publishing() as staging:
        csv_df.write.csv(
            str(staging / SUMMARY_NAME),
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    return profile


def sample_statistics(
    reviews: DataFrame,
    categories: Sequence[str],
    sample_size: int = STATISTICS_SAMPLE_SIZE,
    identity: Sequence[str] = ("review_id",),
    failures: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute summary statistics from a sample of each category. Empty categories get an error row.

    ``failures`` maps categories with a known failure to their error message.
    """
    sampled_df = sample_per_category(
        reviews.filter(col("category").isin(list(categories))), sample_size, identity
    )
    error_messages = [
        (name, (failures or {}).get(name, "it has no reviews"))
        for name in dict.fromkeys(categories)
    ]
    requested_df = create_report_df(
        reviews.sparkSession, error_messages, "category string, message string"
    )
    return requested_df.join(
        category_profile(sampled_df), "category", "left"
    ).selectExpr(
        "category",
        "coalesce(num_reviews, 0) AS total_records",
        "coalesce(num_unique_users, 0) AS unique_users",
        "coalesce(num_unique_items, 0) AS unique_items",
        "avg_rating",
        "coalesce(rating_distribution, array()) AS rating_distribution",
        "length_mean AS avg_text_length",
        "int(num_reviews IS NULL) AS has_error",
        "IF(num_reviews IS NULL, message, NULL) AS error_message",
    )


def export_statistics(
    loader: CategoryLoader, categories: Sequence[str] | None = None
) -> DataFrame:
    """Run :func:`sample_statistics` directly on the export, by default for all configured categories."""
    categories = loader.categories if categories is None else categories
    load_result = loader.load(categories)
    return sample_statistics(
        load_result.frame,
        categories,
        identity=["line_id"],
        failures=load_result.failures,
    )
