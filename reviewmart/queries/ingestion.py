"""Ingestion queries for the raw export, the core files, and the combined interactions table."""

from pyspark.sql import DataFrame, SparkSession

from reviewmart.config import JobConfig
from reviewmart.operators.cleaning import coerce_numbers
from reviewmart.operators.frames import with_expressions, create_report_df
from reviewmart.operators.statistics import training_summary
from reviewmart.plans.core_ingest import CoreIngestResult, ingest_core
from reviewmart.plans.end_to_end import build_combined_interactions
from reviewmart.plans.raw_ingest import ingest_raw
from reviewmart.plans.training_data import BALANCED_ROWS, combine_tables, prepare
from reviewmart.schemas import TABLES, to_ddl
from reviewmart.sources.export import TableExport, available_categories
from reviewmart.sources.files import new_temp_location
from reviewmart.sources.json_lines import cast_if_compatible
from reviewmart.sources.landing import EXTRA_FIELDS
from reviewmart.sources.loader import CategoryLoader
from reviewmart.sources.tables import (
    configured_categories,
    read_with_row_identity,
    read_table,
    table_location,
)

_EXTRA_COLUMNS = {
    "votes": "bigint",
    "images": "array<struct<title: string, url: string>>",
}


def ingest_raw_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each configured category's review and metadata files to Parquet and return a report."""
    return ingest_raw(
        _read_export(spark, data_dir),
        configured_categories(spark, data_dir),
        new_temp_location(spark, "landed"),
    )


def load_category_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, validate and cache reviews for the configured categories, skipping corrupt files."""
    return _create_loader(spark, data_dir).load(data_type="reviews").frame


def load_category_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, validate and cache item metadata for the configured categories, skipping corrupt files."""
    return _create_loader(spark, data_dir).load(data_type="meta").frame


def list_available_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the categories with a review file in the export and flag those that are configured."""
    configured = configured_categories(spark, data_dir)
    available = available_categories(_read_export(spark, data_dir), configured)
    rows = [
        (name, position, name in configured)
        for position, name in enumerate(available, start=1)
    ]
    return create_report_df(
        spark, rows, "category string, position int, configured boolean"
    )


def ingest_core_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all splits of each selected core category with integer timestamps and return its statistics."""
    return _ingest_selected_core(spark, data_dir, combine=False).report


def combine_core_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the selected core categories to a single table with a category column and return it."""
    return _ingest_selected_core(spark, data_dir, combine=True).table


def coerce_core_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast core ratings and timestamps to numeric types. Unparseable values become null."""
    return coerce_numbers(
        read_table(spark, data_dir, "core_interactions"), "rating", "timestamp"
    )


def prepare_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all core rows with reviews from the other categories, then standardise, index and write them."""
    return prepare(
        _load_combined_interactions(spark, data_dir),
        new_temp_location(spark, "training-data"),
    )


def prepare_balanced_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare training data with each category downsampled to 100,000 rows to limit category imbalance."""
    return prepare(
        _load_combined_interactions(spark, data_dir),
        new_temp_location(spark, "training-data"),
        BALANCED_ROWS,
    )


def source_to_combined_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build indexed interactions from the export and core files, including review votes and images."""
    config = JobConfig(
        source=data_dir,
        categories=tuple(configured_categories(spark, data_dir)),
        core_categories=tuple(configured_categories(spark, data_dir, core_only=True)),
    )
    splits_df = read_table(spark, data_dir, "core_interactions")
    interactions_df = build_combined_interactions(
        config,
        new_temp_location(spark, "interactions"),
        _read_export(spark, data_dir),
        splits_df,
    )
    extra_fields_expr = (
        EXTRA_FIELDS if EXTRA_FIELDS in interactions_df.columns else "map('', '')"
    )
    cast_exprs = {
        name: cast_if_compatible(f"{extra_fields_expr}['{name}']", dtype)
        for name, dtype in _EXTRA_COLUMNS.items()
    }
    return with_expressions(interactions_df, **cast_exprs).drop(EXTRA_FIELDS)


def training_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise totals, categories, ratings, sparsity and activity for the combined table before balancing."""
    return training_summary(_load_combined_interactions(spark, data_dir))


def _read_export(spark: SparkSession, data_dir: str) -> TableExport:
    return TableExport(read_table(spark, data_dir, "source_lines"))


def _create_loader(spark: SparkSession, data_dir: str) -> CategoryLoader:
    return CategoryLoader(
        _read_export(spark, data_dir),
        configured_categories(spark, data_dir),
        new_temp_location(spark, "cache"),
    )


def _ingest_selected_core(
    spark: SparkSession, data_dir: str, combine: bool
) -> CoreIngestResult:
    core_categories = configured_categories(spark, data_dir, core_only=True)
    splits_df = read_table(spark, data_dir, "core_interactions")
    return ingest_core(
        splits_df, core_categories, new_temp_location(spark, "core"), combine=combine
    )


def _load_combined_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews_df, core_df = (
        read_with_row_identity(
            table_location(spark, data_dir, name), to_ddl(TABLES[name])
        )
        for name in ("reviews", "core_interactions")
    )
    return combine_tables(reviews_df, core_df)
