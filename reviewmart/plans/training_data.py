"""Combine review files and core files into one balanced, indexed interaction table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reviewmart.operators.checkpoints import checkpoint_with_stats
from reviewmart.operators.cleaning import harmonise_schema
from reviewmart.operators.frames import move_columns_first, union_all_columns
from reviewmart.operators.ids import join_id_values, id_mappings
from reviewmart.operators.joins import lookup_join
from reviewmart.operators.sampling import DEFAULT_SEED, sample_per_category
from reviewmart.operators.statistics import training_summary
from reviewmart.plans.core_ingest import COMBINED
from reviewmart.plans.mappings import MappingStore
from reviewmart.schemas import REVIEW_FIELDS
from reviewmart.sources.category_files import (
    CategoryFiles,
    read_with_category,
    count_rows_per_category,
)
from reviewmart.sources.files import Location
from reviewmart.sources.tables import ROW_IDENTITY, read_with_row_identity

log = logging.getLogger(__name__)

# Standard per-category row limit, so that no category dominates training.
BALANCED_ROWS = 100_000
TABLE_NAME = "combined_interactions.parquet"


def read_category_folder(input_dir: Location) -> DataFrame:
    """Read all review and core tables in a directory into a common schema, keeping any extra columns.

    A category's core rows replace its reviews. They come from its own core table if there is one, and
    otherwise from the combined core table.
    """
    review_files = CategoryFiles(input_dir, "reviews")
    core_files = CategoryFiles(input_dir, "5core").found()
    dfs, combined_categories = [], set()
    if COMBINED in core_files and "category" in core_files[COMBINED].read().columns:
        combined_df = read_with_row_identity(core_files.pop(COMBINED))
        dfs, combined_categories = [
            combined_df.filter(~col("category").isin(list(core_files)))
        ], set(count_rows_per_category(combined_df))
    dfs += [read_with_category(category, path) for category, path in core_files.items()]
    for category, path in review_files.found().items():
        if category not in core_files and category not in combined_categories:
            missing_text_columns = {"title", "text"}.intersection(
                review_files.absent_fields(category)
            )
            dfs.append(read_with_category(category, path).drop(*missing_text_columns))
    if not dfs:
        raise FileNotFoundError(
            f"No <category>_reviews.parquet or <category>_5core.parquet in {input_dir}"
        )
    return union_all_columns([_conform_to_schema(df) for df in dfs])


def combine_tables(reviews: DataFrame, core: DataFrame) -> DataFrame:
    """Combine two multi-category tables as :func:`read_category_folder` does, but without extra columns.

    Both inputs must have row identity columns.
    """
    core_categories = checkpoint_with_stats(core.select("category").distinct())
    dfs = [core, lookup_join(reviews, core_categories, ["category"], "anti")]
    return union_all_columns(
        [
            _conform_to_schema(df).select("category", *REVIEW_FIELDS, *ROW_IDENTITY)
            for df in dfs
        ]
    )


def prepare(
    interactions: DataFrame,
    output: Location,
    max_per_category: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Balance the categories, index users and items, and write the table together with its id mappings.

    Indexes are assigned after sampling, so they are contiguous. Returns the written table.
    """
    sampled_df = sample_per_category(interactions, max_per_category, ROW_IDENTITY, seed)
    # The sample is read several times below, and is much cheaper to checkpoint than to recompute.
    training_df = (
        sampled_df
        if sampled_df is interactions
        else checkpoint_with_stats(sampled_df, columnar=True).frame
    ).drop(*ROW_IDENTITY)
    mappings = id_mappings(training_df)
    indexed_df = join_id_values(training_df, mappings, {"idx": "{side}_idx"})
    with output.publishing() as staging:
        (staging / TABLE_NAME).write(indexed_df)
        MappingStore(staging).create(mappings)
    table = (output / TABLE_NAME).read(indexed_df.schema)
    log.info(
        "Training data: %s", training_summary(table).collect()[0].asDict(recursive=True)
    )
    return table


def _conform_to_schema(df: DataFrame) -> DataFrame:
    """Harmonise the schema, put its fields first, and drop columns that only locate a row in its source."""
    return move_columns_first(
        harmonise_schema(df).drop("review_id", "line_id", "split"),
        "category",
        *REVIEW_FIELDS,
    )
