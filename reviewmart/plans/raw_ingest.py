"""Ingest the raw export into typed review and metadata tables, one of each per category."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from reviewmart.operators.frames import create_report_df
from reviewmart.sources.category_files import count_rows_per_category
from reviewmart.sources.export import Export
from reviewmart.sources.files import Location
from reviewmart.sources.landing import Landing, read_landed

log = logging.getLogger(__name__)

_STATUSES_BY_SEVERITY = ("missing", "broken", "ok")


def ingest_raw(
    export: Export,
    categories: Sequence[str],
    output: Location,
    sample_size: int | None = None,
    *,
    validate: bool = False,
    keep_further: bool = False,
) -> DataFrame:
    """Write ``<category>_reviews.parquet`` and ``<category>_meta.parquet``, and report on each category.

    A category is written only if both its files are there and neither has a broken line; its
    failure does not touch the others. ``sample_size`` caps the reviews, never the metadata.
    ``validate`` logs the reviews' quality findings, and ``keep_further`` stores their undeclared fields.
    """
    categories = list(dict.fromkeys(categories))
    with output.publishing() as staging:
        reviews = Landing(export, "reviews", categories, staging, keep_further)
        metadata = Landing(export, "meta", categories, staging)
        statuses = {
            name: min(
                reviews.status(name),
                metadata.status(name),
                key=_STATUSES_BY_SEVERITY.index,
            )
            for name in categories
        }
        valid_categories = [name for name in categories if statuses[name] == "ok"]
        metadata.keep(valid_categories)
        if validate:
            reviews.warn_about_findings(valid_categories)
        if sample_size:
            reviews.keep_sample(valid_categories, sample_size)
        else:
            reviews.keep(valid_categories)

    malformed_counts = reviews.broken_lines + metadata.broken_lines
    reviews_written = count_rows_per_category(
        read_landed(output, "reviews", valid_categories)
    )
    items_written = count_rows_per_category(
        read_landed(output, "meta", valid_categories)
    )
    for name in categories:
        if name in valid_categories:
            log.info(
                "Landed %s: %d reviews, %d items",
                name,
                reviews_written[name],
                items_written[name],
            )
        else:
            log.error(
                "Skipped %s: a file is %s (%d broken lines)",
                name,
                statuses[name],
                malformed_counts[name],
            )
    return create_report_df(
        output.spark,
        [
            (
                name,
                statuses[name],
                reviews_written[name],
                items_written[name],
                malformed_counts[name],
            )
            for name in categories
        ],
        "category string, status string, reviews_written bigint, items_written bigint, broken_lines bigint",
    )
