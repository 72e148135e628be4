"""Ingest the source's compact "5-core" files: ratings without text, provided in three splits."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from reviewmart.functions.values import parse_bigint
from reviewmart.operators.frames import aggregate, with_expressions, create_report_df
from reviewmart.operators.sampling import sample_per_category
from reviewmart.operators.statistics import density
from reviewmart.schemas import CORE_FIELDS, TABLES, to_ddl
from reviewmart.sources.category_files import CategoryFiles
from reviewmart.sources.failures import read_skipping_corrupt
from reviewmart.sources.files import Location
from reviewmart.sources.tables import ROW_IDENTITY, read_with_row_identity

log = logging.getLogger(__name__)

COMBINED = "combined"
COMBINED_NAME = f"{COMBINED}_5core.parquet"

_SPLITS = ("train", "valid", "test")
_STORED_FIELDS = {"category": "string", **CORE_FIELDS, "timestamp": "bigint"}


@dataclass(frozen=True)
class CoreIngestResult:
    """The written table and a report with one row of status and statistics per requested category."""

    table: DataFrame
    report: DataFrame


def read_core_splits(source: Location, categories: Sequence[str]) -> DataFrame:
    """Read the existing ``<category>/<split>.parquet`` files, adding ``category`` and ``split`` columns.

    A category with a corrupt file is reported and skipped.
    """

    def read_splits(names: Sequence[str]) -> list[DataFrame]:
        files = {
            (category, split): source / category / f"{split}.parquet"
            for category in names
            for split in _SPLITS
        }
        return [
            _read_core_columns(file).withColumns(
                {"category": lit(category), "split": lit(split)}
            )
            for (category, split), file in files.items()
            if file.exists()
        ]

    empty_df = create_report_df(
        source.spark,
        [],
        f"{to_ddl(TABLES['core_interactions'])}, _file string, _row bigint",
    )
    return reduce(
        DataFrame.unionByName,
        read_skipping_corrupt(categories, read_splits)[0] or [],
        empty_df,
    )


def ingest_core(
    splits: DataFrame,
    categories: Sequence[str],
    output: Location,
    max_per_category: int | None = None,
    combine: bool = False,
) -> CoreIngestResult:
    """Union each category's splits into ``<category>_5core.parquet``, or all categories into one table.

    Timestamps are cast to integers. A category with no rows or with a non-integer timestamp is reported
    and skipped. Ratings are unchanged. ``max_per_category`` requires row identity columns in ``splits``.
    """
    categories = list(dict.fromkeys(categories))
    typed_df = with_expressions(
        splits.filter(f"split IN {_SPLITS}"), timestamp=parse_bigint("timestamp")
    )
    statuses = _check_timestamps(typed_df, categories)
    valid_categories = [name for name in categories if statuses[name] == "ok"]
    valid_df = typed_df.filter(col("category").isin(valid_categories))
    sampled_df = sample_per_category(
        valid_df, max_per_category, ["split", *ROW_IDENTITY]
    ).select(*_STORED_FIELDS)

    with output.publishing() as staging:
        if combine and valid_categories:
            (staging / COMBINED_NAME).write(sampled_df)
        else:
            CategoryFiles(staging, "5core").write(sampled_df, valid_categories)
    if combine and valid_categories:
        table = (output / COMBINED_NAME).read(to_ddl(_STORED_FIELDS))
        log.info("Combined table: %s", density(table).collect()[0].asDict())
    else:
        table = CategoryFiles(output, "5core").read(
            valid_categories, to_ddl(_STORED_FIELDS)
        )
    return CoreIngestResult(table, _build_ingest_report(table, statuses))


def _read_core_columns(file: Location) -> DataFrame:
    """Read the core schema's columns as strings. A file may store some as numeric types or omit them."""
    file_dtypes = dict(file.read().dtypes)
    df = read_with_row_identity(
        file,
        to_ddl(
            {name: file_dtypes.get(name, dtype) for name, dtype in CORE_FIELDS.items()}
        ),
    )
    return with_expressions(
        df, **{name: f"CAST({name} AS {dtype})" for name, dtype in CORE_FIELDS.items()}
    )


def _check_timestamps(typed_df: DataFrame, categories: Sequence[str]) -> dict[str, str]:
    requested_df = typed_df.filter(col("category").isin(categories))
    status_expr = "IF(bool_or(timestamp IS NULL), 'bad_timestamp', 'ok')"
    observed_statuses = dict(
        aggregate(requested_df, ["category"], status=status_expr).collect()
    )
    statuses = {name: observed_statuses.get(name, "missing") for name in categories}
    for name in categories:
        if statuses[name] != "ok":
            log.error("Skipped the core files of %s: %s", name, statuses[name])
    return statuses


def _build_ingest_report(table: DataFrame, statuses: dict[str, str]) -> DataFrame:
    stats_df = density(table, ["category"])
    stats_by_category = {row.category: row for row in stats_df.collect()}
    total = sum(row.total_interactions for row in stats_by_category.values())
    log.info("Ingested %d interactions in %d categories", total, len(stats_by_category))

    null_stats = (None,) * len(stats_df.columns)
    rows = [
        (name, status, *stats_by_category.get(name, null_stats)[1:])
        for name, status in statuses.items()
    ]
    schema = to_ddl({"category": "string", "status": "string", **dict(stats_df.dtypes)})
    return create_report_df(table.sparkSession, rows, schema)
