"""Readers for the raw JSON Lines export: ``raw_review_<category>.jsonl`` and ``raw_meta_<category>.jsonl``."""

import logging
import math
import re
from collections.abc import Sequence
from functools import cached_property, reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id

from reviewmart.operators.checkpoints import pin_partitions
from reviewmart.operators.frames import with_expressions
from reviewmart.operators.numbering import with_global_sequence
from reviewmart.sources.failures import STORAGE_ERRORS
from reviewmart.sources.files import Location

log = logging.getLogger(__name__)

PREFIXES = {"reviews": "raw_review_", "meta": "raw_meta_"}

_EXTENSION = ".jsonl"
_GZIP_EXTENSION = ".gz"
_LINES_PER_TASK = 250_000


class Export(Protocol):
    """Interface for listing export files and reading their lines."""

    @property
    def file_names(self) -> Sequence[str]:
        """Names of all review and metadata files. May also include unrelated files."""

    def lines(self, file_names: Sequence[str]) -> DataFrame:
        """Return ``line_id``, ``file_name`` and ``line`` for every line in the given files."""


class FolderExport:
    """An export backed by a directory. Each file may be gzipped or stored as a directory of part files."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = Location(spark, folder)

    @cached_property
    def _stored_names(self) -> dict[str, str]:
        return {
            name.removesuffix(_GZIP_EXTENSION): name for name in self._folder.names()
        }

    @property
    def file_names(self) -> Sequence[str]:
        return list(self._stored_names)

    def lines(self, file_names: Sequence[str]) -> DataFrame:
        """Read lines and number them by file name and position, regardless of how Spark splits the files.

        The first pass only counts the lines in each split. Gzip files are not splittable, so if any input
        is gzipped, the lines are repartitioned into contiguous ranges for parallel parsing.
        """
        file_dfs = [
            self._folder.spark.read.text(
                (self._folder / self._stored_names[name]).pattern
            )
            .selectExpr(
                "binary(value) AS line",
                "_metadata.file_path AS part",
                "_metadata.file_block_start AS start",
            )
            .withColumn("file_name", lit(name))
            for name in file_names
        ]
        pinned_df = pin_partitions(
            reduce(DataFrame.union, file_dfs).withColumn(
                "place", monotonically_increasing_id()
            )
        )
        numbered_df, line_count = with_global_sequence(
            pinned_df, ["file_name", "part", "start"], "place", "line_id"
        )
        lines_df = numbered_df.selectExpr(
            "line_id", "file_name", "string(line) AS line"
        )
        if not line_count or not any(
            path.endswith(_GZIP_EXTENSION)
            for df in file_dfs
            for path in df.inputFiles()
        ):
            return lines_df
        num_partitions = max(
            self._folder.spark.sparkContext.defaultParallelism,
            math.ceil(line_count / _LINES_PER_TASK),
        )
        return lines_df.repartitionById(
            num_partitions,
            expr(f"int((line_id - 1) DIV {math.ceil(line_count / num_partitions)})"),
        )


class TableExport:
    """An export backed by a single table of raw lines."""

    def __init__(self, source_lines: DataFrame) -> None:
        self._lines = source_lines

    @cached_property
    def file_names(self) -> Sequence[str]:
        file_names_df = self._lines.select("file_name").filter(
            col("file_name").rlike("|".join(map(_name_pattern, PREFIXES)))
        )
        return sorted(row.file_name for row in file_names_df.distinct().collect())

    def lines(self, file_names: Sequence[str]) -> DataFrame:
        return self._lines.filter(col("file_name").isin(list(file_names)))


def file_name(data_type: str, category: str) -> str:
    """Return the export file name for a data type ("reviews" or "meta") and category."""
    return f"{PREFIXES[data_type]}{category}{_EXTENSION}"


def with_category(lines_df: DataFrame, data_type: str) -> DataFrame:
    """Filter lines to files of ``data_type`` and add a ``category`` column extracted from the file name."""
    pattern = f"r'{_name_pattern(data_type)}'"
    return with_expressions(
        lines_df.filter(f"file_name RLIKE {pattern}"),
        category=f"regexp_extract(file_name, {pattern})",
    )


def try_list_files(export: Export) -> Sequence[str] | None:
    """List the export's file names. On a storage error, log it and return ``None``."""
    try:
        return export.file_names
    except STORAGE_ERRORS as error:
        log.error("Cannot list the export: %r", error)
        return None


def available_categories(export: Export, configured: Sequence[str]) -> list[str]:
    """Return the sorted categories that have a review file, falling back to ``configured`` if listing fails."""
    names = try_list_files(export)
    if names is None:
        return sorted(configured)
    matches = (re.match(_name_pattern("reviews"), name) for name in names)
    return sorted(match[1] for match in matches if match and match[1])


def _name_pattern(data_type: str) -> str:
    """Build a Java- and Python-compatible regex for a data type's file names. Group 1 captures the category."""
    return rf"(?s)\A{PREFIXES[data_type]}(.*){re.escape(_EXTENSION)}(?!.)"
