"""Readers for the standard tables in a data directory, each stored as ``<name>.parquet`` (a file or directory)."""

from pyspark.sql import DataFrame, SparkSession

from reviewmart.schemas import TABLES, to_ddl
from reviewmart.sources.files import Location

# Columns added by :func:`read_with_row_identity`.
ROW_IDENTITY = ("_file", "_row")

_MAX_LIST_ROWS = 100_000
# Spark does not split files into partitions smaller than this.
_MIN_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema."""
    return table_location(spark, data_dir, name).read(to_ddl(TABLES[name]))


def read_for_text_processing(
    spark: SparkSession, data_dir: str, name: str = "reviews"
) -> DataFrame:
    """Read a table with :func:`read_table` and apply :func:`repartition_if_small`."""
    return repartition_if_small(
        read_table(spark, data_dir, name), table_location(spark, data_dir, name)
    )


def repartition_if_small(df: DataFrame, source: Location) -> DataFrame:
    """Repartition ``df`` across all cores if its source is too small to yield one input split per core.

    Cleaning text costs far more than shuffling it. A large source keeps its input partitioning.
    """
    num_cores = source.spark.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if source.size() < num_cores * _MIN_SPLIT_BYTES
        else df
    )


def table_location(spark: SparkSession, data_dir: str, name: str) -> Location:
    """Return the location of a table in ``data_dir``."""
    return Location(spark, data_dir) / f"{name}.parquet"


def read_with_row_identity(table: Location, schema: str | None = None) -> DataFrame:
    """Read a Parquet table, adding the source file and row index to uniquely identify even duplicate rows.

    The file path starts at the table name. File names alone repeat across partition directories, and
    the identity must not depend on the table's parent path.
    """
    parent_pattern = f"^[^:/]+:(//[^/]*)?(/[^/]+){{{table.depth - 1}}}/"
    relative_path = f"regexp_replace(_metadata.file_path, '{parent_pattern}', '')"
    return table.read(schema).selectExpr(
        "*", f"{relative_path} AS _file", "_metadata.row_index AS _row"
    )


def configured_categories(
    spark: SparkSession, data_dir: str, core_only: bool = False
) -> list[str]:
    """Return the configured categories, optionally only those selected for core file ingestion."""
    config = read_table(spark, data_dir, "category_config")
    return _collect_bounded_list(
        config.filter("core_selected") if core_only else config, "category"
    )


def stop_word_list(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the configured stop words."""
    return _collect_bounded_list(read_table(spark, data_dir, "stop_words"), "word")


def _collect_bounded_list(df: DataFrame, column: str) -> list[str]:
    values = sorted(row[0] for row in df.select(column).take(_MAX_LIST_ROWS + 1))
    if len(values) > _MAX_LIST_ROWS:
        raise ValueError(
            f"A configuration table may list at most {_MAX_LIST_ROWS} values of {column}"
        )
    return values
