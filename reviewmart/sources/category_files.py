"""Read and write per-category Parquet tables named ``<category>_<kind>.parquet``.

The kinds are "reviews", "meta" and "5core". A table may be a single file or a directory of part files.
"""

import json
import re
from collections import Counter
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, expr, lit

from reviewmart.operators.frames import (
    with_expressions,
    move_columns_first,
    create_report_df,
    require_columns,
    union_all_columns,
)
from reviewmart.operators.numbering import with_global_sequence
from reviewmart.schemas import META_FIELDS, REVIEW_FIELDS
from reviewmart.sources.files import SUCCESS_MARKER, Location
from reviewmart.sources.tables import ROW_IDENTITY, read_with_row_identity

# Characters that would hide a table from Spark or allow path traversal, plus the escape character itself.
_UNSAFE_NAME_PATTERN = re.compile(r"^[_.]|[%/:\\\x00-\x1f]")
_MISSING_FIELDS_FILE = "_absent_fields.json"
# Index column that pandas writes to Parquet by default.
_PANDAS_INDEX = "__index_level_0__"


class CategoryFiles:
    """Reader and writer for a directory's per-category tables of a given kind."""

    def __init__(self, folder: Location, kind: str) -> None:
        self._folder = folder
        self._suffix = f"_{kind}.parquet"

    def location(self, category: str) -> Location:
        """Return the category's table location, which may not exist yet. Unsafe characters are percent-encoded."""
        return self._folder / _UNSAFE_NAME_PATTERN.sub(
            lambda match: f"%{ord(match[0]):02X}", category + self._suffix
        )

    def found(self) -> dict[str, Location]:
        """Return the locations of existing tables, keyed by category in sorted order."""
        names = self._folder.names() if self._folder.exists() else []
        tables = {unquote(name): self._folder / name for name in names}
        return {
            name.removesuffix(self._suffix): location
            for name, location in sorted(tables.items())
            if name.endswith(self._suffix)
        }

    def read(self, categories: Sequence[str], schema: str) -> DataFrame:
        """Read tables created by :meth:`write` in a single scan. They already include a ``category`` column."""
        if not categories:
            return create_report_df(self._folder.spark, [], schema)
        return self._folder.spark.read.schema(schema).parquet(
            *(self.location(name).pattern for name in categories)
        )

    def write(self, df: DataFrame, categories: Sequence[str]) -> None:
        """Write a new table for each of ``categories``, including empty ones, in one job without a shuffle."""
        if not categories:
            return
        category_index_col = array_position(lit(list(categories)), expr("category"))
        with self._folder.staging() as staging:
            (staging / "slots").write(df.withColumn("slot", category_index_col), "slot")
            for index, category in enumerate(categories, start=1):
                partition_dir = staging / "slots" / f"slot={index}"
                if partition_dir.exists():
                    (partition_dir / SUCCESS_MARKER).write_text("")
                else:
                    partition_dir.write(df.limit(0))
                partition_dir.move_to(self.location(category))

    def note_absent_fields(self, category: str, fields: Sequence[str]) -> None:
        """Write a sidecar file listing columns that are in the table's schema but missing from its source."""
        if fields:
            (self.location(category) / _MISSING_FIELDS_FILE).write_text(
                json.dumps(list(fields))
            )

    def absent_fields(self, category: str) -> list[str]:
        """Return the columns recorded by :meth:`note_absent_fields`, or an empty list."""
        sidecar_file = self.location(category) / _MISSING_FIELDS_FILE
        return json.loads(sidecar_file.read_text()) if sidecar_file.exists() else []


def read_with_category(category: str, location: Location) -> DataFrame:
    """Read all data columns of a table from any writer, adding ``category`` and row identity columns."""
    return (
        read_with_row_identity(location)
        .drop(_PANDAS_INDEX)
        .withColumn("category", lit(category))
    )


def read_reviews(folder: Location, required_columns: Sequence[str] = ()) -> DataFrame:
    """Read all review tables in ``folder``, casting declared fields and passing extra columns through.

    Existing ``review_id`` values are preserved. Tables without that column get sequential IDs starting
    after the maximum existing ID, ordered by category and then by source row order.
    """
    tables = CategoryFiles(folder, "reviews").found()
    if not tables:
        raise FileNotFoundError(f"No <category>_reviews.parquet in {folder}")
    dfs_with_ids, dfs_without_ids = [], []
    for category, location in tables.items():
        df = read_with_category(category, location)
        require_columns(df, required_columns)
        df = _cast_to_schema(df, REVIEW_FIELDS)
        if "review_id" in df.columns:
            dfs_with_ids.append(df)
        elif "line_id" in df.columns:
            dfs_without_ids.append(
                with_expressions(df, _file="''", _row="line_id").drop("line_id")
            )
        else:
            dfs_without_ids.append(df)
    if dfs_without_ids:
        max_id = (
            union_all_columns(dfs_with_ids)
            .selectExpr("max(try_cast(review_id AS BIGINT))")
            .first()[0]
            if dfs_with_ids
            else 0
        )
        numbered_df = with_global_sequence(
            union_all_columns(dfs_without_ids),
            ["category", "_file"],
            "_row",
            "review_id",
        ).frame
        dfs_with_ids.append(
            with_expressions(numbered_df, review_id=f"review_id + {max_id or 0}")
        )
    return move_columns_first(
        union_all_columns(dfs_with_ids).drop(*ROW_IDENTITY),
        "review_id",
        "category",
        *REVIEW_FIELDS,
    )


def read_metadata(folder: Location) -> DataFrame | None:
    """Read the declared fields from all metadata tables in ``folder``. Return ``None`` if there are no tables."""
    tables = CategoryFiles(folder, "meta").found()
    typed_dfs = [
        _cast_to_schema(read_with_category(*entry), META_FIELDS)
        for entry in tables.items()
    ]
    return (
        union_all_columns([df.select("category", *META_FIELDS) for df in typed_dfs])
        if typed_dfs
        else None
    )


def count_rows_per_category(df: DataFrame) -> Counter[str]:
    """Count rows per category for job reports."""
    return Counter(dict(df.groupBy("category").count().collect()))


def _cast_to_schema(df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    source_exprs = {name: name if name in df.columns else "NULL" for name in fields}
    return with_expressions(
        df,
        **{
            name: f"try_cast({source_exprs[name]} AS {dtype})"
            for name, dtype in fields.items()
        },
    )
