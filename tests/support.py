"""Test helpers for reading, writing and comparing small tables."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from reviewmart.schemas import TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_table_records(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_part(path: Path, table_name: str, rows: Sequence[dict]) -> None:
    """Write rows to one Parquet file using the table's schema in ``TABLES``. Missing columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in TABLES[table_name].items()}
    )
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(
    output_dir: Path, tables: Mapping[str, Sequence[dict]], num_parts: int = 3
) -> str:
    """Write each table in ``TABLES`` as a directory of Parquet part files. Omitted tables are written empty."""
    for name in TABLES:
        for part in range(num_parts):
            write_part(
                output_dir / f"{name}.parquet" / f"part-{part}.parquet",
                name,
                tables.get(name, [])[part::num_parts],
            )
    return str(output_dir)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with the standard tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(statement).to_arrow_table()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def select_columns(rows: Iterable[dict], columns: Iterable[str]) -> list[dict]:
    return [{name: row[name] for name in columns} for row in rows]


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: Iterable[dict]
) -> None:
    """Assert that rows match in any order. Floats use a tolerance for summation order, and NaN equals NaN."""
    actual_rows = sorted(
        collect_records(actual) if isinstance(actual, DataFrame) else actual,
        key=_sort_key,
    )
    expected_rows = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert _values_equal(left, right), f"\n     got {left}\nexpected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_stratified(rows: Sequence[dict]) -> None:
    """Assert that 20% of rows are held out, half of them as 'test', stratified by rating to within one row."""
    held_out_rows = [row for row in rows if row["split"] != "train"]
    test_rows = [row for row in held_out_rows if row["split"] == "test"]
    assert (len(held_out_rows), len(test_rows)) == (
        math.ceil(len(rows) / 5),
        math.ceil(len(held_out_rows) / 2),
    )
    for population, sample in ((rows, held_out_rows), (held_out_rows, test_rows)):
        sample_counts = Counter(row["rating"] for row in sample)
        for rating, count in Counter(row["rating"] for row in population).items():
            assert (
                abs(sample_counts[rating] - count * len(sample) / len(population)) < 1
            )


def _sort_key(row: dict) -> list[str]:
    def format_value(value: Any) -> str:
        if isinstance(value, float):
            return f"{value:.5f}"
        return str(value.timestamp()) if hasattr(value, "timestamp") else repr(value)

    return [
        format_value(row[name])
        for name in sorted(
            row, key=lambda name: (not name.endswith(("id", "asin", "category")), name)
        )
    ]


def _values_equal(left: Any, right: Any) -> bool:
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            _values_equal(left[name], right[name]) for name in left
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
