"""DataFrame helpers shared by the operators."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType


def aggregate(
    frame: DataFrame, group_keys: Sequence[str], /, **aggregations: str
) -> DataFrame:
    """Group by ``group_keys`` and compute one column per named SQL aggregate."""
    return frame.groupBy(*group_keys).agg(
        *(expr(f"{sql} AS `{name}`") for name, sql in aggregations.items())
    )


def with_expressions(frame: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace one column per named SQL expression."""
    return frame.withColumns({name: expr(sql) for name, sql in expressions.items()})


def prevent_recomputation(expression: Column) -> Column:
    """Wrap an expensive expression in a generator so that predicate pushdown cannot duplicate it.

    Spark pushes a filter below a projection by inlining the projected expression into each of the
    filter's predicates. It cannot push the filter below a generator. The value is unchanged.
    """
    return explode(array(expression))


def top_per_group(
    frame: DataFrame,
    group_keys: Sequence[str],
    order_by: str,
    limit: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_column``.

    Spark also applies limits of up to 1,000 on the map side, so each task shuffles at most
    ``limit`` rows per group, regardless of group size.
    """
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(group_keys)} ORDER BY {order_by})"
    )
    return with_expressions(frame, **{rank_column: row_number}).where(
        f"{rank_column} <= {limit}"
    )


def first_per_group(
    frame: DataFrame, group_keys: Sequence[str], order_by: str
) -> DataFrame:
    """Return the first row of each group. Null keys are treated as equal."""
    return top_per_group(frame, group_keys, order_by, 1, "_rank").drop("_rank")


def union_all_columns(frames: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null.

    Conflicting column types are promoted to the widest type if all are numeric, and cast to string otherwise.
    """
    types_by_column = defaultdict(list)
    for field in (field for frame in frames for field in frame.schema):
        types_by_column[field.name.lower()].append(field.dataType)
    conflicting_columns = {
        name
        for name, data_types in types_by_column.items()
        if len({data_type.simpleString() for data_type in data_types}) > 1
        and not all(isinstance(data_type, NumericType) for data_type in data_types)
    }

    def align_types(frame: DataFrame) -> DataFrame:
        return with_expressions(
            frame,
            **{
                name: f"string({quote_identifier(name)})"
                for name in frame.columns
                if name.lower() in conflicting_columns
            },
        )

    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(align_types, frames),
    )


def move_columns_first(frame: DataFrame, *columns: str) -> DataFrame:
    """Move ``columns`` to the front, preserving the order of the remaining columns."""
    return frame.selectExpr(*columns, f"* EXCEPT ({', '.join(columns)})")


def quote_identifier(column: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + column.replace("`", "``") + "`"


def require_columns(frame: DataFrame, columns: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any of ``columns`` that are missing from ``frame``."""
    if missing := [name for name in columns if name not in frame.columns]:
        raise ValueError(f"The input lacks required columns: {', '.join(missing)}")


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from job report rows, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
