"""Global row numbering without an unpartitioned window, which would move all rows to a single task."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame

from reviewmart.functions.values import collection_literal
from reviewmart.operators.checkpoints import Measured, checkpoint_with_stats
from reviewmart.operators.frames import aggregate, with_expressions
from reviewmart.operators.joins import lookup_join

# monotonically_increasing_id() is the partition id times this stride, plus the row's index in the partition.
_PARTITION_STRIDE = 1 << 33


class SequencedRows(NamedTuple):
    """A DataFrame with a global sequence column, and its highest sequence number."""

    frame: DataFrame
    last: int


def with_row_index(
    df: DataFrame,
    order_by: Sequence[str],
    output_column: str,
    parts: Mapping[str, str] | None = None,
) -> Measured:
    """Add ``output_column``, a contiguous zero-based row index ordered by ``order_by``.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the sizes of
    the preceding partitions. ``order_by`` should identify rows uniquely to keep partitions balanced.
    """
    sorted_df = with_expressions(
        df.orderBy(*order_by), **{output_column: "monotonically_increasing_id()"}
    )
    indexed = checkpoint_with_stats(
        sorted_df, parts, columnar=True, last=f"max({output_column})"
    )
    if indexed.figures["last"] in (None, indexed.rows - 1):
        # All rows are in the first partition, so no offsets are needed.
        return indexed

    partition_id_sql = f"int({output_column} DIV {_PARTITION_STRIDE})"
    partition_sizes = dict(
        indexed.frame.selectExpr(f"{partition_id_sql} AS number")
        .groupBy("number")
        .count()
        .collect()
    )
    offsets = accumulate(
        (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(max(partition_sizes))
        ),
        initial=0,
    )
    offset_sql = (
        f"{collection_literal(list(offsets), 'array<bigint>')}[{partition_id_sql}]"
    )
    return replace(
        indexed,
        frame=with_expressions(
            indexed.frame,
            **{output_column: f"{offset_sql} + {output_column} % {_PARTITION_STRIDE}"},
        ),
    )


def with_global_sequence(
    df: DataFrame,
    block_columns: Sequence[str],
    position_column: str,
    output_column: str,
) -> SequencedRows:
    """Convert ``position_column``, unique only within a block, to a one-based global sequence in ``output_column``.

    Blocks are files or file splits, concatenated in sorted order. The window processes only one
    summary row per block; the input rows are not sorted.
    """
    block_ranges_df = aggregate(
        df, block_columns, low=f"min({position_column})", high=f"max({position_column})"
    )
    offset_sql = f"sum(high - low + 1) OVER (ORDER BY {', '.join(block_columns)}) - high AS _shift"
    offsets = checkpoint_with_stats(
        block_ranges_df.selectExpr(*block_columns, "high", offset_sql),
        last="coalesce(max(high + _shift), 0)",
    )
    joined_df = lookup_join(
        df, offsets.select(*block_columns, "_shift"), block_columns, "inner"
    )
    return SequencedRows(
        with_expressions(
            joined_df, **{output_column: f"{position_column} + _shift"}
        ).drop("_shift"),
        offsets.figures["last"],
    )


def with_review_ids(reviews: DataFrame) -> DataFrame:
    """Add a unique ``review_id`` in ingestion order, unless the column already exists.

    Rows ingested from an export are ordered by (category, line_id); others follow the DataFrame's order.
    """
    if "review_id" in reviews.columns:
        return reviews
    if {"category", "line_id"} <= set(reviews.columns):
        return with_global_sequence(reviews, ["category"], "line_id", "review_id").frame
    return checkpoint_with_stats(
        with_expressions(reviews, review_id="monotonically_increasing_id()")
    ).frame
