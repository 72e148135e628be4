"""Train, validation and test splits of exact size."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, struct, when

from reviewmart.operators.frames import aggregate, with_expressions, require_columns
from reviewmart.operators.ids import join_id_values, unpivot_ids, checkpoint_id_table
from reviewmart.operators.numbering import with_row_index
from reviewmart.operators.sampling import DEFAULT_SEED, seeded_hash

log = logging.getLogger(__name__)

SPLIT_NAMES = ("train", "val", "test")

# Null datetimes sort last. A time bucket spans 2**40 microseconds, about 13 days.
_EVENT_TIME_MICROS = f"coalesce(unix_micros(datetime), {2**63 - 1}L)"
_TIME_BUCKET = "shiftright(_moment, 40)"


@dataclass(frozen=True)
class SplitResult:
    """A DataFrame with a ``split`` label column, and the row count of each split."""

    frame: DataFrame
    sizes: dict[str, int]

    def part(self, name: str) -> DataFrame:
        """Return the "train", "val" or "test" rows without the ``split`` column."""
        if name not in SPLIT_NAMES:
            raise ValueError(f"A split is one of {SPLIT_NAMES}, not {name!r}")
        return self.frame.filter(f"split = '{name}'").drop("split")


def temporal_split(
    df: DataFrame,
    train_ratio: float = 0.8,
    val_ratio: float = 0.1,
    id_columns: Sequence[str] = ("review_id",),
) -> SplitResult:
    """Split rows chronologically by ``datetime`` (nulls last, ties broken by the unique ``id_columns``).

    Avoids a full sort or shuffle by finding only the two boundary keys, then labelling each row by
    comparing its sort key with them.
    """
    require_columns(df, ["datetime", *id_columns])
    train_fraction, val_fraction = _ratios_to_fractions(train_ratio, val_ratio)
    key_columns = [f"{_EVENT_TIME_MICROS} AS _moment", *id_columns]
    keys_df = df.selectExpr(*key_columns)
    bucket_counts = sorted(
        keys_df.selectExpr(f"{_TIME_BUCKET} AS period")
        .groupBy("period")
        .count()
        .collect()
    )
    total_count = sum(count for _, count in bucket_counts)
    train_end = math.floor(total_count * train_fraction)
    val_end = math.floor(total_count * (train_fraction + val_fraction))

    boundary_keys = _get_keys_at_ranks(
        keys_df, bucket_counts, {train_end, val_end} - {0}
    )
    sort_key = expr(f"struct({', '.join(key_columns)})")
    in_train, in_train_or_val = (
        sort_key <= boundary_keys[end] if end else lit(False)
        for end in (train_end, val_end)
    )
    labelled_df = df.withColumn(
        "split", when(in_train, "train").when(in_train_or_val, "val").otherwise("test")
    )
    return _build_split_result(
        "Temporal", labelled_df, train_end, val_end - train_end, total_count - val_end
    )


def stratified_split(
    df: DataFrame,
    train_ratio: float = 0.8,
    val_ratio: float = 0.1,
    id_columns: Sequence[str] = ("review_id",),
    seed: int = DEFAULT_SEED,
) -> SplitResult:
    """Split rows randomly, stratified by rating, preserving proportions to within one row.

    Rows are sorted by rating, then by a seeded hash. Systematic sampling selects the holdout rows,
    then the test rows from the holdout. This needs no per-rating quota and lets a dominant rating
    span multiple tasks.
    """
    require_columns(df, ["rating", *id_columns])
    train_fraction, val_fraction = _ratios_to_fractions(train_ratio, val_ratio)
    indexed = with_row_index(
        with_expressions(df, _draw=seeded_hash(id_columns, seed)),
        ["rating", "_draw", *id_columns],
        "_place",
    )
    total_count = indexed.rows
    holdout_count = math.ceil(total_count * (1 - train_fraction))
    test_count = (
        math.ceil(
            holdout_count * (1 - train_fraction - val_fraction) / (1 - train_fraction)
        )
        if holdout_count
        else 0
    )

    is_holdout_sql, holdout_index_sql = _systematic_sample_sql(
        "_place", holdout_count, total_count
    )
    is_test_sql, _ = _systematic_sample_sql(
        holdout_index_sql, test_count, holdout_count
    )
    labelled_df = with_expressions(
        indexed.frame,
        split=f"IF({is_holdout_sql}, IF({is_test_sql}, 'test', 'val'), 'train')",
    )
    return _build_split_result(
        "Random",
        labelled_df.drop("_draw", "_place"),
        total_count - holdout_count,
        holdout_count - test_count,
        test_count,
    )


def cold_start_report(labelled_df: DataFrame) -> DataFrame:
    """Count each split's cold-start users and items (those absent from 'train') and the rows that involve them."""
    membership_aggs = {
        f"in_{name}": f"bool_or(split = '{name}')" for name in SPLIT_NAMES
    }
    ids = checkpoint_id_table(
        aggregate(unpivot_ids(labelled_df, "split"), ["side", "id"], **membership_aggs)
    )
    memberships_sql = ", ".join(
        f"IF(in_{name}, '{name}', NULL)" for name in SPLIT_NAMES
    )
    id_counts_df = aggregate(
        ids.frame.selectExpr(
            "side", "in_train", f"explode(array({memberships_sql})) AS split"
        ),
        ["split"],
        unique_users="count_if(side = 'user')",
        unique_items="count_if(side = 'item')",
        cold_users="count_if(side = 'user' AND NOT in_train)",
        cold_items="count_if(side = 'item' AND NOT in_train)",
    )
    row_counts_df = aggregate(
        join_id_values(labelled_df, ids, {"in_train": "warm_{side}"}),
        ["split"],
        total_rows="count(*)",
        cold_rows="count_if(NOT warm_user OR NOT warm_item)",
        warm_rows="count_if(warm_user AND warm_item)",
    )
    columns = (
        "split",
        "total_rows",
        *id_counts_df.columns[1:],
        "cold_rows",
        "warm_rows",
    )
    return row_counts_df.join(id_counts_df, "split").select(*columns)


def _get_keys_at_ranks(
    keys_df: DataFrame, bucket_counts: Sequence[tuple[int, int]], ranks: set[int]
) -> dict[int, Column]:
    """Return the key at each one-based rank as a literal, sorting only the time buckets containing those ranks.

    The sort is still distributed because a single bucket, or timestamp, may hold much of the data.
    """
    rank_by_index, selected_buckets, preceding_rows, skipped_rows = {}, [], 0, 0
    for bucket, count in bucket_counts:
        if ranks_in_bucket := [
            rank for rank in ranks if preceding_rows < rank <= preceding_rows + count
        ]:
            selected_buckets.append(str(bucket))
            rank_by_index |= {rank - 1 - skipped_rows: rank for rank in ranks_in_bucket}
        else:
            skipped_rows += count
        preceding_rows += count
    if not selected_buckets:
        return {}
    candidates_df = with_row_index(
        keys_df.filter(f"{_TIME_BUCKET} IN ({', '.join(selected_buckets)})"),
        keys_df.columns,
        "_place",
    ).frame
    matched_rows = candidates_df.filter(
        f"_place IN ({', '.join(map(str, rank_by_index))})"
    ).collect()
    key_type = keys_df.schema.toNullable()
    return {
        rank_by_index[index]: struct(*map(lit, key)).cast(key_type)
        for *key, index in matched_rows
    }


def _systematic_sample_sql(
    index_sql: str, sample_size: int, total_count: int
) -> tuple[str, str]:
    """Return SQL for whether a zero-based index is in an evenly spaced sample, and for its index in that sample.

    Each row adds ``sample_size`` to a running sum and is selected if the sum reaches the next multiple of ``total_count``.
    """
    overflow_safe_type = (
        "BIGINT" if total_count * sample_size < 2**63 else "DECIMAL(19, 0)"
    )
    running_sum_sql = f"CAST({index_sql} AS {overflow_safe_type}) * {sample_size}L"
    modulus = max(total_count, 1)
    return (
        f"{running_sum_sql} % {modulus}L >= {total_count - sample_size}L",
        f"{running_sum_sql} DIV {modulus}L",
    )


def _ratios_to_fractions(
    train_ratio: float, val_ratio: float
) -> tuple[Fraction, Fraction]:
    """Validate the ratios and convert them to exact fractions to avoid floating-point error (0.7 + 0.1 < 0.8)."""
    train_fraction = Fraction(str(train_ratio))
    val_fraction = Fraction(str(val_ratio))
    if min(train_fraction, val_fraction) < 0 or train_fraction + val_fraction > 1:
        raise ValueError(
            f"The ratios {train_ratio} and {val_ratio} must not be negative or add up to more than 1"
        )
    return train_fraction, val_fraction


def _build_split_result(
    strategy: str, labelled_df: DataFrame, *sizes: int
) -> SplitResult:
    log.info("%s split: %d train, %d val, %d test", strategy, *sizes)
    return SplitResult(labelled_df, dict(zip(SPLIT_NAMES, sizes)))
