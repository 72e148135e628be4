"""Skew-aware joins between a large DataFrame and a keyed lookup table."""

import math
import re
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import AtomicType

from reviewmart.operators.checkpoints import Measured, checkpoint_with_stats
from reviewmart.operators.frames import aggregate, with_expressions

BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"
# Spark's 10 MiB default applies to estimates from compressed files; this limit applies to measured in-memory size.
DEFAULT_BROADCAST_BYTES = 64 << 20

_HASHED_BYTES_PER_TASK = 32 << 20
_KEY_SAMPLE_FRACTION = 0.01
# Hot keys are salted into buckets no larger than an average shuffle partition divided by this value.
_SPLITS_PER_PARTITION = 4


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes, or the default if unset. Negative disables broadcasting."""
    configured = spark.conf.get(BROADCAST_SETTING, None)
    if configured is None:
        return DEFAULT_BROADCAST_BYTES
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", configured.strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def fits_broadcast(table: Measured) -> bool:
    """Return whether the measured size of ``table`` is within :func:`get_broadcast_limit`."""
    return table.size <= get_broadcast_limit(table.frame.sparkSession)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def choose_shuffle_join_hint(df: DataFrame, table_bytes: int) -> str:
    """Choose a shuffle hash join, which avoids a sort, if a table partition fits in memory; otherwise sort-merge."""
    return (
        "shuffle_hash"
        if table_bytes / get_shuffle_partitions(df) <= _HASHED_BYTES_PER_TASK
        else "merge"
    )


def hash_join_partition_count(df: DataFrame, table_bytes: int) -> int:
    """Return the partition count needed to hash join a table of this size, at least the session's setting."""
    return max(
        get_shuffle_partitions(df), math.ceil(table_bytes / _HASHED_BYTES_PER_TASK)
    )


class HotKeys:
    """Skewed join keys that would overload a shuffle partition, detected lazily from a sample.

    Sampling only affects how rows are distributed across tasks, never the join result.
    """

    def __init__(self, df: DataFrame, on: Sequence[str]) -> None:
        self._rows = df
        self._on = list(on)

    @cached_property
    def salts(self) -> DataFrame | None:
        """The salt bucket count per hot key, or None if there are none. Has at most four rows per shuffle partition."""
        sample_df = self._rows.select(*self._on).sample(_KEY_SAMPLE_FRACTION, seed=0)
        key_counts = checkpoint_with_stats(
            aggregate(sample_df, self._on, _seen="count(*)"),
            total="sum(_seen)",
            largest="max(_seen)",
        )
        if not key_counts.rows:
            return None
        bucket_size = max(
            1,
            key_counts.figures["total"]
            // (_SPLITS_PER_PARTITION * get_shuffle_partitions(self._rows)),
        )
        if key_counts.figures["largest"] <= bucket_size:
            return None
        return key_counts.frame.filter(f"_seen > {bucket_size}").selectExpr(
            *self._on, f"int(ceil(_seen / {bucket_size})) AS _salts"
        )


def lookup_join(
    df: DataFrame,
    lookup: Measured,
    on: Sequence[str],
    how: str = "left",
    *,
    hot: HotKeys | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup`` (``how``: left, inner, semi or anti), handling key skew.

    A lookup table within the broadcast limit is broadcast, so ``df`` is not shuffled. A larger one
    uses a shuffle join, with each hot key (including null) salted across several tasks.
    Pass ``hot`` to sample keys from a cheaper DataFrame than ``df``, or to reuse a sample across joins.
    """
    if fits_broadcast(lookup):
        return _equi_join(df, broadcast(lookup.frame), on, how, null_safe)

    join_hint = choose_shuffle_join_hint(df, lookup.size)
    salt_counts_df = (hot or HotKeys(df, on)).salts
    if salt_counts_df is None:
        return _equi_join(df, lookup.frame.hint(join_hint), on, how, null_safe)

    def add_salt(input_df: DataFrame, salt_sql: str) -> DataFrame:
        joined_df = _equi_join(
            input_df, broadcast(salt_counts_df), on, "left", null_safe=True
        )
        return with_expressions(joined_df, _salt=salt_sql).drop("_salts")

    salted_df = add_salt(df, f"pmod({_salt_expression(df, on)}, coalesce(_salts, 1))")
    replicated_df = add_salt(
        lookup.frame, "explode(sequence(0, coalesce(_salts, 1) - 1))"
    )
    return _equi_join(
        salted_df, replicated_df.hint(join_hint), [*on, "_salt"], how, null_safe
    ).drop("_salt")


def filter_new_keys(
    candidates: Measured, existing_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the candidates whose key is not in ``existing_df``. Keys must be unique on both sides.

    If the candidate keys can be broadcast, a semi join prefilters ``existing_df`` to avoid shuffling all of it.
    """
    candidate_keys = candidates.select(*on)
    existing_keys_df = (
        lookup_join(existing_df.select(*on), candidate_keys, on, "semi")
        if fits_broadcast(candidate_keys)
        else existing_df.select(*on)
    )
    return _equi_join(candidates.frame, existing_keys_df, on, "anti", null_safe=False)


def _salt_expression(df: DataFrame, on: Sequence[str]) -> str:
    """Return SQL for a salt that varies across the rows of a key and is stable across task retries.

    Hashing the first two atomic non-key columns, usually ids, distributes the rows of one map task
    without reading their text columns. Adding the partition id distributes even identical rows.
    """
    non_key_columns = [
        field.name
        for field in df.schema
        if field.name not in on and isinstance(field.dataType, AtomicType)
    ]
    return " + ".join(
        [
            "bigint(spark_partition_id())",
            *(f"hash(`{name}`)" for name in non_key_columns[:2]),
        ]
    )


def _equi_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    """Join on identically named keys, keeping the left columns first and in their original order."""
    right_keys = {key: f"_right_{key}" for key in on}
    equality_op = "<=>" if null_safe else "="
    condition = " AND ".join(
        f"{key} {equality_op} {right_key}" for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), expr(condition), how).drop(
        *right_keys.values()
    )
