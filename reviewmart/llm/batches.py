"""Helpers for passing texts to vectorised code in chunks of bounded size."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reviewmart.llm.words import utf8_bytes

# Vectorised code uses about 50 times its input size in memory, and is fastest when that fits in the CPU cache.
CHUNK_BYTES = 1 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_BYTES_PER_ROW = 128
_ROWS_PER_AGGREGATION = 1 << 20


def sanitise_text(column: str = "text") -> Column:
    """Convert the column to valid UTF-8, keeping its name and replacing null with an empty string."""
    return coalesce(make_valid_utf8(F.col(column).cast("string")), lit("")).alias(
        column
    )


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit the session's Arrow batches to 4 MiB unless a limit is already set, and return ``df`` unchanged.

    Spark defaults to 64 MiB, and each task holds several copies of a batch, all off-heap.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return df


def select_texts(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``columns`` and the result of :func:`sanitise_text`, ready to be sent to Python workers."""
    return limit_arrow_batch_size(df).select(*columns, sanitise_text())


def chunk_slices(texts: pa.Array, target_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return consecutive slices of similar byte size. Texts are never split, so a slice may exceed ``target_bytes``."""
    cumulative_bytes = utf8_bytes(texts)[1] + _BYTES_PER_ROW * np.arange(len(texts) + 1)
    chunk_ids = (
        cumulative_bytes[:-1]
        * math.ceil(cumulative_bytes[-1] / target_bytes)
        // max(cumulative_bytes[-1], 1)
    )
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(texts)])]


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's rows in chunks, applying :func:`chunk_slices` to the ``text`` column."""
    return (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in chunk_slices(batch["text"])
    )


def rebatch(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's rows in batches of about ``target_bytes``, regardless of the input batch size."""
    buffer = []

    def flush() -> pa.RecordBatch:
        batch = pa.concat_batches(buffer)
        buffer.clear()
        return batch

    for chunk in iter_chunks(batches):
        buffer.append(chunk)
        if sum(buffered_chunk.nbytes for buffered_chunk in buffer) >= target_bytes:
            yield flush()
    if buffer:
        yield flush()


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield a partition's rows as dictionaries. Intended for rows that each pack many values."""
    return (row for batch in batches for row in batch.to_pylist())


def with_text_annotations(
    df: DataFrame, annotate: Callable[[pa.Array], Sequence], schema_ddl: str
) -> DataFrame:
    """Add the columns in ``schema_ddl``, computed by ``annotate`` on each chunk of :func:`sanitise_text` output.

    Only the text column is sent to Python. Existing columns with the same names are replaced.
    """
    schema = StructType.fromDDL(schema_ddl)
    struct = pa.struct(to_arrow_schema(schema))

    @arrow_udf(schema)
    def annotate_udf(texts: pa.Array) -> pa.Array:
        results = [pa.array([], struct)]
        for chunk in chunk_slices(texts):
            values = [
                pa.array(col, field.type)
                for col, field in zip(annotate(texts[chunk]), struct, strict=True)
            ]
            results.append(pa.StructArray.from_arrays(values, fields=list(struct)))
        return pa.concat_arrays(results)

    # Filters on the new columns cannot be pushed below a generator, so they never re-evaluate the UDF.
    annotations = inline(array(annotate_udf(sanitise_text())))
    return limit_arrow_batch_size(df).select(
        *columns_except(df, schema.names), annotations
    )


def columns_except(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the quoted column names of ``df``, excluding ``names`` case-insensitively as Spark does."""
    excluded = {name.lower() for name in names}
    return [
        "`" + name.replace("`", "``") + "`"
        for name in df.columns
        if name.lower() not in excluded
    ]


def partial_sums(
    tables: Iterable[pa.Table], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Sum the non-key columns by ``keys``, a bounded number of rows at a time. Spark does the final aggregation."""

    def sum_by_keys(table: pa.Table) -> list[pa.RecordBatch]:
        sum_cols = [name for name in table.column_names if name not in keys]
        sums = table.group_by(keys, use_threads=False).aggregate(
            [(name, "sum") for name in sum_cols]
        )
        return (
            sums.rename_columns({f"{name}_sum": name for name in sum_cols})
            .select(table.column_names)
            .to_batches()
        )

    buffer = []
    for table in tables:
        buffer.append(table)
        if sum(map(len, buffer)) >= _ROWS_PER_AGGREGATION:
            yield from sum_by_keys(pa.concat_tables(buffer))
            buffer.clear()
    if buffer:
        yield from sum_by_keys(pa.concat_tables(buffer))


def task_count(df: DataFrame, total_size: int, max_per_task: int) -> int:
    """Return the number of tasks needed to keep each within ``max_per_task`` while using every core."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_size / max_per_task),
    )


def iter_broadcast_parts(
    materialised_df: DataFrame, key: str, total_size: int, target_size: int
) -> Iterator[pa.Table]:
    """Collect a table of ``total_size`` in hash partitions of about ``target_size``, to broadcast one at a time."""
    num_partitions = math.ceil(total_size / target_size)
    for partition_id in range(num_partitions):
        table = materialised_df.where(
            pmod(xxhash64(key), lit(num_partitions)) == partition_id
        ).toArrow()
        if len(table):
            yield table
