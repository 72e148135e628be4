"""Reliable checkpoints that collect table statistics during the write."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructType,
)

from reviewmart.session import ensure_checkpoint_dir, create_scratch_folder

# Fixed in-memory size of each column in a row, excluding variable-length data.
SLOT_BYTES = 8

_COLUMNAR_FROM_ROWS = 2_000_000


@dataclass(frozen=True)
class Measured:
    """A checkpointed table with its exact row count and its size in bytes."""

    frame: DataFrame
    rows: int
    size: int
    figures: Mapping[str, Any] = field(default_factory=dict)
    parts: Mapping[str, str] = field(default_factory=dict)

    def part(self, name: str) -> "Measured":
        """Return a named subset that was defined when the table was checkpointed."""
        return Measured(
            self.frame.filter(self.parts[name]),
            self.figures[f"{name}_rows"],
            self.figures[f"{name}_size"],
        )

    def select(self, *columns: str) -> "Measured":
        """Select or rename columns. The measured size stays valid as an upper bound."""
        return Measured(self.frame.selectExpr(*columns), self.rows, self.size)


def checkpoint_with_stats(
    frame: DataFrame,
    parts: Mapping[str, str] | None = None,
    *,
    expected_rows: int = 0,
    columnar: bool = False,
    bucketed_by: str | None = None,
    **metrics: str,
) -> Measured:
    """Materialise ``frame`` in the shared checkpoint directory, where it survives executor loss.

    The same pass collects the table's size, the size of each subset in ``parts`` (name to SQL
    predicate) and the named SQL aggregates in ``metrics``, so none of them triggers another job.
    The table is stored as Parquet if ``columnar`` is set or ``expected_rows`` is in the millions. Parquet
    is slower to open but smaller, and supports column pruning and predicate pushdown. Setting
    ``bucketed_by`` also writes Parquet, and allows joins on that column without shuffling the table.
    """
    spark, parts = frame.sparkSession, parts or {}
    row_bytes = _row_bytes(frame.schema)
    for name, condition in {"all": "true", **parts}.items():
        metrics[f"{name}_rows"] = f"count_if({condition})"
        metrics[f"{name}_size"] = f"coalesce(sum(IF({condition}, {row_bytes}, 0)), 0)"
    observation = Observation()
    observed = frame.observe(
        observation, *(expr(f"{sql} AS `{name}`") for name, sql in metrics.items())
    )

    if bucketed_by:
        checkpointed = _checkpoint_bucketed(observed, bucketed_by)
    elif columnar or expected_rows >= _COLUMNAR_FROM_ROWS:
        checkpointed = checkpoint_as_parquet(observed)
    else:
        ensure_checkpoint_dir(spark)
        checkpointed = observed.checkpoint()
    stats = observation.get
    return Measured(checkpointed, stats["all_rows"], stats["all_size"], stats, parts)


def checkpoint_as_parquet(
    frame: DataFrame, compression: str | None = None
) -> DataFrame:
    """Materialise ``frame`` as Parquet in the shared checkpoint directory, without collecting statistics."""
    path = f"{create_scratch_folder(frame.sparkSession)}/rows"
    frame.write.option("parquet.enable.dictionary", "false").parquet(
        path, compression=compression
    )
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def pin_partitions(scan: DataFrame) -> DataFrame:
    """Keep a file scan's partitioning stable across later jobs, without materialising it.

    Otherwise Spark recomputes file splits for each job, based on the number of cores available at the time.
    """
    spark = scan.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(scan._jdf.rdd(), scan._jdf.schema()), spark
    )


def _checkpoint_bucketed(frame: DataFrame, key: str) -> DataFrame:
    """Write a bucketed checkpoint. Bucketing requires a catalog table; it is dropped immediately, but the files remain."""
    spark = frame.sparkSession
    name = f"reviewmart_{uuid.uuid4().hex}"
    writer = frame.write.bucketBy(
        int(spark.conf.get("spark.sql.shuffle.partitions")), key
    )
    path = f"{create_scratch_folder(spark)}/rows"
    writer.option("parquet.enable.dictionary", "false").saveAsTable(
        name, "parquet", path=path
    )
    checkpointed = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return checkpointed


def _row_bytes(schema: StructType) -> str:
    """Build a SQL expression for a row's in-memory size in bytes: one slot per column plus variable-length data."""
    terms = [f"{SLOT_BYTES * (len(schema) + 1)}L"]
    for column in schema:
        name = f"`{column.name}`"
        data_type = column.dataType
        if isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            terms.append(f"{SLOT_BYTES} * coalesce(array_size({name}), 0)")
        elif isinstance(data_type, (StringType, BinaryType)) or not isinstance(
            data_type, AtomicType
        ):
            terms.append(f"coalesce(octet_length(string({name})), 0)")
    return " + ".join(terms)
