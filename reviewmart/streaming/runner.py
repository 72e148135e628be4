"""Shared streaming utilities: the file source, exactly-once sinks and query lifecycle management."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reviewmart.schemas import TABLES, to_ddl
from reviewmart.sources.batch_tables import AppendTable
from reviewmart.sources.files import Location

_BATCH_BYTES_PER_CORE = 1 << 30

# No job drops late rows, so state is never evicted and must be stored on disk rather than on the heap.
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that is ready to run. Restarting with the same ``folder`` resumes from its checkpoint."""

    writer: DataStreamWriter
    folder: Location
    result: Callable[[], DataFrame]

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (such as "1 minute") or with ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        defaults = dict(_STATE_DEFAULTS)
        sc = self.folder.spark.sparkContext
        if sc.master.startswith("local"):
            # Each partition opens its own state store, so in local mode more than one per core only adds overhead.
            defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
        with _session_defaults(self.folder.spark, defaults):
            return (
                self.writer.option(
                    "checkpointLocation", str(self.folder / "_checkpoint")
                )
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the stored result."""
        self.start().awaitTermination()
        return self.result()


def read_stream(
    source: Location, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet file or directory ``source`` with the declared schema of a standard table.

    By default, a backlog is processed in micro-batches whose size limit scales with the number of cores.
    """
    reader = source.spark.readStream.schema(to_ddl(TABLES[table_name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        num_cores = source.spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", num_cores * _BATCH_BYTES_PER_CORE)
    # The file source requires a directory or a glob, so turn the last path component into a glob.
    parent, slash, name = source.pattern.rpartition("/")
    return reader.parquet(f"{parent}{slash}{{{name}}}")


def build_table_sink_job(
    stream: DataFrame, table: AppendTable, folder: Location
) -> StreamJob:
    """Build a job that commits the new or updated rows of each micro-batch to ``table``."""
    return for_each_batch(
        stream,
        lambda batch_df, batch_id: commit_once(table, batch_df, batch_id),
        folder,
        table.read,
    )


def for_each_batch(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    folder: Location,
    read_result: Callable[[], DataFrame],
) -> StreamJob:
    """Build a job that calls ``write_batch`` with each micro-batch's new or updated rows and its batch ID."""
    return StreamJob(
        stream.writeStream.outputMode("update").foreachBatch(write_batch),
        folder,
        read_result,
    )


def commit_once(table: AppendTable, batch_df: DataFrame, batch_id: int) -> None:
    """Commit a micro-batch idempotently. An already committed batch is replayed only to rebuild streaming state."""
    if not table.commit(batch_df, batch_id):
        batch_df.write.format("noop").mode("append").save()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream, no matter how late they arrive.

    Streaming deduplication has no map-side step, so rows are first deduplicated within each Arrow batch.
    This limits skew: a heavily duplicated row cannot overload the single task that holds its state.
    """
    return stream.mapInArrow(_deduplicate_arrow_batches, stream.schema).dropDuplicates()


def _deduplicate_arrow_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


@contextmanager
def _session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` to unset session config keys. A streaming query copies them when it starts."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
