"""Single-writer Parquet tables written in numbered batches, with write cost proportional to the new data."""

import math
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reviewmart.operators.checkpoints import checkpoint_with_stats
from reviewmart.operators.frames import (
    with_expressions,
    first_per_group,
    create_report_df,
)
from reviewmart.sources.files import Location

_BATCH_PREFIX = "batch="
_ROWS_PER_SHARD = 250_000
# Number of hash slots. Each key hashes to one slot, and each shard covers a range of slots.
_SLOTS = 1 << 16


class AppendTable:
    """An append-only table of ``batch=<number>`` directories, each committed by an atomic rename.

    Batch 0 is the initial load and is never rewritten. Compaction is tiered: every ``merge_every``-th batch
    compacts the batches since the last compaction, every ``merge_every``-th compaction merges those results,
    and so on. The number of directories to read and of rewrites per row therefore grows logarithmically
    with the batch count. Superseded batches are moved to ``_replaced``.

    With ``shard_by``, each batch is hash-partitioned on that column into shards of bounded size, so that
    :meth:`read` can prune most of the table.
    """

    def __init__(
        self,
        folder: Location,
        schema: str,
        partition_by: Sequence[str] = (),
        *,
        shard_by: str | None = None,
        merge_every: int = 16,
    ) -> None:
        self.folder = folder
        self._schema = schema
        self._partition_by = partition_by
        self._shard_by = shard_by
        self._merge_every = merge_every

    def batches(self) -> list[int]:
        """Return the active batch numbers in ascending order, excluding those superseded by compaction."""
        active_batches = []
        for batch in reversed(self._listed()):
            if not active_batches or batch < self._first_within(active_batches[-1]):
                active_batches.append(batch)
        return active_batches[::-1]

    def require_started(self) -> None:
        """Raise ``FileNotFoundError`` if no batch has been committed."""
        if not self._listed():
            raise FileNotFoundError(f"No table has been started in {self.folder}")

    def next_batch(self) -> int:
        """Return the next batch number to commit."""
        return max(self._listed(), default=-1) + 1

    def commit(self, df: DataFrame, batch: int | None = None) -> bool:
        """Commit ``df`` as ``batch`` (default: the next one). Return False if that or a later batch already exists."""
        next_batch = self.next_batch()
        batch = next_batch if batch is None else batch
        if batch < next_batch:
            return False
        if batches_to_compact := [
            prior_batch
            for prior_batch in self.batches()
            if prior_batch >= self._first_within(batch)
        ]:
            existing_df = with_expressions(
                self._scan(batches_to_compact), _carried="true"
            )
            new_df = with_expressions(df, batch=f"{batch}L")
            df = self._merged(
                new_df.unionByName(existing_df, allowMissingColumns=True)
            ).drop("batch")
        with self.folder.staging() as staging:
            self._write(df, staging / "rows")
            (staging / "rows").move_to(self.folder / f"{_BATCH_PREFIX}{batch}")
        for superseded in set(self._listed()) - set(self.batches()):
            self.folder.retire(f"{_BATCH_PREFIX}{superseded}")
        return True

    def read(self, around: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to shards that may contain the ``shard_by`` values in ``around``.

        The returned DataFrame excludes later batches and must be consumed before the next compaction.
        """
        slots = (
            None
            if around is None
            else {row[0] for row in around.selectExpr(self._slot).distinct().collect()}
        )
        return self._current(self.batches(), slots).drop("batch", "_carried")

    def read_batch(self, batch: int) -> DataFrame:
        """Read the rows originally committed in ``batch``, which must be one of :meth:`batches`."""
        return self._scan([batch]).filter("_carried IS NULL").drop("batch", "_carried")

    def _current(
        self, batches: Sequence[int], slots: Collection[int] | None
    ) -> DataFrame:
        return self._scan(batches, slots)

    def _merged(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance")

    def _listed(self) -> list[int]:
        names = self.folder.names() if self.folder.exists() else []
        return sorted(
            int(name.removeprefix(_BATCH_PREFIX))
            for name in names
            if name.startswith(_BATCH_PREFIX)
        )

    def _first_within(self, batch: int) -> int:
        """Return the first batch number in the compaction range that ends at ``batch``."""
        span = 1
        while batch and batch % (span * self._merge_every) == 0:
            span *= self._merge_every
        return batch - span + 1

    @property
    def _slot(self) -> str:
        return f"int(pmod(xxhash64({self._shard_by}), {_SLOTS}))"

    def _write(self, df: DataFrame, target: Location) -> None:
        if not self._shard_by:
            target.write(df, *self._partition_by)
            return
        checkpoint = checkpoint_with_stats(df)
        num_shards = min(checkpoint.rows // _ROWS_PER_SHARD + 1, _SLOTS)
        slots_per_shard = math.ceil(_SLOTS / num_shards)
        shard_expr = f"int({self._slot} DIV {slots_per_shard})"
        sharded_df = with_expressions(
            checkpoint.frame,
            slots=f"concat({shard_expr} * {slots_per_shard}, 'to', ({shard_expr} + 1) * {slots_per_shard})",
        )
        target.write(
            sharded_df.repartitionById(num_shards, expr(shard_expr)),
            "slots",
            *self._partition_by,
        )

    def _scan(
        self, batches: Sequence[int], slots: Collection[int] | None = None
    ) -> DataFrame:
        def contains_requested_slot(shard: str) -> bool:
            return any(
                slot in slots
                for slot in range(*map(int, shard.removeprefix("slots=").split("to")))
            )

        folders = [self.folder / f"{_BATCH_PREFIX}{batch}" for batch in batches]
        if slots is not None:
            folders = [
                folder / shard
                for folder in folders
                for shard in folder.names()
                if contains_requested_slot(shard)
            ]
        schema = f"{self._schema}, _carried boolean, batch bigint"
        if not folders:
            return create_report_df(self.folder.spark, [], schema)
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*(folder.pattern for folder in folders)).drop("slots")


class KeyedTable(AppendTable):
    """An upsert table with one row per key. Batches contain only changed keys, and reads return the latest version."""

    def __init__(
        self,
        folder: Location,
        schema: str,
        key: Sequence[str],
        *,
        shard_by: str | None = None,
        merge_every: int = 16,
    ) -> None:
        super().__init__(folder, schema, shard_by=shard_by, merge_every=merge_every)
        self._key = list(key)

    def _current(
        self, batches: Sequence[int], slots: Collection[int] | None
    ) -> DataFrame:
        """Merge updates into the base batch on read. Only updates are ranked, as the base batch is usually the largest."""
        base_df = self._scan(batches[:1], slots)
        if len(batches) < 2:
            return base_df
        updates_df = self._scan(batches[1:], slots)
        unchanged_df = base_df.join(
            updates_df.select(*self._key), self._key, "anti"
        ).select(*base_df.columns)
        return unchanged_df.unionByName(self._merged(updates_df))

    def _merged(self, df: DataFrame) -> DataFrame:
        return first_per_group(df, self._key, "batch DESC")
