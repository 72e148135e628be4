"""Pairwise comparison within groups, tiled to bound task size and avoid materialising a row per pair."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reviewmart.llm.arrays import lengths_to_offsets, concat_ranges
from reviewmart.operators.checkpoints import checkpoint_with_stats
from reviewmart.operators.frames import aggregate, with_expressions
from reviewmart.operators.joins import lookup_join, get_shuffle_partitions

TILE = ("tile_row", "tile_column")

# Elements shared by more than this fraction of all pairs are cheaper to count with a matrix product.
_DENSITY_THRESHOLD = 1 / 512
_CELLS_PER_STEP = 1 << 21


def assign_tiles(
    members: DataFrame,
    group_keys: Sequence[str],
    member_column: str,
    capacity: int,
    weight: str = "1",
    probing: str = "true",
) -> DataFrame:
    """Replicate each group's members across tiles so that every probe-target pair occurs in exactly one tile.

    Adds the ``TILE`` columns, ``is_probe`` and ``is_target``. Each tile's probes and targets are each limited
    to a total weight of roughly ``capacity``. A group within that limit forms one tile and is not replicated.
    ``weight`` is a SQL expression and ``probing`` is a SQL predicate that selects the probes; every member
    is a target. Members are distributed across tiles by a hash of ``member_column``.
    """
    grid_sizes = aggregate(
        members,
        group_keys,
        _rows=f"int(ceil(sum(IF({probing}, {weight}, 0)) / {capacity}))",
        _columns=f"int(ceil(sum({weight}) / {capacity}))",
    )
    with_grid = lookup_join(
        members, checkpoint_with_stats(grid_sizes.filter("_columns > 1")), group_keys
    )
    with_grid = with_expressions(
        with_grid, _rows="greatest(_rows, 1)", _columns="greatest(_columns, 1)"
    )
    assigned = with_expressions(
        with_grid,
        _row=f"IF({probing}, pmod(hash({member_column}), _rows), -1)",
        _column=f"pmod(hash({member_column}), _columns)",
    )
    target_tiles = "transform(sequence(0, _rows - 1), i -> struct(i AS tile_row, _column AS tile_column))"
    probe_tiles = "transform(sequence(0, _columns - 1), i -> struct(_row AS tile_row, i AS tile_column))"
    replicated = assigned.selectExpr(
        "*",
        f"inline(IF(_row < 0, {target_tiles}, array_union({target_tiles}, {probe_tiles})))",
    )
    flagged = with_expressions(
        replicated, is_probe="tile_row = _row", is_target="tile_column = _column"
    )
    return flagged.select(*members.columns, *TILE, "is_probe", "is_target")


def map_tiles(
    tiled: DataFrame,
    group_keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each tile. Tiles are compute-heavy for their size, so Spark must not coalesce partitions."""
    repartitioned = tiled.repartition(get_shuffle_partitions(tiled), *group_keys, *TILE)
    return repartitioned.groupBy(*group_keys, *TILE).applyInArrow(func, schema)


def get_probe_target_masks(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks for the probes and targets of a tile."""
    return tile["is_probe"].to_numpy(), tile["is_target"].to_numpy()


def count_overlaps(
    elements: np.ndarray,
    holders: np.ndarray,
    is_probe: np.ndarray,
    is_target: np.ndarray,
) -> np.ndarray:
    """Count the elements shared by each probe (row) and target (column). elements[i] belongs to member holders[i]."""
    order = np.argsort(elements)
    holders, sorted_elements = holders[order], elements[order]
    element_ids = np.cumsum(np.diff(sorted_elements, prepend=sorted_elements[:1]) != 0)
    probe_idx, target_idx = (
        (np.cumsum(mask) - 1)[holders[mask[holders]]] for mask in (is_probe, is_target)
    )
    probe_counts, target_counts = (
        np.bincount(element_ids[mask[holders]], minlength=len(element_ids))
        for mask in (is_probe, is_target)
    )
    probe_starts = lengths_to_offsets(probe_counts)
    target_starts = lengths_to_offsets(target_counts)
    pair_counts = probe_counts * target_counts
    overlaps = np.zeros((is_probe.sum(), is_target.sum()), np.int64)
    is_dense = pair_counts > _DENSITY_THRESHOLD * overlaps.size

    for batch in _batch_by_memory(is_dense * sum(overlaps.shape)):
        left, right = (
            np.zeros((size, len(batch)), np.float32) for size in overlaps.shape
        )
        left[
            probe_idx[concat_ranges(probe_starts[batch], probe_counts[batch])],
            np.arange(len(batch)).repeat(probe_counts[batch]),
        ] = 1
        right[
            target_idx[concat_ranges(target_starts[batch], target_counts[batch])],
            np.arange(len(batch)).repeat(target_counts[batch]),
        ] = 1
        overlaps += (left @ right.T).astype(np.int64)
    for batch in _batch_by_memory(pair_counts * ~is_dense):
        probe_elements = batch.repeat(probe_counts[batch])
        rows = probe_idx[
            concat_ranges(probe_starts[batch], probe_counts[batch])
        ].repeat(target_counts[probe_elements])
        np.add.at(
            overlaps.ravel(),
            rows * overlaps.shape[1]
            + target_idx[
                concat_ranges(
                    target_starts[probe_elements], target_counts[probe_elements]
                )
            ],
            1,
        )
    return overlaps


def _batch_by_memory(cell_counts: np.ndarray) -> list[np.ndarray]:
    """Split the indices of non-zero ``cell_counts`` into batches with bounded memory use."""
    indices = np.flatnonzero(cell_counts)
    if not len(indices):
        return []
    return np.split(
        indices,
        np.flatnonzero(np.diff(np.cumsum(cell_counts[indices]) // _CELLS_PER_STEP)) + 1,
    )
