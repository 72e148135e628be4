"""NumPy idioms for the inside of a task.

Rows of unequal length are kept as one flat array plus ``bounds``: row i is ``flat[bounds[i]:bounds[i + 1]]``.
"""

import numpy as np
import pyarrow as pa
import zstandard


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The bounds of rows with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def element_row_indices(bounds: np.ndarray) -> np.ndarray:
    """The row of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def positions_in_row(bounds: np.ndarray) -> np.ndarray:
    """The position of each element within its row."""
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integer ranges with these starts and lengths, one after the other."""
    return np.repeat(starts, lengths) + positions_in_row(lengths_to_offsets(lengths))


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values. For integers this is several times faster than ``np.unique``."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def find_in_sorted(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The index of each value in a sorted array, or -1."""
    if not len(ordered):
        return np.full(len(values), -1)
    index = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return np.where(ordered[index] == values, index, -1)


def hash_integers(values: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each integer: the finaliser of SplitMix64."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def group_by_shard(hashes: np.ndarray, shards: int) -> list[tuple[int, np.ndarray]]:
    """Each shard that any of the hashes falls in, in rising order, with the rising indexes of those hashes."""
    shard_of = (hashes % np.uint64(shards)).astype(np.min_scalar_type(shards))
    order = np.argsort(shard_of, kind="stable")
    bounds = lengths_to_offsets(np.bincount(shard_of))
    return [
        (shard, order[bounds[shard] : bounds[shard + 1]])
        for shard in np.flatnonzero(np.diff(bounds)).tolist()
    ]


def pack_integers(integers: np.ndarray) -> bytes:
    """Non-negative integers in few bytes. Bytes of equal significance resemble each other, so they go together."""
    width = np.min_scalar_type(integers.max(initial=0)).itemsize
    planes = (
        np.ascontiguousarray(integers, f"<u{width}").view(np.uint8).reshape(-1, width).T
    )
    return bytes([width]) + zstandard.compress(planes.tobytes(), 1)


def unpack_integers(packed: bytes, dtype: type = np.int64) -> np.ndarray:
    """The integers that :func:`pack` was given."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return (
        np.stack(planes, axis=1)
        .view(f"<u{packed[0]}")
        .ravel()
        .astype(dtype, copy=False)
    )


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """An Arrow column of number lists without nulls, as a flat array and its bounds."""
    column = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return column.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        column.value_lengths().to_numpy()
    )


def to_list_array(flat: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """A flat array and its bounds as an Arrow column of lists."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), flat)
