"""Near-duplicate embedding detection using a pivot-permutation index (Chavez et al. 2008; Tellez et al. 2013).

1. Deduplicate identical vectors into a single point, whose signature lists its nearest pivots, closest first.
2. Add each point to the posting lists of the first few pivots in its signature. Two points in the same
   list form a candidate pair if their signatures share enough pivots. This step shuffles no embeddings.
3. Join the embeddings back to the points that have candidates and verify each pair by cosine similarity.

Posting lists are split into tiles. Each tile emits a neighbour count and a root per point, never the pairs.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, size

from reviewmart.llm.arrays import from_list_array
from reviewmart.llm.components import connected_components, find_local_roots
from reviewmart.llm.tiles import (
    assign_tiles,
    map_tiles,
    count_overlaps,
    get_probe_target_masks,
)
from reviewmart.operators.checkpoints import Measured, checkpoint_with_stats
from reviewmart.operators.frames import aggregate, with_expressions, require_columns
from reviewmart.operators.joins import lookup_join

_POSTING_LIST_KEY = ("label", "dimensions", "pivot")
_POINTS_PER_TILE = 1024
_FEWEST_PIVOTS, _MOST_PIVOTS = 1 << 10, 1 << 16
_PIVOTS_PER_STEP = _VECTORS_PER_STEP = 2048

# Spark orders NaN above infinity.
_IS_VALID_VECTOR = """vec_id IS NOT NULL AND label IS NOT NULL AND size(array_compact(embedding)) = size(embedding)
    AND array_max(embedding) < double('inf') AND array_min(embedding) > double('-inf')
    AND (array_max(embedding) != 0 OR array_min(embedding) != 0)"""


@dataclass(frozen=True)
class PivotSettings:
    """Cosine similarity threshold and pivot index parameters.

    Pivots are random directions generated from ``seed``, so recall for a pair depends only on its cosine
    similarity, not on the other vectors. With the defaults, recall exceeds 0.98 at the threshold.
    ``pivots=None`` uses eight times the square root of the point count, clamped to [1024, 65536], which
    balances the cost of computing signatures against that of processing the posting lists. For a lower
    threshold, increase ``posted`` and decrease ``min_shared``.
    """

    threshold: float = 0.93
    pivots: int | None = None
    signature_length: int = 32
    posted: int = 8
    min_shared: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        num_pivots = self.pivots or _FEWEST_PIVOTS
        if (
            not 0
            < max(self.posted, self.min_shared)
            <= self.signature_length
            <= num_pivots
            <= _MOST_PIVOTS
        ):
            raise ValueError(
                f"Needs 0 < posted, min_shared <= signature_length <= pivots <= {_MOST_PIVOTS}"
            )


def find_near_duplicate_vectors(
    vectors: DataFrame, settings: PivotSettings = PivotSettings()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each (vec_id, embedding, label) row.

    Vectors with the same label and dimension are linked if the index pairs them and their cosine
    similarity, in double precision, meets the threshold. ``n_links`` counts the other directly linked rows.
    ``component_id`` is the smallest id in the connected component, and that vector is marked ``kept``.

    A row has no links if its id, label or vector is null, or if the vector is empty, all zeros, or contains
    a null or non-finite element. Rows with a null id are kept, with a null component. Duplicate rows count
    as links of each other, and rows with the same id belong to the same component. Other columns are
    ignored. Empty input returns an empty result.
    """
    require_columns(vectors, ["vec_id", "embedding", "label"])
    fingerprint_sql = "struct(xxhash64(label, embedding) AS high, xxhash64(1, label, embedding) AS low)"
    fingerprinted = vectors.selectExpr(
        "bigint(vec_id) AS vec_id",
        "label",
        "embedding",
        f"IF({_IS_VALID_VECTOR}, {fingerprint_sql}, NULL) AS fingerprint",
    )
    deduplicated = aggregate(
        fingerprinted.filter("fingerprint IS NOT NULL"),
        ["fingerprint", "label"],
        first_id="min(vec_id)",
        copies="count(*)",
        embedding="any_value(embedding)",
    )
    points = checkpoint_with_stats(
        with_expressions(deduplicated, point="monotonically_increasing_id()"),
        columnar=True,
    )
    verified = checkpoint_with_stats(
        _verify_candidates(
            _filter_candidate_postings(points, settings), points, settings
        ),
        expected_rows=points.rows,
    ).frame

    degrees = points.frame.join(
        aggregate(verified, ["point"], near="sum(near)"), "point", "left"
    )
    degrees = degrees.selectExpr(
        "fingerprint", "first_id", "copies - 1 + coalesce(near, 0) AS n_links"
    )
    linked_points = checkpoint_with_stats(
        degrees.filter("n_links > 0"), expected_rows=points.rows
    )
    link_counts = lookup_join(
        fingerprinted.select("vec_id", "fingerprint"), linked_points, ["fingerprint"]
    ).drop("fingerprint")
    members = checkpoint_with_stats(link_counts, expected_rows=points.rows).frame
    edges = members.select("vec_id", "first_id").union(
        verified.select("first_id", "root_id")
    )
    return lookup_join(
        members, connected_components(edges, "vec_id"), ["vec_id"]
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "coalesce(component_id = vec_id, true) AS kept",
    )


def nearest_pivots(
    matrix: np.ndarray, num_pivots: int, settings: PivotSettings
) -> np.ndarray:
    """Return each row's signature. Pivots are regenerated from the seed in batches to avoid a broadcast."""
    rng = np.random.default_rng(settings.seed)
    signature_length = settings.signature_length
    nearest_ids = np.empty((len(matrix), 0), np.uint16)
    similarities = np.empty((len(matrix), 0), np.float32)
    for pivot_ids in np.array_split(
        np.arange(num_pivots).astype(np.uint16), max(1, num_pivots // _PIVOTS_PER_STEP)
    ):
        pivots = rng.standard_normal((len(pivot_ids), matrix.shape[1]), np.float32)
        similarities = np.hstack(
            [
                similarities,
                matrix.astype(np.float32) @ pivots.T / np.linalg.norm(pivots, axis=1),
            ]
        )
        nearest_ids = np.hstack(
            [nearest_ids, np.broadcast_to(pivot_ids, (len(matrix), len(pivot_ids)))]
        )
        top_k = np.argpartition(similarities, -signature_length, axis=1)[
            :, -signature_length:
        ]
        nearest_ids = np.take_along_axis(nearest_ids, top_k, 1)
        similarities = np.take_along_axis(similarities, top_k, 1)
    return np.take_along_axis(nearest_ids, np.lexsort((nearest_ids, -similarities)), 1)


def _compute_signature(num_pivots: int, settings: PivotSettings) -> Column:
    @arrow_udf("binary")
    def signature(embeddings: pa.Array) -> pa.Array:
        lengths = embeddings.value_lengths().to_numpy()
        signatures = np.empty((len(embeddings), settings.signature_length), "<u2")
        for dimensions in np.unique(lengths):
            row_indices = np.flatnonzero(lengths == dimensions)
            for batch in np.array_split(
                row_indices, math.ceil(len(row_indices) / _VECTORS_PER_STEP)
            ):
                signatures[batch] = nearest_pivots(
                    _scale_embeddings(embeddings.take(batch)), num_pivots, settings
                )
        return pa.array([row.tobytes() for row in signatures], pa.binary())

    return signature("embedding")


def _filter_candidate_postings(points: Measured, settings: PivotSettings) -> DataFrame:
    """Return the postings that belong to at least one candidate pair in their tile."""
    num_pivots = settings.pivots or min(
        max(8 * math.isqrt(points.rows), _FEWEST_PIVOTS), _MOST_PIVOTS
    )
    signatures = points.frame.select(
        "point",
        "label",
        size("embedding").alias("dimensions"),
        _compute_signature(num_pivots, settings).alias("signature"),
    )
    # Each pivot id takes two bytes of the signature.
    pivot_sql = f"explode(transform(sequence(0, {settings.posted - 1}), i -> substring(signature, 2 * i + 1, 2)))"
    postings = with_expressions(
        checkpoint_with_stats(signatures, expected_rows=points.rows).frame,
        pivot=pivot_sql,
    )
    tiled = assign_tiles(postings, _POSTING_LIST_KEY, "point", _POINTS_PER_TILE)

    def filter_tile(tile: pa.Table) -> pa.Table:
        has_candidate = np.zeros(len(tile), bool)
        if len(tile) > 1:
            candidates, (is_probe, is_target) = _candidate_mask(
                tile, settings
            ), get_probe_target_masks(tile)
            has_candidate[is_probe] |= candidates.any(axis=1)
            has_candidate[is_target] |= candidates.any(axis=0)
        return tile.filter(has_candidate)

    return map_tiles(tiled, _POSTING_LIST_KEY, filter_tile, tiled.schema.toDDL())


def _verify_candidates(
    postings: DataFrame, points: Measured, settings: PivotSettings
) -> DataFrame:
    """Return the near-duplicate row count (``near``) and local component root id for each tile and point."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        matrix, (is_probe, is_target) = _scale_embeddings(
            tile["embedding"]
        ), get_probe_target_masks(tile)
        norms = np.linalg.norm(matrix, axis=1)
        similarities = (
            matrix[is_probe]
            @ matrix[is_target].T
            / np.outer(norms[is_probe], norms[is_target])
        )
        is_linked = _candidate_mask(tile, settings) & (
            similarities >= settings.threshold
        )
        neighbour_counts = np.zeros(len(tile), np.int64)
        neighbour_counts[is_probe] = is_linked @ tile["copies"].to_numpy()[is_target]
        probe_idx, target_idx = np.nonzero(is_linked)
        roots = find_local_roots(
            np.flatnonzero(is_probe)[probe_idx],
            np.flatnonzero(is_target)[target_idx],
            len(tile),
        )
        ids = tile["first_id"]
        return pa.table(
            {
                "point": tile["point"],
                "near": neighbour_counts,
                "first_id": ids,
                "root_id": ids.take(roots),
            }
        )

    with_embeddings = postings.join(
        points.frame.select("point", "first_id", "copies", "embedding"), "point"
    )
    return map_tiles(
        with_embeddings,
        _POSTING_LIST_KEY,
        verify_tile,
        "point bigint, near bigint, first_id bigint, root_id bigint",
    )


def _candidate_mask(tile: pa.Table, settings: PivotSettings) -> np.ndarray:
    """Return a boolean mask of the tile's candidate pairs, with probes as rows and targets as columns.

    A pair can appear in several posting lists, so it is counted only in the one with the lowest pivot id.
    """
    signatures = np.frombuffer(b"".join(tile["signature"].to_numpy()), "<u2").reshape(
        len(tile), -1
    )
    point_ids, (is_probe, is_target) = tile["point"].to_numpy(), get_probe_target_masks(
        tile
    )
    overlaps = count_overlaps(
        signatures.ravel(),
        np.arange(len(tile)).repeat(signatures.shape[1]),
        is_probe,
        is_target,
    )
    candidates = (overlaps >= settings.min_shared) & np.not_equal.outer(
        point_ids[is_probe], point_ids[is_target]
    )
    if candidates.any():
        indexed_pivots = signatures[:, : settings.posted]
        is_lower = indexed_pivots < int.from_bytes(tile["pivot"][0].as_py(), "little")
        candidates &= (
            count_overlaps(
                indexed_pivots[is_lower], np.nonzero(is_lower)[0], is_probe, is_target
            )
            == 0
        )
    return candidates


def _scale_embeddings(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as float64 rows, scaling each by a power of two so squaring cannot overflow."""
    matrix = (
        from_list_array(embeddings)[0].astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
