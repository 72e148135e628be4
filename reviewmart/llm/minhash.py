"""Detect near-duplicate documents with fast similarity sketching (Dahlgaard, Knudsen and Thorup 2017).

1. Compute each text's word shingle set, its sketch, and one LSH bucket per band of the sketch.
   Documents with identical sets are deduplicated to a single representative.
2. Verify each bucket's members against its leader, the document with the smallest ID. This connects
   a near-duplicate cluster of any size in linear time.
3. If a bucket still spans several components, verify the members outside the largest component against
   all members, in tiles. Bucket sizes are never capped, and no edge within a bucket is lost.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from reviewmart.llm.arrays import (
    lengths_to_offsets,
    distinct,
    from_list_array,
    element_row_indices,
    concat_ranges,
    hash_integers,
    to_list_array,
)
from reviewmart.llm.batches import with_text_annotations
from reviewmart.llm.components import connected_components, find_local_roots
from reviewmart.llm.sparse_joins import sparse_lookup
from reviewmart.llm.tiles import (
    assign_tiles,
    map_tiles,
    count_overlaps,
    get_probe_target_masks,
)
from reviewmart.llm.words import split_words, trailing_ngrams
from reviewmart.operators.checkpoints import Measured, checkpoint_with_stats
from reviewmart.operators.frames import aggregate, with_expressions, require_columns
from reviewmart.operators.joins import HotKeys, lookup_join

_SHINGLES_PER_TILE = 1 << 19
# Fixed overhead per member, in shingles, which bounds the number of members in a tile.
_MEMBER_WEIGHT = 384
_PASS_SHIFT = np.uint64(48)
_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class MinHashSettings:
    """Settings for matching documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A pair with similarity s shares no bucket with probability about (1 - s ** band_width) ** bands.
    With the defaults, this false negative rate is 3 in a million at 0.8 and 2 in a billion at 0.85.
    Reduce ``band_width`` for a lower threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 42
    band_width: int = 6

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_width) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "Sizes must be positive, and the threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer numerator and denominator, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()


def near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than the shingle size yields
    a single shingle of all its words. Edges are verified on the full sets of 64-bit shingle hashes.
    ``component_id`` is the smallest ID in the connected component, and the document with that ID is
    marked as ``kept``.

    A null, empty or blank text has no shingles and no edges. A row with a null ID has no edges either,
    and is kept with a null component. Rows that share an ID count as one document, with the edges of all
    its texts. Texts are never truncated and other columns are ignored. Empty input gives empty output.
    """
    require_columns(docs, ["doc_id", "text"])
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    sketches = checkpoint_with_stats(_sketch_documents(texts, settings), columnar=True)
    valid_sketches = sketches.frame.filter("doc_id IS NOT NULL AND n_shingles > 0")
    representatives = checkpoint_with_stats(
        aggregate(
            valid_sketches,
            ["fingerprint"],
            doc_id="min(doc_id)",
            copies="count(*)",
            buckets="any_value(buckets)",
        ),
        {"copied": "copies > 1"},
        columnar=True,
    )
    duplicate_fingerprints = representatives.part("copied").select(
        "fingerprint", "doc_id AS original"
    )
    exact_edges = lookup_join(
        valid_sketches.select("fingerprint", "doc_id"),
        duplicate_fingerprints,
        ["fingerprint"],
        "inner",
    ).drop("fingerprint")
    components = connected_components(
        exact_edges.union(_find_near_duplicate_edges(texts, representatives, settings)),
        "doc_id",
    )
    labelled_docs = _with_component(
        sketches.frame.select("doc_id", "n_shingles"), components
    )
    return with_expressions(labelled_docs, kept="doc_id <=> component_id")


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return the rows that :func:`near_duplicates` marks as kept, with all their columns.

    Rows with the same ID and text are deduplicated, keeping the one whose JSON representation sorts first.
    Only rows with duplicate IDs are shuffled for this step.
    """
    id_flags = aggregate(
        near_duplicates(docs, settings),
        ["doc_id"],
        kept="every(kept)",
        repeats="count(*) > 1",
    )
    affected_ids = checkpoint_with_stats(
        id_flags.filter("repeats OR NOT kept"), {"repeated": "kept"}
    )
    rows = docs.selectExpr("bigint(doc_id) AS doc_id", "struct(*) AS whole")
    retained_rows = sparse_lookup(
        rows, affected_ids.select("doc_id"), ["doc_id"], "anti", null_safe=True
    )
    if (duplicate_ids := affected_ids.part("repeated")).rows:
        duplicate_id_rows = sparse_lookup(
            rows, duplicate_ids.select("doc_id"), ["doc_id"], "semi", null_safe=True
        )
        hashed_rows = with_expressions(
            duplicate_id_rows, digest="sha2(string(whole.text), 256)"
        )
        deduplicated_rows = aggregate(
            hashed_rows, ["doc_id", "digest"], whole="min_by(whole, to_json(whole))"
        )
        retained_rows = retained_rows.unionByName(deduplicated_rows.drop("digest"))
    return retained_rows.select("whole.*")


def compute_shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with offsets. Requires at least one text."""
    words = split_words(pc.ascii_lower(texts))
    ngrams = trailing_ngrams(words.hashes(), words.bounds, size)
    shingle_sets = [
        distinct(ngrams[start:end][min(size, end - start) - 1 :])
        for start, end in pairwise(words.bounds.tolist())
    ]
    return np.concatenate(shingle_sets), lengths_to_offsets(
        [len(shingles) for shingles in shingle_sets]
    )


def compute_similarity_sketches(
    elements: np.ndarray, offsets: np.ndarray, num_bins: int
) -> np.ndarray:
    """Return a sketch of ``num_bins`` values per set. The per-bin collision probability equals the sets' similarity.

    Each of the first ``num_bins`` passes hashes every element to a bin and a value. The next ``num_bins``
    passes assign all elements to each bin in turn, so every bin is filled. A bin keeps the minimum value
    from its earliest pass. A set is skipped once its sketch is full, which takes one pass for a large set.
    """
    sizes = np.diff(offsets)
    sketches = np.full((len(sizes), num_bins), _EMPTY_BIN, np.uint64)
    pending_sets = np.flatnonzero(sizes)
    completed_passes = 0
    while len(pending_sets):
        passes = np.arange(
            completed_passes,
            min(completed_passes + 1 + completed_passes // 2, 2 * num_bins),
            dtype=np.uint64,
        )[:, None]
        hashes = hash_integers(
            elements[concat_ranges(offsets[pending_sets], sizes[pending_sets])].view(
                np.uint64
            )
            ^ hash_integers(passes + 1)
        )
        hashed_bins = (hashes >> np.uint64(32)) * np.uint64(num_bins) >> np.uint64(32)
        flat_indices = np.where(passes < num_bins, hashed_bins, passes % num_bins).view(
            np.int64
        ) + (pending_sets * num_bins).repeat(sizes[pending_sets])
        values = passes << _PASS_SHIFT | hashes & (
            np.uint64(1) << _PASS_SHIFT
        ) - np.uint64(1)
        np.minimum.at(sketches.ravel(), flat_indices.ravel(), values.ravel())
        pending_sets = pending_sets[(sketches[pending_sets] == _EMPTY_BIN).any(axis=1)]
        completed_passes = completed_passes + len(passes)
    return sketches


def _sketch_documents(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    def sketch_chunk(chunk: pa.Array) -> tuple:
        shingles, offsets = compute_shingle_sets(chunk, settings.shingle_words)
        sketches = compute_similarity_sketches(
            shingles, offsets, settings.bands * settings.band_width
        )
        buckets = np.arange(settings.bands, dtype=np.uint64)
        for values in np.hsplit(sketches, settings.band_width):
            buckets = hash_integers(buckets ^ values)
        fingerprints = [
            xxhash.xxh3_128_digest(shingles[start:end].tobytes())
            for start, end in pairwise(offsets)
        ]
        return np.diff(offsets), fingerprints, list(buckets.view(np.int64))

    return with_text_annotations(
        texts,
        sketch_chunk,
        "n_shingles bigint, fingerprint binary, buckets array<bigint>",
    ).drop("text")


def _find_near_duplicate_edges(
    texts: DataFrame, representatives: Measured, settings: MinHashSettings
) -> DataFrame:
    """Return enough verified edges to give the same components as verifying all pairs within each bucket."""
    postings = representatives.frame.selectExpr("doc_id", "explode(buckets) AS bucket")
    buckets = aggregate(
        postings, ["bucket"], leader="min(doc_id)", last="max(doc_id)"
    ).filter("leader < last")
    shared_buckets = checkpoint_with_stats(
        buckets.drop("last"), expected_rows=representatives.rows
    )
    members = checkpoint_with_stats(
        lookup_join(postings, shared_buckets, ["bucket"], "inner"), columnar=True
    ).frame

    def shingle_chunk(chunk: pa.Array) -> tuple:
        return (to_list_array(*compute_shingle_sets(chunk, settings.shingle_words)),)

    candidate_texts = sparse_lookup(
        texts,
        checkpoint_with_stats(members.select("doc_id").distinct()),
        ["doc_id"],
        "semi",
    ).distinct()
    shingle_sets = checkpoint_with_stats(
        with_text_annotations(
            candidate_texts, shingle_chunk, "shingles array<bigint>"
        ).drop("text"),
        columnar=True,
    )
    components = connected_components(
        _find_leader_edges(members, shingle_sets, settings), "doc_id"
    )
    return components.frame.union(
        _find_cross_component_edges(
            _with_component(members, components), shingle_sets, settings
        )
    )


def _find_leader_edges(
    members: DataFrame, shingle_sets: Measured, settings: MinHashSettings
) -> DataFrame:
    pairs = members.filter("leader < doc_id").select("leader", "doc_id")
    leader_sets = shingle_sets.select("doc_id AS leader", "shingles AS leader_shingles")
    pairs_with_sets = lookup_join(
        pairs.distinct().join(shingle_sets.frame, "doc_id"),
        leader_sets,
        ["leader"],
        hot=HotKeys(pairs, ["leader"]),
    )
    numerator, denominator = settings.ratio
    overlap_sql = "size(array_intersect(shingles, leader_shingles))"
    total_size_sql = "size(shingles) + size(leader_shingles)"
    return pairs_with_sets.filter(
        f"{numerator + denominator}L * {overlap_sql} >= {numerator}L * ({total_size_sql})"
    ).select("leader", "doc_id")


def _find_cross_component_edges(
    members: DataFrame, shingle_sets: Measured, settings: MinHashSettings
) -> DataFrame:
    """Find edges between components that still share a bucket.

    A bucket's anchor is its largest component. Buckets with the same anchor overlap heavily, so they are
    verified together to avoid shuffling each shingle set once per band.
    """
    component_sizes = aggregate(members, ["bucket", "component_id"], share="count(*)")
    anchors = aggregate(
        component_sizes,
        ["bucket"],
        anchor="min_by(component_id, (-share, component_id))",
        parts="count(*)",
    )
    multi_component_buckets = checkpoint_with_stats(
        anchors.filter("parts > 1").drop("parts")
    )
    candidates = (
        lookup_join(members, multi_component_buckets, ["bucket"], "inner")
        .select("anchor", "doc_id", "component_id")
        .distinct()
    )
    candidates_with_sets = checkpoint_with_stats(candidates).frame.join(
        shingle_sets.frame, "doc_id"
    )
    numerator, denominator = settings.ratio

    def verify_tile(tile: pa.Table) -> pa.Table:
        shingles, offsets = from_list_array(tile["shingles"])
        sizes, (is_probe, is_target) = np.diff(offsets), get_probe_target_masks(tile)
        overlaps = count_overlaps(
            shingles, element_row_indices(offsets), is_probe, is_target
        )
        probe_indices, target_indices = np.nonzero(
            (numerator + denominator) * overlaps
            >= numerator * np.add.outer(sizes[is_probe], sizes[is_target])
        )
        component_ids, local_ids = np.unique(
            tile["component_id"].to_numpy(), return_inverse=True
        )
        roots = component_ids[
            find_local_roots(
                local_ids[is_probe][probe_indices],
                local_ids[is_target][target_indices],
                len(component_ids),
            )
        ]
        return pa.table(
            {
                "one": component_ids[roots != component_ids],
                "other": roots[roots != component_ids],
            }
        )

    weight_sql = f"size(shingles) + {_MEMBER_WEIGHT}"
    tiles = assign_tiles(
        candidates_with_sets,
        ["anchor"],
        "doc_id",
        _SHINGLES_PER_TILE,
        weight_sql,
        probing="component_id != anchor",
    )
    return map_tiles(tiles, ["anchor"], verify_tile, "one bigint, other bigint")


def _with_component(df: DataFrame, components: Measured) -> DataFrame:
    return with_expressions(
        lookup_join(df, components, ["doc_id"]),
        component_id="coalesce(component_id, doc_id)",
    )
