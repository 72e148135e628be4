"""Threshold retrieval from an inverted index using block-max WAND (Ding and Suel 2011)."""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np

from reviewmart.llm.arrays import element_row_indices, positions_in_row

POSTINGS_PER_BLOCK = 32


def build_inverted_index(
    terms: np.ndarray, entries: np.ndarray, weights: np.ndarray
) -> dict[str, np.ndarray]:
    """Build flat posting arrays sorted by term and entry, with the maximum weight of each posting list and block."""
    order = np.lexsort((entries, terms))
    unique_terms, starts = np.unique(terms[order], return_index=True)
    list_offsets = np.append(starts, len(order))
    block_offsets = np.append(
        np.flatnonzero(positions_in_row(list_offsets) % POSTINGS_PER_BLOCK == 0),
        len(order),
    )
    return {
        "terms": unique_terms,
        "lists": list_offsets,
        "list_max": np.maximum.reduceat(weights[order], starts),
        "entries": entries[order],
        "weights": weights[order],
        "block_of": element_row_indices(block_offsets),
        "block_last": entries[order][block_offsets[1:] - 1],
        "block_max": np.maximum.reduceat(weights[order], block_offsets[:-1]),
    }


def search(
    index: dict[str, np.ndarray], query: Iterable[int], threshold: float
) -> Iterator[tuple[int, float]]:
    """Yield (entry, score) for each entry whose summed weight over the query terms is at least ``threshold``.

    ``query`` holds distinct term indices. The pivot is the first entry whose upper bound from the posting
    list maxima reaches the threshold. If its block-max upper bound does not, the search skips past the
    candidate block that ends first, or to the next cursor's entry if that comes earlier.
    """
    list_offsets, list_max, entries, weights, block_ids, block_last, block_max = (
        memoryview(index[name])
        for name in (
            "lists",
            "list_max",
            "entries",
            "weights",
            "block_of",
            "block_last",
            "block_max",
        )
    )
    cursors = [
        (
            entries[list_offsets[term]],
            list_offsets[term],
            list_offsets[term + 1],
            list_max[term],
        )
        for term in query
    ]
    while cursors:
        cursors.sort()
        num_leading = bisect_left(
            list(accumulate(cursor[3] for cursor in cursors)), threshold
        )
        if num_leading == len(cursors):
            return
        pivot = cursors[num_leading][0]
        num_leading = bisect_left(cursors, (pivot + 1,))
        positions = [
            pos
            for _, start, end, _ in cursors[:num_leading]
            if (pos := bisect_left(entries, pivot, start, end)) < end
        ]
        if sum(block_max[block_ids[pos]] for pos in positions) >= threshold:
            score = sum(weights[pos] for pos in positions if entries[pos] == pivot)
            if score >= threshold:
                yield pivot, score
            next_candidate = pivot + 1
        else:
            next_cursor_entry = [
                cursor[0] for cursor in cursors[num_leading : num_leading + 1]
            ]
            next_candidate = min(
                [block_last[block_ids[pos]] + 1 for pos in positions]
                + next_cursor_entry
            )
        advanced = [
            (bisect_left(entries, next_candidate, start, end), end, max_weight)
            for _, start, end, max_weight in cursors[:num_leading]
        ]
        cursors[:num_leading] = [
            (entries[pos], pos, end, max_weight)
            for pos, end, max_weight in advanced
            if pos < end
        ]
