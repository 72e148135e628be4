"""Test the pivot index for embedding deduplication against all-pairs cosine similarity."""

from collections import Counter

import numpy as np
import pytest
from reviewmart.llm.embedding_dedup import find_near_duplicate_vectors
from tests.llm.support import frame

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
        [1.0, -float("inf")],
    ] * 2
    rows = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    rows += [
        (200, [1.0, 2.0], None),
        (201, [1.0, 2.0], None),
        (202, [1.0, 2.0], 2),
        (203, [1.0, 2.0, 0.0], 1),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [
        (5, [1.0, 2.0], 1),
        (5, [1.0, 2.0], 1),
        (4, [1e300, 2e300], 1),
        (6, [1e-300, 2e-300], 1),
    ]
    actual = find_near_duplicate_vectors(
        frame(spark, [*rows, (None, [1.0, 2.0], 1)], SCHEMA)
    ).collect()
    assert Counter(actual) == Counter(
        [
            *singletons,
            *((vec_id, 3, 4, vec_id == 4) for vec_id in (4, 5, 5, 6)),
            (None, 0, None, True),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(frame(spark, [], SCHEMA)).count() == 0
