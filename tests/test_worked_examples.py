"""Tests for report queries on a small synthetic dataset with hand-calculated expected results."""

from collections import Counter
from statistics import stdev

import pytest

from reviewmart import queries
from reviewmart.queries import selection
from reviewmart.schemas import TABLES
from tests.support import assert_same_rows, write_tables

DAY = 86_400
# 1970 began on a Thursday, so epoch days 2 and 3 are a weekend, and day 32 is Monday, 2 February.
REVIEWS = [
    (1, "A", "u", "x", None, "t", "a", 0, True),
    (2, "A", "u", "x", 5.0, "t", "b", 1 * DAY, True),
    (3, "A", "u", "y", 4.0, None, None, 2 * DAY, None),
    (4, "A", "v", "x", 4.0, "t", "c", 3 * DAY, True),
    (5, "A", None, "x", 9.0, "t", "d", 4 * DAY, True),
    (6, "B", "v", "x", 2.0, "t", "e", 32 * DAY, True),
    (7, "B", "v", "z", float("nan"), "t", "f", 33 * DAY, True),
    (8, "B", "U", "y", 5.0, "t", "g", 34 * DAY, False),
    (9, "B", "w", "x", 5.0, "t", "h", 1_600_000_000_000, True),
    (10, "B", "u", None, 1.0, "t", "i", None, True),
]
CORE = [
    ("B", "train", "p", "x", " 4.0", " 07"),
    ("B", "valid", "p", "x", "+4e0", "+8"),
    ("B", "test", "q", "x", "4,0", "9"),
    ("C", "train", "p", None, "NaN", "1.5"),
]

EXPECTED = {
    "basic_cleaning": [
        (3, "A", "u", "y", 4.0, "", "", 2 * DAY, None),
        REVIEWS[3],
        REVIEWS[7],
        REVIEWS[8],
    ],
    "category_rating_counts": [
        *(("A", rating, n, 5, True) for rating, n in [(4.0, 2), (5.0, 1), (9.0, 1)]),
        *(("B", rating, n, 5, True) for rating, n in [(1.0, 1), (2.0, 1), (5.0, 2)]),
    ],
    "category_user_overlap": [("A", "B", 2, 4, 2, 4)],
    "coerce_core_values": [
        (*row[:4], *coerced)
        for row, coerced in zip(
            CORE, [(4.0, 7.0), (4.0, 8.0), (None, 9.0), (None, 1.5)]
        )
    ],
    "combine_core_categories": [
        ("B", "p", "x", " 4.0", 7),
        ("B", "p", "x", "+4e0", 8),
        ("B", "q", "x", "4,0", 9),
    ],
    "core_threshold_audit": [("B", 3, 1, 1, 1, False), ("C", 1, 0, 0, 0, False)],
    "duplicate_interactions": [(1, "u", "x", 2, 1, 1), (4, "v", "x", 6, 1, 2)],
    "interaction_count_histogram": [
        *(("user", *counts) for counts in [(1, 2, 4, 9), (3, 1, 2, 7), (4, 1, 1, 4)]),
        *(("item", *counts) for counts in [(1, 1, 3, 9), (2, 1, 2, 8), (6, 1, 1, 6)]),
    ],
    "metadata_coverage": [("A", 5, 0, 4, 0, 9), ("B", 5, 2, 2, 1, 7)],
    "monthly_category_activity": [
        ("A", 1970, 1, 5, 2, 2, 13 / 3, 0.4),
        ("B", 1970, 2, 3, 2, 3, 3.5, 0.0),
        ("B", None, None, 2, 2, 1, 3.0, 0.0),
    ],
    "rating_distribution": [
        (1.0, 1, 1, 10.0),
        (2.0, 2, 1, 10.0),
        (4.0, 3, 2, 20.0),
        (5.0, 4, 3, 30.0),
        (9.0, 5, 1, 10.0),
    ],
    "split_cold_start_report": [
        ("train", 8, 3, 3, 0, 0, 0, 7),
        ("val", 1, 1, 1, 1, 0, 1, 0),
        ("test", 1, 1, *[0] * 5),
    ],
    "timestamp_audit": [("A", 5, 4, 0, 1, 0, 0), ("B", 5, 3, 1, 0, 1, 0)],
    "train_only_features": [
        (1, "train", 2, 4.5, 4, 5.0),
        (2, "train", 2, 4.5, 4, 5.0),
        (3, "train", 2, 4.5, 2, 4.5),
        (4, "train", 2, 3.0, 4, 5.0),
        (5, "train", 0, None, 4, 5.0),
        (6, "train", 2, 3.0, 4, 5.0),
        (7, "train", 2, 3.0, 0, None),
        (8, "train", 1, 5.0, 2, 4.5),
        (9, "val", 0, None, 4, 5.0),
        (10, "test", 2, 4.5, 0, None),
    ],
    "training_data_report": [
        (
            *(9, 4, 2),
            [
                {"category": "A", "n": 5},
                {"category": "B", "n": 3},
                {"category": "C", "n": 1},
            ],
            [{"rating": 4.0, "n": 4}, {"rating": 5.0, "n": 1}, {"rating": 9.0, "n": 1}],
            *(5.0, 1 - 9 / 8),
            *(2.0, 1, 3, stdev([3, 1, 3, 1])),
            *(4.0, 1, 7, stdev([7, 1])),
        )
    ],
}


def rows_to_dicts(table, rows):
    return [dict(zip(TABLES[table], row)) for row in rows]


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    rows_by_table = {
        "reviews": REVIEWS,
        "core_interactions": CORE,
        "item_meta": [("A", "x"), ("B", "x"), ("A", "y"), ("A", None)],
        "category_config": [("A", False), ("B", True), ("C", True)],
    }
    return write_tables(
        tmp_path_factory.mktemp("example"),
        {table: rows_to_dicts(table, rows_by_table[table]) for table in rows_by_table},
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, example_dir, name):
    result = queries.discover_queries()[name](spark, example_dir)
    assert_same_rows(
        result, [dict(zip(result.columns, row, strict=True)) for row in EXPECTED[name]]
    )


def test_kcore_per_category_excludes_core_spanning_two_categories(spark, tmp_path):
    pairs = [(f"u{user}", f"i{item}") for user in range(5) for item in range(5)]
    single_category_rows = [(i, "A", *pair, 3.0) for i, pair in enumerate(pairs)]
    cross_category_rows = [
        (100 + i, "BC"[i == 0], *pair, 3.0) for i, pair in enumerate(pairs)
    ]
    data_dir = write_tables(
        tmp_path,
        {
            "reviews": rows_to_dicts(
                "reviews",
                [
                    *single_category_rows,
                    *cross_category_rows,
                    (200, "A", "u0", "rare", 3.0),
                ],
            )
        },
    )
    assert Counter(selection.kcore_per_category(spark, data_dir).collect()) == Counter(
        row[:4] for row in single_category_rows
    )
