"""Tests for k-core pruning against a pure-Python reference implementation on synthetic graphs."""

import random
import re

import pytest

from reviewmart.config import PreprocessSettings
from reviewmart.operators.kcore import Core, filter_interactions, pruning_trace
from reviewmart.operators.sweep import threshold_sweep
from reviewmart.queries import selection
from tests import brute_force
from tests.support import assert_same_rows, read_table_records

SCHEMA = "review_id bigint, user_id string, parent_asin string, rating double"


def make_reviews(pairs):
    return [
        {"review_id": review_id, "user_id": user, "parent_asin": item, "rating": 3.0}
        for review_id, (user, item) in enumerate(pairs)
    ]


@pytest.mark.parametrize(
    ("minima", "iterations"),
    [((3, 4), 1), ((3, 4), 2), ((4, 3), 10), ((1, 1), 10), ((9, 9), 10)],
)
def test_kcore_matches_reference_on_random_graph(spark, minima, iterations):
    rng = random.Random(5)
    users, items = ([None, *[""] * 20, *map(str, range(110))] for _ in range(2))
    rows = make_reviews((rng.choice(users), rng.choice(items)) for _ in range(560))
    retained_rows, drop_steps = brute_force.prune_kcore(rows, minima, iterations)

    df = spark.createDataFrame(rows, SCHEMA)
    core = Core(df, minima, iterations)
    assert core.rows_left == len(retained_rows)
    assert_same_rows(core.keep(df), retained_rows)
    assert_same_rows(
        core.with_drop_step(df),
        [{**row, "step": drop_steps.get(row["review_id"])} for row in rows],
    )


def test_pruning_stops_at_convergence_or_max_iterations(spark):
    # A path from a leaf node to a cycle. Only the cycle is a 2-core.
    path = [(f"u{edge // 2 + edge % 2}", f"i{edge // 2}") for edge in range(12)]
    cycle = [("u6", "a"), ("u6", "b"), ("v", "a"), ("v", "b")]
    df = spark.createDataFrame(make_reviews(path + cycle), SCHEMA)

    truncated_trace = pruning_trace(
        df, PreprocessSettings(2, 2, max_iterations=3)
    ).collect()
    assert [(row.rows_left, row.converged) for row in truncated_trace] == [
        (14, False),
        (12, False),
        (10, False),
    ]
    assert tuple(pruning_trace(df, PreprocessSettings(2, 2)).collect()[-1]) == (
        7,
        0,
        0,
        4,
        2,
        2,
        True,
    )


def test_filters_ratings_before_pruning_and_logs_retention(spark, caplog):
    caplog.set_level("INFO", "reviewmart")
    rows = [
        (1, "a", "x", 5.0),
        (2, "a", "y", 4.0),
        (3, "b", "x", 4.0),
        (4, "b", "y", 2.0),
        (5, "b", "z", float("nan")),
    ]
    filtered_df = filter_interactions(
        spark.createDataFrame(rows, SCHEMA), PreprocessSettings(2, 1, min_rating=3)
    )
    assert sorted(filtered_df.collect()) == rows[:2]
    assert "rating filter: 3 of 5" in caplog.text and "pruning: 2 of 5" in caplog.text


def test_sweep_reads_fewer_edges_as_graph_shrinks(spark, caplog):
    caplog.set_level("DEBUG", "reviewmart")
    path = [(f"u{edge // 2 + edge % 2}", f"i{edge // 2}") for edge in range(24)]
    cycle = [("v", "a"), ("v", "b"), ("w", "a"), ("w", "b")]
    sweep_df = threshold_sweep(
        spark.createDataFrame(make_reviews(path + cycle), SCHEMA), (2, 1, 3)
    )
    assert [row[:4] for row in sweep_df.collect()] == [
        (2, 4, 2, 2),
        (1, 28, 15, 14),
        (3, 0, 0, 0),
    ]
    edge_counts = [
        int(count) for count in re.findall(r"reads (\d+) edges", caplog.text)
    ]
    assert (
        len(edge_counts) > 10
        and edge_counts == sorted(edge_counts, reverse=True)
        and edge_counts[-1] < edge_counts[0] / 4
    )


def test_sweep_iterations_are_bounded_by_slowest_threshold(spark, caplog):
    caplog.set_level("DEBUG", "reviewmart")
    # At k=2, the path's seven nodes are pruned from both ends in four iterations. At k=3, the cycle is pruned in one.
    path = [(f"u{edge // 2 + edge % 2}", f"i{edge // 2}") for edge in range(6)]
    cycle = [("v", "a"), ("v", "b"), ("w", "a"), ("w", "b")]
    sweep_df = threshold_sweep(
        spark.createDataFrame(make_reviews(path + cycle), SCHEMA), (2, 3)
    )
    assert [row.pairs for row in sweep_df.collect()] == [4, 0]
    assert len(re.findall(r"reads \d+ edges", caplog.text)) == 4


def test_threshold_sweep(spark, data_dir):
    rated_rows = (
        row
        for row in read_table_records(data_dir, "reviews")
        if brute_force.has_rating(row) and 1 <= row["rating"] <= 5
    )
    pairs = make_reviews(
        pair
        for pair in {(row["user_id"], row["parent_asin"]) for row in rated_rows}
        if None not in pair
    )
    expected = []
    for k in (2, 3, 5, 10, 20):
        core, _ = brute_force.prune_kcore(pairs, (k, k), iterations=None)
        user_count, item_count = (
            len({row[key] for row in core}) for key in ("user_id", "parent_asin")
        )
        ratios = {
            "sparsity": 1 - len(core) / (user_count * item_count) if core else None,
            "retention": len(core) / len(pairs) if pairs else None,
        }
        expected.append(
            {
                "k": k,
                "pairs": len(core),
                "users": user_count,
                "items": item_count,
                **ratios,
            }
        )
    assert_same_rows(selection.kcore_threshold_sweep(spark, data_dir), expected)
