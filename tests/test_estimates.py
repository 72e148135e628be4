"""Tests that approximate and sampled statistics match exact values within their stated error bounds."""

import statistics
from collections import Counter

import pytest

from reviewmart.plans.profiling import sample_statistics
from reviewmart.queries import exploration
from reviewmart.schemas import ENTITY_ID_COLUMNS
from reviewmart.sources.tables import read_table
from tests import brute_force
from tests.support import assert_same_rows, collect_records, read_table_records


def assert_approx_quantile(values, estimate, quantile, relative_error):
    assert estimate in values
    assert sum(value < estimate for value in values) <= (
        quantile + relative_error
    ) * len(values)
    assert sum(value <= estimate for value in values) >= (
        quantile - relative_error
    ) * len(values)


def test_approx_distinct_user_and_item_counts(spark, data_dir):
    reviews = read_table_records(data_dir, "reviews")
    groups = brute_force.group_rows(reviews, "category") | {None: reviews}
    estimates = collect_records(exploration.approx_category_uniques(spark, data_dir))
    assert {row["category"]: row["total_rows"] for row in estimates} == {
        category: len(rows) for category, rows in groups.items()
    }
    for row in estimates:
        for entity, id_column in ENTITY_ID_COLUMNS.items():
            exact_count = len(
                {review[id_column] for review in groups[row["category"]]} - {None}
            )
            assert abs(row[f"approx_{entity}s"] - exact_count) <= 0.03 * exact_count


def test_approx_text_length_quantiles(spark, data_dir):
    groups = brute_force.group_rows(
        (
            row
            for row in read_table_records(data_dir, "reviews")
            if row["text"] is not None
        ),
        "category",
    )
    estimates = collect_records(
        exploration.approx_text_length_quantiles(spark, data_dir)
    )
    assert len(estimates) == 6 * len(groups)
    for row in estimates:
        lengths = [len(review["text"]) for review in groups[row["category"]]]
        assert row["texts"] == len(lengths)
        assert_approx_quantile(
            lengths, row["approx_length"], row["percentile"] / 100, 0.001
        )


def test_approx_temporal_cutoffs(spark, data_dir):
    timestamps = [
        row["timestamp"]
        for row in read_table_records(data_dir, "reviews")
        if row["timestamp"] is not None
    ]
    valid_timestamps = [ts for ts in timestamps if abs(ts) <= 9_223_372_036]
    estimates = collect_records(exploration.approx_temporal_cutoffs(spark, data_dir))
    assert len(estimates) == (2 if valid_timestamps else 0)
    for row in estimates:
        assert (row["dated_rows"], row["rows_up_to"]) == (
            len(valid_timestamps),
            sum(ts <= row["cutoff"] for ts in valid_timestamps),
        )
        assert_approx_quantile(
            valid_timestamps,
            row["cutoff"],
            {"train_end": 0.8, "val_end": 0.9}[row["boundary"]],
            0.001,
        )


def test_approx_frequent_keys(spark, data_dir):
    reviews = read_table_records(data_dir, "reviews")
    counts = Counter(
        (entity, row[id_column])
        for row in reviews
        for entity, id_column in ENTITY_ID_COLUMNS.items()
        if row[id_column] is not None
    )
    expected = [
        {"side": entity, "id": entity_id, "approx_count": n}
        for (entity, entity_id), n in counts.items()
        if n * 500 >= len(reviews)
    ]
    assert_same_rows(exploration.approx_frequent_keys(spark, data_dir), expected)


def test_statistics_are_exact_for_small_categories_and_report_missing_categories(
    spark, data_dir
):
    groups = brute_force.group_rows(read_table_records(data_dir, "reviews"), "category")
    expected = []
    for category in (
        row["category"] for row in read_table_records(data_dir, "category_config")
    ):
        rows = groups[category]
        ratings = [row["rating"] for row in rows if brute_force.has_rating(row)]
        lengths = [len(row["text"]) for row in rows if row["text"] is not None]
        expected.append(
            {
                "category": category,
                "total_records": len(rows),
                **{
                    f"unique_{entity}s": len({row[id_column] for row in rows} - {None})
                    for entity, id_column in ENTITY_ID_COLUMNS.items()
                },
                "avg_rating": statistics.fmean(ratings) if ratings else None,
                "rating_distribution": [
                    {"rating": value, "n": n}
                    for value, n in sorted(Counter(ratings).items())
                ],
                "avg_text_length": statistics.fmean(lengths) if lengths else None,
                "has_error": int(not rows),
                "error_message": None if rows else "it has no reviews",
            }
        )
    assert_same_rows(exploration.category_sample_statistics(spark, data_dir), expected)


def test_statistics_are_sampled_for_large_categories(spark, sample_dir):
    category, rows = max(
        brute_force.group_rows(
            read_table_records(sample_dir, "reviews"), "category"
        ).items(),
        key=lambda group: len(group[1]),
    )
    ratings = [row["rating"] for row in rows if brute_force.has_rating(row)]
    [sample_stats] = sample_statistics(
        read_table(spark, sample_dir, "reviews"), [category], sample_size=400
    ).collect()
    assert sample_stats.total_records == 400
    assert sample_stats.avg_rating == pytest.approx(
        statistics.fmean(ratings), abs=4 * statistics.stdev(ratings) / 20
    )
