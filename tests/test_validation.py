"""Tests for single-table validation and config loading."""

import json
from pathlib import Path

import pytest

from reviewmart.config import JobConfig, ModelSettings, PreprocessSettings, load_config
from reviewmart.operators.validation import validate

MIN_INTERACTION_SETTINGS = {
    "min_interactions_per_user": 2,
    "min_interactions_per_item": 3,
}


@pytest.fixture
def reviews(spark):
    rows = [(f"u{i}", "item", 4.0, "", "fine" if i else " ", i) for i in range(10)]
    return spark.createDataFrame(
        rows, ["user_id", "parent_asin", "rating", "title", "text", "timestamp"]
    )


def test_allows_ten_percent_empty_texts(reviews):
    assert validate(reviews) == (True, [])


def test_reports_all_validation_errors(reviews):
    invalid_df = reviews.union(
        reviews.filter("timestamp < 2").replace(4.0, 6.0, "rating")
    ).drop("title")
    assert validate(invalid_df) == (
        False,
        [
            "required columns are missing: title",
            "2 ratings lie outside 1 to 5",
            "2 of 12 texts are empty",
            "2 rows repeat a user and item",
        ],
    )


def test_table_without_ratings_is_validated_as_metadata(reviews):
    assert validate(reviews.select("parent_asin", "title")) == (
        False,
        ["required columns are missing: average_rating, main_category, rating_number"],
    )


def test_example_config_matches_defaults():
    config = load_config(Path(__file__).parents[1] / "conf" / "example.yaml")
    assert (config.preprocessing, config.model) == (
        PreprocessSettings(),
        ModelSettings(),
    )


def test_config_loads_nested_settings_and_ignores_unknown_keys(tmp_path):
    raw_config = {
        "dataset": {"categories": ["Tools"]},
        "preprocessing": {
            **MIN_INTERACTION_SETTINGS,
            "unknown": 1,
            "filtering": {"min_text_length": 3},
        },
        "model": {"training": {"epochs": 2}, "retrieval": {"top_k_eval": [7]}},
    }
    (tmp_path / "config.json").write_text(json.dumps(raw_config))
    assert load_config(tmp_path / "config.json") == JobConfig(
        categories=("Tools",),
        preprocessing=PreprocessSettings(2, 3, min_text_length=3),
        model=ModelSettings(epochs=2, top_k_eval=(7,)),
    )


@pytest.mark.parametrize("absent", MIN_INTERACTION_SETTINGS)
def test_config_requires_both_min_interaction_settings(absent):
    with pytest.raises(ValueError, match=absent):
        JobConfig.from_mapping(
            {
                "preprocessing": {
                    name: value
                    for name, value in MIN_INTERACTION_SETTINGS.items()
                    if name != absent
                }
            }
        )
