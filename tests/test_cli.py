"""End-to-end CLI tests in which commands consume the output of earlier commands."""

import json

import pytest

from reviewmart.cli import main
from tests import brute_force
from tests.support import read_table_records


@pytest.fixture
def run(spark, capsys):
    def run_command(command_line):
        assert main(command_line.split()) == 0
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def config(awkward_dir, tmp_path):
    (tmp_path / "export").mkdir()
    for file_name, lines in brute_force.group_rows(
        read_table_records(awkward_dir, "source_lines"), "file_name"
    ).items():
        if "/" not in file_name:
            (tmp_path / "export" / file_name).write_text(
                "\n".join(row["line"] for row in lines), encoding="utf-8"
            )
    config_data = {
        "dataset": {
            "source": str(tmp_path / "export"),
            "categories": ["Tools", "_Hidden", "Toys & Games"],
        },
        "preprocessing": {
            "min_interactions_per_user": 2,
            "min_interactions_per_item": 2,
        },
        "model": {
            "embedding_dim": 8,
            "power_iterations": 1,
            "user_tower_dims": [8],
            "item_tower_dims": [16, 8],
            "epochs": 1,
        },
    }
    (tmp_path / "config.json").write_text(json.dumps(config_data))
    return tmp_path / "config.json"


def test_ingestion_profiling_and_preparation_commands(run, config, awkward_dir, folder):
    assert "Blank" in run(f"list-categories --config {config}")
    assert "refreshed" in run(
        f"refresh-cache --config {config} --cache-dir {folder}/cache"
    )
    assert "file is broken" in run(
        f"category-stats --config {config} --cache-dir {folder}/cache"
    )
    assert "broken" in run(f"ingest-raw --config {config} --output-dir {folder}/raw")
    assert "missing" in run(
        f"ingest-core --source-dir {folder}/core --categories Tools --output-dir {folder}/raw --combine"
    )
    assert "_Hidden" in run(
        f"profile --data-dir {folder}/raw --output-dir {folder}/out"
    )
    run(
        f"prepare --data-dir {folder}/raw --output-dir {folder}/out --max-per-category 50"
    )
    assert (folder / "out" / "combined_interactions.parquet").read().count() == 100
    assert "kcore" in run(
        f"preprocess --config {config} --data-dir {folder}/raw --output-dir {folder}/split --split random"
    )
    assert (folder / "split").names() == ["mappings", "splits"]
    feed_option = f"--feed {awkward_dir}/review_feed.parquet"
    assert "feed" in run(
        f"update-table --config {config} --data-dir {folder}/raw {feed_option} --output-dir {folder}/kept"
    )


def test_pipeline_from_export_to_recommendations(run, config, folder):
    assert "train" in run(f"build-splits --config {config} --output-dir {folder}/data")
    for _ in range(2):
        assert "Tools" in run(
            f"build-interactions --config {config} --output-dir {folder}/all"
        )
    splits_option = f"--splits-dir {folder}/data/splits"
    for model in ("spectral", "towers"):
        run(
            f"train --config {config} {splits_option} --output-dir {folder}/{model} --model {model}"
        )
    run(f"recommend {splits_option} --model-dir {folder}/towers --count 3")
    assert (folder / "towers" / "recommendations.parquet").read().selectExpr(
        "max(rank)"
    ).first()[0] == 3
    assert "popularity" in run(
        f"evaluate --config {config} {splits_option} --model-dir {folder}/spectral"
    )


def test_feed_stream_and_query_commands(run, awkward_dir, folder):
    feed_path = f"{awkward_dir}/review_feed.parquet"
    assert "new_pairs" in run(
        f"apply-feed --feed {feed_path} --reviews {awkward_dir}/reviews.parquet --output-dir {folder}/store"
    )
    run(
        f"stream encode --source-dir {feed_path} --history {folder}/store --output-dir {folder}/stream"
    )
    assert {row.status for row in (folder / "stream" / "encoded").read().collect()} == {
        "known",
        "missing_id",
    }
    assert "percent" in run(
        f"query rating_distribution --data-dir {awkward_dir} --output-dir {folder}/result"
    )


def test_combined_core_table_preserves_categories(run, spark, folder):
    core_df = spark.range(30).selectExpr(
        "string(id) user_id", "'i' parent_asin", "'4' rating", "'7' timestamp"
    )
    for category in "AB":
        (folder / "core" / category / "train.parquet").write(core_df)
    (folder / "data" / "A_reviews.parquet").write(core_df.limit(3))
    (folder / "data" / "C_reviews.parquet").write(
        core_df.limit(3).selectExpr("*", "9 AS votes")
    )
    run(f"ingest-core --source-dir {folder}/core --output-dir {folder}/data --combine")
    run(
        f"prepare --data-dir {folder}/data --output-dir {folder}/out --max-per-category 31"
    )
    counts_df = (
        (folder / "out" / "combined_interactions.parquet")
        .read()
        .groupBy("category", "votes")
        .count()
    )
    assert sorted(counts_df.collect()) == [
        ("A", None, 30),
        ("B", None, 30),
        ("C", 9, 3),
    ]


def test_preprocess_preserves_rows_and_extra_columns_of_partitioned_table(
    run, spark, config, folder
):
    column_exprs = (
        "string(id % 4) user_id",
        "string(id % 5) parent_asin",
        "5 rating",
        "'long enough' text",
        "0 timestamp",
    )
    reviews_df = spark.range(0, 20, numPartitions=1).selectExpr(
        "*", *column_exprs, "id % 2 half"
    )
    (folder / "in" / "A_reviews.parquet").write(reviews_df, "half")
    run(
        f"preprocess --config {config} --data-dir {folder}/in --output-dir {folder}/out"
    )
    preprocessed_df = (
        (folder / "out" / "preprocessed.parquet")
        .read()
        .select("id", "half", "user_id_encoded")
    )
    assert sorted(preprocessed_df.collect()) == [(i, i % 2, i % 4) for i in range(20)]


def test_job_without_input_fails_and_writes_nothing(spark, folder):
    assert (
        main(
            ["prepare", "--data-dir", f"{folder}/none", "--output-dir", f"{folder}/out"]
        )
        == 1
    )
    assert folder.names() == []
