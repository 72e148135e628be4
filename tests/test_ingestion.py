"""Tests for ingesting export and core files into landing, cache and combined tables."""

import csv
import gzip
import json
import logging
from collections import Counter
from dataclasses import replace
from datetime import UTC, datetime, timedelta

import pytest

from reviewmart.config import JobConfig, PreprocessSettings
from reviewmart.plans import end_to_end
from reviewmart.plans.core_ingest import ingest_core, read_core_splits
from reviewmart.plans.profiling import export_statistics, write_profile
from reviewmart.plans.raw_ingest import ingest_raw
from reviewmart.plans.training_data import prepare, read_category_folder
from reviewmart.queries import ingestion, quality
from reviewmart.schemas import FIELDS, REQUIRED_COLUMNS
from reviewmart.sources.category_files import read_reviews
from reviewmart.sources.export import FolderExport, TableExport, available_categories
from reviewmart.sources.loader import CategoryLoader, LoadError
from reviewmart.sources.tables import read_table
from tests import brute_force
from tests.support import (
    assert_same_rows,
    select_columns,
    collect_records,
    session_settings,
    read_table_records,
    write_tables,
)


def parsed_files(data_dir):
    """Return the parsed review and metadata lines for each configured category, with None for missing files."""
    files = {
        data_type: brute_force.parse_export(
            read_table_records(data_dir, "source_lines"), data_type
        )
        for data_type in FIELDS
    }
    categories = [
        row["category"] for row in read_table_records(data_dir, "category_config")
    ]
    return {
        category: {data_type: files[data_type].get(category) for data_type in FIELDS}
        for category in categories
    }


def is_intact(rows):
    return rows is not None and not any(row["broken"] for row in rows)


@pytest.fixture
def export_dir(tmp_path):
    """Create a synthetic export with one valid category, one with a corrupt line, and one without metadata."""
    lines = "".join(
        json.dumps({"user_id": f"u{i}", "parent_asin": "i", "rating": 9}) + "\n"
        for i in range(200)
    )
    folder = tmp_path / "export"
    folder.mkdir()
    (folder / "raw_review_Good.jsonl").write_text(lines)
    (folder / "raw_meta_Good.jsonl.gz").write_bytes(
        gzip.compress(b'{"parent_asin": "i", "title": "Item"}\r\n' * 30)
    )
    (folder / "raw_review_Torn.jsonl").write_text(lines + '{"user_id": "cut')
    (folder / "raw_meta_Torn.jsonl").write_text("")
    (folder / "raw_review_Half.jsonl").write_text(lines)
    return folder


@pytest.fixture
def loader(spark, export_dir, folder):
    return CategoryLoader(
        FolderExport(spark, export_dir), ["Good", "Torn", "Absent"], folder / "cache"
    )


def test_raw_ingest_report(spark, data_dir):
    expected = []
    for category, files in parsed_files(data_dir).items():
        corrupt_count = sum(
            row["broken"] for rows in files.values() for row in rows or []
        )
        status = (
            "missing" if None in files.values() else "broken" if corrupt_count else "ok"
        )
        review_count, item_count = (
            len(rows) if status == "ok" else 0 for rows in files.values()
        )
        expected.append(
            {
                "category": category,
                "status": status,
                "reviews_written": review_count,
                "items_written": item_count,
                "broken_lines": corrupt_count,
            }
        )
    assert_same_rows(ingestion.ingest_raw_categories(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("data_type", "query"),
    [
        ("reviews", ingestion.load_category_reviews),
        ("meta", ingestion.load_category_metadata),
    ],
)
def test_loads_rows_from_valid_files_only(spark, data_dir, data_type, query):
    expected = [
        row
        for files in parsed_files(data_dir).values()
        if is_intact(files[data_type])
        for row in files[data_type]
    ]
    assert_same_rows(
        query(spark, data_dir),
        select_columns(expected, ["line_id", "category", *FIELDS[data_type]]),
    )


def test_required_columns(spark, data_dir):
    expected = []
    for file_name, lines in brute_force.group_rows(
        read_table_records(data_dir, "source_lines"), "file_name"
    ).items():
        if file_name.startswith(("raw_review_", "raw_meta_")):
            found_columns = {
                key
                for line in lines
                for key in brute_force.json_object(line["line"]) or {}
            }
            mode = "reviews" if "rating" in found_columns else "meta"
            missing_columns = sorted(set(REQUIRED_COLUMNS[mode]) - found_columns)
            expected.append(
                {
                    "file_name": file_name,
                    "mode": mode,
                    "found_columns": sorted(found_columns),
                    "missing_columns": missing_columns,
                    "is_valid": not missing_columns,
                }
            )
    assert_same_rows(quality.required_columns_check(spark, data_dir), expected)


def test_reports_corrupt_lines_with_failure_reason(spark, data_dir):
    lines = read_table_records(data_dir, "source_lines")
    files = [
        rows
        for data_type in FIELDS
        for rows in brute_force.parse_export(lines, data_type).values()
    ]
    corrupt_ids = {row["line_id"] for rows in files for row in rows if row["broken"]}
    report_rows = collect_records(quality.broken_source_lines(spark, data_dir))
    assert_same_rows(
        select_columns(report_rows, ["line_id", "file_name", "line"]),
        [row for row in lines if row["line_id"] in corrupt_ids],
    )
    for row in report_rows:
        record = brute_force.json_object(row["line"])
        assert (
            row["problem"] == "not one JSON object"
            if record is None
            else row["problem"].split()[0] in record
        )


def test_restart_reuses_completed_stages_and_reruns_the_rest(
    spark, awkward_dir, folder, monkeypatch, caplog
):
    caplog.set_level("INFO", "reviewmart")
    export = TableExport(read_table(spark, awkward_dir, "source_lines"))
    config = JobConfig(categories=("Tools",), preprocessing=PreprocessSettings(3, 3))

    def fail_after_partial_write(split, target):
        target.write(split.frame.limit(3), "split")
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(end_to_end, "write_splits", fail_after_partial_write)
        end_to_end.build_training_splits(config, folder, export)
    assert folder.names() == ["landed", "preprocessed"]

    resumed_df = end_to_end.build_training_splits(config, folder, export)
    assert caplog.text.count("Reusing") == 2
    assert_same_rows(
        resumed_df.drop("split"),
        collect_records((folder / "preprocessed" / "preprocessed.parquet").read()),
    )

    strict_count = resumed_df.count()
    lenient_config = replace(config, preprocessing=PreprocessSettings(1, 1))
    assert (
        end_to_end.build_training_splits(lenient_config, folder, export).count()
        > strict_count
        > 0
    )
    assert caplog.text.count("Reusing") == 3


def test_raw_ingest_from_files_can_be_sampled_and_rerun(spark, export_dir, folder):
    output_dir = folder / "landed"
    for sample_size, expected_count in ((None, 200), (25, 25)):
        report_df = ingest_raw(
            FolderExport(spark, export_dir),
            ["Good", "Torn", "Half"],
            output_dir,
            sample_size,
        )
        assert report_df.collect() == [
            ("Good", "ok", expected_count, 30, 0),
            ("Torn", "broken", 0, 0, 1),
            ("Half", "missing", 0, 0, 0),
        ]
        assert output_dir.names() == ["Good_meta.parquet", "Good_reviews.parquet"]


def test_corrupt_file_fails_only_its_own_category(spark, export_dir, folder):
    # Simulate a truncated gzip file.
    (export_dir / "raw_meta_Half.jsonl.gz").write_bytes(
        gzip.compress(b"{}\n" * 1000)[:20]
    )
    report_df = ingest_raw(
        FolderExport(spark, export_dir), ["Good", "Half"], folder / "landed"
    )
    assert report_df.collect() == [
        ("Good", "ok", 200, 30, 0),
        ("Half", "broken", 0, 0, 0),
    ]


def test_line_ids_preserve_file_order_across_partitions(spark, export_dir):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = (
            FolderExport(spark, export_dir).lines(["raw_review_Good.jsonl"]).collect()
        )
    expected_lines = (export_dir / "raw_review_Good.jsonl").read_text().splitlines()
    assert {row.line_id: row.line for row in lines} == dict(
        enumerate(expected_lines, start=1)
    )


def test_gzip_file_is_repartitioned_without_persisting(spark, export_dir):
    lines_df = FolderExport(spark, export_dir).lines(["raw_meta_Good.jsonl"])
    assignments = lines_df.selectExpr(
        "line_id", "spark_partition_id() AS task"
    ).collect()
    assert (
        sorted(row.line_id for row in assignments) == list(range(1, 31))
        and len({row.task for row in assignments}) == 4
    )
    (export_dir / "raw_meta_Good.jsonl.gz").write_bytes(gzip.compress(b"{}\n" * 30))
    assert {row.line for row in lines_df.collect()} == {"{}"}


def test_listing_falls_back_to_configured_categories(spark, export_dir):
    assert available_categories(FolderExport(spark, export_dir), ["B"]) == [
        "Good",
        "Half",
        "Torn",
    ]
    assert available_categories(
        FolderExport(spark, export_dir / "nowhere"), ["B", "A"]
    ) == ["A", "B"]


def test_cache_serves_fresh_entries_and_refreshes_stale_entries(
    loader, export_dir, caplog
):
    initial_load = loader.load(sample_size=20)
    assert (
        initial_load.frame.count(),
        initial_load.refreshed,
        list(initial_load.failures),
    ) == (20, ["Good"], ["Torn", "Absent"])
    assert (
        "200 ratings lie outside 1 to 5" in caplog.text
        and "missing: text, timestamp, title" in caplog.text
    )

    (export_dir / "raw_review_Good.jsonl").write_text("{}")
    assert loader.load_category("Good").count() == 200
    assert loader.load_category("Good", use_cache=False).count() == 1
    assert loader.load_category("Good").count() == 200
    next_day_loader = replace(
        loader, clock=lambda: datetime.now(UTC) + timedelta(hours=24)
    )
    assert (
        next_day_loader.load_category("Good").count()
        == loader.load_category("Good").count()
        == 1
    )

    (export_dir / "raw_review_Good.jsonl").write_text("{")
    assert ("Good", "reviews", "failed", 0, 1) in next_day_loader.refresh().collect()
    with pytest.raises(LoadError, match="broken"):
        next_day_loader.load_category("Good")


def test_cache_expires_at_exactly_24_hours_and_accepts_future_timestamps(loader):
    loader.load(["Good"])
    written_at = (loader.cache_dir / "Good_reviews.parquet").written_at()
    ttl = timedelta(hours=24)
    for age, action in (
        (-ttl, "hit"),
        (ttl - timedelta(microseconds=1), "hit"),
        (ttl, "refreshed"),
    ):
        assert (
            replace(loader, clock=lambda now=written_at + age: now)
            .load(["Good"])
            .action("Good")
            == action
        )


def test_corrupt_cache_entry_is_reloaded_or_reported_without_affecting_others(
    loader, export_dir, tmp_path
):
    def truncate_cache_file():
        part_file = next((tmp_path / "cache" / "Half_reviews.parquet").glob("part-*"))
        part_file.write_bytes(part_file.read_bytes()[:100])

    loader = replace(loader, categories=["Good", "Half"])
    loader.load()
    truncate_cache_file()
    reloaded = loader.load()
    assert (reloaded.frame.count(), reloaded.hits, reloaded.refreshed) == (
        400,
        ["Good"],
        ["Half"],
    )
    truncate_cache_file()
    (export_dir / "raw_review_Half.jsonl").write_text("{")
    assert loader.refresh().take(2) == [
        ("Good", "reviews", "hit", 200, 200),
        ("Half", "reviews", "failed", 0, 0),
    ]


def test_all_null_field_is_not_reported_as_missing(loader, export_dir, caplog):
    (export_dir / "raw_review_Good.jsonl").write_text(
        '{"user_id": "u", "rating": null, "title": null, "text": "x"}'
    )
    loader.load(["Good"])
    assert "missing: parent_asin, timestamp\n" in caplog.text


def test_empty_file_loads_as_empty_table(loader):
    assert loader.load_category("Torn", "meta").count() == 0


def test_statistics_cover_every_configured_category(loader):
    categories = [*"ABCDEF", "Good"]
    assert (
        sorted(
            row.category
            for row in export_statistics(
                replace(loader, categories=categories)
            ).collect()
        )
        == categories
    )


def test_cache_serves_fresh_entries_when_export_is_unreachable(
    spark, loader, export_dir
):
    loader.load()
    result = replace(loader, export=FolderExport(spark, export_dir / "nowhere")).load()
    assert (result.frame.count(), result.hits, list(result.failures)) == (
        200,
        ["Good"],
        ["Torn", "Absent"],
    )


def test_unwritable_cache_only_logs_warning(loader, tmp_path, caplog):
    (tmp_path / "cache").write_text("a file where the folder should be")
    assert loader.load_category("Good", "meta").count() == 30
    assert "Could not write to the cache" in caplog.text


def test_export_statistics_report_failure_reason_per_category(loader):
    assert sorted(
        export_statistics(loader)
        .select("category", "total_records", "error_message")
        .collect()
    ) == [
        ("Absent", 0, "its reviews file is missing"),
        ("Good", 200, None),
        ("Torn", 0, "its reviews file is broken"),
    ]


def test_balancing_is_noop_below_cap(spark, sample_dir):
    assert_same_rows(
        ingestion.prepare_balanced_training_data(spark, sample_dir),
        collect_records(ingestion.prepare_training_data(spark, sample_dir)),
    )


def test_balancing_samples_partitioned_table_uniformly_above_cap(
    spark, folder, empty_dir, caplog
):
    reviews_df = spark.range(0, 120_000, numPartitions=1).selectExpr(
        "'A' category", "id timestamp", "id % 10 AS day"
    )
    (folder / "reviews.parquet").write(reviews_df, "day")
    (folder / "core_interactions.parquet").write(
        read_table(spark, empty_dir, "core_interactions")
    )
    sampled_timestamps = (
        ingestion.prepare_balanced_training_data(spark, str(folder))
        .toArrow()["timestamp"]
        .to_pylist()
    )
    assert len(sampled_timestamps) == len(set(sampled_timestamps)) == 100_000
    assert ("reviewmart.operators.sampling", logging.WARNING) in [
        record[:2] for record in caplog.record_tuples
    ]
    # All ten partitions share a file name, but rows at the same row index must be sampled independently.
    counts_by_row_index = Counter(ts // 10 for ts in sampled_timestamps)
    assert list(counts_by_row_index.values()).count(10) / 12_000 == pytest.approx(
        (5 / 6) ** 10, abs=0.02
    )


def test_read_reviews_preserves_ids_and_extra_columns_and_assigns_unique_ids(
    spark, folder
):
    (folder / "A_reviews.parquet").write(
        spark.sql("SELECT 900L review_id, 'u' user_id, 'x' `odd.name`")
    )
    (folder / "B_reviews.parquet").write(
        spark.sql("SELECT 7L review_id, 'u' user_id, 3 `odd.name`")
    )
    (folder / "C d_reviews.parquet").write(
        spark.range(0, 20, 1, 1).selectExpr("'v' user_id", "id % 2 half"), "half"
    )
    rows = sorted(
        read_reviews(folder).select("review_id", "category", "`odd.name`").collect()
    )
    assert rows == [
        (7, "B", "3"),
        (900, "A", "x"),
        *((review_id, "C d", None) for review_id in range(901, 921)),
    ]


def test_source_to_combined_interactions(spark, data_dir):
    core_counts = Counter(
        row.category
        for row in ingestion.combine_core_categories(spark, data_dir).collect()
    )
    source_records = {
        row["line_id"]: brute_force.json_object(row["line"])
        for row in read_table_records(data_dir, "source_lines")
    }
    expected = []
    for category, files in parsed_files(data_dir).items():
        if category not in core_counts and all(map(is_intact, files.values())):
            source_fields = {
                key
                for row in files["reviews"]
                for key in source_records[row["line_id"]]
            }
            for row in files["reviews"]:
                extra_fields = {
                    name: source_records[row["line_id"]].get(name)
                    for name in ("votes", "images")
                }
                row["timestamp"] = (
                    None if row["timestamp"] is None else float(row["timestamp"])
                )
                row["verified_purchase"] = bool(row["verified_purchase"])
                expected.append(
                    row
                    | extra_fields
                    | dict.fromkeys({"title", "text"} - source_fields, "")
                )

    result = collect_records(ingestion.source_to_combined_interactions(spark, data_dir))
    columns = ["category", *FIELDS["reviews"], "votes", "images"]
    assert_same_rows(
        select_columns(
            (row for row in result if row["category"] not in core_counts), columns
        ),
        select_columns(expected, columns),
    )
    assert (
        Counter(row["category"] for row in result if row["category"] in core_counts)
        == core_counts
    )
    user_mapping = sorted(
        {
            (row["user_id"], row["user_idx"])
            for row in result
            if row["user_id"] is not None
        }
    )
    assert [user_idx for _, user_idx in user_mapping] == list(range(len(user_mapping)))


def test_extra_fields_are_null_on_schema_mismatch(spark, tmp_path):
    cases = {
        '"votes": 3, "images": [{"url": "u", "size": 1}, null], "a.b": {}': (
            3,
            [(None, "u"), None],
        ),
        '"votes": "3", "images": [{"title": 1}]': (None, None),
        '"votes": 2.5, "images": ["u"]': (None, None),
        '"votes": null, "images": {"url": "u"}': (None, None),
        '"Votes": 1, "images": [], "twice": 1, "twice": 2': (None, []),
        '"votes": 4, "inner": {"twice": 1, "twice": 2}': (4, None),
    }
    lines = [
        ("raw_review_A.jsonl", f'{{"timestamp": {i}, {case}}}')
        for i, case in enumerate(cases)
    ]
    lines.append(("raw_meta_A.jsonl", ""))
    rows = [
        {"line_id": i, "file_name": file_name, "line": line}
        for i, (file_name, line) in enumerate(lines)
    ]
    data_dir = write_tables(
        tmp_path, {"source_lines": rows, "category_config": [{"category": "A"}]}
    )
    result_df = ingestion.source_to_combined_interactions(spark, data_dir).orderBy(
        "timestamp"
    )
    assert result_df.select("votes", "images").collect() == list(cases.values())


def test_folder_without_tables_raises_file_not_found(folder):
    with pytest.raises(FileNotFoundError):
        read_category_folder(folder)


def test_profile_is_saved_as_csv(spark, folder, tmp_path):
    (folder / "A, B_reviews.parquet").write(
        spark.createDataFrame(
            [(5.0, "ab"), (5.0, "abcde")], "rating double, text string"
        )
    )
    write_profile(read_reviews(folder), folder / "report")
    [part_file] = (tmp_path / "report" / "category_summary.csv").glob("*.csv")
    [row] = csv.DictReader(part_file.read_text().splitlines())
    assert (
        row["category"],
        row["length_median"],
        json.loads(row["rating_distribution"]),
    ) == (
        "A, B",
        "3.5",
        [{"rating": 5.0, "n": 2}],
    )
