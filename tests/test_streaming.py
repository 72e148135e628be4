"""Tests that streaming results are correct regardless of batching, arrival order and restarts."""

import pytest

from reviewmart.operators.ids import id_mappings
from reviewmart.queries import streams
from reviewmart.sources import batch_tables
from reviewmart.sources.tables import read_table
from reviewmart.streaming import intake, monitoring
from reviewmart.streaming.runner import read_stream
from tests import brute_force
from tests.support import (
    assert_same_rows,
    select_columns,
    collect_records,
    read_table_records,
    write_part,
)


def is_usable(row):
    return (
        None not in (row["user_id"], row["parent_asin"], row["rating"])
        and 1 <= row["rating"] <= 5
    )


def test_ingest_source_lines(spark, data_dir):
    parsed_files = brute_force.parse_export(
        read_table_records(data_dir, "source_lines"), "reviews"
    )
    expected = [
        {**row, "status": "quarantined" if row["broken"] else "landed"}
        for rows in parsed_files.values()
        for row in rows
    ]
    result = streams.stream_ingest_source_lines(spark, data_dir)
    assert_same_rows(result, select_columns(expected, result.columns))


def test_quarantine_preserves_raw_line(folder, tmp_path):
    # A synthetic truncated JSON line.
    write_part(
        tmp_path / "in" / "0.parquet",
        "source_lines",
        [{"line_id": 1, "file_name": "raw_review_A.jsonl", "line": '{"rat'}],
    )
    intake.land_review_lines(
        read_stream(folder / "in", "source_lines"), folder / "out"
    ).catch_up()
    assert (folder / "out" / "quarantine").read().select(
        "category", "line"
    ).collect() == [("A", '{"rat')]


def test_clean_reviews(spark, data_dir):
    rows = [
        brute_force.with_time_features(brute_force.with_text_features(row))
        for row in read_table_records(data_dir, "reviews")
    ]
    result = streams.stream_clean_reviews(spark, data_dir)
    assert_same_rows(
        result,
        select_columns(
            (
                row
                for row in rows
                if is_usable(row) and 10 <= row["text_length"] <= 2000
            ),
            result.columns,
        ),
    )


def test_users_reaching_threshold(spark, data_dir):
    history_by_user, feed_by_user = (
        brute_force.group_rows(
            filter(is_usable, read_table_records(data_dir, name)), "user_id"
        )
        for name in ("reviews", "review_feed")
    )
    expected = []
    for user, messages in feed_by_user.items():
        items = {row["parent_asin"] for row in history_by_user[user]}
        initial_count, reached_at = len(items), None
        for message in sorted(messages, key=lambda row: row["received_at"]):
            items.add(message["parent_asin"])
            if len(items) == 5 and not reached_at:
                reached_at = message["received_at"]
        if initial_count < 5 <= len(items):
            expected.append(
                {
                    "user_id": user,
                    "items_before": initial_count,
                    "items_now": len(items),
                    "reached_at": reached_at,
                }
            )
    assert_same_rows(streams.stream_users_reaching_threshold(spark, data_dir), expected)


@pytest.mark.parametrize(
    "job", [intake.encode_feed, monitoring.users_reaching_threshold]
)
def test_single_message_batch_avoids_full_history_scan(
    spark, folder, tmp_path, monkeypatch, as_on_a_cluster, job
):
    row_counts = []
    original_read = batch_tables.AppendTable.read

    def read_and_count(table, around=None):
        row_counts.append(original_read(table, around).count())
        return original_read(table, around)

    monkeypatch.setattr(batch_tables, "_ROWS_PER_SHARD", 100)
    monkeypatch.setattr(batch_tables.AppendTable, "read", read_and_count)
    reviews_df = spark.range(4000).selectExpr(
        "string(id DIV 4) user_id", "string(id % 4) parent_asin", "5D rating"
    )
    message = {
        "feed_id": 1,
        "received_at": 0,
        "user_id": "0",
        "parent_asin": "new",
        "rating": 5.0,
    }
    write_part(tmp_path / "in" / "0.parquet", "review_feed", [message])
    history = id_mappings(reviews_df) if job is intake.encode_feed else reviews_df
    [row] = (
        job(read_stream(folder / "in", "review_feed"), history, folder / "out")
        .catch_up()
        .collect()
    )
    assert (
        row[:3] == ((1, 0, None) if job is intake.encode_feed else ("0", 4, 5))
        and 0 < sum(row_counts) < 250
    )


@pytest.mark.parametrize(
    ("query", "table", "job", "history"),
    [
        (
            streams.stream_ingest_source_lines,
            "source_lines",
            intake.land_review_lines,
            None,
        ),
        (streams.stream_clean_reviews, "reviews", intake.clean_reviews, None),
        (streams.stream_encode_feed, "review_feed", intake.encode_feed, id_mappings),
        (
            streams.stream_first_interactions,
            "review_feed",
            monitoring.first_interactions,
            None,
        ),
        (
            streams.stream_validation_counts,
            "review_feed",
            monitoring.validation_counts,
            None,
        ),
        (
            streams.stream_item_rating_statistics,
            "reviews",
            monitoring.item_rating_statistics,
            None,
        ),
        (
            streams.stream_daily_category_activity,
            "review_feed",
            monitoring.daily_activity,
            None,
        ),
        (
            streams.stream_users_reaching_threshold,
            "review_feed",
            monitoring.users_reaching_threshold,
            lambda reviews_df: reviews_df,
        ),
    ],
)
def test_out_of_order_batches_and_crash_recovery_give_same_result(
    spark, awkward_dir, folder, tmp_path, query, table, job, history
):
    history_args = (
        [history(read_table(spark, awkward_dir, "reviews"))] if history else []
    )
    rows = read_table_records(awkward_dir, table)

    def write_and_process(*parts):
        for part in parts:
            write_part(tmp_path / "in" / f"{part}.parquet", table, rows[part::3])
        return job(
            read_stream(folder / "in", table, files_per_batch=1),
            *history_args,
            folder / "out",
        ).catch_up()

    write_and_process(2, 1)
    # Simulate a crash after the second batch is written but before it is recorded in the checkpoint commit log.
    for name in ("1", ".1.crc"):
        (tmp_path / "out" / "_checkpoint" / "commits" / name).unlink()
    assert_same_rows(write_and_process(0), collect_records(query(spark, awkward_dir)))
