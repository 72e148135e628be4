"""Tests for atomic publishing, idempotent commits and recovery from interrupted writes."""

import pytest

from reviewmart.operators.frames import create_report_df
from reviewmart.operators.ids import id_mappings
from reviewmart.sources import batch_tables
from reviewmart.sources.batch_tables import AppendTable, KeyedTable
from reviewmart.sources.category_files import CategoryFiles
from reviewmart.sources.files import Location
from reviewmart.sources.tables import read_table


def stop(*_):
    raise RuntimeError("stopped")


@pytest.fixture
def reviews(spark, awkward_dir):
    return read_table(spark, awkward_dir, "reviews")


@pytest.fixture
def feed(spark, awkward_dir):
    return read_table(spark, awkward_dir, "review_feed")


def test_publish_preserves_old_output_on_failure_and_archives_it_on_success(
    spark, folder, tmp_path
):
    folder.publish("table", spark.range(1))
    with pytest.raises(RuntimeError), folder.publishing() as staging:
        (staging / "table").write(spark.range(2))
        raise RuntimeError("stopped")
    assert (folder / "table").read().count() == 1

    assert folder.publish("table", spark.range(3)).count() == 3
    assert sorted(path.name for path in tmp_path.iterdir()) == ["_replaced", "table"]
    assert [
        (folder / "_replaced" / name).read().count()
        for name in (folder / "_replaced").names()
    ] == [1]


def test_unsafe_category_names_round_trip_without_path_traversal(spark, folder):
    names = ["", "../up", "a/b", "_hidden", ".dot", "50%25", "a:b", "[x]*", "é ö"]
    files = CategoryFiles(folder / "inner", "meta")
    files.write(
        spark.createDataFrame([(name,) for name in names[1:]], "category string"), names
    )
    assert folder.names() == ["inner"]
    assert {name: table.read().collect() for name, table in files.found().items()} == {
        name: [(name,)] if name else [] for name in names
    }


def test_batch_commit_is_idempotent(spark, folder):
    table = AppendTable(folder, "id bigint")
    assert table.read().count() == 0
    assert [table.commit(spark.range(2), batch_id) for batch_id in (0, 0, 1)] == [
        True,
        False,
        True,
    ]
    assert table.read().count() == 4


@pytest.mark.parametrize("renames", range(5))
def test_failure_at_any_rename_does_not_mix_output_versions(
    folder, monkeypatch, renames
):
    def publish(version):
        with folder.publishing() as staging:
            for name in ("mappings", "splits"):
                (staging / name).write_text(version)

    publish("old")
    allowed_moves = iter([Location.move_to] * renames)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(
            Location,
            "move_to",
            lambda source, target: next(allowed_moves, stop)(source, target),
        )
        publish("new")
    assert len({(folder / name).read_text() for name in folder.names()}) <= 1
    folder.finish_publishing()
    assert [(folder / name).read_text() for name in folder.names()] == [
        "new" if renames else "old"
    ] * 2


def test_tiered_compaction_never_rewrites_first_batch(spark, folder):
    schema, all_rows = "key int, value int", []
    append_table = AppendTable(folder / "plain", schema, ["value"], merge_every=2)
    keyed_table = KeyedTable(folder / "keyed", schema, ["key"], merge_every=2)
    for batch_id, keys in enumerate([[1, 2], [2], [3, 2], [1], [4], [4, 3]]):
        rows = [(key, batch_id) for key in keys]
        all_rows += rows
        for table, expected in (
            (append_table, all_rows),
            (keyed_table, dict(all_rows).items()),
        ):
            table.commit(create_report_df(spark, rows, schema))
            assert sorted(table.read().collect()) == sorted(expected)
            assert sorted(table.read_batch(batch_id).collect()) == sorted(rows)
    assert (
        append_table.folder.names()
        == keyed_table.folder.names()
        == ["batch=0", "batch=4", "batch=5"]
    )
    assert not append_table.commit(append_table.read(), batch=3)


def test_key_lookup_reads_one_shard_per_batch(spark, folder, monkeypatch):
    monkeypatch.setattr(batch_tables, "_ROWS_PER_SHARD", 100)
    table = KeyedTable(
        folder, "id bigint, value int", ["id"], shard_by="id", merge_every=2
    )
    for value, row_count in enumerate([1000, 0, 500]):
        table.commit(spark.range(row_count).selectExpr("id", f"{value} AS value"))
    pruned_df = table.read(around=spark.range(7, 8))
    assert (len(pruned_df.inputFiles()), len(table.read().inputFiles())) == (2, 17)
    assert pruned_df.filter("id = 7").collect() == [(7, 2)]
