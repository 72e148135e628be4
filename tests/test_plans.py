"""Tests for scans and shuffles in query plans, and for checkpoint directory configuration."""

import re
from types import SimpleNamespace

import pytest

from reviewmart import queries
from reviewmart.operators.features import with_text_features
from reviewmart.operators.text import clean_text
from reviewmart.session import ensure_checkpoint_dir
from reviewmart.sources.tables import read_table


@pytest.fixture
def plan(spark, sample_dir, capsys):
    def explain_query(name):
        queries.discover_queries()[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def make_stub_session(master, configured_dir):
    """Return a stub session whose SparkContext has no checkpoint directory set yet."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": configured_dir}
    )


@pytest.mark.parametrize(
    "name",
    ["split_temporal", "kcore_filter", "encode_review_ids", "reviews_with_metadata"],
)
def test_narrow_projections_prune_text_columns_and_avoid_shuffles(plan, name):
    query_plan = plan(name)
    assert "ReadSchema" in query_plan and not re.search(
        "ReadSchema:.*(text|title):", query_plan
    )
    assert not re.search(r"\) Exchange|Cartesian|NestedLoop", query_plan)


def test_top_terms_applies_partial_limit_before_shuffle(plan):
    assert re.search(r"row_number\(\), 50, Partial", plan("category_top_terms"))


def test_filter_evaluates_cleaning_once_and_pushes_down_other_predicates(
    spark, sample_dir, capsys
):
    cleaned_df = with_text_features(
        clean_text(read_table(spark, sample_dir, "reviews"), "text")
    )
    cleaned_df.filter("text_length BETWEEN 10 AND 2000 AND category = 'Tools'").explain(
        "formatted"
    )
    query_plan = capsys.readouterr().out
    assert query_plan.count("lower(") == 1 and "EqualTo(category,Tools)" in query_plan


def test_cluster_requires_configured_checkpoint_dir():
    assert (
        ensure_checkpoint_dir(make_stub_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(make_stub_session("yarn", None))
