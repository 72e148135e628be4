"""Tests for toxicity scoring with positive-unlabelled (PU) learning. The insults are synthetic nonsense words."""

import numpy as np
import pyarrow as pa
import pytest

from reviewmart.llm import queries
from reviewmart.llm.arrays import lengths_to_offsets
from reviewmart.llm.toxicity import (
    ToxicitySettings,
    fit_non_negative_pu,
    score_toxicity,
    train_toxicity_model,
)
from reviewmart.llm.words import hash_strings
from tests.llm.support import frame, random_words, random_text
from tests.support import read_table_records

INSULTS = ("zurxy", "twyzzle", "squyrt")


def test_detects_unlabelled_toxic_texts_and_handles_edge_cases(spark):
    rows = [
        (n, f"{random_text(30, n)} {INSULTS[n % 3] if n % 5 == 0 else ''}")
        for n in range(600)
    ] + [(None, None)]
    positive_df = frame(spark, [*rows[:300:5], rows[0], rows[0]])
    model = train_toxicity_model(
        positive_df, frame(spark, rows), 0.2, ToxicitySettings(max_examples=500)
    )
    edge_cases = [
        (5, f"{random_text(80_000, 1)} ZURXY!"),
        (10, "twyzzles"),
        (1, random_text(80_000, 1)),
        (2, ""),
        (3, None),
    ]
    scored_rows = score_toxicity(
        frame(spark, [*rows[300:600], *edge_cases, *edge_cases]), model
    ).collect()
    assert len(scored_rows) == 310 and all(0 <= row.score <= 1 for row in scored_rows)
    assert [
        row.doc_id for row in scored_rows if (row.score >= 0.3) != (row.doc_id % 5 == 0)
    ] == []


def test_learns_every_word_in_large_toxic_vocabulary(spark):
    insults = [
        word for word in random_words(9_000, 1, "qrstuvwxyz0123456789") if len(word) > 5
    ]
    toxic_rows = [
        (1, insult + "!" * suffix_length)
        for insult in insults
        for suffix_length in range(8)
    ]
    non_toxic_df = spark.range(4 * len(toxic_rows)).selectExpr(
        "'a fine ' || translate(id, '0123456789', 'abcdefghij') AS text"
    )
    model = train_toxicity_model(
        frame(spark, toxic_rows),
        frame(spark, toxic_rows).select("text").union(non_toxic_df),
        0.2,
    )
    assert np.isin(hash_strings(pa.array(insults)), model.features).all()
    scored_rows = score_toxicity(
        frame(spark, [*((1, insult) for insult in insults), (0, "a fine bed")]), model
    ).collect()
    assert [row.text for row in scored_rows if (row.score >= 0.3) != row.doc_id] == []


def test_pu_risk_stays_non_negative_when_overfitting():
    positive = (np.arange(50), lengths_to_offsets([1] * 50))
    unlabelled = (np.arange(50, 550), lengths_to_offsets([1] * 500))
    weights, bias = fit_non_negative_pu(
        positive, unlabelled, 550, 0.3, ToxicitySettings()
    )
    scores = 1 / (1 + np.exp(-weights - bias))
    assert scores[50:].mean() - 0.3 * scores[:50].mean() > -0.03


@pytest.mark.parametrize("prior", [0, 0.25])
def test_scores_default_to_prior_without_positive_examples(spark, prior):
    empty_df = frame(spark, [])
    docs_df = frame(spark, [(1, "some text"), (2, None)])
    model = train_toxicity_model(empty_df, docs_df, prior)
    assert [
        row.score for row in score_toxicity(docs_df, model).collect()
    ] == pytest.approx([prior] * 2, abs=1e-9)
    assert score_toxicity(empty_df, model).count() == 0


def test_held_out_precision_and_recall(spark, large_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_records(large_dir, "labels")
    }
    held_out_rows = (
        queries.toxicity_scores(spark, large_dir).filter("held_out").collect()
    )
    y_true, y_pred = np.array(
        [
            (labels[row.doc_id], row.predicted)
            for row in held_out_rows
            if row.doc_id in labels
        ]
    ).T
    assert y_pred[y_true == 1].mean() > 0.85 and y_true[y_pred == 1].mean() > 0.85
