"""Tests for cross-entropy difference scoring against reference n-gram models rebuilt for each document."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from reviewmart.llm import lm_scoring, queries
from reviewmart.llm.lm_scoring import NgramSettings, cross_entropy_difference
from tests.llm.support import frame, random_text
from tests.support import assert_same_rows, read_table_records

SCHEMA = "doc_id bigint, text string, good boolean"


def reference_scores(rows, settings):
    word_counts = Counter(
        word
        for _, text, is_target in rows
        if is_target
        for word in (text or "").split()
    )
    ranked_words = sorted(
        (-n, word) for word, n in word_counts.items() if n >= settings.min_count
    )
    vocabulary = {word for _, word in ranked_words[: settings.vocabulary_size]}
    tokenized_docs = [
        (
            "^",
            *(word if word in vocabulary else "?" for word in (row[1] or "").split()),
            "$",
        )
        for row in rows
    ]

    def get_ngram(tokens, end, size):
        return size, tokens[max(end + 1 - size, 0) : end + 1]

    sizes = range(1, settings.order + 1)
    doc_ngram_counts = [
        Counter(
            get_ngram(tokens, end, size) for end in range(len(tokens)) for size in sizes
        )
        for tokens in tokenized_docs
    ]

    def compute_cross_entropy(tokens, train_indices):
        ngram_counts = Counter()
        total_tokens = sum(len(tokenized_docs[i]) - 1 for i in train_indices)
        token_losses = []
        for i in train_indices:
            ngram_counts.update(doc_ngram_counts[i])
        for end in range(1, len(tokens)):
            p = 1 / (len(vocabulary) + 2)
            for size in sizes:
                context_count = (
                    ngram_counts[get_ngram(tokens, end - 1, size - 1)]
                    if size > 1
                    else total_tokens
                )
                p = (
                    ngram_counts[get_ngram(tokens, end, size)]
                    + settings.prior_weight * p
                ) / (context_count + settings.prior_weight)
            token_losses.append(-math.log2(p))
        return math.fsum(token_losses) / (len(tokens) - 1)

    for doc_index, tokens in enumerate(tokenized_docs):
        train_indices = [i for i in range(len(rows)) if i != doc_index]
        target_bits = compute_cross_entropy(
            tokens, [i for i in train_indices if rows[i][2]]
        )
        background_bits = compute_cross_entropy(tokens, train_indices)
        yield {
            "doc_id": rows[doc_index][0],
            "n_tokens": len(tokens) - 1,
            "target_bits": target_bits,
            "background_bits": background_bits,
            "score": target_bits - background_bits,
        }


@pytest.mark.parametrize(("order", "has_target"), [(1, True), (3, True), (2, False)])
def test_edge_case_scores_match_reference_across_blocks_and_shards(
    spark, monkeypatch, order, has_target
):
    for name, value in {
        "_BLOCK_BYTES": 1_500,
        "_GRAMS_PER_SHARD": 4_000,
        "_GRAMS_PER_MERGE": 50,
    }.items():
        monkeypatch.setattr(lm_scoring, name, value)
    rows = [
        (n, random_text(40, n, "ab" if n % 2 else "abc"), has_target and n % 2 == 1)
        for n in range(30)
    ]
    rows += [
        (None, None, has_target),
        (1, "", None),
        (2, random_text(20_000, 9, "ab"), None),
        rows[3],
        rows[3],
    ]
    settings = NgramSettings(order, vocabulary_size=40, prior_weight=5)
    scores_df = cross_entropy_difference(
        frame(spark, rows, SCHEMA), col("good"), settings
    )
    assert_same_rows(scores_df, reference_scores(rows, settings))


def test_vocabulary_includes_all_repeated_words_in_large_target_corpus(spark):
    words = [f"w{i}" for i in range(101_000)]
    rows = [
        (1, " ".join(words * 2), True),
        (2, " ".join(words[99_900:100_000]), False),
        (3, random_text(100, 1), False),
    ]
    scores_df = cross_entropy_difference(frame(spark, rows, SCHEMA), col("good"))
    assert_same_rows(
        scores_df, reference_scores(rows, NgramSettings(vocabulary_size=len(words)))
    )


def test_counts_ngrams_too_long_to_pack_into_one_integer(spark):
    rows = [
        (n, f"{random_text(200, n % 3)} {random_text(20, n)}", n < 6) for n in range(8)
    ]
    settings = NgramSettings(order=8, prior_weight=5)
    scores_df = cross_entropy_difference(
        frame(spark, rows, SCHEMA), col("good"), settings
    )
    assert_same_rows(scores_df, reference_scores(rows, settings))


def test_scores_null_and_empty_documents(spark):
    rows = [(1, None, True), (2, "", False)]
    scores_df = cross_entropy_difference(frame(spark, rows, SCHEMA), col("good"))
    assert_same_rows(scores_df, reference_scores(rows, NgramSettings()))


def test_empty_input_returns_no_rows(spark):
    assert cross_entropy_difference(frame(spark, [], SCHEMA), col("good")).count() == 0


def test_high_quality_documents_score_lower_than_low_quality(spark, sample_dir):
    scores = dict(
        queries.quality_likeness_scores(spark, sample_dir)
        .select("doc_id", "score")
        .collect()
    )
    labels = read_table_records(sample_dir, "labels")
    low_quality, high_quality = (
        [scores[row["doc_id"]] for row in labels if row["quality"] == quality]
        for quality in (0, 1)
    )
    assert np.less.outer(high_quality, low_quality).mean() > 0.8
