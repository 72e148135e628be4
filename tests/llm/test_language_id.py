"""Test language ID code lengths against a reference implementation, and accuracy on held-out documents."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from reviewmart.llm import language_id, queries
from reviewmart.llm.language_id import (
    byte_code_lengths,
    identify_languages,
    filter_known_languages,
    train_language_models,
)
from tests.llm.support import frame, random_text
from tests.support import assert_same_rows, collect_records, read_table_records

SCHEMA = "lang string, text string"
LABELLED = [
    ("x", random_text(900, 1, "abcé")),
    ("y", random_text(900, 2, "cdefg")),
    ("z", random_text(900, 2, "cdefg")),
    ("x", "ab"),
]


def char_contexts(text):
    padded = b"\xff" * 3 + text.lower().encode()
    return [(padded[i - 3 : i], padded[i]) for i in range(3, len(padded))]


def reference_code_length(training_texts, text):
    tree, bits = defaultdict(Counter), 0
    for context, byte in (
        pair for sample in training_texts for pair in char_contexts(sample)
    ):
        for start in range(4):
            tree[context[start:]][byte] += 1
    for (context, byte), frequency in Counter(char_contexts(text)).items():
        excluded = set()
        for byte_counts in (
            tree[context[start:]] for start in range(4) if context[start:] in tree
        ):
            total = len(byte_counts) + sum(
                n for symbol, n in byte_counts.items() if symbol not in excluded
            )
            bits += frequency * math.log2(
                total / (byte_counts[byte] or len(byte_counts))
            )
            if byte in byte_counts:
                break
            excluded |= set(byte_counts)
        else:
            bits += frequency * math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def models(spark):
    return train_language_models(
        frame(spark, [*LABELLED, (None, "zzz"), ("w", None), ("w", "")], SCHEMA)
    )


def test_code_lengths_ties_and_texts_without_letters(spark, models):
    texts = [
        "a",
        "ABÉ cab",
        "defg fed",
        "defg fed",
        "中文 q",
        random_text(100_000, 3, "abcé"),
    ]
    rows = [("ignored", text) for text in [*texts, None, "", "12 ?!"]]
    actual = identify_languages(frame(spark, rows, SCHEMA), models).collect()
    assert len(actual) == len(rows)
    for row in actual:
        if row.text not in texts:
            assert (row.lang_pred, row.score, row.bits_per_byte) == ("und", 0, None)
            continue
        bits = {
            lang: reference_code_length(
                [t for label, t in LABELLED if label == lang], row.text
            )
            for lang in "xyz"
        }
        assert row.lang_pred == min(bits, key=bits.get)
        assert row.bits_per_byte * len(row.text.encode()) == pytest.approx(
            bits[row.lang_pred]
        )
        assert row.score == pytest.approx(
            1
            / sum(
                2 ** (bits[row.lang_pred] - code_length)
                for code_length in bits.values()
            )
        )


def test_multi_pass_scoring_matches_single_pass(spark, models, monkeypatch):
    docs = frame(
        spark,
        [(None, text) for text in ("c", "abé cab", "defg fed", "12", None)],
        SCHEMA,
    ).select("text")
    single_pass_rows = collect_records(identify_languages(docs, models))
    monkeypatch.setattr(language_id, "_NODES_PER_PASS", 1)
    assert_same_rows(identify_languages(docs, models), single_pass_rows)


def test_large_tree_retains_all_contexts(spark):
    text = random_text(130_000, 1, "abcdefghijklmnopqrstuvwxyz")
    [tree] = train_language_models(
        frame(spark, [("x", text)], SCHEMA), order=6
    ).trees.values()
    padded = b"\xff" * 6 + text.encode()
    assert sum(len(level[2]) for level in tree.values()) > 2_000_000
    assert len(tree[6][2]) == len(
        {padded[start : start + 7] for start in range(len(text))}
    )


def test_pruned_tree_respects_max_nodes_and_probabilities_sum_to_one(spark):
    pruned = train_language_models(
        frame(spark, LABELLED, SCHEMA), order=5, max_nodes=1200
    )
    assert (
        300
        < sum(
            len(level[2]) for tree in pruned.trees.values() for level in tree.values()
        )
        <= 1200
    )
    for context in (b"abcab", b"qqqqq", b"def c"):
        ngrams = int.from_bytes(context) * 256 + np.arange(256)
        assert [
            np.exp2(-byte_code_lengths(tree, ngrams)).sum()
            for tree in pruned.trees.values()
        ] == pytest.approx([1] * 3)


def test_filter_drops_documents_matching_no_language_model(spark, models):
    docs = frame(
        spark,
        [(None, "abc cab"), ("x", "完全不同的文字"), ("x", None), ("x", "42")],
        SCHEMA,
    )
    assert filter_known_languages(docs, models).collect() == docs.take(1)


def test_filter_drops_unseen_languages_in_same_script_and_keeps_sample_documents(
    spark, sample_dir
):
    # Synthetic test sentences.
    unseen_language_texts = [
        "Questa mattina sono andato al mercato con mia sorella per comprare frutta e verdura fresca.",
        "Gisteren zijn we met de kinderen naar het strand gefietst, maar het begon al snel te regenen.",
        "Ontem fomos ao mercado comprar peixe fresco para o jantar com os nossos vizinhos.",
    ]
    docs = queries.read_documents(spark, sample_dir)
    trained_models = train_language_models(docs)
    assert (
        filter_known_languages(
            frame(spark, [(None, text) for text in unseen_language_texts], SCHEMA),
            trained_models,
        ).count()
        == 0
    )
    assert filter_known_languages(docs, trained_models).count() == docs.count()


def test_untrained_models_predict_und_and_drop_only_texts_without_letters(spark):
    empty_df = frame(spark, [], SCHEMA)
    docs = frame(spark, [(None, "abc"), (None, "1")], SCHEMA)
    untrained = train_language_models(empty_df)
    assert [row.lang_pred for row in identify_languages(docs, untrained).collect()] == [
        "und",
        "und",
    ]
    assert (
        filter_known_languages(docs, untrained).count() == 1
        and identify_languages(empty_df, untrained).count() == 0
    )


def test_held_out_accuracy(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_table_records(sample_dir, "documents")
    }
    actual = queries.document_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in actual} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in actual if row.held_out])
        > 0.98
    )
