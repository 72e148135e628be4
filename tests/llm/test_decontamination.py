"""Test WAND retrieval against exhaustive scoring, and leak detection on synthetic benchmark items."""

import math
from collections import Counter

import numpy as np
import pytest

from reviewmart.llm import decontamination, queries, wand
from reviewmart.llm.decontamination import LeakSettings, drop_contaminated, find_leaks
from tests.llm.support import frame, random_words, random_text
from tests.support import read_table_records

ITEM_SCHEMA = "item_id bigint, question string, answer string"


@pytest.mark.parametrize("block", [1, 4, 32])
def test_wand_retrieves_exactly_the_entries_above_the_threshold(monkeypatch, block):
    monkeypatch.setattr(wand, "POSTINGS_PER_BLOCK", block)
    rng = np.random.default_rng(block)
    weights = rng.random((40, 500)) ** 4 * (
        rng.random((40, 500)) < np.linspace(0.02, 0.9, 40)[:, None]
    )
    index = wand.build_inverted_index(*np.nonzero(weights), weights[weights > 0])
    for threshold in (0.01, 0.8, 1.5, 2.5, 4, 50) * 4:
        query = rng.choice(40, rng.integers(1, 25), replace=False)
        expected = {
            entry: score
            for entry, score in enumerate(weights[query].sum(axis=0))
            if score >= threshold
        }
        assert dict(wand.search(index, query.tolist(), threshold)) == pytest.approx(
            expected
        )


def test_bm25_is_normalized_by_item_self_score(spark):
    texts = ["a a b c d e f g h i j k", "a b x y z", "a q"]
    items = frame(
        spark,
        [(item_id, text, None) for item_id, text in enumerate(texts)],
        ITEM_SCHEMA,
    )
    [leak] = (
        find_leaks(
            frame(spark, [(1, "a a b c d e f g h")]), items, LeakSettings(term_words=1)
        )
        .first()
        .leaks
    )

    def bm25_weight(word):
        doc_freq = sum(word in text for text in texts)
        term_freq = texts[0].count(word)
        return (
            math.log(1 + (3 - doc_freq + 0.5) / (doc_freq + 0.5))
            * term_freq
            * 2.2
            / (term_freq + 1.2 * (0.25 + 0.75 * 12 / (19 / 3)))
        )

    assert leak.bm25 == pytest.approx(
        sum(map(bm25_weight, "abcdefgh")) / sum(map(bm25_weight, "abcdefghijk"))
    )


@pytest.mark.parametrize("postings_per_part", [1_000_000, 200])
def test_detects_full_partial_and_edited_leaks_among_edge_cases(
    spark, monkeypatch, postings_per_part
):
    monkeypatch.setattr(decontamination, "_POSTINGS_PER_PART", postings_per_part)
    words = random_words(40, 1)
    answer = random_text(10, 2)
    long_question = random_text(400, 3)
    question = " ".join(words)
    edited = " ".join("x" if i % 10 == 9 else word for i, word in enumerate(words))
    items = [(1, question, answer)] * 2 + [
        (2, long_question, None),
        (3, None, None),
        (4, "yes", ""),
        (None, "who are", "you"),
    ]
    cases = [
        (
            f"{random_text(offset, 5)} {question}? {answer} {random_text(70, 6)}",
            [(1, 1, 1)],
        )
        for offset in range(0, 130, 7)
    ]
    cases += [
        (
            f"{random_text(100_000, 7)} {question.upper().replace(' ', ',\n')}",
            [(1, 1, 0)],
        ),
        (f"{edited} {answer}", [(1, 0.9, 1)]),
        (" ".join(words[5:18]), [(1, 13 / 40, 0)]),
        (f"{long_question} {question} {answer}", [(1, 1, 1), (2, 1, None)]),
        ("Who are you?", [(None, 1, 1)]),
        (" ".join(reversed(words)), []),
        (" ".join(words[:11]), []),
        *[("yes", []), ("", []), (None, [])] * 2,
    ]
    actual = find_leaks(
        frame(spark, [(None, text) for text, _ in cases]),
        frame(spark, items, ITEM_SCHEMA),
    ).collect()
    assert Counter(
        (row.text, *(leak[1:] for leak in row.leaks)) for row in actual
    ) == Counter((text, *leaks) for text, leaks in cases)


def test_detects_answer_only_noncontiguous_and_cross_segment_leaks(spark):
    question = random_words(55, 1)
    answer = random_words(10, 2)
    long_question = random_words(130, 3)
    items = [
        (1, " ".join(question), " ".join(answer)),
        (2, " ".join(long_question), None),
        (3, random_text(58, 4), "ha " * 8),
    ]
    cases = [(answer, [1]), (answer[:8], [1]), (answer[:7], []), (["ha"] * 5, [3])]
    cases += [([*question[:5], *random_words(500, 5), *answer[5:]], [1])]
    cases += [
        (long_question[start : start + size], ids)
        for start in range(118)
        for size, ids in ((13, [2]), (12, []))
    ]
    rows = [
        (n, f"{random_text(n, 6)} {' '.join(words)} {random_text(70, 7)}")
        for n, (words, _) in enumerate(cases)
    ]
    actual = (
        find_leaks(frame(spark, rows), frame(spark, items, ITEM_SCHEMA))
        .orderBy("doc_id")
        .collect()
    )
    assert [[leak.item_id for leak in row.leaks] for row in actual] == [
        ids for _, ids in cases
    ]


def test_drop_contaminated_preserves_clean_rows_and_handles_empty_inputs(spark):
    docs = frame(spark, [(1, random_text(30, 1)), (2, random_text(30, 2))])
    items = frame(spark, [(1, random_text(20, 2), "")], ITEM_SCHEMA)
    assert drop_contaminated(docs, items).collect() == docs.take(1)
    assert drop_contaminated(docs, items.limit(0)).collect() == docs.collect()
    assert drop_contaminated(docs.limit(0), items).count() == 0


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    def normalize_text(row):
        return " ".join(
            "".join(c if c.isalnum() else " " for c in row["text"].lower()).split()
        )

    items = [normalize_text(row) for row in read_table_records(sample_dir, "benchmark")]
    texts = {
        row["doc_id"]: normalize_text(row)
        for row in read_table_records(sample_dir, "documents")
    }
    actual = queries.benchmark_contamination(spark, sample_dir).collect()
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    assert (
        len(actual) == len(texts)
        and {row.doc_id for row in actual if row.bm25 == 1} == exact_match_ids
    )
    assert all(row.bm25 > 0.5 for row in actual if row.contaminated)
