"""Tests for MinHash near-duplicate detection against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import duckdb
import numpy as np
import pytest

from reviewmart.llm import minhash, queries
from reviewmart.llm.arrays import lengths_to_offsets
from tests.llm.support import frame, random_words, random_text
from tests.support import assert_same_rows


def brute_force_clusters(rows, shingle_size):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, 1))
        } - {()}

    shingle_sets, clusters = [(doc_id, get_shingles(text)) for doc_id, text in rows], {
        doc_id: {doc_id} for doc_id, _ in rows
    }
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        if (
            None not in (left_id, right_id)
            and left
            and 100 * len(left & right) >= 80 * len(left | right)
        ):
            merged = clusters[left_id] | clusters[right_id]
            clusters |= dict.fromkeys(merged, merged)
    return Counter(
        (doc_id, len(shingles), min(clusters[doc_id]), doc_id == min(clusters[doc_id]))
        for doc_id, shingles in shingle_sets
    )


@pytest.mark.parametrize("size", [1, 5, 40, 3000])
def test_sketches_fill_every_bin_and_estimate_jaccard_within_tolerance(size):
    hashes = np.random.default_rng(size).integers(-(2**62), 2**62, (100, 3 * size))
    offsets = lengths_to_offsets([2 * size] * 100)
    left, right = (
        minhash.compute_similarity_sketches(subset.ravel(), offsets, 252)
        for subset in (hashes[:, size:], hashes[:, :-size])
    )
    estimates = (left == right).mean(axis=1)
    assert left.max() < np.iinfo(np.uint64).max
    assert (
        abs(estimates.mean() - 1 / 3) < 0.01
        and estimates.std() < 1.15 * (2 / 9 / 252) ** 0.5
    )


def test_clusters_match_brute_force_near_threshold_and_on_edge_cases(
    spark, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(minhash, "_SHINGLES_PER_TILE", 20_000)
    rng = random.Random(0)
    variants = [random_words(80, 0)]
    for i in range(250):
        words = list(rng.choice(variants[: 1 + i // 4]))
        for position in rng.sample(range(80), rng.randint(1, 8)):
            words[position] = f"edit{i}"
        variants.append(words)
    rows = list(zip(rng.sample(range(1000), len(variants)), map(" ".join, variants)))
    rows += [
        (1000 + copy_index, "many Copies\tof this") for copy_index in range(100)
    ] + [(2000, "MANY copies of this\n")]
    rows += [
        (2001, "a b c d e"),
        (2002, "a b c d e f"),
        (2003, "É"),
        (2004, "é"),
        (2005, "one"),
        (2006, " One "),
    ]
    rows += [
        (2007, random_text(50_000, 1)),
        (2008, random_text(45_000, 1)),
        (2009, random_text(30_000, 1)),
    ]
    rows += [
        (2010, None),
        (2011, ""),
        (2012, " "),
        (None, "one"),
        (2005, "one"),
        (2006, "é"),
    ]
    clusters_df = minhash.near_duplicates(
        frame(spark, rows), minhash.MinHashSettings(shingle_words=2)
    )
    assert Counter(clusters_df.collect()) == brute_force_clusters(rows, 2)


@pytest.mark.parametrize("id_type", ["bigint", "int"])
def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(
    spark, as_on_a_cluster, id_type
):
    rows = [
        (3, random_text(200, 1)),
        (2, random_text(190, 1)),
        (2, random_text(190, 1)),
        (4, random_text(99, 2)),
        (5, None),
        (None, "x"),
    ]
    rows += [(None, "y"), (6, random_text(99, 3)), (6, random_text(99, 4))]
    docs_df = frame(spark, [*rows, (None, "x")], f"doc_id {id_type}, text string")
    deduplicated_df = minhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes and Counter(
        row[:2] for row in deduplicated_df.collect()
    ) == Counter(rows[2:])


def test_empty_input_returns_no_rows(spark):
    assert minhash.near_duplicates(frame(spark, [])).count() == 0


def test_matches_reference_sql_on_sample_data(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = (
            connection.sql(queries.NEAR_DUPLICATE_DOCUMENTS_SQL)
            .to_arrow_table()
            .to_pylist()
        )
    assert_same_rows(queries.near_duplicate_documents(spark, sample_dir), expected)
