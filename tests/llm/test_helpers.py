"""Test the array, tiling and connected-components helpers shared by the operators."""

import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewmart.llm import components, tiles
from reviewmart.llm.arrays import (
    lengths_to_offsets,
    element_row_indices,
    pack_integers,
    unpack_integers,
)
from reviewmart.llm.batches import chunk_slices
from reviewmart.llm.sparse_joins import sparse_lookup
from reviewmart.llm.words import byte_ngrams, split_words
from reviewmart.operators.checkpoints import checkpoint_with_stats
from reviewmart.operators.frames import create_report_df

hypothesis_settings = settings(deadline=None, database=None)


@hypothesis_settings
@given(st.lists(st.integers(0, 2**63 - 1)))
def test_packed_integers_round_trip(values):
    assert unpack_integers(pack_integers(np.array(values, np.int64))).tolist() == values


@hypothesis_settings
@given(st.lists(st.text(" \t\n\x0b\x0c\r\xa0aBé😀"), min_size=1))
def test_split_words_and_byte_ngrams_handle_sliced_arrays(texts):
    column = pa.array(["before", *texts])[1:]
    words, (ngrams, offsets) = split_words(column), byte_ngrams(column, 3)
    for i, text in enumerate(map(str.encode, texts)):
        codes, padded = (
            words.codes[words.bounds[i] : words.bounds[i + 1]],
            b"\xff\xff" + text,
        )
        assert [
            word.encode() for word in words.vocabulary.take(codes).to_pylist()
        ] == text.split()
        expected = [
            int.from_bytes(padded[start : start + 3]) for start in range(len(text))
        ]
        assert ngrams[offsets[i] : offsets[i + 1]].tolist() == expected


def test_chunk_slices_cover_all_texts_with_bounded_size():
    texts = pa.array(["x" * 100] * 500 + ["y" * 50_000] + [""] * 500)
    chunks = [
        texts[chunk_slice].to_pylist() for chunk_slice in chunk_slices(texts, 10_000)
    ]
    assert sum(chunks, []) == texts.to_pylist() and chunk_slices(texts[:0]) == []
    assert all(
        len(chunk) < 100 and len("".join(chunk[:-1])) < 10_000 for chunk in chunks
    )


def test_counts_overlaps_of_rare_and_common_elements(monkeypatch):
    monkeypatch.setattr(tiles, "_CELLS_PER_STEP", 500)
    rng = np.random.default_rng(0)
    sets = [set(rng.zipf(1.3, rng.integers(0, 60)).tolist()) for _ in range(150)]
    is_probe, is_target = rng.random((2, 150)) < 0.6
    elements = np.array([x for values in sets for x in values])
    row_indices = element_row_indices(
        lengths_to_offsets([len(values) for values in sets])
    )
    expected = [
        [len(sets[p] & sets[t]) for t in np.flatnonzero(is_target)]
        for p in np.flatnonzero(is_probe)
    ]
    assert (
        tiles.count_overlaps(elements, row_indices, is_probe, is_target).tolist()
        == expected
    )


def test_each_probe_target_pair_appears_in_exactly_one_bounded_tile(spark):
    members_df = spark.range(205).selectExpr("id", "id < 200 AS large")
    grouped = tiles.assign_tiles(
        members_df, ["large"], "id", 30, probing="id % 2 = 0"
    ).groupBy("large", *tiles.TILE)
    tiles_df = grouped.agg(
        {"id": "collect_list", "is_probe": "collect_list", "is_target": "collect_list"}
    )
    pair_counts = Counter()
    for tile in tiles_df.collect():
        ids, probes, targets = (
            np.array(tile[f"collect_list({name})"])
            for name in ("id", "is_probe", "is_target")
        )
        assert len(ids) < 90
        pair_counts.update(product(ids[probes].tolist(), ids[targets].tolist()))
    assert pair_counts == Counter(
        [
            *product(range(0, 200, 2), range(200)),
            *product(range(200, 205, 2), range(200, 205)),
        ]
    )


@pytest.mark.parametrize("how", ["left", "semi", "anti"])
def test_sparse_lookup_matches_regular_join(spark, as_on_a_cluster, how):
    df = spark.range(3000).selectExpr("nullif(id % 2000, 7) AS key")
    lookup_table = checkpoint_with_stats(
        spark.range(0, 2000, 7).selectExpr("nullif(id, 7) AS key", "true AS listed")
    )
    keys = [None if i % 2000 == 7 else i % 2000 for i in range(3000)]
    joined = [(key, True if key is None or key % 7 == 0 else None) for key in keys]
    expected = (
        joined
        if how == "left"
        else [(key,) for key, matched in joined if bool(matched) == (how == "semi")]
    )
    assert Counter(
        sparse_lookup(df, lookup_table, ["key"], how, null_safe=True).collect()
    ) == Counter(expected)


@pytest.mark.parametrize(
    ("row_type", "table_type"), [("int", "bigint"), ("bigint", "int")]
)
def test_sparse_lookup_matches_int_and_bigint_join_keys(
    spark, as_on_a_cluster, row_type, table_type
):
    df = spark.range(100).selectExpr(f"{row_type}(id) AS key")
    lookup_table = checkpoint_with_stats(
        spark.range(0, 100, 7).selectExpr(f"{table_type}(id) AS key")
    )
    assert sorted(
        row.key for row in sparse_lookup(df, lookup_table, ["key"], "semi").collect()
    ) == list(range(0, 100, 7))


@pytest.mark.parametrize("shuffled", [False, True])
def test_connected_components_of_long_path_and_star_graphs(
    spark, monkeypatch, shuffled
):
    monkeypatch.setattr(components, "_EDGES_PER_HOME", 100)
    path = (
        random.Random(1).sample(range(-50, 150), 200) if shuffled else range(-50, 150)
    )
    star = [(2**62, leaf) for leaf in range(1000, 1500)]
    edges_df = create_report_df(
        spark,
        [*pairwise(path), *star, *star[:9], (700, 700), (800, None)],
        "a bigint, b bigint",
    )
    labels = components.connected_components(edges_df, "id").frame.collect()
    expected = dict.fromkeys(path, -50) | dict.fromkeys(
        [2**62, *range(1000, 1500)], 1000
    )
    assert sorted(labels) == sorted(expected.items())
