"""Test table-based BPE encoding and decoding against the reference tokenizer run on full texts."""

import hashlib
import random
import sys
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewmart.llm import bpe, queries
from tests.llm.support import frame, random_text
from tests.support import read_table_records

WHITESPACE_CHARS = [
    chr(codepoint) for codepoint in range(sys.maxunicode) if chr(codepoint).isspace()
] + ["᠎", "​"]
TEXT_FRAGMENTS = [
    *WHITESPACE_CHARS,
    *" " * 9,
    *"aZ9.,!?\")'é中😀\x00́",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(scope="module")
def model():
    return bpe.ByteLevelBpe.from_file()


@pytest.fixture(scope="module")
def tokenizer(model):
    return model.word_encoder()


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=20).map(
        "".join
    )
)
def test_pretokenize_splits_only_at_tokenizer_boundaries(tokenizer, text):
    def get_pretokens(segment):
        return [token for token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(segment)]

    words = [word.decode() for word in bpe.pretokenize(pa.array([text]))[0].to_pylist()]
    assert [token for word in words for token in get_pretokens(word)] == get_pretokens(
        text
    )
    assert [
        token_id for word in words for token_id in tokenizer.encode(word).ids
    ] == tokenizer.encode(text).ids


def in_two_steps(docs, model):
    return bpe.decode(bpe.encode(docs, model), model)


@pytest.mark.parametrize("round_trip", [bpe.round_trip, in_two_steps])
def test_edge_case_rows_round_trip_across_blocks(
    spark, model, tokenizer, monkeypatch, round_trip
):
    monkeypatch.setattr(bpe, "_BLOCK_BYTES", 3_000)
    monkeypatch.setattr(bpe, "_WORDS_PER_SHARD", 100)
    rng = random.Random(0)
    rows = [
        (doc_id, "".join(rng.choices(TEXT_FRAGMENTS, k=30))) for doc_id in range(200)
    ]
    rows += [(None, None), (1, ""), (2, random_text(30_000, 1)), (3, "x" * 20_000)] * 2
    actual = round_trip(frame(spark, rows), model).collect()
    assert Counter((row.doc_id, tuple(row.ids), row.text) for row in actual) == Counter(
        (doc_id, tuple(tokenizer.encode(text or "").ids), text or "")
        for doc_id, text in rows
    )


@pytest.mark.parametrize("rows", [[], [(1, ""), (2, None)]])
@pytest.mark.parametrize("round_trip", [bpe.round_trip, in_two_steps])
def test_round_trip_handles_input_without_words(spark, model, rows, round_trip):
    assert sorted(round_trip(frame(spark, rows), model).collect()) == [
        (doc_id, [], "") for doc_id, _ in rows
    ]


def test_decode_matches_tokenizer_for_arbitrary_ids(spark, model, tokenizer):
    rng = random.Random(1)
    sequences = [
        list(range(50_300)),
        *(rng.choices(range(300), k=9) for _ in range(400)),
    ]
    expected = [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in sequences
    ] + ["", "!"]
    encoded_df = frame(
        spark,
        list(enumerate([*sequences, None, [None, -1, 0]])),
        "doc_id bigint, given array<bigint>",
    )
    decoded_df = bpe.decode(
        encoded_df.selectExpr("doc_id", "given AS ids", "1 AS text"), model
    )
    assert [row.text for row in decoded_df.orderBy("doc_id").collect()] == expected


def test_shuffles_only_distinct_words(spark, model, capsys):
    bpe.round_trip(frame(spark, [(1, "some words")]), model).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        plan.count(") Exchange") == 2
        and "Bucketed: true" in plan
        and "ArrowEvalPython" not in plan
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError):
        bpe.ByteLevelBpe.from_file("word_bpe_49k.json")


def test_sample_digests_match_reference(spark, sample_dir, tokenizer):
    expected = []
    for row in read_table_records(sample_dir, "documents"):
        ids = tokenizer.encode(row["text"]).ids
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row["text"])
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert sorted(queries.token_round_trip(spark, sample_dir).collect()) == sorted(
        expected
    )
