"""Score documents by cross-entropy difference (Moore and Lewis 2010).

The target and background n-gram models share the same vocabulary, order and smoothing. The vocabulary
and the counts cover every document and are never collected or broadcast:

1. Group texts into blocks. Shuffle each block's distinct word hashes to the vocabulary shards to look
   up their word IDs.
2. Pre-aggregate n-gram counts within each block and shuffle them as one compressed row per shard,
   so even a very frequent n-gram is shuffled only once per block.
3. Sum the counts within each shard and return the global totals for each block's n-grams.
4. Join the totals back to the blocks and score every token under both models.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, isnotnull, lit

from reviewmart.llm.arrays import (
    lengths_to_offsets,
    group_by_shard,
    find_in_sorted,
    element_row_indices,
    pack_integers,
    hash_integers,
    to_list_array,
    unpack_integers,
)
from reviewmart.llm.batches import (
    iter_rows,
    rebatch,
    partial_sums,
    task_count,
    select_texts,
)
from reviewmart.llm.words import hash_strings, split_words, trailing_ngrams
from reviewmart.operators.checkpoints import Measured, checkpoint_with_stats
from reviewmart.operators.frames import aggregate, with_expressions, require_columns

# Reserved IDs for special tokens. Vocabulary word IDs start after these.
_START, _END, _UNKNOWN = 1, 2, 3
_BLOCK_BYTES = 4 << 20
_GRAMS_PER_SHARD = 2_000_000
_GRAMS_PER_MERGE = 500_000

_SCORES_SCHEMA = "doc_id bigint, n_tokens bigint, target_bits double, background_bits double, score double"


@dataclass(frozen=True)
class NgramSettings:
    """Settings shared by the target and background models.

    The vocabulary contains all words that occur at least ``min_count`` times in the target, optionally
    limited to the ``vocabulary_size`` most frequent. Out-of-vocabulary words map to a single unknown
    token, which is also counted and scored.
    Each order is smoothed towards the next lower order, using ``prior_weight`` as the pseudo-count.
    """

    order: int = 2
    vocabulary_size: int | None = None
    min_count: int = 2
    prior_weight: float = 1000.0

    def __post_init__(self) -> None:
        if self.order < 1 or self.prior_weight <= 0:
            raise ValueError("Order and prior weight must be positive")


def cross_entropy_difference(
    docs: DataFrame, is_target: Column, settings: NgramSettings = NgramSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``target_bits``, ``background_bits`` and ``score`` for each row of ``docs``.

    The target model is trained on rows where ``is_target`` is true, and the background model on all rows.
    Tokens are words split on ASCII whitespace, plus an end token. The bits columns hold the mean loss
    per token, and ``score`` is their difference: lower scores are more similar to the target.
    Scoring is leave-one-out: a row's own counts are excluded, so target rows get no advantage.

    A null or empty text is scored on its end token only. Rows with null or duplicate IDs are scored
    separately, and duplicate rows contribute to each other's counts. Without target rows, the vocabulary
    is empty and the target model is uniform. Other columns are ignored. Empty input gives empty output.
    """
    require_columns(docs, ["doc_id", "text"])
    target_flag = coalesce(is_target, lit(False)).alias("is_target")
    texts = select_texts(
        docs, col("doc_id").cast("bigint").alias("doc_id"), target_flag
    )
    vocabulary = _build_vocabulary(docs.filter(is_target), settings)
    blocks = _build_blocks(texts)
    token_totals = np.array(
        [[blocks.figures[name] or 0] for name in ("target_tokens", "tokens")]
    )
    num_word_shards = task_count(
        docs, blocks.figures["distinct_words"] or 0, _GRAMS_PER_SHARD
    )
    num_ngram_shards = task_count(
        docs, int(token_totals.max()) * max(settings.order - 1, 1), _GRAMS_PER_SHARD
    )
    word_ids = _lookup_word_ids(blocks.frame, vocabulary.frame, num_word_shards)
    base = (word_ids.figures["highest"] or _UNKNOWN) + 1
    num_outcomes = vocabulary.rows + 2

    def count_ngrams(block_table: pa.Table, responses: pa.Table) -> pa.Table:
        return _counts_by_shard(
            _encode_block(block_table, responses, num_word_shards),
            num_ngram_shards,
            base,
            settings,
        )

    def score_documents(block_table: pa.Table, responses: pa.Table) -> pa.Table:
        return _score_block(
            _encode_block(block_table, responses, num_word_shards),
            responses,
            num_ngram_shards,
            base,
            token_totals,
            num_outcomes,
            settings,
        )

    word_id_responses = word_ids.frame.drop("highest")
    partial_counts = (
        blocks.frame.drop("doc_ids")
        .groupBy("block")
        .cogroup(word_id_responses.groupBy("block"))
    )
    partial_counts = partial_counts.applyInArrow(
        count_ngrams, "shard bigint, block bigint, grams binary, counts binary"
    )
    sorted_counts = partial_counts.repartition(
        num_ngram_shards, "shard"
    ).sortWithinPartitions("shard")
    totals = sorted_counts.mapInArrow(
        _aggregate_shard_counts, "shard bigint, block bigint, counts binary"
    )
    all_responses = totals.unionByName(word_id_responses, allowMissingColumns=True)
    return (
        blocks.frame.groupBy("block")
        .cogroup(all_responses.groupBy("block"))
        .applyInArrow(score_documents, _SCORES_SCHEMA)
    )


def _build_vocabulary(target_docs: DataFrame, settings: NgramSettings) -> Measured:
    """Return each vocabulary ``word`` and its count ``n``. Ties at the ``vocabulary_size`` cutoff are broken by word."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for chunk in rebatch(batches, _BLOCK_BYTES):
            words = split_words(chunk["text"])
            yield pa.table(
                {
                    "word": words.vocabulary,
                    "n": np.bincount(words.codes, minlength=len(words.vocabulary)),
                }
            )

    partial_counts = select_texts(target_docs).mapInArrow(
        lambda batches: partial_sums(count_words(batches), ["word"]),
        "word string, n bigint",
    )
    frequent_words = aggregate(partial_counts, ["word"], n="sum(n)").filter(
        f"n >= {max(settings.min_count, 1)}"
    )
    if settings.vocabulary_size is not None:
        frequent_words = frequent_words.orderBy(desc("n"), "word").limit(
            settings.vocabulary_size
        )
    return checkpoint_with_stats(frequent_words, columnar=True)


def _build_blocks(texts: DataFrame) -> Measured:
    """Group texts into dictionary-encoded blocks: ``words`` holds the distinct hashes, and ``codes`` indexes them."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch(batches, _BLOCK_BYTES):
            words = split_words(chunk["text"])
            # Assign the smallest codes to the most frequent words for better compression.
            frequency_order = np.argsort(
                -np.bincount(words.codes, minlength=len(words.vocabulary)),
                kind="stable",
            )
            is_target = chunk["is_target"].cast(pa.int64()).to_numpy()
            token_counts = np.diff(words.bounds) + 1
            yield pa.record_batch(
                {
                    "doc_ids": to_list_array(
                        chunk["doc_id"], lengths_to_offsets([len(chunk)])
                    ),
                    "is_target": [pack_integers(is_target)],
                    "lengths": [pack_integers(token_counts + 1)],
                    "words": [
                        pack_integers(
                            hash_strings(words.vocabulary).view(np.uint64)[
                                frequency_order
                            ]
                        )
                    ],
                    "codes": [pack_integers(np.argsort(frequency_order)[words.codes])],
                    "n_words": [len(frequency_order)],
                    "n_target": [token_counts @ is_target],
                    "n_all": [token_counts.sum()],
                }
            )

    schema = (
        "doc_ids array<bigint>, is_target binary, lengths binary, words binary, codes binary,"
        " n_words bigint, n_target bigint, n_all bigint"
    )
    return checkpoint_with_stats(
        with_expressions(
            texts.mapInArrow(pack_blocks, schema), block="monotonically_increasing_id()"
        ),
        bucketed_by="block",
        distinct_words="sum(n_words)",
        target_tokens="sum(n_target)",
        tokens="sum(n_all)",
    )


def _lookup_word_ids(
    blocks: DataFrame, vocabulary: DataFrame, num_shards: int
) -> Measured:
    """Return the word IDs (``numbers``) for each block and shard. A task holds one vocabulary shard at a time."""

    def shard_vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = hash_strings(batch["word"]).view(np.uint64)
            counts = batch["n"].to_numpy()
            for shard, indices in group_by_shard(hashes, num_shards):
                yield pa.record_batch(
                    {
                        "shard": [shard],
                        "words": [pack_integers(hashes[indices])],
                        "n": [pack_integers(counts[indices])],
                    }
                )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_rows(batches):
            hashes = unpack_integers(block["words"], np.uint64)
            for shard, indices in group_by_shard(hashes, num_shards):
                yield pa.record_batch(
                    {
                        "shard": [shard],
                        "block": [block["block"]],
                        "words": [pack_integers(hashes[indices])],
                    }
                )

    def resolve_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, shard_rows in groupby(iter_rows(batches), itemgetter("shard")):
            vocabulary_hashes = np.zeros(0, np.uint64)
            word_ids = np.array([_UNKNOWN])
            for is_vocabulary, rows in groupby(
                shard_rows, lambda row: row["block"] is None
            ):
                if is_vocabulary:
                    vocabulary_hashes, word_ids = _assign_shard_word_ids(
                        list(rows), shard, num_shards
                    )
                    continue
                for request in rows:
                    resolved_ids = word_ids[
                        find_in_sorted(
                            vocabulary_hashes,
                            unpack_integers(request["words"], np.uint64),
                        )
                    ]
                    response = {
                        "shard": shard,
                        "block": request["block"],
                        "numbers": pack_integers(resolved_ids),
                        "highest": resolved_ids.max(),
                    }
                    yield pa.RecordBatch.from_pylist([response])

    requests = blocks.select("block", "words").mapInArrow(
        build_requests, "shard bigint, block bigint, words binary"
    )
    vocabulary_rows = vocabulary.mapInArrow(
        shard_vocabulary, "shard bigint, words binary, n binary"
    )
    combined_rows = requests.unionByName(vocabulary_rows, allowMissingColumns=True)
    sorted_rows = combined_rows.repartition(num_shards, "shard").sortWithinPartitions(
        "shard", isnotnull("block")
    )
    responses = sorted_rows.mapInArrow(
        resolve_requests, "shard bigint, block bigint, numbers binary, highest bigint"
    )
    return checkpoint_with_stats(responses, columnar=True, highest="max(highest)")


def _assign_shard_word_ids(
    parcels: list[dict], shard: int, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's sorted word hashes and their IDs, with the unknown token's ID appended.

    IDs are interleaved across shards and assigned by descending frequency within each shard.
    """
    hashes = np.concatenate(
        [unpack_integers(row["words"], np.uint64) for row in parcels]
    )
    counts = np.concatenate([unpack_integers(row["n"]) for row in parcels])
    hash_order = np.argsort(hashes)
    ranks = np.argsort(np.lexsort((hashes, -counts)))
    return hashes[hash_order], np.append(
        ranks[hash_order] * num_shards + shard + _UNKNOWN + 1, _UNKNOWN
    )


def _iter_shard_responses(
    hashes: np.ndarray, responses: pa.Table, column: str, num_shards: int
) -> Iterator[tuple]:
    """Yield the indices of the requested hashes and the unpacked response for each shard that a block queried."""
    payloads = responses.select(["shard", column]).drop_null().sort_by("shard")[column]
    for (_, indices), payload in zip(
        group_by_shard(hashes, num_shards), payloads, strict=True
    ):
        yield indices, unpack_integers(payload.as_py())


def _encode_block(block_table: pa.Table, responses: pa.Table, num_shards: int) -> dict:
    """Return the block with ``tokens`` added: each text's word IDs, wrapped in start and end tokens."""
    [block] = block_table.to_pylist()
    hashes = unpack_integers(block.pop("words"), np.uint64)
    lengths = unpack_integers(block["lengths"])
    word_ids = np.empty(len(hashes), np.int64)
    for indices, resolved_ids in _iter_shard_responses(
        hashes, responses, "numbers", num_shards
    ):
        word_ids[indices] = resolved_ids
    tokens = word_ids[unpack_integers(block.pop("codes"))]
    insert_positions = lengths_to_offsets(lengths - 2).repeat(2)[1:-1]
    return block | {
        "tokens": np.insert(tokens, insert_positions, [_START, _END] * len(lengths))
    }


def _extract_ngrams(
    block: dict, base: int, settings: NgramSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted distinct n-grams, the index of the one ending at each token per order, and text offsets.

    An n-gram is encoded as an integer whose digits in radix ``base`` are its token IDs. The 63-bit key
    space is split evenly between orders. N-grams that do not fit are identified by hash, as words are.
    """
    tokens = block["tokens"]
    offsets = lengths_to_offsets(unpack_integers(block["lengths"]))
    ngrams = []
    ngram_indices = []
    keys_per_order = min(base**settings.order, ((1 << 63) - 1) // settings.order)
    for context_length in range(settings.order):
        if base ** (context_length + 1) <= keys_per_order:
            keys = trailing_ngrams(tokens, offsets, context_length + 1, base)
        else:
            keys = (
                trailing_ngrams(
                    hash_integers(tokens).view(np.int64), offsets, context_length + 1
                )
                % keys_per_order
            )
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        ngram_indices.append(inverse + sum(map(len, ngrams)))
        ngrams.append(unique_keys + context_length * keys_per_order)
    return np.concatenate(ngrams), np.stack(ngram_indices), offsets


def _counts_by_shard(
    block: dict, num_shards: int, base: int, settings: NgramSettings
) -> pa.Table:
    ngrams, ngram_indices, offsets = _extract_ngrams(block, base, settings)
    target_indices = ngram_indices[
        :, unpack_integers(block["is_target"]).astype(bool).repeat(np.diff(offsets))
    ]
    counts = np.stack(
        [
            np.bincount(indices.ravel(), minlength=len(ngrams))
            for indices in (target_indices, ngram_indices)
        ]
    )
    shard_rows = [
        {
            "shard": shard,
            "block": block["block"],
            "grams": pack_integers(np.diff(ngrams[indices], prepend=0)),
            "counts": pack_integers(counts[:, indices].ravel()),
        }
        for shard, indices in group_by_shard(hash_integers(ngrams), num_shards)
    ]
    return pa.Table.from_pylist(shard_rows)


def _aggregate_shard_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum each shard's partial counts and yield the totals for each block's n-grams.

    To limit memory use, rows stay compressed while buffered and the shard count scales with the token count.
    """
    for _, shard_rows in groupby(iter_rows(batches), itemgetter("shard")):
        buffered_rows = list(shard_rows)
        ngrams, totals = _merge_ngram_counts(buffered_rows)
        for row in buffered_rows:
            counts = pack_integers(
                totals[
                    :, np.searchsorted(ngrams, np.cumsum(unpack_integers(row["grams"])))
                ].ravel()
            )
            yield pa.record_batch(
                {"shard": [row["shard"]], "block": [row["block"]], "counts": [counts]}
            )


def _merge_ngram_counts(parcels: Iterable[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Merge packed partial counts into sorted distinct n-grams and a two-row array of target and background counts."""

    def merge_partials(
        partials: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        ngrams, counts = (np.hstack(column) for column in zip(*partials))
        ngrams, inverse = np.unique(ngrams, return_inverse=True)
        return ngrams, np.stack(
            [np.bincount(inverse, model_counts) for model_counts in counts]
        ).astype(np.int64)

    partials, num_pending = [], 0
    for row in parcels:
        partials.append(
            (
                np.cumsum(unpack_integers(row["grams"])),
                unpack_integers(row["counts"]).reshape(2, -1),
            )
        )
        num_pending += len(partials[-1][0])
        if num_pending > _GRAMS_PER_MERGE:
            partials, num_pending = [merge_partials(partials)], 0
    return merge_partials(partials)


def _score_block(
    block: dict,
    responses: pa.Table,
    num_shards: int,
    base: int,
    token_totals: np.ndarray,
    num_outcomes: int,
    settings: NgramSettings,
) -> pa.Table:
    """Score each document in a block under both models.

    ``token_totals`` is each model's training token count, and ``num_outcomes`` is the number of distinct
    tokens that a model can predict.
    """
    ngrams, ngram_indices, offsets = _extract_ngrams(block, base, settings)
    ngram_totals = np.empty((2, len(ngrams)))
    for indices, counts in _iter_shard_responses(
        hash_integers(ngrams), responses, "counts", num_shards
    ):
        ngram_totals[:, indices] = counts.reshape(2, -1)

    doc_indices = element_row_indices(offsets)
    n_tokens = np.diff(offsets) - 1
    in_training = np.stack(
        [
            unpack_integers(block["is_target"]).astype(bool)[doc_indices],
            np.ones(len(doc_indices), bool),
        ]
    )
    context_counts = token_totals - in_training * n_tokens[doc_indices]
    probability = 1 / num_outcomes
    for order_indices in ngram_indices:
        _, inverse, doc_counts = np.unique(
            doc_indices * len(ngrams) + order_indices,
            return_inverse=True,
            return_counts=True,
        )
        leave_one_out_counts = (
            ngram_totals[:, order_indices] - in_training * doc_counts[inverse]
        )
        probability = (leave_one_out_counts + settings.prior_weight * probability) / (
            context_counts + settings.prior_weight
        )
        context_counts = np.roll(leave_one_out_counts, 1, axis=1)
    losses = -np.log2(probability)
    losses[:, offsets[:-1]] = 0
    target_bits, background_bits = (
        np.add.reduceat(losses, offsets[:-1], axis=1) / n_tokens
    )
    return pa.table(
        {
            "doc_id": pa.array(block["doc_ids"], pa.int64()),
            "n_tokens": n_tokens,
            "target_bits": target_bits,
            "background_bits": background_bits,
            "score": target_bits - background_bits,
        }
    )
