"""Byte-level BPE encoding via a lookup table of distinct words, and decoding via a token piece table.

1. Each task pre-tokenizes its texts and stores them as dictionary-encoded blocks: the block's distinct
   words, plus the dictionary index (slot) of the word at each position.
2. The distinct words are hash-partitioned into shards. Each shard encodes a word once, however many
   blocks contain it. Even a very frequent word is shuffled only once per block.
3. The token ids are joined back to the blocks and assembled in position order. The blocks are bucketed,
   so the corpus itself is never shuffled.

The words for each (block, shard) pair are shuffled as one compressed row. A row per word would take
several times the size of the corpus.
"""

import ctypes
import json
import os
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from tokenizers import Tokenizer

from reviewmart.llm.arrays import (
    lengths_to_offsets,
    group_by_shard,
    pack_integers,
    to_list_array,
    unpack_integers,
)
from reviewmart.llm.batches import (
    chunk_slices,
    iter_rows,
    rebatch,
    limit_arrow_batch_size,
    task_count,
    select_texts,
)
from reviewmart.llm.words import PAD_BYTE, hash_strings, utf8_bytes
from reviewmart.operators.checkpoints import checkpoint_with_stats
from reviewmart.operators.frames import aggregate, with_expressions, require_columns
from reviewmart.operators.joins import get_shuffle_partitions

_BLOCK_BYTES = 16 << 20
_WORDS_PER_SHARD = 500_000
_WORDS_PER_CALL = 5_000
_TEXTS_PER_BATCH = 256
_SEPARATOR = bytes([PAD_BYTE])
_ENCODED_SCHEMA = "doc_id bigint, ids array<int>"

# The tokenizer's regex always splits between a byte of the first set and a byte of the second,
# regardless of its Unicode version. The tokenizer handles any further splits between these boundaries.
_WORD_BOUNDARIES = (
    (bytes(range(0x21, 0x7F)), b" \t\r\n"),
    (b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", b'.,;:!?")'),
    # Final bytes of multi-byte characters, excluding those that can end a Unicode whitespace character.
    (bytes(set(range(0x8B, 0xC0)) - {0x8E, 0x9F, 0xA0, 0xA8, 0xA9, 0xAF}), b" \t\r\n"),
)


@dataclass(frozen=True)
class ByteLevelBpe:
    """A byte-level BPE tokenizer, serialized in the JSON format of the tokenizers library."""

    definition: str

    def __post_init__(self) -> None:
        config = json.loads(self.definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        uses_default_regex = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        if (
            model["type"] != "BPE"
            or not uses_default_regex
            or pre_tokenizer["add_prefix_space"]
        ):
            raise ValueError(
                "Needs a byte-level BPE tokenizer with the usual word pattern and no prefix space"
            )
        if config["normalizer"] or model.get("dropout"):
            raise ValueError(
                "Words cannot be encoded on their own with a normalizer or with dropout"
            )
        for token in config["added_tokens"]:
            if (
                token["rstrip"]
                or token["single_word"]
                or len(pretokenize(pa.array([token["content"]]))[0]) > 1
            ):
                raise ValueError(
                    f"The added token {token['content']!r} reaches beyond one word"
                )

    @classmethod
    def from_file(
        cls, name: str = "byte_bpe_50k.json", folder: str | None = None
    ) -> "ByteLevelBpe":
        """Load the tokenizer from a local ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            )
        )

    def word_encoder(self) -> Tokenizer:
        """Return the tokenizer with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def piece_table(self) -> pa.Table:
        """Return a lookup table from each token ``id`` to its bytes (``piece``)."""
        # The vocabulary represents printable bytes as themselves, and the others as code points from 256 up.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        char_to_byte = {chr(byte): byte for byte in printable}
        char_to_byte |= {
            chr(code_point): byte
            for code_point, byte in enumerate(
                sorted(set(range(256)) - set(printable)), 256
            )
        }
        vocab = self.word_encoder().get_vocab(with_added_tokens=True)
        pieces = [
            (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )
            for token in vocab
        ]
        return pa.table(
            {
                "id": pa.array(vocab.values(), pa.int32()),
                "piece": pa.array(pieces, pa.large_binary()),
            }
        )


def encode(docs: DataFrame, bpe: ByteLevelBpe) -> DataFrame:
    """Tokenize the full ``text`` of each row of ``docs``, returning ``doc_id`` and the token ``ids``.

    No special tokens are added, but any that appear in a text are encoded. A null or empty text has
    no ids. Rows with a null or duplicate ``doc_id`` are not merged. Other columns are ignored, and
    empty input gives empty output.
    """
    return _map_in_arrow_with_cleanup(
        _blocks_with_ids(docs, bpe), _assemble_blocks, _ENCODED_SCHEMA
    )


def decode(encoded_df: DataFrame, bpe: ByteLevelBpe) -> DataFrame:
    """Decode each row's ``ids``, including special tokens, into a ``text`` column, replacing any existing one.

    The piece table is no larger than the tokenizer file, so it is broadcast and joined to the ids
    within each batch. Null and unknown ids are skipped, a null list decodes to an empty string, and
    invalid UTF-8 becomes U+FFFD.
    """
    require_columns(encoded_df, ["ids"])
    pieces_broadcast = encoded_df.sparkSession.sparkContext.broadcast(bpe.piece_table())

    @arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return _decode_ids(ids, pieces_broadcast.value)

    return limit_arrow_batch_size(encoded_df).withColumn(
        "text", decode_udf(col("ids").try_cast("array<int>"))
    )


def round_trip(docs: DataFrame, bpe: ByteLevelBpe) -> DataFrame:
    """Compute ``decode(encode(docs))``, decoding in the same worker that assembles the ids.

    Chaining the two calls needs a second Python worker per task, and passes every id through the JVM.
    """
    pieces_broadcast = docs.sparkSession.sparkContext.broadcast(bpe.piece_table())

    def assemble_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch.append_column(
                "text", _decode_ids(batch["ids"], pieces_broadcast.value)
            )
            for batch in _assemble_blocks(batches)
        )

    return _map_in_arrow_with_cleanup(
        _blocks_with_ids(docs, bpe),
        assemble_and_decode,
        f"{_ENCODED_SCHEMA}, text string",
    )


def pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, keeping leading whitespace. Return all words and the word count per text."""
    data, text_offsets = utf8_bytes(texts)
    end_masks, start_masks = np.zeros((2, 256), np.uint8)
    for rule, (end_bytes, start_bytes) in enumerate(_WORD_BOUNDARIES):
        end_masks[list(end_bytes)] |= 1 << rule
        start_masks[list(start_bytes)] |= 1 << rule
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = end_masks[data[:-1]] & start_masks[data[1:]]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(word_offsets) - 1,
        [None, pa.py_buffer(word_offsets), pa.py_buffer(data)],
    )
    return words, np.diff(np.searchsorted(word_offsets, text_offsets))


def _blocks_with_ids(docs: DataFrame, bpe: ByteLevelBpe) -> DataFrame:
    """Checkpoint the texts as blocks, and join each to the token ids of its distinct words (``parcels``)."""
    require_columns(docs, ["doc_id", "text"])
    texts_df = select_texts(docs, col("doc_id").cast("bigint").alias("doc_id"))
    blocks_df = _map_in_arrow_with_cleanup(
        texts_df,
        lambda batches: map(_build_block, rebatch(batches, _BLOCK_BYTES)),
        "doc_ids array<bigint>, lengths binary, slots binary, words binary, n_words bigint",
    )
    keyed_blocks_df = with_expressions(blocks_df, block="monotonically_increasing_id()")
    blocks = checkpoint_with_stats(
        keyed_blocks_df, bucketed_by="block", asked="sum(n_words)"
    )
    num_shards = min(
        task_count(docs, blocks.figures["asked"] or 0, _WORDS_PER_SHARD),
        get_shuffle_partitions(docs),
    )
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        bpe.word_encoder().to_str()
    )

    sharded_words_df = _map_in_arrow_with_cleanup(
        blocks.frame.select("block", "words"),
        lambda batches: _shard_words(batches, num_shards),
        "shard bigint, block bigint, slots binary, words binary",
    )
    encoded_words_df = _map_in_arrow_with_cleanup(
        sharded_words_df.repartition(num_shards, "shard"),
        lambda batches: _encode_with_cache(
            batches, Tokenizer.from_str(tokenizer_broadcast.value)
        ),
        "block bigint, slots binary, lengths binary, ids binary",
    )
    ids_by_block_df = aggregate(
        encoded_words_df, ["block"], parcels="collect_list(struct(slots, lengths, ids))"
    )
    return blocks.frame.drop("words", "n_words").join(
        ids_by_block_df.hint("merge"), "block", "left"
    )


def _map_in_arrow_with_cleanup(
    frame: DataFrame, func: Callable[[Iterator], Iterator], schema: str
) -> DataFrame:
    """Run ``mapInArrow``, then release freed memory so that reused Python workers do not stay at peak usage."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        _release_memory()

    return frame.mapInArrow(process_partition, schema)


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim_heap := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim_heap(0)


def _build_block(rows: pa.RecordBatch) -> pa.RecordBatch:
    _release_memory()
    pretokenized = (
        pretokenize(rows["text"][chunk_slice])
        for chunk_slice in chunk_slices(rows["text"])
    )
    dict_chunks, lengths = zip(
        *((words.dictionary_encode(), counts) for words, counts in pretokenized)
    )
    dict_chunks = pa.chunked_array(dict_chunks).unify_dictionaries().chunks
    words = dict_chunks[0].dictionary
    codes = [chunk.indices.to_numpy() for chunk in dict_chunks]
    # Giving frequent words small indices and keeping similar words adjacent improves compression.
    word_counts = pa.table(
        {
            "count": sum(np.bincount(chunk, minlength=len(words)) for chunk in codes),
            "word": words,
        }
    )
    order = pc.sort_indices(
        word_counts, [("count", "descending"), ("word", "ascending")]
    ).to_numpy()
    code_to_slot = np.argsort(order).astype(np.uint32)
    return pa.record_batch(
        {
            "doc_ids": to_list_array(rows["doc_id"], lengths_to_offsets([len(rows)])),
            "lengths": [pack_integers(np.concatenate(lengths))],
            "slots": [
                pack_integers(np.concatenate([code_to_slot[chunk] for chunk in codes]))
            ],
            "words": [_pack_words(words.take(order))],
            "n_words": [len(words)],
        }
    )


def _shard_words(
    batches: Iterator[pa.RecordBatch], num_shards: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_rows(batches):
        words = pa.array(_unpack_words(block["words"]), pa.large_binary())
        shard_rows = [
            {
                "shard": shard,
                "block": block["block"],
                "slots": pack_integers(np.diff(slots, prepend=0)),
                "words": _pack_words(words.take(slots)),
            }
            for shard, slots in group_by_shard(
                hash_strings(words).view(np.uint64), num_shards
            )
        ]
        if shard_rows:
            yield pa.RecordBatch.from_pylist(shard_rows)


def _encode_with_cache(
    batches: Iterator[pa.RecordBatch], encoder: Tokenizer
) -> Iterator[pa.RecordBatch]:
    """Encode each row's words using a per-task cache, tokenizing only the cache misses.

    The cache is cleared when full, as with too few shuffle partitions it might not fit in memory.
    """
    ids_by_word: dict[bytes, bytes] = {}
    # Disable the built-in cache: it never hits on distinct words, and would outlive the tokenizer in the worker.
    encoder.model._resize_cache(0)

    def encode_row(row: dict) -> dict:
        if len(ids_by_word) > 2 * _WORDS_PER_SHARD:
            ids_by_word.clear()
        words = _unpack_words(row["words"])
        cache_misses = [word for word in words if word not in ids_by_word]
        for chunk_start in range(0, len(cache_misses), _WORDS_PER_CALL):
            chunk = cache_misses[chunk_start : chunk_start + _WORDS_PER_CALL]
            tokens = encoder.encode(
                [word.decode() for word in chunk],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            id_bytes, offsets = np.array(tokens.ids, "<i4").tobytes(), np.searchsorted(
                tokens.word_ids, range(len(chunk) + 1)
            )
            ids_by_word.update(
                zip(
                    chunk,
                    (
                        id_bytes[start:end]
                        for start, end in pairwise((4 * offsets).tolist())
                    ),
                )
            )
        ids = [ids_by_word[word] for word in words]
        return {
            "block": row["block"],
            "slots": row["slots"],
            "lengths": pack_integers(np.fromiter(map(len, ids), np.int64) // 4),
            "ids": zstandard.compress(b"".join(ids)),
        }

    for batch in batches:
        yield pa.RecordBatch.from_pylist([encode_row(row) for row in batch.to_pylist()])


def _assemble_blocks(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return chain.from_iterable(map(_assemble_block, iter_rows(blocks)))


def _assemble_block(block: dict) -> Iterator[pa.RecordBatch]:
    """Replace each dictionary index in a block with its word's token ids, yielding small batches of texts."""
    shard_rows = block["parcels"] or []
    empty = np.zeros(0, np.int64)
    slots = np.concatenate(
        [empty, *(np.cumsum(unpack_integers(row["slots"])) for row in shard_rows)]
    )
    lengths = np.concatenate(
        [empty, *(unpack_integers(row["lengths"]) for row in shard_rows)]
    )
    ids = np.frombuffer(
        b"".join(zstandard.decompress(row["ids"]) for row in shard_rows), "<i4"
    )
    ids_by_slot = to_list_array(ids, lengths_to_offsets(lengths)).take(
        np.argsort(slots)
    )

    word_slots = unpack_integers(block["slots"], np.uint32)
    text_offsets = lengths_to_offsets(unpack_integers(block["lengths"]))
    for batch_start in range(0, len(text_offsets) - 1, _TEXTS_PER_BATCH):
        offsets = text_offsets[batch_start : batch_start + _TEXTS_PER_BATCH + 1]
        ids_per_word = ids_by_slot.take(word_slots[offsets[0] : offsets[-1]])
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    block["doc_ids"][batch_start : batch_start + _TEXTS_PER_BATCH],
                    pa.int64(),
                ),
                "ids": to_list_array(
                    ids_per_word.values,
                    ids_per_word.offsets.to_numpy()[offsets - offsets[0]],
                ),
            }
        )


def _decode_ids(ids: pa.Array, piece_table: pa.Table) -> pa.Array:
    """Decode each list of ids to text using a hash join with the piece table."""
    vocab_ids, pieces = (piece_table[name].chunk(0) for name in ("id", "piece"))
    texts = [pa.array([], pa.string())]
    for batch_start in range(0, len(ids), _TEXTS_PER_BATCH):
        id_lists = ids[batch_start : batch_start + _TEXTS_PER_BATCH]
        data, piece_offsets = utf8_bytes(
            pieces.take(pc.index_in(id_lists.flatten(), vocab_ids))
        )
        text_offsets = piece_offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        texts.append(
            pa.array(
                [
                    str(data[start:end], "utf-8", "replace")
                    for start, end in pairwise(text_offsets)
                ]
            )
        )
    return pa.concat_arrays(texts)


def _pack_words(words: pa.Array) -> bytes:
    return zstandard.compress(
        _SEPARATOR.join([*words.to_numpy(zero_copy_only=False), b""])
    )


def _unpack_words(packed: bytes) -> list[bytes]:
    return zstandard.decompress(packed).split(_SEPARATOR)[:-1]
