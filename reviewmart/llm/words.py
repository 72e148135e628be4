"""Vectorised tokenisation, word n-grams and byte n-grams for text batches, without a Python object per token."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reviewmart.llm.arrays import lengths_to_offsets, positions_in_row

# This byte never occurs in valid UTF-8, so it is safe to use as padding or a separator.
PAD_BYTE = 0xFF

_NGRAM_HASH_MULTIPLIER = 0x5851F42D4C957F2D


class Words(NamedTuple):
    """Dictionary-encoded words of a text batch: text i is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return the hash of the word at each position."""
        return hash_strings(self.vocabulary)[self.codes]


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, without normalisation."""
    token_lists = pc.ascii_split_whitespace(texts)
    encoded = token_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = lengths_to_offsets(token_lists.value_lengths().to_numpy())
    empty_positions = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    return Words(
        encoded.dictionary,
        np.delete(codes, empty_positions),
        offsets - np.searchsorted(empty_positions, offsets),
    )


def split_normalised_words(texts: pa.Array) -> Words:
    """Split texts into lowercase tokens of Unicode letters, marks and numbers, dropping punctuation and whitespace."""
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN \n]+", " ")
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a signed 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values)
    ).view(np.int64)


def trailing_ngrams(
    words: np.ndarray, offsets: np.ndarray, n: int, base: int = _NGRAM_HASH_MULTIPLIER
) -> np.ndarray:
    """Return the polynomial hash (in ``base``, modulo 2**64) of the ``n`` words ending at each position.

    N-grams at the start of a text are left-padded with zeros.
    """
    ngrams = words.astype(np.int64)
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    for _ in range(n - 1):
        ngrams = np.roll(ngrams, 1) * base
        ngrams[text_starts] = 0
        ngrams += words
    return ngrams


def word_ngrams(
    word_hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every complete word n-gram and the per-text offsets."""
    ngrams = trailing_ngrams(word_hashes, offsets, n)[
        positions_in_row(offsets) >= n - 1
    ]
    return ngrams, lengths_to_offsets(np.maximum(np.diff(offsets) - n + 1, 0))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes and the per-text offsets."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def byte_ngrams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte n-gram ending at each position as a big-endian integer, and the per-text offsets.

    Each text is left-padded with ``PAD_BYTE``. ``n`` must be at most 7.
    """
    data, offsets = utf8_bytes(texts)
    ngrams = data.astype(np.uint32 if n <= 4 else np.int64)
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    for pad_length in range(1, n):
        ngrams = np.roll(ngrams, 1)
        ngrams[text_starts] = int.from_bytes([PAD_BYTE] * pad_length)
        ngrams <<= 8
        ngrams |= data
    return ngrams, offsets
