"""Array helpers for processing Arrow batches of text in Spark tasks."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless the session already sets a limit.

    Intermediate arrays are tens of times larger than the input text, so this limit bounds worker
    memory. A text that exceeds the limit is not split and is sent in an oversized batch.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, "4m")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


class Words(NamedTuple):
    """Dictionary-encoded words of a batch. Text i maps to ``codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def lower(self) -> "Words":
        """Lowercase the words and deduplicate the resulting vocabulary."""
        encoded = pc.utf8_lower(self.vocabulary).dictionary_encode()
        return Words(
            encoded.dictionary, encoded.indices.to_numpy()[self.codes], self.offsets
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that depends only on its bytes."""
        vocab = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
        )
        return vocab_hashes[self.codes]


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. A null text yields no words."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    flat_tokens = tokens.flatten()
    non_empty = pc.binary_length(flat_tokens).to_numpy() > 0
    encoded = flat_tokens.filter(non_empty).dictionary_encode()
    offsets = lengths_to_offsets(non_empty)[
        lengths_to_offsets(tokens.value_lengths().to_numpy())
    ]
    return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer so that all output bits are equally well mixed."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of ``length`` hashes, indexed by start position."""
    num_windows = max(len(hashes) - length + 1, 0)
    combined = np.zeros(num_windows, np.uint64)
    for shift in range(length):
        combined *= _GOLDEN_GAMMA
        combined += hashes[shift : shift + num_windows]
    return mix64(combined)


def window_ranks(codes: np.ndarray, length: int) -> np.ndarray:
    """Rank each sliding window of ``length`` codes lexicographically, indexed by start position.

    Two windows share a rank if and only if they are equal; no hashing is involved. Uses prefix
    doubling, where each sort doubles the ranked length (Manber and Myers, 1993).
    """
    ranks, prefix_length = codes.astype(np.int64), 1
    while prefix_length < length:
        step = min(prefix_length, length - prefix_length)
        ranks = np.unique(ranks[:-step] << 32 | ranks[step:], return_inverse=True)[1]
        prefix_length += step
    return ranks
