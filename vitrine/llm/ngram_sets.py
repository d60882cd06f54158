"""Word n-gram extraction and exact Jaccard similarity for batches of texts."""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from vitrine.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    split_words,
    window_ranks,
)

_MAX_MATRIX_CELLS = 1 << 22


def ngrams(
    values: np.ndarray, offsets: np.ndarray, n: int, combine: Callable[..., np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated n-grams and the count per text. Short texts are zero-padded."""
    lengths = np.diff(offsets)
    counts = np.where(lengths > 0, np.maximum(lengths - n + 1, 1), 0)
    starts = lengths_to_offsets(np.maximum(lengths, n))
    padded = np.zeros(starts[-1], values.dtype)
    padded[concat_ranges(starts[:-1], lengths)] = values
    return combine(padded, n)[concat_ranges(starts[:-1], counts)], counts


class NgramSets(NamedTuple):
    """Exact (unhashed) n-gram sets: one entry per text and distinct n-gram, sorted by n-gram."""

    grams: np.ndarray
    owners: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n: int) -> "NgramSets":
        """Build the n-gram sets of the lowercased texts. Each text must have at least one word."""
        words = split_words(texts).lower()
        grams, counts = ngrams(words.codes + 1, words.offsets, n, window_ranks)
        entries = np.sort(grams << 32 | np.repeat(np.arange(len(texts)), counts))
        grams, text_idx = np.divmod(entries[np.diff(entries, prepend=-1) > 0], 1 << 32)
        return cls(grams, text_idx, np.bincount(text_idx))

    def similarities(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the pairwise Jaccard similarities of the ``left`` and ``right`` texts.

        Entries that compare a text with itself are not meaningful.
        """
        is_shared = np.bincount(self.grams) > 1
        mask = is_shared[self.grams]
        columns = lengths_to_offsets(is_shared)[self.grams[mask]]
        text_idx = self.owners[mask]

        intersections = np.zeros((len(left), len(right)))
        n_shared = is_shared.sum()
        chunk_size = math.ceil(_MAX_MATRIX_CELLS / len(self.sizes))
        for start in range(0, n_shared, chunk_size):
            chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
            matrix = np.zeros(
                (len(self.sizes), min(chunk_size, n_shared - start)), np.float32
            )
            matrix[text_idx[chunk], columns[chunk] - start] = 1
            intersections += matrix[left] @ matrix[right].T
        return intersections / (
            self.sizes[left, None] + self.sizes[right] - intersections
        )
