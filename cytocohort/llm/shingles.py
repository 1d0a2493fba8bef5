"""Texts as sets of word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from .word_hashes import sequence_hashes, word_slices


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Each row's distinct shingle hashes, sorted. A text with fewer words than a
    shingle has one, its whole sequence; one without words has none."""
    for first, end, words, row_words, _, _ in word_slices(texts, fold_case=True):
        shingles = sequence_hashes(words, length)
        for r in range(end - first):
            a, b = int(row_words[r]), int(row_words[r + 1])
            if b - a >= length:
                yield np.unique(shingles[a : b - length + 1])
            else:
                yield sequence_hashes(words[a:b], b - a) if b > a else np.zeros(0, np.uint64)
