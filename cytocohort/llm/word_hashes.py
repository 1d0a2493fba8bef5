"""Hashes of words and word sequences, computed over whole Arrow batches.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. These are single bytes in UTF-8, so texts are cut as
bytes, without decoding. Every hash depends only on the text, never on the
process, the batch or the machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPACES = np.array([9, 10, 11, 12, 13, 32], dtype=np.uint8)
_RANDOM = np.random.Generator(np.random.PCG64(20240517))
_BYTE_VALUES = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SLICE_BYTES = 4 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_table() -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[_SPACES] = False
    return table


_IS_WORD = _word_table()


def folded(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z turned into a-z."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the n+1 offsets of its rows; null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return (np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)), bounds


def word_slices(
    texts: pa.Array, fold_case: bool = False, slice_bytes: int = _SLICE_BYTES
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Cut the rows of a text column into words, a few megabytes of rows at a time.

    Yields (first row, end row, word hashes, row bounds into the words, start
    and end byte of each word counted from the first row's start).
    """
    data, bounds = text_buffers(texts)
    row, rows = 0, len(bounds) - 1
    while row < rows:
        end = int(np.searchsorted(bounds, bounds[row] + slice_bytes, side="right")) - 1
        end = min(max(end, row + 1), rows)
        part = data[bounds[row] : bounds[end]]
        starts, ends = word_spans(part, bounds[row : end + 1] - bounds[row])
        hashes = hash_words(folded(part) if fold_case else part, starts, ends)
        row_words = np.searchsorted(starts, bounds[row : end + 1] - bounds[row])
        yield row, end, hashes, row_words, starts, ends
        row = end


def word_spans(data: np.ndarray, bounds: np.ndarray, is_word: np.ndarray = _IS_WORD) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; a row's end also ends a word.

    ``is_word`` tells for each byte value whether it belongs to words.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = is_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = bounds[1:-1][bounds[1:-1] < len(data)]
    begins[cuts] = inside[cuts]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:]
    cuts = cuts[cuts > 0] - 1
    finishes[cuts] = inside[cuts]
    return np.flatnonzero(begins), np.flatnonzero(finishes) + 1


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    longest = int(lengths.max())
    powers = np.ones(longest, np.uint64)
    powers[1:] = _STEP
    powers = np.multiply.accumulate(powers)
    hashes = np.zeros(len(starts), np.uint64)
    # byte by byte for the many short words, then the few long ones on their own
    short = min(longest, 24)
    live = np.arange(len(starts))
    for i in range(short):
        live = live[lengths[live] > i] if i else live
        hashes[live] += _BYTE_VALUES[data[starts[live] + i]] * powers[i]
    for w in np.flatnonzero(lengths > short):
        tail = data[starts[w] + short : ends[w]]
        hashes[w : w + 1] += np.sum(_BYTE_VALUES[tail] * powers[short : lengths[w]], dtype=np.uint64)
    return mix(hashes + lengths.astype(np.uint64))


def sequence_hashes(words: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """A hash of every run of ``length`` consecutive words, one per start."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    factors = np.random.Generator(np.random.PCG64([seed, length])).integers(0, 2**63, length, dtype=np.uint64)
    total = np.zeros(n, np.uint64)
    for i, factor in enumerate(factors * np.uint64(2) + np.uint64(1)):
        total += words[i : i + n] * factor
    return mix(total)


def starts_within_rows(row_words: np.ndarray, length: int) -> np.ndarray:
    """Which word positions start a run of ``length`` words inside their own row."""
    total = int(row_words[-1])
    room = np.repeat(row_words[1:], np.diff(row_words)) - np.arange(total)
    return room >= length
