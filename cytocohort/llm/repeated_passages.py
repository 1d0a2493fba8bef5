"""Removal of passages that an earlier document already has.

A window is 13 consecutive words. A word goes if one of the windows that cover
it also starts in a document with a smaller id. Two passes find these windows:

1. A count-min sketch of fixed size estimates how often each window occurs.
   What it counts is the window's anchor, the smallest hash of its runs of
   seven words: windows that are equal have equal anchors, so the estimate is
   never too low, and there are four times fewer anchors than windows. Every
   task sends its own sketch as short lists of cells, and these are merged.
2. Only windows estimated to repeat are grouped, exactly, by a hash of all
   their words. Before they leave a task, each block of documents settles what
   it can: a window that an earlier document of the block has needs no further
   proof, so a passage of a third of all documents sends a few rows per block.

A sketch that is too small for a corpus lets more windows through to the
second pass; it never loses one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .word_hashes import mix, sequence_hashes, starts_within_rows, word_slices

WINDOW_WORDS = 13
ANCHOR_WORDS = 7
#: Rows of the sketch, and cells in each (one bit in the merged sketch).
SKETCH_ROWS = 2
CELL_BITS = 27
_PAGE_BITS = 20
_PAGES = 1 << (CELL_BITS - _PAGE_BITS)
#: Bytes of text in which a task settles repeated windows on its own.
BLOCK_BYTES = 8 << 20


def _anchors(words: np.ndarray) -> np.ndarray:
    """For every run of 13 words, the smallest hash of its seven runs of seven."""
    runs = sequence_hashes(words, ANCHOR_WORDS)
    two = np.minimum(runs[:-1], runs[1:])
    four = np.minimum(two[:-2], two[2:])
    return np.minimum(four[:-3], four[3:])


def _cells(anchors: np.ndarray, row: int) -> np.ndarray:
    """The anchor's cell in a row of the sketch."""
    # an anchor is the smallest of several hashes, so its high bits are not even
    return (mix(anchors + np.uint64(row)) >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _partial_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """page, once, more: cells of a page that a block of texts hits once, or more often."""
    for batch in batches:
        for _, _, words, row_words, _, _ in word_slices(batch.column(0), slice_bytes=BLOCK_BYTES):
            if len(words) < WINDOW_WORDS:
                continue
            anchors = _anchors(words)
            new = starts_within_rows(row_words, WINDOW_WORDS)[: len(anchors)]
            # neighbouring windows of a text mostly share their anchor: one occurrence
            same = np.zeros(len(anchors), bool)
            same[1:] = (anchors[1:] == anchors[:-1]) & new[:-1]
            heads = row_words[:-1]
            same[heads[heads < len(same)]] = False
            anchors = anchors[new & ~same]
            pages, once, more = [], [], []
            for row in range(SKETCH_ROWS):
                cells, counts = np.unique(_cells(anchors, row), return_counts=True)
                bounds = np.searchsorted(cells, np.arange(_PAGES + 1) << _PAGE_BITS)
                for page in np.flatnonzero(np.diff(bounds)):
                    part = slice(bounds[page], bounds[page + 1])
                    pages.append(row * _PAGES + int(page))
                    once.append(_packed(cells[part][counts[part] == 1]))
                    more.append(_packed(cells[part][counts[part] > 1]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(pages, pa.int32()), pa.array(once, pa.binary()), pa.array(more, pa.binary())], names=["page", "once", "more"]
            )


def _packed(cells: np.ndarray) -> bytes:
    """Sorted cells of a page in two bytes each, after the number in each 65536."""
    inside = cells & ((1 << _PAGE_BITS) - 1)
    counts = np.bincount(inside >> 16, minlength=1 << (_PAGE_BITS - 16)).astype("<u4")
    return counts.tobytes() + (inside & 0xFFFF).astype("<u2").tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    parts = 1 << (_PAGE_BITS - 16)
    counts = np.frombuffer(data, "<u4", parts)
    return np.frombuffer(data, "<u2", offset=4 * parts) + (np.repeat(np.arange(parts), counts) << 16)


def _merged_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """page, repeated: a bit for each cell hit more than once in all; rows come sorted by page."""
    page, seen, repeated = None, None, None

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([page], pa.int32()), pa.array([np.packbits(repeated, bitorder="little").tobytes()], pa.binary())],
            names=["page", "repeated"],
        )

    for batch in batches:
        for own, once, more in zip(*[batch.column(i).to_pylist() for i in range(3)], strict=True):
            if own != page:
                if page is not None:
                    yield finished()
                page, seen, repeated = own, np.zeros(1 << _PAGE_BITS, bool), np.zeros(1 << _PAGE_BITS, bool)
            cells = _unpacked(once)
            repeated[cells[seen[cells]]] = True
            seen[cells] = True
            cells = _unpacked(more)
            seen[cells] = repeated[cells] = True
    if page is not None:
        yield finished()


def repeated_anchor_sketch(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """The merged sketch: bits of all rows and cells, 32 MB whatever the input."""
    pages = (
        docs.select(F.col(text_column).cast("string"))
        .mapInArrow(_partial_sketches, "page int, once binary, more binary")
        .repartition("page")
        .sortWithinPartitions("page")
        .mapInArrow(_merged_pages, "page int, repeated binary")
    )
    sketch = np.zeros((SKETCH_ROWS * _PAGES, (1 << _PAGE_BITS) // 8), np.uint8)
    for row in pages.toLocalIterator():
        sketch[row.page] = np.frombuffer(row.repeated, np.uint8)
    return sketch.reshape(SKETCH_ROWS, -1)


def _may_repeat(sketch: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    held = np.ones(len(anchors), bool)
    for row in range(SKETCH_ROWS):
        cells = _cells(anchors, row)
        held &= (sketch[row][cells >> 3] >> (cells & 7).astype(np.uint8) & 1).astype(bool)
    return held


def _claims(ids: np.ndarray, words: np.ndarray, row_words: np.ndarray, sketch: np.ndarray) -> list[np.ndarray]:
    """key, doc_id, start, end, settled of the windows of a block that may repeat.

    Settled rows are whole passages that earlier documents of the block have;
    they get keys of their own.
    """
    anchors = _anchors(words)
    at = np.flatnonzero(starts_within_rows(row_words, WINDOW_WORDS)[: len(anchors)] & _may_repeat(sketch, anchors))
    keys = sequence_hashes(words, WINDOW_WORDS)[at]
    row = np.searchsorted(row_words, at, side="right") - 1
    doc = ids[row]
    order = np.lexsort((doc, keys))
    heads = np.flatnonzero(np.concatenate([[True], keys[order][1:] != keys[order][:-1]])) if len(at) else np.zeros(0, int)
    earliest = np.empty(len(at), np.int64)
    earliest[order] = np.repeat(doc[order][heads], np.diff(np.append(heads, len(at))))
    open_ = earliest == doc
    start = at - row_words[row]
    # settled windows that touch or overlap in a document are one passage
    passed, in_row, from_ = at[~open_], row[~open_], start[~open_]
    fresh = np.ones(len(passed), bool)
    fresh[1:] = (in_row[1:] != in_row[:-1]) | (passed[1:] - passed[:-1] > WINDOW_WORDS)
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(passed))[: len(first)] - 1
    own_keys = mix(mix(doc[~open_][first].view(np.uint64)) + from_[first].astype(np.uint64))
    return [
        np.concatenate([keys[open_], own_keys]).view(np.int64),
        np.concatenate([doc[open_], doc[~open_][first]]),
        np.concatenate([start[open_], from_[first]]).astype(np.int32),
        np.concatenate([start[open_], from_[last]]).astype(np.int32) + WINDOW_WORDS,
        np.concatenate([np.zeros(int(open_.sum()), bool), np.ones(len(first), bool)]),
    ]


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id, start, end: words of a document that earlier documents have.

    Word positions count from 0, ends are exclusive; passages can overlap.
    """
    named = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text")
    )
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_anchor_sketch(named))
    names = ["key", "doc_id", "start", "end", "settled"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, end, words, row_words, _, _ in word_slices(batch.column(1), slice_bytes=BLOCK_BYTES):
                if len(words) >= WINDOW_WORDS:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c) for c in _claims(ids[first:end], words, row_words, sketch.value)], names=names
                    )

    claims = named.mapInArrow(run, "key long, doc_id long, start int, end int, settled boolean")
    earliest = F.min("doc_id").over(Window.partitionBy("key"))
    return claims.withColumn("earliest", earliest).where("settled or earliest < doc_id").select("doc_id", "start", "end")


def without_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id, text, n_words, n_removed: every document without its repeated passages.

    The words that stay are joined by single spaces. Null texts have no words;
    texts of fewer than 13 words stay whole, and so do rows without an id. Rows
    with equal ids do not repeat each other.
    """
    passages = (
        repeated_passages(docs, id_column, text_column)
        .select("doc_id", (F.shiftleft(F.col("start").cast("long"), 32) + F.col("end")).alias("span"))
        .groupBy("doc_id")
        .agg(F.collect_list("span").alias("spans"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, removed = [], [], []
            for text, spans in zip(batch.column(1), batch.column(2), strict=True):
                # white space of bytes is exactly what separates words
                words = (text.as_py() or b"").split()
                counts.append(len(words))
                if spans.is_valid:
                    span = spans.values.to_numpy()
                    depth = np.zeros(len(words) + 1, np.int64)
                    np.add.at(depth, span >> 32, 1)
                    np.add.at(depth, span & 0xFFFFFFFF, -1)
                    stays = np.cumsum(depth)[:-1] == 0
                    words = list(compress(words, stays.tolist()))
                texts.append(b" ".join(words))
                removed.append(counts[-1] - len(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                names=["doc_id", "text", "n_words", "n_removed"],
            )

    whole = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    return whole.join(passages, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        run, "doc_id long, text string, n_words long, n_removed long"
    )
