"""Benchmark items found inside documents.

Items are short and documents can be very long, so what counts is containment:
the share of an item's word shingles that a document holds. Items are
partitioned by the size of their shingle set. Each item's signature is its
minwise shingles, those whose hash lies below the cut-off of its partition,
which keeps signatures about equally long whatever the item's size. Documents
that hold enough of a signature are candidates, and a candidate is confirmed by
the exact containment of the whole item.

Documents are read once. A bitmap of fixed size, filled with the items'
shingles, is sent to the tasks; only document shingles that hit it are kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import staged
from .word_hashes import sequence_hashes, starts_within_rows, word_slices

SHINGLE_WORDS = 5
LEAST_CONTAINMENT = 0.75
#: Expected length of a signature; the shortest items use all their shingles.
SIGNATURE = 24
#: Cells of the bitmap (4 MB); a power of two.
BITMAP_CELLS = 1 << 25
_PAGE = 32768  # bits in one value of bitmap_construct_agg


def _item_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """id, shingles, words of each item; an item of fewer words than a shingle
    is one shingle of all its words."""
    for batch in batches:
        for first, end, words, row_words, _, _ in word_slices(batch.column(1), fold_case=True):
            found, lengths = [], np.minimum(np.diff(row_words), SHINGLE_WORDS)
            for at, stop, length in zip(row_words[:-1], row_words[1:], lengths, strict=True):
                found.append(np.unique(sequence_hashes(words[at:stop], int(length))).view(np.int64) if length else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, end - first), pa.array(found, pa.list_(pa.int64())), pa.array(lengths, pa.int32())],
                names=["id", "shingles", "words"],
            )


def _held_rows(batches: Iterator[pa.RecordBatch], held: Callable[[np.ndarray], np.ndarray], lengths: list[int]) -> Iterator[pa.RecordBatch]:
    """id and distinct shingles of these lengths, of the documents that hold such of items."""
    for batch in batches:
        for first, end, words, row_words, _, _ in word_slices(batch.column(1), fold_case=True):
            rows, shingles = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            for length in lengths:
                hashes = sequence_hashes(words, length)
                at = np.flatnonzero(starts_within_rows(row_words, length)[: len(hashes)] & held(hashes))
                rows.append(np.searchsorted(row_words, at, side="right") - 1)
                shingles.append(hashes[at])
            pairs = np.unique(np.stack([np.concatenate(rows).astype(np.uint64), np.concatenate(shingles)], axis=1), axis=0)
            docs, starts = np.unique(pairs[:, 0], return_index=True)
            found = np.split(pairs[:, 1].view(np.int64), starts[1:])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(first + docs.astype(np.int64))), pa.array(found[: len(docs)], pa.list_(pa.int64()))],
                names=["id", "shingles"],
            )


def _bitmap(shingles: DataFrame) -> np.ndarray:
    cell = F.pmod("shingle", F.lit(BITMAP_CELLS))
    pages = (
        shingles.groupBy(F.floor(cell / _PAGE).alias("page")).agg(F.bitmap_construct_agg(cell % _PAGE).alias("bits")).collect()
    )
    bitmap = np.zeros(BITMAP_CELLS // 8, np.uint8)
    for page in pages:
        bitmap[page.page * _PAGE // 8 :][: _PAGE // 8] = np.frombuffer(page.bits, np.uint8)
    return bitmap


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    least_containment: float = LEAST_CONTAINMENT,
) -> DataFrame:
    """id, item_id, shared, n_shingles, containment of every item found in a document.

    Words are compared without regard to the case of A-Z. An item of fewer than
    five words is found where a document holds all of them in a row. Texts
    without words, null texts and rows without an id are never found. Repeated
    rows and items are reported once.
    """
    item_type = items.schema[item_column].dataType.simpleString()
    sets = (
        items.where(F.col(item_column).isNotNull())
        .select(item_column, F.col("text").cast("string"))
        .mapInArrow(_item_rows, f"id {item_type}, shingles array<long>, words int")
        .where(F.size("shingles") > 0)
        .select(F.col("id").alias("item"), "shingles", F.size("shingles").alias("n_shingles"), "words")
        .dropDuplicates(["item"])
    )
    sets = staged(sets)
    lengths = sorted(row.words for row in sets.select("words").distinct().collect())
    bitmap = docs.sparkSession.sparkContext.broadcast(_bitmap(sets.select(F.explode("shingles").alias("shingle"))))

    def hits(hashes: np.ndarray) -> np.ndarray:
        cells = (hashes & np.uint64(BITMAP_CELLS - 1)).astype(np.int64)
        return (bitmap.value[cells >> 3] >> (cells & 7).astype(np.uint8) & 1).astype(bool)

    doc_type = docs.schema[id_column].dataType.simpleString()
    found = staged(
        docs.where(F.col(id_column).isNotNull())
        .select(id_column, F.col(text_column).cast("string"))
        .mapInArrow(lambda b: _held_rows(b, hits, lengths), f"id {doc_type}, shingles array<long>")
    )
    # partitions by size, in powers of two; a hash below the cut-off is minwise,
    # and so is an item's smallest hash, which stands first
    partition = F.pow(2.0, F.floor(F.log2("n_shingles")))
    minwise = F.filter(
        "shingles",
        lambda x, i: (i == 0) | (F.shiftrightunsigned(x, 1).cast("double") / 2.0**63 < SIGNATURE / partition),
    )
    signatures = sets.select("item", minwise.alias("minwise")).select(
        "item", F.size("minwise").alias("length"), F.explode("minwise").alias("shingle")
    )
    candidates = (
        found.select("id", F.explode("shingles").alias("shingle"))
        .join(signatures, "shingle")
        .groupBy("id", "item", "length")
        .agg(F.count_distinct("shingle").alias("matches"))
        # a third of what is expected at the least containment
        .where(F.col("matches") >= F.col("length") * (least_containment / 3))
    )
    shared = F.size(F.array_intersect("held", "shingles"))
    return (
        candidates.select("id", "item")
        .join(found.withColumnRenamed("shingles", "held"), "id")
        .join(sets, "item")
        .select(
            F.col("id").alias(id_column),
            F.col("item").alias(item_column),
            shared.alias("shared"),
            "n_shingles",
            (shared / F.col("n_shingles")).alias("containment"),
        )
        .where(F.col("containment") >= least_containment)
        .distinct()
    )
