"""How often hashes occur in a whole corpus, roughly, in a table that tasks can hold.

Hashes are counted by cells, ranges of equal width. Hashes that share a cell are
counted together, so a count is never too low. There are about as many cells as
hashes, up to a table of 64 MB.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Least and most bits that name a cell; one byte is kept for each.
LEAST_BITS, MOST_BITS = 20, 26
_PAGE_BITS = 16
#: A level is an eighth of a doubling: level 0 is one occurrence, 8 are two.
_STEPS = 8


def cell_bits(hashes: int) -> int:
    """Bits of a cell's number for a corpus of so many hashes."""
    return min(max(int(hashes).bit_length(), LEAST_BITS), MOST_BITS)


def level_of(count: int | np.ndarray) -> np.ndarray:
    """The level that stands for a count; it never falls as the count grows."""
    return np.minimum(np.floor(_STEPS * np.log2(np.maximum(count, 1))), 255).astype(np.uint8)


def levels_of(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The level of every hash in a table of count_levels."""
    return table[(hashes >> np.uint64(64 - int(len(table)).bit_length() + 1)).astype(np.int64)]


def count_levels(rows: DataFrame, hashes: Callable[[pa.RecordBatch], Iterator[np.ndarray]], bits: int) -> np.ndarray:
    """The level of each of 2**bits cells.

    ``hashes`` gives the 64-bit hashes in a batch of rows, some at a time. Tasks
    send two bytes for each; the counts are added up page by page.
    """

    def pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in hashes(batch):
                cells = np.sort(found >> np.uint64(64 - bits)).astype(np.int64)
                used, starts = np.unique(cells >> _PAGE_BITS, return_index=True)
                low = (cells & ((1 << _PAGE_BITS) - 1)).astype("<u2")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(used, pa.int32()), pa.array([x.tobytes() for x in np.split(low, starts[1:])][: len(used)], pa.binary())],
                    names=["page", "cells"],
                )

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page, counts = None, None

        def finished() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([page], pa.int32()), pa.array([level_of(counts).tobytes()], pa.binary())], names=["page", "levels"])

        for batch in batches:
            for own, cells in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if own != page:
                    if page is not None:
                        yield finished()
                    page, counts = own, np.zeros(1 << _PAGE_BITS, np.int64)
                counts += np.bincount(np.frombuffer(cells, "<u2"), minlength=1 << _PAGE_BITS)
        if page is not None:
            yield finished()

    found = (
        rows.mapInArrow(pages, "page int, cells binary")
        .repartition("page")
        .sortWithinPartitions("page")
        .mapInArrow(merged, "page int, levels binary")
    )
    table = np.zeros((1 << (bits - _PAGE_BITS), 1 << _PAGE_BITS), np.uint8)
    for row in found.toLocalIterator():
        table[row.page] = np.frombuffer(row.levels, np.uint8)
    return table.reshape(-1)
