"""Exact join of documents whose sets of word shingles are similar.

Two relations between sets spare most of the work:

* Skipping in the index. Shingles are ordered from rare to common over the whole
  corpus. Similar sets share one of their first shingles, so only those are
  listed in an index. A list is cut into blocks by the sizes of its sets, and a
  set's position in the order tells how much it can still share: blocks whose
  sets are too large or too small for that are skipped.
* Answers from similar sets. What a block of a list has in common forms a
  family. In it every set is kept as its difference from a similar one, from
  which its overlap with all others follows (``similar_sets``).

The order changes the time needed, never the result: no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .components import connected_components
from .hash_counts import cell_bits, count_levels, levels_of
from .shingles import shingle_sets
from .similar_sets import confirmed_edges, document_sets, set_id, set_key, with_components
from .staging import staged
from .word_hashes import mix

SHINGLE_WORDS = 4
PERCENT_SIMILAR = 85
#: Shingles after which a task sends what it has listed.
_BATCH_SHINGLES = 1_000_000


def _least_shared(percent: int, a: int, b: np.ndarray) -> np.ndarray:
    """Shingles that sets of these sizes share at least if they are similar."""
    return -(-percent * (a + b) // (100 + percent))


def listed_shingles(shingles: np.ndarray, levels: np.ndarray, percent: int) -> np.ndarray:
    """The index blocks in which a set must be listed.

    Blocks are named by a shingle and a range of sizes; a set is listed with the
    sets of its own range and with the larger ones of the next.
    """
    size = len(shingles)
    smallest = -(-percent * size // 100)
    order = np.argsort(levels.astype(np.uint64) << np.uint64(56) | shingles >> np.uint64(8))[: size - smallest + 1]
    left = size - np.arange(len(order))
    own = int(np.floor(np.log(size) / np.log(100 / percent)))
    found = []
    for band, partner in ((own, smallest), (own + 1, max(size, int((100 / percent) ** (own + 1)) - 1))):
        near = shingles[order[left >= _least_shared(percent, size, partner)]]
        found.append(mix(near + np.uint64(band)))
    return np.concatenate(found)


def _list_edges(docs: DataFrame, table: np.ndarray, shingle_words: int, percent: int) -> DataFrame:
    """Edges (a, b) between sets of one index block; a set's id is made from its key.

    A task connects what it lists in the same block and sends one row for it.
    """
    levels = docs.sparkSession.sparkContext.broadcast(table)

    def rows(blocks: list[np.ndarray], ids: list[int]) -> pa.RecordBatch:
        block = np.concatenate(blocks)
        own = np.repeat(np.array(ids, np.int64), [len(b) for b in blocks])
        order = np.lexsort((own, block))
        block, own = block[order], own[order]
        heads = np.concatenate([[True], block[1:] != block[:-1]])
        first = own[np.maximum.accumulate(np.where(heads, np.arange(len(own)), 0))]
        # what is connected here needs no meeting place: any will do
        pairs = np.unique(np.stack([own, first], axis=1)[own != first], axis=0)
        columns = [
            np.concatenate([block[heads], mix(pairs[:, 0].view(np.uint64))]).view(np.int64),
            np.concatenate([own[heads], pairs[:, 0]]),
            np.concatenate([own[heads], pairs[:, 1]]),
        ]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["block", "a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, ids, total, seen = [], [], 0, set()
        for batch in batches:
            for found in shingle_sets(batch.column(0), shingle_words):
                if not len(found):
                    continue
                own = set_id(set_key(found))
                if own not in seen:
                    seen.add(own)
                    ids.append(own)
                    blocks.append(listed_shingles(found, levels_of(levels.value, found), percent))
                    total += len(found)
                if total >= _BATCH_SHINGLES:
                    yield rows(blocks, ids)
                    blocks, ids, total, seen = [], [], 0, set()
        if ids:
            yield rows(blocks, ids)

    listed = docs.select("text").mapInArrow(run, "block long, a long, b long")
    first = F.min("a").over(Window.partitionBy("block"))
    return listed.select("a", F.when(F.col("a") == F.col("b"), first).otherwise(F.col("b")).alias("b")).where("a != b")


def similar_document_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    percent: int = PERCENT_SIMILAR,
) -> DataFrame:
    """doc_id, n_shingles, component_id of every document.

    Two documents are linked if the intersection of their sets of word shingles
    is at least ``percent`` % of the union; ``component_id`` is the smallest id
    reachable over links. A-Z count as a-z. A text with fewer words than a
    shingle has its whole sequence as its one shingle. Texts without words, and
    null texts, are linked with nothing. Rows without an id are left out. Ids
    must be distinct; a whole row that repeats is returned again with the same
    group.
    """
    docs = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text")
    )
    documents = staged(document_sets(docs, shingle_words))
    sets = documents.where(F.col("set_key").isNotNull()).groupBy("set_key")
    sets = staged(sets.agg(*[F.min(name).alias(name) for name in ("id", "doc_id", "n_shingles")]))
    total = documents.agg(F.sum("n_shingles")).first()[0] or 0
    table = count_levels(docs.select("text"), lambda batch: _shingles(batch, shingle_words), cell_bits(total))
    families = connected_components(_list_edges(docs, table, shingle_words, percent))
    members = sets.join(families, "id").select("doc_id", F.col("component").alias("family"), "n_shingles")
    return with_components(documents, sets, confirmed_edges(docs, members, shingle_words, percent))


def _shingles(batch: pa.RecordBatch, length: int) -> Iterator[np.ndarray]:
    """The shingles of a batch of texts, about a million at a time."""
    held, total = [], 0
    for found in shingle_sets(batch.column(0), length):
        held.append(found)
        total += len(found)
        if total >= _BATCH_SHINGLES:
            yield np.concatenate(held)
            held, total = [], 0
    if total:
        yield np.concatenate(held)
