"""Near-duplicate documents, by a chosen-path set similarity join.

A document is the set of its word shingles. A sketch of 128 minwise tokens
stands for the set: two documents share each token with a probability equal to
their similarity.

1. Documents with equal sets become one.
2. Independent random trees branch the documents: a node picks one or two
   positions of the sketch, and a document goes to the child that its token at
   that position names. Similar documents keep meeting, others soon part.
3. Small nodes are compared exhaustively by their sketches. Only what connects
   a node's members is kept, never all its pairs. In a large node most members
   are usually near copies of each other: once they are connected through a few
   of them, only the rest is compared with all. A node where the rest is large
   is branched further; every node then picks two positions, so that similar
   documents still meet.
4. Documents connected that way form families. Within a family the full sets
   are compared exactly, and the links found there give the final groups.

Of pairs at the threshold, all trees miss at most 4 in 100,000. The sketches of
another 2 in 100,000 are too unlike; for sets of 4 to 8 shingles, whose tokens
repeat, 3 to 5 in 10,000.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .linked_groups import Linked, group_hubs, hub_members, loose_edges, small_group_edges
from .shingles import shingle_sets
from .similar_sets import confirmed_edges, set_key, with_components
from .staging import staged
from .word_hashes import mix

SHINGLE_WORDS = 5
PERCENT_SIMILAR = 75
TOKENS = 128
TREES = 16
LEVELS = 3
#: Nodes up to this size are compared exhaustively.
SMALL_NODE = 1000
#: A large node is branched further if its rest fills more blocks than this.
FEW_PARTS = 4
#: Branching ends here: larger nodes are compared exhaustively, block by block.
MOST_LEVELS = 6
#: Share of equal tokens from which two sketches may belong to similar sets.
LIKELY = 0.58
_LEAST_EQUAL = int(np.ceil(LIKELY * TOKENS))
_PROBES = np.argsort(np.random.Generator(np.random.PCG64(11)).random((TOKENS, TOKENS)), axis=1)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """128 minwise tokens of 16 bits: the smallest hash of each of 128 equal
    ranges; an empty range borrows from the first filled one in an order of its own."""
    at = np.searchsorted(shingles, np.arange(TOKENS, dtype=np.uint64) << np.uint64(57))
    filled = np.append(at[1:], len(shingles)) > at
    source = np.arange(TOKENS)
    empty = np.flatnonzero(~filled)
    source[empty] = _PROBES[empty, filled[_PROBES[empty]].argmax(axis=1)]
    return mix(shingles[at[source]]).astype(np.uint16)


def document_sketches(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_key, sketch of every row; without words, the last two are null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, sketches = [], [], []
            for found in shingle_sets(batch.column(1), SHINGLE_WORDS):
                sizes.append(len(found))
                keys.append(set_key(found) if len(found) else None)
                sketches.append(sketch(found).tobytes() if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(sketches, pa.binary())],
                names=["doc_id", "n_shingles", "set_key", "sketch"],
            )

    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_key binary, sketch binary")


def branched(nodes: np.ndarray, rows: np.ndarray, sketches: np.ndarray, always_two: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Children of (node, row) pairs: every node picks one position, a third or all of them two."""
    picked = mix(nodes)
    first = picked % np.uint64(TOKENS)
    second = (first + np.uint64(1) + (picked >> np.uint64(16)) % np.uint64(TOKENS - 1)) % np.uint64(TOKENS)
    two = (picked >> np.uint64(40)) % np.uint64(3) == 0
    if always_two:
        two[:] = True

    def children(at: np.ndarray, nodes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        token = sketches[rows, at.astype(np.int64)].astype(np.uint64)
        return mix(mix(nodes + at) + token + np.uint64(1))

    return (
        np.concatenate([children(first, nodes, rows), children(second[two], nodes[two], rows[two])]),
        np.concatenate([rows, rows[two]]),
    )


def _as_matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, TOKENS)


def _tree_nodes(sets: DataFrame) -> DataFrame:
    """node, doc_id after the first levels of every tree."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sketches = _as_matrix(batch.column(1))
            rows = np.tile(np.arange(batch.num_rows), TREES)
            nodes = np.repeat(np.arange(TREES, dtype=np.uint64), batch.num_rows)
            for _ in range(LEVELS):
                nodes, rows = branched(nodes, rows, sketches)
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes.view(np.int64)), batch.column(0).take(pa.array(rows))], names=["node", "doc_id"]
            )

    return sets.select("doc_id", "sketch").mapInArrow(run, "node long, doc_id long")


def _alike(values: pa.ChunkedArray) -> Linked:
    """Tells whose sketches share enough tokens."""
    sketches = _as_matrix(values)
    return lambda i, others: (sketches[others] == sketches[i]).sum(axis=1) >= _LEAST_EQUAL


def _next_nodes(members: DataFrame) -> DataFrame:
    """node, doc_id one level further down."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            nodes = batch.column(0).to_numpy().view(np.uint64)
            nodes, rows = branched(nodes, np.arange(batch.num_rows), _as_matrix(batch.column(2)), always_two=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes.view(np.int64)), batch.column(1).take(pa.array(rows))], names=["node", "doc_id"]
            )

    return members.select("group", "id", "value").mapInArrow(run, "node long, doc_id long")


def _family_edges(sets: DataFrame) -> DataFrame:
    """Edges that connect documents whose sketches are alike."""
    edges = sets.sparkSession.createDataFrame([], "a long, b long")
    nodes = _tree_nodes(sets)
    values = sets.select("doc_id", F.col("sketch").alias("value"))
    for level in range(LEVELS, MOST_LEVELS + 1):
        sizes = nodes.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
        parts = F.ceil(F.col("size") / SMALL_NODE).alias("parts")
        members = nodes.join(sizes, "node").join(values, "doc_id").select(F.col("node").alias("group"), F.col("doc_id").alias("id"), parts, "value")
        members = staged(members)
        edges = edges.union(small_group_edges(members, _alike))
        if members.where("parts > 1").isEmpty():
            return edges
        placed = staged(hub_members(members, _alike))
        hubs = staged(group_hubs(placed))
        ends = F.lit(level == MOST_LEVELS) | (F.col("loose_parts") <= FEW_PARTS)
        edges = edges.union(placed.where("id != hub").select("id", "hub")).union(loose_edges(placed, hubs.where(ends), _alike))
        branching = hubs.where(~ends)
        if branching.isEmpty():
            return edges
        nodes = staged(_next_nodes(placed.where("own").join(branching, "group")))
    return edges


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id, n_shingles, component_id, kept of every document.

    Two documents are linked if the intersection of their sets of five-word
    shingles is at least 75 % of the union; ``component_id`` is the smallest id
    reachable over links, and that document is kept. A-Z count as a-z. Texts
    without words, and null texts, are linked with nothing. Rows without an id
    are left out. Ids must be distinct; a whole row that repeats is returned
    again with the same group.
    """
    docs = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text")
    )
    sketches = staged(document_sketches(docs))
    by_set = sketches.where(F.col("set_key").isNotNull()).groupBy("set_key")
    sets = staged(
        by_set.agg(F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch"), F.first("n_shingles").alias("n_shingles"))
    )
    families = connected_components(_family_edges(sets)).select(F.col("id").alias("doc_id"), F.col("component").alias("family"))
    families = families.join(sets.select("doc_id", "n_shingles"), "doc_id")
    links = confirmed_edges(docs, families, SHINGLE_WORDS, PERCENT_SIMILAR)
    found = with_components(sketches, sets, links)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
