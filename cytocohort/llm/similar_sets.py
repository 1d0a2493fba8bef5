"""Exact links between the shingle sets of documents that may be alike."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .linked_groups import Linked, group_hubs, hub_members, loose_edges, small_group_edges
from .shingles import shingle_sets
from .staging import staged

#: Shingles that a task compares at a time.
BLOCK_SHINGLES = 2_000_000


def similar_sets(values: pa.ChunkedArray, percent: int) -> Linked:
    """Tells which sets have 100 x intersection >= percent x union.

    Every set is kept as its difference from the first one. Two sets differ in
    what their differences do not share, so the overlap of similar sets follows
    from short lists and is never counted in full.
    """
    sets = [np.frombuffer(value, np.uint64) for value in values.to_pylist()]
    sizes = np.array([len(s) for s in sets])
    apart = [np.setxor1d(s, sets[0], assume_unique=True) for s in sets]
    lengths = np.array([len(x) for x in apart])
    names, tokens = np.unique(np.concatenate(apart), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    held = np.zeros(len(names) + 1, bool)
    nothing = len(names)  # opens every list, so that none is empty

    def listed(rows: np.ndarray) -> dict:
        lists = [part for r in rows for part in ([nothing], tokens[bounds[r] : bounds[r + 1]])]
        return {"rows": rows, "tokens": np.concatenate(lists).astype(np.int64), "starts": np.cumsum(lengths[rows] + 1) - lengths[rows] - 1}

    # the lists of those still asked about, taken anew when half of them are gone
    pool = listed(np.arange(len(sets)))

    def linked(i: int, others: np.ndarray) -> np.ndarray:
        if 2 * len(others) < len(pool["rows"]):
            pool.update(listed(others))
        own = tokens[bounds[i] : bounds[i + 1]]
        held[own] = True
        shared = np.add.reduceat(held[pool["tokens"]], pool["starts"], dtype=np.int64)[np.searchsorted(pool["rows"], others)]
        held[own] = False
        both = sizes[i] + sizes[others]
        common = (both - lengths[i] - lengths[others] + 2 * shared) // 2
        return 100 * common >= percent * (both - common)

    return linked


def confirmed_edges(docs: DataFrame, families: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Edges (a, b) that connect documents of a family whose sets are similar.

    ``docs`` has doc_id and text; ``families`` has doc_id, family and n_shingles.
    """
    parts = families.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("parts"))
    members = families.join(parts, "family").select("doc_id", F.col("family").alias("group"), "parts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([s.tobytes() for s in shingle_sets(batch.column(3), shingle_words)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], found], names=["group", "id", "parts", "value"])

    full = staged(
        docs.join(members, "doc_id")
        .select("group", F.col("doc_id").alias("id"), "parts", "text")
        .mapInArrow(run, "group long, id long, parts long, value binary")
    )
    linker = partial(similar_sets, percent=percent)
    edges = small_group_edges(full, linker)
    if not full.where("parts > 1").isEmpty():
        placed = staged(hub_members(full, linker))
        edges = edges.union(placed.where("id != hub").select("id", "hub")).union(loose_edges(placed, group_hubs(placed), linker))
    return edges


def document_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, n_shingles, set_key and its short form id of every row; both are null without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys = [], []
            for found in shingle_sets(batch.column(1), shingle_words):
                sizes.append(len(found))
                keys.append(set_key(found) if len(found) else None)
            ids = [key and set_id(key) for key in keys]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(ids, pa.int64())],
                names=["doc_id", "n_shingles", "set_key", "id"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_key binary, id long")


def set_key(shingles: np.ndarray) -> bytes:
    """Names a set of shingles; equal sets have equal keys."""
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def set_id(key: bytes) -> int:
    """A short form of the key, for places where a rare mix-up costs only time."""
    return int.from_bytes(key[:8], "little", signed=True)


def with_components(documents: DataFrame, sets: DataFrame, links: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest id reachable, of every document.

    ``sets`` names the first document of each distinct set, ``links`` connects those.
    """
    groups = connected_components(links).select(F.col("id").alias("first_id"), "component")
    firsts = sets.select("set_key", F.col("doc_id").alias("first_id")).join(groups, "first_id", "left")
    component = F.coalesce("component", "first_id", "doc_id").alias("component_id")
    return documents.join(firsts, "set_key", "left").select("doc_id", "n_shingles", component)
