"""Exact search for the largest inner products, with metric trees.

Inner products become distances by one more coordinate that brings every
stored vector to the same length: the nearest vector then has the largest
product. The stored vectors are dealt out in shards; each task builds an
M-tree over one shard, pages of vectors under nodes that know their covering
radius and their distance from the parent, and answers a block of queries.
A query visits nodes best first. The stored distances and the triangle
inequality rule out nodes and vectors without computing their distance, and
the search ends when no node can hold a better one.

Equal vectors are searched once: of each, only as many ids are stored as one
answer can list, and equal queries share their answer.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .groups import map_groups
from .staging import staged

SHARD_VECTORS = 8192
BLOCK_QUERIES = 4096
PAGE = 1024
FANOUT = 16
#: Distances are rounded; bounds give way by this share so as to lose nothing.
SLACK = 1e-9


@dataclass
class Node:
    """A ball around a stored vector: its inner nodes, or its page of vectors."""

    center: int
    radius: float
    from_parent: float
    nodes: list[int] = field(default_factory=list)
    rows: np.ndarray | None = None  # of a page, by distance from the centre
    from_center: np.ndarray | None = None


class MTree:
    """An M-tree over vectors, searched for the largest inner products."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids)
        self.ids, self.vectors = ids[order], vectors[order]
        squares = np.einsum("ij,ij->i", vectors, vectors)[order]
        self.square = float(squares.max())
        self.lift = np.sqrt(self.square - squares)
        self.nodes: list[Node] = []
        self._add(np.arange(len(ids)), 0, 0.0)

    def _distances(self, center: int, rows: np.ndarray) -> np.ndarray:
        inner = self.vectors[rows] @ self.vectors[center] + self.lift[rows] * self.lift[center]
        return np.sqrt(np.maximum(0.0, 2 * (self.square - inner)))

    def _add(self, rows: np.ndarray, center: int, from_parent: float) -> int:
        far = self._distances(center, rows)
        node = Node(center, float(far.max()), from_parent)
        self.nodes.append(node)
        place = len(self.nodes) - 1
        if len(rows) <= PAGE:
            by_distance = np.argsort(far)
            node.rows, node.from_center = rows[by_distance], far[by_distance]
            return place
        # every vector goes under the nearest of some of them
        centers = rows[:: -(-len(rows) // FANOUT)]
        owner = np.argmin([self._distances(c, rows) for c in centers], axis=0)
        parts = [rows[owner == i] for i in range(len(centers))]
        if max(map(len, parts)) == len(rows):  # nothing tells them apart
            parts = np.array_split(rows, len(centers))
        for part, c in zip(parts, centers.tolist(), strict=True):
            if len(part):
                node.nodes.append(self._add(part, c, float(self._distances(center, np.array([c]))[0])))
        return place

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query number, id and score of each query's k largest products, equal
        ones by smaller id.

        Every query visits its own nodes best first; those that open the same
        node at the same time share the work.
        """
        n, base = len(self.ids), np.einsum("ij,ij->i", queries, queries) + self.square
        # a score and its id as one number that sorts by both
        none = np.iinfo(np.int64).min
        best = np.full((len(queries), k), none)
        reach = np.full(len(queries), np.inf)
        least = np.full((len(queries), len(self.nodes)), np.inf)
        off = np.zeros_like(least)

        def offer(who: np.ndarray, place: int) -> None:
            node = self.nodes[place]
            off[who, place] = np.sqrt(np.maximum(0.0, base[who] - 2 * (queries[who] @ self.vectors[node.center])))
            least[who, place] = np.maximum(0.0, off[who, place] - node.radius)

        offer(np.arange(len(queries)), 0)
        while True:
            nearest = least.argmin(axis=1)
            bound = least[np.arange(len(queries)), nearest]
            active = np.flatnonzero((bound <= reach) & np.isfinite(bound))
            if not len(active):
                break
            for place in np.unique(nearest[active]).tolist():
                node, who = self.nodes[place], active[nearest[active] == place]
                least[who, place] = np.inf
                for child in node.nodes:
                    inner = self.nodes[child]
                    near = who[np.abs(off[who, place] - inner.from_parent) - inner.radius <= reach[who]]
                    if len(near):
                        offer(near, child)
                if node.rows is None:
                    continue
                # the ring of the page that any of these queries can still use
                low = np.searchsorted(node.from_center, (off[who, place] - reach[who]).min())
                high = np.searchsorted(node.from_center, (off[who, place] + reach[who]).max(), side="right")
                rows = node.rows[low:high]
                scores = (queries[who] @ self.vectors[rows].T).astype(np.int64)
                found = np.concatenate([best[who], scores * n + (n - 1 - rows)], axis=1)
                best[who] = found = np.partition(found, -k, axis=1)[:, -k:]
                last = found.min(axis=1)
                room = np.sqrt(np.maximum(0.0, base[who] - 2.0 * (last // n)))
                reach[who] = np.where(last == none, np.inf, room * (1 + SLACK) + SLACK * np.sqrt(base[who]))
        who, column = np.nonzero(best != none)
        found = best[who, column]
        return who, self.ids[n - 1 - found % n], found // n


_FOUND = pa.schema([("first_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def top_products(vectors: DataFrame, is_query: str, k: int = 20, id_column: str = "vec_id", vector_column: str = "vector") -> DataFrame:
    """query_id, rank, vec_id, score: each query's k largest inner products.

    ``vectors`` has a distinct id and an array of whole numbers per row;
    ``is_query`` is a condition on ``vec_id``. Every row but the query's own is
    a candidate; equal scores go by the smaller id. Rows with a null id, a null
    or empty vector or a null component take no part, and vectors of different
    lengths are not compared. Sums of products must stay under 2**49.
    """
    usable = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull())
    )
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    stored = staged(usable.withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy"))
    queries = usable.where(is_query)
    firsts = staged(queries.groupBy("vector").agg(F.min("vec_id").alias("vec_id")).select("vec_id", "vector"))
    shards = max(1, -(-stored.count() // SHARD_VECTORS))
    blocks = max(1, -(-firsts.count() // BLOCK_QUERIES))

    def dealt(rows: DataFrame, own: int, others: int, query: bool) -> DataFrame:
        part = F.pmod(F.xxhash64("vec_id"), F.lit(own))
        other = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias("other")
        shard, block = (F.col("other"), F.col("part")) if query else (F.col("part"), F.col("other"))
        return rows.select("vec_id", "vector", part.alias("part"), other).select(
            F.xxhash64(F.size("vector"), shard.cast("long"), block.cast("long")).alias("pair"), F.lit(query).alias("query"), "vec_id", "vector"
        )

    def answer(pair: pa.Table) -> dict | None:
        asks = pair.column("query").to_numpy()
        ids, matrix = pair.column("vec_id").to_numpy(), _matrix(pair.column("vector"))
        if asks.all() or not asks.any():
            return None
        tree = MTree(ids[~asks], matrix[~asks])
        who, near, scores = tree.search(matrix[asks], k + 1)
        return {"first_id": ids[asks][who], "vec_id": near, "score": scores}

    pairs = dealt(stored, shards, blocks, False).union(dealt(firsts, blocks, shards, True))
    found = map_groups(pairs, "pair", answer, _FOUND, "first_id long, vec_id long, score long")
    best = F.row_number().over(Window.partitionBy("first_id").orderBy(F.desc("score"), "vec_id"))
    found = found.withColumn("place", best).where(F.col("place") <= k + 1).drop("place")
    asked = queries.join(firsts.withColumnRenamed("vec_id", "first_id"), "vector").select(F.col("vec_id").alias("query_id"), "first_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (
        asked.join(found, "first_id")
        .where("query_id != vec_id")
        .withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
