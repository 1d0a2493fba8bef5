"""Which members of a group are connected, for groups of any size.

Only connections count, never all pairs, so a group of a million near copies
costs about as much as a million small groups:

* A group of one block is compared exhaustively.
* A larger one is dealt into blocks. A few members, the hubs, join every block,
  so whoever a block connects with a hub is connected with its members in all
  other blocks. Most members of a group of near copies end up with one hub.
* Only members that are not with that hub are then compared with all others.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .groups import map_groups

#: Members of a large group that join each of its blocks.
HUBS = 8

#: Tells which of the others a member is linked with, given their positions.
Linked = Callable[[int, np.ndarray], np.ndarray]
#: Makes that test from the members' values.
Linker = Callable[[pa.ChunkedArray], Linked]

_EDGES = pa.schema([("a", pa.int64()), ("b", pa.int64())])
_MEMBERS = "group long, id long, parts long, value binary"


def joined_members(n: int, linked: Linked, joined: int = 1) -> np.ndarray:
    """The first member that each of n members is connected with.

    The first ``joined`` members are known to be connected. Every member is
    asked once, and only about those not yet reached.
    """
    group, left = np.arange(n), np.arange(joined, n)
    group[:joined] = 0
    waiting = list(range(joined))
    while True:
        while waiting and len(left):
            member = waiting.pop()
            hit = linked(member, left)
            group[left[hit]] = group[member]
            waiting.extend(left[hit].tolist())
            left = left[~hit]
        if not len(left):
            return group
        waiting, left = [int(left[0])], left[1:]


def small_group_edges(members: DataFrame, linker: Linker) -> DataFrame:
    """Edges (a, b) that connect linked members of groups of one block.

    ``members`` has group, id, parts (blocks of the group) and value; ids are
    distinct within a group.
    """

    def connect(block: pa.Table) -> dict | None:
        ids = block.column("id").to_numpy()
        if len(ids) < 2:
            return None
        first = joined_members(len(ids), linker(block.column("value")))
        moved = np.flatnonzero(first != np.arange(len(ids)))
        return {"a": ids[moved], "b": ids[first[moved]]} if len(moved) else None

    return map_groups(members.where("parts = 1").select("group", "id", "value"), "group", connect, _EDGES, "a long, b long")


def hub_members(members: DataFrame, linker: Linker) -> DataFrame:
    """group, id, parts, value, own, hub: members of larger groups with the first
    hub (or other member) that their block connects them with.

    Hubs come once for each block; ``own`` marks one row of every member.
    """
    large = members.where("parts > 1")
    slots = [F.min(F.when(F.pmod(F.xxhash64("id", "group"), F.lit(HUBS)) == k, F.col("id"))) for k in range(HUBS)]
    hubs = large.groupBy("group").agg(F.array_compact(F.array(*slots)).alias("hubs"))
    dealt = (
        large.join(hubs, "group")
        .withColumn("place", F.array_position("hubs", F.col("id")))
        .withColumn("home", F.pmod(F.xxhash64("id"), F.col("parts")))
        .withColumn("part", F.explode(F.expr("if(place > 0, sequence(0L, parts - 1), array(home))")))
        .select(F.xxhash64("group", "part").alias("block"), "group", "id", "parts", "value", "place", (F.col("part") == F.col("home")).alias("own"))
    )

    def connect(block: pa.Table) -> dict:
        place = block.column("place").to_numpy()
        # hubs first, in the same order everywhere
        block = block.take(pa.array(np.lexsort((place, place == 0))))
        ids = block.column("id").to_numpy()
        first = joined_members(len(ids), linker(block.column("value")))
        return {name: block.column(name).combine_chunks() for name in ("group", "id", "parts", "value", "own")} | {"hub": ids[first]}

    schema = pa.schema(
        [("group", pa.int64()), ("id", pa.int64()), ("parts", pa.int64()), ("value", pa.binary()), ("own", pa.bool_()), ("hub", pa.int64())]
    )
    return map_groups(dealt, "block", connect, schema, f"{_MEMBERS}, own boolean, hub long")


def group_hubs(placed: DataFrame) -> DataFrame:
    """group, main, loose_parts: the hub that most members are with, and the
    blocks that the other members fill."""
    by_hub = placed.where("own").groupBy("group", "parts", "hub").agg(F.count("*").alias("n"))
    return by_hub.groupBy("group", "parts").agg(
        F.max(F.struct("n", "hub"))["hub"].alias("main"),
        F.ceil(F.col("parts") * (1 - F.max("n") / F.sum("n"))).alias("loose_parts"),
    ).drop("parts")


def loose_edges(placed: DataFrame, hubs: DataFrame, linker: Linker) -> DataFrame:
    """Edges of the members that are not with their group's main hub, compared with all others."""
    cells = (
        "array_union(transform(sequence(0L, loose_parts - 1), i -> i * parts + home),"
        " if(loose, transform(sequence(0L, parts - 1), j -> pmod(xxhash64(home, id), loose_parts) * parts + j), array()))"
    )
    dealt = (
        placed.where("own")
        .join(hubs.where("loose_parts > 0"), "group")
        .withColumn("loose", F.col("hub") != F.col("main"))
        .withColumn("home", F.pmod(F.xxhash64("id"), F.col("parts")))
        .select("group", F.explode(F.expr(cells)).alias("cell"), "id", "value", "loose")
        .select(F.xxhash64("group", "cell").alias("block"), "id", "value", "loose")
    )

    def connect(block: pa.Table) -> dict | None:
        loose = block.column("loose").to_numpy()
        if not loose.any():
            return None
        block = block.take(pa.array(np.argsort(loose, kind="stable")))
        ids = block.column("id").to_numpy()
        joined = int(len(ids) - loose.sum())
        first = joined_members(len(ids), linker(block.column("value")), max(joined, 1))
        moved = np.flatnonzero(first != np.arange(len(ids)))
        moved = moved[moved >= joined]
        return {"a": ids[moved], "b": ids[first[moved]]} if len(moved) else None

    return map_groups(dealt, "block", connect, _EDGES, "a long, b long")
