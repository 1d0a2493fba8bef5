"""A Merkle tree over a dataset, and proofs that rows are unchanged.

Every row is a leaf. The leaves of a group are joined in runs of three until one
hash is left, and so are the groups' hashes, up to one root for the dataset.

Built levels are stored as rows of five levels each, linked to the row above
them. To check rows, a recursive query ascends from each leaf: it appends the
siblings on the way, which are the row's proof, and folds the row's own hash
with them into a root. The result equals the stored root only if the row is the
one that was recorded.

Hashes are SHA-256 in lower-case hex, of their inputs' text joined together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .staging import staged

#: Nodes below a stored row: five levels of runs of three.
_WIDTH = 243
#: The tree above the groups; groups' trees are named otherwise.
_TOP = "top"
#: The levels above a row's nodes, from the lowest up to one node.
_LEVELS = """
if(height = 0, array(hashes), aggregate(sequence(1, height), array(hashes), (levels, k) -> concat(levels, array(transform(
    sequence(0, (size(levels[k - 1]) - 1) div 3), i -> sha2(array_join(slice(levels[k - 1], 3 * i + 1, 3), ''), 256))))))
"""
#: Each step adds a row with the siblings it met; only the row's place and folded
#: hash go on to the next one. At the end of a tree, ``peak`` is its recorded root.
_ASCENT = """
WITH RECURSIVE ascent AS (
    SELECT id, leaf, tree AS home, at AS place, 0 AS step, tree, 0 AS stage, at, claim AS folded, '' AS siblings, CAST(NULL AS string) AS peak
    FROM {claims}
    UNION ALL
    SELECT NULL, NULL, home, place, step + 1, up_tree, up_stage, up_at, walk.folded, walk.siblings, peak
    FROM (
        SELECT a.home, a.place, a.step, n.up_tree, n.up_stage, n.up_at, n.peak, aggregate(
            slice(n.levels, 1, size(n.levels) - 1),
            struct(a.folded AS folded, '' AS siblings, CAST(a.at % {width} AS int) AS at),
            (s, level) -> struct(
                sha2(array_join(transform(slice(level, s.at div 3 * 3 + 1, 3), (x, i) -> if(i = s.at % 3, s.folded, x)), ''), 256) AS folded,
                concat(s.siblings, array_join(filter(slice(level, s.at div 3 * 3 + 1, 3), (x, i) -> i != s.at % 3), '')) AS siblings,
                CAST(s.at div 3 AS int) AS at)
        ) AS walk
        FROM ascent a JOIN {nodes} n ON a.tree = n.tree AND a.stage = n.stage AND a.at div {width} = n.block
    )
)
SELECT * FROM ascent LIMIT ALL
"""


def record_hash(*values: Column) -> Column:
    """The hash of a record: each value as its length in bytes, a colon and its
    text, or a dash if it is null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """The rows with their place ``at`` (from 0) in their tree, and the tree's size ``n``.

    Rows are dealt by ranges, numbered within them, and each range starts after
    those before it, so that no task holds a whole tree.
    """
    ranged = staged(rows.repartitionByRange("tree", *order).withColumn("range", F.spark_partition_id()))
    before = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy("tree", "range").agg(F.count("*").alias("rows"))
    starts = sizes.select(
        "tree", "range", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"), F.sum("rows").over(Window.partitionBy("tree")).alias("n")
    )
    within = F.row_number().over(Window.partitionBy("tree", "range").orderBy(*order)) - 1
    return ranged.withColumn("within", within).join(starts, ["tree", "range"]).select(*rows.columns, (F.col("start") + F.col("within")).alias("at"), "n")


def _built(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored rows of the trees over numbered leaves (tree, at, n, hash), and every tree's root."""
    stored, roots, stage = [], [], 0
    while True:
        rows = (
            leaves.groupBy("tree", "n", F.expr(f"at div {_WIDTH}").alias("block"))
            .agg(F.sort_array(F.collect_list(F.struct("at", "hash")))["hash"].alias("hashes"))
            .withColumn("height", F.expr(f"size(filter(array(1, 3, 9, 27, 81), x -> x < least(n, {_WIDTH})))"))
            .select("tree", F.lit(stage).alias("stage"), "block", "n", F.expr(_LEVELS).alias("levels"))
        )
        rows = staged(rows)
        top = F.element_at(F.element_at("levels", -1), 1).alias("hash")
        stored.append(rows)
        roots.append(rows.where(F.col("n") <= _WIDTH).select("tree", top))
        leaves = rows.where(F.col("n") > _WIDTH).select("tree", F.col("block").alias("at"), F.ceil(F.col("n") / _WIDTH).alias("n"), top)
        stage += 1
        if leaves.isEmpty():
            return reduce(DataFrame.union, stored), reduce(DataFrame.union, roots)


def checked_rows(rows: DataFrame) -> DataFrame:
    """id, leaf, subroot, root, proof_sha256, folded_root, verified of every row.

    ``rows`` has ``id``, ``group`` (text), ``leaf`` (the recorded hash) and
    ``claim`` (the hash of the row as it is now). Leaves ascend by id within a
    group, and groups by the bytes of their name; nulls come first and equal ids
    are ordered by their leaf. ``proof_sha256`` is the hash of all siblings, from
    the leaf up; ``folded_root`` follows from the claim and the recorded siblings.
    """
    tree = F.when(F.col("group").isNull(), "group").otherwise(F.concat(F.lit("group:"), F.col("group").cast("string")))
    leaves = staged(_numbered(rows.select("id", "leaf", "claim", tree.alias("tree")), "id", "leaf"))
    nodes, subroots = _built(leaves.select("tree", "at", "n", F.col("leaf").alias("hash")))
    groups = staged(_numbered(subroots.select(F.lit(_TOP).alias("tree"), F.col("tree").alias("name"), "hash"), "name"))
    top_nodes, _ = _built(groups.select("tree", "at", "n", "hash"))
    places = groups.select(F.col("name").alias("tree"), F.col("at").alias("place"))
    peak = F.element_at(F.element_at("levels", -1), 1).alias("peak")

    def linked(stored: DataFrame, tree: Column, stage: Column, at: Column, peak: Column) -> DataFrame:
        return stored.select("tree", "stage", "block", "levels", tree, stage, at, peak)

    # only the last row of each tree leads out of it
    lower = nodes.union(top_nodes).where(F.col("n") > _WIDTH)
    links = (
        linked(lower, F.col("tree").alias("up_tree"), (F.col("stage") + 1).alias("up_stage"), F.col("block").alias("up_at"), F.lit(None).cast("string"))
        .union(linked(nodes.where(F.col("n") <= _WIDTH).join(places, "tree"), F.lit(_TOP), F.lit(0), F.col("place"), peak))
        .union(linked(top_nodes.where(F.col("n") <= _WIDTH), F.lit(None).cast("string"), F.lit(0), F.lit(None).cast("long"), peak))
        .toDF("tree", "stage", "block", "levels", "up_tree", "up_stage", "up_at", "peak")
        # every step reads them, so they are brought into few files
        .repartition("tree", "stage", "block")
    )
    steps = rows.sparkSession.sql(_ASCENT, claims=leaves, nodes=staged(links), width=_WIDTH)
    at_top, at_end = F.col("tree") == _TOP, F.col("tree").isNull()
    siblings = F.array_join(F.sort_array(F.collect_list(F.struct("step", "siblings")))["siblings"], "")
    return (
        steps.groupBy("home", "place")
        .agg(
            F.max("id").alias("id"),
            F.max("leaf").alias("leaf"),
            F.max(F.when(at_top, F.col("peak"))).alias("subroot"),
            F.max(F.when(at_end, F.col("peak"))).alias("root"),
            F.sha2(siblings, 256).alias("proof_sha256"),
            F.max(F.when(at_end, F.col("folded"))).alias("folded_root"),
        )
        .select("id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
    )
