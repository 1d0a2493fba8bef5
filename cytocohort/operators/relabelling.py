"""Tests of several measures at once by relabelling whole subjects.

A relabelling deals the first group's places anew among all subjects. Subjects are
numbered, and a keyed shuffle of these numbers tells for each subject alone whether
it gets such a place. So subjects stay where they are, no task sees all of them, and
a repeated task deals the same places. Each task returns one row per relabelling.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .prefix import running_sums

#: Rounds of the shuffle, and what their keys lie apart.
ROUNDS, STEP = 8, 0x9E3779B97F4A7C15
#: Subjects are numbered within this many parts.
PARTS = 4096


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit values for whole numbers (SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shuffled_places(places: np.ndarray, n: int, keys: np.ndarray) -> np.ndarray:
    """Where each of ``places`` (0 to n - 1) goes in the shuffle of each key: keys × places.

    Numbers are seen as cells of a table hardly larger than n. Each round moves
    them by column, one to one; those that end outside n are moved again.
    """
    width = math.isqrt(n - 1) + 1
    height = -(-n // width)
    w, h = np.uint64(width), np.uint64(height)
    out = np.broadcast_to(places.astype(np.uint64), (len(keys), len(places))).copy().ravel()
    key = np.repeat(keys.astype(np.uint64), len(places))
    moving = np.arange(len(out))
    while len(moving):
        x, k = out[moving], key[moving]
        for step in range(ROUNDS):
            row, column = np.divmod(x, w)
            seed = _mixed(k + np.uint64((step + 1) * STEP % 2**64))
            x = column * h + (row + _mixed(seed + column) % h) % h
        out[moving] = x
        moving = moving[x >= n]
    return out.reshape(len(keys), len(places))


def _numbered(people: DataFrame, key: str, first: str) -> DataFrame:
    """Add ``place`` (from 0, without gaps) and the totals ``people`` and ``chosen`` (of the first group)."""
    parted = people.withColumn("_part", F.pmod(F.xxhash64(key), F.lit(PARTS)))
    sizes = parted.groupBy("_part").agg(F.count(F.lit(1)).alias("n"), F.count_if(first).alias("k"))
    inside = F.row_number().over(Window.partitionBy("_part").orderBy(key)) - 1
    return parted.withColumn("_inside", inside).join(running_sums(sizes, [], "_part", ["n", "k"]), "_part").select(
        *people.columns, (F.col("below_n") + F.col("_inside")).alias("place"),
        F.col("total_n").alias("people"), F.col("total_k").alias("chosen"),
    )


def _group_sums(people: DataFrame, first: str, measures: Sequence[str], relabellings: int, seed: int) -> DataFrame:
    """draw, measure, n1, ranks: the first group's size and sum of ranks, per relabelling.

    Draw 0 is the observed grouping.
    """
    measures = list(measures)
    names = [f"{kind}{i}" for i in range(len(measures)) for kind in ("n", "s")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys = _mixed(np.arange(1, relabellings + 1, dtype=np.uint64) + np.uint64(seed << 32))
        sums = np.zeros((relabellings + 1, len(names)), np.int64)
        for rows in batches:
            if rows.empty:
                continue
            ranks = rows[measures].to_numpy(np.float64)
            parts = np.empty((len(rows), len(names)))
            parts[:, 0::2], parts[:, 1::2] = ~np.isnan(ranks), np.nan_to_num(ranks)
            sums[0] += (rows[first].to_numpy(np.float64) @ parts).astype(np.int64)
            places, n, chosen = rows["place"].to_numpy(), int(rows["people"].iloc[0]), int(rows["chosen"].iloc[0])
            block = max(1, (1 << 18) // len(rows))
            for start in range(0, relabellings, block):
                dealt = shuffled_places(places, n, keys[start:start + block]) < chosen
                sums[start + 1:start + 1 + len(dealt)] += (dealt.astype(np.float64) @ parts).astype(np.int64)
        yield pd.DataFrame(sums, columns=names).assign(draw=np.arange(relabellings + 1))[["draw", *names]]

    tasks = int(people.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = people.repartition(tasks, "place").mapInPandas(run, ", ".join(f"{c} bigint" for c in ["draw", *names]))
    sums = parts.groupBy("draw").agg(*[F.sum(c).alias(c) for c in names])
    listed = [F.struct(F.lit(m).alias("measure"), F.col(f"n{i}").alias("n1"), F.col(f"s{i}").alias("ranks")) for i, m in enumerate(measures)]
    return sums.select("draw", F.inline(F.array(*listed)))


def relabelled_tests(
    values: DataFrame, key: str, measure: str, value: str, first: str, measures: Sequence[str], relabellings: int = 20000, seed: int = 0
) -> DataFrame:
    """Rank test of each measure, with p-values by relabelling: alone, and corrected for all.

    ``values`` has one row per key and measure; ``first`` tells whether the key is of
    the first group, and ``value`` (0 to 100) may be null. Returns measure, n1, n2,
    statistic, p_value and corrected_p_value of each measure with a value. The
    standard error of a p-value is at most 0.5 / sqrt(relabellings).
    """
    levels = values.where(F.col(value).isNotNull()).groupBy(measure, value).agg(F.count(F.lit(1)).alias("t"))
    ranked = running_sums(levels, [measure], value, ["t"], F.floor(value))
    # a value's distance from the mean rank, doubled: a whole number
    ranks = ranked.select(measure, value, "t", (2 * F.col("below_t") + F.col("t") - F.col("total_t")).alias("rank"))
    t = F.col("t").cast("double")
    ties = F.sum(t * t * t - t)
    spread = ranks.groupBy(F.col(measure).alias("measure")).agg(
        F.sum("t").alias("n"), ((F.sum(t) + 1 - F.try_divide(ties, F.sum(t) * (F.sum(t) - 1))) / 12).alias("spread")
    )
    people = values.join(ranks.drop("t"), [measure, value], "left").groupBy(key, first).pivot(measure, list(measures)).agg(F.first("rank"))
    sums = _group_sums(_numbered(people, key, first), first, measures, relabellings, seed).join(spread, "measure")
    deviation = F.sqrt(F.col("n1") * (F.col("n") - F.col("n1")) * F.col("spread"))
    tests = sums.withColumn("statistic", F.coalesce(F.try_divide(F.abs("ranks") / 2, deviation), F.lit(0.0)))
    tests = tests.withColumn("largest", F.max("statistic").over(Window.partitionBy("draw")))
    # draw 0 is what was observed; rounding must not part equal statistics
    seen = F.max(F.when(F.col("draw") == 0, F.col("statistic"))).over(Window.partitionBy("measure")) - 1e-9
    tests = tests.withColumn("seen", seen)
    observed, dealt = F.col("draw") == 0, F.col("draw") > 0
    return tests.groupBy("measure").agg(
        F.max(F.when(observed, F.col("n1"))).alias("n1"), F.max(F.when(observed, F.col("n") - F.col("n1"))).alias("n2"),
        F.max(F.when(observed, F.col("statistic"))).alias("statistic"),
        (F.count_if(dealt & (F.col("statistic") >= F.col("seen"))) / relabellings).alias("p_value"),
        (F.count_if(dealt & (F.col("largest") >= F.col("seen"))) / relabellings).alias("corrected_p_value"),
    )
