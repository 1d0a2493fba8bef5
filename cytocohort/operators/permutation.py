"""Permutation test of the difference in group medians.

A random relabelling keeps both group sizes. Only the two medians of a
relabelling matter, so the histogram of distinct values is halved and the
first group's share of each half is drawn, following only the halves that hold
a median. The work of a draw grows with the logarithm of the number of values
and of observations, and one method serves every size. Values rounded to 0.01
give at most 10,001 distinct values per group, so each population's histogram
is bounded and can be handed to a task whole.

Relabellings are split into chunks; each (key, chunk) task draws its share
with a seed derived from the key and the chunk, so a retried task draws the
same relabellings and the result does not depend on scheduling.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _seed(key: str, chunk: int, base: int) -> int:
    digest = hashlib.sha256(f"{base}\x00{key}\x00{chunk}".encode("utf-8")).digest()
    return int.from_bytes(digest[:8], "little")


def _median_twice(counts: np.ndarray, units: np.ndarray, n: int) -> np.ndarray:
    """Twice the median of each row of a (draws x bins) count matrix, in the
    integer units of the values, so medians compare exactly."""
    cum = np.cumsum(counts, axis=1)
    lo = np.argmax(cum >= (n + 1) // 2, axis=1)
    hi = np.argmax(cum >= n // 2 + 1, axis=1)
    return units[lo] + units[hi]


def _drawn_good(rng: np.random.Generator, good: np.ndarray, bad: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """How many of ``wanted`` items drawn without replacement are good.

    Every item gets a uniform key and those with the smallest keys are drawn.
    The key range is halved until exactly the wanted number lies below the cut,
    so the work grows with the logarithm of the pool, at any size.
    """
    good, bad, wanted = good.copy(), bad.copy(), wanted.copy()
    drawn = np.zeros(len(good), np.int64)
    live = np.arange(len(good))
    while True:
        whole = wanted[live] == good[live] + bad[live]
        drawn[live[whole]] += good[live[whole]]
        live = live[~whole & (wanted[live] > 0)]
        if not len(live):
            return drawn
        low_good, low_bad = rng.binomial(good[live], 0.5), rng.binomial(bad[live], 0.5)
        below = low_good + low_bad <= wanted[live]
        drawn[live] += np.where(below, low_good, 0)
        wanted[live] -= np.where(below, low_good + low_bad, 0)
        good[live] = np.where(below, good[live] - low_good, low_good)
        bad[live] = np.where(below, bad[live] - low_bad, low_bad)


def _relabelled_medians(
    units: np.ndarray, counts: np.ndarray, n_first: int, draws: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Twice both groups' medians in each of ``draws`` relabellings.

    Only the medians matter, so the histogram is halved again and again, the
    first group's share of each half is drawn, and only halves that hold a
    median are followed.
    """
    below = np.concatenate([[0], np.cumsum(counts)])
    sizes = (n_first, int(below[-1]) - n_first)
    ranks = [(n + 1) // 2 for n in sizes] + [n // 2 + 1 for n in sizes]
    found = np.zeros((4, draws), np.int64)
    every = np.arange(draws)
    # a range of values: its draws, the first group's part of it, and of what lies below
    ranges = [(0, len(counts), every, np.full(draws, n_first), np.zeros(draws, np.int64))]
    while ranges:
        low, high, who, first, first_below = ranges.pop()
        total = int(below[high] - below[low])
        parts = ((first_below, first), (below[low] - first_below, total - first))
        holds = [(start < ranks[t]) & (ranks[t] <= start + n) for t, (start, n) in enumerate(parts * 2)]
        if high - low == 1:
            for t in range(4):
                found[t, who[holds[t]]] = units[low]
            continue
        kept = np.logical_or.reduce(holds)
        who, first, first_below = who[kept], first[kept], first_below[kept]
        if not len(who):
            continue
        middle = (low + high) // 2
        left = int(below[middle] - below[low])
        in_left = _drawn_good(rng, np.full(len(who), left), np.full(len(who), total - left), first)
        ranges.append((middle, high, who, first - in_left, first_below + in_left))
        ranges.append((low, middle, who, in_left, first_below))
    return found[0] + found[2], found[1] + found[3]


def exceedances(
    units: np.ndarray, counts: np.ndarray, n_first: int, observed_twice: int, draws: int, seed: int
) -> int:
    """How many of ``draws`` relabellings give |2·median1 − 2·median2| ≥ the
    observed value. ``units`` are the distinct values in integer units."""
    first, second = _relabelled_medians(units, counts.astype(np.int64), n_first, draws, np.random.default_rng(seed))
    return int((np.abs(first - second) >= observed_twice).sum())


def permutation_counts(
    hist: DataFrame,
    keys: Sequence[str],
    value: str,
    scale: int,
    permutations: int = 20000,
    chunks: int = 40,
    seed: int = 0,
) -> DataFrame:
    """Per key: relabellings drawn and how many reach the observed statistic.

    ``hist`` holds keys, value, a (first-group count) and b (second-group
    count) with non-null values; values are multiples of 1/scale.
    """
    keys = list(keys)
    per_key = hist.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"), "a", "b"))).alias("bins")
    )
    tasks = per_key.select(*keys, "bins", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"))
    per_chunk = -(-permutations // chunks)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                bins = row.bins
                units = np.array([int(round(b["v"] * scale)) for b in bins], dtype=np.int64)
                a = np.array([b["a"] for b in bins], dtype=np.int64)
                b_ = np.array([b["b"] for b in bins], dtype=np.int64)
                n1, n2 = int(a.sum()), int(b_.sum())
                key = "\x00".join(str(getattr(row, k)) for k in keys)
                if n1 == 0 or n2 == 0:
                    out.append((*[getattr(row, k) for k in keys], row.chunk, 0, 0))
                    continue
                observed = abs(_median_twice(a[None, :], units, n1)[0] - _median_twice(b_[None, :], units, n2)[0])
                hits = exceedances(units, a + b_, n1, int(observed), per_chunk, _seed(key, row.chunk, seed))
                out.append((*[getattr(row, k) for k in keys], row.chunk, per_chunk, hits))
            yield pd.DataFrame(out, columns=[*keys, "chunk", "draws", "hits"])

    key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in per_key.schema.fields if f.name in keys)
    schema = f"{key_schema}, chunk int, draws long, hits long"
    partials = tasks.repartition(max(1, chunks), *keys, "chunk").mapInPandas(run, schema)
    return partials.groupBy(*keys).agg(F.sum("draws").alias("draws"), F.sum("hits").alias("hits"))
