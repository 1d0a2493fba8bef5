"""Logistic models that each leave one group of rows out, all fitted together.

The number of groups must be small, like a catalogue's; rows may be many. Each step
of the fits is one pass over the rows, which returns sums per group.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_STEPS = 60


def _pass(rows: DataFrame, group: str, label: str, features: Sequence[str], centre: np.ndarray, places: dict[str, int], weights: np.ndarray) -> np.ndarray:
    """Per model: log-likelihood, gradient and information over the other groups' rows."""
    features, terms = list(features), len(features) + 1
    upper = np.triu_indices(terms)
    names = ["fit", *[f"g{i}" for i in range(terms)], *[f"h{i}" for i in range(len(upper[0]))]]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((len(places), len(names)))
        for batch in batches:
            for start in range(0, len(batch), 2048):
                part = batch.iloc[start:start + 2048]
                x = np.column_stack([np.ones(len(part)), part[features].to_numpy(np.float64) - centre])
                y = part[label].to_numpy(np.float64)[:, None]
                counts = part[group].map(places).to_numpy()[:, None] != np.arange(len(places))
                z = x @ weights.T
                p = 1 / (1 + np.exp(-np.clip(z, -700, 700)))
                sums[:, 0] += ((y * z - np.logaddexp(0, z)) * counts).sum(axis=0)
                sums[:, 1:1 + terms] += ((y - p) * counts).T @ x
                sums[:, 1 + terms:] += (p * (1 - p) * counts).T @ (x[:, upper[0]] * x[:, upper[1]])
        yield pd.DataFrame(sums, columns=names).assign(model=np.arange(len(places)))[["model", *names]]

    parts = rows.select(group, label, *features).mapInPandas(run, "model int, " + ", ".join(f"{c} double" for c in names))
    out = np.zeros((len(places), len(names)))
    for r in parts.groupBy("model").agg(*[F.sum(c) for c in names]).collect():
        out[r["model"]] = r[1:]
    return out


def held_out_fits(rows: DataFrame, group: str, label: str, features: Sequence[str], groups: Sequence[str]) -> dict[str, list[float]]:
    """Constant and coefficients for each of ``groups``, fitted to all other groups' rows.

    ``label`` is 1 or 0. Features are standardised over the fitted rows, and half the sum of
    their squared coefficients is added to the negative log-likelihood. A group whose
    other rows lack either label has no model. Coefficients are for plain features.
    """
    k = len(features)
    own = rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.sum(label).alias("ones"),
        *[f(c) for c in features for f in (F.sum, F.min, F.max)],
    ).collect()
    if not own:
        return {}
    names = [r[group] for r in own]
    n, ones = (np.array([r[c] for r in own], float) for c in ("n", "ones"))
    stats = np.array([r[3:] for r in own], float).reshape(len(own), k, 3)
    centre = stats[:, :, 0].sum(axis=0) / n.sum()
    # squares around the common mean lose no digits
    squares = {r[group]: r[1:] for r in rows.groupBy(group).agg(*[F.sum((F.col(c) - float(m)) ** 2) for c, m in zip(features, centre, strict=True)]).collect()}
    squares = np.array([squares[g] for g in names], float).reshape(len(own), k)

    models, maps, start = [], [], []
    for g in groups:
        others = np.array([name != g for name in names])
        total, yes = n[others].sum(), ones[others].sum()
        if not 0 < yes < total:
            continue
        mean = stats[others, :, 0].sum(axis=0) / total - centre
        level = stats[others, :, 1].min(axis=0) == stats[others, :, 2].max(axis=0)
        scale = np.sqrt(np.maximum(squares[others].sum(axis=0) / total - mean**2, 0))
        inverse = np.where(level | (scale == 0), 0, 1 / np.where(scale == 0, 1, scale))
        # standardised terms = change @ (1, feature - centre)
        change = np.diag([1.0, *inverse])
        change[1:, 0] = -mean * inverse
        models.append(g)
        maps.append(change)
        start.append([np.log(yes / (total - yes)), *[0.0] * k])
    if not models:
        return {}
    places = {g: i for i, g in enumerate(models)}
    return _newton(rows, group, label, features, centre, places, np.array(maps), np.array(start))


def _newton(rows, group, label, features, centre, places, maps, trial) -> dict[str, list[float]]:
    terms = len(features) + 1
    upper = np.triu_indices(terms)
    penalty = np.diag([0.0] + [1.0] * len(features))
    step, best = np.zeros_like(trial), np.full(len(trial), -np.inf)
    moving = np.full(len(trial), True)
    for _ in range(MAX_STEPS):
        sums = _pass(rows, group, label, features, centre, places, np.einsum("mt,mtu->mu", trial, maps))
        for i in np.flatnonzero(moving):
            fit = sums[i, 0] - (trial[i, 1:] ** 2).sum() / 2
            if fit < best[i] - 1e-10 * abs(best[i]):
                step[i] /= 2
                trial[i] -= step[i]
                continue
            best[i] = fit
            information = np.zeros((terms, terms))
            information[upper] = sums[i, 1 + terms:]
            information = information + np.triu(information, 1).T
            slope = maps[i] @ sums[i, 1:1 + terms] - penalty @ trial[i]
            step[i] = np.linalg.solve(maps[i] @ information @ maps[i].T + penalty, slope)
            trial[i] += step[i]
            moving[i] = np.abs(step[i]).max() > 1e-9
        if not moving.any():
            break
    plain = np.einsum("mt,mtu->mu", trial, maps)
    plain[:, 0] -= plain[:, 1:] @ centre
    return {g: [float(b) for b in plain[i]] for g, i in places.items()}
