"""Relabelling whole subjects against every possible relabelling."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import numpy as np
import pytest
from study_rows import observations

from cytocohort.operators.relabelling import _mixed, relabelled_tests, shuffled_places
from cytocohort.plans.statistics_jobs import corrected_p_values


def _statistic(a: list, b: list) -> float:
    n = len(a) + len(b)
    if not a or not b:
        return 0.0
    u = sum((x > y) + (x == y) / 2 for x in a for y in b)
    ties = sum(t**3 - t for t in Counter(a + b).values())
    variance = len(a) * len(b) / 12 * (n + 1 - ties / (n * (n - 1)))
    return abs(u - len(a) * len(b) / 2) / math.sqrt(variance) if variance > 1e-12 else 0.0


@pytest.mark.parametrize("n", [1, 2, 5, 12, 1000])
def test_shuffles_are_one_to_one_and_even(n):
    keys = _mixed(np.arange(1, 20001 if n < 100 else 51, dtype=np.uint64))
    dealt = shuffled_places(np.arange(n), n, keys)
    assert (np.sort(dealt, axis=1) == np.arange(n)).all()
    if 2 < n < 100:
        pairs = Counter(tuple(sorted(p)) for p in np.argsort(dealt, axis=1)[:, :2].tolist())
        expected = len(keys) / math.comb(n, 2)
        assert len(pairs) == math.comb(n, 2) and all(abs(c - expected) < 6 * math.sqrt(expected) for c in pairs.values())


def test_p_values_match_all_relabellings(spark):
    """Made-up study: nine subjects, tied values, and measures that some subjects lack."""
    values = {
        "a": [9.0, 8.0, 7.5, 7.5, 3.0, 2.0, 1.0, 1.0, 4.0],
        "b": [5.0, None, 5.0, 1.0, 2.0, 5.0, None, 3.0, 0.5],
        "c": [2.0] * 9,
    }
    chosen = (0, 1, 2, 4)

    def statistics(group):
        return [_statistic([v[i] for i in group if v[i] is not None], [v[i] for i in range(9) if i not in group and v[i] is not None]) for v in values.values()]

    seen = statistics(chosen)
    every = [statistics(g) for g in itertools.combinations(range(9), 4)]
    rows = [(f"s{i}", m, v[i], i in chosen) for m, v in values.items() for i in range(9)]
    table = spark.createDataFrame(rows, "subject string, measure string, value double, first boolean")
    found = {r.measure: r for r in relabelled_tests(table, "subject", "measure", "value", "first", list(values)).collect()}
    assert set(found) == set(values)
    for i, m in enumerate(values):
        own = [v for j, v in enumerate(values[m]) if v is not None and j in chosen]
        assert (found[m].n1, found[m].n1 + found[m].n2) == (len(own), sum(v is not None for v in values[m]))
        assert found[m].statistic == pytest.approx(seen[i])
        assert found[m].p_value == pytest.approx(np.mean([e[i] >= seen[i] - 1e-9 for e in every]), abs=0.02)
        assert found[m].corrected_p_value == pytest.approx(np.mean([max(e) >= seen[i] - 1e-9 for e in every]), abs=0.02)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_study_populations(spark, which, request):
    folder = request.getfixturevalue(which)
    means: dict = {}
    for o in observations(folder):
        if o.in_cohort and o.subject["response"] in ("yes", "no") and o.hundredths is not None:
            means.setdefault(o.population, {}).setdefault((o.subject["subject"], o.subject["response"]), []).append(o.hundredths)
    found = {r.population: r for r in corrected_p_values(spark, folder).collect()}
    assert set(found) == set(means)
    people = sorted({p for own in means.values() for p in own})
    values = {m: [sum(own[p]) / len(own[p]) if p in own else None for p in people] for m, own in means.items()}
    labels = np.array([r == "yes" for _, r in people])
    draw = np.random.default_rng(5)
    ranks = {m: np.array([0.0 if v is None else sum((v > w) - (v < w) for w in values[m] if w is not None) / 2 for v in values[m]]) for m in values}
    held = {m: np.array([v is not None for v in values[m]]) for m in values}

    def statistics(yes):
        out = []
        for m in values:
            n, k = held[m].sum(), (yes & held[m]).sum()
            ties = sum(t**3 - t for t in Counter(v for v in values[m] if v is not None).values())
            variance = k * (n - k) / 12 * (n + 1 - ties / max(n * (n - 1), 1))
            out.append(abs(ranks[m][yes].sum()) / math.sqrt(variance) if variance > 0 else 0.0)
        return out

    seen = statistics(labels)
    drawn = np.array([statistics(draw.permutation(labels)) for _ in range(4000)])
    for i, m in enumerate(values):
        assert found[m].statistic == pytest.approx(seen[i])
        assert found[m].p_value == pytest.approx((drawn[:, i] >= seen[i] - 1e-9).mean(), abs=0.04)
        assert found[m].corrected_p_value == pytest.approx((drawn.max(axis=1) >= seen[i] - 1e-9).mean(), abs=0.04)
