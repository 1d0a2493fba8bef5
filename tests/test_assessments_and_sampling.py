"""Assessment jobs against reference SQL; sketch and permutation jobs against
their stated error bounds."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from oracle import assert_matches_sql
from study_rows import observations

from cytocohort.plans import assessment_jobs as A
from cytocohort.plans import reference_sql
from cytocohort.plans import statistics_jobs as S


@pytest.mark.parametrize("name", ["latest_response", "response_history", "merge_response_assessments", "response_disagreements"])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_reference_sql(spark, name, which, request):
    folder = request.getfixturevalue(which)
    assert_matches_sql(getattr(A, name)(spark, folder), folder, reference_sql(name))


def _groups(folder):
    out: dict = {}
    for o in observations(folder):
        if o.in_cohort and o.percentage is not None and o.subject["response"] in ("yes", "no"):
            out.setdefault((o.population, o.subject["response"]), []).append(o.percentage)
    return out


def test_approx_quartiles_within_rank_error(spark, small):
    groups = _groups(small)
    got = {(r["population"], r["response"]): r for r in S.approx_percentage_quartiles(spark, small).collect()}
    assert set(got) == set(groups)
    for k, vals in groups.items():
        n = len(vals)
        assert got[k]["n"] == n
        for name, q in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            v = got[k][name]
            assert v in vals
            assert sum(1 for x in vals if x < v) <= q * n + 0.01 * n
            assert sum(1 for x in vals if x <= v) >= q * n - 0.01 * n


def _median(v):
    v = np.sort(v)
    n = len(v)
    return (v[(n + 1) // 2 - 1] + v[n // 2]) / 2


def test_permutation_p_close_to_exact_enumeration(spark):
    # made-up small groups whose exact permutation p can be enumerated
    yes = [1.0, 2.5, 3.0, 4.25, 6.0, 7.5]
    no = [2.0, 2.5, 5.0, 8.0, 9.0, 9.5, 10.0]
    pooled = np.array(yes + no)
    observed = abs(_median(yes) - _median(no))
    hits = total = 0
    for idx in itertools.combinations(range(len(pooled)), len(yes)):
        mask = np.zeros(len(pooled), bool)
        mask[list(idx)] = True
        total += 1
        hits += abs(_median(pooled[mask]) - _median(pooled[~mask])) >= observed - 1e-9
    exact = hits / total

    from cytocohort.operators.permutation import permutation_counts
    from cytocohort.operators.ranktest import value_histogram

    rows = [("p", "yes", v) for v in yes] + [("p", "no", v) for v in no]
    df = spark.createDataFrame(rows, "population string, response string, percentage double")
    hist = value_histogram(df, ["population"], "percentage", "response", "yes", "no")
    r = permutation_counts(hist, ["population"], "percentage", 100, 20000, chunks=8).collect()[0]
    assert r["draws"] >= 10000
    assert abs(r["hits"] / r["draws"] - exact) <= 0.02


def test_permutation_job_runs_on_cohort(spark, small):
    rows = {r["population"]: r for r in S.permutation_p_values(spark, small).collect()}
    groups = _groups(small)
    for pop, r in rows.items():
        assert r["n_yes"] == len(groups[(pop, "yes")])
        assert r["median_difference"] == pytest.approx(_median(groups[(pop, "yes")]) - _median(groups[(pop, "no")]))
        assert 0.0 <= r["p_value"] <= 1.0


def test_response_periods_across_day_boundaries(spark):
    import datetime as dt
    import random

    from cytocohort.operators.assessments import response_periods

    # made-up assessment feed: one busy subject and one quiet one
    rnd = random.Random(3)
    base = dt.datetime(2024, 1, 1)
    rows, aid = [], 0
    for subject, n in (("S-busy", 300), ("S-quiet", 4)):
        for _ in range(n):
            at = base + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 20))
            value = rnd.choice(["yes", "no", " Yes", "maybe", None])
            aid += 1
            rows.append((aid, subject, value, at, "site-1"))
            if rnd.random() < 0.05:
                rows.append((aid, subject, value, at, "site-1"))  # a repeated row
    df = spark.createDataFrame(rows, "assessment_id long, subject string, response string, assessed_at timestamp, site string")

    expected = []
    for subject in ("S-busy", "S-quiet"):
        per_instant: dict = {}
        for _, s, v, at, _ in rows:
            norm = None if v is None else v.strip().lower()
            if s == subject and norm in ("yes", "no"):
                per_instant.setdefault(at, set()).add(norm)
        agreed = [(at, vs.pop()) for at, vs in sorted(per_instant.items()) if len(vs) == 1]
        starts = [(at, v) for i, (at, v) in enumerate(agreed) if i == 0 or agreed[i - 1][1] != v]
        for i, (at, v) in enumerate(starts):
            expected.append((subject, v, at, starts[i + 1][0] if i + 1 < len(starts) else None))
    got = [tuple(r) for r in response_periods(df).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
