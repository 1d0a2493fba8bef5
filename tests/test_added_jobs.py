"""Jobs beyond the core comparison: arm shifts and delivery latency."""

from __future__ import annotations

import math

import pytest
from brute import median, p_value, u_statistic
from oracle import duck_rows
from study_rows import observations

from cytocohort.plans import landing_jobs as L
from cytocohort.plans import statistics_jobs as S


def _changes(folder):
    """(day, population, treatment, hundredths, sum and number at baseline) per later observation."""
    kept = [
        o for o in observations(folder)
        if o.subject["condition"] == "melanoma" and o.subject["treatment"] in ("miraclib", "phauximab")
        and o.sample["sample_type"] == "PBMC" and o.hundredths is not None and o.sample["time_from_treatment_start"] is not None
    ]
    start: dict = {}
    for o in kept:
        if o.sample["time_from_treatment_start"] == 0:
            start.setdefault((o.sample["subject"], o.population), []).append(o.hundredths)
    for o in kept:
        first = start.get((o.sample["subject"], o.population))
        if o.sample["time_from_treatment_start"] > 0 and first:
            yield o.sample["time_from_treatment_start"], o.population, o.subject["treatment"], o.hundredths, sum(first), len(first)


def test_shift_by_arm_matches_brute_force(spark, small):
    rows = list(_changes(small))
    groups: dict = {}
    for t, pop, arm, cents, s, n in rows:
        change = (cents * n - s) / (100 * n)  # exact rational, as a float for comparison
        g = groups.setdefault((t, pop), ([], []))
        (g[0] if arm == "miraclib" else g[1]).append(round(change, 6))
    got = {(r["time_from_treatment_start"], r["population"]): r for r in S.population_shift_by_arm(spark, small).collect()}
    assert set(got) == set(groups)
    for k, (x, y) in groups.items():
        r = got[k]
        assert (r["n_miraclib"], r["n_phauximab"]) == (len(x), len(y))
        if x and y:
            assert r["u"] == u_statistic(x, y)
            assert r["p_value"] == pytest.approx(p_value(x, y), abs=1e-9)
        if x:
            assert r["miraclib_median_change"] == pytest.approx(median(x), abs=1e-6)


def test_latency_by_site_within_rank_error(spark, small):
    _, rows = duck_rows(small, """
        SELECT DISTINCT delivery_id, regexp_extract(batch_file, '(site-[^/]+)', 1) AS site,
               CAST(date_trunc('month', received_at) AS DATE) AS m,
               (epoch(received_at) - epoch(collected_at)) / 86400.0 AS lag
        FROM count_deliveries""")
    groups: dict = {}
    for _, site, m, lag in rows:
        groups.setdefault((site or None, m), []).append(lag)
    got = {(r["site"], r["received_month"]): r for r in L.delivery_latency_by_site(spark, small).collect()}
    assert set(got) == set(groups)
    for k, lags in groups.items():
        r = got[k]
        n = len(lags)
        assert r["rows"] == n
        assert r["late_rows"] == sum(1 for v in lags if v > 30)
        for name, q in (("median_lag_days", 0.5), ("p90_lag_days", 0.9)):
            v = r[name]
            below = sum(1 for x in lags if x < v - 1e-9)
            at_most = sum(1 for x in lags if x <= v + 1e-9)
            assert below <= math.ceil(q * n) + 0.0001 * n + 1
            assert at_most >= q * n - 0.0001 * n - 1


def _binom_tail_at_least(k, n, p):
    return sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k, n + 1))


def test_responder_rate_intervals_are_exact(spark, small):
    from cytocohort.plans import frequency_jobs as F

    _, rows = duck_rows(small, """
        SELECT p.area, count(DISTINCT su.subject) FILTER (WHERE su.response = 'yes'), count(DISTINCT su.subject)
        FROM collected_samples s JOIN enrolled_subjects su ON s.subject = su.subject
        JOIN trial_projects p ON p.project = su.project
        WHERE s.sample_type = 'PBMC' AND s.time_from_treatment_start = 0 AND su.condition = 'melanoma'
          AND su.treatment = 'miraclib' AND su.response IN ('yes', 'no')
        GROUP BY p.area""")
    expected = {a: (k, n) for a, k, n in rows}
    got = {r["area"]: r for r in F.responder_rate_by_area(spark, small).collect()}
    assert set(got) == set(expected)
    for area, (k, n) in expected.items():
        r = got[area]
        assert (r["responders"], r["subjects"]) == (k, n)
        assert r["rate"] == pytest.approx(k / n)
        lo, hi = r["rate_lower"], r["rate_upper"]
        assert lo <= k / n <= hi
        if k > 0:
            assert _binom_tail_at_least(k, n, lo) == pytest.approx(0.025, abs=1e-9)
        else:
            assert lo == 0.0
        if k < n:
            assert 1 - _binom_tail_at_least(k + 1, n, hi) == pytest.approx(0.025, abs=1e-9)
        else:
            assert hi == 1.0


def test_share_correlations_match_numpy(spark, small):
    import numpy as np

    from cytocohort.plans import statistics_jobs as S2

    rows = [
        (o.sample["sample"], o.subject["response"], o.population, o.percentage)
        for o in observations(small)
        if o.in_cohort and o.subject["response"] in ("yes", "no")
    ]
    shares: dict = {}
    for sample, resp, pop, v in rows:
        shares.setdefault((resp, sample), {})[pop] = v
    got = {(r["response"], r["population_a"], r["population_b"]): r for r in S2.population_share_correlations(spark, small).collect()}
    for (resp, a, b), r in got.items():
        pairs = [(d[a], d[b]) for (rr, _), d in shares.items() if rr == resp and d.get(a) is not None and d.get(b) is not None]
        x, y = np.array(pairs).T
        assert r["n"] == len(pairs)
        assert r["correlation"] == pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-9)
    assert len(got) == 2 * 10


def test_baseline_balance_matches_pandas(spark, small):
    import pandas as pd

    from cytocohort.plans import statistics_jobs as S2

    _, rows = duck_rows(small, """
        SELECT DISTINCT su.subject, su.treatment, su.age, su.sex
        FROM collected_samples s JOIN enrolled_subjects su ON s.subject = su.subject
        WHERE s.sample_type = 'PBMC' AND s.time_from_treatment_start = 0 AND su.condition = 'melanoma'
          AND su.treatment IN ('miraclib', 'phauximab')""")
    df = pd.DataFrame(rows, columns=["subject", "treatment", "age", "sex"])
    got = {r["characteristic"]: r for r in S2.baseline_balance_by_arm(spark, small).collect()}
    a = df[df.treatment == "miraclib"]
    b = df[df.treatment == "phauximab"]
    age = got["age"]
    assert age["n_miraclib"] == a.age.notna().sum() and age["n_phauximab"] == b.age.notna().sum()
    assert age["mean_miraclib"] == pytest.approx(a.age.mean())
    sd = (a.age.mean() - b.age.mean()) / math.sqrt((a.age.var() + b.age.var()) / 2)
    assert age["standardised_difference"] == pytest.approx(sd)
    for sex in df.sex.dropna().unique():
        r = got[f"sex={sex}"]
        xa = (a.sex.dropna() == sex).astype(float)
        xb = (b.sex.dropna() == sex).astype(float)
        assert r["mean_miraclib"] == pytest.approx(xa.mean())
        assert r["standardised_difference"] == pytest.approx((xa.mean() - xb.mean()) / math.sqrt((xa.var() + xb.var()) / 2))


def test_outlier_counts_use_quartile_fences(spark, small):
    import numpy as np

    from cytocohort.plans import frequency_jobs as F

    _, rows = duck_rows(small, """
        SELECT c.sample, c.population, c.count FROM population_counts c
        JOIN collected_samples s ON c.sample = s.sample WHERE c.count IS NOT NULL""")
    by_pop: dict = {}
    for sample, pop, count in rows:
        by_pop.setdefault(pop, []).append((sample, count))
    got = F.outlier_count_samples(spark, small).collect()
    fences = {r["population"]: (r["lower_fence"], r["upper_fence"]) for r in got}
    flagged = {(r["sample"], r["population"]) for r in got}
    for pop, items in by_pop.items():
        values = np.sort(np.array([c for _, c in items]))
        n = len(values)
        if pop in fences:
            lo, hi = fences[pop]
            # fences come from data values within the quantile summary's rank error
            q1_lo, q1_hi = values[max(0, int(0.25 * n) - 2)], values[min(n - 1, int(0.25 * n) + 2)]
            q3_lo, q3_hi = values[max(0, int(0.75 * n) - 2)], values[min(n - 1, int(0.75 * n) + 2)]
            assert q3_lo + 3 * (q3_lo - q1_hi) <= hi <= q3_hi + 3 * (q3_hi - q1_lo)
            assert q1_lo - 3 * (q3_hi - q1_lo) <= lo <= q1_hi - 3 * (q3_lo - q1_hi)
            expect = {(s, pop) for s, c in items if c < lo or c > hi}
            assert {f for f in flagged if f[1] == pop} == expect
    assert any(p == "b_cell" for _, p in flagged)
