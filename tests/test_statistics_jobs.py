"""Responder comparisons and box statistics against brute force."""

from __future__ import annotations

import pytest
from brute import median, p_value, u_statistic
from study_rows import observations

from cytocohort.plans import statistics_jobs as S


def _brute(folder, keys, where):
    """Percentages of responders and non-responders per key, over chosen observations."""
    groups: dict = {}
    for o in observations(folder):
        row = {**o.subject, **o.sample, "population": o.population}
        if o.percentage is None or not where(o, row):
            continue
        responders, others = groups.setdefault(tuple(row[c] for c in keys), ([], []))
        if row["response"] == "yes":
            responders.append(o.percentage)
        elif row["response"] == "no":
            others.append(o.percentage)
    return groups


def _check(df, keys, groups, medians):
    got = {tuple(r[c] for c in keys): r for r in df.collect()}
    assert set(got) == set(groups)
    for k, (x, y) in groups.items():
        r = got[k]
        assert (r["n_yes"], r["n_no"]) == (len(x), len(y))
        if x and y:
            assert r["u"] == u_statistic(x, y)
            assert r["p_value"] == pytest.approx(p_value(x, y), abs=1e-9)
        else:
            assert r["u"] is None and r["p_value"] is None
        if medians:
            assert r["yes_median"] == median(x)
            assert r["no_median"] == median(y)


def _in_cohort(o, row):
    return o.in_cohort


@pytest.mark.parametrize("which", ["small", "odd"])
def test_by_timepoint_matches_brute_force(spark, which, request):
    small = request.getfixturevalue(which)
    keys = ["time_from_treatment_start", "population"]
    groups = _brute(small, keys, lambda o, row: o.in_cohort and row["time_from_treatment_start"] is not None)
    _check(S.response_statistics_by_timepoint(spark, small), keys, groups, True)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_by_project_matches_brute_force(spark, which, request):
    small = request.getfixturevalue(which)
    keys = ["project", "population"]
    groups = _brute(small, keys, _in_cohort)
    _check(S.response_statistics_by_project(spark, small), keys, groups, True)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_grid_matches_brute_force(spark, which, request):
    small = request.getfixturevalue(which)
    keys = ["condition", "treatment", "sample_type", "population"]
    groups = _brute(
        small, keys,
        lambda o, row: all(row[c] is not None for c in ("condition", "treatment", "sample_type")),
    )
    _check(S.cohort_statistics_grid(spark, small), keys, groups, False)


def _type5(values, q):
    v = sorted(values)
    n = len(v)
    h = min(max(n * q + 0.5, 1.0), float(n))
    lo = int(h // 1)
    hi = -int(-h // 1)
    return v[lo - 1] + (h - lo) * (v[hi - 1] - v[lo - 1])


@pytest.mark.parametrize("which", ["small", "odd"])
def test_box_statistics_match_definition(spark, which, request):
    small = request.getfixturevalue(which)
    groups = _brute(small, ["population"], _in_cohort)
    boxes = {(r["population"], r["response"]): r for r in S.box_statistics(spark, small).collect()}
    outliers = {(r["population"], r["response"], r["sample"]) for r in S.box_outliers(spark, small).collect()}
    n_out = 0
    for (pop,), (x, y) in groups.items():
        for resp, vals in (("yes", x), ("no", y)):
            if not vals:
                continue
            r = boxes[(pop, resp)]
            q1, med, q3 = (_type5(vals, q) for q in (0.25, 0.5, 0.75))
            iqr = q3 - q1
            lw = min(q1, min(v for v in vals if v >= q1 - 1.5 * iqr))
            uw = max(q3, max(v for v in vals if v <= q3 + 1.5 * iqr))
            assert r["n"] == len(vals)
            for name, want in (("q1", q1), ("median", med), ("q3", q3), ("lower_whisker", lw), ("upper_whisker", uw)):
                assert r[name] == pytest.approx(want, abs=1e-9), name
            n_out += sum(1 for v in vals if v < lw or v > uw)
    assert len(outliers) == n_out


def test_box_example(spark):
    from cytocohort.operators.boxplot import box_statistics

    df = spark.createDataFrame([("p", float(v)) for v in (1, 2, 3, 4, 5, 20)], "g string, v double")
    r = box_statistics(df, ["g"], "v").collect()[0]
    assert (r["q1"], r["median"], r["q3"], r["lower_whisker"], r["upper_whisker"]) == (2.0, 3.5, 5.0, 1.0, 5.0)


def test_subject_means_match_brute_force(spark, small):
    from fractions import Fraction

    shares: dict = {}
    for o in observations(small):
        if o.in_cohort and o.hundredths is not None and o.subject["response"] in ("yes", "no"):
            shares.setdefault((o.population, o.subject["response"], o.subject["subject"]), []).append(o.hundredths)
    means: dict = {}
    for (population, response, _), values in shares.items():
        means.setdefault((population, response), []).append(Fraction(sum(values), len(values)))
    for r in S.subject_level_statistics(spark, small).collect():
        yes, no = means[r["population"], "yes"], means[r["population"], "no"]
        assert (r["n_yes"], r["n_no"], r["u"]) == (len(yes), len(no), u_statistic(yes, no))
