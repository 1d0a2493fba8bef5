"""Responses at collection, normal ranges, box figures and shifts against plain loops."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from study_rows import observations, table

from cytocohort.operators import shift
from cytocohort.plans import assessment_jobs as A
from cytocohort.plans import statistics_jobs as S


@pytest.mark.parametrize("which", ["small", "odd"])
def test_response_held_when_a_sample_was_drawn(spark, which, request):
    folder = request.getfixturevalue(which)
    held: dict = {}
    for r in table(folder, "response_assessments"):
        value = (r["response"] or "").strip().lower()
        if value in ("yes", "no"):
            held.setdefault(r["subject"], {}).setdefault(r["assessed_at"], set()).add(value)
    expected = {}
    for r in table(folder, "count_deliveries"):
        own = {t: min(v) for t, v in held.get(r["subject"], {}).items() if len(v) == 1 and t <= r["collected_at"]}
        at = max(own, default=None)
        expected[r["delivery_id"]] = (r["subject"], r["sample"], own.get(at), at and at.replace(tzinfo=None))
    found = A.response_at_collection(spark, folder).selectExpr("delivery_id", "subject", "sample", "response_then", "CAST(assessed_at AS timestamp_ntz) AS t").collect()
    assert len(found) == len(expected) and {r.delivery_id: tuple(r)[1:] for r in found} == expected
    assert any(e[2] for e in expected.values())


def _quantile(values: list, num: int, den: int) -> float:
    place = min(max(2 * len(values) * num + den, 2 * den), 2 * den * len(values))
    k, rest = divmod(place, 2 * den)
    return (values[k - 1] * (2 * den - rest) + values[min(k, len(values) - 1)] * rest) / (2 * den)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_counts_outside_the_controls_range(spark, which, request):
    rows = [o for o in observations(request.getfixturevalue(which)) if o.count is not None]
    controls: dict = {}
    for o in rows:
        if o.subject["condition"] == "healthy":
            controls.setdefault((o.population, o.sample["sample_type"]), []).append(o.count)
    limits = {k: (_quantile(sorted(v), 1, 40), _quantile(sorted(v), 39, 40)) for k, v in controls.items()}
    expected = []
    for o in rows:
        low, high = limits.get((o.population, o.sample["sample_type"]), (0, math.inf))
        if o.subject["condition"] != "healthy" and not low <= o.count <= high:
            expected.append((o.sample["sample"], o.population, o.subject["subject"], o.sample["sample_type"], o.count, low, high))
    assert sorted(map(tuple, S.counts_outside_normal_range(spark, request.getfixturevalue(which)).collect())) == sorted(expected)
    assert expected or which == "odd"


def _cohort(folder: str) -> dict:
    found: dict = {}
    for o in observations(folder):
        if o.in_cohort:
            own = found.setdefault(o.population, {"yes": [], "no": []})
            if o.hundredths is not None and o.subject["response"] in own:
                own[o.subject["response"]].append(o.hundredths)
    return found


@pytest.mark.parametrize("which", ["small", "odd"])
def test_box_figures_show_responders_first(spark, which, request):
    folder = request.getfixturevalue(which)
    cohort = _cohort(folder)
    found = {r.population: r for r in S.response_boxplots(spark, folder).collect()}
    assert set(found) == set(cohort)
    for population, groups in cohort.items():
        assert found[population].title == f"Responders vs Non-Responders ({population})"
        assert [b.response for b in found[population].boxes] == [g for g in ("yes", "no") if groups[g]]
        for box in found[population].boxes:
            v = sorted(groups[box.response])
            q1, median, q3 = (_quantile(v, i, 4) for i in (1, 2, 3))
            inside = [x for x in v if q1 - 1.5 * (q3 - q1) <= x <= q3 + 1.5 * (q3 - q1)]
            low, high = min(q1, inside[0]), max(q3, inside[-1])
            assert (box.n, box.outliers) == (len(v), [x / 100 for x in sorted(set(v)) if x < low or x > high])
            assert [box.q1, box.median, box.q3, box.lower_whisker, box.upper_whisker] == pytest.approx([x / 100 for x in (q1, median, q3, low, high)])


def test_shift_equals_all_differences(spark, small):
    draw = random.Random(8)
    groups = [([draw.randrange(60) for _ in range(m)], [draw.randrange(60) for _ in range(n)]) for m, n in ((1, 1), (1, 9), (12, 7), (40, 31))]
    for a, b in groups:
        levels = np.unique(a + b)
        counts = [np.array([own.count(v) for v in levels]) for own in (a, b)]
        d = sorted(x - y for x in a for y in b)
        k = max(math.floor(len(d) / 2 - 1.96 * math.sqrt(len(d) * (len(a) + len(b) + 1) / 12)), 1)
        assert shift.shift_of(levels, *counts) == (d[(len(d) - 1) // 2] + d[len(d) // 2], 2 * d[k - 1], 2 * d[-k])
    found = {r.population: r for r in S.responder_difference_size(spark, small).collect()}
    for population, own in _cohort(small).items():
        d = np.sort(np.subtract.outer(own["yes"], own["no"]), axis=None)
        assert (found[population].n_yes, found[population].n_no) == (len(own["yes"]), len(own["no"]))
        assert found[population].shift == pytest.approx(np.median(d) / 100)
