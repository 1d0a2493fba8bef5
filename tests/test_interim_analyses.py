"""Monthly comparisons against a plain merge of everything received so far."""

from __future__ import annotations

import datetime as dt

import pytest
from study_rows import table

from cytocohort.config import DEFAULT_STUDY, POPULATIONS
from cytocohort.operators.ranktest import compare_groups
from cytocohort.plans.interim_jobs import cohort_months, interim_analyses, sample_versions
from cytocohort.sources.tables import read_deliveries, read_store


def _valid(r: dict) -> bool:
    return (
        None not in (r["project"], r["subject"], r["sample"], r["sample_type"])
        and all(r[p] is None or r[p] >= 0 for p in POPULATIONS) and r["response"] in (None, "yes", "no")
    )


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_each_month_equals_a_plain_merge(spark, which, request):
    folder = request.getfixturevalue(which)
    stored = {r["sample"]: dict(r) for r in table(folder, "collected_samples")}
    for r in table(folder, "population_counts"):
        stored[r["sample"]][r["population"]] = r["count"]
    traits = {r["subject"]: (r["condition"], r["treatment"], r["response"]) for r in table(folder, "enrolled_subjects")}
    landed = sorted(table(folder, "count_deliveries"), key=lambda r: (r["received_at"], r["delivery_id"]))
    at, end = (landed[i]["received_at"].date().replace(day=1) for i in (0, -1))
    observed, months = [], []
    while at <= end:
        after = (at + dt.timedelta(days=32)).replace(day=1)
        won = {r["sample"]: r for r in landed if r["received_at"].date() < after and _valid(r)}
        told = {r["subject"]: (r["condition"], r["treatment"], r["response"]) for r in sorted(won.values(), key=lambda r: (r["received_at"], r["delivery_id"]))}
        for r in (stored | won).values():
            condition, treatment, response = (traits | told).get(r["subject"], (None,) * 3)
            total = sum(r[p] or 0 for p in POPULATIONS)
            if (condition, treatment, r["sample_type"]) == ("melanoma", "miraclib", "PBMC") and total:
                shares = {p: (20_000 * r[p] + total) // (2 * total) / 100 for p in POPULATIONS if r[p] is not None}
                observed += [(at, p, response, v) for p, v in shares.items()]
        months.append(at)
        at = after
    found = {(r.month, r.population): tuple(r)[2:] for r in interim_analyses(spark, folder).collect()}
    assert set(found) == {(m, p) for m in months for p in POPULATIONS}
    # the rank test itself is compared with brute force elsewhere
    plain = spark.createDataFrame(observed, "month date, population string, response string, share double")
    tests = compare_groups(plain, ["month", "population"], "share", "response", "yes", "no", medians=False)
    expected = {(r.month, r.population): tuple(r)[2:] for r in tests.collect()}
    for key, own in found.items():
        n1, n2, u, p = expected.get(key, (0, 0, None, None))
        assert own[:3] == (n1, n2, u) and own[3] == (None if p is None else pytest.approx(p))
    assert len({own[:2] for own in found.values()}) > 2


def test_rows_repeated_for_their_months_are_not_sent_between_tasks(spark, tiny, capsys):
    store = read_store(spark, tiny)
    versions = sample_versions(store, read_deliveries(spark, tiny), 24_288, 24_311)
    cohort_months(versions, store.subjects, DEFAULT_STUDY).explain()
    after, repeated, _ = capsys.readouterr().out.partition("Generate explode")
    assert repeated and "Exchange" not in after
