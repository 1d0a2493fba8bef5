"""Responses over time, audits, the refresh and the exports, each against a plain
Python version that handles one row after another."""

from __future__ import annotations

import csv
import math
from collections import Counter, defaultdict
from statistics import median

import pytest
from brute import median as middle
from brute import p_value, u_statistic
from study_rows import Observation, observations, table

from cytocohort.config import POPULATIONS, SUBJECT_ATTRIBUTES
from cytocohort.plans import audit_jobs, refresh_jobs, response_jobs

SAMPLE_FIELDS = ("subject", "sample_type", "time_from_treatment_start", *POPULATIONS)


def _rows(df, *key):
    rows = [r.asDict() for r in df.collect()]
    found = {tuple(r[k] for k in key): r for r in rows}
    assert len(found) == len(rows)
    return found


def _assessed(folder):
    """Agreed assessments per subject, in order: (instant, value)."""
    instants = defaultdict(set)
    for r in table(folder, "response_assessments"):
        value = (r["response"] or "").strip().lower()
        if value in ("yes", "no"):
            instants[r["subject"], r["assessed_at"]].add(value)
    found = defaultdict(list)
    for (subject, at), values in sorted(instants.items()):
        found[subject].append((at, values.pop() if len(values) == 1 else None))
    return found


def _arms(folder):
    agreed = _assessed(folder)
    for s in table(folder, "enrolled_subjects"):
        kept = [(at, v) for at, v in agreed.get(s["subject"], []) if v]
        if s["treatment"] in ("miraclib", "phauximab") and kept:
            yield s["treatment"], kept


def _valid_deliveries(folder):
    rows = {r["delivery_id"]: r for r in table(folder, "count_deliveries")}
    return sorted(
        (
            r for r in rows.values()
            if None not in (r["project"], r["subject"], r["sample"], r["sample_type"])
            and all(r[p] is None or r[p] >= 0 for p in POPULATIONS) and r["response"] in (None, "yes", "no")
        ),
        key=lambda r: (r["received_at"], r["delivery_id"]),
    )


@pytest.mark.parametrize("name", ["small", "odd"])
def test_response_rate_at_the_end_of_each_month(spark, request, name):
    folder = request.getfixturevalue(name)
    people = list(_arms(folder))
    months = [at.year * 12 + at.month - 1 for _, kept in people for at, _ in kept]
    wanted = {}
    for month in range(min(months), max(months) + 1):
        for arm in ("miraclib", "phauximab"):
            held = [[v for at, v in kept if at.year * 12 + at.month - 1 <= month] for a, kept in people if a == arm]
            last = [h[-1] for h in held if h]
            if last:
                wanted[month, arm] = len(last), last.count("yes")
    got = _rows(response_jobs.response_rate_by_arm_over_time(spark, folder), "month", "treatment")
    assert {(m.year * 12 + m.month - 1, a): (r["assessed_subjects"], r["responders"]) for (m, a), r in got.items()} == wanted
    assert all(r["response_rate"] == r["responders"] / r["assessed_subjects"] for r in got.values())


@pytest.mark.parametrize("name", ["small", "odd"])
def test_response_duration_curve(spark, request, name):
    folder = request.getfixturevalue(name)
    durations = defaultdict(list)
    for arm, kept in _arms(folder):
        start = next((at for at, v in kept if v == "yes"), None)
        if start:
            end = next((at for at, v in kept if v == "no" and at > start), None)
            durations[arm].append((((end or kept[-1][0]) - start).days, end is not None))
    wanted = {}
    for arm, found in durations.items():
        left = 1.0
        for days in sorted({d for d, ended in found if ended}):
            at_risk, ended = sum(d >= days for d, _ in found), found.count((days, True))
            left *= 1 - ended / at_risk
            wanted[arm, days] = at_risk, ended, pytest.approx(left, abs=1e-12)
    got = _rows(response_jobs.response_duration_curve(spark, folder), "treatment", "days")
    assert {k: (r["at_risk"], r["ended"], r["still_responding"]) for k, r in got.items()} == wanted


@pytest.mark.parametrize("name", ["small", "odd"])
def test_identifier_variants(spark, request, name):
    folder = request.getfixturevalue(name)
    keys = {"project": "trial_projects", "subject": "enrolled_subjects", "sample": "collected_samples"}
    stored = {(kind, r[kind]) for kind, t in keys.items() for r in table(folder, t)}
    uses = defaultdict(set, {k: set() for k in stored})
    for t in ("enrolled_subjects", "collected_samples", "count_deliveries"):
        for r in table(folder, t):
            for kind in keys:
                if r.get(kind) is not None:
                    uses[kind, r[kind]] |= {r["delivery_id"]} if "delivery_id" in r else set()
    spellings = Counter((kind, i.strip().lower()) for kind, i in uses)
    wanted = {k: (k[1].strip().lower(), k in stored, len(d)) for k, d in uses.items() if spellings[k[0], k[1].strip().lower()] > 1}
    got = _rows(audit_jobs.identifier_variants(spark, folder), "kind", "id")
    assert {k: (r["common_id"], r["stored"], r["deliveries"]) for k, r in got.items()} == wanted


@pytest.mark.parametrize("name", ["small", "odd"])
def test_audit_trail_replays_deliveries(spark, request, name):
    folder = request.getfixturevalue(name)
    state = {("subject", r["subject"]): {f: r[f] for f in SUBJECT_ATTRIBUTES} for r in table(folder, "enrolled_subjects")}
    for r in table(folder, "collected_samples"):
        state["sample", r["sample"]] = {f: r.get(f) for f in SAMPLE_FIELDS}
    for r in table(folder, "population_counts"):
        if ("sample", r["sample"]) in state:
            state["sample", r["sample"]][r["population"]] = r["count"]
    wanted = {}
    for r in _valid_deliveries(folder):
        for entity, fields in (("subject", SUBJECT_ATTRIBUTES), ("sample", SAMPLE_FIELDS)):
            new = {f: r[f] for f in fields}
            old = state.get((entity, r[entity]), new)
            for f in fields:
                if old[f] != new[f]:
                    wanted[entity, r[entity], f, r["delivery_id"]] = tuple(None if v is None else str(v) for v in (old[f], new[f]))
            state[entity, r[entity]] = new
    got = _rows(audit_jobs.store_audit_trail(spark, folder), "entity", "id", "field", "delivery_id")
    assert wanted and {k: (r["old_value"], r["new_value"]) for k, r in got.items()} == wanted


def test_batch_effects_use_exact_medians(spark, small):
    shares = defaultdict(list)
    for r in {r["delivery_id"]: r for r in table(small, "count_deliveries")}.values():
        counts = [r[p] for p in POPULATIONS if r[p] is not None]
        if all(c >= 0 for c in counts):
            for p in POPULATIONS:
                share = Observation({}, {}, p, r[p], sum(counts) if counts else None).percentage
                if share is not None:
                    shares[r["batch_file"], p].append(share)
    got = _rows(audit_jobs.batch_effect_report(spark, small), "batch_file", "population")
    assert set(got) == set(shares)
    for p in POPULATIONS:
        files = {k: median(v) for k, v in shares.items() if k[1] == p}
        usual = median(files.values())
        spread = median(abs(m - usual) for m in files.values())
        for k, m in files.items():
            r = got[k]
            assert r["n"] == len(shares[k])
            assert (r["file_median"], r["usual_median"], r["spread"]) == pytest.approx((m, usual, spread), abs=1e-9)
            assert r["deviation"] == pytest.approx((m - usual) / (1.4826 * spread), abs=1e-9)


def _whole(text):
    try:
        number = float(text)
    except ValueError:
        return None
    return int(number) if number == math.floor(number) else None


def test_refresh_compares_the_merged_study(spark, small):
    winners = {r["sample"]: r for r in _valid_deliveries(small)}
    subjects = {r["subject"]: r for r in table(small, "enrolled_subjects")}
    subjects |= {r["subject"]: dict(r) for r in sorted(winners.values(), key=lambda r: (r["received_at"], r["delivery_id"]))}
    for subject, found in _assessed(small).items():
        if subject in subjects and found[-1][1]:
            subjects[subject]["response"] = found[-1][1]
    seen = [
        Observation(o.sample, subjects[o.sample["subject"]], o.population, o.count, o.total)
        for o in observations(small) if o.sample["sample"] not in winners
    ]
    for r in winners.values():
        counts = [r[p] for p in POPULATIONS if r[p] is not None]
        seen += [Observation(r, subjects[r["subject"]], p, r[p], sum(counts) if counts else None) for p in POPULATIONS]
    got = _rows(refresh_jobs.study_refresh(spark, small), "population")
    assert len(got) == len(POPULATIONS)
    for (population,), r in got.items():
        yes, no = (
            [o.percentage for o in seen if o.in_cohort and o.population == population and o.subject["response"] == g and o.percentage is not None]
            for g in ("yes", "no")
        )
        assert (r["n_yes"], r["n_no"], r["u"]) == (len(yes), len(no), u_statistic(yes, no))
        assert r["p_value"] == pytest.approx(p_value(yes, no), abs=1e-9)
        assert (r["yes_median"], r["no_median"]) == pytest.approx((middle(yes), middle(no)))


def test_export_hides_identities_and_small_groups(spark, small):
    def group(s):
        band = None if s["age"] is None else f"{s['age'] // 10 * 10}-{s['age'] // 10 * 10 + 9}"
        return band, s["sex"], s["condition"], s["treatment"]

    seen = observations(small)
    sizes = Counter(group(s) for s in {o.subject["subject"]: o.subject for o in seen}.values())
    kept = [o for o in seen if sizes[group(o.subject)] >= 5]
    wanted = Counter(
        (*group(o.subject), o.subject["response"], o.sample["sample_type"], o.sample["time_from_treatment_start"], o.population, o.count, o.percentage)
        for o in kept
    )
    rows = refresh_jobs.deidentified_export(spark, small).collect()
    assert 0 < len(kept) < len(seen) and Counter(tuple(r)[2:] for r in rows) == wanted
    assert len({r.subject_code for r in rows}) == len({o.subject["subject"] for o in kept})
    assert len({r.sample_code for r in rows}) == len({o.sample["sample"] for o in kept})
