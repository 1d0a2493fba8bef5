"""Silent sites, shared subjects, recalled files and copied counts against plain loops."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from study_rows import table

from cytocohort.config import POPULATIONS, SUBJECT_ATTRIBUTES
from cytocohort.operators.sites import active_periods, last_sending_sites, sending_site, without_sites
from cytocohort.plans import audit_jobs, ingest_jobs, stream_jobs
from cytocohort.session import job_folder
from cytocohort.sources.tables import read_deliveries, table_path
from cytocohort.sources.warehouse import Warehouse
from cytocohort.streaming import site_streams

MONTH = dt.timedelta(days=30)


def _site(path: str) -> str | None:
    return next((part for part in path.split("/")[:-1] if part.startswith("site-")), None)


def _silences(arrivals: list[tuple[str | None, dt.datetime]]) -> set:
    end = max(at for _, at in arrivals)
    found = set()
    for site in {s for s, _ in arrivals if s}:
        own = sorted({at for s, at in arrivals if s == site})
        for at, after in itertools.zip_longest(own, own[1:]):
            if (after or end) - at > MONTH:
                found.add((site, at, after))
    return found


def _naive(rows) -> list[tuple]:
    return [tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r) for r in rows]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_silent_sites(spark, which, request):
    folder = request.getfixturevalue(which)
    expected = _silences([(_site(r["batch_file"]), r["received_at"]) for r in table(folder, "count_deliveries")])
    found = stream_jobs.stream_silent_sites(spark, folder).collect()
    assert len(found) == len(expected) and set(_naive(found)) == set(_naive(expected))


def test_alerts_are_raised_once_in_any_order(spark, tiny, scratch):
    """Made-up arrivals: site-a pauses for 30 days exactly, then for longer; site-b stops."""
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    days = {"site-a": [0, 30, 61], "site-b": [1, 2], "other": [40, 70]}
    arrivals = sorted((start + dt.timedelta(days=d), site) for site, own in days.items() for d in own)
    template = spark.read.parquet(table_path(tiny, "count_deliveries")).limit(1).drop("batch_file", "received_at")

    def land(folder, rows):
        new = spark.createDataFrame([(f"in/{site}/x.csv", at) for at, site in rows], "batch_file string, received_at timestamp")
        new.crossJoin(template).coalesce(1).write.mode("append").parquet(folder)

    expected = set(_naive(_silences([(None if s == "other" else s, at) for at, s in arrivals])))
    assert len(expected) == 2
    for name, rows in (("forward", arrivals), ("backward", arrivals[::-1])):
        landing, state = f"{scratch}/{name}", f"{scratch}/{name}-state"
        for row in rows:  # every file in a run of its own
            land(landing, [row])
            found = site_streams.silent_sites(spark, landing, state)
        assert set(_naive(found.collect())) == expected
        alerts = _naive(site_streams.raised_alerts(spark, state).collect())
        assert len({a[:2] for a in alerts}) == len(alerts)
        assert {e[:2] for e in expected} <= {a[:2] for a in alerts}
        if name == "forward":
            # the silence of site-b is raised by the next arrival after 30 days, long before the end
            assert {a[0]: (a[2] - start.replace(tzinfo=None)).days for a in alerts} == {"site-a": 61, "site-b": 40}


def test_a_replayed_batch_repeats_no_alert(spark, tiny, scratch):
    rows = spark.read.parquet(table_path(tiny, "count_deliveries"))
    write = site_streams.silence_writer(f"{scratch}/silences")
    write(rows, 0)
    alerts = sorted(_naive(site_streams.raised_alerts(spark, scratch).collect()))
    write(rows, 0)
    write(rows, 1)
    assert sorted(_naive(site_streams.raised_alerts(spark, scratch).collect())) == alerts != []
    assert active_periods(rows.selectExpr("'x' site", "received_at first_at", "received_at last_at").limit(0)).count() == 0


@pytest.mark.parametrize("which", ["small", "odd"])
def test_subjects_shared_between_sites(spark, which, request, scratch):
    folder = request.getfixturevalue(which)
    people: dict = {}
    for r in table(folder, "count_deliveries"):
        if _site(r["batch_file"]) and r["subject"] is not None:
            people.setdefault(_site(r["batch_file"]), set()).add(r["subject"])
    expected = {(a, b): (len(people[a] | people[b]), len(people[a] & people[b])) for a, b in itertools.combinations(sorted(people), 2)}
    found = {(r.site_a, r.site_b): (r.together, r.shared) for r in stream_jobs.subjects_shared_between_sites(spark, folder).collect()}
    assert found == expected  # summaries of this size are complete

    landing = f"{scratch}/landing"
    rows = spark.read.parquet(table_path(folder, "count_deliveries"))
    for part in range(2):
        rows.where(f"delivery_id % 2 = {part}").write.mode("append").parquet(landing)
        grown = site_streams.shared_subjects(spark, landing, f"{scratch}/state")
    assert {(r.site_a, r.site_b): (r.together, r.shared) for r in grown.collect()} == expected


def test_shared_subjects_stay_within_their_error(spark):
    """Made-up sites with more subjects than a summary keeps."""
    rows = spark.range(900_000).selectExpr("CAST(id % 600000 AS string) subject", "IF(id < 500000, 'site-a/x', 'site-b/x') batch_file")
    a, b = (r.summary for r in site_streams._site_summaries(rows).orderBy("site").collect())
    both = spark.createDataFrame([(a, b)], "a binary, b binary").selectExpr(
        f"theta_sketch_estimate(theta_union(a, b, {site_streams.SUMMARY_SIZE}))", "theta_sketch_estimate(theta_intersection(a, b))"
    ).first()
    # site-b has subjects 500,000 to 599,999 and 0 to 299,999
    assert both[0] == pytest.approx(600_000, rel=0.03) and abs(both[1] - 300_000) < 6_000


def _valid(r: dict) -> bool:
    return (
        None not in (r["project"], r["subject"], r["sample"], r["sample_type"])
        and all(r[p] is None or r[p] >= 0 for p in POPULATIONS) and r["response"] in (None, "yes", "no")
    )


def _merged(folder: str, rows: list[dict]) -> tuple[dict, dict, set]:
    """Counts per sample, attributes per subject and the deliveries that won."""
    won: dict = {}
    for r in sorted(filter(_valid, rows), key=lambda r: (r["received_at"], r["delivery_id"])):
        won[r["sample"]] = r
    counts: dict = {}
    for r in table(folder, "population_counts"):
        counts.setdefault(r["sample"], {})[r["population"]] = r["count"]
    counts |= {s: {p: r[p] for p in POPULATIONS} for s, r in won.items()}
    subjects = {r["subject"]: tuple(r[a] for a in SUBJECT_ATTRIBUTES) for r in table(folder, "enrolled_subjects")}
    for r in sorted(won.values(), key=lambda r: (r["received_at"], r["delivery_id"])):
        subjects[r["subject"]] = tuple(r[a] for a in SUBJECT_ATTRIBUTES)
    return counts, subjects, {s: r["delivery_id"] for s, r in won.items()}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_recalled_site(spark, which, request):
    folder = request.getfixturevalue(which)
    rows = table(folder, "count_deliveries")
    last = max(r["received_at"] for r in rows if _site(r["batch_file"]))
    sites = {_site(r["batch_file"]) for r in rows if r["received_at"] == last} - {None}
    before, _, winners = _merged(folder, rows)
    after, subjects, _ = _merged(folder, [r for r in rows if _site(r["batch_file"]) not in sites])
    recalled = {r["delivery_id"] for r in rows if _site(r["batch_file"]) in sites}
    expected = {
        (s, p, s in after, before[s][p], after.get(s, {}).get(p))
        for s, won in winners.items() if won in recalled for p in POPULATIONS
    }
    for _ in range(2):  # a second recall changes nothing
        found = ingest_jobs.recall_site_deliveries(spark, folder).collect()
        assert len(found) == len(expected) > 0 and set(map(tuple, found)) == expected
        written = Warehouse(spark, job_folder(spark, "recall_site_deliveries", table_path(folder, "count_deliveries")))
        assert {r[0]: tuple(r)[1:] for r in written.read("subjects").select("subject", *SUBJECT_ATTRIBUTES).collect()} == subjects
        assert {(r.sample, r.population): r["count"] for r in written.read("counts").collect()} == {
            (s, p): n for s, own in after.items() for p, n in own.items()
        }


@pytest.mark.parametrize("which", ["tiny", "small", "odd"])
def test_copied_measurements(spark, which, request):
    folder = request.getfixturevalue(which)
    stored: dict = {}
    for r in table(folder, "population_counts"):
        stored.setdefault(r["sample"], {})[r["population"]] = r["count"]
    measured = {(s, *[own.get(p) for p in POPULATIONS]) for s, own in stored.items()}
    measured |= {(r["sample"], *[r[p] for p in POPULATIONS]) for r in table(folder, "count_deliveries") if r["sample"] is not None}
    places: dict = {}
    for m in measured:
        for i, j in itertools.combinations(range(1, 6), 2):
            places.setdefault((i, j, m[i], m[j]), []).append(m)
    like: dict = {}
    for a in places.values():
        for x, y in itertools.combinations(a, 2):
            if x[0] != y[0] and sum(v == w and v is not None and v > 0 for v, w in zip(x[1:], y[1:])) >= 4:
                for one, other in ((x[0], y[0]), (y[0], x[0])):
                    like[one] = min(like.get(one, other), other)
    found = audit_jobs.copied_measurements(spark, folder).collect()
    assert len(found) == len(like) and {r.sample: r.like_sample for r in found} == like


def test_site_names_are_whole_folders(spark):
    paths = ["a/site-1/site-2/x", "site-3/x", "xsite-1/x", "a/site-1", None]
    rows = spark.createDataFrame([(p,) for p in paths], "batch_file string")
    assert [r[0] for r in rows.select(sending_site()).collect()] == ["site-1", "site-3", None, None, None]


def test_recall_does_not_shuffle_deliveries_by_site(spark, tiny, capsys):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        deliveries = read_deliveries(spark, tiny)
        for rows in without_sites(deliveries, last_sending_sites(deliveries)):
            rows.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    plans = capsys.readouterr().out
    joins = [line for line in plans.splitlines() if "Join" in line and "[site#" in line]
    assert len(joins) >= 2 and all("BroadcastHashJoin" in line for line in joins)
