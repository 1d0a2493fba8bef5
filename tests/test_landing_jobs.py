"""Landing-table checks and extracts against their reference SQL."""

from __future__ import annotations

import pytest
from oracle import assert_matches_sql, duck_rows

from cytocohort.plans import landing_jobs as L
from cytocohort.plans import reference_sql

JOBS = [
    "ingest_profile", "null_identifiers", "duplicate_samples", "negative_counts", "key_violations",
    "not_null_violations", "domain_violations", "orphan_rows", "quality_report", "extract_projects",
    "extract_subjects", "extract_samples", "unpivot_counts", "latest_deliveries", "delivery_corrections",
    "repeated_delivery_rows", "batch_acceptance_report", "late_deliveries", "quality_by_site",
]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, small, name):
    assert_matches_sql(getattr(L, name)(spark, small), small, reference_sql(name))


@pytest.mark.parametrize("name", ["quality_report", "unpivot_counts", "latest_deliveries", "batch_acceptance_report"])
def test_job_on_odd_rows(spark, odd, name):
    assert_matches_sql(getattr(L, name)(spark, odd), odd, reference_sql(name))


def test_approx_distinct_subjects_within_error(spark, small):
    _, rows = duck_rows(
        small,
        "SELECT project, count(DISTINCT subject) FROM count_deliveries WHERE project IS NOT NULL GROUP BY project",
    )
    exact = dict(rows)
    got = {r["project"]: r["subjects_estimate"] for r in L.approx_distinct_subjects(spark, small).collect()}
    assert set(got) == set(exact)
    for p, n in exact.items():
        assert abs(got[p] - n) <= 0.05 * n


def test_late_boundary_is_exact(spark, scratch):
    import datetime as dt

    from cytocohort.config import DELIVERY_SCHEMA

    # made-up deliveries: exactly 30 days late, and half a second more
    t0 = dt.datetime(2024, 5, 1, 12, 0, 0)
    rows = [
        (1, "f", t0 + dt.timedelta(days=30), t0) + (None,) * 15,
        (2, "f", t0 + dt.timedelta(days=30, milliseconds=500), t0) + (None,) * 15,
    ]
    spark.createDataFrame(rows, DELIVERY_SCHEMA).write.parquet(scratch + "/count_deliveries.parquet")
    late = L.late_deliveries(spark, scratch).collect()
    assert [(r["delivery_id"], r["lag_days"]) for r in late] == [(2, 30)]
