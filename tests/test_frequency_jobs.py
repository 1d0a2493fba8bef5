"""Frequency, summary and cohort jobs against their reference SQL."""

from __future__ import annotations

import pytest
from oracle import assert_matches_sql
from study_rows import observations

from cytocohort.operators import frequencies
from cytocohort.plans import frequency_jobs as J
from cytocohort.plans import reference_sql

JOBS = ["zero_total_samples", "incomplete_panels", "sample_breakdown", "timepoint_coverage", "wide_export", "cohort_attrition"]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, small, name):
    df = getattr(J, name)(spark, small)
    assert_matches_sql(df, small, reference_sql(name))


@pytest.mark.parametrize("name", ["zero_total_samples", "incomplete_panels", "wide_export"])
def test_job_on_odd_rows(spark, odd, name):
    df = getattr(J, name)(spark, odd)
    assert_matches_sql(df, odd, reference_sql(name))


def test_baseline_pages_cover_the_listing_once(spark, small):
    cohort = {o.sample["sample"] for o in observations(small) if o.in_cohort and o.sample["time_from_treatment_start"] == 0}
    expected = sorted(cohort, key=lambda x: x.encode())
    seen = []
    for page in range(1, len(expected) // 100 + 2):
        got = J.baseline_page(spark, small, page=page, page_size=100).orderBy("row_number").collect()
        assert [r["row_number"] for r in got] == list(range((page - 1) * 100 + 1, (page - 1) * 100 + 1 + len(got)))
        seen += [r["sample"] for r in got]
    assert seen == expected


@pytest.mark.parametrize("which", ["small", "odd"])
def test_summary_equals_shares_by_lookup(spark, which, request):
    folder = request.getfixturevalue(which)
    expected = sorted(((o.sample["sample"], o.population), o.count, o.total, o.percentage) for o in observations(folder))
    got = sorted(((r["sample"], r["population"]), r["count"], r["total_count"], r["percentage"]) for r in J.summary_table(spark, folder).collect())
    assert [g[0] for g in got] == [e[0] for e in expected] and {g[0]: g for g in got} == {e[0]: e for e in expected}


def test_summary_of_wide_rows_needs_no_shuffle(spark, capsys):
    schema = "sample string, b_cell long, cd8_t_cell long, cd4_t_cell long, nk_cell long, monocyte long"
    rows = spark.createDataFrame([("a", 1, 2, None, 0, 5), ("b", None, None, None, None, None), ("c", 0, 0, 0, 0, 0)], schema)
    summary = frequencies.wide_summary(rows)
    summary.explain()
    assert "Exchange" not in capsys.readouterr().out
    counts = rows.unpivot(["sample"], rows.columns[1:], "population", "count")
    expected = frequencies.with_sample_totals(counts).select(*frequencies.SUMMARY_COLUMNS)
    assert sorted(map(str, summary.collect())) == sorted(map(str, expected.collect()))
