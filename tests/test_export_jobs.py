"""Exports read back by header name match the tables they were written from."""

from __future__ import annotations

from cytocohort.plans import export_jobs as E
from cytocohort.plans import frequency_jobs as J
from cytocohort.plans import statistics_jobs as S


def _rows(df, columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=str)


def test_exports_read_back_as_written(spark, small):
    summary = J.summary_table(spark, small)
    assert _rows(E.summary_csv_export(spark, small), summary.columns) == _rows(summary, summary.columns)
    assert _rows(E.per_project_summary_export(spark, small), summary.columns) == _rows(summary, summary.columns)
    stats = S.response_statistics(spark, small)
    assert _rows(E.statistics_csv_export(spark, small), stats.columns) == _rows(stats, stats.columns)


def test_export_is_replaced_not_appended(spark, tiny):
    first = E.summary_csv_export(spark, tiny).count()
    second = E.summary_csv_export(spark, tiny).count()
    assert first == second
