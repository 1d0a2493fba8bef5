"""Loading deliveries: results against reference SQL, and write behaviour."""

from __future__ import annotations

import datetime as dt

import pytest
from oracle import assert_matches_sql

from cytocohort.config import WIDE_COLUMNS
from cytocohort.plans import ingest_jobs as I
from cytocohort.plans import reference_sql
from cytocohort.sources.warehouse import Warehouse

JOBS = ["ingest_deliveries", "merge_deliveries", "warehouse_as_of", "incremental_frequencies", "strict_rebuild"]


@pytest.mark.parametrize("name", ["ingest_deliveries", "merge_deliveries"])
def test_job_on_odd_rows(spark, odd, name):
    assert_matches_sql(getattr(I, name)(spark, odd), odd, reference_sql(name))


def test_rerun_replaces_instead_of_appending(spark, tiny):
    first = sorted(map(tuple, I.ingest_deliveries(spark, tiny).collect()), key=str)
    second = sorted(map(tuple, I.ingest_deliveries(spark, tiny).collect()), key=str)
    assert first == second


def _wide(spark, rows):
    schema = ", ".join(
        f"{c} bigint" if c in ("age", "time_from_treatment_start", "b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte")
        else f"{c} string"
        for c in WIDE_COLUMNS
    )
    return spark.createDataFrame(rows, schema)


# made-up wide rows for the load rules: two subjects, three samples
GOOD = [
    ("P1", "S1", "melanoma", 50, "M", "miraclib", "yes", "X1", "PBMC", 0, 1, 2, 3, 4, 5),
    ("P1", "S1", "melanoma", 50, "M", "miraclib", "yes", "X2", "PBMC", 7, 5, 4, 3, 2, None),
    ("P2", "S2", "carcinoma", None, None, "none", None, "X3", "WB", 0, 0, 0, 0, 0, 0),
]


def test_strict_load_writes_all_tables_or_nothing(spark, scratch):
    wh = Warehouse(spark, scratch + "/strict")
    out = I.strict_load(spark, _wide(spark, GOOD), wh).collect()[0]
    assert (out["outcome"], out["rule"], out["column"]) == ("loaded", None, None)
    version = wh.current_version()
    assert wh.read("counts").count() == 15
    assert wh.read("subjects").count() == 2
    assert wh.read("projects").count() == 2

    dirty = GOOD + [("P2", "S2", "carcinoma", None, None, "none", "maybe", "X4", "WB", 0, 1, 1, 1, 1, -1)]
    out = I.strict_load(spark, _wide(spark, dirty), wh).collect()[0]
    assert (out["outcome"], out["rule"], out["column"]) == ("rejected", "negative_count", "monocyte")
    assert wh.current_version() == version
    assert wh.read("counts").count() == 15


@pytest.mark.parametrize(
    "change,rule,column",
    [
        (lambda r: (None,) + r[1:], "null_identifier", "project"),
        (lambda r: r[:7] + ("X1",) + r[8:], "duplicate_sample", "sample"),
        (lambda r: r[:2] + ("healthy",) + r[3:7] + ("X9",) + r[8:], "subject_key", "subject"),
        (lambda r: r[:6] + ("Yes",) + ("X9",) + r[8:], "subject_key", "subject"),
        (lambda r: r[:7] + ("X9", None) + r[9:], "sample_type_null", "sample_type"),
    ],
)
def test_strict_checks_report_first_failure(spark, scratch, change, rule, column):
    rows = GOOD + [change(GOOD[0])]
    out = I.strict_load(spark, _wide(spark, rows), Warehouse(spark, scratch + "/w")).collect()[0]
    assert (out["outcome"], out["rule"], out["column"]) == ("rejected", rule, column)


def test_as_of_uses_only_earlier_deliveries(spark, small):
    early = I.warehouse_as_of(spark, small, dt.datetime(2024, 1, 1))
    stored = spark.read.parquet(small + "/population_counts.parquet")
    assert early.count() == stored.count()


def test_if_missing_reuses_the_committed_load(spark, tiny):
    from cytocohort.plans.ingest_jobs import _warehouse

    I.ingest_deliveries(spark, tiny)
    version = _warehouse(spark, "ingest_deliveries", tiny).current_version()
    again = I.ingest_deliveries(spark, tiny, if_missing=True)
    assert _warehouse(spark, "ingest_deliveries", tiny).current_version() == version
    assert again.count() == I.ingest_deliveries(spark, tiny).count()


def test_strict_load_can_raise(spark, scratch):
    rows = GOOD + [(None,) + GOOD[0][1:]]
    with pytest.raises(ValueError, match="null_identifier in column project"):
        I.strict_load(spark, _wide(spark, rows), Warehouse(spark, scratch + "/w"), raise_on_reject=True)
