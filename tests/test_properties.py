"""Properties the results must have whatever the data."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cytocohort.operators.ranktest import compare_groups
from cytocohort.plans import frequency_jobs as J
from cytocohort.plans import statistics_jobs as S


@settings(max_examples=10, deadline=None)
@given(
    st.lists(st.integers(0, 30), min_size=1, max_size=12),
    st.lists(st.integers(0, 30), min_size=1, max_size=12),
)
def test_swapping_groups_mirrors_u_and_keeps_p(spark, first, second):
    rows = [("p", "yes", float(v)) for v in first] + [("p", "no", float(v)) for v in second]
    df = spark.createDataFrame(rows, "population string, response string, value double")
    a = compare_groups(df, ["population"], "value", "response", "yes", "no").collect()[0]
    b = compare_groups(df, ["population"], "value", "response", "no", "yes").collect()[0]
    assert a["u"] + b["u"] == len(first) * len(second)
    assert a["p_value"] == pytest.approx(b["p_value"], abs=1e-12)


def test_complete_sample_shares_sum_to_100(spark, small):
    freq = J.relative_frequencies(spark, small)
    sums = (
        freq.groupBy("sample")
        .agg(F.sum("percentage").alias("s"), F.count("percentage").alias("n"), F.max("total_count").alias("t"))
        .filter((F.col("n") == 5) & (F.col("t") > 0))
    )
    worst = sums.agg(F.max(F.abs(F.col("s") - 100.0))).first()[0]
    assert worst <= 0.025 + 1e-9


def test_wide_export_reloads_to_the_same_tables(spark, small):
    wide = J.wide_export(spark, small)
    stored_samples = spark.read.parquet(small + "/collected_samples.parquet")
    stored_subjects = spark.read.parquet(small + "/enrolled_subjects.parquet")
    stored_counts = spark.read.parquet(small + "/population_counts.parquet")
    kept = stored_samples.join(stored_subjects.select("subject"), "subject").select("sample")

    subjects = wide.select("subject", "project", "condition", "age", "sex", "treatment", "response").distinct()
    expect_subjects = stored_subjects.join(stored_samples.select("subject").distinct(), "subject")
    assert sorted(map(tuple, subjects.collect()), key=str) == sorted(
        map(tuple, expect_subjects.select(*subjects.columns).collect()), key=str
    )
    counts = wide.unpivot(["sample"], ["b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte"], "population", "count")
    expect_counts = stored_counts.join(kept, "sample").select("sample", "population", "count")
    assert sorted(map(tuple, counts.collect()), key=str) == sorted(map(tuple, expect_counts.collect()), key=str)


def test_results_do_not_depend_on_partitioning(spark, small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(map(tuple, S.response_statistics(spark, small).collect()))
        box_one = sorted(map(tuple, S.box_statistics(spark, small).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(map(tuple, S.response_statistics(spark, small).collect()))
        box_many = sorted(map(tuple, S.box_statistics(spark, small).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
    assert box_one == box_many
