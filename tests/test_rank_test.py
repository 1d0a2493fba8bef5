"""The rank test against brute force, on small cases and on generated data."""

from __future__ import annotations

import math

import pytest
from brute import median, p_value, u_statistic
from hypothesis import given, settings
from hypothesis import strategies as st

from cytocohort.functions.rank_test import exact_lower_tail
from cytocohort.operators.ranktest import compare_groups

CASES = [
    ([1, 2, 3], [4, 5, 6], 0.0, 0.1),
    ([1, 2, 3, 4], [5, 6, 7, 8], 0.0, 0.028571),
    ([1, 2, 2, 3], [2, 3, 4, 5], 2.5, 0.136658),
    (list(range(1, 10)), list(range(10, 19)), 0.0, 0.000412),
    ([5, 5], [5, 5], 2.0, 1.0),
]


def _run(spark, first, second, missing="omit"):
    rows = [("p", "yes", float(v) if v is not None else None) for v in first]
    rows += [("p", "no", float(v) if v is not None else None) for v in second]
    df = spark.createDataFrame(rows, "population string, response string, value double")
    out = compare_groups(df, ["population"], "value", "response", "yes", "no", missing=missing)
    return out.collect()[0]


@pytest.mark.parametrize("first,second,u,p", CASES)
def test_small_cases(spark, first, second, u, p):
    row = _run(spark, first, second)
    assert row["u"] == u
    assert row["p_value"] == pytest.approx(p, abs=1e-6)
    assert row["median1"] == median(first)
    assert row["median2"] == median(second)


def test_empty_group_gives_null(spark):
    rows = [("p", "yes", 1.0), ("p", "yes", 2.0), ("p", "maybe", 3.0)]
    df = spark.createDataFrame(rows, "population string, response string, value double")
    row = compare_groups(df, ["population"], "value", "response", "yes", "no").collect()[0]
    assert row["u"] is None and row["p_value"] is None
    assert row["n2"] == 0 and row["median2"] is None and row["median1"] == 1.5


def test_missing_value_propagates(spark):
    row = _run(spark, [1, None], [2, 3], missing="propagate")
    assert row["u"] is None and row["p_value"] is None
    assert row["median1"] == 1.0
    row = _run(spark, [1, None], [2, 3], missing="omit")
    assert row["u"] == 0.0 and row["n1"] == 1


def test_exact_tail_matches_enumeration():
    # 3 against 5 values: P(U <= c) from enumeration of all 56 rank sets
    import itertools

    counts = {}
    for combo in itertools.combinations(range(1, 9), 3):
        u = sum(combo) - 6
        counts[u] = counts.get(u, 0) + 1
    for c in range(0, 16):
        expected = sum(v for k, v in counts.items() if k <= c) / math.comb(8, 3)
        assert exact_lower_tail(c, 3, 5) == pytest.approx(expected, rel=1e-12)


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.integers(0, 12), min_size=0, max_size=14),
    st.lists(st.integers(0, 12), min_size=0, max_size=14),
)
def test_matches_brute_force(spark, first, second):
    if not first and not second:
        return
    row = _run(spark, first, second)
    if not first or not second:
        assert row["u"] is None
        return
    assert row["u"] == u_statistic(first, second)
    assert row["p_value"] == pytest.approx(p_value(first, second), abs=1e-9)
    assert row["median1"] == median(first)
    assert row["median2"] == median(second)


def test_bucketed_running_sums_agree(spark):
    import random

    rnd = random.Random(7)
    # made-up values for one population
    rows = [("p", rnd.choice(["yes", "no"]), round(rnd.uniform(0, 50), 3)) for _ in range(400)]
    df = spark.createDataFrame(rows, "population string, response string, value double")
    from pyspark.sql import functions as F

    plain = compare_groups(df, ["population"], "value", "response", "yes", "no").collect()[0]
    bucketed = compare_groups(
        df, ["population"], "value", "response", "yes", "no", bucket=F.floor(F.col("value") / 7)
    ).collect()[0]
    first = [v for _, r, v in rows if r == "yes"]
    second = [v for _, r, v in rows if r == "no"]
    assert plain["u"] == bucketed["u"] == u_statistic(first, second)
    assert plain["p_value"] == pytest.approx(bucketed["p_value"], abs=1e-12)
    assert plain["median1"] == bucketed["median1"] == median(first)
