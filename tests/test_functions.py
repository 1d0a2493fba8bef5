"""Small cases of the scalar rules: shares, rounding, p-values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cytocohort.functions.rank_test import mann_whitney_p
from cytocohort.functions.rounding import round_half_even_scaled, round_half_up_quotient
from cytocohort.operators.frequencies import with_sample_totals


def _shares(spark, counts):
    rows = [("s", f"p{i}", c) for i, c in enumerate(counts)]
    df = spark.createDataFrame(rows, "sample string, population string, count bigint")
    out = with_sample_totals(df).orderBy("population").collect()
    return out[0]["total_count"], [r["percentage"] for r in out]


@pytest.mark.parametrize(
    "counts,total,shares",
    [
        ([10, 20, 30, 25, 15], 100, [10.0, 20.0, 30.0, 25.0, 15.0]),
        ([1, 799, 0, 0, 0], 800, [0.13, 99.88, 0.0, 0.0, 0.0]),
        ([0, 0, 0, 0, 0], 0, [None] * 5),
        ([None, 1, 1, 1, 1], 4, [None, 25.0, 25.0, 25.0, 25.0]),
        ([None, None, None, None, None], None, [None] * 5),
        ([1, 2], 3, [33.33, 66.67]),
    ],
)
def test_shares(spark, counts, total, shares):
    got_total, got = _shares(spark, counts)
    assert got_total == total
    assert got == shares


def test_half_even_on_scaled_double(spark):
    df = spark.createDataFrame([(0.125,), (9.425,), (14.505,), (2.675,)], "x double")
    got = [r[0] for r in df.select(round_half_even_scaled(F.col("x"), 2)).collect()]
    assert got == [0.12, 9.43, 14.5, round(2.675 * 100) / 100]


def test_mean_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(1, 8), (5, 1000), (-1, 0)], "s bigint, n bigint")
    got = [r[0] for r in df.select(round_half_up_quotient(F.col("s"), F.col("n"), 2)).collect()]
    assert got == [0.13, 0.01, None]


# Published comparison: U and p of five populations for groups of 993 and 975
# values, no ties; each U must give its p to four places.
PUBLISHED = [
    (459975.5, 0.0557),
    (515255.0, 0.0134),
    (478178.0, 0.6392),
    (466525.0, 0.1635),
    (464546.5, 0.1211),
]


def test_normal_branch_reproduces_published_p_values(spark):
    df = spark.createDataFrame([(u, 993, 975, 0.0) for u, _ in PUBLISHED], "u double, n1 bigint, n2 bigint, t double")
    p = df.select(mann_whitney_p(F.col("u"), F.col("n1"), F.col("n2"), F.col("t")).alias("p"))
    got = [round(r["p"], 4) for r in p.collect()]
    assert got == [q for _, q in PUBLISHED]
