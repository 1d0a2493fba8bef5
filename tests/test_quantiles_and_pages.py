"""Exact quantiles against NumPy and late pages against a full sort."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cytocohort.operators import paging, quantiles
from cytocohort.operators.boxplot import raw_box_statistics

METHODS = {5: "hazen", 7: "linear"}


@pytest.mark.parametrize("kind", [5, 7])
@pytest.mark.parametrize("buckets", [2, 1024])
def test_quantiles_equal_numpy(spark, monkeypatch, kind, buckets):
    monkeypatch.setattr(quantiles, "BUCKETS", buckets)
    draw = random.Random(1)
    groups = {"one": [7], "same": [3] * 9, None: [draw.randrange(10**9) for _ in range(301)], "few": [5, 1, 2, 2], "skew": [draw.randrange(3) ** 20 for _ in range(50)]}
    rows = [(k, v) for k, vs in groups.items() for v in vs] + [("one", None), ("none", None)]
    obs = spark.createDataFrame(rows, "k string, v long").repartition(3)
    found = {r.k: r for r in quantiles.exact_quantiles(obs, ["k"], "v", {"low": (1, 40), "mid": (1, 2)}, kind).collect()}
    assert set(found) == set(groups)
    for k, values in groups.items():
        assert found[k].n == len(values)
        assert found[k].low / 80 == pytest.approx(np.quantile(values, 0.025, method=METHODS[kind]), rel=1e-12)
        assert found[k].mid / 4 == np.quantile(values, 0.5, method=METHODS[kind])


@pytest.mark.parametrize("kind", [5, 7])
def test_boxes_of_raw_values(spark, kind):
    draw = random.Random(2)
    values = {"a": [draw.randrange(50_000) for _ in range(200)] + [400_000, -300_000], "b": [1, 2, 3, 4, 5, 20]}
    obs = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k string, v long")
    for r in raw_box_statistics(obs, ["k"], "v", kind).collect():
        own = np.array(values[r.k])
        q1, median, q3 = np.quantile(own, [0.25, 0.5, 0.75], method=METHODS[kind])
        inside = own[(own >= q1 - 1.5 * (q3 - q1)) & (own <= q3 + 1.5 * (q3 - q1))]
        assert (r.n, r.q1, r.median, r.q3) == (len(own), q1, median, q3)
        assert (r.lower_whisker, r.upper_whisker) == (min(q1, inside.min()), max(q3, inside.max()))


def test_every_page_equals_a_full_sort(spark, monkeypatch):
    monkeypatch.setattr(paging, "NEAR_ROWS", 20)
    draw = random.Random(3)
    keys = [(draw.choice([None, "", "a", "b", "é", "same"]), i) for i in range(900)]
    rows = spark.createDataFrame([(a, b, b * 2) for a, b in keys], "a string, b long, c long").repartition(4)
    expected = sorted(keys, key=lambda k: (k[0] is not None, (k[0] or "").encode(), k[1]))
    for page in (1, 4, 17, 30, 31):
        found = [(r.row_number, (r.a, r.b)) for r in paging.numbered_page(rows, ["a", "b"], page, 30).orderBy("row_number").collect()]
        assert found == list(enumerate(expected[(page - 1) * 30 : page * 30], (page - 1) * 30 + 1))


def test_late_pages_sort_only_their_own_ranges(spark, monkeypatch):
    monkeypatch.setattr(paging, "NEAR_ROWS", 1000)
    rows = spark.range(100_000).selectExpr("sha1(string(id)) AS k", "id")
    ranges, before = paging._page_ranges(rows, ["k"], 99_900, 100)
    assert ranges.count() < 4000 and before > 96_000
