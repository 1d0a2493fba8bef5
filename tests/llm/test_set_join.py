"""Exact set joins and large groups of near copies, on texts made up for these tests."""

from __future__ import annotations

import os
import random
import sys

import numpy as np
import pytest

sys.path.insert(0, os.path.dirname(__file__))
import plain_methods as plain

from cytocohort.llm import components, hash_counts, near_duplicates, set_join, similar_sets


def near_copies(n: int, words: int = 120) -> dict[int, str | None]:
    """Texts that differ from a common one in up to a tenth of their words, and others."""
    draw = random.Random(n)
    base = [f"w{draw.randrange(300)}" for _ in range(words)]
    docs: dict[int, str | None] = {}
    for i in range(n):
        own = base[: draw.randrange(words // 2, words)] if i % 5 == 0 else list(base)
        for k in draw.sample(range(len(own)), draw.randrange(0, len(own) // 20)):
            own[k] = f"x{draw.randrange(40)}"
        docs[i] = " ".join(own)
    short = ["a b c", "A b C", "a b", "a b c d", "a b c d e", None, "", " \t ", "a b c d e f g h", "a b c d e f g h i", "same " * 30]
    return docs | dict(enumerate(short, n)) | {n + 50: " ".join(f"y{k}" for k in range(30_000))}


@pytest.mark.parametrize("block_shingles", [500, 2_000_000])
def test_joined_sets_equal_a_plain_comparison(spark, monkeypatch, block_shingles):
    monkeypatch.setattr(similar_sets, "BLOCK_SHINGLES", block_shingles)
    monkeypatch.setattr(set_join, "_BATCH_SHINGLES", 3000)
    texts = near_copies(150)
    rows = spark.createDataFrame([(i, t, "en", i) for i, t in texts.items()], "doc_id long, text string, id string, family long")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in set_join.similar_document_groups(rows.repartition(3)).collect()}
    assert found == plain.similar_groups(texts, 4, 85)
    assert set_join.similar_document_groups(rows.limit(0)).count() == 0


def test_similar_sets_always_share_an_index_block():
    draw = np.random.default_rng(3)
    table = hash_counts.level_of(draw.integers(1, 500, 1 << 20))
    for _ in range(3000):
        common = draw.integers(0, 2**64, draw.integers(1, 80), dtype=np.uint64)
        a, b = (np.union1d(common, draw.integers(0, 2**64, draw.integers(0, 8), dtype=np.uint64)) for _ in range(2))
        if 100 * len(common) >= 85 * len(np.union1d(a, b)):
            blocks = [set_join.listed_shingles(s, hash_counts.levels_of(table, s), 85) for s in (a, b)]
            assert len(np.intersect1d(*blocks)), (len(common), len(a), len(b))


def test_counted_levels_are_never_too_low(spark):
    hashes = [int(h) for h in np.random.default_rng(1).integers(0, 2**62, 400)] * 3 + [5] * 1000
    rows = spark.createDataFrame([(h,) for h in hashes], "hash long").repartition(5)
    table = hash_counts.count_levels(rows, lambda b: iter([b.column(0).to_numpy().view(np.uint64)]), 20)
    once = np.unique(np.array(hashes, np.uint64))
    levels = hash_counts.levels_of(table, once)
    assert (levels >= hash_counts.level_of(3)).all() and levels[0] >= hash_counts.level_of(1000) and np.median(levels) == hash_counts.level_of(3)
    assert not hash_counts.count_levels(rows.limit(0), lambda b: iter([]), 20).any()


def test_rows_per_member_stay_level_in_a_large_group_of_near_copies(spark, monkeypatch):
    draw = np.random.default_rng(9)
    base = draw.integers(0, 2**16, 128)
    stage, written = near_duplicates.staged, []

    def counted(df):
        kept = stage(df)
        written.append(kept.count())
        return kept

    monkeypatch.setattr(near_duplicates, "staged", counted)
    shares = []
    for n in (5_000, 20_000):
        own = draw.random((n, 128)) < draw.uniform(0.02, 0.3, (n, 1))
        sketches = np.where(own, draw.integers(0, 2**16, (n, 128)), base).astype(np.uint16)
        sets = spark.createDataFrame([(i, s.tobytes()) for i, s in enumerate(sketches)], "doc_id long, sketch binary")
        written.clear()
        found = components.connected_components(near_duplicates._family_edges(sets.repartition(8)))
        assert found.where("component = 0").count() > 0.95 * n
        shares.append(sum(written) / n)
    assert shares[1] < 1.3 * shares[0]
