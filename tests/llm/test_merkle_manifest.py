"""Merkle proofs against a direct computation, on rows made up for these tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from cytocohort.llm import merkle_manifest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def folded(leaves: list[str], at: int, claim: str) -> tuple[str, str, str]:
    """The root, the root with one leaf replaced, and the siblings of that leaf."""
    proof, own = "", claim
    while len(leaves) > 1:
        run = leaves[at // 3 * 3 :][:3]
        proof += "".join(x for i, x in enumerate(run) if i != at % 3)
        own = sha("".join(own if i == at % 3 else x for i, x in enumerate(run)))
        leaves, at = [sha("".join(leaves[i : i + 3])) for i in range(0, len(leaves), 3)], at // 3
    return leaves[0], own, proof


@pytest.mark.parametrize("width", [3, 243])
def test_proofs_equal_a_direct_computation(spark, monkeypatch, width):
    if width == 3:
        # one level in each stored row, so that trees take many of them
        monkeypatch.setattr(merkle_manifest, "_WIDTH", 3)
    groups = {None: [5, 3], "a": [1], "B": list(range(100, 171)), "é": list(range(200, 209)), "": [7, 8, 9, 10]}
    rows = [(i, g, sha(f"{g}{i}"), sha(f"{g}{i}" + "x" * (i % 2))) for g, ids in groups.items() for i in ids]
    given = spark.createDataFrame(rows, "id long, group string, leaf string, claim string").repartition(4)
    found = {r.id: r for r in merkle_manifest.checked_rows(given).collect()}
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: [r[2] for r in sorted(rows, key=lambda r: r[0]) if r[1] == g] for g in groups}
    subroots = [folded(trees[g], 0, "")[0] for g in order]
    for i, g, leaf, claim in rows:
        subroot, own, proof = folded(trees[g], trees[g].index(leaf), claim)
        root, own, more = folded(subroots, order.index(g), own)
        r = found[i]
        assert (r.leaf, r.subroot, r.root, r.folded_root, r.proof_sha256) == (leaf, subroot, root, own, sha(proof + more))
        assert r.verified == (leaf == claim)
    assert len(found) == len(rows)


def test_one_row_and_none(spark):
    one = spark.createDataFrame([(None, None, "aa", "aa")], "id long, group string, leaf string, claim string")
    row = merkle_manifest.checked_rows(one).first()
    assert (row.subroot, row.root, row.proof_sha256, row.verified) == ("aa", "aa", sha(""), True)
    assert merkle_manifest.checked_rows(one.limit(0)).count() == 0


def test_record_hash_tells_nulls_from_texts(spark):
    rows = spark.createDataFrame([(1, None, "é"), (1, "-", "é"), (None, "", None)], "a long, b string, c string")
    found = [r[0] for r in rows.select(merkle_manifest.record_hash(*map(F.col, "abc"))).collect()]
    assert found == [sha("1:1-2:é"), sha("1:11:-2:é"), sha("-0:-")]
