"""Collocations against direct counting, on texts made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from cytocohort.llm import collocations, count_automata


def plain_collocations(docs: list[tuple], most: int, least: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for text, lang in docs:
        own = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            own[()] += len(words)
            own.update(tuple(words[i : i + k]) for i in range(len(words)) for k in range(1, 5) if i + k <= len(words))
    rows = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in often.items():
            score, k = min((Fraction(2000000 * a, f[p[:k]] + f[p[k:]]).__floor__(), k) for k in range(1, len(p)))
            inside = any(
                100 * b >= 80 * a and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1)) for q, b in often.items() if len(q) > len(p)
            )
            if not inside:
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            rows.append((lang, rank, phrase.decode(), -a, left, right, f[()], -score))
    return sorted(rows)


@pytest.mark.parametrize("most", [7, 2000])
def test_collocations_equal_direct_counting(spark, monkeypatch, most):
    monkeypatch.setattr(collocations, "_SLICE_BYTES", 2000)
    draw = random.Random(5)
    words = ["New", "york", "city", "the", "of", "é", "ß", "a-b", "x y", "to", "be"] + [f"w{i}" for i in range(30)]
    docs: list[tuple] = [(None, "aa"), ("", None), (" \t ", "bb"), ("one", "cc"), ("same " * 300, "aa"), ("again and again. " * 80, None)]
    for i in range(260):
        text = "".join(
            draw.choice(["new York City", "to be or not", draw.choices(words, range(len(words), 0, -1))[0]]) + draw.choice([" ", " ", " ", "\t", ". ", ",", "\n"])
            for _ in range(draw.randrange(60))
        )
        docs.append((text, ["aa", "bb", None][i % 3]))
    rows = spark.createDataFrame([(i, t, x, "n", 1) for i, (t, x) in enumerate(docs)], "doc_id long, text string, lang string, words string, f int")
    found = [tuple(r) for r in collocations.collocations(rows.repartition(4), most).collect()]
    assert sorted(found) == plain_collocations(docs, most, 30)
    assert collocations.collocations(rows.limit(0)).count() == 0


def test_automata_spell_what_they_were_built_from():
    draw = np.random.default_rng(2)
    rows = draw.integers(1, 4, (500, 4))
    rows[np.arange(4) >= draw.integers(1, 5, 500)[:, None]] = 0
    distinct, counts = count_automata.summed(rows, np.ones(500, np.int64))
    automaton = count_automata.built(distinct, counts)
    expected = Counter(tuple(r[: k + 1]) for r in rows.tolist() for k in range(4) if r[k])
    found = {tuple(p): c for spelled, n in count_automata.paths(automaton) for p, c in zip(spelled.tolist(), n.tolist(), strict=True)}
    assert found == expected
    # states that go on alike are kept once
    same = count_automata.built(np.array([[1, 2, 3, 4], [2, 2, 3, 4], [3, 2, 3, 4]]), np.array([5, 5, 5]))
    assert [len(layer.labels) for layer in same] == [3, 1, 1, 1]
