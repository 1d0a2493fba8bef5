"""Language identification by rank-order n-gram profiles.

A language's profile is the list of its most frequent letter n-grams (one to
three letters, with word ends) over all labelled texts. A document is compared
to each profile by the out-of-place distance: how far each of its own most
frequent n-grams is from its rank in the profile, with a fixed distance for
n-grams the profile lacks. Only the profiles, a few hundred n-grams for each
language, are sent to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE_SIZE = 400
UNDETERMINED = "und"
#: n-grams a task holds before it adds them to its counts.
SETTLED_NGRAMS = 1_000_000


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngrams(text: str | None) -> np.ndarray:
    """Sorted codes of all n-grams of one to three letters, repeats included.

    A code holds the letters, 21 bits each; anything between words counts as
    one word end.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")
    letter = _letters()[points]
    if not letter.any():
        return np.zeros(0, np.int64)
    marked = np.concatenate([[1], np.where(letter, points + 1, 1), [1]]).astype(np.int64)
    marked = marked[np.concatenate([[True], (marked[1:] != 1) | (marked[:-1] != 1)])]
    pairs = (marked[:-1] << 21) | marked[1:]
    triples = ((pairs[:-1] << 21) | marked[2:])[marked[1:-1] != 1]
    return np.sort(np.concatenate([marked[marked != 1], pairs, triples]))


def counted(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of a sorted array and how often each occurs."""
    starts = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]])) if len(codes) else np.zeros(0, int)
    return codes[starts], np.diff(np.append(starts, len(codes)))


def learn_profiles(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang", size: int = PROFILE_SIZE) -> DataFrame:
    """lang, rank (from 1), ngram of the most frequent n-grams of each language.

    Uses every row with a language; rows without one or without letters add
    nothing. Equal counts are ranked by code.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        held: dict[str, list[np.ndarray]] = {}
        size = 0

        def settle() -> None:
            for lang, parts in held.items():
                codes, counts = counted(np.sort(np.concatenate(parts)))
                if lang in totals:
                    codes, counts = (np.concatenate(x) for x in zip(totals[lang], (codes, counts), strict=True))
                    order = np.argsort(codes, kind="stable")
                    starts = np.flatnonzero(np.diff(codes[order], prepend=-1))
                    codes, counts = codes[order][starts], np.add.reduceat(counts[order], starts) if len(codes) else counts
                totals[lang] = codes, counts
            held.clear()

        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1), strict=True):
                codes = ngrams(text.as_py())
                held.setdefault(lang.as_py(), []).append(codes)
                size += len(codes)
                if size >= SETTLED_NGRAMS:
                    settle()
                    size = 0
        settle()
        for lang, (codes, counts) in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(codes), pa.string()), pa.array(codes), pa.array(counts.astype(np.int64))],
                names=["lang", "ngram", "n"],
            )

    texts = labelled.where(F.col(lang_column).isNotNull()).select(
        F.col(text_column).cast("string"), F.col(lang_column).cast("string")
    )
    counts = texts.mapInArrow(count, "lang string, ngram long, n long").groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "ngram")
    return counts.withColumn("rank", F.row_number().over(by_count)).where(F.col("rank") <= size).select("lang", "rank", "ngram")


def identify(
    docs: DataFrame,
    profiles: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    size: int = PROFILE_SIZE,
) -> DataFrame:
    """id, lang_pred, score (0 to 1) of every row, judged by its whole text.

    A null text, one without letters and any text where there are no profiles
    get ``und`` with score 0. Equal distances go to the first name in order.
    """
    rows = profiles.orderBy("lang", "rank").collect()  # size rows for each language
    names = sorted({r.lang for r in rows})
    codes = np.unique(np.array([r.ngram for r in rows], np.int64))
    ranks = np.full((len(codes) + 1, len(names)), -1, np.int64)
    for r in rows:
        ranks[np.searchsorted(codes, r.ngram), names.index(r.lang)] = r.rank - 1

    def nearest(text: str | None) -> tuple[str, float]:
        own, counts = counted(ngrams(text))
        if not len(own) or not names:
            return UNDETERMINED, 0.0
        own = own[np.argsort(-counts, kind="stable")[:size]]
        at = np.searchsorted(codes, own)
        known = np.where(codes[np.minimum(at, len(codes) - 1)] == own, at, len(codes))
        places = ranks[known]
        off = np.where(places < 0, size, np.minimum(np.abs(places - np.arange(len(own))[:, None]), size))
        distance = off.sum(axis=0)
        best = int(distance.argmin())
        return names[best], 1.0 - float(distance[best]) / (size * len(own))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                names=[id_column, "lang_pred", "score"],
            )

    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, F.col(text_column).cast("string")).mapInArrow(
        predict, f"`{id_column}` {id_type}, lang_pred string, score double"
    )
