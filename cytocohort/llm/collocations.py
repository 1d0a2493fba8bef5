"""Phrases whose words occur together more often than their parts suggest.

Per language, every phrase of two to four words is scored by its count against
the counts of its two parts, at the cut that speaks most against it.

1. Rough counts of words and word pairs tell which are too rare to matter: a
   phrase is as rare as its rarest pair. Nothing frequent is lost.
2. Tasks build weighted automata of what is left, from the sorted word sequences
   that start at each word: one path counts a phrase and all its beginnings.
   Automata are cut by ranges of beginnings, so that none grows with the corpus.
3. The automata of a range are united and their counts summed. That gives the
   exact count of every frequent phrase.
4. The counts are composed with themselves: the parts of a phrase are looked up
   where phrases with that beginning are counted.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .count_automata import built, paths, summed
from .groups import map_groups
from .hash_counts import cell_bits, count_levels, level_of, levels_of
from .staging import staged
from .word_hashes import folded, hash_words, mix, text_buffers, word_spans

LEAST_COUNT = 30
LONGEST = 4
UNKNOWN = "und"
_BREAKS = b".,;:!?\n\v\f\r"
_SLICE_BYTES = 4 << 20
#: Words whose sequences one range holds on average, and the fewest ranges.
_RANGE_WORDS = 4_000_000
_LEAST_RANGES = 64


def _byte_table(values: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(values)] = True
    return table


_IS_BREAK = _byte_table(_BREAKS)
_IS_WORD = ~_byte_table(_BREAKS + b" \t")


class _Words:
    """The words of some rows: their hashes, language, and which go on in the same piece."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, languages: list[str]):
        self.data = folded(data)
        self.starts, self.ends = word_spans(data, bounds, _IS_WORD)
        self.hashes = hash_words(self.data, self.starts, self.ends)
        row = np.searchsorted(bounds, self.starts, side="right") - 1
        self.languages, at = np.unique(np.array(languages, object), return_inverse=True)
        self.language = at[row]
        piece = np.cumsum(_IS_BREAK[data])[self.starts] if len(data) else row
        self.goes_on = (piece[1:] == piece[:-1]) & (row[1:] == row[:-1])
        # the same word counts apart in each language
        names = [name.encode() for name in self.languages]
        ends = np.cumsum([len(n) for n in names])
        of_names = hash_words(np.frombuffer(b"".join(names), np.uint8), ends - [len(n) for n in names], ends)
        self.language_hashes = mix(of_names + np.uint64(1))
        self.single = mix(self.hashes + self.language_hashes[self.language])
        self.pairs = mix(self.single[:-1] + mix(self.hashes[1:]))


def _slices(batch: pa.RecordBatch) -> Iterator[_Words]:
    """The words of a batch of (text, language), a few megabytes at a time."""
    data, bounds = text_buffers(batch.column(0))
    languages, row = batch.column(1).to_pylist(), 0
    while row < batch.num_rows:
        end = max(int(np.searchsorted(bounds, bounds[row] + _SLICE_BYTES, side="right")) - 1, row + 1)
        words = _Words(data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row], languages[row:end])
        if len(words.starts):
            yield words
        row = end


def _automata(words: _Words, levels: np.ndarray, ranges: int, least_count: int) -> pa.RecordBatch:
    """range, counted: the slice's automata, one for each range of beginnings.

    Sequences start with their language. Those of the language alone count all
    its words; those of one word, and of more, are counted in ranges of their own.
    """
    least = level_of(least_count)
    n = len(words.hashes)
    often = np.flatnonzero(levels_of(levels, words.single) >= least)
    goes_on = np.concatenate([words.goes_on & (levels_of(levels, words.pairs) >= least), np.zeros(LONGEST, bool)])
    # labels: languages first, then the words that are needed
    known, first, label = np.unique(words.hashes, return_index=True, return_inverse=True)
    label = np.concatenate([label + 1 + len(words.languages), np.zeros(LONGEST, np.int64)])
    sequences = np.zeros((n, LONGEST + 1), np.int64)
    sequences[:, 0] = words.language + 1
    longer = np.ones(n, bool)
    for k in range(LONGEST):
        sequences[:, k + 1] = np.where(longer, label[k : k + n], 0)
        longer = longer & goes_on[k : k + n]
    hashes = np.concatenate([np.zeros(1, np.uint64), words.language_hashes, known])
    out_range, out = [], []
    alone = np.zeros((n, LONGEST + 1), np.int64)
    alone[:, 0] = sequences[:, 0]
    one = np.zeros((len(often), LONGEST + 1), np.int64)
    one[:, :2] = sequences[often, :2]
    for length, chosen in ((1, alone), (2, one), (3, sequences[sequences[:, 2] > 0])):
        found, counts = summed(chosen, np.ones(len(chosen), np.int64))
        if not len(found):
            continue
        place = np.full(len(found), length, np.uint64)
        for d in range(length):
            place = mix(place + hashes[found[:, d]])
        place = (place % np.uint64(ranges)).astype(np.int64) * 3 + length - 1
        order = np.argsort(place, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(place[order])) + 1):
            used, own = np.unique(found[part], return_inverse=True)
            own = own.reshape(len(part), -1) + (1 if used[0] else 0)
            used = used[used > 0]
            languages = [words.languages[u - 1] for u in used[used <= len(words.languages)].tolist()]
            at = first[used[len(languages) :] - 1 - len(words.languages)]
            texts = b"\n".join([words.data[a:b].tobytes() for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)])
            out_range.append(int(place[part[0]]))
            out.append(zlib.compress(pickle.dumps((languages, texts, built(own, counts[part]))), 1))
    return pa.RecordBatch.from_arrays([pa.array(out_range, pa.int64()), pa.array(out, pa.binary())], names=["range", "counted"])


_COUNTS = pa.schema([("lang", pa.string()), ("words", pa.list_(pa.string())), ("f", pa.int64())])


def _united(automata: pa.Table, least_count: int) -> dict | None:
    """lang, words, f of the frequent sequences of a range."""
    length = automata.column("range")[0].as_py() % 3 + 1
    label: dict[bytes | str, int] = {}  # a language is text, a word is bytes
    spelled: dict[int, list] = {}
    for packed in automata.column("counted").to_pylist():
        languages, words, automaton = pickle.loads(zlib.decompress(packed))
        own = np.array([label.setdefault(t, len(label)) for t in [*languages, *(words.split(b"\n") if words else [])]])
        for rows, counts in paths(automaton):
            if rows.shape[1] >= length and len(rows):
                spelled.setdefault(rows.shape[1], []).append((own[rows - 1], counts))
    texts = [t if isinstance(t, str) else t.decode("utf-8", "replace") for t in label]
    out: dict[str, list] = {"lang": [], "words": [], "f": []}
    for found in spelled.values():
        rows, counts = summed(np.concatenate([r for r, _ in found]), np.concatenate([c for _, c in found]))
        often = (counts >= least_count) | (length == 1)
        for row, count in zip(rows[often].tolist(), counts[often].tolist(), strict=True):
            lang, *spoken = [texts[i] for i in row]
            out["lang"].append(lang)
            out["words"].append(spoken)
            out["f"].append(count)
    return out if out["f"] else None


def phrase_counts(docs: DataFrame, least_count: int = LEAST_COUNT) -> DataFrame:
    """lang, words, f: exact counts of all sequences of one to four words that
    occur at least so often; the empty sequence counts all words of a language.

    ``docs`` has text and lang.
    """
    docs = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"))
    words = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // 6

    def singles_and_pairs(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for found in _slices(batch):
            yield np.concatenate([found.single, found.pairs[found.goes_on]])

    levels = docs.sparkSession.sparkContext.broadcast(count_levels(docs, singles_and_pairs, cell_bits(2 * words)))
    ranges = max(words // _RANGE_WORDS, _LEAST_RANGES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in _slices(batch):
                yield _automata(found, levels.value, ranges, least_count)

    automata = docs.mapInArrow(run, "range long, counted binary")
    return map_groups(automata, "range", lambda x: _united(x, least_count), _COUNTS, "lang string, words array<string>, f long")


def collocations(docs: DataFrame, most: int = 2000, least_count: int = LEAST_COUNT) -> DataFrame:
    """lang, rank, phrase, a, l, r, n, score: the highest-scoring phrases of each language.

    Words are separated by spaces and tabs, and phrases do not cross punctuation
    or line breaks; A-Z count as a-z. A phrase of two to four words that occurs
    ``a`` times is cut where floor(2,000,000 * a / (l + r)) is lowest, ``l`` and
    ``r`` being the counts of its parts (the shortest first part on ties). Phrases
    are left out if a longer one that contains them is at least 80 % as frequent.
    ``n`` counts all words of the language. Null texts are empty; a null language
    is ``und``. Ties are ordered by count, then by the bytes of the phrase.
    """
    counts = staged(phrase_counts(docs, least_count))
    phrases = counts.where(F.size("words") > 0).select("lang", F.concat_ws(" ", "words").alias("phrase"), "f", "words")
    longer = phrases.where(F.size("words") > 1).withColumnRenamed("f", "a")
    cut = F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k")
    cuts = longer.select("lang", "phrase", "a", cut, "words").select(
        "lang", "phrase", "a", "k",
        F.array_join(F.expr("slice(words, 1, k)"), " ").alias("head"),
        F.array_join(F.expr("slice(words, k + 1, size(words))"), " ").alias("rest"),
    )
    parts = phrases.select("lang", "phrase", "f")
    scored = (
        cuts.join(parts.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l")), ["lang", "head"])
        .join(parts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
        # a decimal: the product may pass 64 bits
        .withColumn("score", F.expr("(2000000 * CAST(a AS DECIMAL(31, 0))) div (CAST(l AS DECIMAL(31, 0)) + r)"))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    inside = F.explode(
        F.expr(
            "flatten(transform(sequence(2, size(words) - 1), m -> transform(sequence(1, size(words) - m + 1),"
            " i -> array_join(slice(words, i, m), ' '))))"
        )
    )
    covered = longer.where(F.size("words") > 2).select("lang", inside.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    best = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    totals = counts.where(F.size("words") == 0).select("lang", F.col("f").alias("n"))
    return (
        scored.join(covered, ["lang", "phrase"], "left")
        .where(F.col("around").isNull() | (F.col("around") * F.lit(100).cast("decimal(20,0)") < F.col("a") * F.lit(80).cast("decimal(20,0)")))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
        .withColumn("rank", best)
        .where(F.col("rank") <= most)
        .join(totals, "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
