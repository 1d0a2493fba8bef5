"""Secrets in texts: known forms, and strings that look random.

Known forms are assignments to a secret's name, access keys and long
hexadecimal runs. Any other long token is judged by two character Markov
models, one of random strings and one of ordinary identifiers, both trained
from labelled samples: a token whose log-likelihood ratio exceeds the odds
against a secret is reported too. The known forms are mostly hexadecimal, so the
model of random strings also learns from generated ones in several alphabets.

Everything is built-in column expressions. The only thing that reaches the
driver is the table of character pairs, of fixed size.
"""

from __future__ import annotations

import math
import random
from collections import Counter
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
HEX_RUN = "[0-9a-f]{24,}"
LONG_TOKEN = "[A-Za-z0-9+/_-]{16,}"
ASSIGNED_LENGTH = 6
#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
#: A token is reported if a random string makes it this many nats likelier.
ODDS_AGAINST = 12.0
#: Alphabets of the generated strings that the model of random strings learns from.
ALPHABETS = (
    ascii_uppercase + ascii_lowercase + digits,
    ascii_uppercase + digits,
    ascii_lowercase + digits,
    ascii_uppercase + ascii_lowercase + digits + "+/",
    ascii_uppercase + ascii_lowercase + digits + "-_",
)
#: Generated strings of each alphabet, and their length.
GENERATED, GENERATED_LENGTH = 1000, 32
_CODES = 128


def _all(text: Column, pattern: str, group: int = 0) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(group))


def _spans(text: Column, pattern: str, kind: str, passes=None, group: int = 0) -> Column:
    """Sorted array of (start, kind number, end, value) of a pattern's matches.

    The texts between matches and the matches add up to the positions, in code
    points. ``passes`` judges the value, the text of ``group``.
    """
    # a match's value stands beside it; the last text between has no match
    steps = F.arrays_zip(
        F.split(text, pattern, -1).alias("between"), _all(text, pattern).alias("whole"), _all(text, pattern, group).alias("value")
    )
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("found"))

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + F.length(x["between"])
        end = begin + F.coalesce(F.length(x["whole"]), F.lit(0))
        one = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), x["value"].alias("value"))
        good = x["whole"].isNotNull() & (passes(x["value"]) if passes else F.lit(True))
        return F.struct(end.alias("at"), F.when(good, F.concat(state["found"], F.array(one))).otherwise(state["found"]).alias("found"))

    found = F.aggregate(steps, start, step, lambda state: state["found"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def known_spans(text: Column) -> Column:
    """Assignments, access keys and hexadecimal runs, each kind on its own."""
    return F.concat(
        _spans(text, ASSIGNMENT, "assign", lambda value: F.length(value) >= ASSIGNED_LENGTH, 2),
        _spans(text, ACCESS_KEY, "access"),
        _spans(text, HEX_RUN, "hex"),
    )


def labelled_samples(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """value, secret: the values of known forms, and the other long tokens."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    known = docs.select(text.alias("text")).select(F.transform(known_spans(F.col("text")), lambda s: s["value"]).alias("known"), _all(F.col("text"), LONG_TOKEN).alias("tokens"))
    labelled = known.select(
        F.explode(
            F.concat(
                F.transform("known", lambda v: F.struct(v.alias("value"), F.lit(True).alias("secret"))),
                F.transform(F.array_except("tokens", "known"), lambda v: F.struct(v.alias("value"), F.lit(False).alias("secret"))),
            )
        ).alias("sample")
    )
    return labelled.select("sample.*")


def _generated_pairs() -> Counter[int]:
    """Character pairs of the generated strings, which are the same in every run."""
    draw = random.Random(17)
    pairs: Counter[int] = Counter()
    for alphabet in ALPHABETS:
        for _ in range(GENERATED):
            codes = [0, *map(ord, draw.choices(alphabet, k=GENERATED_LENGTH))]
            pairs.update(a * _CODES + b for a, b in zip(codes, codes[1:]))
    return pairs


def train_models(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of character pairs, random over ordinary.

    Entry 128 a + b is for character b after character a, by ASCII code; 0
    stands for the start of a string and for other characters. Each model adds
    half an occurrence to every pair. The secret samples count at most as much
    as the generated strings of one alphabet, however many there are.
    """
    counts = (
        samples.where(F.length("value") > 0)
        .select("secret", F.explode(_pairs(F.col("value"))).alias("pair"))
        .groupBy("secret", "pair")
        .count()
        .collect()
    )
    tables = {True: [0.5] * _CODES**2, False: [0.5] * _CODES**2}
    for row in counts:
        tables[row.secret][row.pair] += row["count"]
    generated = _generated_pairs()
    weight = max(1.0, len(ALPHABETS) * sum(row["count"] for row in counts if row.secret) / generated.total())
    for pair, count in generated.items():
        tables[True][pair] += weight * count
    ratios = []
    for a in range(_CODES):
        secret, ordinary = (tables[k][a * _CODES : (a + 1) * _CODES] for k in (True, False))
        shift = math.log(sum(ordinary)) - math.log(sum(secret))
        ratios += [math.log(r) - math.log(o) + shift for r, o in zip(secret, ordinary, strict=True)]
    return ratios


def _pairs(value: Column) -> Column:
    """Every character's entry in the models. The value is cut into characters
    once, so that the time grows with its length alone."""
    code = F.transform(F.split(value, ""), lambda char: F.when(F.ascii(char) < _CODES, F.ascii(char)).otherwise(0))
    # the last one has no character after it
    return F.filter(F.zip_with(F.concat(F.array(F.lit(0)), code), code, lambda before, own: before * _CODES + own), lambda pair: pair.isNotNull())


def scan_secrets(
    docs: DataFrame, ratios: list[float], id_column: str = "doc_id", text_column: str = "text", odds_against: float = ODDS_AGAINST
) -> DataFrame:
    """id, text, spans of every row; spans are sorted (start, kind, end, value).

    Positions count code points from 0, ends are exclusive, kinds are numbers
    of ``KINDS``. A null text is empty and has no spans. Tokens that overlap a
    known form are not judged again.
    """
    table = F.split(F.lit(",".join(f"{r:.6g}" for r in ratios)), ",").cast("array<double>")

    def looks_random(value: Column) -> Column:
        return F.aggregate(_pairs(value), F.lit(0.0), lambda sum_, pair: sum_ + F.get(table, pair)) > odds_against

    text = F.col("text")
    known = docs.select(F.col(id_column), F.coalesce(F.col(text_column), F.lit("")).alias("text")).select(
        id_column, "text", known_spans(text).alias("known"), _spans(text, LONG_TOKEN, "random", looks_random).alias("random")
    )
    apart = F.filter(
        "random", lambda r: ~F.exists("known", lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"]))
    )
    return known.select(id_column, "text", F.array_sort(F.concat("known", apart)).alias("spans"))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of spans, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each group of overlapping spans replaced by ``[secret]``."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, s: Column) -> Column:
        between = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        return F.when(
            s["start"] >= state["at"],
            F.struct(s["end"].alias("at"), F.concat(state["out"], between, F.lit("[secret]")).alias("out")),
        ).otherwise(F.struct(F.greatest(state["at"], s["end"]).alias("at"), state["out"].alias("out")))

    whole = F.aggregate(
        spans, start, step, lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))
    )
    return F.when(F.size(spans) > 0, whole).otherwise(text)
