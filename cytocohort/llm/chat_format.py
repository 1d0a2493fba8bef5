"""Training texts from logged conversations, without their earlier snapshots.

A chat service that logs a conversation after every reply writes the same
turns again and again. A conversation that is the beginning of a longer one,
or equal to another, adds nothing. Each turn gets two hashes of its number,
roles and texts; their running sums identify the conversation up to that turn.
Conversations whose full sums occur as an earlier state of another one are
dropped by an anti-join, and the others are rendered.

Running sums are taken in blocks of turns, so a conversation of any length is
spread over tasks. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.prefix import running_sums

#: Turns in one block of running sums and in one rendered row.
BLOCK_TURNS = 256
_LAST = 2**62


def _turns(messages: DataFrame) -> DataFrame:
    """conv_id, turn, role, text with nulls settled and repeated rows removed.

    A null role is ``unknown``, a null text is empty, and messages without a
    turn number come last.
    """
    return messages.select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(_LAST)).alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).distinct()


def maximal_conversations(messages: DataFrame) -> DataFrame:
    """conv_id and n_turns of the conversations that no other one continues.

    Of equal conversations the smallest conv_id stays. Turns are compared by
    number, roles and texts; two conversations match up to 128 bits of hash.
    """
    sums = ["a", "b", "one"]
    turns = (
        _turns(messages)
        .groupBy("conv_id", "turn")
        .agg(
            *[
                F.sum(F.xxhash64(F.lit(seed), "turn", "role", "text").cast("decimal(20,0)")).cast("decimal(28,0)").alias(name)
                for seed, name in enumerate(sums[:2])
            ],
            F.lit(1).cast("decimal(28,0)").alias("one"),
        )
    )
    block = F.floor(F.col("turn") / BLOCK_TURNS)
    states = running_sums(turns, ["conv_id"], "turn", sums, block).select(
        "conv_id",
        *[(F.col(f"below_{s}") + F.col(s)).cast("decimal(38,0)").alias(s) for s in sums],
        F.col("total_one").cast("decimal(38,0)").alias("length"),
    )
    earlier = states.where(F.col("one") < F.col("length")).select(*sums).distinct()
    whole = states.where(F.col("one") == F.col("length")).groupBy(*sums).agg(F.min("conv_id").alias("conv_id"))
    return whole.join(earlier, sums, "left_anti").select("conv_id", F.col("one").cast("long").alias("n_turns"))


def render_conversations(messages: DataFrame) -> DataFrame:
    """conv_id, part, n_turns, text of every maximal conversation.

    Each message is written as ``<|role|>``, a line feed, its text and
    ``<|end|>``. Conversations of up to 256 turns are one row (part 0); longer
    ones continue in further parts.
    """
    kept = maximal_conversations(messages)
    line = F.concat(F.lit("<|"), "role", F.lit("|>\n"), "text", F.lit("<|end|>\n"))
    part = F.floor(F.col("turn") / BLOCK_TURNS).alias("part")
    lines = _turns(messages).select("conv_id", part, F.struct("turn", "role", line.alias("line")).alias("message"))
    ordered = F.array_sort(F.collect_list("message"))
    return (
        lines.join(kept, "conv_id")
        .groupBy("conv_id", "part", "n_turns")
        .agg(F.array_join(F.transform(ordered, lambda m: m["line"]), "").alias("text"))
    )
