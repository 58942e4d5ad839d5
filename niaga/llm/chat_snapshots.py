"""Formats logged conversations for training, once each.

Chat logs store a conversation again with each new turn, so most logged conversations are the
beginning of a longer one. Every turn gets the hash of all turns up to it, built from running sums.
A conversation whose last hash is the hash of an earlier turn in another one is a snapshot of it and
goes, by an anti-join; of equal conversations one stays. What is left is rendered as marked-up text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from niaga.llm.common import read_table

#: Turns to a part, both when hashing and when rendering, so that no task holds an endless conversation.
PART_TURNS = 1024
SUMS = ("n_rows", "high_1", "low_1", "high_2", "low_2")


def part_of(turn: Column) -> Column:
    return F.greatest(F.floor(F.coalesce(turn, F.lit(0)) / PART_TURNS), F.lit(0))


def distinct_turns(chats: DataFrame) -> DataFrame:
    """(conv_id, part, turn, role, text): nulls filled in, repeated rows once."""
    turn = F.col("turn").cast("long")
    return chats.select("conv_id", part_of(turn).alias("part"), F.coalesce(turn, F.lit(-1)).alias("turn"),
                        F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, *SUMS): sums over the hashes of all of a conversation's rows up to each turn.

    Sums do not depend on the order of rows within a turn, and can be added up by part: first
    within parts of ``PART_TURNS`` turns, then over the parts.
    """
    hash_1, hash_2 = F.xxhash64("turn", "role", "text"), F.xxhash64(F.lit("turn"), "text", "turn", "role")
    low = lambda h: h.bitwiseAND(F.lit((1 << 32) - 1))
    rows = turns.select("conv_id", "part", "turn", hash_1.alias("h1"), hash_2.alias("h2")).distinct()
    sums = (rows.groupBy("conv_id", "part", "turn")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.sum(F.shiftright("h1", 32)).alias("high_1"), F.sum(low(F.col("h1"))).alias("low_1"),
                 F.sum(F.shiftright("h2", 32)).alias("high_2"), F.sum(low(F.col("h2"))).alias("low_2")))
    until = Window.partitionBy("conv_id", "part").orderBy("turn")
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (sums.groupBy("conv_id", "part").agg(*(F.sum(c).alias(c) for c in SUMS))
             .select("conv_id", "part", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"before_{c}") for c in SUMS)))
    within = sums.select("conv_id", "part", "turn", *(F.sum(c).over(until).alias(c) for c in SUMS))
    return within.join(parts, ["conv_id", "part"]).select("conv_id", "turn", *((F.col(c) + F.col(f"before_{c}")).alias(c) for c in SUMS))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns) of the conversations that no other one begins with; the least id of equal ones."""
    prefixes = turn_prefixes(turns)
    last = prefixes.groupBy("conv_id").agg(F.max("turn").alias("last_turn"), F.count(F.lit(1)).alias("n_turns"))
    marked = prefixes.join(last, "conv_id")
    begun = marked.where("turn < last_turn").select(*SUMS).distinct()
    whole = (marked.where("turn = last_turn").groupBy(*SUMS)
             .agg(F.min(F.struct("conv_id", "n_turns")).alias("c")))
    return whole.join(begun, list(SUMS), "left_anti").select("c.conv_id", "c.n_turns")


def format_chats(chats: DataFrame) -> DataFrame:
    """(conv_id, part, n_turns, text): the maximal conversations as marked-up text.

    ``part`` numbers pieces of ``PART_TURNS`` turns; nearly all conversations have part 0 only, and
    the parts' texts follow one another. A null turn comes before all others, a null role is
    "unknown", a null text is empty, and repeated rows count once. Rows without conv_id belong to no
    conversation and go. Rows with the same turn are in the order of their roles and texts. Marks
    within a text are broken up with a blank, so that no text can pose as another turn.
    """
    turns = distinct_turns(chats.where("conv_id is not null"))
    plain = lambda c: F.replace(c, F.lit("<|"), F.lit("< |"))
    line = lambda t: F.concat(F.lit("<|im_start|>"), plain(t["role"]), F.lit("\n"), plain(t["text"]), F.lit("<|im_end|>\n"))
    return (turns.join(maximal_conversations(turns), "conv_id").groupBy("conv_id", "n_turns", "part")
            .agg(F.array_sort(F.collect_set(F.struct("turn", "role", "text"))).alias("turns"))
            .select("conv_id", "part", "n_turns",
                    F.array_join(F.transform("turns", line), "").alias("text")))


def training_chats(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation of the log in its longest form, once, as text with marked turns."""
    return format_chats(read_table(spark, root, "conversations"))
