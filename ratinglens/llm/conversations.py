"""Chat logs: keep each conversation once, in its longest form, and render it.

A chat client often logs the whole conversation after every turn, so one
conversation appears as a chain of snapshots, each the beginning of the next.
Every snapshot gets a hash of its first turn, first two turns, and so on. A
snapshot whose full hash is a shorter beginning of another one is dropped, as
are all but one of those with equal turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What a rendered turn looks like; its text cannot hold such markers.
TURN_BEGIN, TURN_END = "<|im_start|>", "<|im_end|>"

#: Role of turns without one.
NO_ROLE = "unknown"


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """Every turn of `conv_id, turn, role, text` with its place in the conversation and the hash of all turns up to it.

    Turns are ordered by `turn`, nulls last, then role and text. Equal rows
    count once. The hash is 128 bits: the running XOR of two hashes of each
    turn with its place.
    """
    unique = turns.select("conv_id", "turn", "role", "text").distinct()
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), F.col("role").asc_nulls_last(), F.col("text").asc_nulls_last())
    placed = unique.withColumn("place", F.row_number().over(in_order))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    of_turn = lambda seed: F.xxhash64(F.lit(seed), "place", F.col("role").isNull(), "role", F.col("text").isNull(), "text")
    return placed.withColumn("prefix", F.struct(F.bit_xor(of_turn(1)).over(so_far), F.bit_xor(of_turn(2)).over(so_far)))


def maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Ids `conv_id` of conversations that are not the beginning of a longer one; of equal ones the smallest id."""
    length = prefixes.groupBy("conv_id").agg(F.max("place").alias("n_turns"), F.max_by("prefix", "place").alias("prefix"))
    one_each = length.groupBy("prefix").agg(F.min("conv_id").alias("conv_id"))
    shorter = (
        prefixes.select("conv_id", "place", "prefix")
        .join(length.select("conv_id", "n_turns"), "conv_id")
        .filter(F.col("place") < F.col("n_turns")).select("prefix").distinct()
    )
    return one_each.join(shorter, "prefix", "left_anti").select("conv_id")


def escape(text: Column) -> Column:
    """Put a backslash into every `<|`, and one more where there are some, so that no text holds a turn marker."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def render_conversations(turns: DataFrame) -> DataFrame:
    """One row `conv_id, n_turns, chat` per maximal conversation.

    `chat` holds the turns in order, each as begin marker, role, line break,
    text, end marker and line break. A null text is an empty turn, and a null
    or empty role is "unknown". Rows without a `conv_id` belong to no conversation
    and are left out. A conversation must fit into one value, as its rendered
    form does.
    """
    prefixes = turn_prefixes(turns.filter(F.col("conv_id").isNotNull()))
    role = F.when(F.trim("role") != "", F.col("role")).otherwise(NO_ROLE)
    turn = F.concat(F.lit(TURN_BEGIN), escape(role), F.lit("\n"), escape(F.coalesce("text", F.lit(""))), F.lit(TURN_END + "\n"))
    kept = prefixes.select("conv_id", "place", turn.alias("rendered")).join(maximal_conversations(prefixes), "conv_id", "left_semi")
    ordered = F.array_sort(F.collect_list(F.struct("place", "rendered")))
    return kept.groupBy("conv_id").agg(F.count("*").alias("n_turns"), F.array_join(F.transform(ordered, lambda t: t["rendered"]), "").alias("chat"))
