"""Render logged conversations for training, each one once and in its longest form.

A chat log often holds a snapshot after every turn, so that short conversations are
beginnings of longer ones. Hashes of all beginnings find them without comparing texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tourlens.llm.storage import stored


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id, n`` and the hash of the first ``n`` turns (``low``, ``high``), for every n, and ``last``."""
    hashed = turns.select("conv_id", "turn", F.xxhash64(F.lit(1), "role", "text").alias("a"),
                          F.xxhash64(F.lit(2), "text", "role").alias("b")).distinct()
    line = W.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "a", "b")
    # Sums of hashes that hold their position: 32 bits each, so that they never overflow.
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), "n", "a", "b").bitwiseAND(F.lit(0xFFFFFFFF))).over(
        line.rowsBetween(W.unboundedPreceding, 0))
    return (hashed.withColumn("n", F.row_number().over(line))
            .select("conv_id", "n", total(3).alias("low"), total(4).alias("high"),
                    F.lead("n").over(line).isNull().alias("last")))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` of the conversations that are no beginning of another one.

    Of conversations with the same turns the least conv_id stays.
    """
    prefixes = stored(turn_prefixes(turns), "prefixes")
    state = ["n", "low", "high"]
    whole = prefixes.where("last").groupBy(*state).agg(F.min("conv_id").alias("conv_id"))
    begun = prefixes.where("NOT last").select(*state).distinct()
    return whole.join(begun, state, "left_anti").select("conv_id")


def render_conversations(turns: DataFrame, opening: str = "<|{role}|>\n", closing: str = "\n") -> DataFrame:
    """One row per maximal conversation: ``conv_id, n_turns, text``.

    ``text`` joins the turns in order, each between ``opening``, with its role, and ``closing``.

    Turns are ordered by ``turn`` (null last). A row that repeats another one exactly counts
    once; different rows with one turn number are all kept, in the order of their hashes. A
    null role reads ``unknown``, a null text is empty, rows without a conv_id are left out,
    and other columns are not looked at.
    """
    turns = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    before, after = opening.split("{role}")
    said = F.struct(F.col("turn").isNull().alias("late"), "turn", F.xxhash64(F.lit(1), "role", "text").alias("a"),
                    F.xxhash64(F.lit(2), "text", "role").alias("b"), "role", "text")
    return (turns.join(maximal_conversations(turns), "conv_id", "left_semi")
            .groupBy("conv_id").agg(F.array_sort(F.collect_set(said)).alias("turns"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.array_join(F.transform("turns", lambda t: F.concat(
                        F.lit(before), t["role"], F.lit(after), t["text"], F.lit(closing))), "").alias("text")))
