"""Maximal conversations from logs that save a conversation again at every turn.

Chat logs often hold a snapshot for each turn: the same conversation with one,
then two, then more of its turns. Each turn gets a hash of all turns up to it;
a conversation whose last hash also stands inside a longer one is a prefix of
that one and goes, by an anti-join. What remains is rendered as one text with
role marks. DataFrame functions do all of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: One turn in the rendered text.
TURN_FORMAT = "<|%s|>\n%s<|end|>\n"


def _turn_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("place"), F.col("role"), F.col("body"))


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """(conv_id, place, role, body, h1, h2): hashes of each conversation's turns up to each place.

    Turns are ordered by number, then role, then text. Exact repeats of a turn
    count once; null roles and texts count as empty. The hash of a prefix is
    the exclusive or of its turns' hashes, which include their places, so a
    window carries it on from turn to turn and no conversation is gathered.
    """
    rows = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("body"),
    ).distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    rows = rows.withColumn("place", F.row_number().over(order))
    upto = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    return rows.select(
        "conv_id",
        "place",
        "role",
        "body",
        F.bit_xor(_turn_hash(1)).over(upto).alias("h1"),
        F.bit_xor(_turn_hash(2)).over(upto).alias("h2"),
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """One row (conv_id, n_turns, text) for each conversation that no other one continues.

    ``turns`` has conv_id, turn, role and text; other columns play no part. Of
    conversations with equal turns the smallest conv_id stays. Rows without
    conv_id belong to no conversation and are left out.
    """
    steps = prefix_hashes(turns.where(F.col("conv_id").isNotNull()))
    last = F.max("place").over(Window.partitionBy("conv_id"))
    steps = steps.withColumn("n_turns", last)
    inner = steps.where(F.col("place") < F.col("n_turns")).select("place", "h1", "h2").distinct()
    whole = (
        steps.where(F.col("place") == F.col("n_turns"))
        .groupBy("place", "h1", "h2")
        .agg(F.min("conv_id").alias("conv_id"))
    )
    kept = whole.join(inner, ["place", "h1", "h2"], "left_anti").select("conv_id")
    turn = F.struct("place", F.format_string(TURN_FORMAT, "role", "body").alias("said"))
    return (
        steps.join(kept, "conv_id", "left_semi")
        .groupBy("conv_id")
        .agg(
            F.count(F.lit(1)).alias("n_turns"),
            F.array_join(F.transform(F.sort_array(F.collect_list(turn)), lambda t: t["said"]), "").alias("text"),
        )
    )
