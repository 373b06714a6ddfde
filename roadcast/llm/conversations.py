"""Chat formatting: keep each logged conversation's longest snapshot and render it.

Services log a conversation anew after every turn, so a log holds many
conversations that are the beginning of a longer one.  A rolling hash over the
first turns tells such beginnings: a conversation whose full hash equals the hash
of a longer one's beginning is dropped by an anti-join, and the rest is rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadcast.llm.texts import shared_folder

TURN_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"


def order_turns(turns: DataFrame) -> DataFrame:
    """Turns with `place` (from 1) in their conversation and `begun`, the hash of all turns up to there.

    Repeated rows count once.  Turns are ordered by number, NULL last; turns
    with one number by role and text.  A NULL role or text differs from an empty one.
    """
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), F.col("role").asc_nulls_last(), F.col("text").asc_nulls_last())
    placed = turns.select("conv_id", "turn", "role", "text").distinct().withColumn("place", F.row_number().over(in_order))
    # Hashes bound to their place, joined by exclusive or: a running aggregate that no overflow can break.
    told = [F.coalesce(F.col(name), F.lit("")) for name in ("role", "text")] + [F.col(name).isNull() for name in ("role", "text")]
    rolling = [F.bit_xor(F.xxhash64(F.lit(seed), "place", *told)).over(in_order.rowsBetween(Window.unboundedPreceding, 0)) for seed in (1, 2)]
    return placed.withColumn("begun", F.struct(*(value.alias(f"h{n}") for n, value in enumerate(rolling))))


def maximal_conversations(placed: DataFrame) -> DataFrame:
    """The distinct conversations that no longer one begins with: conv_id (the smallest of equal ones), n_turns, n_copies, n_snapshots.

    n_copies: conversations with the same turns, itself included; n_snapshots:
    shorter logged conversations, copies included, that it continues.  `placed`
    comes from order_turns.
    """
    whole = placed.groupBy("conv_id").agg(F.max("place").alias("n_turns"), F.max_by("begun", "place").alias("begun"))
    distinct = whole.groupBy("begun", "n_turns").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    # Only one of equal conversations lends its beginnings, so a frequent first turn comes from distinct conversations alone.
    begins = (
        placed.join(distinct.select("conv_id", "n_turns"), "conv_id").where("place < n_turns")
        .select("conv_id", "begun", F.col("place").alias("n_turns"))
    )
    kept = distinct.join(begins.select("begun", "n_turns").distinct(), ["begun", "n_turns"], "left_anti")
    shorter = distinct.select("begun", "n_turns", F.col("n_copies").alias("n_shorter"))
    continued = begins.join(shorter, ["begun", "n_turns"]).groupBy("conv_id").agg(F.sum("n_shorter").alias("n_snapshots"))
    return kept.join(continued, "conv_id", "left").select("conv_id", "n_turns", "n_copies", F.coalesce("n_snapshots", F.lit(0)).alias("n_snapshots"))


def format_conversations(turns: DataFrame, template: str = TURN_TEMPLATE) -> DataFrame:
    """Chat text of every maximal conversation: conv_id, n_turns, n_copies, n_snapshots, text.

    `template` is a format string for one turn that takes role and text; a NULL
    role reads as `user`, a NULL text as empty.  Turns without conv_id belong to no
    conversation and are left out; an empty table gives no rows.
    """
    shared_folder(turns.sparkSession)
    placed = order_turns(turns.where("conv_id IS NOT NULL")).checkpoint()
    rendered = F.format_string(template, F.coalesce("role", F.lit("user")), F.coalesce("text", F.lit("")))
    texts = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", rendered.alias("text")))).alias("turns"))
    return maximal_conversations(placed).join(texts, "conv_id").select("conv_id", "n_turns", "n_copies", "n_snapshots", F.array_join("turns.text", "").alias("text"))
