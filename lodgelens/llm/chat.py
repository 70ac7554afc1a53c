"""Render logged conversations as training text, each only in its longest form.

Chat logs often hold a snapshot after every turn. A rolling hash over the turns marks
every beginning of a conversation. One whose full hash marks the beginning of a longer
conversation is a snapshot of it and goes; so do all but one of equal conversations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.llm.storage import written

_MARKS = r"<\|(im_start|im_end)\|>"


def _digest(before: Column, turn: Column) -> Column:
    """Extend a hash by one turn. Null and empty fields differ."""
    part = lambda field: F.md5(F.coalesce(F.concat(F.lit("="), field), F.lit("")))
    return F.md5(F.concat(before, part(turn["role"]), part(turn["text"])))


def _rendered(turn: Column) -> Column:
    clean = lambda field: F.regexp_replace(field, _MARKS, "< |$1| >")
    role = F.coalesce(clean(turn["role"]), F.lit("unknown"))
    return F.concat(F.lit("<|im_start|>"), role, F.lit("\n"), F.coalesce(clean(turn["text"]), F.lit("")), F.lit("<|im_end|>\n"))


def chat_texts(conversations: DataFrame) -> DataFrame:
    """Render the maximal conversations of ``conversations(conv_id, turn, role, text)``.

    Returns ``conv_id, n_turns, text, snapshots``; further columns are ignored. ``snapshots``
    counts the logged conversations with exactly these turns, of which the least ``conv_id``
    stays. Turns follow their number; those without one come last, by role and text. A row
    logged twice counts once. A null role is rendered as ``unknown``, a null text as empty.
    Control marks inside a text are broken up, so that no text can end its own turn.
    """
    turn = F.struct(F.isnull("turn").alias("unplaced"), "turn", "role", "text")
    logged = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_set(turn)).alias("turns"))
    marks = F.aggregate("turns", F.array(F.md5(F.lit(""))), lambda marks, one: F.array_append(marks, _digest(F.element_at(marks, -1), one)))
    logged = written(logged.select("conv_id", "turns", marks.alias("marks")), "conversations")
    beginnings = logged.select(F.explode(F.slice("marks", F.lit(1), F.size("marks") - 1)).alias("whole")).distinct()
    whole = logged.select("conv_id", F.element_at("marks", -1).alias("whole"))
    kept = whole.groupBy("whole").agg(F.min("conv_id").alias("first"), F.count(F.lit(1)).alias("snapshots"))
    kept = kept.join(beginnings, "whole", "left_anti")
    own = logged.withColumn("last", F.element_at("marks", -1))
    return own.join(kept, (F.col("last") == F.col("whole")) & F.col("conv_id").eqNullSafe(F.col("first"))).select(
        "conv_id", F.size("turns").alias("n_turns"), F.array_join(F.transform("turns", _rendered), "").alias("text"), "snapshots"
    )


def conversation_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training texts of all logged conversations."""
    return chat_texts(spark.read.parquet(f"{data_dir}/conversations.parquet"))
