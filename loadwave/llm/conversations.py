"""Conversations as arrays of turns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def gathered_turns(rows: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns`` (role, text), one row per conversation, from one row per turn.

    Turns are ordered by ``turn``, NULL first, then by role and text. A NULL role or
    text is empty. Rows without a ``conv_id`` belong to no conversation and are left out.
    """
    turn = F.struct(
        F.col("turn").isNotNull().alias("numbered"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    turns = F.transform(F.array_sort(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.where("conv_id is not null").groupBy("conv_id").agg(turns.alias("turns"))


def turn_path(turns: Column) -> Column:
    """The digests of all turns in a row, 16 bytes each: conversations that begin alike are neighbours in its order."""
    role, text = (lambda t, c=c: F.coalesce(t[c], F.lit("")) for c in ("role", "text"))
    digest = lambda t: F.md5(F.concat_ws(":", F.length(role(t)), role(t), text(t)).cast("binary"))
    return F.unhex(F.array_join(F.transform(turns, digest), ""))
