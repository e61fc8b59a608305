"""Conversations gathered from their rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def conversation_turns(conversations: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``turns``, an array of (role, text) in order of ``turn``.

    A null turn number comes first; rows that share a number are ordered by
    role and text, and a row delivered twice stays twice. Null roles and texts
    become empty. Rows without a conv_id form one conversation.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = F.sort_array(F.collect_list(row))
    return conversations.groupBy("conv_id").agg(rows.alias("rows")).select(
        "conv_id", F.transform("rows", lambda r: F.struct(r["role"].alias("role"), r["text"].alias("text"))).alias("turns"))


def turn_digests(turns: str = "turns"):
    """A digest of role and text for every turn of an array column."""
    return F.transform(turns, lambda t: F.unhex(F.md5(F.concat(F.md5(t["role"].cast("binary")), t["text"]).cast("binary"))))
