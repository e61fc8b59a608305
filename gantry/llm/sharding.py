"""Assignment of documents to weighted shards by rendezvous hashing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Blocks of keys within a shard; slots are numbered block by block.
SLOT_BLOCKS = 4096


def rendezvous_draws(key: Column, weights: Sequence[float]) -> Column:
    """An array with each shard's draw for the key: an exponential arrival time, the earlier the heavier the shard."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    key = F.coalesce(key.cast("string"), F.lit(""))

    def draw(weight: Column, shard: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, shard), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.log(uniform) / weight).alias("at"), shard.alias("shard"))

    return F.transform(F.array(*(F.lit(float(w)) for w in weights)), draw)


def first_shard(draws: Column) -> Column:
    """The shard whose draw comes first.

    Each draw depends on the key and that shard alone. A new shard therefore
    only takes keys to itself, a removed one only gives its own away, and each
    shard receives keys in proportion to its weight.
    """
    return F.array_min(draws)["shard"]


def assign_shards(docs: DataFrame, weights: Sequence[float], new_weight: float = 1.0) -> DataFrame:
    """Place every document in a shard, with a gapless slot number in it.

    Columns: ``doc_id``, ``size`` (UTF-8 bytes of the text plus one),
    ``text_crc32``, ``law`` (always ``key``: only doc_id and the shards
    decide), ``shard``, ``slot`` (from 0) and ``grown_shard``, the shard after
    one more of ``new_weight`` is added. A null text counts as empty; rows with
    a null doc_id share a shard, as do rows that repeat a doc_id, and each has
    a slot of its own.
    """
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    block = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(SLOT_BLOCKS))
    draws = rendezvous_draws(F.col("doc_id"), [*weights, new_weight])
    shard = first_shard(F.slice(draws, 1, len(weights)))
    placed = docs.select(
        "doc_id", (F.octet_length(data) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32"), F.lit("key").alias("law"),
        shard.alias("shard"), first_shard(draws).alias("grown_shard"), block.alias("block"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per shard and block at most, whatever the number of documents.
    starts = (
        docs.select(shard.alias("shard"), block.alias("block")).groupBy("shard", "block").count()
        .select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    )
    within = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32", "size")
    return placed.join(F.broadcast(starts), ["shard", "block"]).select(
        "doc_id", "size", "text_crc32", "law", "shard",
        (F.col("start") + F.row_number().over(within) - 1).cast("long").alias("slot"), "grown_shard")
