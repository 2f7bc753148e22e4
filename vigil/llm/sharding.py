"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard follows from its key and the number of shards alone; no ring
table is kept, and when a shard is appended only the rows that move into it
move at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The generator of the published algorithm: a 64-bit linear congruence.
MULTIPLIER = 2862933555777941757
MODULUS = 2**64

# Rows of a shard are numbered in this many independent blocks.
SLOT_BLOCKS = 4096


def jump_shard(key: Column, shards: int) -> Column:
    """Shard of a 64-bit integer key, 0 to ``shards`` - 1. A null key is
    placed like key 0. Once a row has arrived, further steps are skipped."""
    wide = "decimal(20,0)"
    unsigned = F.coalesce(key, F.lit(0)).cast(wide)
    unsigned = F.when(unsigned < 0, unsigned + F.lit(str(MODULUS)).cast(wide)).otherwise(unsigned).cast(wide)
    start = F.struct(
        unsigned.alias("state"), F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next")
    )

    def jump(at: Column, _: Column) -> Column:
        state = (
            (at["state"] * F.lit(str(MULTIPLIER)).cast("decimal(19,0)") + F.lit(1)) % F.lit(str(MODULUS)).cast(wide)
        ).cast(wide)
        low = (state % F.lit(2**33).cast(wide)).cast(wide)
        draw = (state - low).cast("double") / F.lit(float(2**33))
        moved = F.struct(state.alias("state"), at["next"].alias("shard"), F.lit(0).cast("long").alias("next"))
        return F.when(at["next"] >= shards, at).otherwise(
            moved.withField("next", F.floor((at["next"] + 1) * (F.lit(float(2**31)) / (draw + 1))).cast("long"))
        )

    steps = F.array(*[F.lit(i) for i in range(shards)]) if shards < 64 else F.sequence(F.lit(1), F.lit(shards))
    return F.aggregate(steps, start, jump)["shard"].cast("int")


def with_shards(docs: DataFrame, shards: int, key: str = "doc_id", name: str = "shard") -> DataFrame:
    """``docs`` with its shard in column ``name`` (which replaces a column of
    that name). Narrow: no row moves."""
    return docs.withColumn(name, jump_shard(F.col(key), shards))


def shard_plan(docs: DataFrame, shards: int) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text; other columns are ignored):
    doc_id, size, text_crc32, law, shard, slot, grown_shard.

    ``size`` is the UTF-8 length of the text plus 1 (null text: 1), ``slot``
    numbers the rows of a shard from 0 without gaps, by block and doc_id, and
    ``grown_shard`` is the row's shard once one more is appended. Null and
    repeated keys are placed like any other; equal rows get different slots.
    An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        jump_shard(F.col("doc_id"), shards).alias("shard"),
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
    ).withColumn("block", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(SLOT_BLOCKS)))
    # At most shards x SLOT_BLOCKS counts, whatever the number of rows.
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "block").count().select(
        "shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")
    )
    within = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32", "size")
    return (
        rows.withColumn("place", F.row_number().over(within) - 1)
        .join(starts, ["shard", "block"])
        .select(
            "doc_id", "size", "text_crc32", "law", "shard",
            (F.col("start") + F.col("place")).cast("long").alias("slot"), "grown_shard",
        )
    )
