"""A blocked Bloom filter as a table: one 64-bit word per block.

Both bits of a key lie in the same word, so a probe is one lookup. The number of
blocks never exceeds MAX_BLOCKS, which bounds what a probe broadcasts. Past that
the filter only lets more keys through; callers settle those exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 16
MAX_BLOCKS = 1 << 20


def blocks_for(keys: int) -> int:
    return max(1, min(MAX_BLOCKS, keys * BITS_PER_KEY // 64 + 1))


def _bit(key: Column, shift: int) -> Column:
    place = F.shiftrightunsigned(key, shift).bitwiseAND(F.lit(63)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def with_slot(df: DataFrame, key: Column, blocks: int) -> DataFrame:
    """Add the block and the bits of a 64-bit hash."""
    return df.withColumns({
        "_block": F.pmod(key, F.lit(blocks)),
        "_bits": _bit(key, 40).bitwiseOR(_bit(key, 52)),
    })


def filter_of(slots: DataFrame) -> DataFrame:
    """The filter holding the given slots: (block, word), at most one row per block."""
    return slots.groupBy("_block").agg(F.bit_or("_bits").alias("_word"))


def repeated_slots(slots: DataFrame) -> DataFrame:
    """Slots hit at least twice. Every key that occurs twice has such a slot."""
    return slots.groupBy("_block", "_bits").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")


def probe(df: DataFrame, words: DataFrame, flag: str) -> DataFrame:
    """Add `flag`: false only if the row's slot is certainly not in the filter."""
    hit = F.col("_word").bitwiseAND(F.col("_bits")) == F.col("_bits")
    return (
        df.join(F.broadcast(words), "_block", "left")
        .withColumn(flag, F.coalesce(hit, F.lit(False)))
        .drop("_block", "_bits", "_word")
    )
